"""Tests that the CRM mirror converges to the same state regardless of pull order."""

from functools import partial

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from funnelscope.plans.mirror import CrmMirror
from funnelscope.queries.pulls import apply_late_pulls
from funnelscope.session import run_concurrently
from funnelscope.sources.store import Dataset, NoPublishedVersionError
from tests.support import (
    DOCUMENTS,
    LOST,
    NEW,
    OFFER,
    WON,
    local_datetime,
    index_by_key,
    make_lead_snapshot,
    event_item,
    funnel_items,
    lead_item,
    stage_change_event,
    make_api_page,
    table,
    warehouse,
)

# Two stage changes for lead 1 in the same second, and an event the CRM reassigns to another lead.
WIN = stage_change_event(1, "09-05", OFFER, WON)
LOSS = stage_change_event(1, "09-05", WON, LOST)
MERGED_EVENT = stage_change_event(2, "09-06", NEW, WON)

EARLY_PAGES = [
    make_api_page(1, "events", [event_item(WIN), event_item(MERGED_EVENT)]),
    make_api_page(2, "leads", [lead_item(1, responsible_user_id=1), lead_item(7)]),
    make_api_page(3, "users", [{"id": 1, "name": "Olga"}, {"id": 2, "name": "older"}]),
    make_api_page(4, "pipelines", funnel_items({DOCUMENTS: "Older"})),
]
LATE_PAGES = [
    make_api_page(5, "events", [*map(event_item, (LOSS, WIN)), {}], fetched="10-13"),
    make_api_page(
        6, "events", [event_item(MERGED_EVENT, entity_id=3)], fetched="10-13"
    ),
    make_api_page(7, "leads", [lead_item(1, responsible_user_id=2)], fetched="10-13"),
    make_api_page(8, "users", [{"id": 2, "name": "newer"}], fetched="10-13"),
    make_api_page(
        9, "pipelines", funnel_items({DOCUMENTS: "Capturado"}), fetched="10-13"
    ),
]


@pytest.fixture(scope="module")
def mirrors(spark, tmp_path_factory):
    """Build two mirrors: one applies the pulls in order, the other applies the first pull last, twice."""
    base_dir = tmp_path_factory.mktemp("mirrors")
    snapshots = [
        *map(make_lead_snapshot, (1, 2, 3, 4)),
        make_lead_snapshot(5, user=1),
        make_lead_snapshot(6, stage=DOCUMENTS),
    ]
    source = warehouse(
        spark,
        base_dir,
        crm_leads=snapshots,
        crm_events=[stage_change_event(1, "09-05", NEW, OFFER)],
    )

    def build_mirror(name, *pulls):
        mirror = CrmMirror(Dataset(spark, base_dir / name))
        mirror.create(source)
        return mirror, [
            mirror.apply(table(spark, "crm_pages", pages)) for pages in pulls
        ]

    return run_concurrently(
        spark,
        partial(build_mirror, "a", EARLY_PAGES, LATE_PAGES),
        partial(build_mirror, "b", LATE_PAGES, EARLY_PAGES, EARLY_PAGES),
    )


@pytest.mark.parametrize("which", [0, 1])
def test_upsert_keeps_latest_fetch_and_inserts_missing_records_from_older_pull(
    mirrors, which
):
    mirror, _ = mirrors[which]
    assert index_by_key(
        mirror.leads(), "lead_id", "fetched_at", "mailbox", "movements", "category"
    ) == {
        1: (local_datetime("10-13"), "newer", 4, "LEAD PERDIDO"),
        2: (local_datetime("10-09"), None, 1, "SIN CAPACIDAD"),
        3: (local_datetime("10-09"), None, 2, "GANADOS"),
        4: (local_datetime("10-09"), None, 1, "SIN CAPACIDAD"),
        5: (local_datetime("10-09"), "Olga", 1, "SIN CAPACIDAD"),
        6: (local_datetime("10-09"), None, 1, "CAPTURADO"),
        7: (local_datetime("10-12"), None, 1, "SIN CAPACIDAD"),
    }
    steps = index_by_key(mirror.movements().select("lead_id", "step", "stage"), keys=2)
    assert len(steps) == 11
    assert [steps[1, n] for n in (1, 2, 3, 4)] == [
        "Nuevo",
        "Oferta",
        "Otorgado",
        "Lead perdido",
    ]
    assert index_by_key(mirror.warehouse().table("crm_users")) == {
        1: "Olga",
        2: "newer",
    }


def test_only_affected_leads_are_rebuilt_and_replay_rebuilds_none(mirrors):
    _, versions = mirrors[1]
    assert [version.manifest()["rebuilt"] for version in versions] == [
        {"new": 0, "pulled": 2, "catalog": 1, "user": 1},
        {"new": 1, "pulled": 2, "catalog": 0, "user": 1},
        {"new": 0, "pulled": 0, "catalog": 0, "user": 0},
    ]
    assert versions[0].read("quarantine/events").count() == 1


def test_failed_pull_leaves_mirror_unchanged(spark, mirrors, tmp_path, monkeypatch):
    mirror, versions = mirrors[0]
    pages_df = table(
        spark, "crm_pages", [make_api_page(10, "users", [{"id": 2}], fetched="10-14")]
    )
    monkeypatch.setattr(CrmMirror, "_build", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        mirror.apply(pages_df)
    assert mirror.dataset.require().run_id == versions[-1].run_id
    assert index_by_key(mirror.warehouse().table("crm_users"))[2] == "newer"
    with pytest.raises(NoPublishedVersionError):
        CrmMirror(Dataset(spark, tmp_path)).apply(pages_df)
