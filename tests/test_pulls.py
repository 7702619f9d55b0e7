"""Tests for parsing CRM API pages and merging them into stored tables."""

import json
from decimal import Decimal

from funnelscope.plans import package, pulls
from funnelscope.plans.cohort import stage_cohort
from funnelscope.plans.history import load_history
from funnelscope.plans.model import CrmModel
from funnelscope.plans.outputs import Outputs
from funnelscope.plans.period import refresh_reports
from funnelscope.plans.reports import ReportSettings
from funnelscope.queries.jobs import refresh_reports_from_pull
from funnelscope.queries.pulls import catalog_refresh, mailbox_refresh
from funnelscope.sources.pages import Pull
from funnelscope.sources.pulled import store_pull, with_pulls
from funnelscope.sources.store import Dataset
from tests.support import (
    ANA,
    LOST,
    NEW,
    OFFER,
    OLGA,
    PERIOD,
    RENE,
    WON,
    local_datetime,
    index_by_key,
    make_lead_snapshot,
    event_item,
    funnel_items,
    make_intake_rows,
    lead_item,
    stage_change_event,
    make_api_page,
    table,
    warehouse,
)


def test_validate_pages_classifies_pages_and_quarantines_invalid_ones(spark, tmp_path):
    valid_body = '{"_links":{"next":{}},"_embedded":{"events":[1,null]}}'
    # Synthetic responses, including intentionally malformed ones.
    pages = [
        make_api_page(1, "events", valid_body),
        make_api_page(
            2, "events", '{"_links":{"next":null},"_embedded":{"x":1,"events":[]}}'
        ),
        make_api_page(3, "events", "", status=204),
        make_api_page(4, "events", valid_body, status=None),
        make_api_page(5, "events", valid_body[:-1]),
        make_api_page(6, "events", valid_body + valid_body),
        make_api_page(7, "events", f"[{valid_body}]"),
        make_api_page(8, "leads", valid_body),
        make_api_page(9, "events", '{"_embedded":{"events":"[]","Events":[]}}'),
    ]
    version = pulls.validate_pages(
        table(spark, "crm_pages", pages), Dataset(spark, tmp_path)
    )
    results = index_by_key(version.read(pulls.VERDICTS).drop("entity"))
    assert (results.pop(1), results.pop(2)) == (("ok", 2, True), ("ok", 0, False))
    other_statuses = ["no_content", "failed", *["malformed"] * 3, *["no_list"] * 2]
    assert results == {
        page_id: (status, None, False)
        for page_id, status in enumerate(other_statuses, 3)
    }
    quarantined = index_by_key(version.read("quarantine/pages"), "page_id", "body")
    assert quarantined == {page["page_id"]: page["body"] for page in pages[3:]}


def test_event_deduplication_keeps_last_values_and_first_position(spark, tmp_path):
    existing_event = stage_change_event(1, "09-02", NEW, OFFER)
    new_event = stage_change_event(1, "09-03", OFFER, WON)
    unwrapped_value = {"lead_status": {"id": 6, "pipeline_id": 10}}
    undated_item = event_item(new_event, created_at=None)
    pages = [
        make_api_page(
            2,
            "events",
            [event_item(existing_event), 5, event_item(new_event), undated_item],
        ),
        make_api_page(
            1,
            "events",
            [event_item(new_event, value_after=unwrapped_value, entity_id=None), {}],
            fetched="10-13",
        ),
    ]
    version = pulls.ingest_event_pages(
        table(spark, "crm_pages", pages),
        table(spark, "crm_events", [existing_event] * 2),
        Dataset(spark, tmp_path),
    )
    columns = (
        "event_id",
        "lead_id",
        "to_status_id",
        "page_id",
        "item_no",
        "copies",
        "is_new",
    )
    assert index_by_key(version.read(pulls.EVENTS), *columns) == {
        existing_event["event_id"]: (1, 2, 2, 1, 1, False),
        new_event["event_id"]: (None, 6, 2, 3, 2, True),
    }
    rejected_df = version.read("quarantine/events").select(
        "page_id", "item_no", "lacks"
    )
    assert index_by_key(rejected_df, keys=2) == {
        (2, 2): "id",
        (2, 4): "created_at",
        (1, 2): "id",
    }


def test_parses_users_and_funnels_from_pages(spark, tmp_path):
    stages = {"statuses": [{"id": 1, "name": "Nuevo", "sort": 10}]}
    pages = [
        make_api_page(
            1, "users", [{"id": 1, "name": "old"}, {"id": 2}, {"id": 1, "name": "new"}]
        ),
        make_api_page(
            2,
            "pipelines",
            [{"id": 9, "name": "B", "_embedded": stages}, {"id": 8, "name": "A"}],
        ),
    ]
    pull = Pull.land(table(spark, "crm_pages", pages), Dataset(spark, tmp_path).draft())
    assert index_by_key(pull.users(), "user_id", "user_name") == {1: "new", 2: None}
    assert index_by_key(pull.funnels()) == {
        9: (1, "B", [(1, "Nuevo", 10)]),
        8: (2, "A", []),
    }
    assert pull.events().isEmpty()


def test_merge_keeps_entire_latest_lead_snapshot(spark, tmp_path):
    snapshots = [
        make_lead_snapshot(1, "old"),
        make_lead_snapshot(2, "newer", fetched="10-13"),
        make_lead_snapshot(3, "tie", fetched="10-12"),
    ]
    crm = CrmModel(warehouse(spark, tmp_path, crm_leads=snapshots))
    body = """{"_embedded": {"leads": [{"id": 4, "custom_fields_values": [
        {"field_name": "Monto otorgado", "values": [{"value": 15000000.50}]},
        {"field_name": "Fecha dictamen", "field_type": "date", "values": [{"value": "17"}, {}]},
        {"field_name": "Motivo lead perdido", "values": [{"value": "{\\"value\\": 1}"}]}]}]}}"""
    duplicate_items = [lead_item(3, stage=WON), lead_item(3, stage=LOST)]
    items = [lead_item(1), lead_item(2), *duplicate_items, {"name": "no id"}]
    pages_df = table(
        spark,
        "crm_pages",
        [make_api_page(1, "leads", items), make_api_page(2, "leads", body)],
    )
    snapshot_table = pulls.CardTable(Dataset(spark, tmp_path / "cards"))
    snapshot_table.create(crm.cards)
    snapshot_table.merge(
        pages_df, crm.warehouse.table("crm_users"), crm.warehouse.rules
    )
    merged_df = snapshot_table.read()
    assert index_by_key(merged_df, "lead_id", "action", "tags_text", "status_id") == {
        1: ("replaced", None, NEW[1]),
        2: ("kept", "newer", NEW[1]),
        3: ("replaced", None, LOST[1]),
        4: ("inserted", None, None),
    }
    fields = index_by_key(
        merged_df, "lead_id", "amount_raw", "amount", "ruling_raw", "loss_reason"
    )
    assert fields[4] == ("15000000.50", Decimal("15000000.50"), "17", '{"value": 1}')
    snapshot_table.merge(
        pages_df, crm.warehouse.table("crm_users"), crm.warehouse.rules
    )
    assert index_by_key(snapshot_table.read()) == index_by_key(merged_df)


def test_incremental_refreshes_accumulate_and_rebuild_only_affected_leads(
    spark, tmp_path
):
    existing_event = stage_change_event(1, "09-05", NEW, OFFER)
    tables = {
        "crm_leads": [
            make_lead_snapshot(1),
            make_lead_snapshot(2),
            make_lead_snapshot(3),
        ],
        "crm_events": [existing_event],
    }
    crm = CrmModel(warehouse(spark, tmp_path, **tables))
    movement_table = pulls.MovementTable(
        Dataset(spark, tmp_path / "movements"),
        crm.cards,
        crm.events,
        crm.warehouse.catalog,
    )
    movement_table.create()

    same_timestamp_item = event_item(stage_change_event(1, "09-05", OFFER, WON))
    first_pull = [
        make_api_page(7, "events", [same_timestamp_item, event_item(existing_event)]),
        make_api_page(8, "leads", [lead_item(3, None)]),
    ]
    assert (
        movement_table.refresh(table(spark, "crm_pages", first_pull)).manifest()[
            "rebuilt_leads"
        ]
        == 2
    )
    second_pull = [
        make_api_page(
            1,
            "events",
            [
                event_item(stage_change_event(1, "09-05", WON, LOST)),
                same_timestamp_item,
            ],
        )
    ]
    assert (
        movement_table.refresh(table(spark, "crm_pages", second_pull)).manifest()[
            "rebuilt_leads"
        ]
        == 1
    )

    assert index_by_key(
        movement_table.read().select("lead_id", "step", "event_ts", "stage"), keys=2
    ) == {
        (1, 1): (local_datetime("09-01 08:00"), "Nuevo"),
        (1, 2): (local_datetime("09-05"), "Oferta"),
        (1, 3): (local_datetime("09-05"), "Otorgado"),
        (1, 4): (local_datetime("09-05"), "Lead perdido"),
        (2, 1): (local_datetime("09-01 08:00"), "Nuevo"),
    }


def test_large_page_is_parsed_without_truncation(spark, tmp_path):
    names = {user_id: f"Ñandú 🔥 {user_id} " * 40 for user_id in range(3_000)}
    users = [{"id": user_id, "name": name} for user_id, name in names.items()]
    body = json.dumps({"_embedded": {"users": users}}, ensure_ascii=False)
    pages_df = table(spark, "crm_pages", [make_api_page(1, "users", body)])
    users_df = Pull.land(pages_df, Dataset(spark, tmp_path).draft()).users()
    assert index_by_key(users_df, "user_id", "user_name") == names


def test_pulled_win_stage_and_user_update_effectiveness_report(spark, tmp_path):
    existing_event = stage_change_event(11, "09-05", NEW, OFFER)
    snapshots = [
        make_lead_snapshot(11, ANA),
        make_lead_snapshot(12, ANA, stage=(10, 8)),
        make_lead_snapshot(13, OLGA, RENE, user=1),
    ]
    source = warehouse(
        spark,
        tmp_path,
        sheet_rows=make_intake_rows(11, 12, 13),
        crm_leads=snapshots,
        crm_events=[existing_event],
    )
    outputs = Outputs(spark, tmp_path / "out")
    stage_cohort(
        source.table("sheet_rows"), source.intake_sources, PERIOD, outputs.cohort
    ).publish()

    stages = [
        {"id": 2, "name": "Oferta"},
        *({"id": status_id, "name": "Otorgado"} for status_id in (5, 8)),
    ]
    pages = [
        make_api_page(
            1,
            "events",
            [
                event_item(stage_change_event(11, "09-05", OFFER, WON)),
                event_item(existing_event),
            ],
        ),
        make_api_page(
            2,
            "pipelines",
            [{"id": 10, "name": "Comercial", "_embedded": {"statuses": stages}}],
        ),
        make_api_page(3, "users", [{"id": 1, "name": "René"}]),
    ]
    settings = ReportSettings("todos_", ["Préstamo"])
    refresh_reports(source, outputs, table(spark, "crm_pages", pages), settings)

    ranking_df = (
        outputs.package(PERIOD.end, "todos_").require().read(package.EFFECTIVENESS)
    )
    counts = index_by_key(ranking_df, "advisor", "won", "assigned")
    assert counts == {ANA: (2, 2), RENE: (0, 1), "TOTAL": (2, 3)}
    history_df = load_history(outputs.history.require()).where("lead_id = 11")
    assert index_by_key(history_df, "step", "stage") == {
        1: None,
        2: "Oferta",
        3: "Otorgado",
    }


def test_store_pull_is_incremental_and_idempotent(spark, tmp_path):
    snapshots = [
        make_lead_snapshot(1, fetched="10-12"),
        make_lead_snapshot(2, fetched="10-13", user=2),
    ]
    source = warehouse(spark, tmp_path, crm_leads=snapshots)
    dataset = Dataset(spark, tmp_path / "pulls")
    store_pull(table(spark, "crm_pages", [make_api_page(1, "users", [{}])]), dataset)
    assert with_pulls(source, dataset).table("crm_users").count() == 3

    first_pull = [
        make_api_page(
            2, "events", [event_item(stage_change_event(1, "09-05", NEW, WON))]
        ),
        make_api_page(
            3,
            "leads",
            [lead_item(1, stage=WON, responsible_user_id=1), lead_item(2, stage=WON)],
        ),
        make_api_page(
            4, "users", [{"id": 1, "name": "older"}, {"id": 2, "name": "only here"}]
        ),
        make_api_page(5, "pipelines", funnel_items({NEW: "Older"})),
    ]
    second_pull = [
        make_api_page(
            6,
            "events",
            [event_item(stage_change_event(1, "09-05", WON, LOST))],
            fetched="10-14",
        ),
        make_api_page(7, "users", [{"id": 1, "name": "newer"}], fetched="10-14"),
        make_api_page(8, "pipelines", funnel_items({NEW: "Newer"}), fetched="10-14"),
    ]
    for pages in (first_pull, second_pull, first_pull):
        store_pull(table(spark, "crm_pages", pages), dataset)

    crm = CrmModel(with_pulls(source, dataset))
    assert index_by_key(
        crm.state(), "lead_id", "status_id", "stage", "movements", "mailbox"
    ) == {
        1: (WON[1], "Lead perdido", 3, "newer"),
        2: (NEW[1], "Newer", 1, "only here"),
    }


def test_catalog_refresh_detects_renamed_removed_and_added_stages(spark, tmp_path):
    changes = {OFFER: "Otorgado", LOST: None, (20, 22): "Capturado"}
    pages = [
        make_api_page(2, "pipelines", funnel_items({NEW: "Outdated"}), fetched="10-11"),
        make_api_page(1, "pipelines", funnel_items(changes)),
        make_api_page(3, "pipelines", [], status=500, fetched="10-13"),
    ]
    snapshots = [
        make_lead_snapshot(1, stage=OFFER),
        make_lead_snapshot(2, stage=OFFER),
        make_lead_snapshot(3, stage=LOST),
    ]
    source = warehouse(spark, tmp_path, crm_leads=snapshots, crm_catalog_pages=pages)
    diff_df = catalog_refresh(spark, source.folder.uri).where("change != 'kept'")
    assert index_by_key(
        diff_df, "status_id", "change", "old_category", "category", "leads"
    ) == {
        2: ("renamed", "OFERTA", "GANADOS", 2),
        6: ("removed", "LEAD PERDIDO", None, 1),
        22: ("added", None, "CAPTURADO", 0),
    }


def test_pulled_users_update_mailboxes_of_leads_outside_the_pull(spark, tmp_path):
    users = [
        {"id": 1, "name": "Olga Paz"},
        {"id": 2, "name": "SOL"},
        {"id": 4, "name": "René"},
    ]
    source = warehouse(
        spark,
        tmp_path,
        crm_leads=[
            *(make_lead_snapshot(lead_id, user=lead_id) for lead_id in (1, 2, 3)),
            make_lead_snapshot(4, user=1),
            make_lead_snapshot(5),
        ],
        crm_pages=[make_api_page(1, "leads", [lead_item(4, responsible_user_id=4)])],
        crm_catalog_pages=[make_api_page(1, "users", users)],
    )
    assert index_by_key(mailbox_refresh(spark, source.folder.uri).drop("user_id")) == {
        1: ("Olga Paz", "Olga", True),
        2: ("SOL", "SOL", False),
        3: (None, " ", True),
        4: ("René", None, True),
        5: (None, None, False),
    }


def test_incomplete_leads_are_requested_again_in_batches_of_ten(spark, tmp_path):
    matched_event, missing_event, unrelated_event = (
        stage_change_event(lead_id, "09-02", NEW, OFFER) for lead_id in (1, 2, 3)
    )
    events = [
        matched_event,
        stage_change_event(1, "10-09 23:59:59", OFFER, WON),
        stage_change_event(1, "10-10", WON, LOST),
    ]
    events += [
        stage_change_event(lead_id, "10-11", NEW, WON) for lead_id in range(10, 20)
    ]
    pages = [
        make_api_page(1, "events", list(map(event_item, events))),
        make_api_page(2, "leads", [lead_item(1), lead_item(2)]),
    ]
    feed_df = table(
        spark,
        "crm_events",
        [matched_event, matched_event, missing_event, unrelated_event],
    )
    version = pulls.reconcile_pull(
        table(spark, "crm_pages", pages),
        feed_df,
        local_datetime("10-10"),
        Dataset(spark, tmp_path),
    )
    results = index_by_key(version.read(pulls.RECONCILIATION))
    assert (results[1], results[2]) == ((True, 1, 0, 1, 1, None), (True, 0, 1, 0, 0, 1))
    assert index_by_key(version.read(pulls.REQUESTS)) == {
        1: [2, *range(10, 19)],
        2: [19],
    }
