"""Tests for lead cards, movements and states against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from funnelscope.operators import cards, conversion, history, quality
from funnelscope.operators.state import summarise_history
from funnelscope.plans.model import CrmModel
from funnelscope.session import materialize
from funnelscope.settings import DEFAULT_RULES, BusinessRules
from tests.support import (
    AS_OF,
    CAPTURED,
    CLOSING_OFFER,
    DOCUMENTS,
    LATER,
    LOST,
    NEW,
    OFFER,
    PERIOD,
    WON,
    lead_added_event,
    local_datetime,
    index_by_key,
    make_lead_snapshot,
    field,
    override_row_limits,
    stage_change_event,
    table,
    warehouse,
)

LEAD_SNAPSHOTS = [
    make_lead_snapshot(1, "x", None, "", "x", amount="$1,000", reason="Ley 97"),
    make_lead_snapshot(2, created=None),
    make_lead_snapshot(3),
    make_lead_snapshot(4, stage=LATER),
    make_lead_snapshot(4, stage=OFFER, fetched="09-02"),
    make_lead_snapshot(5, created=None),
    make_lead_snapshot(6, created="09-20"),
    make_lead_snapshot(7, created=None),
    make_lead_snapshot(8, created="09-30"),
]

EVENTS = [
    stage_change_event(1, "09-01 08:00", NEW, OFFER),
    lead_added_event(1, "09-01 08:00", NEW),
    stage_change_event(1, "09-02", OFFER, WON),
    stage_change_event(1, "09-03", WON, (10, 142)),
    stage_change_event(1, "09-04", (10, 142), CLOSING_OFFER),
    stage_change_event(1, "09-29 23:59:59", CLOSING_OFFER, WON),
    stage_change_event(1, "09-30", WON, OFFER),
    stage_change_event(1, "09-30", OFFER, LOST),
    lead_added_event(2, "09-05", None),
    stage_change_event(2, "09-06", OFFER, (20, 142)),
    lead_added_event(2, "09-07", LATER),
    stage_change_event(3, "09-05", DOCUMENTS, (None, 142)),
    stage_change_event(3, "09-06", CAPTURED, (77, 78)),
    stage_change_event(5, "09-05", NEW, OFFER),
    stage_change_event(6, "09-10", NEW, WON),
    stage_change_event(6, None, WON, LOST),
    stage_change_event(99, "09-05", NEW, WON),
]


@pytest.fixture(scope="module")
def crm(spark, tmp_path_factory):
    tables = {"crm_leads": LEAD_SNAPSHOTS * 2, "crm_events": EVENTS[::-1] + EVENTS}
    return CrmModel(
        warehouse(spark, tmp_path_factory.mktemp("journeys"), **tables), AS_OF
    )


@pytest.fixture(scope="module")
def steps(spark, crm):
    with override_row_limits(spark, 3):
        return materialize(crm.journeys().steps(), "steps")


@pytest.fixture(scope="module")
def stored_history(crm):
    return materialize(history.build_history_rows(crm.journeys()), "history")


def test_creation_row_uses_best_available_timestamp_and_stage(steps):
    assert index_by_key(
        steps.where("seq = 0"), "lead_id", "step", "event_ts", "stage"
    ) == {
        1: (1, local_datetime("09-01 08:00"), "Nuevo"),
        2: (1, local_datetime("09-05"), None),
        3: (1, local_datetime("09-01 08:00"), "Documentación"),
        4: (1, local_datetime("09-01 08:00"), "ENERO 2027"),
        6: (2, local_datetime("09-20"), "Nuevo"),
        8: (1, local_datetime("09-30"), "Nuevo"),
    }


def test_stages_are_looked_up_in_their_funnel_first(steps):
    changes_df = steps.where("lead_id IN (2, 3) AND seq > 0").select(
        "lead_id", "seq", "funnel", "stage"
    )
    assert index_by_key(changes_df, keys=2) == {
        (2, 1): ("Cierre", "Archivado"),
        (3, 1): (None, "Leads ganados"),
        (3, 2): ("77", None),
    }


def test_current_state_and_state_at_cutoff(crm):
    columns = ("lead_id", "movements", "category", "first_won_ts", "idle_days")
    current = index_by_key(crm.state(), *columns)
    at_cutoff = index_by_key(crm.state(cutoff=PERIOD.cutoff), *columns)
    assert current[1] == (8, "SIN CAPACIDAD", local_datetime("09-02"), 10.0)
    assert at_cutoff[1] == (6, "GANADOS", local_datetime("09-02"), 0.0)
    assert current[6] == (2, "SIN CAPACIDAD", local_datetime("09-10"), 20.0)
    assert (set(current), set(at_cutoff)) == ({1, 2, 3, 4, 5, 6, 8}, {1, 2, 3, 4, 5, 6})


@pytest.mark.parametrize("cutoff", [None, PERIOD.cutoff, local_datetime("09-12")])
def test_stored_history_summary_matches_event_summary(crm, stored_history, cutoff):
    columns = (
        "lead_id",
        "funnel",
        "stage",
        "last_ts",
        "movements",
        "first_won_ts",
        "tags_text",
    )
    event_summary_df = crm.journeys().summary(cutoff).where("movements > 0")
    history_summary_df = summarise_history(stored_history, DEFAULT_RULES, cutoff).where(
        "movements > 0"
    )
    assert index_by_key(history_summary_df, *columns) == index_by_key(
        event_summary_df, *columns
    )


def test_tags_are_stored_on_one_row_and_preserved_by_cutoff_filter(stored_history):
    def get_tags_by_step(df):
        return index_by_key(df.where("tags_text IS NOT NULL"), "step", "tags_text")

    assert get_tags_by_step(stored_history) == {7: "x, x"}
    assert get_tags_by_step(
        history.get_history_as_of(stored_history, local_datetime("09-03"))
    ) == {4: "x, x"}


@pytest.mark.parametrize("part_size", [2, 100])
def test_routes_and_funnel_moves_are_complete_for_any_part_size(
    steps, monkeypatch, part_size
):
    monkeypatch.setattr(history, "MOVEMENTS_PER_PART", part_size)
    routes = index_by_key(history.build_routes(steps), "lead_id", "route")
    assert routes[5] == "Nuevo → VENTAS: Oferta (05/09/2026 00:00)"
    assert routes[3] == (
        "(sin etapa previa) → VENTAS: Documentación (01/09/2026 08:00)"
        " → Leads ganados (05/09/2026 00:00) → (sin etapa) (06/09/2026 00:00)"
    )
    assert index_by_key(history.funnel_moves(steps))[1] == (
        "VENTAS",
        2,
        "VENTAS → Cierre (04/09/2026 00:00); Cierre → VENTAS (29/09/2026 23:59)",
    )
    single_origin_df = steps.selectExpr("*", "'all' AS origin")
    conversion_df = conversion.milestone_conversion(
        single_origin_df, ["GANADOS", "OFERTA", "GANADOS", "BIMESTRE"]
    )
    assert index_by_key(conversion_df, "level", "leads") == {
        0: 7,
        1: 3,
        2: 1,
        3: 1,
        4: 0,
    }


def test_pivot_orders_columns_and_matches_long_format(steps):
    headings = history.collect_stage_headings(steps)
    move_parts_df = history.funnel_move_parts(steps)
    pivot_df = history.pivot_stages(steps, headings, move_parts_df)
    assert pivot_df.columns[3:6] == [
        "VENTAS - Nuevo",
        "VENTAS - Oferta",
        "VENTAS - Documentación",
    ]
    assert pivot_df.columns.index("VENTAS - Leads ganados") < pivot_df.columns.index(
        "Cierre - oferta"
    )
    pivot_values = {
        (row.lead_id, heading): row[heading]
        for row in pivot_df.collect()
        for heading in pivot_df.columns[3:]
        if row[heading]
    }
    assert pivot_values == index_by_key(
        history.get_first_stage_entries(steps).drop("entries"), keys=2
    )


def test_pivot_rejects_too_many_stages(steps, monkeypatch):
    monkeypatch.setattr(history, "MAX_PIVOT_COLUMNS", 3)
    with pytest.raises(ValueError, match="at most 3 stages"):
        history.collect_stage_headings(steps)


def test_consecutive_won_stages_count_as_one_won_interval(crm):
    reversed_wins_df = quality.find_reversed_wins(crm.journeys())
    assert index_by_key(
        reversed_wins_df, "lead_id", "won_spells", "reversed_to", "seconds_won"
    ) == {
        1: (2, "Oferta", 2 * 86_400 + 1),
        3: (1, None, 86_400),
        6: (1, "Nuevo", 10 * 86_400),
    }


def test_decode_cards_uses_last_field_entry_and_includes_extra_fields(spark):
    rules = BusinessRules(
        extra_fields={"fee": "Comisión", "term": "Plazo"}, extra_money_columns=("fee",)
    )
    fields = [
        field("estátus  de negocio"),
        field("COMISION", '"$1,5"'),
        None,
        field(None, "1"),
    ]
    snapshots_df = table(
        spark,
        "crm_leads",
        [make_lead_snapshot(1, ruling="2026-9-3", amount="mil", fields=fields)],
    )
    decoded = cards.decode_cards(snapshots_df, rules).first()
    assert (decoded.business_status, decoded.fee, decoded.term) == (
        None,
        Decimal(15),
        None,
    )
    assert (decoded.amount_raw, decoded.amount) == ("mil", None)
    assert decoded.ruling_date == date(2026, 9, 3)


def test_reverting_to_earlier_value_creates_new_card_version(spark, crm):
    amounts = {
        "09-01": None,
        "09-02": None,
        "09-03": "5",
        "09-04": "5.00",
        "09-05": None,
    }
    snapshots = [
        make_lead_snapshot(1, fetched=day, amount=amount)
        for day, amount in amounts.items()
    ]
    duplicated_df = table(spark, "crm_leads", snapshots[::-1] * 2)
    users_df = crm.warehouse.table("crm_users")
    with override_row_limits(spark, 1):
        versions_df = cards.build_card_versions(duplicated_df, users_df, DEFAULT_RULES)
    assert index_by_key(
        versions_df, "version_no", "valid_from", "valid_to", "amount"
    ) == {
        1: (local_datetime("09-01"), local_datetime("09-03"), None),
        2: (local_datetime("09-03"), local_datetime("09-05"), Decimal(5)),
        3: (local_datetime("09-05"), None, None),
    }
