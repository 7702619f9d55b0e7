"""Tests for reports on a six-lead dataset, with hand-calculated expected values."""

from datetime import date
from functools import partial

import pytest

from funnelscope.operators import history
from funnelscope.queries import analytics, crm, journeys, quality, reports
from funnelscope.session import run_concurrently
from tests.support import (
    ANA,
    CLOSING_OFFER,
    LOST,
    NEW,
    OFFER,
    RENE,
    WON,
    lead_added_event,
    assert_same_rows,
    local_datetime,
    index_by_key,
    make_lead_snapshot,
    make_intake_rows,
    stage_change_event,
    warehouse,
)

# All CRM leads but one were created on 1 September at 08:00; every intake date is 2 September.
TABLES = {
    "sheet_rows": make_intake_rows(*range(11, 17)),
    "crm_leads": [
        make_lead_snapshot(11, ANA, stage=WON, amount="100"),
        make_lead_snapshot(12, ANA, amount="50"),
        make_lead_snapshot(13, RENE, stage=LOST, reason="Tasa | Ley 97"),
        make_lead_snapshot(14, "rene nunez", ruling="30/09/2026"),
        make_lead_snapshot(15, created=None, status=None),
    ],
    "crm_events": [
        stage_change_event(11, "09-03 08:00", NEW, CLOSING_OFFER),
        stage_change_event(11, "09-05 08:00", CLOSING_OFFER, WON),
        stage_change_event(12, "09-30 00:28:48", NEW, WON),
        lead_added_event(13, "09-01 08:00", NEW),
        stage_change_event(13, "09-04 08:00", OFFER, LOST),
    ],
}

september = partial(date, 2026, 9)
TITLE = "SEPTIEMBRE 2026 — REPORTE GENERAL DE EFECTIVIDAD — corte 05/09/2026"
TWO_DAYS_SECONDS = 172_800

# Maps each query to ((row count, key column count), some or all of its expected rows).
EXPECTED = {
    # Ana's leads have been idle for 34.67 and 9.98 days. Their mean, 22.325, rounds half to even.
    reports.category_summary: (
        (18, 2),
        [
            (ANA, "GANADOS", 2, 1, 22.32),
            (ANA, "OFERTA", 0, 0, None),
            (ANA, "TOTAL", 2, 1, 22.32),
        ],
    ),
    quality.cohort_summary: (
        (2, 1),
        [
            (origin, 6, september(2), september(2), 3, 7, 3)
            for origin in ("DESK", "TOTAL")
        ],
    ),
    quality.missing_history: (
        (2, 1),
        [(15, "DESK", "no_movements"), (16, "DESK", "no_card")],
    ),
    quality.leads_to_review: (
        (3, 1),
        [
            (14, "DESK", 1, "dictamen_posterior"),
            (15, "DESK", 3, "dictamen_sin_estatus, sin_asesor, sin_estatus"),
            (16, "DESK", 1, "no_encontrados"),
        ],
    ),
    quality.history_consistency: (
        (2, 1),
        [(12, 0, None, False, False, True), (13, 1, 2, False, False, False)],
    ),
    crm.stage_catalog: (
        (10, 1),
        [
            (1, 10, 1, "Nuevo", 1, "VENTAS", 1),
            (10, 20, 142, "Archivado", 142, "Cierre", 2),
        ],
    ),
    crm.fold_tags: ((2, 1), [("ana sol", 2, 1, ANA), ("rene nunez", 2, 2, RENE)]),
    reports.report_keys: (
        (2, 2),
        [(ANA, september(5), 1, "ana_sol", "septiembre/05", TITLE)],
    ),
    reports.sales_calendar: (
        (58, 2),
        [
            (ANA, september(5), 1, 100, 100, 1),
            (ANA, september(11), 0, 0, 100, 1),
            (ANA, september(12), 0, 0, 100, 0),
        ],
    ),
    reports.live_cutoff_drift: (
        (1, 2),
        [(ANA, 12, "moved", "SIN CAPACIDAD", "GANADOS")],
    ),
    reports.loss_reasons: (
        (2, 2),
        [(RENE, "ley 97", 1, 1, 1, 1), (RENE, "tasa", 1, 1, 1, 2)],
    ),
    reports.effectiveness_by_segment: (
        (12, 3),
        [
            ("TOTAL", "TOTAL", "TOTAL", 2, 2, 3, 1, 2 / 3, 150),
            (RENE, "DESK", "nuevo", 0, 0, 1, 0, 0, 0),
        ],
    ),
    reports.effectiveness_daily_backfill: (
        (58, 2),
        [
            (september(4), ANA, 1, 0, 1, 2, 0, 0),
            (september(5), ANA, 1, 1, 1, 2, 1, 0.5),
        ],
    ),
    analytics.stage_transitions: (
        (4, 2),
        [
            (
                "VENTAS: Nuevo",
                "Cierre: oferta",
                1,
                1,
                1 / 3,
                TWO_DAYS_SECONDS,
                TWO_DAYS_SECONDS,
                TWO_DAYS_SECONDS,
            )
        ],
    ),
    # One row per day that a stage has any leads: 29 new, 2 offer, 25 won and 26 lost.
    analytics.stage_occupancy_daily: (
        (82, 2),
        [(september(7), "VENTAS: Nuevo", 2, 0), (september(8), "VENTAS: Nuevo", 2, 2)],
    ),
    analytics.intake_week_conversion: (
        (29, 3),
        [
            ("DESK", date(2026, 8, 31), age, 3, won, won / 3)
            for won, age in enumerate((2, 3, 28))
        ],
    ),
    analytics.time_to_win_survival: (
        (3, 2),
        [
            ("DESK", 4, 3, 1, 0, 2 / 3),
            ("DESK", 28, 2, 1, 0, 1 / 3),
            ("DESK", 38, 1, 0, 1, 1 / 3),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return warehouse(spark, tmp_path_factory.mktemp("example"), **TABLES).folder.uri


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def collect_rows(query):
        return query(spark, data_dir).collect()

    return dict(
        zip(
            EXPECTED,
            run_concurrently(
                spark, *(partial(collect_rows, query) for query in EXPECTED)
            ),
        )
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(results, query):
    (row_count, key_count), expected_rows = EXPECTED[query]
    keys = {row[:key_count] for row in expected_rows}
    assert len(results[query]) == row_count
    assert_same_rows(
        (row for row in results[query] if row[:key_count] in keys), expected_rows
    )


def test_tag_search_ignores_case_accents_and_cohort_membership(spark, data_dir):
    matches_df = journeys.tag_search(spark, data_dir, "Rene Núñez").select(
        "lead_id", "step", "stage"
    )
    assert index_by_key(matches_df, keys=2) == {
        (13, 1): "Nuevo",
        (13, 2): "Lead perdido",
        (14, 1): "Nuevo",
    }


def test_published_pivot_includes_changes_from_all_parts(spark, data_dir, monkeypatch):
    monkeypatch.setattr(history, "MOVEMENTS_PER_PART", 2)
    assert journeys.stage_pivot(spark, data_dir).where(
        "lead_id = 11"
    ).first().asDict() == {
        "lead_id": 11,
        "current_funnel": "VENTAS",
        "changes_text": "VENTAS → Cierre (03/09/2026 08:00); Cierre → VENTAS (05/09/2026 08:00)",
        "VENTAS - Nuevo": local_datetime("09-01 08:00"),
        "VENTAS - Otorgado": local_datetime("09-05 08:00"),
        "VENTAS - Lead perdido": None,
        "Cierre - oferta": local_datetime("09-03 08:00"),
    }
