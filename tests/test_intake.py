"""Tests for the intake pipeline, from raw sheets to the published cohort."""

from datetime import date

import pytest

from funnelscope.operators import intake, sheets
from funnelscope.plans.cohort import (
    COHORT,
    CohortCoverage,
    get_cohort_coverage,
    describe_cohort,
    load_cohort,
    stage_cohort,
    stage_cohort_upsert,
)
from funnelscope.settings import Period, SettingsError
from funnelscope.sources.store import Dataset
from tests.support import (
    BOT,
    BOT_HEADER,
    DESK,
    DESK_HEADER,
    PERIOD,
    local_datetime,
    index_by_key,
    sheet,
    table,
)

SOURCES = [DESK, BOT]

SHEET_ROWS = [
    *sheet(
        1,
        "DESK",
        [None, ""],
        ["$0.30", " FECHA", "léad", "Lead", "estatus", " "],
        [5, "1/9/2026", 10.0, 99, " NUEVO"],
        [6, "29/9/2026 23:59", " 11 ", 99, "nuevo"],
        [7, "30/9/2026", 12, 99, "Nuevo"],
        [8, "2/9/2026", 1.0, 99, "Nuevo"],
        [],
        [9, "2/9/2026", 13, 99, "Baja"],
        [10, "pronto", 14, 99, "Nuevo"],
        [None, 46266, "sin lead", 99, "Nuevo"],
    ),
    *sheet(
        2,
        "BOT",
        BOT_HEADER,
        [10, "Nuevo", "1/9/2026", "3/9/2026"],
        [11, "Nuevo", "20/8/2026", "3/9/2026"],
        [20, "Nuevo", "4/9/2026", "ayer"],
        [21, "Nuevo", None, "5/9/2026"],
        [21, "Nuevo", "9/9/2026", "9/9/2026"],
        [22, "Nuevo", None, "5/9/2026"],
    ),
    *sheet(3, "DESK", ["Lead", "Estatus"], [30, "Nuevo"]),
    *sheet(4, "DESK", [None]),
    *sheet(5, "FAX", DESK_HEADER, [50, "Nuevo", "1/9/2026"]),
]


@pytest.fixture(scope="module")
def sheet_rows(spark):
    return table(spark, "sheet_rows", SHEET_ROWS)


@pytest.fixture(scope="module")
def published(spark, sheet_rows, tmp_path_factory):
    dataset = Dataset(spark, tmp_path_factory.mktemp("cohort"))
    return stage_cohort(sheet_rows, SOURCES, PERIOD, dataset).publish()


def _publish_cohort(spark, output_dir, rows, period=PERIOD):
    sheet_rows = table(spark, "sheet_rows", rows)
    dataset = Dataset(spark, output_dir)
    return stage_cohort(sheet_rows, SOURCES, period, dataset, details=False).publish()


def test_rows_are_padded_or_truncated_to_header_width(spark):
    sheet_df = table(
        spark,
        "sheet_rows",
        sheet(1, "DESK", [], ["a", None, "a", " "], [" "], [1, "", 3, 4]),
    )
    cells_df = sheets.explode_cells(sheet_df, sheets.describe_sheets(sheet_df)).drop(
        "file_id"
    )
    assert index_by_key(cells_df, keys=2) == {
        (3, 1): ("a", "text", " "),
        (3, 2): ("", None, None),
        (3, 3): ("a", None, None),
        (4, 1): ("a", "number", "1"),
        (4, 2): ("", None, None),
        (4, 3): ("a", "number", "3"),
    }


def test_deduplication_keeps_earliest_intake_and_breaks_ties_by_source_order(published):
    assert index_by_key(load_cohort(published), "lead_id", "intake_ts", "origin") == {
        10: (local_datetime("09-01"), "DESK"),
        11: (local_datetime("08-20"), "BOT"),
        20: (local_datetime("09-04"), "BOT"),
        21: (local_datetime("09-09"), "BOT"),
        22: (None, "BOT"),
    }


def test_invalid_sheets_are_quarantined_with_reason(published):
    assert index_by_key(
        published.read("quarantine/sheets"), "file_id", "verdict", "first_missing"
    ) == {
        3: ("missing_column", "Fecha"),
        4: ("empty", None),
        5: ("unknown_origin", None),
    }


def test_filter_counts_reconcile(published):
    counts = index_by_key(published.read("filter_counts"))
    assert counts == {"DESK": (7, 6, 5, 3, 0, 1), "BOT": (6, 6, 6, 6, 1, 0)}


def test_extract_has_configured_columns_and_ranks_rows_within_day(published):
    extract_df = published.read("extracts/desk").select(
        "row_no", "day_place", "Lead", "`$0.30`"
    )
    assert index_by_key(extract_df) == {
        3: (1, "10.0", "5"),
        10: (2, "sin lead", None),
        4: (1, " 11 ", "6"),
    }


def test_date_warnings_list_first_rows_across_blocks(spark):
    rows = sheet(1, "DESK", DESK_HEADER, *[[7, "Nuevo", "?"]] * 5)
    sparse_df = table(
        spark, "sheet_rows", [{**row, "row_no": row["row_no"] * 50_000} for row in rows]
    )
    parsed_df = intake.parse_intake_rows(
        sparse_df, intake.validate_sheets(sparse_df, SOURCES), SOURCES, PERIOD
    )
    warnings_df = intake.summarise_date_warnings(parsed_df, examples=3)
    assert index_by_key(warnings_df, "row_count", "examples") == {
        5: "100000, 150000, 200000..."
    }
    assert index_by_key(intake.filter_counts(parsed_df, SOURCES))["BOT"] == (0,) * 6


def test_open_ended_period_has_no_end_date(spark, tmp_path):
    version = _publish_cohort(spark, tmp_path, SHEET_ROWS, Period(date(2026, 9, 29)))
    assert set(index_by_key(load_cohort(version))) == {11, 12}
    assert get_cohort_coverage(version) == CohortCoverage(
        "manifest", date(2026, 9, 29), None
    )


def test_upsert_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    intake_dates = {10: "1/9/2026", 20: "4/9/2026", 22: "28/9/2026", 40: "5/9/2026"}
    new_rows = sheet(
        9,
        "DESK",
        DESK_HEADER,
        *([lead_id, "Nuevo", day] for lead_id, day in intake_dates.items()),
    )
    dataset = _publish_cohort(spark, tmp_path / "merged", SHEET_ROWS).dataset
    merged_df, rerun_df = (
        load_cohort(
            stage_cohort_upsert(
                table(spark, "sheet_rows", new_rows), SOURCES, dataset
            ).publish()
        )
        for _ in range(2)
    )
    actions = index_by_key(merged_df.where("action != 'kept'"), "lead_id", "action")
    assert actions == {20: "updated", 22: "updated", 40: "inserted"}
    expected = index_by_key(
        load_cohort(_publish_cohort(spark, tmp_path / "whole", SHEET_ROWS + new_rows))
    )
    assert (
        index_by_key(merged_df.drop("action"))
        == index_by_key(rerun_df.drop("action"))
        == expected
    )
    assert dataset.require().manifest()["leads"] == 6


def test_manifest_is_invalidated_when_data_is_overwritten(
    spark, tmp_path, published, caplog
):
    version = _publish_cohort(spark, tmp_path, SHEET_ROWS)
    assert tuple(describe_cohort(version).first()) == (
        "manifest",
        PERIOD.start,
        PERIOD.end,
        5,
    )

    load_cohort(published).write.mode("overwrite").parquet(version.path(COHORT).uri)
    date_range = (date(2026, 8, 20), date(2026, 9, 9))
    assert tuple(describe_cohort(version).first()) == ("data", *date_range, 5)

    undated_df = load_cohort(published).where("intake_ts IS NULL")
    undated_df.write.mode("overwrite").parquet(version.path(COHORT).uri)
    with pytest.raises(SettingsError):
        assert get_cohort_coverage(version).period
    assert "no intake date" in caplog.text
