"""Tests that history bucketing, indexing and incremental refresh save work and preserve results."""

import os
from contextlib import contextmanager
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from funnelscope.operators import history as history_operators
from funnelscope.plans import package
from funnelscope.plans.cohort import stage_cohort, stage_cohort_upsert
from funnelscope.plans.history import PIVOT, stage_history
from funnelscope.plans.model import CrmModel
from funnelscope.plans.outputs import Outputs
from funnelscope.plans.reports import CUTOFF, ReportSettings, stage_reports
from funnelscope.session import run_concurrently
from funnelscope.sources import buckets
from funnelscope.sources.audit_files import AuditFiles
from funnelscope.sources.buckets import BucketedTable, Layout, bucket_count
from funnelscope.sources.histories import HISTORY, StoredHistory
from funnelscope.sources.pulled import store_pull
from funnelscope.sources.store import Dataset, InvalidTableError
from funnelscope.sources.warehouse import FileFingerprint, Warehouse
from tests.support import (
    ANA,
    CAPTURED,
    CLOSING_OFFER,
    DOCUMENTS,
    LOST,
    NEW,
    OFFER,
    OLGA,
    PERIOD,
    RENE,
    WON,
    arrow_table,
    assert_same_rows,
    index_by_key,
    make_lead_snapshot,
    event_item,
    funnel_items,
    override_row_limits,
    make_intake_rows,
    lead_item,
    stage_change_event,
    operators_above,
    make_api_page,
    plan_text,
    table,
    tagged,
    warehouse,
)

LEAD_SNAPSHOTS = [
    make_lead_snapshot(11, ANA),
    make_lead_snapshot(12, ANA, status="Traspaso"),
    make_lead_snapshot(13, OLGA, RENE, user=1),
    make_lead_snapshot(14, ANA, user=2),
    make_lead_snapshot(15, ANA, stage=(10, 8)),
    make_lead_snapshot(16, ANA, ruling=None),
    make_lead_snapshot(17, OLGA, RENE),
    make_lead_snapshot(18, ANA, stage=CAPTURED),
    make_lead_snapshot(20, ANA, ruling="30/09/2026"),
    make_lead_snapshot(21, OLGA),
]
# Lead 11 is the skewed key: its 25 steps span seven parts.
EVENTS = [
    *(
        stage_change_event(11, f"09-{day:02d}", NEW, [OFFER, CLOSING_OFFER][day % 2])
        for day in range(7, 31)
    ),
    stage_change_event(14, "09-05", CAPTURED, WON),
    stage_change_event(18, "09-05", NEW, LOST),
]
PULL_PAGES = [
    make_api_page(1, "events", [event_item(stage_change_event(12, "09-06", NEW, WON))]),
    make_api_page(2, "events", [event_item(tagged(17, "09-03", RENE))]),
    make_api_page(
        3, "leads", [lead_item(16, created=None), lead_item(19), lead_item(77)]
    ),
    make_api_page(4, "users", [{"id": 1, "name": "René"}, {"id": 2, "name": "SOL"}]),
    make_api_page(
        5,
        "pipelines",
        funnel_items({CAPTURED: None, (10, 8): "Otorgado", DOCUMENTS: "Unused"}),
    ),
]


@contextmanager
def capture_write_plans():
    """Capture the physical plan of every DataFrame written within the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        plans.append(plan_text(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", recording_init)
        yield plans


def is_history_scan(line):
    return "FileScan" in line and "step#" in line and "segment#" in line


def shuffles_before_aggregation(path):
    """Return whether rows reach an exchange before any aggregation reduces them."""
    operators = [name for name in path if name.endswith(("Exchange", "Aggregate"))]
    return bool(operators) and operators[0].endswith("Exchange")


def rebuilt_lead_ids(staged):
    version_by_lead = index_by_key(
        StoredHistory(staged.version).index(), "lead_id", "built_in"
    )
    return sorted(
        lead_id
        for lead_id, number in version_by_lead.items()
        if number == staged.version.number
    )


def assert_same_history(refreshed, full_rebuild):
    refresh_counts = {name: refreshed.facts[name] for name in ("rebuilt", "renamed")}
    assert refreshed.facts == full_rebuild.facts | refresh_counts
    for read in (
        lambda version: version.read(HISTORY),
        lambda version: version.read(PIVOT),
        lambda version: StoredHistory(version).index().drop("built_in"),
        lambda version: AuditFiles(version).anomalies(),
        lambda version: AuditFiles(version).tag_dates(),
    ):
        assert_same_rows(
            read(refreshed.version).collect(), read(full_rebuild.version).collect()
        )


@pytest.fixture(scope="module", autouse=True)
def small_parts_and_buckets():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(history_operators, "MOVEMENTS_PER_PART", 4)
        patch.setattr(buckets, "MAX_BUCKET_ROWS", 12)
        yield


@pytest.fixture(scope="module")
def period(spark, tmp_path_factory):
    """Return the source warehouse, the outputs and the first published history version."""
    folder = tmp_path_factory.mktemp("history")
    source = warehouse(spark, folder, crm_leads=LEAD_SNAPSHOTS, crm_events=EVENTS)
    outputs = Outputs(spark, folder / "out")
    sheets_df = table(spark, "sheet_rows", make_intake_rows(*range(11, 21)))
    stage_cohort(
        sheets_df, source.intake_sources, PERIOD, outputs.cohort, details=False
    ).publish()
    return source, outputs, stage_history(source, outputs, details=False).publish()


@pytest.fixture(scope="module")
def report(period):
    source, outputs, _ = period
    with capture_write_plans() as plans:
        staged = stage_reports(
            source, outputs, ReportSettings("p", ["Préstamo"], mode=CUTOFF)
        )
    return staged.version, plans


@pytest.fixture(scope="module")
def refresh(spark, period):
    """Run an incremental refresh and a full rebuild after an API pull and a new intake sheet."""
    source, outputs, _ = period
    sheets_df = table(spark, "sheet_rows", make_intake_rows(21))
    run_concurrently(
        spark,
        lambda: stage_cohort_upsert(
            sheets_df, source.intake_sources, outputs.cohort
        ).publish(),
        lambda: store_pull(table(spark, "crm_pages", PULL_PAGES), outputs.pulls),
    )
    with capture_write_plans() as plans:
        refreshed, full_rebuild = run_concurrently(
            spark,
            lambda: stage_history(source, outputs, incremental=True),
            lambda: stage_history(source, outputs),
        )
    return refreshed, full_rebuild, plans


def test_bucketed_table_opens_in_new_session_with_special_characters_in_path(
    spark, tmp_path
):
    folder = Dataset(spark, tmp_path / "_odd [name], {1} 100% o'clock").folder
    df = spark.range(40).selectExpr("id % 9 AS key", "id AS `$0.30`", "id % 2 AS side")
    with pytest.raises(InvalidTableError):
        BucketedTable(folder).read()
    BucketedTable(folder).write(Layout("side", ["key"], [], 4), df)
    with BucketedTable(
        Dataset(spark.newSession(), folder.uri).folder
    ).open() as stored_df:
        assert "Exchange" not in plan_text(stored_df.groupBy("key").count())
        assert_same_rows(stored_df.collect(), df.collect())
    assert_same_rows(BucketedTable(folder).read().collect(), df.collect())
    assert not spark.sql("SHOW TABLES LIKE 'funnelscope*'").collect()
    assert [bucket_count(spark, size) for size in (0, 12, 40, 10**15)] == [
        1,
        2,
        4,
        65_536,
    ]


def test_files_are_sorted_and_skewed_lead_spans_multiple_buckets(period):
    files = Path(period[2].path(HISTORY).uri).glob("segment=*/*.parquet")
    rows_per_file = [
        pq.ParquetFile(file).read(["lead_id", "step"]).to_pylist() for file in files
    ]
    keys_per_file = [[tuple(row.values()) for row in rows] for rows in rows_per_file]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert sum(any(lead_id == 11 for lead_id, _ in keys) for keys in keys_per_file) >= 3


@pytest.mark.parametrize("max_rows", [1, 1_000])
@pytest.mark.parametrize("chosen", ["true", "lead_id != 11"])
def test_bucketed_history_contains_each_row_exactly_once(
    spark, period, max_rows, chosen
):
    journeys = CrmModel(period[0], store_events=True).journeys()
    leads_df = StoredHistory(period[2]).index().where(f"movements > 0 AND {chosen}")
    with override_row_limits(spark, max_rows):
        history_dfs = history_operators.build_bucketed_history(journeys, leads_df, 4)
    actual = [row for df in history_dfs for row in df.collect()]
    assert_same_rows(
        actual, history_operators.build_history_rows(journeys, leads_df).collect()
    )


def test_report_package_scans_one_history_segment_once_without_shuffle(report):
    plans = report[1]
    paths = [path for plan in plans for path in operators_above(plan, is_history_scan)]
    assert len(paths) >= 3 and all("InMemoryRelation" in path for path in paths)
    assert not any(map(shuffles_before_aggregation, paths))
    scans = [
        line for plan in plans for line in plan.splitlines() if is_history_scan(line)
    ]
    assert all(
        " = 1)], PushedFilters" in scan and "tags_text" not in scan for scan in scans
    )


def test_bucket_count_scales_with_cores_when_shuffle_partitions_are_high(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "MAX_BUCKET_ROWS", 10**10)
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 100 * cores)
    assert 2 * cores <= bucket_count(session, 10**9) < 4 * cores


def test_timeline_continues_across_parts_and_ends_at_cutoff(period, report):
    movements = CrmModel(period[0]).journeys().movements()
    before_cutoff = movements.transform(lambda df: df.where("event_ts < '2026-09-30'"))
    columns = ["lead_id", *history_operators.TIMELINE_COLUMNS]
    expected_df = history_operators.build_timeline(
        before_cutoff, PERIOD.cutoff
    ).rows.where("lead_id = 11")
    actual = (
        report[0]
        .read(package.ADVISOR_TIMELINE)
        .where("lead_id = 11")
        .select(columns)
        .collect()
    )
    assert len(actual) == 24
    assert_same_rows(actual, expected_df.select(columns).collect())


def test_incremental_refresh_rebuilds_only_affected_leads(refresh):
    refreshed = refresh[0]
    assert refreshed.facts["rebuilt"] == {"new": 1, "pulled": 4}
    assert refreshed.facts["renamed"] == {"catalog": 2, "user": 1}
    assert rebuilt_lead_ids(refreshed) == [12, 16, 17, 19, 21]


def test_incremental_refresh_matches_full_rebuild(refresh):
    assert_same_history(*refresh[:2])


def test_incremental_refresh_copies_reused_rows_without_shuffle(refresh):
    paths = [
        path for plan in refresh[2] for path in operators_above(plan, is_history_scan)
    ]
    (copy_path,) = [path for path in paths if "Union" in path]
    assert "Exchange" not in copy_path and not any(
        map(shuffles_before_aggregation, paths)
    )


def test_unchanged_inputs_rebuild_nothing_and_modified_files_force_full_rebuild(
    period, refresh
):
    source, outputs, _ = period
    refresh[0].publish()
    unchanged = stage_history(source, outputs, details=False, incremental=True)
    assert not any((unchanged.facts["rebuilt"] | unchanged.facts["renamed"]).values())
    assert (
        unchanged.version.read(HISTORY).count()
        == unchanged.facts["rows"]
        == refresh[1].facts["rows"]
    )

    feed = arrow_table(
        "crm_events", [*EVENTS, stage_change_event(18, "09-06", LOST, WON)]
    )
    pq.write_table(feed, Path(source.folder.uri, "crm_events.parquet"))
    changed = stage_history(source, outputs, details=False, incremental=True)
    assert (
        "rebuilt" not in changed.facts
        and changed.facts["rows"] == unchanged.facts["rows"] + 1
    )


def test_added_files_and_new_alias_rebuild_only_leads_affected_by_those_files(
    spark, tmp_path
):
    source, outputs = warehouse(spark, tmp_path), Outputs(spark, tmp_path / "out")
    folder = Path(source.folder.uri)

    def write_source_file(table_name, file_name, rows):
        pq.write_table(
            arrow_table(table_name, rows), folder / f"{table_name}.parquet" / file_name
        )

    for table_name, rows in {"crm_leads": LEAD_SNAPSHOTS, "crm_events": EVENTS}.items():
        (folder / f"{table_name}.parquet").unlink()
        (folder / f"{table_name}.parquet").mkdir()
        write_source_file(table_name, "monday.parquet", rows)
    # The API pull assigns this event to lead 12; the feed later assigns it to lead 13.
    conflicting_event = stage_change_event(13, "09-06", NEW, WON)
    pages = [make_api_page(1, "events", [event_item(conflicting_event, entity_id=12)])]
    store_pull(table(spark, "crm_pages", pages), outputs.pulls)
    sheets_df = table(spark, "sheet_rows", make_intake_rows(*range(11, 21)))
    stage_cohort(
        sheets_df, source.intake_sources, PERIOD, outputs.cohort, details=False
    ).publish()
    first_version = stage_history(source, outputs, details=False).publish()

    write_source_file(
        "crm_events",
        "tuesday.parquet",
        [conflicting_event, stage_change_event(18, "09-06", LOST, WON)],
    )
    write_source_file(
        "crm_leads",
        "tuesday.parquet",
        [make_lead_snapshot(19, OLGA), make_lead_snapshot(77, ANA)],
    )
    aliases = pq.read_table(folder / "funnel_aliases.parquet")
    updated_aliases = aliases.set_column(
        1, "funnel_alias", pc.utf8_reverse(aliases["funnel_alias"])
    )
    pq.write_table(updated_aliases, folder / "funnel_aliases.parquet")
    source = Warehouse(spark, folder)
    refreshed, full_rebuild = run_concurrently(
        spark,
        lambda: stage_history(source, outputs, incremental=True),
        lambda: stage_history(source, outputs),
    )
    assert rebuilt_lead_ids(refreshed) == [12, 13, 18, 19]
    assert refreshed.facts["renamed"] == {"catalog": 6, "user": 0}
    assert_same_history(refreshed, full_rebuild)

    # Corrupt an already processed file to verify that reading the added rows never opens it.
    processed_file = folder / "crm_events.parquet" / "monday.parquet"
    processed_file.write_bytes(b"not Parquet")
    os.utime(processed_file, (0, 0))
    added_df = source.added_rows(
        "crm_events", FileFingerprint(*first_version.manifest()["input_files"])
    )
    assert index_by_key(added_df.groupBy("entity_id").count()) == {13: 1, 18: 1}


def test_large_lead_set_filters_feed_before_its_single_shuffle(spark, period):
    crm = CrmModel(
        period[0], store_events=True, needed_leads=spark.range(5, 15).toDF("lead_id")
    )
    with override_row_limits(spark, 5), capture_write_plans() as plans:
        assert index_by_key(crm.events.groupBy("lead_id").count()) == {11: 24, 14: 1}
    (path,) = operators_above(
        plans[-1], lambda line: "FileScan" in line and "value_after" in line
    )
    assert path.count("Exchange") == 1
    assert "BroadcastHashJoin" in path[: path.index("Exchange")]
    decoder_paths = operators_above(plans[-1], lambda line: "value_after" in line)
    assert all("Exchange" in ancestors for ancestors in decoder_paths)
