"""Tests that physical query plans scale to large inputs."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from funnelscope.plans.model import CrmModel
from funnelscope.queries import analytics, attribution, journeys, reports
from tests.support import (
    NEW,
    WON,
    index_by_key,
    make_lead_snapshot,
    override_row_limits,
    stage_change_event,
    warehouse,
)


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    """Return a function that captures a query's physical plan with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)

    def explain(query, capsys, max_rows=100_000):
        with override_row_limits(session, max_rows):
            query(session, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


def _find_table_scans(plan, table_name):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table_name}.parquet" in line
    ]


@pytest.mark.parametrize(
    "query",
    [
        reports.advisor_effectiveness,
        reports.effectiveness_daily_backfill,
        reports.sales_calendar,
        attribution.advisor_at_movement,
        analytics.stage_occupancy_daily,
        journeys.lead_route,
    ],
)
def test_plan_has_no_single_partition_broadcast_cross_join_or_python_udf(
    plan_of, capsys, query
):
    forbidden_pattern = (
        "SinglePartition|Broadcast|CartesianProduct|EvalPython|MapInArrow"
    )
    assert not re.findall(forbidden_pattern, plan_of(query, capsys))


def test_movements_scan_events_once_and_prune_custom_fields(plan_of, capsys):
    plan = plan_of(journeys.lead_movements, capsys)
    (events_scan,) = _find_table_scans(plan, "crm_events")
    assert "In(event_type, [lead_added,lead_status_changed])" in events_scan
    assert all(
        "custom_fields_values" not in scan
        for scan in _find_table_scans(plan, "crm_leads")
    )


def test_current_stage_plan_has_no_window_or_event_deduplication(plan_of, capsys):
    plan = plan_of(journeys.stage_categories, capsys)
    assert "Window" not in plan
    assert not re.search(r"hashpartitioning\([^)]*event_id", plan)


def test_skewed_lead_is_sliced_in_every_window_and_join(plan_of, capsys):
    plan = plan_of(journeys.lead_timeline, capsys, max_rows=20)
    window_keys = re.findall(
        r"windowspecdefinition\(lead_id#\d+L, (\w+)#\d+,? (?:ASC|event_ts)", plan
    )
    assert window_keys and set(window_keys) == {"_slice"}
    assert all(
        "_slice" in line for line in plan.splitlines() if "SortMergeJoin" in line
    )
    assert "_key_slice" in plan_of(
        attribution.custom_advisor_selection, capsys, max_rows=20
    )


@pytest.mark.parametrize("max_rows", [1, 1_000])
def test_only_requested_leads_are_read_regardless_of_row_limit(
    spark, tmp_path, max_rows
):
    events = [
        stage_change_event(lead_id, f"09-0{day}", NEW, WON)
        for lead_id in (1, 2, 3)
        for day in (2, 3, 4)
    ]
    source = warehouse(
        spark,
        tmp_path,
        crm_leads=map(make_lead_snapshot, (1, 2, 3)),
        crm_events=events * 2,
    )
    crm = CrmModel(
        source, store_events=True, needed_leads=spark.range(1, 3).toDF("lead_id")
    )
    with override_row_limits(spark, max_rows):
        assert index_by_key(crm.state(), "lead_id", "movements") == {1: 4, 2: 4}


@pytest.mark.parametrize("is_narrowed", [False, True])
def test_stored_events_are_clustered_by_lead_except_for_hot_keys(
    spark, tmp_path, is_narrowed
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    events = [
        stage_change_event(lead_id, "09-02", NEW, WON)
        for lead_id in [1] * 100 + [2, 3, 4] * 6
    ]
    source = warehouse(session, tmp_path, crm_events=events * 2)
    needed_leads_df = session.range(1, 5).toDF("lead_id") if is_narrowed else None
    with override_row_limits(session, 20):
        stored_df = CrmModel(
            source, store_events=True, needed_leads=needed_leads_df
        ).events
    lead_ids_per_file = [
        pq.read_table(file)["lead_id"].to_pylist() for file in stored_df.inputFiles()
    ]
    assert all(lead_ids == sorted(lead_ids) for lead_ids in lead_ids_per_file)
    assert sum(map(len, lead_ids_per_file)) == len(events)
    file_count_by_lead = Counter(
        lead_id for lead_ids in lead_ids_per_file for lead_id in set(lead_ids)
    )
    assert file_count_by_lead.pop(1) > 1
    assert file_count_by_lead == {2: 1, 3: 1, 4: 1}
