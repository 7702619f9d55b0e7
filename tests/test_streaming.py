"""Tests that streaming jobs match batch results on late, duplicated or multi-batch input."""

import random
from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from funnelscope.operators import mentions
from funnelscope.paths import SharedPath
from funnelscope.session import run_concurrently, shared_folder
from funnelscope.streaming.feed import CurrentStage, EventLanding, HourlyStageEntries
from funnelscope.streaming.timing import IdleAlerts, TagResponse, WorkSessions
from funnelscope.streaming.totals import AdvisorScoreboard, DailyFirstWins
from tests.support import (
    ANA,
    JULIANA,
    LOST,
    NEW,
    OFFER,
    OLGA,
    WON,
    arrow_table,
    assert_same_rows,
    local_datetime,
    index_by_key,
    make_lead_snapshot,
    make_event,
    stage_change_event,
    sql_rows,
    tagged,
    warehouse,
)

JOBS = {
    "stream_event_landing": EventLanding,
    "stream_current_stage": CurrentStage,
    "stream_hourly_stage_entries": HourlyStageEntries,
    "stream_daily_first_wins": DailyFirstWins,
    "stream_advisor_scoreboard": AdvisorScoreboard,
    "stream_tag_response": TagResponse,
    "stream_idle_alerts": IdleAlerts,
    "stream_work_sessions": WorkSessions,
}


def _make_feeds():
    """Generate changing lead snapshots and events with gaps at and around each job's thresholds."""
    rng = random.Random(11)
    gap_seconds = [
        0,
        1,
        1_799,
        1_800,
        1_801,
        86_399,
        86_400,
        86_401,
        259_199,
        259_200,
        259_201,
    ]
    stages = [NEW, OFFER, OFFER, WON, LOST, (77, 78)]
    events = [
        stage_change_event(None, "09-02", NEW, WON),
        stage_change_event(1, None, NEW, WON),
    ]
    snapshots = []
    for lead_id in range(1, 25):
        event_time = local_datetime("09-01")
        for fetch_day in range(1, 13):
            event_time += timedelta(seconds=rng.choice(gap_seconds))
            timestamp = f"{event_time:%m-%d %H:%M:%S}"
            change = stage_change_event(lead_id, timestamp, NEW, rng.choice(stages))
            tags = rng.sample([ANA, JULIANA, OLGA, "promo"], 2)
            events.append(
                rng.choice(
                    [
                        change,
                        change,
                        tagged(lead_id, timestamp, *tags),
                        make_event(None, lead_id, timestamp),
                    ]
                )
            )
            stage = rng.choice(stages)
            amount = rng.choice([None, str(lead_id)])
            snapshots.append(
                make_lead_snapshot(
                    lead_id,
                    *tags,
                    fetched=f"09-{fetch_day:02d}",
                    stage=stage,
                    amount=amount,
                )
            )
    feeds_with_duplicates = {
        "crm_events": events + events[::3],
        "crm_leads": snapshots + snapshots[::3],
    }
    return {
        name: rng.sample(rows, len(rows))
        for name, rows in feeds_with_duplicates.items()
    }


def _write_and_process_batch(job, feed_folder, rows):
    """Write a new feed file and run the job from its checkpoint until the file is processed."""
    feed_folder.mkdir(exist_ok=True)
    file_name = f"{len(list(feed_folder.iterdir()))}.parquet"
    pq.write_table(arrow_table(job.source, rows), feed_folder / file_name)
    query = job.follow(feed_folder, availableNow=True)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators


@pytest.fixture(scope="module")
def finished_jobs(spark, tmp_path_factory):
    """Return each job after it has processed the out-of-order feed in three runs."""
    folder = tmp_path_factory.mktemp("streams")
    feeds = _make_feeds()
    source = warehouse(spark, folder, **feeds)

    def run_job(name):
        for batch_index in range(3):
            job = JOBS[name](source, folder / name)
            _write_and_process_batch(
                job, folder / f"{name}_feed", feeds[job.source][batch_index::3]
            )
        return job

    return dict(
        zip(JOBS, run_concurrently(spark, *(partial(run_job, name) for name in JOBS)))
    )


@pytest.fixture(scope="module")
def worked_jobs(spark, tmp_path_factory):
    """Return each job's result after two small batches, the second with late and duplicate rows."""
    events = [
        tagged(1, "09-01 09:00", ANA),
        stage_change_event(1, "09-01 10:00", NEW, OFFER),
        stage_change_event(1, "09-06 10:00", OFFER, WON),
        stage_change_event(2, "09-01 10:59:59", NEW, OFFER),
        tagged(2, "09-02 11:00", OLGA),
        stage_change_event(2, "09-06 11:00", OFFER, WON),
        tagged(3, "09-01 07:59:59", OLGA, "promo"),
        stage_change_event(3, "09-02 08:00", NEW, OFFER),
    ]
    late_events = [
        make_event("chat", 1, "09-01 09:30"),
        stage_change_event(2, "09-03 11:00", OFFER, WON),
        events[1],
    ]
    snapshots = [
        make_lead_snapshot(1, ANA, fetched="09-07", stage=WON, amount="100"),
        make_lead_snapshot(2, ANA, fetched="09-02", stage=OFFER),
        make_lead_snapshot(3, OLGA, fetched="09-07", stage=OFFER),
    ]
    late_snapshots = [
        make_lead_snapshot(1, OLGA, fetched="09-02", stage=OFFER),
        make_lead_snapshot(2, OLGA, fetched="09-07", stage=WON, amount="250.50"),
        snapshots[0],
    ]
    batches = {
        "crm_events": (events, late_events),
        "crm_leads": (snapshots, late_snapshots),
    }
    folder = tmp_path_factory.mktemp("worked")
    source = warehouse(spark, folder, crm_leads=snapshots + late_snapshots)

    def run_job(name):
        job = JOBS[name](source, folder / name)
        for rows in batches[job.source]:
            _write_and_process_batch(job, folder / f"{name}_feed", rows)
        return job.result()

    return dict(
        zip(JOBS, run_concurrently(spark, *(partial(run_job, name) for name in JOBS)))
    )


def test_landing_filters_to_tracked_events_and_deduplicates(worked_jobs):
    counts_df = worked_jobs["stream_event_landing"].groupBy("event_type").count()
    assert index_by_key(counts_df) == {"lead_status_changed": 6, "entity_tag_added": 3}


def test_late_stage_change_is_counted_without_overwriting_current_stage(worked_jobs):
    assert index_by_key(
        worked_jobs["stream_current_stage"], "lead_id", "last_ts", "changes"
    ) == {
        1: (local_datetime("09-06 10:00"), 2),
        2: (local_datetime("09-06 11:00"), 3),
        3: (local_datetime("09-02 08:00"), 1),
    }


def test_hourly_stage_entries_are_grouped_by_event_time(worked_jobs):
    assert index_by_key(
        worked_jobs["stream_hourly_stage_entries"], "hour_start", "entries"
    ) == {
        local_datetime("09-01 10:00"): 2,
        local_datetime("09-02 08:00"): 1,
        local_datetime("09-03 11:00"): 1,
        local_datetime("09-06 10:00"): 1,
        local_datetime("09-06 11:00"): 1,
    }


def test_late_win_reassigns_sale_to_its_event_date(worked_jobs):
    assert index_by_key(worked_jobs["stream_daily_first_wins"]) == {
        date(2026, 9, 3): (1, 250.5),
        date(2026, 9, 6): (1, 100),
    }


def test_only_newer_snapshot_reassigns_lead_to_another_advisor(worked_jobs):
    scoreboard = index_by_key(
        worked_jobs["stream_advisor_scoreboard"], "advisor", "won", "assigned"
    )
    assert scoreboard == {ANA: (1, 1), OLGA: (1, 2)}


def test_tag_response_window_is_24_hours_inclusive(worked_jobs):
    assert index_by_key(
        worked_jobs["stream_tag_response"], "lead_id", "advisor", "wait_seconds"
    ) == {
        1: (ANA, 3_600),
        2: (OLGA, 86_400),
        3: (OLGA, None),
    }


def test_late_stage_change_retracts_idle_alert(worked_jobs):
    assert index_by_key(
        worked_jobs["stream_idle_alerts"], "lead_id", "alert_ts", "resolved_ts"
    ) == {
        1: (local_datetime("09-04 10:00"), local_datetime("09-06 10:00")),
        3: (local_datetime("09-05 08:00"), None),
    }


def test_late_event_merges_two_sessions(worked_jobs):
    sessions_df = (
        worked_jobs["stream_work_sessions"].where("lead_id = 1").drop("lead_id")
    )
    assert index_by_key(sessions_df) == {
        local_datetime("09-01 09:00"): (local_datetime("09-01 10:00"), 3, 1),
        local_datetime("09-06 10:00"): (local_datetime("09-06 10:00"), 1, 1),
    }


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_batch_sql_despite_reordering_duplicates_and_restarts(
    finished_jobs, name
):
    job = finished_jobs[name]
    expected = sql_rows(job.warehouse.folder.uri, name)
    assert expected
    assert_same_rows(job.result().collect(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_checkpoint_has_no_state_store(finished_jobs, name):
    checkpoint_entries = (finished_jobs[name].folder / "progress").names()
    assert "offsets" in checkpoint_entries and "state" not in checkpoint_entries


@pytest.mark.parametrize("name", ["stream_advisor_scoreboard", "stream_tag_response"])
def test_large_roster_is_looked_up_in_each_micro_batch(
    finished_jobs, name, tmp_path, monkeypatch
):
    original_lookup = mentions._look_up
    lookup_calls = []
    monkeypatch.setattr(mentions, "MAX_DIRECT_NAMES", 1)
    monkeypatch.setattr(
        mentions,
        "_look_up",
        lambda *args: lookup_calls.append(args) or original_lookup(*args),
    )
    baseline_job = finished_jobs[name]
    scratch_dir = SharedPath(baseline_job.spark, shared_folder(baseline_job.spark))
    entries_before = scratch_dir.names()

    job = JOBS[name](baseline_job.warehouse, tmp_path)
    job.follow(
        f"{baseline_job.folder.uri}_feed", batch_bytes=1, availableNow=True
    ).awaitTermination()
    assert_same_rows(job.result().collect(), baseline_job.result().collect())
    assert len(lookup_calls) == 3
    assert scratch_dir.names() == entries_before


def test_late_events_inside_a_long_session_do_not_split_it(spark, tmp_path):
    job = WorkSessions(warehouse(spark, tmp_path), tmp_path / "job")
    for times in (
        ["09:00", "09:30", "10:00", "10:30", "11:00"],
        ["09:00", "10:10", "11:30"],
    ):
        _write_and_process_batch(
            job,
            tmp_path / "feed",
            [make_event("chat", 1, f"09-01 {time}") for time in times],
        )
    assert index_by_key(job.result()) == {
        1: (local_datetime("09-01 09:00"), local_datetime("09-01 11:30"), 8, 0)
    }


def test_events_without_lead_id_or_timestamp_are_quarantined_once(finished_jobs):
    quarantined_df = finished_jobs["stream_event_landing"].quarantined()
    assert index_by_key(quarantined_df, "lead_id", "event_ts") == {
        None: local_datetime("09-02"),
        1: None,
    }


@pytest.mark.parametrize(
    ("job_type", "total"), [(HourlyStageEntries, "entries"), (DailyFirstWins, "sales")]
)
def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, job_type, total):
    class CrashAfterWriteJob(job_type):
        def store_batch(self, stored, changes, batch_id):
            super().store_batch(stored, changes, batch_id)
            raise RuntimeError("a failure made up for the test")

    source = warehouse(spark, tmp_path)
    feed_folder = tmp_path / "feed"
    first_event = stage_change_event(1, "09-02", NEW, WON)
    with pytest.raises(Exception, match="made up for the test"):
        _write_and_process_batch(
            CrashAfterWriteJob(source, tmp_path / "job"), feed_folder, [first_event]
        )
    job = job_type(source, tmp_path / "job")
    _write_and_process_batch(
        job, feed_folder, [first_event, stage_change_event(2, "09-02", NEW, WON)]
    )
    assert [row[total] for row in job.result().collect()] == [2]
