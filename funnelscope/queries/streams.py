"""Queries that replay an input table through a streaming job and return the job's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelscope.session import new_folder
from funnelscope.sources.warehouse import Warehouse
from funnelscope.streaming.feed import CurrentStage, EventLanding, HourlyStageEntries
from funnelscope.streaming.jobs import StreamJob
from funnelscope.streaming.replay import replay
from funnelscope.streaming.timing import IdleAlerts, TagResponse, WorkSessions
from funnelscope.streaming.totals import AdvisorScoreboard, DailyFirstWins


def _replay_job(
    spark: SparkSession,
    data_dir: str,
    job_type: type[StreamJob],
    arrival: str = "feed_no",
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    job = job_type(warehouse, new_folder(spark, "stream"))
    return replay(warehouse.table(job.source), arrival, job)


def stream_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked events, each ingested exactly once."""
    return _replay_job(spark, data_dir, EventLanding)


def stream_current_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's current stage, derived from its events."""
    return _replay_job(spark, data_dir, CurrentStage)


def stream_hourly_stage_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of entries into each stage per hour."""
    return _replay_job(spark, data_dir, HourlyStageEntries)


def stream_daily_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales counts and amounts, counting each lead on the day of its first win."""
    return _replay_job(spark, data_dir, DailyFirstWins)


def stream_advisor_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advisor's effectiveness, based on the latest card for each lead."""
    return _replay_job(spark, data_dir, AdvisorScoreboard, arrival="fetched_at")


def stream_tag_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether, and how soon, each lead changed stage within a day of advisor assignment."""
    return _replay_job(spark, data_dir, TagResponse)


def stream_idle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for open deals that stayed in one stage for more than three days."""
    return _replay_job(spark, data_dir, IdleAlerts)


def stream_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's activity sessions, split on inactivity gaps of more than 30 minutes."""
    return _replay_job(spark, data_dir, WorkSessions)
