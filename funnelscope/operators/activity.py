"""Approximate activity metrics for the event feed, using fixed-size mergeable sketches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
)

from funnelscope.functions.times import as_date, explode_date_range, in_period
from funnelscope.operators.events import (
    LEAD_ADDED,
    STATUS_CHANGED,
    has_lead_and_timestamp,
    filter_events_by_type,
)
from funnelscope.settings import Period

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15

# At this size, the frequent-items sketch's count error is below 0.1% of the items processed.
_MAX_TRACKED_LEADS = 4_096


def weekly_active_leads(events: DataFrame, period: Period) -> DataFrame:
    """Count events and estimate distinct leads per funnel and trailing week ending in the period.

    Each day is sketched once and each week is the union of seven daily sketches, which avoids
    replicating events across overlapping windows.
    """
    lookback_start = period.start - timedelta(days=6)
    movements = filter_events_by_type(events, LEAD_ADDED, STATUS_CHANGED).select(
        "event_id",
        "lead_id",
        col("to_funnel_id").alias("funnel_id"),
        as_date("event_ts").alias("day"),
    )
    daily_sketches = (
        movements.where(in_period("day", Period(lookback_start, period.last_day)))
        .dropDuplicates(["event_id"])
        .where(isnotnull("funnel_id"))
        .groupBy("funnel_id", "day")
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("lead_id", _REGISTER_BITS).alias("leads"),
        )
    )
    return (
        daily_sketches.withColumn(
            "week_end", explode_date_range("day", date_add("day", 6))
        )
        .where(in_period("week_end", period))
        .groupBy("funnel_id", "week_end")
        .agg(
            F.sum("events").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("leads")).alias("active_leads"),
        )
    )


def find_heavy_hitter_leads(events: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find leads estimated to account for at least ``min_share`` of a day's events of all types."""
    daily_events = events.where(has_lead_and_timestamp()).select(
        "event_id", "lead_id", as_date("event_ts").alias("event_day")
    )
    # At most 1 / min_share leads can qualify; request twice as many to allow for estimation error.
    top_leads = call_function(
        "approx_top_k", col("lead_id"), lit(int(2 / min_share)), lit(_MAX_TRACKED_LEADS)
    )
    return (
        daily_events.dropDuplicates(["event_id"])
        .groupBy("event_day")
        .agg(count("*").alias("day_events"), top_leads.alias("frequent"))
        .select(
            "event_day",
            "day_events",
            inline("frequent").alias("lead_id", "lead_events"),
        )
        .where(col("lead_events") >= col("day_events") * min_share)
        .select("event_day", "lead_id", "day_events", "lead_events")
    )
