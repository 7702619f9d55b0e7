"""End-of-day snapshots for every day of a period.

Leads are never cross joined with days. Each lead is reduced to the date intervals in which its
state is unchanged, identical intervals are counted together, and only those counts are exploded
into days.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    date_sub,
    get,
    greatest,
    lead,
    least,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from funnelscope.functions.categories import lead_category
from funnelscope.functions.columns import sum_if
from funnelscope.functions.labels import NO_STAGE, fill_null, stage_label
from funnelscope.functions.times import (
    SECONDS_PER_DAY,
    as_date,
    explode_date_range,
    end_of_day,
    is_at_or_before,
    add_seconds,
)
from funnelscope.operators.attribution import (
    candidate_pairs,
    filter_by_cutoff_owners,
    with_owners,
)
from funnelscope.operators.effectiveness import (
    SCORE_COLUMNS,
    effectiveness_rank,
    lead_count_aggregates,
    with_rates,
)
from funnelscope.operators.journeys import Journeys
from funnelscope.operators.roster import Roster
from funnelscope.settings import Period


def _last_daily_movements(journeys: Journeys, period: Period) -> DataFrame:
    """Return each lead's latest movement per ``from_day``.

    Days before the period are clamped to its start, so each lead has at most one row per day of
    the period regardless of its event count.
    """
    # Movements after the period are aggregated under one extra day and dropped afterwards.
    # Filtering them first would scan the feed twice, as creation rows need all events.
    day_after_period = lit(period.last_day + timedelta(days=1))
    clamped_day = least(
        greatest(as_date("event_ts"), lit(period.start)), day_after_period
    ).alias("from_day")
    latest_movement = F.max(
        struct(*journeys.order, "to_funnel_id", "to_status_id")
    ).alias("last")
    daily_df = journeys.aggregate(
        lambda movements: movements.groupBy("lead_id", clamped_day).agg(latest_movement)
    )

    catalog = journeys.catalog
    id_columns = ("last.to_funnel_id", "last.to_status_id")
    return daily_df.where(is_at_or_before("last.event_ts", period.cutoff)).select(
        "lead_id",
        "from_day",
        "last.event_ts",
        stage_label(catalog.funnel(id_columns[0]), catalog.stage(*id_columns)).alias(
            "stage_label"
        ),
        catalog.stage_category(*id_columns).alias("stage_category"),
    )


def _interval_end_day(next_start_day: Column, period: Period) -> Column:
    return coalesce(date_sub(next_start_day, 1), lit(period.last_day))


def daily_occupancy(
    journeys: Journeys, period: Period, stall_days: int = 7
) -> DataFrame:
    """Count the leads per stage at the end of each day, and those stalled over ``stall_days``."""
    next_start_day = lead("from_day").over(
        Window.partitionBy("lead_id").orderBy("from_day")
    )
    stall_date = as_date(add_seconds("event_ts", stall_days * SECONDS_PER_DAY + 1))
    intervals = _last_daily_movements(journeys, period).select(
        fill_null("stage_label", NO_STAGE).alias("stage_label"),
        "from_day",
        _interval_end_day(next_start_day, period).alias("to_day"),
        greatest(stall_date, "from_day").alias("stalls_on"),
    )
    is_stalled = col("snapshot_day") >= col("stalls_on")
    return (
        intervals.groupBy(*intervals.columns)
        .count()
        .withColumn("snapshot_day", explode_date_range("from_day", "to_day"))
        .groupBy("snapshot_day", "stage_label")
        .agg(
            F.sum("count").alias("leads"),
            sum_if(is_stalled, col("count")).alias("stalled"),
        )
    )


def daily_effectiveness(
    leads: DataFrame, journeys: Journeys, roster: Roster, period: Period
) -> DataFrame:
    """Compute the cutoff report for each day, using stages and owners as of the end of that day.

    Args:
        leads: The reportable lead cards, with their ``tag_dates``.
    """
    rules = journeys.catalog.rules
    stages = (
        _last_daily_movements(journeys, period)
        .groupBy("lead_id")
        .agg(collect_list(struct("from_day", "stage_category")).alias("stages"))
    )
    tag_days = F.filter(
        transform("tag_dates.tagged_ts", as_date),
        lambda day: day.between(array_min("stages.from_day"), lit(period.last_day)),
    )
    effective_stage = array_max(
        F.filter("stages", lambda stage: stage["from_day"] <= col("from_day"))
    )
    intervals = (
        leads.join(stages, "lead_id")
        .withColumn("turns", sort_array(array_union("stages.from_day", tag_days)))
        .select("*", posexplode_outer("turns").alias("turn", "from_day"))
        .withColumns(
            {
                "to_day": _interval_end_day(get("turns", col("turn") + 1), period),
                "category": lead_category(
                    effective_stage["stage_category"], "loss_reason", rules
                ),
            }
        )
    )
    pairs = filter_by_cutoff_owners(
        candidate_pairs(with_owners(intervals, end_of_day("from_day")), roster)
    )
    counts = (
        pairs.groupBy("advisor", "category", "from_day", "to_day")
        .count()
        .withColumn("report_day", explode_date_range("from_day", "to_day"))
        .groupBy("report_day", "advisor")
        .agg(*lead_count_aggregates(col("count")))
    )
    rank = effectiveness_rank("report_day").alias("place")
    return with_rates(counts).select("report_day", "advisor", rank, *SCORE_COLUMNS)
