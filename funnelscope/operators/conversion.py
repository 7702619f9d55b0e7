"""Conversion metrics for a period's leads: milestone funnels, win rates and time to win."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    get,
    lag,
    least,
    lit,
    posexplode,
    product,
    sequence,
    sort_array,
    struct,
    transform,
    weekday,
    when,
)

from funnelscope.functions.columns import constant, sum_if
from funnelscope.functions.numbers import safe_divide
from funnelscope.functions.times import (
    SECONDS_PER_DAY,
    as_date,
    timestamp_literal,
    seconds_between,
)
from funnelscope.operators.history import part_for_step
from funnelscope.settings import CAPTURED, DOCUMENTATION, OFFER, WON

MILESTONES = (OFFER, DOCUMENTATION, CAPTURED, WON)

# Label for level 0, which includes every lead.
ALL_LEADS = "TODOS"


def milestone_conversion(
    steps: DataFrame, milestones: Sequence[str] = MILESTONES
) -> DataFrame:
    """Count leads per origin that reach the milestones in order, allowing other stages in between.

    Steps are split into chunks of bounded size. Each chunk is reduced to a transition table from
    start level to end level, and each lead's tables are then composed in order.

    Args:
        steps: Numbered movements with their ``stage_category`` and the lead's ``origin``.
    """
    levels = sequence(lit(0), lit(len(milestones)))
    level_names = constant([ALL_LEADS, *milestones], "array<string>")
    category = col("stage_category")
    milestone_steps = collect_list(
        when(category.isin(*milestones), struct("step", category))
    )

    def advance_level(level: Column, milestone: Column) -> Column:
        return when(milestone == get(level_names, level + 1), level + 1).otherwise(
            level
        )

    chunks = (
        steps.groupBy("origin", "lead_id", part_for_step("step").alias("part_no"))
        .agg(sort_array(milestone_steps)["stage_category"].alias("passed"))
        .withColumn(
            "ends",
            transform(levels, lambda start: aggregate("passed", start, advance_level)),
        )
    )
    transitions = sort_array(collect_list(struct("part_no", "ends")))["ends"]
    final_level = aggregate(
        transitions, lit(0), lambda level, end_levels: get(end_levels, level)
    )
    per_level = (
        chunks.groupBy("origin", "lead_id")
        .agg(final_level.alias("reached"))
        .groupBy("origin", "reached")
        .count()
        .select("*", posexplode(level_names).alias("level", "milestone"))
        .groupBy("origin", "level", "milestone")
        .agg(sum_if(col("reached") >= col("level"), col("count")).alias("leads"))
    )
    previous_count = coalesce(
        lag("leads").over(Window.partitionBy("origin").orderBy("level")), "leads"
    )
    return per_level.withColumn("step_rate", safe_divide("leads", previous_count))


def weekly_conversion(
    leads: DataFrame, last_full_day: date, max_age_days: int = 28
) -> DataFrame:
    """Compute the cumulative win rate by lead age in days, per origin and intake week.

    A lead is included at an age only if it had reached that age by ``last_full_day``, so that
    rates for recent weeks are not understated.
    """
    intake_day = as_date("intake_ts")
    days_to_win = datediff(as_date("first_won_ts"), intake_day)
    observed = leads.where(intake_day <= last_full_day)
    per_day = observed.groupBy(
        "origin", intake_day.alias("day"), days_to_win.alias("won_at")
    ).count()
    max_observed_age = least(datediff(lit(last_full_day), "day"), lit(max_age_days))
    is_won = col("won_at") <= col("age_days")
    return (
        per_day.withColumn("age_days", explode(sequence(lit(0), max_observed_age)))
        .groupBy(
            "origin", date_sub("day", weekday("day")).alias("intake_week"), "age_days"
        )
        .agg(
            F.sum("count").alias("observed"),
            sum_if(is_won, col("count")).alias("won"),
        )
        .withColumn("win_rate", safe_divide("won", "observed"))
    )


def survival_curve(leads: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of leads not yet won, per origin and age.

    Leads without a win are right-censored at ``as_of`` and stay in the risk set until then.
    """
    seconds = seconds_between(
        "first_ts", coalesce("first_won_ts", timestamp_literal(as_of))
    )
    per_age = (
        leads.where(seconds >= 0)
        .groupBy(
            "origin", floor(seconds / SECONDS_PER_DAY).cast("int").alias("age_days")
        )
        .agg(count("*").alias("ended"), count("first_won_ts").alias("wins"))
    )
    window = Window.partitionBy("origin")
    survival = product(1 - col("wins") / col("at_risk")).over(
        window.orderBy("age_days")
    )
    at_risk = F.sum("ended").over(window.orderBy(desc("age_days")))
    return per_age.withColumn("at_risk", at_risk).select(
        "origin",
        "age_days",
        "at_risk",
        "wins",
        (col("ended") - col("wins")).alias("censored"),
        survival.alias("not_won_share"),
    )
