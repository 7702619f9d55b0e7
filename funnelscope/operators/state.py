"""Point-in-time state of each lead."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)

from funnelscope.functions.categories import (
    category_sort_order,
    is_won_stage,
    lead_category,
    lookup_category,
    stage_category,
)
from funnelscope.functions.labels import NO_STAGE, fill_null
from funnelscope.functions.times import (
    days_between,
    format_duration,
    is_at_or_before,
    timestamp_literal,
)
from funnelscope.settings import CLOSABLE_CATEGORIES, DEFERRED, WON, BusinessRules

STATE_COLUMNS = (
    "lead_id",
    "funnel",
    "stage",
    "last_ts",
    "movements",
    "category",
    "won",
    "deferred",
    "first_won_ts",
    "idle_days",
    "idle_label",
    "created_ts",
    "mailbox",
    "tags_text",
    "business_status",
    "ruling_date",
    "amount",
    "loss_reason",
)

# Columns taken from a lead's latest history row, if present in the schema.
_LAST_ROW_COLUMNS = (
    "funnel",
    "stage",
    "created_ts",
    "ruling_raw",
    "ruling_date",
    "amount_raw",
    "amount",
    "loss_reason",
)


def with_state(summary: DataFrame, as_of: datetime, rules: BusinessRules) -> DataFrame:
    """Classify the leads that have movements and compute their idle time up to ``as_of``.

    Args:
        summary: One row per lead, from ``Journeys.summary`` or :func:`summarise_history`.
    """
    category = col("category")
    return (
        summary.where(col("last_ts").isNotNull())
        .withColumns(
            {
                "category": lead_category("stage_category", "loss_reason", rules),
                "idle_days": days_between("last_ts", timestamp_literal(as_of)),
            }
        )
        .withColumns(
            {
                "won": category == WON,
                "deferred": category == DEFERRED,
                "idle_label": format_duration("idle_days"),
            }
        )
    )


def summarise_history(
    history: DataFrame,
    rules: BusinessRules,
    cutoff: datetime | None = None,
    keys: Sequence[str] = ("lead_id",),
    row_order: str = "step",
    expected_stages: Sequence[str] = (),
) -> DataFrame:
    """Reduce a stored history to one row per lead, like ``Journeys.summary``, in one aggregation.

    Only rows timestamped at or before the cutoff count as movements. Tags, mailbox and business
    status are taken from all rows, because a history stores tags only on a lead's latest row.

    Args:
        expected_stages: The most common stage names; rows with these skip per-row classification.
    """
    is_within_cutoff = is_at_or_before("event_ts", cutoff)
    position = col(row_order)
    last_row_columns = [
        name
        for name in (*_LAST_ROW_COLUMNS, *rules.extra_fields)
        if name in history.columns
    ]
    is_won = is_within_cutoff & is_won_stage("stage", rules, expected_stages)
    summary_df = history.groupBy(*keys).agg(
        max_by(
            struct(*last_row_columns),
            when(is_within_cutoff, struct("event_ts", position)),
        ).alias("last"),
        F.max(when(is_within_cutoff, col("event_ts"))).alias("last_ts"),
        count_if(is_within_cutoff).alias("movements"),
        F.min(when(is_won, col("event_ts"))).alias("first_won_ts"),
        *(
            agg_func(name, when(isnotnull(name), position)).alias(name)
            for name, agg_func in (
                ("tags_text", max_by),
                ("mailbox", max_by),
                ("business_status", min_by),
            )
            if name in history.columns
        ),
    )
    flattened_df = summary_df.select("*", "last.*").drop("last")
    return flattened_df.withColumn("stage_category", stage_category("stage", rules))


def current_stages(state: DataFrame, rules: BusinessRules) -> DataFrame:
    """Return each current stage's lead count and category, flagging defaulted categories."""
    stage = fill_null("stage", NO_STAGE).alias("stage")
    counts = state.groupBy(stage).agg(count("*").alias("leads"))
    return counts.withColumn("category", stage_category("stage", rules)).select(
        "stage",
        category_sort_order("category").alias("category_no"),
        "category",
        col("category").isin(*CLOSABLE_CATEGORIES).alias("closable"),
        lookup_category("stage", rules).isNull().alias("unclassified"),
        "leads",
    )
