"""Advisor effectiveness metrics: close rates, won amounts and rankings.

The input is a *portfolio*: one row per advisor and attributed lead, with the lead's state. A shared
lead is counted once per advisor, including in the totals. Every function aggregates before ranking,
so window partitions contain only one row per advisor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    rint,
    row_number,
    struct,
    when,
)

from funnelscope.functions.columns import collect_map, constant, sum_if
from funnelscope.functions.labels import TOTAL, fill_null
from funnelscope.functions.numbers import sum_money, safe_divide
from funnelscope.functions.text import normalize_text
from funnelscope.settings import CATEGORIES, CLOSABLE_CATEGORIES, WON, BusinessRules

# The count column for each category, in the same order as CATEGORIES.
CATEGORY_COLUMNS = (
    "won",
    "offer",
    "offer_waiting",
    "documentation",
    "captured",
    "lost",
    "no_capacity",
    "deferred",
)

SCORE_COLUMNS = ("won", "closable", "assigned", "net_rate", "gross_rate")


def lead_count_aggregates(leads: Column | int = 1) -> list[Column]:
    """Return the ``won``, ``closable`` and ``assigned`` aggregates, weighting rows by ``leads``."""
    category = col("category")
    return [
        sum_if(category == WON, leads).alias("won"),
        sum_if(category.isin(*CLOSABLE_CATEGORIES), leads).alias("closable"),
        F.sum(lit(leads)).alias("assigned"),
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``net_rate`` (won / closable) and ``gross_rate`` (won / assigned)."""
    return counts.withColumns(
        {
            "net_rate": safe_divide("won", "closable"),
            "gross_rate": safe_divide("won", "assigned"),
        }
    )


def won_amount() -> Column:
    """Return an aggregate that sums the amount granted on currently won leads."""
    return sum_money(when(col("category") == WON, col("amount")))


def _rank_by(group_keys: Sequence[str], *metrics: str) -> Column:
    sort_keys = [desc(metric) for metric in metrics]
    window = Window.partitionBy(*group_keys).orderBy(
        *sort_keys, normalize_text("advisor"), "advisor"
    )
    return row_number().over(window)


def effectiveness_rank(*group_keys: str) -> Column:
    """Rank advisors by net rate, breaking ties by wins and then by name."""
    return _rank_by(group_keys, "net_rate", "won")


def _aggregate_by_advisor_with_total(
    portfolio: DataFrame, group_keys: Sequence[str], *measures: Column
) -> DataFrame:
    grouped = portfolio.groupingSets(
        [[*group_keys, "advisor"], list(group_keys)], *group_keys, "advisor"
    )
    totals = grouped.agg((grouping("advisor") == 0).alias("is_advisor"), *measures)
    return totals.withColumn("advisor", fill_null("advisor", TOTAL))


def advisor_effectiveness(
    portfolio: DataFrame, rules: BusinessRules, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute category counts, close rates, rank and won amount per advisor, plus a TOTAL row.

    Args:
        group_keys: Columns that partition the portfolio into independent reports.
    """
    won, closable, assigned = lead_count_aggregates()
    other_counts = (
        count_if(col("category") == category).alias(column)
        for category, column in zip(CATEGORIES[1:], CATEGORY_COLUMNS[1:])
    )
    counts = _aggregate_by_advisor_with_total(
        portfolio,
        group_keys,
        won,
        *other_counts,
        closable,
        assigned,
        won_amount().alias("won_amount"),
    )
    is_advisor = col("is_advisor")
    return with_rates(counts).select(
        *group_keys,
        "advisor",
        when(is_advisor, effectiveness_rank(*group_keys, "is_advisor")).alias("place"),
        *CATEGORY_COLUMNS,
        *SCORE_COLUMNS[1:],
        when(is_advisor, col("gross_rate") >= rules.target_gross_rate).alias(
            "on_target"
        ),
        "won_amount",
    )


def advisor_amounts(portfolio: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Rank advisors by won amount and add a TOTAL row.

    The average divides by all wins, so a win without an amount lowers it.
    """
    totals = _aggregate_by_advisor_with_total(
        portfolio,
        group_keys,
        lead_count_aggregates()[0],
        won_amount().alias("total_amount"),
    )
    return totals.select(
        *group_keys,
        "advisor",
        when(
            col("is_advisor"), _rank_by([*group_keys, "is_advisor"], "total_amount")
        ).alias("place"),
        "won",
        "total_amount",
        safe_divide(col("total_amount").cast("double"), "won").alias("average_amount"),
    )


def segment_effectiveness(portfolio: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute effectiveness for every subset of the dimensions, labelling rolled-up ones TOTAL.

    The cube multiplies its input rows, so it runs on pre-aggregated counts instead of on leads.
    """
    base_counts = portfolio.groupBy(*dimensions, "category").agg(
        count("*").alias("leads"), F.sum("amount").alias("amount")
    )
    cube = base_counts.cube(*dimensions).agg(
        *lead_count_aggregates(col("leads")), won_amount().alias("won_amount")
    )
    labels = (fill_null(name, TOTAL).alias(name) for name in dimensions)
    return with_rates(cube).select(*labels, *SCORE_COLUMNS, "won_amount")


def summarise_categories(
    portfolio: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each advisor's lead count, share and mean idle days for every category and TOTAL."""
    keys = [*group_keys, "advisor"]
    # Integer hundredths sum exactly, so summation order cannot affect the rounding.
    hundredths = rint(col("idle_days") * 100).cast("decimal(15,0)")
    counts = portfolio.groupingSets([[*keys, "category"], keys], *keys, "category").agg(
        struct(count("*").alias("leads"), F.sum(hundredths).alias("hundredths")).alias(
            "tally"
        )
    )
    by_category = collect_map(fill_null("category", TOTAL), "tally")
    per_advisor = counts.groupBy(*keys).agg(by_category.alias("tallies"))
    stats = col("tallies")[col("category")]
    mean_hundredths = bround(stats["hundredths"] / stats["leads"]).cast("double")
    all_categories = explode(constant([*CATEGORIES, TOTAL], "array<string>"))
    return per_advisor.withColumn("category", all_categories).select(
        *keys,
        "category",
        coalesce(stats["leads"], lit(0)).alias("leads"),
        safe_divide(stats["leads"], col("tallies")[TOTAL]["leads"]).alias("share"),
        (mean_hundredths / 100).alias("mean_idle_days"),
    )


def portfolio_drift(at_cutoff: DataFrame, live: DataFrame) -> DataFrame:
    """Return the advisor-lead pairs that are in only one portfolio or have changed category."""
    join_keys = ["advisor", "lead_id"]
    cutoff_category = col("cutoff_category")
    live_category = col("live_category")
    joined = at_cutoff.select(
        *join_keys, col("category").alias("cutoff_category")
    ).join(
        live.select(*join_keys, col("category").alias("live_category")),
        join_keys,
        "full",
    )
    drift = (
        when(cutoff_category.isNull(), "only_live")
        .when(live_category.isNull(), "only_cutoff")
        .otherwise("moved")
    )
    return joined.where(~cutoff_category.eqNullSafe(live_category)).select(
        *join_keys, drift.alias("drift"), cutoff_category, live_category
    )
