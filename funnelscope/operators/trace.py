"""Trace every known lead through the filters applied between intake and reporting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    size,
    when,
)

from funnelscope.functions.categories import lead_category
from funnelscope.functions.columns import constant, with_columns_no_pushdown
from funnelscope.functions.numbers import sum_money
from funnelscope.operators import attribution
from funnelscope.operators.intake import intake_precedence
from funnelscope.operators.mentions import with_text_matches
from funnelscope.operators.roster import Roster
from funnelscope.settings import WON, BusinessRules

# Intake outcomes, ordered from most to fewest filters passed.
_OUTCOMES = ("kept", "outside", "undated", "lead", "status")

REPORTED = "reported"

# The rules that can exclude a lead, in the order the jobs apply them.
VERDICTS = (
    "no_intake",
    *(f"intake_{outcome}" for outcome in reversed(_OUTCOMES[1:])),
    "no_card",
    "late_ruling",
    "no_movements",
    "no_ruling",
    "business_status",
    "no_advisor",
    "owner_unmatched",
    REPORTED,
)


def trace_leads(
    intake_rows: DataFrame,
    crm_leads: DataFrame,
    roster: Roster,
    statuses: Sequence[str],
    last_ruling_day: date | None,
    rules: BusinessRules,
) -> DataFrame:
    """Return one row per intake or CRM lead, with the first rule that excludes it from the report.

    ``pairs`` counts the advisors the live report attributes the lead to. If the lead has any
    movements, ``category``, ``first_won_ts`` and ``amount`` are included regardless of ``verdict``.

    Args:
        intake_rows: The typed intake rows. A lead's outcome comes from its row that passes the
            most filters.
        crm_leads: The journey summary of all lead cards, with ``tag_dates``.
        statuses: The business statuses included in the report.
    """
    outcomes = constant(_OUTCOMES, "array<string>")
    outcome = col("outcome")
    precedence = when(outcome == "kept", intake_precedence("file_id", "row_no"))
    intake_outcomes_df = (
        intake_rows.dropna(subset="lead_id")
        .groupBy("lead_id")
        .agg(
            min_by(outcome, array_position(outcomes, outcome)).alias("outcome"),
            min_by("origin", precedence).alias("origin"),
        )
    )
    leads_with_matches = with_text_matches(
        crm_leads, roster, spelled=roster.spelled_in("tags_text")
    )
    leads_with_owners = with_columns_no_pushdown(
        attribution.with_owners(leads_with_matches),
        {"owner": attribution.assigned_owner()},
    )
    has_movements = col("movements") > 0
    pair_count = size(
        F.filter("spelled", lambda advisor: ~attribution.has_other_owner(advisor))
    )
    crm_verdict = (
        when(col("ruling_date") > lit(last_ruling_day), "late_ruling")
        .when(~has_movements, "no_movements")
        .when(isnull("ruling_raw"), "no_ruling")
        .when(~attribution.has_status(statuses).eqNullSafe(True), "business_status")
        .when(size("spelled") == 0, "no_advisor")
        .when(pair_count == 0, "owner_unmatched")
        .otherwise(REPORTED)
    )
    crm_verdicts_df = leads_with_owners.select(
        "lead_id",
        crm_verdict.alias("verdict"),
        pair_count.cast("long").alias("pairs"),
        when(
            has_movements, lead_category("stage_category", "loss_reason", rules)
        ).alias("category"),
        "first_won_ts",
        when(has_movements, col("amount")).alias("amount"),
    )

    overall_verdict = (
        when(outcome.isNull(), "no_intake")
        .when(outcome != "kept", concat(lit("intake_"), outcome))
        .otherwise(coalesce("verdict", lit("no_card")))
    )
    trace_df = intake_outcomes_df.join(crm_verdicts_df, "lead_id", "full").withColumn(
        "verdict", overall_verdict
    )
    reported_pairs = when(col("verdict") == REPORTED, col("pairs")).otherwise(0)
    return trace_df.withColumn("pairs", reported_pairs).drop("outcome")


def summarise_verdicts(trace_df: DataFrame) -> DataFrame:
    """Return the ordinal, lead count, currently won count and won amount for every verdict."""
    verdicts = constant(VERDICTS, "array<string>")
    all_verdicts_df = trace_df.sparkSession.range(1).select(
        explode(verdicts).alias("verdict")
    )
    is_won = col("category") == WON
    grouped = trace_df.unionByName(all_verdicts_df, allowMissingColumns=True).groupBy(
        "verdict"
    )
    return grouped.agg(
        array_position(verdicts, col("verdict")).cast("int").alias("verdict_no"),
        count("lead_id").alias("leads"),
        count_if(is_won).alias("won"),
        sum_money(when(is_won, col("amount"))).alias("won_amount"),
    )
