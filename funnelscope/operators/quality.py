"""Data quality checks for issues that silently distort the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
)

from funnelscope.functions.categories import lead_category
from funnelscope.functions.columns import constant, sum_if, with_columns_no_pushdown
from funnelscope.functions.text import (
    normalize_text,
    normalize_str,
    split_values,
    trim_whitespace,
)
from funnelscope.functions.times import seconds_between
from funnelscope.operators.attribution import TIE
from funnelscope.operators.journeys import Journeys
from funnelscope.operators.mentions import with_tagged_advisors, with_text_matches
from funnelscope.operators.ordered import Lag
from funnelscope.operators.roster import Roster
from funnelscope.settings import WON


def find_shared_leads(portfolio: DataFrame, roster: Roster) -> DataFrame:
    """Return leads attributed to multiple advisors due to a tie or one name containing another."""
    per_lead_df = portfolio.groupBy("lead_id").agg(
        collect_list("advisor").alias("advisors"),
        bool_or(col("criterion") == TIE).alias("tied"),
    )
    return per_lead_df.where(size("advisors") > 1).select(
        "lead_id",
        size("advisors").alias("advisor_count"),
        array_join(array_intersect(roster.names, "advisors"), ", ").alias(
            "advisor_names"
        ),
        when(col("tied"), "tie").otherwise("nested_name").alias("cause"),
    )


def find_unlisted_statuses(
    leads: DataFrame, known_statuses: Sequence[str]
) -> DataFrame:
    """Count leads per business status that no report can select, keeping the original spelling."""
    excluded_statuses = constant(
        ["", *map(normalize_str, known_statuses)], "array<string>"
    )
    statuses = array_distinct(
        transform(split_values("business_status"), trim_whitespace)
    )
    return (
        leads.groupBy("business_status")
        .count()
        .withColumn("status", explode(statuses))
        .where(~array_contains(excluded_statuses, normalize_text("status")))
        .groupBy("status")
        .agg(F.sum("count").alias("leads"))
    )


def compare_tag_rules(cards: DataFrame, roster: Roster) -> DataFrame:
    """Return the lead-advisor pairs matched by some, but not all, of the three tag rules."""
    tagged_df = cards.where(isnotnull("tags_text")).select(
        "lead_id", "tags", "tags_text"
    )
    text_rules = {
        "by_report": roster.spelled_in("tags_text"),
        "by_search": roster.found_in("tags_text"),
    }
    matches_df = with_tagged_advisors(
        with_text_matches(tagged_df, roster, **text_rules), roster
    )
    rule_cols = ("by_audit", *text_rules)
    common_matches = array_intersect(
        array_intersect("by_audit", "by_report"), "by_search"
    )
    return (
        with_columns_no_pushdown(matches_df, {"by_audit": col("advisors")})
        .withColumn(
            "advisor", explode(array_except(concat(*rule_cols), common_matches))
        )
        .select(
            "lead_id",
            "advisor",
            *(array_contains(rule, col("advisor")).alias(rule) for rule in rule_cols),
        )
    )


def find_inconsistent_histories(journeys: Journeys) -> DataFrame:
    """Return leads whose history indicates missing events or whose last stage differs from the card.

    A *gap* is a stage change whose source stage differs from the previous row's target stage.
    """
    catalog = journeys.catalog
    target_stage = array("funnel", "stage")
    steps_df = journeys.steps("funnel_id", "status_id", earlier=Lag(target_stage))
    is_gap = col("is_change") & (array("prev_funnel", "prev_stage") != col("earlier"))
    per_lead_df = steps_df.groupBy("lead_id", "funnel_id", "status_id").agg(
        count_if(is_gap).alias("gaps"),
        F.min(when(is_gap, col("step"))).alias("first_gap_step"),
        F.min(when(~col("is_change"), col("step"))).alias("creation_step"),
        max_by(target_stage, "step").alias("ended_in"),
    )
    card_stage = array(
        catalog.funnel("funnel_id"), catalog.stage("funnel_id", "status_id")
    )
    return per_lead_df.select(
        "lead_id",
        "gaps",
        "first_gap_step",
        isnull("creation_step").alias("no_creation"),
        coalesce(col("creation_step") > 1, lit(False)).alias("created_late"),
        (col("ended_in") != card_stage).alias("card_differs"),
    ).where("gaps > 0 OR no_creation OR created_late OR card_differs")


def find_reversed_wins(journeys: Journeys) -> DataFrame:
    """Return leads that counted as a sale but are no longer won, with their time in won stages."""
    is_won = col("stage_category") == WON
    was_won = col("was_won")
    sort_key = struct(*journeys.order)
    reversal_key = when(was_won & ~is_won, sort_key)
    per_lead_df = (
        journeys.movements("amount", "loss_reason")
        .annotate(was_won=Lag(is_won), prev_ts=Lag("event_ts"))
        .rows.groupBy("lead_id", "amount", "loss_reason")
        .agg(
            F.min(when(is_won, col("event_ts"))).alias("first_won_ts"),
            max_by("stage_category", sort_key).alias("stage_category"),
            count(reversal_key).alias("won_spells"),
            F.max(reversal_key["event_ts"]).alias("reversed_ts"),
            max_by("stage", reversal_key).alias("reversed_to"),
            sum_if(was_won, seconds_between("prev_ts", "event_ts")).alias(
                "seconds_won"
            ),
        )
    )
    category = lead_category("stage_category", "loss_reason", journeys.catalog.rules)
    reversal_cols = ("won_spells", "reversed_ts", "reversed_to", "seconds_won")
    return per_lead_df.where(isnotnull("first_won_ts") & ~is_won).select(
        "lead_id", "first_won_ts", category.alias("category"), "amount", *reversal_cols
    )
