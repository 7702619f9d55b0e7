"""Aggregate and rank the reasons for lost leads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, posexplode_outer

from funnelscope.functions.labels import NO_REASON, fill_null
from funnelscope.functions.numbers import safe_divide
from funnelscope.functions.text import split_normalized_values
from funnelscope.operators.ordered import OrderedGroups, RowNumber
from funnelscope.session import materialize
from funnelscope.settings import LOST, NO_CAPACITY


def rank_loss_reasons(portfolio: DataFrame) -> DataFrame:
    """Rank each advisor's loss reasons by descending frequency.

    ``reclassified`` counts the losses that reports do not attribute to the advisor. A lead can
    have several reasons, so an advisor's shares can sum to more than 1.
    """
    exploded_reasons = posexplode_outer(split_normalized_values("loss_reason")).alias(
        "index", "reason"
    )
    lost_leads = portfolio.where(col("stage_category") == LOST)
    reasons = lost_leads.select("advisor", "category", exploded_reasons)
    counts = reasons.groupBy(
        "advisor", fill_null("reason", NO_REASON).alias("reason")
    ).agg(
        count("*").alias("leads"),
        count_if(col("category") == NO_CAPACITY).alias("reclassified"),
        count_if(coalesce("index", lit(0)) == 0).alias("first_reasons"),
    )
    # Reasons can be free text, so their cardinality may approach an advisor's lost lead count.
    materialized_counts = materialize(
        counts.withColumn("rarity", -col("leads")), "reasons"
    )
    loss_totals = materialized_counts.groupBy("advisor").agg(
        F.sum("first_reasons").alias("losses")
    )
    by_advisor = OrderedGroups.of(
        materialized_counts, ["advisor"], ["rarity", "reason"]
    ).join(loss_totals)
    share = safe_divide("leads", "losses").alias("share")
    return by_advisor.annotate(place=RowNumber()).rows.select(
        "advisor", "reason", "leads", "reclassified", share, "place"
    )
