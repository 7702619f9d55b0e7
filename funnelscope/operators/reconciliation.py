"""Reconcile a CRM pull against the feed to check that each lead has its card and all its events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    expr,
    isnull,
    lit,
    sort_array,
)

from funnelscope.functions.times import timestamp_literal
from funnelscope.operators.events import (
    TRACKED_TYPES,
    filter_events_by_type,
    decode_events,
)
from funnelscope.operators.ordered import with_row_number
from funnelscope.operators.skew import semi_join
from funnelscope.session import materialize

# Maximum number of leads the CRM accepts in a single events request.
MAX_LEADS_PER_REQUEST = 10


def reconcile_leads(
    feed: DataFrame,
    pulled_events: DataFrame,
    pulled_cards: DataFrame,
    cutoff_ts: datetime,
) -> DataFrame:
    """Return ``has_card`` and tracked event counts by reconciliation status for each pulled lead.

    Feed events are ``matched`` if they are also in the pull and ``missing`` otherwise. Events found
    only in the pull are ``recovered`` if they occurred before ``cutoff_ts`` and ``fresh`` otherwise.
    """
    keys = ["lead_id", "event_id"]
    stored_df, pulled_df = (
        filter_events_by_type(decode_events(df), *TRACKED_TYPES)
        for df in (feed, pulled_events)
    )
    card_flags_df = pulled_df.selectExpr("lead_id", "false AS has_card").union(
        pulled_cards.selectExpr("lead_id", "true")
    )
    has_card = F.max("has_card").alias("has_card")
    leads = materialize(card_flags_df.groupBy("lead_id").agg(has_card), "leads")

    in_scope_df = semi_join(
        stored_df.select(*keys), leads.select("lead_id"), ["event_id"]
    )
    combined_df = pulled_df.select(*keys, "event_ts").unionByName(
        in_scope_df, allowMissingColumns=True
    )
    events_df = combined_df.groupBy(*keys).agg(
        bool_or(isnull("event_ts")).alias("is_stored"),
        F.max("event_ts").alias("pulled_ts"),
    )
    is_stored = col("is_stored")
    pulled_ts = col("pulled_ts")
    status_conditions = {
        "matched": is_stored & pulled_ts.isNotNull(),
        "missing": is_stored & pulled_ts.isNull(),
        "recovered": ~is_stored & (pulled_ts < timestamp_literal(cutoff_ts)),
        "fresh": ~is_stored & (pulled_ts >= timestamp_literal(cutoff_ts)),
    }
    counts_df = events_df.groupBy("lead_id").agg(
        *(
            count_if(condition).alias(status)
            for status, condition in status_conditions.items()
        )
    )
    return leads.join(counts_df, "lead_id", "left").fillna(0, list(status_conditions))


def plan_requests(leads: DataFrame) -> DataFrame:
    """Batch incomplete leads in ID order, adding ``request_no``. Expects materialized ``leads``."""
    is_incomplete = (col("missing") > 0) | ~col("has_card")
    incomplete_df = leads.where(is_incomplete).withColumn("queue", lit(0))
    batched_df = with_row_number(incomplete_df, ["queue"], ["lead_id"], "place").select(
        *leads.columns,
        expr(f"(place - 1) DIV {MAX_LEADS_PER_REQUEST} + 1").alias("request_no"),
    )
    return batched_df.unionByName(leads.where(~is_incomplete), allowMissingColumns=True)


def list_requests(planned_df: DataFrame) -> DataFrame:
    """Return one row per request from :func:`plan_requests` with its sorted ``lead_ids``."""
    lead_ids = sort_array(collect_list("lead_id")).alias("lead_ids")
    return planned_df.dropna(subset="request_no").groupBy("request_no").agg(lead_ids)
