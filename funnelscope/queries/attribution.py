"""Queries that attribute leads to advisors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, inline, size

from funnelscope.functions.times import in_period, timestamp_literal
from funnelscope.operators import attribution
from funnelscope.operators.history import (
    HISTORY_COLUMNS,
    get_history_as_of,
    build_history_rows,
)
from funnelscope.operators.selection import select_per_advisor
from funnelscope.queries.defaults import (
    PERIOD,
    cast_counters_to_int,
    crm_model,
    period_model,
)
from funnelscope.session import materialize
from funnelscope.settings import Period

# Selects the full history of the advisor's leads that reached the closing funnel.
CLOSING_FUNNEL_SELECTION = """
    SELECT * FROM df
    WHERE lead_id IN (SELECT lead_id FROM df WHERE tags_text LIKE $1)
      AND lead_id IN (SELECT lead_id FROM df WHERE funnel = 'CIERRES')
"""

SECOND_HALF = Period(date(2026, 9, 15), PERIOD.end)


def advisor_tag_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advisors on each lead's card and when each was last tagged."""
    return crm_model(spark, data_dir).tagged().select("lead_id", inline("tag_dates"))


def lead_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner and attribution criterion for each lead tagged with multiple advisors."""
    multi_advisor_leads = attribution.with_owners(
        crm_model(spark, data_dir).tagged()
    ).where(~col("criterion").isin(attribution.NO_ADVISOR, attribution.SOLE_ADVISOR))
    return multi_advisor_leads.select(
        "lead_id",
        array_join("tag_dates.advisor", ", ").alias("candidates"),
        "mailbox",
        attribution.assigned_owner().alias("owner"),
        "criterion",
    )


def lead_owners_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owners of each tagged lead as of the period cutoff."""
    tagged_leads = crm_model(spark, data_dir).tagged().where(size("tag_dates") > 0)
    return attribution.with_owners(
        tagged_leads, timestamp_literal(PERIOD.cutoff)
    ).select(
        "lead_id",
        array_join("owners", ", ").alias("owners"),
        size("owners").alias("owner_count"),
        "criterion",
    )


def advisor_leads_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period's complete leads currently attributed to each advisor."""
    return (
        period_model(spark, data_dir).portfolio().select("advisor", "lead_id", "origin")
    )


def advisor_leads_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period's complete leads attributed to each advisor as of the cutoff."""
    portfolio = period_model(spark, data_dir).portfolio(PERIOD.cutoff)
    return portfolio.select("advisor", "lead_id", "origin")


def advisor_at_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each movement to the most recently tagged advisor as of its event time."""
    crm = crm_model(spark, data_dir)
    return cast_counters_to_int(
        attribution.attribute_movements(crm.journeys(), crm.warehouse.roster), "step"
    )


def custom_advisor_selection(
    spark: SparkSession, data_dir: str, statement: str = CLOSING_FUNNEL_SELECTION
) -> DataFrame:
    """Return the history rows that a user-supplied SQL ``statement`` selects for each advisor."""
    model = period_model(spark, data_dir, store_events=True)
    history_rows = build_history_rows(model.crm.journeys_of_some(model.kept)).select(
        *HISTORY_COLUMNS
    )
    selected_rows = select_per_advisor(
        materialize(history_rows, "history"), model.warehouse.roster, statement
    )
    columns = ("advisor", "lead_id", "step", "event_ts", "funnel", "stage")
    return cast_counters_to_int(selected_rows.select(*columns), "step")


def filtered_history_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history at the cutoff for the first two statuses and rulings in ``SECOND_HALF``."""
    model = period_model(spark, data_dir, store_events=True)
    filtered_leads = model.kept.where(
        attribution.has_status(model.warehouse.business_statuses[:2])
        & in_period("ruling_date", SECOND_HALF)
    )
    history_rows = build_history_rows(
        model.crm.journeys_of_some(filtered_leads)
    ).select("lead_id", "step", "event_ts", "funnel", "stage", "tags_text")
    return cast_counters_to_int(
        get_history_as_of(materialize(history_rows, "history"), PERIOD.cutoff), "step"
    )
