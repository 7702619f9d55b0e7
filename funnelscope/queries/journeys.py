"""Queries on the journeys of all leads that have a card."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelscope.operators import history
from funnelscope.operators.attribution import has_tag_text
from funnelscope.operators.journeys import (
    CREATION_COLUMNS,
    JOURNEY_CARD_COLUMNS,
    MOVEMENT_COLUMNS,
)
from funnelscope.operators.state import STATE_COLUMNS, current_stages
from funnelscope.plans.history import PIVOT, write_pivot
from funnelscope.queries.defaults import (
    PERIOD,
    cast_counters_to_int,
    crm_model,
    new_dataset,
)
from funnelscope.session import materialize


def lead_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's creation and stage changes with sequence numbers."""
    steps = crm_model(spark, data_dir).journeys().steps()
    return cast_counters_to_int(steps.select(*MOVEMENT_COLUMNS), "step", "seq")


def lead_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movement with display labels, elapsed days and its lead's current category."""
    crm = crm_model(spark, data_dir, store_events=True)
    leads = materialize(crm.state().select(*CREATION_COLUMNS, "category"), "leads")
    movements = crm.journeys().movements("category", leads=leads)
    timeline = history.build_timeline(movements, crm.as_of).rows
    return cast_counters_to_int(
        timeline.select("lead_id", *history.TIMELINE_COLUMNS, "category"), "step"
    )


def stage_first_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's first-entry time per stage (the stage pivot in long format)."""
    return (
        crm_model(spark, data_dir).journeys().aggregate(history.get_first_stage_entries)
    )


def stage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a pivot table with one row per lead and a first-entry time per stage."""
    crm = crm_model(spark, data_dir)
    steps = crm.journeys().steps()
    materialized_steps = materialize(
        steps.select(*MOVEMENT_COLUMNS, "funnel_order", "stage_sort"), "steps"
    )
    draft = new_dataset(spark, "stage-pivot").draft()
    pivot = write_pivot(materialized_steps, draft, crm.warehouse.rules)
    draft.publish(PIVOT)
    return pivot


def funnel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's current funnel and its transitions between funnels."""
    return history.funnel_moves(crm_model(spark, data_dir).journeys().steps())


def lead_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each lead's full journey as a single route string."""
    return history.build_routes(crm_model(spark, data_dir).journeys().steps())


def lead_route_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each lead's route into numbered chunks, for routes too long for a single value."""
    return history.route_parts(crm_model(spark, data_dir).journeys().steps())


def stage_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the leads' current stages with their category and whether a rule covers them."""
    crm = crm_model(spark, data_dir)
    return current_stages(crm.state(), crm.warehouse.rules)


def lead_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's current state: stage, category, first win and idle time."""
    return crm_model(spark, data_dir).state().select(*STATE_COLUMNS)


def lead_state_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's state as of the period cutoff."""
    return crm_model(spark, data_dir).state(cutoff=PERIOD.cutoff).select(*STATE_COLUMNS)


def tag_search(
    spark: SparkSession, data_dir: str, text: str = "Rene Zarviñones"
) -> DataFrame:
    """Return the movements of leads whose tags contain ``text``, ignoring case and accents."""
    crm = crm_model(spark, data_dir)
    matching_cards = crm.cards.where(has_tag_text(text)).select(*JOURNEY_CARD_COLUMNS)
    steps = crm.journeys_of_some(matching_cards).steps()
    columns = ("lead_id", "step", "event_ts", "funnel", "prev_stage", "stage")
    return cast_counters_to_int(steps.select(*columns), "step")
