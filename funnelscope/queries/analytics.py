"""Queries that analyse lead flow through the funnels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelscope.operators import activity, clusters, conversion, transitions
from funnelscope.operators.journeys import JOURNEY_CARD_COLUMNS
from funnelscope.operators.snapshots import daily_occupancy
from funnelscope.queries.defaults import AS_OF, PERIOD, crm_model, period_model


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of each stage-to-stage transition."""
    stays = transitions.get_completed_stays(
        crm_model(spark, data_dir).journeys().movements()
    )
    return transitions.transition_statistics(stays)


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate dwell time quantiles for each stage."""
    stays = transitions.get_completed_stays(
        crm_model(spark, data_dir).journeys().movements()
    )
    return transitions.dwell_quantiles(stays)


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win probability and expected remaining movements for each stage."""
    visits = transitions.visit_counts(crm_model(spark, data_dir).journeys().movements())
    return transitions.compute_win_probabilities(visits)


def stage_occupancy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and stalled leads per stage at the end of each day of the period."""
    return daily_occupancy(crm_model(spark, data_dir).journeys(), PERIOD)


def ordered_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the period's leads that reach offer, documents, capture and win in that order."""
    model = period_model(spark, data_dir)
    cards = model.kept.select(*JOURNEY_CARD_COLUMNS, "origin")
    steps = model.crm.journeys_of_some(cards).steps("origin")
    return conversion.milestone_conversion(steps)


def intake_week_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of leads won within 0 to 28 days for each intake week."""
    last_full_day = AS_OF.date() - timedelta(days=1)
    return conversion.weekly_conversion(
        period_model(spark, data_dir).history_leads, last_full_day
    )


def time_to_win_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-to-win survival curve for the period's leads, with right censoring."""
    return conversion.survival_curve(period_model(spark, data_dir).history_leads, AS_OF)


def approx_active_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of leads that moved per funnel over a rolling 7-day window."""
    return activity.weekly_active_leads(crm_model(spark, data_dir).events, PERIOD)


def approx_busiest_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: leads with a disproportionate share of a day's events."""
    return activity.find_heavy_hitter_leads(crm_model(spark, data_dir).events)


def applicant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster leads into applicants or households by shared personal codes and phone numbers."""
    model = period_model(spark, data_dir, clusters.IDENTITY_CELLS)
    identifiers = clusters.extract_lead_identifiers(
        model.intake_rows, model.warehouse.intake_sources
    )
    return clusters.cluster_leads(identifiers)
