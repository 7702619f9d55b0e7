"""Queries that train and apply ML models on the period's leads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelscope.operators import models
from funnelscope.queries.defaults import AS_OF, crm_model, new_dataset, period_model

# Leads with a later intake date form the holdout set.
LAST_TRAIN_DAY = date(2026, 9, 20)


def win_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each lead's probability of being won within ten days, using only intake features."""
    leads = period_model(spark, data_dir, models.FEATURE_CELLS).history_leads
    return models.score_win_propensity(leads, LAST_TRAIN_DAY)


def won_amount_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each won lead's amount, to impute those that the reports count as zero."""
    leads = period_model(spark, data_dir, models.FEATURE_CELLS).history_leads
    return models.estimate_amounts(leads.where("won"), LAST_TRAIN_DAY)


def journey_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each lead to one of six journey segments, and publish their centroids and sizes."""
    movements = crm_model(spark, data_dir).journeys().movements()
    segmented = models.segment_profiles(models.build_journey_profiles(movements, AS_OF))
    draft = new_dataset(spark, "segments").draft()
    draft.write("centres", models.compute_segment_centroids(segmented))
    draft.publish("centres")
    return segmented.select("lead_id", "total_days", "segment")
