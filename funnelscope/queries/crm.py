"""Queries that clean the CRM's raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from funnelscope.operators import cards
from funnelscope.operators.catalog import list_stages
from funnelscope.operators.events import STAGE_ID_COLUMNS, number_events
from funnelscope.queries.defaults import cast_counters_to_int, crm_model, new_dataset
from funnelscope.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def fold_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group card tag spellings by their normalised match key."""
    return cards.summarise_tag_spellings(crm_model(spark, data_dir).fetches)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated creation, stage change and tag events with sequence numbers."""
    events = number_events(crm_model(spark, data_dir).events).select(
        "event_id",
        "lead_id",
        "event_no",
        "event_type",
        "event_ts",
        *STAGE_ID_COLUMNS,
        "added_tags",
    )
    return cast_counters_to_int(events, "event_no")


def card_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the custom fields of each current card and decode their values to text."""
    return cards.explode_custom_fields(crm_model(spark, data_dir).fetches)


def lead_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current card for each lead, with typed columns."""
    return crm_model(spark, data_dir).cards.select(*cards.CARD_TABLE_COLUMNS)


def card_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the card version history derived from repeated fetches."""
    crm = crm_model(spark, data_dir)
    users = crm.warehouse.table("crm_users")
    versions = cards.build_card_versions(crm.fetches, users, crm.warehouse.rules)
    draft = new_dataset(spark, "card-versions").draft()
    stored_versions = draft.write("card_versions", versions)
    draft.publish("card_versions")
    return cast_counters_to_int(stored_versions, "version_no")


def stage_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stages with their display names and order. Log aliases of unknown funnels."""
    warehouse = Warehouse(spark, data_dir)
    for alias in warehouse.catalog.unknown_aliases:
        logger.warning("the alias %s names a funnel that is not in the catalog", alias)
    return list_stages(warehouse.table("crm_funnels"), warehouse.catalog)
