"""Queries that ingest the next pull from the CRM."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelscope.functions.times import timestamp_literal
from funnelscope.operators.cards import compare_mailboxes
from funnelscope.operators.catalog import compare_stages, list_stages
from funnelscope.plans import pulls
from funnelscope.plans.mirror import CrmMirror
from funnelscope.plans.outputs import Outputs
from funnelscope.queries.defaults import (
    AS_OF,
    cast_counters_to_int,
    crm_model,
    new_dataset,
)
from funnelscope.session import new_folder
from funnelscope.sources.pulled import read_pulled_pages, store_pull, with_pulls
from funnelscope.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The next pull was fetched in two batches, before and after this timestamp.
PULL_SPLIT_TS = datetime(2026, 10, 13, 1)


def _pages(warehouse: Warehouse) -> DataFrame:
    return warehouse.spread_table("crm_pages")


def _apply_pull(warehouse: Warehouse, *entities: str) -> Warehouse:
    """Store the pulled ``entities`` and return the updated warehouse that the history job reads."""
    outputs = Outputs(warehouse.spark, new_folder(warehouse.spark, "period"))
    store_pull(
        read_pulled_pages(warehouse).where(col("entity").isin(*entities)), outputs.pulls
    )
    return with_pulls(warehouse, outputs.pulls)


def page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CRM response, quarantine the invalid ones and return all results."""
    pages = _pages(Warehouse(spark, data_dir))
    return pulls.validate_pages(pages, new_dataset(spark, "pages")).read(pulls.VERDICTS)


def event_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pull's event pages into a typed table with one row per event, and return it."""
    warehouse = Warehouse(spark, data_dir)
    version = pulls.ingest_event_pages(
        _pages(warehouse), warehouse.table("crm_events"), new_dataset(spark, "events")
    )
    return version.read(pulls.EVENTS)


def card_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current cards, upsert the pulled cards and return the table."""
    crm = crm_model(spark, data_dir)
    table = pulls.CardTable(new_dataset(spark, "cards"))
    table.create(crm.cards)
    table.merge(
        _pages(crm.warehouse), crm.warehouse.table("crm_users"), crm.warehouse.rules
    )
    return table.read()


def history_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all movements, recompute them for leads affected by the pull and return the table."""
    crm = crm_model(spark, data_dir)
    dataset = new_dataset(spark, "movements")
    table = pulls.MovementTable(dataset, crm.cards, crm.events, crm.warehouse.catalog)
    table.create()
    table.refresh(_pages(crm.warehouse))
    return cast_counters_to_int(table.read(), "step", "seq")


def pull_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the pull with the stored feed by lead, and plan requests for incomplete leads."""
    warehouse = Warehouse(spark, data_dir)
    version = pulls.reconcile_pull(
        _pages(warehouse),
        warehouse.table("crm_events"),
        AS_OF,
        new_dataset(spark, "reconciled"),
    )
    return version.read(pulls.RECONCILIATION)


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pulled stage catalog and return the changes with their affected lead counts."""
    crm = crm_model(spark, data_dir)
    old = crm.warehouse
    new = _apply_pull(crm.warehouse, "pipelines")
    for alias in new.catalog.unknown_aliases:
        logger.warning(
            "the alias %s names a funnel that is not in the new catalog", alias
        )
    stages = (
        list_stages(warehouse.table("crm_funnels"), warehouse.catalog)
        for warehouse in (old, new)
    )
    return compare_stages(*stages, crm.cards, old.rules)


def mailbox_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pulled users and cards, and compare each lead's old and new mailbox names."""
    old = Warehouse(spark, data_dir)
    new = _apply_pull(old, "users", "leads")
    return compare_mailboxes(
        new.table("crm_leads"), old.table("crm_users"), new.table("crm_users")
    )


def apply_late_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the CRM and apply the pull out of order: the later batch, then the earlier one twice.

    Returns a snapshot, after each of the three runs, of the leads with at least one movement.
    """
    warehouse = Warehouse(spark, data_dir)
    mirror = CrmMirror(new_dataset(spark, "mirror"))
    mirror.create(warehouse)
    is_early_batch = col("fetched_at") < timestamp_literal(PULL_SPLIT_TS)
    snapshots = []
    for run_no, batch_filter in enumerate(
        (~is_early_batch, is_early_batch, is_early_batch), 1
    ):
        mirror.apply(read_pulled_pages(warehouse).where(batch_filter))
        snapshots.append(mirror.leads().select(lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.union, snapshots).where("movements > 0")
