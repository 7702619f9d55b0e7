"""Incremental updates pulled from the CRM since the input tables were created.

The inputs are never modified. Pulled cards, events, users and funnels are stored alongside the
outputs in the input tables' format, and :func:`with_pulls` merges both on read.

Every stored value tracks its source page, and only a later page overwrites it. Merges are therefore
idempotent and order-independent: pulls may arrive late, more than once or in separate batches.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    spark_partition_id,
    struct,
)

from funnelscope.operators.cards import fetch_order, get_latest_fetches
from funnelscope.operators.skew import semi_join
from funnelscope.session import materialize, run_concurrently, scratch_scope
from funnelscope.sources.pages import Pull
from funnelscope.sources.schemas import TABLE_SCHEMAS
from funnelscope.sources.store import Dataset, Version
from funnelscope.sources.upserts import KeyedTable, UpsertTables
from funnelscope.sources.warehouse import FileFingerprint, Warehouse

_PAGE_POSITION_SCHEMA = "page_id long, item_no int"
_ARRIVAL_STRUCT = "struct<fetched_at:timestamp_ntz,page_id:long,item_no:int>"

_EVENT_VALUE_COLUMNS = (
    "event_type",
    "entity_id",
    "created_at",
    "value_before",
    "value_after",
)

PULLED_TABLES = {
    "crm_leads": KeyedTable(
        f"{TABLE_SCHEMAS['crm_leads']}, {_PAGE_POSITION_SCHEMA}", ("lead_id",)
    ),
    "crm_events": KeyedTable(
        f"""
        event_id string, event_type string, entity_id long, created_at long,
        value_before string, value_after string, first_copy {_ARRIVAL_STRUCT}, last_copy {_ARRIVAL_STRUCT}""",
        ("event_id",),
    ),
    "crm_users": KeyedTable(
        f"{TABLE_SCHEMAS['crm_users']}, fetched_at timestamp_ntz, {_PAGE_POSITION_SCHEMA}",
        ("user_id",),
    ),
    "crm_funnels": KeyedTable(TABLE_SCHEMAS["crm_funnels"]),
    # Change log of the leads whose card or events changed in each dataset version.
    "changed_leads": KeyedTable("lead_id long, version_no int"),
}


def read_pulled_pages(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's card and event pages, plus the catalog pages if they were fetched."""
    pages = warehouse.spread_table("crm_pages")
    if warehouse.has("crm_catalog_pages"):
        return pages.union(warehouse.table("crm_catalog_pages"))
    return pages


def get_event_ids_in_feed(pulled: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the distinct event IDs in the stored table ``pulled`` that are also in ``feed``."""
    # Duplicates of an event differ only by partition ID.
    feed_ids = feed.select("event_id", spark_partition_id().alias("origin"))
    return (
        semi_join(feed_ids, pulled.select("event_id"), ["origin"])
        .select("event_id")
        .distinct()
    )


def get_events_missing_from_feed(pulled: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the events in the stored table ``pulled`` that are not in ``feed``."""
    return pulled.join(get_event_ids_in_feed(pulled, feed), "event_id", "left_anti")


def get_newer_cards(
    incoming: DataFrame, stored: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each lead's latest incoming card, if it is new or was fetched after the stored one.

    Args:
        extra_cols: Columns of the stored card to include in the result.
    """
    existing = stored.select(
        "lead_id", fetch_order(stored).alias("stored_as"), *extra_cols
    )
    cards = get_latest_fetches(incoming).join(existing, "lead_id", "left")
    is_newer = isnull("stored_as") | (fetch_order(incoming) > col("stored_as"))
    return cards.where(is_newer).drop("stored_as")


@scratch_scope()
def store_pull(pages: DataFrame, dataset: Dataset) -> Version:
    """Merge a pull into the dataset and commit it atomically; see :func:`merge_pull`."""
    tables = UpsertTables(dataset, PULLED_TABLES)
    return tables.commit(**merge_pull(pages, tables))


def merge_pull(pages: DataFrame, tables: UpsertTables) -> dict[str, Any]:
    """Upsert a pull's changes into the ``PULLED_TABLES`` and return the commit metadata.

    Keeps the latest fetched record for each card, event and user, and the latest catalog in full.
    Invalid pages and items are quarantined.
    """
    pull = Pull.land(pages, tables.draft)
    metadata = {"catalog_page": tables.facts.get("catalog_page")}
    changed_id_dfs = [tables.read("changed_leads").select("lead_id").limit(0)]

    def upsert_cards() -> None:
        cards = tables.upsert(
            "crm_leads", get_newer_cards(pull.cards(), tables.read("crm_leads"))
        )
        changed_id_dfs.append(cards.select("lead_id"))

    def upsert_events() -> None:
        events = materialize(
            _get_changed_events(pull.events(), tables.read("crm_events")), "events"
        )
        tables.upsert("crm_events", events.drop("earlier_entity_id"))
        changed_id_dfs.append(
            events.select(explode(array("entity_id", "earlier_entity_id")))
        )

    def upsert_users() -> None:
        stored = tables.read("crm_users")
        existing = stored.select("user_id", fetch_order(stored).alias("stored_as"))
        joined = pull.users().join(existing, "user_id", "left")
        updates = joined.where(
            isnull("stored_as") | (fetch_order(joined) > col("stored_as"))
        )
        if not updates.isEmpty():
            tables.upsert("crm_users", updates.drop("stored_as"))

    def replace_funnels() -> None:
        funnels = pull.funnels()
        page = pull.last_page("pipelines")
        stored_page = metadata["catalog_page"]
        if not stored_page or page > (
            datetime.fromisoformat(stored_page[0]),
            stored_page[1],
        ):
            tables.replace("crm_funnels", funnels)
            metadata["catalog_page"] = (page[0].isoformat(), page[1])

    writers = {
        "leads": upsert_cards,
        "events": upsert_events,
        "users": upsert_users,
        "pipelines": replace_funnels,
    }
    run_concurrently(
        pages.sparkSession,
        *(writer for entity, writer in writers.items() if pull.has(entity)),
    )
    lead_ids = reduce(DataFrame.union, changed_id_dfs).dropna().distinct()
    tables.upsert(
        "changed_leads", lead_ids.withColumn("version_no", lit(tables.draft.number))
    )
    return metadata


def _get_changed_events(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return merged records for events that are new or have an earlier or later occurrence."""
    record = struct(*_EVENT_VALUE_COLUMNS, "first_copy", "last_copy")
    joined = incoming.select("event_id", record.alias("new")).join(
        stored.select("event_id", record.alias("old")), "event_id", "left"
    )
    changed = joined.where(
        "old IS NULL OR new.first_copy < old.first_copy OR new.last_copy > old.last_copy"
    )
    latest = expr("if(old.last_copy >= new.last_copy, old, new)")
    return changed.select(
        "event_id",
        *(latest[name].alias(name) for name in (*_EVENT_VALUE_COLUMNS, "last_copy")),
        least("new.first_copy", "old.first_copy").alias("first_copy"),
        col("old.entity_id").alias("earlier_entity_id"),
    )


def get_leads_changed_since(tables: UpsertTables, version_no: int) -> DataFrame:
    """Return each ``lead_id`` whose card or events changed after pull version ``version_no``."""
    changes = tables.read("changed_leads").where(col("version_no") > version_no)
    return changes.select("lead_id").distinct()


def with_pulls(warehouse: Warehouse, dataset: Dataset) -> Warehouse:
    """Return a view of the input tables with the pulls in ``dataset`` applied."""
    if not dataset.current():
        return warehouse
    return PulledWarehouse(warehouse, UpsertTables(dataset, PULLED_TABLES))


class PulledWarehouse(Warehouse):
    """Input tables with pulls applied: cards and events are appended, users and funnels replaced."""

    def __init__(self, warehouse: Warehouse, pulled: UpsertTables) -> None:
        super().__init__(warehouse.spark, warehouse.folder.uri, warehouse.rules)
        self._pulled = pulled

    def table(self, name: str) -> DataFrame:
        base_table = super().table(name)
        if not self._pulled.has(name):
            return base_table
        pulled = self._events_ahead if name == "crm_events" else self._pulled.read(name)
        if name in ("crm_users", "crm_funnels"):
            return pulled.select(*base_table.columns)
        return base_table.unionByName(pulled, allowMissingColumns=True)

    def leads_added_to(self, fingerprint: FileFingerprint) -> DataFrame:
        """Also return leads whose pulled events were superseded by new feed records.

        The feed's record takes precedence and may reference a different lead.
        """
        added_ids = self.added_rows("crm_events", fingerprint).select("event_id")
        superseded = self._pulled.read("crm_events").join(
            added_ids, "event_id", "left_semi"
        )
        return super().leads_added_to(fingerprint).union(superseded.select("entity_id"))

    @cached_property
    def _events_ahead(self) -> DataFrame:
        """The pulled events not yet in the feed, with the position of their first occurrence."""
        position = struct("first_copy.page_id", "first_copy.item_no").alias("pulled_as")
        events = self._pulled.read("crm_events").select(
            "event_id", *_EVENT_VALUE_COLUMNS, position
        )
        pulled = materialize(events, "events")
        return materialize(
            get_events_missing_from_feed(pulled, super().table("crm_events")), "events"
        )
