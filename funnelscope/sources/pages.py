"""Validation and parsing of the raw JSON responses (pages) of a CRM pull."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    format_string,
    from_json,
    isnotnull,
    isnull,
    max_by,
    posexplode,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)

from funnelscope.functions.columns import with_columns_no_pushdown
from funnelscope.functions.payloads import parse_json_strict
from funnelscope.operators.ordered import last_per_key
from funnelscope.session import materialize
from funnelscope.sources.schemas import CUSTOM_FIELDS_SCHEMA, STATUSES_SCHEMA
from funnelscope.sources.store import Version

logger = logging.getLogger(__name__)

QUARANTINED_VERDICTS = ("failed", "malformed", "no_list")

_ENVELOPE_SCHEMA = (
    "struct<_links:struct<next:string>,_embedded:map<string,array<variant>>>"
)

_ITEM_SCHEMAS = {
    "events": """
        id string, type string, entity_id long, created_at string,
        value_before string, value_after string""",
    "leads": """
        id long, created_at long, responsible_user_id long, pipeline_id long, status_id long,
        custom_fields_values array<struct<
            field_name:string, field_type:string,
            values:array<struct<value:variant,number:string>>>>,
        _embedded struct<tags:array<struct<name:string>>>""",
    "users": "id long, name string",
    "pipelines": """
        id long, name string,
        _embedded struct<statuses:array<struct<id:long,name:string,sort:int>>>""",
}

# In valid JSON, this can only match a "value" key with a numeric value.
_NUMERIC_VALUE = r'([{,]\s*)"value"\s*:\s*(-?\d[\d.eE+-]*)'

# Sort columns that order an item's duplicates by arrival.
_ARRIVAL_ORDER = ("fetched_at", "page_id", "item_no")


def check_pages(pages: DataFrame) -> DataFrame:
    """Validate each page, adding ``verdict`` and, if valid, ``item_count`` and ``has_next``."""
    status = col("http_status")
    items = col("envelope._embedded")[col("entity")]
    verdict = (
        when(status == 204, "no_content")
        .when(~status.eqNullSafe(200), "failed")
        .when(isnull("envelope"), "malformed")
        .when(items.isNull(), "no_list")
        .otherwise("ok")
    )
    envelope = when(status == 200, parse_json_strict("body", _ENVELOPE_SCHEMA))
    validated = with_columns_no_pushdown(pages, {"envelope": envelope}).withColumns(
        {
            "verdict": verdict,
            "item_count": array_size(items),
            "has_next": items.isNotNull() & isnotnull("envelope._links.next"),
        }
    )
    return validated.drop("envelope")


class Pull:
    """The landed pages of one pull. Invalid items are written to ``quarantine/<entity>``."""

    def __init__(self, version: Version) -> None:
        self._version = version

    @classmethod
    def land(cls, pages: DataFrame, version: Version) -> Pull:
        """Write the pages as JSON Lines files in a single pass.

        Valid pages go to ``pages/shelf=landed`` and invalid ones, with their verdict and body, to
        ``pages/shelf=quarantined``.
        """
        is_valid = col("verdict") == "ok"
        # Valid JSON has line breaks only between tokens, so replacing them with spaces is safe.
        page_json = format_string(
            '{"page_id":%d,"fetched_at":"%s","body":%s}',
            "page_id",
            col("fetched_at").cast("string"),
            regexp_replace("body", r"[\r\n]", " "),
        )
        error_json = to_json(
            struct("page_id", "fetched_at", "http_status", "verdict", "body")
        )
        lines = (
            check_pages(pages)
            .where(col("verdict") != "no_content")
            .select(
                when(is_valid, page_json).otherwise(error_json).alias("line"),
                when(is_valid, "landed").otherwise("quarantined").alias("shelf"),
                "entity",
            )
        )
        version.write("pages", lines, ["shelf", "entity"], form="text")
        if (quarantine_path := version.path("pages/shelf=quarantined")).exists():
            logger.warning(
                "some pages are unusable; they are in %s", quarantine_path.uri
            )
        return cls(version)

    def has(self, entity: str) -> bool:
        """Return whether the pull has any valid page for this entity."""
        return self._version.path(f"pages/shelf=landed/entity={entity}").exists()

    def events(self) -> DataFrame:
        """Return deduplicated events in the ``crm_events`` format, keeping the latest values.

        ``page_id`` and ``item_no`` locate the first occurrence and ``copies`` counts occurrences.
        ``first_copy`` and ``last_copy`` hold the fetch time and position of the first and last.
        """
        items = self._usable_items("events", "id", "created_at")
        arrival_order = struct(*_ARRIVAL_ORDER)
        deduplicated = items.groupBy(col("item.id").alias("event_id")).agg(
            max_by("item", arrival_order).alias("item"),
            F.min(arrival_order).alias("first_copy"),
            F.max(arrival_order).alias("last_copy"),
            count("*").alias("copies"),
        )
        return deduplicated.select(
            "event_id",
            col("item.type").alias("event_type"),
            "item.entity_id",
            col("item.created_at").try_cast("long").alias("created_at"),
            "item.value_before",
            "item.value_after",
            "first_copy.page_id",
            "first_copy.item_no",
            "copies",
            "first_copy",
            "last_copy",
        )

    def cards(self) -> DataFrame:
        """Return all fetched cards in the ``crm_leads`` format, plus ``page_id`` and ``item_no``."""

        def to_raw_json(entry: Column) -> Column:
            return coalesce(entry["number"], to_json(entry["value"]))

        custom_fields = transform(
            "item.custom_fields_values",
            lambda field: struct(
                field["field_name"],
                field["field_type"],
                transform(field["values"], to_raw_json),
            ),
        ).cast(CUSTOM_FIELDS_SCHEMA)
        return self._usable_items("leads", "id").select(
            col("item.id").alias("lead_id"),
            "item.created_at",
            "item.responsible_user_id",
            "item.pipeline_id",
            "item.status_id",
            custom_fields.alias("custom_fields_values"),
            col("item._embedded.tags.name").alias("tags"),
            *_ARRIVAL_ORDER,
        )

    def users(self) -> DataFrame:
        """Return the latest record per user in the ``crm_users`` format, plus arrival columns."""
        users = self._usable_items("users", "id").select(
            col("item.id").alias("user_id"),
            col("item.name").alias("user_name"),
            *_ARRIVAL_ORDER,
        )
        return last_per_key(users, ["user_id"], struct(*_ARRIVAL_ORDER))

    def funnels(self) -> DataFrame:
        """Return the latest valid catalog page (a full snapshot) in the ``crm_funnels`` format."""
        latest_page = max_by("page_id", struct("fetched_at", "page_id"))
        page_id = self._pages("pipelines").agg(latest_page).scalar()
        funnels = self._usable_items("pipelines", "id").where(col("page_id") == page_id)
        return funnels.select(
            col("item.id").alias("pipeline_id"),
            col("item_no").alias("catalog_no"),
            col("item.name").alias("funnel_name"),
            coalesce("item._embedded.statuses", array())
            .cast(STATUSES_SCHEMA)
            .alias("statuses"),
        )

    def last_page(self, entity: str) -> tuple[datetime, int] | None:
        """Return the ``fetched_at`` and ``page_id`` of this entity's latest valid page, if any."""
        (page,) = (
            self._pages(entity).agg(F.max(struct("fetched_at", "page_id"))).first()
        )
        return page and tuple(page)

    def _pages(self, entity: str) -> DataFrame:
        schema = f"""
            page_id long, fetched_at string,
            body struct<_embedded:struct<{entity}:array<string>>>, shelf string, entity string"""
        pages = self._version.read("pages", schema, form="json").where(
            (col("shelf") == "landed") & (col("entity") == entity)
        )
        return pages.withColumn("fetched_at", col("fetched_at").cast("timestamp_ntz"))

    def _usable_items(self, entity: str, *required_keys: str) -> DataFrame:
        """Return the parsed items that have all ``required_keys``, and quarantine the rest."""
        raw_items = self._pages(entity).select(
            "page_id",
            "fetched_at",
            posexplode(f"body._embedded.{entity}").alias("index", "text"),
        )
        # Parsing would normalize 1500.50 to 1500.5, so numeric field values are read as strings.
        quoted = regexp_replace("text", _NUMERIC_VALUE, '$1"number":"$2"')
        parsed = raw_items.withColumn(
            "item",
            from_json(quoted if entity == "leads" else "text", _ITEM_SCHEMAS[entity]),
        )
        missing_key = coalesce(
            *(when(isnull(f"item.{key}"), key) for key in required_keys)
        )
        items = materialize(
            parsed.select(
                "fetched_at",
                "page_id",
                (col("index") + 1).alias("item_no"),
                "item",
                missing_key.alias("lacks"),
                when(missing_key.isNotNull(), col("text")).alias("text"),
            ),
            entity,
        )
        invalid_items = items.where(isnotnull("lacks")).drop("item")
        self._version.report(
            f"quarantine/{entity}", invalid_items, f"unusable {entity}"
        )
        return items.where(isnull("lacks"))
