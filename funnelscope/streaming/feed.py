"""Streaming jobs that compute per-key results from the event feed alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from funnelscope.functions.labels import NO_STAGE, fill_null, stage_label
from funnelscope.functions.times import as_date, time_bucket_start
from funnelscope.operators.events import (
    FEED_ORDER,
    LEAD_ADDED,
    STATUS_CHANGED,
    TRACKED_TYPES,
    has_lead_and_timestamp,
    filter_events_by_type,
    decode_events,
)
from funnelscope.sources.upserts import KeyedTable, UpsertTables
from funnelscope.streaming.jobs import DeduplicatingJob
from funnelscope.streaming.ledger import EventLedger, ledger_table, to_epoch_seconds

_STAGE_COLUMNS = ("to_funnel_id", "to_status_id")
_STAGE_SCHEMA = "to_funnel_id long, to_status_id long"


class EventLanding(DeduplicatingJob):
    """Ingests each tracked event exactly once, quarantining those with no lead or timestamp."""

    tables = ledger_table(f"lead_id long, event_type string, {_STAGE_SCHEMA}")

    def result(self) -> DataFrame:
        return self._events().where(has_lead_and_timestamp())

    def quarantined(self) -> DataFrame:
        return self._events().where(~has_lead_and_timestamp())

    def _events(self) -> DataFrame:
        event_day = as_date("event_ts").alias("event_day")
        events = EventLedger(self.stored()).events()
        return events.select(
            "event_id", "lead_id", "event_type", "event_ts", event_day, *_STAGE_COLUMNS
        )

    def _changes(self, feed: DataFrame) -> DataFrame:
        events = decode_events(feed.where(col("event_type").isin(*TRACKED_TYPES)))
        return events.select(
            "event_id", "lead_id", "event_type", "event_ts", *_STAGE_COLUMNS
        )

    def _count(self, events: DataFrame, store: UpsertTables) -> None:
        """No-op: the ledger itself is the landing table."""


class CurrentStage(DeduplicatingJob):
    """Tracks each lead's current stage. An out-of-order event never overwrites a newer one."""

    tables = {
        **ledger_table(
            f"lead_id long, is_change boolean, feed_no long, {_STAGE_SCHEMA}"
        ),
        "leads": KeyedTable(
            """
            lead_id long, funnel string, stage string, category string, changes long,
            last struct<event_ts:timestamp_ntz,feed_no:long,event_id:string,
                to_funnel_id:long,to_status_id:long>""",
            ("lead_id",),
        ),
    }

    def result(self) -> DataFrame:
        leads = self.stored().read("leads").withColumn("last_ts", col("last.event_ts"))
        return leads.select(
            "lead_id", "last_ts", "funnel", "stage", "category", "changes"
        )

    def _changes(self, feed: DataFrame) -> DataFrame:
        is_change = (col("event_type") == STATUS_CHANGED).alias("is_change")
        events = filter_events_by_type(decode_events(feed), LEAD_ADDED, STATUS_CHANGED)
        return events.select("lead_id", is_change, *FEED_ORDER, *_STAGE_COLUMNS)

    def _count(self, events: DataFrame, store: UpsertTables) -> None:
        existing = store.read("leads", among=events.select("lead_id").distinct())
        updates = events.select(
            "lead_id", struct(*FEED_ORDER, *_STAGE_COLUMNS), expr("int(is_change)")
        )
        per_lead = (
            existing.select("lead_id", "last", "changes")
            .union(updates)
            .groupBy("lead_id")
            .agg(F.max("last").alias("last"), F.sum("changes").alias("changes"))
        )
        catalog = self.warehouse.catalog
        id_columns = [f"last.{name}" for name in _STAGE_COLUMNS]
        label_columns = {
            "funnel": catalog.funnel(id_columns[0]),
            "stage": catalog.stage(*id_columns),
            "category": catalog.stage_category(*id_columns),
        }
        store.upsert("leads", per_lead.withColumns(label_columns))


class HourlyStageEntries(DeduplicatingJob):
    """Counts entries into each stage per hour. Late events are bucketed by event time."""

    tables = {
        **ledger_table(
            "first_second long, hour_start timestamp_ntz, stage_label string"
        ),
        "entries": KeyedTable(
            "first_second long, hour_start timestamp_ntz, stage_label string, entries long",
            ("first_second", "stage_label"),
        ),
    }

    def result(self) -> DataFrame:
        return self.stored().read("entries").drop("first_second")

    def _changes(self, feed: DataFrame) -> DataFrame:
        catalog = self.warehouse.catalog
        label = stage_label(
            catalog.funnel("to_funnel_id"), catalog.stage(*_STAGE_COLUMNS)
        )
        hour_start = time_bucket_start("event_ts", 3_600)
        return filter_events_by_type(decode_events(feed), STATUS_CHANGED).select(
            "event_id",
            "event_ts",
            to_epoch_seconds(hour_start).alias("first_second"),
            hour_start.alias("hour_start"),
            fill_null(label, NO_STAGE).alias("stage_label"),
        )

    def _count(self, events: DataFrame, store: UpsertTables) -> None:
        keys = ("first_second", "hour_start", "stage_label")
        counts = (
            store.read("entries", among=events.select("first_second").distinct())
            .unionByName(events.select(*keys, lit(1).alias("entries")))
            .groupBy(*keys)
            .agg(F.sum("entries").alias("entries"))
        )
        store.upsert("entries", counts)
