"""Exact event deduplication without keeping event IDs in streaming state.

Each job records its processed events in a *ledger*, an append-only table whose files are sorted by
event time. Duplicates of an event share its timestamp, which makes the lookup cheap:

1. An event later than the ledger's high-water mark is new. Most events are, and skip the lookup.
2. For the rest, only nearby time ranges are scanned; Parquet statistics prune everything else.
3. Scanned rows are prefiltered by event ID, so the ledger is not shuffled, however large it grows.

The high-water mark is the only value carried between batches, and duplicates are detected no matter
how late they arrive.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, isnull, lit

from funnelscope.functions.columns import ColumnOrName
from funnelscope.functions.times import timestamp_literal, seconds_between
from funnelscope.operators.events import deduplicate_events
from funnelscope.operators.skew import KeySet
from funnelscope.session import materialize, observe_metrics, scratch_scope
from funnelscope.sources.upserts import KeyedTable, UpsertTables, build_pruning_filter

LEDGER = "events"

_MAX_EVENT_SECOND_KEY = "newest_second"


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a local timestamp to epoch seconds, for use as a numeric lookup key."""
    return seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)


def ledger_table(extra_columns: str) -> dict[str, KeyedTable]:
    """Define a ledger table with ``extra_columns`` in addition to ``event_id`` and ``event_ts``."""
    schema = (
        f"event_second long, event_id string, event_ts timestamp_ntz, {extra_columns}"
    )
    return {
        LEDGER: KeyedTable(schema, sorted_by=("event_second",), spread_by=("event_id",))
    }


class EventLedger:
    """Tracks a job's processed events in its :func:`ledger_table`.

    Attributes:
        facts: Metadata (the high-water mark) that must be committed with the new events.
    """

    def __init__(self, store: UpsertTables) -> None:
        self._stored = store
        self.facts = {
            _MAX_EVENT_SECOND_KEY: (
                store.facts[_MAX_EVENT_SECOND_KEY] if store.has(LEDGER) else None
            )
        }

    def events(self) -> DataFrame:
        return self._stored.read(LEDGER).drop("event_second")

    @scratch_scope()
    def admit(self, batch: DataFrame) -> DataFrame:
        """Deduplicate ``batch``, append its new events to the ledger and return a scan of them."""
        event_second = col("event_second")
        high_water_mark = lit(self.facts[_MAX_EVENT_SECOND_KEY]).cast("long")
        # A null event time or high-water mark forces a lookup, unless there is no ledger yet.
        is_definitely_new = coalesce(
            event_second > high_water_mark, lit(not self._stored.has(LEDGER))
        )
        deduplicated, metrics = observe_metrics(
            deduplicate_events(batch).withColumn(
                "event_second", to_epoch_seconds("event_ts")
            ),
            newest=greatest(F.max(event_second), high_water_mark),
            doubtful=count_if(~is_definitely_new),
        )
        new_events = materialize(deduplicated, "batch")
        if n_candidates := metrics.get["doubtful"]:
            candidates = new_events.where(~is_definitely_new)
            late_events = candidates.join(
                self._ids_near(candidates, n_candidates), "event_id", "left_anti"
            )
            new_events = new_events.where(is_definitely_new).unionByName(late_events)
        inserted = self._stored.upsert(LEDGER, new_events)
        self.facts = {_MAX_EVENT_SECOND_KEY: metrics.get["newest"]}
        return inserted.drop("event_second")

    def _ids_near(self, events: DataFrame, n_events: int) -> DataFrame:
        """Return the ledger's event IDs that match ``events``, possibly with false positives."""
        time_filter = isnull("event_second") | build_pruning_filter(
            events.select("event_second")
        )
        ledger_ids = self._stored.read(LEDGER).where(time_filter).select("event_id")
        return KeySet(events.select("event_id"), n_events).screen(ledger_ids)
