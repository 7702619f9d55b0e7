"""Base classes for streaming jobs: startup, checkpointing and exactly-once writes.

The CRM delivers events weeks late and redelivers them after arbitrary delays, yet results must be
exact. Jobs therefore use neither watermarks nor Spark's state store, where state could never be
evicted. Each job keeps its state in its own tables, and a micro-batch reads only the keys it
affects. Memory use, checkpoint size and restart time do not grow with the number of events.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from funnelscope.paths import SharedPath
from funnelscope.sources.schemas import TABLE_SCHEMAS
from funnelscope.sources.store import Dataset
from funnelscope.sources.upserts import KeyedTable, UpsertTables
from funnelscope.sources.warehouse import Warehouse
from funnelscope.streaming.ledger import EventLedger


class StreamJob(ABC):
    """A job that reads one input table as a stream and stores its ``tables`` in ``folder``.

    The catalog, roster and cards come from ``warehouse``, as of the time the job starts.
    Each micro-batch's writes are committed together with its batch ID, so retrying a batch after
    a failure is idempotent.
    """

    # The input table that defines the feed's schema.
    source: ClassVar[str] = "crm_events"
    tables: ClassVar[Mapping[str, KeyedTable]]

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.folder = SharedPath(self.spark, str(folder))

    def follow(
        self, feed_folder: str, batch_bytes: int = 64 * 1024**3, **trigger: Any
    ) -> StreamingQuery:
        """Call :meth:`start` on a stream of the Parquet files arriving under ``feed_folder``.

        Args:
            batch_bytes: Maximum bytes per trigger. A larger backlog is split across batches.
        """
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.source])
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
        pattern = SharedPath(self.spark, str(feed_folder)).pattern
        return self.start(reader.parquet(pattern, recursiveFileLookup=True), **trigger)

    def start(self, feed: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists.

        Args:
            trigger: Options for ``DataStreamWriter.trigger``, such as ``availableNow=True``.
        """
        writer = self._changes(feed).writeStream
        writer = writer.foreachBatch(partial(self.store_batch, self.stored()))
        writer = writer.option("checkpointLocation", (self.folder / "progress").uri)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def stored(self) -> UpsertTables:
        return UpsertTables(
            Dataset(self.spark, (self.folder / "tables").uri), self.tables
        )

    def store_batch(self, store: UpsertTables, batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.facts.get("batch_id", -1):
            metadata = self._apply(batch, store) or {}
            store.commit(batch_id=batch_id, **metadata)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last committed batch."""

    @abstractmethod
    def _changes(self, feed: DataFrame) -> DataFrame:
        """Build the stateless streaming plan that decodes, filters and projects the feed."""

    @abstractmethod
    def _apply(self, batch: DataFrame, store: UpsertTables) -> Mapping[str, Any] | None:
        """Apply one micro-batch to the tables and return any metadata to commit with it.

        Implementations should evaluate ``batch`` only once.
        """


class DeduplicatingJob(StreamJob):
    """A job that requires deduplicated input. Its ``tables`` must include an event ledger."""

    def _apply(self, batch: DataFrame, store: UpsertTables) -> Mapping[str, Any]:
        ledger = EventLedger(store)
        self._count(ledger.admit(batch), store)
        return ledger.facts

    @abstractmethod
    def _count(self, events: DataFrame, store: UpsertTables) -> None:
        """Update the tables with the new events that this batch added to the ledger."""
