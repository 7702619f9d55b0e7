"""Parquet tables bucketed by key, so that joins and aggregations on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog. The layout is therefore stored in a sidecar
file, and the folder is registered as an external table only while it is in use.
Any session can open it that way, and any other program can read it as plain Parquet.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelscope.paths import SharedPath
from funnelscope.sources.store import InvalidTableError

# Each bucket is processed by one task. Small tables use smaller buckets to maintain parallelism.
MAX_BUCKET_ROWS = 8_000_000
MIN_BUCKET_ROWS = 50_000
_MAX_BUCKETS = 65_536

_LAYOUT_FILE = "_layout.json"


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Return a bucket count, rounded up to a power of two so it is stable as a table grows slowly.

    Unlike shuffle partitions, small buckets are never coalesced, and each writes its own files to
    every downstream output folder. Their number is therefore limited to what keeps the cores busy.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(shuffle_partitions, 2 * spark.sparkContext.defaultParallelism)
    target_buckets = max(
        rows // MAX_BUCKET_ROWS + 1, min(num_tasks, rows // MIN_BUCKET_ROWS)
    )
    return min(_MAX_BUCKETS, 1 << (target_buckets - 1).bit_length())


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, bucketing and sort order.

    Attributes:
        partition: The partition column, which readers can use for partition pruning.
        keys: The columns hashed to assign a row to one of the ``buckets``. Avoid skewed keys.
        order: The sort columns within each key.
    """

    partition: str
    keys: Sequence[str]
    order: Sequence[str]
    buckets: int


class BucketedTable:
    """A write-once Parquet table with a :class:`Layout`."""

    def __init__(self, folder: SharedPath) -> None:
        self._folder, self._spark = folder, folder.spark

    def write(self, layout: Layout, *dfs: DataFrame) -> None:
        """Write the union of ``dfs``. Inputs that already match the bucketing are not shuffled."""
        repartitioned = (df.repartition(layout.buckets, *layout.keys) for df in dfs)
        rows = reduce(DataFrame.unionByName, repartitioned)
        # insertInto resolves columns by position, and the partition column must come last.
        columns = sorted(rows.columns, key=lambda name: name == layout.partition)
        rows = rows.select(*(f"`{name}`" for name in columns))
        with self._declared(layout, rows.schema) as table_name:
            rows.write.insertInto(table_name)
        metadata = {"layout": asdict(layout), "schema": rows.schema.jsonValue()}
        (self._folder / _LAYOUT_FILE).create_text(json.dumps(metadata))

    def read(self) -> DataFrame:
        """Read the table as plain Parquet, ignoring its bucketing."""
        return self._spark.read.schema(self._description()[1]).parquet(
            self._folder.pattern
        )

    @contextmanager
    def open(self) -> Iterator[DataFrame]:
        """Yield a bucketed scan with one task per bucket, valid only inside the ``with`` block."""
        with self._declared(*self._description()) as table_name:
            self._spark.catalog.recoverPartitions(table_name)
            yield self._spark.table(table_name)

    def _description(self) -> tuple[Layout, StructType]:
        if not (layout_file := self._folder / _LAYOUT_FILE).exists():
            raise InvalidTableError(
                f"{self._folder.uri} has no recorded layout: build it again"
            )
        metadata = json.loads(layout_file.read_text())
        return Layout(**metadata["layout"]), StructType.fromJson(metadata["schema"])

    @contextmanager
    def _declared(self, layout: Layout, schema: StructType) -> Iterator[str]:
        """Register an external table and yield its name. Dropping it on exit keeps the files."""
        table_name = f"funnelscope_{uuid.uuid4().hex}"
        bucket_cols = ", ".join(layout.keys)
        sort_cols = ", ".join([*layout.keys, *layout.order])
        location = self._folder.qualified_uri.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
            LOCATION '{location}' PARTITIONED BY ({layout.partition})
            CLUSTERED BY ({bucket_cols}) SORTED BY ({sort_cols}) INTO {layout.buckets} BUCKETS"""
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
