"""Skew-resistant joins and group aggregates.

Hot keys are detected with a count that is partially aggregated before the shuffle, and their rows
are salted across several buckets. At most ``MAX_HOT_KEYS`` keys are salted, which bounds the data
collected and broadcast; any other key then holds less than ``1 / MAX_HOT_KEYS`` of the rows.
Salting affects only partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from funnelscope.functions.columns import ColumnOrName, is_in_integers
from funnelscope.operators.bloom import BloomFilter
from funnelscope.operators.ordered import max_group_rows

# Maximum number of keys broadcast to filter a scan. The default is about 100 MB as a hash table.
MAX_BROADCAST_KEYS_SETTING = "spark.funnelscope.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 2_000_000

MAX_HOT_KEYS = 16_384
MAX_SLICES = 16_384
SLICE_ROWS = 256

# Holds a row's salt bucket: 0 for unsalted keys, otherwise numbered from 1.
SALT_COLUMN = "_key_slice"

_SAMPLES_PER_SLICE = 32


def max_broadcast_keys(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_KEYS_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS))
    )


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key, indexed by key hash."""

    keys: tuple[str, ...]
    slices: pa.Table

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], rows_per_bucket: int = SLICE_ROWS
    ) -> HotKeys:
        """Find the keys with more than ``rows_per_bucket`` rows. ``rows`` may be a sample."""
        counts = rows.groupBy(xxhash64(*keys).alias("_key_hash")).count()
        hot_keys_df = counts.where(col("count") > rows_per_bucket).orderBy(
            desc("count"), "_key_hash"
        )
        num_buckets = least(ceil(col("count") / rows_per_bucket), lit(MAX_SLICES)).cast(
            "int"
        )
        top_keys_df = hot_keys_df.limit(MAX_HOT_KEYS).select(
            "_key_hash", num_buckets.alias(SALT_COLUMN)
        )
        return cls(tuple(keys), top_keys_df.toArrow())

    @classmethod
    def sampled(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Find the keys with too many rows for one task, sampling to avoid a full count."""
        rows_per_bucket = max_group_rows(rows.sparkSession)
        samples_per_bucket = min(rows_per_bucket, _SAMPLES_PER_SLICE)
        return cls.of(
            rows.select(*keys).sample(samples_per_bucket / rows_per_bucket, seed=1),
            keys,
            samples_per_bucket,
        )

    def is_hot(self) -> Column:
        """Return whether a row has a hot key."""
        hashes = self.slices["_key_hash"].to_pylist() if self.slices.num_rows else ()
        keys = ", ".join(f"`{key}`" for key in self.keys)
        return is_in_integers(f"xxhash64({keys})", hashes)

    def deal(self, rows: DataFrame, salt_by: Sequence[ColumnOrName]) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing the ``salt_by`` columns."""
        if not self.slices.num_rows:
            return rows.withColumn(SALT_COLUMN, lit(0))
        salt = (pmod(xxhash64(*salt_by), SALT_COLUMN) + 1).cast("int")
        return self._with_slice_count(rows).withColumn(
            SALT_COLUMN, coalesce(salt, lit(0))
        )

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        if not self.slices.num_rows:
            return lookup_df.withColumn(SALT_COLUMN, lit(0))
        salts = coalesce(sequence(lit(1), SALT_COLUMN), array(lit(0)))
        return self._with_slice_count(lookup_df).withColumn(SALT_COLUMN, explode(salts))

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        salt_by: Sequence[ColumnOrName],
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner or left (outer, semi, anti) join to a table with few rows per key."""
        if not self.slices.num_rows:
            return rows.join(lookup_df, list(self.keys), how)
        # Force a sort-merge join: Spark's size estimate ignores replication, so it might broadcast.
        replicated_df = self.copy(lookup_df).hint("merge")
        return (
            self.deal(rows, salt_by)
            .join(replicated_df, [*self.keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def distinct(self, rows: DataFrame, salt_by: Sequence[ColumnOrName]) -> DataFrame:
        """Deduplicate rows in one shuffle, partitioned by key and, for hot keys, by salt."""
        if not self.slices.num_rows:
            return rows.repartition(*self.keys).distinct()
        return (
            self.deal(rows, salt_by)
            .repartition(*self.keys, SALT_COLUMN)
            .distinct()
            .drop(SALT_COLUMN)
        )

    def _with_slice_count(self, rows: DataFrame) -> DataFrame:
        bucket_counts_df = broadcast(rows.sparkSession.createDataFrame(self.slices))
        joined_df = rows.join(
            bucket_counts_df, xxhash64(*self.keys) == col("_key_hash"), "left"
        )
        return joined_df.drop("_key_hash")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[ColumnOrName],
    how: str = "inner",
) -> DataFrame:
    """Eagerly detect the hot keys of ``rows``, then join using :meth:`HotKeys.join`."""
    return HotKeys.of(rows, keys).join(rows, lookup_df, salt_by, how)


class KeySet:
    """A set of keys, prepared once and reused to filter large tables.

    The keys are counted first. A small set is broadcast, so rows are filtered during the scan.
    For a large set, a Bloom filter drops nearly all non-matching rows during the scan. Only the
    remaining rows are shuffled for the exact join, with hot keys salted.

    Args:
        keys_df: A materialized table whose columns together form the key.
        size: Its row count, if already known from writing it.
    """

    def __init__(self, keys_df: DataFrame, size: int | None = None) -> None:
        self._wanted = keys_df
        size = keys_df.count() if size is None else size
        self._is_small = size <= max_broadcast_keys(keys_df.sparkSession)
        self._bloom = None if self._is_small else BloomFilter.of(keys_df, size)

    def screen(self, rows: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """Prefilter rows without a shuffle. False positives may remain until :meth:`confirm`.

        Args:
            keys: The key columns in ``rows``, if they are named differently there.
        """
        keys = list(keys or self._wanted.columns)
        if self._is_small:
            return rows.join(broadcast(self._wanted.toDF(*keys)), keys, "left_semi")
        return self._bloom.screen(rows, keys) if self._bloom else rows

    def confirm(
        self,
        prefiltered_df: DataFrame,
        salt_by: Sequence[ColumnOrName] = (),
        distinct: bool = False,
        sized_like: DataFrame | None = None,
    ) -> DataFrame:
        """Remove the false positives left by :meth:`screen`.

        Callers can project narrower rows between the two steps to shuffle less data.

        Args:
            salt_by: Columns that distinguish a key's rows, used for salting if keys can be hot.
            distinct: Also deduplicate rows in the same shuffle; see :meth:`HotKeys.distinct`.
            sized_like: A table with the same hot keys that is cheaper to sample.
        """
        if self._is_small and not distinct:
            return prefiltered_df
        keys = self._wanted.columns
        sample_source_df = prefiltered_df if sized_like is None else sized_like
        hot_keys = (
            HotKeys.sampled(sample_source_df, keys)
            if salt_by
            else HotKeys(tuple(keys), pa.table({}))
        )
        if self._is_small:
            return hot_keys.distinct(prefiltered_df, salt_by)
        # Use an inner join: Spark would push a semi join and its shuffle below the projection.
        replicated_keys_df = hot_keys.copy(self._wanted.distinct()).hint("merge")
        rows = hot_keys.deal(prefiltered_df, salt_by).join(
            replicated_keys_df, [*keys, SALT_COLUMN]
        )
        return (rows.distinct() if distinct else rows).drop(SALT_COLUMN)


def semi_join(
    rows: DataFrame, keys_df: DataFrame, salt_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return rows matching the materialized ``keys_df`` on all its columns; see :class:`KeySet`."""
    key_set = KeySet(keys_df)
    return key_set.confirm(key_set.screen(rows), salt_by)


def with_group_totals(
    rows: DataFrame, key: str, salt_by: Sequence[ColumnOrName], /, **aggregates: Column
) -> DataFrame:
    """Add each group's fixed-size aggregates to its rows. ``rows`` is scanned twice.

    Small groups are aggregated in a window. The aggregates of the largest groups are broadcast, so
    their rows do not have to be shuffled to a single partition.
    """
    totals_struct = struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    ).alias("_totals")
    groups_df = rows.groupBy(key).agg(count("*").alias("_rows"), totals_struct)
    hot_groups_df = groups_df.where(col("_rows") > SLICE_ROWS).orderBy(
        desc("_rows"), key
    )
    joined_df = rows.join(
        broadcast(hot_groups_df.limit(MAX_HOT_KEYS).drop("_rows")), key, "left"
    )

    is_hot = isnotnull("_totals")
    window = Window.partitionBy(key, when(is_hot, xxhash64(*salt_by)))
    columns = {
        name: when(is_hot, col("_totals")[name]).otherwise(aggregate.over(window))
        for name, aggregate in aggregates.items()
    }
    return joined_df.withColumns(columns).drop("_totals")
