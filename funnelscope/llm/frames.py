"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
)

from funnelscope.functions.columns import ColumnOrName
from funnelscope.session import materialize, scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RANGES_PER_PARTITION = 4


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder and clean up the shuffle files."""
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows, label)


def materialize_result(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    path = scratch_folder(spark, label) / "table"
    with scratch_scope(), _shuffle_cleanup(spark):
        result = build()
        result.write.parquet(path.uri)
    return spark.read.schema(result.schema).parquet(path.pattern)


def materialize_union(
    spark: SparkSession, label: str, parts: Iterable[DataFrame]
) -> DataFrame:
    """Append one or more same-schema DataFrames to a table serially to limit shuffle disk usage."""
    path = scratch_folder(spark, label) / "table"
    with _shuffle_cleanup(spark):
        for part in parts:
            part.write.mode("append").parquet(path.uri)
    return spark.read.parquet(path.pattern)


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input in a ``row`` struct and add working columns without name collisions."""
    working_cols = (column.alias(name) for name, column in columns.items())
    return rows.select(*working_cols, struct("*").alias("row"))


def unpack_row(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse :func:`pack_row` and append ``result_cols``, replacing columns of the same name."""
    names = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return rows.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def fingerprint(text: ColumnOrName) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def with_cumulative_offset(
    rows: DataFrame, group_col: str, order_col: str, amount: Column, output_col: str
) -> DataFrame:
    """Add each group's exclusive cumulative sum of ``amount``, and its total as ``group_total``.

    ``order_col`` must be a 64-bit hash. Its leading bits split each group into equal-width ranges,
    and each range is offset by the totals of the preceding ones, so no single task processes a
    whole group. The result does not depend on the number of ranges. ``rows`` is scanned twice.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (_RANGES_PER_PARTITION * n_partitions - 1).bit_length()
    bucketed = rows.withColumn("_range", shiftright(order_col, 64 - range_bits))

    def sum_preceding(value: Column, keys: list[str], sort_col: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    range_totals = bucketed.groupBy(group_col, "_range").agg(
        F.sum(amount).alias("_start")
    )
    range_offsets = range_totals.withColumns(
        {
            "group_total": F.sum("_start").over(Window.partitionBy(group_col)),
            "_start": sum_preceding(col("_start"), [group_col], "_range"),
        }
    )
    offset = col("_start") + sum_preceding(amount, [group_col, "_range"], order_col)
    return (
        bucketed.join(range_offsets, [group_col, "_range"])
        .withColumn(output_col, offset)
        .drop("_range", "_start")
    )
