"""Building blocks for column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    expr,
    from_json,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def constant(value: Any, data_type: str) -> Column:
    """Build a nested literal of the given type, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def constant_map(entries: Mapping[Any, Any], key_type: str, value_type: str) -> Column:
    """Build a map literal. Looking up a missing key returns null."""
    pairs = [{"key": key, "value": value} for key, value in entries.items()]
    return map_from_entries(
        constant(pairs, f"array<struct<key:{key_type},value:{value_type}>>")
    )


def is_in_integers(sql_expr: str, values: Iterable[int]) -> Column:
    """Build an ``IN`` predicate for an SQL expression. Scales to thousands of integers."""
    in_list = ", ".join(f"{value}L" for value in values)
    return expr(f"{sql_expr} IN ({in_list})" if in_list else "false")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1).select(inline(constant([], f"array<struct<{schema}>>"))).limit(0)
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Predicate pushdown through a projection inlines the expression of every referenced column, so
    a parser would run once per reference. Filters on a generator's output are not pushed down.
    """
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(record)))


def sum_if(condition: Column, value: Column | int) -> Column:
    """Sum ``value`` over the rows matching the condition, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))


def collect_map(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate a small group with distinct keys into a map. Null keys are skipped."""
    key = as_column(key)
    return map_from_entries(collect_list(when(key.isNotNull(), struct(key, value))))


def concat_ordered(
    sort_key: ColumnOrName, text: ColumnOrName, separator: str
) -> Column:
    """Concatenate a group's non-null strings by ascending ``sort_key``; null if there are none."""
    text = as_column(text)
    items = collect_list(when(text.isNotNull(), struct(sort_key, text.alias("text"))))
    return when(count(text) > 0, array_join(sort_array(items)["text"], separator))


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make column names case-insensitively unique, as Spark requires, by numbering duplicates."""
    seen: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name} ({suffix})"
        seen[candidate.lower()] = candidate
    return list(seen.values())
