"""Skew-aware window functions and joins over ordered groups.

A window processes each group in a single task, which fails when one group holds a large share of
the rows, such as a lead updated by an automation or an advisor's entire portfolio.
:class:`OrderedGroups` detects skewed groups by sampling and range-partitions them into slices.
Each slice is computed in its own task and combined with one-row summaries of the other slices.
Sampling only determines the split points, so results are exact. Without skewed groups the plan is
a plain window.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from funnelscope.functions.columns import ColumnOrName, as_column, constant_map
from funnelscope.session import materialize

MAX_GROUP_ROWS_SETTING = "spark.funnelscope.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Maximum split points per plan. Each adds at most two rows to the broadcast slice summaries.
MAX_CUTS = 8_192

_SLICE_COLUMN = "_slice"
_SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 8


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is too large for one task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


class WindowMeasure(ABC):
    """A window function whose state can be carried across the slices of a group."""

    def __init__(self, value: ColumnOrName) -> None:
        self.value = as_column(value)

    @abstractmethod
    def summary(self, order: Column) -> Column:
        """Return the partial aggregate of a slice that the other slices need."""

    @abstractmethod
    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return a slice's carry-over value, derived from the other slices' summaries."""

    @abstractmethod
    def along(self, rows: WindowSpec, carry_over: Column) -> Column:
        """Evaluate the measure for each row of a slice, applying its carry-over value."""


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


class RunningSum(WindowMeasure):
    """Cumulative sum of a non-null value through the current row."""

    def summary(self, order: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_cumulative_window(slice_window, -1))

    def along(self, rows: WindowSpec, carry_over: Column) -> Column:
        return F.sum(self.value).over(_cumulative_window(rows, 0)) + coalesce(
            carry_over, lit(0)
        )


class RunningCount(RunningSum):
    """Cumulative count of rows that meet a condition, through the current row."""

    def __init__(self, condition: ColumnOrName) -> None:
        super().__init__(when(as_column(condition), 1).otherwise(0))


class RowNumber(RunningSum):
    """One-based row number within the group, as a 64-bit integer."""

    def __init__(self) -> None:
        super().__init__(lit(1))


class Lag(WindowMeasure):
    """Value from the previous row, or null on the first row."""

    def summary(self, order: Column) -> Column:
        return max_by(self.value, order)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lag(summary).over(slice_window)

    def along(self, rows: WindowSpec, carry_over: Column) -> Column:
        return call_function("lag", self.value, lit(1), carry_over).over(rows)


class Lead(WindowMeasure):
    """Value from the next row, or null on the last row."""

    def summary(self, order: Column) -> Column:
        return min_by(self.value, order)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lead(summary).over(slice_window)

    def along(self, rows: WindowSpec, carry_over: Column) -> Column:
        return call_function("lead", self.value, lit(1), carry_over).over(rows)


class LastNonNull(WindowMeasure):
    """Last non-null value through the current row (forward fill), used for as-of joins."""

    def summary(self, order: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), order))

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(
            _cumulative_window(slice_window, -1)
        )

    def along(self, rows: WindowSpec, carry_over: Column) -> Column:
        return coalesce(
            last(self.value, ignorenulls=True).over(_cumulative_window(rows, 0)),
            carry_over,
        )


@dataclass(frozen=True)
class _SliceBoundaries:
    """Slice assignments for skewed groups, as expressions over the key and order columns."""

    is_cut: Column
    slice_of_row: Column
    slices_of_group: Column


def _search_sorted(value: Column, sorted_values: Column, count: int) -> Column:
    """Count the elements <= ``value`` in a sorted array of length ``count``, by binary search."""
    strides = [1 << bit for bit in reversed(range(count.bit_length()))]

    def search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return when(
                try_element_at(sorted_values, next_index) <= target, next_index
            ).otherwise(index)

        return aggregate(lit(strides), lit(0), advance)

    # Wrap the value in a one-element array so it is evaluated once rather than at every step.
    return F.transform(array(value), search)[0]


def _choose_split_points(candidates_df: DataFrame) -> str:
    """Return evenly spaced ``point`` values within the skewed groups as a sorted JSON array."""
    max_rows = max_group_rows(candidates_df.sparkSession)
    num_partitions = int(
        candidates_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(1.0, _SAMPLES_PER_SLICE / max_rows)
    sample_df = candidates_df.sample(fraction, seed=1).persist()
    try:
        sizes_df = sample_df.groupBy("point.group").agg(
            (F.count("*") / fraction).alias("size")
        )
        skewed_df = sizes_df.where(col("size") > max_rows).orderBy(desc("size"))
        skewed_sizes = dict(skewed_df.take(MAX_CUTS))
        if not skewed_sizes:
            return "[]"

        target_slices = min(MAX_CUTS // 2, _SLICES_PER_PARTITION * num_partitions)
        samples_per_slice = (
            max(max_rows, sum(skewed_sizes.values()) / target_slices) * fraction
        )
        stride = min(_SAMPLES_PER_SLICE, round(samples_per_slice))
        downsampled_df = sample_df.where(
            col("point.group").isin(list(skewed_sizes))
        ).sample(min(1.0, stride / samples_per_slice), seed=2)
        sorted_points = sort_array(collect_list("point"))
        split_points = F.filter(sorted_points, lambda _, i: (i + 1) % stride == 0)
        return downsampled_df.agg(to_json(F.slice(split_points, 1, MAX_CUTS))).first()[
            0
        ]
    finally:
        sample_df.unpersist()


def _plan_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries | None:
    """Compute slice boundaries for skewed groups, or return None if no split is needed."""
    group_hash = xxhash64(*keys)
    sort_key = struct(group_hash.alias("group"), *order)
    candidates_df = rows.select(sort_key.alias("point"))
    splits_json = _choose_split_points(candidates_df)
    split_hashes = [entry["group"] for entry in json.loads(splits_json)]
    if not split_hashes:
        return None

    split_points = sort_array(
        from_json(lit(splits_json), ArrayType(candidates_df.schema[0].dataType))
    )
    slices_by_group = {
        key_hash: list(
            range(
                bisect_left(split_hashes, key_hash),
                bisect_right(split_hashes, key_hash) + 1,
            )
        )
        for key_hash in sorted(set(split_hashes))
    }
    is_split = group_hash.isin(list(slices_by_group))
    slice_id = _search_sorted(sort_key, split_points, len(split_hashes))
    group_slice_ids = constant_map(slices_by_group, "long", "array<int>")[group_hash]
    return _SliceBoundaries(
        is_cut=is_split,
        slice_of_row=coalesce(when(is_split, slice_id), lit(0)),
        slices_of_group=when(is_split, group_slice_ids).otherwise(array(lit(0))),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls first, without ties)."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _cuts: _SliceBoundaries | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_like: DataFrame | None = None,
        is_costly: bool = False,
        largest: int | None = None,
    ) -> OrderedGroups:
        """Build ordered groups from ``rows``, sampling the input to detect and split skewed groups.

        Args:
            sized_like: A proxy table that is cheaper to sample than ``rows``. It must contain the
                keys and the leading order columns, distributed roughly as in ``rows``.
            is_costly: Materialize ``rows`` if any group is split, as split groups are read twice.
            largest: A known upper bound on group size. Sampling is skipped if it fits in one task.
        """
        if largest is not None and largest <= max_group_rows(rows.sparkSession):
            return cls(rows, tuple(keys), tuple(order), None)
        source_df = rows if sized_like is None else sized_like
        boundaries = _plan_slice_boundaries(
            source_df, keys, list(takewhile(source_df.columns.__contains__, order))
        )
        if boundaries:
            rows = rows.withColumn(_SLICE_COLUMN, boundaries.slice_of_row)
            rows = materialize(rows, "slices") if is_costly else rows
        return cls(rows, tuple(keys), tuple(order), boundaries)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COLUMN) if self._cuts else self._rows

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply ``func`` to filter rows or add columns. It must not modify existing columns."""
        return replace(self, _rows=func(self._rows))

    def join(self, lookup_df: DataFrame) -> OrderedGroups:
        """Inner join with a table that has few rows per key, replicating them to each slice."""
        if self._cuts:
            lookup_df = lookup_df.withColumn(
                _SLICE_COLUMN, explode(self._cuts.slices_of_group)
            )
        return replace(self, _rows=self._rows.join(lookup_df, self._task_keys))

    def annotate(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add a column for each measure in a single pass over the sorted rows."""
        window = Window.partitionBy(*self._task_keys).orderBy(*self.order)
        if not self._cuts:
            columns = {name: m.along(window, lit(None)) for name, m in measures.items()}
            return replace(self, _rows=self._rows.withColumns(columns))

        carry_over_df = broadcast(self._carried(measures))
        joined_df = self._rows.join(
            carry_over_df, struct(*self._task_keys) == col("_task"), "left"
        )
        columns = {
            name: m.along(window, col("_carried")[name]) for name, m in measures.items()
        }
        return replace(
            self, _rows=joined_df.withColumns(columns).drop("_task", "_carried")
        )

    @property
    def _task_keys(self) -> list[str]:
        return [*self.keys, _SLICE_COLUMN] if self._cuts else list(self.keys)

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Return carry-over values per slice of each split group, at most ``2 * MAX_CUTS`` rows."""
        sort_key = struct(*self.order)
        summaries_df = (
            self._rows.where(self._cuts.is_cut)
            .groupBy(*self._task_keys)
            .agg(*(m.summary(sort_key).alias(name) for name, m in measures.items()))
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_over_cols = (
            m.carried(col(name), slice_window).alias(name)
            for name, m in measures.items()
        )
        return summaries_df.select(
            struct(*self._task_keys).alias("_task"),
            struct(*carry_over_cols).alias("_carried"),
        )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    largest: int | None = None,
) -> DataFrame:
    """Add a one-based row number per group. Materialize ``rows`` first; it is read repeatedly."""
    return (
        OrderedGroups.of(rows, keys, order, largest=largest)
        .annotate(**{name: RowNumber()})
        .rows
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName
) -> DataFrame:
    """Return the row with the greatest ``order`` per key. Tied rows must be exact duplicates.

    Uses an aggregation, so each task reduces its rows map-side before the shuffle.
    """
    return _one_per_key(rows, keys, order, max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName
) -> DataFrame:
    """Return the row with the smallest ``order`` per key; see :func:`last_per_key`."""
    return _one_per_key(rows, keys, order, min_by)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    agg_func: Callable[..., Column],
) -> DataFrame:
    # Aggregate per column rather than as one struct so unused columns can be pruned from the scan.
    order = as_column(order)
    agg_cols = (
        agg_func(name, order).alias(name) for name in rows.columns if name not in keys
    )
    return rows.groupBy(*keys).agg(*agg_cols)
