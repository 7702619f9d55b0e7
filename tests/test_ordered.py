"""Tests that sliced windows and joins match a single pass over each sorted group."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, spark_partition_id

from funnelscope.operators import ordered
from funnelscope.operators.ordered import (
    LastNonNull,
    Lead,
    OrderedGroups,
    RowNumber,
    Lag,
    RunningCount,
    first_per_key,
    last_per_key,
)
from tests.support import assert_same_rows, override_row_limits

SCHEMA = "key string, second int, tie int, value int"


def _rows():
    """Generate two hot keys (one null) and many small groups, with duplicate and null `second` values."""
    rng = random.Random(5)
    keys = ["busy"] * 400 + [None] * 150 + [f"k{i % 40}" for i in range(200)]
    rng.shuffle(keys)
    seconds = [None, 1, 1, 1, 2, 3]
    values = [None] * 40 + [1, 2, 3]
    return [
        (key, rng.choice(seconds), tiebreaker, rng.choice(values))
        for tiebreaker, key in enumerate(keys)
    ]


def _brute_force(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1] or 0, row[2]))
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        values = [None, *(row[3] for row in group_rows), None]
        for row_number, row in enumerate(group_rows, 1):
            non_nulls = [
                value for value in values[: row_number + 1] if value is not None
            ]
            last_non_null = non_nulls[-1] if non_nulls else None
            yield *row, row_number, len(non_nulls), values[row_number - 1], values[
                row_number + 1
            ], last_non_null


@pytest.mark.parametrize("max_rows", [1, 10, 64, 100_000])
def test_window_functions_match_brute_force_for_any_slice_size(spark, max_rows):
    rows = _rows()
    with override_row_limits(spark, max_rows):
        groups = OrderedGroups.of(
            spark.createDataFrame(rows, SCHEMA), ["key"], ["second", "tie"]
        )
    annotated = groups.annotate(
        place=RowNumber(),
        known=RunningCount(isnotnull("value")),
        before=Lag("value"),
        after=Lead("value"),
        last=LastNonNull("value"),
    )
    assert_same_rows(annotated.rows.collect(), _brute_force(rows))


def test_slice_boundaries_from_unrelated_table_do_not_affect_results(spark):
    rows = _rows()
    unrelated_df = spark.range(90).selectExpr(
        "if(id < 60, 'busy', 'k1') key", "int(id % 4) second"
    )
    with override_row_limits(spark, 5):
        groups = OrderedGroups.of(
            spark.createDataFrame(rows, SCHEMA),
            ["key"],
            ["second", "tie"],
            sized_like=unrelated_df,
        )
    expected = [row[:5] for row in _brute_force(rows)]
    assert_same_rows(groups.annotate(place=RowNumber()).rows.collect(), expected)


def test_sliced_join_emits_each_match_once(spark):
    rows = _rows()
    labels = [("busy", "x"), ("busy", "y"), ("k1", "z"), ("absent", "w")]
    with override_row_limits(spark, 10):
        groups = OrderedGroups.of(
            spark.createDataFrame(rows, SCHEMA), ["key"], ["second", "tie"]
        )
    joined_df = groups.join(
        spark.createDataFrame(labels, "key string, label string")
    ).rows
    expected = [(*row, label) for row in rows for key, label in labels if key == row[0]]
    assert_same_rows(joined_df.collect(), expected)


def _largest_task_input(groups):
    by_partition = groups.annotate(place=RowNumber()).rows.groupBy(spark_partition_id())
    return max(
        row[1] for row in by_partition.agg(count("place"), F.sum("place")).collect()
    )


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 9) key", "7 second", "id"
    )
    assert (
        _largest_task_input(OrderedGroups(skewed_df, ("key",), ("second", "id"), None))
        > 100_000
    )
    with override_row_limits(session, 1_000):
        assert (
            _largest_task_input(OrderedGroups.of(skewed_df, ["key"], ["second", "id"]))
            < 20_000
        )


def test_results_are_exact_when_slice_boundary_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", 4)
    rows = _rows()
    with override_row_limits(spark, 2):
        numbered_df = ordered.with_row_number(
            spark.createDataFrame(rows, SCHEMA), ["key"], ["second", "tie"], "n"
        )
    assert_same_rows(numbered_df.collect(), [row[:5] for row in _brute_force(rows)])


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, 5, None), ("a", 2, None, 6), ("a", 2, None, 6)], SCHEMA
    )
    assert_same_rows(last_per_key(df, ["key"], "second").collect(), [("a", 2, None, 6)])
    assert_same_rows(
        first_per_key(df, ["key"], "second").collect(), [("a", 1, 5, None)]
    )
