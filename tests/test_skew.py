"""Tests that salting hot keys distributes their rows without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from funnelscope.operators.bloom import MAX_BLOOM_BYTES_SETTING, BloomFilter
from funnelscope.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    salted_join,
    semi_join,
    with_group_totals,
)
from tests.support import assert_same_rows, index_by_key, override_row_limits


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where key 0 and the null key each have a third of the rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 6 + 1 END AS key"
    return spark.range(3_000).selectExpr("id", key_expr)


def test_only_hot_keys_are_salted(rows):
    salted_df = HotKeys.of(rows, ["key"]).deal(rows, ["id"])
    bucket_sizes = index_by_key(salted_df.groupBy("key", SALT_COLUMN).count(), keys=2)
    assert {key for key, salt in bucket_sizes if salt} == {0, None}
    assert max(bucket_sizes.values()) < 300


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    right_df = spark.range(40).selectExpr("id % 20 AS key", "id AS value")
    expected_df = rows.join(right_df, "key", how)
    assert_same_rows(
        salted_join(rows, right_df, ["key"], ["id"], how).collect(),
        expected_df.collect(),
    )


def test_group_totals_match_window_aggregates(rows):
    non_null_df = rows.dropna()
    actual_df = with_group_totals(
        non_null_df, "key", ["id"], least=F.min("id"), size=count("*")
    )
    expected_df = non_null_df.selectExpr(
        "key",
        "id",
        "min(id) OVER (PARTITION BY key)",
        "count(*) OVER (PARTITION BY key)",
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.fixture
def bloom_bytes(spark):
    yield lambda max_bytes: spark.conf.set(MAX_BLOOM_BYTES_SETTING, max_bytes)
    spark.conf.unset(MAX_BLOOM_BYTES_SETTING)


@pytest.mark.parametrize(("limit", "most_others"), [(10**6, 0.01), (10_000, 0.2)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, bloom_bytes, limit, most_others
):
    bloom_bytes(limit)
    bloom_filter = BloomFilter.of(spark.range(0, 200_000, 10), 20_000)
    filtered_df = bloom_filter.screen(
        spark.range(200_000).selectExpr("CAST(id AS int) AS key"), ["key"]
    )
    counts = index_by_key(filtered_df.groupBy(col("key") % 10 == 0).count())
    assert counts[True] == 20_000
    assert 0 < counts[False] < most_others * 180_000


@pytest.mark.parametrize("limit", [0, 256, 10**6])
def test_semi_join_is_exact_regardless_of_bloom_filter_size(
    spark, rows, bloom_bytes, limit
):
    bloom_bytes(limit)
    keys_df = spark.range(900).selectExpr("nullif(id DIV 2 * 3, 3) AS key")
    assert (BloomFilter.of(keys_df, 900) is None) == (limit == 0)
    with override_row_limits(spark, 100):
        actual = semi_join(rows, keys_df, ["id"]).collect()
    assert_same_rows(actual, rows.join(keys_df, "key", "left_semi").collect())
