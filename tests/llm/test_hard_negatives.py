"""Tests for hard-negative mining, compared against a brute-force reference implementation."""

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from funnelscope.llm import hard_negatives
from funnelscope.llm.hard_negatives import (
    MiningRule,
    SortedListIndex,
    mine_hard_negatives,
)
from funnelscope.llm.queries import training_triples
from tests.llm.support import table, with_conflicting_columns


def make_embeddings_df(spark, rows, label_type=pa.int32()):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=label_type,
    )


def clamp_to_int64(value):
    return math.floor(max(-(2**63), min(value, 2**63 - 1)))


def reference_triples(rows, every=50):
    """Compute the expected triples from ``(vec_id, embedding, label)`` rows with distinct ids."""
    valid_rows = [
        (vec_id, [clamp_to_int64(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triples = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % every == 0
    ):
        scored = [
            (clamp_to_int64(sum(map(mul, anchor, v))), i, label)
            for i, v, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            (s, i) for s, i, label in scored if label == anchor_label and i != anchor_id
        ]
        for positive_score, positive_id in positives[:5]:
            negatives = ((s, i) for s, i, label in scored if label != anchor_label)
            candidates = [
                (s, i)
                for s, i in negatives
                if 50 * positive_score <= 100 * s <= 95 * positive_score
            ]
            for rank, (score, negative_id) in enumerate(candidates[:3], 1):
                triples.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return sorted(triples)


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 200), st.integers(1, 4), st.integers(1, 4))
def test_threshold_search_matches_brute_force(seed, n_rows, n_dims, k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (n_rows, n_dims))
    anchor = rng.integers(-2, 3, n_dims)
    allowed = rng.random(n_rows) < 0.8
    score_ranges = rng.integers(-15, 16, (4, 2)).tolist()
    scores = vectors @ anchor
    results = SortedListIndex(vectors).best(anchor, allowed, score_ranges, k)
    for (low, high), (rows, row_scores) in zip(score_ranges, results):
        candidates = np.flatnonzero(allowed & (low <= scores) & (scores <= high))
        assert (
            rows.tolist() == sorted(candidates, key=lambda row: (-scores[row], row))[:k]
        )
        assert row_scores.tolist() == scores[rows].tolist()


@pytest.mark.parametrize("size", [500, 511, 513, 3_000, 10**8])
def test_scores_are_exact_below_and_above_float32_precision_limit(size):
    vectors = size - np.random.default_rng(size).integers(0, 2, (3_000, 64))
    full_range = [(0, 2**62)]
    ((_, scores),) = SortedListIndex(vectors).best(
        vectors[0], np.ones(3_000, bool), full_range, 3_000
    )
    assert scores.tolist() == sorted(vectors @ vectors[0], reverse=True)


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 150),
    st.integers(1, 3),
    st.sampled_from([3, 100]),
)
def test_vectors_of_any_magnitude_are_scored_and_ranked_exactly(
    seed, n_rows, n_dims, k
):
    rng = np.random.default_rng(seed)
    shifts = rng.choice([0, 30, 33, 50, 60], (n_rows, 1))
    vectors = rng.integers(-(2**63), 2**63, (n_rows, n_dims)) >> shifts
    scores = [
        clamp_to_int64(sum(map(mul, vectors[0].tolist(), row)))
        for row in vectors.tolist()
    ]
    full_range = [(-(2**63), 2**63 - 1)]
    ((rows, actual_scores),) = SortedListIndex(vectors).best(
        vectors[0], np.ones(n_rows, bool), full_range, k
    )
    assert rows.tolist() == sorted(range(n_rows), key=lambda row: -scores[row])[:k]
    assert actual_scores.tolist() == [scores[row] for row in rows]


def test_search_stops_early_when_dimensions_are_correlated():
    rng = np.random.default_rng(1)
    direction = np.array([5, -4, 3, 0, -2, 6, 1, -7])
    vectors = rng.integers(-200, 200, (20_000, 1)) * direction + rng.integers(
        -9, 9, (20_000, 8)
    )
    index = SortedListIndex(vectors)
    ((_, scores),) = index.best(direction, np.ones(20_000, bool), [(0, 10**9)], 5)
    assert scores.tolist() == sorted(vectors @ direction, reverse=True)[:5]
    assert index.scored < 1_000


@pytest.mark.parametrize("block_rows, wave_anchors", [(10_000, 10_000), (40, 12)])
def test_results_do_not_depend_on_block_or_anchor_batch_size(
    spark, monkeypatch, block_rows, wave_anchors
):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "WAVE_ANCHORS", wave_anchors)
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.3, (1_000, 6))
    vectors[::3] = vectors[0]
    labels = np.where(rng.random(1_000) < 0.5, 0, rng.integers(1, 30, 1_000))
    rows = list(zip(range(-200, 800), vectors.tolist(), labels.tolist()))
    expected = reference_triples(rows)
    assert (
        sorted(map(tuple, training_triples(make_embeddings_df(spark, rows)).collect()))
        == expected
    )
    assert len(expected) > 250


def test_score_range_is_inclusive_and_ties_break_by_smaller_id(spark):
    scaled = {1: (1, "a"), 2: (100, "a"), 3: (96, "b"), 4: (49, "b"), 7: (95, "c")}
    scaled |= {9: (50, "b"), 8: (50, "b"), 10: (50, "b")}
    rows = [(vec_id, [x / 256], label) for vec_id, (x, label) in scaled.items()]
    triples_df = mine_hard_negatives(
        make_embeddings_df(spark, rows, pa.string()), col("vec_id") == 1
    )
    assert sorted(map(tuple, triples_df.collect())) == [
        (1, 2, 1, 7, 100, 95),
        (1, 2, 2, 8, 100, 50),
        (1, 2, 3, 9, 100, 50),
    ]


def test_handles_edge_case_rows(spark):
    vectors = [
        [1.0, 0.5],
        [0.9, 0.4],
        [0.7],
        [],
        [0.0, 0.0],
        [-1.0, -0.5],
        [0.6, 0.3, 5.0],
    ]
    vectors += [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf],
        [6e6, 1.0],
        [5e6],
        [4e6 + 0.01],
    ]
    vectors += [[1e9, 2.0], [7e8], [3e12, -6e12 + 1], [1e30], [-1e30, 1e30], [-1.7e308]]
    rows = [(vec_id, vector, vec_id % 3) for vec_id, vector in enumerate(vectors * 3)]
    rows.append((99, [0.8, 0.4], None))
    ignored_rows = [rows[1], rows[1], (2, [0.8], 7), (None, [0.8], 1)]
    source_df = with_conflicting_columns(
        make_embeddings_df(spark, rows + ignored_rows),
        "vector",
        "is_anchor",
        "rank",
        "block",
    )
    triples_df = mine_hard_negatives(source_df, col("is_anchor") == "extra")
    assert sorted(map(tuple, triples_df.collect())) == reference_triples(rows, every=1)


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    triples_df = training_triples(make_embeddings_df(spark, []))
    assert triples_df.collect() == []
    assert [dtype for _, dtype in triples_df.dtypes] == ["bigint"] * 2 + ["int"] + [
        "bigint"
    ] * 3
    with pytest.raises(ValueError):
        MiningRule(min_percent=96)
