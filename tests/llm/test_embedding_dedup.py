import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from funnelscope.llm.embedding_dedup import (
    EmbeddingSettings,
    Quantizer,
    find_near_duplicate_vectors,
    neighbours_by_angle,
)
from funnelscope.llm.queries import embedding_duplicates
from tests.llm.support import (
    preserves_conflicting_columns,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def make_embeddings_df(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = np.float64(vectors) / np.linalg.norm(
        np.float64(vectors), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = ids
    while (
        component_ids
        != (updated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
    ).any():
        component_ids = updated_ids
    return sorted(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    )


def test_similarity_estimates_are_unbiased_with_calibrated_bounds():
    pair = np.zeros((2, 64))
    pair[0, 0], pair[1, :2] = 1, (0.98, math.sqrt(1 - 0.98**2))
    estimates, margins = [], []
    for seed in range(300):
        quantizer = Quantizer.for_groups_of(
            100, EmbeddingSettings(seed=seed, confidence=1)
        )
        bits, factors = quantizer.encode(pair)
        left, right = (quantizer.decode(bits[[n]], factors[[n]], 64, n) for n in (0, 1))
        estimates.append((left[0] @ right[0].T).item())
        margins.append(quantizer.upper_bounds(left, right).item() - estimates[-1])
    assert np.mean(estimates) == pytest.approx(0.98, abs=0.005)
    assert np.std(estimates) == pytest.approx(np.mean(margins), rel=0.15)


def test_quantized_codes_prune_dissimilar_pairs():
    vectors = np.random.default_rng(1).normal(size=(400, 64))
    quantizer = Quantizer.for_groups_of(400, EmbeddingSettings())
    codes = quantizer.encode(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    bounds = quantizer.upper_bounds(
        quantizer.decode(*codes, 64, 0), quantizer.decode(*codes, 64, 1)
    )
    assert ((bounds >= 0.98) == np.eye(400, dtype=bool)).all()


def test_near_threshold_cluster_chain_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=32) + rng.normal(0, 0.15, (400, 32))
    angles = 0.15 * np.arange(30)
    chain = np.outer(np.cos(angles), np.eye(32)[0]) + np.outer(
        np.sin(angles), np.eye(32)[1]
    )
    vectors = np.float32(
        [*cluster, *chain, *[cluster[0]] * 300, *rng.normal(size=(200, 32)), *chain]
    )
    rows = list(zip(rng.permutation(len(vectors)), vectors, [1] * 930 + [2] * 30))
    actual = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), EmbeddingSettings(block_rows=100)
    )
    assert sorted(actual.drop("embedding", "label").collect()) == brute_force(rows)


def make_anisotropic_vectors(n_vectors):
    """Generate unit vectors with mean cosine similarity 0.7, mimicking real embeddings."""
    vectors = np.random.default_rng(3).normal(
        math.sqrt(0.7), math.sqrt(0.3), (n_vectors, 64)
    )
    return np.float32(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


def test_candidate_pairs_per_vector_grow_sublinearly_for_anisotropic_vectors():
    def count_pairs_per_vector(n_vectors):
        vectors = make_anisotropic_vectors(n_vectors)
        sample = pa.table({"space": [1] * 1_000, "embedding": list(vectors[:1_000])})
        neighbours = neighbours_by_angle(sample, n_vectors)
        quantizer = Quantizer.for_groups_of(n_vectors, EmbeddingSettings(), neighbours)
        codes = (quantizer.encode(chunk)[0] for chunk in np.array_split(vectors, 20))
        bands = np.concatenate([quantizer.band_values(bits) for bits in codes])
        return (
            sum((np.unique(band, return_counts=True)[1] ** 2).sum() for band in bands.T)
            / n_vectors
        )

    assert count_pairs_per_vector(160_000) < min(
        25_000, 3 * count_pairs_per_vector(10_000)
    )


def test_near_duplicates_injected_into_anisotropic_vectors_match_brute_force(
    spark, tmp_path
):
    vectors = make_anisotropic_vectors(3_000)
    vectors[:300] = vectors[300:600] + np.random.default_rng(4).normal(
        0, 0.025, (300, 64)
    )
    rows = list(zip(range(3_000), vectors, [1] * 3_000))
    make_embeddings_df(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = brute_force(rows)
    assert 100 < sum(row[1] for row in expected) < 500
    assert sorted(embedding_duplicates(spark, tmp_path).collect()) == expected


def test_sample_data_matches_brute_force(spark, data_root):
    rows = [tuple(row.values()) for row in read_sample_rows(data_root, "embeddings")]
    assert sorted(
        embedding_duplicates(spark, data_root / "sf0.01").collect()
    ) == brute_force(rows)


def test_handles_invalid_vectors_and_edge_cases(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]] * 2
    singletons = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [
        (30, [1, 2], None),
        (31, [1, 2], None),
        (32, [1, 2, 0], 1),
        (None, [1, 2], 1),
    ]
    duplicates = [
        (1, [1, 2], 1),
        (1, [1, 2], 1),
        (2, [1e38, 2e38], 1),
        (3, [1e-40, 2e-40], 1),
    ]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(
            make_embeddings_df(spark, singletons + duplicates), "kept"
        )
    ).collect()
    expected = [(n, 0, n, True) for n, *_ in singletons] + [
        (n, 3, 1, n == 1) for n, *_ in duplicates
    ]
    assert Counter(
        (r.vec_id, r.n_links, r.component_id, r.kept) for r in actual
    ) == Counter(expected)
    assert preserves_conflicting_columns(actual)


def test_empty_table(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
