from collections import Counter

import numpy as np
import pytest

from funnelscope.llm.mixing import (
    SourceMix,
    MixSettings,
    feistel_permute,
    compute_shard_quotas,
    compute_source_targets,
)
from funnelscope.llm.queries import source_mix, tiered_weights
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def test_small_source_shortfall_is_redistributed_by_weight():
    assert compute_source_targets([10, 500, 490], [5, 2, 1], 1_000, 3) == pytest.approx(
        [30, 1940 / 3, 970 / 3]
    )
    assert compute_source_targets([10, 100, 890], [5, 2, 1], 1_000, 3) == [30, 300, 670]
    assert compute_source_targets([0, 10, 10], [5, 0, 1], 100, 3) == [0, 0, 30]
    with pytest.raises(ValueError):
        compute_source_targets([1], [-1], 1, 3)


@pytest.mark.parametrize("shards", [1, 7, 64, 3_000])
def test_blocks_are_assigned_exactly_once_to_balanced_shards(shards):
    quotas = np.array([1_000, 0, 333, 1, 58])
    offsets, counts = map(
        np.array,
        zip(*(compute_shard_quotas(quotas, shards, n, 5) for n in range(shards))),
    )
    assert (counts.sum(axis=0) == quotas).all() and np.ptp(counts.sum(axis=1)) <= 1
    assert (offsets == counts.cumsum(axis=0) - counts).all()


def test_shard_quota_has_hypergeometric_mean_and_variance():
    samples = [
        compute_shard_quotas(np.array([300, 500]), 8, 5, seed)[1][0]
        for seed in range(2_000)
    ]
    assert np.mean(samples) == pytest.approx(37.5, abs=0.4)
    assert np.var(samples) == pytest.approx(100 * 3 / 8 * 5 / 8 * 700 / 799, rel=0.1)


@pytest.mark.parametrize("limit", [1, 2, 5, 64, 1_001])
def test_blocks_are_permuted(limit):
    order = feistel_permute(
        np.arange(limit), np.full(limit, limit), np.full(limit, 9)
    ).tolist()
    assert sorted(order) == list(range(limit)) and (
        limit < 10 or order != sorted(order)
    )


def test_sample_data_mix_meets_source_targets(spark, data_root):
    rows = source_mix(spark, data_root / "sf0.01").collect()
    sizes = {
        d["doc_id"]: len(d["text"].encode().split())
        for d in read_sample_rows(data_root, "documents")
    }
    assert {row.doc_id: row["size"] for row in rows} == sizes
    assert all(row.taken in (n * row["size"] for n in range(4)) for row in rows)

    weights = tiered_weights(sorted({row.source for row in rows}))
    for source, weight in weights.items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].source_size == sum(row["size"] for row in source_rows)
        assert source_rows[0].target >= min(
            0.999999 * sum(sizes.values()) * weight / sum(weights.values()),
            3 * source_rows[0].source_size,
        )
        assert (
            abs(sum(r.taken for r in source_rows) - source_rows[0].target)
            <= max(r["size"] for r in source_rows) / 2 + 1
        )
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(sizes.values())
    )


def reference_targets(sizes, weights):
    """Allocate the total size by weight, redistributing until no source exceeds 3x its size."""
    targets, capped_sources = {}, set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped_sources
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped_sources
        )
        for source, size in sizes.items():
            targets[source] = (
                3 * size
                if source in capped_sources
                else remaining_budget * weights[source] / uncapped_weight
            )
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped_sources |= over_cap


def test_sources_with_duplicate_rows_meet_reference_targets(spark, tmp_path):
    counts = {"a": 3, "b": 100, "c": 100, "d": 20, "e": 700, None: 9}
    rows = [
        (1, random_text(1, 10), source)
        for source, count in counts.items()
        for _ in range(count)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sizes = {source: 10 * count for source, count in counts.items()}
    result = source_mix(spark, tmp_path).collect()
    assert Counter(row.source for row in result) == counts
    for source, target in reference_targets(
        sizes, dict(zip(counts, (5, 2, 1) * 2))
    ).items():
        source_rows = [row for row in result if row.source == source]
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= 5
        assert np.ptp([row.taken for row in source_rows]) <= 10


def test_mix_of_edge_case_rows_does_not_depend_on_partitioning(spark):
    rows = [(n, random_text(n, 5 + n % 9), "large") for n in range(300)]
    rows += [(900, "twice over", "é")] * 300 + [(901, None, "é"), (902, "", "blank")]
    rows += [
        (None, "without\tan id", None),
        (903, "w" * 1_000_000, None),
        (904, "left out", "other"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "shard", "size", "draws")
    weights = {"large": 2, "é": 1, None: 5, "blank": 1}
    settings = MixSettings(shards=4, block_words=16)

    mix = SourceMix(docs_df, weights, settings)
    mixed_rows = mix.documents().collect()
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    # The target for "é" is 1,095 words: (3,297 total - the null source's cap of 12) / 3.
    assert [copy_counts[n] for n in (None, 900, 901, 902, 903, 904)] == [
        3,
        547,
        0,
        0,
        3,
        0,
    ]
    assert {row[:3] for row in mixed_rows} <= set(
        rows
    ) and preserves_conflicting_columns(mixed_rows)
    assert {row.shard for row in mixed_rows if row.source == "large"} == {0, 1, 2, 3}

    repartitioned_usage = (
        SourceMix(docs_df.repartition(5), weights, settings).usage().collect()
    )
    assert len(repartitioned_usage) == len(rows)
    shard_assignments = Counter(
        (row.doc_id, shard) for row in repartitioned_usage for shard in row.shards
    )
    assert shard_assignments == Counter((row.doc_id, row.shard) for row in mixed_rows)


def test_handles_empty_input(spark):
    mix = SourceMix(documents(spark, []), tiered_weights)
    assert mix.usage().collect() == mix.documents().collect() == []
