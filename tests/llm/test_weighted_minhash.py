import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from funnelscope.llm import tfidf
from funnelscope.llm import weighted_minhash as minhash
from funnelscope.llm.arrays import mix64
from funnelscope.llm.queries import near_duplicates
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
    tokenize,
)


def brute_force(texts: dict[int, str]) -> dict[int, int]:
    """Map doc IDs to cluster IDs using exact weighted Jaccard on all pairs sharing a shingle."""
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    postings = defaultdict(Counter)
    for text, doc_id in min_id_by_text.items():
        words = tokenize(text)
        for start in range(max(len(words) - 4, 1) if words else 0):
            postings[tuple(words[start : start + 5])][doc_id] += 1

    total_weights = Counter()
    shared_weights = Counter()
    for counts in postings.values():
        idf = 1 - math.log((len(counts) / len(min_id_by_text) + 0.01) / 1.01)
        total_weights.update({doc_id: idf * count for doc_id, count in counts.items()})
        for a, b in combinations(sorted(counts), 2):
            shared_weights[a, b] += idf * min(counts[a], counts[b])

    clusters = {doc_id: min_id_by_text[text] for doc_id, text in texts.items()}
    for (a, b), intersection in shared_weights.items():
        if (
            intersection / (total_weights[a] + total_weights[b] - intersection) >= 0.8
            and clusters[a] != clusters[b]
        ):
            low_id, high_id = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low_id if cluster_id == high_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def test_signature_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(3)
    features = mix64(np.arange(700, dtype=np.uint64))
    base_weights = rng.uniform(0.1, 9, 700)
    for sigma in (0.1, 0.5, 2):
        noisy_weights = base_weights * rng.lognormal(0, sigma, 700)
        signatures = [
            minhash.weighted_minhash(features, weights, 4_000)
            for weights in (base_weights, noisy_weights)
        ]
        similarity = (
            np.minimum(base_weights, noisy_weights).sum()
            / np.maximum(base_weights, noisy_weights).sum()
        )
        assert np.equal(*signatures).mean() == pytest.approx(similarity, abs=0.025)


@pytest.mark.parametrize("fan_out", [3, 4_096])
def test_document_frequencies_are_exact_regardless_of_fan_out(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(tfidf, "MAX_FAN_OUT", fan_out)
    texts = [f"everywhere {random_text(n, n % 20, 'ab')}" for n in range(100)] + [""]
    doc_frequencies = Counter(word for text in texts for word in set(text.split()))

    def sum_frequencies(chunk, postings, frequencies):
        sums = pa.array(
            np.bincount(postings.text, frequencies, len(chunk)), pa.float64()
        )
        return chunk.select(["doc_id"]).append_column("total", sums)

    chunks_df = documents(spark, enumerate(texts)).selectExpr(
        "doc_id DIV 5 AS chunk", "*"
    )
    result_df = tfidf.map_with_frequencies(
        chunks_df, 1, 21, sum_frequencies, "doc_id long, total double"
    )
    expected = (
        sum(doc_frequencies[word] for word in set(text.split())) for text in texts
    )
    assert dict(result_df.collect()) == dict(enumerate(expected))


def test_sample_matches_brute_force(spark, data_root):
    expected = brute_force(
        {d["doc_id"]: d["text"] for d in read_sample_rows(data_root, "documents")}
    )
    rows = near_duplicates(spark, data_root / "sf0.01").collect()
    assert sorted(rows) == sorted(
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    )


def test_clusters_match_brute_force_with_many_pairs_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_ROWS", 16)
    rng = random.Random(6)
    base_words = random_text(1, 150).split()

    def make_variant(num_edits: int) -> str:
        edit_positions = rng.sample(range(0, 150, 6), num_edits)
        return " ".join(
            f"edit{pos}" if pos in edit_positions else word
            for pos, word in enumerate(base_words)
        )

    texts = [make_variant(rng.randint(2, 8)) for _ in range(120)] + [
        random_text(n, 30) for n in range(2, 400)
    ]
    texts += [random_text(999, 50)] * 300
    rng.shuffle(texts)
    expected = brute_force(dict(enumerate(texts)))
    settings = minhash.MinHashSettings(chunk_bytes=20_000)
    actual = minhash.cluster_near_duplicates(
        documents(spark, enumerate(texts)), settings
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert 410 < len(set(expected.values())) < 510


def test_skips_comparing_dissimilar_clusters_in_shared_buckets(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_ROWS", 2)
    original_between_classes = minhash._between_classes
    row_counts = {}

    def spy_between_classes(members_df, threshold):
        tile_assignments_df = original_between_classes(members_df, threshold)
        row_counts.update(members=members_df.count(), seats=tile_assignments_df.count())
        return tile_assignments_df

    monkeypatch.setattr(minhash, "_between_classes", spy_between_classes)
    common_prefix = random_text(1, 320)
    texts = [
        f"{common_prefix} {random_text(group, 50)} copy{n}"
        for group in (2, 3)
        for n in range(60)
    ]
    actual = minhash.cluster_near_duplicates(
        documents(spark, enumerate(texts))
    ).collect()
    assert Counter(row.class_id for row in actual) == {0: 60, 60: 60}
    # Fully tiling a single shared bucket would produce over 7,000 tile assignments.
    assert row_counts["members"] > 100 and row_counts["seats"] < 100


def test_deduplicates_edge_case_rows(spark):
    long_text = random_text(1, 150_000)
    text = random_text(2, 40)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "?!"),
        (6, "Two words"),
        (7, "two, WORDS"),
    ]
    rows += [
        (8, long_text),
        (9, f"other start {long_text}"),
        (10, long_text[:500_000] + random_text(3, 80_000)),
    ]
    rows += [
        (None, text),
        (None, text),
        (11, text),
        (11, text),
        (12, text),
        (12, "unlike any other"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept", "copy", "root")
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    actual = deduplicated_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        [1, 2, 3, 5, 6, 8, 10, 11, None, None]
    )
    assert deduplicated_df.columns == docs_df.columns and preserves_conflicting_columns(
        actual
    )


def test_empty_input_returns_no_rows(spark):
    assert minhash.cluster_near_duplicates(documents(spark, [])).collect() == []
