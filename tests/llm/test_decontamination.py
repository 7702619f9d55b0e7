import hashlib
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelscope.llm import decontamination
from funnelscope.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    find_contamination,
    build_suffix_array,
)
from funnelscope.llm.queries import benchmark_overlap
from funnelscope.llm.words import split_words
from funnelscope.session import shared_folder
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
    tokenize,
)


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def brute_force(texts, items, ngram_size=13):
    """Yield the word count, matched word count and matched benchmark item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        size = min(ngram_size, len(words := tokenize(text)))
        for start in range(len(words) - size + 1 if size else 0):
            ngram_index[tuple(words[start : start + size])].add(item_id)
    sizes = set(map(len, ngram_index))
    for words in map(tokenize, texts):
        hit_positions, matched_ids = set(), set()
        for start, size in (
            (start, size) for size in sizes for start in range(len(words) - size + 1)
        ):
            if item_ids := ngram_index.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                matched_ids |= item_ids
        yield len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ9_ é\0\n")))
def test_split_words_respects_document_boundaries(texts):
    words, counts = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.to_pylist() == [word for text in texts for word in tokenize(text)]
    assert counts.tolist() == [len(tokenize(text)) for text in texts]


@given(st.lists(st.integers(0, 2)))
def test_suffix_array_is_sorted(tokens):
    tokens = [*tokens, -1]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens)).tolist() == expected


def test_sample_data_matches_brute_force(spark, data_root):
    docs = read_sample_rows(data_root, "documents")
    items = [tuple(item.values()) for item in read_sample_rows(data_root, "benchmark")]
    actual = {
        row.doc_id: row[1:6]
        for row in benchmark_overlap(spark, data_root / "sf0.01").collect()
    }
    for doc, (n_words, n_hit, matched_ids) in zip(
        docs, brute_force((d["text"] for d in docs), items)
    ):
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        assert actual[doc["doc_id"]] == (
            n_words,
            n_hit,
            len(matched_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )
    assert any(row[-1] for row in actual.values())


@pytest.mark.parametrize(
    ("block_bytes", "sent_bytes"), [(400, 0), (400, 1 << 30), (1 << 20, 0)]
)
def test_results_are_independent_of_sharding_and_block_size(
    spark, monkeypatch, block_bytes, sent_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", sent_bytes)
    rng = random.Random(4)

    def generate_text(min_words: int, max_words: int) -> str:
        return " ".join(
            rng.choices(["a", "B,", "c", "É"], k=rng.randint(min_words, max_words))
        )

    items = [(n % 20, generate_text(3, 14)) for n in range(24)] + [
        (None, "c c c"),
        (30, None),
        (31, "?"),
    ]
    rows = [(n % 70 or None, generate_text(0, 60)) for n in range(80)] + [
        (1, None),
        (2, "a " * 50_000),
    ] * 2
    rule = ContaminationRule(window=5, shard_bytes=500, block_bytes=block_bytes)
    docs = with_conflicting_columns(documents(spark, rows), "items", "n_hit")
    actual = find_contamination(
        docs, make_benchmark_df(spark, items + items[:2]), rule
    ).collect()
    expected = brute_force((row.text for row in actual), items, 5)
    assert [(row.n_words, row.n_hit, row["items"]) for row in actual] == list(expected)
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)

    scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
    schemas = [
        str(pq.read_schema(file))
        for file in scratch_dir.glob("*-matches-*/*/*.parquet")
    ]
    assert (schemas or block_bytes > 400) and not any(
        "text" in schema for schema in schemas
    )


def test_locates_longest_matches_and_removes_docs_at_five_percent_overlap(spark):
    item_words = random_text(1, 40).split()
    passage = " ".join(item_words[5:25]).upper()
    rows = [
        (n, f"{random_text(2, 7)} {passage} {random_text(3, n_trailing)}")
        for n, n_trailing in ((1, 373), (2, 374))
    ]
    docs = documents(spark, [*rows, (3, " ".join(item_words[:12]))])
    benchmark = make_benchmark_df(spark, [(8, " ".join(item_words))])
    matches = [row.matches for row in find_contamination(docs, benchmark).collect()]
    assert matches == [[(7, 20, "8", 5)], [(7, 20, "8", 5)], []]
    assert decontaminate(docs, benchmark).collect() == docs.collect()[1:]


def test_empty_tables(spark):
    docs = documents(spark, [(1, "some words")])
    assert decontaminate(docs, make_benchmark_df(spark, [])).collect() == docs.collect()
    assert (
        decontaminate(
            documents(spark, []), make_benchmark_df(spark, [(1, "words")])
        ).collect()
        == []
    )
