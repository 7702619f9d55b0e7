import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from funnelscope.llm import suffix_dedup
from funnelscope.llm.queries import repeated_passages
from funnelscope.llm.suffix_dedup import remove_repeated_substrings
from funnelscope.llm.suffixes import column_suffix_arrays, longest_previous_factors
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def common_prefix_length(left: bytes, right: bytes) -> int:
    return len(os.path.commonprefix([left, right]))


def brute_force(texts, min_length, keep_first):
    """Yield the removed byte ranges and remaining bytes of each text after deduplication."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[pos : pos + min_length]
        for text in texts
        for pos in range(len(text) - min_length + 1)
    )
    seen = set()
    for text in texts:
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            if counts[window := text[pos : pos + min_length]] > 1:
                if window in seen or not keep_first:
                    removal_mask[pos : pos + min_length] = b"\1" * min_length
                seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield [match.span() for match in re.finditer(b"\1+", removal_mask)], kept_bytes


def assert_matches_brute_force(spark, texts, min_length, keep_first):
    rows = remove_repeated_substrings(
        documents(spark, enumerate(texts)), min_length, keep_first
    ).collect()
    actual = [(row.removed, row.kept_bytes) for row in sorted(rows)]
    assert actual == list(brute_force(texts, min_length, keep_first))


@given(st.text("ab", min_size=1, max_size=80))
def test_longest_previous_factors(text):
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    lcp = [
        0,
        *(
            common_prefix_length(text[a:], text[b:])
            for a, b in zip(suffix_array, suffix_array[1:])
        ),
    ]
    for pos, length, source_rank in zip(
        suffix_array, *longest_previous_factors(np.array(suffix_array), np.array(lcp))
    ):
        assert length == max(
            (
                common_prefix_length(text[pos:], text[prev_pos:])
                for prev_pos in range(pos)
            ),
            default=0,
        )
        if length:
            assert (
                suffix_array[source_rank] < pos
                and common_prefix_length(text[pos:], text[suffix_array[source_rank] :])
                == length
            )


def test_induced_suffix_arrays_are_sorted():
    rng = np.random.default_rng(2)
    matrix = rng.choice(np.uint8([0, 200]), (90, 9))
    buckets = np.sort(rng.integers(0, 3, 90))
    for column, suffix_array, lcp in column_suffix_arrays(matrix, buckets, 5):
        suffixes = [
            bytes([buckets[row], *matrix[row, column:]]) for row in suffix_array
        ]
        assert suffixes == sorted(suffixes)
        assert lcp.tolist() == [
            0,
            *(
                max(common_prefix_length(a, b) - 1, 0)
                for a, b in zip(suffixes, suffixes[1:])
            ),
        ]


def test_sample_matches_brute_force(spark, data_root):
    docs = read_sample_rows(data_root, "documents", "sf0.001")
    actual = {
        row[0]: row[1:]
        for row in repeated_passages(spark, data_root / "sf0.001").collect()
    }
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force([d["text"] for d in docs], 200, False)
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert actual[doc["doc_id"]] == (
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        )
    assert any(row[2] for row in actual.values())


@pytest.mark.parametrize(("size", "keep_first"), [(13, True), (13, False), (40, True)])
def test_overlapping_periodic_and_long_texts(spark, size, keep_first):
    rng = random.Random(size)
    long_text = random_text(1, 12_000)
    texts = [
        "".join(rng.choices(["a", "b", "é", "abab"], k=rng.randint(0, 90)))
        for _ in range(60)
    ]
    texts += [
        None,
        "",
        "z" * 70_000,
        "x" + "period " * 40 + "y",
        "q" * size,
        "r" * (size + 1),
    ]
    texts += [
        long_text,
        long_text[32_700:32_900],
        long_text[: size - 1],
        "tail" + long_text[-size:],
    ]
    assert_matches_brute_force(spark, texts, size, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_finds_all_repeats_when_buckets_are_split(spark, monkeypatch, keep_first):
    monkeypatch.setattr(suffix_dedup, "_SAMPLED_SHARE", 1.0 if keep_first else 0.0)
    monkeypatch.setattr(suffix_dedup, "_RUNS_PER_ARRAY", 40)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    texts = [
        f"{random_text(n // 2, 1)} a common line {random_text(n % 97, 2)}"
        for n in range(150)
    ]
    assert_matches_brute_force(
        session, texts + [random_text(7, 9)] * 100, 24, keep_first
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "same words"),
        (5, "same words"),
        (5, "same words"),
        (5, "ñandú"),
        (6, "éandú"),
    ]
    actual = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows), "removed", "spans"), 4
    ).collect()
    assert Counter((row.doc_id, row.kept_text) for row in actual) == Counter(
        [(None, ""), (5, "same words"), (5, "same words"), (5, "ñandú"), (6, "é")]
    )
    assert preserves_conflicting_columns(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
