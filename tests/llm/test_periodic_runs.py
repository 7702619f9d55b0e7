"""Tests for periodic run detection, compared against a brute-force search over all periods."""

import random
import re
from fractions import Fraction
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelscope.llm import periodic_runs
from funnelscope.llm.periodic_runs import collapse_runs, factor_successors, find_runs
from funnelscope.llm.queries import periodic_run_summary
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, min_length=24, min_repeats=3):
    """Return ``(start, length, period)`` for each run, keeping the smallest period per span."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = (symbols[period:] == symbols[:-period]).tobytes()
        min_matches = max(min_length, min_repeats * period) - period
        for match in re.finditer(b"\1+", match_mask):
            if len(match[0]) >= min_matches:
                period_by_span.setdefault(
                    (match.start(), len(match[0]) + period), period
                )
    runs = [(*span, period) for span, period in period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_digest(doc_id, words):
    runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    top_run = min(
        runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None
    )
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        sha256("".join("{},{},{}\n".format(*run) for run in runs).encode()).hexdigest(),
        sha256(collapsed_text.encode()).hexdigest(),
    )


def make_repetitive_text(seed):
    """Generate repeated, nested phrases from a small vocabulary with mixed whitespace separators."""
    rng, words = random.Random(seed), []
    for _ in range(rng.randint(0, 6)):
        phrase = words[-rng.randint(1, 40) :] + rng.choices(["a", "b", "ñ", "A"], k=2)
        words += (phrase * 30)[: rng.randint(0, 150)]
    return "".join(
        rng.choice([" ", " ", "\n", "\t\r", "\v\f "]) + word for word in words
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 12), st.integers(3, 5))
def test_runs_match_brute_force(symbols, min_length, min_repeats):
    runs = find_runs(np.array(symbols, np.int64), min_length, min_repeats)
    assert list(map(tuple, runs.T.tolist())) == reference_runs(
        symbols, min_length, min_repeats
    )


def test_finds_runs_of_many_periods_in_fibonacci_word():
    previous_word, word = [0], [0, 1]
    while len(word) < 3_000:
        previous_word, word = word, word + previous_word
    runs = find_runs(np.array(word), 1, 3)
    assert list(map(tuple, runs.T.tolist())) == reference_runs(word, 1)
    assert len(set(runs[2])) > 10


def test_runs_match_brute_force_on_binary_and_nested_repeats():
    repeated = (
        list(root) * 3 for size in range(1, 10) for root in product((0, 1), repeat=size)
    )
    nested = (
        ([0] * inner + [1, 2] * outer) * 3
        for inner in range(40)
        for outer in (1, 7, 16)
    )
    for word in (*repeated, *nested):
        assert list(
            map(tuple, find_runs(np.array(word), 1, 3).T.tolist())
        ) == reference_runs(word, 1)


def test_long_run_only_builds_levels_needed_for_its_period(monkeypatch):
    factor_lengths = []

    def factor_successors_spy(*args):
        for level in factor_successors(*args):
            factor_lengths.append(level[0])
            yield level

    monkeypatch.setattr(periodic_runs, "factor_successors", factor_successors_spy)
    assert find_runs(np.arange(70_000) % 7, 24, 3).T.tolist() == [[0, 70_000, 7]]
    assert factor_lengths == [1, 2, 4, 8]


def test_factor_successors_yields_distance_to_next_occurrence():
    text = "abaababaabaab" * 3
    for length, positions, distances in factor_successors(
        np.array(list(text.encode()))
    ):
        starts = range(len(text) - length + 1)
        expected_distances = {
            pos: text.find(text[pos : pos + length], pos + 1) - pos for pos in starts
        }
        assert dict(zip(positions, distances)) == {
            pos: d for pos, d in expected_distances.items() if d > 0
        }


def test_collapse_keeps_first_period_and_preserves_whitespace(spark):
    text = "Title\n\n" + "click  here\n" * 12 + "click\tThe end "
    rows = [(1, text), (2, "no " * 23), (3, "no " * 24), (4, "no\xa0" * 50)]
    rows_by_id = {
        row.doc_id: row for row in collapse_runs(documents(spark, rows)).collect()
    }
    assert rows_by_id[1].runs == [(1, 25, 2)]
    assert rows_by_id[1].collapsed_text == "Title\n\nclick  here\tThe end "
    assert (rows_by_id[2].collapsed_text, rows_by_id[3].collapsed_text) == (
        "no " * 23,
        "no ",
    )
    assert (rows_by_id[4].n_words, rows_by_id[4].runs) == (1, [])


def test_digests_match_brute_force_on_repetitive_and_edge_case_rows(spark):
    tied_runs_text = "a b " * 12 + "x " + "c d " * 12
    edge_case_rows = [
        (None, tied_runs_text),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "z " * 20),
        (4, "z " * 20),
        (5, "\0"),
    ]
    rows = edge_case_rows + [
        (seed, make_repetitive_text(seed)) for seed in range(10, 300)
    ]
    expected = [reference_digest(doc_id, split(text)) for doc_id, text in rows]
    result = periodic_run_summary(documents(spark, rows).coalesce(2)).collect()
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)
    assert expected[0][1:6] == (2, 0, 24, 2, 12_000)
    assert sum(row[1] > 2 for row in expected) > 20


def test_very_long_text_is_searched_without_truncation(spark):
    phrase = random_text(1, 70_001)
    rows = [
        (1, f"{random_text(2, 100_000)} {' '.join([phrase] * 3)} end"),
        (2, "ha " * 300_000),
    ]
    result = collapse_runs(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.runs for row in result] == [
        [(100_000, 210_003, 70_001)],
        [(0, 300_000, 1)],
    ]
    assert result[0].collapsed_text == f"{random_text(2, 100_000)} {phrase} end"


def test_handles_conflicting_columns_empty_input_and_invalid_settings(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, None), (2, "")]), "runs", "found"
    )
    result = collapse_runs(docs_df).orderBy("doc_id").collect()
    assert preserves_conflicting_columns(result) and result[0].found == "extra"
    assert [(row.runs, row.collapsed_text) for row in result] == [([], None), ([], "")]
    assert periodic_run_summary(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        collapse_runs(docs_df, min_repeats=2)
