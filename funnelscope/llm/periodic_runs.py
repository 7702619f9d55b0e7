"""Detecting and collapsing consecutive repetitions of a phrase in text.

A *run* is a maximal span of words in which words one *period* apart are equal. Runs are found with
a dictionary of basic factors (Karp, Miller and Rosenberg, "Rapid Identification of Repeated
Patterns in Strings, Trees and Arrays", 1972): for each length 1, 2, 4 and so on, equal factors
(word n-grams) of that length get the same id. The ids are ranks, not hashes, so the result is
exact.

The occurrences of a factor within a window of twice its length form an arithmetic progression,
whose difference is the distance to the next occurrence. That distance is a candidate period.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, when

from funnelscope.llm.arrays import (
    split_bytes,
    change_mask,
    flatten_bytes,
    to_list_array,
    owners,
    iter_chunk_slices,
    to_struct_array,
)
from funnelscope.llm.frames import pack_row, unpack_row

_RESULT_SCHEMA = """struct<
    n_words:long, runs:array<struct<start:long,length:long,period:long>>, collapsed_text:binary>"""

# Approximate amount of text that a task processes at a time.
_CHUNK_BYTES = 1 << 20

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def collapse_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add the ``n_words``, ``runs`` and ``collapsed_text`` columns, without a shuffle.

    Words are split on ASCII whitespace and compared byte for byte. Each run has a ``start`` (the
    zero-based index of its first word), a ``length`` and a smallest ``period``, in words. Runs may
    overlap or nest, and are sorted by start, then period. The collapsed text drops every word of a
    run after its first period, along with the whitespace before each dropped word.

    Null and empty texts have no words and are left unchanged. Each text is searched in full, using
    memory proportional to its size. Rows are processed independently, including duplicates.

    Args:
        min_words: The minimum run length, in words.
        min_repeats: The minimum run length, in periods. Must be at least 3.
    """
    if min_repeats < 3:
        raise ValueError("a run repeats its period at least 3 times")

    def collapse_texts(texts: pa.Array) -> pa.Array:
        chunks = list(iter_chunk_slices(flatten_bytes(texts)[1], _CHUNK_BYTES)) or [
            slice(0, 0)
        ]
        return pa.concat_arrays(
            [_collapse_batch(texts[chunk], min_words, min_repeats) for chunk in chunks]
        )

    packed = pack_row(
        docs, text=col("text"), found=arrow_udf(collapse_texts, _RESULT_SCHEMA)("text")
    )
    collapsed = when(isnotnull("text"), col("found.collapsed_text").cast("string"))
    flat = packed.select(
        "row", "found.n_words", "found.runs", collapsed.alias("collapsed_text")
    )
    return unpack_row(flat, "n_words", "runs", "collapsed_text")


def factor_successors(
    symbols: np.ndarray, should_extend: Callable[..., np.ndarray] | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, positions, distances)`` of recurring factors for each power-of-two length.

    Each distance is the offset to the factor's next occurrence. A factor is ranked by the ranks of
    its two halves. A unique factor cannot be half of a recurring one, so it is pruned, and in
    typical prose few remain after length 4. Only one dictionary level is in memory at a time.

    Args:
        should_extend: Takes a length and the positions and distances of all factors that occur more
            than once, and returns a mask of those to build longer factors from. Defaults to all.
    """
    positions = np.arange(len(symbols))
    keys = symbols
    length = 1
    while len(positions):
        order = np.argsort(keys, kind="stable")
        is_first = change_mask(keys[order])
        is_last = np.append(is_first[1:], True)
        distances = np.empty_like(positions)
        ranks = np.empty_like(positions)
        distances[order] = np.diff(positions[order], append=0) * ~is_last
        ranks[order] = np.cumsum(is_first) * ~(is_first & is_last)
        yield length, positions[distances > 0], distances[distances > 0]

        candidates = np.flatnonzero(ranks)
        if should_extend:
            candidates = candidates[
                should_extend(length, positions[candidates], distances[candidates])
            ]
        positions = positions[candidates]
        ranks = ranks[candidates]
        right_half = np.minimum(
            np.searchsorted(positions, positions + length), len(positions) - 1
        )
        has_both_halves = positions[right_half] == positions + length
        keys = (
            ranks[has_both_halves] * (len(symbols) + 1)
            + ranks[right_half[has_both_halves]]
        )
        positions = positions[has_both_halves]
        length = 2 * length


def find_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Return the runs in an integer sequence as three rows: start, length and smallest period.

    Consider a run of period ``q`` and the smallest power of two ``L >= q``. Each factor of length
    ``L`` that has room to recur in the run does so exactly ``q`` positions later, never sooner,
    since ``q`` is the smallest period. Adjacent candidates with period ``q`` thus merge into the
    whole run, and at least one exists, as ``q + L < 3q``. Longer factors only find the same run.

    At a length ``s < q``, the run lies in a contiguous span of recurring factors. It has more than
    ``s`` distinct factors (Morse and Hedlund, "Symbolic Dynamics", 1938), so one of them next
    recurs at a distance greater than ``s`` and at most ``q``. Spans without such a factor are
    pruned, so the number of levels depends only on a run's period, not on its repeat count.
    """

    def may_have_longer_period(
        size: int, positions: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        span_starts = np.flatnonzero(change_mask(positions - np.arange(len(positions))))
        counts = np.diff(span_starts, append=len(positions))
        min_periods = np.minimum.reduceat(
            np.where(distances > size, distances, len(symbols)), span_starts
        )
        return np.repeat(
            counts + size - 1 >= np.maximum(min_length, min_repeats * min_periods),
            counts,
        )

    runs_by_level = [np.zeros((3, 0), np.int64)]
    for size, positions, distances in factor_successors(
        symbols, may_have_longer_period
    ):
        is_new_period = (distances <= size) & (2 * distances > size)
        positions, periods = positions[is_new_period], distances[is_new_period]
        span_starts = np.flatnonzero(
            change_mask(positions - np.arange(len(positions)), periods)
        )
        lengths = (
            np.diff(span_starts, append=len(positions))
            - 1
            + periods[span_starts]
            + size
        )
        is_long_enough = lengths >= np.maximum(
            min_length, min_repeats * periods[span_starts]
        )
        runs_by_level.append(
            np.stack([positions[span_starts], lengths, periods[span_starts]])[
                :, is_long_enough
            ]
        )
    runs = np.concatenate(runs_by_level, axis=1)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _collapse_batch(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    # Insert a space before each text and after the last so words do not merge across texts.
    padded = np.insert(data, offsets, ord(" "))
    boundaries = offsets + np.arange(len(offsets))
    in_word = ~_IS_SPACE[padded]
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    word_starts, word_ends = edges[::2], edges[1::2]
    word_offsets = np.searchsorted(word_starts, boundaries)
    word_to_text = owners(np.diff(word_offsets))

    # Give each text its own symbol range so runs cannot cross text boundaries.
    words = split_bytes(padded[in_word], word_ends - word_starts).dictionary_encode()
    symbols = word_to_text * len(words.dictionary) + words.indices.to_numpy()
    starts, lengths, periods = find_runs(symbols, min_words, min_repeats)

    drop_starts = word_ends[starts + periods - 1]
    drop_ends = word_ends[starts + lengths - 1]
    keep_mask = ~_coverage_mask(drop_starts, drop_ends, len(padded))
    keep_mask[boundaries] = False
    collapsed_sizes = np.add.reduceat(keep_mask, boundaries, dtype=np.int32)[:-1]
    run_to_text = word_to_text[starts]
    runs = to_struct_array(
        start=starts - word_offsets[run_to_text], length=lengths, period=periods
    )
    return to_struct_array(
        n_words=np.diff(word_offsets),
        runs=to_list_array(runs, run_to_text, len(texts)),
        collapsed_text=split_bytes(padded[keep_mask], collapsed_sizes),
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Flag which of ``size`` positions fall in any ``[start, end)``. Requires ``end < size``."""
    deltas = np.zeros(size, np.int32)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas, out=deltas) > 0
