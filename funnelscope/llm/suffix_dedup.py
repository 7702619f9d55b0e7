"""Exact substring deduplication using longest previous factor (LPF) arrays.

A *window* is the first ``min_bytes`` bytes of a suffix. If the suffix's LPF is at least that long,
the window is a duplicate, and the earlier suffix that it matches is its source.

A suffix array of the whole corpus would be many times larger than the corpus. Instead, suffixes are
bucketed so that equal windows always share a bucket, and each bucket is sorted independently:

1. A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash. Adjacent
   windows usually share an anchor, so a text reduces to a few *runs* of windows, and only their
   anchors are shuffled. A run whose anchor occurs once contains no duplicates.
2. The bytes of the remaining runs are partitioned by anchor. Each task builds their suffix, LCP and
   LPF arrays.
3. A bucket too large for one task is split. Each split still detects its own duplicates and sends
   its first occurrences to another pass with longer anchors, until no bucket needs splitting.

Hashes are only used for bucketing. Duplicates are always confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from funnelscope.llm.arrays import (
    GOLDEN_RATIO_64,
    split_bytes,
    change_mask,
    sliding_uint64,
    flatten_bytes,
    to_list_array,
    mix64,
    iter_chunk_slices,
    concat_ranges,
    to_struct_array,
)
from funnelscope.llm.frames import pack_row, store, materialize_result, unpack_row
from funnelscope.llm.suffixes import (
    column_suffix_arrays,
    lcp_between,
    longest_previous_factors,
)
from funnelscope.operators.skew import SALT_COLUMN, SLICE_ROWS, HotKeys

MAX_MIN_BYTES = 2_048

# Split texts into overlapping segments of this many windows so long texts are spread across tasks.
_WINDOWS_PER_SEGMENT = 1 << 15
_SEGMENT_KEYS = ["doc", "variant", "start"]

_BYTES_PER_SCAN = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)
_RUNS_PER_ARRAY = 12_000

# The first pass detects hot anchors from a sample. Later passes are small enough to count in full.
_SAMPLED_SHARE, _SAMPLES_PER_SLICE = 1 / 32, 32

_RUNS_SCHEMA = "doc long, variant long, start long, anchor long, at int, windows int, lead int, echo int"
_MATCHES_SCHEMA = (
    "doc long, variant long, start long, end long, is_later boolean, bytes binary"
)


@dataclass(frozen=True)
class _DedupPass:
    """Executor-side logic for one deduplication pass with a fixed anchor length.

    A run starts at byte offset ``at`` in its segment and contains ``windows`` windows. ``lead`` is
    the anchor's offset within the run. In periodic text, ``echo`` counts the windows immediately
    after the run that only repeat it.
    """

    window: int
    anchor: int

    def longer(self) -> _DedupPass:
        return _DedupPass(
            self.window, min(self.window, self.anchor + self.window // 3 + 1)
        )

    def find_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in batches:
            data, offsets = flatten_bytes(segments["bytes"])
            parts = []
            for rows in iter_chunk_slices(offsets, _BYTES_PER_SCAN):
                bounds = offsets[rows.start : rows.stop + 1]
                segment_idx, *run_fields = self._runs(
                    data[bounds[0] : bounds[-1]], bounds - bounds[0]
                )
                parts.append((segment_idx + rows.start, *run_fields))
            segment_idx, anchor, *position_fields = map(np.concatenate, zip(*parts))
            columns = [
                *segments.select(_SEGMENT_KEYS).take(segment_idx).columns,
                anchor,
                *map(np.int32, position_fields),
            ]
            yield pa.record_batch(
                columns, [*_SEGMENT_KEYS, "anchor", "at", "windows", "lead", "echo"]
            )

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        hashes = _substring_hashes(data, self.anchor)
        # Pack the position into the low bits so the minimum hash also gives its offset.
        packed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_hashes, self.window - self.anchor + 1)
        is_start = change_mask(minimizers)
        is_start[offsets[:-1]] = is_start[offsets[1:-1] - self.window + 1] = True
        starts = np.flatnonzero(is_start)
        n_windows = np.diff(starts, append=len(minimizers))
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + self.window <= offsets[segment_idx + 1]
        starts = starts[in_bounds]
        n_windows = n_windows[in_bounds]
        segment_idx = segment_idx[in_bounds]
        anchor_pos = (minimizers[starts] & _POSITION_MASK).view(np.int64)
        anchor = hashes[anchor_pos].view(np.int64)
        lead = anchor_pos - starts

        # A run's first and last windows cover it, so it repeats the previous run if both match.
        is_new = change_mask(segment_idx, anchor, n_windows, lead)
        if len(candidates := np.flatnonzero(~is_new)):
            view = sliding_window_view(data, self.window)
            for window_offset in (0, n_windows[candidates] - 1):
                positions = starts[candidates] + window_offset
                is_new[candidates] |= (
                    view[positions] != view[positions - n_windows[candidates]]
                ).any(axis=1)
        run_idx = np.flatnonzero(is_new)
        n_repeated = np.add.reduceat(n_windows, run_idx) - n_windows[run_idx]
        run_offsets = starts - offsets[segment_idx]
        return (
            segment_idx[run_idx],
            anchor[run_idx],
            run_offsets[run_idx],
            n_windows[run_idx],
            lead[run_idx],
            n_repeated,
        )

    def match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find duplicates in runs sorted by anchor, processing a bounded number at a time."""
        buffered, split_anchor = [], None
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= _RUNS_PER_ARRAY:
                runs = pa.concat_batches(buffered)
                anchors = runs["anchor"].to_numpy()
                end = np.flatnonzero(change_mask(anchors))[-1]
                if end == 0:
                    end, split_anchor = len(runs), anchors[0]
                yield from self._findings(runs[:end], split_anchor)
                buffered = [runs[end:]]
        if sum(map(len, buffered)):
            yield from self._findings(pa.concat_batches(buffered), split_anchor)

    def _findings(
        self, runs: pa.RecordBatch, split_anchor: int | None
    ) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans, their source spans, and the segments that need another pass."""
        doc, variant, start, anchor, lead, n_repeated, salt = (
            runs[name].to_numpy()
            for name in (*_SEGMENT_KEYS, "anchor", "lead", "echo", SALT_COLUMN)
        )
        matrix, is_window = self._aligned(runs["bytes"], lead)
        origin = start + lead - (self.window - self.anchor)
        buckets = np.cumsum(change_mask(anchor))
        positions = _dense_rank(doc, variant, origin)
        is_duplicate, is_source = self._repeats(matrix, is_window, buckets, positions)

        def build_batch(
            rows, begin, end, is_later: bool | None, text=None
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "doc": doc[rows],
                    "variant": variant[rows],
                    "start": origin[rows] + begin,
                    "end": origin[rows] + end,
                    "is_later": pa.repeat(pa.scalar(is_later, pa.bool_()), len(rows)),
                    "bytes": pa.nulls(len(rows), pa.binary()) if text is None else text,
                }
            )

        is_periodic = is_window & (n_repeated > 0)[:, None]
        rows, _, end = self._stretches(is_periodic)
        yield build_batch(rows, end - self.window + 1, end + n_repeated[rows], True)
        yield build_batch(*self._stretches(is_duplicate), True)
        yield build_batch(
            *self._stretches((is_source | is_periodic) & ~is_duplicate), False
        )

        is_split = (salt > 0) | (anchor == split_anchor)
        rows, begin, end = self._stretches(
            is_window & ~is_duplicate & is_split[:, None]
        )
        text = matrix.ravel()[
            concat_ranges(rows * matrix.shape[1] + begin, end - begin)
        ]
        yield build_batch(rows, begin, end, None, split_bytes(text, end - begin))

    def _aligned(
        self, runs: pa.Array, lead: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an anchor-aligned byte matrix with one row per run, and a mask of window starts."""
        data, offsets = flatten_bytes(runs)
        anchor_column = self.window - self.anchor
        lengths = np.int16(np.diff(offsets))[:, None]
        offset_in_run = (
            np.arange(-anchor_column, self.window, dtype=np.int16)
            + np.int16(lead)[:, None]
        )
        matrix = np.zeros(offset_in_run.shape, np.uint8)
        matrix[(offset_in_run >= 0) & (offset_in_run < lengths)] = data
        offset_in_run = offset_in_run[:, : anchor_column + 1]
        return matrix, (offset_in_run >= 0) & (offset_in_run <= lengths - self.window)

    def _repeats(
        self,
        matrix: np.ndarray,
        is_window: np.ndarray,
        buckets: np.ndarray,
        positions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of duplicate windows (LPF >= window length) and of their sources."""
        by_column = np.ascontiguousarray(is_window.T)
        is_duplicate = np.zeros_like(by_column)
        is_source = np.zeros_like(by_column)
        for column, order, lcp in column_suffix_arrays(
            matrix, buckets, len(by_column) - 1
        ):
            ranks = np.flatnonzero(by_column[column].take(order))
            if len(ranks) > 1:
                rows = order.take(ranks)
                window_lcp = lcp_between(lcp, ranks)
                window_lcp *= window_lcp >= self.window
                lengths, sources = longest_previous_factors(
                    positions.take(rows), window_lcp
                )
                duplicates = np.flatnonzero(lengths)
                is_duplicate[column][rows[duplicates]] = is_source[column][
                    rows[sources[duplicates]]
                ] = True
        return is_duplicate.T, is_source.T

    def _stretches(
        self, is_selected: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge consecutive selected windows into byte spans of (row, start column, end column)."""
        rows, columns = np.nonzero(
            np.diff(is_selected, axis=1, prepend=False, append=False)
        )
        return rows[::2], columns[::2], columns[1::2] + self.window - 1


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    span = 8 if length >= 8 else 1
    multiplier = int(GOLDEN_RATIO_64)
    hashes = mix64(
        (sliding_uint64(data)[: len(data) - 7] if span == 8 else data).astype(np.uint64)
    )
    while step := min(span, length - span):
        combined = hashes[:-step] * np.uint64(multiplier)
        combined += hashes[step:]
        hashes = combined
        span = span + step
        multiplier = multiplier * multiplier % 2**64
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    span = 1
    while step := min(span, length - span):
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _dense_rank(*keys: np.ndarray) -> np.ndarray:
    """Return each row's dense rank, ordered by ``keys`` with the most significant key first."""
    order = np.lexsort(keys[::-1])
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(change_mask(*(key[order] for key in keys)))
    return ranks


def _document_key_columns() -> dict[str, Column]:
    """Return key columns that identify and order documents, even with null or duplicate ids."""
    return {"doc": coalesce("doc_id", lit(2**63 - 1)), "variant": xxhash64("text")}


def _pieces(docs: DataFrame, window: int) -> DataFrame:
    eligible_docs = docs.select("doc_id", "text").where(octet_length("text") >= window)
    starts = sequence(lit(0), octet_length("text") - window, lit(_WINDOWS_PER_SEGMENT))
    segments = eligible_docs.withColumns(_document_key_columns()).withColumn(
        "start", explode(starts)
    )
    length = _WINDOWS_PER_SEGMENT + window - 1
    segment_bytes = substring(col("text").cast("binary"), col("start") + 1, length)
    return segments.select(
        "doc", "variant", col("start").cast("long"), segment_bytes.alias("bytes")
    )


def _run_pass(
    segments: DataFrame, dedup_pass: _DedupPass, sample_fraction: float = 1.0
) -> DataFrame:
    sampled_runs = segments.sample(sample_fraction, seed=1).mapInArrow(
        dedup_pass.find_runs, _RUNS_SCHEMA
    )
    hot_keys = HotKeys.of(
        sampled_runs,
        ["anchor"],
        max(_SAMPLES_PER_SLICE, int(sample_fraction * SLICE_ROWS)),
    )
    runs = hot_keys.deal(
        segments.mapInArrow(dedup_pass.find_runs, _RUNS_SCHEMA), [*_SEGMENT_KEYS, "at"]
    )

    bucket_size = count("*").over(Window.partitionBy("anchor", SALT_COLUMN))
    candidates = runs.withColumn("peers", bucket_size).where(
        f"peers > 1 OR {SALT_COLUMN} > 0 OR echo > 0"
    )
    run_struct = struct("anchor", SALT_COLUMN, "at", "windows", "lead", "echo")
    runs_by_segment = store(
        candidates.groupBy(*_SEGMENT_KEYS).agg(collect_set(run_struct).alias("runs")),
        "runs",
    )

    joined = segments.join(runs_by_segment, _SEGMENT_KEYS).select(
        *_SEGMENT_KEYS, "bytes", inline("runs")
    )
    runs_with_bytes = joined.select(
        *("doc", "variant", "anchor", SALT_COLUMN, "lead", "echo"),
        (col("start") + col("at")).alias("start"),
        substring("bytes", col("at") + 1, col("windows") + dedup_pass.window - 1).alias(
            "bytes"
        ),
    )
    buckets = runs_with_bytes.repartition("anchor", SALT_COLUMN).sortWithinPartitions(
        "anchor"
    )
    return store(buckets.mapInArrow(dedup_pass.match, _MATCHES_SCHEMA), "repeats")


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Return ``doc, variant, spans``, where spans are sorted byte ranges that may overlap."""
    dedup_pass = _DedupPass(min_bytes, max(1, min_bytes // 3))
    matches = pass_matches = _run_pass(
        _pieces(docs, min_bytes), dedup_pass, _SAMPLED_SHARE
    )
    while (unresolved := pass_matches.where(isnull("is_later"))).count():
        dedup_pass = dedup_pass.longer()
        pass_matches = _run_pass(
            unresolved.select(*_SEGMENT_KEYS, "bytes").distinct(), dedup_pass
        )
        matches = matches.union(pass_matches)
    to_remove = matches.where("is_later" if keep_first else "is_later IS NOT NULL")
    spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    return to_remove.groupBy("doc", "variant").agg(spans)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    doc_idx = spans.value_parent_indices().to_numpy()
    # Leave a gap between documents so their spans cannot merge.
    start, end = (
        field.to_numpy() + offsets[doc_idx] + doc_idx
        for field in spans.flatten().flatten()
    )
    max_end = np.maximum.accumulate(end)
    is_new_span = start > np.append(-1, max_end)[:-1]
    doc_idx = doc_idx[is_new_span]
    start = start[is_new_span] - doc_idx
    end = max_end[np.roll(is_new_span, -1)] - doc_idx

    interval_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    ]
    lengths = np.diff(offsets) - np.bincount(doc_idx, end - start, len(texts)).astype(
        np.int64
    )
    removed = to_struct_array(
        start=start - offsets[doc_idx], end=end - offsets[doc_idx]
    )
    return to_struct_array(
        removed=to_list_array(removed, doc_idx, len(texts)),
        kept_bytes=split_bytes(kept_bytes, lengths),
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove every byte covered by a repeated substring of ``min_bytes`` UTF-8 bytes.

    Substrings may repeat within a document or overlap themselves, but never cross document
    boundaries. Duplicates are detected in the original input, not in the text left after removal.
    Null text is treated as empty, and texts may have any length. Rows with the same id and text are
    treated as one document and all get the same result.

    Args:
        keep_first: Keep each substring's first occurrence, ordered by id (nulls last) and then by
            offset. Different texts with the same id are ordered by hash. If false, all occurrences
            are removed.

    Returns:
        The documents with ``removed``, the maximal removed byte ranges (``start``, exclusive
        ``end``); ``kept_bytes``, the remaining bytes; and ``kept_text``, those bytes decoded as
        UTF-8, with partially removed characters replaced by U+FFFD.
    """
    if not 0 < min_bytes <= MAX_MIN_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {MAX_MIN_BYTES}")
    spans = materialize_result(
        docs.sparkSession,
        "spans",
        lambda: _find_repeated_spans(docs, min_bytes, keep_first),
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "removed array<struct<start:long,end:long>>, kept_bytes binary"
    )
    joined = pack_row(docs, **_document_key_columns()).join(
        spans, ["doc", "variant"], "left"
    )
    cleaned = joined.select(
        "row", remove_spans_udf("row.text", "spans").alias("cut")
    ).select("row", "cut.*")
    kept_text = make_valid_utf8(col("kept_bytes").cast("string"))
    return unpack_row(
        cleaned.withColumn("kept_text", kept_text), "removed", "kept_bytes", "kept_text"
    )
