"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array
per shard. Every suffix of every benchmark item is then binary-searched in each shard to find its
longest exact match and all of its occurrences. A hash table of the shard's windows filters out
most non-matching suffixes before the search. The corpus is never copied.

A match must contain a *window*: ``window`` consecutive words of an item, or all the words of a
shorter item. Text is tokenized by :mod:`funnelscope.llm.words`, and words are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from funnelscope.llm.arrays import (
    GOLDEN_RATIO_64,
    change_mask,
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    iter_chunk_slices,
    concat_ranges,
    to_struct_array,
)
from funnelscope.llm.frames import (
    fingerprint,
    pack_row,
    store,
    materialize_union,
    unpack_row,
)
from funnelscope.llm.words import split_words
from funnelscope.operators.skew import HotKeys

_SEARCH_RESULT_SCHEMA = (
    "n_words long, matches array<struct<start:long,length:long,item_id:string,item_start:long>>,"
    " items array<string>"
)

# A shard's window hash table has 2^24 slots, giving a load factor of about 4%.
_HASH_TABLE_BITS = 24

# Broadcast join threshold for the matches from benchmark blocks after the first.
MAX_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination thresholds and search batch sizes.

    Attributes:
        window: Minimum number of consecutive words of an item that count as a match.
        min_percent: Minimum percentage of matched words for a document to be contaminated.
        shard_bytes: Text size per suffix array. A larger document gets its own shard.
        block_bytes: Benchmark text size per broadcast. A larger benchmark is searched block by
            block, with one corpus scan per block and the same result. Only the matches are
            materialized between scans, and they are joined back on the text fingerprint.
    """

    window: int = 13
    min_percent: int = 5
    shard_bytes: int = 4 << 20
    block_bytes: int = 16 << 20


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last token must be unique.

    Each pass sorts only the suffixes that are still tied, by the rank of their second half.
    """
    size = len(tokens)
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = np.arange(size)
    suffixes = np.arange(size)
    keys = tokens
    depth = 1
    while len(slots):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_first = change_mask(keys[sort_order])
        ranks = np.maximum.accumulate(slots * is_first)
        suffix_array[slots], rank[suffixes] = suffixes, ranks
        tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[tied] * size + rank[suffixes + depth]
        depth *= 2
    return suffix_array


def _window_hash_slots(tokens: np.ndarray, window: int) -> np.ndarray:
    """Return the hash table slot of the window starting at each token."""
    padded = np.concatenate([tokens, np.zeros(window, tokens.dtype)]).astype(np.uint64)
    hashes = np.zeros(len(tokens), np.uint64)
    for offset in range(window):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(tokens)]
    return (mix64(hashes) >> np.uint64(64 - _HASH_TABLE_BITS)).astype(np.int32)


class _ShardIndex:
    """Suffix array over a shard of documents, each terminated by a unique negative sentinel."""

    def __init__(self, texts: pa.Array) -> None:
        words, self.n_words = split_words(texts)
        encoded = words.dictionary_encode()
        sentinels = -1 - np.arange(len(texts))
        self.vocabulary = encoded.dictionary
        self.tokens = np.insert(
            encoded.indices.to_numpy(), np.cumsum(self.n_words), sentinels
        )
        self.starts = lengths_to_offsets(self.n_words + 1)
        self.order = build_suffix_array(self.tokens)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def first_from(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose token at ``depth`` is >= target."""
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) >> 1
            is_less = self.tokens[self.order[middle] + depth] < targets[pending]
            low[pending[is_less]], high[pending[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
            pending = pending[low[pending] < high[pending]]
        return low


class _BenchmarkIndex:
    """Word-level suffixes of benchmark items, indexed by position in the concatenated items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words, n_words = split_words(items["text"])
        self.words = words.dictionary_encode()
        self.item_ids = items["item_id"].combine_chunks()
        self.item_of = owners(n_words)
        self.place = concat_ranges(0, n_words)
        self.remaining = n_words[self.item_of] - self.place
        self.window = np.minimum(n_words, window)[self.item_of]
        self.full_window = window
        self.table_place = _window_hash_slots(self.words.indices.to_numpy(), window)

    def search(self, shard: _ShardIndex) -> pa.Array:
        """Return one ``_SEARCH_RESULT_SCHEMA`` record per document in the shard."""
        match_lengths = np.zeros(len(shard.tokens), np.int64)
        matched = np.zeros(len(shard.tokens), np.int64)
        pair_keys = [np.zeros(0, np.int64)]
        for length, suffixes, low, high in self._occurrences(shard):
            # Suffixes with a common prefix share a range. Deduplicate to bound work by shard size.
            _, first, range_ids = np.unique(low, return_index=True, return_inverse=True)
            sizes = (high - low)[first]
            positions = shard.order[concat_ranges(low[first], sizes)]
            match_lengths[positions], matched[positions] = length, np.repeat(
                suffixes[first], sizes
            )
            if (is_window := self.window[suffixes] == length).any():
                doc_ranges = pa.table(
                    {"range": owners(sizes), "doc": shard.document_at(positions)}
                )
                item_ranges = pa.table(
                    {"range": range_ids, "item": self.item_of[suffixes]}
                )
                pair_keys.append(
                    self._pair_up(doc_ranges, item_ranges.filter(is_window))
                )

        docs, items = np.divmod(
            np.unique(np.concatenate(pair_keys)), max(len(self.item_ids), 1)
        )
        return to_struct_array(
            n_words=shard.n_words,
            matches=self._maximal_matches(shard, match_lengths, matched),
            items=to_list_array(self.item_ids.take(items), docs, len(shard.n_words)),
        )

    def _occurrences(
        self, shard: _ShardIndex
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(length, suffixes, low, high)`` for matches that are at least a window long.

        Each suffix narrows its suffix array range one word at a time, until the range is empty.
        """
        benchmark_ids = pc.index_in(shard.vocabulary, self.words.dictionary)
        shard_ids = np.full(len(self.words.dictionary), len(shard.vocabulary))
        shard_ids[benchmark_ids.drop_null().to_numpy()] = np.flatnonzero(
            benchmark_ids.is_valid()
        )
        tokens = shard_ids[self.words.indices.to_numpy()]

        remapped_tokens = benchmark_ids.fill_null(-1).to_numpy()[
            shard.tokens[shard.tokens >= 0]
        ]
        is_occupied = np.zeros(1 << _HASH_TABLE_BITS, bool)
        is_occupied[_window_hash_slots(remapped_tokens, self.full_window)] = True
        is_candidate = is_occupied[self.table_place] | (self.window < self.full_window)

        suffixes = np.flatnonzero(is_candidate & (self.remaining >= self.window))
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(shard.order))
        length = 0
        while len(suffixes):
            low = shard.first_from(tokens[suffixes + length], low, high, length)
            high = shard.first_from(tokens[suffixes + length] + 1, low, high, length)
            length += 1
            if (is_match := (low < high) & (length >= self.window[suffixes])).any():
                yield length, suffixes[is_match], low[is_match], high[is_match]
            can_extend = (low < high) & (length < self.remaining[suffixes])
            suffixes = suffixes[can_extend]
            low = low[can_extend]
            high = high[can_extend]

    def _pair_up(self, doc_ranges: pa.Table, item_ranges: pa.Table) -> np.ndarray:
        """Join documents and items on range, and encode each distinct pair as one integer."""
        docs = doc_ranges.group_by(["range", "doc"], use_threads=False).aggregate([])
        items = item_ranges.group_by(["range", "item"], use_threads=False).aggregate([])
        pairs = docs.join(items, "range", join_type="inner", use_threads=False)
        return np.unique(
            pairs["doc"].to_numpy() * len(self.item_ids) + pairs["item"].to_numpy()
        )

    def _maximal_matches(
        self, shard: _ShardIndex, lengths: np.ndarray, matched: np.ndarray
    ) -> pa.Array:
        """Return each document's matches that are not contained in another match."""
        positions = np.flatnonzero(lengths)
        positions = positions[
            change_mask(np.maximum.accumulate(positions + lengths[positions]))
        ]
        docs = shard.document_at(positions)
        suffixes = matched[positions]
        matches = to_struct_array(
            start=positions - shard.starts[docs],
            length=lengths[positions],
            item_id=self.item_ids.take(self.item_of[suffixes]),
            item_start=self.place[suffixes],
        )
        return to_list_array(matches, docs, len(shard.n_words))


def _broadcast_block(block: DataFrame) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(block.toArrow().sort_by("item_id"))


def _search_benchmark(items: Broadcast, rule: ContaminationRule) -> Column:
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark = _BenchmarkIndex(items.value, rule.window)
        for texts in batches:
            shards = iter_chunk_slices(flatten_bytes(texts)[1], rule.shard_bytes)
            yield pa.concat_arrays(
                [benchmark.search(_ShardIndex(texts[rows])) for rows in shards]
            )

    return arrow_udf(search, _SEARCH_RESULT_SCHEMA)("text")


def _materialize_matches(
    docs: DataFrame, blocks: list[DataFrame], rule: ContaminationRule
) -> DataFrame:
    """Materialize each matching text's fingerprint (``print``) and matches and items (``more``)."""

    def search_blocks() -> Iterator[DataFrame]:
        for items in map(_broadcast_block, blocks):
            results = docs.select("text", inline(array(_search_benchmark(items, rule))))
            hits = results.where(F.size("matches") > 0)
            yield hits.select(
                fingerprint("text").alias("print"), "matches", "items"
            ).distinct()
            items.destroy()

    aggregations = (
        flatten(collect_list(name)).alias(name) for name in ("matches", "items")
    )
    grouped = materialize_union(docs.sparkSession, "matches", search_blocks()).groupBy(
        "print"
    )
    return store(grouped.agg(struct(*aggregations).alias("more")), "matches")


def _append_matches(
    rows: DataFrame, docs: DataFrame, extra_matches: DataFrame
) -> DataFrame:
    keyed = rows.withColumns(
        {"print": fingerprint("row.text"), "origin": spark_partition_id()}
    )
    n_bytes = extra_matches.agg(F.sum(octet_length(to_json("more")))).first()[0] or 0
    if n_bytes <= MAX_BROADCAST_BYTES:
        joined = keyed.join(broadcast(extra_matches), "print", "left")
    else:
        hot_keys = HotKeys.sampled(
            docs.select(fingerprint("text").alias("print")), ["print"]
        )
        joined = hot_keys.join(keyed, extra_matches.hint("merge"), ["origin"], "left")
    names = ("matches", "items")
    return joined.withColumns(
        {n: coalesce(concat(n, f"more.{n}"), col(n)) for n in names}
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate benchmark items and hash-partition them into blocks of about ``block_bytes``."""
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_bytes = items.agg(
        F.sum(octet_length(concat_ws("", "item_id", "text")) + 16)
    ).first()[0]
    n_blocks = (n_bytes or 0) // block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return [items.where(block_id == i) for i in range(n_blocks)]


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        n_words = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(n_words.alias("words"), end.alias("end"))

    initial = expr("named_struct('words', 0L, 'end', 0L)")
    return aggregate(matches, initial, merge_match, lambda acc: acc["words"])


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Annotate each document with its benchmark matches and a contamination flag.

    Null and empty texts in either input have no words, and long texts are never truncated. Each
    document row is evaluated independently, including duplicates. Items with the same id count as
    one. An item with a null id produces matches but is excluded from ``items``.

    Returns:
        The documents with ``n_words``; ``matches``, the maximal exact matches as ``start`` and
        ``length`` in words, each with one source ``item_id`` and ``item_start``; ``n_hit``, the
        number of words covered by any match; ``items``, the sorted string ids of all items that
        have a window in the document; and ``contaminated``.
    """
    first, *rest = _split_benchmark(benchmark, rule.block_bytes)
    rows = pack_row(
        docs, found=_search_benchmark(_broadcast_block(first), rule)
    ).select("row", "found.*")
    if rest:
        rows = _append_matches(rows, docs, _materialize_matches(docs, rest, rule))

    n_hit = col("n_hit")
    annotated = (
        rows.withColumn("matches", sort_array("matches"))
        .withColumn("items", sort_array(array_distinct(array_compact("items"))))
        .withColumn("n_hit", _count_covered_words(col("matches")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= rule.min_percent * col("n_words")),
        )
    )
    return unpack_row(annotated, "n_words", "matches", "n_hit", "items", "contaminated")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    annotated = find_contamination(pack_row(docs, text=col("text")), benchmark, rule)
    return unpack_row(annotated.where(~col("contaminated")))
