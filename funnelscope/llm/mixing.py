"""Mixing sources to target weights, with exact quotas in every output shard.

1. Each source's documents are put in a seeded random order and repeated for as many epochs as its
   target requires. The resulting word stream is split into blocks. Each document is assigned to the
   block containing its midpoint, so a source misses its target by at most half a document.
2. A binary tree over the shards splits the sources' block quotas. Each node samples its left
   child's share from a multivariate hypergeometric distribution, so shards have equal block counts,
   quotas add up exactly, and the mixture matches a global shuffle of all blocks.
3. Each shard takes its own range of every source's permuted blocks and shuffles their documents.

Each node is seeded by its position in the tree, so tasks can traverse it without coordination.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from funnelscope.llm.arrays import mix64, lengths_to_offsets
from funnelscope.llm.frames import (
    pack_row,
    store,
    unpack_row,
    with_cumulative_offset,
    word_count,
)
from funnelscope.operators.ordered import with_row_number
from funnelscope.operators.skew import HotKeys, semi_join

# Each source has a weight, so sources are treated as configuration: collected and broadcast.
MAX_SOURCES = 100_000

# NumPy's sampler needs a population below 10^9. Past this block count, the block size is increased.
_MAX_BLOCKS = 500_000_000
_BLOCKS_PER_BATCH = 1 << 18
_FEISTEL_PASSES = 4

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixSettings:
    """Sampling and sharding settings for a mix.

    Attributes:
        share: The size of the mix, relative to the total word count of the corpus.
        max_epochs: The maximum number of times a document can be sampled.
        block_words: Words per block, the unit in which data is assigned to shards.
    """

    share: float = 1.0
    max_epochs: int = 3
    shards: int = 256
    block_words: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.max_epochs, self.shards, self.block_words) < 1:
            raise ValueError("max_epochs, shards and block_words must be positive")
        if min(self.share, self.seed) < 0:
            raise ValueError("share and seed must not be negative")


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs`` times a size."""
    if any(not 0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    exact_weights = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    targets = [0.0] * len(sizes)
    budget = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    # Process sources in the order they reach their cap, so one pass redistributes all the excess.
    for i in sorted(exact_weights, key=lambda i: sizes[i] / exact_weights[i]):
        target = min(
            budget * exact_weights[i] / remaining_weight, max_epochs * sizes[i]
        )
        targets[i], budget, remaining_weight = (
            float(target),
            budget - target,
            remaining_weight - exact_weights[i],
        )
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the tree to a shard and return each source's block offset and count for it."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = num_shards
    while high - low > 1 and quotas.any():
        middle = (low + high) // 2
        left_size = total * middle // num_shards - total * low // num_shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            quotas, left_size
        )
        if shard < middle:
            quotas, high = left, middle
        else:
            offsets = offsets + left
            quotas = quotas - left
            low = middle
    return offsets, quotas


def feistel_permute(
    indices: np.ndarray, limits: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(limit)``.

    Uses a Feistel network over the next power of four, cycle walking until the value is in range.
    """
    result = indices.astype(np.uint64)
    keys = mix64(keys.astype(np.uint64))
    half_bits = ((np.frexp(limits)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(result))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = result[pending] >> bits
        right = result[pending] & mask
        for step in range(_FEISTEL_PASSES):
            left, right = right, left ^ (
                mix64(key + right + np.uint64(step << 32)) & mask
            )
        result[pending] = (left << bits) | right
        pending = pending[result[pending].astype(np.int64) >= limits[pending]]
    return result.astype(np.int64)


def _draw_blocks(
    quotas: np.ndarray, settings: MixSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        offsets, counts = compute_shard_quotas(
            quotas, settings.shards, shard, settings.seed
        )
        bounds = lengths_to_offsets(counts)
        for start in range(0, bounds[-1], _BLOCKS_PER_BATCH):
            indices = np.arange(start, min(start + _BLOCKS_PER_BATCH, bounds[-1]))
            source = np.searchsorted(bounds, indices, "right") - 1
            key = source + settings.seed % 2**32 * MAX_SOURCES
            block = feistel_permute(
                offsets[source] + indices - bounds[source], quotas[source], key
            )
            shard_ids = np.full(len(indices), shard, np.int32)
            yield pa.record_batch(
                {"source_no": source, "block": block, "shard": shard_ids}
            )


def _with_partition_id(df: DataFrame) -> DataFrame:
    """Add the partition id as ``origin``, since nothing else distinguishes duplicate rows."""
    return df.withColumn("origin", spark_partition_id())


class SourceMix:
    """A weighted mix of documents that is deterministic regardless of input partitioning.

    Sizes count words separated by ASCII whitespace, so null and empty texts have size zero and are
    never sampled. A null source is treated as a separate source, and a null id as a regular id.
    Rows with the same id, source and text are sampled as separate documents, in no defined order.
    Texts are never split or truncated.

    Args:
        weights: The weight of each source, or a function that computes the weights from the list of
            sources (sorted by code point, null last). Sources without a weight are excluded.

    Attributes:
        sources: ``source, source_no, source_size, target``, the last two in words.

    Raises:
        ValueError: If there are more than ``MAX_SOURCES`` sources.
    """

    def __init__(
        self, docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
    ) -> None:
        self._docs, self._settings = docs, settings
        doc_sizes = docs.select(
            "doc_id",
            "source",
            self._lot().alias("lot"),
            word_count("text").alias("size"),
        )
        self._sized = store(doc_sizes, "sizes")
        self._copies = HotKeys.of(self._sized, ["lot"])
        duplicate_keys = self._sized.groupBy("lot").count().where("count > 1")
        self._repeated = store(duplicate_keys.select("lot"), "repeats")
        self._has_repeats = not self._repeated.isEmpty()
        if self._has_repeats:
            unique_docs = self._join(self._sized, self._repeated, "left_anti")
            self._sized = store(
                unique_docs.unionByName(self._told_apart(self._sized)), "sizes"
            )

        totals = self._sized.groupBy("source").agg(F.sum("size"))
        sizes = dict(totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1))
        if len(sizes) > MAX_SOURCES:
            raise ValueError(
                f"a mix has at most {MAX_SOURCES} sources: group them first"
            )
        source_weights = weights(list(sizes)) if callable(weights) else weights
        self._targets = compute_source_targets(
            list(sizes.values()),
            [source_weights.get(source, 0) for source in sizes],
            settings.share * sum(sizes.values()),
            settings.max_epochs,
        )
        sources = {
            "source": pa.array(list(sizes), pa.string()),
            "source_no": pa.array(range(len(sizes)), pa.int64()),
            "source_size": pa.array(sizes.values(), pa.int64()),
            "target": pa.array(self._targets, pa.float64()),
        }
        self.sources = docs.sparkSession.createDataFrame(pa.table(sources))

    def documents(self, shuffled: bool = True) -> DataFrame:
        """Return the mix, with each input row repeated once per time it is sampled.

        Adds ``shard``, ``epoch`` (zero-based) and ``shuffle_key``, the sort key within a shard.

        Args:
            shuffled: Repartition into sorted, contiguous ranges of each shard. This shuffles all
                text, which is wasted work if a later step shuffles it again.
        """
        packed = pack_row(self._docs, lot=self._lot())
        if self._has_repeats:
            # The ``lot`` key that duplicates share is never sampled, so only rekeyed rows join.
            packed = packed.unionByName(self._told_apart(packed))
        sampled = self._join(packed, self._draws(), "inner").select(
            "row", "lot", inline("draws")
        )
        keyed = sampled.withColumn("shuffle_key", xxhash64("lot", "epoch"))
        if shuffled:
            # Also partition by the key's high bits so a shard can span multiple tasks.
            partitioned = keyed.repartition("shard", shiftright("shuffle_key", 54))
            keyed = partitioned.sortWithinPartitions("shard", "shuffle_key")
        return unpack_row(keyed, "shard", "epoch", "shuffle_key")

    def usage(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id, source, size, source_size, target``, plus ``taken`` (words sampled
        across all epochs) and ``shards`` (the shard of each sampled copy).
        """
        joined = self._with_source(self._join(self._sized, self._draws(), "left"))
        shards = coalesce(col("draws.shard"), array().cast("array<int>"))
        return joined.select(
            *("doc_id", "source", "size", "source_size", "target"),
            (col("size") * size(shards)).alias("taken"),
            shards.alias("shards"),
        )

    def _lot(self) -> Column:
        """Return a seeded document hash, used as both the random sort key and the join key."""
        return xxhash64(lit(self._settings.seed), "doc_id", "source", "text")

    def _with_source(self, df: DataFrame) -> DataFrame:
        source_lookup = broadcast(self.sources.withColumnRenamed("source", "name"))
        return df.join(source_lookup, col("source").eqNullSafe(col("name"))).drop(
            "name"
        )

    def _join(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        return self._copies.join(_with_partition_id(df), lookup, ["origin"], how).drop(
            "origin"
        )

    def _told_apart(self, df: DataFrame) -> DataFrame:
        """Return only the duplicate rows, each with a new, unique ``lot`` key."""
        duplicates = semi_join(_with_partition_id(df), self._repeated, ["origin"])
        duplicates = store(
            duplicates.withColumn("origin", monotonically_increasing_id()), "repeats"
        )
        numbered = with_row_number(duplicates, ["lot"], ["origin"], "copy")
        return numbered.withColumn("lot", xxhash64("lot", "copy")).drop(
            "origin", "copy"
        )

    def _draws(self) -> DataFrame:
        """Return ``lot, draws`` per sampled document, with each copy's ``epoch`` and ``shard``."""
        settings = self._settings
        block_words = max(
            settings.block_words, math.ceil(sum(self._targets) / _MAX_BLOCKS)
        )
        quotas = np.ceil(np.array(self._targets) / block_words).astype(np.int64)
        blocks = self._docs.sparkSession.range(settings.shards).mapInArrow(
            partial(_draw_blocks, quotas, settings),
            "source_no long, block long, shard int",
        )

        doc_sizes = self._with_source(self._sized.where("size > 0"))
        doc_sizes = doc_sizes.groupBy("source_no", "source_size", "target", "lot").agg(
            F.sum("size").alias("size")
        )
        doc_offsets = with_cumulative_offset(
            doc_sizes, "source_no", "lot", col("size"), "start"
        )
        epochs = sequence(lit(0), floor(col("target") / col("source_size")).cast("int"))
        exploded = doc_offsets.withColumn("epoch", explode(epochs)).withColumn(
            "middle", expr("epoch * source_size + start + size div 2")
        )
        sampled = exploded.where("middle < target").withColumn(
            "block", expr(f"middle div {block_words}")
        )
        draws = sort_array(collect_list(struct("epoch", "shard"))).alias("draws")
        # Force a sort-merge join: ``blocks`` grows with the corpus, but Spark would estimate its
        # size from the small shard range it is generated from.
        return (
            sampled.join(blocks.hint("merge"), ["source_no", "block"])
            .groupBy("lot")
            .agg(draws)
        )
