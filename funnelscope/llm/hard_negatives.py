"""Hard negative mining for contrastive training: high-scoring rows with a different label.

Vectors are quantized to integers, so scores and ties are exact. Rows are partitioned into blocks,
and each block is searched with the threshold algorithm (Fagin, Lotem and Naor, "Optimal
Aggregation Algorithms for Middleware", 2001). The per-block top-k results are then merged.

Anchors are processed in bounded batches (waves). Each wave shuffles the table once for positives
and once for negatives, and releases both shuffles before the next wave starts. Vectors are never
broadcast or collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from funnelscope.llm.arrays import owners, concat_ranges
from funnelscope.llm.frames import store, materialize_union
from funnelscope.operators.skew import SALT_COLUMN, HotKeys

# Average number of rows per block and anchors per wave. Small tables use smaller blocks.
BLOCK_ROWS = 32_768
WAVE_ANCHORS = 32_768
_MIN_BLOCK_ROWS = 256

# Sums below these limits are exact in float32 and int64, respectively.
_FLOAT32_EXACT_LIMIT = 2.0**24
_INT64_EXACT_LIMIT = 2.0**62

_INITIAL_DEPTH = 8

# Score rows in batches small enough to stay in the CPU cache.
_SCORE_BATCH_SIZE = 1_024

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_HIT_COLUMNS = ("anchor_id", "window_id", "window_score", "vec_id", "score")


@dataclass(frozen=True)
class MiningRule:
    """Criteria for selecting an anchor's positives and the hard negatives for each positive.

    Attributes:
        positives: Number of top-scoring rows with the same label to select per anchor.
        negatives: Number of top-scoring rows with other labels to select per positive's window.
        min_percent: Lower bound of the score window, as a percentage of the positive's score.
            Negatives below it are too easy.
        max_percent: Upper bound of the window. Rows above it are likely to be mislabelled.
        scale: Quantization factor. A component ``x`` becomes ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale are at least 1")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("the window lies between 0 and 100 percent")


class SortedListIndex:
    """An index over a block of integer vectors, with one sorted list of rows per dimension.

    Attributes:
        scored: Total number of rows scored by random access across all searches.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._singles = vectors.astype(np.float32)
        self._lengths = np.linalg.norm(vectors, axis=1)
        self._longest = self._lengths.max()
        ascending = np.argsort(np.ascontiguousarray(vectors.T), axis=1).astype(np.int32)
        self._lists = np.stack([ascending[:, ::-1], ascending])
        self.scored = 0

    def best(
        self,
        anchor: np.ndarray,
        allowed: np.ndarray,
        windows: Sequence[tuple[int, int]],
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` ``allowed`` rows and their scores for each window ``(low, high)``.

        Each list is scanned in the direction given by the sign of the anchor's component, doubling
        the depth every round. The threshold, the inner product of the anchor and the last values
        read, is an upper bound on the score of any unseen row. A window is complete once the
        threshold drops below its lower bound or its k-th score. The comparison must be strict,
        because an unseen row could tie and ties go to the lower row index. When a round would read
        more entries than there are unseen rows, it scores all remaining rows directly.
        """
        dimensions = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, np.intp)
        weights = anchor[dimensions].tolist()
        directions = (anchor[dimensions] < 0).astype(np.intp)
        top_k = [(np.zeros(0, np.intp), np.zeros(0, np.int64))] * len(windows)
        cutoffs = {i: low for i, (low, high) in enumerate(windows) if low <= high}
        unseen, depth = allowed.copy(), 0
        while cutoffs and (n_unseen := np.count_nonzero(unseen)):
            entries = self._lists[
                directions, dimensions, depth : max(_INITIAL_DEPTH, 2 * depth)
            ]
            depth += entries.shape[1]
            was_unseen = unseen.copy()
            unseen[entries.ravel() if entries.size < n_unseen else slice(None)] = False
            rows = np.flatnonzero(was_unseen ^ unseen)
            scores = self._scores(rows, anchor)

            last_values = self._vectors[entries[:, -1], dimensions].tolist()
            threshold = sum(
                weight * value for weight, value in zip(weights, last_values)
            )
            for i, cutoff in list(cutoffs.items()):
                if len(
                    matches := np.flatnonzero(
                        (scores >= cutoff) & (scores <= windows[i][1])
                    )
                ):
                    top_k[i] = _merge_top_k(top_k[i], rows[matches], scores[matches], k)
                if len(top_k[i][1]) == k:
                    cutoffs[i] = int(top_k[i][1][-1])
                if max(threshold, _LOWEST) < cutoffs[i]:
                    del cutoffs[i]
        return top_k

    def _scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Score rows by random access, using the cheapest dtype that is exact for each row.

        Every partial sum is bounded by the product of the two vectors' norms.
        """
        self.scored += len(rows)
        norm = np.linalg.norm(anchor)
        if self._longest * norm < _FLOAT32_EXACT_LIMIT:
            return _inner_products(self._singles, rows, anchor.astype(np.float32))
        tiers = np.digitize(
            self._lengths[rows] * norm, [_FLOAT32_EXACT_LIMIT, _INT64_EXACT_LIMIT]
        )
        precisions = (
            (self._singles, np.float32),
            (self._vectors, np.int64),
            (self._vectors, object),
        )
        scores = np.empty(len(rows), np.int64)
        for tier, (vectors, dtype) in enumerate(precisions):
            scores[tiers == tier] = _inner_products(
                vectors, rows[tiers == tier], anchor.astype(dtype)
            )
        return scores


def _inner_products(
    vectors: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute inner products in the dtype of ``weights``, clamped to the int64 range."""
    scores = np.empty(len(rows), np.int64)
    for start in range(0, len(rows), _SCORE_BATCH_SIZE):
        batch = slice(start, start + _SCORE_BATCH_SIZE)
        products = vectors.take(rows[batch], axis=0) @ weights
        scores[batch] = (
            products.clip(_LOWEST, _HIGHEST) if products.dtype == object else products
        )
    return scores


def _merge_top_k(
    top_k: tuple[np.ndarray, np.ndarray], rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = np.concatenate([top_k[0], rows])
    scores = np.concatenate([top_k[1], scores])
    top_indices = np.lexsort((rows, ~scores))[:k]
    return rows[top_indices], scores[top_indices]


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, rule: MiningRule = MiningRule()
) -> DataFrame:
    """Find the hard negatives for every anchor-positive pair using exact search.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. A score
    is the inner product of the quantized vectors. Rows are ranked by descending score, then by
    ascending id. A positive with no negative in its score window produces no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are ignored.
    Vectors may have any magnitude; quantized components and scores are clamped to the int64 range.
    Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping
    the first when ordered by label and vector. Any number of rows may share a label or a vector.

    Args:
        is_anchor: A predicate that selects the anchor rows of ``embeddings``.
    """
    spark = embeddings.sparkSession
    rows = store(_quantize_embeddings(embeddings, is_anchor, rule.scale), "vectors")
    n_rows, n_anchors = rows.agg(count("*"), count_if("is_anchor")).first()
    rows_per_partition = n_rows // int(spark.conf.get("spark.sql.shuffle.partitions"))
    block_rows = min(BLOCK_ROWS, max(_MIN_BLOCK_ROWS, rows_per_partition))
    n_blocks = ceil(n_rows / block_rows) or 1
    n_waves = ceil(n_anchors / WAVE_ANCHORS) or 1
    hot_labels = HotKeys.of(rows, ["label"], block_rows)

    def mine_wave(wave: int) -> DataFrame:
        anchors = rows.where("is_anchor").where(
            pmod(F.hash("vec_id"), lit(n_waves)) == wave
        )
        windowed = _with_score_windows(
            anchors, _find_positives(rows, anchors, hot_labels, rule), rule
        )
        return _find_negatives(rows, windowed, n_blocks, rule)

    return materialize_union(spark, "hard-negatives", map(mine_wave, range(n_waves)))


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return one valid row per id, with its ``label``, quantized ``vector`` and ``is_anchor``."""
    # A null component makes this null, and Spark sorts NaN above infinity.
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < inf)
    valid_rows = embeddings.where(isnotnull("vec_id") & isnotnull("label") & is_finite)
    row = struct(
        "label",
        transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
            "vector"
        ),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    keyed = valid_rows.select(
        col("vec_id").cast("long").alias("vec_id"), row.alias("row")
    )
    return (
        keyed.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    )


def _score_window(
    window_id: Column, score: Column, low: Column, high: Column
) -> Column:
    fields = {"window_id": window_id, "window_score": score, "low": low, "high": high}
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _find_positives(
    rows: DataFrame, anchors: DataFrame, hot_labels: HotKeys, rule: MiningRule
) -> DataFrame:
    """Find each anchor's top-scoring rows with the same label, using an unbounded score window."""
    unbounded_window = _score_window(lit(0), lit(0), lit(_LOWEST), lit(_HIGHEST))
    replicated_anchors = hot_labels.copy(
        anchors.withColumn("windows", array(unbounded_window))
    )
    blocks = hot_labels.deal(rows, ["vec_id"])
    return _search_top_k(
        blocks, replicated_anchors, ["label", SALT_COLUMN], "vec_id", rule.positives
    )


def _with_score_windows(
    anchors: DataFrame, positives: DataFrame, rule: MiningRule
) -> DataFrame:
    score = col("score").cast("decimal(19,0)")
    low = F.ceil(score * rule.min_percent / 100)
    high = floor(score * rule.max_percent / 100)
    windows = collect_list(_score_window(col("vec_id"), score, low, high)).alias(
        "windows"
    )
    anchor_windows = positives.groupBy("anchor_id").agg(windows)
    return anchors.join(
        anchor_windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id"
    )


def _find_negatives(
    rows: DataFrame, anchors: DataFrame, n_blocks: int, rule: MiningRule
) -> DataFrame:
    blocks = rows.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    )
    replicated_anchors = anchors.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    return _search_top_k(
        blocks, replicated_anchors, ["block"], "label", rule.negatives
    ).selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "window_score AS positive_score",
        "score AS negative_score",
    )


def _search_top_k(
    blocks: DataFrame, anchors: DataFrame, keys: list[str], exclusion_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per anchor window that differ from the anchor in ``exclusion_col``."""

    def search_block(block: pa.Table, queries: pa.Table) -> pa.Table:
        hits = [np.zeros((0, len(_HIT_COLUMNS)), np.int64)]
        if block.num_rows and queries.num_rows:
            block = block.sort_by("vec_id")
            ids = block["vec_id"].to_numpy()
            distinct_values = pc.unique(block[exclusion_col])
            row_codes, query_codes = (
                pc.index_in(side[exclusion_col], distinct_values)
                .fill_null(-1)
                .to_numpy()
                for side in (block, queries)
            )
            vectors, query_vectors = _to_padded_matrices(
                block["vector"], queries["vector"]
            )
            index = SortedListIndex(vectors)
            for i, anchor_id in enumerate(queries["vec_id"].to_pylist()):
                windows = [
                    tuple(window.values()) for window in queries["windows"][i].as_py()
                ]
                bounds = [window[2:] for window in windows]
                top_k = index.best(
                    query_vectors[i], row_codes != query_codes[i], bounds, k
                )
                anchor_hits = [
                    (anchor_id, *window[:2], *hit)
                    for window, (rows, scores) in zip(windows, top_k)
                    for hit in zip(ids[rows], scores)
                ]
                hits.append(
                    np.array(anchor_hits, np.int64).reshape(-1, len(_HIT_COLUMNS))
                )
        return pa.table(dict(zip(_HIT_COLUMNS, np.concatenate(hits).T)))

    # Blocks are small but compute-intensive, so their partitions must not be coalesced.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.toDF(*side.columns).repartition(n_partitions, *keys).groupBy(*keys)
        for side in (blocks, anchors)
    )
    hits = left.cogroup(right).applyInArrow(
        search_block, ", ".join(f"{n} long" for n in _HIT_COLUMNS)
    )
    rank_window = Window.partitionBy("anchor_id", "window_id").orderBy(
        desc("score"), "vec_id"
    )
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert integer list columns to zero-padded matrices of equal width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    matrices = [
        np.zeros((len(sizes), max(1, *map(np.max, lengths))), np.int64)
        for sizes in lengths
    ]
    for matrix, column, sizes in zip(matrices, columns, lengths):
        matrix[owners(sizes), concat_ranges(0, sizes)] = pc.list_flatten(
            column
        ).to_numpy()
    return matrices
