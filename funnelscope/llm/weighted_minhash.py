"""Near-duplicate document detection using weighted MinHash LSH over TF-IDF shingles.

1. Link exact duplicates by fingerprint and keep one representative of each distinct text.
2. Weight shingles by TF-IDF. Shingles unique to a text are merged into one *private* feature, which
   preserves all similarities. Texts with too much private weight to match anything are pruned.
3. Compute a signature with improved consistent weighted sampling (Ioffe, 2010) and hash each of
   its bands to an LSH bucket.
4. Compare each bucket member with the bucket's *centre*, the member with the lowest private weight,
   by weighted Jaccard similarity. This resolves a group of near duplicates in linear time.
5. For buckets that still span several clusters, verify the cross-cluster pairs in tiles. Two bounds
   prune whole tiles first: similar texts have similar total weights and, since Jaccard distance is
   a metric, similar distances to the centre.

The resulting clusters are the same as if every pair sharing a bucket had been verified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    octet_length,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from funnelscope.llm.arrays import (
    GOLDEN_RATIO_64,
    split_bytes,
    mix64,
    lengths_to_offsets,
)
from funnelscope.llm.frames import (
    fingerprint,
    pack_row,
    store,
    materialize_result,
    unpack_row,
)
from funnelscope.llm.tfidf import (
    Postings,
    inverse_document_frequency,
    map_with_frequencies,
)
from funnelscope.operators.components import connected_components
from funnelscope.operators.ordered import first_per_key
from funnelscope.operators.skew import (
    MAX_HOT_KEYS,
    SLICE_ROWS,
    salted_join,
    with_group_totals,
)

_VECTOR_SCHEMA = """
    id long, shingles binary, weights binary, total double, private double, buckets array<long>"""

_FEATURES_PER_BATCH = 256
# Per-row overhead added to a text's size when partitioning work by bytes.
_ROW_BYTES = 64
_TILE_ROWS, _TILE_BYTES = 128, 16 << 20
_PAIRS_PER_BATCH = 8_192
# Buckets spanning more tiles than this are split into grid cells. Within a cell, similarity to the
# centre and log total weight each vary by less than the cell width.
_UNCUT_TILES, _CELL_WIDTH = 4, 0.05
# Prevents floating-point error from rejecting a similarity that equals the threshold.
_TOLERANCE_FACTOR = 1 - 1e-9


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for near-duplicate matching and LSH candidate generation.

    Attributes:
        shingle_words: Number of words per shingle, as tokenised by :mod:`funnelscope.llm.words`.
        threshold: Minimum weighted Jaccard similarity for two texts to be linked.
        bands, band_size: A pair of similarity ``s`` is missed with probability
            ``(1 - s ** band_size) ** bands``: by default 5e-5 at 0.8, and 2e-10 at 0.9.
        smoothing: Shingles in less than roughly this fraction of the distinct texts get similar
            weights, so only boilerplate is down-weighted. With 0, the edits that distinguish near
            duplicates, being the rarest shingles, would outweigh the content a large group shares.
        chunk_bytes: Target number of bytes of text that a task shingles at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    smoothing: float = 0.01
    chunk_bytes: int = 4 << 20
    seed: int = 0


def weighted_minhash(
    features: np.ndarray, weights: np.ndarray, n_samples: int, seed: int = 0
) -> np.ndarray:
    """Compute a signature whose entries collide with probability equal to the vectors' similarity.

    Each entry hashes the sampled feature together with its quantised weight. A feature's random
    variables are derived from its hash, so they are consistent across vectors.
    """
    streams = mix64(
        np.arange(-(-5 * n_samples // 4), dtype=np.uint64) * GOLDEN_RATIO_64
        + np.uint64(seed)
    )
    min_log_a = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(features), _FEATURES_PER_BATCH):
        batch = slice(start, start + _FEATURES_PER_BATCH)
        bits = mix64(features[batch, None] + streams).view(np.uint16)[
            :, : 5 * n_samples
        ]
        uniform = (
            bits.reshape(-1, 5, n_samples).swapaxes(0, 1).astype(np.float32, order="C")
        )
        uniform += 0.5
        uniform /= 1 << 16
        # r and c follow Gamma(2, 1), and beta is uniform.
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(np.log(weights[batch, None]).astype(np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)

        min_idx = (log_a.argmin(axis=0), np.arange(n_samples))
        sampled = (
            features[batch][min_idx[0]]
            + t[min_idx].astype(np.int64).view(np.uint64) * GOLDEN_RATIO_64
        )
        signature = np.where(log_a[min_idx] < min_log_a, sampled, signature)
        min_log_a = np.minimum(min_log_a, log_a[min_idx])
    return mix64(signature)


def _sketch_chunk(
    settings: MinHashSettings,
    n_texts: int,
    chunk: pa.Table,
    postings: Postings,
    found_in: np.ndarray,
) -> pa.Table:
    """Build vectors and LSH buckets for the chunk's texts with enough shared weight to match."""
    weights = postings.frequency * inverse_document_frequency(
        found_in, n_texts, settings.smoothing
    )
    total = np.bincount(postings.text, weights, len(chunk))
    private = np.bincount(postings.text, weights * (found_in == 1), len(chunk))
    can_match = (total > 0) & (
        total - private >= _TOLERANCE_FACTOR * settings.threshold * total
    )

    shared_mask = can_match[postings.text] & (found_in > 1)
    shingles, weights = (
        postings.vocabulary[postings.term[shared_mask]],
        weights[shared_mask],
    )
    sizes = np.bincount(postings.text[shared_mask], minlength=len(chunk))[can_match]
    ids = chunk["doc_id"].to_numpy()[can_match]
    private = private[can_match]

    n_samples = settings.bands * settings.band_size
    offsets = lengths_to_offsets(sizes)
    signatures = np.empty((len(ids), n_samples), np.uint64)
    for row, private_feature in enumerate(mix64(ids.view(np.uint64))):
        features, row_weights = (
            values[offsets[row] : offsets[row + 1]] for values in (shingles, weights)
        )
        if private[row]:
            features = np.append(features, private_feature)
            row_weights = np.append(row_weights, private[row])
        signatures[row] = weighted_minhash(
            features, row_weights, n_samples, settings.seed
        )
    positional_hashes = mix64(signatures + np.arange(n_samples, dtype=np.uint64))
    buckets = (
        positional_hashes.reshape(-1, settings.band_size).sum(axis=1).view(np.int64)
    )
    return pa.table(
        {
            "id": ids,
            "shingles": split_bytes(shingles.view(np.uint8), 8 * sizes),
            "weights": split_bytes(weights.view(np.uint8), 8 * sizes),
            "total": pa.array(total[can_match], pa.float64()),
            "private": pa.array(private, pa.float64()),
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(ids) + 1) * settings.bands, buckets
            ),
        }
    )


def _vectors(docs: DataFrame, texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Sketch each distinct text, keyed by its smallest document id."""
    n_texts, n_bytes = texts.agg(count("*"), F.sum(col("bytes") + _ROW_BYTES)).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_chunks = max((n_bytes or 0) // settings.chunk_bytes + 1, parallelism)

    # Deduplicate hot fingerprints before the shuffle to avoid skew, and the rest within each chunk.
    hot_keys = texts.where(col("copies") > SLICE_ROWS).orderBy(
        desc("copies"), "fingerprint"
    )
    first_ids = broadcast(hot_keys.limit(MAX_HOT_KEYS).select("fingerprint", "first"))
    prefiltered = docs.join(first_ids, "fingerprint", "left").where(
        "first IS NULL OR doc_id = first"
    )
    chunk = pmod(xxhash64("fingerprint"), lit(n_chunks)).alias("chunk")
    partitioned = prefiltered.select(
        chunk, "fingerprint", "doc_id", "text"
    ).repartition("chunk")
    row_num = row_number().over(
        Window.partitionBy("chunk", "fingerprint").orderBy("doc_id")
    )
    deduped = (
        partitioned.withColumn("copy", row_num)
        .where("copy = 1")
        .select("chunk", "doc_id", "text")
    )
    sketch = partial(_sketch_chunk, settings, n_texts)
    return map_with_frequencies(
        deduped, settings.shingle_words, n_chunks, sketch, _VECTOR_SCHEMA
    )


class _Vector(NamedTuple):
    root: int
    shingles: np.ndarray
    weights: np.ndarray
    total: float
    reach: float
    earlier_buckets: frozenset[int]

    def similarity(self, other: _Vector) -> float:
        """Return the weighted Jaccard similarity: sum of minimum over sum of maximum weights."""
        indices = np.searchsorted(self.shingles[:-1], other.shingles)
        min_weights = np.minimum(self.weights.take(indices), other.weights)
        overlap = min_weights @ (self.shingles.take(indices) == other.shingles)
        return overlap / (self.total + other.total - overlap)

    def is_open_with(self, other: _Vector) -> bool:
        """Return whether the pair is within the weight bounds and shares no earlier bucket."""
        within_bounds = other.total <= self.reach and self.total <= other.reach
        return within_bounds and self.earlier_buckets.isdisjoint(other.earlier_buckets)


_Probes = Iterator[tuple[list[_Vector], _Vector]]
_ScoredPairs = Iterator[tuple[int, int, float]]


def _iter_probes(batches: Iterator[pa.RecordBatch]) -> _Probes:
    """Yield each probe row with its tile's build-side rows, which must be sorted first."""
    current_tile, build_side = None, []
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        for (
            tile,
            is_build_side,
            root,
            shingles,
            weights,
            total,
            max_weight,
            earlier_buckets,
        ) in rows:
            if tile != current_tile:
                current_tile, build_side = tile, []
            shingles = np.frombuffer(shingles, np.uint64)
            weights = np.frombuffer(weights)
            vector = _Vector(
                root, shingles, weights, total, max_weight, frozenset(earlier_buckets)
            )
            if is_build_side:
                build_side.append(vector)
            else:
                yield build_side, vector


def _compute_similarities(passes: _Probes) -> _ScoredPairs:
    for build_side, probe in passes:
        for centre in build_side:
            yield probe.root, centre.root, centre.similarity(probe)


def _find_new_edges(threshold: float, passes: _Probes) -> _ScoredPairs:
    """Yield similar pairs that connect clusters not yet merged within their tile."""
    for build_side, probe in passes:
        merged_roots = {probe.root}
        for candidate in build_side:
            if candidate.root not in merged_roots and candidate.is_open_with(probe):
                if (similarity := candidate.similarity(probe)) >= threshold:
                    yield probe.root, candidate.root, similarity
                    merged_roots.add(candidate.root)
        if len(merged_roots) > 1:
            min_root = min(merged_roots)
            build_side[:] = [
                v._replace(root=min_root) if v.root in merged_roots else v
                for v in build_side
            ]


def _compare_within_tiles(
    seats: DataFrame, vectors: DataFrame, compare: Callable[[_Probes], _ScoredPairs]
) -> DataFrame:
    """Run ``compare`` within each tile and return ``a, b, similarity`` rows.

    ``seats`` holds the tile assignments as ``tile, band, is_held, id, root``. Rows with ``is_held``
    form the buffered build side, and the rest are streamed as the probe side.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = compare(_iter_probes(batches))
        while pair_batch := list(islice(pairs, _PAIRS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*pair_batch))), ["a", "b", "similarity"]
            )

    earlier_buckets = F.slice("buckets", 1, col("band"))
    tile_vectors = seats.join(vectors, "id").select(
        "tile",
        "is_held",
        "root",
        "shingles",
        "weights",
        "total",
        "reach",
        earlier_buckets,
    )
    tiles = tile_vectors.repartition("tile").sortWithinPartitions(
        "tile", desc("is_held")
    )
    return store(
        tiles.mapInArrow(compare_batches, "a long, b long, similarity double"), "pairs"
    )


def _max_similar_weight(threshold: float) -> Column:
    """Return an upper bound on a similar text's weight, assuming all shared weight overlaps."""
    return (col("total") - col("private")) * (1 + 1 / threshold) - col("total")


def _bucket_centre() -> Column:
    return F.min(struct("private", "id"))


def _build_centre_tiles(vectors: DataFrame) -> DataFrame:
    """Assign tiles with a bucket's centre on the build side and its other texts as probes."""
    members = vectors.select("id", "private", explode("buckets").alias("bucket"))
    with_centres = with_group_totals(
        members, "bucket", ["id"], centre=_bucket_centre(), rows=count("*")
    )
    non_centres = with_centres.withColumn("centre", col("centre.id")).where(
        "id != centre"
    )
    pairs = non_centres.groupBy("centre", "id").agg(
        ceil(F.max("rows") / _TILE_ROWS).alias("lanes")
    )
    assignments = pairs.selectExpr(
        "xxhash64(centre, pmod(xxhash64(id), lanes)) AS tile",
        "stack(2, centre, true, id, false) AS (id, is_held)",
    )
    return assignments.distinct().withColumns({"band": lit(0), "root": col("id")})


def _get_mixed_bucket_members(
    members: DataFrame, centre_scores: DataFrame
) -> DataFrame:
    """Return the non-centre members of buckets that span several clusters.

    Adds each member's ``similarity`` to the centre, its ``cell`` and the bucket's largest cluster,
    ``major``. A cluster with more than a tile of rows in a cell gets a dedicated cell, so that
    comparisons within that cluster can be skipped.
    """
    clusters = members.groupBy("bucket", "root").agg(
        count("*").alias("rows"), _bucket_centre().alias("centre")
    )
    buckets = clusters.groupBy("bucket").agg(
        count("*").alias("classes"),
        F.sum("rows").alias("rows"),
        F.min("centre")["id"].alias("centre"),
        F.max(struct("rows", "root"))["root"].alias("major"),
    )
    mixed = store(buckets.where("classes > 1 AND rows > 2"), "mixed")
    scored = salted_join(members, mixed, ["bucket"], ["id"]).join(
        centre_scores, ["id", "centre"]
    )
    grid_coords = array(
        *(floor(x / _CELL_WIDTH) for x in (col("similarity"), log("total")))
    )
    cell = xxhash64(
        "bucket", when(col("rows") > _UNCUT_TILES * _TILE_ROWS, grid_coords)
    )
    with_cells = scored.withColumns({"cell": cell, "own_cell": xxhash64(cell, "root")})
    with_counts = with_group_totals(
        store(with_cells, "cells"), "own_cell", ["id"], peers=count("*")
    )
    return with_counts.select(
        *(
            "bucket",
            "band",
            "id",
            "root",
            "major",
            "bytes",
            "total",
            "reach",
            "similarity",
        ),
        expr(f"if(peers > {_TILE_ROWS}, own_cell, cell) AS cell"),
    )


def _get_minority_candidates(mixed: DataFrame, threshold: float) -> DataFrame:
    """Pair texts outside their bucket's largest cluster with each cell that may contain a match."""
    cell_stats = mixed.groupBy("bucket", "cell").agg(
        ceil(count("*") / _TILE_ROWS).alias("lanes"),
        (F.min("similarity") - (1 - threshold)).alias("low"),
        (F.max("similarity") + (1 - threshold)).alias("high"),
        F.min("total").alias("least_total"),
        F.max("reach").alias("most_reach"),
        when(F.min("root") == F.max("root"), F.min("root")).alias("only_root"),
    )
    minority = mixed.where("root != major").drop("cell")
    may_match = """
        root IS DISTINCT FROM only_root AND similarity BETWEEN low AND high
        AND least_total <= reach AND total <= most_reach"""
    candidates = salted_join(minority, cell_stats, ["bucket"], ["id"]).where(may_match)
    return candidates.select("cell", "lanes", "band", "id", "root", "bytes")


def _between_classes(mixed: DataFrame, threshold: float) -> DataFrame:
    """Assign tiles for cross-cluster comparisons.

    A cell's minority candidates (build side) are split into ``blocks`` and its members (probe side)
    into ``lanes``, with one tile per combination.
    """
    candidates = store(_get_minority_candidates(mixed, threshold), "challengers")
    n_blocks = ceil(greatest(count("*") / _TILE_ROWS, F.sum("bytes") / _TILE_BYTES))
    grid_sizes = candidates.groupBy("cell").agg(
        n_blocks.alias("blocks"), F.max("lanes").alias("lanes")
    )
    build_side, probe_side = (
        df.select("cell", "band", "id", "root", lit(df is candidates).alias("is_held"))
        for df in (candidates, mixed)
    )
    assignments = salted_join(
        build_side.union(probe_side), grid_sizes, ["cell"], ["id"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(id), if(is_held, blocks, lanes)) AS own",
        "explode(sequence(0, if(is_held, lanes, blocks) - 1)) AS other",
    )
    tile = expr("if(is_held, xxhash64(cell, own, other), xxhash64(cell, other, own))")
    return assignments.select(tile.alias("tile"), "band", "is_held", "id", "root")


def _find_roots(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``id, root`` for each document whose cluster contains a smaller id."""
    docs = docs.select(col("doc_id").cast("long"), "text").dropna()
    docs = docs.withColumn("fingerprint", fingerprint("text"))
    fingerprints = store(
        docs.withColumn("bytes", octet_length("text")).drop("text"), "fingerprints"
    )
    texts = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"),
        count("*").alias("copies"),
        F.max("bytes").alias("bytes"),
    )
    threshold = _TOLERANCE_FACTOR * settings.threshold
    vectors = store(_vectors(docs, texts, settings), "vectors")
    vectors = vectors.withColumn("reach", _max_similar_weight(threshold))

    centre_scores = _compare_within_tiles(
        _build_centre_tiles(vectors), vectors, _compute_similarities
    )
    centre_edges = centre_scores.where(col("similarity") >= threshold).select("a", "b")
    roots = connected_components(centre_edges).toDF("id", "root")

    vector_bytes = (2 * octet_length("shingles").cast("long")).alias("bytes")
    clustered = vectors.join(roots, "id", "left").select(
        "id",
        coalesce("root", "id").alias("root"),
        vector_bytes,
        "total",
        "private",
        "reach",
        "buckets",
    )
    members = store(clustered, "classes").select(
        "*", posexplode("buckets").alias("band", "bucket")
    )
    mixed = _get_mixed_bucket_members(
        members.drop("buckets"), centre_scores.toDF("id", "centre", "similarity")
    )
    assignments = _between_classes(store(mixed, "members"), threshold)
    new_edges = _compare_within_tiles(
        assignments, vectors, partial(_find_new_edges, threshold)
    ).select("a", "b")

    exact_matches = with_group_totals(
        fingerprints, "fingerprint", ["doc_id"], first=F.min("doc_id")
    )
    edges = roots.union(new_edges).union(exact_matches.select("doc_id", "first"))
    return connected_components(edges).toDF("id", "root")


def _with_cluster_ids(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    roots = materialize_result(
        docs.sparkSession, "duplicates", lambda: _find_roots(docs, settings)
    )
    joined = pack_row(docs, id=col("doc_id").cast("long")).join(roots, "id", "left")
    return joined.withColumns(
        {"class_id": coalesce("root", "id"), "kept": isnull("root")}
    )


def cluster_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Add ``class_id``, the smallest id in the row's cluster, and ``kept``, true for that id.

    Identical texts are always linked; a text without words, such as an empty one, is linked only to
    identical texts. Null texts are never linked. A text shorter than a shingle forms one shingle,
    and long texts are not truncated. Rows that share an id are treated as one document with all
    their links. Rows with a null id are not clustered: they are kept, with a null ``class_id``.
    """
    return unpack_row(_with_cluster_ids(docs, settings), "class_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one unchanged row per :func:`cluster_near_duplicates` cluster, plus null-id rows."""
    with_id = docs.where(isnotnull("doc_id"))
    without_id = docs.where(isnull("doc_id"))
    deduped = _with_cluster_ids(with_id, settings).where("kept").select("id", "row")
    id_counts = with_id.groupBy(col("doc_id").cast("long").alias("id")).count()
    duplicate_ids = store(id_counts.where("count > 1").select("id"), "repeats")
    if not duplicate_ids.isEmpty():
        first_rows = first_per_key(
            deduped.join(duplicate_ids, "id", "left_semi"), ["id"], xxhash64("row.text")
        )
        deduped = deduped.join(duplicate_ids, "id", "left_anti").union(first_rows)
    return unpack_row(deduped).union(without_id)
