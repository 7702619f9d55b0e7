"""Detect near-duplicate embeddings, prefiltering with error-bounded binary quantization.

Each unit vector is randomly rotated and quantized to its sign bits plus one correction factor: the
inner product of the vector with its own code. The code divided by the factor is an unbiased
estimate of the vector, with a known variance (Gao and Long, "RaBitQ", 2024). Each vector gets two
codes from independent rotations, so the first code of one vector and the second of another give
an unbiased estimate of their cosine similarity without reading either vector.

1. Deduplicate identical vectors.
2. Assign each vector to several LSH buckets by banding its code bits, and split large buckets into
   tiles. Only codes are shuffled, and only those in large buckets are shuffled twice.
3. Within each tile, prune pairs whose upper confidence bound is below the threshold.
4. Fetch full vectors only for the remaining candidate pairs, and compute their exact similarity.

A pair is counted only in its first matching band, so links are counted without materializing the
full edge list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    struct,
    when,
    xxhash64,
)

from funnelscope.llm.arrays import split_bytes, flatten_bytes, iter_groups
from funnelscope.llm.frames import pack_row, store, materialize_result, unpack_row
from funnelscope.operators.components import connected_components, reduce_to_star_forest
from funnelscope.operators.skew import SLICE_ROWS, salted_join, with_group_totals

_CODES_SCHEMA = "number long, space long, dims int, code binary, factors array<float>, bands array<long>"
_TILE_KEYS = ["space", "dims", "tile"]
_MIN_CODE_BITS = 256
_VECTORS_PER_BATCH = 1_024

# Target bucket size for uniformly distributed vectors; sets the minimum band width.
_BUCKET_ROWS = 128

# Approximate cost of shuffling a code to one more bucket, measured in code comparisons.
_TILE_ASSIGNMENT_COST = 1_024


@dataclass(frozen=True)
class EmbeddingSettings:
    """Similarity threshold, recall and tuning settings for near-duplicate search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        miss_probability: Probability that a pair at the threshold shares no bucket. The number of
            bands is derived from it, so it holds for any table size.
        confidence: Margin of the upper confidence bound, in standard errors of the estimate.
        block_rows: Approximate number of vectors in each of the two blocks that a tile compares.
        sample_vectors: Maximum number of vectors sampled to tune the bands. Affects run time,
            not results.
    """

    threshold: float = 0.98
    miss_probability: float = 1e-6
    confidence: float = 6.0
    block_rows: int = 512
    sample_vectors: int = 1_024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold and miss_probability must lie strictly between 0 and 1"
            )


@dataclass(frozen=True)
class Quantizer:
    """Builds and compares binary codes. Rotations derive from the seed and need no broadcast."""

    settings: EmbeddingSettings
    bands: int
    band_bits: int
    _rotations: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def for_groups_of(
        cls,
        n_rows: int,
        settings: EmbeddingSettings,
        angle_histogram: np.ndarray | None = None,
    ) -> Quantizer:
        """Create a quantizer with the lowest-cost banding that satisfies ``miss_probability``.

        Vectors clustered around one direction agree on far more than half their bits, so they
        need more and wider bands to keep the buckets small.

        Args:
            angle_histogram: The result of :func:`neighbours_by_angle`.
        """
        bit_match_prob = 1 - math.acos(settings.threshold) / math.pi
        bits = np.arange(max(4, (n_rows // _BUCKET_ROWS).bit_length()), 63)
        bands = np.ceil(
            math.log(settings.miss_probability) / np.log1p(-(bit_match_prob**bits))
        )
        collision_probs = (1 - (np.arange(180) + 0.5) / 180) ** bits[:, None]
        bucket_rows = (
            0 if angle_histogram is None else collision_probs @ angle_histogram
        )
        best = np.argmin(bands * (_TILE_ASSIGNMENT_COST + bucket_rows))
        return cls(settings, int(bands[best]), int(bits[best]))

    def rotations(self, dims: int) -> np.ndarray:
        """Return two cached random isometries from the embedding space to the code space."""
        if dims not in self._rotations:
            bits = 64 * math.ceil(
                max(_MIN_CODE_BITS, dims, self.bands * self.band_bits / 2) / 64
            )
            rng = np.random.default_rng([self.settings.seed, dims])
            q, r = np.linalg.qr(rng.standard_normal((2, bits, dims)))
            signs = np.sign(np.diagonal(r, axis1=1, axis2=2))
            self._rotations[dims] = (q * signs[:, None, :]).astype(np.float32)
        return self._rotations[dims]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Quantize each unit vector into two binary codes and their correction factors."""
        rotated = np.tensordot(
            vectors.astype(np.float32), self.rotations(vectors.shape[1]), (1, 2)
        )
        return rotated > 0, np.abs(rotated).sum(axis=2) / math.sqrt(rotated.shape[2])

    def decode(
        self, bits: np.ndarray, factors: np.ndarray, dims: int, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unbiased vector estimates and per-direction variance from one of the two codes."""
        n_bits = bits.shape[2]
        factor = factors[:, code_index]
        signs = bits[:, code_index].astype(np.float32) * 2 - 1
        estimate = (
            signs
            @ self.rotations(dims)[code_index]
            / (math.sqrt(n_bits) * factor[:, None])
        )
        return estimate, (1 / factor**2 - 1) / (n_bits - 1)

    def upper_bounds(
        self, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Estimate cosines from :meth:`decode` output and add the error margin at the threshold."""
        (x, x_variance), (y, y_variance) = left, right
        # Each error is orthogonal to its own vector, so its projection on a similar one is small.
        projected_var = np.add.outer(x_variance, y_variance) * (
            1 - self.settings.threshold**2
        )
        variance = projected_var + np.outer(x_variance, y_variance) * x.shape[1]
        return x @ y.T + self.settings.confidence * np.sqrt(variance)

    def band_values(self, bits: np.ndarray) -> np.ndarray:
        used_bits = bits.reshape(len(bits), -1)[:, : self.bands * self.band_bits]
        return used_bits.reshape(len(bits), self.bands, -1) @ (
            1 << np.arange(self.band_bits)
        )

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims_group in iter_groups([batch.sort_by("dims")], ["dims"]):
                for rows in dims_group.to_batches(_VECTORS_PER_BATCH):
                    bits, factors = self.encode(_normalize_vectors(rows["embedding"]))
                    code = np.packbits(bits.reshape(len(rows), -1), axis=1)
                    yield pa.record_batch(
                        {
                            **{
                                name: rows[name] for name in ("number", "space", "dims")
                            },
                            "code": split_bytes(
                                code.ravel(), np.full(len(rows), code.shape[1])
                            ),
                            "factors": _matrix_to_list_array(factors),
                            "bands": _matrix_to_list_array(self.band_values(bits)),
                        }
                    )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the rows of each tile that belong to at least one candidate pair."""
        for tile in iter_groups(batches, _TILE_KEYS):
            if len(endpoints := np.concatenate(self._open_pairs(tile))):
                yield from tile.take(
                    np.flatnonzero(np.bincount(endpoints))
                ).to_batches()

    def recompute(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each linked row's exact link count and smallest connected id within its tile."""
        for tile in iter_groups(batches, _TILE_KEYS):
            left, right = self._open_pairs(tile)
            unit_vectors = _normalize_vectors(tile["embedding"].combine_chunks())
            is_link = (unit_vectors @ unit_vectors.T)[
                left, right
            ] >= self.settings.threshold
            left, right = left[is_link], right[is_link]

            copies = tile["copies"].to_numpy()
            root = np.arange(len(tile))
            src = np.concatenate([left, right])
            dst = np.concatenate([right, left])
            links = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
            nodes, roots = reduce_to_star_forest(left, right)
            root[nodes] = roots
            result = tile.select(["number", "first"]).append_column(
                "root", tile["first"].take(root)
            )
            yield from result.append_column("links", pa.array(links)).filter(
                links > 0
            ).to_batches()

    def _open_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices of the pairs assigned to this tile that may reach the threshold."""
        side = tile["side"].to_numpy()
        dims = tile["dims"][0].as_py()
        bits = np.unpackbits(flatten_bytes(tile["code"])[0]).reshape(len(tile), 2, -1)
        factors = tile["factors"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
        rows = np.flatnonzero(side <= 0)
        columns = np.flatnonzero(side >= 0)
        bounds = self.upper_bounds(
            self.decode(bits[rows], factors[rows], dims, 0),
            self.decode(bits[columns], factors[columns], dims, 1),
        )
        left, right = np.nonzero(
            (bounds >= self.settings.threshold) & (rows[:, None] < columns)
        )
        left, right = rows[left], columns[right]
        if len(left):
            for earlier_band in self.band_values(bits).T[: tile["band"][0].as_py()]:
                is_new = earlier_band[left] != earlier_band[right]
                left, right = left[is_new], right[is_new]
        return left, right


def neighbours_by_angle(sample: pa.Table, n_rows: int) -> np.ndarray:
    """Estimate mean same-``space`` neighbour counts per one-degree bin, scaled to ``n_rows``."""
    pair_counts = np.zeros(180)
    for group in iter_groups(sample.sort_by("space").to_batches(), ["space"]):
        vectors = _normalize_vectors(group["embedding"].combine_chunks())
        cosines = (vectors @ vectors.T)[~np.eye(len(vectors), dtype=bool)].clip(-1, 1)
        pair_counts += np.histogram(np.arccos(cosines), 180, (0, math.pi))[0]
    return pair_counts * n_rows / max(len(sample), 1) ** 2


def _fit_quantizer(deduped: DataFrame, settings: EmbeddingSettings) -> Quantizer:
    max_rows, n_rows = (
        deduped.groupBy("space").count().agg(F.max("count"), F.sum("count")).first()
    )
    # The key is a hash of the vector, so the sample does not depend on row order.
    subset = deduped.where(
        col("key.low") % ((n_rows or 0) // settings.sample_vectors + 1) == 0
    )
    sample = (
        subset.orderBy("key")
        .limit(settings.sample_vectors)
        .select("space", "embedding")
    )
    angle_histogram = neighbours_by_angle(sample.toArrow(), n_rows or 0)
    return Quantizer.for_groups_of(max_rows or 0, settings, angle_histogram)


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scale first to avoid overflow or underflow when squaring extreme components.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _vector_fingerprint() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row cannot be linked."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    is_valid = isnotnull("vec_id") & isnotnull("label") & is_finite
    hashes = (
        xxhash64(lit(name), "label", "embedding").alias(name)
        for name in ("high", "low")
    )
    return when(is_valid & exists("embedding", lambda x: x != 0), struct(*hashes))


def _prefilter_candidates(codes: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Assign each code to the tiles of its buckets, and keep the rows in candidate pairs.

    ``side`` is 0 when a block is compared with itself. A small bucket forms a single tile and is
    filtered by the task that counted it, avoiding a second shuffle.
    """
    block_rows = quantizer.settings.block_rows
    entries = codes.select("*", posexplode("bands").alias("band", "value")).drop(
        "bands"
    )
    entries = entries.withColumn("bucket", xxhash64("space", "band", "value"))
    collisions = with_group_totals(
        entries, "bucket", ["number"], rows=count("*")
    ).where("rows > 1")

    n_blocks = ceil(col("rows") / block_rows)
    block = pmod(xxhash64("number"), n_blocks)
    other = col("other")

    def assign_tiles(rows: DataFrame) -> DataFrame:
        return rows.withColumn("other", explode(sequence(lit(0), n_blocks - 1))).select(
            *("space", "dims", "band", "number", "code", "factors"),
            xxhash64("bucket", least(block, other), greatest(block, other)).alias(
                "tile"
            ),
            signum(block - other).cast("int").alias("side"),
        )

    def filter_tiles(tile_rows: DataFrame) -> DataFrame:
        return _sort_by_tile(tile_rows).mapInArrow(quantizer.screen, tile_rows.schema)

    is_small = col("rows") <= min(block_rows, SLICE_ROWS)
    small = assign_tiles(collisions.where(is_small))
    large = assign_tiles(collisions.where(~is_small))
    return filter_tiles(small).union(filter_tiles(large.repartition("tile")))


def _sort_by_tile(tile_rows: DataFrame) -> DataFrame:
    return tile_rows.sortWithinPartitions("tile", "space", "dims", "side", "number")


def _linked(vectors: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Return ``id, n_links, root`` for each vector with at least one link."""
    valid = vectors.select(
        col("vec_id").cast("long").alias("id"),
        "label",
        "embedding",
        _vector_fingerprint().alias("key"),
    ).where(isnotnull("key"))
    merged = valid.groupBy("key").agg(
        F.min("id").alias("first"),
        count("*").alias("copies"),
        first(xxhash64("label", size("embedding"))).alias("space"),
        first("embedding").alias("embedding"),
    )
    numbered = merged.withColumn("number", monotonically_increasing_id())
    deduped = store(numbered.withColumn("dims", size("embedding")), "vectors")
    quantizer = _fit_quantizer(deduped, settings)

    codes = store(deduped.mapInArrow(quantizer.encode_batches, _CODES_SCHEMA), "codes")
    candidates = _prefilter_candidates(codes, quantizer)
    enriched = candidates.join(
        deduped.select("number", "first", "copies", "embedding"), "number"
    )
    tiles = _sort_by_tile(enriched.repartition("tile"))
    schema = "number long, first long, root long, links long"
    matches = store(tiles.mapInArrow(quantizer.recompute, schema), "links")

    duplicates = deduped.where("copies > 1").selectExpr("number", "copies - 1 AS links")
    totals = (
        duplicates.union(matches.select("number", "links"))
        .groupBy("number")
        .agg(F.sum("links"))
    )
    link_counts = (
        totals.toDF("number", "n").join(deduped, "number").select("key", "first", "n")
    )
    keys = store(valid.select("id", "key"), "keys")
    members = store(
        salted_join(keys, link_counts, ["key"], ["id"]).drop("key"), "members"
    )
    edges = (
        matches.select("first", "root").union(members.select("id", "first")).distinct()
    )
    roots = connected_components(edges).toDF("id", "root")
    return (
        members.groupBy("id").agg(F.max("n").alias("n_links")).join(roots, "id", "left")
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Link vectors with the same label and dimension whose cosine similarity meets the threshold.

    Similarity is computed in double precision. A row is never linked if its id, label or vector
    is null, or if the vector is empty, zero or has a null or non-finite component. Duplicate rows
    are linked to each other. Rows with the same id belong to the same connected component and
    report the maximum of their link counts.

    Returns:
        The input rows with ``n_links``, the number of other rows linked directly; ``component_id``,
        the smallest id in the connected component; and ``kept``, whether that is the row's own id.
    """
    linked = materialize_result(
        vectors.sparkSession, "duplicates", lambda: _linked(vectors, settings)
    )
    joined = pack_row(vectors, id=col("vec_id").cast("long")).join(linked, "id", "left")
    result_cols = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("root", "id"),
        "kept": isnull("root"),
    }
    return unpack_row(joined.withColumns(result_cols), *result_cols)
