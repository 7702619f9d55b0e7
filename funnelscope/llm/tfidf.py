"""TF-IDF weights for word shingles, using exact corpus-wide document frequencies.

There are about as many distinct shingles as words, too many to broadcast or to store one per row.
Texts are therefore partitioned into *chunks* of bounded size. Each chunk splits its sorted,
distinct shingles by hash range into a few thousand packed blocks, sends each block to the *node*
that aggregates that range, and receives the corpus totals in the same order.

When there are more chunks than the maximum fan-out, nodes merge incoming requests and forward them
by finer ranges, as in a butterfly network. At any scale, a block holds many shingles, a node holds
about as much data as a chunk, and a shingle that occurs in every text costs one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelscope.llm.arrays import change_mask, owners
from funnelscope.llm.words import shingle_hashes

MAX_FAN_OUT = 4_096

_REQUEST_SCHEMA = "asker long, node long, shingles binary, counts binary"
_RESPONSE_SCHEMA = "asker long, node long, totals binary"


@dataclass(frozen=True)
class Postings:
    """The distinct shingles of each text in a chunk, sorted by text and then by shingle.

    Attributes:
        vocabulary: The chunk's distinct shingle hashes, sorted.
        text: The row index of each posting's text.
        term: The index of each posting's shingle in ``vocabulary``.
        frequency: The number of times the shingle occurs in the text.
    """

    vocabulary: np.ndarray
    text: np.ndarray
    term: np.ndarray
    frequency: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, shingle_size: int) -> Postings:
        hashes, counts = shingle_hashes(texts, shingle_size)
        order = np.argsort(hashes)
        hashes = hashes.take(order)
        is_new_term = change_mask(hashes)
        pairs = np.sort(owners(counts).take(order) << 32 | np.cumsum(is_new_term) - 1)
        starts = np.flatnonzero(change_mask(pairs))
        pairs, frequency = pairs.take(starts), np.diff(starts, append=len(pairs))
        return cls(hashes[is_new_term], pairs >> 32, pairs & 0xFFFFFFFF, frequency)


def inverse_document_frequency(
    doc_freq: np.ndarray, n_docs: int, smoothing: float
) -> np.ndarray:
    """Return ``1 - ln(doc_freq / n_docs)``, with additive ``smoothing`` applied to the ratio."""
    return 1 - np.log((doc_freq / n_docs + smoothing) / (1 + smoothing))


def map_with_frequencies(
    texts: DataFrame,
    shingle_size: int,
    n_chunks: int,
    func: Callable[[pa.Table, Postings, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each chunk, its postings and each posting's document frequency.

    Args:
        texts: ``chunk, text`` and any columns ``func`` needs. Shuffled once and read twice.
        n_chunks: The number of chunks. Chunk ids start at 0.
    """
    hop = _RoutingHop.first(n_chunks)

    def build_requests(chunk: pa.Table) -> pa.Table:
        postings = Postings.of(chunk["text"], shingle_size)
        return hop.ask(
            chunk["chunk"][0].as_py(), postings.vocabulary, np.bincount(postings.term)
        )

    def process_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        postings = Postings.of(chunk["text"], shingle_size)
        return func(chunk, postings, _totals(responses)[postings.term])

    responses = hop.answers(
        texts.groupBy("chunk").applyInArrow(build_requests, _REQUEST_SCHEMA)
    )
    return (
        texts.groupBy("chunk")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(process_chunk, schema)
    )


@dataclass(frozen=True)
class _RoutingHop:
    """One hop of the network. Chunks, nodes and hash ranges are numbered in base ``fan_out``.

    A request's destination is the sender's id with the digit at place value ``stride`` replaced by
    that digit of the shingle's hash range. After the last hop, the node id equals the range id.
    """

    n_ranges: int
    fan_out: int
    stride: int

    @classmethod
    def first(cls, n_chunks: int) -> _RoutingHop:
        n_hops = max(1, math.ceil(math.log(n_chunks, MAX_FAN_OUT)))
        fan_out = math.floor(n_chunks ** (1 / n_hops)) + 1
        return cls(fan_out**n_hops, fan_out, fan_out ** (n_hops - 1))

    def ask(self, asker: int, shingles: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build one request per destination node. ``shingles`` must be sorted and distinct."""
        range_ids = (shingles >> np.uint64(33)).view(np.int64) * self.n_ranges >> 31
        digits = range_ids // self.stride % self.fan_out
        starts = np.flatnonzero(change_mask(digits))
        sender_digit = asker // self.stride % self.fan_out
        return pa.table(
            {
                "asker": np.full(len(starts), asker),
                "node": asker + (digits[starts] - sender_digit) * self.stride,
                "shingles": _pack_blocks(shingles, starts),
                "counts": _pack_blocks(counts, starts),
            }
        )

    def answers(self, questions: DataFrame) -> DataFrame:
        """Return the corpus totals for this hop's requests."""
        by_node = questions.groupBy("node")
        if self.stride == 1:
            return by_node.applyInArrow(
                lambda requests: _answer(requests, None), _RESPONSE_SCHEMA
            )
        next_hop = _RoutingHop(self.n_ranges, self.fan_out, self.stride // self.fan_out)

        def forward_requests(requests: pa.Table) -> pa.Table:
            shingles, counts, *_ = _merge_requests(requests)
            return next_hop.ask(requests["node"][0].as_py(), shingles, counts)

        responses = next_hop.answers(
            by_node.applyInArrow(forward_requests, _REQUEST_SCHEMA)
        )
        return by_node.cogroup(responses.groupBy("asker")).applyInArrow(
            _answer, _RESPONSE_SCHEMA
        )


def _merge_requests(questions: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the distinct shingles, their summed counts, the inverse index and block offsets."""
    entries, starts = _unpack_blocks(questions["shingles"])
    shingles, inverse_idx = np.unique(entries.view(np.uint64), return_inverse=True)
    counts = np.bincount(inverse_idx, _unpack_blocks(questions["counts"])[0]).astype(
        np.int64
    )
    return shingles, counts, inverse_idx, starts


def _answer(questions: pa.Table, replies: pa.Table | None) -> pa.Table:
    """Build responses from the next hop's totals, or from the node's own sums on the last hop."""
    _, counts, inverse_idx, starts = _merge_requests(questions)
    totals = (counts if replies is None else _totals(replies)).take(inverse_idx)
    return questions.select(["asker", "node"]).append_column(
        "totals", _pack_blocks(totals, starts)
    )


def _totals(responses: pa.Table) -> np.ndarray:
    return _unpack_blocks(responses.sort_by("node")["totals"])[0]


def _pack_blocks(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Compress 64-bit values in blocks, byte-shuffled so small or sorted values compress well."""
    codec = pa.Codec("zstd", 1)

    def compress_block(part: np.ndarray) -> bytes:
        byte_planes = part.view(np.uint8).reshape(-1, 8).T.tobytes()
        return len(byte_planes).to_bytes(4, "little") + codec.compress(
            byte_planes, asbytes=True
        )

    return pa.array(map(compress_block, np.split(values, starts)[1:]), pa.binary())


def _unpack_blocks(blocks: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decompress blocks and return their concatenated values and each block's start offset."""
    codec = pa.Codec("zstd")
    parts = [np.zeros(0, np.int64)]
    for block in blocks.to_pylist():
        byte_planes = codec.decompress(block[4:], int.from_bytes(block[:4], "little"))
        parts.append(
            np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.ravel().view(np.int64)
        )
    return np.concatenate(parts), np.cumsum(
        [len(part) for part in parts[:-1]], dtype=np.int64
    )
