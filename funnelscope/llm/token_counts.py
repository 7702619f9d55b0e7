"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Totals are additive, so an update never rescans the corpus: an insert adds a document's counts, a
delete subtracts them, and a revision does both. Each batch of changes is aggregated to one row per
group and published together with its batch id, which makes commits idempotent.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    struct,
)

from funnelscope.functions.columns import empty_dataframe
from funnelscope.llm.frames import word_count
from funnelscope.sources.store import Dataset, PublishValidationError

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("n_documents", "n_bytes", "n_tokens")
_TOTALS_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in GROUP_COLUMNS),
        *(f"{name} long" for name in MEASURE_COLUMNS),
    ]
)

# Pre-tokenization pattern for byte-level BPE vocabularies stored as rank files. Grouping the
# alternatives that need no lookahead lets the encoder match them in one step.
BYTE_BPE_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# tiktoken overflows its stack on longer whitespace runs, so they are split before encoding.
_MAX_WHITESPACE_RUN = 100_000
_LONG_WHITESPACE_RUN = re.compile(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN + 1},}}")


@dataclass(frozen=True)
class Tokenizer:
    """A token counter for text columns, with a version that changes whenever its behavior does."""

    version: str
    count: Callable[[Column], Column]


WORD_TOKENIZER = Tokenizer("words@1", word_count)


# Tokenizer libraries are imported lazily, so each is only required when its format is used.
def _make_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    import tiktoken

    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=BYTE_BPE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

    def count(text: str) -> int:
        whitespace_runs = (
            _LONG_WHITESPACE_RUN.finditer(text)
            if len(text) > _MAX_WHITESPACE_RUN
            else ()
        )
        split_offsets = (
            offset
            for run in whitespace_runs
            for offset in range(*run.span(), _MAX_WHITESPACE_RUN)
        )
        parts = (
            text[start:end] for start, end in pairwise([0, *split_offsets, len(text)])
        )
        return sum(
            len(encoding.encode_to_numpy(part, disallowed_special=())) for part in parts
        )

    return count


def _make_huggingface_counter(content: bytes) -> Callable[[str], int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(content.decode())
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _make_tiktoken_counter,
    ".json": _make_huggingface_counter,
    ".model": _make_sentencepiece_counter,
}


def load_tokenizer(
    spark: SparkSession, file_name: str, folder: str | None = None
) -> Tokenizer:
    """Load a tokenizer from a ``.tiktoken``, ``.json`` or SentencePiece ``.model`` file.

    The file is read on the driver and broadcast. Its name and digest form the tokenizer version.
    Special tokens are neither added nor recognized.

    Args:
        folder: The directory containing the file. Defaults to the ``TOKENIZER_DIR`` environment
            variable.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
    if path.suffix not in _COUNTER_FACTORIES:
        raise ValueError(f"{file_name} is not one of {', '.join(_COUNTER_FACTORIES)}")
    content = spark.sparkContext.broadcast(path.read_bytes())
    make_counter = _COUNTER_FACTORIES[path.suffix]

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = make_counter(content.value)
        for texts in batches:
            yield pa.array((counter(text.as_py() or "") for text in texts), pa.int64())

    digest = hashlib.sha256(content.value).hexdigest()[:12]
    return Tokenizer(f"{path.name}@{digest}", arrow_udf(count, "long"))


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return ``doc_id``, ``GROUP_COLUMNS`` and ``MEASURE_COLUMNS`` for each row and tokenizer.

    Texts are not truncated. A null or empty text counts as a document with zero bytes and tokens.
    A null source or language forms its own group. Rows are not deduplicated, and ids may be null.
    """
    count_structs = (
        struct(
            lit(tokenizer.version).alias("tokenizer_version"),
            tokenizer.count(col("text")).alias("n_tokens"),
        )
        for tokenizer in tokenizers
    )
    doc_counts = docs.select(
        *("doc_id", "source", "lang"),
        lit(1).cast("long").alias("n_documents"),
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        array(*count_structs).alias("counts"),
    )
    return doc_counts.select("*", inline("counts")).select(
        "doc_id", *GROUP_COLUMNS, *MEASURE_COLUMNS
    )


def to_insert_changes(counts: DataFrame) -> DataFrame:
    """Convert :func:`count_tokens` output to positive deltas for inserted documents."""
    return counts.select(*GROUP_COLUMNS, *MEASURE_COLUMNS)


def to_delete_changes(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return counts.select(
        *GROUP_COLUMNS, *((-col(name)).alias(name) for name in MEASURE_COLUMNS)
    )


def get_revision_changes(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas for documents whose text, source, language or tokenizer has changed."""
    return to_delete_changes(old_counts).union(to_insert_changes(new_counts))


class TokenRollup:
    """Token totals stored in a directory, with one :class:`Dataset` version per committed batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._dataset = Dataset(spark, folder)

    def totals(self) -> DataFrame:
        """Return ``MEASURE_COLUMNS`` totals by ``GROUP_COLUMNS`` for groups that have documents."""
        current = self._dataset.current()
        return (
            current.read("totals", _TOTALS_SCHEMA)
            if current
            else empty_dataframe(self._spark, _TOTALS_SCHEMA)
        )

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a batch atomically. If already applied, return False without reading ``changes``.

        Raises:
            PublishValidationError: If the batch deletes more than was inserted.
            FileExistsError: If another batch was committed concurrently. Retry the commit.
        """
        current = self._dataset.current()
        batch_ids = self._spark.range(1, numPartitions=1).select(
            lit(batch_id).alias("batch_id")
        )
        previous_totals = empty_dataframe(self._spark, _TOTALS_SCHEMA)
        if current:
            applied_ids = current.read("batches", "batch_id string")
            if not applied_ids.where(col("batch_id") == batch_id).isEmpty():
                return False
            batch_ids = applied_ids.union(batch_ids).coalesce(1)
            previous_totals = current.read("totals", _TOTALS_SCHEMA)

        draft = self._dataset.draft_after(current.number if current else 0)
        net_changes = draft.write("changes", _sum_changes(changes))
        totals = draft.write("totals", _sum_changes(previous_totals.union(net_changes)))
        if not totals.where(
            (least(*MEASURE_COLUMNS) < 0) | (col("n_documents") == 0)
        ).isEmpty():
            raise PublishValidationError(
                f"batch {batch_id} deletes counts that were never inserted"
            )
        draft.write("batches", batch_ids)
        draft.publish("totals", batch_id=batch_id)
        return True


def _sum_changes(changes: DataFrame) -> DataFrame:
    sums = changes.groupBy(*GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
    )
    return sums.where(greatest(*map(F.abs, MEASURE_COLUMNS)) > 0)
