"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key",
    "start",
    "order",
    "lot",
    "host",
    "count",
    "_range",
    "a.b",
)


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, source, lang)`` rows. Omitted fields are null."""
    string_type = pa.string()
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=string_type,
        source=string_type,
        lang=string_type,
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def preserves_conflicting_columns(rows: Iterable) -> bool:
    return all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def read_sample_rows(
    data_root: Path, table_name: str, scale: str = "sf0.01"
) -> list[dict]:
    return pq.read_table(data_root / scale / f"{table_name}.parquet").to_pylist()
