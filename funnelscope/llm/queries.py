"""Predefined corpus reports, each a function of ``(spark, data_dir)``.

``data_dir`` contains one Parquet file or directory per table. The reports hash the texts and spans
produced by the operators so that results are cheap to store and compare across runs.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from funnelscope.llm.decontamination import find_contamination
from funnelscope.llm.embedding_dedup import find_near_duplicate_vectors
from funnelscope.llm.hard_negatives import mine_hard_negatives
from funnelscope.llm.html_extraction import extract_main_text
from funnelscope.llm.language_id import identify_language, train_network
from funnelscope.llm.mixing import SourceMix, Source
from funnelscope.llm.periodic_runs import collapse_runs
from funnelscope.llm.pii import RECOGNIZERS, find_pii
from funnelscope.llm.secret_scan import FIXED_KINDS, find_secrets
from funnelscope.llm.sharding import assign_shards, shard_for_key
from funnelscope.llm.suffix_dedup import remove_repeated_substrings
from funnelscope.llm.weighted_minhash import cluster_near_duplicates
from funnelscope.paths import SharedPath

SHARDS = 40

# Storage overhead per record, excluding the text.
_RECORD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (SharedPath(spark, str(data_dir)) / f"{name}.parquet").pattern
    )


def tiered_weights(sources: list[Source]) -> dict[Source, float]:
    """Assign source weights by cycling through 5, 2 and 1."""
    return dict(zip(sources, cycle((5, 2, 1))))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's link count and connected component (same label, cosine cutoff 0.98)."""
    components = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return components.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all copies of repeated 200-byte substrings."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = _byte_length("text")
    return remove_repeated_substrings(docs, min_bytes=200, keep_first=False).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - _byte_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, plus its shard if the shard count grows by one."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (_byte_length("text") + _RECORD_BYTES).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", SHARDS + 1)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words used per document in a corpus-sized mix with :func:`tiered_weights`."""
    usage = SourceMix(read_table(spark, data_dir, "documents"), tiered_weights).usage()
    shards = array_join(col("shards").cast("array<string>"), ",").alias("shards")
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", shards
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates, and whether it is retained."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "kept")


def extracted_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_network(docs.where(~is_held_out))
    held_out = coalesce(is_held_out, lit(False)).alias("held_out")
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a hash for the ``is_always_kept`` kinds."""
    base_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.is_always_kept
    ]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, with a count and hash of matched items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        *("doc_id", "n_words", "n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a hash for ``FIXED_KINDS``."""
    fixed_spans = F.filter("secrets", lambda span: span["kind"].isin(*FIXED_KINDS))

    def count_spans(kind: str) -> Column:
        return size(F.filter("secrets.kind", lambda span_kind: span_kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in FIXED_KINDS),
        sha2(format_spans(fixed_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, most repeated run and output hashes."""

    def max_by_repetitions(acc: Column, run: Column) -> Column:
        keep_current = acc["length"] * run["period"] >= run["length"] * acc["period"]
        return when(keep_current, acc).otherwise(run)

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    normalized_text = regexp_replace(
        "collapsed_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    runs_df = collapse_runs(docs.select("doc_id", "text"))
    return runs_df.withColumn(
        "top", aggregate("runs", get("runs", 0), max_by_repetitions)
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "top.*",
        expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2(coalesce(trim(normalized_text), lit("")), 256).alias("collapsed_sha256"),
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives for every vector whose ID is divisible by 50."""
    return mine_hard_negatives(embeddings, col("vec_id") % 50 == 0)


def _byte_length(col_name: str) -> Column:
    return coalesce(octet_length(col_name), lit(0)).cast("long")
