"""Pipeline that turns raw documents into a sharded training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. Its output is materialized as Parquet and read back as the next stage's ``docs``, so
losing an executor recomputes at most one stage. All but the last stage preserve their input
columns. See each operator's docstring for null and duplicate handling; empty input produces
empty output.
"""

from __future__ import annotations

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelscope.llm.decontamination import decontaminate
from funnelscope.llm.frames import pack_row, materialize_result, unpack_row
from funnelscope.llm.language_id import (
    ByteNetwork,
    TrainingSettings,
    filter_languages,
    train_network,
)
from funnelscope.llm.mixing import SourceMix
from funnelscope.llm.queries import SHARDS, read_table, tiered_weights
from funnelscope.llm.sharding import assign_shards, write_shards
from funnelscope.llm.weighted_minhash import drop_near_duplicates
from funnelscope.session import build_session

logger = logging.getLogger(__name__)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``lang`` and drop documents with no letters or no clear language.

    If no document is labeled, all count as one language and only those without letters are dropped.
    """
    network = train_network(docs)
    if not network.languages:
        logger.warning(
            "no document has a language label, so all texts count as one language"
        )
        network = ByteNetwork.untrained(["any"], TrainingSettings())
    return filter_languages(docs, network)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights.

    The mix's own shuffle is skipped because the next stage assigns the shards.
    """
    packed_df = pack_row(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    return unpack_row(SourceMix(packed_df, tiered_weights).documents(shuffled=False))


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``. Copies of a document are spaced far apart within its shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate_documents),
    ("decontamination", drop_contaminated_documents),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded training mix."
    )
    parser.add_argument(
        "--data", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument("--out", required=True, help="a new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), options.data), options.out)


if __name__ == "__main__":
    main()
