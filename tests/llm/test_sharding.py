import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from funnelscope.llm.queries import shard_assignment
from funnelscope.llm.sharding import assign_shards, jump_hash, write_shards
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def slots_are_contiguous(rows) -> bool:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    shard_counts = (1, 2, 40, 1_000, 2**31 - 1)
    seeds = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    seeds_df = table(spark, zip(seeds), seed=pa.int64())
    for seed, *shards in seeds_df.select(
        "seed", *(jump_hash(col("seed"), n) for n in shard_counts)
    ).collect():
        assert shards == [reference_jump_hash(seed, n) for n in shard_counts]
    with pytest.raises(ValueError):
        jump_hash(col("seed"), 0)


def test_adding_shard_reassigns_only_proportional_share_of_rows(spark, data_root):
    result_df = shard_assignment(spark, data_root / "sf0.1")
    rows = result_df.collect()
    reassigned_rows = [row for row in rows if row.shard != row.grown_shard]
    assert {row.grown_shard for row in reassigned_rows} == {40}
    assert len(reassigned_rows) == pytest.approx(len(rows) / 41, rel=0.25)
    assert {row.shard for row in rows} == set(range(40)) and slots_are_contiguous(rows)

    texts = {
        d["doc_id"]: d["text"].encode()
        for d in read_sample_rows(data_root, "documents", "sf0.1")
    }
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row["size"], row.text_crc32) for row in rows} == expected
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_assigns_slots_and_round_trips_edge_case_rows(spark, tmp_path):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, None),
        (None, ""),
        (2, "x" * 2_000_000),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows), "SHARD", "slot"), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(map(repr, (row[:2] for row in stored_rows))) == sorted(
        map(repr, rows)
    )
    assert len({(row.doc_id, row.shard) for row in stored_rows}) == 3
    assert slots_are_contiguous(stored_rows) and preserves_conflicting_columns(
        stored_rows
    )


def test_duplicate_rows_are_spread_out_within_shard(spark):
    rows = assign_shards(
        documents(spark, [(n, "text") for n in range(501)] * 3), 2
    ).collect()
    shard_sizes = Counter(row.shard for row in rows)
    slots_by_doc_shard = defaultdict(list)
    for row in rows:
        slots_by_doc_shard[row.doc_id, row.shard].append(row.slot)
    assert len(slots_by_doc_shard) == 501 and slots_are_contiguous(rows)
    for (_, shard), slots in slots_by_doc_shard.items():
        assert min(b - a for a, b in pairwise(sorted(slots))) >= shard_sizes[shard] // 8


def test_skewed_key_assignment_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(n, "text", "web" if n % 5 else f"site{n}") for n in range(500)]
    )
    single_partition_rows, multi_partition_rows = (
        sorted(
            assign_shards(
                docs_df.repartition(n, "doc_id"), 4, "source", ["doc_id"]
            ).collect()
        )
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows and slots_are_contiguous(
        single_partition_rows
    )
    assert len({row.shard for row in single_partition_rows if row.source == "web"}) == 1


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
