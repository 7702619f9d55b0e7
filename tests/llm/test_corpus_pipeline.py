from collections import Counter

import pyarrow as pa

import corpus_pipeline
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEM = random_text(500, 30)


def write_tables(spark, data_dir, docs) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = table(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    )
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # Source "a" has weight 5 and 40 documents; the null source has weight 2 and 30 documents.
    clean = [
        (n or None, random_text(n, 100), "a" if n < 40 else None, "xx")
        for n in range(70)
    ]
    invalid = [
        (100, None, "a", "xx"),
        (101, "", "a", None),
        (102, "1234 " * 200_000, "a", "xx"),
    ]
    duplicates = [
        clean[1],
        (103, clean[2][1], "a", "xx"),
        (104, f"{clean[3][1]} more", None, "xx"),
    ]
    contaminated = [(105, f"{random_text(501, 70)} {BENCHMARK_ITEM}", "a", "xx")]
    docs = with_conflicting_columns(
        documents(spark, clean + invalid + duplicates + contaminated), "epoch", "kept"
    )

    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs))
    rows = result.collect()
    assert result.columns == [
        *docs.columns,
        "shard",
        "slot",
    ] and preserves_conflicting_columns(rows)
    assert set(clean[:40]) <= {row[:4] for row in rows} <= set(clean)
    assert Counter(row.source for row in rows) == {"a": 50, None: 20}
    assert len({(row.shard, row.slot) for row in rows}) == 70


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []))
    ).isEmpty()


def test_language_filter_on_unlabeled_corpus_drops_only_docs_without_letters(
    spark, caplog
):
    docs = documents(
        spark, [(1, random_text(1, 30)), (2, "ñ"), (3, "12 34"), (4, None)]
    )
    assert (
        corpus_pipeline.filter_by_language(spark, docs, "").collect()
        == docs.collect()[:2]
    )
    assert "no document has a language label" in caplog.text
