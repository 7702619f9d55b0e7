"""Tests for publishing dataset versions and upserting into keyed tables."""

from pathlib import Path

import pytest

from funnelscope.plans.cohort import stage_cohort, stage_cohort_upsert
from funnelscope.sources import upserts
from funnelscope.sources.audit_files import AuditFiles
from funnelscope.sources.store import (
    Dataset,
    NoPublishedVersionError,
    InvalidTableError,
)
from funnelscope.sources.upserts import KeyedTable, UpsertTables
from tests.support import DESK, PERIOD, assert_same_rows, make_intake_rows, table

SCHEMA = "key long, value string"
TABLES = {"rows": KeyedTable(SCHEMA, ("key",)), "log": KeyedTable(SCHEMA)}


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, tmp_path / "_odd [name], {1} 100%")


def test_readers_see_only_published_versions(spark, dataset):
    with pytest.raises(NoPublishedVersionError):
        dataset.require()
    first_draft = dataset.draft()
    assert (
        first_draft.write(
            "t", spark.range(2).selectExpr("id AS part", "id"), ["part"]
        ).count()
        == 2
    )
    first_draft.publish("t", rows=2)
    dataset.draft().write("t", spark.range(5))
    assert (
        dataset.require().read("t").count() == dataset.require().manifest()["rows"] == 2
    )


def test_only_one_concurrent_draft_can_be_published(dataset):
    first_draft = dataset.draft()
    second_draft = dataset.draft()
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert dataset.require().run_id == first_draft.run_id


@pytest.mark.parametrize("damage", [b'{"run_id": ', b"[]", b"\xff\xfe", b""])
def test_corrupt_manifest_is_treated_as_missing(dataset, damage):
    version = dataset.draft().publish(rows=1)
    # Overwrite the manifest with synthetic, intentionally corrupt content.
    Path(version.path("manifest.json").uri).write_bytes(damage)
    assert version.manifest() == {}


def test_read_checked_rejects_missing_columns_or_table(spark, dataset):
    draft = dataset.draft()
    draft.write("t", spark.range(1))
    with pytest.raises(InvalidTableError, match="lacks stage"):
        draft.read_checked("t", ["id", "stage"])
    with pytest.raises(InvalidTableError):
        draft.read_checked("absent", ["id"])


def test_missing_audit_reads_as_empty(dataset):
    audit = AuditFiles(dataset.draft())
    for df in (audit.owners(), audit.tag_dates(), audit.dropped_leads()):
        assert df.isEmpty()


def test_upserts_replace_by_key_and_are_visible_only_after_commit(spark, dataset):
    tables = UpsertTables(dataset, TABLES)
    tables.upsert(
        "rows", spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], SCHEMA)
    )
    tables.commit()
    replaced_keys_df = spark.createDataFrame([(1,), (2,)], "key long")
    tables.upsert(
        "rows", spark.createDataFrame([(1, None)], SCHEMA), replacing=replaced_keys_df
    )
    assert UpsertTables(dataset, TABLES).read("rows").count() == 4
    tables.commit()
    reader = UpsertTables(dataset, TABLES)
    assert_same_rows(reader.read("rows").collect(), [(1, None), (3, "d")])
    assert_same_rows(reader.read("rows", among=replaced_keys_df).collect(), [(1, None)])
    assert reader.read("log").columns == ["key", "value"]


def test_compaction_preserves_data_and_makes_old_versions_obsolete(
    spark, dataset, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_LAYERS", 2)
    records = [(1, "a"), (2, "b"), (1, "c"), (3, "d")]
    for key, value in records:
        tables = UpsertTables(dataset, TABLES)
        for table_name in TABLES:
            tables.upsert(
                table_name, spark.range(1).selectExpr(f"{key} key", f"'{value}' value")
            )
        tables.commit()
    reader = UpsertTables(dataset, TABLES)
    assert_same_rows(reader.read("rows").collect(), dict(records).items())
    assert_same_rows(reader.read("log").collect(), records)
    obsolete_folders = dataset.obsolete_folders()
    assert len(obsolete_folders) == 2
    assert not any(
        Path(folder).name in input_file
        for folder in obsolete_folders
        for input_file in reader.read("log").inputFiles()
    )


def test_small_updates_are_compacted_without_rewriting_base_table(
    spark, dataset, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_LAYERS", 3)
    tables = UpsertTables(dataset, TABLES)
    base_df = tables.upsert(
        "rows", spark.range(5_000).selectExpr("id key", "md5(string(id)) value")
    )
    for value in ("old", "new"):
        tables.upsert("rows", spark.sql(f"SELECT 0 AS key, '{value}' AS value"))
    tables.upsert("rows", base_df.limit(0), replacing=spark.sql("SELECT 1L AS key"))
    assert len(tables.commit().manifest()["layers"]["rows"]) == 2
    result_df = UpsertTables(dataset, TABLES).read("rows")
    assert set(base_df.inputFiles()) < set(result_df.inputFiles())
    assert_same_rows(result_df.where("key < 2").collect(), [(0, "new")])
    assert result_df.count() == 4_999


def test_large_update_is_not_rewritten_on_every_compaction(spark, dataset, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_LAYERS", 3)
    tables = UpsertTables(dataset, TABLES)
    tables.upsert(
        "rows", spark.range(20_000).selectExpr("id key", "md5(string(id)) value")
    )
    update_df = tables.upsert(
        "rows", spark.range(3_000).selectExpr("id key", "sha(string(id)) value")
    )
    tables.upsert("rows", update_df.limit(0), replacing=spark.sql("SELECT 1L AS key"))
    for value in ("old", "new"):
        tables.upsert("rows", spark.sql(f"SELECT 0 AS key, '{value}' AS value"))
    result_df = tables.read("rows")
    assert set(update_df.inputFiles()) < set(result_df.inputFiles())
    assert_same_rows(result_df.where("key < 2").collect(), [(0, "new")])
    assert result_df.count() == 19_999


@pytest.mark.parametrize("keys", [[200_000], [7, *range(399_000, 400_000)]])
def test_key_lookup_uses_data_skipping(spark, tmp_path, keys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    tables = UpsertTables(Dataset(session, tmp_path), TABLES)
    unsorted_df = session.range(400_000, numPartitions=2).selectExpr(
        "id * 7919 % 400000 key", "'v' value"
    )
    tables.upsert("rows", unsorted_df)

    result_df = tables.read(
        "rows", among=session.createDataFrame(zip(keys), "key long")
    )
    assert sorted(result_df.collect()) == [(key, "v") for key in keys]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 80_000


def test_cohort_upsert_retains_version_with_earlier_extracts(spark, dataset):
    def make_sheets_df(lead_id):
        return table(spark, "sheet_rows", make_intake_rows(lead_id))

    obsolete_version = dataset.draft().publish()
    stage_cohort(make_sheets_df(11), [DESK], PERIOD, dataset, details=False).publish()
    for lead_id in (12, 13):
        stage_cohort_upsert(make_sheets_df(lead_id), [DESK], dataset).publish()
    assert [Path(folder).name for folder in dataset.obsolete_folders()] == [
        obsolete_version.run_id
    ]


@pytest.mark.parametrize("size", [0, 7])
def test_report_writes_and_counts_rows_in_single_job(spark, dataset, size):
    context = spark.sparkContext
    job_group = f"counted-write-{size}"
    context.setJobGroup(job_group, "a counted write")
    try:
        assert (
            dataset.draft().report("t", spark.range(9).where(f"id < {size}"), "things")
            == size
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup(job_group)) == 1
