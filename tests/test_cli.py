"""Tests for the CLI commands other than the three period jobs."""

import csv
import json

import pyarrow.parquet as pq
import pytest

from funnelscope.cli import main
from funnelscope.plans import pulls
from funnelscope.plans.outputs import Outputs
from funnelscope.sources.pulled import with_pulls
from funnelscope.streaming.feed import CurrentStage
from tests.support import (
    NEW,
    OFFER,
    arrow_table,
    index_by_key,
    make_lead_snapshot,
    stage_change_event,
    make_api_page,
    warehouse,
)


def _folder_args(source, output_dir):
    return ["--data", source.folder.uri, "--out", str(output_dir)]


def test_pull_creates_missing_merge_target_tables(spark, tmp_path):
    pages = [make_api_page(1, "leads", [{"id": 2, "created_at": 1}])]
    tables = {
        "crm_pages": pages,
        "crm_catalog_pages": [make_api_page(2, "users", [{"id": 9, "name": "N"}])],
    }
    source = warehouse(spark, tmp_path, crm_leads=[make_lead_snapshot(1)], **tables)
    assert (
        main(
            [
                "pull",
                "--feed-until",
                "2026-10-10",
                *_folder_args(source, tmp_path / "out"),
            ]
        )
        == 0
    )

    outputs = Outputs(spark, tmp_path / "out")
    assert index_by_key(with_pulls(source, outputs.pulls).table("crm_users")) == {
        9: "N"
    }
    assert (
        outputs.dataset("reconciliation").require().read(pulls.RECONCILIATION).count()
        == 1
    )
    card_table = pulls.CardTable(outputs.dataset("cards"))
    assert index_by_key(card_table.read(), "lead_id", "action") == {
        1: "kept",
        2: "inserted",
    }


@pytest.mark.parametrize(
    "command", [["saved-sales"], ["saved-packages", "--day", "30/06/2026"]]
)
def test_publishes_empty_report_without_saved_files(spark, tmp_path, command):
    assert (
        main([*command, *_folder_args(warehouse(spark, tmp_path), tmp_path / "out")])
        == 0
    )
    version = (
        Outputs(spark, tmp_path / "out").dataset(command[0].replace("-", "_")).require()
    )
    assert version.read("general/daily_sales").isEmpty()


def test_stream_applies_rules_from_file(spark, tmp_path):
    source = warehouse(spark, tmp_path)
    feed_dir = tmp_path / "feed"
    rules_path = tmp_path / "rules.json"
    feed_dir.mkdir()
    pq.write_table(
        arrow_table("crm_events", [stage_change_event(1, "09-02", OFFER, NEW)]),
        feed_dir / "a.parquet",
    )
    rules_path.write_text(json.dumps({"category_stages": {"GANADOS": ["NUEVO"]}}))
    options = [
        "--feed",
        str(feed_dir),
        "--rules",
        str(rules_path),
        *_folder_args(source, tmp_path),
    ]
    assert main(["stream", "current-stage", *options]) == 0
    job = CurrentStage(source, tmp_path / "streams" / "current-stage")
    assert index_by_key(job.result(), "lead_id", "category") == {1: "GANADOS"}
    assert (job.folder / "progress" / "offsets" / "0").exists()
    assert not (job.folder / "progress" / "state").exists()


def test_csv_export_round_trips_and_escapes_formulas(spark, tmp_path):
    df = spark.sql(
        """SELECT -1 AS `$0.30`, ' a,"ñ"' AS text, '=1+1' AS tag, array(1) AS list"""
    )
    draft = Outputs(spark, tmp_path).history.draft()
    draft.write("pivot", df)
    draft.publish()
    export_dir = tmp_path / "csv"
    assert (
        main(
            [
                "export",
                "history",
                "pivot",
                "--out",
                str(tmp_path),
                "--to",
                str(export_dir),
            ]
        )
        == 0
    )
    (file,) = export_dir.glob("*.csv")
    exported = list(csv.DictReader(file.read_text(encoding="utf-8").splitlines()))
    assert exported == [
        {"$0.30": "-1", "text": ' a,"ñ"', "tag": "'=1+1", "list": "[1]"}
    ]
