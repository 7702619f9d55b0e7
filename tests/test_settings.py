"""Tests that invalid settings are rejected before a job starts processing."""

from dataclasses import replace
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from funnelscope.plans.outputs import clean_prefix
from funnelscope.plans.reports import ReportSettings
from funnelscope.session import shared_folder
from funnelscope.settings import BusinessRules, Period, SettingsError
from funnelscope.sources import warehouse as warehouse_module
from tests.support import DESK, warehouse


def test_period_parses_day_first_and_iso_dates():
    period = Period.parse("1/9/2026", "2026-09-29")
    assert (period.start, period.cutoff) == (
        date(2026, 9, 1),
        datetime(2026, 9, 29, 23, 59, 59),
    )
    assert Period.parse("2026-09-01").end is None


@pytest.mark.parametrize(
    "days", [("soon",), (None,), ("31/02/2026",), ("2026-09-02", "2026-09-01")]
)
def test_rejects_invalid_periods(days):
    with pytest.raises(SettingsError):
        Period.parse(*days)


@pytest.mark.parametrize(
    "gap", [{"kept_statuses": ()}, {"date_header": None}, {"sheet": ""}]
)
def test_rejects_incomplete_source_rules(gap):
    with pytest.raises(SettingsError, match=next(iter(gap))):
        replace(DESK, **gap).validate()


@pytest.mark.parametrize(
    "prefix", [None, " ", "a/b", "a\\b", "what?", "..", "end.", "CON", "lpt9"]
)
def test_rejects_unsafe_prefixes(prefix):
    with pytest.raises(SettingsError):
        clean_prefix(prefix)


def test_clean_prefix_trims_whitespace():
    assert clean_prefix("  con_todo_ ") == "con_todo_"


@pytest.mark.parametrize(
    "fault", [{"statuses": []}, {"statuses": [" "]}, {"mode": "soon"}]
)
def test_rejects_invalid_report_settings(fault):
    with pytest.raises(SettingsError):
        ReportSettings(**{"prefix": "p_", "statuses": ["A"], **fault})


def test_rejects_unknown_categories():
    with pytest.raises(SettingsError, match="WON"):
        BusinessRules(category_stages={"WON": ("otorgado",)})


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///s/"}))
        == "hdfs:///s"
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_rejects_oversized_configuration_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_CONFIGURATION_ROWS", 3)
    with pytest.raises(SettingsError, match="advisors"):
        assert warehouse(spark, tmp_path).roster
