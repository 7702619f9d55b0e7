"""Queries on the workbooks saved from an earlier quarter."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelscope.operators.effectiveness import SCORE_COLUMNS
from funnelscope.operators.sales import SALE_COLUMNS
from funnelscope.operators.selection import TAGGED_LEADS_QUERY
from funnelscope.plans import package, saved
from funnelscope.queries.defaults import new_dataset
from funnelscope.sources.saved_audits import read_audits
from funnelscope.sources.warehouse import Warehouse

# Cutoff timestamp of the saved quarter.
QUARTER_END = datetime(2026, 7, 1)


def saved_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load saved histories of all header versions into a common schema. Report invalid files."""
    draft = new_dataset(spark, "saved-histories").draft()
    histories = saved.read_histories(
        Warehouse(spark, data_dir).table("saved_sheets"), draft
    )
    draft.publish()
    return histories


def saved_states_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the state sheets of all saved packages. Report files that have no state sheet."""
    warehouse = Warehouse(spark, data_dir)
    draft = new_dataset(spark, "saved-states").draft()
    states = saved.read_states(warehouse.table("saved_sheets"), draft, warehouse.rules)
    draft.publish()
    return states.select(
        "file_id",
        "row_no",
        "folder",
        "advisor",
        "lead_id",
        "stage",
        "amount",
        "category",
        "won",
    )


def consolidate_saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each saved package's consolidated report and return the effectiveness table."""
    saved_sheets = Warehouse(spark, data_dir).table("saved_sheets")
    version = saved.consolidate_packages(
        saved_sheets, new_dataset(spark, "consolidated")
    )
    ranking = version.read(package.EFFECTIVENESS)
    return ranking.select("folder", "advisor", "place", *SCORE_COLUMNS, "won_amount")


def advisor_reports_from_saved_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each advisor's report from each saved history and return its state rows."""
    warehouse = Warehouse(spark, data_dir)
    saved_sheets = warehouse.table("saved_sheets")
    target = new_dataset(spark, "reports")
    state = saved.publish_history_reports(
        saved_sheets, warehouse.roster, target, QUARTER_END
    )
    return state.select(
        "file_id",
        "advisor",
        "lead_id",
        "movements",
        "funnel",
        "stage",
        "last_ts",
        "category",
        "first_won_ts",
        "idle_days",
        "tags_text",
        "business_status",
    )


def saved_audit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the owners, tag dates and dropped leads from the latest saved audit in each folder."""
    return read_audits(Warehouse(spark, data_dir).table("saved_audits"))


def run_team_statement(
    spark: SparkSession, data_dir: str, statement: str = TAGGED_LEADS_QUERY
) -> DataFrame:
    """Rebuild each saved history's package with a team's SQL ``statement`` and score advisors."""
    warehouse = Warehouse(spark, data_dir)
    version = saved.rebuild_packages(
        warehouse.table("saved_sheets"),
        warehouse.table("saved_audits"),
        warehouse.roster,
        statement,
        new_dataset(spark, "packages"),
        as_of=QUARTER_END,
        day=QUARTER_END.date() - timedelta(days=1),
    )
    return version.read(saved.SELECTION_SUMMARY)


def saved_package_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the sales of each saved package on its report day, with their total."""
    packages = Warehouse(spark, data_dir).table("saved_packages")
    version = saved.list_package_sales(packages, new_dataset(spark, "sales"))
    columns = (
        "folder",
        "place",
        "report_day",
        "advisor",
        "lead_id",
        "sales",
        *SALE_COLUMNS,
    )
    return version.read(package.DAILY_SALES).select(*columns)
