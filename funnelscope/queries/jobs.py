"""Queries that run the period's jobs end to end and return their published outputs."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from funnelscope.functions.columns import empty_dataframe
from funnelscope.operators.history import HISTORY_COLUMNS
from funnelscope.plans import package
from funnelscope.plans.cohort import load_cohort, stage_cohort
from funnelscope.plans.history import load_history, stage_history
from funnelscope.plans.outputs import Outputs
from funnelscope.plans.period import PeriodRun, rebuild_reports, refresh_reports
from funnelscope.plans.reports import CUTOFF, LIVE, ReportSettings, stage_reports
from funnelscope.queries.defaults import (
    AFTER_NEXT_PULL,
    AS_OF,
    PERIOD,
    cast_counters_to_int,
)
from funnelscope.session import new_folder, run_concurrently
from funnelscope.sources.pulled import read_pulled_pages
from funnelscope.sources.store import PublishValidationError, StagedRun
from funnelscope.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _run_cohort_job(warehouse: Warehouse, details: bool = False) -> Outputs:
    outputs = Outputs(warehouse.spark, new_folder(warehouse.spark, "period"))
    sheet_rows = warehouse.table("sheet_rows")
    stage_cohort(
        sheet_rows, warehouse.intake_sources, PERIOD, outputs.cohort, details
    ).publish()
    return outputs


def _run_cohort_and_history_jobs(
    warehouse: Warehouse, details: bool = False
) -> tuple[Outputs, StagedRun]:
    outputs = _run_cohort_job(warehouse)
    history_run = stage_history(warehouse, outputs, details)
    history_run.publish_if_valid()
    return outputs, history_run


def build_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cohort job and return the period's leads with their intake time and origin."""
    outputs = _run_cohort_job(Warehouse(spark, data_dir), details=True)
    return load_cohort(outputs.cohort.require()).select(
        "lead_id", "intake_ts", "origin"
    )


def build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cohort and history jobs and return the history, even if publish validation fails."""
    _, history_run = _run_cohort_and_history_jobs(
        Warehouse(spark, data_dir), details=True
    )
    return cast_counters_to_int(
        load_history(history_run.version).select(*HISTORY_COLUMNS), "step"
    )


def _build_package_effectiveness(
    spark: SparkSession, data_dir: str, prefix: str, cutoff: datetime | None
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    settings = ReportSettings(
        prefix,
        warehouse.business_statuses,
        mode=CUTOFF if cutoff else LIVE,
        as_of=cutoff or AS_OF,
    )
    reports = rebuild_reports(
        warehouse, _run_cohort_job(warehouse), settings, details=False
    )
    return reports.version.read(package.EFFECTIVENESS).drop("won_amount", "title")


def build_reports_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three jobs on all events to date and return each advisor's effectiveness."""
    return _build_package_effectiveness(spark, data_dir, "todos_", None)


def build_reports_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three jobs and return each advisor's effectiveness as of the period cutoff."""
    return _build_package_effectiveness(spark, data_dir, "corte_", PERIOD.cutoff)


def refresh_reports_from_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the live package, refresh it from the next pull and compare results per advisor."""
    warehouse = Warehouse(spark, data_dir)
    outputs = _run_cohort_job(warehouse)
    settings = ReportSettings("todos_", warehouse.business_statuses, as_of=AS_OF)
    old_version = rebuild_reports(warehouse, outputs, settings, details=False).version
    refresh_settings = replace(settings, as_of=AFTER_NEXT_PULL)
    new_version = refresh_reports(
        warehouse, outputs, read_pulled_pages(warehouse), refresh_settings
    ).version

    old_metrics = old_version.read(package.EFFECTIVENESS).selectExpr(
        "advisor", "won AS won_before", "assigned AS assigned_before"
    )
    new_metrics = new_version.read(package.EFFECTIVENESS).drop("title")
    comparison = new_metrics.withColumnRenamed("won_amount", "total_amount").join(
        old_metrics, "advisor", "left"
    )
    return comparison.fillna(0, ["won_before", "assigned_before"])


def run_period_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the period's jobs in two attempts and return the status of the published outputs.

    The first attempt stops with the history written but unpublished. The second reuses the cohort
    and runs the remaining jobs.
    """
    warehouse = Warehouse(spark, data_dir)
    outputs = Outputs(spark, new_folder(spark, "period"))
    settings = ReportSettings("todos_", warehouse.business_statuses, as_of=AS_OF)
    run = PeriodRun(warehouse, outputs, PERIOD, settings)
    run.attempt(stop_before_publishing="history")
    try:
        run.attempt()
    except PublishValidationError as error:
        logger.warning("the run ended early: %s", error)
    return run.status()


def report_package_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two packages for one day, replace one, and count leads and wins per advisor in each.

    'solo_' first covers all statuses and is then rerun with only the last; 'resto_' has the others.
    """
    warehouse = Warehouse(spark, data_dir)
    outputs, history_run = _run_cohort_and_history_jobs(warehouse)
    statuses = warehouse.business_statuses

    def publish_package(prefix: str, selected_statuses: list[str]) -> None:
        if selected_statuses:
            settings = ReportSettings(prefix, selected_statuses, as_of=AS_OF)
            stage_reports(warehouse, outputs, settings, history_run).publish_if_valid()

    run_concurrently(
        spark,
        lambda: publish_package("solo_", statuses),
        lambda: publish_package("resto_", statuses[:-1]),
    )
    publish_package("solo_", statuses[-1:])

    schema = "advisor string, won boolean, advisor_slug string"
    states = (
        version.read(package.ADVISOR_STATE, schema).withColumn("prefix", lit(prefix))
        for prefix, version in outputs.packages(PERIOD.end).items()
        if not version.is_withdrawn(package.ADVISORS)
    )
    all_states = reduce(
        DataFrame.union, states, empty_dataframe(spark, f"{schema}, prefix string")
    )
    return all_states.groupBy("prefix", "advisor").agg(
        count("*").alias("leads"), count_if("won").alias("won")
    )
