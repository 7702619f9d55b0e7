"""Queries on the intake sheets and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelscope.operators import intake, sheets
from funnelscope.plans import workbooks
from funnelscope.plans.cohort import (
    COHORT,
    stage_cohort,
    stage_cohort_upsert,
    write_extracts,
)
from funnelscope.queries.defaults import PERIOD, new_dataset, period_model
from funnelscope.session import materialize, run_concurrently
from funnelscope.sources.store import Version
from funnelscope.sources.warehouse import Warehouse


def sheet_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all sheets into one row per data cell with its header. Report empty sheets."""
    sheet_rows = Warehouse(spark, data_dir).table("sheet_rows")
    sheet_metadata = materialize(sheets.describe_sheets(sheet_rows), "sheets")
    draft = new_dataset(spark, "sheets").draft()
    draft.report(
        "empty_sheets", sheets.get_empty_sheets(sheet_metadata), "empty sheets"
    )
    draft.publish()
    return sheets.explode_cells(sheet_rows, sheet_metadata)


def sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sheet has the columns that its source requires."""
    warehouse = Warehouse(spark, data_dir)
    results = intake.validate_sheets(
        warehouse.table("sheet_rows"), warehouse.intake_sources
    )
    return results.select("file_id", "origin", "verdict", "first_missing", "data_rows")


def sheet_date_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text, serial and native values in all date columns as timestamps."""
    sheet_rows = Warehouse(spark, data_dir).table("sheet_rows")
    return sheets.parse_date_cells(
        sheet_rows, materialize(sheets.describe_sheets(sheet_rows), "sheets")
    )


def intake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed intake row with the filter that excludes it from the period, if any."""
    return period_model(spark, data_dir).intake_rows.drop("source_no", "cell_texts")


def intake_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each source's accepted rows with its configured columns, and read them back."""
    model = period_model(spark, data_dir)
    accepted_rows = materialize(
        intake.filter_accepted_rows(model.intake_rows), "intake"
    )
    draft = new_dataset(spark, "extracts").draft()
    extracts = write_extracts(accepted_rows, model.warehouse.intake_sources, draft)
    draft.publish("extracts")
    return extracts


def intake_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each filter, per source."""
    model = period_model(spark, data_dir)
    return intake.filter_counts(model.intake_rows, model.warehouse.intake_sources)


def intake_date_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first rows in each sheet whose date is missing or was replaced by the fallback."""
    return intake.summarise_date_warnings(period_model(spark, data_dir).intake_rows)


def workbook_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest valid download of each workbook and return each file's status."""
    downloads = Warehouse(spark, data_dir).table("workbook_files")
    version = workbooks.refresh_workbooks(downloads, new_dataset(spark, "landing"))
    return version.read(workbooks.FILES)


def _land_and_ingest_workbooks(warehouse: Warehouse) -> Version:
    landing = new_dataset(warehouse.spark, "landing")
    target = new_dataset(warehouse.spark, "cells")
    workbooks.refresh_workbooks(warehouse.table("workbook_files"), landing)
    return workbooks.ingest_workbooks(landing, warehouse.intake_sources, target)


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and ingest the workbook files, and return the published cells table."""
    return _land_and_ingest_workbooks(Warehouse(spark, data_dir)).read(workbooks.CELLS)


def cohort_merge_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cohort, upsert the ingested workbook rows into it and return the result."""
    warehouse = Warehouse(spark, data_dir)
    sheet_rows = warehouse.table("sheet_rows")
    sources = warehouse.intake_sources
    cohort = new_dataset(spark, "cohort")
    ingested, _ = run_concurrently(
        spark,
        lambda: _land_and_ingest_workbooks(warehouse),
        lambda: stage_cohort(
            sheet_rows, sources, PERIOD, cohort, details=False
        ).publish(),
    )
    merged = stage_cohort_upsert(
        ingested.read(workbooks.SHEET_ROWS), sources, cohort
    ).publish()
    return merged.read(COHORT).drop("source_no")
