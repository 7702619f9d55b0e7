"""The cohort job: build a period's cohort of leads from intake sheets."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit

from funnelscope.functions.columns import empty_dataframe, deduplicate_column_names
from funnelscope.functions.text import normalize_str
from funnelscope.functions.times import as_date
from funnelscope.operators import intake
from funnelscope.operators.ordered import with_row_number
from funnelscope.session import materialize, run_concurrently, scratch_scope
from funnelscope.settings import Period, SettingsError, SourceRules
from funnelscope.sources.store import Dataset, StagedRun, Version

logger = logging.getLogger(__name__)

COHORT = "cohort"

_EXTRACT_KEYS = ("file_id", "row_no", "origin", "effective_date", "day_place")
_EXTRACT_SCHEMA = """
    file_id long, row_no long, origin string, effective_date date, day_place long,
    cell_texts array<string>"""


@dataclass(frozen=True)
class CohortCoverage:
    """The date range of a stored cohort, and whether it comes from the manifest or the data."""

    basis: str
    start: date | None
    end: date | None

    @property
    def period(self) -> Period:
        if self.start is None:
            raise SettingsError("the cohort has no recorded period and no intake date")
        return Period(self.start, self.end)


@scratch_scope()
def stage_cohort(
    sheet_rows: DataFrame,
    sources: Sequence[SourceRules],
    period: Period,
    dataset: Dataset,
    details: bool = True,
) -> StagedRun:
    """Write the period's ``cohort`` and ``quarantine/sheets``, ready to be published.

    Args:
        details: Also write what only people read: ``extracts/<source>``, ``filter_counts`` and
            ``date_warnings``.

    Raises:
        SettingsError: If there is no source, or one lacks a mandatory rule.
    """
    draft = dataset.draft()
    rows = _validate_intake(sheet_rows, sources, period, draft)

    def write_cohort() -> int:
        cohort = intake.build_cohort(rows).select(*intake.COHORT_COLUMNS)
        return draft.write_counted(COHORT, cohort)

    if not details:
        return _build_staged_cohort(draft, period, write_cohort())
    rows = materialize(rows, "intake")
    lead_count, *_ = run_concurrently(
        dataset.spark,
        write_cohort,
        lambda: write_extracts(intake.filter_accepted_rows(rows), sources, draft),
        lambda: _log_filter_counts(rows, sources, draft),
        lambda: draft.write("date_warnings", intake.summarise_date_warnings(rows)),
    )
    return _build_staged_cohort(draft, period, lead_count)


@scratch_scope()
def stage_cohort_upsert(
    sheet_rows: DataFrame, sources: Sequence[SourceRules], dataset: Dataset
) -> StagedRun:
    """Upsert leads from new sheets into the published cohort without rereading earlier sheets.

    The new table's ``action`` column records whether each lead was inserted, updated by an earlier
    intake or left unchanged. Extracts and counts for earlier sheets remain in the version that
    ingested them.
    """
    published = dataset.require()
    period = get_cohort_coverage(published).period
    draft = dataset.draft_after(published.number)
    incoming = intake.build_cohort(_validate_intake(sheet_rows, sources, period, draft))
    lead_count = draft.write_counted(
        COHORT, intake.upsert_cohort(load_cohort(published), incoming)
    )
    ancestor_run_ids = [*published.manifest().get("builds_on", ()), published.run_id]
    return _build_staged_cohort(draft, period, lead_count, builds_on=ancestor_run_ids)


def load_cohort(version: Version) -> DataFrame:
    return version.read_checked(COHORT, ("lead_id", "intake_ts", "origin"))


def get_cohort_coverage(version: Version) -> CohortCoverage:
    """Return the manifest's period or, if it is missing or invalid, the intake date range."""
    manifest = version.manifest()
    try:
        period = Period.parse(manifest["period_start"], manifest["period_end"])
        return CohortCoverage("manifest", period.start, period.end)
    except (KeyError, SettingsError):
        intake_date = as_date("intake_ts")
        start, end = (
            load_cohort(version).agg(F.min(intake_date), F.max(intake_date)).first()
        )
        if start is None:
            logger.warning(
                "cohort %s has no recorded period and no intake date", version.run_id
            )
        return CohortCoverage("data", start, end)


def describe_cohort(version: Version) -> DataFrame:
    """Return one row with the cohort's coverage (:func:`get_cohort_coverage`) and lead count."""
    coverage = get_cohort_coverage(version)
    return load_cohort(version).agg(
        lit(coverage.basis).alias("basis"),
        lit(coverage.start).cast("date").alias("period_start"),
        lit(coverage.end).cast("date").alias("period_end"),
        count("*").alias("leads"),
    )


def write_extracts(
    accepted_rows: DataFrame, sources: Sequence[SourceRules], version: Version
) -> DataFrame:
    """Write one table per source, with a column per output header, sorted by date.

    Args:
        accepted_rows: Materialized intake rows that passed the filters.

    Returns:
        The rows read back from those tables, with their cells as ``cell_texts``.
    """
    rows = accepted_rows.select(
        "file_id", "row_no", "origin", "effective_date", "cell_texts"
    )
    numbered = with_row_number(
        rows, ["origin", "effective_date"], ["file_id", "row_no"], "day_place"
    )
    # Materialize because each table's sort samples its input, which would recompute row numbers.
    numbered = materialize(numbered, "extracts")

    def write_extract(source: SourceRules, table_name: str) -> DataFrame:
        cell_columns = [f"cell_{index}" for index in range(len(source.output_headers))]
        cells = (
            get("cell_texts", index).alias(alias)
            for index, alias in enumerate(cell_columns)
        )
        headers = [header or "unnamed" for header in source.output_headers]
        table = (
            numbered.where(col("origin") == source.origin)
            .select(*_EXTRACT_KEYS, *cells)
            .orderBy("effective_date", "day_place")
            .toDF(*deduplicate_column_names([*_EXTRACT_KEYS, *headers]))
        )
        stored = version.write(f"extracts/{table_name}", table).toDF(
            *_EXTRACT_KEYS, *cell_columns
        )
        return stored.select(*_EXTRACT_KEYS, array(*cell_columns).alias("cell_texts"))

    spark = accepted_rows.sparkSession
    table_names = deduplicate_column_names(
        re.sub(r"\W+", "_", normalize_str(source.origin)) for source in sources
    )
    tables = run_concurrently(
        spark, *(partial(write_extract, *pair) for pair in zip(sources, table_names))
    )
    return reduce(DataFrame.union, tables, empty_dataframe(spark, _EXTRACT_SCHEMA))


def _validate_intake(
    sheet_rows: DataFrame,
    sources: Sequence[SourceRules],
    period: Period,
    draft: Version,
) -> DataFrame:
    """Quarantine invalid sheets and parse the remaining sheets into typed rows."""
    if not sources:
        raise SettingsError("no intake source is configured")
    for source in sources:
        source.validate()
    sheets = materialize(intake.validate_sheets(sheet_rows, sources), "sheets")
    draft.report(
        "quarantine/sheets", intake.get_rejected_sheets(sheets), "unusable sheets"
    )
    return intake.parse_intake_rows(sheet_rows, sheets, sources, period)


def _log_filter_counts(
    rows: DataFrame, sources: Sequence[SourceRules], draft: Version
) -> None:
    counts = draft.write("filter_counts", intake.filter_counts(rows, sources))
    for source_counts in counts.take(len(sources)):
        logger.info("intake filters: %s", source_counts.asDict())


def _build_staged_cohort(
    draft: Version, period: Period, leads: int, **extra_metadata: Any
) -> StagedRun:
    metadata = {
        "period_start": period.start,
        "period_end": period.end,
        "rows": leads,
        "leads": leads,
    }
    return StagedRun(draft, COHORT, metadata | extra_metadata)
