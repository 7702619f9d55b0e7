"""Orchestrate a period's jobs: full runs, resumed runs and refreshes after a new pull."""

from __future__ import annotations

import logging
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from funnelscope.functions.columns import empty_dataframe
from funnelscope.plans import package
from funnelscope.plans.cohort import COHORT, stage_cohort
from funnelscope.plans.history import stage_history
from funnelscope.plans.outputs import Outputs
from funnelscope.plans.reports import ReportSettings, stage_reports
from funnelscope.settings import Period, local_now
from funnelscope.sources.histories import HISTORY
from funnelscope.sources.pulled import store_pull
from funnelscope.sources.store import Dataset, StagedRun, InvalidTableError, Version
from funnelscope.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Jobs in execution order, each mapped to the table whose counts its manifest records.
JOB_TABLES = {"cohort": COHORT, "history": HISTORY, "reports": package.DETAIL}

_LEAD_ID_SCHEMA = "lead_id long"


class PeriodRun:
    """Runs a period's cohort, history and report jobs, each on the published upstream output.

    Args:
        run_name: Run identifier, such as a scheduler's run id. A retry skips the jobs already
            published under the same name and settings. By default everything is rebuilt.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        outputs: Outputs,
        period: Period,
        settings: ReportSettings,
        run_name: str | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.outputs = outputs
        self.period = period
        self.settings = settings
        self.run_name = run_name or uuid.uuid4().hex

    def attempt(self, stop_before_publishing: str | None = None) -> None:
        """Build, validate and publish the outputs that this run has not published yet.

        Args:
            stop_before_publishing: A job whose tables are written for inspection but not
                published. The attempt stops there, and readers still see the previous version.

        Raises:
            PublishRefused: If a job's output fails validation. Downstream jobs do not run.
        """
        warehouse, outputs = self.warehouse, self.outputs
        builders = {
            "cohort": lambda: stage_cohort(
                warehouse.table("sheet_rows"),
                warehouse.intake_sources,
                self.period,
                outputs.cohort,
            ),
            "history": partial(stage_history, warehouse, outputs),
            "reports": partial(stage_reports, warehouse, outputs, self.settings),
        }
        # Each resume key includes the upstream version, so rebuilding a job also rebuilds
        # all downstream jobs.
        upstream_id = repr(self.period)
        for job, dataset in self._datasets().items():
            key = [
                self.run_name,
                upstream_id,
                repr(self.settings) if job == "reports" else None,
            ]
            version = dataset.current()
            manifest = version.manifest() if version else {}
            if manifest.get("resume_key") == key:
                check_counts(version, JOB_TABLES[job], manifest)
                logger.info("%s: keeping the published version %s", job, version.run_id)
            else:
                staged = builders[job]()
                if job == stop_before_publishing:
                    logger.info(
                        "%s: stopping with %s unpublished", job, staged.version.run_id
                    )
                    return
                check_counts(staged.version, staged.main_table, staged.facts)
                version = staged.publish(resume_key=key)
            upstream_id = version.run_id

    def status(self) -> DataFrame:
        """Return one row per job with counts from its published data, or zeros if unpublished."""
        status_dfs = []
        for job, dataset in self._datasets().items():
            version = dataset.current()
            empty_df = empty_dataframe(dataset.spark, _LEAD_ID_SCHEMA)
            df = version.read(JOB_TABLES[job], _LEAD_ID_SCHEMA) if version else empty_df
            status_dfs.append(
                _count_rows_and_leads(df).select(
                    lit(job).alias("job"),
                    lit(self.period.start).alias("period_start"),
                    lit(self.period.end).cast("date").alias("period_end"),
                    "row_count",
                    "leads",
                    lit(version.run_id if version else "unpublished").alias("run_id"),
                )
            )
        return reduce(DataFrame.union, status_dfs)

    def _datasets(self) -> dict[str, Dataset]:
        day = self.period.end or (self.settings.as_of or local_now()).date()
        reports = self.outputs.package(day, self.settings.prefix)
        return dict(
            zip(JOB_TABLES, (self.outputs.cohort, self.outputs.history, reports))
        )


def rebuild_reports(
    warehouse: Warehouse,
    outputs: Outputs,
    settings: ReportSettings,
    details: bool = True,
) -> StagedRun:
    """Incrementally update the cohort's history, build a package, and publish each if it is valid.

    Returns:
        The staged package. Its tables are readable even with validation errors (``objections``).
    """
    history = stage_history(warehouse, outputs, details, incremental=True)
    history.publish_if_valid()
    reports = stage_reports(warehouse, outputs, settings, history)
    reports.publish_if_valid()
    return reports


def refresh_reports(
    warehouse: Warehouse, outputs: Outputs, pages: DataFrame, settings: ReportSettings
) -> StagedRun:
    """Store a pull's cards, events, users and funnels, then call :func:`rebuild_reports`.

    Only leads whose card or events changed are rebuilt. Other rows just get the updated names.
    """
    store_pull(pages, outputs.pulls)
    return rebuild_reports(warehouse, outputs, settings)


def _count_rows_and_leads(df: DataFrame) -> DataFrame:
    return df.agg(
        count("*").alias("row_count"), count_distinct("lead_id").alias("leads")
    )


def check_counts(version: Version, table: str, manifest: dict) -> None:
    """Raise :class:`InvalidTableError` unless the row and lead counts match the manifest."""
    actual = tuple(_count_rows_and_leads(version.read(table, _LEAD_ID_SCHEMA)).first())
    expected = (manifest.get("rows"), manifest.get("leads"))
    if actual != expected:
        raise InvalidTableError(
            f"{version.path(table).uri} has (rows, leads) {actual}, but {expected} are recorded"
        )
