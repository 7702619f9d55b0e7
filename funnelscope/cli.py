"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from funnelscope.operators.selection import TAGGED_LEADS_QUERY
from funnelscope.plans import pulls, saved, workbooks
from funnelscope.plans.cohort import stage_cohort, stage_cohort_upsert
from funnelscope.plans.history import stage_history
from funnelscope.plans.mirror import CrmMirror
from funnelscope.plans.model import CrmModel, PeriodModel
from funnelscope.plans.outputs import Outputs
from funnelscope.plans.period import JOB_TABLES, PeriodRun, refresh_reports
from funnelscope.plans.reports import CUTOFF, LIVE, ReportSettings, stage_reports
from funnelscope.plans.trace import VERDICT_TOTALS, publish_trace
from funnelscope.session import build_session
from funnelscope.settings import (
    DEFAULT_RULES,
    BusinessRules,
    Period,
    SettingsError,
    local_now,
    parse_day,
)
from funnelscope.sources.audit_files import AuditFiles
from funnelscope.sources.export import export_csv
from funnelscope.sources.pulled import read_pulled_pages, store_pull, with_pulls
from funnelscope.sources.store import (
    NoPublishedVersionError,
    PublishValidationError,
    InvalidTableError,
)
from funnelscope.sources.warehouse import Warehouse
from funnelscope.streaming.registry import STREAM_JOBS

logger = logging.getLogger("funnelscope")

Options = argparse.Namespace


def _cmd_cohort(warehouse: Warehouse, outputs: Outputs, options: Options) -> None:
    """Select the period's leads from the intake sheets."""
    period = Period.parse(options.start, options.end)
    sheet_rows = warehouse.table("sheet_rows")
    stage_cohort(sheet_rows, warehouse.intake_sources, period, outputs.cohort).publish()


def _history(warehouse: Warehouse, outputs: Outputs, options: Options) -> None:
    """Update and audit the stage history of the published cohort."""
    stage_history(warehouse, outputs, incremental=not options.from_scratch).publish()


def _cmd_reports(warehouse: Warehouse, outputs: Outputs, options: Options) -> None:
    """Write a report package from the published cohort and history."""
    stage_reports(
        warehouse, outputs, _build_report_settings(warehouse, options)
    ).publish()


def _cmd_run(warehouse: Warehouse, outputs: Outputs, options: Options) -> None:
    """Run cohort, history and reports in order. Reuse a run's name to resume it."""
    period = Period.parse(options.start, options.end)
    settings = _build_report_settings(warehouse, options)
    run = PeriodRun(warehouse, outputs, period, settings, options.run_name)
    logger.info("resume this run with --run-name %s", run.run_name)
    run.attempt(options.stop_before_publishing)
    run.status().show(truncate=False)


def _cmd_workbooks(warehouse: Warehouse, outputs: Outputs, options: Options) -> None:
    """Land and ingest downloaded intake workbooks."""
    landing = outputs.dataset("workbooks")
    sources = warehouse.intake_sources
    workbooks.refresh_workbooks(warehouse.table("workbook_files"), landing)
    cells = workbooks.ingest_workbooks(
        landing, sources, outputs.dataset("workbook_cells")
    )
    if options.merge:
        stage_cohort_upsert(
            cells.read(workbooks.SHEET_ROWS), sources, outputs.cohort
        ).publish()


def _cmd_pull(warehouse: Warehouse, outputs: Outputs, options: Options) -> None:
    """Store a CRM pull for later history runs, and update the event, card and movement tables."""
    crm = CrmModel(warehouse)
    pages = read_pulled_pages(warehouse)
    feed = warehouse.table("crm_events")
    pulls.validate_pages(pages, outputs.dataset("pages"))
    store_pull(pages, outputs.pulls)
    updated_warehouse = with_pulls(warehouse, outputs.pulls)
    pulls.ingest_event_pages(pages, feed, outputs.dataset("pulled_events"))
    if options.feed_until:
        pulls.reconcile_pull(
            pages, feed, options.feed_until, outputs.dataset("reconciliation")
        )

    cards = pulls.CardTable(outputs.dataset("cards"))
    if not cards.dataset.current():
        cards.create(crm.cards)
    cards.merge(pages, updated_warehouse.table("crm_users"), warehouse.rules)

    dataset = outputs.dataset("movements")
    movements = pulls.MovementTable(
        dataset, crm.cards, crm.events, updated_warehouse.catalog
    )
    if not movements.is_current():
        movements.create()
    movements.refresh(pages)


def _cmd_refresh(warehouse: Warehouse, outputs: Outputs, options: Options) -> None:
    """Refresh the published history and a report package from a CRM pull."""
    settings = _build_report_settings(warehouse, options)
    reports = refresh_reports(
        warehouse, outputs, read_pulled_pages(warehouse), settings
    )
    if reports.objections:
        raise PublishValidationError("; ".join(reports.objections))


def _cmd_mirror(warehouse: Warehouse, outputs: Outputs, options: Options) -> None:
    """Merge a pull into the full CRM mirror. Late and replayed pulls are supported."""
    mirror = CrmMirror(outputs.dataset("mirror"), warehouse.rules)
    if options.from_scratch or not mirror.dataset.current():
        mirror.create(warehouse)
    mirror.apply(read_pulled_pages(warehouse))


def _cmd_trace(warehouse: Warehouse, outputs: Outputs, options: Options) -> None:
    """Report which rule, if any, excludes each lead from the period's live report."""
    crm = CrmModel(with_pulls(warehouse, outputs.pulls))
    model = PeriodModel(crm, Period.parse(options.start, options.end))
    statuses = options.status or warehouse.business_statuses
    publish_trace(model, statuses, outputs.dataset("trace")).read(VERDICT_TOTALS).show()


def _cmd_consolidate(warehouse: Warehouse, outputs: Outputs, options: Options) -> None:
    """Build the general report for saved packages from their advisor files."""
    saved.consolidate_packages(
        warehouse.table("saved_sheets"),
        outputs.dataset("consolidated"),
        options.folder,
        options.description,
        options.day and parse_day(options.day),
        warehouse.rules,
    )


def _cmd_saved_reports(
    warehouse: Warehouse, outputs: Outputs, options: Options
) -> None:
    """Build each advisor's report from saved history files."""
    history = outputs.history.current()
    saved.publish_history_reports(
        warehouse.table("saved_sheets"),
        warehouse.roster,
        outputs.dataset("saved_reports"),
        options.as_of or local_now(),
        history and AuditFiles(history),
        warehouse.rules,
    )


def _cmd_saved_packages(
    warehouse: Warehouse, outputs: Outputs, options: Options
) -> None:
    """Rebuild a full package from each saved history file and its audit."""
    saved.rebuild_packages(
        warehouse.table("saved_sheets"),
        warehouse.table("saved_audits"),
        warehouse.roster,
        (
            options.selection.read_text(encoding="utf-8")
            if options.selection
            else TAGGED_LEADS_QUERY
        ),
        outputs.dataset("saved_packages"),
        options.as_of or local_now(),
        parse_day(options.day),
        warehouse.rules,
    )


def _cmd_saved_sales(warehouse: Warehouse, outputs: Outputs, _: Options) -> None:
    """List the sales of each saved package on its report day."""
    packages = warehouse.table("saved_packages")
    saved.list_package_sales(packages, outputs.dataset("saved_sales"), warehouse.rules)


def _cmd_export(_: Warehouse, outputs: Outputs, options: Options) -> None:
    """Export a published table to spreadsheet-compatible CSV files."""
    export_csv(outputs.dataset(options.dataset).require(), options.table, options.to)


def _cmd_stream(warehouse: Warehouse, outputs: Outputs, options: Options) -> None:
    """Incrementally update a table from Parquet files arriving in a directory."""
    job = STREAM_JOBS[options.job](
        warehouse, (outputs.folder / "streams" / options.job).uri
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.follow(options.feed, **trigger).awaitTermination()


def _build_report_settings(warehouse: Warehouse, options: Options) -> ReportSettings:
    return ReportSettings(
        prefix=options.prefix,
        statuses=options.status or warehouse.business_statuses,
        description=options.description,
        mode=options.mode,
        as_of=options.as_of,
        ruling_period=options.ruled and Period.parse(*options.ruled),
        selection=options.selection and options.selection.read_text(encoding="utf-8"),
    )


def _read_rules(path: str) -> BusinessRules:
    return BusinessRules(**json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="funnelscope", description="Sales-funnel reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    date_hint = "yyyy-mm-dd or dd/mm/yyyy"
    time_hint = "local time, as 'yyyy-mm-dd hh:mm:ss'"

    def add_command(
        name: str, action: Callable[..., None], reads_inputs: bool = True
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        job.set_defaults(action=action, data="", rules=DEFAULT_RULES)
        job.add_argument("--out", required=True, help="the folder of published outputs")
        if reads_inputs:
            job.add_argument("--data", required=True, help="the folder of input tables")
            job.add_argument(
                "--rules", type=_read_rules, help="a JSON file of business rules"
            )
        return job

    cohort = add_command("cohort", _cmd_cohort)
    history = add_command("history", _history)
    reports = add_command("reports", _cmd_reports)
    run = add_command("run", _cmd_run)
    trace = add_command("trace", _cmd_trace)
    trace.add_argument(
        "--status", action="append", help="a status to report; by default all"
    )
    for job in (history, add_command("mirror", _cmd_mirror)):
        job.add_argument(
            "--from-scratch", action="store_true", help="build every lead again"
        )
    for job in (cohort, run, trace):
        job.add_argument(
            "--from", dest="start", required=True, help=f"the first day: {date_hint}"
        )
        job.add_argument(
            "--to", dest="end", help="the last day; without it the period is open"
        )
    for job in (reports, run, add_command("refresh", _cmd_refresh)):
        job.add_argument("--prefix", required=True, help="the package's name")
        job.add_argument(
            "--status", action="append", help="a status to report; by default all"
        )
        job.add_argument(
            "--description", default="", help="text for the report's title"
        )
        job.add_argument("--mode", choices=(LIVE, CUTOFF), default=LIVE)
        job.add_argument("--as-of", type=datetime.fromisoformat, help=time_hint)
        job.add_argument(
            "--ruled", nargs=2, metavar="DAY", help="only rulings between two days"
        )
        job.add_argument(
            "--selection", type=Path, help="an SQL file that picks advisors' leads"
        )
    run.add_argument(
        "--run-name", help="skip the jobs already published under this name"
    )
    run.add_argument("--stop-before-publishing", choices=JOB_TABLES)

    landing = add_command("workbooks", _cmd_workbooks)
    landing.add_argument(
        "--merge", action="store_true", help="merge their leads into the cohort"
    )
    add_command("pull", _cmd_pull).add_argument(
        "--feed-until",
        type=datetime.fromisoformat,
        help=f"also reconcile with the feed, which was pulled at this {time_hint}",
    )

    consolidate = add_command("consolidate", _cmd_consolidate)
    consolidate.add_argument(
        "--folder", action="append", help="a package; by default all"
    )
    consolidate.add_argument(
        "--description", default="", help="text for the reports' titles"
    )
    consolidate.add_argument("--day", help=f"the report day: {date_hint}")
    packages = add_command("saved-packages", _cmd_saved_packages)
    packages.add_argument(
        "--day", required=True, help=f"the day whose sales are listed: {date_hint}"
    )
    packages.add_argument(
        "--selection", type=Path, help="an SQL file that picks advisors' leads"
    )
    for job in (packages, add_command("saved-reports", _cmd_saved_reports)):
        job.add_argument("--as-of", type=datetime.fromisoformat, help=time_hint)
    add_command("saved-sales", _cmd_saved_sales)

    export = add_command("export", _cmd_export, reads_inputs=False)
    export.add_argument(
        "dataset", help="such as 'history' or 'reports/2026-09-29/todos_'"
    )
    export.add_argument("table", help="such as 'pivot' or 'general/effectiveness'")
    export.add_argument("--to", required=True, help="a folder that does not exist yet")

    stream = add_command("stream", _cmd_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--feed", required=True, help="the folder in which files arrive"
    )
    stream.add_argument(
        "--every", help="keep running at an interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Log the error and return 1 if it cannot run or fails publish validation."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    warehouse = Warehouse(spark, options.data, options.rules)
    try:
        options.action(warehouse, Outputs(spark, options.out), options)
    except (
        NoPublishedVersionError,
        PublishValidationError,
        SettingsError,
        InvalidTableError,
    ) as exc:
        logger.error("%s", exc)
        return 1
    return 0
