"""Jobs that build reports from saved workbooks only, without a cohort or the CRM."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, regexp_extract

from funnelscope.functions.columns import sum_if
from funnelscope.operators import sales
from funnelscope.operators.attribution import has_other_owner, filter_by_live_owner
from funnelscope.operators.effectiveness import lead_count_aggregates, with_rates
from funnelscope.operators.mentions import match_advisors_normalised
from funnelscope.operators.ordered import with_row_number
from funnelscope.operators.roster import Roster
from funnelscope.operators.selection import select_per_advisor
from funnelscope.operators.skew import salted_join, semi_join
from funnelscope.operators.state import STATE_COLUMNS, summarise_history, with_state
from funnelscope.plans import package
from funnelscope.session import (
    materialize,
    materialize_with_count,
    run_concurrently,
    scratch_scope,
)
from funnelscope.settings import DEFAULT_RULES, BusinessRules, local_now
from funnelscope.sources import saved
from funnelscope.sources.audit_files import AuditFiles
from funnelscope.sources.saved_audits import OWNER, read_audits
from funnelscope.sources.store import Dataset, Version

SELECTION_SUMMARY = "general/selection"

_FILE_LEAD_KEY = ["file_id", "lead_id"]
_SAVED_ROW_KEY = ("file_id", "row_no")


def _validate_history_files(saved_sheets: DataFrame, draft: Version) -> DataFrame:
    files = materialize(saved.list_history_files(saved_sheets), "files")
    draft.report(
        "rejected_files", saved.get_rejected_histories(files), "unusable history files"
    )
    return files


def read_histories(saved_sheets: DataFrame, draft: Version) -> DataFrame:
    """Read the valid history files, and report the invalid ones with what they are missing."""
    return saved.load_histories(
        saved_sheets, _validate_history_files(saved_sheets, draft)
    )


def read_states(
    saved_sheets: DataFrame, draft: Version, rules: BusinessRules
) -> DataFrame:
    """Read the state rows of all advisor files, and report files that have no state sheet."""
    files = materialize(saved.list_report_files(saved_sheets), "files")
    draft.report(
        "skipped_files",
        saved.get_skipped_reports(files),
        "reports without a state sheet",
    )
    return saved.load_states(saved_sheets, files, rules)


@scratch_scope()
def consolidate_packages(
    saved_sheets: DataFrame,
    target: Dataset,
    folders: Sequence[str] | None = None,
    description: str = "",
    day: date | None = None,
    rules: BusinessRules = DEFAULT_RULES,
) -> Version:
    """Build and publish the general report of each saved package from its advisor files.

    Every table has a ``folder`` column, and each package is aggregated separately.

    Args:
        folders: The packages to consolidate. Defaults to all.
        day: The report day. Defaults to the date in each folder's path, falling back to today.
    """
    if folders is not None:
        saved_sheets = saved_sheets.where(col("folder").isin(list(folders)))
    draft = target.draft()
    states, row_count = materialize_with_count(
        read_states(saved_sheets, draft, rules), "states"
    )

    path_date = regexp_extract("folder", r"\d{4}-\d\d-\d\d", 0).try_cast("date")
    report_day = lit(day) if day else coalesce(path_date, lit(local_now().date()))
    writer = package.PackageWriter(
        draft, states, row_count, rules, ["folder"], _SAVED_ROW_KEY
    )
    run_concurrently(
        target.spark,
        lambda: writer.write_general_tables(report_day, description),
        writer.write_warnings,
    )
    return draft.publish(package.DETAIL, description=description)


@scratch_scope()
def list_package_sales(
    saved_sheets: DataFrame, target: Dataset, rules: BusinessRules = DEFAULT_RULES
) -> Version:
    """Publish each saved package's sales for the ``report_day`` parsed from its folder, if any."""
    draft = target.draft()
    states = read_states(saved_sheets, draft, rules).withColumn(
        "report_day", saved.parse_package_day()
    )
    daily_sales = materialize(
        sales.get_sales_for_day(states, col("report_day")), "sales"
    )
    draft.write(
        package.DAILY_SALES,
        sales.list_sales(daily_sales, ["folder", "report_day"], _SAVED_ROW_KEY),
    )
    return draft.publish(package.DAILY_SALES)


@scratch_scope()
def publish_history_reports(
    saved_sheets: DataFrame,
    roster: Roster,
    target: Dataset,
    as_of: datetime,
    audit: AuditFiles | None = None,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish summary, state and timeline for each history file and advisor with leads in it.

    Leads are matched by searching their tags for the advisor's name.

    Args:
        audit: Audit files with the owners of leads tagged with multiple advisors. Without them,
            a lead is attributed to every advisor in its tags.

    Returns:
        The reported advisor-lead pairs with their state.
    """
    draft = target.draft()
    rows = materialize(
        read_histories(saved_sheets, draft).dropna(subset="lead_id"), "histories"
    )
    lead_tags = rows.select(*_FILE_LEAD_KEY, "tags_text").distinct()
    pairs = match_advisors_normalised(lead_tags, roster).drop("tags_text").distinct()
    if audit:
        pairs = filter_by_live_owner(
            pairs.join(audit.owners(), "lead_id", "left")
        ).drop("owner")
    writer, steps = _build_package_writer(
        draft, rows, materialize(pairs, "pairs"), as_of, rules
    )
    advisor_state = writer.write_advisor_tables(writer.timeline_of(steps, as_of))
    draft.publish(package.ADVISOR_STATE, as_of=as_of)
    return advisor_state


@scratch_scope()
def rebuild_packages(
    saved_sheets: DataFrame,
    saved_audits: DataFrame,
    roster: Roster,
    statement: str,
    target: Dataset,
    as_of: datetime,
    day: date,
    rules: BusinessRules = DEFAULT_RULES,
) -> Version:
    """Publish a full package for each history file, using a custom selection ``statement``.

    A selected lead is excluded if the audit in the file's folder assigns it to another advisor.
    ``general/selection`` counts these per advisor as ``ceded`` and computes rates over the rest.

    Args:
        statement: See :func:`funnelscope.operators.selection.select_per_advisor`.
        day: The day whose sales are listed.
    """
    draft = target.draft()
    files = _validate_history_files(saved_sheets, draft)
    rows = saved.load_histories(saved_sheets, files).dropna(subset="lead_id")
    rows = materialize(rows, "histories")

    selected = select_per_advisor(rows, roster, statement).dropna(subset="event_ts")
    if "file_id" not in selected.columns:
        file_leads = rows.dropna(subset="event_ts").select(*_FILE_LEAD_KEY).distinct()
        selected = (
            selected.select("lead_id", "advisor").distinct().join(file_leads, "lead_id")
        )
    owner_audits = read_audits(saved_audits).where(col("kind") == OWNER)
    owners = owner_audits.selectExpr("folder", "lead_id", "advisor AS owner")
    leads = materialize(
        selected.select(*_FILE_LEAD_KEY, "advisor").distinct(), "selected"
    )
    candidates = (
        salted_join(leads, files.select("file_id", "folder"), ["file_id"], ["lead_id"])
        .join(owners, ["folder", "lead_id"], "left")
        .select(*_FILE_LEAD_KEY, "advisor", has_other_owner().alias("is_ceded"))
    )
    candidates = materialize(candidates, "pairs")
    pairs = candidates.where(~col("is_ceded")).drop("is_ceded")
    writer, steps = _build_package_writer(draft, rows, pairs, as_of, rules)

    is_included = isnull("is_ceded")
    combined = writer.portfolio.unionByName(
        candidates.where("is_ceded"), allowMissingColumns=True
    )
    summary = combined.groupBy("file_id", "advisor").agg(
        count("is_ceded").alias("ceded"),
        sum_if(is_included, col("movements")).alias("movements"),
        *lead_count_aggregates(is_included.cast("int")),
    )
    run_concurrently(
        target.spark,
        lambda: writer.write_advisor_tables(writer.timeline_of(steps, as_of)),
        lambda: writer.write_general_tables(lit(day)),
        lambda: draft.write(SELECTION_SUMMARY, with_rates(summary)),
    )
    return draft.publish(package.DETAIL, as_of=as_of, statement=statement)


def _build_package_writer(
    draft: Version,
    rows: DataFrame,
    pairs: DataFrame,
    as_of: datetime,
    rules: BusinessRules,
) -> tuple[package.PackageWriter, DataFrame]:
    """Return a writer for ``pairs`` with state and route added, and the leads' numbered steps."""
    rows = materialize(
        semi_join(rows, pairs.select(*_FILE_LEAD_KEY), ["row_no"]), "reported"
    )
    events = rows.dropna(subset="event_ts").select(
        *_FILE_LEAD_KEY, "row_no", "event_ts", "funnel", "stage", "prev_stage"
    )
    steps = materialize(
        with_row_number(events, _FILE_LEAD_KEY, ["event_ts", "row_no"], "step"), "steps"
    )

    summary = summarise_history(rows, rules, keys=_FILE_LEAD_KEY, row_order="row_no")
    state = with_state(summary, as_of, rules).select("file_id", *STATE_COLUMNS)
    state_with_routes = state.join(
        package.write_routes(draft, steps, rules, ["file_id"]), _FILE_LEAD_KEY
    )
    portfolio, row_count = materialize_with_count(
        state_with_routes.join(pairs, _FILE_LEAD_KEY), "portfolio"
    )
    return package.PackageWriter(draft, portfolio, row_count, rules, ["file_id"]), steps
