"""Job that builds a report package from the published cohort and history."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, to_json

from funnelscope.functions.text import normalize_str
from funnelscope.functions.times import in_period, timestamp_literal
from funnelscope.operators import attribution
from funnelscope.operators.history import (
    CARD_COLUMNS,
    get_history_as_of,
    join_by_part,
    label_steps,
    get_steps_as_of,
)
from funnelscope.operators.quality import find_unlisted_statuses
from funnelscope.operators.selection import select_per_advisor
from funnelscope.operators.state import STATE_COLUMNS, summarise_history, with_state
from funnelscope.plans import package
from funnelscope.plans.cohort import get_cohort_coverage, load_cohort
from funnelscope.plans.outputs import Outputs, clean_prefix
from funnelscope.session import (
    cached,
    materialize,
    observe_metrics,
    run_concurrently,
    scratch_scope,
)
from funnelscope.settings import Period, SettingsError, local_now
from funnelscope.sources.audit_files import AuditFiles
from funnelscope.sources.histories import StoredHistory
from funnelscope.sources.store import StagedRun, Version
from funnelscope.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LIVE = "live"
CUTOFF = "cutoff"

# Above this limit, writing one file per advisor per history bucket causes a small-files problem.
_MAX_ADVISORS_WITHOUT_SHUFFLE = 128


@dataclass(frozen=True)
class ReportSettings:
    """Configuration for a report package.

    Attributes:
        prefix: The package's name. A run replaces the package with the same day and prefix.
        statuses: The business statuses to report on.
        description: Text for the general report's title.
        mode: ``live`` includes all events to date; ``cutoff`` only those up to ``as_of``.
        as_of: Reference timestamp for idle times. Defaults to now in live mode, and to the last
            second of the period in cutoff mode.
        ruling_period: If set, only leads with a ruling date in this period are reported.
        selection: An SQL statement that selects each advisor's leads instead of using tags; see
            :func:`funnelscope.operators.selection.select_per_advisor`.
    """

    prefix: str
    statuses: Sequence[str]
    description: str = ""
    mode: str = LIVE
    as_of: datetime | None = None
    ruling_period: Period | None = None
    selection: str | None = None

    def __post_init__(self) -> None:
        clean_prefix(self.prefix)
        if isinstance(self.statuses, str) or not any(map(normalize_str, self.statuses)):
            raise SettingsError("choose a list of at least one business status")
        if self.mode not in (LIVE, CUTOFF):
            raise SettingsError(f"the mode is {LIVE} or {CUTOFF}, not {self.mode!r}")


@scratch_scope()
def stage_reports(
    warehouse: Warehouse,
    outputs: Outputs,
    settings: ReportSettings,
    staged: StagedRun | None = None,
) -> StagedRun:
    """Stage a report package for the published cohort's period.

    Tables: ``advisors/{summary,state,timeline,route_parts}``, ``general/{effectiveness,amounts,
    daily_sales,detail}`` and ``warnings/*``. The advisors' leads are selected from the history
    index. The segments containing them are then read once, and their movements are not shuffled.

    Validation fails if no advisor has a lead. In that case, the advisor tables of the package that
    would have been replaced are unpublished, while its general report remains available.

    Args:
        staged: A staged history to use instead of the published one. Its validation errors
            (``objections``) propagate to the result.
    """
    cohort_version = outputs.cohort.require()
    history_version = staged.version if staged else outputs.history.require()
    history_metadata = staged.facts if staged else history_version.manifest()
    cohort = load_cohort(cohort_version).select("lead_id", "origin")
    history = StoredHistory(history_version)
    audit = AuditFiles(history_version)
    if history_metadata.get("cohort_run_id") != cohort_version.run_id:
        logger.warning(
            "the history was not built from the current cohort; new leads are missing"
        )
    period = get_cohort_coverage(cohort_version).period
    cutoff = (settings.as_of or period.cutoff) if settings.mode == CUTOFF else None
    as_of = cutoff or settings.as_of or local_now()
    day = period.end or as_of.date()
    draft = outputs.package(day, settings.prefix).draft()
    history_leads = history.index().where("movements > 0")

    def write_reports() -> dict[str, int]:
        card_cols = (*CARD_COLUMNS, "tags_text", *warehouse.rules.extra_fields)
        lead_index = history_leads.select("lead_id", "segment", "parts", *card_cols)
        candidates = _build_candidate_pairs(
            lead_index, history, warehouse, settings, cutoff
        )
        attributed = _filter_to_owners(
            candidates.join(cohort, "lead_id"), audit, cutoff
        )
        pairs, observation = observe_metrics(
            attributed.select(*lead_index.columns, "origin", "advisor"),
            segments=to_json(collect_set("segment")),
        )
        pairs = materialize(pairs, "pairs")
        with history.in_buckets(json.loads(observation.get["segments"])) as rows:
            selected = pairs.select("lead_id", "parts")
            with cached(
                join_by_part(get_steps_as_of(rows, cutoff), selected, "left_semi")
            ) as steps:
                return _write_package(
                    draft, warehouse, pairs, steps, as_of, day, settings
                )

    known_leads = history_leads.select("lead_id").union(audit.dropped_leads())
    without_history = cohort.join(known_leads, "lead_id", "left_anti")
    unlisted = find_unlisted_statuses(history_leads, warehouse.business_statuses)
    totals, *_ = run_concurrently(
        warehouse.spark,
        write_reports,
        lambda: draft.report(
            "warnings/without_history", without_history, "leads without history"
        ),
        lambda: draft.report(
            "warnings/unlisted_statuses", unlisted, "unlisted statuses"
        ),
    )

    metadata = {
        "period_start": period.start,
        "period_end": period.end,
        "cohort_run_id": cohort_version.run_id,
        "history_run_id": history_version.run_id,
        "mode": settings.mode,
        "as_of": as_of,
        "statuses": list(settings.statuses),
        "description": settings.description,
        **totals,
    }
    if staged and staged.objections:
        return StagedRun(draft, package.DETAIL, metadata, staged.objections)
    errors = [] if totals["rows"] else ["no advisor has leads under these filters"]
    return StagedRun(
        draft, package.DETAIL, metadata, errors, outdates=(package.ADVISORS,)
    )


def _write_package(
    draft: Version,
    warehouse: Warehouse,
    pairs: DataFrame,
    steps: DataFrame,
    as_of: datetime,
    day: date,
    settings: ReportSettings,
) -> dict[str, int]:
    """Write reports for the materialized pairs and return the ``rows`` and ``leads`` counts."""
    rules = warehouse.rules
    stages = warehouse.catalog.stage_names

    def build_state() -> DataFrame:
        summary = summarise_history(steps, rules, expected_stages=stages)
        return with_state(summary.join(pairs, "lead_id"), as_of, rules)

    # Build the state query plan while the routes are being written.
    state, routes = run_concurrently(
        warehouse.spark, build_state, lambda: package.write_routes(draft, steps, rules)
    )
    output_cols = (
        *STATE_COLUMNS,
        "ruling_raw",
        "amount_raw",
        *rules.extra_fields,
        "route",
        "origin",
    )
    first_advisor = F.min("advisor").over(Window.partitionBy("lead_id"))
    state_with_routes, totals = observe_metrics(
        state.join(routes, "lead_id").withColumn("first_advisor", first_advisor),
        rows=count("*"),
        leads=count_if(col("advisor") == col("first_advisor")),
    )
    portfolio = materialize(
        state_with_routes.select(*output_cols, "advisor", "parts"), "portfolio"
    )

    row_count = totals.get["rows"]
    writer = package.PackageWriter(draft, portfolio.drop("parts"), row_count, rules)
    owners = package.with_advisor_slug(
        portfolio.select("lead_id", "parts", "advisor", "category")
    )
    skip_shuffle = len(warehouse.roster.advisors) <= _MAX_ADVISORS_WITHOUT_SHUFFLE

    def write_advisor_tables() -> None:
        writer.write_advisor_tables(
            label_steps(join_by_part(steps, owners), as_of), skip_shuffle
        )

    run_concurrently(
        warehouse.spark,
        write_advisor_tables,
        lambda: writer.write_general_tables(lit(day), settings.description),
        writer.write_warnings,
    )
    return totals.get


def _build_candidate_pairs(
    leads: DataFrame,
    history: StoredHistory,
    warehouse: Warehouse,
    settings: ReportSettings,
    cutoff: datetime | None,
) -> DataFrame:
    """Return one row per reportable lead and ``advisor``, matched by tags or the selection SQL."""
    leads = leads.where(attribution.is_reportable(settings.statuses))
    if settings.ruling_period:
        leads = leads.where(in_period("ruling_date", settings.ruling_period))
    if settings.selection is None:
        return attribution.candidate_pairs(leads, warehouse.roster)
    rows = (
        materialize(get_history_as_of(history.rows(), cutoff), "history")
        if cutoff
        else history.rows()
    )
    selected = select_per_advisor(rows, warehouse.roster, settings.selection)
    return leads.join(selected.select("advisor", "lead_id").distinct(), "lead_id")


def _filter_to_owners(
    pairs: DataFrame, audit: AuditFiles, cutoff: datetime | None
) -> DataFrame:
    if cutoff:
        tag_dates = audit.tag_dates().drop("mailbox")
        if not tag_dates.isEmpty():
            joined = pairs.join(tag_dates, "lead_id", "left")
            return attribution.filter_by_cutoff_owners(
                attribution.with_owners(joined, timestamp_literal(cutoff))
            )
        logger.warning(
            "the history has no tag dates, so today's owners stand in for the cutoff's"
        )
    return attribution.filter_by_live_owner(
        pairs.join(audit.owners(), "lead_id", "left")
    )
