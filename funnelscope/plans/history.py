"""The history job: builds the stage history from the published cohort and the CRM tables."""

from __future__ import annotations

import hashlib
import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from funnelscope.operators.audit import screen_cohort
from funnelscope.operators.dependencies import (
    RENAME_REASONS,
    reason_counts,
    with_rebuild_reason,
)
from funnelscope.operators.history import (
    refresh_history_names,
    funnel_move_parts,
    build_bucketed_history,
    pivot_stages,
    collect_stage_headings,
)
from funnelscope.plans.cohort import get_cohort_coverage, load_cohort
from funnelscope.plans.model import CrmModel
from funnelscope.plans.outputs import Outputs
from funnelscope.session import (
    materialize,
    observe_metrics,
    run_concurrently,
    scratch_scope,
)
from funnelscope.settings import BusinessRules
from funnelscope.sources.audit_files import AuditFiles
from funnelscope.sources.buckets import bucket_count
from funnelscope.sources.histories import HISTORY, StoredHistory, with_segment_and_parts
from funnelscope.sources.pulled import (
    PULLED_TABLES,
    get_leads_changed_since,
    with_pulls,
)
from funnelscope.sources.store import StagedRun, Version
from funnelscope.sources.upserts import UpsertTables
from funnelscope.sources.warehouse import FileFingerprint, Warehouse

logger = logging.getLogger(__name__)

PIVOT = "pivot"
FUNNEL_CHANGE_PARTS = "funnel_change_parts"

_LEAD_TABLES = ("crm_events", "crm_leads")

# The index omits catalog-derived summary columns so that it stays valid when the catalog changes.
_CATALOG_DERIVED_COLUMNS = ("funnel", "stage", "stage_category", "first_won_ts")


@scratch_scope()
def stage_history(
    warehouse: Warehouse,
    outputs: Outputs,
    details: bool = True,
    incremental: bool = False,
) -> StagedRun:
    """Write the history of the published cohort's leads, ready to be published.

    Reads the warehouse together with the pulls stored in ``outputs``. Writes the ``history``, its
    ``leads`` index and the ``audit`` (anomalies with owners, and tag dates). Publishing is blocked
    if the roster is empty, an alias refers to an unknown funnel or there are no movements.

    Args:
        details: Also write the outputs used only for manual review: the stage ``pivot`` and the
            audit digest.
        incremental: Build only the leads that are new to the cohort, or whose card or events were
            changed by a pull or a new input file; the manifest counts them in ``rebuilt``. Other
            leads are copied from the published history, bucket by bucket, with refreshed stage and
            user names; ``renamed`` counts those affected. The result matches a full rebuild. Falls
            back to a full rebuild if the roster, rules, period or an existing input file changed.
    """
    cohort = outputs.cohort.require()
    coverage = get_cohort_coverage(cohort)
    ruling_cutoff = coverage.end if coverage.basis == "manifest" else None
    if ruling_cutoff is None:
        logger.warning(
            "the cohort records no period end, so late rulings are not left out"
        )

    # Record the input versions first, so that data arriving later is reprocessed by the next run.
    pulls = outputs.pulls.current()
    warehouse = with_pulls(warehouse, outputs.pulls)
    metadata = {
        "period_start": coverage.start,
        "period_end": coverage.end,
        "cohort_run_id": cohort.run_id,
        "pulls": [pulls.number, pulls.run_id] if pulls else [0, None],
        **_fingerprint_inputs(warehouse, ruling_cutoff),
    }
    previous = (
        _find_reusable_history(warehouse, outputs, metadata) if incremental else None
    )
    to_build, reused = load_cohort(cohort).select("lead_id"), None
    if previous:
        changed = _find_changed_leads(
            warehouse, outputs, previous.version.manifest(), metadata
        )
        to_build, reused, counts = _plan_incremental_build(
            to_build, previous, warehouse, changed
        )
        metadata["renamed"] = {reason: counts.pop(reason) for reason in RENAME_REASONS}
        metadata["rebuilt"] = counts

    draft = outputs.history.draft()
    history = StoredHistory(draft)
    audit = AuditFiles(draft)
    crm = CrmModel(warehouse, store_events=True, needed_leads=to_build)
    built = _build_index_rows(crm, to_build, ruling_cutoff).withColumn(
        "built_in", lit(draft.number)
    )
    index, totals = history.write_index(
        built.unionByName(reused) if previous else built, warehouse.catalog
    )

    def write_history() -> None:
        leads = index.where(f"built_in = {draft.number} AND movements > 0")
        journeys = replace(crm.journeys(leads), busiest=totals["longest_journey"])
        num_buckets = bucket_count(warehouse.spark, totals["rows"])
        history_dfs = build_bucketed_history(journeys, leads, num_buckets, "segment")
        if previous:
            with previous.in_buckets() as previous_rows:
                copied_rows = refresh_history_names(
                    previous_rows, reused, warehouse.catalog
                )
                history.write_rows(num_buckets, *history_dfs, copied_rows)
        else:
            history.write_rows(num_buckets, *history_dfs)
        if details:
            with history.in_buckets() as written_rows:
                write_pivot(written_rows, draft, warehouse.rules)

    def write_audit() -> None:
        audit.write(index)
        if details:
            audit.write_digest()

    run_concurrently(warehouse.spark, write_history, write_audit)
    return StagedRun(
        draft,
        HISTORY,
        metadata | totals,
        _get_validation_errors(warehouse, totals["rows"]),
    )


def load_history(version: Version) -> DataFrame:
    return StoredHistory(version).rows()


def _fingerprint_inputs(warehouse: Warehouse, ruling_cutoff: date | None) -> dict:
    """Return the ``input_files`` fingerprint and ``basis``, a hash of inputs all leads share."""
    fingerprint, roster, statuses, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.stamp(*_LEAD_TABLES),
        lambda: warehouse.roster,
        lambda: _segment_statuses(warehouse),
        lambda: warehouse.catalog,
    )
    basis = (roster.advisors, statuses, warehouse.rules, ruling_cutoff)
    return {
        "input_files": list(fingerprint),
        "basis": hashlib.sha256(repr(basis).encode()).hexdigest(),
    }


def _find_reusable_history(
    warehouse: Warehouse, outputs: Outputs, metadata: dict
) -> StoredHistory | None:
    """Return the published history if ``basis`` matches and files and pulls were only appended."""
    version = outputs.history.current()
    manifest = version.manifest() if version else {}
    if manifest.get("basis") == metadata["basis"] and outputs.pulls.descends_from(
        *manifest["pulls"]
    ):
        previous = FileFingerprint(*manifest["input_files"])
        current = FileFingerprint(*metadata["input_files"])
        if previous == current or previous == warehouse.stamp(
            *_LEAD_TABLES, until=previous.newest
        ):
            return StoredHistory(version)
    logger.info(
        "no published history has the same inputs and rules, so all leads are built"
    )
    return None


def _find_changed_leads(
    warehouse: Warehouse, outputs: Outputs, previous: dict, current: dict
) -> DataFrame:
    """Return each ``lead_id`` whose card or events changed, given the metadata of two runs."""
    last_pull_version, _ = previous["pulls"]
    pulled = get_leads_changed_since(
        UpsertTables(outputs.pulls, PULLED_TABLES), last_pull_version
    )
    if previous["input_files"] == current["input_files"]:
        return pulled
    return pulled.union(
        warehouse.leads_added_to(FileFingerprint(*previous["input_files"]))
    ).distinct()


def _plan_incremental_build(
    cohort: DataFrame,
    previous: StoredHistory,
    warehouse: Warehouse,
    changed_leads: DataFrame,
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Return the leads to build, the reusable index rows and the stale lead counts by reason."""
    catalogs = (previous.catalog(warehouse.rules), warehouse.catalog)
    users = warehouse.table("crm_users")
    classified = with_rebuild_reason(
        cohort, previous.index(), changed_leads, users, catalogs
    )
    classified, counts = observe_metrics(classified, **reason_counts())
    leads = materialize(classified, "leads")
    logger.info("outdated leads, by reason: %s", counts.get)
    is_reusable = isnull("reason") | col("reason").isin(*RENAME_REASONS)
    to_build = leads.where(~is_reusable).select("lead_id")
    return to_build, leads.where(is_reusable).drop("reason"), dict(counts.get)


def _build_index_rows(
    crm: CrmModel, leads: DataFrame, ruling_cutoff: date | None
) -> DataFrame:
    summary = crm.journeys(
        crm.tagged(screen_cohort(leads, crm.cards, ruling_cutoff))
    ).summary()
    masked = summary.withColumn(
        "movements", expr("if(has_card AND NOT ruled_late, movements, 0)")
    )
    index_rows = masked.drop("tags", "page_id", "item_no", *_CATALOG_DERIVED_COLUMNS)
    return with_segment_and_parts(index_rows, _segment_statuses(crm.warehouse))


def _segment_statuses(warehouse: Warehouse) -> list[str]:
    """Return the business statuses, which are optional because they only affect the layout."""
    return warehouse.business_statuses if warehouse.has("business_statuses") else []


def _get_validation_errors(warehouse: Warehouse, movement_count: int) -> list[str]:
    errors = [
        f"the alias {alias} names no funnel"
        for alias in warehouse.catalog.unknown_aliases
    ]
    if not warehouse.roster.advisors:
        errors.append("the roster of advisors is empty")
    if not movement_count:
        errors.append("no lead of the cohort has a movement")
    return errors


def write_pivot(
    movements: DataFrame, draft: Version, rules: BusinessRules
) -> DataFrame:
    """Write ``pivot`` and ``funnel_change_parts`` from stored movements; read back the pivot."""
    headings, parts = run_concurrently(
        movements.sparkSession,
        lambda: collect_stage_headings(movements),
        lambda: draft.write(FUNNEL_CHANGE_PARTS, funnel_move_parts(movements)),
    )
    if not rules.inline_journeys:
        parts = parts.withColumn("changes_text", lit(None).cast("string"))
    return draft.write(PIVOT, pivot_stages(movements, headings, parts))
