"""A self-contained CRM mirror, updated incrementally by pulls that may arrive out of order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StructType

from funnelscope.functions.categories import lead_category
from funnelscope.operators.dependencies import (
    CATALOG,
    RENAME_REASONS,
    reason_counts,
    with_rebuild_reason,
)
from funnelscope.operators.events import STAGE_ID_COLUMNS
from funnelscope.operators.journeys import (
    CREATION_COLUMNS,
    movement_stage_lookups,
    current_stage_lookups,
)
from funnelscope.operators.skew import semi_join
from funnelscope.plans.model import CrmModel
from funnelscope.session import (
    materialize,
    observe_metrics,
    run_concurrently,
    scratch_scope,
)
from funnelscope.settings import DEFAULT_RULES, BusinessRules
from funnelscope.sources.pulled import (
    PULLED_TABLES,
    PulledWarehouse,
    get_leads_changed_since,
    merge_pull,
)
from funnelscope.sources.store import Dataset, Version
from funnelscope.sources.upserts import KeyedTable, UpsertTables
from funnelscope.sources.warehouse import Warehouse

_START = "start"
_MIRRORED_TABLES = (
    "crm_leads",
    "crm_events",
    "crm_users",
    "crm_funnels",
    "funnel_aliases",
)

_TABLES = PULLED_TABLES | {
    "leads": KeyedTable(
        """
        lead_id long, fetched_at timestamp_ntz, mailbox string, funnel string, stage string,
        last_ts timestamp_ntz, movements long, category string, responsible_user_id long,
        places array<struct<funnel_id:long,status_id:long>>,
        place struct<funnel_id:long,status_id:long>, loss_reason string""",
        ("lead_id",),
    ),
    "movements": KeyedTable(
        """
        lead_id long, step long, seq long, event_ts timestamp_ntz,
        funnel string, stage string, prev_funnel string, prev_stage string,
        from_funnel_id long, from_status_id long, to_funnel_id long, to_status_id long""",
        ("lead_id",),
        spread_by=("step",),
    ),
}


class CrmMirror:
    """A mirror of the CRM's cards, events, users and funnels, plus lead movements and state.

    Applying any sequence of pulls is equivalent to applying all their distinct pages in one batch.
    Each commit publishes all tables atomically; until then readers see the previous version.
    """

    def __init__(self, dataset: Dataset, rules: BusinessRules = DEFAULT_RULES) -> None:
        self.dataset, self._rules = dataset, rules

    @scratch_scope()
    def create(self, source: Warehouse) -> Version:
        """Snapshot the input tables and build all leads. Previously applied pulls are retained."""
        tables = UpsertTables(self.dataset, _TABLES)

        def copy(name: str) -> None:
            tables.draft.write(f"{_START}/{name}.parquet", source.table(name))

        run_concurrently(
            self.dataset.spark, *(partial(copy, name) for name in _MIRRORED_TABLES)
        )
        base_run_id = tables.draft.run_id
        leads, movements = _build_from_events(
            self._warehouse(tables, base_run_id), None
        )
        run_concurrently(
            self.dataset.spark,
            lambda: tables.replace("leads", self._shaped("leads", leads)),
            lambda: tables.replace("movements", self._shaped("movements", movements)),
        )
        catalog_page = tables.facts.get("catalog_page")
        return tables.commit(
            builds_on=[base_run_id], keeps_ids=True, catalog_page=catalog_page
        )

    @scratch_scope()
    def apply(self, pages: DataFrame) -> Version:
        """Merge a pull and rebuild the leads it affects, either directly or through a rename.

        The manifest's ``rebuilt`` counts those leads by reason. Its ``keeps_ids`` flag means all
        stored rows carry the IDs for name lookups; otherwise renamed leads are rebuilt from events.

        Raises:
            NothingPublished: If the mirror has not been created.
        """
        previous_version = self.dataset.require()
        tables = UpsertTables(self.dataset, _TABLES)
        (base_run_id,) = tables.facts["builds_on"]
        previous_catalog = self._warehouse(tables, base_run_id).catalog
        metadata = merge_pull(pages, tables)

        crm = self._warehouse(tables, base_run_id)
        stored_leads = tables.read("leads")
        changed = get_leads_changed_since(tables, previous_version.number)
        lead_ids = stored_leads.select("lead_id").union(changed).distinct()
        classified = with_rebuild_reason(
            lead_ids,
            stored_leads,
            changed,
            crm.table("crm_users"),
            (previous_catalog, crm.catalog),
        )
        stale, counts = observe_metrics(
            classified.where(isnotnull("reason")), **reason_counts()
        )
        stale = materialize(stale, "outdated")
        if any(counts.get.values()):
            self._build(tables, crm, stale, counts.get)
        metadata["keeps_ids"] = tables.facts.get("keeps_ids", False)
        return tables.commit(builds_on=[base_run_id], rebuilt=counts.get, **metadata)

    def warehouse(self) -> Warehouse:
        """Return a warehouse with the current cards, events, users and funnels."""
        tables = self._published()
        return self._warehouse(tables, *tables.facts["builds_on"])

    def leads(self) -> DataFrame:
        """Return the state of each lead with a card. The snapshot stays valid after later pulls."""
        stored_leads = self._published().read("leads")
        return stored_leads.drop(
            "responsible_user_id", "places", "place", "loss_reason"
        )

    def movements(self) -> DataFrame:
        return self._published().read("movements").drop(*STAGE_ID_COLUMNS)

    def _published(self) -> UpsertTables:
        self.dataset.require()
        return UpsertTables(self.dataset, _TABLES)

    def _warehouse(self, tables: UpsertTables, base_run_id: str) -> Warehouse:
        folder = self.dataset.folder / "versions" / base_run_id / _START
        return PulledWarehouse(
            Warehouse(self.dataset.spark, folder.uri, self._rules), tables
        )

    def _build(
        self,
        tables: UpsertTables,
        source: Warehouse,
        stale: DataFrame,
        counts: Mapping[str, int],
    ) -> None:
        """Upsert the state and movements of the materialized ``stale`` leads.

        Leads affected only by renames are refreshed from their stored rows, without reading cards
        or events. Movements contain no user names, so a user rename alone does not rewrite them.
        """
        rename_reasons = RENAME_REASONS if tables.facts.get("keeps_ids") else ()
        is_renamed = col("reason").isin(*rename_reasons)
        lead_dfs = []
        movement_dfs = []
        if any(
            count for reason, count in counts.items() if reason not in rename_reasons
        ):
            leads, movements = _build_from_events(
                source, stale.where(~is_renamed).select("lead_id")
            )
            lead_dfs.append(leads)
            movement_dfs.append(movements)
        if any(counts[reason] for reason in rename_reasons):
            lead_dfs.append(
                stale.where(is_renamed).withColumns(
                    current_stage_lookups(source.catalog)
                )
            )
        catalog_changed = col("reason") == CATALOG
        if rename_reasons and counts[CATALOG]:
            affected_ids = stale.where(catalog_changed).select("lead_id")
            stored = semi_join(tables.read("movements"), affected_ids, ["step"])
            movement_dfs.append(
                stored.withColumns(movement_stage_lookups(source.catalog))
            )

        def upsert(name: str, dfs: list[DataFrame], replaced_leads: DataFrame) -> None:
            if dfs:
                tables.upsert(
                    name, self._shaped(name, *dfs), replaced_leads.select("lead_id")
                )

        run_concurrently(
            self.dataset.spark,
            lambda: upsert("leads", lead_dfs, stale),
            lambda: upsert(
                "movements", movement_dfs, stale.where(~is_renamed | catalog_changed)
            ),
        )

    def _shaped(self, name: str, *dfs: DataFrame) -> DataFrame:
        """Conform the DataFrames to the table's schema and union them."""
        if name == "leads":
            category = lead_category("stage_category", "loss_reason", self._rules)
            dfs = tuple(df.withColumn("category", category) for df in dfs)
        return reduce(DataFrame.union, (df.select(*_table_columns(name)) for df in dfs))


def _table_columns(name: str) -> list[str]:
    return StructType.fromDDL(_TABLES[name].schema).names


def _build_from_events(
    source: Warehouse, lead_ids: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Build summaries and movements for the materialized ``lead_ids``, or all leads if ``None``."""
    crm = CrmModel(source, store_events=True, needed_leads=lead_ids)
    summary = crm.journeys().placed_summary()
    required_cols = {*_table_columns("leads"), *CREATION_COLUMNS, "stage_category"}
    summary = summary.select(
        *(name for name in summary.columns if name in required_cols)
    )
    summary, metrics = observe_metrics(summary, steps=F.max("movements"))
    leads = materialize(summary, "leads")
    return leads, replace(crm.journeys(leads), busiest=metrics.get["steps"]).steps(
        leads=leads
    )
