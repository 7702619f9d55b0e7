"""Models that compose the operators, defining each derived table as a plan over the raw inputs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from funnelscope.functions.times import timestamp_literal
from funnelscope.operators import attribution, intake
from funnelscope.operators.audit import filter_eligible_leads, screen_cohort
from funnelscope.operators.cards import get_current_cards
from funnelscope.operators.events import (
    TRACKED_TYPES,
    event_order,
    filter_events_by_type,
    decode_events,
)
from funnelscope.operators.journeys import Journeys
from funnelscope.operators.skew import HotKeys, KeySet
from funnelscope.operators.state import with_state
from funnelscope.session import materialize
from funnelscope.settings import Period, local_now
from funnelscope.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CrmModel:
    """Lead tables derived from the raw CRM data.

    Attributes:
        as_of: The reference timestamp for measuring idle times.
        store_events: Decode and deduplicate the tracked events once, into a scratch table. Useful
            for plans that would otherwise scan the feed several times. The table is clustered by
            lead, so aggregations by lead benefit from partial aggregation before the shuffle.
        needed_leads: A materialized table of ``lead_id``. If given, rows for all other leads are
            filtered out, nearly all of them before any decoding or shuffle.
    """

    warehouse: Warehouse
    as_of: datetime = field(default_factory=local_now)
    store_events: bool = False
    needed_leads: DataFrame | None = None

    @cached_property
    def events(self) -> DataFrame:
        """The decoded events. Includes duplicates and all types unless ``store_events`` is set."""
        feed = self.warehouse.table("crm_events")
        decoded = decode_events(
            self._needed.screen(feed, ["entity_id"]) if self._needed else feed
        )
        if not self.store_events:
            return (
                self._needed.confirm(decoded, ["event_id"]) if self._needed else decoded
            )
        tracked = filter_events_by_type(decoded, *TRACKED_TYPES)
        keys = feed.selectExpr("entity_id AS lead_id")
        if self._needed:
            deduped = self._needed.confirm(
                tracked, ["event_id"], distinct=True, sized_like=keys
            )
        else:
            deduped = HotKeys.sampled(keys, ["lead_id"]).distinct(tracked, ["event_id"])
        return materialize(deduped.sortWithinPartitions("lead_id"), "events")

    @cached_property
    def fetches(self) -> DataFrame:
        """All raw card fetches, not filtered by ``needed_leads``."""
        return self.warehouse.spread_table("crm_leads")

    @cached_property
    def cards(self) -> DataFrame:
        """The current decoded card for each lead."""
        fetches = self._needed.screen(self.fetches) if self._needed else self.fetches
        cards = get_current_cards(
            fetches, self.warehouse.table("crm_users"), self.warehouse.rules
        )
        return self._needed.confirm(cards) if self._needed else cards

    def journeys(self, cards: DataFrame | None = None) -> Journeys:
        """Return the journeys of the leads in ``cards``, or of all leads by default."""
        cards = self.cards if cards is None else cards
        events = self.events
        catalog = self.warehouse.catalog
        return Journeys(
            cards, events, catalog, event_order(events), repeats=not self.store_events
        )

    def journeys_of_some(self, cards: DataFrame) -> Journeys:
        """Return :meth:`journeys` for a subset of cards, materialized to filter the event scan."""
        materialized_cards = materialize(cards, "cards")
        return replace(self, needed_leads=materialized_cards).journeys(
            materialized_cards
        )

    def state(
        self, cards: DataFrame | None = None, cutoff: datetime | None = None
    ) -> DataFrame:
        """Return each lead's current state, or its state as of ``cutoff``."""
        summary = self.journeys(cards).summary(cutoff)
        return with_state(summary, cutoff or self.as_of, self.warehouse.rules)

    def tagged(self, cards: DataFrame | None = None) -> DataFrame:
        """Add the advisors' ``tag_dates`` to the cards."""
        cards = self.cards if cards is None else cards
        return attribution.with_tag_dates(cards, self.events, self.warehouse.roster)

    @cached_property
    def _needed(self) -> KeySet | None:
        return (
            None
            if self.needed_leads is None
            else KeySet(self.needed_leads.select("lead_id"))
        )


@dataclass(frozen=True)
class PeriodModel:
    """Derived tables for one period's leads, from intake rows to advisor portfolios.

    Attributes:
        extra_cells: Additional intake cells to include for each lead, as ``{column: header}``.
    """

    crm: CrmModel
    period: Period
    extra_cells: Mapping[str, str] = field(default_factory=dict)

    @property
    def warehouse(self) -> Warehouse:
        return self.crm.warehouse

    @cached_property
    def intake_rows(self) -> DataFrame:
        """The parsed rows of all valid intake sheets."""
        sources = self.warehouse.intake_sources
        sheet_rows = self.warehouse.table("sheet_rows")
        sheets = materialize(intake.validate_sheets(sheet_rows, sources), "sheets")
        return intake.parse_intake_rows(
            sheet_rows, sheets, sources, self.period, self.extra_cells
        )

    @cached_property
    def cohort(self) -> DataFrame:
        """Each accepted lead with its originating intake row."""
        columns = (
            *intake.COHORT_COLUMNS,
            "status",
            "effective_date",
            *self.extra_cells,
        )
        return intake.build_cohort(self.intake_rows).select(*columns)

    @cached_property
    def screened(self) -> DataFrame:
        """Every cohort lead joined to its card, if it has one."""
        return screen_cohort(self.cohort, self.crm.cards, self.period.end)

    @cached_property
    def kept(self) -> DataFrame:
        """The cards of the cohort leads eligible for a history rebuild."""
        return filter_eligible_leads(self.screened)

    @cached_property
    def reportable(self) -> DataFrame:
        """The eligible cards that are complete enough for reporting."""
        return self.kept.where(
            attribution.is_reportable(self.warehouse.business_statuses)
        )

    @cached_property
    def history_leads(self) -> DataFrame:
        """The state of each lead that has a history."""
        return self.crm.state(self.kept)

    def portfolio(self, cutoff: datetime | None = None) -> DataFrame:
        """Return one row per advisor and attributed lead, currently or as of ``cutoff``."""
        return self.attribute(
            self.crm.state(self.crm.tagged(self.reportable), cutoff), cutoff
        )

    def attribute(self, leads: DataFrame, cutoff: datetime | None = None) -> DataFrame:
        """Build a portfolio by attributing leads with ``tag_dates`` to advisors."""
        leads_with_owners = attribution.with_owners(
            leads, cutoff and timestamp_literal(cutoff)
        )
        pairs = attribution.candidate_pairs(leads_with_owners, self.warehouse.roster)
        if cutoff:
            return attribution.filter_by_cutoff_owners(pairs)
        return attribution.filter_by_live_owner(
            pairs.withColumn("owner", attribution.assigned_owner())
        )
