"""Jobs that ingest a new pull of CRM pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from funnelscope.operators.cards import (
    CARD_TABLE_COLUMNS,
    decode_cards,
    get_latest_fetches,
    with_mailbox,
)
from funnelscope.operators.catalog import Catalog
from funnelscope.operators.events import STAGE_ID_COLUMNS, decode_events
from funnelscope.operators.journeys import (
    JOURNEY_CARD_COLUMNS,
    MOVEMENT_COLUMNS,
    Journeys,
)
from funnelscope.operators.reconciliation import (
    list_requests,
    plan_requests,
    reconcile_leads,
)
from funnelscope.operators.skew import semi_join
from funnelscope.session import materialize, run_concurrently, scratch_scope
from funnelscope.settings import BusinessRules
from funnelscope.sources.pages import QUARANTINED_VERDICTS, Pull, check_pages
from funnelscope.sources.pulled import (
    get_event_ids_in_feed,
    get_newer_cards,
    get_events_missing_from_feed,
)
from funnelscope.sources.store import Dataset, Version
from funnelscope.sources.upserts import KeyedTable, UpsertTables

VERDICTS = "verdicts"
EVENTS = "events"
RECONCILIATION = "reconciliation"
REQUESTS = "requests"

_EVENT_COLUMNS = ("event_id", "event_type", "lead_id", "event_ts", *STAGE_ID_COLUMNS)


@scratch_scope()
def validate_pages(pages: DataFrame, dataset: Dataset) -> Version:
    """Publish each page's validation result and quarantine invalid pages with their bodies."""
    is_invalid = col("verdict").isin(*QUARANTINED_VERDICTS)
    invalid_body = when(is_invalid, col("body"))
    validated = materialize(
        check_pages(pages).withColumn("body", invalid_body), "pages"
    )
    verdicts = validated.select(
        "page_id", "entity", "verdict", "item_count", "has_next"
    )
    invalid_pages = validated.where(is_invalid).drop("item_count", "has_next")
    draft = dataset.draft()
    quarantined, _ = run_concurrently(
        dataset.spark,
        lambda: draft.report("quarantine/pages", invalid_pages, "unusable pages"),
        lambda: draft.write(VERDICTS, verdicts),
    )
    return draft.publish(VERDICTS, quarantined=quarantined)


@scratch_scope()
def ingest_event_pages(pages: DataFrame, feed: DataFrame, dataset: Dataset) -> Version:
    """Publish the pull's typed, deduplicated events; ``is_new`` flags those not in ``feed``."""
    draft = dataset.draft()
    decoded = decode_events(Pull.land(pages.where("entity = 'events'"), draft).events())
    pulled = materialize(
        decoded.select(*_EVENT_COLUMNS, "page_id", "item_no", "copies"), "events"
    )
    existing_ids = get_event_ids_in_feed(pulled, feed).withColumn("is_new", lit(False))
    draft.write(
        EVENTS, pulled.join(existing_ids, "event_id", "left").fillna(True, ["is_new"])
    )
    return draft.publish(EVENTS)


@scratch_scope()
def reconcile_pull(
    pages: DataFrame, feed: DataFrame, pulled_before: datetime, dataset: Dataset
) -> Version:
    """Publish a pull's ``reconciliation`` with the feed, and ``requests`` for its incomplete leads.

    Args:
        pulled_before: When ``feed`` was pulled. Earlier events missing from it count as lost.
    """
    draft = dataset.draft()
    pull = Pull.land(pages, draft)
    events, cards = run_concurrently(dataset.spark, pull.events, pull.cards)
    leads = materialize(reconcile_leads(feed, events, cards, pulled_before), "leads")
    request_plan = draft.write(RECONCILIATION, plan_requests(leads))
    draft.write(REQUESTS, list_requests(request_plan))
    return draft.publish(RECONCILIATION)


class CardTable:
    """A stored table of current cards into which pulls are merged."""

    _COLUMNS = (*CARD_TABLE_COLUMNS, "fetched_at")
    _TABLES = {
        "cards": KeyedTable(
            """
            lead_id long, created_ts timestamp_ntz, funnel_id long, status_id long, mailbox string,
            tags_text string, business_status string, ruling_raw string, ruling_date date,
            amount_raw string, amount decimal(18,2), loss_reason string, fetched_at timestamp_ntz,
            action string, page_id long, item_no int""",
            ("lead_id",),
        )
    }

    def __init__(self, dataset: Dataset) -> None:
        self.dataset = dataset

    def create(self, cards: DataFrame) -> Version:
        """Initialize the table from typed, current cards."""
        tables = UpsertTables(self.dataset, self._TABLES)
        initial = _with_default_page_position(cards.select(*self._COLUMNS)).withColumn(
            "action", lit("kept")
        )
        tables.replace("cards", initial)
        return tables.commit()

    @scratch_scope()
    def merge(
        self, pages: DataFrame, users: DataFrame, rules: BusinessRules
    ) -> Version:
        """Upsert a pull's cards, replacing the entire row with the latest fetch.

        Only new or more recently fetched cards are written, so replaying a page is idempotent.
        """
        tables = UpsertTables(self.dataset, self._TABLES)
        pull = Pull.land(pages.where("entity = 'leads'"), tables.draft)
        updates = get_newer_cards(
            decode_cards(pull.cards(), rules), tables.read("cards"), "action"
        )
        action = when(col("action") != "inserted", "replaced").otherwise("inserted")
        merged = with_mailbox(updates, users).withColumn("action", action)
        tables.upsert(
            "cards", merged.select(*self._COLUMNS, "action", "page_id", "item_no")
        )
        return tables.commit()

    def read(self) -> DataFrame:
        """Return the cards with their merge ``action``: inserted, replaced or kept."""
        cards = UpsertTables(self.dataset, self._TABLES).read("cards")
        return cards.select(*self._COLUMNS, "action")


class MovementTable:
    """A stored table of movements, updated incrementally per lead from pulls.

    Pulled cards and events are stored alongside the table, so each pull builds on the earlier
    ones. If the base inputs change, call :meth:`create` to rebuild the table.

    Args:
        cards: Typed, current cards for the initial load.
        events: Typed event feed for the initial load.
    """

    _CARD_COLUMNS = (*JOURNEY_CARD_COLUMNS, "fetched_at", "page_id", "item_no")

    # Within the same second, feed events sort first, then each pull's events in page order.
    _ORDER = ("event_ts", "pulled_as", "feed_no", "event_id")

    _TABLES = {
        "movements": KeyedTable(
            """
            lead_id long, step long, seq long, event_ts timestamp_ntz,
            funnel string, stage string, prev_funnel string, prev_stage string""",
            ("lead_id",),
            spread_by=("step",),
        ),
        "pulled_cards": KeyedTable(
            """
            lead_id long, fetched_at timestamp_ntz, created_ts timestamp_ntz,
            funnel_id long, status_id long, page_id long, item_no int""",
            ("lead_id",),
        ),
        "pulled_events": KeyedTable("""
            event_id string, event_type string, lead_id long, event_ts timestamp_ntz,
            from_funnel_id long, from_status_id long, to_funnel_id long, to_status_id long,
            pulled_as struct<pull_no:int,page_id:long,item_no:int>"""),
    }

    def __init__(
        self, dataset: Dataset, cards: DataFrame, events: DataFrame, catalog: Catalog
    ) -> None:
        self.dataset = dataset
        self._cards = _with_default_page_position(cards).select(*self._CARD_COLUMNS)
        self._events = events.select(*_EVENT_COLUMNS, "feed_no")
        self._catalog = catalog

    @scratch_scope()
    def create(self) -> Version:
        """Build the movements of all leads, including data from previously applied pulls."""
        tables = UpsertTables(self.dataset, self._TABLES)
        events = _union_pulled_events(self._events, tables.read("pulled_events"))
        tables.replace(
            "movements", self._movements(self._current_cards(tables), events)
        )
        return tables.commit(catalog=self._catalog.digest)

    def is_current(self) -> bool:
        """Return whether the table exists and its stage names match the current catalog."""
        return (
            UpsertTables(self.dataset, self._TABLES).facts.get("catalog")
            == self._catalog.digest
        )

    @scratch_scope()
    def refresh(self, pages: DataFrame) -> Version:
        """Apply a pull, replacing the movements of leads with a newer card or a new event."""
        spark = self.dataset.spark
        tables = UpsertTables(self.dataset, self._TABLES)
        pull = Pull.land(pages, tables.draft)
        new_cards, new_events = run_concurrently(
            spark,
            lambda: self._store_cards(pull, tables),
            lambda: self._store_events(pull, tables),
        )
        lead_ids = new_cards.select("lead_id").union(new_events.select("lead_id"))
        changed_ids = materialize(lead_ids.dropna().distinct(), "touched")

        cards, feed, rebuilt_count = run_concurrently(
            spark,
            lambda: materialize(self._current_cards(tables, changed_ids), "cards"),
            lambda: materialize(
                semi_join(self._events, changed_ids, ["event_id"]), "events"
            ),
            changed_ids.count,
        )
        events = _union_pulled_events(
            feed, semi_join(tables.read("pulled_events"), changed_ids, ["event_id"])
        )
        tables.upsert(
            "movements", self._movements(cards, events), replacing=changed_ids
        )
        return tables.commit(
            rebuilt_leads=rebuilt_count, catalog=tables.facts.get("catalog")
        )

    def read(self) -> DataFrame:
        return UpsertTables(self.dataset, self._TABLES).read("movements")

    def _movements(self, cards: DataFrame, events: DataFrame) -> DataFrame:
        return (
            Journeys(cards, events, self._catalog, self._ORDER)
            .steps()
            .select(*MOVEMENT_COLUMNS)
        )

    def _current_cards(
        self, tables: UpsertTables, leads: DataFrame | None = None
    ) -> DataFrame:
        combined = tables.read("pulled_cards").unionByName(self._cards)
        return get_latest_fetches(
            combined if leads is None else semi_join(combined, leads, ["fetched_at"])
        )

    def _store_cards(self, pull: Pull, tables: UpsertTables) -> DataFrame:
        incoming = decode_cards(pull.cards(), self._catalog.rules)
        updates = get_newer_cards(incoming, self._current_cards(tables))
        return tables.upsert("pulled_cards", updates.select(*self._CARD_COLUMNS))

    def _store_events(self, pull: Pull, tables: UpsertTables) -> DataFrame:
        position = struct(
            lit(tables.draft.number).alias("pull_no"), "page_id", "item_no"
        )
        decoded = decode_events(pull.events()).select(
            *_EVENT_COLUMNS, position.alias("pulled_as")
        )
        pulled = materialize(decoded, "events")
        existing = self._events.unionByName(
            tables.read("pulled_events"), allowMissingColumns=True
        )
        return tables.upsert(
            "pulled_events", get_events_missing_from_feed(pulled, existing)
        )


def _with_default_page_position(cards: DataFrame) -> DataFrame:
    """Add null ``page_id`` and ``item_no`` columns, so pulled cards take precedence on ties."""
    return cards.selectExpr(
        "*", "CAST(NULL AS long) AS page_id", "CAST(NULL AS int) AS item_no"
    )


def _union_pulled_events(feed: DataFrame, pulled: DataFrame) -> DataFrame:
    """Union the feed with the pulled events that it does not contain yet."""
    return feed.unionByName(
        get_events_missing_from_feed(pulled, feed), allowMissingColumns=True
    )
