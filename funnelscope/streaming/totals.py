"""Streaming aggregations in which an update to a lead retracts its previous contribution.

Each job stores every lead's current contribution. A micro-batch compares its leads with those rows
and applies the delta to the totals, which avoids recomputing them over all leads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from funnelscope.functions.categories import lead_category
from funnelscope.functions.numbers import sum_money
from funnelscope.functions.times import as_date
from funnelscope.operators.cards import decode_cards, get_latest_fetches
from funnelscope.operators.effectiveness import lead_count_aggregates, with_rates
from funnelscope.operators.events import (
    LEAD_ADDED,
    STATUS_CHANGED,
    filter_events_by_type,
    decode_events,
)
from funnelscope.operators.mentions import with_tagged_advisors
from funnelscope.plans.model import CrmModel
from funnelscope.session import cached, materialize, scratch_scope
from funnelscope.settings import WON
from funnelscope.sources.upserts import KeyedTable, UpsertTables, build_pruning_filter
from funnelscope.streaming.jobs import StreamJob


class DailyFirstWins(StreamJob):
    """Maintains daily sales totals. A late event with an earlier win moves the sale to that day."""

    tables = {
        "first_wins": KeyedTable(
            """
            lead_id long, sale_day date, amount decimal(18,2),
            withdrawn struct<sale_day:date,amount:decimal(18,2)>""",
            ("lead_id",),
        ),
        "days": KeyedTable("sale_day date, sales long, amount decimal(28,2)"),
    }

    def result(self) -> DataFrame:
        return self.stored().read("days")

    @cached_property
    def _amounts(self) -> DataFrame:
        amounts = CrmModel(self.warehouse).cards.select("lead_id", "amount").dropna()
        return materialize(amounts.sortWithinPartitions("lead_id"), "amounts")

    def _changes(self, feed: DataFrame) -> DataFrame:
        events = filter_events_by_type(decode_events(feed), LEAD_ADDED, STATUS_CHANGED)
        is_win = (
            self.warehouse.catalog.stage_category("to_funnel_id", "to_status_id") == WON
        )
        return events.select(
            "lead_id", when(is_win, as_date("event_ts")).alias("sale_day")
        )

    def _apply(self, batch: DataFrame, store: UpsertTables) -> None:
        first_sale_day = F.min("sale_day").alias("sale_day")
        with cached(batch.dropna().groupBy("lead_id").agg(first_sale_day)) as wins:
            existing = store.read("first_wins", among=wins.select("lead_id")).select(
                "lead_id", struct("sale_day", "amount").alias("withdrawn")
            )
            updates = wins.join(existing, "lead_id", "left").where(
                "withdrawn IS NULL OR sale_day < withdrawn.sale_day"
            )
            amounts = self._amounts.where(build_pruning_filter(wins.select("lead_id")))
            upserted = store.upsert(
                "first_wins", updates.join(amounts, "lead_id", "left")
            )

        additions = upserted.selectExpr("sale_day", "1", "amount")
        retractions = upserted.where("withdrawn IS NOT NULL").selectExpr(
            "withdrawn.sale_day", "-1", "-withdrawn.amount"
        )
        daily_totals = (
            store.read("days")
            .union(additions)
            .union(retractions)
            .groupBy("sale_day")
            .agg(F.sum("sales").alias("sales"), sum_money("amount").alias("amount"))
        )
        store.replace("days", daily_totals.where("sales > 0"))


class AdvisorScoreboard(StreamJob):
    """Maintains advisor effectiveness metrics from card fetches as leads change stage or advisor."""

    source = "crm_leads"
    tables = {
        "leads": KeyedTable(
            """
            lead_id long, fetched_at timestamp_ntz, advisors array<string>, category string,
            withdrawn struct<fetched_at:timestamp_ntz,advisors:array<string>,category:string>""",
            ("lead_id",),
        ),
        "scoreboard": KeyedTable("""
            advisor string, won long, closable long, assigned long,
            net_rate double, gross_rate double"""),
    }

    def result(self) -> DataFrame:
        return self.stored().read("scoreboard")

    def _changes(self, feed: DataFrame) -> DataFrame:
        rules = self.warehouse.rules
        stage_category = self.warehouse.catalog.stage_category("funnel_id", "status_id")
        return decode_cards(feed, rules).select(
            "lead_id",
            "fetched_at",
            "tags",
            lead_category(stage_category, "loss_reason", rules).alias("category"),
        )

    @scratch_scope()
    def _apply(self, batch: DataFrame, store: UpsertTables) -> None:
        with cached(get_latest_fetches(batch)) as cards:
            existing = store.read("leads", among=cards.select("lead_id")).select(
                "lead_id",
                struct("fetched_at", "advisors", "category").alias("withdrawn"),
            )
            cards_with_advisors = with_tagged_advisors(
                cards, self.warehouse.roster
            ).drop("tags")
            updates = cards_with_advisors.join(existing, "lead_id", "left").where(
                "withdrawn IS NULL OR fetched_at > withdrawn.fetched_at"
            )
            upserted = store.upsert("leads", updates)

        additions = upserted.selectExpr(
            "explode(advisors) AS advisor", "category", "1 AS leads"
        )
        retractions = upserted.selectExpr(
            "explode(withdrawn.advisors)", "withdrawn.category", "-1"
        )
        deltas = (
            additions.union(retractions)
            .groupBy("advisor")
            .agg(*lead_count_aggregates(col("leads")))
        )
        totals = (
            store.read("scoreboard")
            .select(*deltas.columns)
            .union(deltas)
            .groupBy("advisor")
            .agg(*(F.sum(name).alias(name) for name in deltas.columns[1:]))
        )
        store.replace("scoreboard", with_rates(totals.where("assigned > 0")))
