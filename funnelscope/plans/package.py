"""Write the tables of a report package, independent of the source of its leads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from funnelscope.functions.categories import lookup_category
from funnelscope.functions.labels import NO_STAGE, fill_null, report_title
from funnelscope.functions.text import slugify
from funnelscope.operators import history, listings, sales
from funnelscope.operators.effectiveness import (
    advisor_amounts,
    advisor_effectiveness,
    summarise_categories,
)
from funnelscope.operators.ordered import OrderedGroups, max_group_rows
from funnelscope.session import run_concurrently
from funnelscope.settings import BusinessRules
from funnelscope.sources.store import Version

ADVISORS = "advisors"
ADVISOR_SUMMARY = "advisors/summary"
ADVISOR_STATE = "advisors/state"
ADVISOR_TIMELINE = "advisors/timeline"
ROUTE_PARTS = "advisors/route_parts"
EFFECTIVENESS = "general/effectiveness"
AMOUNTS = "general/amounts"
DAILY_SALES = "general/daily_sales"
DETAIL = "general/detail"


def with_advisor_slug(df: DataFrame) -> DataFrame:
    """Add the ``advisor_slug`` partition column if it is not already present."""
    if "advisor_slug" in df.columns:
        return df
    return df.withColumn("advisor_slug", slugify("advisor"))


def write_routes(
    draft: Version, steps: DataFrame, rules: BusinessRules, within: Sequence[str] = ()
) -> DataFrame:
    """Write the reported leads' route parts and return each lead's concatenated ``route``."""
    keys = [*within, "lead_id"]
    parts = draft.write(ROUTE_PARTS, history.route_parts(steps, keys))
    if not rules.inline_journeys:
        parts = parts.withColumn("route", lit(None).cast("string"))
    return history.concat_route_parts(parts, keys).drop("movements")


@dataclass(frozen=True)
class PackageWriter:
    """Writes the report tables for one portfolio to a draft version.

    Attributes:
        portfolio: Materialized advisor-lead pairs with their state and route.
        size: Row count of the portfolio. If it fits in one task, sampling for skew is skipped.
        within: Grouping columns that identify independent reports.
        tie_breakers: Sort columns for rows with the same advisor and lead.
    """

    draft: Version
    portfolio: DataFrame
    size: int
    rules: BusinessRules
    within: Sequence[str] = ()
    tie_breakers: Sequence[str] = ()

    def timeline_of(self, steps: DataFrame, as_of: datetime) -> DataFrame:
        """Build the advisor timeline from the leads' materialized, numbered movements."""
        keys = [*self.within, "lead_id"]
        owners = with_advisor_slug(self.portfolio.select(*keys, "advisor", "category"))
        return (
            history.build_timeline(OrderedGroups.of(steps, keys, ["step"]), as_of)
            .join(owners)
            .rows
        )

    def write_advisor_tables(
        self, timeline: DataFrame, skip_shuffle: bool = False
    ) -> DataFrame:
        """Write the summary, state and timeline tables, partitioned by advisor.

        Args:
            skip_shuffle: Write the timeline without a shuffle. Each task writes a file per advisor.

        Returns:
            A DataFrame that reads the written state table.
        """
        portfolio = self.portfolio
        within = self.within
        keys = [*self.within, "lead_id"]

        # Hash each advisor's rows across several files, keeping each part of a lead in one file.
        files_per_advisor = self.size // max_group_rows(portfolio.sparkSession) + 1

        def write(
            name: str, df: DataFrame, file_hash: Column | None, *sort_cols: str
        ) -> DataFrame:
            df = with_advisor_slug(df)
            if file_hash is not None:
                salted = df.withColumn(
                    "file_no", pmod(file_hash, lit(files_per_advisor))
                )
                df = salted.hint("rebalance", "advisor_slug", "file_no").drop("file_no")
            sorted_df = df.sortWithinPartitions("advisor_slug", *within, *sort_cols)
            return self.draft.write(name, sorted_df, ["advisor_slug"])

        def write_state() -> DataFrame:
            worklist = listings.build_worklist(portfolio, within, self.size)
            return write(ADVISOR_STATE, worklist, xxhash64(*keys), "place")

        def write_timeline() -> None:
            output_cols = (
                "advisor",
                *keys,
                *history.TIMELINE_COLUMNS,
                "category",
                "advisor_slug",
            )
            df = with_advisor_slug(timeline).select(*output_cols)
            part_hash = (
                None if skip_shuffle else xxhash64(*keys, history.part_for_step("step"))
            )
            write(ADVISOR_TIMELINE, df, part_hash, "lead_id", "step")

        def write_summary() -> None:
            summary = summarise_categories(portfolio, within)
            write(ADVISOR_SUMMARY, summary, xxhash64(*within, "advisor"))

        return run_concurrently(
            portfolio.sparkSession, write_state, write_summary, write_timeline
        )[0]

    def write_general_tables(self, day: Column, description: str = "") -> None:
        """Write the effectiveness, amounts and detail tables, and the daily sales for ``day``."""
        draft = self.draft
        portfolio = self.portfolio
        within = self.within
        rank_args = (within, self.tie_breakers, self.size)

        def write_ranking(name: str, ranking: DataFrame) -> DataFrame:
            """Write each report's ranking to a single file, as it has only one row per advisor."""
            repartitioned = (
                ranking.repartition(*within) if within else ranking.repartition(1)
            )
            sorted_df = repartitioned.sortWithinPartitions(
                *within, asc_nulls_last("place")
            )
            return draft.write(
                name, sorted_df.withColumn("title", report_title(day, description))
            )

        def write_effectiveness_and_detail() -> None:
            rates = advisor_effectiveness(portfolio, self.rules, within)
            ranked = listings.build_detail_listing(
                portfolio, write_ranking(EFFECTIVENESS, rates), *rank_args
            )
            output_cols = (
                name for name in listings.DETAIL_COLUMNS if name in portfolio.columns
            )
            detail = ranked.select(
                *within, *listings.DETAIL_KEYS, *output_cols, *self.tie_breakers
            )
            draft.write(DETAIL, detail.orderBy(*within, "advisor_place", "lead_place"))

        daily_sales = sales.get_sales_for_day(portfolio, day)
        run_concurrently(
            portfolio.sparkSession,
            write_effectiveness_and_detail,
            lambda: write_ranking(AMOUNTS, advisor_amounts(portfolio, within)),
            lambda: draft.write(DAILY_SALES, sales.list_sales(daily_sales, *rank_args)),
        )

    def write_warnings(self) -> None:
        """Write each report's warnings for unclassified stages and leads with multiple advisors."""
        # Rows with a null lead_id cannot be deduplicated, so each counts as a separate lead.
        lead_count = count_distinct("lead_id") + count_if(isnull("lead_id"))
        unclassified = (
            self.portfolio.where(lookup_category("stage", self.rules).isNull())
            .groupBy(*self.within, fill_null("stage", NO_STAGE).alias("stage"))
            .agg(lead_count.alias("leads"))
        )
        shared = (
            self.portfolio.where(isnotnull("lead_id"))
            .groupBy(*self.within, "lead_id")
            .agg(count_distinct("advisor").alias("advisors"))
            .where("advisors > 1")
        )
        report = self.draft.report
        run_concurrently(
            self.portfolio.sparkSession,
            lambda: report(
                "warnings/unclassified_stages", unclassified, "unclassified stages"
            ),
            lambda: report(
                "warnings/shared_leads", shared, "leads counted for several advisors"
            ),
        )
