"""Queries that compute individual report tables directly from the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelscope.operators import effectiveness, listings, sales
from funnelscope.operators.history import build_routes
from funnelscope.operators.journeys import CREATION_COLUMNS
from funnelscope.operators.losses import rank_loss_reasons
from funnelscope.operators.snapshots import daily_effectiveness
from funnelscope.queries.defaults import PERIOD, cast_counters_to_int, period_model
from funnelscope.session import materialize


def advisor_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current closing effectiveness per advisor in one pass, without writing a package."""
    model = period_model(spark, data_dir)
    return effectiveness.advisor_effectiveness(model.portfolio(), model.warehouse.rules)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each advisor's leads by category, with shares and mean idle time."""
    return effectiveness.summarise_categories(period_model(spark, data_dir).portfolio())


def amount_by_advisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank advisors by the amount granted on their won leads."""
    return effectiveness.advisor_amounts(period_model(spark, data_dir).portfolio())


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the leads first won on the period's last day, with their total."""
    portfolio = period_model(spark, data_dir).portfolio()
    day_sales = sales.get_sales_for_day(
        portfolio.select("advisor", "lead_id", *sales.SALE_COLUMNS), PERIOD.end
    )
    return sales.list_sales(materialize(day_sales, "sales"))


def lead_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported lead's state and full route, numbered by advisor rank and lead."""
    model = period_model(spark, data_dir, store_events=True)
    value_columns = [name for name in listings.DETAIL_COLUMNS if name != "route"]
    advisor_leads = model.portfolio().select(
        "advisor", *CREATION_COLUMNS, *value_columns
    )
    portfolio = materialize(advisor_leads, "portfolio")
    leads = portfolio.select(*CREATION_COLUMNS).distinct()
    lead_routes = build_routes(model.crm.journeys().steps(leads=leads)).drop(
        "movements"
    )
    ranking = effectiveness.advisor_effectiveness(portfolio, model.warehouse.rules)
    return (
        listings.build_detail_listing(portfolio, ranking)
        .join(lead_routes, "lead_id")
        .select(*listings.DETAIL_KEYS, *listings.DETAIL_COLUMNS)
    )


def advisor_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each advisor's leads by category, then by descending idle time."""
    value_columns = ("category", "stage", "idle_days", "idle_label")
    portfolio = (
        period_model(spark, data_dir)
        .portfolio()
        .select("advisor", "lead_id", *value_columns)
    )
    worklist = listings.build_worklist(materialize(portfolio, "portfolio"))
    return worklist.select("advisor", "lead_id", "place", *value_columns)


def report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export folder, file slug and title for each advisor and sales day."""
    return sales.build_export_keys(period_model(spark, data_dir).portfolio())


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advisor's sales on every day of the period, with running and seven-day totals."""
    return sales.build_sales_calendar(period_model(spark, data_dir).portfolio(), PERIOD)


def effectiveness_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute effectiveness by advisor, origin and intake status, with all subtotals."""
    portfolio = period_model(spark, data_dir).portfolio()
    return effectiveness.segment_effectiveness(
        portfolio, ["advisor", "origin", "status"]
    )


def effectiveness_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each advisor's end-of-day effectiveness for every day of the period."""
    model = period_model(spark, data_dir)
    leads = model.crm.tagged(model.reportable)
    return daily_effectiveness(
        leads, model.crm.journeys(), model.warehouse.roster, PERIOD
    )


def live_cutoff_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live and cutoff reports by lead and return the reason for each difference."""
    model = period_model(spark, data_dir)
    leads = materialize(model.crm.tagged(model.reportable), "leads")
    cutoff_portfolio, live_portfolio = (
        model.attribute(model.crm.state(leads, cutoff), cutoff)
        for cutoff in (PERIOD.cutoff, None)
    )
    return effectiveness.portfolio_drift(cutoff_portfolio, live_portfolio)


def loss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each advisor's loss reasons by descending frequency."""
    return cast_counters_to_int(
        rank_loss_reasons(period_model(spark, data_dir).portfolio()), "place"
    )
