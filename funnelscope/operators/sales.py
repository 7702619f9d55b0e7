"""Daily sales. A lead counts as a sale on the day of its first win, even if it is later lost."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from funnelscope.functions.columns import collect_map
from funnelscope.functions.labels import TOTAL, day_folder, report_title
from funnelscope.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from funnelscope.functions.text import slugify
from funnelscope.functions.times import as_date, explode_date_range, in_period
from funnelscope.operators.ordered import with_row_number
from funnelscope.settings import Period

SALE_COLUMNS = ("first_won_ts", "funnel", "stage", "business_status", "amount")


def get_sales_for_day(portfolio: DataFrame, day: date | Column) -> DataFrame:
    """Return the advisor-lead pairs first won on ``day``, adding that date as ``sale_day``."""
    return portfolio.withColumn("sale_day", as_date("first_won_ts")).where(
        col("sale_day") == day
    )


def list_sales(
    sales: DataFrame,
    group_cols: Sequence[str] = (),
    tie_breakers: Sequence[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """Number one day's materialized sales in advisor and lead order, and append a TOTAL row.

    A saved row with an empty lead cell (``has_lead`` is false) is listed but not counted as a sale.

    Args:
        group_cols: Columns that partition the rows into independent reports.
        tie_breakers: Columns that order rows with the same advisor and lead.
        max_rows: A known upper bound on the row count.
    """
    keys = [*group_cols, "sale_day"]
    is_sale = col("has_lead") if "has_lead" in sales.columns else lit(True)
    sales = sales.withColumns(
        {"sales": is_sale.cast("long"), "lacks_id": isnull("lead_id")}
    )
    order_cols = ["advisor", "lacks_id", "lead_id", *tie_breakers]
    detail_df = with_row_number(sales, keys, order_cols, "place", max_rows).select(
        *group_cols, "place", "advisor", "lead_id", "sales", *SALE_COLUMNS
    )
    total_df = sales.groupBy(*keys).agg(
        (count("*") + 1).alias("place"),
        lit(TOTAL).alias("advisor"),
        F.sum("sales").alias("sales"),
        sum_money("amount").alias("amount"),
    )
    return detail_df.unionByName(total_df.drop("sale_day"), allowMissingColumns=True)


def build_sales_calendar(portfolio: DataFrame, period: Period) -> DataFrame:
    """Return sales per advisor for every day of the period, with running and seven-day totals."""
    extended_period = Period(period.start - timedelta(days=6), period.last_day)
    won_date = as_date("first_won_ts")
    day = when(in_period(won_date, extended_period), won_date).alias("day")
    daily_df = portfolio.groupBy("advisor", day).agg(
        struct(count("*").alias("sales"), F.sum("amount").alias("amount")).alias("sold")
    )
    daily_totals = col("by_day")[col("sale_day")]
    calendar_df = (
        daily_df.groupBy("advisor")
        .agg(collect_map("day", "sold").alias("by_day"))
        .withColumn(
            "sale_day",
            explode_date_range(lit(extended_period.start), lit(extended_period.end)),
        )
        .select(
            "advisor",
            "sale_day",
            coalesce(daily_totals["sales"], lit(0)).alias("sales"),
            coalesce(daily_totals["amount"], lit(0)).alias("amount"),
        )
    )
    window = Window.partitionBy("advisor").orderBy("sale_day")
    is_in_period = in_period("sale_day", period)
    running_amount = F.sum(when(is_in_period, col("amount"))).over(window)
    return calendar_df.withColumns(
        {
            "running_amount": running_amount.cast(MONEY_TOTAL_TYPE),
            "sales_7d": F.sum("sales").over(window.rowsBetween(-6, 0)),
        }
    ).where(is_in_period)


def build_export_keys(portfolio: DataFrame) -> DataFrame:
    """Return the export slug, folder and title for each advisor and day with sales."""
    return (
        portfolio.where(isnotnull("first_won_ts"))
        .groupBy("advisor", as_date("first_won_ts").alias("report_day"))
        .agg(count("*").alias("sales"))
        .withColumns(
            {
                "advisor_slug": slugify("advisor"),
                "day_folder": day_folder("report_day"),
                "title": report_title("report_day"),
            }
        )
    )
