"""Build the lead-level report tables.

Each advisor has a fixed share of all leads, so row numbers are computed in slices. This scans the
portfolio more than once: pass a materialized one, along with its ``row_count`` if known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from funnelscope.functions.categories import category_sort_order
from funnelscope.operators.ordered import OrderedGroups, RowNumber, with_row_number

DETAIL_KEYS = ("advisor", "lead_id", "advisor_place", "lead_place")

DETAIL_COLUMNS = (
    "stage",
    "category",
    "won",
    "funnel",
    "created_ts",
    "business_status",
    "ruling_date",
    "loss_reason",
    "last_ts",
    "idle_label",
    "movements",
    "route",
    "mailbox",
    "origin",
    "amount",
)


def build_worklist(
    portfolio: DataFrame, report_keys: Sequence[str] = (), row_count: int | None = None
) -> DataFrame:
    """Rank each advisor's leads as ``place``, by category and then idle days descending."""
    sortable = portfolio.withColumns(
        {"category_no": category_sort_order("category"), "idle_rank": -col("idle_days")}
    )
    order = ["category_no", "idle_rank", "lead_id"]
    ranked = with_row_number(
        sortable, [*report_keys, "advisor"], order, "place", row_count
    )
    return ranked.drop("category_no", "idle_rank")


def build_detail_listing(
    portfolio: DataFrame,
    effectiveness: DataFrame,
    report_keys: Sequence[str] = (),
    tie_breakers: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add the advisor's rank as ``advisor_place`` and number their leads as ``lead_place``.

    Args:
        report_keys: Columns that partition the rows into independent reports.
        tie_breakers: Sort columns for rows with the same advisor and lead.
    """
    keys = [*report_keys, "advisor"]
    advisor_ranks = effectiveness.where(isnotnull("place")).select(
        *keys, col("place").alias("advisor_place")
    )
    by_advisor = OrderedGroups.of(
        portfolio, keys, ["lead_id", *tie_breakers], largest=row_count
    )
    return by_advisor.join(advisor_ranks).annotate(lead_place=RowNumber()).rows
