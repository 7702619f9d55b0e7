"""Numeric parsing and arithmetic for amounts, ids and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    substring_index,
    translate,
    try_divide,
    when,
)

from funnelscope.functions.columns import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(28,2)"

_DECIMAL_PATTERN = r"\A[+-]?\d++(?:\.\d++)?\z"


def parse_money(text: ColumnOrName) -> Column:
    """Parse '$ 12,345.5' as 12345.50, rounding half up to cents; null if invalid or too large."""
    cleaned = translate(text, "$, ", "")
    return when(cleaned.rlike(_DECIMAL_PATTERN), cleaned.try_cast("decimal(18,2)"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse the integer part of a plain decimal string; null if invalid or it overflows 64 bits."""
    text = as_column(text)
    return when(
        text.rlike(_DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast("long")
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts exactly, returning 0 if all are null."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)
