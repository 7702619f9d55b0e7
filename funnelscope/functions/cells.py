"""Parse untyped spreadsheet cells represented as ``struct<kind, text>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_replace, when

from funnelscope.functions.columns import ColumnOrName, as_column
from funnelscope.functions.text import null_if_empty, trim_whitespace
from funnelscope.functions.times import serial_to_timestamp, parse_timestamp


def cell_at(col_no: ColumnOrName) -> Column:
    """Return the element of ``cells`` at a 1-based index, or null if it is 0 or out of bounds."""
    return get("cells", as_column(col_no) - 1)


def cell_text(cell: Column) -> Column:
    """Return the cell's raw text, or null if the cell is empty."""
    return null_if_empty(cell["text"])


def cell_time(cell: Column) -> Column:
    """Parse a cell as a timestamp. Only numeric cells are date serials; the text '46266' is not."""
    text = cell["text"]
    return when(cell["kind"] == "number", serial_to_timestamp(text)).otherwise(
        parse_timestamp(text)
    )


def cell_key(cell: Column) -> Column:
    """Normalize a cell to a trimmed key. Empty cells become '' and numeric 1.0 becomes '1'."""
    text = trim_whitespace(coalesce(cell["text"], lit("")))
    without_zero_fraction = regexp_replace(text, r"\A([+-]?\d+)\.0+\z", "$1")
    has_fraction = (cell["kind"] == "number") & cell["text"].contains(".")
    return when(has_fraction, without_zero_fraction).otherwise(text)
