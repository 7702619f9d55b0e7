"""Detect sheet headers and attach them to raw sheet rows.

A sheet is never collected into one partition. A single aggregation finds each sheet's header, and
the result is joined back on the sheet and a block of row numbers, so a large sheet is spread over
many tasks. Materialize the headers first: with accurate size statistics, Spark broadcasts them if
they are small enough, and the cells are not shuffled at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    shiftright,
    struct,
    transform,
    when,
)

from funnelscope.functions.cells import cell_at, cell_text, cell_time
from funnelscope.functions.text import normalize_text, is_blank
from funnelscope.functions.times import as_date

# A block is 2 ** 16 consecutive row numbers.
_BLOCK_BITS = 16


def row_block() -> Column:
    return shiftright("row_no", _BLOCK_BITS)


def row_blocks() -> Column:
    """Return an aggregate collecting the blocks a sheet has rows in, for :func:`join_sheets`."""
    return collect_set(row_block()).alias("blocks")


def join_sheets(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Join ``sheets``, which has one row per ``file_id``, onto each sheet's rows."""
    sheet_blocks = sheets.withColumn("block", explode("blocks")).drop("blocks")
    rows_with_block = rows.select(
        "file_id", "row_no", "cells", row_block().alias("block")
    )
    return rows_with_block.join(sheet_blocks, ["file_id", "block"]).drop("block")


def _has_nonempty_cell() -> Column:
    """Return whether the row has a non-empty cell."""
    return array_max("cells.text") != ""


def describe_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per sheet with ``origin``, ``header_row_no``, ``headers`` and ``data_rows``.

    The header is the first non-empty row, with trailing blank cells removed. Both header columns
    are null for an empty sheet.
    """
    nonempty_row_no = when(_has_nonempty_cell(), col("row_no"))
    sheets = sheet_rows.groupBy("file_id").agg(
        min_by("origin", "row_no").alias("origin"),
        F.min(nonempty_row_no).alias("header_row_no"),
        min_by("cells.text", nonempty_row_no).alias("headers"),
        greatest(count(nonempty_row_no) - 1, lit(0)).alias("data_rows"),
        row_blocks(),
    )
    nonblank_positions = transform(
        "headers", lambda text, index: when(~is_blank(text), index + 1)
    )
    width = coalesce(array_max(nonblank_positions), lit(0))
    headers = transform(
        F.slice("headers", 1, width), lambda text: coalesce(text, lit(""))
    )
    return sheets.withColumn("headers", headers)


def data_rows(sheet_rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the non-empty rows below each sheet's header, with the columns of ``sheets``."""
    rows = join_sheets(sheet_rows.where(_has_nonempty_cell()), sheets)
    return rows.where(col("row_no") > col("header_row_no"))


def get_empty_sheets(sheets: DataFrame) -> DataFrame:
    return sheets.where(col("header_row_no").isNull()).select("file_id", "origin")


def explode_cells(
    sheet_rows: DataFrame,
    sheets: DataFrame,
    header_filter: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return one row per data row and header column; empty cells have null ``kind`` and ``text``.

    Args:
        header_filter: A predicate on the header that selects columns. Evaluated once per sheet.
    """
    columns = transform(
        "headers",
        lambda text, index: struct((index + 1).alias("col_no"), text.alias("header")),
    )
    if header_filter:
        columns = F.filter(columns, lambda column: header_filter(column["header"]))
    layout = sheets.select(
        "file_id", "header_row_no", "blocks", columns.alias("columns")
    )
    cell = cell_at("col_no")
    text = cell_text(cell)
    return (
        data_rows(sheet_rows, layout)
        .select("file_id", "row_no", "cells", inline("columns"))
        .withColumns({"kind": when(text.isNotNull(), cell["kind"]), "text": text})
        .drop("cells")
    )


def parse_date_cells(
    sheet_rows: DataFrame, sheets: DataFrame, header_prefix: str = "fecha"
) -> DataFrame:
    """Parse each non-empty cell of the date columns to a timestamp and date; null if invalid."""
    cells = explode_cells(
        sheet_rows,
        sheets,
        lambda header: normalize_text(header).startswith(header_prefix),
    )
    return (
        cells.where(col("text").isNotNull())
        .select(
            "file_id",
            "row_no",
            "col_no",
            cell_time(struct("kind", "text")).alias("cell_ts"),
        )
        .withColumn("cell_date", as_date("cell_ts"))
    )
