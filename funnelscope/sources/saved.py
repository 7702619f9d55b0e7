"""Readers for history files and advisor reports saved as workbooks, in legacy or current layouts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    get,
    initcap,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    size,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from funnelscope.functions.categories import lead_category, stage_category
from funnelscope.functions.cells import cell_at, cell_text, cell_time
from funnelscope.functions.columns import constant
from funnelscope.functions.numbers import parse_money, parse_integer
from funnelscope.functions.text import null_if_empty, trim_whitespace
from funnelscope.functions.times import as_date
from funnelscope.operators.sheets import join_sheets, row_blocks
from funnelscope.settings import WON, BusinessRules

# Sheet names in the saved workbooks, and the fixed part of an advisor report's file name.
HISTORY_SHEET = "HISTORIAL"
STATE_SHEET = "Estado actual"
SUMMARY_SHEET = "Resumen"
REPORT_FILE_STEM = "reporte_individual_"

# Known header aliases for each column of a history file.
HISTORY_HEADERS = {
    "lead_id": ("LEAD", "LEAD ID", "LEAD_ID"),
    "created_ts": ("CREACION", "FECHA CREACION DE LEAD", "creacion_de_lead"),
    "prev_stage": ("ETAPA ANTERIOR", "ETAPA_ANTERIOR"),
    "stage": ("ETAPA NUEVA", "ETAPA_NUEVA"),
    "event_ts": ("FECHA EVENTO", "FECHA"),
    "funnel": ("EMBUDO",),
    "tags_text": ("ETIQUETAS",),
    "mailbox": ("BUZON",),
    "business_status": ("ESTATUS DE NEGOCIO",),
    "ruling_date": ("FECHA DICTAMEN",),
    "amount": ("MONTO OTORGADO",),
    "loss_reason": ("MOTIVO LEAD PERDIDO",),
}

REQUIRED_HISTORY_COLUMNS = (
    "lead_id",
    "prev_stage",
    "stage",
    "event_ts",
    "business_status",
    "ruling_date",
)

# Known header aliases for each column of an advisor's state sheet.
STATE_HEADERS = {
    "lead_id": ("LEAD", "LEAD_ID"),
    "created_ts": ("CREACION", "creacion_de_lead"),
    "funnel": ("EMBUDO", "EMBUDO_ACTUAL"),
    "stage": ("ETAPA ACTUAL", "ETAPA_ACTUAL"),
    "business_status": ("ESTATUS DE NEGOCIO",),
    "ruling_date": ("FECHA DICTAMEN",),
    "won": ("GANADO",),
    "amount": ("MONTO OTORGADO",),
    "loss_reason": ("MOTIVO LEAD PERDIDO",),
    "last_ts": ("FECHA ULTIMO MOVIMIENTO", "FECHA_ULTIMO_MOVIMIENTO"),
    "idle_label": ("TIEMPO TRANSCURRIDO", "TIEMPO_TRANSCURRIDO"),
    "movements": ("TOTAL MOVIMIENTOS", "TOTAL_MOVIMIENTOS"),
    "route": ("RUTA LEAD", "RUTA"),
    "mailbox": ("BUZON",),
    "origin": ("ORIGEN",),
    "first_won_ts": ("FECHA OTORGADO", "FECHA_OTORGADO"),
}

Headers = Mapping[str, Sequence[str]]


def _header_row_agg(sheet: str) -> Column:
    """Build an aggregate expression that returns the text values of the sheet's header row."""
    return F.max(
        when((col("sheet") == sheet) & (col("row_no") == 1), col("cells.text"))
    )


def _resolve_header_positions(headers: Headers) -> Column:
    """Return the position of each column's leftmost alias in ``header``, or null if absent."""

    def first_position(aliases: Column) -> Column:
        positions = transform(
            aliases, lambda name: array_position("header", name).cast("int")
        )
        return array_min(array_remove(positions, 0))

    return transform(
        constant(list(headers.values()), "array<array<string>>"), first_position
    )


def _column_position(column: str, headers: Headers) -> Column:
    return get("places", list(headers).index(column))


def _typed_columns(headers: Headers) -> list[Column]:
    def parse_cell(column: str, cell: Column) -> Column:
        if column in ("lead_id", "movements"):
            return parse_integer(trim_whitespace(cell["text"]))
        if column == "amount":
            return parse_money(cell["text"])
        if column == "ruling_date":
            return as_date(cell_time(cell))
        return cell_time(cell) if column.endswith("_ts") else cell_text(cell)

    return [
        parse_cell(column, cell_at(_column_position(column, headers))).alias(column)
        for column in headers
    ]


def _get_data_rows(saved_sheets: DataFrame, sheet: str, files: DataFrame) -> DataFrame:
    return join_sheets(
        saved_sheets.where((col("sheet") == sheet) & (col("row_no") > 1)), files
    )


def list_history_files(saved_sheets: DataFrame) -> DataFrame:
    """Return one row per history file, listing any absent required columns in ``missing``."""
    files = (
        saved_sheets.where(col("sheet") == HISTORY_SHEET)
        .groupBy("file_id")
        .agg(
            min_by("folder", "row_no").alias("folder"),
            F.min("file_name").alias("file_name"),
            _header_row_agg(HISTORY_SHEET).alias("header"),
            row_blocks(),
        )
    )
    missing_columns = (
        when(_column_position(column, HISTORY_HEADERS).isNull(), column)
        for column in REQUIRED_HISTORY_COLUMNS
    )
    resolved_df = files.withColumn(
        "places", _resolve_header_positions(HISTORY_HEADERS)
    ).drop("header")
    return resolved_df.withColumn("missing", array_compact(array(*missing_columns)))


def get_rejected_histories(files: DataFrame) -> DataFrame:
    return files.where(size("missing") > 0).select(
        "file_id", "folder", "file_name", "missing"
    )


def load_histories(saved_sheets: DataFrame, files: DataFrame) -> DataFrame:
    """Load the valid history ``files`` into a common schema. Unparseable cells become null."""
    valid_files = files.where(size("missing") == 0).select(
        "file_id", "blocks", "places"
    )
    rows = _get_data_rows(saved_sheets, HISTORY_SHEET, valid_files)
    return rows.select("file_id", "row_no", *_typed_columns(HISTORY_HEADERS))


def list_report_files(saved_sheets: DataFrame) -> DataFrame:
    """Return one row per advisor report in a package, with its ``advisor`` and ``has_state``.

    File names must start with their folder name, which excludes lock files and copies.
    The advisor name is read from the summary sheet, falling back to the file name.
    """
    prefix = concat(substring_index("folder", "/", -1), lit(REPORT_FILE_STEM))
    file_name = col("file_name")
    is_name_row = (col("sheet") == SUMMARY_SHEET) & (col("row_no") == 2)
    files = (
        saved_sheets.where(file_name.startswith(prefix) & file_name.endswith(".xlsx"))
        .groupBy("file_id")
        .agg(
            F.min("folder").alias("folder"),
            F.min("file_name").alias("file_name"),
            F.max(when(is_name_row, get("cells.text", 1))).alias("advisor"),
            bool_or(col("sheet") == STATE_SHEET).alias("has_state"),
            _header_row_agg(STATE_SHEET).alias("header"),
            row_blocks(),
        )
    )
    file_slug = substr(regexp_replace(file_name, r"\.xlsx$", ""), length(prefix) + 1)
    fallback_name = initcap(translate(file_slug, "_", " "))
    advisor = coalesce(null_if_empty(trim_whitespace("advisor")), fallback_name)
    return files.withColumns(
        {"advisor": advisor, "places": _resolve_header_positions(STATE_HEADERS)}
    ).drop("header")


def parse_package_day(folder: str = "folder") -> Column:
    """Parse the date from a package path ``.../<yyyy-mm-dd>/<section>/<prefix>``; null if none."""
    day = regexp_extract(folder, r"(?:\A|/)(\d{4}-\d\d-\d\d)/[^/]*/[^/]*\z", 1)
    return day.try_cast("date")


def get_skipped_reports(files: DataFrame) -> DataFrame:
    return files.where(~col("has_state")).select("file_id", "folder", "file_name")


def load_states(
    saved_sheets: DataFrame, files: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Load the state rows of the report ``files`` and reclassify them using the current rules.

    ``won`` uses the saved flag, or is derived from the category in layouts without one.
    ``has_lead`` is true when the lead cell is non-empty, even if it cannot be parsed.
    """
    layout = files.select("file_id", "blocks", "places", "folder", "advisor")
    rows = _get_data_rows(saved_sheets, STATE_SHEET, layout).select(
        "file_id",
        "row_no",
        "folder",
        "advisor",
        _column_position("won", STATE_HEADERS).isNotNull().alias("has_flag"),
        cell_text(cell_at(_column_position("lead_id", STATE_HEADERS)))
        .isNotNull()
        .alias("has_lead"),
        *_typed_columns(STATE_HEADERS),
    )
    is_marked_won = col("won").eqNullSafe("TRUE")
    won = when(col("has_flag"), is_marked_won).otherwise(col("category") == WON)
    return (
        rows.withColumn("stage_category", stage_category("stage", rules))
        .withColumn("category", lead_category("stage_category", "loss_reason", rules))
        .withColumn("won", won)
        .drop("has_flag", "stage_category")
    )
