"""Spanish-language labels and titles for the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    dayofmonth,
    element_at,
    format_string,
    lit,
    month,
    upper,
    when,
    year,
)

from funnelscope.functions.columns import ColumnOrName, as_column, constant
from funnelscope.functions.text import is_blank
from funnelscope.functions.times import format_date

# Display labels for totals and missing values.
TOTAL = "TOTAL"
NO_FUNNEL = "(sin embudo)"
NO_STAGE = "(sin etapa)"
NO_PREVIOUS_STAGE = "(sin etapa previa)"
NO_REASON = "(sin motivo)"

REPORT_NAME = "REPORTE GENERAL DE EFECTIVIDAD"

# Month names, January first.
MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)


def fill_null(text: ColumnOrName, placeholder: str) -> Column:
    return coalesce(text, lit(placeholder))


def stage_label(funnel: ColumnOrName, stage: ColumnOrName) -> Column:
    """Format as 'FUNNEL: stage', omitting a blank funnel. Return null if the stage is null."""
    with_funnel = concat(funnel, lit(": "), stage)
    return when(is_blank(funnel), as_column(stage)).otherwise(with_funnel)


def stage_heading(funnel: ColumnOrName, stage: ColumnOrName) -> Column:
    """Format a stage's pivot column header as 'FUNNEL - stage'. The result is never null."""
    return concat_ws(" - ", fill_null(funnel, NO_FUNNEL), fill_null(stage, NO_STAGE))


def _month_name(day: ColumnOrName) -> Column:
    return element_at(constant(MONTHS, "array<string>"), month(day))


def day_folder(day: ColumnOrName) -> Column:
    """Where a day's reports are filed: 'septiembre/03'."""
    return format_string("%s/%02d", _month_name(day), dayofmonth(day))


def report_title(day: ColumnOrName, description: str = "") -> Column:
    """Build the general report title: month, report name, optional description and cutoff date."""
    return concat_ws(
        " — ",
        format_string("%s %d", upper(_month_name(day)), year(day)),
        lit(REPORT_NAME),
        lit(description.strip().upper() or None),
        concat(lit("corte "), format_date(day)),
    )
