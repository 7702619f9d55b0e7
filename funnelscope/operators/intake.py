"""Build the cohort, the leads covered by a period's reports, from manual intake sheets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from funnelscope.functions.cells import cell_at, cell_key, cell_text, cell_time
from funnelscope.functions.columns import (
    constant,
    constant_map,
    with_columns_no_pushdown,
)
from funnelscope.functions.numbers import parse_integer
from funnelscope.functions.text import normalize_text, normalize_str
from funnelscope.functions.times import as_date, in_period
from funnelscope.operators.ordered import first_per_key
from funnelscope.operators.sheets import data_rows, describe_sheets, row_block
from funnelscope.settings import Period, SourceRules

COHORT_COLUMNS = ("lead_id", "intake_ts", "origin", "source_no")

_SOURCE_TYPE = """struct<
    source_no:int, kept_statuses:array<string>, excluded_leads:array<string>,
    required:array<struct<name:string,key:string>>, outputs:array<string>, roles:array<string>>"""

# Fields naming the columns used by the filters, in the order of a source's ``roles``.
_HEADER_FIELDS = (
    "status_header",
    "lead_header",
    "date_header",
    "fallback_header",
    "intake_header",
)


def _source_rules(sources: Sequence[SourceRules]) -> Column:
    """Look up the rules for the row's ``origin``, with normalized names; null if it is unknown."""

    def normalize_headers(headers: Sequence[str | None]) -> list[str | None]:
        return [None if header is None else normalize_str(header) for header in headers]

    rules_by_origin = {
        source.origin: {
            "source_no": source.source_no,
            "kept_statuses": [normalize_str(status) for status in source.kept_statuses],
            "excluded_leads": source.excluded_leads,
            "required": [
                {"name": name, "key": normalize_str(name)}
                for name in source.required_headers
            ],
            "outputs": normalize_headers(source.output_headers),
            "roles": normalize_headers(
                [getattr(source, field) for field in _HEADER_FIELDS]
            ),
        }
        for source in sources
    }
    return constant_map(rules_by_origin, "string", _SOURCE_TYPE)[col("origin")]


def _header_position(key: Column) -> Column:
    """Return the 1-based position of the first normalized header equal to ``key``; 0 if absent."""
    return array_position("header_keys", key).cast("int")


def validate_sheets(sheet_rows: DataFrame, sources: Sequence[SourceRules]) -> DataFrame:
    """Return each sheet with its ``verdict`` and its ``first_missing`` required column, if any."""
    source = _source_rules(sources)
    missing_columns = F.filter(
        source["required"], lambda column: _header_position(column["key"]) == 0
    )
    validation_status = (
        when(source.isNull(), "unknown_origin")
        .when(col("header_row_no").isNull(), "empty")
        .when(col("first_missing").isNotNull(), "missing_column")
        .otherwise("ok")
    )
    sheets = with_columns_no_pushdown(
        describe_sheets(sheet_rows),
        {"header_keys": transform("headers", normalize_text)},
    )
    return sheets.withColumn(
        "first_missing", get(missing_columns, 0)["name"]
    ).withColumn("verdict", validation_status)


def get_rejected_sheets(sheets: DataFrame) -> DataFrame:
    """Return the sheets that failed validation, with the reason."""
    return sheets.where("verdict != 'ok'").select(
        "file_id", "origin", "verdict", "first_missing", "data_rows"
    )


def parse_intake_rows(
    sheet_rows: DataFrame,
    sheets: DataFrame,
    sources: Sequence[SourceRules],
    period: Period,
    extra_cells: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the data rows of the valid ``sheets`` and assign each an ``outcome``.

    The outcome is the first filter that rejects the row (status, lead, undated, outside), or
    ``kept``. ``cell_texts`` holds the cells under the source's output headers.

    Args:
        sheets: The output of :func:`validate_sheets`.
        extra_cells: Additional cells to return as text, as ``{column: header}``.
    """
    extra_cells = extra_cells or {}
    source = _source_rules(sources)
    extra_keys = constant(
        [normalize_str(header) for header in extra_cells.values()], "array<string>"
    )
    layout = sheets.where("verdict = 'ok'").select(
        "file_id",
        "origin",
        "header_row_no",
        "blocks",
        transform(source["roles"], _header_position).alias("role_columns"),
        transform(source["outputs"], _header_position).alias("output_columns"),
        transform(extra_keys, _header_position).alias("extra_columns"),
    )
    status_pos, lead_pos, main_date_pos, fallback_date_pos, intake_date_pos = (
        get("role_columns", index) for index in range(len(_HEADER_FIELDS))
    )
    parsed_rows = with_columns_no_pushdown(
        data_rows(sheet_rows, layout),
        {
            "status": normalize_text(cell_at(status_pos)["text"]),
            "lead_key": cell_key(cell_at(lead_pos)),
            "main_ts": cell_time(cell_at(main_date_pos)),
            "fallback_ts": cell_time(cell_at(fallback_date_pos)),
        },
    )
    # The intake date is usually the main or fallback date, so reuse the parsed timestamp.
    intake_ts = (
        when(intake_date_pos == main_date_pos, col("main_ts"))
        .when(intake_date_pos == fallback_date_pos, col("fallback_ts"))
        .otherwise(cell_time(cell_at(intake_date_pos)))
    )
    effective_date = as_date(coalesce("main_ts", "fallback_ts"))
    outcome = (
        when(~array_contains(source["kept_statuses"], col("status")), "status")
        .when(array_contains(source["excluded_leads"], col("lead_key")), "lead")
        .when(effective_date.isNull(), "undated")
        .when(in_period(effective_date, period), "kept")
        .otherwise("outside")
    )
    return parsed_rows.select(
        "file_id",
        "row_no",
        "origin",
        source["source_no"].alias("source_no"),
        "lead_key",
        parse_integer("lead_key").alias("lead_id"),
        "status",
        intake_ts.alias("intake_ts"),
        effective_date.alias("effective_date"),
        expr("main_ts IS NULL AND fallback_ts IS NOT NULL").alias("used_fallback"),
        outcome.alias("outcome"),
        transform("output_columns", lambda pos: cell_text(cell_at(pos))).alias(
            "cell_texts"
        ),
        *(
            cell_text(cell_at(get("extra_columns", index))).alias(name)
            for index, name in enumerate(extra_cells)
        ),
    )


def filter_accepted_rows(rows: DataFrame) -> DataFrame:
    """Return the parsed rows that pass every filter."""
    return rows.where("outcome = 'kept'")


def intake_precedence(*tie_breakers: str) -> Column:
    """Return the sort key for a lead's rows: intake time (nulls last), then source priority."""
    return struct(isnull("intake_ts"), "intake_ts", "source_no", *tie_breakers)


def build_cohort(rows: DataFrame) -> DataFrame:
    """Return the earliest accepted intake row for each non-null ``lead_id``."""
    candidates = filter_accepted_rows(rows).where(col("lead_id").isNotNull())
    return first_per_key(
        candidates, ["lead_id"], intake_precedence("file_id", "row_no")
    )


def upsert_cohort(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge the two cohorts and record each lead's ``action``. Ties keep the existing row."""
    merged = (
        existing.select(*COHORT_COLUMNS, lit(False).alias("is_incoming"))
        .union(incoming.select(*COHORT_COLUMNS, lit(True)))
        .groupBy("lead_id")
        .agg(
            F.min(intake_precedence("is_incoming", "origin")).alias("winner"),
            bool_and("is_incoming").alias("is_new"),
        )
    )
    action = when(col("is_new"), "inserted").when(col("winner.is_incoming"), "updated")
    value_columns = (f"winner.{name}" for name in COHORT_COLUMNS[1:])
    return merged.select(
        "lead_id", *value_columns, action.otherwise("kept").alias("action")
    )


def filter_counts(rows: DataFrame, sources: Sequence[SourceRules]) -> DataFrame:
    """Count the rows remaining after each filter per source, with zeros for empty sources."""
    origins = constant([source.origin for source in sources], "array<string>")
    all_sources = rows.sparkSession.range(1).select(explode(origins).alias("origin"))
    outcome = col("outcome")
    passed_lead_filter = ~outcome.isin("status", "lead")
    return (
        rows.select("origin", "outcome", "used_fallback")
        .unionByName(all_sources, allowMissingColumns=True)
        .groupBy("origin")
        .agg(
            count(outcome).alias("rows_read"),
            count_if(outcome != "status").alias("after_status"),
            count_if(passed_lead_filter).alias("after_lead"),
            count_if(outcome == "kept").alias("after_date"),
            count_if(passed_lead_filter & col("used_fallback")).alias("fallback_rows"),
            count_if(outcome == "undated").alias("undated_rows"),
        )
    )


def summarise_date_warnings(rows: DataFrame, examples: int = 10) -> DataFrame:
    """Count rows with a missing or fallback date per sheet and list the first few row numbers."""
    outcome = col("outcome")
    reason = when(outcome == "undated", "undated").when(
        col("used_fallback") & outcome.isin("kept", "outside"), "fallback"
    )

    def take_examples(row_nos: Column) -> Column:
        return F.slice(sort_array(row_nos), 1, examples)

    # Row numbers are collected per block, and only the first blocks can contain the first rows.
    block_window = Window.partitionBy("file_id", "reason").orderBy("block")
    per_block = (
        rows.select("file_id", "origin", "row_no", reason.alias("reason"))
        .where(col("reason").isNotNull())
        .groupBy("file_id", "reason", "origin", row_block().alias("block"))
        .agg(
            count("*").alias("rows"),
            take_examples(collect_list("row_no")).alias("row_nos"),
        )
        .withColumn("block_no", row_number().over(block_window))
    )
    candidate_row_nos = flatten(
        collect_list(when(col("block_no") <= examples, col("row_nos")))
    )
    examples_text = array_join(
        take_examples(candidate_row_nos).cast("array<string>"), ", "
    )
    return per_block.groupBy("file_id", "reason", "origin").agg(
        F.sum("rows").alias("row_count"),
        concat_ws("", examples_text, when(F.sum("rows") > examples, "...")).alias(
            "examples"
        ),
    )
