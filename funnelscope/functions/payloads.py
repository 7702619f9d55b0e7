"""Parse the JSON payloads in CRM events and cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    floor,
    from_json,
    get_json_object,
    length,
    lit,
    struct,
    substring,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from funnelscope.functions.columns import ColumnOrName, as_column
from funnelscope.functions.text import MULTI_VALUE_SEPARATOR
from funnelscope.functions.times import as_date, epoch_to_local_time

_STAGE_PATTERN = r'\{"lead_status":\{"id":[1-9]\d*+,"pipeline_id":[1-9]\d*+\}\}'
_SIMPLE_STAGE_PAYLOAD_PATTERN = rf"\A(?:\[{_STAGE_PATTERN}\]|{_STAGE_PATTERN})\z"
_SIMPLE_TAG_PAYLOAD_PATTERN = r'\A\[\{"tag":\{"name":"[^"\\\x00-\x1f]++"\}\}\]\z'
_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
_JSON_STRING_PATTERN = r'\A"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})++"\z'


def parse_json_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse one complete JSON value as ``data_type``. Fields that do not match become null.

    Spark's parsers stop after the first value and ignore trailing content. Wrapping the text in
    an outer JSON document turns trailing content into a syntax error.
    """
    wrapped = try_parse_json(concat(lit('[[{"v":'), text, lit("}]]")))
    return try_variant_get(wrapped, "$[0][0].v", data_type)


def extract_stage_ids(payload: ColumnOrName) -> Column:
    """Extract the stage's ``struct<id, pipeline_id>`` from an object or an array's first element.

    Nearly all payloads share one exact format, for which substring extraction is several times
    cheaper than parsing. Other payloads that may contain a stage fall back to the JSON parser.
    """
    payload = as_column(payload)
    stage_id = substring_index(substring_index(payload, ",", 1), ":", -1)
    pipeline_id = substring_index(substring_index(payload, ":", -1), "}", 1)
    fast_path_ids = struct(
        stage_id.try_cast("long").alias("id"),
        pipeline_id.try_cast("long").alias("pipeline_id"),
    )
    stage_json = coalesce(
        get_json_object(payload, "$[0].lead_status"),
        get_json_object(payload, "$.lead_status"),
    )
    # JSON keys may contain escape sequences.
    may_contain_stage = payload.contains("lead_status") | payload.contains("\\")
    should_parse = may_contain_stage & parse_json_strict(payload, "variant").isNotNull()
    return when(payload.rlike(_SIMPLE_STAGE_PAYLOAD_PATTERN), fast_path_ids).when(
        should_parse, from_json(stage_json, "id long, pipeline_id long")
    )


def filter_non_empty(values: ColumnOrName) -> Column:
    """Drop null and empty strings from an array, preserving order. A null array becomes empty."""
    return coalesce(F.filter(values, lambda value: value != ""), array())


def extract_tag_names(payload: ColumnOrName) -> Column:
    """Extract tag names from a tag event payload. A single unescaped name skips JSON parsing."""
    payload = as_column(payload)
    fast_path_name = substring_index(substring_index(payload, '"', -2), '"', 1)
    parsed = parse_json_strict(payload, "array<struct<tag:struct<name:string>>>")[
        "tag"
    ]["name"]
    return (
        when(payload.isNull(), array())
        .when(payload.rlike(_SIMPLE_TAG_PAYLOAD_PATTERN), array(fast_path_name))
        .otherwise(filter_non_empty(parsed))
    )


def _format_json_scalar(scalar: Column, field_type: Column) -> Column:
    """Format a JSON scalar for display. Return null for null, '' and non-scalar values."""
    timestamp = epoch_to_local_time(floor(scalar.try_cast("double")))
    formatted_number = (
        when(field_type.isin("date", "birthday"), as_date(timestamp).cast("string"))
        .when(field_type == "date_time", timestamp.cast("string"))
        .otherwise(scalar)
    )
    decoded_string = when(
        scalar.contains("\\"), get_json_object(scalar, "$")
    ).otherwise(substring(scalar, 2, length(scalar) - 2))
    return (
        when(scalar.rlike(_JSON_STRING_PATTERN), decoded_string)
        .when(scalar.rlike(_JSON_NUMBER_PATTERN), formatted_number)
        .when(scalar == "true", "Si")
        .when(scalar == "false", "No")
    )


def format_custom_field(field: Column) -> Column:
    """Format a custom field's values as one delimited string, or '' if it has none."""
    scalars = transform(
        field["field_values"], lambda value: btrim(value, lit(" \t\r\n"))
    )
    texts = transform(
        scalars, lambda scalar: _format_json_scalar(scalar, field["field_type"])
    )
    return array_join(texts, MULTI_VALUE_SEPARATOR)
