"""Tests for the column functions, covering edge cases in manually entered and CRM data."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, posexplode

from funnelscope.functions import (
    categories,
    cells,
    labels,
    numbers,
    payloads,
    text,
    times,
)
from funnelscope.functions.columns import constant, deduplicate_column_names
from funnelscope.settings import DEFAULT_RULES, BusinessRules
from tests.support import field


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that evaluates a column function on values of a given Spark type."""

    def evaluate(function, values, data_type="string"):
        df = spark.range(1).select(
            posexplode(constant(list(values), f"array<{data_type}>"))
        )
        return [
            row[1] for row in sorted(df.select("pos", function(col("col"))).collect())
        ]

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    def assert_cases(function, cases, data_type="string"):
        assert dict(zip(cases, apply(function, cases, data_type))) == cases

    return assert_cases


def test_normalize_text_ignores_case_accents_and_whitespace(check):
    cases = {
        "  René   QUIÑONES ": "rene quinones",
        "René \tPaz\n": "rene paz",
        "İ ǟ": "i a",
        "Йод ✅️": "йод ✅️",
        " 　": "",
        "Ab " * 20_000: ("ab " * 20_000).strip(),
        None: "",
    }
    check(text.normalize_text, cases)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.text("aZñÉǟß \t ́̃й🔥.", max_size=8), min_size=40, max_size=40))
def test_normalization_matches_python_implementation_and_is_idempotent(apply, values):
    normalized = apply(text.normalize_text, values)
    assert normalized == [text.normalize_str(value) for value in values]
    assert apply(text.normalize_text, normalized) == normalized
    assert apply(text.search_key, values) == [
        text.search_key_str(value) for value in values
    ]


def test_is_blank_trim_slugify_and_split(check):
    check(text.is_blank, {None: True, "": True, "  \n": True, " x": False})
    check(text.trim_whitespace, {"  a  b\t": "a  b", " ": "", None: None})
    check(text.slugify, {" René  Paz (2) ": "rene_paz_2", "../": ""})
    check(text.split_normalized_values, {"A | á |   | B|C": ["a", "b|c"], None: None})


def test_parse_timestamp(check):
    valid = {
        "1/9/2026": datetime(2026, 9, 1),
        " 01/09/2026 9:05 ": datetime(2026, 9, 1, 9, 5),
        "29/2/2028 23:59:59": datetime(2028, 2, 29, 23, 59, 59),
        "2026-3-8 2:30:0": datetime(2026, 3, 8, 2, 30),
    }
    invalid = [
        "31/02/2026",
        "01/09/26",
        "46266",
        "2026-09-01 9:05",
        "1/9/2026  9:05",
        "2026",
    ]
    invalid += [
        "1/9/2026 24:00",
        "1/9/2026 1:1:60",
        "1/1/0000",
        "2026-09-01T09:05:00",
        "",
        None,
    ]
    check(times.parse_timestamp, valid | dict.fromkeys(invalid))


def test_excel_serial_dates_round_to_nearest_second(check):
    cases = {
        "46266": datetime(2026, 9, 1),
        "46266.999999": datetime(2026, 9, 2),
        "1": datetime(1899, 12, 31),
    }
    check(
        times.serial_to_timestamp,
        cases | dict.fromkeys(["0.99", "2958466", "1e300", "NaN", "x"]),
    )


def test_only_numeric_cells_parse_as_serial_dates_or_drop_trailing_zeros(apply):
    values = [
        {"kind": kind, "text": "46266.0"} for kind in ("number", "text", None)
    ] + [None]
    cell_schema = "struct<kind:string,text:string>"
    assert apply(cells.cell_time, values, cell_schema) == [
        datetime(2026, 9, 1),
        None,
        None,
        None,
    ]
    assert apply(cells.cell_key, values, cell_schema) == [
        "46266",
        "46266.0",
        "46266.0",
        "",
    ]


def test_local_time_and_labels_ignore_daylight_saving(check):
    new_york_dst_gap_epoch = 1772958600
    cases = {
        new_york_dst_gap_epoch: datetime(2026, 3, 8, 2, 30),
        -1: datetime(1969, 12, 31, 17, 59, 59),
        2**62: None,
    }
    check(times.epoch_to_local_time, cases, "long")
    check(
        times.format_datetime,
        {"2026-03-08T02:30:59": "08/03/2026 02:30"},
        "timestamp_ntz",
    )
    check(
        lambda time: times.time_bucket_start(time, 3_600),
        {"2026-03-08T02:30:59": datetime(2026, 3, 8, 2)},
        "timestamp_ntz",
    )
    check(times.end_of_day, {"2026-03-08": datetime(2026, 3, 8, 23, 59, 59)}, "date")


def test_days_round_half_to_even(check):
    start = times.timestamp_literal(datetime(2026, 3, 8))
    check(
        lambda seconds: times.days_between(start, times.add_seconds(start, seconds)),
        {432: 0.0, 1296: 0.02, 2160: 0.02, 86_400: 1.0, -18_144: -0.21},
        "long",
    )
    check(
        times.format_duration,
        {12.4: "12 d 10 h", 0.99: "1 d 0 h", -0.21: "-1 d 19 h"},
        "double",
    )


def test_parse_money_and_integer(check):
    amounts = {
        "$ 12,345.5": Decimal("12345.50"),
        "-1.005": Decimal("-1.01"),
        "+7": Decimal(7),
    }
    check(
        numbers.parse_money,
        amounts | dict.fromkeys(["pendiente", "1e3", ".5", "9" * 17, "", None]),
    )
    ids = {"12.9": 12, "-3": -3, "9223372036854775807": 2**63 - 1}
    check(
        numbers.parse_integer,
        ids | dict.fromkeys(["9223372036854775808", "1 2", "1\n", ""]),
    )


def test_extract_stage_ids(apply):
    cases = {
        '[{"lead_status":{"id":7,"pipeline_id":8}}]': (7, 8),
        '{"lead_status":{"id":7,"pipeline_id":8}}': (7, 8),
        '[ {"lead_status": {"pipeline_id": 8, "id": 0}}, 5 ]': (0, 8),
        '[{"lead_status":{"id":7}}]': (7, None),
        '[{"lead_status":{"id":"7","pipeline_id":8.0}}]': (None, None),
        '[{"lead_status":{"id":99999999999999999999,"pipeline_id":8}}]': (None, 8),
    }
    # Synthetic payloads that are deliberately malformed.
    malformed = [
        '[{"lead_status":{"id":7,"pipeline_id":8}}',
        '{"lead_status":{"id":7}} x',
        "[]",
        None,
    ]
    cases |= dict.fromkeys(
        [*malformed, '[null,{"lead_status":{"id":7}}]'], (None, None)
    )
    decoded = [
        tuple(ids or (None, None)) for ids in apply(payloads.extract_stage_ids, cases)
    ]
    assert dict(zip(cases, decoded)) == cases


def test_extract_tag_names(check):
    cases = {
        r'[null,{"tag":{}},{"tag":{"name":""}},{"tag":{"name":"ñ"}},3]': ["ñ"],
        '{"tag":{"name":"not in a list"}}': [],
        '[{"tag":{"name":"cut"}}': [],
        None: [],
    }
    check(payloads.extract_tag_names, cases)


def test_format_custom_field(apply):
    cases = [
        (
            field("x", '"A"', '""', "null", None, '"A"', "[1]", "{}", "junk", '"open'),
            "A | A",
        ),
        (
            field("x", "true", " false\n", r'"say \"é\""', '" "'),
            'Si | No | say "é" |  ',
        ),
        (field("x", "12.50", "1e3", "007"), "12.50 | 1e3"),
        (
            field("x", "1788238800", '"1788238800"', kind="date"),
            "2026-08-31 | 1788238800",
        ),
        (field("x", "-1", kind="birthday"), "1969-12-31"),
        (field("x", "1788238800", kind="date_time"), "2026-08-31 23:00:00"),
        (field("x", '"' + r"a\n" * 20_000 + '"'), "a\n" * 20_000),
        (field("x"), ""),
    ]
    field_schema = "struct<field_type:string,field_values:array<string>>"
    assert apply(
        payloads.format_custom_field, [value for value, _ in cases], field_schema
    ) == [expected for _, expected in cases]


def test_stage_categories_match_in_spark_and_python(check):
    cases = {
        " Documentación ": "DOCUMENTACION",
        "Oferta en  Espera": "OFERTA EN ESPERA",
        "Oferta 120": "BIMESTRE",
        "Contactado": "SIN CAPACIDAD",
        None: "SIN CAPACIDAD",
    }
    check(lambda stage: categories.stage_category(stage, DEFAULT_RULES), cases)
    assert {
        stage: categories.classify_stage_name(stage, DEFAULT_RULES) for stage in cases
    } == cases


def test_loss_reason_only_reclassifies_lost_leads(check):
    def make_classifier(category, rules=DEFAULT_RULES):
        return lambda reason: categories.lead_category(lit(category), reason, rules)

    lost = "LEAD PERDIDO"
    check(
        make_classifier(lost),
        {"Tasa | Sin nómina/No  vigente": "SIN CAPACIDAD", "Tasa": lost, None: lost},
    )
    check(make_classifier("OFERTA"), {"Ley 97": "OFERTA"})
    custom_rules = BusinessRules(no_capacity_reasons=("Edad (máx.)",))
    check(
        make_classifier(lost, custom_rules),
        {"edad (max.)": "SIN CAPACIDAD", "Ley 97": lost},
    )


def test_label_formatting(check):
    check(
        lambda funnel: labels.stage_label(funnel, lit("s")),
        {"F": "F: s", " ": "s", None: "s"},
    )
    check(lambda stage: labels.stage_label(lit("F"), stage), {None: None})
    check(labels.day_folder, {"2026-09-03": "septiembre/03"}, "date")
    check(
        lambda day: labels.report_title(day, "sin convenio"),
        {
            str(
                date(2027, 1, 3)
            ): "ENERO 2027 — REPORTE GENERAL DE EFECTIVIDAD — SIN CONVENIO"
            " — corte 03/01/2027"
        },
        "date",
    )


def test_deduplicate_column_names():
    assert deduplicate_column_names(["a", "A", "a (2)", "b"]) == [
        "a",
        "A (2)",
        "a (2) (2)",
        "b",
    ]
