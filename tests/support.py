"""Test data builders and assertion helpers. All names and ids in the tests are fictitious."""

from __future__ import annotations

import io
import json
import re
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone
from itertools import count
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from funnelscope.operators.ordered import MAX_GROUP_ROWS_SETTING
from funnelscope.operators.skew import MAX_BROADCAST_KEYS_SETTING
from funnelscope.queries.sql import build_statement
from funnelscope.settings import (
    DEFAULT_RULES,
    UTC_OFFSET,
    BusinessRules,
    Period,
    SourceRules,
)
from funnelscope.sources.schemas import TABLE_SCHEMAS
from funnelscope.sources.warehouse import Warehouse

PERIOD = Period(date(2026, 9, 1), date(2026, 9, 29))
AS_OF = datetime(2026, 10, 10)

ANA = "ANA SOL"
JULIANA = "JULIANA SOL"
RENE = "RENÉ NÚÑEZ"
OLGA = "OLGA PAZ"

# (funnel id, status id) of the stages in FUNNELS.
NEW, OFFER, DOCUMENTS, CAPTURED, WON, LOST, LATER = (
    (10, status) for status in range(1, 8)
)
CLOSING_OFFER = (20, 21)


def _make_funnel(funnel_id: int, name: str, stages: dict[int, str]) -> dict[str, Any]:
    statuses = [
        {"status_id": status, "stage_name": stage, "sort_no": status}
        for status, stage in stages.items()
    ]
    return {
        "pipeline_id": funnel_id,
        "catalog_no": funnel_id,
        "funnel_name": name,
        "statuses": statuses,
    }


_OPEN_STAGES = {1: "Nuevo", 2: "Oferta", 3: "Documentación", 4: "CAPTURADO"}
_CLOSED_STAGES = {
    5: "Otorgado",
    6: "Lead perdido",
    7: "ENERO 2027",
    142: "Leads ganados",
}
FUNNELS = [
    _make_funnel(10, "Comercial", _OPEN_STAGES | _CLOSED_STAGES),
    _make_funnel(20, "Cierre", {21: "oferta", 142: "Archivado"}),
]

DESK = SourceRules(
    origin="DESK",
    source_no=1,
    sheet="Sheet1",
    status_header="Estatus",
    kept_statuses=("Nuevo",),
    lead_header="Lead",
    date_header="Fecha",
    intake_header="Fecha",
    output_headers=("Lead", "$0.30"),
    excluded_leads=("1",),
)
BOT = SourceRules(
    origin="BOT",
    source_no=2,
    sheet="Hoja1",
    status_header="Estatus",
    kept_statuses=("Nuevo",),
    lead_header="Lead",
    date_header="Asignado",
    fallback_header="Fecha",
    intake_header="Fecha",
    output_headers=("Lead",),
)
DESK_HEADER = ["Lead", "Estatus", "Fecha", "$0.30"]
BOT_HEADER = ["Lead", "Estatus", "Fecha", "Asignado"]

_DEFAULT_TABLES = {
    "crm_funnels": FUNNELS,
    "funnel_aliases": [{"alias_no": 1, "funnel_alias": "VENTAS", "pipeline_id": 10}],
    "crm_users": [
        {"user_id": 1, "user_name": "Olga"},
        {"user_id": 2, "user_name": "SOL"},
        {"user_id": 3, "user_name": " "},
    ],
    "advisors": [
        {"advisor": name, "advisor_no": number}
        for number, name in enumerate((ANA, JULIANA, RENE, OLGA), 1)
    ],
    "business_statuses": [
        {"status_no": 1, "business_status": "Préstamo"},
        {"status_no": 2, "business_status": "Traspaso"},
    ],
    "intake_sources": [vars(DESK), vars(BOT)],
}

_feed_numbers = count(1)


def local_datetime(text: str) -> datetime:
    """Parse a string such as '09-03 10:00' as a local datetime in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def epoch_seconds(text: str | None) -> int:
    return (
        int(local_datetime(text).replace(tzinfo=timezone(UTC_OFFSET)).timestamp())
        if text
        else 0
    )


def stage_payload(stage: tuple[int | None, int] | None) -> str:
    items = (
        [{"lead_status": {"id": stage[1], "pipeline_id": stage[0]}}] if stage else []
    )
    return json.dumps(items, separators=(",", ":"))


def make_event(
    kind: str | None, lead: int | None, time: str | None, before="[]", after="[]"
) -> dict:
    feed_no = next(_feed_numbers)
    return {
        "event_id": f"e{feed_no}",
        "feed_no": feed_no,
        "event_type": kind,
        "entity_id": lead,
        "created_at": epoch_seconds(time),
        "value_before": before,
        "value_after": after,
    }


def lead_added_event(lead: int, time: str, stage) -> dict:
    return make_event("lead_added", lead, time, after=stage_payload(stage))


def stage_change_event(
    lead: int | None, time: str | None, from_stage, to_stage
) -> dict:
    return make_event(
        "lead_status_changed",
        lead,
        time,
        stage_payload(from_stage),
        stage_payload(to_stage),
    )


def tagged(lead: int, time: str, *tags: str) -> dict:
    payload = json.dumps([{"tag": {"name": tag}} for tag in tags])
    return make_event("entity_tag_added", lead, time, after=payload)


def field(name: str | None, *values: str | None, kind: str = "text") -> dict:
    return {"field_name": name, "field_type": kind, "field_values": list(values)}


def make_lead_snapshot(
    lead: int,
    *tags: str | None,
    created: str | None = "09-01 08:00",
    fetched: str = "10-09 00:00",
    stage=NEW,
    user: int | None = None,
    status: str | None = "Préstamo",
    ruling: str | None = "10/09/2026",
    amount: str | None = None,
    reason: str | None = None,
    fields: Sequence[dict] = (),
) -> dict:
    values = {
        "ESTATUS DE NEGOCIO": status,
        "FECHA DICTAMEN": ruling,
        "MONTO OTORGADO": amount,
        "MOTIVO LEAD PERDIDO": reason,
    }
    base_fields = [
        field(name, json.dumps(value))
        for name, value in values.items()
        if value is not None
    ]
    return {
        "lead_id": lead,
        "fetched_at": local_datetime(fetched),
        "created_at": epoch_seconds(created),
        "responsible_user_id": user,
        "pipeline_id": stage[0],
        "status_id": stage[1],
        "custom_fields_values": [*base_fields, *fields],
        "tags": list(tags),
    }


def make_cell(value: Any) -> dict | None:
    kind = "text" if isinstance(value, str) else "number"
    return None if value is None else {"kind": kind, "text": str(value)}


def sheet(
    file_id: int, origin: str, *rows: Sequence[Any], **columns: Any
) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "origin": origin,
            "row_no": row_no,
            "cells": list(map(make_cell, row)),
            **columns,
        }
        for row_no, row in enumerate(rows, 1)
    ]


def make_intake_rows(*leads: int) -> list[dict]:
    """Build an intake sheet with a header and one valid row per lead."""
    return sheet(
        1, "DESK", DESK_HEADER, *([lead, "Nuevo", "2/9/2026"] for lead in leads)
    )


def make_api_page(
    page_id: int,
    entity: str,
    items: list | str,
    status: int | None = 200,
    fetched="10-12",
) -> dict:
    body = (
        items
        if isinstance(items, str)
        else json.dumps({"_embedded": {entity: items}}, indent=1)
    )
    return {
        "page_id": page_id,
        "fetched_at": local_datetime(fetched),
        "entity": entity,
        "http_status": status,
        "body": body,
    }


def event_item(event: dict, **changes: Any) -> dict:
    """Convert a feed event to its API representation, overriding fields with ``changes``."""
    return {
        "id": event["event_id"],
        "type": event["event_type"],
        "entity_id": event["entity_id"],
        "created_at": event["created_at"],
        "value_before": json.loads(event["value_before"]),
        "value_after": json.loads(event["value_after"]),
        **changes,
    }


def lead_item(
    lead: int, created: str | None = "09-01 08:00", stage=NEW, **extra_fields: Any
) -> dict:
    stage_ids = {"pipeline_id": stage[0], "status_id": stage[1]}
    return {
        "id": lead,
        "created_at": epoch_seconds(created),
        **stage_ids,
        **extra_fields,
    }


def funnel_items(overrides: dict[tuple[int, int], str | None]) -> list[dict]:
    """Return ``FUNNELS`` as API items. Each override renames, adds or (if None) removes a stage."""
    items = []
    for funnel in FUNNELS:
        funnel_id = funnel["pipeline_id"]
        names = {
            status["status_id"]: status["stage_name"] for status in funnel["statuses"]
        }
        names |= {
            status: name
            for (pipeline_id, status), name in overrides.items()
            if pipeline_id == funnel_id
        }
        statuses = [
            {"id": n, "name": name, "sort": n} for n, name in names.items() if name
        ]
        items.append(
            {
                "id": funnel_id,
                "name": funnel["funnel_name"],
                "_embedded": {"statuses": statuses},
            }
        )
    return items


def make_workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an .xlsx archive from each sheet's row XML and the shared strings XML."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    entries = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    rels = "".join(
        f'<Relationship Id="r{n}" Target="/xl/s{n}.xml"/>' for n in range(len(sheets))
    )
    rels += '<Relationship Id="text" Type="x/sharedStrings" Target="strings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml", f'<w {xmlns} xmlns:r="r"><sheets>{entries}</sheets></w>'
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels}</Relationships>"
        )
        archive.writestr("xl/strings.xml", f"<sst {xmlns}>{shared_strings}</sst>")
        for index, rows in enumerate(sheets.values()):
            archive.writestr(
                f"xl/s{index}.xml", f"<w {xmlns}><sheetData>{rows}</sheetData></w>"
            )
    return buffer.getvalue()


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(DataType.fromDDL(TABLE_SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def warehouse(
    spark: SparkSession,
    folder: Path,
    rules: BusinessRules = DEFAULT_RULES,
    **tables: Iterable[dict],
) -> Warehouse:
    """Write a test warehouse. Omitted tables fall back to ``_DEFAULT_TABLES`` or are empty."""
    folder = folder / "data"
    folder.mkdir(parents=True)
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, _DEFAULT_TABLES.get(name, []))
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return Warehouse(spark, str(folder), rules)


@contextmanager
def override_row_limits(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily set the per-group row limit and the broadcast key limit to ``rows``."""
    spark.conf.set(MAX_GROUP_ROWS_SETTING, rows)
    spark.conf.set(MAX_BROADCAST_KEYS_SETTING, rows)
    try:
        yield
    finally:
        spark.conf.unset(MAX_GROUP_ROWS_SETTING)
        spark.conf.unset(MAX_BROADCAST_KEYS_SETTING)


def index_by_key(rows: DataFrame, *columns: str, keys: int = 1) -> dict:
    """Collect rows into a dict from the first ``keys`` columns to the rest, unwrapping 1-tuples."""

    def unwrap(values: tuple) -> Any:
        return values[0] if len(values) == 1 else values

    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    result = {unwrap(row[:keys]): unwrap(row[keys:]) for row in collected}
    assert len(result) == len(collected), "a key is repeated"
    return result


def run_sql(data_dir: Path | str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(data_dir: Path | str, name: str) -> list[tuple]:
    return run_sql(data_dir, build_statement(name))[1]


def write_tables_with_pull_applied(data_dir: Path, folder: Path) -> Path:
    """Apply the pull with the reference SQL and write to ``folder``, symlinking other tables."""
    query_suffixes = {
        "crm_events": "feed",
        "crm_leads": "cards",
        "crm_users": "users",
        "crm_funnels": "funnels",
    }
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        file = folder / f"{name}.parquet"
        if name in query_suffixes:
            columns, rows = run_sql(
                data_dir, build_statement(f"refreshed_{query_suffixes[name]}")
            )
            pq.write_table(
                arrow_table(name, (dict(zip(columns, row)) for row in rows)), file
            )
        else:
            file.symlink_to(data_dir / file.name)
    return folder


def plan_text(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def operators_above(plan: str, predicate: Callable[[str], bool]) -> list[list[str]]:
    """Return the operator names from each plan line matching ``predicate`` up to the root."""
    paths, stack = [], []
    for line in plan.splitlines():
        if node := re.match(r"([\s:+-]*)(?:\*\(\d+\) |!)?(\S+)", line):
            depth = len(node[1])
            stack = [*(entry for entry in stack if entry[0] < depth), (depth, node[2])]
            if predicate(line):
                paths.append([name.partition("(")[0] for _, name in reversed(stack)])
    return paths


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and rounding floats to nine decimals."""

    def normalize(value: Any) -> Any:
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    actual_counts, expected_counts = (
        Counter(tuple(map(normalize, row)) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (unexpected[:3], missing[:3]) == ([], [])
