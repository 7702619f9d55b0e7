"""Tests for landing and ingesting intake workbooks."""

import io
import re
import zipfile
from html import unescape
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from funnelscope.plans import workbooks
from funnelscope.queries import intake as queries
from funnelscope.sources.store import Dataset
from funnelscope.sources.xlsx import MissingSheetError, read_rows
from tests.support import (
    BOT,
    DESK,
    arrow_table,
    assert_same_rows,
    local_datetime,
    index_by_key,
    sql_rows,
    table,
    make_workbook,
)


def _make_single_cell_workbook(text, sheet_name="Sheet1"):
    return make_workbook(
        {sheet_name: f'<row r="1"><c r="A1" t="str"><v>{text}</v></c></row>'}
    )


def _make_download_row(
    download_id, file_name, payload, status=200, origin="DESK", fetched="10-01"
):
    return {
        "download_id": download_id,
        "file_name": file_name,
        "origin": origin,
        "fetched_at": local_datetime(fetched),
        "http_status": status,
        "payload": payload,
    }


def test_reads_all_cell_types():
    shared_strings = (
        "<si><r><t>ri</t></r><r><t>ch </t></r><rPh><t>sound</t></rPh></si><si><t/></si>"
    )
    rows_xml = """
        <row r="2">
          <c r="A2" t="s"><v>0</v></c><c t="s"><v>1</v></c>
          <c t="inlineStr"><is><t>a &amp; b_x000A__x005F_x0041_</t></is></c>
          <c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c><f>1+1</f><v>2.50</v></c><c s="1"/>
        </row>
        <row><c><f>NOW()</f></c></row>
        <row><c r="AB4"><v>46266</v></c></row>"""
    actual = {
        (row_no, col_no): tuple(cell.values())
        for row_no, cells in read_rows(
            make_workbook({"S": rows_xml}, shared_strings), "S"
        )
        for col_no, cell in enumerate(cells, 1)
        if cell
    }
    assert actual == {
        (2, 1): ("text", "rich "),
        (2, 3): ("text", "a & b\n_x0041_"),
        (2, 4): ("bool", "TRUE"),
        (2, 5): ("text", "#N/A"),
        (2, 6): ("number", "2.50"),
        (4, 28): ("number", "46266"),
    }


def test_exact_sheet_name_takes_precedence_over_normalized_match():
    sheet_names = ["HOJA 1", "hoja  1", "Hoja 1"]
    content = make_workbook(
        {name: f"<row><c><v>{n}</v></c></row>" for n, name in enumerate(sheet_names)}
    )
    actual = [
        next(read_rows(content, name))[1][0]["text"] for name in ("Hoja 1", "hója 1")
    ]
    assert actual == ["2", "0"]
    with pytest.raises(MissingSheetError):
        next(read_rows(content, "Hoja1"))


def test_failed_download_does_not_replace_last_valid_copy(spark, tmp_path):
    landing = Dataset(spark, tmp_path / "año 100% [a]")
    old = _make_single_cell_workbook("old")
    new = _make_single_cell_workbook("new")
    first_batch = [
        _make_download_row(2, "../a", new),
        _make_download_row(1, "../a", old),
        _make_download_row(3, "b", None),
    ]
    workbooks.refresh_workbooks(table(spark, "workbook_files", first_batch), landing)
    # Simulate a sign-in page response and a server error.
    second_batch = [
        _make_download_row(4, "../a", b"<html>", fetched="10-02"),
        _make_download_row(5, "b", new, status=500),
    ]
    version = workbooks.refresh_workbooks(
        table(spark, "workbook_files", first_batch[:1] + second_batch), landing
    )

    files = index_by_key(
        version.read(workbooks.FILES), "file_name", "downloads", "download_id", "stale"
    )
    assert files == {"../a": (3, 2, True), "b": (2, None, True)}
    rejection_reasons = index_by_key(
        version.read("downloads").dropna(subset="rejection"), "download_id", "rejection"
    )
    assert rejection_reasons == {3: "no_payload", 4: "not_a_workbook", 5: "http_500"}
    landed_files = Path(landing.folder.uri, workbooks.LANDING_FOLDER).glob("*/*")
    assert {file.name: file.read_bytes() for file in landed_files} == {
        "1.xlsx": old,
        "2.xlsx": new,
    }


def test_superseded_file_is_never_opened(spark, tmp_path):
    downloads = [
        _make_download_row(1, "a", _make_single_cell_workbook("old")),
        _make_download_row(2, "a", _make_single_cell_workbook("new")),
    ]
    landing = Dataset(spark, tmp_path / "landing")
    workbooks.refresh_workbooks(table(spark, "workbook_files", downloads), landing)
    (superseded_file,) = tmp_path.rglob("1.xlsx")
    # A self-referencing symlink makes any attempt to open the file fail.
    superseded_file.unlink()
    superseded_file.symlink_to(superseded_file)
    version = workbooks.ingest_workbooks(
        landing, [DESK], Dataset(spark, tmp_path / "cells")
    )
    assert index_by_key(version.read(workbooks.CELLS), "download_id", "text") == {
        2: "new"
    }


def test_invalid_workbooks_are_quarantined_without_failing_ingestion(spark, tmp_path):
    # Some of these archives are deliberately corrupt.
    malformed_workbook = make_workbook(
        {"Sheet1": "<row><c><v>1</v></c></row>" * 3_000 + "<row>"}
    )
    payloads = [
        _make_single_cell_workbook("fine"),
        _make_single_cell_workbook("cut")[:99],
        malformed_workbook,
        make_workbook({"Sheet1": ""}),
    ]
    downloads = [
        _make_download_row(n, f"f{n}", payload) for n, payload in enumerate(payloads, 1)
    ]
    downloads += [
        _make_download_row(5, "f5", payloads[0], origin="BOT"),
        _make_download_row(6, "f6", payloads[0], origin="?"),
    ]
    landing = Dataset(spark, tmp_path / "landing")
    workbooks.refresh_workbooks(table(spark, "workbook_files", downloads), landing)
    version = workbooks.ingest_workbooks(
        landing, [DESK, BOT], Dataset(spark, tmp_path / "cells")
    )

    assert index_by_key(version.read(workbooks.CELLS)) == {
        1: ("DESK", 1, 1, "text", "fine")
    }
    problems = index_by_key(version.read("quarantine/files"), "file_id", "problem")
    assert {
        file_id: problem.partition(":")[0] for file_id, problem in problems.items()
    } == {
        2: "unreadable",
        3: "unreadable",
        4: "empty_sheet",
        5: "missing_sheet",
        6: "unknown_origin",
    }


def _parse_cells_with_regex(payload, sheet_name):
    """Yield cells using a minimal reference parser that supports only the sample workbook layout."""

    def extract_text(xml):
        return unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))

    if not zipfile.is_zipfile(io.BytesIO(payload)):
        return
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_ids = dict(
        re.findall(r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"])
    )
    matching_names = [
        name for name in rel_ids if name.strip().lower() == sheet_name.lower()
    ]
    if not matching_names:
        return
    rel_id = rel_ids[sheet_name if sheet_name in matching_names else matching_names[0]]
    target = re.search(
        f'Id="{rel_id}"[^>]*Target="([^"]*)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    pattern = r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>'
    for col_letters, row_no, attributes, body in re.findall(
        pattern, parts[f"xl/{target}"], re.DOTALL
    ):
        value = unescape("".join(re.findall(r"<v>([^<]*)</v>", body))) or extract_text(
            body
        )
        kind = (
            "bool"
            if 't="b"' in attributes
            else "text" if ' t="' in attributes else "number"
        )
        if 't="s"' in attributes:
            value = extract_text(shared_strings[int(value)])
        if kind == "bool":
            value = ["FALSE", "TRUE"][int(value)]
        if value:
            yield int(row_no), ord(col_letters[-1]) - 64 + 26 * (
                len(col_letters) - 1
            ), kind, value


@pytest.fixture(scope="module")
def sample_cells(data_root):
    data_dir = data_root / "sf0.01"
    sheet_by_origin = {
        row["origin"]: row["sheet"]
        for row in _read_table_rows(data_dir, "intake_sources")
    }
    stored_download_ids = {row[3] for row in sql_rows(data_dir, "workbook_refresh")}
    return [
        (file["download_id"], file["origin"], *cell)
        for file in _read_table_rows(data_dir, "workbook_files")
        if file["download_id"] in stored_download_ids
        for cell in _parse_cells_with_regex(
            file["payload"], sheet_by_origin[file["origin"]]
        )
    ]


def _read_table_rows(data_dir, table_name):
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def test_sample_workbook_ingestion_matches_reference_parser(
    spark, data_root, sample_cells
):
    assert len(sample_cells) > 1_000
    assert_same_rows(
        queries.workbook_ingest(spark, str(data_root / "sf0.01")).collect(),
        sample_cells,
    )


def test_merging_sample_workbooks_matches_full_cohort_rebuild(
    spark, data_root, sample_cells, tmp_path
):
    data_dir = data_root / "sf0.01"
    rows = {}
    for download_id, origin, row_no, col_no, kind, text in sample_cells:
        row = {
            "file_id": download_id,
            "origin": origin,
            "row_no": row_no,
            "cells": [None] * 52,
        }
        rows.setdefault((download_id, row_no), row)["cells"][col_no - 1] = {
            "kind": kind,
            "text": text,
        }
    combined_table = arrow_table(
        "sheet_rows", [*_read_table_rows(data_dir, "sheet_rows"), *rows.values()]
    )
    pq.write_table(combined_table, tmp_path / "sheet_rows.parquet")
    for file in data_dir.glob("*.parquet"):
        if file.stem != "sheet_rows":
            (tmp_path / file.name).symlink_to(file)
    merged_df = queries.cohort_merge_workbooks(spark, str(data_dir)).drop("action")
    assert_same_rows(merged_df.collect(), sql_rows(tmp_path, "build_cohort"))
