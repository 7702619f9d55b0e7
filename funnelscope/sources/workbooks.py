"""Write downloaded intake workbooks to the landing folder and parse them in parallel."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    posexplode,
    struct,
    substring,
    when,
)

from funnelscope.functions.columns import constant_map
from funnelscope.paths import SharedPath
from funnelscope.settings import SourceRules
from funnelscope.sources.xlsx import READ_ERRORS, MissingSheetError, read_rows

_BYTES_PER_TASK = 16 * 1024 * 1024
_ROWS_PER_BATCH = 10_000
_NUM_SUBFOLDERS = 4_093

_CELL_ARROW_TYPE = pa.struct([("kind", pa.string()), ("text", pa.string())])
_PARSED_ARROW_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("origin", pa.string()),
        ("row_no", pa.int64()),
        ("cells", pa.list_(_CELL_ARROW_TYPE)),
        ("problem", pa.string()),
    ]
)
_PARSED_SCHEMA = """
    file_id long, origin string, row_no long, cells array<struct<kind:string,text:string>>,
    problem string"""


def _download_order() -> Column:
    return struct("fetched_at", "download_id")


def _rejection_reason() -> Column:
    """Return why a download is invalid. Expired links return a sign-in page, not a zip archive."""
    status = col("http_status")
    return (
        when(status.isNull(), "no_response")
        .when(status >= 400, concat(lit("http_"), status))
        .when(isnull("payload"), "no_payload")
        .when(substring("payload", 1, 2) != lit(b"PK"), "not_a_workbook")
    )


def validate_downloads(downloads: DataFrame) -> DataFrame:
    """Add ``size_bytes`` and ``rejection`` (null if valid) to each download; drop the payload."""
    validated_df = downloads.withColumns(
        {"size_bytes": length("payload").cast("long"), "rejection": _rejection_reason()}
    )
    return validated_df.drop("payload")


def summarize_file_status(validated_df: DataFrame) -> DataFrame:
    """Return counts, the latest valid download and whether a later one failed, per file name."""
    is_valid = isnull("rejection")
    valid_order = when(is_valid, _download_order())
    file_columns = ("download_id", "origin", "size_bytes")
    return validated_df.groupBy("file_name").agg(
        count("*").alias("downloads"),
        count("rejection").alias("rejected"),
        *(max_by(name, valid_order).alias(name) for name in file_columns),
        max_by(~is_valid, _download_order()).alias("stale"),
    )


def landing_path(download_id: int) -> str:
    """Return a download's path in the landing folder. Subfolders keep directory listings small."""
    return f"{download_id % _NUM_SUBFOLDERS:04d}/{download_id}.xlsx"


def land_files(downloads: DataFrame, folder: SharedPath) -> int:
    """Write each valid download to its :func:`landing_path` for parsing and return the count.

    Files are named by download ID, so untrusted file names never become paths and downloads cannot
    overwrite each other. Each file is renamed into place once complete, and retried tasks skip
    existing files.
    """
    valid_df = downloads.where(_rejection_reason().isNull()).select(
        "download_id", "payload"
    )
    write = partial(_write_payloads, folder.qualified_uri)
    return valid_df.mapInArrow(write, "download_id long").count()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_payloads(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(uri)
    for batch in batches:
        for download_id, payload in zip(batch["download_id"], batch["payload"]):
            target_path = f"{folder}/{landing_path(download_id.as_py())}"
            if filesystem.get_file_info(target_path).type == fs.FileType.NotFound:
                subfolder = target_path.rpartition("/")[0]
                filesystem.create_dir(subfolder)
                temp_path = f"{subfolder}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(payload.as_buffer())
                filesystem.move(temp_path, target_path)
        yield batch.select(["download_id"])


def parse_files(
    folder: SharedPath, files: DataFrame, sources: Sequence[SourceRules]
) -> DataFrame:
    """Parse the configured sheet of each landed workbook listed in ``files``.

    Only the file list is shuffled, and each task opens just its assigned files. Returns rows in the
    ``sheet_rows`` layout, with the download ID as ``file_id``, plus one row per invalid file with
    its ``problem``. Materialize the result, then split it with :func:`get_valid_rows` and
    :func:`get_invalid_files`.
    """
    total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    sheet_by_origin = constant_map(
        {source.origin: source.sheet for source in sources}, "string", "string"
    )
    files_to_parse = files.dropna(subset="download_id").select(
        "download_id", "origin", sheet_by_origin[col("origin")].alias("sheet")
    )
    parse = partial(_parse_batches, folder.qualified_uri)
    return files_to_parse.repartition(num_partitions, "download_id").mapInArrow(
        parse, _PARSED_SCHEMA
    )


def _parse_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(uri)

    def read_content(file: dict[str, Any]) -> bytes:
        with filesystem.open_input_stream(
            f"{folder}/{landing_path(file['download_id'])}"
        ) as stream:
            return stream.read()

    files = (file for batch in batches for file in batch.to_pylist())
    rows = (
        row for file in files for row in _parse_file(content=read_content(file), **file)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _PARSED_ARROW_SCHEMA)


def _parse_file(
    download_id: int, content: bytes, origin: str, sheet: str | None
) -> Iterator[dict[str, Any]]:
    file_metadata = {"file_id": download_id, "origin": origin}
    if sheet is None:
        yield {**file_metadata, "problem": "unknown_origin"}
        return
    problem = "empty_sheet"
    try:
        for row_no, cells in read_rows(content, sheet):
            problem = None
            yield {**file_metadata, "row_no": row_no, "cells": cells}
    except MissingSheetError:
        problem = "missing_sheet"
    except READ_ERRORS as error:
        problem = f"unreadable: {error}"
    if problem:
        yield {**file_metadata, "problem": problem}


def get_invalid_files(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(isnotnull("problem")).select("file_id", "origin", "problem")


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows of files that were fully parsed without errors."""
    invalid_files = get_invalid_files(parsed_df).select("file_id")
    return parsed_df.join(invalid_files, "file_id", "left_anti").drop("problem")


def explode_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its row and column numbers."""
    cells = rows.select("*", posexplode("cells").alias("index", "cell"))
    return cells.where(isnotnull("cell")).select(
        col("file_id").alias("download_id"),
        "origin",
        "row_no",
        (col("index") + 1).alias("col_no"),
        "cell.*",
    )
