"""Jobs that land downloaded intake workbooks and parse them into a table of cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelscope.session import materialize, run_concurrently, scratch_scope
from funnelscope.settings import SourceRules
from funnelscope.sources import workbooks
from funnelscope.sources.store import Dataset, Version

LANDING_FOLDER = "landed"
FILES = "files"
SHEET_ROWS = "sheet_rows"
CELLS = "cells"

_DOWNLOADS = "downloads"


def refresh_workbooks(downloads: DataFrame, landing: Dataset) -> Version:
    """Land the valid downloads and publish a record of the latest valid one for each file.

    Downloads from earlier runs are retained, so a file whose new downloads all fail keeps its last
    valid copy. Tables: ``files``, and ``downloads`` with the reason for each rejection.
    """
    previous = landing.current()
    draft = landing.draft_after(previous.number if previous else 0)
    validated = workbooks.validate_downloads(downloads)
    if previous:
        validated = validated.unionByName(previous.read(_DOWNLOADS)).dropDuplicates(
            ["download_id"]
        )
    landed, _ = run_concurrently(
        landing.spark,
        lambda: workbooks.land_files(downloads, landing.folder / LANDING_FOLDER),
        lambda: draft.write(
            FILES, workbooks.summarize_file_status(draft.write(_DOWNLOADS, validated))
        ),
    )
    return draft.publish(FILES, landed=landed)


@scratch_scope()
def ingest_workbooks(
    landing: Dataset, sources: Sequence[SourceRules], target: Dataset
) -> Version:
    """Parse the current copy of every landed workbook and publish its values.

    Tables: ``cells``, ``sheet_rows`` (the same values by row, for the cohort job) and
    ``quarantine/files``.
    """
    files = landing.require().read(FILES)
    parsed = materialize(
        workbooks.parse_files(landing.folder / LANDING_FOLDER, files, sources),
        "workbooks",
    )
    rows = workbooks.get_valid_rows(parsed)
    invalid_files = workbooks.get_invalid_files(parsed)
    draft = target.draft()
    quarantined, *_ = run_concurrently(
        target.spark,
        lambda: draft.report("quarantine/files", invalid_files, "unusable workbooks"),
        lambda: draft.write(SHEET_ROWS, rows),
        lambda: draft.write(CELLS, workbooks.explode_cells(rows)),
    )
    return draft.publish(CELLS, quarantined=quarantined)
