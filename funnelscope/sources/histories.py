"""Storage for one version of the stage history: its rows and an index with one row per lead.

Rows are bucketed and sorted by lead and *part*, a bounded chunk of a lead's steps, which spreads
large leads across buckets to avoid skew. They are partitioned by *segment*, which separates the
leads that different reports select. The index holds each lead's card, segment, part count and
dependencies. Readers select leads from the index and then scan only the matching partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    when,
)

from funnelscope.functions.columns import constant
from funnelscope.functions.text import normalize_text, normalize_str, is_blank
from funnelscope.operators.catalog import Catalog
from funnelscope.operators.dependencies import DEPENDENCY_COLUMNS
from funnelscope.operators.history import (
    CARD_COLUMNS,
    NAME_ID_COLUMNS,
    PART_KEYS,
    part_for_step,
)
from funnelscope.session import observe_metrics
from funnelscope.settings import BusinessRules
from funnelscope.sources.buckets import BucketedTable, Layout
from funnelscope.sources.store import Version

HISTORY = "history"
LEADS = "leads"
_CATALOG = "catalog.json"

# Segment for leads that no report can select. Leads with multiple statuses or a rare one use
# segment 0. The first few listed statuses use their 1-based position in the list.
INCOMPLETE = -1
_STATUS_SEGMENTS = 14

_INDEX_COLUMNS = (
    *DEPENDENCY_COLUMNS,
    *CARD_COLUMNS,
    "tags_text",
    "movements",
    "segment",
    "parts",
)


def with_segment_and_parts(leads: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Add the ``segment`` and ``parts`` (part count) columns to lead summaries."""
    status_array = constant(
        [normalize_str(status) for status in statuses[:_STATUS_SEGMENTS]],
        "array<string>",
    )
    is_incomplete = isnull("ruling_raw") | is_blank("business_status")
    status_position = array_position(
        status_array, normalize_text("business_status")
    ).cast("int")
    segment = when(is_incomplete, INCOMPLETE).otherwise(status_position)
    return leads.withColumns({"segment": segment, "parts": part_for_step("movements")})


class StoredHistory:
    """Reader and writer for one version's history tables."""

    def __init__(self, version: Version) -> None:
        self.version = version
        self._rows = BucketedTable(version.path(HISTORY))

    def write_index(
        self, leads: DataFrame, catalog: Catalog
    ) -> tuple[DataFrame, dict[str, int]]:
        """Write the index and catalog, and return the stored index and the history's totals.

        Args:
            leads: All screened leads, after :func:`with_segment_and_parts`. Excluded leads have no
                movements.
            catalog: The catalog used to resolve stage names in the history rows.
        """
        leads, observation = observe_metrics(
            leads,
            rows=coalesce(F.sum("movements"), lit(0)),
            leads=count_if(col("movements") > 0),
            longest_journey=coalesce(F.max("movements"), lit(0)),
        )
        self.version.path(_CATALOG).create_text(catalog.to_json())
        return self.version.write(LEADS, leads), observation.get

    def write_rows(self, num_buckets: int, *dfs: DataFrame) -> None:
        """Write the history rows. Each input must include ``segment`` and ``part_no``."""
        self._rows.write(Layout("segment", PART_KEYS, ["step"], num_buckets), *dfs)

    def index(self) -> DataFrame:
        return self.version.read_checked(LEADS, _INDEX_COLUMNS)

    def catalog(self, rules: BusinessRules) -> Catalog:
        return Catalog.from_json(self.version.path(_CATALOG).read_text(), rules)

    def rows(self) -> DataFrame:
        """Read all history rows as plain Parquet, dropping internal columns."""
        return self._rows.read().drop(
            "segment", "part_no", "earlier_funnel", "next_ts", *NAME_ID_COLUMNS
        )

    @contextmanager
    def in_buckets(self, segments: Iterable[int] | None = None) -> Iterator[DataFrame]:
        """Yield the rows of ``segments``, bucketed by ``PART_KEYS`` and valid only in the block."""
        with self._rows.open() as rows:
            yield (
                rows
                if segments is None
                else rows.where(col("segment").isin(list(segments)))
            )
