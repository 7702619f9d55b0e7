"""Access to the input tables in the warehouse folder."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, unix_millis, xxhash64

from funnelscope.operators.catalog import Catalog
from funnelscope.operators.roster import Roster
from funnelscope.paths import SharedPath
from funnelscope.settings import (
    DEFAULT_RULES,
    BusinessRules,
    SettingsError,
    SourceRules,
)
from funnelscope.sources.schemas import TABLE_SCHEMAS

# Configuration tables are inlined as literals in query plans, so their size is checked on read.
MAX_CONFIGURATION_ROWS = 10_000

# Spark's minimum input split size, and the minimum input that justifies a separate decoding task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024


class FileFingerprint(NamedTuple):
    """Identifies a set of files.

    Attributes:
        digest: A hash that changes whenever any file changes.
        newest: The latest file modification time, in epoch milliseconds.
    """

    digest: int
    newest: int


class Warehouse:
    """A folder with one Parquet file or directory ``<table>.parquet`` per input table."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, str(folder))
        self.rules = rules

    def table(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self._scan(name)

    def has(self, name: str) -> bool:
        return self._path(name).exists()

    def stamp(self, *names: str, until: int | None = None) -> FileFingerprint:
        """Fingerprint the tables' files from metadata only, ignoring any newer than ``until``."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([self._path(name).pattern for name in names])
        modified_ms = unix_millis("modificationTime")
        files = files if until is None else files.where(modified_ms <= until)
        stats = files.agg(
            bit_xor(xxhash64("path", "length", modified_ms)), F.max(modified_ms)
        ).first()
        return FileFingerprint(*(value or 0 for value in stats))

    def added_rows(self, name: str, fingerprint: FileFingerprint) -> DataFrame:
        """Read rows from files newer than the fingerprint, without opening any other files."""
        modified_ms = unix_millis("_metadata.file_modification_time")
        return self._scan(name).where(modified_ms > fingerprint.newest)

    def leads_added_to(self, fingerprint: FileFingerprint) -> DataFrame:
        """Return each ``lead_id`` with a new record or event since the fingerprint (may repeat)."""
        lead_ids = self.added_rows("crm_leads", fingerprint).select("lead_id")
        return lead_ids.union(
            self.added_rows("crm_events", fingerprint).select("entity_id")
        )

    def spread_table(self, name: str) -> DataFrame:
        """Read a table that is expensive to decode, parallelizing across cores even if it is small.

        A table whose input splits would use fewer than half the cores is repartitioned evenly.
        Larger tables keep their existing partitioning.
        """
        df = self.table(name)
        size_bytes = self._path(name).size()
        cores = self.spark.sparkContext.defaultParallelism
        if 2 * _MIN_BYTES_PER_TASK <= size_bytes < cores // 2 * _MIN_SPLIT_BYTES:
            return df.repartition(min(cores, size_bytes // _MIN_BYTES_PER_TASK))
        return df

    @cached_property
    def catalog(self) -> Catalog:
        funnels = self._configuration("crm_funnels")
        aliases = self._configuration("funnel_aliases")
        return Catalog(funnels, aliases, self.rules)

    @cached_property
    def roster(self) -> Roster:
        ranked = sorted(
            (row.advisor_no, row.advisor) for row in self._configuration("advisors")
        )
        return Roster([advisor for _, advisor in ranked])

    @cached_property
    def business_statuses(self) -> list[str]:
        """The business statuses available to reports, in configured order."""
        return [
            row.business_status
            for row in sorted(self._configuration("business_statuses"))
        ]

    @cached_property
    def intake_sources(self) -> list[SourceRules]:
        array_cols = ("kept_statuses", "excluded_leads", "output_headers")
        sources = [
            SourceRules(
                **{
                    **row.asDict(),
                    **{name: tuple(row[name] or ()) for name in array_cols},
                }
            )
            for row in self._configuration("intake_sources")
        ]
        return sorted(sources, key=lambda source: source.origin)

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self._path(name).pattern
        )

    def _path(self, name: str) -> SharedPath:
        return self.folder / f"{name}.parquet"

    def _configuration(self, name: str) -> list[Row]:
        rows = self.table(name).take(MAX_CONFIGURATION_ROWS + 1)
        if len(rows) > MAX_CONFIGURATION_ROWS:
            raise SettingsError(
                f"{name} is configuration: at most {MAX_CONFIGURATION_ROWS} rows"
            )
        return rows
