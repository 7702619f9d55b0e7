"""Atomic publishing of groups of tables, so that readers only see completed runs.

Each run writes its tables to a new folder and becomes visible by creating one small pointer file::

    <dataset>/versions/<run id>/<table>/...
    <dataset>/versions/<run id>/manifest.json
    <dataset>/published/<sequence number>        contains the run id

Nothing is overwritten or deleted, so failed runs leave published data intact and long-running reads
are never interrupted. If two runs race for the same sequence number, the second fails, provided
the file system supports atomic renames. On an object store, use a single writer per dataset.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelscope.paths import SharedPath
from funnelscope.session import observe_metrics
from funnelscope.settings import local_now

logger = logging.getLogger(__name__)


class NoPublishedVersionError(LookupError):
    """Required output from an upstream job has no published version."""


class InvalidTableError(ValueError):
    """A stored table does not meet its reader's requirements."""


class PublishValidationError(RuntimeError):
    """A run's output failed validation, so the previous version remains current."""


class Dataset:
    """The versioned output of a single job."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, str(folder))

    def current(self) -> Version | None:
        """Return the latest published version, if any."""
        number = self._last_number()
        return (
            Version(self, self.pointer(number).read_text(), number) if number else None
        )

    def require(self) -> Version:
        if (version := self.current()) is None:
            raise NoPublishedVersionError(
                f"nothing has been published in {self.folder.uri}"
            )
        return version

    def draft(self) -> Version:
        """Create a draft version to write to. It is invisible to readers until published."""
        return self.draft_after(self._last_number())

    def draft_after(self, number: int) -> Version:
        """Create a draft that can only be published as the successor of version ``number``."""
        return Version(self, f"{number + 1:09d}-{uuid.uuid4().hex[:12]}", number + 1)

    def obsolete_folders(self) -> list[str]:
        """List folders the current version no longer needs: earlier runs and withdrawn tables.

        Nothing is deleted: retention for old reports and active readers is up to each deployment.
        """
        current = self.current()
        manifest = current.manifest() if current else {}
        if not manifest:
            return []
        layers = [
            layer for table in manifest.get("layers", {}).values() for layer in table
        ]
        referenced_runs = {layer.partition("/")[0] for layer in layers}.union(
            manifest.get("builds_on", ())
        )
        versions_dir = self.folder / "versions"
        earlier_runs = (
            run_id for run_id in versions_dir.names() if run_id < current.run_id
        )
        withdrawn = filter(
            current.is_withdrawn, (versions_dir / current.run_id).names()
        )
        folders = [
            versions_dir / run_id
            for run_id in earlier_runs
            if run_id not in referenced_runs
        ]
        return [folder.uri for folder in (*folders, *map(current.path, withdrawn))]

    def descends_from(self, number: int, run_id: str | None) -> bool:
        """Check if ``run_id`` was published as ``number``. Always true for 0, the empty state."""
        pointer = self.pointer(number)
        return not number or (pointer.exists() and pointer.read_text() == run_id)

    def pointer(self, number: int) -> SharedPath:
        return self.folder / "published" / f"{number:09d}"

    def _last_number(self) -> int:
        return max(
            map(int, filter(str.isdigit, (self.folder / "published").names())),
            default=0,
        )


@dataclass(frozen=True)
class Version:
    """The tables and manifest of a single run."""

    dataset: Dataset
    run_id: str
    number: int

    def path(self, name: str) -> SharedPath:
        return self.dataset.folder / "versions" / self.run_id / name

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        form: str = "parquet",
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads it back."""
        df.write.partitionBy(*partition_by).format(form).save(self.path(name).uri)
        stored_df = self.dataset.spark.read.load(
            self.path(name).pattern, form, df.schema
        )
        return stored_df.select(*df.columns) if partition_by else stored_df

    def write_counted(self, name: str, df: DataFrame) -> int:
        """Write a table and return the row count observed during the write."""
        df, observation = observe_metrics(df, count=F.count("*"))
        self.write(name, df)
        return observation.get["count"]

    def read(
        self, name: str, schema: StructType | str | None = None, form: str = "parquet"
    ) -> DataFrame:
        """Read a table. Raises :class:`NoPublishedVersionError` if it has been withdrawn."""
        if self.is_withdrawn(name):
            raise NoPublishedVersionError(
                f"{self.path(name).uri} is outdated and was withdrawn"
            )
        return self.dataset.spark.read.load(self.path(name).pattern, form, schema)

    def withdraw(self, section: str) -> None:
        """Mark the tables in one top-level folder as withdrawn. Other tables remain readable."""
        if not self.is_withdrawn(section):
            self.path(f"{section}.withdrawn").create_text(str(local_now()))

    def is_withdrawn(self, name: str) -> bool:
        return self.path(f"{name.partition('/')[0]}.withdrawn").exists()

    def read_checked(self, name: str, required: Sequence[str]) -> DataFrame:
        """Read a Parquet table written by another job and validate its columns.

        Raises:
            InvalidTableError: If the table is missing or lacks a ``required`` column.
        """
        try:
            df = self.read(name)
        except AnalysisException as error:
            raise InvalidTableError(
                f"{self.path(name).uri} cannot be read: build it again"
            ) from error
        if missing := [column for column in required if column not in df.columns]:
            raise InvalidTableError(
                f"{self.path(name).uri} lacks {', '.join(missing)}: build it again"
            )
        return df

    def report(self, name: str, findings: DataFrame, description: str) -> int:
        """Write findings for manual review, warn if there are any, and return their count."""
        count = self.write_counted(name, findings)
        if count:
            logger.warning(
                "%s: %d, listed in %s", description, count, self.path(name).uri
            )
        return count

    def publish(self, main_table: str | None = None, **metadata: Any) -> Version:
        """Write the manifest and make this the dataset's current version.

        Args:
            main_table: The table that ``metadata`` describes. Changing its files invalidates the
                manifest.

        Raises:
            FileExistsError: If another run was published after this draft was created.
        """
        manifest = {
            "run_id": self.run_id,
            "written_at": local_now(),
            "main_table": main_table,
            "files": self._fingerprint(main_table),
            **metadata,
        }
        manifest_json = json.dumps(manifest, indent=2, ensure_ascii=False, default=str)
        self.path("manifest.json").create_text(manifest_json)
        self.dataset.pointer(self.number).create_text(self.run_id)
        return self

    def manifest(self) -> dict[str, Any]:
        """Return the manifest, or ``{}`` if it is missing, corrupt or does not match the data."""
        path = self.path("manifest.json")
        try:
            manifest = json.loads(path.read_text()) if path.exists() else {}
            recorded = (manifest["run_id"], manifest["files"])
            if recorded == (self.run_id, self._fingerprint(manifest["main_table"])):
                return manifest
            logger.warning(
                "ignoring %s: the data was replaced after it was written", path.uri
            )
        except (ValueError, KeyError, TypeError):
            logger.warning("ignoring %s: it is missing or damaged", path.uri)
        return {}

    def _fingerprint(self, table: str | None) -> str | None:
        # Hashing file names is enough because Spark generates new ones on every write.
        return (
            table
            and hashlib.sha256(
                "/".join(_list_file_names(self.path(table))).encode()
            ).hexdigest()
        )


def _list_file_names(table_path: SharedPath) -> Iterator[str]:
    """Yield the entry names in a table folder, recursing into partition folders."""
    for name in table_path.names():
        yield name
        if "=" in name:
            yield from _list_file_names(table_path / name)


@dataclass(frozen=True)
class StagedRun:
    """A run whose tables have been written and checked, but not yet published.

    Attributes:
        facts: Metadata about ``main_table`` to record in the manifest.
        objections: Validation errors that block publishing, if any.
        outdates: Sections of the published version to withdraw if this run is rejected.
    """

    version: Version
    main_table: str
    facts: dict[str, Any]
    objections: list[str] = field(default_factory=list)
    outdates: tuple[str, ...] = ()

    def publish(self, **extra_metadata: Any) -> Version:
        if self.objections:
            if current_version := self.version.dataset.current():
                for section in self.outdates:
                    current_version.withdraw(section)
            raise PublishValidationError("; ".join(self.objections))
        return self.version.publish(self.main_table, **self.facts, **extra_metadata)

    def publish_if_valid(self) -> bool:
        """Publish the run or log its validation errors. Staged tables stay readable either way."""
        try:
            self.publish()
        except PublishValidationError as error:
            logger.warning(
                "not publishing to %s: %s", self.version.dataset.folder.uri, error
            )
        return not self.objections
