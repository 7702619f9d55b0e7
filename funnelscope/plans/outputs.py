"""Output folder layout for the datasets published by a period's jobs."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import SparkSession

from funnelscope.paths import SharedPath
from funnelscope.settings import SettingsError
from funnelscope.sources.store import Dataset, Version

# Characters and device names that Windows does not allow in folder names.
_FORBIDDEN_CHARACTERS = re.compile(r'[<>:"/\\|?*\x00-\x1f]')
_RESERVED_DEVICE_NAMES = re.compile(r"con|prn|aux|nul|com[1-9]|lpt[1-9]", re.IGNORECASE)


def clean_prefix(prefix: str | None) -> str:
    """Trim and validate a package prefix, which names a folder that users copy to their machines.

    Raises:
        SettingsError: If the prefix is empty or not a valid folder name on every platform.
    """
    name = (prefix or "").strip()
    checks = {
        "is empty": not name,
        "holds a character that folder names cannot": _FORBIDDEN_CHARACTERS.search(
            name
        ),
        "ends in a dot": name.endswith("."),
        "is a reserved device name": _RESERVED_DEVICE_NAMES.fullmatch(name),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise SettingsError(f"the prefix {name!r} {' and '.join(errors)}")
    return name


class Outputs:
    """The output datasets: ``cohort``, ``pulls``, ``history`` and ``reports/<day>/<prefix>``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, str(folder))
        self.cohort = self.dataset("cohort")
        self.pulls = self.dataset("pulls")
        self.history = self.dataset("history")

    def dataset(self, name: str) -> Dataset:
        return Dataset(self.spark, (self.folder / name).uri)

    def package(self, day: date, prefix: str) -> Dataset:
        """Return a report package's dataset. Republishing fully replaces only that package."""
        return self.dataset(f"reports/{day}/{clean_prefix(prefix)}")

    def packages(self, day: date) -> dict[str, Version]:
        """Return the packages published for ``day``, keyed by prefix."""
        prefixes = (self.folder / f"reports/{day}").names()
        versions = {prefix: self.package(day, prefix).current() for prefix in prefixes}
        return {prefix: version for prefix, version in versions.items() if version}
