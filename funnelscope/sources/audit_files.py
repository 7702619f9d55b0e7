"""JSON and text audit files written by the history job for manual review and the report job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, size

from funnelscope.functions.columns import empty_dataframe
from funnelscope.operators.audit import (
    LATE_RULING,
    MULTIPLE_ADVISORS,
    format_anomaly_digest,
    find_anomalies,
    filter_eligible_leads,
)
from funnelscope.session import run_concurrently
from funnelscope.sources.store import Version

_ANOMALIES = "audit/anomalies"
_TAG_DATES = "audit/tag_dates"
_DIGEST = "audit/digest"
_DIGEST_LINES = "audit/digest_lines"

_SCHEMAS = {
    _ANOMALIES: "lead_id long, owner string, criterion string, ruling_date date, kind string",
    _TAG_DATES: """
        lead_id long, mailbox string,
        tag_dates array<struct<advisor:string,tagged_ts:timestamp_ntz>>""",
}


class AuditFiles:
    """Reader and writer for one version's audit files. Missing tables are read as empty."""

    def __init__(self, version: Version) -> None:
        self.version = version

    def write(self, screened_leads: DataFrame) -> None:
        """Write the anomalies partitioned by kind, and the eligible leads' tag dates and mailboxes.

        Args:
            screened_leads: The screened cohort with ``tag_dates``. It is scanned twice.
        """
        tagged_leads = filter_eligible_leads(screened_leads).where(
            size("tag_dates") > 0
        )
        tag_dates = tagged_leads.select("lead_id", "mailbox", "tag_dates")
        run_concurrently(
            screened_leads.sparkSession,
            lambda: self.version.write(
                _ANOMALIES, find_anomalies(screened_leads), ["kind"], form="json"
            ),
            lambda: self.version.write(_TAG_DATES, tag_dates, form="json"),
        )

    def write_digest(self) -> DataFrame:
        """Write the stored anomalies as UTF-8 text, in file name order, and return the lines."""
        lines = self.version.write(
            _DIGEST_LINES, format_anomaly_digest(self.anomalies(), self.tag_dates())
        )
        sorted_lines = lines.orderBy("section_no", "line_no").select("line")
        self.version.write(_DIGEST, sorted_lines, form="text")
        return lines

    def anomalies(self) -> DataFrame:
        return self._read(_ANOMALIES).select(
            "lead_id", "kind", "owner", "criterion", "ruling_date"
        )

    def tag_dates(self) -> DataFrame:
        return self._read(_TAG_DATES)

    def owners(self) -> DataFrame:
        """Return ``lead_id, owner`` for leads with multiple advisors and a resolved owner."""
        multi_advisor_leads = self.anomalies().where(col("kind") == MULTIPLE_ADVISORS)
        return multi_advisor_leads.where(isnotnull("owner")).select("lead_id", "owner")

    def dropped_leads(self) -> DataFrame:
        """Return leads excluded from the history because their ruling date is after the period."""
        return self.anomalies().where(col("kind") == LATE_RULING).select("lead_id")

    def _read(self, name: str) -> DataFrame:
        if not self.version.path(name).exists():
            return empty_dataframe(self.version.dataset.spark, _SCHEMAS[name])
        return self.version.read(name, _SCHEMAS[name], form="json")
