"""Parse, filter and order the CRM event feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from funnelscope.functions.payloads import extract_stage_ids, extract_tag_names
from funnelscope.functions.times import epoch_to_local_time
from funnelscope.operators.mentions import match_advisors_by_tags
from funnelscope.operators.ordered import OrderedGroups, RowNumber
from funnelscope.operators.roster import Roster

LEAD_ADDED = "lead_added"
STATUS_CHANGED = "lead_status_changed"
TAG_ADDED = "entity_tag_added"
TRACKED_TYPES = (LEAD_ADDED, STATUS_CHANGED, TAG_ADDED)

STAGE_ID_COLUMNS = ("from_funnel_id", "from_status_id", "to_funnel_id", "to_status_id")

# Sort order for a lead's events: by timestamp, then by feed position within the same second.
FEED_ORDER = ("event_ts", "feed_no", "event_id")


def event_order(events: DataFrame) -> tuple[str, ...]:
    """Return ``FEED_ORDER``, extended to sort any pulled events last in their second, by page."""
    pull_order = ("pulled_as",) if "pulled_as" in events.columns else ()
    return (FEED_ORDER[0], *pull_order, *FEED_ORDER[1:])


def decode_events(feed: DataFrame) -> DataFrame:
    """Decode rows with the ``crm_events`` schema, preserving all rows and any extra columns."""
    created_at = col("created_at")
    tags = when(col("event_type") == TAG_ADDED, col("value_after"))
    return (
        feed.withColumns(
            {
                "before": extract_stage_ids("value_before"),
                "after": extract_stage_ids("value_after"),
            }
        )
        .withColumns(
            {
                "lead_id": col("entity_id"),
                "event_ts": when(created_at > 0, epoch_to_local_time(created_at)),
                "from_funnel_id": col("before.pipeline_id"),
                "from_status_id": col("before.id"),
                "to_funnel_id": col("after.pipeline_id"),
                "to_status_id": col("after.id"),
                "added_tags": extract_tag_names(tags),
            }
        )
        .drop(
            "entity_id", "created_at", "value_before", "value_after", "before", "after"
        )
    )


def has_lead_and_timestamp() -> Column:
    """Return whether a decoded event has a non-null lead ID and timestamp."""
    return col("lead_id").isNotNull() & col("event_ts").isNotNull()


def filter_events_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return decoded events of these types with a lead ID and timestamp, keeping duplicates."""
    return events.where(col("event_type").isin(*event_types) & has_lead_and_timestamp())


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``."""
    return events.dropDuplicates(["event_id"])


def number_events(events: DataFrame) -> DataFrame:
    """Deduplicate tracked events and add ``event_no``, the row number within each lead."""
    tracked = filter_events_by_type(events, *TRACKED_TYPES)
    by_lead = OrderedGroups.of(
        tracked.distinct(),
        ["lead_id"],
        FEED_ORDER,
        tracked.drop("event_id"),
        is_costly=True,
    )
    return by_lead.annotate(event_no=RowNumber()).rows


def get_advisor_tag_events(events: DataFrame, roster: Roster) -> DataFrame:
    """Return one row per tag event and matched ``advisor``, keeping duplicate events."""
    tag_events = filter_events_by_type(events, TAG_ADDED).selectExpr(
        "event_id", "lead_id", "event_ts AS tagged_ts", "added_tags"
    )
    return match_advisors_by_tags(tag_events, "added_tags", roster)
