"""Streaming jobs that measure intervals between a lead's events, which late events can change.

Each job first aggregates events to one row per lead and time bucket (``slot``). Window partition
sizes then depend on the time span rather than on a lead's event volume. Each micro-batch recomputes
results only for the leads it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    struct,
    when,
)

from funnelscope.functions.times import (
    SECONDS_PER_DAY,
    add_seconds,
    seconds_between,
    time_bucket_start,
)
from funnelscope.operators.events import (
    FEED_ORDER,
    STATUS_CHANGED,
    TAG_ADDED,
    get_advisor_tag_events,
    has_lead_and_timestamp,
    filter_events_by_type,
    decode_events,
)
from funnelscope.operators.skew import semi_join
from funnelscope.session import cached, materialize, scratch_scope
from funnelscope.settings import OPEN_CATEGORIES
from funnelscope.sources.upserts import KeyedTable, UpsertTables, build_pruning_filter
from funnelscope.streaming.jobs import DeduplicatingJob, StreamJob
from funnelscope.streaming.ledger import ledger_table


class WorkSessions(DeduplicatingJob):
    """Sessionizes each lead's events, of any type, by an inactivity gap.

    The bucket width equals the gap, so a bucket's new events always belong to one session. They are
    merged with overlapping or nearby stored sessions without rereading earlier events.
    """

    pause_seconds = 1_800

    tables = {
        **ledger_table("lead_id long, is_change boolean"),
        "sessions": KeyedTable(
            """
            lead_id long, start_ts timestamp_ntz, end_ts timestamp_ntz,
            event_count long, changes long""",
            ("lead_id",),
        ),
    }

    def result(self) -> DataFrame:
        return self.stored().read("sessions")

    def _changes(self, feed: DataFrame) -> DataFrame:
        is_change = (col("event_type") == STATUS_CHANGED).alias("is_change")
        events = decode_events(feed).where(has_lead_and_timestamp())
        return events.select("event_id", "lead_id", "event_ts", is_change)

    def _count(self, events: DataFrame, store: UpsertTables) -> None:
        lead_ids = events.select("lead_id").distinct()
        bucket = time_bucket_start("event_ts", self.pause_seconds).alias("slot")
        partial_sessions = events.groupBy("lead_id", bucket).agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            count("*").alias("event_count"),
            count_if("is_change").alias("changes"),
        )
        lead_window = Window.partitionBy("lead_id").orderBy("start_ts")
        previous_end_ts = F.max("end_ts").over(
            lead_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions = (
            store.read("sessions", among=lead_ids)
            .unionByName(partial_sessions.drop("slot"))
            .withColumn(
                "after_pause",
                seconds_between(previous_end_ts, "start_ts") > self.pause_seconds,
            )
            .withColumn("session", count_if("after_pause").over(lead_window))
            .groupBy("lead_id", "session")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("event_count").alias("event_count"),
                F.sum("changes").alias("changes"),
            )
        )
        store.upsert("sessions", sessions.drop("session"), replacing=lead_ids)


class IdleAlerts(StreamJob):
    """Raises an alert when an open deal stays in one stage beyond the idle timeout.

    The bucket width equals the timeout, so only a bucket's last stage change can trigger an alert.
    Pending alerts are stored with their due time and appear once the latest event time, kept in the
    ``clock`` table, passes it. Advancing time therefore does not rewrite any alerts.
    """

    idle_seconds = 3 * SECONDS_PER_DAY

    tables = {
        "slots": KeyedTable(
            """
            lead_id long, slot timestamp_ntz, first_ts timestamp_ntz,
            event_ts timestamp_ntz, feed_no long, event_id string, category string""",
            ("lead_id", "slot"),
        ),
        "alerts": KeyedTable(
            """
            event_id string, lead_id long, category string,
            alert_ts timestamp_ntz, resolved_ts timestamp_ntz""",
            ("lead_id",),
        ),
        "clock": KeyedTable("event_ts timestamp_ntz"),
    }

    def result(self) -> DataFrame:
        store = self.stored()
        max_event_ts = store.read("clock").scalar()
        return store.read("alerts").where(
            col("alert_ts") < coalesce("resolved_ts", max_event_ts)
        )

    def _changes(self, feed: DataFrame) -> DataFrame:
        category = self.warehouse.catalog.stage_category("to_funnel_id", "to_status_id")
        return filter_events_by_type(decode_events(feed), STATUS_CHANGED).select(
            "lead_id",
            time_bucket_start("event_ts", self.idle_seconds).alias("slot"),
            col("event_ts").alias("first_ts"),
            *FEED_ORDER,
            category.alias("category"),
        )

    @staticmethod
    def _per_slot(df: DataFrame) -> DataFrame:
        """Return the first timestamp and last change per lead and bucket. Duplicates are safe."""
        aggregated = df.groupBy("lead_id", "slot").agg(
            F.min("first_ts").alias("first_ts"),
            F.max(struct(*FEED_ORDER, "category")).alias("last"),
        )
        return aggregated.select("lead_id", "slot", "first_ts", "last.*")

    def _apply(self, batch: DataFrame, store: UpsertTables) -> None:
        with cached(self._per_slot(batch)) as updates:
            lead_buckets = store.read(
                "slots", among=updates.select("lead_id").distinct()
            )
            existing = lead_buckets.join(updates, ["lead_id", "slot"], "left_semi")
            upserted = store.upsert(
                "slots", self._per_slot(updates.unionByName(existing))
            )
        lead_ids = upserted.select("lead_id").distinct()
        next_change_ts = lead("first_ts").over(
            Window.partitionBy("lead_id").orderBy("slot")
        )
        candidates = store.read("slots", among=lead_ids).select(
            "event_id",
            "lead_id",
            "category",
            add_seconds("event_ts", self.idle_seconds).alias("alert_ts"),
            next_change_ts.alias("resolved_ts"),
        )
        alerts = candidates.where(col("category").isin(*OPEN_CATEGORIES)).where(
            "resolved_ts IS NULL OR resolved_ts > alert_ts"
        )
        store.upsert("alerts", alerts, replacing=lead_ids)
        event_times = store.read("clock").union(upserted.select("event_ts"))
        store.replace("clock", event_times.agg(F.max("event_ts").alias("event_ts")))


class TagResponse(StreamJob):
    """Finds the first stage change, if any, within a time limit after an advisor is tagged.

    The bucket width equals the limit, so a response falls in the tag event's bucket or the next.
    """

    allowed_seconds = SECONDS_PER_DAY

    tables = {
        # Advisor tag events and stage change timestamps (the latter with null event_id and advisor).
        "signals": KeyedTable(
            "lead_id long, event_ts timestamp_ntz, event_id string, advisor string",
            sorted_by=("lead_id", "event_ts"),
        ),
        "responses": KeyedTable(
            """
            event_id string, advisor string, lead_id long,
            tagged_ts timestamp_ntz, moved_ts timestamp_ntz, wait_seconds long""",
            ("event_id", "advisor"),
        ),
    }

    def result(self) -> DataFrame:
        return self.stored().read("responses")

    def _changes(self, feed: DataFrame) -> DataFrame:
        events = filter_events_by_type(decode_events(feed), TAG_ADDED, STATUS_CHANGED)
        return events.select(
            "event_id", "lead_id", "event_type", "event_ts", "added_tags"
        )

    def _signals(self, events: DataFrame) -> DataFrame:
        tag_events = get_advisor_tag_events(events, self.warehouse.roster)
        stage_changes = filter_events_by_type(events, STATUS_CHANGED).select(
            "lead_id", "event_ts"
        )
        signals = tag_events.withColumnRenamed("tagged_ts", "event_ts")
        return signals.unionByName(stage_changes, allowMissingColumns=True).distinct()

    def _by_slot(self, signals: DataFrame) -> DataFrame:
        """Assign signals to time buckets, replicating stage changes into the previous bucket."""
        bucket = time_bucket_start("event_ts", self.allowed_seconds)
        change_buckets = array(bucket, add_seconds(bucket, -self.allowed_seconds))
        buckets = when(isnull("advisor"), change_buckets).otherwise(array(bucket))
        return signals.withColumn("slot", explode(buckets))

    @scratch_scope()
    def _apply(self, batch: DataFrame, store: UpsertTables) -> None:
        keys = ["lead_id", "slot"]
        new_signals = store.upsert(
            "signals", self._signals(materialize(batch, "batch"))
        )
        affected_keys = self._by_slot(new_signals).select(*keys).distinct()
        candidates = store.read("signals").where(
            build_pruning_filter(new_signals.select("lead_id"))
        )
        signals = semi_join(self._by_slot(candidates), affected_keys, ["event_ts"])

        lookahead_window = (
            Window.partitionBy(*keys)
            .orderBy(desc("event_ts"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        next_changes = (
            signals.groupBy(*keys, "event_ts")
            .agg(F.max(when(isnull("advisor"), col("event_ts"))).alias("move_ts"))
            .withColumn("move_ts", F.min("move_ts").over(lookahead_window))
        )
        wait_seconds = seconds_between("event_ts", "move_ts")
        is_within_limit = wait_seconds <= self.allowed_seconds
        tag_events = signals.where(isnotnull("advisor")).distinct()
        responses = tag_events.join(next_changes, [*keys, "event_ts"]).select(
            "event_id",
            "advisor",
            "lead_id",
            col("event_ts").alias("tagged_ts"),
            when(is_within_limit, col("move_ts")).alias("moved_ts"),
            when(is_within_limit, wait_seconds).alias("wait_seconds"),
        )
        store.upsert("responses", responses)
