"""Build the stage history and its derived views: timeline, route, funnel changes and pivot."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from funnelscope.functions.columns import (
    collect_map,
    constant_map,
    is_in_integers,
    concat_ordered,
    deduplicate_column_names,
)
from funnelscope.functions.labels import (
    NO_FUNNEL,
    NO_PREVIOUS_STAGE,
    NO_STAGE,
    fill_null,
    stage_heading,
    stage_label,
)
from funnelscope.functions.times import (
    days_between,
    is_at_or_before,
    format_datetime,
    timestamp_literal,
)
from funnelscope.operators.catalog import Catalog
from funnelscope.operators.events import STAGE_ID_COLUMNS
from funnelscope.operators.journeys import (
    MOVEMENT_COLUMNS,
    Journeys,
    movement_stage_lookups,
)
from funnelscope.operators.ordered import (
    Lead,
    OrderedGroups,
    RowNumber,
    Lag,
    max_group_rows,
)
from funnelscope.operators.skew import MAX_HOT_KEYS, HotKeys
from funnelscope.session import run_concurrently
from funnelscope.settings import SettingsError

# Card columns denormalized onto each of a lead's history rows.
CARD_COLUMNS = (
    "created_ts",
    "mailbox",
    "business_status",
    "ruling_raw",
    "ruling_date",
    "amount_raw",
    "amount",
    "loss_reason",
)

# Columns present in every history table, regardless of its writer.
HISTORY_COLUMNS = (
    "lead_id",
    "step",
    "event_ts",
    "funnel",
    "stage",
    "prev_stage",
    "days_prev",
    *CARD_COLUMNS,
    "tags_text",
)

TIMELINE_COLUMNS = (
    "step",
    "event_ts",
    "prev_label",
    "stage_label",
    "days_prev",
    "days_in_stage",
    "is_last",
)

# A lead's movements are split into parts of at most this size for storage and string aggregation.
MOVEMENTS_PER_PART = 100_000
PART_KEYS = ("lead_id", "part_no")

# Stored movement columns required to build routes, timelines and states.
STEP_COLUMNS = (
    *(*PART_KEYS, "step", "event_ts", "funnel", "stage", "prev_stage"),
    *("days_prev", "earlier_funnel", "next_ts"),
)

# IDs used to look up the funnel and stage names in a history row.
NAME_ID_COLUMNS = (*STAGE_ID_COLUMNS, "earlier_funnel_id")

PIVOT_KEYS = ("lead_id", "current_funnel", "changes_text")

# A pivot has one column per stage, and the number of stages depends on configuration.
MAX_PIVOT_COLUMNS = 10_000


def build_history_rows(
    journeys: Journeys, leads: DataFrame | None = None, *extra_columns: str
) -> DataFrame:
    """Return each movement with its lead's card values and the days since the previous movement.

    Tags can be long, so they are stored only on the first row of the lead's latest second. Each
    row includes ``earlier_funnel`` and ``next_ts`` from adjacent rows so readers can avoid a
    window, and ``NAME_ID_COLUMNS`` so names can be refreshed without reading the events.

    Args:
        leads: The output of ``journeys.summary()``, if already materialized.
        extra_columns: Additional columns of ``leads`` to include on each row.
    """
    leads = journeys.summary() if leads is None else leads
    return _build_history_from_steps(
        partial(journeys.steps, leads=leads), journeys.catalog, extra_columns
    )


def build_bucketed_history(
    journeys: Journeys, leads: DataFrame, buckets: int, *extra_columns: str
) -> list[DataFrame]:
    """Build history rows from stored leads and events for a table bucketed by ``PART_KEYS``.

    The rows match :func:`build_history_rows`. A non-skewed lead has one part, so its bucket is
    known before its steps are numbered. The first DataFrame builds those leads in their buckets to
    avoid shuffling the output. Any hot leads form a second DataFrame, which is numbered in slices.
    """
    spark = leads.sparkSession
    oversized_leads = leads.where(
        col("movements") > min(MOVEMENTS_PER_PART, max_group_rows(spark))
    )
    # The events may also contain hot keys that are absent from ``leads``.
    hot_leads, sampled_hot_keys = run_concurrently(
        spark,
        lambda: oversized_leads.select("lead_id")
        .orderBy("lead_id")
        .take(MAX_HOT_KEYS + 1),
        lambda: HotKeys.sampled(journeys.events, ["lead_id"]),
    )
    if len(hot_leads) > MAX_HOT_KEYS:
        return [build_history_rows(journeys, leads, *extra_columns)]
    is_hot = (
        is_in_integers("lead_id", (row.lead_id for row in hot_leads))
        | sampled_hot_keys.is_hot()
    )

    def repartition_by_bucket(rows: DataFrame) -> DataFrame:
        # Spark would constant-fold a plain literal and lose track of the bucket partitioning.
        part_no = when(isnotnull("lead_id"), lit(1).cast("long"))
        return rows.withColumn("part_no", part_no).repartition(buckets, *PART_KEYS)

    build_non_skewed_steps = journeys.where(~is_hot).dealt_steps
    build_steps = partial(
        build_non_skewed_steps,
        leads=leads.where(~is_hot),
        deal=repartition_by_bucket,
        keys=PART_KEYS,
    )
    history_dfs = [
        _build_history_from_steps(build_steps, journeys.catalog, extra_columns)
    ]
    if hot_leads or sampled_hot_keys.slices.num_rows:
        history_dfs.append(
            build_history_rows(
                journeys.where(is_hot), leads.where(is_hot), *extra_columns
            )
        )
    return history_dfs


def _build_history_from_steps(
    build_steps: Callable[..., DataFrame],
    catalog: Catalog,
    extra_columns: Sequence[str],
) -> DataFrame:
    card_columns = (*CARD_COLUMNS, *catalog.rules.extra_fields)
    steps = build_steps(
        *(*card_columns, *extra_columns, "tags_text", "last_ts"),
        prev_ts=Lag("event_ts"),
        earlier_funnel_id=Lag("to_funnel_id"),
        next_ts=Lead("event_ts"),
    )
    is_first_at_last_ts = expr(
        "event_ts = last_ts AND prev_ts IS DISTINCT FROM last_ts"
    )
    return steps.select(
        *MOVEMENT_COLUMNS,
        days_between("prev_ts", "event_ts").alias("days_prev"),
        *card_columns,
        when(is_first_at_last_ts, col("tags_text")).alias("tags_text"),
        catalog.funnel("earlier_funnel_id").alias("earlier_funnel"),
        *("funnel_order", "stage_sort", "next_ts", *NAME_ID_COLUMNS),
        _part_no(steps),
        *extra_columns,
    )


def refresh_history_names(
    rows: DataFrame, leads: DataFrame, catalog: Catalog
) -> DataFrame:
    """Apply current names to these leads' stored history rows without shuffling them.

    Args:
        leads: Each ``lead_id`` to keep, with its number of ``parts`` and current ``mailbox``.
    """
    matched_rows = join_by_part(
        rows.drop("mailbox"), leads.select("lead_id", "parts", "mailbox")
    )
    lookups = movement_stage_lookups(catalog) | {
        "earlier_funnel": catalog.funnel("earlier_funnel_id")
    }
    return matched_rows.withColumns(lookups).select(
        *(f"`{name}`" for name in rows.columns)
    )


def join_by_part(
    steps: DataFrame, per_lead: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join steps to a table that has few rows per lead and includes the lead's ``parts`` count.

    That table's rows are replicated per part to avoid shuffling steps already bucketed by part.
    """
    per_part = per_lead.withColumn("part_no", explode(sequence(lit(1), "parts")))
    return steps.join(per_part.drop("parts").hint("merge"), list(PART_KEYS), how)


def get_steps_as_of(history: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the ``STEP_COLUMNS`` of a stored history as of the cutoff."""
    steps = history.select(*STEP_COLUMNS).where(is_at_or_before("event_ts", cutoff))
    return steps.withColumn(
        "next_ts", when(is_at_or_before("next_ts", cutoff), col("next_ts"))
    )


def get_history_as_of(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a stored history as of the cutoff, with each lead's tags on its last remaining row."""
    is_within_cutoff = is_at_or_before("event_ts", cutoff)
    per_lead = history.groupBy("lead_id").agg(
        F.max("tags_text").alias("lead_tags"),
        F.max(when(is_within_cutoff, col("step"))).alias("last_step"),
    )
    rows = (
        OrderedGroups.of(history.where(is_within_cutoff), ["lead_id"], ["step"])
        .join(per_lead)
        .rows
    )
    tags = when(col("step") == col("last_step"), col("lead_tags"))
    return rows.withColumn("tags_text", tags).drop("lead_tags", "last_step")


def build_timeline(movements: OrderedGroups, as_of: datetime) -> OrderedGroups:
    """Add the ``TIMELINE_COLUMNS``: readable labels and the days before and after each movement."""

    def add_timeline_columns(rows: DataFrame) -> DataFrame:
        return label_steps(
            rows.withColumn("days_prev", days_between("prev_ts", "event_ts")), as_of
        )

    return movements.annotate(
        step=RowNumber(),
        earlier_funnel=Lag("funnel"),
        prev_ts=Lag("event_ts"),
        next_ts=Lead("event_ts"),
    ).transform(add_timeline_columns)


def label_steps(steps: DataFrame, as_of: datetime) -> DataFrame:
    """Add the :func:`build_timeline` columns to rows that already have the ``STEP_COLUMNS``.

    The previous stage is labelled with the previous row's funnel, for consistency with what the
    reader saw on that row. The last stage's duration is measured up to ``as_of``.
    """
    return steps.withColumns(
        {
            "prev_label": stage_label("earlier_funnel", "prev_stage"),
            "stage_label": stage_label("funnel", "stage"),
            "days_in_stage": days_between(
                "event_ts", coalesce("next_ts", timestamp_literal(as_of))
            ),
            "is_last": isnull("next_ts"),
        }
    )


def part_for_step(step: str) -> Column:
    """Return the 1-based part number for a step."""
    return expr(f"({step} - 1) DIV {MOVEMENTS_PER_PART} + 1")


def _part_no(steps: DataFrame) -> Column:
    """Return ``part_no``, reusing the column if present because Spark knows its partitioning."""
    return (
        col("part_no")
        if "part_no" in steps.columns
        else part_for_step("step").alias("part_no")
    )


def _append_timestamp(text: Column) -> Column:
    return concat(text, lit(" ("), format_datetime("event_ts"), lit(")"))


def route_parts(steps: DataFrame, keys: Sequence[str] = ("lead_id",)) -> DataFrame:
    """Format each lead's journey as readable text, in parts of bounded length.

    Only leads with very many movements have multiple parts. Joining the parts with ' → ' in
    ``part_no`` order gives the full route.
    """
    initial_stage = when(col("step") == 1, fill_null("prev_stage", NO_PREVIOUS_STAGE))
    segment = concat_ws(
        " → ",
        initial_stage,
        _append_timestamp(fill_null(stage_label("funnel", "stage"), NO_STAGE)),
    )
    segments = steps.select(*keys, "step", _part_no(steps), segment.alias("stop"))
    return segments.groupBy(*keys, "part_no").agg(
        count("*").alias("movements"),
        concat_ordered("step", "stop", " → ").alias("route"),
    )


def concat_route_parts(
    parts: DataFrame, keys: Sequence[str] = ("lead_id",)
) -> DataFrame:
    """Combine :func:`route_parts` into each lead's full ``route`` and ``movements`` count."""
    return parts.groupBy(*keys).agg(
        F.sum("movements").alias("movements"),
        concat_ordered("part_no", "route", " → ").alias("route"),
    )


def build_routes(steps: DataFrame) -> DataFrame:
    """Format each lead's journey as one line. Only pre-aggregated parts go to a single task."""
    return concat_route_parts(route_parts(steps))


def _aggregate_moves(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    funnel_sort_key = when(isnotnull("current_funnel"), col(order))
    return rows.groupBy(*keys).agg(
        max_by("current_funnel", funnel_sort_key).alias("current_funnel"),
        F.sum("changes").alias("changes"),
        concat_ordered(order, "changes_text", "; ").alias("changes_text"),
    )


def funnel_move_parts(steps: DataFrame) -> DataFrame:
    """Compute :func:`funnel_moves` for each part of a lead's steps; see :func:`route_parts`."""
    is_funnel_change = expr("prev_funnel != '' AND prev_funnel IS DISTINCT FROM funnel")
    change_text = _append_timestamp(
        concat_ws(" → ", "prev_funnel", fill_null("funnel", NO_FUNNEL))
    )
    rows = steps.select(
        "lead_id",
        "step",
        _part_no(steps),
        col("funnel").alias("current_funnel"),
        when(is_funnel_change, 1).otherwise(0).alias("changes"),
        when(is_funnel_change, change_text).alias("changes_text"),
    )
    return _aggregate_moves(rows, ["lead_id", "part_no"], "step")


def funnel_moves(steps: DataFrame) -> DataFrame:
    """Return each lead's current funnel with a count and one-line summary of its funnel changes.

    Changes are detected from each event's own previous funnel, which is robust to missing events.
    """
    return _aggregate_moves(funnel_move_parts(steps), ["lead_id"], "part_no")


def get_first_stage_entries(movements: DataFrame) -> DataFrame:
    """Return the first entry timestamp and the entry count per lead, funnel and stage."""
    return movements.groupBy(
        "lead_id", stage_heading("funnel", "stage").alias("stage_column")
    ).agg(F.min("event_ts").alias("first_ts"), count("*").alias("entries"))


def collect_stage_headings(steps: DataFrame) -> list[str]:
    """Collect the observed stage headings, ordered by funnel order, stage sort and name.

    Raises:
        SettingsError: If they exceed ``MAX_PIVOT_COLUMNS``; :func:`get_first_stage_entries` has
            no limit.
    """
    observed = (
        steps.select("funnel", "stage", "funnel_order", "stage_sort")
        .distinct()
        .groupBy(stage_heading("funnel", "stage").alias("heading"))
        .agg(F.min(struct("funnel_order", "stage_sort", "stage")).alias("place"))
    )
    ordered = observed.orderBy("place", "heading").take(MAX_PIVOT_COLUMNS + 1)
    if len(ordered) > MAX_PIVOT_COLUMNS:
        raise SettingsError(f"a pivot has at most {MAX_PIVOT_COLUMNS} stages")
    return [row.heading for row in ordered]


def pivot_stages(
    steps: DataFrame, headings: Sequence[str], move_parts: DataFrame
) -> DataFrame:
    """Pivot to one row per lead: current funnel, funnel changes and first entry time per heading.

    Args:
        move_parts: The output of :func:`funnel_move_parts` for ``steps``.
    """
    index_by_heading = constant_map(
        {heading: index for index, heading in enumerate(headings)}, "string", "int"
    )
    heading_index = index_by_heading[stage_heading("funnel", "stage")].alias("number")
    entries = steps.select("lead_id", _part_no(steps), heading_index, "event_ts")
    earliest_ts = F.min("event_ts").alias("event_ts")
    # Stage entries are sparse, so keep a lead's timestamps in a map until all sorting is done.
    first_entries = (
        entries.groupBy(*PART_KEYS, "number")
        .agg(earliest_ts)
        .repartition("lead_id")
        .groupBy("lead_id", "number")
        .agg(earliest_ts)
        .groupBy("lead_id")
        .agg(collect_map("number", "event_ts").alias("entered"))
    )
    moves = _aggregate_moves(move_parts, ["lead_id"], "part_no")
    first_entry_exprs = (f"entered[{index}]" for index in range(len(headings)))
    pivoted = moves.join(first_entries, "lead_id").selectExpr(
        *PIVOT_KEYS, *first_entry_exprs
    )
    return pivoted.toDF(*deduplicate_column_names([*PIVOT_KEYS, *headings]))
