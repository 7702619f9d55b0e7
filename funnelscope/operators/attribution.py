"""Attribution of leads to advisors for reporting.

Each lead's advisor list is small, bounded by the roster size, so once tag timestamps are joined in,
the remaining logic uses row-level column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    exists,
    get,
    inline,
    isnotnull,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)

from funnelscope.functions.columns import (
    ColumnOrName,
    as_column,
    collect_map,
    constant,
    with_columns_no_pushdown,
)
from funnelscope.functions.text import (
    normalize_text,
    normalize_str,
    split_normalized_values,
    search_key,
    search_key_str,
)
from funnelscope.operators.events import (
    TAG_ADDED,
    get_advisor_tag_events,
    filter_events_by_type,
)
from funnelscope.operators.journeys import Journeys
from funnelscope.operators.mentions import (
    match_first_advisor,
    match_advisors_exact,
    with_tagged_advisors,
)
from funnelscope.operators.ordered import LastNonNull, RunningCount
from funnelscope.operators.roster import Roster

# Lead ownership criteria, as labelled in the audit output.
NO_ADVISOR = "sin asesor"
SOLE_ADVISOR = "único"
BY_MAILBOX = "buzón"
BY_LATEST_TAG = "etiqueta más reciente"
TIE = "empate"


def with_tag_dates(cards: DataFrame, events: DataFrame, roster: Roster) -> DataFrame:
    """Add ``tag_dates``: each ``advisor`` on the card and when they were last tagged.

    ``tagged_ts`` is null if the feed has no matching tag event. Advisors who were previously tagged
    but are no longer on the card are excluded.
    """
    last_tagged = (
        get_advisor_tag_events(events, roster)
        .groupBy("lead_id", "advisor")
        .agg(F.max("tagged_ts").alias("tagged_ts"))
        .groupBy("lead_id")
        .agg(collect_map("advisor", "tagged_ts").alias("tagged"))
    )
    tag_dates = transform(
        "advisors",
        lambda name: struct(
            name.alias("advisor"), col("tagged")[name].alias("tagged_ts")
        ),
    )
    joined = with_tagged_advisors(cards, roster).join(last_tagged, "lead_id", "left")
    return joined.withColumn("tag_dates", tag_dates).drop("advisors", "tagged")


def with_owners(leads: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """Add the lead's ``owners``, selected from ``tag_dates``, and the deciding ``criterion``.

    With several advisors, prefer the only one whose name contains the mailbox, then the only one
    with the latest tag. Otherwise it is a tie and all own the lead. Tags added after ``cutoff``, if
    given, are ignored; undated tags are treated as the oldest.
    """
    candidates = col("tag_dates")
    if cutoff is not None:
        candidates = F.filter(
            candidates, lambda tag: coalesce(tag["tagged_ts"], cutoff) <= cutoff
        )
    with_candidates = with_columns_no_pushdown(
        leads, {"candidates": candidates, "mailbox_key": normalize_text("mailbox")}
    )

    names = col("candidates.advisor")
    mailbox = nullif("mailbox_key", lit(""))
    latest_ts = array_max("candidates.tagged_ts")
    mailbox_matches = F.filter(
        names, lambda name: normalize_text(name).contains(mailbox)
    )
    latest_tag_matches = F.filter(
        "candidates", lambda tag: tag["tagged_ts"] == latest_ts
    )["advisor"]

    def build_decision(criterion: str, owners: Column) -> Column:
        return struct(lit(criterion).alias("criterion"), owners.alias("owners"))

    decision = (
        when(size(names) == 0, build_decision(NO_ADVISOR, names))
        .when(size(names) == 1, build_decision(SOLE_ADVISOR, names))
        .when(size(mailbox_matches) == 1, build_decision(BY_MAILBOX, mailbox_matches))
        .when(
            size(latest_tag_matches) == 1,
            build_decision(BY_LATEST_TAG, latest_tag_matches),
        )
        .otherwise(build_decision(TIE, names))
    )
    return with_candidates.select("*", inline(array(decision))).drop(
        "candidates", "mailbox_key"
    )


def assigned_owner() -> Column:
    """Return the sole owner of a multi-advisor lead, else null. Requires :func:`with_owners`."""
    return when(col("criterion").isin(BY_MAILBOX, BY_LATEST_TAG), get("owners", 0))


def has_status(statuses: Sequence[str]) -> Column:
    """Check whether any of the lead's business statuses is in ``statuses``."""
    allowed_statuses = constant(
        [normalize_str(status) for status in statuses], "array<string>"
    )
    return arrays_overlap(split_normalized_values("business_status"), allowed_statuses)


def is_reportable(statuses: Sequence[str]) -> Column:
    """Check whether the lead has a ruling, parseable or not, and a status in ``statuses``."""
    return col("ruling_raw").isNotNull() & has_status(statuses)


def has_tag_text(text: str) -> Column:
    """Check whether the lead's tags contain ``text``, ignoring case and accents."""
    return search_key("tags_text").contains(search_key_str(text))


def candidate_pairs(leads: DataFrame, roster: Roster) -> DataFrame:
    """Return one row per lead and ``advisor`` whose name appears in full in its tags."""
    return match_advisors_exact(leads, roster)


def _is_same_advisor(name: Column, advisor: ColumnOrName = "advisor") -> Column:
    return (name == as_column(advisor)) | (
        normalize_text(name) == normalize_text(advisor)
    )


def has_other_owner(advisor: ColumnOrName = "advisor") -> Column:
    """Check whether the lead has an ``owner`` other than ``advisor``."""
    return isnotnull("owner") & ~_is_same_advisor(col("owner"), advisor)


def filter_by_live_owner(pairs: DataFrame) -> DataFrame:
    return pairs.where(~has_other_owner())


def filter_by_cutoff_owners(pairs: DataFrame) -> DataFrame:
    """Drop the pairs whose advisor is not among the lead's ``owners`` at a cutoff.

    A lead whose advisors were all tagged after the cutoff is not attributed to anyone. Ownership
    cannot be determined for a lead without ``tag_dates``, so all its pairs are kept.
    """
    has_no_tag_dates = coalesce(array_size("tag_dates"), lit(0)) == 0
    return pairs.where(
        has_no_tag_dates | exists("owners", lambda owner: _is_same_advisor(owner))
    )


def attribute_movements(journeys: Journeys, roster: Roster) -> DataFrame:
    """Return each movement with the latest ``advisor`` tagged as of then, and its ``tagged_ts``.

    This as-of join sorts tag events together with the movements and forward-fills the latest tag,
    avoiding a many-to-many join between a lead's tag events and movements.
    """
    events = filter_events_by_type(journeys.events, TAG_ADDED).select(
        "lead_id", *journeys.order, "added_tags"
    )
    tag_events = match_first_advisor(events, "added_tags", roster)
    advisor_tag = when(
        isnotnull("advisor"), struct("advisor", col("event_ts").alias("tagged_ts"))
    )
    merged = journeys.movements_among(tag_events).annotate(
        step=RunningCount("is_movement"), tagging=LastNonNull(advisor_tag)
    )
    movements = merged.rows.where("is_movement")
    return movements.select("lead_id", "step", "event_ts", "stage", "tagging.*")
