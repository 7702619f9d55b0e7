"""Match tags in a DataFrame against an advisor roster of any size.

Small rosters are matched with inline expressions, which is cheaper than a join. For large rosters,
each distinct tag is matched once to build a lookup table that is joined back, so the cost scales
with distinct tags times roster size rather than total tags times roster size. Both strategies
return the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
)

from funnelscope.functions.columns import with_columns_no_pushdown
from funnelscope.operators.roster import Roster
from funnelscope.operators.skew import HotKeys, max_broadcast_keys
from funnelscope.session import materialize, observe_metrics

# Maximum roster size to match inline on every row.
MAX_DIRECT_NAMES = 64

# Estimated size of a broadcast key, used to convert a lookup table's text size to a key count.
_KEY_BYTES = 50


def match_advisors_by_tags(rows: DataFrame, tags: str, roster: Roster) -> DataFrame:
    """Return each row at least once per ``advisor`` matching its tags, dropping ``tags``."""
    if _can_inline_roster(roster):
        return rows.withColumn("advisor", explode(roster.named_by(tags))).drop(tags)
    exploded = rows.withColumn("tag", explode(array_distinct(tags))).drop(tags)
    return _look_up(exploded, "tag", roster.named_by(array("tag"))).drop("tag")


def match_first_advisor(rows: DataFrame, tags: str, roster: Roster) -> DataFrame:
    """Replace ``tags`` with the first matching ``advisor`` in roster order and deduplicate.

    Rows that are equal in all other columns must have equal tags.
    """
    if _can_inline_roster(roster):
        first_advisor = explode(F.slice(roster.named_by(tags), 1, 1))
        return rows.withColumn("advisor", first_advisor).drop(tags).distinct()
    exploded = rows.withColumn("tag", explode(array_distinct(tags))).drop(tags)
    grouped = _look_up(
        exploded, "tag", _indexed_advisor_matches("tag", roster)
    ).groupBy(*rows.drop(tags).columns)
    return grouped.agg(F.min("advisor")["name"].alias("advisor"))


def with_tagged_advisors(cards: DataFrame, roster: Roster) -> DataFrame:
    """Add an ``advisors`` array of the advisors matching each card's tags, in roster order."""
    if _can_inline_roster(roster):
        return cards.withColumn("advisors", roster.named_by("tags"))
    exploded = cards.select("lead_id", explode(array_distinct("tags")).alias("tag"))
    sorted_advisors = sort_array(collect_set("advisor"))["name"].alias("advisors")
    advisors_by_lead = (
        _look_up(exploded, "tag", _indexed_advisor_matches("tag", roster))
        .groupBy("lead_id")
        .agg(sorted_advisors)
    )
    joined = cards.join(advisors_by_lead, "lead_id", "left")
    return joined.withColumn("advisors", coalesce("advisors", array()))


def match_advisors_exact(leads: DataFrame, roster: Roster) -> DataFrame:
    """Return one row per lead and ``advisor`` whose exact name appears in its ``tags_text``."""
    return _match_by_tags_text(leads, roster, roster.spelled_in("tags_text"))


def match_advisors_normalised(leads: DataFrame, roster: Roster) -> DataFrame:
    """Like :func:`match_advisors_exact`, but ignoring case and accents."""
    return _match_by_tags_text(leads, roster, roster.found_in("tags_text"))


def with_text_matches(
    leads: DataFrame, roster: Roster, /, **rules: Column
) -> DataFrame:
    """Add an array column per rule, listing the advisors it matches in a lead's ``tags_text``."""
    if _can_inline_roster(roster):
        return with_columns_no_pushdown(leads, rules)
    leads = materialize(leads, "tags")
    entries = with_columns_no_pushdown(
        leads.select("tags_text").dropna().distinct(), rules
    )
    match_count = size(concat(*rules))
    joined = _join_dictionary(
        leads, entries.where(match_count > 0), "tags_text", match_count, "left"
    )
    return joined.select(
        *leads.columns, *(coalesce(c, array()).alias(c) for c in rules)
    )


def _indexed_advisor_matches(tag: str, roster: Roster) -> Column:
    """Return the advisors matching a tag as an array of (roster position, ``name``) structs."""
    return transform(
        roster.named_by(array(tag)),
        lambda name: struct(array_position(roster.names, name), name.alias("name")),
    )


def _match_by_tags_text(leads: DataFrame, roster: Roster, matches: Column) -> DataFrame:
    if _can_inline_roster(roster):
        return leads.withColumn("advisor", explode(matches))
    return _look_up(leads, "tags_text", matches)


def _can_inline_roster(roster: Roster) -> bool:
    return len(roster.advisors) <= MAX_DIRECT_NAMES


def _look_up(rows: DataFrame, text: str, matches: Column) -> DataFrame:
    """Evaluate ``matches`` once per distinct ``text`` and join back one row per ``advisor``."""
    rows = materialize(rows.dropna(subset=text), "tags")
    entries = rows.select(text).distinct().withColumn("advisor", explode(matches))
    return _join_dictionary(rows, entries, text, lit(1)).select(
        *rows.columns, "advisor"
    )


def _join_dictionary(
    rows: DataFrame, entries: DataFrame, text: str, names: Column, how: str = "inner"
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it fits and a skew-aware join otherwise.

    Args:
        entries: The lookup table.
        text: Name of the join key column.
        names: Number of advisor names per entry, used to estimate the broadcast size.
    """
    estimated_size = coalesce(
        F.sum(1 + names + octet_length(text) / _KEY_BYTES), lit(0)
    )
    entries, metrics = observe_metrics(entries, keys=estimated_size)
    lookup = materialize(entries, "dictionary")
    if metrics.get["keys"] <= max_broadcast_keys(rows.sparkSession):
        return rows.join(broadcast(lookup), text, how)
    id_columns = [name for name in ("lead_id", "event_id") if name in rows.columns]
    return HotKeys.sampled(rows, [text]).join(rows, lookup, id_columns, how)
