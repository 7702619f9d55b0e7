"""Classify stages and leads into the eight report categories."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit, when

from funnelscope.functions.columns import (
    ColumnOrName,
    as_column,
    constant,
    constant_map,
)
from funnelscope.functions.text import normalize_text, normalize_str
from funnelscope.settings import (
    CATEGORIES,
    DEFERRED,
    LOST,
    NO_CAPACITY,
    WON,
    BusinessRules,
)


def _category_by_stage(rules: BusinessRules) -> dict[str, str]:
    return {
        normalize_str(name): category
        for category, stage_names in rules.category_stages.items()
        for name in stage_names
    }


def lookup_category(stage: ColumnOrName, rules: BusinessRules) -> Column:
    """Look up the stage's category, returning null if no rule matches."""
    return coalesce(
        constant_map(_category_by_stage(rules), "string", "string")[
            normalize_text(stage)
        ],
        when(as_column(stage).contains(rules.deferred_marker), DEFERRED),
    )


def stage_category(stage: ColumnOrName, rules: BusinessRules) -> Column:
    """Return the stage's category. Null and unmatched stages default to ``NO_CAPACITY``."""
    return coalesce(lookup_category(stage, rules), lit(NO_CAPACITY))


def classify_stage_name(stage: str | None, rules: BusinessRules) -> str:
    """Pure-Python equivalent of :func:`stage_category` for catalog stage names."""
    default = DEFERRED if rules.deferred_marker in (stage or "") else NO_CAPACITY
    return _category_by_stage(rules).get(normalize_str(stage), default)


def is_won_stage(
    stage: str, rules: BusinessRules, known_stages: Collection[str] = ()
) -> Column:
    """Return whether the stage is a win. ``known_stages`` are classified once, not per row."""
    won_stages = [
        name for name in known_stages if classify_stage_name(name, rules) == WON
    ]
    fast_path = when(col(stage).isin(*known_stages), col(stage).isin(won_stages))
    return fast_path.otherwise(stage_category(stage, rules) == WON)


def lead_category(
    category: ColumnOrName, loss_reason: ColumnOrName, rules: BusinessRules
) -> Column:
    """Return ``category``, or ``NO_CAPACITY`` if the lead was lost for being unqualified."""
    category = as_column(category)
    if not rules.no_capacity_reasons:
        return category
    pattern = "|".join(
        re.escape(normalize_str(reason)) for reason in rules.no_capacity_reasons
    )
    is_unqualified = (category == LOST) & normalize_text(loss_reason).rlike(pattern)
    return when(is_unqualified, NO_CAPACITY).otherwise(category)


def category_sort_order(category: ColumnOrName) -> Column:
    """Return the category's 1-based position in display order."""
    return array_position(
        constant(CATEGORIES, "array<string>"), as_column(category)
    ).cast("int")
