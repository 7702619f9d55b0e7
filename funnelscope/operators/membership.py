"""Evaluate key membership in multiple lists with a single join.

Each key is joined to the names of the lists that contain it. No rows are dropped or duplicated, so
the results can be used anywhere in a condition: negated, with ``OR`` or in a ``CASE``. Unlike
Spark's built-in ``NOT IN``, this never requires broadcasting a list.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from funnelscope.functions.columns import constant
from funnelscope.operators.skew import HotKeys
from funnelscope.session import materialize, observe_metrics

# Column identifying the list that a key belongs to.
LIST_KEY_COLUMN = "_listed_for"


class MembershipPredicate:
    """A membership check of one column against materialized lists, with SQL null semantics.

    Args:
        members: Distinct rows of the key column and ``LIST_KEY_COLUMN`` (omitted for a single
            list). Lists may be any length, but their number must be bounded, e.g. by the roster.
        null_is_a_key: Match null like any other key, as ``EXISTS`` does. Otherwise, follow ``IN``:
            a null key yields false only for an empty list, and a list with a null never does.

    Attributes:
        name: The column that :func:`with_membership_flags` adds for this predicate.
    """

    def __init__(self, members: DataFrame, null_is_a_key: bool = False) -> None:
        self.key = members.columns[0]
        self.name = f"_answer_{uuid.uuid4().hex}"
        self._varies = LIST_KEY_COLUMN in members.columns
        self._null_is_a_key = null_is_a_key
        members, observation = observe_metrics(
            members if self._varies else members.withColumn(LIST_KEY_COLUMN, lit("")),
            filled=to_json(collect_set(LIST_KEY_COLUMN)),
            with_null=to_json(
                collect_set(when(isnull(self.key), col(LIST_KEY_COLUMN)))
            ),
        )
        by_key = materialize(members, "listed").groupBy(self.key)
        self.per_key = by_key.agg(collect_list(LIST_KEY_COLUMN).alias(self.name))
        self._filled = constant(json.loads(observation.get["filled"]), "array<string>")
        self._with_null = constant(
            json.loads(observation.get["with_null"]), "array<string>"
        )

    def sql(self, list_key_expr: str) -> str:
        """Return the predicate's SQL for the list named by the SQL expression ``list_key_expr``."""
        list_key_expr = list_key_expr if self._varies else "''"
        return (
            f"CASE WHEN array_contains({self.name}.holding, {list_key_expr}) THEN true "
            f"WHEN array_contains({self.name}.unsure, {list_key_expr}) THEN NULL ELSE false END"
        )

    def answer(self) -> Column:
        """Return the lists where membership is true or unknown. Requires the ``per_key`` join."""
        matching_lists = col(self.name)
        is_null_key = isnull(self.key)
        if self._null_is_a_key:
            matching_lists = when(is_null_key, self._with_null).otherwise(
                matching_lists
            )
            indeterminate_lists = constant([], "array<string>")
        else:
            indeterminate_lists = when(is_null_key, self._filled).otherwise(
                self._with_null
            )
        return struct(
            matching_lists.alias("holding"), indeterminate_lists.alias("unsure")
        ).alias(self.name)


def with_membership_flags(
    rows: DataFrame,
    predicates: Sequence[MembershipPredicate],
    get_hot_keys: Callable[[str], HotKeys],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Add each predicate's result column, using one salted join per key column."""
    joined = rows
    for key in dict.fromkeys(predicate.key for predicate in predicates):
        lookups = (
            predicate.per_key for predicate in predicates if predicate.key == key
        )
        per_key = reduce(lambda acc, lookup: acc.join(lookup, key, "full"), lookups)
        joined = get_hot_keys(key).join(joined, per_key, salt_columns, "left")
    return joined.select(
        *rows.columns, *(predicate.answer() for predicate in predicates)
    )
