"""The catalog of CRM funnels and stages, with id-to-name lookups."""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    equal_null,
    exists,
    get,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    struct,
    when,
)

from funnelscope.functions.categories import stage_category, classify_stage_name
from funnelscope.functions.columns import (
    ColumnOrName,
    as_column,
    constant,
    constant_map,
)
from funnelscope.operators.ordered import first_per_key
from funnelscope.settings import DEFAULT_RULES, NO_CAPACITY, BusinessRules

# Sort position within a funnel for stages that are missing from the catalog.
UNKNOWN_STAGE_SORT = 999


class Catalog:
    """Name lookups for funnel and status ids.

    The catalog is configuration data, so its lookups are map literals. Labelling events needs no
    join, which also avoids skew on stages that most events enter.

    Args:
        funnels: The rows of ``crm_funnels``.
        aliases: The rows of ``funnel_aliases``. A funnel's last alias takes precedence.
    """

    def __init__(
        self,
        funnels: Sequence[Row],
        aliases: Sequence[Row],
        rules: BusinessRules = DEFAULT_RULES,
    ) -> None:
        self.rules = rules
        self._funnels = sorted(
            funnels, key=lambda row: (row.catalog_no, row.pipeline_id)
        )
        self._aliases = sorted(
            aliases, key=lambda row: (row.alias_no, row.funnel_alias)
        )
        self._stages = [
            (funnel.pipeline_id, status)
            for funnel in self._funnels
            for status in funnel.statuses
            if status is not None and status.status_id is not None
        ]

    @classmethod
    def from_json(cls, text: str, rules: BusinessRules = DEFAULT_RULES) -> Catalog:
        return cls(*json.loads(text, object_hook=lambda fields: Row(**fields)), rules)

    def to_json(self) -> str:
        tables = (self._funnels, self._aliases)
        return json.dumps(
            [[row.asDict(recursive=True) for row in rows] for rows in tables]
        )

    @property
    def unknown_aliases(self) -> list[str]:
        """Aliases whose funnel is missing from the CRM, usually because of a mistyped id."""
        known_ids = {funnel.pipeline_id for funnel in self._funnels}
        return [
            alias.funnel_alias
            for alias in self._aliases
            if alias.pipeline_id not in known_ids
        ]

    @property
    def digest(self) -> str:
        """A SHA-256 hash of the funnels, stages and aliases, for change detection."""
        return hashlib.sha256(repr((self._funnels, self._aliases)).encode()).hexdigest()

    @property
    def stage_names(self) -> list[str]:
        """The sorted, distinct stage names."""
        return sorted({status.stage_name for _, status in self._stages} - {None})

    def funnel(self, funnel_id: ColumnOrName) -> Column:
        """Return the funnel's alias, falling back to its CRM name, then to its id as a string."""
        funnel_id = as_column(funnel_id)
        return coalesce(self.funnel_name(funnel_id), funnel_id.cast("string"))

    def funnel_name(self, funnel_id: ColumnOrName) -> Column:
        """Return the funnel's alias, falling back to its CRM name, or null if it has neither."""
        return self._funnel_names[as_column(funnel_id)]

    def funnel_order(self, funnel_id: ColumnOrName) -> Column:
        """Return the funnel's display order. Funnels without an alias tie for last."""
        order = constant_map(self._orders, "long", "int")[as_column(funnel_id)]
        return coalesce(order, lit(self._last_order))

    def stage(self, funnel_id: ColumnOrName, status_id: ColumnOrName) -> Column:
        """Return the stage's name, or null if the status is not in the catalog."""
        return get(self._stage_names, self._index(funnel_id, status_id))

    def stage_sort(self, funnel_id: ColumnOrName, status_id: ColumnOrName) -> Column:
        """Return the stage's sort position within its funnel."""
        sort_keys = constant(
            [status.sort_no for _, status in self._stages], "array<int>"
        )
        sort_key = get(sort_keys, self._index(funnel_id, status_id))
        return coalesce(sort_key, lit(UNKNOWN_STAGE_SORT))

    def stage_category(
        self, funnel_id: ColumnOrName, status_id: ColumnOrName
    ) -> Column:
        """Return the stage's report category, precomputed to avoid normalizing names per row."""
        category = get(self._stage_categories, self._index(funnel_id, status_id))
        return coalesce(category, lit(NO_CAPACITY))

    def differs_from(self, other: Catalog, stage_keys: ColumnOrName) -> Column:
        """Check whether any stage key has a different name, order or category in ``other``.

        ``stage_keys`` is an array of ``struct<funnel_id, status_id>``. Only keys with an id whose
        entries differ between the catalogs are looked up.
        """
        changed_funnels, changed_statuses = (
            sorted(
                key
                for key in left.keys() | right.keys()
                if left.get(key) != right.get(key)
            )
            for left, right in zip(self._entries(), other._entries())
        )
        # _last_order applies to every funnel without an alias, even those not in the catalog.
        affects_all = (self._last_order, self.rules) != (other._last_order, other.rules)
        if not (changed_funnels or changed_statuses or affects_all):
            return lit(False)

        def labels_differ(stage_key: Column) -> Column:
            may_differ = (
                lit(affects_all)
                | array_contains(
                    constant(changed_funnels, "array<long>"), stage_key["funnel_id"]
                )
                | array_contains(
                    constant(changed_statuses, "array<long>"), stage_key["status_id"]
                )
            )
            return when(
                may_differ, self._labels(stage_key) != other._labels(stage_key)
            ).otherwise(False)

        return exists(stage_keys, labels_differ)

    def _entries(self) -> tuple[dict[int, list], dict[int, list]]:
        """Group the catalog entries by funnel id and by status id, preserving catalog order."""
        by_funnel = defaultdict(list)
        by_status = defaultdict(list)
        for funnel in self._funnels:
            by_funnel[funnel.pipeline_id].append(funnel.funnel_name)
        for alias in self._aliases:
            by_funnel[alias.pipeline_id].append((alias.alias_no, alias.funnel_alias))
        for funnel_id, status in self._stages:
            by_status[status.status_id].append(
                (funnel_id, status.stage_name, status.sort_no)
            )
        return by_funnel, by_status

    @property
    def _orders(self) -> dict[int, int]:
        return {alias.pipeline_id: alias.alias_no for alias in self._aliases}

    @property
    def _last_order(self) -> int:
        return max(self._orders.values(), default=0) + 1

    def _labels(self, stage_key: Column) -> Column:
        ids = (stage_key["funnel_id"], stage_key["status_id"])
        stage_labels = (
            lookup(*ids)
            for lookup in (self.stage, self.stage_sort, self.stage_category)
        )
        return struct(self.funnel(ids[0]), self.funnel_order(ids[0]), *stage_labels)

    def _index(self, funnel_id: ColumnOrName, status_id: ColumnOrName) -> Column:
        """Return the index of the first stage matching both ids, falling back to status id alone.

        The funnel is tried first because the CRM reuses its built-in status ids in every funnel.
        """
        funnel_id = as_column(funnel_id)
        status_id = as_column(status_id)
        by_funnel, by_status = self._indexes
        return coalesce(by_funnel[funnel_id][status_id], by_status[status_id])

    @cached_property
    def _indexes(self) -> tuple[Column, Column]:
        by_funnel: dict[int, dict[int, int]] = {}
        by_status: dict[int, int] = {}
        for index, (funnel_id, status) in enumerate(self._stages):
            by_funnel.setdefault(funnel_id, {}).setdefault(status.status_id, index)
            by_status.setdefault(status.status_id, index)
        per_funnel = array(
            *(constant_map(indexes, "long", "int") for indexes in by_funnel.values())
        )
        funnel_ids = constant(list(by_funnel), "array<long>")
        return (
            map_from_arrays(funnel_ids, per_funnel.cast("array<map<long,int>>")),
            constant_map(by_status, "long", "int"),
        )

    @cached_property
    def _funnel_names(self) -> Column:
        names = {funnel.pipeline_id: funnel.funnel_name for funnel in self._funnels}
        aliases = {alias.pipeline_id: alias.funnel_alias for alias in self._aliases}
        return constant_map(names | aliases, "long", "string")

    @cached_property
    def _stage_names(self) -> Column:
        return constant(
            [status.stage_name for _, status in self._stages], "array<string>"
        )

    @cached_property
    def _stage_categories(self) -> Column:
        names = (status.stage_name for _, status in self._stages)
        return constant(
            [classify_stage_name(name, self.rules) for name in names], "array<string>"
        )


def list_stages(funnels: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per ``crm_funnels`` stage, numbered in catalog order, with its funnel name."""
    stages = funnels.select(
        "catalog_no",
        col("pipeline_id").alias("funnel_id"),
        posexplode("statuses").alias("list_no", "status"),
    ).where(col("status.status_id").isNotNull())
    catalog_order = Window.orderBy("catalog_no", "funnel_id", "list_no")
    return stages.select(
        row_number().over(catalog_order).alias("catalog_pos"),
        "funnel_id",
        "status.status_id",
        col("status.stage_name").alias("stage"),
        col("status.sort_no").alias("stage_sort"),
        catalog.funnel_name("funnel_id").alias("funnel"),
        catalog.funnel_order("funnel_id").alias("funnel_order"),
    )


def compare_stages(
    old: DataFrame, new: DataFrame, cards: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Diff two :func:`list_stages` results and count the cards currently in each stage."""
    join_keys = ["funnel_id", "status_id"]

    def deduplicate_and_classify(stages: DataFrame) -> DataFrame:
        deduplicated = first_per_key(stages, join_keys, "catalog_pos")
        return deduplicated.withColumn("category", stage_category("stage", rules))

    old_stages = deduplicate_and_classify(old).selectExpr(
        *join_keys, "stage AS old_stage", "category AS old_category"
    )
    change_type = (
        when(isnull("old_category"), "added")
        .when(isnull("category"), "removed")
        .when(equal_null("stage", "old_stage"), "kept")
        .otherwise("renamed")
    )
    joined = deduplicate_and_classify(new).join(old_stages, join_keys, "full")
    return joined.join(cards.groupBy(*join_keys).count(), join_keys, "left").select(
        *(*join_keys, "catalog_pos", "funnel", "stage", "stage_sort", "old_stage"),
        change_type.alias("change"),
        *("category", "old_category"),
        coalesce("count", lit(0)).alias("leads"),
    )
