"""Merge-on-read Parquet tables that support upserts without rewriting unchanged rows.

Each update is written as a new layer of files. Reads use a single join to drop rows whose key is
superseded by a later layer. The dataset's manifest lists the layers of all its tables, so
multi-table updates are committed atomically.

Files are sorted by key, so selective reads can skip data using Parquet statistics.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from funnelscope.functions.columns import empty_dataframe
from funnelscope.operators.skew import HotKeys
from funnelscope.paths import SharedPath
from funnelscope.sources.store import Dataset, Version

# A table is compacted when it exceeds this many layers.
MAX_LAYERS = 16

# Maximum number of keys or key ranges in a pruning filter.
_MAX_KEY_RANGES = 256


@dataclass(frozen=True)
class KeyedTable:
    """A table's schema and upsert keys. A table without keys is append-only.

    Attributes:
        sorted_by: Columns to sort files by when the table has no keys.
        spread_by: Columns that distinguish the rows of a skewed key, used to distribute them.
    """

    schema: str
    keys: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    spread_by: tuple[str, ...] = ()


def build_pruning_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown filter matching at least the values of a materialized integer column.

    Large key sets are covered by narrow ranges, so a few old leads do not force a scan of all
    newer ones.
    """
    (key,), values = keys_df.columns, keys_df.dropna()
    ranges = [
        (value, value) for (value,) in values.distinct().take(_MAX_KEY_RANGES + 1)
    ]
    if len(ranges) > _MAX_KEY_RANGES:
        low, high = values.agg(F.min(key), F.max(key)).first()
        bucket = expr(f"{key} DIV {(high - low) // (_MAX_KEY_RANGES - 1) + 1}")
        ranges = [
            row[1:]
            for row in values.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        ]
    # Avoid an IN list, for which Parquet would prune only by the overall min and max.
    return expr(
        " OR ".join(f"({key} >= {a} AND {key} <= {b})" for a, b in ranges) or "false"
    )


class UpsertTables:
    """A dataset's keyed tables: the published state plus this instance's uncommitted writes.

    Attributes:
        facts: Manifest metadata from the last commit.
        draft: The version that the next commit publishes. Side outputs can be written to it.
    """

    def __init__(self, dataset: Dataset, tables: Mapping[str, KeyedTable]) -> None:
        self._dataset = dataset
        self._tables = tables
        current = dataset.current()
        self.facts: dict[str, Any] = current.manifest() if current else {}
        if current and "layers" not in self.facts:
            raise ValueError(f"{dataset.folder.uri} has no usable list of layers")
        self._layers: dict[str, list[str]] = self.facts.get("layers", {})
        self.draft = dataset.draft_after(current.number if current else 0)

    def has(self, name: str) -> bool:
        """Return whether the table has ever been written."""
        return name in self._layers

    def read(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered by ``among``, a materialized leading-key column."""
        table = self._tables[name]
        layers = self._layers.get(name)
        if not layers:
            return empty_dataframe(self._dataset.spark, table.schema)
        return self._live_rows(table, layers, among)

    def upsert(
        self, name: str, rows: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows`` by key and return a DataFrame that reads them back.

        Args:
            replacing: The distinct keys to replace, for a table with multiple rows per key. Keys
                with no match in ``rows`` are deleted.
        """
        written_df = self._write(name, rows, replacing)
        if len(self._layers[name]) > MAX_LAYERS:
            self._merge_layers(name)
        return written_df

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame that reads them back."""
        written_df = self._write(name, rows, None)
        del self._layers[name][:-1]
        return written_df

    def commit(self, **metadata: Any) -> Version:
        """Publish everything written since the last commit."""
        version = self.draft.publish(layers=self._layers, **metadata)
        self.facts = metadata
        self.draft = self._dataset.draft_after(version.number)
        return version

    def _write(
        self, name: str, rows: DataFrame, replacing: DataFrame | None
    ) -> DataFrame:
        table = self._tables[name]
        aligned_df = empty_dataframe(rows.sparkSession, table.schema).unionByName(rows)
        replaces_key = lit(replacing is None)
        layer_df = aligned_df.withColumns(
            {"_is_row": lit(True), "_claims_key": replaces_key}
        )
        if replacing is not None:
            tombstones = replacing.withColumns(
                {"_is_row": lit(False), "_claims_key": lit(True)}
            )
            layer_df = layer_df.unionByName(tombstones, allowMissingColumns=True)
        if sort_columns := table.keys or table.sorted_by:
            layer_df = layer_df.sortWithinPartitions(*sort_columns)
        folder = f"{name}/{uuid.uuid4().hex[:12]}"
        written_df = self.draft.write(folder, layer_df)
        self._layers.setdefault(name, []).append(f"{self.draft.run_id}/{folder}")
        return written_df.where("_is_row").drop("_is_row", "_claims_key")

    def _merge_layers(self, name: str) -> None:
        """Compact all layers starting at the oldest that is no larger than the newer ones combined.

        Each such merge doubles the size of a row's layer, which limits write amplification.
        """
        table = self._tables[name]
        layers = self._layers[name]
        sizes = [self._path(layer).size() for layer in layers]
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        start = next(candidates, len(layers) - 2)
        rows = self._live_rows(table, layers[start:])
        replaced_keys = None
        if range_columns := (*table.keys, *table.sorted_by, *table.spread_by):
            rows = rows.repartitionByRange(*range_columns)
        if start and table.keys:
            replacements = self._scan(table, layers[start:]).where("_claims_key")
            replaced_keys = replacements.select(*table.keys).distinct()
        self._write(name, rows, replaced_keys)
        del layers[start:-1]

    def _live_rows(
        self, table: KeyedTable, layers: list[str], among: DataFrame | None = None
    ) -> DataFrame:
        stored_df = self._scan(table, layers)
        columns = [column for column in stored_df.columns if not column.startswith("_")]
        if among is not None:
            pruned_df = stored_df.where(build_pruning_filter(among))
            stored_df = _join(table, pruned_df, among, among.columns, "left_semi")
        rows = stored_df.where("_is_row")
        if table.keys and len(layers) > 1:
            join_key = struct(*table.keys).alias("_key")
            replacements = stored_df.where("_claims_key AND _layer > 0")
            latest_layer_df = replacements.groupBy(join_key).agg(
                F.max("_layer").alias("_latest")
            )
            rows = _join(
                table, rows.select("*", join_key), latest_layer_df, ["_key"], "left"
            )
            rows = rows.where("_latest IS NULL OR _layer >= _latest")
        return rows.select(*columns)

    def _scan(self, table: KeyedTable, layers: list[str]) -> DataFrame:
        schema = f"{table.schema}, _is_row boolean, _claims_key boolean"
        reader = self._dataset.spark.read.schema(schema)
        layer_dfs = (
            reader.parquet(self._path(layer).pattern).withColumn("_layer", lit(index))
            for index, layer in enumerate(layers)
        )
        return reduce(DataFrame.union, layer_dfs)

    def _path(self, layer: str) -> SharedPath:
        return self._dataset.folder / "versions" / layer


def _join(
    table: KeyedTable, rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    if table.spread_by:
        return HotKeys.sampled(rows, keys).join(rows, lookup_df, table.spread_by, how)
    return rows.join(lookup_df, keys, how)
