"""Tests that the event ledger deduplicates events while limiting the stored rows it scans."""

import random
import re
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from funnelscope.operators.skew import MAX_BROADCAST_KEYS_SETTING, KeySet
from funnelscope.sources import upserts
from funnelscope.sources.store import Dataset
from funnelscope.sources.upserts import UpsertTables
from funnelscope.streaming.ledger import EventLedger, ledger_table
from tests.support import plan_text

SCHEMA = pa.schema(
    {"event_id": pa.string(), "event_ts": pa.string(), "number": pa.int64()}
)


def tables(spark, ledger_dir):
    return UpsertTables(Dataset(spark, ledger_dir), ledger_table("number long"))


def ingest_events(spark, ledger_dir, event_numbers, commit=True):
    """Ingest hourly events and return the numbers of the new ones. Negative numbers get a null timestamp."""
    timestamps = [
        None if n < 0 else str(datetime(2026, 1, 1) + timedelta(hours=n))
        for n in event_numbers
    ]
    arrow_table = pa.table(
        [[f"e{n}" for n in event_numbers], timestamps, list(event_numbers)],
        schema=SCHEMA,
    )
    batch_df = spark.createDataFrame(arrow_table).selectExpr(
        "event_id", "CAST(event_ts AS timestamp_ntz) AS event_ts", "number"
    )
    upsert_tables = tables(spark, ledger_dir)
    ledger = EventLedger(upsert_tables)
    new_numbers = sorted(row.number for row in ledger.admit(batch_df).collect())
    if commit:
        upsert_tables.commit(**ledger.facts)
    return new_numbers


@pytest.fixture
def lookups(monkeypatch):
    """Record each ledger lookup's scan plan and its row counts before and after key filtering."""
    calls, original_screen = [], KeySet.screen

    def screen_spy(key_set, df):
        filtered_df = original_screen(key_set, df)
        calls.append((plan_text(df), df.count(), filtered_df.count()))
        return filtered_df

    monkeypatch.setattr(KeySet, "screen", screen_spy)
    return calls


def test_deduplicates_batches_across_layer_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_LAYERS", 3)
    rng, seen = random.Random(5), set()
    random_batches = (rng.choices(range(-4, 40), k=15) for _ in range(3))
    for event_numbers in ([], [-1, -1], [-1, 7], [7, 8], *random_batches):
        assert ingest_events(spark, tmp_path, event_numbers) == sorted(
            set(event_numbers) - seen
        )
        seen.update(event_numbers)
    stored_df = EventLedger(tables(spark, tmp_path)).events()
    assert sorted(row.number for row in stored_df.collect()) == sorted(seen)


def test_lookup_runs_only_for_late_events_and_pushes_down_time_filter(
    spark, tmp_path, lookups
):
    ingest_events(spark, tmp_path, range(0, 2_000, 2))
    ingest_events(spark, tmp_path, range(2_000, 4_000))
    assert lookups == []
    assert ingest_events(spark, tmp_path, [4, 5, 3_999, 4_000]) == [5, 4_000]
    ((plan, rows_scanned, _),) = lookups
    assert rows_scanned == 2
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual", plan)


def test_lookup_above_broadcast_limit_is_prefiltered_and_exact(
    spark, tmp_path, lookups
):
    ingest_events(spark, tmp_path, range(0, 20_000, 2))
    spark.conf.set(MAX_BROADCAST_KEYS_SETTING, "10")
    try:
        assert ingest_events(spark, tmp_path, range(0, 20_000, 25)) == list(
            range(25, 20_000, 50)
        )
    finally:
        spark.conf.unset(MAX_BROADCAST_KEYS_SETTING)
    ((_, rows_scanned, rows_after_filter),) = lookups
    assert 400 <= rows_after_filter < 500 < rows_scanned


def test_uncommitted_batch_is_reprocessed_on_retry(spark, tmp_path):
    ingest_events(spark, tmp_path, [1, 5])
    assert ingest_events(spark, tmp_path, [1, 2, 9], commit=False) == [2, 9]
    assert ingest_events(spark, tmp_path, [1, 2, 9]) == [2, 9]
