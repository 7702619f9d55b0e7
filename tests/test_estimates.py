"""Tests for approximations, models and graph algorithms, using brute force or held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr

from funnelscope.operators import clusters, models, transitions
from funnelscope.queries import analytics
from funnelscope.queries import models as model_queries
from funnelscope.queries.sql import build_statement
from funnelscope.session import materialize_with_count
from tests.support import (
    DESK,
    assert_same_rows,
    local_datetime,
    index_by_key,
    run_sql,
    sql_rows,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def journeys(data_dir):
    """Return each lead's movements in order, as (label, category, start, end)."""
    columns = (
        "lead_id, coalesce(stage_label, '(sin etapa)'), category, event_ts, next_ts"
    )
    query = f"SELECT {columns} FROM ({build_statement('classified_movements')}) ORDER BY step"
    movements_by_lead = defaultdict(list)
    for lead, *movement in run_sql(data_dir, query)[1]:
        movements_by_lead[lead].append(movement)
    return movements_by_lead


def _connected_components(pairs):
    """Return each lead's cluster id and size, propagating the minimum lead id until convergence."""
    cluster_ids = {lead: lead for lead, _ in pairs}
    leads_by_identifier = defaultdict(list)
    for lead, identifier in pairs:
        if identifier is not None:
            leads_by_identifier[identifier].append(lead)
    while unconverged_groups := [
        group
        for group in leads_by_identifier.values()
        if len({cluster_ids[x] for x in group}) > 1
    ]:
        for group in unconverged_groups:
            cluster_ids.update(
                dict.fromkeys(group, min(cluster_ids[lead] for lead in group))
            )
    sizes = Counter(cluster_ids.values())
    return [(lead, root, sizes[root]) for lead, root in cluster_ids.items()]


def test_applicant_clusters_match_brute_force(spark, data_dir):
    expected = _connected_components(sql_rows(data_dir, "applicant_identifiers"))
    assert_same_rows(analytics.applicant_clusters(spark, data_dir).collect(), expected)


def test_clustering_handles_long_chains_and_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    chain = random.Random(3).sample(range(-100, 2**40), 150)
    pairs = [
        (lead, f"link{i + offset}") for i, lead in enumerate(chain) for offset in (0, 1)
    ]
    pairs += [(lead, "switchboard") for lead in range(300)] + [
        (1_000, None),
        (1_001, "own"),
    ]
    identifiers_df = session.createDataFrame(pairs, "lead_id long, identifier string")
    assert_same_rows(
        clusters.cluster_leads(identifiers_df).collect(), _connected_components(pairs)
    )


def test_placeholder_identifiers_are_ignored(spark):
    # The personal code and the phone numbers are fictitious.
    rows = [
        (1, None, "5512345678", None),
        (2, " xz0000000000ZZX001", "+52 (55) 1234-5678", "0000000000"),
        (3, "PENDIENTE", "123456789", "52 1111111111"),
    ]
    schema = "lead_id long, personal_code string, phone string, second_phone string"
    identifiers_df = clusters.extract_lead_identifiers(
        spark.createDataFrame(rows, schema), [DESK]
    )
    assert_same_rows(
        identifiers_df.collect(),
        [(2, "xz0000000000zzx001"), (2, "5512345678"), (3, None)],
    )


def test_markov_chain_handles_self_loop_and_terminal_state(spark):
    counts = [
        ("a", "a", 1, 0),
        ("a", None, 99, 33),
        ("b", "a", 4, 0),
        ("dead end", None, 2, 0),
    ]
    visits_df = spark.createDataFrame(
        counts, "stage_label string, next_label string, visits long, wins long"
    )
    stage_stats = index_by_key(transitions.compute_win_probabilities(visits_df))
    assert stage_stats["a"] == pytest.approx((100, 1 / 3, 34 / 99))
    assert stage_stats["b"] == pytest.approx((4, 1 / 3, 1 + 34 / 99))
    assert stage_stats["dead end"] == (2, 0, 0)


def test_approx_active_leads_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact = {row[:2]: row[2:] for row in sql_rows(data_dir, "weekly_active_leads")}
    estimates = index_by_key(analytics.approx_active_leads(spark, data_dir), keys=2)
    assert set(estimates) == set(exact)
    for week, (event_count, lead_count) in exact.items():
        assert estimates[week] == (
            event_count,
            pytest.approx(lead_count, rel=0.05, abs=2),
        )


def test_finds_all_heavy_hitters_and_excludes_low_volume_leads(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    heavy_hitters = index_by_key(
        analytics.approx_busiest_leads(spark, data_dir), keys=2
    )
    assert heavy_hitters
    for day, lead, day_events, lead_events in sql_rows(data_dir, "daily_lead_events"):
        if (day, lead) in heavy_hitters:
            assert lead_events >= 0.01 * day_events
            estimate = pytest.approx(lead_events, abs=0.01 * day_events)
            assert heavy_hitters[day, lead] == (day_events, estimate)
        else:
            assert lead_events < 0.02 * day_events


def test_amount_estimates_outperform_median_baseline_on_held_out_leads(spark, data_dir):
    rows = model_queries.won_amount_estimate(spark, data_dir).collect()
    median = np.median([float(row.amount) for row in rows if row.split == "train"])
    amounts, estimates = np.array(
        [row[2:] for row in rows if row.split == "test"], float
    ).T
    assert np.abs(amounts - estimates).mean() <= 0.8 * np.abs(amounts - median).mean()
    assert all(row.estimate > 0 for row in rows if row.split == "unknown")


def _make_leads_df(spark, *rows):
    schema = "lead_id long, effective_date date, capacity string, status string, amount decimal(18)"
    return spark.createDataFrame(rows, schema).selectExpr(
        "*",
        "'DESK' origin",
        "string(NULL) deductions",
        "'N/D' pay",
        "string(NULL) lender",
        "try_cast(NULL AS timestamp_ntz) first_won_ts",
    )


def test_held_out_leads_do_not_leak_into_training(spark):
    train_date = date(2026, 9, 1)
    test_date = date(2026, 9, 25)
    train = [
        (1, train_date, "$1,000", "", Decimal(9)),
        (2, train_date, None, "b", Decimal(20)),
    ]
    outlier = (3, test_date, "9" * 16, "unseen", Decimal(10**15))
    train_only, with_outlier = (
        index_by_key(
            models.estimate_amounts(_make_leads_df(spark, *rows), train_date),
            "lead_id",
            "estimate",
        )
        for rows in (train, [*train, outlier])
    )
    assert np.isfinite(with_outlier.pop(3))
    assert with_outlier == pytest.approx(train_only)


def test_models_handle_single_label_or_empty_training_set(spark):
    day = local_datetime("09-05").date()
    leads_df = _make_leads_df(spark, (1, day, "-5", "a", Decimal(3)))
    assert 0 <= models.score_win_propensity(leads_df, day).first().score < 0.5
    assert models.estimate_amounts(leads_df, day).first().estimate == pytest.approx(3)
    assert models.score_win_propensity(leads_df, date(2026, 9, 1)).first().score == 0.5
    assert models.estimate_amounts(leads_df, date(2026, 9, 1)).first().estimate is None


def test_scoring_succeeds_after_observed_write_in_same_session(spark):
    day = date(2026, 9, 1)
    input_df = _make_leads_df(
        spark, (1, day, "$9,000", "a", None), (2, day, "10", "b", None)
    )
    won_ts = expr("if(lead_id = 1, TIMESTAMP_NTZ '2026-09-02 10:00:00', NULL)")
    leads_df, _ = materialize_with_count(
        input_df.withColumn("first_won_ts", won_ts), "leads"
    )
    scores = index_by_key(
        models.score_win_propensity(leads_df, day), "lead_id", "score"
    )
    assert 0 < scores[2] < 0.5 < scores[1] < 1
