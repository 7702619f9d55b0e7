"""Stage transition metrics: frequencies, durations and win probabilities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    percentile_approx,
    when,
)

from funnelscope.functions.columns import sum_if
from funnelscope.functions.labels import NO_STAGE, fill_null, stage_label
from funnelscope.functions.times import seconds_between
from funnelscope.operators.ordered import Lead, OrderedGroups, RunningCount, RunningSum
from funnelscope.session import materialize
from funnelscope.settings import WON, SettingsError

# The stage count is bounded by configuration. At this limit the linear system takes 128 MB.
MAX_CHAIN_STAGES = 4_000


def _label() -> Column:
    return fill_null(stage_label("funnel", "stage"), NO_STAGE)


def get_completed_stays(movements: OrderedGroups) -> DataFrame:
    """Return one row per completed stay in a stage: ``lead_id, from_label, to_label, seconds``."""
    labelled = movements.transform(lambda df: df.withColumn("from_label", _label()))
    rows = labelled.annotate(to_label=Lead("from_label"), next_ts=Lead("event_ts")).rows
    return rows.where(isnotnull("next_ts")).select(
        "lead_id",
        "from_label",
        "to_label",
        seconds_between("event_ts", "next_ts").alias("seconds"),
    )


def transition_statistics(completed_stays: DataFrame) -> DataFrame:
    """Compute transitions, leads, share and exact mean, median and p90 duration per stage pair.

    Percentiles come from a whole-second histogram whose cumulative sum is computed in slices.
    """
    keys = ["from_label", "to_label"]
    # A single aggregation yields both the histogram (null lead_id) and the distinct leads.
    grouped = completed_stays.groupingSets(
        [[*keys, "seconds"], [*keys, "lead_id"]], *keys, "seconds", "lead_id"
    )
    counts = materialize(grouped.agg(count("*").alias("stays")), "stays")
    is_bin = isnull("lead_id")
    stay_count = col("stays")
    total_seconds = F.sum(col("seconds").cast("decimal(18,0)") * stay_count).cast(
        "double"
    )
    totals = counts.groupBy(*keys).agg(
        sum_if(is_bin, stay_count).alias("transitions"),
        count("lead_id").alias("leads"),
        (total_seconds / sum_if(is_bin, stay_count)).alias("mean_seconds"),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("at_or_below") * 100 >= col("transitions") * percent
        return F.min(when(reaches_percentile, col("seconds")))

    statistics = (
        OrderedGroups.of(counts.where(is_bin), keys, ["seconds"])
        .join(totals)
        .annotate(at_or_below=RunningSum("stays"))
        .rows.groupBy(*totals.columns)
        .agg(
            percentile(50).alias("median_seconds"), percentile(90).alias("p90_seconds")
        )
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_label")
    )
    duration_cols = ("mean_seconds", "median_seconds", "p90_seconds")
    return statistics.select(
        *keys, "transitions", "leads", share.alias("share"), *duration_cols
    )


def dwell_quantiles(completed_stays: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Approximate dwell time quantiles per stage, with rank error at most ``1 / accuracy``."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "seconds", [percent / 100 for percent in percents], accuracy
    )
    per_stage = completed_stays.groupBy(col("from_label").alias("stage_label")).agg(
        count("*").alias("stays"), quantiles.cast("array<double>").alias("quantiles")
    )
    quantile_cols = (
        get("quantiles", i).alias(f"p{p}_seconds") for i, p in enumerate(percents)
    )
    return per_stage.select("stage_label", "stays", *quantile_cols)


def visit_counts(movements: OrderedGroups) -> DataFrame:
    """Count stage visits before each lead's first win, grouped by stage and next stage.

    ``next_label`` is null if the next movement is the win (counted in ``wins``) or there is none.
    """
    labelled = movements.transform(
        lambda df: df.withColumns(
            {"stage_label": _label(), "is_win": col("stage_category") == WON}
        )
    )
    rows = labelled.annotate(
        wins_so_far=RunningCount("is_win"),
        next_is_win=Lead("is_win"),
        next_label=Lead("stage_label"),
    ).rows
    next_label = when(~col("next_is_win"), col("next_label")).alias("next_label")
    return (
        rows.where("wins_so_far = 0")
        .groupBy("stage_label", next_label)
        .agg(count("*").alias("visits"), count_if("next_is_win").alias("wins"))
    )


def compute_win_probabilities(visits: DataFrame) -> DataFrame:
    """Compute each stage's ``win_probability`` and ``expected_moves`` from :func:`visit_counts`.

    The stages form an absorbing Markov chain, in which both metrics solve ``x = b + Q x``. The
    system's size depends on the catalog rather than the number of leads, so it is solved directly.

    Raises:
        SettingsError: If there are more than ``MAX_CHAIN_STAGES`` stages.
    """
    visits = materialize(visits, "visits")
    labels = visits.select("stage_label").distinct().orderBy("stage_label")
    stage_index = {row[0]: i for i, row in enumerate(labels.take(MAX_CHAIN_STAGES + 1))}
    if len(stage_index) > MAX_CHAIN_STAGES:
        raise SettingsError(
            f"win chances are worked out for at most {MAX_CHAIN_STAGES} stages"
        )

    transitions = np.zeros((len(stage_index), len(stage_index)))
    totals, wins = np.zeros((2, len(stage_index)), np.int64)
    for edge in visits.toLocalIterator():
        stage = stage_index[edge.stage_label]
        totals[stage] += edge.visits
        wins[stage] += edge.wins
        if edge.next_label is not None:
            transitions[stage, stage_index[edge.next_label]] = edge.visits
    rhs = np.column_stack([wins, wins + transitions.sum(axis=1)])
    win_probs, expected_moves = np.linalg.solve(np.diag(totals) - transitions, rhs).T

    result = {
        "stage_label": pa.array(list(stage_index), pa.string()),
        "visits": totals,
        # Stages that cannot reach a win must get exactly zero, despite floating-point error.
        "win_probability": np.where(
            _can_reach(wins > 0, transitions > 0), win_probs.clip(0, 1), 0
        ),
        "expected_moves": expected_moves,
    }
    return visits.sparkSession.createDataFrame(pa.table(result))


def _can_reach(targets: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    while ((expanded := targets | (adjacency @ targets)) != targets).any():
        targets = expanded
    return targets
