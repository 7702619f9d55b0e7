"""Spark ML models for win propensity, amount estimation and journey segmentation."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    FeatureHasher,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    date_add,
    exp,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
)

from funnelscope.functions.columns import sum_if
from funnelscope.functions.numbers import parse_money
from funnelscope.functions.text import normalize_text
from funnelscope.functions.times import (
    SECONDS_PER_DAY,
    as_date,
    timestamp_literal,
    seconds_between,
)
from funnelscope.operators.effectiveness import CATEGORY_COLUMNS
from funnelscope.operators.ordered import Lead, OrderedGroups
from funnelscope.session import materialize, run_concurrently, scratch_folder
from funnelscope.settings import CATEGORIES

# Intake fields used as features in addition to origin and status, as {column: header}. All are
# available at intake time.
FEATURE_CELLS = {
    "capacity": "CAPACIDAD",
    "deductions": "DESCUENTOS",
    "pay": "INFORMEDEPAGO",
    "lender": "FINANCIERA",
}

_AMOUNT_FEATURES = ("capacity", "deductions", "pay")

# L2 regularization strength as an equivalent number of leads; it weakens as the training set grows.
_PRIOR_LEADS = 5


def score_win_propensity(
    leads: DataFrame, last_train_day: date, horizon_days: int = 10
) -> DataFrame:
    """Score each lead's probability of being won within ``horizon_days`` of intake.

    Trains a logistic regression on leads received up to ``last_train_day``; the rest are held out.
    """
    intake_date = col("effective_date")
    won_in_horizon = as_date("first_won_ts") <= date_add(intake_date, horizon_days)
    examples_df = _prepare_examples(
        leads,
        split=when(intake_date <= last_train_day, "train").otherwise("test"),
        label=when(won_in_horizon, 1).otherwise(0),
    )
    predictions_df = _fit_and_predict(
        examples_df,
        lambda reg_param: LogisticRegression(regParam=reg_param, tol=1e-4),
        prediction=lambda: vector_to_array(col("probability"))[1],
        without_training=0.5,
    )
    return predictions_df.select(
        "lead_id", "split", "label", col("predicted").alias("score")
    )


def estimate_amounts(won_leads: DataFrame, last_train_day: date) -> DataFrame:
    """Estimate the amount of each won lead, including leads whose card has no amount.

    A loan is a multiple of payment capacity, so the regression is fitted on a log scale.
    """
    has_amount = col("amount") > 0
    labeled_split = when(col("effective_date") <= last_train_day, "train").otherwise(
        "test"
    )
    examples_df = _prepare_examples(
        won_leads,
        split=when(has_amount, labeled_split).otherwise("unknown"),
        label=when(has_amount, log("amount")),
        amount=col("amount"),
    )
    predictions_df = _fit_and_predict(
        examples_df,
        lambda reg_param: LinearRegression(regParam=reg_param),
        prediction=lambda: exp("prediction"),
        without_training=None,
    )
    return predictions_df.select(
        "lead_id", "split", "amount", col("predicted").alias("estimate")
    )


def _prepare_examples(leads: DataFrame, **targets: Column) -> DataFrame:
    """Materialize features and targets. Amount features are log-scaled, or null if unparseable."""
    log_amount_cols = (
        log1p(parse_money(name).cast("double")).alias(name) for name in _AMOUNT_FEATURES
    )
    # The prefix makes an empty string a valid category name.
    categorical_cols = (
        concat(lit("="), name).alias(name) for name in ("origin", "status")
    )
    target_cols = (column.alias(name) for name, column in targets.items())
    examples_df = leads.select(
        "lead_id",
        *categorical_cols,
        normalize_text("lender").alias("lender"),
        *log_amount_cols,
        *target_cols,
    )
    return materialize(examples_df, "examples")


def _impute_and_clip(amount_col: str, q1: float, median: float, q3: float) -> Column:
    """Impute nulls with the median and clip outliers, such as typos, to the 1.5 * IQR fences."""
    margin = 1.5 * (q3 - q1)
    imputed = coalesce(amount_col, lit(median))
    return greatest(least(imputed, lit(q3 + margin)), lit(q1 - margin))


def _fit_and_predict(
    examples_df: DataFrame,
    estimator_factory: Callable[[float], Estimator],
    prediction: Callable[[], Column],
    without_training: float | None,
) -> DataFrame:
    """Fit preprocessing and the model on the training split, then add ``predicted`` to all rows."""
    is_training = col("split") == "train"
    quartile_aggs = (
        percentile_approx(name, [0.25, 0.5, 0.75]) for name in _AMOUNT_FEATURES
    )
    train_count, *quartiles = (
        examples_df.where(is_training).agg(count("*"), *quartile_aggs).first()
    )
    if not train_count:
        return examples_df.withColumn("predicted", lit(without_training).cast("double"))

    missing_flags = {
        f"{name}_missing": isnull(name).cast("double") for name in _AMOUNT_FEATURES
    }
    clipped_cols = {
        name: _impute_and_clip(name, *(stats or (0, 0, 0)))
        for name, stats in zip(_AMOUNT_FEATURES, quartiles)
    }
    imputed_df = examples_df.withColumns(missing_flags | clipped_cols)
    index_cols = ["origin_code", "status_code"]
    one_hot_cols = ["origins", "statuses"]
    pipeline = Pipeline(
        stages=[
            StringIndexer(
                inputCols=["origin", "status"],
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            # Lender is free text, so there is no fixed vocabulary to index.
            FeatureHasher(inputCols=["lender"], outputCol="lenders", numFeatures=64),
            VectorAssembler(
                inputCols=[*_AMOUNT_FEATURES, *missing_flags, *one_hot_cols, "lenders"],
                outputCol="features",
            ),
            estimator_factory(_PRIOR_LEADS / train_count),
        ]
    )
    *feature_stages, regression_model = pipeline.fit(
        imputed_df.where(is_training)
    ).stages
    model = PipelineModel(
        [
            *feature_stages,
            _strip_training_summary(regression_model, examples_df.sparkSession),
        ]
    )
    return model.transform(imputed_df).withColumn("predicted", prediction())


def _strip_training_summary(model: Model, spark: SparkSession) -> Model:
    """Save and reload the model to drop its training summary so it can be sent to executors.

    A newly fitted model references the session through its training summary, and a session that
    has observed any metric cannot be serialized.
    """
    model_path = scratch_folder(spark, "model") / "model"
    model.save(model_path.uri)
    return type(model).load(model_path.pattern)


def build_journey_profiles(movements: OrderedGroups, as_of: datetime) -> DataFrame:
    """Compute each lead's ``total_days`` and ``profile``, an array of ln(1 + days) per category."""
    movements_df = movements.annotate(next_ts=Lead("event_ts")).rows
    dwell_seconds = greatest(
        seconds_between("event_ts", coalesce("next_ts", timestamp_literal(as_of))),
        lit(0),
    )
    category = col("stage_category")
    seconds = col("seconds")
    days_per_category = (
        sum_if(category == name, seconds) / SECONDS_PER_DAY for name in CATEGORIES
    )
    return (
        movements_df.withColumn("seconds", dwell_seconds)
        .groupBy("lead_id")
        .agg(
            (F.sum(seconds) / SECONDS_PER_DAY).alias("total_days"),
            array(*map(log1p, days_per_category)).alias("profile"),
        )
    )


def segment_profiles(
    profiles: DataFrame, num_segments: int = 6, num_inits: int = 4
) -> DataFrame:
    """Cluster the profiles with k-means and add a ``segment`` column.

    A single initialization often merges distinct journey types into one cluster, so several seeds
    are tried and the model with the lowest training cost is used.
    """
    profiles_df = materialize(profiles, "profiles")
    if profiles_df.isEmpty():
        return profiles_df.withColumn("segment", lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(k=num_segments, predictionCol="segment", maxIter=50, tol=0.01)
    fit_jobs = (
        partial(k_means.fit, features_df, {k_means.seed: seed})
        for seed in range(num_inits)
    )
    best_model = min(
        run_concurrently(profiles_df.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")


def compute_segment_centroids(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size and mean profile, with one column per category."""
    means = (
        avg(get("profile", i)).alias(name) for i, name in enumerate(CATEGORY_COLUMNS)
    )
    return segmented_df.groupBy("segment").agg(count("*").alias("leads"), *means)
