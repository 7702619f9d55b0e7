"""Default reporting period and shared helpers for the built-in queries."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelscope.plans.model import CrmModel, PeriodModel
from funnelscope.session import new_folder
from funnelscope.settings import Period
from funnelscope.sources.store import Dataset
from funnelscope.sources.warehouse import Warehouse

PERIOD = Period(date(2026, 9, 1), date(2026, 9, 29))

# As-of timestamps: at the last CRM pull, and after the next pull has completed.
AS_OF = datetime(2026, 10, 10)
AFTER_NEXT_PULL = datetime(2026, 10, 13, 2)


def crm_model(
    spark: SparkSession, data_dir: str, store_events: bool = False
) -> CrmModel:
    return CrmModel(Warehouse(spark, data_dir), AS_OF, store_events)


def period_model(
    spark: SparkSession,
    data_dir: str,
    extra_cells: Mapping[str, str] | None = None,
    store_events: bool = False,
) -> PeriodModel:
    return PeriodModel(
        crm_model(spark, data_dir, store_events), PERIOD, extra_cells or {}
    )


def new_dataset(spark: SparkSession, name: str) -> Dataset:
    return Dataset(spark, new_folder(spark, name))


def cast_counters_to_int(df: DataFrame, *counter_columns: str) -> DataFrame:
    """Cast the given counter columns from bigint to int."""
    return df.withColumns({name: col(name).cast("int") for name in counter_columns})
