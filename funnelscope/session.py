"""Spark session setup, shared scratch storage and helpers for running actions concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from funnelscope.paths import ScratchFolder, SharedPath
from funnelscope.settings import SettingsError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ScratchFolder]] = ContextVar("scoped_folders")


def build_session(
    app_name: str = "funnelscope",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. The cluster configures executors, memory and shuffle partitions."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            # Recording a Python call site for every column makes large plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # The jobs have many stages in common; these settings let them reuse the codegen cache.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.codegen.useIdInClassName": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The scratch folder that all executors see: ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise SettingsError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelscope-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under :func:`shared_folder`."""
    return f"{shared_folder(spark)}/funnelscope-{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> SharedPath:
    """Return a new shared folder, deleted when the :func:`scratch_scope` or application exits."""
    folder = ScratchFolder(SharedPath(spark, shared_folder(spark)), label)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a job's scratch folders on exit. The job's return value must not read from them."""
    folders: list[ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet in a :func:`scratch_folder` and read the result back.

    Unlike a cache, the table survives executor loss, allows column pruning for each reader and
    gives the planner accurate size statistics.
    """
    table_path = scratch_folder(rows.sparkSession, label) / "table"
    rows.write.parquet(table_path.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path.pattern)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an observation that collects ``metrics`` during the next write.

    Call this right before writing: retried tasks are counted once only in a job's final stage.
    """
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_exprs), observation


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and also return the row count observed during the write."""
    rows, observation = observe_metrics(rows, count=count("*"))
    return materialize(rows, label), observation.get["count"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for a short block. Partitions lost with an executor are recomputed."""
    rows.persist().count()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
