"""Backfill a streaming job from an archived table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from funnelscope.session import scratch_folder, scratch_scope
from funnelscope.streaming.jobs import StreamJob


@scratch_scope()
def replay(
    archive: DataFrame, arrival: str, job: StreamJob, batches: int = 4
) -> DataFrame:
    """Replay ``archive`` through a new job in batches of similar size and return its result.

    The job is stopped and restarted halfway through, so a backfill also verifies that the job can
    resume from its checkpoint.

    Args:
        arrival: The column that records the original arrival order.
    """
    scratch_dir = scratch_folder(archive.sparkSession, "replay")
    staging_dir = scratch_dir / "waiting"
    feed_dir = scratch_dir / "feed"
    feed_dir.make_folder()

    quantiles = [index / batches for index in range(1, batches)]
    bounds = archive.agg(percentile_approx(arrival, quantiles, 100)).scalar()
    exceeds_bound = (
        (col(arrival) > bounds[index]).cast("int") for index in range(len(quantiles))
    )
    batch_index = sum(exceeds_bound, lit(0))
    archive.withColumn("batch", batch_index).write.partitionBy("batch").parquet(
        staging_dir.uri
    )

    partitions = [f"batch={index}" for index in range(batches)]
    for run_partitions in (partitions[: batches // 2], partitions[batches // 2 :]):
        query = job.follow(feed_dir.uri)
        try:
            for partition in run_partitions:
                if (staging_dir / partition).exists():
                    (staging_dir / partition).move_to(feed_dir / partition)
                    query.processAllAvailable()
        finally:
            query.stop()
    return job.result()
