"""Test helper for simulating executor loss on a single machine."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

# Spark aborts a stage after four consecutive failures, so simulated losses must be spaced out.
JOBS_BETWEEN_LOSSES = 3


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output every few jobs, forcing Spark to rerun completed tasks."""
    spark_env = spark.sparkContext._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event, affected_job_ids = Event(), []

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.02):
            job_id = max(status_tracker.getActiveJobsIds(), default=None)
            if job_id is not None and (
                not affected_job_ids
                or job_id >= affected_job_ids[-1] + JOBS_BETWEEN_LOSSES
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.append(job_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert len(affected_job_ids) > 1, "The work was too short to lose anything."
