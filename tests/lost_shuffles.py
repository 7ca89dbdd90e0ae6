"""Simulate executor loss by unregistering completed shuffle output while jobs are running."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession, every: int = 3) -> Iterator[list[int]]:
    """Unregister all map output during about one in ``every`` jobs and yield the affected job IDs.

    Each job is affected at most once, so no stage exhausts its retries, even on a slow machine.
    """
    sc = spark.sparkContext
    affected_job_ids = []
    stop_event = threading.Event()
    spark_env = sc._jsc.sc().env()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.02):
            active_job_ids = sc.statusTracker().getActiveJobsIds()
            if active_job_ids and (
                not affected_job_ids
                or min(active_job_ids) >= affected_job_ids[-1] + every
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.append(max(active_job_ids))

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()
