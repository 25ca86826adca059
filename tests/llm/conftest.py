"""Fault-injection fixture that simulates executor loss by dropping the shuffle output of running jobs."""

import threading
from contextlib import contextmanager

import pytest


@pytest.fixture
def losing_shuffles(spark):
    """Return a context manager that drops all shuffle output every few jobs and asserts that a stage was retried."""
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()

    @contextmanager
    def inject_shuffle_loss(every_jobs: int):
        stop_event = threading.Event()
        affected_job_ids = []

        def drop_shuffle_output_periodically():
            while not stop_event.wait(0.002):
                job_id = max(tracker.getActiveJobsIds(), default=None)
                if job_id is not None and (
                    not affected_job_ids or job_id >= affected_job_ids[-1] + every_jobs
                ):
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                    affected_job_ids.append(job_id)

        thread = threading.Thread(target=drop_shuffle_output_periodically)
        thread.start()
        try:
            yield
        finally:
            stop_event.set()
            thread.join()
        stages = [
            tracker.getStageInfo(stage_id)
            for job_id in affected_job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        assert any(stage and stage.currentAttemptId for stage in stages)

    return inject_shuffle_loss
