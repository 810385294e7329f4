"""Simulate executor failure by dropping shuffle output in the middle of a stage."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

# With more tasks than cores, some tasks in a stage finish before shuffle output is lost and the rest start afterward.
MULTI_WAVE_SETTINGS = {
    "spark.sql.shuffle.partitions": "9",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffles(spark):
    """Unregister all shuffle output once per job observed mid-stage, and assert that at least one stage was retried."""
    tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    affected_jobs = set()
    affected_stages = set()

    def inject_shuffle_loss():
        while not stop_event.wait(0.01):
            jobs, stages = set(tracker.getActiveJobsIds()), map(
                tracker.getStageInfo, tracker.getActiveStageIds()
            )
            in_progress = {
                stage.stageId
                for stage in stages
                if stage and 0 < stage.numCompletedTasks < stage.numTasks
            }
            if in_progress and jobs - affected_jobs:
                map_output_tracker.removeOutputsOnExecutor(
                    spark._jsc.sc().env().executorId()
                )
                affected_jobs.update(jobs)
                affected_stages.update(in_progress)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert any(
        stage and stage.currentAttemptId
        for stage in map(tracker.getStageInfo, affected_stages)
    )
