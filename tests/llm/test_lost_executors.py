"""Test that jobs return the same rows when shuffle output is lost mid-run."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from tests.llm.made_up import sort_rows
from touchline.llm import jobs

# Spark aborts a stage after four consecutive fetch failures.
MAX_LOSSES_PER_JOB = 2


@contextmanager
def losing_executors(spark: SparkSession, pause: float = 0.15) -> Iterator[set[int]]:
    """Periodically drop all shuffle output. Yield a set filled on exit with retried stage IDs."""
    sc = spark.sparkContext
    stop_event = Event()
    retried_stage_ids = set()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()

    def drop_shuffle_output() -> list[int]:
        affected_job_ids = []
        while not stop_event.wait(pause):
            active_job_ids = list(status_tracker.getActiveJobsIds())
            if (
                active_job_ids
                and max(map(affected_job_ids.count, active_job_ids))
                < MAX_LOSSES_PER_JOB
            ):
                # Local mode has a single executor, whose ID matches that of its block manager.
                map_output_tracker.removeOutputsOnExecutor(
                    sc._jsc.sc().env().executorId()
                )
                affected_job_ids += active_job_ids
        return affected_job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
    job_infos = filter(None, map(status_tracker.getJobInfo, set(future.result())))
    stage_infos = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in job_infos
            for stage_id in job.stageIds
        ),
    )
    retried_stage_ids.update(
        stage.stageId for stage in stage_infos if stage.currentAttemptId
    )


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, jobs.pseudonymise_documents, jobs.pack_documents]
)
def test_lost_shuffle_output_does_not_change_results(spark, data, job):
    expected = sort_rows(job(spark, data).collect())
    # Retry, since dropping shuffle output that is still needed depends on timing.
    for _ in range(10):
        with losing_executors(spark) as retried_stage_ids:
            assert sort_rows(job(spark, data).collect()) == expected
        if retried_stage_ids:
            return
    pytest.fail("no loss made Spark run a stage again")
