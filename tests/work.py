"""Collect read and shuffle metrics for an action, including jobs that run before its final plan."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class WorkloadMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int


def measure_workload(
    spark: SparkSession, action: Callable[[], DataFrame | None]
) -> WorkloadMetrics:
    """Run `action`, evaluate any DataFrame it returns, and count the rows read and shuffled."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        if (df := action()) is not None:
            df.write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # In a long session, Spark quickly evicts skipped stages. They ran no tasks, so ignore them.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [*map(status_store.lastStageAttempt, retained_stage_ids)]
    assert stages, "no work was recorded"
    return WorkloadMetrics(
        sum(s.inputRecords() for s in stages),
        sum(s.shuffleWriteRecords() for s in stages),
    )
