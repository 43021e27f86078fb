"""Helpers for inspecting Spark query plans and execution metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().sparkPlan().toString()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter, populated on exit with `jobs`, `read_rows`, `shuffled_rows`, `shuffled_bytes` and `written_rows`.

    `writers_memory` sums the peak execution memory (sorts, joins and aggregations) of the stages that wrote rows.
    """
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    metrics = Counter()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = [
        spark.sparkContext.statusTracker().getJobInfo(job)
        for job in context.statusTracker().getJobIdsForTag(tag)
    ]
    metrics["jobs"] = len(jobs)
    for stage in map(
        context.statusStore().lastStageAttempt,
        {stage for job in jobs for stage in job.stageIds},
    ):
        metrics["read_rows"] += stage.inputRecords()
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
        metrics["written_rows"] += stage.outputRecords()
        metrics["writers_memory"] += (
            stage.peakExecutionMemory() if stage.outputRecords() else 0
        )
