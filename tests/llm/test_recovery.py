"""Corpus jobs return the same rows when shuffle output is repeatedly dropped to simulate executor loss."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from casemill.llm import queries
from tests.comparing import assert_same_rows, collect_sorted

# Wait this many new stages between losses so that jobs make progress and no stage exhausts its retries.
STAGES_BETWEEN_LOSSES = 7


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Repeatedly drop all shuffle output within the block. Yield a list of the latest active stage ID at each loss."""
    output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status = spark.sparkContext.statusTracker()
    loss_stage_ids, stop_event = [], Event()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.01):
            active_ids = status.getActiveStageIds()
            if active_ids and (
                not loss_stage_ids
                or max(active_ids) >= loss_stage_ids[-1] + STAGES_BETWEEN_LOSSES
            ):
                output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                loss_stage_ids.append(max(active_ids))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield loss_stage_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.nearest_embeddings,
        queries.archived_pages,
        queries.pseudo_likelihoods,
    ],
)
def test_shuffle_loss_does_not_change_results(spark, small_sample_dir, query):
    expected = collect_sorted(query(spark, small_sample_dir))
    with losing_shuffles(spark) as loss_stage_ids:
        actual = collect_sorted(query(spark, small_sample_dir))
    assert len(loss_stage_ids) > 1
    assert_same_rows(actual, expected)
