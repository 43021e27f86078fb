"""Test that Python workers receive a task's rows in batches of bounded size."""

import pyarrow as pa

from casemill.llm.batches import map_batches


def test_splits_large_partition_into_small_batches_without_losing_rows(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    sizes = map_batches(texts, measure_batches, "rows long, size long").collect()
    assert (
        sum(batch.rows for batch in sizes) == 3000
        and max(batch.size for batch in sizes) < 5 << 20
    )
