"""Deduplicate tables where the same rows were appended more than once."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from casemill.functions.nested import quoted
from casemill.operators.key_filter import split_by_bloom_filter
from casemill.operators.shaping import stack_tables
from casemill.scratch import job_scratch, materialize
from casemill.session import parallel_map
from casemill.sources.store import Store


def deduplicate_tables(tables: Mapping[str, DataFrame], store: Store) -> DataFrame:
    """Write a deduplicated copy of each table; return its row counts before and after and the maximum copies of a row.

    Rows with a unique hash can't be duplicates, so they are written without a shuffle. Only candidate duplicates
    are shuffled and compared on all columns.
    """
    with job_scratch(store.spark), store.update() as update:

        def deduplicate_table(name: str) -> int:
            df = tables[name]
            hashable_cols = [
                quoted(column)
                for column, data_type in df.dtypes
                if "map<" not in data_type
            ]
            hashed = df.withColumn("_hash", xxhash64(lit(0), *hashable_cols))
            # Most hashes are unique, so partial aggregation before the shuffle would only waste memory.
            counts = (
                hashed.select("_hash").repartition("_hash").groupBy("_hash").count()
            )
            candidates, unique_rows = split_by_bloom_filter(
                hashed, materialize(counts.where("count > 1").select("_hash")), "_hash"
            )
            copy_counts = materialize(
                candidates.groupBy(*map(quoted, df.columns)).agg(
                    count("*").alias("_copies")
                )
            )
            update.replace(
                name, unique_rows.drop("_hash").union(copy_counts.drop("_copies"))
            )
            return copy_counts.agg(F.max("_copies")).first()[0] or int(not df.isEmpty())

        max_copies = parallel_map(store.spark, deduplicate_table, tables)

    def summarize(name: str, max_count: int) -> DataFrame:
        rows_before = tables[name].agg(count("*")).scalar().alias("rows_before")
        rows_after = store.read(name).agg(count("*").alias("rows_after"))
        return rows_after.select(
            rows_before, "rows_after", lit(max_count).cast("long").alias("max_copies")
        )

    return stack_tables(
        {
            name: summarize(name, max_count)
            for name, max_count in zip(tables, max_copies, strict=True)
        }
    )
