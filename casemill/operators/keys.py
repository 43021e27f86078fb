"""Generate keys for drug and reaction rows: the case id, a hyphen and the row's index within its case."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
)

from casemill.operators.skew import (
    HotKeys,
    lookup_join_with_counts,
    with_preceding_aggregate,
)
from casemill.schema import CASE_ID
from casemill.session import shuffle_partitions

# Maximum number of identical rows that a task numbers in one chunk.
NUMBERING_CHUNK_SIZE = 1_000


def child_key() -> Column:
    """Build a row's key from its case id and `index`. The key is null if the case id is null."""
    return concat(CASE_ID, lit("-"), col("index").cast("string"))


def _first_index() -> Column:
    return (coalesce("preceding", lit(0)) + 1).cast("int")


def with_rank_key(
    df: DataFrame,
    order_col: str,
    key: str,
    partition_cols: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add `index`, the row's rank by `order_col` within its case, and the `key` column derived from it.

    Nulls sort first and ties share a rank, so the key may not be unique. Rows that differ in `partition_cols`,
    such as their load period, are ranked separately. Hot keys are detected automatically unless the caller
    passes `hot_keys`.
    """
    group_cols = [*partition_cols, CASE_ID]
    rank = F.rank().over(
        Window.partitionBy(*group_cols).orderBy(asc_nulls_first(order_col))
    )
    hot_keys = HotKeys.find(df, *group_cols) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.withColumn("index", rank).withColumn(key, child_key())

    # A rank is the number of smaller rows plus one, so rank skewed cases from per-value counts to avoid a sort.
    regular_rows, skewed_rows = hot_keys.split(df)
    tie_key = struct(*group_cols, order_col).alias("_tie")
    tie_counts = with_preceding_aggregate(
        skewed_rows.groupBy(*group_cols, order_col).count(),
        group_cols,
        [order_col],
        "count",
    )
    ranks = tie_counts.select(
        tie_key, _first_index().alias("index"), col("count").alias("_tied")
    )
    ranked = lookup_join_with_counts(
        skewed_rows.select("*", tie_key), ranks, "_tie", count="_tied"
    ).drop("_tie", "_tied")
    return (
        regular_rows.withColumn("index", rank)
        .unionByName(ranked)
        .withColumn(key, child_key())
    )


def assign_unique_keys(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Number each case's rows from 1 by `order_cols`; return `child_key`, the case id, `index` and `order_cols`.

    Rows with the same case id and `order_cols` are interchangeable, so they are counted and assigned an index range.
    This keeps the result deterministic across retries, which numbering tied rows individually would not guarantee.
    """
    df = df.where(col(CASE_ID).isNotNull())
    hot_keys = HotKeys.find(df, CASE_ID)
    counts = with_preceding_aggregate(
        df.groupBy(CASE_ID, *order_cols).count(),
        [CASE_ID],
        order_cols,
        "count",
        hot=hot_keys,
    )
    ranges = counts.withColumns(
        {
            "first": _first_index(),
            "last": (_first_index() + col("count") - 1).cast("int"),
        }
    )
    chunks = ranges.withColumn(
        "first", explode(sequence("first", "last", lit(NUMBERING_CHUNK_SIZE)))
    )
    if hot_keys:
        chunks = chunks.repartition(
            shuffle_partitions(df.sparkSession), CASE_ID, "first"
        )
    index = explode(
        sequence("first", least("last", col("first") + (NUMBERING_CHUNK_SIZE - 1)))
    )
    return chunks.withColumn("index", index).select(
        child_key().alias("child_key"), CASE_ID, "index", *order_cols
    )


def find_rank_key_collisions(df: DataFrame, name_col: Column) -> DataFrame:
    """Find keys shared by multiple rows when ranked by `name_col`, with their total and distinct row counts."""
    df = df.where(col(CASE_ID).isNotNull())
    # Compare rows by SHA-256 digest to reduce the shuffle: a digest is a tenth the size of a drug row.
    digest = unhex(sha2(to_json(struct("*")), 256))
    digest_counts = (
        df.select(CASE_ID, name_col.alias("name"), digest.alias("digest"))
        .groupBy(CASE_ID, "name", "digest")
        .count()
    )
    tie_counts = digest_counts.groupBy(CASE_ID, "name").agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_different")
    )
    ranked = with_preceding_aggregate(
        tie_counts, [CASE_ID], ["name"], "n_rows", hot=HotKeys.find(df, CASE_ID)
    )
    collisions = ranked.where(col("n_rows") > 1).withColumn("index", _first_index())
    return collisions.select(
        child_key().alias("child_key"), "name", "n_rows", "n_different"
    )
