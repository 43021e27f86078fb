"""Skew-aware joins and running aggregates that stay parallel when one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not true
of a table that was just aggregated by key, and it never splits a window. These operators therefore count rows
per key first. Hot keys are processed separately; if there are none, the standard plan is used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    desc_nulls_last,
    lit,
    spark_partition_id,
    xxhash64,
)

from casemill.operators.shaping import union_all
from casemill.scratch import materialize
from casemill.session import fits_broadcast, shuffle_partitions

# Default row count that a key must exceed to be considered hot, however small the table.
MIN_HOT_ROWS = 1_000

# A key is hot if it holds more than 1/N of the rows, where N is the larger of this and the shuffle partition count.
MIN_SHARES = 200


@dataclass(frozen=True)
class HotKeys:
    """The values of the `keys` columns that have too many rows for one task, identified by their hashes."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    @classmethod
    def find(
        cls,
        df: DataFrame,
        *keys: str,
        weight: str | None = None,
        min_rows: int = MIN_HOT_ROWS,
    ) -> "HotKeys":
        """Detect hot keys, including null, by counting rows per key or summing `weight` for pre-aggregated input.

        This triggers a job over the key columns, so `df` should be cheap to scan. At most N keys can each hold
        more than 1/N of the rows, which bounds both this result and the data that `join` broadcasts.
        """
        hashed_df = df.select(
            xxhash64(*keys).alias("key"), (col(weight) if weight else lit(1)).alias("n")
        )
        return cls._above_share(
            keys,
            hashed_df,
            hashed_df.groupBy("key").agg(F.sum("n").alias("n")),
            min_rows,
        )

    @classmethod
    def counted(
        cls, counts: DataFrame, *keys: str, count: str, min_rows: int = MIN_HOT_ROWS
    ) -> "HotKeys":
        """Detect hot keys without a shuffle, given a table with one row per key and a `count` column."""
        hashed_df = counts.select(xxhash64(*keys).alias("key"), col(count).alias("n"))
        return cls._above_share(keys, hashed_df, hashed_df, min_rows)

    @classmethod
    def _above_share(
        cls,
        keys: tuple[str, ...],
        hashed_df: DataFrame,
        counts: DataFrame,
        min_rows: int,
    ) -> "HotKeys":
        num_partitions = max(MIN_SHARES, shuffle_partitions(hashed_df.sparkSession))
        candidates = (
            counts.where(col("n") > min_rows).orderBy(desc("n")).take(num_partitions)
        )
        total_rows = hashed_df.agg(F.sum("n")).first()[0] if candidates else 0
        return cls(
            keys,
            tuple(
                sorted(key for key, n in candidates if n * num_partitions > total_rows)
            ),
        )

    @classmethod
    def for_join(cls, df: DataFrame, lookup: DataFrame, *keys: str) -> "HotKeys":
        """Detect hot join keys, unless Spark will broadcast `lookup` and the join therefore needs no shuffle."""
        return cls(keys) if fits_broadcast(lookup) else cls.find(df, *keys)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def under(self, *keys: str) -> "HotKeys":
        """Return a copy with the same hot values and different key column names."""
        return replace(self, keys=keys)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with regular keys and rows with hot keys."""
        is_hot = xxhash64(*self.keys).isin(list(self.hashes))
        return df.where(~is_hot), df.where(is_hot)

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to `lookup`, which must have at most one row per key. Supports inner and left-sided joins."""
        return union_all(self.join_parts(df, lookup, how))

    def join_parts(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        cluster: bool = False,
        tasks: int | None = None,
    ) -> list[DataFrame]:
        """Return the result of `join` as DataFrames with disjoint keys. Hot keys use a broadcast join.

        With `cluster`, the regular rows are partitioned by key regardless of Spark's join strategy, so they can be
        exploded and aggregated by key without another shuffle. `tasks` does the same with a set partition count.
        """
        keys = list(self.keys)
        if not self and tasks:
            # Repartition both sides, or Spark would reshuffle `df` to match the lookup's partitioning.
            return [
                df.repartition(tasks, *keys).join(
                    lookup.repartition(tasks, *keys), keys, how
                )
            ]
        if not self:
            return [(df.repartition(*keys) if cluster else df).join(lookup, keys, how)]
        regular_df, hot_df = self.split(df)
        hot_lookup = broadcast(self.split(lookup)[1])
        return [
            *HotKeys(self.keys).join_parts(regular_df, lookup, how, cluster, tasks),
            hot_df.join(hot_lookup, keys, how),
        ]


# For inputs that are known to have no key too large for one task.
NO_HOT_KEYS = HotKeys(())


def lookup_join(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Run a skew-aware join to a lookup table with at most one row per key. `df` should be cheap to scan."""
    return HotKeys.for_join(df, lookup, *keys).join(df, lookup, how)


def lookup_join_with_counts(
    df: DataFrame, counts: DataFrame, *keys: str, count: str, how: str = "inner"
) -> DataFrame:
    """Like `lookup_join`, but for a materialized table whose `count` column already holds each key's row count."""
    hot_keys = (
        HotKeys(keys)
        if fits_broadcast(counts)
        else HotKeys.counted(counts, *keys, count=count)
    )
    return hot_keys.join(df, counts, how)


def with_preceding_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_col: str,
    agg_func: Callable[[str], Column] = F.sum,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `preceding`: the sum, min or max of `value_col` over the group's earlier rows, null for the first row.

    `order_cols` must have no ties within a group. The groups in `hot`, or all groups if it is None, are
    range-partitioned and processed in parallel, with each range seeded by the aggregate of the preceding ranges.
    """

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg_func(value_col).over(window)

    def aggregate_by_range(hot_df: DataFrame) -> DataFrame:
        partitioned_df = materialize(
            hot_df.repartitionByRange(*group_cols, *order_cols).withColumn(
                "_range", spark_partition_id()
            )
        )
        range_totals = partitioned_df.groupBy(*group_cols, "_range").agg(
            agg_func(value_col).alias(value_col)
        )
        seed_df = range_totals.withColumns(
            {
                value_col: aggregate_preceding(group_cols, ["_range"]),
                "_carried": lit(True),
            }
        )
        running_agg = aggregate_preceding(
            [*group_cols, "_range"], [desc_nulls_last("_carried"), *order_cols]
        )
        combined_df = union_all([partitioned_df, seed_df]).withColumn(
            "preceding", running_agg
        )
        return combined_df.where(col("_carried").isNull()).drop("_range", "_carried")

    if hot is None:
        return aggregate_by_range(df)
    if not hot:
        return df.withColumn("preceding", aggregate_preceding(group_cols, order_cols))
    regular_df, hot_df = hot.split(df)
    return regular_df.withColumn(
        "preceding", aggregate_preceding(group_cols, order_cols)
    ).unionByName(aggregate_by_range(hot_df))
