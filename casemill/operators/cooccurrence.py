"""Exact co-occurrence counts over cases, for substance combinations and substance-reaction pairs.

Infrequent items are pruned before combinations are generated, and the combinations stream straight into a partial
aggregation. Cases with very many items cause skew and are handled separately; see `WideCases`.

Inputs have one row per case and `item`, with the case's `died` flag, and should be cheap to rescan.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_or,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from casemill.operators.bad_cases import case_ids
from casemill.operators.cases import case_values, case_and_death_counts
from casemill.operators.shaping import union_all
from casemill.operators.skew import lookup_join_with_counts
from casemill.schema import CASE_ID
from casemill.scratch import materialize
from casemill.session import parallel_map, shuffle_partitions, run_concurrently

# A case with more items than this is considered wide.
WIDE_CASE_ITEMS = 200

# Usable bits in a long bitmask, one per masked case.
MASK_BITS = 63


@dataclass(frozen=True)
class WideCases:
    """Skew handling for counting combinations in at least `min_cases` cases without a quadratic blowup on wide ones.

    The widest cases, `masked`, generate no combinations. There are fewer than `min_cases` of them, so every
    frequent combination also occurs in an unmasked case. Each item carries a bitmask of the masked cases that
    contain it, and the bits shared by a combination's items are added to its count. The next widest cases,
    `salted`, are salted to spread their work across all tasks.
    """

    min_cases: int
    masked: list[Row]
    salted: list[str]

    @classmethod
    def find(cls, items: DataFrame, min_cases: int) -> "WideCases":
        """Find the widest cases. Beyond ten per task, there are enough to balance the load without salting."""
        item_counts = (
            items.groupBy(CASE_ID, "died").count().where(col("count") > WIDE_CASE_ITEMS)
        )
        widest = item_counts.orderBy(desc("count"), CASE_ID).take(
            MASK_BITS + 10 * shuffle_partitions(items.sparkSession)
        )
        max_masked = min(min_cases - 1, MASK_BITS)
        return cls(
            min_cases,
            widest[:max_masked],
            [case[CASE_ID] for case in widest[max_masked:]],
        )

    def frequent_items(
        self, items: DataFrame, min_item_cases: int = 0
    ) -> tuple[DataFrame, DataFrame]:
        """Return the frequent items' case and death counts, and their rows in unmasked cases with the item's `mask`.

        An item is frequent if it occurs in at least `max(min_cases, min_item_cases)` cases.
        """
        case_bit = lit(0).cast("long")
        for bit_index, case in enumerate(self.masked):
            case_bit = when(col(CASE_ID) == case[CASE_ID], 1 << bit_index).otherwise(
                case_bit
            )
        counts = items.groupBy("item").agg(
            *case_and_death_counts(), bit_or(case_bit).alias("mask")
        )
        frequent = materialize(
            counts.where(col("cases") >= max(self.min_cases, min_item_cases))
        )
        item_rows = lookup_join_with_counts(
            items.where(case_bit == 0), frequent, "item", count="cases"
        )
        return frequent.drop("mask"), item_rows.drop("cases", "deaths")

    def combine(
        self, first: DataFrame, second: DataFrame, *extra_join_keys: str
    ) -> DataFrame:
        """Pair each `item` in `first` with every item of the same case in `second`, aliased as `other`."""
        keys = [CASE_ID, *extra_join_keys]
        second = second.select(
            *keys, col("item").alias("other"), col("mask").alias("other_mask")
        )
        if self.salted:
            num_salts = shuffle_partitions(first.sparkSession)
            is_salted = col(CASE_ID).isin(self.salted)
            keys.append("salt")
            first = first.withColumn(
                "salt", when(is_salted, pmod(F.hash("item"), num_salts)).otherwise(0)
            )
            first = first.repartition(num_salts, *keys)
            second = second.withColumn(
                "salt",
                explode(sequence(lit(0), when(is_salted, num_salts - 1).otherwise(0))),
            )
        combined = first.join(second, keys).withColumn(
            "mask", col("mask").bitwiseAND(col("other_mask"))
        )
        return combined.drop("salt", "other_mask")

    def count(self, combinations: DataFrame, *keys: str) -> DataFrame:
        """Count cases and deaths for each frequent combination, including the masked cases."""
        death_mask = sum(
            1 << bit_index for bit_index, case in enumerate(self.masked) if case["died"]
        )
        counts = combinations.groupBy(*keys, "mask").agg(
            (F.count("*") + bit_count("mask")).alias("cases"),
            (count_if("died") + bit_count(col("mask").bitwiseAND(death_mask))).alias(
                "deaths"
            ),
        )
        return counts.where(col("cases") >= self.min_cases).drop("mask")


def case_items(rows: DataFrame, cases: DataFrame, item: Column) -> DataFrame:
    """Materialize each case's distinct non-null `item` values as input for this module's counting functions."""
    return materialize(
        case_values(
            rows.where(item.isNotNull()),
            cases.select(CASE_ID, "died"),
            item.alias("item"),
        )
    )


def pair_death_rates(items: DataFrame, min_cases: int = 3) -> DataFrame:
    """Compute death rates for frequent pairs (`item` < `other`): with both items, and with each but not the other."""
    wide_cases = WideCases.find(items, min_cases)
    totals, item_rows = wide_cases.frequent_items(items)
    pairs = wide_cases.count(
        wide_cases.combine(item_rows, item_rows).where(col("item") < col("other")),
        "item",
        "other",
    )
    return _with_totals(pairs, totals, totals).selectExpr(
        "item",
        "other",
        "cases",
        "deaths",
        "deaths / cases AS death_rate",
        "try_divide(item_deaths - deaths, item_cases - cases) AS rate_item_only",
        "try_divide(other_deaths - deaths, other_cases - cases) AS rate_other_only",
    )


def count_cooccurrences(
    first: DataFrame, second: DataFrame, min_cases: int, min_item_cases: int = 0
) -> DataFrame:
    """Count cases and deaths per pair of `item` from `first` and `other` from `second`, with marginal totals.

    A pair must occur in at least `min_cases` cases, and its `item` in at least `min_item_cases` overall.
    """
    wide_cases = WideCases.find(first.unionByName(second), min_cases)
    (first_totals, first_rows), (second_totals, second_rows) = run_concurrently(
        first.sparkSession,
        lambda: wide_cases.frequent_items(first, min_item_cases),
        lambda: wide_cases.frequent_items(second),
    )
    return _with_totals(
        wide_cases.count(wide_cases.combine(first_rows, second_rows), "item", "other"),
        first_totals,
        second_totals,
    )


def align_case_items(
    cases: DataFrame, *sources: tuple[DataFrame, Column]
) -> list[DataFrame]:
    """Return `case_items` for each (table, item column) source, restricted to cases with an item in every source."""
    for df, item in sources:
        cases = cases.join(case_ids(df.where(item.isNotNull())), CASE_ID, "left_semi")
    common_cases = materialize(cases)
    return parallel_map(
        cases.sparkSession,
        lambda source: case_items(source[0], common_cases, source[1]),
        sources,
    )


def proportional_reporting_ratios(
    exposures: DataFrame, events: DataFrame, min_cases: int = 3
) -> DataFrame:
    """Compute the proportional reporting ratio (PRR) for each exposure (`item`) and event (`other`).

    The PRR compares an event's reporting rate with and without the exposure. Both inputs must cover the same cases.
    """
    n_cases = case_ids(exposures).agg(F.count("*")).scalar()
    exposed_rate = col("cases") / col("item_cases")
    unexposed_rate = try_divide(
        col("other_cases") - col("cases"), n_cases - col("item_cases")
    )
    ratio = try_divide(exposed_rate, unexposed_rate).alias("reporting_ratio")
    return count_cooccurrences(exposures, events, min_cases).select(
        "item", "other", "cases", "deaths", ratio
    )


def find_frequent_itemsets(
    items: DataFrame, min_cases: int, max_size: int = 4
) -> DataFrame:
    """Find all sorted itemsets of size 2 to `max_size` in at least `min_cases` cases, with case and death counts.

    Itemsets grow one item at a time, as in Apriori. Within a case, two frequent itemsets that differ only in their
    last item are joined into a candidate of the next size, so infrequent itemsets are never extended.
    """
    wide_cases = WideCases.find(items, min_cases)
    itemset_rows = wide_cases.frequent_items(items)[1].withColumn(
        "prefix", array().cast("array<string>")
    )
    itemset = array_append("prefix", col("item"))
    results = []
    for size in range(2, max_size + 1):
        itemset_rows = materialize(itemset_rows)
        extended = wide_cases.combine(itemset_rows, itemset_rows, "prefix").where(
            col("item") < col("other")
        )
        candidates = extended.select(
            CASE_ID, "died", "mask", itemset.alias("prefix"), col("other").alias("item")
        )
        frequent = wide_cases.count(candidates, "prefix", "item")
        if size < max_size:
            frequent = materialize(frequent)
            itemset_rows = lookup_join_with_counts(
                candidates, frequent, "prefix", "item", count="cases", how="left_semi"
            )
        results.append(
            frequent.select(
                itemset.alias("items"), lit(size).alias("set_size"), "cases", "deaths"
            )
        )
    return union_all(results)


def _with_totals(
    pairs: DataFrame, item_totals: DataFrame, other_totals: DataFrame
) -> DataFrame:
    for side, totals in (("item", item_totals), ("other", other_totals)):
        renames = {"item": side, "cases": f"{side}_cases", "deaths": f"{side}_deaths"}
        pairs = pairs.join(totals.withColumnsRenamed(renames), side)
    return pairs
