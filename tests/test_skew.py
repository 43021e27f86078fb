"""Test that operators match brute-force results on hot keys, long graph chains and cases with many items."""

import random
from collections import Counter
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    rank,
    sort_array,
    spark_partition_id,
)

from casemill.operators import cooccurrence
from casemill.operators.components import connected_components
from casemill.operators.keys import with_rank_key
from casemill.operators.skew import HotKeys, lookup_join, with_preceding_aggregate
from casemill.schema import CASE_ID
from casemill.scratch import materialize
from tests.comparing import assert_same_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one case ID and another third have a null case ID."""
    return spark.range(0, 9000, numPartitions=8).selectExpr(
        f"CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS {CASE_ID}",
        "CASE WHEN id % 2 = 0 THEN 'same' WHEN id % 7 > 0 THEN string(id % 500) END AS name",
        "id",
    )


def largest_partition_share(df) -> float:
    partition_ids_df = materialize(df.select(spark_partition_id().alias("task")))
    sizes = [size for _, size in partition_ids_df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


def test_only_high_frequency_keys_are_hot(skewed):
    hot_keys = HotKeys.find(skewed, CASE_ID)
    assert collect_sorted(hot_keys.split(skewed)[1].select(CASE_ID).distinct()) == [
        (None,),
        ("hot",),
    ]
    assert not HotKeys.find(skewed, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(skewed, how):
    lookup_df = (
        skewed.groupBy(CASE_ID).count().where(f"{CASE_ID} IS NULL OR {CASE_ID} > '5'")
    )
    assert collect_sorted(
        lookup_join(skewed, lookup_df, CASE_ID, how=how)
    ) == collect_sorted(skewed.join(lookup_df, CASE_ID, how))


def test_lookup_join_avoids_partition_skew(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lookup_df = skewed.groupBy(CASE_ID).count()
    assert largest_partition_share(skewed.join(lookup_df, CASE_ID)) > 0.5
    assert largest_partition_share(lookup_join(skewed, lookup_df, CASE_ID)) < 0.1


def test_ties_share_a_rank_and_nulls_sort_first(spark):
    df = spark.createDataFrame(
        [("7", None), ("7", "b"), ("7", "b"), ("7", "c"), (None, "a")],
        [CASE_ID, "name"],
    )
    keyed_df = with_rank_key(df, "name", "key").select("index", "key")
    assert collect_sorted(keyed_df) == [
        (1, None),
        (1, "7-1"),
        (2, "7-2"),
        (2, "7-2"),
        (4, "7-4"),
    ]


def test_hot_key_ranks_match_window_rank(skewed):
    expected_df = skewed.withColumn(
        "index", rank().over(Window.partitionBy(CASE_ID).orderBy("name"))
    )
    assert collect_sorted(
        with_rank_key(skewed, "name", "key").drop("key")
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize(
    ("aggregate", "fold"), [(F.sum, lambda a, b: a + b), (F.min, min), (F.max, max)]
)
def test_running_aggregates_span_range_partitions(spark, configure, aggregate, fold):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbers = random.Random(3).choices(range(-500, 500), k=400)
    rows = [(g, i, n) for g in ("a", None) for i, n in enumerate(numbers)]
    df = spark.createDataFrame(rows, "g string, at int, n long")
    preceding_aggregates = [None, *accumulate(numbers[:-1], fold)]
    expected = [
        (g, i, n, preceding_aggregates[i])
        for g in ("a", None)
        for i, n in enumerate(numbers)
    ]
    assert_same_rows(
        collect_sorted(with_preceding_aggregate(df, ["g"], ["at"], "n", aggregate)),
        expected,
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = [f"c{n:04}" for n in range(1500)]
    spokes = [f"s{n}" for n in range(1500)]
    cycle = ["x", "y", "z"]
    edges = [
        *zip(chain, chain[1:]),
        *[(spoke, "zhub") for spoke in spokes],
        *zip(cycle, [*cycle[1:], "x"]),
        ("x", "x"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, ["node", "other"])
    )
    groups_df = components_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(nodes for _, nodes in groups_df.collect()) == [
        chain,
        [*sorted(spokes), "zhub"],
        cycle,
    ]


@pytest.fixture
def baskets(monkeypatch):
    """Return cases as (id, died, items) tuples, with more wide cases than the mask can hold."""
    monkeypatch.setattr(cooccurrence, "WIDE_CASE_ITEMS", 8)
    rng = random.Random(5)
    names = [f"s{n:02}" for n in range(20)]
    basket_sizes = [20, 18, 15, 15, 12, 12, 10] + [rng.randint(1, 5) for _ in range(80)]
    return [
        (f"case{n}", n % 3 == 0, sorted(rng.sample(names, size)))
        for n, size in enumerate(basket_sizes)
    ]


def make_items_df(spark, baskets, item_slice=slice(None)):
    rows = [
        (case_id, died, item)
        for case_id, died, items in baskets
        for item in items[item_slice]
    ]
    return materialize(spark.createDataFrame(rows, [CASE_ID, "died", "item"]))


def brute_force(baskets, generate_itemsets, min_cases):
    case_counts = Counter(
        itemset for _, _, items in baskets for itemset in generate_itemsets(items)
    )
    death_counts = Counter(
        itemset
        for _, died, items in baskets
        if died
        for itemset in generate_itemsets(items)
    )
    return [
        (itemset, n, death_counts[itemset])
        for itemset, n in case_counts.items()
        if n >= min_cases
    ]


def test_frequent_itemsets_with_wide_cases(spark, baskets):
    expected = brute_force(
        baskets,
        lambda items: [s for size in (2, 3, 4) for s in combinations(items, size)],
        5,
    )
    itemsets_df = cooccurrence.find_frequent_itemsets(
        make_items_df(spark, baskets), min_cases=5
    )
    assert {len(items) for items, _, _ in expected} == {2, 3, 4}
    assert_same_rows(
        collect_sorted(itemsets_df),
        [(list(items), len(items), n, deaths) for items, n, deaths in expected],
    )


@pytest.mark.parametrize("min_cases", [1, 3])
def test_cooccurrence_counts_with_wide_cases(spark, baskets, min_cases):
    left_slice = slice(0, None, 2)
    right_slice = slice(1, None, 2)
    expected = brute_force(
        baskets, lambda items: product(items[left_slice], items[right_slice]), min_cases
    )
    pairs_df = cooccurrence.count_cooccurrences(
        make_items_df(spark, baskets, left_slice),
        make_items_df(spark, baskets, right_slice),
        min_cases,
    )
    counts = collect_sorted(pairs_df.select("item", "other", "cases", "deaths"))
    assert_same_rows(counts, [(*pair, n, deaths) for pair, n, deaths in expected])


def test_case_with_every_item_avoids_pair_explosion(spark):
    """Enumerating all pairs in the single wide case would produce 1.8 billion rows."""
    items_df = spark.range(60_000).selectExpr(
        f"explode(array('wide', concat('a', id DIV 2), concat('b', id DIV 2))) AS {CASE_ID}",
        "string(id) AS item",
    )
    pairs_df = cooccurrence.pair_death_rates(
        materialize(items_df.withColumn("died", col(CASE_ID) == "wide"))
    )
    assert collect_sorted(pairs_df.groupBy("cases", "deaths").count()) == [
        (3, 1, 30_000)
    ]


def test_infrequent_items_in_wide_case_are_pruned_before_pairing(spark):
    """Enumerating all combinations in the wide case would produce 1.6 billion rows."""
    wide_case_df = spark.range(40_000).selectExpr(
        f"'wide' AS {CASE_ID}", "false AS died", "string(id) AS item"
    )
    items_df = materialize(wide_case_df.union(spark.sql("SELECT 'narrow', true, '7'")))
    pairs_df = cooccurrence.count_cooccurrences(
        items_df, items_df, min_cases=1, min_item_cases=2
    )
    assert collect_sorted(pairs_df.groupBy("item", "cases").count()) == [
        ("7", 1, 39_999),
        ("7", 2, 1),
    ]
