"""Cluster hash buckets into groups of verified near-duplicates without an all-pairs comparison per bucket.

Members are first compared with their bucket's leader, which resolves large groups of true duplicates in linear time.
The second pass is also exact: it compares members outside a bucket's largest component with all others, in tiles of
bounded size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from casemill.llm.documents import stored, stores_result
from casemill.operators.components import connected_components
from casemill.operators.skew import lookup_join_with_counts, lookup_join

TILE_KEYS = ("bucket", "low", "high")


@stores_result
def shared_buckets(entries: DataFrame) -> DataFrame:
    """Drop singleton buckets from `entries` (`bucket`, `node`) and add each remaining bucket's `size` and `leader`."""
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return lookup_join_with_counts(
        entries,
        stored(buckets.where("size > 1")).hint("shuffle_hash"),
        "bucket",
        count="size",
    )


@stores_result
def components_of(links: DataFrame) -> DataFrame:
    """Compute and materialize the connected `component` of every `node` in the edge list `links` (`node`, `other`)."""
    return connected_components(links)


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each `node`'s `component`, defaulting to the node itself if it has no edges."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


@stores_result
def open_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return `bucket` and `node` for the `shared_buckets` that may yield more edges after the leader comparison.

    A bucket is skipped if all its members are in one component or also share a larger bucket. `outside` counts the
    members that are not in the bucket's largest component.
    """
    largest = F.max(struct("size", "bucket")).over(Window.partitionBy("node"))["bucket"]
    deduped = (
        members.where("size > 2")
        .select("bucket", "node", "size")
        .repartition("node")
        .distinct()
    )
    labelled = stored(
        with_component(deduped, components).select(
            "bucket", "node", "component", largest.alias("largest")
        )
    )
    component_stats = labelled.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        F.min("largest").alias("first"),
        F.max("largest").alias("last"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        (F.sum("size") - F.max("size")).alias("outside"),
        expr("min(first) = max(last) AND min(first) != bucket").alias("covered"),
    )
    unresolved = stored(
        bucket_stats.where("outside > 0 AND NOT covered").drop("covered")
    )
    return lookup_join_with_counts(
        labelled.select("bucket", "node"), unresolved, "bucket", count="size"
    ).drop("size")


def open_tiles(members: DataFrame, components: DataFrame, block_load: int) -> DataFrame:
    """Replicate `members` (`bucket`, `node`, `load`) into tiles that cover every cross-component pair in a bucket.

    Each bucket is partitioned into blocks of about `block_load`. Outer blocks, which hold the members outside the
    largest component, are numbered first. Tile (`bucket`, `low`, `high`) contains the rows whose `block` is `low` or
    `high`; `low` is always an outer block.
    """
    labelled = stored(with_component(members, components))
    component_loads = labelled.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    block_counts = component_loads.groupBy("bucket").agg(
        F.max(struct("load", "component"))["component"].alias("core"),
        ceil((F.sum("load") - F.max("load")) / block_load).alias("outer_blocks"),
        ceil(F.max("load") / block_load).alias("core_blocks"),
    )
    in_core = col("component") == col("core")
    n_outer = col("outer_blocks")
    n_core = col("core_blocks")
    block = when(in_core, n_outer + spread(n_core)).otherwise(spread(n_outer))
    partner = explode(
        sequence(lit(0), when(in_core, n_outer).otherwise(n_outer + n_core) - 1)
    )
    assigned = lookup_join(
        labelled, block_counts.where(n_outer > 0), "bucket"
    ).withColumn("block", block)
    tile_cols = [
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    ]
    return assigned.withColumn("partner", partner).select(
        *labelled.columns, "block", *tile_cols
    )


def merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by new `links`, whose endpoints are component ids or nodes without a component."""
    links = stored(links.distinct())
    if links.isEmpty():
        return components
    new_components = components_of(links)
    joined = lookup_join(
        components, new_components.toDF("component", "later"), "component", how="left"
    )
    relabelled = joined.select(
        "node", coalesce("later", "component").alias("component")
    )
    return stored(relabelled.union(new_components).distinct())


def spread(n_partitions: Column) -> Column:
    """Hash `node` to a partition index in [0, `n_partitions`)."""
    return pmod(xxhash64("node"), n_partitions)
