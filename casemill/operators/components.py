"""Compute connected components by iterative graph contraction.

In each pass, every node is labelled with the first node in hash order among itself and its neighbours, and
nodes with the same label are merged. A path halves with each pass, so the number of passes is logarithmic in its
length and each pass does less work (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Every contracted graph is materialized, so losing an executor only requires recomputing part of one pass.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from casemill.operators.skew import HotKeys
from casemill.scratch import materialize
from casemill.session import fits_broadcast

_MIN_HUB_EDGES = 100

# Once the graph shrinks to this many edges, it is coalesced to one partition. The remaining passes then need no
# shuffle, which would otherwise launch a task and write a file for every shuffle partition.
_SMALL_GRAPH_EDGES = 10_000


@dataclass(frozen=True)
class _Pass:
    """A contraction pass: the mapping from each `node` to its `component`, and the high-degree nodes (hubs)."""

    names: DataFrame
    hubs: HotKeys

    @classmethod
    def over(cls, graph: DataFrame, pass_index: int) -> "_Pass":
        label = F.min(
            least(
                _node_sort_key("node", pass_index), _node_sort_key("other", pass_index)
            )
        )["name"]
        nodes = materialize(
            graph.groupBy("node").agg(
                label.alias("component"), count("*").alias("edges")
            )
        )
        labels = nodes.drop("edges")
        if fits_broadcast(labels):
            return cls(labels, HotKeys(("node",)))
        return cls(
            labels,
            HotKeys.counted(nodes, "node", count="edges", min_rows=_MIN_HUB_EDGES),
        )

    def contracted(self, graph: DataFrame) -> DataFrame:
        """Relabel edge endpoints with their components, dropping self-loops and duplicate edges."""
        source_relabelled = self.hubs.join(graph, self.names).selectExpr(
            "other AS node", "component AS other"
        )
        both_relabelled = self.hubs.join(source_relabelled, self.names).selectExpr(
            "component AS node", "other"
        )
        return both_relabelled.where("node != other").distinct()

    def expand(self, components: DataFrame) -> DataFrame:
        """Propagate the contracted graph's component labels back to this pass's nodes."""
        components = materialize(components) if self.hubs else components
        final_labels = components.selectExpr("node AS component", "component AS later")
        # The contracted graph has fewer nodes than this one, but Spark can't infer that from the upstream joins.
        final_labels = (
            broadcast(final_labels) if fits_broadcast(self.names) else final_labels
        )
        joined = self.hubs.under("component").join(self.names, final_labels, "left")
        return joined.selectExpr("node", "coalesce(later, component) AS component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`node`, `other`) with its `component`, identified by a member node."""
    passes: list[_Pass] = []
    graph = materialize(_symmetrize_edges(edges))
    while not passes or (remaining_edges := graph.count()):
        if passes and remaining_edges <= _SMALL_GRAPH_EDGES:
            graph = graph.coalesce(1)
        passes.append(_Pass.over(graph, len(passes)))
        graph = materialize(passes[-1].contracted(graph))

    components = passes.pop().names
    for contraction in reversed(passes):
        components = contraction.expand(components)
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "other")
    reverse = struct(col("other").alias("node"), col("node").alias("other"))
    return (
        edges.where("node != other").select(inline(array(forward, reverse))).distinct()
    )


def _node_sort_key(node_col: str, pass_index: int) -> Column:
    """Build a node's sort key. Pass 0 uses natural order, so a star centred on its smallest node collapses at once."""
    priority = xxhash64(lit(pass_index), node_col) if pass_index else lit(0)
    return struct(priority.alias("priority"), col(node_col).alias("name"))
