"""Exact maximum inner product search, implemented as a Voronoi k-nearest-neighbour join (Lu et al., VLDB 2012).

Data vectors are augmented with one coordinate to equalize their norms, so the highest product is the smallest distance.
A query's norm doesn't affect its ranking, so queries are scaled to the same norm to place them among the data.
Queries and data are assigned to the cell of their nearest pivot. Per-cell statistics bound the search radius around
each pivot, and a data row is replicated only to the groups that have a cell whose search radius covers it.
Each group is processed in tiles of bounded size, so a skewed cell is split across many tasks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    lit,
    row_number,
    when,
    xxhash64,
)

from casemill.llm.batches import Batches, map_batches
from casemill.llm.documents import stored
from casemill.session import shuffle_partitions

# Bounds are widened by this fraction of the largest norm, which far exceeds any floating-point rounding error.
_SLACK = 1e-6
_SCORE_BATCH_SIZE = 1 << 22
_LONG = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize components to `floor(scale * x)`; return null if the vector is null or has a null or non-finite one."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(
        is_finite, F.transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own: bool = True,
    pivots: int = 256,
    group_queries: int = 4_096,
    tile_rows: int = 32_768,
) -> DataFrame:
    """Return up to `k` top-scoring data rows per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have an integer `vec_id` and an integer `vector`. Ties go to the smaller id, and `skip_own` excludes
    rows with the query's own id. Rows with a null id, vector or component are dropped. Shorter vectors are
    zero-padded, and scores saturate at the int64 limits. Duplicate data rows are matched once per occurrence;
    queries are deduplicated by id, keeping the smallest vector. Extra columns are ignored, and the result is empty if
    either input is empty.

    A task compares about `group_queries` queries with `tile_rows` data rows. On unclustered data the bounds prune
    nothing and each data row is replicated to every group, so set `group_queries` as high as memory allows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = stored(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    data = _filter_valid_vectors(data)
    if queries.isEmpty() or data.isEmpty():
        return queries.limit(0).selectExpr(
            "vec_id AS query_id", "1 AS rank", "vec_id", "0L AS score"
        )

    def search_tile(query_tile: pa.Table, data_tile: pa.Table) -> pa.Table:
        return _compute_tile_top_k(query_tile, data_tile, k, skip_own)

    tiled_queries, tiled_data = route_to_tiles(
        queries, data, k, pivots, group_queries, tile_rows
    )
    tiles = tiled_queries.groupBy("group", "block").cogroup(
        tiled_data.groupBy("group", "block")
    )
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def route_to_tiles(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int,
    group_queries: int,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and their candidate data rows, each replicated once per assigned tile (`group`, `block`)."""
    data = stored(data)
    cells = _Cells.around_sample(queries, data, pivots)
    query_cells = cells.locate(queries, lifted=False)
    data_cells = stored(cells.locate(data, lifted=True).drop("vector"))
    (n_queries, query_radii), (n_rows, data_radii) = cells.summarize(
        query_cells
    ), cells.summarize(data_cells)

    search_radii = cells.reach(query_radii, data_cells, k)
    cell_groups = _pack_cells(cells.apart(), n_queries, group_queries)
    membership = np.zeros(
        (len(cell_groups), 1 + max(max(groups, default=0) for groups in cell_groups)),
        np.float32,
    )
    for cell, groups in enumerate(cell_groups):
        membership[cell, groups] = 1
    max_group_rows = n_rows @ (
        (cells.apart() - data_radii[:, None] <= search_radii) @ membership > 0
    )
    min_blocks = math.ceil(shuffle_partitions(data.sparkSession) / membership.shape[1])
    n_blocks = [
        max(math.ceil(row_count / tile_rows), min_blocks)
        for row_count in max_group_rows
    ]

    def replicate_data(batches: Batches) -> Batches:
        for batch in batches:
            in_radius = (
                cells.distances(batch["vector"], lifted=True) <= search_radii
            ).astype(np.float32)
            for group, cell_mask in enumerate(membership.T):
                rows = batch.filter(in_radius @ cell_mask > 0)
                keys = (
                    np.full(len(rows), group),
                    rows["spread"].to_numpy() % n_blocks[group],
                )
                yield pa.record_batch(
                    [*keys, rows["vec_id"], rows["vector"]],
                    ["group", "block", "vec_id", "vector"],
                )

    def assign_groups(batches: Batches) -> Batches:
        for batch in batches:
            cell_salts = zip(
                batch["cell"].to_pylist(), batch["spread"].to_pylist(), strict=True
            )
            groups = np.array(
                [
                    cell_groups[cell][salt % len(cell_groups[cell])]
                    for cell, salt in cell_salts
                ],
                np.int64,
            )
            yield batch.append_column("group", pa.array(groups)).append_column(
                "blocks", pa.array(n_blocks).take(groups)
            )

    salt = xxhash64("vec_id").alias("spread")
    salted_queries = query_cells.select("vec_id", "vector", "cell", salt)
    grouped = map_batches(
        salted_queries,
        assign_groups,
        f"{salted_queries.schema.toDDL()}, group long, blocks long",
    )
    tiled_queries = grouped.selectExpr(
        "group", "explode(sequence(0, blocks - 1)) AS block", "vec_id", "vector"
    )
    schema = "group long, block long, vec_id long, vector array<long>"
    return tiled_queries, map_batches(data.select("*", salt), replicate_data, schema)


@dataclass(frozen=True)
class _Cells:
    """Voronoi cells around `pivots`, where an extra coordinate gives every data vector the squared norm `height`.

    `largest_score` is an upper bound on the absolute inner product of any query and data vector.
    """

    pivots: np.ndarray
    height: float
    largest_score: float

    @classmethod
    def around_sample(
        cls, queries: DataFrame, data: DataFrame, n_pivots: int
    ) -> "_Cells":
        sq_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        data_stats = data.select(F.size("vector"), sq_norm, lit(0.0)).toDF(
            "size", "height", "query_norm"
        )
        query_stats = queries.select(F.size("vector"), lit(0.0), sq_norm)
        size, height, query_sq_norm = (
            data_stats.union(query_stats).groupBy().max().first()
        )
        sample = data.orderBy(xxhash64("vec_id")).limit(n_pivots).toArrow()
        return cls(
            np.unique(_augment_vectors(sample["vector"], size, height), axis=0),
            height,
            math.sqrt(height * query_sq_norm),
        )

    def apart(self) -> np.ndarray:
        return _pairwise_distances(self.pivots, self.pivots)

    def distances(self, vectors: pa.Array, lifted: bool) -> np.ndarray:
        transform = _augment_vectors if lifted else _scale_queries
        return _pairwise_distances(
            transform(vectors, self.pivots.shape[1] - 1, self.height), self.pivots
        )

    def locate(self, df: DataFrame, lifted: bool) -> DataFrame:
        """Add each row's `cell` and its `distance` from that cell's pivot."""

        def assign_cells(batches: Batches) -> Batches:
            for batch in batches:
                distances = self.distances(batch["vector"], lifted)
                with_cell = batch.append_column(
                    "cell", pa.array(distances.argmin(axis=1))
                )
                yield with_cell.append_column(
                    "distance", pa.array(distances.min(axis=1))
                )

        return map_batches(
            df,
            assign_cells,
            "vec_id long, vector array<long>, cell long, distance double",
        )

    def summarize(self, assignments: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the row count and radius of each cell."""
        counts = np.zeros(len(self.pivots), np.int64)
        radii = np.zeros(len(self.pivots))
        for cell, count, radius in (
            assignments.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            counts[cell], radii[cell] = count, radius
        return counts, radii

    def reach(
        self, query_radii: np.ndarray, data_cells: DataFrame, k: int
    ) -> np.ndarray:
        """Return a search radius for each pivot that covers the top `k` results of every query in its cell.

        If `k + 1` distinct ids lie within `d` of a pivot, a query within `r` of it has `k` others within `r + d`,
        so all its results are within `2 * r + d` of the pivot.
        """
        rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
        nearest = (
            data_cells.withColumn("rank", rank).where(col("rank") <= k + 1).toArrow()
        )
        nearest = nearest.take(np.unique(nearest["vec_id"], return_index=True)[1])
        # Saturated scores tie even when their distances differ, so pruning by distance would be unsafe.
        if len(nearest) <= k or self.largest_score >= _LONG.max / 2:
            return np.full(len(self.pivots), np.inf)
        upper_bounds = (
            self.apart()[:, nearest["cell"].to_numpy()] + nearest["distance"].to_numpy()
        )
        return (
            2 * query_radii
            + np.partition(upper_bounds, k, axis=1)[:, k]
            + _SLACK * math.sqrt(self.height)
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed_df.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _pack_cells(
    pivot_distances: np.ndarray, n_queries: np.ndarray, group_queries: int
) -> list[range]:
    """Return the query group ids for each cell. Neighbouring cells share a group; an oversized cell spans several."""
    cell_groups = [range(0)] * len(n_queries)
    pending_cells = np.flatnonzero(n_queries).tolist()
    cell = 0
    n_groups = 0
    free_capacity = 0
    while pending_cells:
        cell = pending_cells.pop(pivot_distances[cell, pending_cells].argmin())
        groups_needed = math.ceil(n_queries[cell] / group_queries)
        if n_queries[cell] > free_capacity:
            n_groups = n_groups + groups_needed
            free_capacity = group_queries
        cell_groups[cell] = range(n_groups - groups_needed, n_groups)
        free_capacity -= n_queries[cell]
    return cell_groups


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, size: int = 0) -> np.ndarray:
    """Convert vectors to a zero-padded integer matrix with at least `size` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=size)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _augment_vectors(
    vectors: pa.Array | pa.ChunkedArray, size: int, height: float
) -> np.ndarray:
    matrix = _to_matrix(vectors, size).astype(np.float64)
    return np.column_stack(
        [matrix, np.sqrt(np.maximum(height - (matrix**2).sum(axis=1), 0))]
    )


def _scale_queries(
    vectors: pa.Array | pa.ChunkedArray, size: int, height: float
) -> np.ndarray:
    """Scale queries to the squared norm `height`. A zero vector stays at the origin, equidistant from all data."""
    matrix = _to_matrix(vectors, size + 1).astype(np.float64)
    return matrix * np.sqrt(
        height / np.maximum((matrix**2).sum(axis=1, keepdims=True), 1)
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _compute_tile_top_k(
    query_tile: pa.Table, data_tile: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    """Return the top `k` data rows in the tile for each query."""
    data_tile = data_tile.sort_by("vec_id")
    query_ids = query_tile["vec_id"].to_numpy()
    data_ids = data_tile["vec_id"].to_numpy()
    data = _to_matrix(data_tile["vector"])
    queries = _to_matrix(query_tile["vector"], data.shape[1])[:, : data.shape[1]]
    results = [np.empty((3, 0), np.int64)]
    batch_size = max(_SCORE_BATCH_SIZE // max(len(data_ids), 1), 1)
    tile_k = min(k, len(data_ids))
    for start in range(0, len(query_ids) if tile_k else 0, batch_size):
        scores = _exact_inner_products(queries[start : start + batch_size], data)
        eligible = (query_ids[start : start + batch_size, None] != data_ids) | (
            not skip_own
        )
        scores[~eligible] = _LONG.min
        cutoff = np.partition(scores, -tile_k, axis=1)[:, [-tile_k]]
        above_cutoff = scores > cutoff
        tied = (scores == cutoff) & eligible
        selected_ties = tied & (
            tied.cumsum(axis=1, dtype=np.int32)
            <= tile_k - above_cutoff.sum(axis=1, keepdims=True)
        )
        query_idx, data_idx = np.nonzero(above_cutoff | selected_ties)
        results.append(
            np.stack(
                [
                    query_ids[start + query_idx],
                    data_ids[data_idx],
                    scores[query_idx, data_idx],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _exact_inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute exact inner products, in float64 if all sums fit in 53 bits, else in arbitrary-precision integers."""
    left = queries.astype(np.float64)
    right = data.astype(np.float64)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ data.astype(object).T, _LONG.min, _LONG.max
    ).astype(np.int64)
