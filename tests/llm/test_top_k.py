"""The Voronoi join matches a brute-force top-k search while shuffling fewer rows."""

import numpy as np
import pytest

from casemill.llm import queries, queries_sql
from casemill.llm.top_k import quantize, route_to_tiles, top_inner_products
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted
from tests.llm.corpus import with_clashing_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, vector array<long>"
    ).coalesce(2)


def brute_force(query_rows, candidate_rows, k: int) -> list[tuple]:
    expected = []
    for query_id, query in query_rows:
        scored = [
            (min(sum(map(int.__mul__, query, row)), 2**63 - 1), -n)
            for n, row in candidate_rows
            if n != query_id
        ]
        top_k = sorted(scored, reverse=True)[:k]
        expected += [
            (query_id, rank, -negated_id, score)
            for rank, (score, negated_id) in enumerate(top_k, start=1)
        ]
    return expected


def make_clustered_vectors(n_rows: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[rng.integers(12, size=n_rows)] + rng.normal(0, 5, (n_rows, 8))
    return list(enumerate(points.astype(int).tolist()))


def test_sample_embeddings_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample_dir),
        sample_dir,
        queries_sql.NEAREST_EMBEDDINGS,
    )


def test_clusters_and_ties_across_many_tiles_match_brute_force(spark):
    rows = make_clustered_vectors(1000)
    rows += [(n, rows[0][1]) for n in range(1000, 1500)] + [
        (n, [x // 3 for x in rows[-n][1]]) for n in range(-60, 0)
    ]
    query_rows = rows[::10]
    options = {"pivots": 64, "group_queries": 16, "tile_rows": 200}
    result_df = top_inner_products(
        make_vectors_df(spark, query_rows), make_vectors_df(spark, rows), 4, **options
    )
    assert_same_rows(collect_sorted(result_df), brute_force(query_rows, rows, 4))


def test_clustered_rows_are_routed_to_few_groups(spark):
    rows = make_clustered_vectors(1200)
    query_df, candidate_df = route_to_tiles(
        make_vectors_df(spark, rows[::10]),
        make_vectors_df(spark, rows),
        4,
        96,
        12,
        1000,
    )
    assert (
        candidate_df.count()
        < 0.4 * len(rows) * query_df.select("group").distinct().count()
    )


def test_pruning_is_effective_and_exact_across_query_norms(spark):
    rows = make_clustered_vectors(1200)
    factors = (0.2, 1, 50)
    scaled = [
        (n, [round(x * factors[n % 3]) for x in vector]) for n, vector in rows[::10]
    ]
    query_df, candidate_df = route_to_tiles(
        make_vectors_df(spark, scaled), make_vectors_df(spark, rows), 4, 96, 12, 1000
    )
    assert (
        candidate_df.count()
        < 0.4 * len(rows) * query_df.select("group").distinct().count()
    )

    scaled.append((-1, [0] * 8))
    result_df = top_inner_products(
        make_vectors_df(spark, scaled),
        make_vectors_df(spark, rows),
        4,
        pivots=96,
        group_queries=12,
    )
    assert_same_rows(collect_sorted(result_df), brute_force(scaled, rows, 4))


def test_handles_edge_case_vectors_and_fewer_than_k_rows(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, [3]),
        (1, [3]),
        (2, []),
        (3, [-1, 0, 9]),
        (4, [2**62, 1]),
        (5, [2**31 + 1, 0]),
    ]
    df = with_clashing_columns(
        make_vectors_df(spark, [*valid_rows, (6, None), (7, [1, None]), (None, [1, 1])])
    )
    assert_same_rows(
        collect_sorted(top_inner_products(df, df, 10)),
        brute_force(dict(valid_rows).items(), valid_rows, 10),
    )


def test_handles_single_row_and_empty_tables(spark):
    single_df = make_vectors_df(spark, [(0, [2])])
    empty_df = make_vectors_df(spark, [])
    result_df = top_inner_products(single_df, single_df, 3, skip_own=False)
    assert collect_sorted(result_df) == [(0, 1, 0, 4)]
    for query_df, candidate_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        empty_result_df = top_inner_products(query_df, candidate_df, 3)
        assert (
            empty_result_df.count() == 0 and empty_result_df.dtypes == result_df.dtypes
        )


@pytest.mark.parametrize(
    ("vector", "expected"),
    [
        ("0.5, -0.001", [128, -1]),
        ("1, 'NaN'", None),
        ("1, '-Infinity'", None),
        ("1, NULL", None),
    ],
)
def test_only_finite_vectors_are_quantized(spark, vector, expected):
    components = ", ".join(f"float({x})" for x in vector.split(", "))
    assert (
        spark.sql(f"SELECT array({components}) AS v")
        .select(quantize("v", 256))
        .first()[0]
        == expected
    )
