"""Test that MinHash signatures estimate weighted Jaccard similarity and that clusters match a brute-force search."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from casemill.llm import near_dedup, queries
from casemill.llm.darts import dart_minhash
from casemill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from casemill.llm.words import mix64
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    replace_words,
    reference_components,
    tokenize,
)
from tests.tables import read_rows


def bag(text: str) -> Counter:
    words = tokenize(text)
    return Counter(zip(*[words[start:] for start in range(5)])) or Counter(
        [tuple(words) or text]
    )


def similarity(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force(rows) -> list[tuple]:
    bags = {doc_id: bag(text) for doc_id, text in rows}
    edges = [
        (left, right)
        for left, right in combinations(bags, 2)
        if similarity(bags[left], bags[right]) >= 0.8
    ]
    clusters = reference_components(bags, edges)
    sizes = Counter(clusters.values())
    return [
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]


@pytest.mark.parametrize("n_elements", [1, 5, 3000])
def test_signature_match_rate_estimates_weighted_jaccard(n_elements):
    weights = np.random.default_rng(n_elements).uniform(1, 20, (2, n_elements))
    elements = np.tile(mix64(np.arange(1, n_elements + 1, dtype=np.uint64)), 2)
    first, second = dart_minhash(
        np.repeat([0, 1], n_elements), elements, weights.ravel(), 2, size=4000
    )
    assert np.mean(first == second) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    unbatched = dart_minhash(
        np.zeros(n_elements, int), elements[:n_elements], weights[1], 1, size=4000
    )
    assert np.array_equal(unbatched[0], second) and len(set(second)) == 4000


def test_sample_documents_match_brute_force(spark, small_sample_dir):
    expected = brute_force(
        (row["doc_id"], row["text"]) for row in read_rows(small_sample_dir, "documents")
    )
    assert_same_rows(
        collect_sorted(queries.near_duplicate_classes(spark, small_sample_dir)),
        expected,
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_finds_near_threshold_duplicates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_LOAD", 10_000)
    rng = random.Random(0)
    base = random_text(200, 1)
    texts = []
    for n in range(60):
        variant = replace_words(
            base, *rng.sample(range(200), rng.randint(1, 6)), by=f"v{n}x"
        )
        texts += [
            variant,
            replace_words(variant, *rng.sample(range(200), 3), by=f"w{n}x"),
        ]
    chain_words = random_text(400, 2).split()
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 15)]
    texts += [random_text(50, 3)] * 100 + [
        "again and " * n_repeats for n_repeats in (50, 55, 200)
    ]
    rng.shuffle(texts)
    expected = brute_force(enumerate(texts))
    assert Counter(size for _, _, size, _ in expected)[2] > 20
    assert_same_rows(
        collect_sorted(find_near_duplicates(documents(spark, enumerate(texts)))),
        expected,
    )


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, replace_words(LONG_TEXT, 119_999)),
            (8, "ONE ID"),
            (0, "a text without an id"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted(deduped_df) == collect_sorted(
        documents(spark, set(EDGE_CASE_ROWS) - {(2, "")})
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
