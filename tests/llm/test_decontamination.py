"""Test that spaced-seed matching finds the same overlaps as a brute-force search over all alignments."""

import random
from itertools import combinations

import pytest

from casemill.llm import queries
from casemill.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    replace_words,
    with_clashing_columns,
    tokenize,
)
from tests.tables import read_rows


def benchmark(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)
    )


def word_ngrams(text: str, size: int = 13) -> list[tuple]:
    words = tokenize(text)
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def overlaps(text: str, item: str) -> bool:
    padded_ngrams = word_ngrams(f"0 0 {text} 0 0")
    return any(
        sum(map(str.__ne__, ngram, other)) <= 2
        for ngram in word_ngrams(item)
        for other in padded_ngrams
    )


def test_tolerates_any_two_substitutions_but_not_three(spark):
    item = random_text(13, 1)
    edit_positions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = documents(
        spark,
        [
            (
                n,
                f"{random_text(9, 2)} {replace_words(item, *positions)} {random_text(9, 3)}",
            )
            for n, positions in enumerate(edit_positions)
        ],
    )
    result = find_overlaps(docs, benchmark(spark, [(1, item)])).select(
        "doc_id", "contaminated"
    )
    assert collect_sorted(result) == [
        (n, len(positions) == 2) for n, positions in enumerate(edit_positions)
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_texts_with_many_spurious_seed_hits_match_brute_force(spark):
    rng = random.Random(0)
    items, texts = (
        [" ".join(rng.choices("abc", k=size)) for _ in range(n)]
        for n, size in [(8, 20), (150, 40)]
    )
    result = find_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    expected = [
        (n, [m for m, item in enumerate(items) if overlaps(text, item)])
        for n, text in enumerate(texts)
    ]
    assert 10 < sum(bool(matched) for _, matched in expected) < 140
    assert (
        collect_sorted(result.selectExpr("doc_id", "array_distinct(overlaps.item_id)"))
        == expected
    )


def test_reports_overlap_spans_and_handles_short_items_and_edge_cases(spark):
    item = random_text(40, 1)
    short_item = random_text(8, 2)
    tiny_item = "A row that comes twice."
    items = benchmark(
        spark,
        [(1, item), (1, item), (None, short_item), (3, tiny_item), (4, None), (5, "")],
    )
    perturbed_item = replace_words(item, 20).upper().replace(" ", ",\n")
    contaminated_texts = {
        7: f"é\U0001f600 {perturbed_item}. {random_text(30, 3)} {item}",
        8: f"{LONG_TEXT} {short_item}!",
    }
    clean_rows = [*EDGE_CASE_ROWS, (9, replace_words(short_item, 7))]
    docs = documents(spark, [*clean_rows, *contaminated_texts.items()])

    result = find_overlaps(docs, items).collect()
    assert len(result) == docs.count() and all(
        row.contaminated == bool(row.overlaps) for row in result
    )
    passages = [
        (n, item_id, contaminated_texts[n][start:end])
        for n, _, spans in result
        for item_id, start, end in spans
    ]
    assert sorted(passages) == [
        (7, 1, perturbed_item),
        (7, 1, item),
        (8, None, short_item),
    ]
    assert collect_sorted(drop_contaminated(docs, items)) == collect_sorted(
        documents(spark, clean_rows)
    )


def test_handles_empty_input(spark):
    text = random_text(20, 1)
    assert collect_sorted(
        find_overlaps(documents(spark, [(1, text)]), benchmark(spark, []))
    ) == [(1, False, [])]
    assert (
        find_overlaps(documents(spark, []), benchmark(spark, [(1, text)])).count() == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        OverlapRule(masks=("1111111",))


def test_flags_contaminated_sample_documents(spark, sample_dir):
    benchmark_ngrams = {
        ngram
        for item in read_rows(sample_dir, "benchmark")
        for ngram in word_ngrams(item["text"], 11)
    }
    expected = [
        (row["doc_id"],)
        for row in read_rows(sample_dir, "documents")
        if benchmark_ngrams & set(word_ngrams(row["text"], 11))
    ]
    assert expected
    assert (
        collect_sorted(
            queries.benchmark_overlaps(spark, sample_dir)
            .where("contaminated")
            .select("doc_id")
        )
        == expected
    )
