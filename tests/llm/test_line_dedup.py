"""Test line deduplication against a brute-force comparison of all line pairs."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from casemill.llm import line_dedup, queries
from casemill.llm.documents import stored
from casemill.llm.line_dedup import (
    LineSimilarityConfig,
    dedup_lines,
    drop_repeated_lines,
    fingerprint_lines,
)
from casemill.operators.skew import MIN_HOT_ROWS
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
from tests.measuring import work_done
from tests.tables import read_rows


def simhash(words) -> int:
    hashes = [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in set(words)]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def edit_distance(left, right) -> int:
    row = offsets = np.arange(len(right) + 1)
    for word in left:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + [word != other for other in right]),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def word_multiset(words) -> set[tuple[str, int]]:
    return {(word, n) for word, count in Counter(words).items() for n in range(count)}


def brute_force(rows, config: LineSimilarityConfig) -> tuple[list[tuple], int]:
    """Return the expected rows and the number of distinct lines removed as near duplicates."""
    first_seen = {}
    for doc_id, text in sorted(rows):
        for line_number, line in enumerate(text.split("\n")):
            first_seen.setdefault(tuple(tokenize(line)), (doc_id, line_number))
    first_seen.pop((), None)
    lines = [(words, word_multiset(words)) for words in first_seen]
    threshold = config.min_similarity - 1e-9
    edges = [
        (first_seen[left], first_seen[right])
        for (left, left_bag), (right, right_bag) in combinations(lines, 2)
        # Only shared words can remain unedited, so word overlap is an upper bound on similarity.
        if len(left_bag & right_bag) / max(len(left), len(right)) >= threshold
        and 1 - edit_distance(left, right) / max(len(left), len(right)) >= threshold
    ]
    representatives = set(reference_components(first_seen.values(), edges).values())
    expected = []
    for doc_id, text in rows:
        flagged = [
            (line, (doc_id, n) in representatives, not tokenize(line))
            for n, line in enumerate(text.split("\n"))
        ]
        retained = [
            line for line, is_first, is_blank in flagged if is_first or is_blank
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained),
                sum(is_first for _, is_first, _ in flagged),
                len(flagged) - len(retained),
            )
        )
    return expected, len(first_seen) - len(representatives)


def test_fingerprints_match_simhash_of_distinct_words(spark):
    texts = [
        *[random_text(n, n) for n in (1, 2, 6, 7, 8, 14, 300)],
        "Équal, équal ÉQUAL; other",
        random_text(20_000, 1),
    ]
    result = fingerprint_lines(documents(spark, enumerate(texts))).selectExpr(
        "place.doc.doc_id", "fingerprint"
    )
    assert [value % 2**64 for _, value in collect_sorted(result)] == [
        simhash(tokenize(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "likeness", [LineSimilarityConfig(), LineSimilarityConfig(max_distance=3, blocks=6)]
)
def test_fingerprints_within_max_distance_share_a_bucket_key(likeness):
    masks = likeness.key_masks()
    for bits in combinations(range(64), likeness.max_distance):
        assert not all(sum(1 << bit for bit in bits) & mask for mask in masks)


@pytest.mark.usefixtures("no_broadcasts")
def test_large_buckets_of_partly_similar_lines_match_brute_force(spark, monkeypatch):
    """Permutations of the same words share every bucket, so comparing against bucket leaders resolves few of them."""
    monkeypatch.setattr(line_dedup, "_BLOCK_LINES", 8)
    rng, base, lines = random.Random(0), random_text(20, 1).split(), []
    for _ in range(12):
        words = rng.sample(base, len(base))
        for _ in range(rng.randint(1, 9)):
            i, j = rng.sample(range(len(words)), 2)
            words[i], words[j] = words[j], words[i]
            lines.append(" ".join(words))
    lines += [
        replace_words(random_text(60, 2), *rng.sample(range(60), rng.randint(1, 3)))
        for _ in range(60)
    ]
    rng.shuffle(lines)
    rows = [
        (
            n,
            "\n".join(
                ["Same, EVERYWHERE!" if n % 2 else "same everywhere", *lines[n::40]]
            ),
        )
        for n in range(40)
    ]
    rows += [(n, "same everywhere\n\n" + random_text(5, n)) for n in range(100, 1300)]
    expected, n_similar = brute_force(rows, LineSimilarityConfig())
    assert n_similar > 50
    assert_same_rows(
        collect_sorted(dedup_lines(documents(spark, rows), LineSimilarityConfig())),
        expected,
    )


def test_evenly_spaced_edits_match_only_up_to_max_edit_distance(spark):
    """Use synthetic lines with every fifth word substituted, deleted or inserted, which breaks the most n-grams."""
    pairs = []
    for n in range(5, 65):
        first, second, third = (random_text(n, 3 * n + seed) for seed in range(3))
        edit_positions = range(2, n - n % 5, 5)
        pairs += [
            (first, replace_words(first, *edit_positions, by="muchlongerword"), 1),
            (
                second,
                " ".join(
                    word
                    for i, word in enumerate(second.split())
                    if i not in edit_positions
                ),
                1,
            ),
            (third, replace_words(third, 0, *edit_positions), 0),
        ]
    docs = documents(
        spark, [(n, f"{line}\n{variant}") for n, (line, variant, _) in enumerate(pairs)]
    )
    expected = [(n, n_removed) for n, (_, _, n_removed) in enumerate(pairs)]
    assert_same_rows(
        collect_sorted(dedup_lines(docs).select("doc_id", "lines_removed")), expected
    )


@pytest.mark.parametrize("similarity", [0.9, 0.8, 2 / 3, 0.5])
def test_randomly_edited_lines_match_brute_force(spark, similarity):
    """Use synthetic lines with a small vocabulary, so that n-grams repeat within lines and across unrelated lines."""
    rng = random.Random(1)
    vocabulary = [letter * n for letter in "abcdef" for n in (1, 2, 5, 40)]
    lines = []
    for _ in range(150):
        words = rng.choices(
            rng.sample(vocabulary, rng.randint(2, 12)), k=rng.randint(1, 30)
        )
        for _ in range(3):
            lines.append(" ".join(words))
            for _ in range(int(len(words) * (1 - similarity)) + rng.randint(0, 2)):
                start, (n_deleted, n_inserted) = rng.randint(0, len(words)), rng.choice(
                    [(0, 1), (1, 0), (1, 1)]
                )
                words[start : start + n_deleted] = rng.choices(vocabulary, k=n_inserted)
    rows = list(enumerate(lines))
    config = LineSimilarityConfig(similarity)
    expected, n_similar = brute_force(rows, config)
    assert n_similar > 50
    assert_same_rows(
        collect_sorted(dedup_lines(documents(spark, rows), config)), expected
    )


def test_hot_bucket_too_large_for_one_task_forms_one_cluster(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_PLANNING_SHARE", 1.0)
    rows = [(n, f"{random_text(4, 0)} {n}") for n in range(2 * MIN_HOT_ROWS)]
    assert collect_sorted(
        drop_repeated_lines(documents(spark, rows)).select("doc_id")
    ) == [(0,)]


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    """Use synthetic lines that end in the same passage after either 18 unique words or 15, the edit limit."""
    pair_counts = []
    original_verify = line_dedup._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    passage = [f"quoted{i}" for i in range(60)]
    rows = [
        (n, " ".join([*[f"w{n}x{i}" for i in range(18 if n < 400 else 15)], *passage]))
        for n in range(600)
    ]
    assert collect_sorted(
        drop_repeated_lines(documents(spark, rows)).agg(F.count("*"), F.max("doc_id"))
    ) == [(401, 400)]
    assert sum(pair_counts) < 10 * len(rows)


def test_split_buckets_and_multi_pass_search_match_brute_force(spark, monkeypatch):
    """Use synthetic lines that share a passage, with lengths on both sides of the bitmap size boundaries."""
    monkeypatch.setattr(line_dedup, "_BLOCK_LINES", 8)
    monkeypatch.setattr(line_dedup, "_MIN_PASS_BYTES", 1)
    rng, lines = random.Random(2), []
    for seed, prefix_length in enumerate([5, 10, 15, 20, 70, 80, 190, 200] * 2):
        words = f"{random_text(prefix_length, seed + 1)} {random_text(40, 0)}".split()
        for _ in range(3):
            lines.append(" ".join(words))
            for _ in range(len(words) // 4 + rng.randint(0, 1)):
                words.insert(rng.randint(0, len(words)), f"new{rng.randrange(500)}")
    rows = list(enumerate(lines))
    expected, n_similar = brute_force(rows, LineSimilarityConfig())
    assert n_similar > 10
    assert_same_rows(collect_sorted(dedup_lines(documents(spark, rows))), expected)


def test_lines_sharing_only_boilerplate_are_not_candidates(spark, monkeypatch):
    """Use synthetic lines with a shared phrase of six long words in the middle of 40 unique words."""
    member_counts = []
    original_open_buckets = line_dedup.open_buckets

    def open_buckets_spy(members, *args):
        member_counts.append(members.count())
        return original_open_buckets(members, *args)

    monkeypatch.setattr(line_dedup, "open_buckets", open_buckets_spy)
    phrase = " ".join(f"notwithstanding{i}" for i in range(6))
    rows = [
        (n, " ".join(phrase if i == 20 else f"w{n}x{i}" for i in range(41)))
        for n in range(300)
    ]
    assert_same_rows(
        collect_sorted(dedup_lines(documents(spark, rows))),
        [(*row, 1, 0) for row in rows],
    )
    assert member_counts == [0]


def test_near_duplicates_sharing_many_ngrams_are_compared_once(spark, monkeypatch):
    """Use synthetic 200-word lines, each paired with a copy that has one word replaced."""
    member_counts = []
    original_open_buckets = line_dedup.open_buckets

    def open_buckets_spy(members, *args):
        member_counts.append(members.count())
        return original_open_buckets(members, *args)

    monkeypatch.setattr(line_dedup, "open_buckets", open_buckets_spy)
    lines = {n: random_text(200, n) for n in range(30)}
    docs = documents(
        spark, [(n, f"{line}\n{replace_words(line, n)}") for n, line in lines.items()]
    )
    assert_same_rows(
        collect_sorted(dedup_lines(docs)),
        [(n, line, 1, 1) for n, line in lines.items()],
    )
    assert member_counts == [2 * len(lines)]


def test_passage_variants_are_not_tiled_per_shared_ngram(spark, monkeypatch):
    """Use synthetic variants of one passage, with enough words replaced that only some pairs are similar."""
    member_counts = []
    original_open_tiles = line_dedup.open_tiles

    def open_tiles_spy(members, *args):
        member_counts.append(members.count())
        return original_open_tiles(members, *args)

    monkeypatch.setattr(line_dedup, "open_tiles", open_tiles_spy)
    rng = random.Random(5)
    rows = [
        (
            n,
            replace_words(
                random_text(80, 0), *rng.sample(range(80), 10), by=f"own{n}x"
            ),
        )
        for n in range(60)
    ]
    expected, n_similar = brute_force(rows, LineSimilarityConfig())
    assert 10 < n_similar < 50
    assert_same_rows(collect_sorted(dedup_lines(documents(spark, rows))), expected)
    assert 0 < sum(member_counts) < 5 * len(rows)


def test_hot_fingerprint_buckets_are_preserved(spark, monkeypatch):
    """Use three synthetic fingerprints: one shared by two lines, one unique, and one shared by all other lines."""
    monkeypatch.setattr(line_dedup, "_PLANNING_SHARE", 1.0)
    n_hot_rows = 2 * MIN_HOT_ROWS
    n_keys = len(LineSimilarityConfig().key_masks())
    lines = spark.range(n_hot_rows + 3).selectExpr(
        "id AS node", "xxhash64(least(greatest(id, 1), 3)) AS fingerprint"
    )
    members = (
        line_dedup._build_simhash_buckets(lines, LineSimilarityConfig())
        .groupBy("leader", "size")
        .count()
    )
    assert_same_rows(
        collect_sorted(members),
        [(0, 2, 2 * n_keys), (3, n_hot_rows, n_hot_rows * n_keys)],
    )


def test_pairs_verified_within_tiles_match_brute_force(spark, monkeypatch):
    """Use synthetic lines with a three-word vocabulary, so that every bucket is full of dissimilar lines."""
    monkeypatch.setattr(line_dedup, "_BLOCK_LINES", 8)
    monkeypatch.setattr(line_dedup, "_FEW_OUTSIDE", 0)
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.choices("abc", k=rng.randint(10, 12)))) for n in range(300)
    ]
    expected, n_similar = brute_force(rows, LineSimilarityConfig())
    assert 30 < n_similar < 250
    assert_same_rows(collect_sorted(dedup_lines(documents(spark, rows))), expected)


def test_deletes_intermediate_files_of_completed_search_steps(spark, monkeypatch):
    """Use synthetic lines with a three-word vocabulary, which exercise every search step."""
    paths = []
    live_dir_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        original_parquet(writer, path, **options)
        paths.append(path)
        live_dir_counts.append(sum(map(os.path.isdir, paths)))

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(line_dedup, "_BLOCK_LINES", 8)
    rng = random.Random(4)
    rows = [
        (n, " ".join(rng.choices("abc", k=rng.randint(10, 12)))) for n in range(200)
    ]
    assert_same_rows(
        collect_sorted(dedup_lines(documents(spark, rows))),
        brute_force(rows, LineSimilarityConfig())[0],
    )
    assert 0 < max(live_dir_counts) < len(paths) / 2


def test_line_encoding_shuffles_texts_once(spark):
    docs = stored(documents(spark, [(n, random_text(5_000, n)) for n in range(20)]))
    lines = stored(
        fingerprint_lines(docs).withColumn("node", monotonically_increasing_id())
    )
    with work_done(spark) as baseline_metrics:
        stored(docs.repartition("doc_id"))
    with work_done(spark) as encoding_metrics:
        assert (
            line_dedup._encode_lines(docs, lines, LineSimilarityConfig()).count() == 20
        )
    assert encoding_metrics["shuffled_bytes"] < 1.5 * baseline_metrics["shuffled_bytes"]


def test_sample_documents_match_brute_force(spark, small_sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_sample_dir, "documents")
    ]
    expected, n_similar = brute_force(rows, LineSimilarityConfig())
    assert n_similar > 0
    assert_same_rows(
        collect_sorted(queries.deduplicated_lines(spark, small_sample_dir)), expected
    )


def test_keeps_edge_case_rows_and_drops_emptied_documents(spark):
    many_lines = "\n".join(f"line {n % 20_000}" for n in range(40_000))
    extra_rows = [
        (7, "a text without an ID\n--"),
        (8, f"new\n\n{LONG_TEXT[7:]}\nNEW\r\n"),
        (9, many_lines),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *extra_rows])
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        *EDGE_CASE_ROWS,
        (8, "new\n\n"),
        (9, many_lines[: len(many_lines) // 2]),
    ]
    assert collect_sorted(deduped_df) == collect_sorted(documents(spark, expected))


def test_long_lines_match_only_up_to_max_edit_distance(spark):
    """Moving words from the start to the end costs two edits per word, and more when compared chunk by chunk."""
    rows = []
    for seed, shift in enumerate([200, 201]):
        words = random_text(2000, seed).split()
        rows += [
            (2 * seed, " ".join(words)),
            (2 * seed + 1, " ".join(words[shift:] + words[:shift])),
        ]
    result = dedup_lines(documents(spark, rows)).select("doc_id", "lines_removed")
    assert collect_sorted(result) == [(0, 0), (1, 1), (2, 0), (3, 0)]


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
