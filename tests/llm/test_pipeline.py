"""Test that each corpus pipeline stage correctly processes the previous stage's output."""

import random

import corpus_pipeline
from casemill.llm.documents import stored
from casemill.sources.tables import InputTables
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    documents,
    random_text,
    replace_words,
    with_clashing_columns,
)
from tests.measuring import work_done
from tests.tables import read_rows


def test_each_stage_removes_its_injected_documents(spark, small_sample_dir):
    sample = read_rows(small_sample_dir, "documents")
    vocabulary = " ".join(row["text"] for row in sample if row["lang"] == "en").split()
    rng = random.Random(0)
    original = rng.choices(vocabulary, k=300)
    benchmark_words = read_rows(small_sample_dir, "benchmark")[0]["text"].split()
    # Synthetic documents: one clean, the rest keyed by the stage that should remove them.
    texts_by_stage = {
        "clean": [" ".join(original)],
        "language_id": [None, "", "1234 5678"],
        "line_dedup": [" ".join(original).upper()],
        "near_dedup": [
            "\n".join(
                " ".join(original[start : start + 50]) for start in range(0, 300, 50)
            )
            + " more"
        ],
        "decontamination": [" ".join(rng.choices(vocabulary, k=300) + benchmark_words)],
    }
    injected = dict(
        enumerate(
            [(name, text) for name, texts in texts_by_stage.items() for text in texts],
            start=10_000,
        )
    )
    sample_df = InputTables(spark, small_sample_dir).read("documents")
    injected_df = spark.createDataFrame(
        [(n, text, None, None, None) for n, (_, text) in injected.items()],
        sample_df.schema,
    )
    docs = with_clashing_columns(sample_df.union(injected_df.coalesce(1)))

    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        output_df = stored(stage(spark, docs, small_sample_dir))
        removed_ids = (
            docs.select("doc_id")
            .subtract(output_df.select("doc_id"))
            .where("doc_id >= 10000")
        )
        assert output_df.dtypes == docs.dtypes and collect_sorted(removed_ids) == [
            (n,) for n in injected if injected[n][0] == name
        ]
        docs = output_df
    assert (
        docs.count() > 0.8 * len(sample)
        and docs.where("NOT n_chars <=> length(text)").isEmpty()
    )
    encoded_df = tokenize(spark, docs, small_sample_dir).where(
        "n_tokens > 0 AND n_tokens = size(ids)"
    )
    assert collect_sorted(encoded_df.select("doc_id")) == collect_sorted(
        docs.select("doc_id")
    )


def test_line_dedup_removes_lines_that_differ_by_one_word(spark, small_sample_dir):
    # Synthetic documents: an original, an edited copy, and another edited copy with an extra unique line.
    lines = {n: random_text(n, n) for n in range(10, 61)}
    unique_line = random_text(30, 0)
    original = "\n".join(lines.values())
    edited = "\n".join(replace_words(line, n // 2) for n, line in lines.items())
    extended = "\n".join(
        [*[replace_words(line, n - 1) for n, line in lines.items()], unique_line]
    )
    stage = dict(corpus_pipeline.STAGES)["line_dedup"]
    deduped_df = stage(
        spark,
        documents(spark, enumerate([original, edited, extended])),
        small_sample_dir,
    )
    assert collect_sorted(deduped_df.select("doc_id", "text", "n_chars")) == [
        (0, original, len(original)),
        (2, unique_line, len(unique_line)),
    ]


def test_line_dedup_does_not_materialize_all_pairs_of_dissimilar_lines(
    spark, small_sample_dir
):
    # Synthetic documents: a shared prefix followed by permutations of 24 words, plus edited copies of the last ten.
    rng = random.Random(0)
    words = [f"word{i}" for i in range(36)]
    lines = [" ".join(words[:12] + rng.sample(words[12:], 24)) for _ in range(240)]
    docs = documents(
        spark, enumerate(lines + [replace_words(line, 20) for line in lines[-10:]])
    )
    with work_done(spark) as metrics:
        deduped_df = dict(corpus_pipeline.STAGES)["line_dedup"](
            spark, docs, small_sample_dir
        )
    assert sorted(collect_sorted(deduped_df.select("doc_id", "text"))) == list(
        enumerate(lines)
    )
    n_pairs = len(lines) * (len(lines) - 1) // 2
    assert metrics["written_rows"] < n_pairs


def test_handles_empty_input(spark, small_sample_dir, tmp_path):
    for name in ("documents", "benchmark"):
        InputTables(spark, small_sample_dir).read(name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and result.isEmpty()
    )
