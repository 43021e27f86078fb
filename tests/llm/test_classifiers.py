"""Test the quality and language classifiers for held-out accuracy and label leakage."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from casemill.llm import queries
from casemill.llm.language import LanguageIdentifier
from casemill.llm.quality import FtrlOptimizer, QualityClassifier
from casemill.sources.tables import InputTables
from tests.comparing import assert_same_rows, sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": ["sk", "en", "er", "ld", "øj"],
    "sv": ["sk", "en", "er", "ld", "äg"],
    "es": ["ca", "do", "mi", "ra", "ñu"],
    "pt": ["ca", "do", "mi", "ra", "ão"],
    "xx": ["жи", "ло", "ну", "пе", "ты"],
}


def make_synthetic_text(language: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(20))


def test_ftrl_step_matches_hand_computed_weights():
    optimizer = FtrlOptimizer(alpha=1, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 3))
    optimizer.learn(state, np.array([0, 2]), np.array([1.0, 0.1]), label=1)
    assert optimizer.weights(state) == pytest.approx(
        [(0.5 - 0.1) / (1 + 0.5 + 0.5), 0, 0]
    )


def test_predicts_quality_of_held_out_documents(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir)
    assert scores.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scores.join(
        InputTables(spark, sample_dir).read("labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == 1000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir)
    rows = predictions.join(
        InputTables(spark, sample_dir).read("documents").drop("text"), "doc_id"
    ).collect()
    assert len(rows) == 1000 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


@pytest.mark.parametrize(
    ("query", "table", "column", "spoiled"),
    [
        (
            queries.quality_scores,
            "labels",
            "quality",
            "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)",
        ),
        (
            queries.document_languages,
            "documents",
            "lang",
            "if(crc32(string(doc_id)) % 4 = 2, 'zz', lang)",
        ),
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, small_sample_dir, tmp_path, query, table, column, spoiled
):
    for name in ("documents", "labels"):
        df = InputTables(spark, small_sample_dir).read(name)
        modified_df = df.withColumn(column, expr(spoiled)) if name == table else df
        modified_df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(
        collect_sorted(query(spark, str(tmp_path))),
        collect_sorted(query(spark, small_sample_dir)),
    )


def test_sharded_training_handles_edge_case_documents_and_labels(spark):
    clean_rows = [(n, random_text(30, n)) for n in range(100, 200)]
    noisy_rows = [
        (n, random_text(30, n).upper().replace(" ", "!! ")) for n in range(200, 300)
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *clean_rows, *noisy_rows])
    label_rows = [(n, int(n < 200)) for n in range(100, 300, 2)] + [
        (None, 1),
        (1, 1),
        (2, None),
        (4, 0),
        (4, 1),
        (999, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    scores = collect_sorted(
        QualityClassifier.fit(
            docs, labels, 80, learner=FtrlOptimizer(shard_examples=20)
        ).score(docs)
    )

    assert [row[0] for row in scores[: len(EDGE_CASE_ROWS)]] == [
        row[0] for row in sort_rows(EDGE_CASE_ROWS)
    ]
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[1] == dict(scores)[2]
    )
    assert all(
        (score > 0.5) == (doc_id < 200)
        for doc_id, score in scores[len(EDGE_CASE_ROWS) :]
    )


def test_classifiers_handle_empty_training_data(spark):
    docs = documents(spark, [(1, "some words")])
    empty_docs = documents(spark, [])
    quality_model = QualityClassifier.fit(
        docs, spark.createDataFrame([], "doc_id long, label int")
    )
    assert (
        collect_sorted(quality_model.score(docs)) == [(1, 0.5)]
        and quality_model.score(empty_docs).count() == 0
    )
    lang_model = LanguageIdentifier.fit(empty_docs.withColumn("lang", lit("en")))
    assert (
        collect_sorted(lang_model.predict(docs)) == [(1, "und", 0.0)]
        and lang_model.predict(empty_docs).count() == 0
    )
    assert collect_sorted(
        LanguageIdentifier.fit(docs.withColumn("lang", lit("en"))).predict(docs)
    ) == [(1, "en", 1.0)]


def test_distinguishes_similar_languages_within_a_family(spark):
    languages = ["da"] * 300 + list(SYLLABLES) * 20
    examples = [
        (n, make_synthetic_text(language, n), language)
        for n, language in enumerate(languages)
    ]
    examples += [
        (None, None, "da"),
        (-1, "123", "no"),
        (-2, "unlabelled", None),
        examples[0],
    ]
    train_df = with_clashing_columns(
        spark.createDataFrame(examples, "doc_id long, text string, lang string")
    )
    model = LanguageIdentifier.fit(train_df, max_examples=30)
    assert (
        model.families == [("da", "sv"), ("es", "pt"), ("xx",)]
        and len(model.machines) == 3 + 1 + 1
    )

    held_out = dict(enumerate(list(SYLLABLES) * 10, start=1000))
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, "42 \u0301"),
            *[(n, make_synthetic_text(lang, n)) for n, lang in held_out.items()],
        ],
    )
    predictions = collect_sorted(model.predict(docs))
    assert len(predictions) == docs.count() and [
        row[:2] for row in predictions[-len(held_out) :]
    ] == list(held_out.items())
    assert [row for row in predictions if row[1] not in SYLLABLES] == [
        (n, "und", 0.0) for n in (1, 2, 3, 7)
    ]

    identified_df = model.keep_identified(docs.where("doc_id NOT BETWEEN 4 AND 6"))
    assert identified_df.columns == docs.columns and collect_sorted(
        identified_df.select("doc_id")
    ) == list(zip(held_out))
    assert (
        model.keep_identified(docs.where("doc_id >= 1000"), wanted=["sv"]).count() == 10
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="machines"):
        LanguageIdentifier.fit(
            spark.range(100).selectExpr(
                "id AS doc_id", "'words' AS text", "string(id) AS lang"
            )
        )
