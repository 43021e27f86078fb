"""The masked language model is normalized, has correct gradients, and scores fluent text above shuffled text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from casemill.llm import pseudo_likelihood, queries
from casemill.llm.pseudo_likelihood import MaskedLanguageModel
from casemill.llm.window_network import NetworkShape, WindowNetwork
from tests.comparing import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, documents, tokenize
from tests.tables import read_rows


@pytest.fixture
def network():
    model = WindowNetwork.from_counts(
        np.arange(12, 0, -1), NetworkShape(window=1, embedding=3, hidden=4, classes=3)
    )
    model.state[0] += np.random.default_rng(1).normal(0, 0.5, model.state.shape[1])
    return model


def test_symbol_probabilities_sum_to_one(network):
    contexts = np.tile([3, network.edge], (12, 1))
    assert np.exp(
        network.log_probabilities(contexts, np.arange(12)[::-1])
    ).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    examples = rng.integers(13, size=(30, 2)), rng.integers(12, size=30)
    gradient = network.gradient(*examples)
    numerical_gradient = []
    for index in range(len(gradient)):
        losses = []
        for step in (0.01, -0.02, 0.01):
            network.state[0, index] += step
            losses.append(-network.log_probabilities(*examples).sum())
        numerical_gradient.append((losses[0] - losses[1]) / 0.02)
    assert gradient == pytest.approx(numerical_gradient, abs=0.005)


def test_untrained_model_scores_edge_cases_by_exact_unigram_counts(spark, monkeypatch):
    """Counts of repeated words are sent to the tasks; the remaining counts are looked up with a join."""
    monkeypatch.setattr(pseudo_likelihood, "_SENT_COUNTS", 100)
    rows = [*EDGE_CASE_ROWS, (7, "a a a text text")]
    counts = Counter(word for _, text in rows for word in tokenize(text))
    common_counts = dict(counts.most_common(2))
    n_words = counts.total()
    n_rare = n_words - sum(common_counts.values())

    def probability(word: str) -> float:
        share_of_rare = (counts[word] + 1) / (
            n_rare + len(counts) - len(common_counts) + 1
        )
        return common_counts.get(word, (n_rare + 1) * share_of_rare) / (n_words + 1)

    model = MaskedLanguageModel.fit(documents(spark, rows), symbols=2, rounds=0)
    rows.append((8, "never seen"))
    expected = [
        (
            n or 0,
            sum(map(math.log, map(probability, tokenize(text)))),
            len(tokenize(text)),
        )
        for n, text in rows
    ]
    scores = (
        model.score(documents(spark, rows))
        .orderBy("doc_id", "log_likelihood")
        .collect()
    )
    for expected_row, (doc_id, n_tokens, log_likelihood, perplexity) in zip(
        sorted(expected), scores, strict=True
    ):
        assert (doc_id or 0, log_likelihood, n_tokens) == pytest.approx(
            expected_row, rel=1e-6
        )
        assert perplexity == (
            pytest.approx(math.exp(-log_likelihood / n_tokens)) if n_tokens else None
        )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(0)

    def make_phrases() -> list[str]:
        """Return the tokens of synthetic phrases in which each word predicts its neighbours."""
        return [
            f"{part}{n}"
            for n in rng.choices(range(20), k=100)
            for part in ("open", "middle", "close")
        ]

    model = MaskedLanguageModel.fit(
        documents(
            spark, [(n, " ".join(make_phrases())) for n in range(2000)], partitions=4
        )
    )
    words = make_phrases()
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    original, shuffled = collect_sorted(model.score(documents(spark, enumerate(texts))))
    assert original[-1] < 2 and shuffled[-1] > 60


def test_handles_empty_corpus(spark):
    model = MaskedLanguageModel.fit(documents(spark, []))
    assert collect_sorted(model.score(documents(spark, [(1, "two words")]))) == [
        (1, 2, 0.0, 1.0)
    ]
    assert model.score(documents(spark, [])).count() == 0


def test_outperforms_unigram_baseline_on_sample_documents(spark, sample_dir):
    counts = Counter(
        word
        for row in read_rows(sample_dir, "documents")
        for word in tokenize(row["text"])
    )
    scores = queries.pseudo_likelihoods(spark, sample_dir).collect()
    total_tokens = counts.total()
    assert len(scores) == 1000 and sum(row.n_tokens for row in scores) == total_tokens
    assert sum(row.log_likelihood for row in scores) > sum(
        n * math.log(n / total_tokens) for n in counts.values()
    )
