"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Training runs FTRL-Proximal (McMahan et al., "Ad click prediction", 2013) on shards of the examples in parallel
and averages their states after every round. Scoring is one sparse dot product per text and needs no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from casemill.llm.batches import add_package_to_worker_path, map_texts, iter_text_slices
from casemill.llm.documents import eager_shuffle_cleanup, stored
from casemill.llm.sparse import SparseRows, sigmoid
from casemill.llm.words import Words, code_points, hash_runs, symbol_table


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL settings. The state has a column per feature and two rows: sums of adjusted and of squared gradients."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.1
    l2: float = 0.1
    rounds: int = 3
    shard_examples: int = 2_500

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularised loss so far. The L1 term makes most of them exactly 0."""
        adjusted_sum, squared_sum = state
        thresholded = np.sign(adjusted_sum) * np.maximum(
            np.abs(adjusted_sum) - self.l1, 0
        )
        return -thresholded / (
            (self.beta + np.sqrt(squared_sum)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update the state in place with one training example."""
        adjusted, squared = active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (sigmoid(weights @ values) - label) * values
        new_squared = squared + gradient**2
        state[0, indices] = (
            adjusted
            + gradient
            - (np.sqrt(new_squared) - np.sqrt(squared)) / self.alpha * weights
        )
        state[1, indices] = new_squared


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression model with a weight for each of `2 ** bits` hashed features."""

    weights: np.ndarray
    bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        bits: int = 18,
        learner: FtrlOptimizer = FtrlOptimizer(),
    ) -> "QualityClassifier":
        """Train on up to `max_examples` documents listed in `labels` (`doc_id`, `label` from 0 to 1).

        The documents with the lowest id hashes are sampled. Null ids and labels are dropped. Duplicate ids are merged,
        using the mean label and the first text in sort order. With no training examples, every score is 0.5.
        """
        valid_labels = labels.select("doc_id", col("label").cast("double")).dropna()
        doc_labels = (
            valid_labels.groupBy("doc_id")
            .agg(avg("label").alias("label"))
            .join(docs, "doc_id", "left_semi")
        )
        sample = (
            doc_labels.withColumn("order", xxhash64("doc_id"))
            .orderBy("order")
            .limit(max_examples)
        )
        texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        examples = stored(
            texts.groupBy("order", "label").agg(F.min("text").alias("text"))
        )

        state = np.zeros((2, 1 << bits))
        if n_shards := math.ceil(examples.count() / learner.shard_examples):
            for _ in range(learner.rounds):
                state = _train_round(examples, n_shards, state, bits, learner)
        return cls(learner.weights(state).astype(np.float32), bits)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of label 1 given the full text, for each input row.

        Null and empty texts are scored from the intercept alone. Duplicate rows and null ids are scored normally,
        extra columns are ignored, and empty input returns no rows.
        """

        def score_texts(texts: list[str]) -> list[np.ndarray]:
            return [sigmoid(word_features(texts, self.bits).dot(self.weights))]

        return map_texts(docs.select("doc_id", "text"), score_texts, "score double")


def word_features(texts: Sequence[str], bits: int) -> SparseRows:
    """Extract hashed unigrams and bigrams of the raw words and of their word shapes, such as `Aa,` or `A!`.

    Shapes generalize to words not seen in training. A word that repeats the previous word gets a dedicated shape.
    """
    words = Words.of(texts, _encode_character)
    char_classes = symbol_table(_encode_character_class).take(code_points(texts)[0])
    shapes = (
        hash_runs(char_classes[np.diff(char_classes, prepend=np.uint32(1)) != 0])[0] + 1
    )
    shapes[1:][(np.diff(words.hashes) == 0) & (np.diff(words.text_of) == 0)] = 1
    ngrams = [
        tokens.grams(range(n))
        for tokens in (words, replace(words, hashes=shapes))
        for n in (1, 2)
    ]
    return SparseRows.of(
        [(words.text_of[positions], hashes) for positions, hashes in ngrams],
        len(texts),
        bits,
    )


def _train_round(
    examples: DataFrame,
    n_shards: int,
    initial_state: np.ndarray,
    bits: int,
    learner: FtrlOptimizer,
) -> np.ndarray:
    """Train on each shard from `initial_state` and return the mean of the resulting states."""

    def train_shard(shard: pa.Table) -> pa.Table:
        state = initial_state.copy()
        for batch, texts in iter_text_slices(shard.sort_by("order").to_batches()):
            for (indices, values), label in zip(
                word_features(texts, bits), batch["label"].to_pylist(), strict=True
            ):
                learner.learn(state, indices, values, label)
        delta = state - initial_state
        updated_indices = np.flatnonzero(delta.any(axis=0))
        return pa.table(
            [updated_indices, *delta[:, updated_indices]],
            ["slot", "adjusted", "squared"],
        )

    add_package_to_worker_path(examples.sparkSession)
    sharded = examples.withColumn("shard", pmod("order", lit(n_shards))).groupBy(
        "shard"
    )
    deltas = sharded.applyInArrow(
        train_shard, "slot long, adjusted double, squared double"
    )
    with eager_shuffle_cleanup(examples.sparkSession):
        indices, *totals = (
            deltas.groupBy("slot").sum("adjusted", "squared").toArrow().columns
        )
    mean_state = initial_state.copy()
    mean_state[:, indices.to_numpy()] += (
        np.array([total.to_numpy() for total in totals]) / n_shards
    )
    return mean_state


def _encode_character(character: str) -> int:
    return 0 if character.isspace() else ord(character)


def _encode_character_class(character: str) -> int:
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord("0") if character.isdigit() else _encode_character(character)
