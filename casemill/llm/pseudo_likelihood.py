"""Score documents by pseudo-log-likelihood: how well each word is predicted from its left and right context.

Every word in the corpus is counted and used for training. The most frequent words form the network's vocabulary. All
others share one rare-word symbol, whose probability is split by their exact counts. The counts stay in a DataFrame
that grows with the corpus.

Training runs one epoch split into a few rounds. In each round, every task trains on a new subset of its documents, and
the tasks' parameters are averaged by tree aggregation with bounded fan-in.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    length,
    lit,
    log,
    pmod,
    spark_partition_id,
    try_divide,
    xxhash64,
    zeroifnull,
)

from casemill.llm.batches import Batches, map_batches, map_texts, iter_text_slices
from casemill.llm.documents import numbered, eager_shuffle_cleanup, stored
from casemill.llm.window_network import BATCH_SIZE, NetworkShape, WindowNetwork
from casemill.llm.words import Words

# The symbol shared by all out-of-vocabulary words.
_RARE = 0

_SLICE_BYTES = 1 << 21
_PIECE_VALUES = 8_192
_NETWORKS_PER_GROUP = 1_024

# Maximum number of word counts to broadcast to the scoring tasks. The rest are looked up with a join.
_SENT_COUNTS = 1_000_000


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained `network`, its vocabulary (`common` word hashes, numbered from 1) and the `counts` of all words.

    `rare_weight` is the add-one smoothing denominator: the sum of count + 1 over rare words, plus 1 for unseen words.
    """

    network: WindowNetwork
    common: pa.Array
    counts: DataFrame
    rare_weight: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        symbols: int = 4_096,
        shape: NetworkShape = NetworkShape(),
        rounds: int = 3,
    ) -> "MaskedLanguageModel":
        """Train on every word of every row. Words are case-insensitive runs of letters and digits.

        Each task trains on the rows it reads, so the weights depend on the input partitioning but are otherwise
        deterministic, even with task retries. A model trained on no words assigns probability 1 to every word.
        """
        partial_counts = map_batches(
            docs.select("text"), _count_words, "word long, count long"
        )
        counts = stored(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        top_words = counts.orderBy(desc("count"), "word").limit(symbols).toArrow()
        vocab = top_words["word"].combine_chunks()
        vocab_counts = top_words["count"].to_numpy()
        n_tokens, n_distinct_words = counts.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        n_rare_tokens = n_tokens - int(vocab_counts.sum())

        network = WindowNetwork.from_counts(
            np.append(n_rare_tokens + 1, vocab_counts), shape
        )
        for round_idx in range(rounds):
            round_texts = docs.where(
                pmod(xxhash64("doc_id", "text"), lit(rounds)) == round_idx
            ).select("text")
            network = _train_round(round_texts, network, vocab)
        return cls(
            network, vocab, counts, n_rare_tokens + n_distinct_words - len(vocab) + 1
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the full text's `n_tokens`, `log_likelihood` and `perplexity` for each input row.

        The pseudo-log-likelihood is the sum of the natural logs of all words' conditional probabilities. A text that is
        null or has no words gets 0, with a null perplexity. Duplicate rows and null ids are scored normally, extra
        columns are ignored, and empty input returns no rows.
        """
        network = self.network
        vocab = self.common
        rare_weight = self.rare_weight
        counts_bc = docs.sparkSession.sparkContext.broadcast(
            _select_top_counts(self.counts)
        )

        def score_texts(texts: list[str]) -> tuple:
            words = Words.of(texts)
            contexts, targets = _build_examples(words, network, vocab)
            log_probs = network.log_probabilities(contexts, targets)
            rare_pos = np.flatnonzero(targets == _RARE)
            hashes = words.hashes.view(np.int64)
            idx = counts_bc.value.index.get_indexer(hashes[rare_pos])
            log_probs[rare_pos[idx >= 0]] += np.log(
                (counts_bc.value.to_numpy()[idx[idx >= 0]] + 1) / rare_weight
            )
            rare_pos = rare_pos[idx < 0]
            rare_lists = pa.ListArray.from_arrays(
                np.searchsorted(rare_pos, words.bounds), hashes[rare_pos]
            )
            return (
                words.counts,
                np.bincount(words.text_of, log_probs, len(texts)),
                rare_lists,
            )

        schema = "n_tokens long, in_task double, rare_words array<long>"
        scored = numbered(
            map_texts(docs.select("doc_id", "text"), score_texts, schema, _SLICE_BYTES),
            "row",
        )
        rare_words = scored.select("row", explode("rare_words").alias("word"))
        rare_counts = rare_words.join(self.counts.hint("shuffle_hash"), "word", "left")
        rare_log_probs = rare_counts.groupBy("row").agg(
            F.sum(log((zeroifnull("count") + 1) / self.rare_weight)).alias("rare")
        )
        log_likelihood = col("in_task") + zeroifnull("rare")
        return scored.join(rare_log_probs, "row", "left").select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            exp(try_divide(-log_likelihood, col("n_tokens"))).alias("perplexity"),
        )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        hashes = [
            Words.of(texts).hashes.view(np.int64)
            for _, texts in iter_text_slices([batch])
        ]
        words, counts = np.unique(
            np.concatenate([np.empty(0, np.int64), *hashes]), return_counts=True
        )
        yield pa.record_batch({"word": words, "count": counts})


def _select_top_counts(counts: DataFrame) -> pd.Series:
    """Return counts by word, using the lowest power-of-two cutoff that keeps at most `_SENT_COUNTS` words."""
    histogram = (
        counts.groupBy(length(F.bin("count")).alias("bits")).agg(count("*")).collect()
    )
    bits = min(
        bits
        for bits in range(64)
        if sum(n for bit_length, n in histogram if bit_length > bits) <= _SENT_COUNTS
    )
    top_counts = counts.where(col("count") >= 1 << bits).toArrow()
    return pd.Series(top_counts["count"].to_numpy(), top_counts["word"].to_numpy())


def _build_examples(
    words: Words, network: WindowNetwork, vocab: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context symbols and the target symbol for each word."""
    symbols = (
        pc.index_in(words.hashes.view(np.int64), vocab).fill_null(_RARE - 1).to_numpy()
        + 1
    )
    # Pad each text with a window of edge symbols so that every context word is at a fixed offset.
    window = network.shape.window
    positions = np.arange(len(symbols)) + window * words.text_of
    padded = np.full(len(symbols) + window * len(words.bounds), network.edge, np.int32)
    padded[window:][positions] = symbols
    return (
        np.column_stack(
            [
                padded[window + offset :].take(positions)
                for offset in network.shape.offsets
            ]
        ),
        symbols,
    )


def _train_round(
    texts: DataFrame, start: WindowNetwork, vocab: pa.Array
) -> WindowNetwork:
    """Train a copy of `start` on each partition and return the average network, weighted by word count."""

    def train_partition(batches: Batches) -> Batches:
        network = replace(start, state=start.state.copy())
        n_words = 0
        rng = np.random.default_rng(0)
        for _, text_slice in iter_text_slices(batches, _SLICE_BYTES):
            contexts, targets = _build_examples(Words.of(text_slice), network, vocab)
            order = rng.permutation(len(targets))
            for offset in range(0, len(order), BATCH_SIZE):
                batch_idx = order[offset : offset + BATCH_SIZE]
                network.learn(contexts.take(batch_idx, axis=0), targets[batch_idx])
            n_words += len(targets)
        if n_words:
            flat_state = network.state.ravel()
            pieces = [
                flat_state[i : i + _PIECE_VALUES].tobytes()
                for i in range(0, len(flat_state), _PIECE_VALUES)
            ]
            yield pa.record_batch(
                {
                    "piece": range(len(pieces)),
                    "words": [n_words] * len(pieces),
                    "values": pieces,
                }
            )

    schema = "piece long, words long, values binary"
    group_id = floor(spark_partition_id() / _NETWORKS_PER_GROUP)
    task_states = map_batches(texts, train_partition, schema).withColumn(
        "group", group_id
    )
    group_means = task_states.groupBy("piece", "group").applyInArrow(
        _average_parameters, schema
    )
    with eager_shuffle_cleanup(texts.sparkSession):
        pieces = sorted(
            group_means.groupBy("piece")
            .applyInArrow(_average_parameters, schema)
            .collect()
        )
    if not pieces:
        return start
    return replace(
        start,
        state=np.frombuffer(
            b"".join(row["values"] for row in pieces), np.float32
        ).reshape(2, -1),
    )


def _average_parameters(pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by("values")
    word_counts = pieces["words"].to_numpy()
    values = [np.frombuffer(row, np.float32) for row in pieces["values"].to_pylist()]
    mean = sum(
        w * row for w, row in zip(word_counts / word_counts.sum(), values, strict=True)
    ).astype(np.float32)
    return pa.table(
        {
            "piece": pieces["piece"][:1],
            "words": [word_counts.sum()],
            "values": [mean.tobytes()],
        }
    )
