"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) over hashed character n-grams, so an SVM
for two closely related languages learns only the features that distinguish them. Each is trained in its own task.
"""

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, row_number, xxhash64

from casemill.llm.batches import (
    Batches,
    add_package_to_worker_path,
    map_batches,
    map_texts,
    iter_text_slices,
)
from casemill.llm.documents import stored
from casemill.llm.sparse import SparseRows, sigmoid
from casemill.llm.words import GOLDEN_GAMMA, code_points, symbol_table

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any unlisted label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_LETTER = regex.compile(r"\p{L}")
_MAX_NGRAM_LENGTH = 3
_EXCERPT_CHARACTERS = 40
_SVM_COST = 10.0
_EPOCHS = 8
_MAX_MODEL_BYTES = 256 << 20

# Scale factor that converts an SVM margin to log odds.
_LOG_ODDS_PER_MARGIN = 3.0

# One class of a binary classifier: a whole language family or a single language.
LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageIdentifier:
    """The fitted language `families` and one SVM per class pair, where a positive margin predicts the first class."""

    families: list[LanguageGroup]
    machines: dict[tuple[LanguageGroup, LanguageGroup], np.ndarray]
    bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = 1_500,
        bits: int = 15,
        families: Mapping[str, Sequence[str]] = FAMILIES,
    ) -> "LanguageIdentifier":
        """Train on the `lang` labels of at most `max_examples` documents per language, sampled by id hash.

        Documents with no label or no letters are skipped, and duplicate ids count once. The model takes
        `4 * 2 ** bits` bytes per pair of families and per pair of languages within a family. It is sent to every
        task, so a model over 256 MB raises `ValueError`. In that case, define more `families` or use fewer `bits`.
        """
        examples = stored(_sample_per_language(docs, max_examples))
        max_svms = _MAX_MODEL_BYTES // (4 << bits)
        languages = {
            row.lang
            for row in examples.where("rank = 1").select("lang").take(max_svms + 2)
        }
        known_groups = [
            tuple(sorted(languages.intersection(members)))
            for members in families.values()
        ]
        groups = sorted(
            [*filter(None, known_groups), *zip(languages.difference(*known_groups))]
        )
        pairs = [
            pair
            for classes in (groups, *map(_singleton_groups, groups))
            for pair in combinations(classes, 2)
        ]
        if len(pairs) > max_svms:
            raise ValueError(
                f"these languages need more than the {max_svms} machines that fit in a model"
            )
        return cls(
            groups,
            _train_svms(examples, pairs, max_examples, bits) if pairs else {},
            bits,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and a confidence `score` from 0 to 1 for the full text of each input row.

        Null texts and texts with no letters get `und` with score 0, as do all texts if the model is empty. Ties are
        broken by the highest minimum margin, then alphabetically. Duplicate rows and null ids get no special
        treatment, extra columns are ignored, and empty input returns no rows.
        """
        return map_texts(
            docs.select("doc_id", "text"),
            self._identify,
            "lang_pred string, score double",
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, wanted: Sequence[str] = ()
    ) -> DataFrame:
        """Keep rows whose language is identified with at least `min_score` and is in `wanted`, if given."""

        def filter_batches(batches: Batches) -> Batches:
            for batch, texts in iter_text_slices(batches):
                languages, scores = self._identify(texts)
                accepted = (
                    np.isin(languages, list(wanted))
                    if wanted
                    else languages != UNDETERMINED
                )
                yield batch.filter(accepted & (scores >= min_score))

        # Rename the other columns by position, since not every column name can be passed to a Python UDF.
        renamed = docs.toDF(
            *[
                "text" if name.lower() == "text" else f"_{n}"
                for n, name in enumerate(docs.columns)
            ]
        )
        return map_batches(renamed, filter_batches, renamed.schema).toDF(*docs.columns)

    def _identify(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.families:
            return languages, scores
        features = character_features(texts, self.bits)
        has_letter = np.array([_LETTER.search(text) is not None for text in texts])
        family_ids, family_scores = self._vote(features, self.families)
        for family_id in np.unique(family_ids[has_letter]):
            family, in_family = self.families[family_id], has_letter & (
                family_ids == family_id
            )
            predictions, confidence = self._vote(
                features.where(in_family), _singleton_groups(family)
            )
            languages[in_family] = [family[index] for index in predictions]
            scores[in_family] = family_scores[in_family] * confidence
        return languages, scores

    def _vote(
        self, features: SparseRows, classes: Sequence[LanguageGroup]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class index by one-vs-one voting, and a confidence from that class's minimum margin."""
        margins = np.full((len(classes), len(classes), len(features)), np.inf)
        for i, j in combinations(range(len(classes)), 2):
            margins[i, j] = features.dot(self.machines[classes[i], classes[j]])
            margins[j, i] = -margins[i, j]
        confidence = sigmoid(_LOG_ODDS_PER_MARGIN * margins.min(axis=1))
        predictions = np.argmax((margins > 0).sum(axis=1) + confidence, axis=0)
        return predictions, confidence[predictions, np.arange(len(features))]


def character_features(texts: Sequence[str], bits: int) -> SparseRows:
    """Extract hashed lowercase character 1- to 3-grams, treating everything between two words as one space."""
    codes, text_offsets = code_points(texts)
    symbols = symbol_table(_encode_letter).take(codes)
    positions = np.flatnonzero(symbols | np.roll(symbols, 1))
    padded = np.concatenate(
        [np.zeros(_MAX_NGRAM_LENGTH, np.uint32), symbols[positions]]
    )
    starts = np.searchsorted(positions, text_offsets)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(starts))
    hashes = np.ones(len(positions), np.uint32)
    ngrams = []
    for lag in range(_MAX_NGRAM_LENGTH):
        lagged = padded[_MAX_NGRAM_LENGTH - lag :].copy()
        lagged[starts[:, None] + np.arange(lag)] = 0
        hashes = ((hashes ^ (hashes >> 15)) + lagged[: len(positions)]) * (
            GOLDEN_GAMMA >> 32
        )
        ngrams.append((text_ids, hashes))
    return SparseRows.of(ngrams, len(texts), bits)


def _encode_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _singleton_groups(family: LanguageGroup) -> list[LanguageGroup]:
    return [(language,) for language in family]


def _sample_per_language(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample documents per language, returning `lang`, `text` and a 1-based `rank`.

    Documents are counted per language first, so that only a few times the sample size is shuffled.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        "lang", xxhash64("doc_id").alias("draw"), "text"
    )
    sizes = stored(labelled.groupBy("lang").agg(count_distinct("draw").alias("size")))
    sample = labelled.join(sizes, "lang").where(
        col("draw") / 2.0**64 + 0.5 <= (2 * max_examples + 50) / col("size")
    )
    with_letters = sample.where(col("text").rlike(_LETTER.pattern))
    deduplicated = with_letters.groupBy("lang", "draw").agg(F.min("text").alias("text"))
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return deduplicated.select("lang", "text", rank.alias("rank")).where(
        col("rank") <= max_examples
    )


def _train_svms(
    examples: DataFrame,
    class_pairs: list[tuple[LanguageGroup, LanguageGroup]],
    max_examples: int,
    bits: int,
) -> dict[tuple[LanguageGroup, LanguageGroup], np.ndarray]:
    """Train one SVM per class pair on at most `max_examples` per class, split evenly among the class's languages."""

    def train_pair(table: pa.Table) -> pa.Table:
        features, labels = [], []
        for batch, texts in iter_text_slices(
            table.sort_by([("lang", "ascending"), ("rank", "ascending")]).to_batches()
        ):
            # Augment the data with an excerpt of each text so the SVM also learns to classify short texts.
            excerpts = [text[len(text) // 2 :][:_EXCERPT_CHARACTERS] for text in texts]
            features += character_features(texts + excerpts, bits)
            labels += 2 * batch["sign"].to_pylist()
        return pa.table(
            {
                "duel": table["duel"][:1],
                "weights": [_fit_svm(features, labels, bits).tobytes()],
            }
        )

    spark = examples.sparkSession
    add_package_to_worker_path(spark)
    assignments = [
        {
            "lang": language,
            "duel": pair_id,
            "sign": label,
            "quota": max(max_examples // len(group), 1),
        }
        for pair_id, pair in enumerate(class_pairs)
        for label, group in zip((1, -1), pair, strict=True)
        for language in group
    ]
    train_set = examples.join(
        broadcast(spark.createDataFrame(pa.Table.from_pylist(assignments))), "lang"
    ).where("rank <= quota")
    trained = (
        train_set.groupBy("duel")
        .applyInArrow(train_pair, "duel long, weights binary")
        .collect()
    )
    return {
        class_pairs[pair_id]: np.frombuffer(weights, np.float32)
        for pair_id, weights in trained
    }


def _fit_svm(
    features: list[tuple[np.ndarray, np.ndarray]], labels: list[int], bits: int
) -> np.ndarray:
    """Minimize the hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(1 << bits, np.float32)
    duals = [0.0] * len(features)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(features)):
            (indices, values), label = features[i], labels[i]
            margin_violation = 1 - label * float(weights.take(indices) @ values)
            if margin_violation > 0 or duals[i] > 0:
                dual = min(
                    max(duals[i] + margin_violation / float(values @ values), 0.0),
                    _SVM_COST,
                )
                weights[indices] += (dual - duals[i]) * label * values
                duals[i] = dual
    return weights
