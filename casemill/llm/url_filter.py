"""Allow or block URLs using explicit rules, falling back to gradient-boosted trees on lexical features.

Rules, features and trees are all evaluated inside the JVM, in the task that reads the URL.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from casemill.llm.documents import stored

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# URL components to target-encode: the top-level domain, the last two host labels, the first path directory,
# and the file extension.
_SUFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "section": "regexp_extract(path, '^/([^/]*+)/', 1)",
    "extension": "regexp_extract(path, '[.]([^./]*+)$', 1)",
}

# Pseudo-count used to smooth each suffix's block rate towards the global block rate.
_PRIOR_EXAMPLES = 10
_TRAINING_PARTITIONS = 4


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and all its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def fits(self) -> Column:
        """Return a predicate that matches this rule against the `host` and `path` columns."""
        host = col("host")
        return ((host == self.host) | host.endswith(f".{self.host}")) & col(
            "path"
        ).startswith(self.path)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's `page_id` and `url` with its `host`, `path`, longest matching `rule` and `verdict`.

    The host follows the first `://` and is lowercased (ASCII only). Host and path are empty if the URL is null or has
    no `://`. Rule and verdict are null if no rule matches. Ties on rule length go to the first rule listed.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    matches = [
        when(rule.fits(), lit([rule.host + rule.path, rule.verdict]))
        for rule in sorted_rules
    ]
    match = coalesce(*matches, lit(None).cast("array<string>"))
    return _with_host_and_path(pages.select("page_id", "url")).withColumns(
        {"rule": match[0], "verdict": match[1]}
    )


@dataclass(frozen=True)
class UrlClassifier:
    """A GBT model and suffix statistics from a bounded sample. With no data, `trees` is None and `suffixes` empty."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 50_000,
        trees: int = 15,
        depth: int = 4,
    ) -> "UrlClassifier":
        """Train on `url` and the boolean `blocked`, sampling the `max_examples` distinct rows with the lowest hashes.

        Rows with a null in either column are dropped.
        """
        deduped = (
            labelled.select("url", col("blocked").cast("double").alias("label"))
            .dropna()
            .distinct()
        )
        sample = stored(
            _with_host_and_path(
                deduped.orderBy(xxhash64("url"), "url", "label").limit(max_examples)
            )
        )
        prior = sample.agg(avg("label")).first()[0]
        stack_args = ", ".join(
            f"'{kind}', {suffix_expr}" for kind, suffix_expr in _SUFFIXES.items()
        )
        unpivoted = sample.selectExpr(
            "label", f"stack({len(_SUFFIXES)}, {stack_args}) AS (kind, suffix)"
        )
        counts = unpivoted.groupBy("kind", "suffix").agg(
            F.count("*").alias("seen"), F.sum("label").alias("blocked")
        )
        # Drop rare suffixes to limit target leakage: their statistics would reveal their few examples' labels.
        suffixes = stored(counts.where(col("seen") >= _PRIOR_EXAMPLES))
        if prior is None:
            return cls(None, suffixes, 0.0)

        examples = stored(
            _with_features(sample, suffixes, prior).select("url", "label", "features")
        )
        train_df = examples.repartition(_TRAINING_PARTITIONS).sortWithinPartitions(
            "url", "label"
        )
        return cls(
            GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0).fit(
                train_df
            ),
            suffixes,
            prior,
        )

    def judge(
        self, pages: DataFrame, rules: Sequence[Rule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Run `apply_rules` and add a `block_score` in [0, 1] to every URL, which sets the verdict if no rule matches.

        An unmatched URL is blocked if its score exceeds `threshold`. Null URLs are scored as empty strings, and a
        classifier fitted on no data always scores 0. Very long URLs, duplicate rows and null ids get no special
        handling. Extra columns are ignored, and empty input returns no rows.
        """
        rule_results = apply_rules(pages, rules)
        if self.trees is None:
            scored = rule_results.withColumn("block_score", lit(0.0))
        else:
            predictions = self.trees.transform(
                _with_features(rule_results, self.suffixes, self.blocked_share)
            )
            scored = predictions.select(
                *rule_results.columns,
                vector_to_array("probability")[1].alias("block_score"),
            )
        model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
        return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def lexical_features() -> dict[str, Column]:
    """Return named lexical feature expressions over the `url`, `host` and `path` columns."""
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": regexp_count(host, lit("[^.]+")),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "host_hyphens": regexp_count(host, lit("-")),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": regexp_count(query, lit("[^&]+")),
        "query_length": F.length(query),
    }


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    return urls.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def _with_features(urls: DataFrame, suffixes: DataFrame, prior: float) -> DataFrame:
    """Add the `features` vector. Suffix statistics come from the bounded sample, so they are safe to broadcast."""
    features = list(lexical_features().values())
    for kind, suffix_expr in _SUFFIXES.items():
        select_exprs = (
            f"suffix AS {kind}",
            f"seen AS {kind}_seen",
            f"blocked AS {kind}_blocked",
        )
        lookup = suffixes.where(col("kind") == kind).selectExpr(*select_exprs)
        urls = urls.withColumn(kind, expr(suffix_expr)).join(
            broadcast(lookup), kind, "left"
        )
        n_seen = zeroifnull(f"{kind}_seen")
        n_blocked = zeroifnull(f"{kind}_blocked")
        features += [
            log1p(n_seen),
            (n_blocked + _PRIOR_EXAMPLES * prior) / (n_seen + _PRIOR_EXAMPLES),
        ]
    return urls.withColumn(
        "features", array_to_vector(array(*features).cast("array<double>"))
    )


def _digit_ratio(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]")) / greatest(F.length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute character-level Shannon entropy in bits, using run lengths of the sorted characters as counts."""
    sorted_chars = array_join(sort_array(split(text, "")), "")
    counts = transform(
        regexp_extract_all(sorted_chars, lit(r"(?s)(.)\1*+"), 0),
        lambda run: F.length(run),
    )
    length = greatest(F.length(text), lit(1))
    return (
        log2(length)
        - aggregate(counts, lit(0.0), lambda acc, count: acc + count * log2(count))
        / length
    )
