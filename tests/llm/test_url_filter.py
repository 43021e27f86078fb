"""Tests for URL rules, lexical features and the tree-based classifier. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.sql.functions import expr, lit

from casemill.llm import queries
from casemill.llm.url_filter import Rule, UrlClassifier, apply_rules, lexical_features
from casemill.sources.tables import InputTables
from tests.comparing import collect_sorted
from tests.llm.corpus import random_text, with_clashing_columns


def pages(spark, urls):
    return with_clashing_columns(
        spark.createDataFrame(
            list(enumerate(urls)), "page_id long, url string"
        ).coalesce(2)
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://a.com/": ("a.com", "/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, None),
        "http://a.com?x=/en/": ("a.com", "", None, None),
        "HTTPS://M.Example.COM/en/A#b?c": (
            "m.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://a.www.example.com/en/\nb": (
            "a.www.example.com",
            "/en/\nb",
            "www.example.com/en/",
            "allow",
        ),
        "://net/fr/http://a.com/": ("net", "/fr/http://a.com/", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, None),
        "example.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = collect_sorted(apply_rules(pages(spark, expected), queries.URL_RULES))
    assert {row[1]: row[2:] for row in actual} == expected


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [Rule("block", "a.org", "/"), Rule("allow", "org", "/en")]
    assert (
        apply_rules(pages(spark, ["http://a.org/en"]), rules).first().verdict == "block"
    )


def test_lexical_features_match_hand_computed_values(spark):
    url = "s://a1-a.a1-a/x/7?p=1&q#r&s"
    features = (
        apply_rules(pages(spark, [url]), []).withColumns(lexical_features()).first()
    )
    assert (
        features.length,
        features.host_depth,
        features.path_depth,
        features.parameters,
    ) == (27, 2, 2, 2)
    assert (features.host_hyphens, features.digit_ratio, features.host_digit_ratio) == (
        2,
        4 / 27,
        2 / 9,
    )
    assert features.host_entropy == pytest.approx(
        sum(n / 9 * math.log2(9 / n) for n in (4, 2, 2, 1))
    )


def test_classifies_unseen_and_edge_case_urls(spark):
    rng = random.Random(0)

    def make_url(index: int) -> str:
        if index % 2:
            return f"http://{rng.getrandbits(60):x}.{rng.choice(['top', 'com'])}/c?id={index}&a=1"
        return f"https://{random_text(1, index)}.{rng.choice(['org', 'com'])}/{random_text(3, index).replace(' ', '/')}.html"

    train_df = pages(spark, [*map(make_url, range(400)), None]).withColumn(
        "blocked", expr("nullif(page_id, 0) % 2 = 1")
    )
    model = UrlClassifier.fit(train_df.union(train_df), max_examples=300, trees=3)
    edge_cases = [
        None,
        "",
        "same",
        "same",
        "http://a.org/" + "é\U0001f600/" * 50_000,
        "http://12345.top/en/1?a=1&b=2",
    ]
    test_df = pages(spark, [*map(make_url, range(400, 500)), *edge_cases])
    predictions = sorted(model.judge(test_df, [Rule("allow", "top", "/en/")]).collect())
    assert [row.verdict for row in predictions[:100]] == ["allow", "block"] * 50
    assert len(predictions) == 106 and all(
        0 <= row.block_score <= 1 and row.verdict for row in predictions
    )
    assert (predictions[-1].rule, predictions[-1].verdict) == ("top/en/", "allow")


def test_only_rules_block_without_training_data(spark):
    model = UrlClassifier.fit(pages(spark, []).withColumn("blocked", lit(True)))
    predictions_df = model.judge(
        pages(spark, ["http://a.net/es/", "http://a.org/"]), queries.URL_RULES
    )
    assert collect_sorted(predictions_df.select("page_id", "verdict")) == [
        (0, "block"),
        (1, "allow"),
    ]
    assert model.judge(pages(spark, [])).count() == 0


def test_classifies_all_sample_pages_and_scores_spam_hosts_high(spark, sample_dir):
    sample_df = InputTables(spark, sample_dir).read("pages")
    # Synthetic labels for this test.
    labelled_df = sample_df.selectExpr(
        "url", "url RLIKE '://[^/]*(ads|bets|casino|clicks|pills|spam)' AS blocked"
    )
    rows = queries.url_verdicts(sample_df, labelled_df).collect()
    assert len(rows) == 250 and {row.verdict for row in rows} == {"allow", "block"}
    spam_scores = [
        row.block_score for row in rows if "casino" in row.host or "bets" in row.host
    ]
    assert (
        min(spam_scores)
        > 0.5
        > max(row.block_score for row in rows if "-" not in row.host)
    )
