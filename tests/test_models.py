"""Test models on held-out cases or against an exact solution, and check for label leakage."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, collect_list, pmod, sort_array, xxhash64

from casemill.models.death import DeathModel
from casemill.models.evaluation import area_under_roc, calibration
from casemill.models.predictors import PREDICTORS, case_predictors, report_predictors
from casemill.operators.entities import extract_entity_rows
from casemill.plans import modelling, streams
from casemill.plans.archive import Archive
from casemill.plans.archive_sql import CASES, DIED, WEIGHT_KG
from casemill.schema import CASE_ID, SUBSTANCE
from casemill.sources.store import Store
from tests.comparing import assert_same_rows, collect_sorted, query_rows
from tests.tables import write_tables


def auc(rows) -> float:
    died = np.array([row.died for row in rows])
    ranks = pd.Series([row.risk for row in rows]).rank()
    return (ranks[died].mean() - (died.sum() + 1) / 2) / (~died).sum()


def test_area_under_roc_gives_ties_half_credit(spark):
    rows = [
        ("mixed", True, 0.9),
        ("mixed", True, 0.5),
        ("mixed", False, 0.5),
        ("mixed", False, 0.1),
    ]
    rows += [("dead", True, 0.2)]
    auc_df = area_under_roc(
        spark.createDataFrame(rows, ["group", "died", "risk"]), "group"
    )
    assert collect_sorted(auc_df) == [("dead", None), ("mixed", 0.875)]


def test_report_and_case_predictors_produce_same_tokens(spark, odd_dir):
    reports_df = Archive(spark, odd_dir).case_reports.withColumn(
        CASE_ID, col("delivery_id").cast("string")
    )
    case_tokens_df = case_predictors(
        reports_df.select(CASE_ID),
        extract_entity_rows(reports_df, "patients"),
        extract_entity_rows(reports_df, "drugs"),
    )
    report_tokens_df = reports_df.select(CASE_ID, report_predictors())
    columns = CASE_ID, sort_array("tokens")
    assert collect_sorted(report_tokens_df.select(*columns)) == collect_sorted(
        case_tokens_df.select(*columns)
    )


@pytest.mark.parametrize(
    ("tables", "least_auc"), [("sample_dir", 0.62), ("large_sample_dir", 0.70)]
)
def test_risk_scores_meet_minimum_auc_on_holdout(spark, request, tables, least_auc):
    input_dir = request.getfixturevalue(tables)
    scores = modelling.death_risk_scores(spark, input_dir).collect()
    holdout_cases = query_rows(
        input_dir,
        f"WITH {CASES} SELECT safetyreportid, died FROM cases WHERE year(received) >= 2018",
    )
    assert_same_rows([row[:2] for row in scores], holdout_cases)
    assert all(0 <= row.risk <= 1 for row in scores) and auc(scores) >= least_auc


def write_synthetic_cases(directory, flip_holdout_labels=False) -> str:
    """Write cases whose death risk depends only on the substance, plus one holdout case with no features."""
    rng = random.Random(4)
    patients = [{CASE_ID: "blank", "receivedate": "201901"}]
    drugs = []
    for i in range(1200):
        is_holdout = i >= 900
        substance = rng.choice(["deadly", "mild", "bland"])
        died = rng.random() < (0.8 if substance == "deadly" else 0.1)
        fields = {
            "receivedate": "201901" if is_holdout else "201501",
            "patientsex": rng.choice("12"),
        }
        death_flag = "1" if died ^ (is_holdout and flip_holdout_labels) else "2"
        patients.append({CASE_ID: str(i), "seriousnessdeath": death_flag, **fields})
        drugs.append({CASE_ID: str(i), SUBSTANCE: substance})
    return write_tables(directory, patients=patients, drugs=drugs)


def test_holdout_labels_do_not_leak_into_risk_scores(spark, tmp_path):
    risks = [
        collect_sorted(
            modelling.death_risk_scores(
                spark, write_synthetic_cases(tmp_path / str(flip), flip)
            ).drop("died")
        )
        for flip in (False, True)
    ]
    assert len(risks[0]) == 301
    assert_same_rows(*risks)


def test_feature_importance_identifies_informative_predictor(spark, tmp_path):
    rows = modelling.death_feature_importance(
        spark, write_synthetic_cases(tmp_path)
    ).collect()
    importance = {row.feature: row for row in rows}
    assert set(importance) == set(PREDICTORS)
    assert (
        importance["substance"].auc_drop > 0.2 > 0.05 > abs(importance["sex"].auc_drop)
    )
    assert (
        importance["substance"].mean_risk_change
        > 5 * importance["sex"].mean_risk_change
    )
    assert (importance["substance"].n_cases, importance["age"].n_cases) == (300, 0)
    assert importance["age"].mean_risk_change == 0


def test_calibration_bands_cover_full_probability_range(spark):
    scores_df = spark.createDataFrame(
        [(0.0, False), (0.2, True), (0.25, False), (1.0, True)], ["risk", "died"]
    )
    expected = [
        (0.0, 0.25, 2, 1, 0.1, 0.5),
        (0.25, 0.5, 1, 0, 0.25, 0.0),
        (0.75, 1.0, 1, 1, 1.0, 1.0),
    ]
    assert sorted(calibration(scores_df, bands=4).collect()) == expected


def test_risk_scores_are_calibrated_on_holdout(spark, large_sample_dir):
    bands = modelling.death_model_calibration(spark, large_sample_dir).collect()
    holdout_sql = f"WITH {CASES} SELECT count(*), count(*) FILTER (died) FROM cases WHERE year(received) >= 2018"
    case_count = sum(band.cases for band in bands)
    death_count = sum(band.deaths for band in bands)
    assert [(case_count, death_count)] == query_rows(large_sample_dir, holdout_sql)
    assert (
        sum(band.cases * abs(band.mean_risk - band.death_rate) for band in bands)
        / case_count
        < 0.05
    )


def test_backtest_summary_matches_stored_scores(spark, large_sample_dir, tmp_path):
    summary = modelling.death_model_backtest(
        spark, large_sample_dir, str(tmp_path)
    ).collect()
    scores = Store(spark, str(tmp_path)).read("backtest_scores").collect()
    dated_cases_sql = f"WITH {CASES} SELECT year(received), died FROM cases WHERE received IS NOT NULL"
    cases = query_rows(large_sample_dir, dated_cases_sql)
    assert sorted(row.test_year for row in summary) == list(range(2016, 2021))
    for test_year, n_train, n_test, test_deaths, test_auc in summary:
        labels = [died for year, died in cases if year == test_year]
        assert (n_train, n_test, test_deaths) == (
            sum(year < test_year for year, _ in cases),
            len(labels),
            sum(labels),
        )
        assert (
            test_auc
            == pytest.approx(auc([row for row in scores if row.test_year == test_year]))
            and test_auc >= 0.65
        )


@pytest.mark.parametrize(
    ("tables", "least_auc"), [("large_sample_dir", 0.70), ("odd_dir", 0.0)]
)
def test_stream_scores_every_report(spark, request, tmp_path, tables, least_auc):
    input_dir = request.getfixturevalue(tables)
    scores = streams.stream_risk_scores(spark, input_dir, str(tmp_path)).collect()
    deliveries = query_rows(
        input_dir, f"SELECT delivery_id, safetyreportid, {DIED} FROM case_reports"
    )
    assert_same_rows([row[:3] for row in scores], deliveries)
    assert all(0 <= row.risk <= 1 for row in scores) and auc(scores) >= least_auc
    assert_same_rows(
        streams.stream_risk_scores(spark, input_dir, str(tmp_path)).collect(), scores
    )


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_odds_ratios_match_newton_raphson_solution(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    baskets_sql = f"WITH {CASES} SELECT died, list({SUBSTANCE}) FROM cases LEFT JOIN exposures USING (safetyreportid, died)"
    cases = query_rows(input_dir, f"{baskets_sql} GROUP BY safetyreportid, died")
    counts = Counter(name for _, substances in cases for name in substances)
    names = [name for name, n in counts.items() if n >= 20 and name is not None]
    x = np.array(
        [[name in substances for name in names] + [True] for _, substances in cases],
        dtype=float,
    )
    y = np.array([died for died, _ in cases], dtype=float)
    weights = np.zeros(len(names) + 1)
    penalty = np.diag([1.0] * len(names) + [0.0])
    for _ in range(12):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )

    actual = {
        row[0]: row[1:]
        for row in modelling.substance_odds_ratios(spark, input_dir).collect()
    }
    assert names and set(actual) == set(names)
    for i, name in enumerate(names):
        assert actual[name] == pytest.approx(
            (x[:, i].sum(), x[:, i] @ y, np.exp(weights[i])), rel=1e-6
        )


def test_odds_ratios_are_empty_for_single_class_labels(spark, tmp_path):
    cases = [{CASE_ID: str(i)} for i in range(30)]
    input_dir = write_tables(
        tmp_path, patients=cases, drugs=[{**case, SUBSTANCE: "a"} for case in cases]
    )
    assert modelling.substance_odds_ratios(spark, input_dir).isEmpty()


def get_case_weights(input_dir: str) -> dict:
    join_sql = "all_cases JOIN patients USING (safetyreportid)"
    weights_sql = (
        f"SELECT safetyreportid, year(received), max({WEIGHT_KG}) FROM {join_sql}"
    )
    return {
        case_id: (year, kg)
        for case_id, year, kg in query_rows(
            input_dir, f"WITH {CASES} {weights_sql} GROUP BY ALL"
        )
    }


def test_weight_imputation_beats_median_baseline_on_holdout(spark, sample_dir):
    cases = {
        case_id: values
        for case_id, values in get_case_weights(sample_dir).items()
        if all(values)
    }
    predicted = {
        row[0]: row.predicted_kg
        for row in modelling.weight_imputation(spark, sample_dir).collect()
    }
    median = np.median([kg for year, kg in cases.values() if year < 2018])
    holdout_weights = {
        case_id: kg for case_id, (year, kg) in cases.items() if year >= 2018
    }
    errors = np.mean(
        [
            (abs(predicted[case_id] - kg), abs(median - kg))
            for case_id, kg in holdout_weights.items()
        ],
        axis=0,
    )
    assert errors[0] <= 0.9 * errors[1]


def test_every_case_gets_a_plausible_weight(spark, odd_dir):
    rows = modelling.weight_imputation(spark, odd_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(case_id, kg) for case_id, (_, kg) in get_case_weights(odd_dir).items()],
    )
    assert all(
        0 < row.predicted_kg <= 500
        and row.weight_kg == (row.observed_kg or row.predicted_kg)
        for row in rows
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_substances_are_assigned_to_nearest_centroid(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    not_null_sql = f"{SUBSTANCE} || reactionmeddrapt IS NOT NULL"
    join_sql = f"FROM drugs JOIN reactions USING (safetyreportid) WHERE {not_null_sql} GROUP BY ALL"
    clusters = modelling.substance_reaction_clusters(spark, input_dir).collect()
    frequent_substances = query_rows(
        input_dir,
        f"SELECT {SUBSTANCE}, count(DISTINCT safetyreportid) AS n {join_sql} HAVING n >= 20",
    )
    assert_same_rows([row[:2] for row in clusters], frequent_substances)

    pair_counts_sql = f"SELECT {SUBSTANCE}, reactionmeddrapt, count(DISTINCT safetyreportid) {join_sql}"
    counts = pd.DataFrame(query_rows(input_dir, pair_counts_sql))
    profiles = (
        counts.pivot(index=0, columns=1, values=2)
        .fillna(0)
        .loc[[row[0] for row in clusters]]
        .to_numpy(float)
    )
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    cluster_ids, labels = np.unique(
        [row.cluster for row in clusters], return_inverse=True
    )
    distances = [
        np.linalg.norm(profiles - profiles[labels == i].mean(axis=0), axis=1)
        for i in range(len(cluster_ids))
    ]
    assert len(cluster_ids) >= 8 and set(cluster_ids) <= set(range(10))
    assert np.mean(np.argmin(distances, axis=0) == labels) >= 0.95


def test_clustering_distinguishes_terms_with_hash_collisions(spark, tmp_path):
    terms_df = spark.range(5000).selectExpr("string(id) AS term")
    buckets_df = terms_df.groupBy(pmod(xxhash64("term"), 1 << 20)).agg(
        collect_list("term").alias("terms")
    )
    colliding_terms = buckets_df.where("size(terms) = 2").first().terms
    cases = [
        {CASE_ID: f"{term} {n}", SUBSTANCE: term, "reactionmeddrapt": term}
        for term in colliding_terms
        for n in range(20)
    ]
    clusters_df = modelling.substance_reaction_clusters(
        spark, write_tables(tmp_path, drugs=cases, reactions=cases)
    )
    assert clusters_df.select("cluster").distinct().count() == 2


def test_weight_imputation_fits_per_country_offsets_at_high_cardinality(
    spark, tmp_path
):
    cases = [
        {CASE_ID: f"{n:04}", "occurcountry": str(n), "patientweight": str(40 + n / 100)}
        for n in range(5000)
    ]
    input_dir = write_tables(
        tmp_path, patients=[{**case, "receivedate": "201501"} for case in cases]
    )
    predicted = [
        row[2] for row in collect_sorted(modelling.weight_imputation(spark, input_dir))
    ]
    assert predicted == sorted(set(predicted))


def test_vocabulary_has_a_token_for_each_frequent_value(spark, tmp_path):
    model = DeathModel.fit(
        Archive(spark, write_synthetic_cases(tmp_path)).modelled_cases()
    )
    tokens = {"sex=1", "sex=2", "substance=bland", "substance=deadly", "substance=mild"}
    assert set(model.pipeline.stages[0].vocabulary) - {""} == tokens


def test_fewer_substances_than_clusters_yields_singleton_clusters(
    spark, small_sample_dir
):
    clusters = [
        row.cluster
        for row in modelling.substance_reaction_clusters(
            spark, small_sample_dir
        ).collect()
    ]
    assert 0 < len(clusters) == len(set(clusters)) < 10


def test_models_handle_constant_features_and_labels(spark, tmp_path):
    cases = [{CASE_ID: str(i)} for i in range(30)]
    input_dir = write_tables(
        tmp_path,
        patients=[
            {**case, "receivedate": f"{2017 + i % 2}01", "patientweight": "60"}
            for i, case in enumerate(cases)
        ],
        drugs=[{**case, SUBSTANCE: name} for case in cases for name in "ab"],
        reactions=[{**case, "reactionmeddrapt": "Rash"} for case in cases],
    )
    assert collect_sorted(modelling.substance_reaction_clusters(spark, input_dir)) == [
        ("a", 30, 0),
        ("b", 30, 0),
    ]
    assert {
        row.predicted_kg
        for row in modelling.weight_imputation(spark, input_dir).collect()
    } == {60}
    assert [
        row.risk < 0.5
        for row in modelling.death_risk_scores(spark, input_dir).collect()
    ] == [True] * 15
    assert [
        row.auc for row in modelling.death_model_backtest(spark, input_dir).collect()
    ] == [None] * 5
    assert {
        row.auc_drop
        for row in modelling.death_feature_importance(spark, input_dir).collect()
    } == {None}


def test_implausible_cases_get_highest_anomaly_scores(spark, tmp_path):
    adult = {"patientonsetage": "45", "patientweight": "70"}
    child = {"patientonsetage": "3", "patientweight": "15"}
    typical_drug = {SUBSTANCE: "a", "drugadministrationroute": "ORAL"}
    typical_drug |= {"drugstructuredosagenumb": "20", "drugstructuredosageunit": "003"}
    cases = {str(i): (child if i % 2 else adult, typical_drug) for i in range(200)}
    cases["heavy child"] = ({**child, "patientweight": "70"}, typical_drug)
    cases["overdose"] = (adult, {**typical_drug, "drugstructuredosagenumb": "20000"})
    cases["blank"] = ({}, {})
    input_dir = write_tables(
        tmp_path,
        patients=[
            {CASE_ID: case_id, "patientonsetageunit": "801", **patient}
            for case_id, (patient, _) in cases.items()
        ],
        drugs=[{CASE_ID: case_id, **drug} for case_id, (_, drug) in cases.items()],
    )
    scores_df = modelling.unusual_case_scores(spark, input_dir)
    assert scores_df.count() == len(cases)
    assert collect_sorted(scores_df.where("score > 1").select(CASE_ID, "aspect")) == [
        ("heavy child", "weight given age"),
        ("overdose", "dose given substance"),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_anomaly_scores_cover_all_cases_in_edge_case_tables(spark, odd_dir):
    scores = collect_sorted(modelling.unusual_case_scores(spark, odd_dir))
    cases = query_rows(odd_dir, f"WITH {CASES} SELECT safetyreportid FROM all_cases")
    assert_same_rows([row[:1] for row in scores], cases)
    assert all(row[1] >= 0 for row in scores)
