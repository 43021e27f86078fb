"""Estimate each common substance's odds ratio for death, adjusted for concomitant substances."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, lit, sort_array

from casemill.operators.cases import case_substances, case_and_death_counts
from casemill.operators.skew import lookup_join_with_counts
from casemill.schema import CASE_ID, SUBSTANCE
from casemill.scratch import materialize


def adjusted_odds_ratios(
    drugs: DataFrame, cases: DataFrame, min_cases: int = 20, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge logistic regression on all `cases`, with a binary feature per substance in `min_cases` or more cases.

    The objective is the summed log loss plus `penalty` times half the squared coefficients. Cases with the same
    substances and outcome are first aggregated into one weighted row, so each optimizer iteration scans less data.
    """
    cases = materialize(cases)
    exposures = materialize(case_substances(drugs, cases))
    common = materialize(
        exposures.groupBy(SUBSTANCE)
        .agg(*case_and_death_counts())
        .where(col("cases") >= min_cases)
    )
    n_cases, n_deaths = cases.agg(*case_and_death_counts()).first()
    n_predictors = common.count()
    if n_deaths in (0, n_cases) or n_predictors == 0:
        return common.where(lit(False)).withColumn(
            "odds_ratio", lit(None).cast("double")
        )

    common_exposures = lookup_join_with_counts(
        exposures, common, SUBSTANCE, count="cases", how="left_semi"
    )
    substances_by_case = common_exposures.groupBy(CASE_ID).agg(
        sort_array(collect_list(SUBSTANCE)).alias("taken")
    )
    train_df = materialize(
        cases.join(substances_by_case, CASE_ID, "left")
        .groupBy(
            coalesce("taken", array()).alias("taken"),
            col("died").cast("double").alias("label"),
        )
        .count()
    )
    vectorizer = CountVectorizer(
        inputCol="taken", outputCol="features", vocabSize=n_predictors
    ).fit(train_df)
    # The coefficients are the output, so optimize to the limit of float precision. Spark may log this as a failure.
    regression = LogisticRegression(
        weightCol="count",
        regParam=penalty / n_cases,
        standardization=False,
        tol=1e-13,
        maxIter=1000,
    )
    coefficients = regression.fit(vectorizer.transform(train_df)).coefficients.toArray()
    odds_ratios = pa.table(
        {SUBSTANCE: vectorizer.vocabulary, "odds_ratio": np.exp(coefficients)}
    )
    return common.join(cases.sparkSession.createDataFrame(odds_ratios), SUBSTANCE)
