"""Predict death from pre-treatment features, using ridge logistic regression on predictor tokens."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, lit, size, when

from casemill.models.evaluation import area_under_roc, split_by_year
from casemill.models.predictors import PREDICTORS, predictor_of
from casemill.operators.cases import case_and_death_counts
from casemill.operators.shaping import union_all, with_null_row
from casemill.schema import CASE_ID
from casemill.scratch import materialize
from casemill.session import parallel_map
from casemill.sources.store import Store

# The L2 penalty on the summed log loss, and the minimum case count for a token to enter the vocabulary.
PENALTY = 20.0
MIN_TOKEN_CASES = 5

SAVED_MODEL = "death model"


@dataclass(frozen=True)
class DeathModel:
    """A fitted vectorizer and logistic regression. Out-of-vocabulary tokens are ignored when scoring."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "DeathModel":
        """Train on the `tokens` and `died` columns. The input is scanned several times."""
        spark = train_df.sparkSession
        # Synthetic deaths and survivors with a placeholder token keep the fit well-defined on degenerate input.
        prior = spark.range(0, 2 * MIN_TOKEN_CASES, numPartitions=1).selectExpr(
            "array('')", f"id < {MIN_TOKEN_CASES}"
        )
        examples = (
            train_df.select("tokens", "died")
            .union(prior)
            .withColumn("label", col("died").cast("double"))
        )
        n_rows, n_tokens = examples.agg(count("*"), F.sum(size("tokens"))).first()
        vectorizer = CountVectorizer(
            inputCol="tokens", outputCol="features", minDF=MIN_TOKEN_CASES, binary=True
        )
        # Size the vocabulary for every token that could reach minDF, capped at the maximum vector size.
        vectorizer.setVocabSize(min(n_tokens // MIN_TOKEN_CASES, 2**31 - 1))
        regression = LogisticRegression(
            regParam=PENALTY / n_rows, standardization=False, tol=1e-3
        )
        pipeline = Pipeline(stages=[vectorizer, regression]).fit(examples)
        # Clear the training summary: it references the session, which can't always be serialized into scoring tasks.
        pipeline.stages[-1]._java_obj.setSummary(spark._jvm.scala.Option.empty())
        return cls(pipeline)

    @staticmethod
    def is_saved_in(store: Store) -> bool:
        """Return whether the store contains a saved model."""
        return store.progress(SAVED_MODEL) is not None

    @classmethod
    def load(cls, store: Store) -> "DeathModel":
        """Load the most recently saved model from the store."""
        return cls(
            PipelineModel.load(f"{store.folder.location}/{store.progress(SAVED_MODEL)}")
        )

    def save(self, store: Store) -> None:
        """Save this model as the store's current version. Previous versions are retained."""
        with store.update() as update:
            update.progress[SAVED_MODEL] = f"death_model/{uuid.uuid4()}"
            self.pipeline.save(
                f"{store.folder.location}/{update.progress[SAVED_MODEL]}"
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `tokens` with `risk`, the predicted probability of death. Supports streaming DataFrames."""
        scored = self.pipeline.transform(df)
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("risk")
        ).drop("tokens")


def backtest_scores(cases: DataFrame, years: Sequence[int]) -> DataFrame:
    """Score the cases of each `test_year` with a model trained only on earlier years."""

    def score_year(year: int) -> DataFrame:
        train_df, holdout_df = split_by_year(cases, year)
        test_df = split_by_year(holdout_df, year + 1)[0]
        return (
            DeathModel.fit(train_df)
            .score(test_df)
            .select(lit(year).alias("test_year"), CASE_ID, "died", "risk")
        )

    return union_all(parallel_map(cases.sparkSession, score_year, years))


def backtest_summary(
    cases: DataFrame, scores: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return the training set size, test set size and ROC AUC for each test year."""
    test_year = col("test_year")

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    yearly_counts = cases.groupBy(F.year("received").alias("year")).agg(
        *case_and_death_counts()
    )
    is_train = col("year") < test_year
    is_test = col("year") == test_year
    split_sizes = (
        with_null_row(yearly_counts)
        .withColumn("test_year", explode(lit(list(years))))
        .groupBy(test_year)
        .agg(
            sum_if("cases", is_train).alias("n_train"),
            sum_if("deaths", is_train).alias("train_deaths"),
            sum_if("cases", is_test).alias("n_test"),
            sum_if("deaths", is_test).alias("test_deaths"),
        )
    )
    has_both_classes = col("train_deaths").between(1, col("n_train") - 1)
    summary = split_sizes.join(area_under_roc(scores, "test_year"), "test_year", "left")
    return summary.withColumn("auc", when(has_both_classes, col("auc"))).drop(
        "train_deaths"
    )


def predictor_importance(model: DeathModel, holdout_df: DataFrame) -> DataFrame:
    """Measure feature importance on held-out cases by ablating each predictor, as if it were not reported.

    `auc_drop` is the decrease in ROC AUC, and `mean_risk_change` is the mean absolute change in predicted risk.
    """
    control = ""
    with_baseline = model.score(
        holdout_df.select("died", "tokens", col("tokens").alias("all_tokens"))
    )
    variants = with_baseline.select(
        "died",
        "all_tokens",
        col("risk").alias("baseline"),
        explode(lit([control, *PREDICTORS])).alias("feature"),
    )
    remaining = F.filter(
        "all_tokens", lambda token: predictor_of(token) != col("feature")
    )
    variants = variants.withColumn("tokens", remaining).withColumn(
        "known", size("tokens") < size("all_tokens")
    )
    scores = materialize(model.score(variants.drop("all_tokens")))

    aucs = area_under_roc(scores, "feature")
    baseline_auc = aucs.where(col("feature") == control).agg(F.max("auc")).scalar()
    risk_changes = scores.groupBy("feature").agg(
        count_if("known").alias("n_cases"),
        avg(F.abs(col("risk") - col("baseline"))).alias("mean_risk_change"),
    )
    importance = risk_changes.join(
        aucs.withColumnRenamed("auc", "auc_without"), "feature"
    )
    return importance.where(col("feature") != control).withColumn(
        "auc_drop", baseline_auc - col("auc_without")
    )
