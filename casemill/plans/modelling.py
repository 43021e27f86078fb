"""Feature tables and models for death risk, weight imputation, substance clustering and anomaly detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casemill.models import death
from casemill.models.clusters import reaction_profile_clusters
from casemill.models.evaluation import calibration, split_by_year
from casemill.models.odds import adjusted_odds_ratios
from casemill.models.predictors import build_feature_table
from casemill.models.unusual import surprisal_scores
from casemill.models.weight import imputed_weights
from casemill.operators.cases import first_received
from casemill.operators.outcomes import count_prior_outcomes
from casemill.plans.archive import Archive
from casemill.sources.store import Store

# Cases from this year on are held out from training.
HOLDOUT_YEAR = 2018

BACKTEST_YEARS = range(2016, 2021)


def case_features(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save one row per valid case with its pre-treatment features and death label."""
    archive = Archive(spark, data_dir)
    return Store(spark, target).save(
        "case_features",
        build_feature_table(archive.patients, archive.drugs, archive.bad_cases),
    )


def prior_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each case and substance, compute the substance's death rate in earlier cases to avoid target leakage."""
    archive = Archive(spark, data_dir)
    return count_prior_outcomes(archive.drugs, archive.cases(first_received()))


def death_risk_scores(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    from_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Train the death model on cases before `from_year`, save it, and score the holdout set with the saved model."""
    store = Store(spark, target)
    train_df, holdout_df = split_by_year(
        Archive(spark, data_dir).modelled_cases(), from_year
    )
    death.DeathModel.fit(train_df).save(store)
    return death.DeathModel.load(store).score(holdout_df).drop("received")


def death_model_backtest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    years: Sequence[int] = BACKTEST_YEARS,
) -> DataFrame:
    """Backtest the death model on each year, training only on prior years, and save all scores."""
    cases = Archive(spark, data_dir).modelled_cases()
    scores = Store(spark, target).save(
        "backtest_scores", death.backtest_scores(cases, years)
    )
    return death.backtest_summary(cases, scores, years)


def death_model_calibration(
    spark: SparkSession, data_dir: str, from_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Evaluate the death model's calibration by comparing predicted and observed rates on the holdout set."""
    train_df, holdout_df = split_by_year(
        Archive(spark, data_dir).modelled_cases(), from_year
    )
    return calibration(death.DeathModel.fit(train_df).score(holdout_df))


def death_feature_importance(
    spark: SparkSession, data_dir: str, from_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Compute the death model's feature importance on the holdout set."""
    train_df, holdout_df = split_by_year(
        Archive(spark, data_dir).modelled_cases(), from_year
    )
    return death.predictor_importance(death.DeathModel.fit(train_df), holdout_df)


def substance_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each common substance's odds ratio for death, adjusted for the other substances."""
    archive = Archive(spark, data_dir)
    return adjusted_odds_ratios(archive.drugs, archive.cases())


def weight_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's patient weight, imputing missing values from age, sex and country."""
    return imputed_weights(Archive(spark, data_dir).patients, HOLDOUT_YEAR)


def substance_reaction_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster substances into at most ten groups by reaction profile."""
    archive = Archive(spark, data_dir)
    return reaction_profile_clusters(archive.drugs, archive.reactions)


def unusual_case_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's anomaly score relative to all other cases and identify its most anomalous attribute."""
    return surprisal_scores(**Archive(spark, data_dir).entities())
