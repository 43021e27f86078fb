"""Treatment analysis: concurrent substance use and outcomes after a suspect drug is withdrawn."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, expr, try_divide

from casemill.functions.dates import DAY_FORMAT, parse_date
from casemill.operators.cases import case_and_death_counts
from casemill.operators.skew import lookup_join
from casemill.schema import CASE_ID, SUBSTANCE
from casemill.scratch import materialize

# `drugcharacterization` code for a drug suspected of causing the reactions.
SUSPECT = "1"

# `actiondrug` codes for a withdrawn drug and for a continued one (dose increased or unchanged).
WITHDRAWN = "1"
CONTINUED = ("3", "4")

# `reactionoutcome` codes: 1 recovered, 2 recovering, 3 not recovered, 4 recovered with sequelae, 5 fatal.
IMPROVED = ("1", "2")
NOT_IMPROVED = ("3", "4", "5")


def peak_concurrent_substances(drugs: DataFrame) -> DataFrame:
    """Compute `n_substances` per case: the maximum number of distinct substances taken on any one day.

    A course needs a substance and full start and end dates, with start <= end. A sweep line over daily deltas makes
    the cost independent of course length and limits each window to one row per date, however large the case.
    """
    start, end = (
        parse_date(name, [DAY_FORMAT]) for name in ("drugstartdate", "drugenddate")
    )
    courses = (
        drugs.select(CASE_ID, SUBSTANCE, start.alias("start"), end.alias("end"))
        .dropna()
        .where("start <= end")
    )
    course_deltas = courses.selectExpr(
        CASE_ID, SUBSTANCE, "stack(2, start, 1, date_add(end, 1), -1) AS (day, change)"
    )
    # Merge overlapping courses of the same substance: only the first start and the last end produce a delta.
    substance_deltas = _accumulate_daily_changes(
        course_deltas, CASE_ID, SUBSTANCE
    ).withColumn("change", expr("int(level > 0) - int(level > change)"))
    return (
        _accumulate_daily_changes(substance_deltas, CASE_ID)
        .groupBy(CASE_ID)
        .agg(F.max("level").alias("n_substances"))
    )


def death_rates_by_peak(drugs: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute cases, deaths and death rate by `peak_concurrent_substances`, excluding cases with no dated course."""
    counts = (
        peak_concurrent_substances(drugs)
        .join(cases, CASE_ID)
        .groupBy("n_substances")
        .agg(*case_and_death_counts())
    )
    return counts.withColumn("death_rate", try_divide("deaths", "cases"))


def recovery_after_withdrawal(
    drugs: DataFrame, reactions: DataFrame, cases: DataFrame
) -> DataFrame:
    """Count cases and recoveries per suspect substance, split into withdrawn and continued cohorts.

    `recovery_gain` is the withdrawn recovery rate minus the continued rate, or null if either cohort is empty. A case
    counts as recovered if it is non-fatal and every reaction with a known outcome improved; cases with no known
    outcome are excluded. A substance counts as withdrawn in a case if any of its suspect entries is marked withdrawn.
    """
    outcome = col("reactionoutcome")
    action = col("actiondrug")
    withdrawn = col("withdrawn")
    known_outcomes = reactions.where(outcome.isin(*IMPROVED, *NOT_IMPROVED)).groupBy(
        CASE_ID
    )
    case_outcomes = known_outcomes.agg(
        bool_and(outcome.isin(*IMPROVED)).alias("improved")
    ).join(cases, CASE_ID)
    recoveries = materialize(
        case_outcomes.selectExpr(CASE_ID, "improved AND NOT died AS recovered")
    )

    suspect_drugs = drugs.where(
        (col("drugcharacterization") == SUSPECT) & action.isin(WITHDRAWN, *CONTINUED)
    )
    entries = lookup_join(
        suspect_drugs.select(CASE_ID, SUBSTANCE, action).dropna(), recoveries, CASE_ID
    )
    exposures = entries.groupBy(CASE_ID, SUBSTANCE, "recovered").agg(
        bool_or(action == WITHDRAWN).alias("withdrawn")
    )

    def count_cohort(cohort: str, in_cohort: Column) -> list[Column]:
        recovered = in_cohort & col("recovered")
        return [
            count_if(in_cohort).alias(f"{cohort}_cases"),
            count_if(recovered).alias(f"{cohort}_recovered"),
        ]

    def recovery_rate(cohort: str) -> Column:
        return try_divide(f"{cohort}_recovered", f"{cohort}_cases")

    totals = exposures.groupBy(SUBSTANCE).agg(
        *count_cohort("withdrawn", withdrawn), *count_cohort("continued", ~withdrawn)
    )
    return totals.withColumn(
        "recovery_gain", recovery_rate("withdrawn") - recovery_rate("continued")
    )


def _accumulate_daily_changes(deltas: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's net `change` per `day` and its running total, `level`."""
    daily_deltas = deltas.groupBy(*group_cols, "day").agg(
        F.sum("change").alias("change")
    )
    return daily_deltas.withColumn(
        "level", F.sum("change").over(Window.partitionBy(*group_cols).orderBy("day"))
    )
