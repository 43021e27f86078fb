"""Compute case anomaly scores from conditional value frequencies across all cases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_diff,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log10,
    struct,
    when,
)

from casemill.functions.dates import DAY_FORMAT, parse_date
from casemill.functions.nested import list_length
from casemill.functions.values import (
    age_years,
    floor_to_bin,
    dose_amount,
    parse_decimal,
)
from casemill.operators.cases import all_cases
from casemill.operators.shaping import union_all
from casemill.operators.skew import HotKeys, lookup_join
from casemill.schema import CASE_ID, SUBSTANCE
from casemill.scratch import materialize

_OBSERVATION_COLUMNS = ["aspect", "context", "value"]

# Cap in kilograms. Weights at or above it are equally implausible and share one bin.
_TOP_WEIGHT_BAND = 1000


def surprisal_scores(
    patients: DataFrame, drugs: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return each case's `score` in bits, and the `aspect`, `context` and `value` with the highest surprisal.

    An observation is a value in a context, such as a weight bin given an age or a route given a substance. Its
    surprisal is log2(count of the context's most frequent value / count of this value), so typical values and
    rare contexts score 0. A case's score is the sum of its maximum surprisal in each aspect.
    """
    cases = all_cases(patients)
    outcomes = lookup_join(reactions, cases, CASE_ID)
    observation_dfs = [
        _explode_observations(patients, _patient_aspects()),
        _explode_observations(drugs, _drug_aspects()),
        _explode_observations(
            outcomes,
            [_aspect("outcome given death", col("died"), col("reactionoutcome"))],
        ),
    ]
    observations = materialize(union_all(observation_dfs).distinct())
    counts = materialize(observations.groupBy(*_OBSERVATION_COLUMNS).count())
    mode_counts = counts.groupBy("aspect", "context").agg(F.max("count").alias("usual"))
    surprisals = lookup_join(counts, mode_counts, "aspect", "context").withColumn(
        "bits", expr("log2(usual / count)")
    )
    case_scores = (
        HotKeys.find(counts, *_OBSERVATION_COLUMNS, weight="count")
        .join(observations, surprisals.where("bits > 0"))
        .groupBy(CASE_ID, "aspect")
        .agg(F.max(struct("bits", *_OBSERVATION_COLUMNS)).alias("worst"))
        .groupBy(CASE_ID)
        .agg(F.sum("worst.bits").alias("score"), F.max("worst").alias("worst"))
    )
    return cases.join(case_scores, CASE_ID, "left").select(
        CASE_ID,
        coalesce("score", lit(0.0)).alias("score"),
        *[f"worst.{name}" for name in _OBSERVATION_COLUMNS],
    )


def _explode_observations(df: DataFrame, aspects: list[Column]) -> DataFrame:
    return df.select(CASE_ID, inline(array(*aspects))).dropna()


def _aspect(name: str, context: Column, value: Column) -> Column:
    fields = zip([lit(name), context, value], _OBSERVATION_COLUMNS, strict=True)
    return struct(
        *[column.cast("string").alias(field_name) for column, field_name in fields]
    )


def _order_of_magnitude(number: Column) -> Column:
    """Round a number's magnitude down to a power of ten and format it as a signed string, such as `-1e2`."""
    power = concat(
        when(number < 0, "-1e").otherwise("1e"),
        floor(log10(F.abs(number))).cast("string"),
    )
    return when(number == 0, "0").otherwise(power)


def _days_between(start_col: str, end_col: str) -> Column:
    return date_diff(
        parse_date(end_col, [DAY_FORMAT]), parse_date(start_col, [DAY_FORMAT])
    )


def _patient_aspects() -> list[Column]:
    age = col("patientonsetage")
    unit = col("patientonsetageunit")
    no_context = lit("")
    weight = parse_decimal(col("patientweight"))
    weight_bin = floor_to_bin(
        when(weight > _TOP_WEIGHT_BAND, _TOP_WEIGHT_BAND).otherwise(weight), 20
    )
    return [
        _aspect("age given unit", unit, _order_of_magnitude(age.try_cast("double"))),
        _aspect("weight given age", floor_to_bin(age_years(age, unit), 10), weight_bin),
        _aspect(
            "seriousness given death flag",
            coalesce("seriousnessdeath", no_context),
            col("serious"),
        ),
        _aspect(
            "days from first to latest news",
            no_context,
            _order_of_magnitude(_days_between("receivedate", "receiptdate")),
        ),
    ]


def _drug_aspects() -> list[Column]:
    substance = col(SUBSTANCE)
    no_context = lit("")
    dose_context = concat(substance, lit(" in unit "), "drugstructuredosageunit")
    return [
        _aspect("route given substance", substance, col("drugadministrationroute")),
        _aspect(
            "dose given substance",
            dose_context,
            _order_of_magnitude(dose_amount(col("drugstructuredosagenumb"))),
        ),
        _aspect(
            "days of treatment",
            no_context,
            _order_of_magnitude(_days_between("drugstartdate", "drugenddate")),
        ),
        *[
            _aspect("catalogue matches", lit(name), greatest(list_length(name), lit(1)))
            for name in ("product_type", "manufacturer_name", "route")
        ],
    ]
