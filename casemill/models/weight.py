"""Impute body weight, which is missing from most reports, using age, sex and country."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when, zeroifnull

from casemill.functions.values import KNOWN_SEXES, MAX_WEIGHT_KG, clamp
from casemill.models.evaluation import split_by_year
from casemill.operators.cases import (
    all_cases,
    first_country,
    first_received,
    patient_facts,
)
from casemill.operators.skew import lookup_join
from casemill.schema import CASE_ID
from casemill.scratch import materialize

# Knots of the piecewise linear growth curve, and the age range over which weight diverges by sex.
AGE_KNOTS = (0, 2, 12, 18, 22, 60)
ADOLESCENCE = (12, 20)

# Pseudo-count that shrinks each country's offset, equivalent to this many extra cases with zero residual.
COUNTRY_PRIOR_CASES = 10

MIN_WEIGHT_KG = 0.5

# Fallback prediction when the training set is empty.
TYPICAL_WEIGHT_KG = 70.0


def imputed_weights(patients: DataFrame, cutoff_year: int) -> DataFrame:
    """Return each case's `observed_kg`, `predicted_kg` and `weight_kg` (observed if available, else predicted).

    The model is a piecewise linear growth curve per sex plus a per-country offset. Both are fitted on cases
    that have an observed weight and were received before `cutoff_year`.
    """
    cases = materialize(
        all_cases(patients, first_received(), first_country(), *patient_facts())
    )
    terms = _growth_curve_terms()
    inputs = VectorAssembler(inputCols=list(terms), outputCol="features").transform(
        cases.withColumns(terms)
    )
    training = split_by_year(inputs, cutoff_year)[0].where(col("weight_kg").isNotNull())
    if training.isEmpty():
        scored = inputs.withColumns(
            {"prediction": lit(TYPICAL_WEIGHT_KG), "offset": lit(0.0)}
        )
    else:
        model = LinearRegression(
            labelCol="weight_kg", solver="normal", regParam=0.001
        ).fit(training)
        offset = expr(
            f"sum(weight_kg - prediction) / (count(*) + {COUNTRY_PRIOR_CASES})"
        ).alias("offset")
        country_offsets = materialize(
            model.transform(training).groupBy("country").agg(offset)
        )
        scored = lookup_join(
            model.transform(inputs), country_offsets, "country", how="left"
        )
    predicted = clamp(
        col("prediction") + zeroifnull("offset"), MIN_WEIGHT_KG, MAX_WEIGHT_KG
    )
    return scored.select(
        CASE_ID,
        col("weight_kg").alias("observed_kg"),
        predicted.alias("predicted_kg"),
        coalesce("weight_kg", predicted).alias("weight_kg"),
    )


def _growth_curve_terms() -> dict[str, Column]:
    age = col("age_years")
    start, end = ADOLESCENCE
    maturity = (
        when(age < start, 0.0)
        .when(age < end, (age - start) / (end - start))
        .otherwise(1.0)
    )
    return {
        "age_unknown": age.isNull().cast("double"),
        **{f"years_past_{knot}": greatest(age - knot, lit(0.0)) for knot in AGE_KNOTS},
        **{
            f"grown_sex_{sex}": when(col("patientsex") == sex, maturity).otherwise(0.0)
            for sex in KNOWN_SEXES
        },
    }
