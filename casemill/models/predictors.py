"""Pre-treatment case features, as a readable feature table and as tokens for model input."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    inline,
    lit,
    log10,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
)

from casemill.functions.values import (
    age_years,
    floor_to_bin,
    nullify_unknown,
    dose_amount,
    weight_kg,
)
from casemill.operators.cases import patient_facts, get_valid_cases
from casemill.schema import CASE_ID, SUBSTANCE

PREDICTORS = (
    "age",
    "sex",
    "weight",
    "country",
    "substance",
    "drug_class",
    "indication",
    "route",
    "dose",
)

# Resolves a field by name, from either a flat row or a struct in a nested report.
FieldAccessor = Callable[[str], Column]


def build_feature_table(
    patients: DataFrame, drugs: DataFrame, bad_cases: DataFrame
) -> DataFrame:
    """Build one row per valid case with the death label, `patient_facts`, and sorted substances and indications."""
    array_features = {
        "substances": col(SUBSTANCE),
        "indications": nullify_unknown(col("drugindication")),
    }
    distinct_values = [
        sort_array(collect_set(value)).alias(name)
        for name, value in array_features.items()
    ]
    drug_features = drugs.groupBy(CASE_ID).agg(*distinct_values)
    cases = get_valid_cases(patients, bad_cases, *patient_facts()).join(
        drug_features, CASE_ID, "left"
    )
    return cases.withColumns({name: coalesce(name, array()) for name in array_features})


def case_predictors(
    cases: DataFrame, patients: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Add a `tokens` column with the distinct `predictor=value` strings from each case's archived rows."""
    patient_predictors = patients.select(
        CASE_ID, inline(_patient_values(col, col("occurcountry")))
    )
    drug_predictors = drugs.select(
        CASE_ID, inline(_drug_values(col, col(SUBSTANCE), col))
    )
    tokens = (
        patient_predictors.union(drug_predictors)
        .select(CASE_ID, "predictor", explode("values").alias("value"))
        .dropna()
        .groupBy(CASE_ID)
        .agg(collect_set(_token(col("predictor"), col("value"))).alias("tokens"))
    )
    return cases.join(tokens, CASE_ID, "left").withColumn(
        "tokens", coalesce("tokens", array())
    )


def report_predictors() -> Column:
    """Build the `tokens` column for a nested report, matching `case_predictors` on the archived report."""

    def get_drug_predictors(drug: Column) -> Column:
        return _drug_values(
            drug.getField, drug["activesubstance"][SUBSTANCE], drug["product"].getField
        )

    def to_tokens(entry: Column) -> Column:
        return transform(
            array_compact(entry["values"]),
            lambda value: _token(entry["predictor"], value),
        )

    drug_predictors = coalesce(
        flatten(transform("patient.drug", get_drug_predictors)), array()
    )
    predictors = concat(
        _patient_values(col("patient").getField, col("occurcountry")), drug_predictors
    )
    return array_distinct(
        flatten(array_compact(transform(predictors, to_tokens)))
    ).alias("tokens")


def predictor_of(token: Column) -> Column:
    """Extract the predictor name from a token."""
    return substring_index(token, "=", 1)


def _token(predictor: Column, value: Column) -> Column:
    return concat(predictor, lit("="), value)


def _patient_values(get_patient_field: FieldAccessor, country: Column) -> Column:
    age = age_years(
        get_patient_field("patientonsetage"), get_patient_field("patientonsetageunit")
    )
    return _to_predictor_structs(
        # Encode age cumulatively, one value per decade reached, so that similar ages share model weights.
        age=sequence(lit(0), floor_to_bin(age, 10), lit(10)),
        sex=array(get_patient_field("patientsex")),
        weight=array(floor_to_bin(weight_kg(get_patient_field("patientweight")), 20)),
        country=array(country),
    )


def _drug_values(
    get_drug_field: FieldAccessor, substance: Column, get_product_field: FieldAccessor
) -> Column:
    magnitude = floor(log10(dose_amount(get_drug_field("drugstructuredosagenumb"))))
    return _to_predictor_structs(
        substance=array_union(
            array(substance), coalesce(get_product_field("substance_name"), array())
        ),
        drug_class=get_product_field("pharm_class_epc"),
        indication=array(nullify_unknown(get_drug_field("drugindication"))),
        route=array(get_drug_field("drugadministrationroute")),
        dose=array(
            concat(
                get_drug_field("drugstructuredosageunit"),
                lit("e"),
                magnitude.cast("string"),
            )
        ),
    )


def _to_predictor_structs(**predictor_values: Column) -> Column:
    """Build an array of structs, each with a `predictor` name and its `values` cast to strings."""
    return array(
        *[
            struct(
                lit(name).alias("predictor"),
                values.cast("array<string>").alias("values"),
            )
            for name, values in predictor_values.items()
        ]
    )
