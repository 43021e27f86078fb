"""Case-level data quality checks: referential integrity, and inconsistencies that array length limits miss."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_diff,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from casemill.functions.dates import DAY_FORMAT, parse_date
from casemill.functions.values import KNOWN_SEXES, age_years, is_death_report
from casemill.operators.bad_cases import case_ids
from casemill.operators.shaping import (
    column_name_at,
    pack_columns,
    count_rows_by_key,
    union_all,
)
from casemill.operators.skew import HotKeys, lookup_join
from casemill.schema import CASE_ID

# Codes for a non-serious report and a fatal reaction outcome.
NOT_SERIOUS = "2"
FATAL_OUTCOME = "5"


def find_route_conflicts(drugs: DataFrame) -> DataFrame:
    """Find products that a case reports with multiple routes, or with a route that the catalogue doesn't list."""
    reported_then_listed = array_prepend(
        coalesce("route", array()), col("drugadministrationroute")
    )
    routes = (
        drugs.dropna(subset=[CASE_ID, "medicinalproduct"])
        .select(
            CASE_ID,
            "medicinalproduct",
            posexplode(reported_then_listed).alias("at", "route"),
        )
        .where(col("route").isNotNull())
        .groupBy(CASE_ID, "medicinalproduct")
        .agg(
            sort_array(collect_set(when(col("at") == 0, col("route")))).alias(
                "reported_routes"
            ),
            sort_array(collect_set(when(col("at") > 0, col("route")))).alias(
                "listed_routes"
            ),
        )
    )
    unlisted_routes = array_except("reported_routes", "listed_routes")
    conflict_flags = {
        "several": size("reported_routes") > 1,
        "unlisted": (size("listed_routes") > 0) & (size(unlisted_routes) > 0),
    }
    return routes.withColumns(conflict_flags).where(col("several") | col("unlisted"))


def _is_earlier_date(earlier_col: str, later_col: str) -> Column:
    """Check that both are full dates in the given order. They sort correctly as strings, so few need parsing."""
    both_valid = (
        parse_date(earlier_col, [DAY_FORMAT]).isNotNull()
        & parse_date(later_col, [DAY_FORMAT]).isNotNull()
    )
    return (col(earlier_col) < col(later_col)) & both_valid


def find_rule_violations(
    patients: DataFrame, drugs: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return one row per case and violated date, flag or outcome `rule`, with the number of violating rows."""
    rules = [
        "receipt_before_receive",
        "death_not_serious",
        "end_before_start",
        "fatal_without_death",
    ]
    reports = patients.select(
        CASE_ID,
        is_death_report().alias("died"),
        _is_earlier_date("receiptdate", "receivedate").alias("receipt_before_receive"),
        (is_death_report() & (col("serious") == NOT_SERIOUS)).alias(
            "death_not_serious"
        ),
    )
    reversed_date_ranges = drugs.where(_is_earlier_date("drugenddate", "drugstartdate"))
    fatal_reactions = reactions.where(col("reactionoutcome") == FATAL_OUTCOME)
    check_results = [
        reports,
        reversed_date_ranges.select(CASE_ID, lit(True).alias("end_before_start")),
        fatal_reactions.select(CASE_ID, lit(True).alias("fatal_without_death")),
    ]
    has_report = col("died").isNotNull()
    return (
        union_all(check_results)
        .where(col(CASE_ID).isNotNull())
        .groupBy(CASE_ID)
        .agg(
            bool_or("died").alias("died"),
            *[count_if(rule).alias(rule) for rule in rules]
        )
        .where(has_report)
        .withColumn(
            "fatal_without_death", when(~col("died"), col("fatal_without_death"))
        )
        .unpivot(CASE_ID, rules, "rule", "n_rows")
        .where(col("n_rows") > 0)
    )


def find_conflicting_values(
    patients: DataFrame, excluded: Collection[str] = ("safetyreportversion",)
) -> DataFrame:
    """Return one row per case and column where the case's reports have multiple distinct non-null values."""
    columns = [
        name for name in patients.columns if name != CASE_ID and name not in excluded
    ]
    rows = patients.where(col(CASE_ID).isNotNull()).select(
        CASE_ID, pack_columns(columns).alias("values")
    )
    multi_report_cases = rows.groupBy(CASE_ID).count().where(col("count") > 1)
    distinct_values = union_all(
        part.select(CASE_ID, posexplode("values").alias("place", "value"))
        .dropna()
        .distinct()
        for part in HotKeys.find(rows, CASE_ID).join_parts(
            rows, multi_report_cases, "left_semi", cluster=True
        )
    )
    value_stats = distinct_values.groupBy(
        CASE_ID, column_name_at(columns, "place").alias("column_name")
    ).agg(
        count("*").alias("n_values"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    return value_stats.where(col("n_values") > 1)


def find_incomplete_cases(
    patients: DataFrame, drugs: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return the case IDs missing from any of the three tables, plus one summary row for null IDs."""
    tables = {"n_patients": patients, "n_drugs": drugs, "n_reactions": reactions}
    no_patients, no_drugs, no_reactions = (col(name) == 0 for name in tables)
    problem = (
        when(col(CASE_ID).isNull(), "missing_id")
        .when(no_patients, "orphan")
        .when(no_drugs & no_reactions, "no_entries")
        .when(no_drugs, "no_drugs")
        .when(no_reactions, "no_reactions")
    )
    counts = count_rows_by_key(tables, CASE_ID)
    return counts.select(CASE_ID, problem.alias("problem"), *tables).where(
        col("problem").isNotNull()
    )


def sender_quality(patients: DataFrame, bad_cases: DataFrame) -> DataFrame:
    """Compute per-sender report, case and bad case counts, missing or invalid age and sex rates, and reporting lag.

    `mean_days_to_send` is the mean lag from `receiptdate` to `transmissiondate`, over reports where both are full
    dates and the lag is non-negative.
    """
    lag_days = date_diff(
        parse_date("transmissiondate", [DAY_FORMAT]),
        parse_date("receiptdate", [DAY_FORMAT]),
    )
    reports = patients.select(
        CASE_ID,
        "senderorganization",
        age_years(col("patientonsetage"), col("patientonsetageunit"))
        .isNotNull()
        .alias("has_age"),
        col("patientsex").isin(*KNOWN_SEXES).alias("has_sex"),
        lag_days.alias("days"),
    )
    per_case = (
        lookup_join(
            reports,
            case_ids(bad_cases).withColumn("bad", lit(True)),
            CASE_ID,
            how="left",
        )
        .withColumn("days", when(col("days") >= 0, col("days")))
        .groupBy("senderorganization", CASE_ID, "bad")
        .agg(
            count("*").alias("reports"),
            count_if("has_age").alias("with_age"),
            count_if("has_sex").alias("with_sex"),
            count("days").alias("with_days"),
            F.sum("days").alias("days"),
        )
    )
    return per_case.groupBy("senderorganization").agg(
        F.sum("reports").alias("n_reports"),
        count(CASE_ID).alias("n_cases"),
        count("bad").alias("n_bad_cases"),
        (1 - F.sum("with_age") / F.sum("reports")).alias("no_age_share"),
        (1 - F.sum("with_sex") / F.sum("reports")).alias("no_sex_share"),
        try_divide(F.sum("days"), F.sum("with_days")).alias("mean_days_to_send"),
    )
