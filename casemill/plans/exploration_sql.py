"""DuckDB SQL for cross-checking the exploration queries."""

from casemill.plans.archive_sql import (
    CASES,
    DIED,
    DISTINCT_COUNTS,
    LIST_COLUMNS,
    as_date,
    unpivot_sql,
)

_FEATURE_VALUES = f"""{CASES},
pruned AS (
    SELECT safetyreportid, occurcountry, {as_date("receivedate")} AS receivedate,
        {as_date("receiptdate")} AS receiptdate, {as_date("transmissiondate")} AS transmissiondate,
        serious, seriousnessdeath, seriousnesshospitalization, qualification, reportercountry, senderorganization,
        patientonsetage, patientsex, patientweight
    FROM patients ANTI JOIN bad USING (safetyreportid)),
patient_features AS (SELECT COLUMNS(*)::VARCHAR, {DIED} AS died FROM pruned),
drug_firsts AS (
    SELECT * REPLACE (
        CASE WHEN drugindication NOT LIKE '%UNK%' THEN drugindication END AS drugindication,
        {", ".join(f"{name}[1] AS {name}" for name in LIST_COLUMNS)})
    FROM drugs),
drug_features AS (
    SELECT * EXCLUDE (
        spl_id, spl_set_id, drugstartdate, drugstartdateformat, application_number, package_ndc, product_ndc)
    FROM drug_firsts),
patient_values AS {unpivot_sql("patient_features", "safetyreportid, died")},
drug_values AS {unpivot_sql("drug_features", "safetyreportid")},
reaction_values AS {unpivot_sql("reactions", "safetyreportid")},
by_patient AS (SELECT feature, value, {DISTINCT_COUNTS} FROM patient_values GROUP BY ALL),
by_drug AS (SELECT feature, value, {DISTINCT_COUNTS} FROM drug_values JOIN cases USING (safetyreportid) GROUP BY ALL),
by_reaction AS (
    SELECT feature, value, {DISTINCT_COUNTS} FROM reaction_values JOIN cases USING (safetyreportid) GROUP BY ALL),
catalogue AS (
    SELECT 'patients' AS table_name, * FROM by_patient
    UNION ALL SELECT 'drugs', * FROM by_drug
    UNION ALL SELECT 'reactions', * FROM by_reaction)
"""


def _flag_counts_sql(values_table: str) -> str:
    return f"""
WITH {_FEATURE_VALUES}
SELECT feature, value, count(DISTINCT safetyreportid) AS cases, count(seriousnessdeath) AS deaths
FROM {values_table} JOIN patients USING (safetyreportid) ANTI JOIN bad USING (safetyreportid) GROUP BY ALL
"""


PATIENT_BREAKDOWN = f"WITH {_FEATURE_VALUES} FROM by_patient"

DRUG_BREAKDOWN = _flag_counts_sql("drug_values")

REACTION_BREAKDOWN = _flag_counts_sql("reaction_values")

FEATURE_CATALOGUE = f"WITH {_FEATURE_VALUES} FROM catalogue"

FEATURE_KPIS = f"""
WITH {_FEATURE_VALUES}
SELECT table_name, feature, count(*) AS unique_values, round_even(avg(cases), 0)::BIGINT AS avg_cases,
    coalesce(floor((sum(cases) FILTER (value IS NULL))::DOUBLE / nullif(sum(cases), 0) * 100), 0)::BIGINT || ' %'
        AS null_text
FROM catalogue GROUP BY ALL
"""

SCATTER_POINTS = f"""
WITH {_FEATURE_VALUES}
SELECT value, cases AS x, deaths AS y FROM by_patient WHERE feature = 'occurcountry' AND value IS NOT NULL
"""

PIE_SHARES = f"""
WITH {_FEATURE_VALUES}
SELECT include_nulls, value, cases, cases / nullif(sum(cases) OVER (PARTITION BY include_nulls), 0) AS share
FROM (SELECT *, unnest([false, true]) AS include_nulls FROM by_patient WHERE feature = 'occurcountry')
WHERE include_nulls OR value IS NOT NULL
"""

PRUNED_PATIENTS = f"WITH {_FEATURE_VALUES} FROM pruned"

COHORT_BREAKDOWN = f"""
WITH {_FEATURE_VALUES},
cohort AS (
    FROM cases
    WHERE safetyreportid IN (SELECT safetyreportid FROM patients WHERE patientsex = '2' AND serious = '1')
        AND safetyreportid IN (
            SELECT safetyreportid FROM drugs WHERE drugcharacterization = '1' AND drugadministrationroute = 'ORAL'))
SELECT *, counted.cases / (SELECT count(*) FROM cohort) AS cohort_share
FROM (SELECT feature, value, {DISTINCT_COUNTS} FROM reaction_values JOIN cohort USING (safetyreportid) GROUP BY ALL)
    AS counted
"""

TOP_VALUES = f"""
WITH {_FEATURE_VALUES},
placed AS (
    SELECT *, least(row_number() OVER (PARTITION BY feature ORDER BY cases DESC, value), 11)::INTEGER AS place
    FROM by_drug WHERE value IS NOT NULL)
SELECT feature, place, min(value) FILTER (place <= 10) AS value, sum(cases)::BIGINT AS cases, count(*) AS n_values
FROM placed GROUP BY feature, place
"""

SCATTER_TRENDS = f"""
WITH {_FEATURE_VALUES}
SELECT feature, count(*) AS n_points,
    CASE WHEN min(cases) < max(cases) THEN regr_slope(deaths, cases) END AS slope,
    CASE WHEN min(cases) < max(cases) THEN regr_intercept(deaths, cases) END AS intercept,
    CASE WHEN min(cases) < max(cases) AND min(deaths) < max(deaths) THEN corr(deaths, cases) END AS correlation
FROM by_drug WHERE value IS NOT NULL GROUP BY feature
"""

SCATTER_OUTLIERS = f"""
WITH {_FEATURE_VALUES},
rated AS (SELECT *, (SELECT avg(died::INTEGER) FROM cases) AS p FROM by_drug)
SELECT feature, value, cases, deaths, cases * p AS expected, (deaths - expected) / sqrt(expected * (1 - p)) AS z
FROM rated WHERE value IS NOT NULL AND cases >= 10 AND p > 0 AND p < 1 AND abs(z) >= 3
"""

FEATURE_INFORMATION = f"""
WITH {CASES},
of_patients AS (SELECT safetyreportid, occurcountry, patientsex, patientonsetage, patientweight FROM patients),
of_drugs AS (
    SELECT safetyreportid, medicinalproduct, activesubstancename, drugindication, drugadministrationroute,
        drugdosageform
    FROM drugs),
observations AS ({unpivot_sql("of_patients", "safetyreportid")} UNION {unpivot_sql("of_drugs", "safetyreportid")}),
cells AS (
    SELECT feature, value, died, count(*) AS n, sum(n) OVER (PARTITION BY feature) AS total,
        sum(n) OVER (PARTITION BY feature, value) AS with_value,
        sum(n) OVER (PARTITION BY feature, died) AS with_outcome
    FROM observations JOIN cases USING (safetyreportid) GROUP BY feature, value, died)
SELECT feature, sum(n)::BIGINT AS n_observations, count(DISTINCT [value]) AS n_values,
    sum(n / total * log2(n * total / (with_value * with_outcome))) AS bits
FROM cells GROUP BY feature
"""

ALL_ELEMENTS_BREAKDOWN = f"""
WITH {CASES},
lists AS (
    SELECT safetyreportid, brand_name, generic_name, manufacturer_name, nui, pharm_class_cs, pharm_class_epc,
        pharm_class_moa, product_type, route, rxcui, substance_name, unii
    FROM drugs),
elements AS (SELECT safetyreportid, feature, unnest(value) AS value FROM {unpivot_sql("lists", "safetyreportid")})
SELECT feature, value, {DISTINCT_COUNTS}
FROM elements JOIN cases USING (safetyreportid) WHERE value IS NOT NULL GROUP BY ALL
"""

FEATURE_REDUNDANCY = f"""
WITH {_FEATURE_VALUES},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS entry, * EXCLUDE (safetyreportid) FROM drug_features),
known AS (FROM {unpivot_sql("numbered", "entry")} WHERE value IS NOT NULL),
together AS (
    SELECT a.feature, b.feature AS other, a.value, b.value AS other_value, count(*) AS n
    FROM known a JOIN known b ON a.entry = b.entry AND a.feature != b.feature GROUP BY ALL),
blind AS (
    SELECT feature, other, sum(n)::BIGINT AS n_rows, max(n)::BIGINT AS n_base
    FROM (SELECT feature, other, other_value, sum(n) AS n FROM together GROUP BY ALL) GROUP BY ALL),
informed AS (
    SELECT feature, other, sum(n)::BIGINT AS n_matched
    FROM (SELECT feature, other, value, max(n) AS n FROM together GROUP BY ALL) GROUP BY ALL)
SELECT *, (n_matched - n_base) / nullif(n_rows - n_base, 0) AS explained FROM blind JOIN informed USING (feature, other)
"""
