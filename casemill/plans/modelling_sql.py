"""DuckDB SQL for cross-checking the modelling queries that do not require a fitted model."""

from casemill.plans.archive_sql import AGE_YEARS, CASES, WEIGHT_KG

CASE_FEATURES = f"""
WITH {CASES},
bodies AS (
    SELECT safetyreportid, max({AGE_YEARS}) AS age_years, max({WEIGHT_KG}) AS weight_kg,
        list(DISTINCT patientsex) FILTER (patientsex IN ('1', '2')) AS sexes
    FROM patients GROUP BY safetyreportid),
taken AS (
    SELECT safetyreportid, list_sort(list_distinct(list(activesubstancename))) AS substances,
        list_sort(list(DISTINCT drugindication) FILTER (drugindication NOT LIKE '%UNK%')) AS indications
    FROM drugs GROUP BY safetyreportid)
SELECT safetyreportid, died, age_years, weight_kg, CASE WHEN len(sexes) = 1 THEN sexes[1] END AS patientsex,
    coalesce(substances, []) AS substances, coalesce(indications, []) AS indications
FROM cases JOIN bodies USING (safetyreportid) LEFT JOIN taken USING (safetyreportid)
"""

PRIOR_DEATH_RATES = f"""
WITH {CASES}
SELECT safetyreportid, activesubstancename, received, count(*) OVER earlier AS prior_cases,
    count(*) FILTER (died) OVER earlier AS prior_deaths, prior_deaths / nullif(prior_cases, 0) AS prior_rate
FROM exposures WHERE received IS NOT NULL
WINDOW earlier AS (
    PARTITION BY activesubstancename ORDER BY received RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""
