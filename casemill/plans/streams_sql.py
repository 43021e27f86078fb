"""DuckDB reference SQL for the final results of the streaming queries."""

from casemill.plans.archive_sql import (
    ALL_FILES,
    DELIVERIES,
    DIED,
    DISTINCT_COUNTS,
    NEWEST_FIRST,
    TABLE_COUNTS,
    VERSION,
    violates_limits,
)

STREAM_FILE_LOAD = (
    f"WITH {ALL_FILES} SELECT file_id, {TABLE_COUNTS} FROM stored GROUP BY ALL"
)

STREAM_BAD_CASE_ALERTS = f"""
WITH {DELIVERIES}
SELECT delivery_id, position::INTEGER AS position, safetyreportid, drug.medicinalproduct AS medicinalproduct,
    coalesce(len(drug.product.product_type), 0)::INTEGER AS n_types,
    coalesce(len(drug.product.manufacturer_name), 0)::INTEGER AS n_manufacturers,
    coalesce(len(drug.product.route), 0)::INTEGER AS n_routes
FROM delivered_drugs WHERE {violates_limits("drug.product.")}
"""

STREAM_CURRENT_CASES = f"""
WITH {DELIVERIES}
SELECT safetyreportid, delivery_id, version, occurcountry, died, n_drugs::INTEGER AS n_drugs,
    count(*) OVER (PARTITION BY safetyreportid) AS n_deliveries,
    bool_or(died) OVER (PARTITION BY safetyreportid) AS ever_died
FROM deliveries WHERE safetyreportid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY safetyreportid ORDER BY {NEWEST_FIRST}) = 1
"""

STREAM_BREAKDOWN = f"""
WITH {DELIVERIES},
sound AS (SELECT safetyreportid, bool_or(died) AS died FROM deliveries GROUP BY ALL HAVING NOT bool_or(is_bad))
SELECT drug.medicinalproduct AS medicinalproduct, {DISTINCT_COUNTS}
FROM delivered_drugs JOIN sound USING (safetyreportid) GROUP BY ALL
"""

STREAM_WEEKLY_INTAKE = f"""
WITH {DELIVERIES}
SELECT date_trunc('week', delivered_at)::DATE AS week_start, sender.senderorganization AS senderorganization,
    count(*) AS n_reports, count(*) FILTER (died) AS n_deaths, count(*) FILTER (is_bad) AS n_bad
FROM deliveries GROUP BY ALL
"""

STREAM_FOLLOWUP_MATCH = f"""
WITH {DELIVERIES},
archived AS (
    SELECT safetyreportid, max({VERSION}) AS stored_version, bool_or({DIED}) AS known_dead FROM patients GROUP BY ALL)
SELECT delivery_id, safetyreportid, version, stored_version,
    CASE WHEN safetyreportid IS NULL THEN 'no_id' WHEN stored_version IS NULL THEN 'new'
        WHEN version > stored_version THEN 'followup' WHEN version = stored_version THEN 'same'
        ELSE 'stale' END AS status,
    coalesce(died AND NOT known_dead, false) AS newly_fatal
FROM deliveries LEFT JOIN archived USING (safetyreportid)
"""
