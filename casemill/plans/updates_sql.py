"""DuckDB reference SQL for the follow-up report queries."""

from casemill.plans.archive_sql import (
    DELIVERIES,
    DIED,
    DISTINCT_COUNTS,
    NEWEST_FIRST,
    VERSION,
    as_date,
    violates_limits,
)

_UPSERT_CTES = f"""{DELIVERIES},
newest AS (
    FROM deliveries WHERE safetyreportid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY safetyreportid ORDER BY {NEWEST_FIRST}) = 1),
archived AS (
    SELECT safetyreportid, max({VERSION}) AS version, count(*) AS n_patients, bool_or({DIED}) AS died
    FROM patients WHERE safetyreportid IS NOT NULL GROUP BY ALL),
replacing AS (
    FROM newest ANTI JOIN archived
    ON archived.safetyreportid = newest.safetyreportid AND archived.version > newest.version)
"""

LATEST_CASE_VERSIONS = f"""
SELECT *, count(*) OVER (PARTITION BY safetyreportid) AS n_rows
FROM (SELECT safetyreportid, {VERSION} AS version, {as_date("receiptdate")} AS receiptdate, occurcountry, {DIED} AS died
    FROM patients WHERE safetyreportid IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY safetyreportid
    ORDER BY version DESC, receiptdate DESC NULLS LAST, died DESC, occurcountry NULLS LAST) = 1
"""

UPSERT_CASES = f"""
WITH {_UPSERT_CTES}
SELECT safetyreportid, version, delivery_id, 1::BIGINT AS n_patients, n_drugs, n_reactions, died FROM replacing
UNION ALL
SELECT safetyreportid, version, NULL, n_patients,
    (SELECT count(*) FROM drugs WHERE safetyreportid = archived.safetyreportid),
    (SELECT count(*) FROM reactions WHERE safetyreportid = archived.safetyreportid), died
FROM archived ANTI JOIN replacing USING (safetyreportid)
"""

UPSERT_DRUG_KEYS = f"""
WITH {_UPSERT_CTES},
merged AS (
    SELECT safetyreportid, medicinalproduct, brand_name[1] AS brand_name, {violates_limits()} AS offends
    FROM drugs ANTI JOIN replacing USING (safetyreportid) WHERE safetyreportid IS NOT NULL
    UNION ALL SELECT safetyreportid, drug.medicinalproduct, drug.product.brand_name[1], {violates_limits("drug.product.")}
    FROM delivered_drugs SEMI JOIN replacing USING (delivery_id))
SELECT safetyreportid, medicinalproduct, brand_name,
    rank() OVER (PARTITION BY safetyreportid ORDER BY brand_name NULLS FIRST)::INTEGER AS "index",
    safetyreportid || '-' || "index" AS drug_key, bool_or(offends) OVER (PARTITION BY safetyreportid) AS bad_case
FROM merged
"""

INCREMENTAL_BREAKDOWN = f"""
WITH {DELIVERIES},
bad AS (SELECT safetyreportid FROM drugs WHERE {violates_limits()} UNION SELECT safetyreportid FROM deliveries WHERE is_bad),
outcomes AS (SELECT safetyreportid, {DIED} AS died FROM patients UNION SELECT safetyreportid, died FROM deliveries),
terms AS (
    SELECT safetyreportid, reactionmeddrapt FROM reactions
    UNION SELECT safetyreportid, reaction.reactionmeddrapt FROM delivered_reactions)
SELECT reactionmeddrapt, {DISTINCT_COUNTS}
FROM terms JOIN outcomes USING (safetyreportid) ANTI JOIN bad USING (safetyreportid) GROUP BY ALL
"""

CASE_HISTORY = f"""
WITH {DELIVERIES},
effective AS (
    FROM deliveries WHERE safetyreportid IS NOT NULL
    QUALIFY version > coalesce(max(version) OVER (
        PARTITION BY safetyreportid ORDER BY delivered_at, delivery_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1))
SELECT safetyreportid, version, delivery_id, died, delivered_at AS valid_from,
    lead(delivered_at) OVER (PARTITION BY safetyreportid ORDER BY delivered_at, delivery_id) AS valid_to
FROM effective
"""

LATE_REPORT_RESTATEMENT = f"""
WITH quarters AS (
    SELECT safetyreportid, date_trunc('quarter', delivered_at)::DATE AS delivery_quarter,
        date_trunc('quarter', {as_date("receivedate")})::DATE AS received_quarter,
        safetyreportid IN (SELECT safetyreportid FROM patients) AS archived
    FROM case_reports)
SELECT delivery_quarter, received_quarter,
    (date_diff('month', received_quarter, delivery_quarter) // 3)::INTEGER AS quarters_late, count(*) AS n_reports,
    count(DISTINCT safetyreportid) AS n_cases, count(DISTINCT safetyreportid) FILTER (archived) AS n_archived_cases
FROM quarters GROUP BY ALL
"""

BREAKDOWN_AS_OF = f"""
WITH {DELIVERIES},
days AS (SELECT DISTINCT (date_trunc('quarter', delivered_at) + INTERVAL 3 MONTH)::DATE AS as_of FROM case_reports),
known AS (
    SELECT as_of, safetyreportid, occurcountry, died, is_bad FROM days JOIN deliveries ON delivered_at < as_of
    WHERE safetyreportid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, safetyreportid ORDER BY {NEWEST_FIRST}) = 1)
SELECT as_of, occurcountry, {DISTINCT_COUNTS} FROM known WHERE NOT is_bad GROUP BY ALL
"""

COMPACT_TABLES = f"""
WITH {DELIVERIES},
judged AS (
    SELECT safetyreportid, year({as_date("receivedate")})::INTEGER AS received_year,
        1::BIGINT AS patients, n_drugs AS drugs, n_reactions AS reactions,
        safetyreportid IS NULL OR row_number() OVER (PARTITION BY safetyreportid ORDER BY {NEWEST_FIRST}) = 1 AS stays
    FROM deliveries)
SELECT table_name, received_year, sum(n)::BIGINT AS rows_before, sum(if(stays, n, 0))::BIGINT AS rows_after,
    count(DISTINCT safetyreportid) FILTER (stays) AS n_cases
FROM judged UNPIVOT (n FOR table_name IN (patients, drugs, reactions)) WHERE n > 0 GROUP BY ALL
"""
