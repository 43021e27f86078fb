"""DuckDB reference SQL for the data quality queries."""

from casemill.plans.archive_sql import (
    AGE_YEARS,
    CASES,
    DISTINCT_COUNTS,
    LIST_COLUMNS,
    as_date,
    violates_limits,
    unpivot_sql,
)

_CHILDREN = """
children AS (
    SELECT 'drugs' AS table_name, safetyreportid, brand_name[1] AS name, medicinalproduct AS detail,
        to_json(drugs) AS whole
    FROM drugs WHERE safetyreportid IS NOT NULL
    UNION ALL SELECT 'reactions', safetyreportid, reactionmeddrapt, reactionoutcome, to_json(reactions)
    FROM reactions WHERE safetyreportid IS NOT NULL)
"""

UNIQUE_CHILD_KEYS = f"""
WITH {_CHILDREN},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, safetyreportid ORDER BY name NULLS FIRST, detail NULLS FIRST)::INTEGER AS "index"
    FROM children)
SELECT table_name, safetyreportid || '-' || "index" AS child_key, safetyreportid, "index", name, detail FROM numbered
"""

KEY_COLLISIONS = f"""
WITH {_CHILDREN},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY table_name, safetyreportid ORDER BY name NULLS FIRST) AS "index" FROM children)
SELECT table_name, safetyreportid || '-' || "index" AS child_key, name, count(*) AS n_rows,
    count(DISTINCT whole) AS n_different
FROM ranked GROUP BY ALL HAVING count(*) > 1
"""

FIRST_ELEMENT_LOSS = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS column_name, count(*) FILTER (coalesce(len({name}), 0) = 0) AS n_missing,
    count(*) FILTER (len({name}) > 1) AS n_multiple,
    count(*) FILTER (len([e FOR e IN {name} IF e IS NOT NULL AND e IS DISTINCT FROM {name}[1]]) > 0) AS n_rows_losing,
    (SELECT count(DISTINCT e) FROM (SELECT unnest({name}) AS e FROM drugs)) AS n_values,
    (SELECT count(e) FROM (SELECT unnest({name}) AS e FROM drugs EXCEPT SELECT {name}[1] FROM drugs))
        AS n_values_never_first
FROM drugs""" for name in LIST_COLUMNS)

DATE_AUDIT = f"""
WITH dates(column_name, format_code, text) AS (
    SELECT 'receivedate', receivedateformat, receivedate FROM patients
    UNION ALL SELECT 'receiptdate', receiptdateformat, receiptdate FROM patients
    UNION ALL SELECT 'transmissiondate', transmissiondateformat, transmissiondate FROM patients
    UNION ALL SELECT 'drugstartdate', drugstartdateformat, drugstartdate FROM drugs
    UNION ALL SELECT 'drugenddate', drugenddateformat, drugenddate FROM drugs)
SELECT column_name, format_code,
    CASE WHEN text IS NULL THEN 'missing' WHEN parsed IS NOT NULL AND length(text) = 8 THEN 'day'
        WHEN parsed IS NOT NULL THEN 'month' WHEN regexp_full_match(text, '[0-9]{{4}}') THEN 'year'
        ELSE 'invalid' END AS kind,
    count(*) AS n_rows, min(parsed) AS earliest, max(parsed) AS latest
FROM (SELECT *, {as_date("text")} AS parsed FROM dates) GROUP BY ALL
"""

UNKNOWN_MARKER_AUDIT = """
SELECT drugindication, drugindication LIKE '%UNK%' AS blanked, count(*) AS n_rows,
    count(DISTINCT safetyreportid) AS n_cases
FROM drugs WHERE regexp_matches(drugindication, '[uU][nN][kK]') GROUP BY ALL
"""

BAD_CASE_REASONS = f"""
SELECT safetyreportid, count(*) AS n_entries, count(*) FILTER ({violates_limits()}) AS n_offending,
    coalesce(bool_or(len(product_type) >= 5), false) AS by_product_type,
    coalesce(bool_or(len(manufacturer_name) >= 5), false) AS by_manufacturer,
    coalesce(bool_or(len(route) >= 2), false) AS by_route,
    list_sort(list_distinct(list(medicinalproduct) FILTER ({violates_limits()}))) AS products
FROM drugs WHERE safetyreportid IS NOT NULL GROUP BY safetyreportid HAVING n_offending > 0
"""

THRESHOLD_SENSITIVITY = f"""
WITH {CASES},
limits AS (
    SELECT *, unnest(range(2, 5))::INTEGER AS route_limit
    FROM (SELECT *, unnest(range(2, 8))::INTEGER AS manufacturer_limit
        FROM (SELECT unnest(range(2, 8))::INTEGER AS type_limit))),
lengths AS (
    SELECT DISTINCT safetyreportid, died, len(product_type) AS types, len(manufacturer_name) AS makers,
        len(route) AS routes
    FROM drugs JOIN all_cases USING (safetyreportid))
SELECT type_limit, manufacturer_limit, route_limit, count(DISTINCT safetyreportid) AS bad_cases,
    count(DISTINCT safetyreportid) FILTER (died) AS bad_deaths,
    bad_cases / (SELECT nullif(count(*), 0) FROM all_cases) AS bad_share
FROM limits LEFT JOIN lengths ON types >= type_limit OR makers >= manufacturer_limit OR routes >= route_limit
GROUP BY type_limit, manufacturer_limit, route_limit
"""

EXCLUSION_BIAS = f"""
WITH {CASES},
counted AS (
    SELECT activesubstancename, {DISTINCT_COUNTS}, count(DISTINCT safetyreportid) FILTER (kept) AS kept_cases,
        count(DISTINCT safetyreportid) FILTER (kept AND died) AS kept_deaths
    FROM drugs JOIN (SELECT *, safetyreportid NOT IN (FROM bad) AS kept FROM all_cases) USING (safetyreportid)
    WHERE activesubstancename IS NOT NULL GROUP BY ALL)
SELECT *, deaths / cases AS death_rate, kept_deaths / nullif(kept_cases, 0) AS kept_death_rate FROM counted
"""

ROUTE_CONFLICTS = """
WITH routes AS (
    SELECT safetyreportid, medicinalproduct, list_sort(list_distinct(list(drugadministrationroute))) AS reported_routes,
        list_sort(list_distinct(flatten(list(route)))) AS listed_routes
    FROM drugs WHERE safetyreportid IS NOT NULL AND medicinalproduct IS NOT NULL GROUP BY ALL)
SELECT *, len(reported_routes) > 1 AS several,
    len(listed_routes) > 0 AND NOT list_has_all(listed_routes, reported_routes) AS unlisted
FROM routes WHERE several OR unlisted
"""

CROSS_FIELD_CONTRADICTIONS = f"""
WITH {CASES},
broken(safetyreportid, rule) AS (
    SELECT safetyreportid, 'receipt_before_receive' FROM patients
    WHERE length(receiptdate) = 8 AND length(receivedate) = 8 AND {as_date("receiptdate")} < {as_date("receivedate")}
    UNION ALL SELECT safetyreportid, 'end_before_start' FROM drugs
    WHERE length(drugenddate) = 8 AND length(drugstartdate) = 8
        AND {as_date("drugenddate")} < {as_date("drugstartdate")}
    UNION ALL SELECT safetyreportid, 'death_not_serious' FROM patients WHERE seriousnessdeath = '1' AND serious = '2'
    UNION ALL SELECT safetyreportid, 'fatal_without_death' FROM reactions JOIN all_cases USING (safetyreportid)
    WHERE reactionoutcome = '5' AND NOT died)
SELECT safetyreportid, rule, count(*) AS n_rows FROM broken SEMI JOIN all_cases USING (safetyreportid) GROUP BY ALL
"""

VERSION_CONFLICTS = f"""
SELECT safetyreportid, feature AS column_name, count(DISTINCT value) AS n_values, min(value) AS lowest,
    max(value) AS highest
FROM {unpivot_sql("patients", "safetyreportid, safetyreportversion")}
WHERE safetyreportid IS NOT NULL GROUP BY ALL HAVING n_values > 1
"""

INTEGRITY_AUDIT = """
WITH counted AS (
    SELECT safetyreportid, count(*) FILTER (source = 'p') AS n_patients, count(*) FILTER (source = 'd') AS n_drugs,
        count(*) FILTER (source = 'r') AS n_reactions
    FROM (SELECT safetyreportid, 'p' AS source FROM patients
        UNION ALL SELECT safetyreportid, 'd' FROM drugs UNION ALL SELECT safetyreportid, 'r' FROM reactions)
    GROUP BY ALL)
SELECT safetyreportid,
    CASE WHEN safetyreportid IS NULL THEN 'missing_id' WHEN n_patients = 0 THEN 'orphan'
        WHEN n_drugs + n_reactions = 0 THEN 'no_entries' WHEN n_drugs = 0 THEN 'no_drugs'
        ELSE 'no_reactions' END AS problem,
    n_patients, n_drugs, n_reactions
FROM counted WHERE safetyreportid IS NULL OR least(n_patients, n_drugs, n_reactions) = 0
"""

REMOVE_REPEATED_ROWS = "\nUNION ALL\n".join(
    f"""
SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_before, count(*) AS rows_after,
    coalesce(max(copies), 0) AS max_copies
FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)"""
    for table in ("patients", "drugs", "reactions")
)

COMPLETENESS_BY_YEAR = f"""
WITH {CASES},
drug_texts AS (SELECT * REPLACE ({", ".join(f"repeat('x', len({c})) AS {c}" for c in LIST_COLUMNS)}) FROM drugs),
cells AS (
    SELECT 'patients' AS table_name, * FROM {unpivot_sql("patients", "safetyreportid")}
    UNION ALL SELECT 'drugs', * FROM {unpivot_sql("drug_texts", "safetyreportid")})
SELECT table_name, feature AS column_name, year(received)::INTEGER AS received_year, count(*) AS n_rows,
    count(*) FILTER (coalesce(value, '') = '') AS n_missing, avg((coalesce(value, '') = '')::INTEGER) AS missing_share
FROM cells LEFT JOIN all_cases USING (safetyreportid) GROUP BY ALL
"""

SENDER_SCORECARD = f"""
WITH {CASES},
reports AS (
    SELECT *, {AGE_YEARS} AS age, CASE WHEN length(transmissiondate) = 8 AND length(receiptdate) = 8
        THEN {as_date("transmissiondate")} - {as_date("receiptdate")} END AS days
    FROM patients)
SELECT senderorganization, count(*) AS n_reports, count(DISTINCT safetyreportid) AS n_cases,
    count(DISTINCT safetyreportid) FILTER (safetyreportid IN (FROM bad)) AS n_bad_cases,
    avg((age IS NULL)::INTEGER) AS no_age_share,
    avg(coalesce(patientsex NOT IN ('1', '2'), true)::INTEGER) AS no_sex_share,
    avg(days) FILTER (days >= 0) AS mean_days_to_send
FROM reports GROUP BY senderorganization
"""
