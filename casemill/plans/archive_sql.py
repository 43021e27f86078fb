"""Shared DuckDB common table expressions (CTEs) for the cross-check queries.

Business rules are restated in SQL rather than imported, so the queries validate the Spark code independently.
"""


def as_date(expr: str) -> str:
    """Return SQL that parses a yyyyMMdd or yyyyMM string as a date, or null if invalid."""
    return f"""CASE WHEN {expr} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN try_strptime({expr}, '%Y%m%d')::DATE
        WHEN regexp_full_match({expr}, '[0-9]{{6}}') THEN try_strptime({expr} || '01', '%Y%m%d')::DATE END"""


def as_decimal(expr: str) -> str:
    """Return SQL that parses an unsigned decimal string as a double, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+([.][0-9]+)?') THEN try_cast({expr} AS DOUBLE) END"


def violates_limits(prefix: str = "") -> str:
    """Return a SQL predicate for whether any product list qualified by `prefix` reaches its bad-case limit."""
    return f"""coalesce(len({prefix}product_type) >= 5 OR len({prefix}manufacturer_name) >= 5
        OR len({prefix}route) >= 2, false)"""


def unpivot_sql(table: str, id_columns: str) -> str:
    """Return SQL that unpivots a table into `feature` and `value` rows, retaining `id_columns`."""
    return f"(FROM {table} UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE ({id_columns})))))"


DIED = "coalesce(seriousnessdeath = '1', false)"

VERSION = "CASE WHEN regexp_full_match(safetyreportversion, '[0-9]{1,9}') THEN safetyreportversion::INTEGER ELSE 0 END"

_RAW_AGE_YEARS = f"""{as_decimal("patientonsetage")} * CASE patientonsetageunit WHEN '800' THEN 10 ELSE 1 END
    / CASE patientonsetageunit WHEN '800' THEN 1 WHEN '801' THEN 1 WHEN '802' THEN 12 WHEN '803' THEN 52
        WHEN '804' THEN 365 WHEN '805' THEN 8760 END"""
AGE_YEARS = f"CASE WHEN {_RAW_AGE_YEARS} <= 120 THEN {_RAW_AGE_YEARS} END"

_RAW_WEIGHT_KG = as_decimal("patientweight")
WEIGHT_KG = f"CASE WHEN {_RAW_WEIGHT_KG} > 0 AND {_RAW_WEIGHT_KG} <= 500 THEN {_RAW_WEIGHT_KG} END"

LIST_COLUMNS = """application_number brand_name generic_name manufacturer_name nui package_ndc pharm_class_cs
    pharm_class_epc pharm_class_moa product_ndc product_type route rxcui spl_id spl_set_id substance_name
    unii""".split()

CASES = f"""
bad AS (SELECT DISTINCT safetyreportid FROM drugs WHERE safetyreportid IS NOT NULL AND {violates_limits()}),
all_cases AS (
    SELECT safetyreportid, bool_or({DIED}) AS died, min({as_date("receivedate")}) AS received
    FROM patients WHERE safetyreportid IS NOT NULL GROUP BY safetyreportid),
cases AS (FROM all_cases ANTI JOIN bad USING (safetyreportid)),
exposures AS (
    SELECT DISTINCT cases.*, activesubstancename FROM cases JOIN drugs USING (safetyreportid)
    WHERE activesubstancename IS NOT NULL)
"""

DISTINCT_COUNTS = "count(DISTINCT safetyreportid) AS cases, count(DISTINCT safetyreportid) FILTER (died) AS deaths"

DELIVERIES = f"""
deliveries AS (
    SELECT *, {VERSION} AS version, {DIED} AS died,
        coalesce(len(patient.drug), 0) AS n_drugs, coalesce(len(patient.reaction), 0) AS n_reactions,
        coalesce(list_bool_or([{violates_limits("entry.product.")} FOR entry IN patient.drug]), false) AS is_bad
    FROM case_reports),
delivered_drugs AS (
    SELECT delivery_id, safetyreportid, generate_subscripts(patient.drug, 1) AS position, unnest(patient.drug) AS drug
    FROM case_reports),
delivered_reactions AS (SELECT delivery_id, safetyreportid, unnest(patient.reaction) AS reaction FROM case_reports)
"""

NEWEST_FIRST = "version DESC, delivered_at DESC, delivery_id DESC"

IS_READABLE = "coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.results') = 'ARRAY' END, false)"

_LATEST_PER_PATH = "QUALIFY row_number() OVER (PARTITION BY path ORDER BY delivered_at DESC, file_id DESC) = 1"


def _file_contents_sql(filter_clause: str) -> str:
    return f"""
readable AS MATERIALIZED (FROM report_files WHERE {IS_READABLE}),
files AS (SELECT * EXCLUDE (body), json_extract(body, '$.results[*]') AS results FROM readable {filter_clause}),
reports AS (
    SELECT *, report ->> '$.safetyreportid' AS safetyreportid
    FROM (SELECT file_id, file_year, file_quarter, generate_subscripts(results, 1) AS position,
        unnest(results) AS report FROM files)),
file_drugs AS (SELECT * EXCLUDE (report), unnest(json_extract(report, '$.patient.drug[*]')) AS drug FROM reports),
file_reactions AS (
    SELECT * EXCLUDE (report), unnest(json_extract(report, '$.patient.reaction[*]')) AS reaction FROM reports),
file_bad_cases AS (
    FROM file_drugs WHERE json_array_length(drug, '$.product.product_type') >= 5
        OR json_array_length(drug, '$.product.manufacturer_name') >= 5
        OR json_array_length(drug, '$.product.route') >= 2),
stored AS (
    SELECT 'patients' AS table_name, * FROM reports
    UNION ALL BY NAME SELECT 'drugs' AS table_name, * FROM file_drugs
    UNION ALL BY NAME SELECT 'reactions' AS table_name, * FROM file_reactions
    UNION ALL BY NAME SELECT 'bad_cases' AS table_name, * FROM file_bad_cases)
"""


ALL_FILES = _file_contents_sql("")
CURRENT_FILES = _file_contents_sql(_LATEST_PER_PATH)
LOADED_FILES = _file_contents_sql(
    f"WHERE file_year BETWEEN 2004 AND 2020 {_LATEST_PER_PATH}"
)

TABLE_COUNTS = """count(*) FILTER (table_name = 'patients') AS n_patients,
    count(*) FILTER (table_name = 'drugs') AS n_drugs,
    count(*) FILTER (table_name = 'reactions') AS n_reactions,
    count(*) FILTER (table_name = 'bad_cases') AS n_bad_cases"""
