"""DuckDB SQL for cross-checking the loading queries."""

from casemill.plans.archive_sql import (
    CURRENT_FILES,
    DELIVERIES,
    DIED,
    DISTINCT_COUNTS,
    LIST_COLUMNS,
    LOADED_FILES,
    TABLE_COUNTS,
    as_date,
    violates_limits,
    unpivot_sql,
)


def _json_fields_sql(json_column: str, paths: str) -> str:
    return ", ".join(
        f"{json_column} ->> '$.{path}' AS \"{path.rpartition('.')[2]}\""
        for path in paths.split()
    )


_PATIENT_PATHS = """safetyreportid safetyreportversion companynumb duplicate fulfillexpeditecriteria reporttype
    occurcountry receivedate receivedateformat receiptdate receiptdateformat transmissiondate transmissiondateformat
    serious seriousnessdeath seriousnesshospitalization primarysource.qualification primarysource.reportercountry
    sender.senderorganization"""

_DRUG_PATHS = """medicinalproduct drugcharacterization activesubstance.activesubstancename drugindication
    drugadministrationroute drugdosageform drugdosagetext drugstructuredosagenumb drugstructuredosageunit
    drugstartdate drugstartdateformat drugenddate drugenddateformat actiondrug"""

_BODY_PATHS = """patient.patientonsetage patient.patientonsetageunit patient.patientsex patient.patientweight
    patient.summary.narrativeincludeclinical"""

FULL_LOAD = f"""
WITH {LOADED_FILES}
SELECT table_name, file_year, count(*) AS n_rows, count(DISTINCT safetyreportid) AS n_cases FROM stored GROUP BY ALL
"""

LOAD_PATIENTS = f"""
WITH {LOADED_FILES},
raw AS (
    SELECT file_year, {_json_fields_sql("report", _PATIENT_PATHS)}, {_json_fields_sql("cited", "duplicatesource duplicatenumb")},
        {_json_fields_sql("report", _BODY_PATHS)}
    FROM (SELECT *, coalesce(report -> '$.reportduplicate[0]', report -> '$.reportduplicate') AS cited FROM reports))
SELECT * REPLACE (
    {as_date("receivedate")} AS receivedate,
    {as_date("receiptdate")} AS receiptdate,
    {as_date("transmissiondate")} AS transmissiondate)
FROM raw
"""

LOAD_DRUGS = f"""
WITH {LOADED_FILES},
raw AS (
    SELECT file_year, safetyreportid, {_json_fields_sql("drug", _DRUG_PATHS)},
        {", ".join(f"drug ->> '$.product.{name}[0]' AS {name}" for name in LIST_COLUMNS)}
    FROM file_drugs)
SELECT * REPLACE (CASE WHEN drugindication NOT LIKE '%UNK%' THEN drugindication END AS drugindication),
    rank() OVER (PARTITION BY file_year, safetyreportid ORDER BY brand_name NULLS FIRST)::INTEGER AS "index",
    safetyreportid || '-' || "index" AS drug_key
FROM raw
"""

LOAD_REACTIONS = f"""
WITH {LOADED_FILES},
raw AS (
    SELECT file_year, safetyreportid, {_json_fields_sql("reaction", "reactionmeddrapt reactionmeddraversionpt reactionoutcome")}
    FROM file_reactions)
SELECT *,
    rank() OVER (PARTITION BY file_year, safetyreportid ORDER BY reactionmeddrapt NULLS FIRST)::INTEGER AS "index",
    safetyreportid || '-' || "index" AS reaction_key
FROM raw
"""

LOAD_BAD_CASES = (
    f"WITH {LOADED_FILES} SELECT file_year, safetyreportid FROM file_bad_cases"
)

LOAD_RESTART = (
    f"WITH {LOADED_FILES} SELECT file_year, {TABLE_COUNTS} FROM stored GROUP BY ALL"
)

QUARTERLY_REFRESH = f"""
WITH {CURRENT_FILES}
SELECT file_year, file_quarter, {TABLE_COUNTS}, count(*) FILTER ((report ->> '$.seriousnessdeath') = '1') AS n_deaths
FROM stored GROUP BY ALL
"""

DATABASE_PUBLISH = f"""
WITH {DELIVERIES},
published AS (
    SELECT 'patients' AS source, safetyreportid FROM patients
    UNION ALL SELECT 'patients', safetyreportid FROM case_reports
    UNION ALL SELECT 'drugs', safetyreportid FROM drugs
    UNION ALL SELECT 'drugs', safetyreportid FROM delivered_drugs
    UNION ALL SELECT 'reactions', safetyreportid FROM reactions
    UNION ALL SELECT 'reactions', safetyreportid FROM delivered_reactions
    UNION ALL SELECT 'badCases', safetyreportid FROM drugs WHERE {violates_limits()}
    UNION ALL SELECT 'badCases', safetyreportid FROM delivered_drugs WHERE {violates_limits("drug.product.")})
SELECT table_name, count(source) AS n_rows, count(DISTINCT safetyreportid) AS n_cases
FROM (SELECT unnest(['patients', 'drugs', 'reactions', 'badCases']) AS table_name)
LEFT JOIN published ON source = table_name
GROUP BY ALL
"""

DATABASE_REFRESH = f"""
WITH {CURRENT_FILES},
cleaned AS (
    SELECT table_name, file_year, safetyreportid,
        coalesce(drug ->> '$.product.brand_name[0]', reaction ->> '$.reactionmeddrapt') AS name,
        CASE table_name WHEN 'patients' THEN {as_date("(report ->> '$.receivedate')")} IS NULL
            WHEN 'drugs' THEN coalesce((drug ->> '$.drugindication') LIKE '%UNK%', true) END AS is_blank
    FROM stored)
SELECT replace(table_name, 'bad_cases', 'badCases') AS table_name, file_year, count(*) AS n_rows,
    count(DISTINCT safetyreportid) AS n_cases,
    CASE WHEN cleaned.table_name IN ('drugs', 'reactions')
        THEN count(DISTINCT [safetyreportid, name]) FILTER (safetyreportid IS NOT NULL) END AS n_keys,
    sum(is_blank::INTEGER)::BIGINT AS n_blank
FROM cleaned GROUP BY cleaned.table_name, file_year
"""

FILES_TO_BREAKDOWN = f"""
WITH {LOADED_FILES}
SELECT report ->> '$.occurcountry' AS occurcountry, count(DISTINCT safetyreportid) AS cases,
    count(DISTINCT safetyreportid) FILTER ((report ->> '$.seriousnessdeath') = '1') AS deaths
FROM reports ANTI JOIN file_bad_cases USING (safetyreportid)
WHERE occurcountry IS NOT NULL GROUP BY ALL
"""

FILES_TO_FLAG_COUNTS = f"""
WITH kept AS (FROM ({LOAD_PATIENTS}) ANTI JOIN ({LOAD_BAD_CASES}) USING (safetyreportid)),
of_patients AS (
    SELECT COLUMNS(*)::VARCHAR, {DIED} AS died
    FROM (SELECT safetyreportid, occurcountry, receivedate, receiptdate, transmissiondate, serious, seriousnessdeath,
        seriousnesshospitalization, qualification, reportercountry, senderorganization, patientonsetage, patientsex,
        patientweight FROM kept)),
of_drugs AS (
    SELECT * EXCLUDE (file_year, "index", drug_key, spl_id, spl_set_id, drugstartdate, drugstartdateformat,
        application_number, package_ndc, product_ndc)
    FROM ({LOAD_DRUGS})),
of_reactions AS (SELECT * EXCLUDE (file_year, "index", reaction_key) FROM ({LOAD_REACTIONS})),
of_entries AS (
    SELECT 'drugs' AS table_name, * FROM {unpivot_sql("of_drugs", "safetyreportid")}
    UNION ALL SELECT 'reactions', * FROM {unpivot_sql("of_reactions", "safetyreportid")})
SELECT 'patients' AS table_name, feature, value, {DISTINCT_COUNTS}
FROM {unpivot_sql("of_patients", "safetyreportid, died")} GROUP BY ALL
UNION ALL
SELECT table_name, feature, value, count(DISTINCT safetyreportid), count(seriousnessdeath)
FROM of_entries JOIN kept USING (safetyreportid) GROUP BY ALL
"""
