"""DuckDB SQL for cross-checking the queries on delivered files."""

from casemill.plans.archive_sql import ALL_FILES

FILE_VALIDATION = f"""
WITH {ALL_FILES},
checked AS (
    SELECT file_id, json_array_length(body, '$.results')::BIGINT AS n_reports,
        CASE WHEN json_type(body, '$.meta.results.total') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.meta.results.total' AS BIGINT) END AS n_declared,
        (SELECT count(*) FROM reports WHERE file_id = readable.file_id AND safetyreportid IS NULL) AS n_without_id,
        row_number() OVER (PARTITION BY path ORDER BY delivered_at DESC, file_id DESC) = 1 AS newest
    FROM readable)
SELECT file_id, path,
    CASE WHEN n_reports IS NULL THEN 'unreadable' WHEN n_declared <> n_reports THEN 'count_mismatch'
        WHEN n_reports = 0 THEN 'empty' ELSE 'ok' END AS status,
    n_reports, n_declared, n_without_id, coalesce(newest, false) AS is_current
FROM report_files LEFT JOIN checked USING (file_id)
"""

STAGE_REPORTS = f"""
WITH {ALL_FILES}
SELECT file_id, position::INTEGER AS position, file_year, file_quarter, safetyreportid,
    report ->> '$.safetyreportversion' AS safetyreportversion,
    coalesce(json_array_length(report, '$.patient.drug'), 0)::INTEGER AS n_drugs,
    coalesce(json_array_length(report, '$.patient.reaction'), 0)::INTEGER AS n_reactions
FROM reports
"""
