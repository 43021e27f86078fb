"""Brute-force DuckDB SQL reference implementations of the feature engineering queries."""

from casemill.plans.archive_sql import (
    AGE_YEARS,
    CASES,
    DISTINCT_COUNTS,
    as_date,
    as_decimal,
    unpivot_sql,
)

COUNTRY_YEAR_TOTALS = f"""
WITH {CASES},
described AS (SELECT *, year({as_date("receivedate")})::INTEGER AS received_year FROM patients)
SELECT grouping(occurcountry, patientsex, received_year)::INTEGER AS level, occurcountry, patientsex, received_year,
    {DISTINCT_COUNTS}
FROM described JOIN cases USING (safetyreportid)
GROUP BY CUBE (occurcountry, patientsex, received_year) HAVING count(*) > 0
"""

AGE_SEX_BREAKDOWN = f"""
WITH {CASES},
counted AS (
    SELECT (floor({AGE_YEARS} / 10) * 10)::INTEGER AS age_band, patientsex, {DISTINCT_COUNTS}
    FROM patients JOIN cases USING (safetyreportid) GROUP BY ALL)
SELECT *, deaths / cases AS death_rate FROM counted
"""

SUBSTANCE_QUARTER_TREND = f"""
WITH {CASES},
dated AS (SELECT *, date_trunc('quarter', received)::DATE AS quarter_start FROM exposures WHERE received IS NOT NULL),
calendar AS (
    SELECT activesubstancename,
        unnest(generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM dated GROUP BY activesubstancename),
counted AS (
    SELECT activesubstancename, quarter_start, {DISTINCT_COUNTS}
    FROM calendar LEFT JOIN dated USING (activesubstancename, quarter_start) GROUP BY ALL)
SELECT *, sum(cases) OVER so_far::BIGINT AS running_cases,
    sum(deaths) OVER last_year / nullif(sum(cases) OVER last_year, 0) AS year_death_rate
FROM counted
WINDOW so_far AS (PARTITION BY activesubstancename ORDER BY quarter_start),
    last_year AS (PARTITION BY activesubstancename ORDER BY quarter_start ROWS 3 PRECEDING)
"""

REPORTING_SPIKES = f"""
WITH {CASES},
totals AS (
    SELECT date_trunc('quarter', received)::DATE AS quarter_start, count(*) AS total
    FROM cases WHERE received IS NOT NULL GROUP BY ALL),
counted AS (
    SELECT activesubstancename, date_trunc('quarter', received)::DATE AS quarter_start, {DISTINCT_COUNTS}
    FROM exposures WHERE received IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT this.*, total,
        (SELECT sum(total) FROM totals past
         WHERE date_diff('month', past.quarter_start, this.quarter_start) BETWEEN 3 AND 12) AS total_before,
        coalesce((SELECT sum(cases) FROM counted past WHERE past.activesubstancename = this.activesubstancename
            AND date_diff('month', past.quarter_start, this.quarter_start) BETWEEN 3 AND 12), 1) AS cases_before
    FROM counted this JOIN totals USING (quarter_start))
SELECT activesubstancename, quarter_start, cases, deaths, cases_before * total / total_before AS expected
FROM compared WHERE cases >= 5 AND cases * total_before >= 3 * cases_before * total
"""

CONCURRENT_DRUG_BREAKDOWN = f"""
WITH {CASES},
courses AS (
    SELECT DISTINCT safetyreportid, activesubstancename,
        {as_date("drugstartdate")} AS first_day, {as_date("drugenddate")} AS last_day
    FROM drugs WHERE activesubstancename IS NOT NULL AND length(drugstartdate) = 8 AND length(drugenddate) = 8),
days AS (
    SELECT safetyreportid, begun.first_day, count(DISTINCT taken.activesubstancename) AS n_substances
    FROM courses begun JOIN courses taken USING (safetyreportid)
    WHERE begun.first_day BETWEEN taken.first_day AND taken.last_day GROUP BY ALL),
peaks AS (SELECT safetyreportid, max(n_substances) AS n_substances FROM days GROUP BY ALL),
counted AS (SELECT n_substances, {DISTINCT_COUNTS} FROM peaks JOIN cases USING (safetyreportid) GROUP BY ALL)
SELECT *, deaths / cases AS death_rate FROM counted
"""

WITHDRAWAL_OUTCOMES = f"""
WITH {CASES},
followed AS (
    SELECT safetyreportid, NOT died AND max(reactionoutcome) <= '2' AS recovered
    FROM cases JOIN reactions USING (safetyreportid)
    WHERE reactionoutcome IN ('1', '2', '3', '4', '5') GROUP BY safetyreportid, died),
suspects AS (
    SELECT safetyreportid, activesubstancename, min(actiondrug) = '1' AS withdrawn FROM drugs
    WHERE activesubstancename IS NOT NULL AND drugcharacterization = '1' AND actiondrug IN ('1', '3', '4') GROUP BY ALL)
SELECT activesubstancename,
    count(*) FILTER (withdrawn) AS withdrawn_cases, count(*) FILTER (withdrawn AND recovered) AS withdrawn_recovered,
    count(*) FILTER (NOT withdrawn) AS continued_cases,
    count(*) FILTER (NOT withdrawn AND recovered) AS continued_recovered,
    avg(recovered::INTEGER) FILTER (withdrawn) - avg(recovered::INTEGER) FILTER (NOT withdrawn) AS recovery_gain
FROM suspects JOIN followed USING (safetyreportid) GROUP BY ALL
"""

DOSE_BREAKDOWN = f"""
WITH {CASES},
doses AS (
    SELECT activesubstancename, drugstructuredosageunit, safetyreportid, died,
        max({as_decimal("drugstructuredosagenumb")}) AS dose
    FROM drugs JOIN cases USING (safetyreportid)
    WHERE activesubstancename IS NOT NULL AND drugstructuredosageunit IS NOT NULL GROUP BY ALL HAVING dose > 0),
medians AS (
    SELECT activesubstancename, drugstructuredosageunit, list_sort(list(dose))[(count(*) + 1) // 2] AS median_dose
    FROM doses GROUP BY ALL)
SELECT activesubstancename, drugstructuredosageunit, {DISTINCT_COUNTS}, median_dose,
    count(*) FILTER (dose > median_dose) AS high_cases, count(*) FILTER (dose > median_dose AND died) AS high_deaths
FROM doses JOIN medians USING (activesubstancename, drugstructuredosageunit) GROUP BY ALL
"""

DRUG_REACTION_BREAKDOWN = f"""
WITH {CASES},
pairs AS (
    SELECT DISTINCT safetyreportid, died, activesubstancename,
        translate(reactionmeddrapt, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS term
    FROM exposures JOIN reactions USING (safetyreportid) WHERE reactionmeddrapt IS NOT NULL),
counted AS (SELECT activesubstancename, term, {DISTINCT_COUNTS} FROM pairs GROUP BY ALL),
substances AS (SELECT activesubstancename, count(DISTINCT safetyreportid) AS exposed FROM pairs GROUP BY ALL),
terms AS (SELECT term, count(DISTINCT safetyreportid) AS affected FROM pairs GROUP BY ALL)
SELECT counted.*,
    (cases / exposed) / (nullif(affected - cases, 0) / ((SELECT count(DISTINCT safetyreportid) FROM pairs) - exposed))
        AS reporting_ratio
FROM counted JOIN substances USING (activesubstancename) JOIN terms USING (term) WHERE cases >= 3
"""

DRUG_PAIR_BREAKDOWN = f"""
WITH {CASES},
singles AS (SELECT activesubstancename, {DISTINCT_COUNTS} FROM exposures GROUP BY ALL),
pairs AS (
    SELECT a.activesubstancename AS substance_a, b.activesubstancename AS substance_b, {DISTINCT_COUNTS}
    FROM exposures a JOIN exposures b USING (safetyreportid, died) WHERE substance_a < substance_b GROUP BY ALL)
SELECT p.*, p.deaths / p.cases AS death_rate,
    (a.deaths - p.deaths) / nullif(a.cases - p.cases, 0) AS rate_a_only,
    (b.deaths - p.deaths) / nullif(b.cases - p.cases, 0) AS rate_b_only
FROM pairs p
JOIN singles a ON a.activesubstancename = substance_a JOIN singles b ON b.activesubstancename = substance_b
WHERE p.cases >= 3
"""

FREQUENT_DRUG_SETS = f"""
WITH RECURSIVE {CASES},
subsets AS (
    SELECT safetyreportid, died, [activesubstancename] AS substances FROM exposures
    UNION ALL SELECT safetyreportid, died, list_append(substances, activesubstancename)
    FROM subsets JOIN exposures USING (safetyreportid, died)
    WHERE len(substances) < 4 AND substances[-1] < activesubstancename)
SELECT substances, len(substances)::INTEGER AS set_size, count(*) AS cases, count(*) FILTER (died) AS deaths
FROM subsets WHERE len(substances) > 1
GROUP BY substances HAVING count(*) >= 5 AND count(*) * 1000 >= (SELECT count(*) FROM cases)
"""

_COMPONENTS = """
links AS (SELECT DISTINCT a.node, b.node AS other FROM tokens a JOIN tokens b USING (token)),
reached(node, other) AS (
    SELECT node, node FROM nodes
    UNION SELECT reached.node, links.other FROM reached JOIN links ON links.node = reached.other),
components AS (SELECT node, min(other) AS component FROM reached GROUP BY node)
"""

DUPLICATE_CASE_GROUPS = f"""
WITH RECURSIVE {CASES},
nodes AS (SELECT safetyreportid AS node, died FROM all_cases),
tokens AS (
    SELECT DISTINCT * FROM (SELECT safetyreportid AS node, unnest([companynumb, duplicatenumb]) AS token FROM patients)
    WHERE node IS NOT NULL AND token <> '' AND token NOT LIKE '%UNK%'),
{_COMPONENTS}
SELECT node AS safetyreportid, component AS group_id, count(*) OVER (PARTITION BY component) AS group_size,
    bool_or(died) OVER (PARTITION BY component) AS group_died
FROM nodes JOIN components USING (node)
"""

PRODUCT_NAME_GROUPS = f"""
WITH RECURSIVE
nodes AS (SELECT medicinalproduct AS node, count(*) AS n_rows FROM drugs WHERE node IS NOT NULL GROUP BY ALL),
tokens AS (SELECT DISTINCT medicinalproduct AS node, unnest(spl_set_id) AS token FROM drugs WHERE node IS NOT NULL),
{_COMPONENTS},
group_counts AS (
    SELECT component, count(DISTINCT safetyreportid) AS group_cases
    FROM drugs JOIN components ON node = medicinalproduct GROUP BY ALL)
SELECT node AS medicinalproduct, n_rows,
    first(node) OVER (PARTITION BY component ORDER BY n_rows DESC, node) AS group_name,
    count(*) OVER (PARTITION BY component) AS group_size, group_cases
FROM nodes JOIN components USING (node) JOIN group_counts USING (component)
"""

_DEMOGRAPHICS = f"""
people AS (
    SELECT safetyreportid, max({AGE_YEARS}) AS age, min(occurcountry) AS country,
        list(DISTINCT patientsex) FILTER (patientsex IN ('1', '2')) AS sexes,
        CASE WHEN len(sexes) = 1 THEN sexes[1] END AS sex
    FROM patients WHERE safetyreportid IS NOT NULL GROUP BY safetyreportid)
"""

_PRE_OUTCOME_FEATURES = f"""
of_patients AS (SELECT safetyreportid, occurcountry, patientsex, patientonsetage, patientweight FROM patients),
of_drugs AS (
    SELECT safetyreportid, medicinalproduct, activesubstancename, drugindication, drugadministrationroute,
        drugdosageform
    FROM drugs),
patient_values AS (SELECT DISTINCT * FROM {unpivot_sql("of_patients", "safetyreportid")}),
drug_values AS (SELECT DISTINCT * FROM {unpivot_sql("of_drugs", "safetyreportid")})
"""

ADJUSTED_DEATH_RATIOS = f"""
WITH {CASES}, {_DEMOGRAPHICS}, {_PRE_OUTCOME_FEATURES},
rated AS (
    SELECT safetyreportid, died, avg(died::INTEGER) OVER (PARTITION BY floor(age / 10), sex) AS rate
    FROM cases JOIN people USING (safetyreportid))
SELECT feature, value, {DISTINCT_COUNTS}, sum(rate) AS expected, deaths / nullif(expected, 0) AS death_ratio
FROM drug_values JOIN rated USING (safetyreportid) GROUP BY feature, value
"""

FEATURE_DRIFT = f"""
WITH {CASES}, {_PRE_OUTCOME_FEATURES},
shares AS (
    SELECT feature, year(received)::INTEGER AS received_year, [value] AS value, count(*) AS n,
        n / sum(n) OVER (PARTITION BY feature, received_year) AS share
    FROM (FROM patient_values UNION ALL FROM drug_values) AS observed JOIN cases USING (safetyreportid)
    WHERE received IS NOT NULL GROUP BY feature, received_year, observed.value),
before AS (SELECT feature, received_year + 1 AS received_year, value, share AS last_share FROM shares)
SELECT feature, received_year, sum(n)::BIGINT AS n_observations,
    1 - sum(least(share, coalesce(last_share, 0))) AS shift,
    coalesce(sum(share) FILTER (last_share IS NULL), 0) AS new_share
FROM shares LEFT JOIN before USING (feature, received_year, value)
WHERE (feature, received_year) IN (SELECT (feature, received_year) FROM before)
GROUP BY feature, received_year
"""

PROBABLE_DUPLICATE_CASES = f"""
WITH {_DEMOGRAPHICS},
taken AS (SELECT safetyreportid, list_sort(list_distinct(list(activesubstancename))) AS names FROM drugs GROUP BY ALL),
seen AS (
    SELECT safetyreportid, list_sort(list_distinct(list(
        translate(reactionmeddrapt, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')))) AS terms
    FROM reactions GROUP BY ALL)
SELECT safetyreportid, min(safetyreportid) OVER alike AS group_id, count(*) OVER alike AS group_size,
    len(names) + len(terms) AS n_details
FROM people JOIN taken USING (safetyreportid) JOIN seen USING (safetyreportid)
WHERE age IS NOT NULL AND sex IS NOT NULL AND country IS NOT NULL
    AND len(names) > 0 AND len(terms) > 0 AND n_details >= 4
WINDOW alike AS (PARTITION BY age, sex, country, names, terms)
QUALIFY group_size > 1
"""
