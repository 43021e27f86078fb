"""Test queries on small synthetic datasets against hand-computed results, independently of the reference SQL."""

from datetime import date, datetime

import pytest

from casemill.plans import analysis, exploration, modelling, quality, updates
from casemill.schema import CASE_ID, SUBSTANCE
from tests.comparing import assert_same_rows, collect_sorted
from tests.tables import TWO_ROUTES, make_delivery, report, write_tables

DEAD = {"seriousnessdeath": "1"}


def case(
    case_id: str | None, *drugs: dict, terms: tuple[str, ...] = (), **patient: str
) -> dict[str, list[dict]]:
    rows_by_table = {
        "patients": [patient],
        "drugs": drugs,
        "reactions": [{"reactionmeddrapt": term} for term in terms],
    }
    return {
        table: [{CASE_ID: case_id, **row} for row in rows]
        for table, rows in rows_by_table.items()
    }


def make_drug(substance: str) -> dict:
    return {SUBSTANCE: substance}


def make_demographics(age_years: int, sex: str = "1") -> dict:
    return {
        "patientonsetage": str(age_years),
        "patientonsetageunit": "801",
        "patientsex": sex,
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *cases):
        tables = {
            table: [row for case_tables in cases for row in case_tables[table]]
            for table in cases[0]
        }
        return query(spark, write_tables(tmp_path, **tables))

    return run_query


@pytest.fixture
def followups(tmp_path):
    """Write initial and follow-up deliveries for two cases.

    Case "a" is resent, skips to version 10, receives a stale version and then becomes invalid.
    Case "b" starts invalid and is corrected.
    """
    deliveries = [
        ("2021-01-05", report("a", safetyreportversion="1", occurcountry="US")),
        ("2021-02-01", report("a", safetyreportversion="1", occurcountry="FR")),
        ("2021-03-31", report("b", [TWO_ROUTES], safetyreportversion="v2")),
        (
            "2021-04-01",
            report("a", safetyreportversion="10", occurcountry="DE", **DEAD),
        ),
        ("2021-05-01", report("a", safetyreportversion="9", occurcountry="US")),
        (
            "2021-11-01",
            report("a", [TWO_ROUTES], safetyreportversion="11", occurcountry="DE"),
        ),
        ("2021-11-01", report("b", safetyreportversion="1")),
        ("2021-11-02", report(None, occurcountry="US")),
    ]
    return write_tables(
        tmp_path,
        case_reports=[make_delivery(n, *row) for n, row in enumerate(deliveries)],
    )


def test_case_history(spark, followups):
    assert collect_sorted(updates.case_history(spark, followups)) == [
        ("a", 1, 0, False, datetime(2021, 1, 5), datetime(2021, 4, 1)),
        ("a", 10, 3, True, datetime(2021, 4, 1), datetime(2021, 11, 1)),
        ("a", 11, 5, False, datetime(2021, 11, 1), None),
        ("b", 0, 2, False, datetime(2021, 3, 31), datetime(2021, 11, 1)),
        ("b", 1, 6, False, datetime(2021, 11, 1), None),
    ]


def test_breakdown_as_of(spark, followups):
    assert collect_sorted(updates.breakdown_as_of(spark, followups)) == [
        (date(2021, 4, 1), "FR", 1, 0),
        (date(2021, 7, 1), "DE", 1, 1),
        (date(2022, 1, 1), None, 1, 0),
    ]


def test_reporting_spikes(run):
    """Total report volume doubles in 2011, which explains the increase for "steady" but not "rising" or "new"."""
    counts_by_month = {
        "201001": {"steady": 8, "rising": 1, "mild": 1, "gone": 10},
        "201103": {"steady": 16, "rising": 6, "mild": 5, "new": 13},
        "201204": {"after a gap": 9},
    }
    exposures = [
        (month, name)
        for month, counts in counts_by_month.items()
        for name, n in counts.items()
        for _ in range(n)
    ]
    cases = [
        case(str(n), make_drug(name), make_drug(name), receivedate=month)
        for n, (month, name) in enumerate(exposures)
    ]
    assert collect_sorted(
        run(analysis.reporting_spikes, *cases, case("undated", make_drug("mild")))
    ) == [
        ("new", date(2011, 1, 1), 13, 0, 2.0),
        ("rising", date(2011, 1, 1), 6, 0, 2.0),
    ]


def test_concurrent_drug_breakdown(run):
    def make_course(substance: str, start_day: int, end_day: int) -> dict:
        return {
            **make_drug(substance),
            "drugstartdate": f"202001{start_day:02d}",
            "drugenddate": f"202001{end_day:02d}",
        }

    unbounded_course = {
        **make_drug("c"),
        "drugstartdate": "19000101",
        "drugenddate": "99991231",
    }
    cases = [
        case("one after the other", make_course("a", 1, 5), make_course("b", 6, 9)),
        case(
            "one substance twice",
            make_course("a", 1, 5),
            make_course("a", 3, 9),
            make_course("b", 9, 1),
            **DEAD,
        ),
        case("one shared day", make_course("a", 1, 5), make_course("b", 5, 5)),
        case(
            "within a pause",
            make_course("a", 1, 2),
            make_course("a", 8, 9),
            make_course("b", 3, 7),
            unbounded_course,
        ),
        case(
            "all at once",
            make_course("a", 1, 9),
            make_course("a", 2, 3),
            make_course("b", 5, 6),
            unbounded_course,
            **DEAD,
        ),
        case(
            "only months",
            {**make_drug("a"), "drugstartdate": "202001", "drugenddate": "202002"},
        ),
    ]
    assert collect_sorted(run(analysis.concurrent_drug_breakdown, *cases)) == [
        (1, 2, 1, 0.5),
        (2, 2, 0, 0.0),
        (3, 1, 1, 1.0),
    ]


def test_withdrawal_outcomes(run):
    def make_treated_case(
        case_id: str,
        actions: str,
        outcomes: str,
        substance: str = "s",
        role: str = "1",
        **patient,
    ) -> dict:
        drugs = [
            {**make_drug(substance), "drugcharacterization": role, "actiondrug": action}
            for action in actions
        ]
        reactions = [
            {CASE_ID: case_id, "reactionoutcome": outcome} for outcome in outcomes
        ]
        return {**case(case_id, *drugs, **patient), "reactions": reactions}

    withdrawn = [
        make_treated_case("a", "1", "126"),
        make_treated_case("b", "41", "2"),
        make_treated_case("c", "1", "1"),
        make_treated_case("d", "1", "13"),
    ]
    continued = [
        make_treated_case("e", "3", "1"),
        make_treated_case("f", "44", "1", **DEAD),
    ]
    excluded = [
        make_treated_case("g", "1", "6"),
        make_treated_case("h", "25", "1"),
        make_treated_case("i", "1", "1", role="2"),
    ]
    result_df = run(
        analysis.withdrawal_outcomes,
        *withdrawn,
        *continued,
        *excluded,
        make_treated_case("j", "1", "4", "t"),
    )
    assert collect_sorted(result_df) == [
        ("s", 4, 3, 2, 1, 0.25),
        ("t", 1, 0, 0, 0, None),
    ]


def test_dose_breakdown(run):
    def make_dose(amount: str, unit: str = "003") -> dict:
        return {
            **make_drug("s"),
            "drugstructuredosagenumb": amount,
            "drugstructuredosageunit": unit,
        }

    cases = [
        case("1", make_dose("9")),
        case("2", make_dose("10"), make_dose("5"), **DEAD),
        case("3", make_dose("10.0"), make_dose("1", "002")),
    ]
    cases += [
        case("4", make_dose("100"), **DEAD),
        case("5", make_dose("2,5"), make_dose("0")),
        case("bad", make_dose("1"), TWO_ROUTES),
    ]
    expected = [("s", "002", 1, 0, 1.0, 0, 0), ("s", "003", 4, 2, 10.0, 1, 1)]
    assert collect_sorted(run(analysis.dose_breakdown, *cases)) == expected


def test_prior_death_rates(run):
    cases = [
        case("1", make_drug("s"), receivedate="201501", **DEAD),
        case("1", make_drug("s"), receivedate="20190101"),
    ]
    cases += [
        case("2", make_drug("s"), receivedate="20160101"),
        case("3", make_drug("s"), receivedate="20160101"),
    ]
    cases += [
        case("4", make_drug("s"), receivedate="20170101"),
        case("undated", make_drug("s"), receivedate="2014", **DEAD),
    ]
    assert collect_sorted(run(modelling.prior_death_rates, *cases)) == [
        ("1", "s", date(2015, 1, 1), 0, 0, None),
        ("2", "s", date(2016, 1, 1), 1, 1, 1.0),
        ("3", "s", date(2016, 1, 1), 1, 1, 1.0),
        ("4", "s", date(2017, 1, 1), 3, 1, 1 / 3),
    ]


def test_country_year_totals_count_distinct_cases_in_subtotals(run):
    cases = [case("1", occurcountry="US", patientsex="1", receivedate="201501")]
    cases += [
        case("1", occurcountry="US", patientsex="1", receivedate="201601", **DEAD),
        case("2", patientsex="1"),
    ]
    totals = collect_sorted(run(analysis.country_year_totals, *cases))
    assert len(totals) == 18 and [row for row in totals if row[0] in (0, 3, 5, 7)] == [
        (0, None, "1", None, 1, 0),
        (0, "US", "1", 2015, 1, 1),
        (0, "US", "1", 2016, 1, 1),
        (3, None, None, None, 1, 0),
        (3, "US", None, None, 1, 1),
        (5, None, "1", None, 2, 1),
        (7, None, None, None, 2, 1),
    ]


def test_scatter_outliers(run):
    """Half of the 60 cases are fatal. "rare" (9 deaths in 9 cases) would be an outlier but has too few cases."""
    groups = [
        ("deadly", 16, DEAD),
        ("rare", 9, DEAD),
        ("even", 5, DEAD),
        ("even", 5, {}),
        ("safe", 25, {}),
    ]
    outcomes = [(name, outcome) for name, size, outcome in groups for _ in range(size)]
    cases = [
        case(str(n), make_drug(name), **outcome)
        for n, (name, outcome) in enumerate(outcomes)
    ]
    expected = [
        (SUBSTANCE, "deadly", 16, 16, 8.0, 4.0),
        (SUBSTANCE, "safe", 25, 0, 12.5, -5.0),
    ]
    assert_same_rows(
        collect_sorted(run(exploration.scatter_outliers, *cases)), expected
    )


def test_feature_information(run):
    """Sex perfectly predicts death, country is uninformative, and weight predicts it for half of the cases."""
    patients = [
        ("1", "US", "9", DEAD),
        ("1", None, "70", DEAD),
        ("2", "US", "70", {}),
        ("2", None, "80", {}),
    ]
    cases = [
        case(
            str(n),
            patientsex=sex,
            occurcountry=country,
            patientweight=weight,
            **outcome,
        )
        for n, (sex, country, weight, outcome) in enumerate(patients)
    ]
    expected = [
        ("patientsex", 4, 2, 1.0),
        ("occurcountry", 4, 2, 0.0),
        ("patientweight", 4, 3, 0.5),
    ]
    actual = collect_sorted(run(exploration.feature_information, *cases, cases[0]))
    assert_same_rows(actual, [*expected, ("patientonsetage", 4, 1, 0.0)])


def test_feature_redundancy(run):
    """The product determines the substance, but one substance is sold as two products."""
    pairs = ["ax", "ax", "bx", "cy", "cy", "cy", "cy"]
    drugs = [
        {"medicinalproduct": product, **make_drug(substance)}
        for product, substance in pairs
    ]
    result_df = run(
        exploration.feature_redundancy,
        case(None, *drugs, {"medicinalproduct": "a", "drugindication": "UNK"}),
    )
    expected = [
        ("medicinalproduct", SUBSTANCE, 7, 4, 7, 1.0),
        (SUBSTANCE, "medicinalproduct", 7, 4, 6, 2 / 3),
    ]
    assert_same_rows(collect_sorted(result_df), expected)


def test_sender_scorecard(run):
    common_fields = {"senderorganization": "S", "receiptdate": "20200225"}
    cases = [
        case(
            "1",
            TWO_ROUTES,
            **common_fields,
            transmissiondate="20200306",
            **make_demographics(40),
        ),
        case("1", **common_fields, **make_demographics(999)),
    ]
    cases += [
        case("2", **common_fields, transmissiondate="20200227"),
        case(None, **common_fields, transmissiondate="20190101"),
    ]
    assert collect_sorted(run(quality.sender_scorecard, *cases)) == [
        ("S", 4, 2, 1, 0.75, 0.5, 6.0)
    ]


def test_adjusted_death_ratios(run):
    """The baseline death rate is 50% for elderly men and 25% for young women."""
    elderly_male = make_demographics(85)
    young_female = make_demographics(25, "2")
    cases = [
        case("1", make_drug("for the old"), **elderly_male, **DEAD),
        case("2", make_drug("for the old"), **elderly_male),
    ]
    cases += [
        case("3", make_drug("harmful"), **young_female, **DEAD),
        *[case(case_id, **young_female) for case_id in "456"],
    ]
    ratios_df = (
        run(analysis.adjusted_death_ratios, *cases)
        .where(f"feature = '{SUBSTANCE}'")
        .drop("feature")
    )
    assert collect_sorted(ratios_df) == [
        ("for the old", 2, 1, 1.0, 1.0),
        ("harmful", 1, 1, 0.25, 4.0),
    ]


def test_feature_drift(run):
    """Proportions shift from 1/2 each to 1/4, 0 and 3/4 (a new value). 2018 has no prior-year baseline."""
    substances_by_year = {"2015": "ab", "2016": "accc", "2018": "a"}
    exposures = [
        (f"{year}01", name)
        for year, names in substances_by_year.items()
        for name in names
    ]
    cases = [
        case(str(n), make_drug(name), receivedate=month)
        for n, (month, name) in enumerate(exposures)
    ]
    drift_df = run(analysis.feature_drift, *cases).where(f"feature = '{SUBSTANCE}'")
    assert collect_sorted(drift_df) == [(SUBSTANCE, 2016, 4, 0.75, 0.75)]


def test_probable_duplicate_cases(run):
    drugs = [make_drug("x"), make_drug("y")]
    patient = {**make_demographics(50), "occurcountry": "US"}
    cases = [
        case("1", *drugs, terms=("Rash", "Cough"), **patient),
        case("2", *drugs[::-1], *drugs, terms=("COUGH", "RASH"), **patient),
        case(
            "older", *drugs, terms=("Rash", "Cough"), **patient | make_demographics(51)
        ),
        *[
            case(case_id, *drugs, terms=("Rash",), **patient)
            for case_id in ("sparse", "as sparse")
        ],
    ]
    assert collect_sorted(run(analysis.probable_duplicate_cases, *cases)) == [
        ("1", "1", 2, 4),
        ("2", "1", 2, 4),
    ]
