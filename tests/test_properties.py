"""Properties over generated violation rows: counts add up, the suite equals the single reports,
and input partitioning changes nothing. The generated rows are made up for the tests."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixture_rows import lookups, raw_rows
from ticketlens.operators.cleaning import clean_violations, raw_violations, reject_violations
from ticketlens.plans import reports
from ticketlens.sources.tables import normalize_violation_codes

summons = st.one_of(st.none(), st.just(""), st.sampled_from(["1", " 2 ", "3", "x4", "5", "5"]))
states = st.one_of(st.none(), st.sampled_from(["NY", "NJ", "PA", "ny", "CT ", "ZZ", ""]))
plates = st.one_of(st.none(), st.sampled_from(["PAS", "COM", "SRF", "pas", "999"]))
dates = st.one_of(
    st.none(),
    st.sampled_from(["01/02/2014", "7/4/2019", "02/30/2018", "12/31/2013", "06/30/2016 12:00:00 AM", "n/a", "2015-01-01T00:00:00.000"]),
)
codes = st.one_of(st.none(), st.sampled_from(["21", "37", "38", "14", "99", "XX", " 21", "38.0"]))
years = st.one_of(st.none(), st.sampled_from(["2015", "0", "UNK", ""]))
row = st.tuples(summons, states, plates, dates, codes, st.just("10"), st.sampled_from([None, "d"]), years)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@SETTINGS
@given(st.lists(row, min_size=0, max_size=30))
def test_counts_add_up(spark, rows):
    raw = raw_violations(raw_rows(spark, rows), keep=("source_file",))
    clean = clean_violations(raw)
    n = clean.count()
    assert n + reject_violations(raw).count() == len(rows)
    assert (reports.count_by_year(clean).agg(F.sum("count")).first()[0] or 0) == n
    assert (reports.count_by_violation_code(clean).agg(F.sum("count")).first()[0] or 0) == n


@SETTINGS
@given(st.lists(row, min_size=0, max_size=30), st.integers(min_value=1, max_value=5))
def test_suite_equals_single_reports_under_any_partitioning(spark, rows, parts):
    plates, states_df, raw_codes = lookups(spark)
    codes_df = normalize_violation_codes(raw_codes)
    clean = clean_violations(raw_violations(raw_rows(spark, rows))).repartition(parts)
    suite = {(r.report, r.key): r["count"] for r in reports.report_rows(clean, plates, states_df, codes_df).collect()}
    single = {}
    for r in reports.report_state(clean, states_df).collect():
        single[("violation_count_by_registration_state", r.state)] = r["count"]
    for r in reports.report_plate_type(clean, plates).collect():
        single[("violation_by_plate_type_all", r.plateType)] = r["count"]
    for r in reports.report_violation_definition(clean, codes_df).collect():
        single[("violation_count_by_violation_definition", r.definition)] = r["count"]
    for r in reports.report_violation_code(clean).collect():
        single[("violation_count_by_violation_code", None if r.violationCode is None else str(r.violationCode))] = r["count"]
    for r in reports.report_year(clean).collect():
        single[("violation_count_by_year", str(r.issueYear))] = r["count"]
    for r in reports.report_state_per_year(clean, states_df).collect():
        single[(f"violation_count_by_registration_state_fy{r.issueYear}", r.state)] = r["count"]
    for r in reports.report_plate_type_per_year(clean, plates).collect():
        single[(f"violation_by_plate_type_fy{r.issueYear}", r.plateType)] = r["count"]
    for r in reports.report_violation_definition_per_year(clean, codes_df).collect():
        single[(f"violation_count_by_violation_definition_fy{r.issueYear}", r.definition)] = r["count"]
    assert suite == single


# Made-up number-like texts: digits, signs, spaces, tabs, dots and letters in any order.
number_like = st.text(alphabet="0123456789+- \t.xe٣", min_size=0, max_size=12)


@SETTINGS
@given(st.lists(number_like, min_size=1, max_size=60))
def test_whole_number_matches_its_definition(spark, texts):
    import re

    from ticketlens.functions.parsing import whole_number

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [(r.s, r.n) for r in df.select("s", whole_number("s", "long").alias("n")).collect()]
    for text, n in got:
        t = text.strip(" ")
        ok = re.fullmatch(r"[+-]?[0-9]+", t) is not None and -(2**63) <= int(t) < 2**63
        assert n == (int(t) if ok else None), repr(text)
