"""Physical-plan checks: one scan, broadcast lookups, pruned columns, no Python in the hot path."""

import pytest

from ticketlens.operators.cleaning import clean_violations
from ticketlens.plans import batch, feed, quality, reports
from ticketlens.sources import tables


def _plan(df) -> str:
    """The physical plan; after a run, only the final adaptive plan."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def test_report_state_plan(spark, folder):
    plan = _plan(batch.report_state(spark, folder))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "partial_count" in plan
    scan = [line for line in plan.splitlines() if "violation_rows" in line][0]
    # Only the summons number, the state and the two other validated numbers are read.
    assert "plate_id" not in scan and "street_name" not in scan and "registration_state" in scan


def test_suite_scans_violations_once(spark, folder):
    clean = clean_violations(tables.read_raw_violations(spark, folder))
    df = reports.report_rows(clean, tables.read_plate_types(spark, folder), tables.read_states(spark, folder), tables.read_violation_codes(spark, folder))
    df.collect()
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "violation_rows" in line]
    assert len(scans) == 1


@pytest.mark.parametrize(
    "job",
    [batch.clean_violations, batch.report_year, batch.report_violation_definition_per_year, feed.load_violation_feed, quality.top_plates, quality.duplicate_summonses, quality.approx_distinct_plates_per_state],
)
def test_no_python_evaluation(spark, folder, job):
    plan = _plan(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_fiscal_year_filter_reaches_scan(spark, folder):
    df = feed.feed_tickets(spark, folder, fiscal_years=[2015])
    plan = _plan(df)
    assert "EqualTo(fiscal_year,2015)" in plan.split("PushedFilters")[1]
    assert plan.count("from_json") == 1


@pytest.mark.parametrize(
    "job", [batch.report_year, batch.report_state_per_year, batch.report_violation_code_per_year, batch.report_plate_type_per_year]
)
def test_year_reports_parse_each_date_once(spark, folder, job):
    df = job(spark, folder)
    df.collect()
    assert _plan(df).count("gettimestamp") == 1


def test_years_are_placed_without_a_range_sort(spark, folder):
    plan = _plan(batch.filter_by_years(spark, folder))
    assert "Exchange" in plan and "rangepartitioning" not in plan and "Sort" not in plan
