"""Reports over the hand-built rows, with their expected figures and order."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fixture_rows import CODES, EDGE_ROWS, PLATES, STATES, lookups, raw_rows
from ticketlens.operators.cleaning import clean_violations, raw_violations
from ticketlens.operators.counting import count_by_year, filter_by_years, filter_year_range, sort_by_year_desc
from ticketlens.plans import reports
from ticketlens.plans.suite import run_report_suite
from ticketlens.schemas import RAW_NAMES
from ticketlens.sources.tables import normalize_violation_codes


@pytest.fixture(scope="module")
def clean(spark):
    return clean_violations(raw_violations(raw_rows(spark)))


@pytest.fixture(scope="module")
def refs(spark):
    plates, states, raw_codes = lookups(spark)
    return plates, states, normalize_violation_codes(raw_codes)


def pairs(df):
    return [tuple(r) for r in df.collect()]


def test_counts_by_year_newest_first(clean):
    got = pairs(sort_by_year_desc(count_by_year(clean)))
    assert got == [(2020, 1), (2019, 2), (2018, 3), (2016, 2), (2015, 2), (2014, 1), (2013, 1), (None, 2)]


def test_report_plate_type(clean, refs):
    assert pairs(reports.report_plate_type(clean, refs[0])) == [("Passenger", 9), ("Commercial", 2)]


def test_report_state(clean, refs):
    assert pairs(reports.report_state(clean, refs[1])) == [("New York", 8), ("New Jersey", 2), ("Pennsylvania", 2)]


def test_report_year(clean):
    assert pairs(reports.report_year(clean)) == [(2019, 2), (2018, 3), (2016, 2), (2015, 2), (2014, 1)]


def test_report_violation_code(clean):
    assert pairs(reports.report_violation_code(clean)) == [(21, 7), (38, 3), (14, 1), (37, 1), (99, 1), (None, 1)]


def test_report_violation_definition(clean, refs):
    assert pairs(reports.report_violation_definition(clean, refs[2])) == [("Cleaning", 7), ("Meter", 4), (None, 1)]


def test_per_year_reports(clean, refs):
    plates = pairs(reports.report_plate_type_per_year(clean, refs[0]))
    assert plates == [
        (2019, "Passenger", 1),
        (2018, "Passenger", 2),
        (2018, "Commercial", 1),
        (2016, "Passenger", 1),
        (2015, "Commercial", 1),
        (2015, "Passenger", 1),
        (2014, "Passenger", 1),
    ]
    states = pairs(reports.report_state_per_year(clean, refs[1]))
    assert states == [
        (2019, "New York", 1),
        (2018, "New Jersey", 2),
        (2018, "New York", 1),
        (2016, "New York", 1),
        (2015, "New York", 2),
        (2014, "New York", 1),
    ]
    defs = pairs(reports.report_violation_definition_per_year(clean, refs[2]))
    assert defs == [
        (2019, "Cleaning", 2),
        (2018, "Meter", 2),
        (2018, "Cleaning", 1),
        (2016, "Cleaning", 1),
        (2015, "Cleaning", 1),
        (2015, "Meter", 1),
        (2014, "Meter", 1),
    ]


def test_year_filters(clean):
    assert filter_year_range(clean, 2014, 2019).count() == 10
    assert filter_year_range(clean, 0, 2019).filter(F.col("issueYear").isNull()).count() == 2
    years = [r.issueYear for r in filter_by_years(clean, [2019, 2015, 2019]).collect()]
    assert years == [2019, 2019, 2015, 2015]
    assert filter_by_years(clean, []).count() == 0


def test_year_month_sums_to_clean(clean):
    got = reports.report_year_month(clean)
    assert got.agg(F.sum("count")).first()[0] == clean.count()
    assert got.filter(F.col("issueYear").isNull() & F.col("issueMonth").isNull()).first()["count"] == 2


def test_report_rows_equal_single_reports(clean, refs):
    rows = {(r.report, r.key): r["count"] for r in reports.report_rows(clean, *refs).collect()}
    assert rows[("violation_by_plate_type_all", "Passenger")] == 9
    assert rows[("violation_count_by_year", "2018")] == 3
    assert rows[("violation_count_by_violation_code", None)] == 1
    assert rows[("violation_count_by_violation_definition_fy2018", "Meter")] == 2
    assert not any(name.endswith("fy2017") for name, _ in rows)


def _write_inputs(spark, folder):
    """The hand-built rows as two CSV files and the lookups as files, the way the job receives them."""
    raw = raw_rows(spark).select(*RAW_NAMES)
    opts = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    raw.repartition(2).write.options(**opts).csv(f"{folder}/violations")
    os.makedirs(f"{folder}/lookups", exist_ok=True)
    with open(f"{folder}/lookups/plates.csv", "w") as f:
        f.write("plate_type,description\n" + "".join(f"{a},{b}\n" for a, b in PLATES))
    with open(f"{folder}/lookups/states.csv", "w") as f:
        f.write("code,state\n" + "".join(f"{a},{b}\n" for a, b in STATES))
    with open(f"{folder}/lookups/violation_codes.json", "w") as f:
        records = [{"code": c, "definition": d, "all_other_areas": "50", "manhattan_96th_st_below": "50", "extra": 1} for c, d in CODES]
        json.dump(records, f, indent=2)


def _read_lines(path):
    rows = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as f:
                rows += [json.loads(line) for line in f if line.strip()]
    return rows


def test_report_suite_files(spark, scratch):
    _write_inputs(spark, scratch)
    out = f"{scratch}/reports"
    paths = run_report_suite(spark, f"{scratch}/violations", f"{scratch}/lookups", out)
    assert len(paths) == 23
    assert sorted(os.listdir(out)) == sorted(os.path.basename(p) for p in paths)
    assert _read_lines(f"{out}/violation_count_by_year.json") == [
        {"issueYear": y, "count": c} for y, c in [(2019, 2), (2018, 3), (2016, 2), (2015, 2), (2014, 1)]
    ]
    assert _read_lines(f"{out}/violation_count_by_violation_code.json")[-1] == {"count": 1}
    assert _read_lines(f"{out}/violation_by_plate_type_fy2017.json") == []
    assert _read_lines(f"{out}/violation_count_by_violation_definition.json") == [
        {"definition": "Cleaning", "count": 7},
        {"definition": "Meter", "count": 4},
        {"count": 1},
    ]
    back = reports.read_report_suite(spark, out)
    assert back.count() == reports.report_rows(
        clean_violations(raw_violations(raw_rows(spark))), *_lookup_frames(spark)
    ).count()
    with pytest.raises(Exception):
        run_report_suite(spark, f"{scratch}/violations", f"{scratch}/lookups", out)
    run_report_suite(spark, f"{scratch}/violations", f"{scratch}/lookups", out, partitions=3, overwrite=True)
    lines = _read_lines(f"{out}/violation_count_by_registration_state.json")
    assert [(r["state"], r["count"]) for r in lines] == [("New York", 8), ("New Jersey", 2), ("Pennsylvania", 2)]
    parts = [n for n in os.listdir(f"{out}/violation_count_by_registration_state.json") if n.startswith("part-")]
    assert 1 <= len(parts) <= 3


def test_suite_writes_nothing_beside_an_existing_report(spark, scratch):
    _write_inputs(spark, scratch)
    os.makedirs(f"{scratch}/out/violation_count_by_year.json")
    with pytest.raises(FileExistsError):
        run_report_suite(spark, f"{scratch}/violations", f"{scratch}/lookups", f"{scratch}/out")
    assert os.listdir(f"{scratch}/out") == ["violation_count_by_year.json"]


def test_only_chosen_reports_are_written(spark, scratch):
    _write_inputs(spark, scratch)
    name = "violation_count_by_registration_state"
    run_report_suite(spark, f"{scratch}/violations", f"{scratch}/lookups", f"{scratch}/out", only=[name])
    assert os.listdir(f"{scratch}/out") == [f"{name}.json"]
    with pytest.raises(ValueError):
        run_report_suite(spark, f"{scratch}/violations", f"{scratch}/lookups", f"{scratch}/out", only=["no_such_report"])


def _lookup_frames(spark):
    plates, states, raw_codes = lookups(spark)
    return plates, states, normalize_violation_codes(raw_codes)


def test_edge_rows_are_all_listed():
    assert len(EDGE_ROWS) == 18


def test_command_line(spark, scratch):
    from ticketlens.__main__ import main

    _write_inputs(spark, scratch)
    args = ["--violations-folder", f"{scratch}/violations", "--lookup-folder", f"{scratch}/lookups", "--destination-folder", f"{scratch}/cli"]
    assert main(args) == 0
    assert len([n for n in os.listdir(f"{scratch}/cli") if n.endswith(".json")]) == 23
    with pytest.raises(Exception):
        main(args)
    assert main(args + ["--overwrite", "--partition-number", "2"]) == 0


def test_single_reports_are_written_sorted_and_also_for_empty_years(spark, scratch):
    counts = spark.createDataFrame(
        [(2015, "A", 3), (2015, None, 9), (2015, "B", 3), (2018, "A", 1)], "issueYear int, state string, count long"
    )
    name = "violation_count_by_registration_state"
    back = reports.written_report(counts, name, scratch)
    assert [tuple(r) for r in back.collect()] == [(2018, "A", 1), (2015, None, 9), (2015, "A", 3), (2015, "B", 3)]
    assert sorted(p.name for p in Path(scratch).iterdir()) == [f"{name}_fy{year}.json" for year in range(2014, 2020)]
    lines = [json.loads(line) for p in Path(f"{scratch}/{name}_fy2015.json").glob("part-*") for line in open(p)]
    assert lines == [{"count": 9}, {"state": "A", "count": 3}, {"state": "B", "count": 3}]
    with pytest.raises(FileExistsError):
        reports.written_report(counts, name, scratch)
    assert reports.written_report(counts.limit(0), name, scratch, overwrite=True).count() == 0
