"""Each table-based job against the DuckDB SQL that states its result, on the odd and smallest tables."""

import datetime
from collections import Counter

import duckdb
import pytest

from ticketlens.plans import  feed, reports

TABLES = ["violation_rows", "feed_payloads", "plate_codes", "state_codes", "violation_code_rows"]


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    folder = str(data_dir / request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_suite_rows_match_sql(spark, tables):
    from ticketlens.operators.cleaning import clean_violations
    from ticketlens.sources import tables as tbl

    folder, con = tables
    clean = clean_violations(tbl.read_raw_violations(spark, folder))
    got = reports.report_rows(clean, tbl.read_plate_types(spark, folder), tbl.read_states(spark, folder), tbl.read_violation_codes(spark, folder))
    assert Counter(_rows(got.collect())) == Counter(_rows(con.sql(reports.REPORT_SUITE_SQL).fetchall()))
