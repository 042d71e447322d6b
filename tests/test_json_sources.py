"""JSON code list and feed pages: schema, absent and unknown fields, empty, malformed, missing.

The code lists and feed pages below are made up for the tests.
"""

import json
import os
import warnings

import pytest

from ticketlens.schemas import FEED_TICKET_SCHEMA, RAW_CODES_SCHEMA
from ticketlens.sources.json import (
    SourceUnavailable,
    flatten_feed_payloads,
    read_feed_payloads,
    read_violation_codes_json,
    read_violation_feed_json,
)
from ticketlens.sources.tables import normalize_violation_codes

# Texts that only look like an array from their start, or once something is put around them.
MALFORMED = [
    '[{"code": "1"}]}',
    '[{"code": "1"}]} oops',
    '[{"code": "1"}]] oops',
    '[{"code": "1"}], "x": [{"code": "2"}]',
    '[{"code": "1"}],"records":[{"code": "2"}]',
    '[{"code": "1"}], [{"code": "2"}]',
    '[{"code": "1"}',
    ' ',
]


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_code_list_pretty_array(spark, scratch):
    records = [
        {"code": "21", "definition": "Cleaning", "all_other_areas": "$65", "extra": "ignored"},
        {"code": " 41", "definition": "Misc  "},
        {"code": "37-38", "definition": "Range", "manhattan_96th_st_below": "$65"},
    ]
    _write(f"{scratch}/codes.json", json.dumps(records, indent=2))
    raw = read_violation_codes_json(spark, f"{scratch}/codes.json")
    assert raw.schema == RAW_CODES_SCHEMA
    rows = {r.code: r for r in raw.collect()}
    assert rows["21"].manhattan_96th_st_below is None
    assert rows["21"].all_other_areas == "$65"
    codes = sorted((r.definition, r.code) for r in normalize_violation_codes(raw).collect())
    assert codes == [("Cleaning", 21), ("Misc  ", 41), ("Range", None)]


def test_code_list_empty_array(spark, scratch):
    _write(f"{scratch}/codes.json", "[]")
    assert read_violation_codes_json(spark, f"{scratch}/codes.json").count() == 0


def test_code_list_truncated_is_an_error(spark, scratch):
    _write(f"{scratch}/codes.json", '[{"code": "21", "definition": "Clea')
    with pytest.raises(Exception):
        read_violation_codes_json(spark, f"{scratch}/codes.json").collect()


@pytest.mark.parametrize("text", ['[{"code": "1"}][{"code": "2"}]', '[{"code": "1"}] oops', "", '{"error": true}', "null", *MALFORMED])
def test_anything_but_one_array_is_an_error(spark, scratch, text):
    os.makedirs(f"{scratch}/feed/fiscal_year=2015")
    _write(f"{scratch}/codes.json", text)
    _write(f"{scratch}/feed/fiscal_year=2015/page.json", text)
    pages = spark.createDataFrame([(1, 2015, text)], "payload_id long, fiscal_year int, payload string")
    files = [read_violation_codes_json(spark, f"{scratch}/codes.json"), read_violation_feed_json(spark, f"{scratch}/feed")]
    for df in [flatten_feed_payloads(pages)] + (files if text else []):  # Spark skips empty files
        with pytest.raises(Exception):
            df.collect()


def test_code_list_missing_path_warns(spark, scratch):
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        df = read_violation_codes_json(spark, f"{scratch}/nowhere.json")
    assert df.count() == 0 and df.schema == RAW_CODES_SCHEMA
    assert any(issubclass(w.category, SourceUnavailable) for w in caught)
    with pytest.raises(Exception):
        read_violation_codes_json(spark, f"{scratch}/nowhere.json", strict=True)


def _pages(spark, pages):
    return spark.createDataFrame(pages, "payload_id long, fiscal_year int, page int, fetched_at timestamp, payload string")


def test_flatten_pages(spark):
    pretty = json.dumps([{"summons_number": "1", "plate_id": "ÉTÉ", "unknown": "x"}, {"summons_number": "2"}], indent=2)
    escaped = json.dumps([{"summons_number": "3", "plate_id": "É"}], ensure_ascii=True)
    repeated = json.dumps([{"summons_number": "4"}, {"summons_number": "4"}])
    pages = _pages(
        spark,
        [
            (1, 2014, 1, None, pretty),
            (2, 2014, 2, None, None),
            (3, 2015, 1, None, "[]"),
            (4, 2015, 2, None, escaped),
            (5, 2016, 1, None, repeated),
            (6, 2016, 1, None, repeated),
        ],
    )
    tickets = flatten_feed_payloads(pages)
    assert [f.name for f in tickets.schema.fields] == FEED_TICKET_SCHEMA.fieldNames()
    rows = tickets.collect()
    assert sorted(r.summons_number for r in rows) == ["1", "2", "3", "4", "4", "4", "4"]
    by_sn = {r.summons_number: r for r in rows}
    assert by_sn["1"].plate_id == "ÉTÉ" and by_sn["2"].plate_id is None
    assert by_sn["3"].plate_id == "É"
    assert flatten_feed_payloads(pages, fiscal_years=[2016]).count() == 4
    assert flatten_feed_payloads(pages, fiscal_years=[]).count() == 0


def test_flatten_malformed_page_is_an_error(spark):
    pages = _pages(spark, [(1, 2014, 1, None, '[{"summons_number": "1"')])
    with pytest.raises(Exception):
        flatten_feed_payloads(pages).collect()


def test_feed_files_by_fiscal_year(spark, scratch):
    import os

    for fy, records in [(2014, [{"summons_number": "1"}]), (2015, [{"summons_number": "2"}, {"summons_number": "3"}])]:
        os.makedirs(f"{scratch}/feed/fiscal_year={fy}")
        _write(f"{scratch}/feed/fiscal_year={fy}/page-1.json", json.dumps(records, indent=1))
    df = read_violation_feed_json(spark, f"{scratch}/feed")
    assert sorted((r.fiscal_year, r.summons_number) for r in df.collect()) == [(2014, "1"), (2015, "2"), (2015, "3")]
    assert read_violation_feed_json(spark, f"{scratch}/feed", fiscal_years=[2015]).count() == 2
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        assert read_violation_feed_json(spark, f"{scratch}/none").count() == 0
        assert read_feed_payloads(spark, f"{scratch}/none.parquet").count() == 0


def test_feed_years_parameter(spark, data_dir):
    from ticketlens.plans.feed import load_violation_feed

    folder = str(data_dir / "odd")
    everything = load_violation_feed(spark, folder)
    some = load_violation_feed(spark, folder, fiscal_years={2015, 2016})
    want = everything.filter("fiscal_year IN (2015, 2016)")
    assert some.count() == want.count() > 0
    assert some.exceptAll(want).count() == 0
