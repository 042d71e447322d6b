"""The clean table against a plain-Python reading of the cleaning rules, row by row."""

import datetime
import re
from collections import Counter

import pyarrow.parquet as pq

from ticketlens.plans import batch


def _whole(value, bits):
    """(number, unreadable): the whole number in the text, and whether present text failed."""
    if value is None or value == "":
        return None, False
    text = value.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None, True
    n = int(text)
    if not -(2 ** (bits - 1)) <= n < 2 ** (bits - 1):
        return None, True
    return n, False


def _date(value):
    m = re.match(r" *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?:[^0-9]|$)", value or "")
    if not m:
        return None
    try:
        return datetime.datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def _text(value):
    return None if value == "" else value


def _clean(row):
    summons, _ = _whole(row["summons_number"], 64)
    code, bad_code = _whole(row["violation_code"], 32)
    year, bad_year = _whole(row["vehicle_year"], 32)
    if summons is None or bad_code or bad_year:
        return None
    d = _date(row["issue_date"])
    texts = [_text(row[n]) for n in ("plate_id", "registration_state", "plate_type")]
    more = [_text(row[n]) for n in ("vehicle_body_type", "vehicle_make", "issuing_agency", "violation_time", "vehicle_color")]
    return (
        summons, *texts, code, *more, year, _text(row["violation_description"]) or "NA",
        d, d.day if d else None, d.month if d else None, d.year if d else None,
    )


def test_clean_rows_equal_plain_python(spark, data_dir):
    folder = str(data_dir / "odd")
    want = Counter(r for r in map(_clean, pq.read_table(f"{folder}/violation_rows.parquet").to_pylist()) if r is not None)
    got = Counter(tuple(r) for r in batch.clean_violations(spark, folder).collect())
    assert got == want


def test_feed_tickets_equal_plain_python(spark, data_dir):
    import json

    from ticketlens.plans import feed
    from ticketlens.schemas import FEED_FIELDS

    folder = str(data_dir / "odd")
    want = Counter()
    for page in pq.read_table(f"{folder}/feed_payloads.parquet").to_pylist():
        if page["payload"] is None:
            continue
        for ticket in json.loads(page["payload"]):
            want[(page["payload_id"], page["fiscal_year"], *[ticket.get(f) for f in FEED_FIELDS])] += 1
    got = Counter(tuple(r) for r in feed.load_violation_feed(spark, folder).collect())
    assert got == want


def test_deduplicated_feed_keeps_first_fetch(spark, data_dir):
    import json

    from ticketlens.plans import feed

    folder = str(data_dir / "odd")
    pages = pq.read_table(f"{folder}/feed_payloads.parquet").to_pylist()
    first = {}
    for page in pages:
        if page["payload"] is not None:
            key = (page["fiscal_year"], page["page"], page["payload"])
            first[key] = min(first.get(key, page["payload_id"]), page["payload_id"])
    kept = set(first.values())
    want = Counter()
    for page in pages:
        if page["payload_id"] in kept:
            for ticket in json.loads(page["payload"]):
                want[(page["payload_id"], ticket.get("summons_number"))] += 1
    got = Counter((r.payload_id, r.summons_number) for r in feed.feed_tickets_deduplicated(spark, folder).collect())
    assert got == want
