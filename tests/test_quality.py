"""Data-quality jobs checked against brute-force answers over the stored tables."""

from collections import Counter

import pytest

from ticketlens.operators.cleaning import clean_violations
from ticketlens.plans import feed, quality
from ticketlens.sources import tables


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def clean_rows(spark, folder):
    return clean_violations(tables.read_raw_violations(spark, folder)).collect()


def test_top_plates(spark, folder, clean_rows):
    counts = Counter(r.plateId for r in clean_rows if r.plateId is not None)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = [(r.plateId, r["count"], r["rank"]) for r in quality.top_plates(spark, folder, k=5).collect()]
    assert got == [(p, c, i + 1) for i, (p, c) in enumerate(want)]


def test_duplicate_summonses(spark, folder, clean_rows):
    by_number = {}
    for r in clean_rows:
        by_number.setdefault(r.summonsNumber, []).append(tuple(r))
    want = {n: (len(rs), len(set(rs))) for n, rs in by_number.items() if len(rs) >= 2}
    got = {r.summonsNumber: (r["count"], r.versions) for r in quality.duplicate_summonses(spark, folder).collect()}
    assert got == want


def test_unmatched_lookup_keys(spark, folder, clean_rows):
    plates = {r.plate_type for r in tables.read_table(spark, folder, "plate_codes").collect()}
    states = {r.code for r in tables.read_table(spark, folder, "state_codes").collect()}
    codes = {r.code for r in tables.read_violation_codes(spark, folder).collect()}
    want = Counter()
    for r in clean_rows:
        if r.plateType is None or r.plateType not in plates:
            want[("plate_type", r.plateType)] += 1
        if r.registrationState is None or r.registrationState not in states:
            want[("state", r.registrationState)] += 1
        if r.violationCode is None or r.violationCode not in codes:
            want[("violation_code", None if r.violationCode is None else str(r.violationCode))] += 1
    got = {(r.lookup, r.key): r["count"] for r in quality.unmatched_lookup_keys(spark, folder).collect()}
    assert got == dict(want)


def test_approx_distinct_plates_within_five_percent(spark, folder, clean_rows):
    names = {}
    for r in tables.read_table(spark, folder, "state_codes").collect():
        names.setdefault(r.code, set()).add(r.state)
    exact = {}
    for r in clean_rows:
        for name in names.get(r.registrationState, ()):
            plates = exact.setdefault(name, set())
            if r.plateId is not None:
                plates.add(r.plateId)
    got = {r.state: r.plates for r in quality.approx_distinct_plates_per_state(spark, folder).collect()}
    assert set(got) == set(exact)
    for name, plates in exact.items():
        assert abs(got[name] - len(plates)) <= 0.05 * len(plates), name


def test_reconcile_brute_force(spark, folder, clean_rows):
    csv_numbers = {r.summonsNumber for r in clean_rows}
    feed_numbers = set()
    for r in feed.feed_tickets(spark, folder).select("summons_number").collect():
        t = (r.summons_number or "").strip(" ")
        if t and t.lstrip("+-").isdigit() and t.lstrip("+-").isascii() and len(t.lstrip("+-")) < 19:
            feed_numbers.add(int(t))
    want = {
        "both": len(csv_numbers & feed_numbers),
        "csv_only": len(csv_numbers - feed_numbers),
        "feed_only": len(feed_numbers - csv_numbers),
    }
    got = {r.status: r.tickets for r in feed.reconcile_feed_with_csv(spark, folder).collect()}
    assert got == want


def test_approx_plates_null_only_state_is_zero(spark):
    from ticketlens.operators.cleaning import raw_violations
    from ticketlens.schemas import RAW_NAMES

    # Made-up rows: NJ has only rows without a plate; NY has two plates, one repeated.
    def row(summons, state, plate):
        values = dict.fromkeys(RAW_NAMES, "")
        values.update(summons_number=summons, registration_state=state, plate_id=plate)
        return tuple(values[n] for n in RAW_NAMES)

    rows = [row("1", "NJ", None), row("2", "NJ", ""), row("3", "NY", "A1"), row("4", "NY", "A1"), row("5", "NY", "B2")]
    raw = raw_violations(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in RAW_NAMES)))
    states = spark.createDataFrame([("NY", "New York"), ("NJ", "New Jersey"), ("NJ", "New Jersey")], "code string, state string")
    got = {r.state: r.plates for r in quality.approx_plates_per_state(clean_violations(raw), states).collect()}
    assert got == {"New York": 2.0, "New Jersey": 0.0}
