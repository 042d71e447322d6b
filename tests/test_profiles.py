"""File profiles, field agreement and unusual days against plain Python. All rows are made up."""

import datetime
import random
import statistics
from collections import Counter, defaultdict

from fixture_rows import raw_rows
from pyspark.sql import functions as F
from ticketlens.plans import profiles
from ticketlens.schemas import CLEAN_VIOLATION_SCHEMA, FEED_FIELDS, RAW_NAMES


def frame(spark, rows, names):
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], ", ".join(f"{name} string" for name in names))


def test_file_profiles(spark):
    rng = random.Random(1)
    values = {
        "summons_number": ["1", " 2 ", "x", "99999999999", "", None], "violation_code": ["21", "99999999999", "38.0", None],
        "issue_date": ["1/2/2018", "02/30/2018", "2018-01-01", ""], "street_name": ["é", "e", "E ", "", None],
    }
    bad = {"x", "38.0", "02/30/2018", "2018-01-01"}
    rows = [{name: rng.choice(some) for name, some in values.items()} | {"source_file": rng.choice("ab")} for _ in range(200)]
    got = {(r.source_file, r.field): tuple(r)[2:] for r in profiles.profile_files(frame(spark, rows, [*RAW_NAMES, "source_file"])).collect()}
    assert len(got) == 2 * len(RAW_NAMES)
    for (file, name), found in got.items():
        own = [r.get(name) or None for r in rows if r["source_file"] == file]
        counts = Counter(v for v in own if v is not None)
        top = min(counts.items(), key=lambda item: (-item[1], item[0]), default=(None, 0))
        invalid = sum(n for v, n in counts.items() if v in bad or (name, v) == ("violation_code", "99999999999"))
        assert found == (len(own), own.count(None), invalid, len(counts), *top), (file, name)


def test_more_rows_are_profiled_by_more_tasks(spark):
    rows = [{"source_file": "a", "plate_id": str(i % 150), "violation_code": "21"} for i in range(300)]
    raw = frame(spark, rows, [*RAW_NAMES, "source_file"]).coalesce(1)
    profile = profiles.profile_files(raw, rows_per_task=10)
    assert profile._jdf.queryExecution().toString().count(", 30), REPARTITION_BY_NUM") >= 2
    found = {r.field: (r.distinctValues, r.topValue, r.topCount) for r in profile.collect()}
    assert (found["plate_id"], found["violation_code"]) == ((150, "0", 2), (1, "21", 300))


def test_small_files_go_to_few_tasks_and_large_ones_to_many(spark):
    rows = spark.range(100_000).selectExpr("if(id % 2 = 0, 'large', string(id % 40)) AS source_file")
    dealt = profiles.deal_by_file(rows, profiles.rows_per_file_group(rows), 10)
    found = dealt.groupBy("source_file", F.spark_partition_id().alias("task")).count().collect()
    tasks, sizes = Counter(r.source_file for r in found), Counter()
    for r in found:
        sizes[r.task] += r["count"]
    assert len(sizes) == 10 and sum(sizes.values()) == 100_000 and max(sizes.values()) < 14_000
    assert tasks.pop("large") >= 5
    assert len(tasks) == 20 and max(tasks.values()) <= 2


def test_profile_without_file_names_or_rows(spark):
    rows = [{"source_file": file, "plate_id": plate} for file, plate in [(None, "A"), (None, "A"), (None, ""), ("", "B"), ("", None)]]
    raw = frame(spark, rows, [*RAW_NAMES, "source_file"])
    found = {r.source_file: tuple(r)[2:] for r in profiles.profile_files(raw).filter("field = 'plate_id'").collect()}
    assert found == {None: (3, 1, 0, 1, "A", 2), "": (2, 1, 0, 1, "B", 1)}
    assert profiles.profile_files(raw.limit(0)).collect() == []


def test_field_agreement(spark):
    rng = random.Random(2)
    csv_values = {"violation_code": ["21", "021", "x", None], "issue_date": ["1/2/2018", "01/03/2018", "?"], "plate_id": ["A", "a", "", None]}
    feed_values = {"violation_code": [" 21", "22", None], "issue_date": ["2018-01-02T00:00:00.000", "2018/01/03", None], "plate_id": ["A", "B", None]}
    number = {"21": 21, "021": 21, " 21": 21, "22": 22, "1/2/2018": 2, "01/03/2018": 3, "2018-01-02T00:00:00.000": 2, "2018/01/03": 3}
    pick = lambda values: {name: rng.choice(some) for name, some in values.items()} | {"summons_number": rng.choice([str(rng.randrange(80)), f" {rng.randrange(80)}", "n/a"])}
    sides = [pick(csv_values) for _ in range(150)], [pick(feed_values) for _ in range(90)]
    held = [defaultdict(set), defaultdict(set)]
    tickets = [{int(r["summons_number"]) for r in side if r["summons_number"] != "n/a"} for side in sides]
    for side, own in zip(sides, held):
        for r in side:
            for name in csv_values:
                value = r[name] if name == "plate_id" else number.get(r[name])
                if r["summons_number"] != "n/a" and value:
                    own[int(r["summons_number"]), name].add(value)
    want = {}
    for name in FEED_FIELDS:
        kinds = Counter()
        for ticket in tickets[0] & tickets[1]:
            a, b = (own.get((ticket, name), set()) for own in held)
            kinds[0 if a & b else 1 if a and b else 2 if a else 3 if b else 4] += 1
        want[name] = tuple(kinds[i] for i in range(5))
    del want["summons_number"]
    got = profiles.field_agreement(frame(spark, sides[0], RAW_NAMES), frame(spark, sides[1], FEED_FIELDS))
    assert {r.field: tuple(r)[1:] for r in got.collect()} == want
    nothing = profiles.field_agreement(raw_rows(spark).limit(0), frame(spark, [], FEED_FIELDS)).collect()
    assert len(nothing) == 34 and {tuple(r)[1:] for r in nothing} == {(0, 0, 0, 0, 0)}


def test_unusual_days(spark):
    rng, day = random.Random(3), datetime.timedelta(days=1)
    start = datetime.datetime(2015, 12, 1)
    counts = {start + day * i: rng.choice([0, 1, 2, 3, 9]) for i in range(450)}
    columns = CLEAN_VIOLATION_SCHEMA.simpleString()
    row = lambda when: tuple(when if name == "issueDate" else None for name in CLEAN_VIOLATION_SCHEMA.names)
    clean = spark.createDataFrame([row(when) for when, n in counts.items() for _ in range(n)] + [row(None)], columns)
    got = profiles.compare_days(clean, 2016, 2016, factor=1.5).collect()
    assert len(got) == 366
    for r in got:
        when = datetime.datetime.combine(r.day, datetime.time())
        expected = statistics.median(counts.get(when + day * 7 * i, 0) for i in (-4, -3, -2, -1, 1, 2, 3, 4))
        tickets = counts.get(when, 0)
        assert (r.tickets, r.expected, r.unusual) == (tickets, expected, tickets * 1.5 < expected or tickets > expected * 1.5)
