"""Profiles that show broken, missing or contradicting data before the reports count it."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.parsing import feed_issue_date_sql, issue_date_sql, quoted, unreadable_number_sql, whole_number_sql
from ticketlens.operators.cleaning import clean_violations
from ticketlens.operators.counting import REPORT_FIRST_YEAR, REPORT_LAST_YEAR, count_by
from ticketlens.plans import duckdb_sql, feed
from ticketlens.schemas import FEED_FIELDS, VIOLATION_FIELDS
from ticketlens.sources import tables

KINDS = {f.source: "date" if f.source == "issue_date" else f.kind for f in VIOLATION_FIELDS}


# ---------------------------------------------------------------------------
# Fields of each file
# ---------------------------------------------------------------------------


#: Rows whose values one task counts at a time, and how many tasks may share out the raw rows. Up to 200 a task
#: passes its rows on without holding them in memory (``spark.shuffle.sort.bypassMergeThreshold``).
ROWS_PER_TASK = 100_000
MAX_DEALT = 200

#: Source files are hashed to so many groups, whose sizes decide which tasks get a file's rows.
FILE_GROUPS = 1000
FILE_GROUP_SQL = f"pmod(hash(source_file), {FILE_GROUPS})"


def rows_per_file_group(rows: DataFrame) -> list[int]:
    """The number of rows in each group of source files."""
    counts = dict(count_by(rows.selectExpr(f"{FILE_GROUP_SQL} AS file_group"), "file_group").collect())
    return [counts.get(group, 0) for group in range(FILE_GROUPS)]


def deal_by_file(rows: DataFrame, sizes: list[int], parts: int) -> DataFrame:
    """``rows`` dealt out evenly to ``parts`` tasks, file by file; the column ``part`` is a row's task.

    The groups of files, ``sizes`` rows each, are lined up and cut into equal
    parts. So a small file goes to one task or two, where its repeated values
    meet, and a large one is spread over as many as it fills.
    """
    starts = f"array({', '.join(map(str, accumulate(sizes, initial=0)))})"
    start, end = f"{starts}[{FILE_GROUP_SQL}]", f"{starts}[{FILE_GROUP_SQL} + 1]"
    place = f"{start} + pmod(xxhash64(monotonically_increasing_id() div 100), greatest({end} - {start}, 1))"
    part = F.expr(f"cast(({place}) * {parts} div {max(sum(sizes), 1)} % {parts} AS int)")
    return rows.withColumn("part", part).repartitionById(parts, F.col("part"))


def profile_files(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """A row for each ``source_file`` and field of the raw ``rows``: how many values are missing, invalid and different.

    ``topValue`` is the most frequent value, by code point the first of equally
    frequent ones, and ``topCount`` its number of rows. ``invalid`` counts numbers
    and issue dates that can't be read. Values are compared as stored; empty text
    is missing.

    All fields are counted in one pass, as (file, field, value). What follows works
    on different values only, and starts where they lie, so a file or a value that
    many rows share is spread over all tasks. A task holds the different values of
    its rows in memory, so ``rows`` are counted first and dealt out to more tasks
    the more there are, however the source is split. Each task gets the rows of few
    files, so fewer values have to be merged.
    """
    names = list(KINDS)
    sizes = rows_per_file_group(rows)
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(sum(sizes) / rows_per_task))
    rows = deal_by_file(rows.select("source_file", *names), sizes, min(tasks, MAX_DEALT))
    entries = ", ".join(f"named_struct('field', {i}, 'value', nullif({quoted(name)}, ''))" for i, name in enumerate(names))
    value = ["source_file", "field", "value"]
    counted = count_by(rows.selectExpr("part", "source_file", f"inline(array({entries}))"), "part", *value)
    values = counted.repartition(tasks, *value).groupBy(*value).agg(F.sum("count").alias("count"))
    places = lambda kind: ", ".join(str(i) for i, name in enumerate(names) if KINDS[name] == kind)
    unreadable = (
        f"CASE WHEN field IN ({places('int')}) THEN {unreadable_number_sql('value', 'int')}"
        f" WHEN field IN ({places('long')}) THEN {unreadable_number_sql('value', 'long')}"
        f" WHEN field IN ({places('date')}) THEN value IS NOT NULL AND {issue_date_sql('value')} IS NULL ELSE false END"
    )
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("count")).alias("count"), "value")))
    profiles = values.groupBy("source_file", "field").agg(
        F.sum("count").alias("rows"),
        total(F.col("value").isNull()).alias("missing"),
        total(F.expr(unreadable)).alias("invalid"),
        F.count("value").alias("distinctValues"),
        top.alias("top"),
    )
    return profiles.select(
        "source_file",
        F.get(F.lit(names), "field").alias("field"),
        "rows",
        "missing",
        "invalid",
        "distinctValues",
        F.col("top.value").alias("topValue"),
        F.coalesce(-F.col("top.count"), F.lit(0)).alias("topCount"),
    )


def profile_violation_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of every violations file, to spot broken, shifted or incomplete files."""
    return profile_files(tables.read_raw_violations(spark, folder, with_source_file=True))


# ---------------------------------------------------------------------------
# Agreement of feed and export
# ---------------------------------------------------------------------------


def field_agreement(rows: DataFrame, feed_tickets: DataFrame) -> DataFrame:
    """``(field, same, different, csvOnly, feedOnly, neither)``: how the two sources agree on the tickets they share.

    A ticket's values are all the different ones of its rows on a side. The field
    is the ``same`` if the sides share one, ``different`` if both have values but
    share none. Numbers and issue dates are compared as such, unreadable ones
    ignored; other text as stored.

    Rows of tickets that only one side has are dropped first. The others are
    taken apart into values, which are merged in steps, so no ticket's values are
    ever gathered, however many rows it has.
    """
    fields = [name for name in FEED_FIELDS if name != "summons_number"]
    ticket = f"{whole_number_sql(quoted('summons_number'), 'long')} AS ticket"

    def value(name: str, date_sql) -> str:
        column, kind = quoted(name), KINDS[name]
        if kind == "string":
            return f"nullif({column}, '') AS {column}"
        return f"CAST({date_sql(column) if kind == 'date' else whole_number_sql(column, kind)} AS STRING) AS {column}"

    def side(df: DataFrame, date_sql) -> DataFrame:
        return df.selectExpr(ticket, *[value(name, date_sql) for name in fields]).filter("ticket IS NOT NULL")

    csv, fetched = side(rows, issue_date_sql), side(feed_tickets, feed_issue_date_sql)
    shared = csv.select("ticket").distinct().join(fetched.select("ticket").distinct(), "ticket")
    entries = ", ".join(f"named_struct('field', {i}, 'value', {quoted(name)})" for i, name in enumerate(fields))

    def values(df: DataFrame, in_csv: bool) -> DataFrame:
        known = df.join(shared, "ticket", "left_semi")
        return known.selectExpr("ticket", f"{in_csv} AS csv", f"{not in_csv} AS feed", f"inline(array({entries}))")

    merged = values(csv, True).unionByName(values(fetched, False)).groupBy("ticket", "field", "value")
    merged = merged.agg(F.max("csv").alias("csv"), F.max("feed").alias("feed"))
    has = lambda condition: F.max(F.col("value").isNotNull() & condition)
    per_ticket = merged.groupBy("ticket", "field").agg(
        has(F.col("csv") & F.col("feed")).alias("both"), has(F.col("csv")).alias("csv"), has(F.col("feed")).alias("feed")
    )
    counts = per_ticket.groupBy("field").agg(
        F.count_if(F.expr("both")).alias("same"),
        F.count_if(F.expr("csv AND feed AND NOT both")).alias("different"),
        F.count_if(F.expr("csv AND NOT feed")).alias("csvOnly"),
        F.count_if(F.expr("feed AND NOT csv")).alias("feedOnly"),
        F.count_if(F.expr("NOT csv AND NOT feed")).alias("neither"),
    )
    every = rows.sparkSession.createDataFrame(list(enumerate(fields)), "field int, name string")
    found = every.join(counts, "field", "left")
    return found.select(F.col("name").alias("field"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:]])


def feed_field_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Field by field, whether feed and CSV export agree on the tickets they share."""
    return field_agreement(tables.read_raw_violations(spark, folder), feed.feed_tickets(spark, folder))


# ---------------------------------------------------------------------------
# Days out of line
# ---------------------------------------------------------------------------


def compare_days(clean: DataFrame, first: int = REPORT_FIRST_YEAR, last: int = REPORT_LAST_YEAR, factor: float = 2) -> DataFrame:
    """``(day, tickets, expected, unusual)`` for every day of the years ``first`` to ``last``.

    ``expected`` is the median of the same weekday in the four weeks before and
    after. A day is ``unusual`` if it has over ``factor`` times as many tickets, or
    so many times fewer. Days without tickets count as 0. The violations are
    counted first; only the calendar is compared.
    """
    counts = count_by(clean.filter("issueDate IS NOT NULL").select(F.to_date("issueDate").alias("day")), "day")
    span = f"sequence(DATE'{first:04}-01-01' - 28, DATE'{last:04}-12-31' + 28)"
    calendar = clean.sparkSession.range(1).selectExpr(f"explode({span}) AS day")
    days = calendar.join(counts, "day", "left").select("day", F.coalesce("count", F.lit(0)).alias("tickets"))
    weekday = Window.partitionBy(F.weekday("day")).orderBy("day")
    near = F.array_sort(F.array(*[step("tickets", n).over(weekday) for step in (F.lag, F.lead) for n in (1, 2, 3, 4)]))
    expected = (F.get(near, F.lit(3)) + F.get(near, F.lit(4))) / 2
    compared = days.withColumn("expected", expected).filter(F.year("day").between(first, last))
    unusual = (F.col("tickets") * factor < F.col("expected")) | (F.col("tickets") > F.col("expected") * factor)
    return compared.withColumn("unusual", unusual)


def unusual_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's tickets against what is usual for its weekday: holidays, storms, campaigns and lost data."""
    return compare_days(clean_violations(tables.read_raw_violations(spark, folder)))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs return, over the stored tables
# ---------------------------------------------------------------------------


def _value_sql(name: str, date: str) -> str:
    kind = KINDS[name]
    if kind == "string":
        return f"nullif({name}, '')"
    return f"CAST({date if kind == 'date' else duckdb_sql.whole_number_sql(name, kind)} AS VARCHAR)"


_CSV_DATE = f"try_strptime(regexp_extract(issue_date, '{duckdb_sql.ISSUE_DATE_RE}', 1), '%m/%d/%Y')"
_FEED_DATE = f"coalesce(try_strptime(issue_date[1:10], ['%Y-%m-%d', '%Y/%m/%d']), {_CSV_DATE})"

PROFILE_FILES_SQL = " UNION ALL ".join(
    f"""SELECT source_file, '{name}' AS field, CAST(sum(n) AS BIGINT) AS rows,
  CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS missing,
  CAST(coalesce(sum(n) FILTER (v IS NOT NULL AND r IS NULL), 0) AS BIGINT) AS invalid, count(v) AS distinctValues,
  first(v ORDER BY v IS NULL, n DESC, v) AS topValue, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS topCount
FROM (SELECT source_file, nullif({name}, '') AS v, any_value({_value_sql(name, _CSV_DATE)}) AS r, count(*) AS n
  FROM violation_rows GROUP BY ALL) GROUP BY source_file"""
    for name in KINDS
)


def _agreement_sql() -> str:
    fields = [name for name in FEED_FIELDS if name != "summons_number"]
    number = duckdb_sql.whole_number_sql("summons_number", "long")
    sets = lambda date: ", ".join(f"list(DISTINCT {_value_sql(name, date)}) FILTER ({_value_sql(name, date)} IS NOT NULL) AS {name}" for name in fields)
    counts = " UNION ALL ".join(
        f"""SELECT '{name}' AS field, count(*) FILTER (list_has_any(c.{name}, f.{name})) AS same,
  count(*) FILTER (NOT list_has_any(c.{name}, f.{name})) AS different,
  count(*) FILTER (c.{name} IS NOT NULL AND f.{name} IS NULL) AS csvOnly,
  count(*) FILTER (c.{name} IS NULL AND f.{name} IS NOT NULL) AS feedOnly,
  count(*) FILTER (c.{name} IS NULL AND f.{name} IS NULL) AS neither FROM c JOIN f USING (ticket)"""
        for name in fields
    )
    return f"""WITH feed AS ({feed.FEED_TICKETS_SQL}),
c AS (SELECT {number} AS ticket, {sets(_CSV_DATE)} FROM violation_rows GROUP BY 1),
f AS (SELECT {number} AS ticket, {sets(_FEED_DATE)} FROM feed GROUP BY 1) {counts}"""


FIELD_AGREEMENT_SQL = _agreement_sql()

UNUSUAL_DAYS_SQL = duckdb_sql.with_clean("""
, days AS (SELECT CAST(d AS DATE) AS day, (SELECT count(*) FROM clean WHERE issueDate = d) AS tickets
  FROM generate_series(TIMESTAMP '2013-12-04', TIMESTAMP '2020-01-28', INTERVAL 1 DAY) AS s(d)),
compared AS (SELECT a.day, a.tickets, median(b.tickets) AS expected FROM days a JOIN days b
  ON abs(a.day - b.day) IN (7, 14, 21, 28) WHERE year(a.day) BETWEEN 2014 AND 2019 GROUP BY a.day, a.tickets)
SELECT *, tickets * 2 < expected OR tickets > expected * 2 AS unusual FROM compared""")
