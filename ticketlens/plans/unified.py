"""The CSV export and the JSON feed as one table of tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators.cleaning import clean_violations
from ticketlens.plans import duckdb_sql, feed
from ticketlens.schemas import CLEAN_VIOLATION_SCHEMA
from ticketlens.sources import tables


def newest_name_first(name: str) -> Column:
    """Text that sorts in the opposite order of ``name``: its hex digits mirrored, and an end above them all. Null is last."""
    mirrored = F.translate(F.hex(F.col(name)), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.coalesce(F.concat(mirrored, F.lit("G")), F.lit("H"))


def unify(clean: DataFrame, clean_feed: DataFrame) -> DataFrame:
    """One row for each summons number of either side: the 16 clean columns and ``source`` (both, csv or feed).

    ``clean`` carries ``source_file`` and ``clean_feed`` carries ``fetched_at``. A
    number keeps one whole row: of the CSV export if it has one, from the file with
    the greatest name, else of the feed page fetched last. Rows still alike in
    that are told apart by their columns in order, nulls last.

    Each row becomes a value that sorts by this precedence, and the smallest value
    of a number wins. Tasks reduce their own rows first, so a number with very many
    rows moves as one row a task, and the order of the input doesn't matter.
    """
    columns = CLEAN_VIOLATION_SCHEMA.names
    in_order = F.struct(*[F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in columns])

    def side(df: DataFrame, number: int, file: Column, age: Column) -> DataFrame:
        row = F.struct(F.lit(number).alias("side"), file.alias("file"), age.alias("age"), in_order.alias("row"))
        return df.select("summonsNumber", row.alias("best"))

    csv = side(clean, 0, newest_name_first("source_file"), F.lit(0).cast("bigint"))
    fetched = side(clean_feed, 1, F.lit(""), F.coalesce(-F.unix_micros("fetched_at"), F.lit(2**63 - 1)))
    best = csv.unionByName(fetched).groupBy("summonsNumber")
    best = best.agg(F.min("best").alias("best"), F.max("best.side").alias("last_side"))
    source = F.when(F.col("best.side") == 1, "feed").when(F.col("last_side") == 1, "both").otherwise("csv")
    return best.select(*[F.col("best.row")[c]["value"].alias(c) for c in columns], source.alias("source"))


def unify_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """A single record per ticket from both sources."""
    raw = tables.read_raw_violations(spark, folder, with_source_file=True)
    pages = feed.feed_tickets(spark, folder, keep=("fetched_at",))
    return unify(clean_violations(raw, keep=("source_file",)), feed.clean_feed_violations(pages, keep=("fetched_at",)))


def _unified_sql() -> str:
    """The same by ranking all rows of a number."""
    feed_fields = [f"t ->> '{name}' AS {name}" for name in feed.FEED_FIELDS]
    missing = [f"CAST(NULL AS VARCHAR) AS {name}" for name in feed.RAW_NAMES if name not in feed.FEED_FIELDS]
    pages = (
        f"SELECT fetched_at, {', '.join(feed_fields + missing)} FROM feed_payloads, unnest(CAST(payload AS JSON[])) AS u(t)"
    )
    iso = r"^ *([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})([^0-9]|$)"
    parts = " || '-' || ".join(f"regexp_extract(issue_date, '{iso}', {i})" for i in (1, 2, 3))
    csv_date = f"try_strptime(regexp_extract(issue_date, '{duckdb_sql.ISSUE_DATE_RE}', 1), '%m/%d/%Y')"
    csv_rows = duckdb_sql.CLEAN_VIOLATIONS_SQL.replace(f"{csv_date} AS issueDate", f"{csv_date} AS issueDate, source_file")
    csv_rows = csv_rows.replace("AS issueYear FROM", "AS issueYear, source_file FROM")
    feed_rows = duckdb_sql.CLEAN_VIOLATIONS_SQL.replace("FROM violation_rows", "FROM pages")
    feed_rows = feed_rows.replace(
        f"{csv_date} AS issueDate", f"coalesce(try_strptime({parts}, '%Y-%m-%d'), {csv_date}) AS issueDate, fetched_at"
    ).replace("AS issueYear FROM", "AS issueYear, fetched_at FROM")
    columns = ", ".join(CLEAN_VIOLATION_SCHEMA.names)
    order = ", ".join(f"{name} ASC NULLS LAST" for name in CLEAN_VIOLATION_SCHEMA.names)
    return f"""
WITH pages AS ({pages}),
sides AS (SELECT *, NULL AS fetched_at, 'csv' AS side FROM ({csv_rows}) UNION ALL BY NAME
  SELECT *, NULL AS source_file, 'feed' AS side FROM ({feed_rows})),
ranked AS (SELECT *, count(DISTINCT side) OVER (PARTITION BY summonsNumber) AS sides, row_number() OVER (
    PARTITION BY summonsNumber ORDER BY side, source_file DESC NULLS LAST, fetched_at DESC NULLS LAST, {order}) AS place FROM sides)
SELECT {columns}, CASE WHEN sides = 2 THEN 'both' ELSE side END AS source FROM ranked WHERE place = 1"""


UNIFIED_TICKETS_SQL = _unified_sql()
