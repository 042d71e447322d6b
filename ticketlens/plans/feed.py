"""Jobs over the per-fiscal-year JSON violations feed.

The feed is stored as fetched pages (``feed_payloads``: payload_id,
fiscal_year, page, fetched_at, payload). ``fiscal_year`` names the feed a page
came from; it is never derived from a ticket's issue date. Feed tickets carry
every field as text, so codes are normalised before they meet the code list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.parsing import feed_issue_date_sql, whole_number
from ticketlens.operators.cleaning import clean_violations
from ticketlens.operators.counting import count_by, count_by_lookup, sort_report
from ticketlens.plans import reports, duckdb_sql
from ticketlens.schemas import FEED_FIELDS, RAW_NAMES
from ticketlens.sources import tables
from ticketlens.sources.json import flatten_feed_payloads, read_feed_payloads


def feed_tickets(spark: SparkSession, folder: str, fiscal_years=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ticket object of every stored page, with its 35 text fields."""
    payloads = read_feed_payloads(spark, tables.table_path(folder, "feed_payloads"))
    return flatten_feed_payloads(payloads, fiscal_years, keep)


def first_fetches(payloads: DataFrame) -> DataFrame:
    """Stored pages without repeated fetches: of the fetches of one page (same fiscal year, page
    number and identical payload) only the earliest ``payload_id`` is kept.

    Fetches are compared by a SHA-256 digest of the payload, so grouping
    shuffles about 40 bytes per page, and the earliest id per group is found
    with map-side partial aggregation (a page fetched very often costs one
    row per task). The repeats are few; Spark broadcasts their ids when they
    measure small, and joins by shuffle otherwise.
    """
    digests = payloads.filter(F.col("payload").isNotNull()).select(
        "payload_id", "fiscal_year", "page", F.sha2("payload", 256).alias("digest")
    )
    first = digests.groupBy("fiscal_year", "page", "digest").agg(F.min("payload_id").alias("payload_id"))
    repeats = digests.select("payload_id").join(first.select("payload_id"), "payload_id", "left_anti")
    return payloads.join(repeats, "payload_id", "left_anti")


def feed_tickets_deduplicated(spark: SparkSession, folder: str, fiscal_years=None) -> DataFrame:
    """Feed tickets with every page counted once, however often it was fetched."""
    payloads = read_feed_payloads(spark, tables.table_path(folder, "feed_payloads"))
    return flatten_feed_payloads(first_fetches(payloads), fiscal_years)


def _sorted(df: DataFrame, key: str) -> DataFrame:
    return sort_report(df, F.asc_nulls_last("fiscal_year"), F.desc("count"), F.asc_nulls_last(key))


def feed_state_counts(feed: DataFrame, states: DataFrame) -> DataFrame:
    """``(fiscal_year, state, count)``: feed tickets per feed year and state name."""
    counts = count_by_lookup(feed, "registration_state", states, "code", "state", "state", by=["fiscal_year"])
    return _sorted(counts, "state")


def feed_plate_type_counts(feed: DataFrame, plate_types: DataFrame) -> DataFrame:
    """``(fiscal_year, plateType, count)``: feed tickets per feed year and plate-type description."""
    counts = count_by_lookup(feed, "plate_type", plate_types, "plateType", "description", "plateType", by=["fiscal_year"])
    return _sorted(counts, "plateType")


def _with_code(feed: DataFrame) -> DataFrame:
    return feed.select("fiscal_year", whole_number("violation_code", "int").alias("violationCode"))


def feed_definition_counts(feed: DataFrame, codes: DataFrame) -> DataFrame:
    """``(fiscal_year, definition, count)``: feed tickets per feed year and code-list definition."""
    counts = count_by_lookup(_with_code(feed), "violationCode", codes, "code", "definition", "definition", by=["fiscal_year"])
    return _sorted(counts, "definition")


def feed_code_counts(feed: DataFrame) -> DataFrame:
    """``(fiscal_year, violationCode, count)``: feed tickets per feed year and numeric code, null kept."""
    return _sorted(count_by(_with_code(feed), "fiscal_year", "violationCode"), "violationCode")


def load_violation_feed(spark: SparkSession, folder: str, fiscal_years=None) -> DataFrame:
    """Feed tickets, optionally of some fiscal years only (the filter reaches the page scan)."""
    return feed_tickets(spark, folder, fiscal_years)


def feed_report_state_per_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    return feed_state_counts(feed_tickets(spark, folder), tables.read_states(spark, folder))


def feed_report_plate_type_per_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plate_type_counts(feed_tickets(spark, folder), tables.read_plate_types(spark, folder))


def feed_report_definition_per_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    return feed_definition_counts(feed_tickets(spark, folder), tables.read_violation_codes(spark, folder))


def feed_report_violation_code_per_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    return feed_code_counts(feed_tickets(spark, folder))


RECONCILE_STATUSES = ("both", "csv_only", "feed_only")


def reconcile_summonses(clean: DataFrame, feed: DataFrame) -> DataFrame:
    """``(status, tickets)``: distinct summons numbers in both sources, the CSV only, or the feed only.

    Both sides are reduced to distinct numbers with a source flag in one
    aggregation (partial aggregation removes repeats before the shuffle); the
    three statuses are then summed into one row and unpivoted, so all three
    are always present, 0 when empty.
    """
    csv_side = clean.select(F.col("summonsNumber").alias("n"), F.lit(1).alias("in_csv"), F.lit(0).alias("in_feed"))
    feed_side = feed.select(
        whole_number("summons_number", "long").alias("n"), F.lit(0).alias("in_csv"), F.lit(1).alias("in_feed")
    ).filter(F.col("n").isNotNull())
    per_number = csv_side.unionByName(feed_side).groupBy("n").agg(
        F.max("in_csv").alias("in_csv"), F.max("in_feed").alias("in_feed")
    )
    both = (F.col("in_csv") == 1) & (F.col("in_feed") == 1)
    totals = per_number.agg(
        F.count(F.when(both, 1)).alias("both"),
        F.count(F.when((F.col("in_csv") == 1) & ~both, 1)).alias("csv_only"),
        F.count(F.when((F.col("in_feed") == 1) & ~both, 1)).alias("feed_only"),
    )
    rows = totals.select(F.expr("stack(3, 'both', both, 'csv_only', csv_only, 'feed_only', feed_only) AS (status, tickets)"))
    return rows.select("status", F.col("tickets").cast("long").alias("tickets"))


def reconcile_feed_with_csv(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_violations(tables.read_raw_violations(spark, folder))
    return reconcile_summonses(clean, feed_tickets(spark, folder))


def feed_as_raw_violations(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feed tickets laid out as raw violation rows; fields the feed lacks are null."""
    have = set(feed.columns)
    return feed.select(*[(F.col(n) if n in have else F.lit(None).cast("string")).alias(n) for n in RAW_NAMES], *keep)


def clean_feed_violations(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feed tickets cleaned like CSV rows, with the feed's own issue-date layouts, and the ``keep`` columns."""
    return clean_violations(feed_as_raw_violations(feed, keep), date_sql=feed_issue_date_sql, keep=keep)


def report_suite_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The 23 count reports computed from the JSON feed, as ``(report, key, count)``."""
    clean = clean_feed_violations(feed_tickets(spark, folder))
    return reports.report_rows(
        clean,
        tables.read_plate_types(spark, folder),
        tables.read_states(spark, folder),
        tables.read_violation_codes(spark, folder),
    )


def _feed_fields_sql() -> str:
    return ", ".join(f"t ->> '{n}' AS {n}" for n in FEED_FIELDS)


# DuckDB SQL stating what the feed jobs return, over the stored tables.
FEED_TICKETS_SQL = (
    "SELECT payload_id, fiscal_year, " + _feed_fields_sql()
    + " FROM feed_payloads, unnest(CAST(payload AS JSON[])) AS u(t)"
)


def with_feed(body: str) -> str:
    """``body`` with ``clean``, ``codes`` and ``feed`` defined."""
    return f"WITH clean AS ({duckdb_sql.CLEAN_VIOLATIONS_SQL}), codes AS ({duckdb_sql.VIOLATION_CODES_SQL}), feed AS ({FEED_TICKETS_SQL}) {body}"


FEED_BY_STATE_SQL = with_feed("""
SELECT f.fiscal_year, s.state, count(*) AS count FROM feed f JOIN state_codes s ON f.registration_state = s.code
GROUP BY f.fiscal_year, s.state""")

FEED_BY_PLATE_TYPE_SQL = with_feed("""
SELECT f.fiscal_year, p.description AS plateType, count(*) AS count FROM feed f JOIN plate_codes p ON f.plate_type = p.plate_type
GROUP BY f.fiscal_year, p.description""")

FEED_BY_DEFINITION_SQL = with_feed(f"""
SELECT f.fiscal_year, d.definition, count(*) AS count FROM feed f
JOIN codes d ON {duckdb_sql.whole_number_sql('f.violation_code', 'int')} = d.code
GROUP BY f.fiscal_year, d.definition""")

FEED_BY_CODE_SQL = with_feed(f"""
SELECT fiscal_year, {duckdb_sql.whole_number_sql('violation_code', 'int')} AS violationCode, count(*) AS count
FROM feed GROUP BY ALL""")

SUMMONS_RECONCILIATION_SQL = with_feed(f"""
, n AS (
  SELECT coalesce(c.n, f.n) AS n, c.n IS NOT NULL AS in_csv, f.n IS NOT NULL AS in_feed
  FROM (SELECT DISTINCT summonsNumber AS n FROM clean) c
  FULL OUTER JOIN (SELECT DISTINCT {duckdb_sql.whole_number_sql('summons_number', 'long')} AS n FROM feed) f
  ON c.n = f.n WHERE coalesce(c.n, f.n) IS NOT NULL)
SELECT s.status, CAST(coalesce(count(n.n), 0) AS BIGINT) AS tickets
FROM (VALUES ('both'), ('csv_only'), ('feed_only')) s(status)
LEFT JOIN n ON s.status = CASE WHEN in_csv AND in_feed THEN 'both' WHEN in_csv THEN 'csv_only' ELSE 'feed_only' END
GROUP BY s.status ORDER BY s.status""").replace(") , n AS (", "), n AS (")

DEDUPLICATED_FEED_TICKETS_SQL = (
    "SELECT payload_id, fiscal_year, " + _feed_fields_sql()
    + " FROM (SELECT *, min(payload_id) OVER (PARTITION BY fiscal_year, page, sha256(payload)) AS first_id"
    " FROM feed_payloads WHERE payload IS NOT NULL) p, unnest(CAST(payload AS JSON[])) AS u(t)"
    " WHERE payload_id = first_id"
)
