"""Data-quality views of the clean violations: what the reports lose or repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.parsing import fiscal_year, parse_issue_date
from ticketlens.operators.cleaning import clean_violations, is_kept, type_violations
from ticketlens.operators.counting import count_by, sort_report
from ticketlens.plans import duckdb_sql
from ticketlens.schemas import CLEAN_VIOLATION_SCHEMA
from ticketlens.sources import tables
from ticketlens.sources.json import read_feed_payloads


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_violations(tables.read_raw_violations(spark, folder))


def top_plates_of(clean: DataFrame, k: int = 20) -> DataFrame:
    """``(plateId, count, rank)``: the ``k`` plates with the most violations.

    Plates are compared as stored; null plates are left out; ties go to the
    smaller plateId. Counting is map-side combined, so a fleet plate holding a
    large share of all rows costs one row per task; the top ``k`` are picked
    per partition before the final merge.
    """
    counts = count_by(clean.filter(F.col("plateId").isNotNull()), "plateId")
    order = [F.desc("count"), F.asc("plateId")]
    top = counts.orderBy(*order).limit(int(k))
    return top.select("plateId", "count", F.row_number().over(Window.orderBy(*order)).alias("rank"))


def top_plates(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return top_plates_of(_clean(spark, folder), k)


def unmatched_keys(clean: DataFrame, plate_types: DataFrame, states: DataFrame, codes: DataFrame) -> DataFrame:
    """``(lookup, key, count)``: fact key values that match no lookup entry, with their row counts.

    One scan: each clean row yields its three (lookup, key) entries, counted
    with map-side partial aggregation; the counts are anti-joined once with
    the lookups' keys. A null key matches nothing and is reported as null.
    """
    entries = F.array(
        F.struct(F.lit("plate_type").alias("lookup"), F.col("plateType").alias("key")),
        F.struct(F.lit("state").alias("lookup"), F.col("registrationState").alias("key")),
        F.struct(F.lit("violation_code").alias("lookup"), F.col("violationCode").cast("string").alias("key")),
    )
    counts = clean.select(F.inline(entries)).groupBy("lookup", "key").agg(F.count(F.lit(1)).alias("count"))
    known = (
        plate_types.select(F.lit("plate_type").alias("lookup"), F.col("plateType").alias("key"))
        .unionByName(states.select(F.lit("state").alias("lookup"), F.col("code").alias("key")))
        .unionByName(codes.select(F.lit("violation_code").alias("lookup"), F.col("code").cast("string").alias("key")))
        .filter(F.col("key").isNotNull())
        .distinct()
    )
    return counts.join(known, ["lookup", "key"], "left_anti")


def unmatched_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_keys(
        _clean(spark, folder),
        tables.read_plate_types(spark, folder),
        tables.read_states(spark, folder),
        tables.read_violation_codes(spark, folder),
    )


def duplicate_summons_of(clean: DataFrame) -> DataFrame:
    """``(summonsNumber, count, versions)`` for summons numbers on two or more clean rows.

    ``versions`` counts distinct rows among them (all 16 columns, nulls equal).
    Rows are told apart by a SHA-256 digest, so one scan shuffles a number and
    a digest for each row; equal rows are counted before they move, and a
    number with many versions is spread over many tasks first.
    """
    row = F.to_json(F.struct(*CLEAN_VIOLATION_SCHEMA.fieldNames()), {"ignoreNullFields": "false"})
    versions = clean.select("summonsNumber", F.sha2(row, 256).alias("digest")).groupBy("summonsNumber", "digest")
    per_number = versions.agg(F.count(F.lit(1)).alias("n")).groupBy("summonsNumber").agg(
        F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).alias("versions")
    )
    return per_number.filter(F.col("count") >= 2).orderBy(F.desc("count"), "summonsNumber")


def duplicate_summonses(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_summons_of(_clean(spark, folder))


FILE_FISCAL_YEAR_PATTERN = r"fy([0-9]{4})"


def filing_lag_of(raw: DataFrame) -> DataFrame:
    """``(file_fiscal_year, issue_fiscal_year, lag, count)`` over the rows cleaning keeps.

    The file's fiscal year comes from its name (``..._fy2016_...``); the
    issue's from the parsed issue date (July to June). ``lag`` is their
    difference: 0 for rows filed in their own year, 1 or 2 for late rows.
    Rows without a readable date or file year form null groups.
    """
    kept = raw.filter(is_kept()).select(
        F.regexp_extract("source_file", FILE_FISCAL_YEAR_PATTERN, 1).try_cast("int").alias("file_fiscal_year"),
        fiscal_year(parse_issue_date("issue_date")).alias("issue_fiscal_year"),
    )
    counts = kept.groupBy("file_fiscal_year", "issue_fiscal_year").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "file_fiscal_year",
        "issue_fiscal_year",
        (F.col("file_fiscal_year") - F.col("issue_fiscal_year")).alias("lag"),
        "count",
    ).transform(lambda df: sort_report(df, F.asc_nulls_last("file_fiscal_year"), F.asc_nulls_last("issue_fiscal_year")))


def filing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows sit in a file of a later fiscal year than their issue date."""
    return filing_lag_of(tables.read_raw_violations(spark, folder, with_source_file=True))


# Borough names and the county spellings tickets use for them (matched after
# trimming spaces and upper-casing).
BOROUGH_SPELLINGS = {
    "Manhattan": ("NY", "MN", "MAN", "NEW YORK"),
    "Brooklyn": ("K", "BK", "KINGS"),
    "Queens": ("Q", "QN", "QNS", "QUEENS"),
    "Bronx": ("BX", "BRONX"),
    "Staten Island": ("R", "ST", "RICH", "RICHMOND"),
}


def borough_of(county: Column) -> Column:
    """The borough a county spelling names, or null for a missing or unknown spelling."""
    pairs = [F.lit(x) for name, spellings in BOROUGH_SPELLINGS.items() for sp in spellings for x in (sp, name)]
    return F.element_at(F.create_map(*pairs), F.upper(F.trim(county)))


def borough_counts(typed: DataFrame) -> DataFrame:
    """``(borough, count)``: violations per borough from the typed table's county spellings.

    Rows are counted per raw spelling first (map-side combined), then the few
    spellings are folded into boroughs; unknown and missing spellings form
    the null borough, so the counts sum to the row count.
    """
    per_spelling = count_by(typed.select("violationCounty"), "violationCounty")
    folded = per_spelling.groupBy(borough_of(F.col("violationCounty")).alias("borough")).agg(
        F.sum("count").cast("long").alias("count")
    )
    return sort_report(folded, F.desc("count"), F.asc_nulls_last("borough"))


def report_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Clean violations per borough, folding the county spellings (K, KINGS, BK, ...)."""
    return borough_counts(type_violations(tables.read_raw_violations(spark, folder)))


def refetched_pages(pages: DataFrame) -> DataFrame:
    """``(fiscal_year, page, fetches, first_payload_id, tickets)`` for pages fetched more than once alike.

    Pages are grouped by feed year, page number and a SHA-256 digest of the
    payload, so the shuffle carries 32 bytes per page instead of the page
    text. ``tickets`` is the number of ticket objects in one copy; every
    further fetch repeats them in the flattened feed. Failed fetches (null
    payload) are left out.
    """
    digests = pages.filter(F.col("payload").isNotNull()).select(
        "fiscal_year",
        "page",
        "payload_id",
        F.sha2("payload", 256).alias("digest"),
        F.json_array_length("payload").alias("tickets"),
    )
    grouped = digests.groupBy("fiscal_year", "page", "digest").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("payload_id").alias("first_payload_id"),
        F.max("tickets").alias("tickets"),
    )
    repeated = grouped.filter(F.col("fetches") > 1).select(
        "fiscal_year", "page", F.col("fetches").cast("long").alias("fetches"), "first_payload_id", F.col("tickets").cast("long").alias("tickets")
    )
    return repeated.orderBy("fiscal_year", "page", "first_payload_id")


def feed_refetched_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Feed pages fetched more than once with identical payloads."""
    return refetched_pages(read_feed_payloads(spark, tables.table_path(folder, "feed_payloads")))


# Sketch precision: 2^14 buckets, a relative standard error of about 0.8%.
HLL_LG_K = 14


def approx_plates_per_state(clean: DataFrame, states: DataFrame) -> DataFrame:
    """``(state, plates)``: estimated distinct non-null plates per state name.

    One mergeable HyperLogLog sketch is built per state code during the scan;
    only those sketches meet the state lookup, and the sketches of codes
    sharing a name are merged before the estimate. A code listed twice does
    not change a distinct count.
    """
    sketches = clean.groupBy("registrationState").agg(F.hll_sketch_agg("plateId", HLL_LG_K).alias("sketch"))
    lk = states.select("code", "state")
    joined = sketches.join(lk, sketches["registrationState"] == lk["code"], "inner")
    merged = joined.groupBy("state").agg(F.hll_union_agg("sketch").alias("sketch"))
    estimates = merged.select("state", F.hll_sketch_estimate("sketch").cast("double").alias("plates"))
    return sort_report(estimates, F.desc("plates"), F.asc_nulls_last("state"))


def approx_distinct_plates_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return approx_plates_per_state(_clean(spark, folder), tables.read_states(spark, folder))


# DuckDB SQL stating what the exact data-quality jobs return, over the stored tables.
TOP_20_PLATES_SQL = duckdb_sql.with_clean("""
SELECT plateId, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, plateId ASC) AS INTEGER) AS rank
FROM clean WHERE plateId IS NOT NULL GROUP BY plateId ORDER BY count DESC, plateId ASC LIMIT 20""")

UNMATCHED_LOOKUP_KEYS_SQL = duckdb_sql.with_clean("""
SELECT 'plate_type' AS lookup, plateType AS key, count(*) AS count FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM plate_codes p WHERE p.plate_type = c.plateType) GROUP BY plateType
UNION ALL
SELECT 'state', registrationState, count(*) FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM state_codes s WHERE s.code = c.registrationState) GROUP BY registrationState
UNION ALL
SELECT 'violation_code', CAST(violationCode AS VARCHAR), count(*) FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM codes d WHERE d.code = c.violationCode) GROUP BY violationCode""")

DUPLICATE_SUMMONSES_SQL = duckdb_sql.with_clean("""
SELECT summonsNumber, CAST(sum(n) AS BIGINT) AS count, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM clean GROUP BY ALL) GROUP BY summonsNumber HAVING sum(n) >= 2""")

FILING_LAG_SQL = f"""
SELECT file_fiscal_year, issue_fiscal_year, file_fiscal_year - issue_fiscal_year AS lag, count(*) AS count FROM (
  SELECT TRY_CAST(nullif(regexp_extract(source_file, 'fy([0-9]{{4}})', 1), '') AS INTEGER) AS file_fiscal_year,
         CAST(year(d) + CASE WHEN month(d) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS issue_fiscal_year
  FROM (SELECT source_file, try_strptime(regexp_extract(issue_date, '{duckdb_sql.ISSUE_DATE_RE}', 1), '%m/%d/%Y') AS d
        FROM violation_rows WHERE {duckdb_sql.KEPT_ROWS_SQL}))
GROUP BY ALL ORDER BY file_fiscal_year NULLS LAST, issue_fiscal_year NULLS LAST"""

BOROUGH_COUNTS_SQL = f"""
WITH typed AS ({duckdb_sql.TYPED_VIOLATIONS_SQL}),
spellings(spelling, borough) AS (VALUES {", ".join(f"('{sp}', '{name}')" for name, sps in BOROUGH_SPELLINGS.items() for sp in sps)})
SELECT s.borough, count(*) AS count FROM typed t LEFT JOIN spellings s ON upper(trim(t.violationCounty)) = s.spelling
GROUP BY s.borough ORDER BY count DESC, borough ASC NULLS LAST"""

REFETCHED_PAGES_SQL = """
SELECT fiscal_year, page, count(*) AS fetches, min(payload_id) AS first_payload_id,
       CAST(max(json_array_length(payload)) AS BIGINT) AS tickets
FROM feed_payloads WHERE payload IS NOT NULL
GROUP BY fiscal_year, page, sha256(payload) HAVING count(*) > 1
ORDER BY fiscal_year, page, first_payload_id"""
