"""Where tickets are written and what they are worth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.parsing import VIOLATION_TIME_PATTERN, normalize_code, parse_issue_date, violation_hour
from ticketlens.operators.cleaning import clean_violations, type_violations
from ticketlens.operators.counting import count_by
from ticketlens.plans import duckdb_sql
from ticketlens.sources import tables


def street_key(street: str) -> Column:
    """A street name without outer spaces, with single inner ones, in upper case; null if nothing is left."""
    return F.nullif(F.upper(F.trim(F.regexp_replace(street, " {2,}", " "))), F.lit(""))


def hot_streets_of(typed: DataFrame, k: int = 10) -> DataFrame:
    """``(precinct, street, count, rank)``: the ``k`` streets of each precinct with the most tickets.

    Ties go to the street that comes first by code point. A missing precinct and
    precinct 0 are groups like any other. Every task keeps only its own ``k``
    largest counts of a precinct before they are gathered, so a precinct with
    very many streets is no single task's work.
    """
    named = typed.filter("summonsNumber IS NOT NULL")
    named = named.select(F.col("violationPrecinct").alias("precinct"), street_key("streetName").alias("street"))
    counts = count_by(named.filter("street IS NOT NULL"), "precinct", "street")
    order = Window.partitionBy("precinct").orderBy(F.desc("count"), "street")
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hot_streets(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each precinct the streets where most tickets are written."""
    return hot_streets_of(type_violations(tables.read_raw_violations(spark, folder)), k)


def fines_by_code(raw_codes: DataFrame) -> DataFrame:
    """``(code, low, high)``: the smallest and largest readable fine of each code, in dollars.

    The code list has one fine for Manhattan below 96th Street and one for all
    other areas, as digits with or without ``$``. A code listed more than once has
    one row here, so it never counts a ticket twice. Codes without a readable
    fine are left out.
    """
    dollars = lambda name: F.regexp_extract(F.trim(name), r"^\$?([0-9]+)$", 1).try_cast("bigint")
    fines = F.explode(F.array(dollars("manhattan_96th_st_below"), dollars("all_other_areas")))
    priced = raw_codes.select(normalize_code("code").alias("code"), fines.alias("fine"))
    priced = priced.filter("code IS NOT NULL AND fine IS NOT NULL")
    return priced.groupBy("code").agg(F.min("fine").alias("low"), F.max("fine").alias("high"))


def fine_totals(clean: DataFrame, raw_codes: DataFrame) -> DataFrame:
    """``(issueYear, tickets, unpriced, lowTotal, highTotal)``: bounds on what each issue year's tickets are worth.

    ``unpriced`` tickets have no code or one without a readable fine, and add
    nothing to the totals. Tickets are counted per year and code before they meet
    the fines.
    """
    counts = count_by(clean, "issueYear", "violationCode")
    priced = counts.join(fines_by_code(raw_codes), F.col("violationCode") == F.col("code"), "left")
    total = lambda value: F.coalesce(F.sum(F.col("count") * value), F.lit(0)).cast("bigint")
    return priced.groupBy("issueYear").agg(
        F.sum("count").alias("tickets"),
        total(F.col("low").isNull().cast("int")).alias("unpriced"),
        total(F.col("low")).alias("lowTotal"),
        total(F.col("high")).alias("highTotal"),
    )


def fine_totals_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The least and the most that each issue year's tickets can be worth, by the fines of the code list."""
    clean = clean_violations(tables.read_raw_violations(spark, folder))
    return fine_totals(clean, tables.read_table(spark, folder, "violation_code_rows"))


def ticket_moment(date_text: str, time_text: str) -> Column:
    """When a ticket was written, as clock time: its issue date at its ``hhmmA`` or ``hhmmP`` time, or null."""
    minute = F.regexp_extract(time_text, VIOLATION_TIME_PATTERN, 2).try_cast("int")
    day = F.to_date(parse_issue_date(date_text)).cast("timestamp_ntz")
    return day + F.make_dt_interval(hours=violation_hour(time_text), mins=minute)


def patrol_sessions_of(typed: DataFrame, gap: int = 240) -> DataFrame:
    """``(issuerCode, started, ended, tickets)``: each issuer's patrols, split where no ticket follows within ``gap`` minutes.

    An issuer's rows with the same number and moment are one ticket; rows without
    a readable date or time are left out. Tickets are counted per issuer and minute
    before they are put in order, so an issuer code that a third of all rows share
    has no more rows to order than there are minutes.
    """
    known = typed.filter("summonsNumber IS NOT NULL AND issuerCode IS NOT NULL")
    tickets = known.select("issuerCode", ticket_moment("issueDate", "violationTime").alias("moment"), "summonsNumber")
    distinct = tickets.filter("moment IS NOT NULL").repartition("issuerCode", "moment").distinct()
    minutes = distinct.groupBy("issuerCode", "moment").agg(F.count(F.lit(1)).alias("tickets"))
    in_order = Window.partitionBy("issuerCode").orderBy("moment")
    before = F.lag("moment").over(in_order)
    starts = before.isNull() | (F.col("moment") - before > F.make_dt_interval(mins=F.lit(int(gap))))
    begun = minutes.withColumn("start", F.when(starts, F.col("moment")))
    begun = begun.withColumn("started", F.last("start", ignorenulls=True).over(in_order))
    patrols = begun.groupBy("issuerCode", "started")
    return patrols.agg(F.max("moment").alias("ended"), F.sum("tickets").alias("tickets"))


def patrol_sessions(spark: SparkSession, folder: str, gap: int = 240) -> DataFrame:
    """Each issuer's patrols: how long they last and how many tickets they yield."""
    return patrol_sessions_of(type_violations(tables.read_raw_violations(spark, folder)), gap)


HOT_STREETS_SQL = f"""
WITH typed AS ({duckdb_sql.TYPED_VIOLATIONS_SQL}),
named AS (SELECT violationPrecinct AS precinct, upper(trim(regexp_replace(streetName, ' +', ' ', 'g'))) AS street FROM typed),
ranked AS (SELECT precinct, street, count(*) AS count,
    CAST(row_number() OVER (PARTITION BY precinct ORDER BY count(*) DESC, street) AS INTEGER) AS rank
  FROM named WHERE street <> '' GROUP BY precinct, street)
SELECT * FROM ranked WHERE rank <= 10"""

FINE_TOTALS_SQL = duckdb_sql.with_clean(f"""
, fines AS (SELECT {duckdb_sql.whole_number_sql("code", "int")} AS code,
    TRY_CAST(regexp_extract(trim(fine), '^\\$?([0-9]+)$', 1) AS BIGINT) AS fine
  FROM violation_code_rows, unnest([manhattan_96th_st_below, all_other_areas]) AS f(fine)),
bounds AS (SELECT code, min(fine) AS low, max(fine) AS high FROM fines WHERE fine IS NOT NULL AND code IS NOT NULL GROUP BY code)
SELECT issueYear, count(*) AS tickets, count(*) - count(low) AS unpriced,
  CAST(coalesce(sum(low), 0) AS BIGINT) AS lowTotal, CAST(coalesce(sum(high), 0) AS BIGINT) AS highTotal
FROM clean LEFT JOIN bounds ON violationCode = bounds.code GROUP BY issueYear""")


PATROL_SESSIONS_SQL = f"""
WITH typed AS ({duckdb_sql.TYPED_VIOLATIONS_SQL}),
timed AS (SELECT issuerCode, summonsNumber, upper(trim(violationTime)) AS t,
    try_strptime(regexp_extract(issueDate, '{duckdb_sql.ISSUE_DATE_RE}', 1), '%m/%d/%Y') AS d FROM typed WHERE issuerCode IS NOT NULL),
tickets AS (SELECT DISTINCT issuerCode, summonsNumber, d + to_minutes(60 * (CAST(t[1:2] AS INTEGER) % 12)
    + CAST(t[3:4] AS INTEGER) + CASE WHEN t[5] = 'P' THEN 720 ELSE 0 END) AS moment
  FROM timed WHERE d IS NOT NULL AND regexp_full_match(t, '(0[0-9]|1[0-2])[0-5][0-9][AP]')),
marked AS (SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY issuerCode ORDER BY moment) > INTERVAL 240 MINUTES, true) AS first
  FROM tickets),
numbered AS (SELECT *, sum(CAST(first AS INTEGER)) OVER (PARTITION BY issuerCode ORDER BY moment ROWS UNBOUNDED PRECEDING) AS patrol
  FROM marked)
SELECT issuerCode, min(moment) AS started, max(moment) AS ended, count(*) AS tickets FROM numbered GROUP BY issuerCode, patrol"""
