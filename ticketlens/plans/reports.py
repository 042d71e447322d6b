"""The 23 count reports and the batch job that writes them all from one scan.

Five reports cover all clean violations (by plate type, state, year, numeric
code and code definition); three more are repeated for each calendar issue
year 2014-2019 (plate type, state, definition). Report names ending in
``_fyYYYY`` name the calendar year of the issue date.

The job reads the violations once. Each clean row contributes one count to
three *dimension counts*: (issue year, plate type), (issue year, state code)
and (issue year, violation code). That table's size depends on the number of
years and distinct keys, not on the number of violations. It meets the three
lookups in one join, and one more aggregation turns it into every report's
rows. Those rows are saved once, and the 23 written reports are filters of
them, so the writes never go back to the violations.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators.counting import (
    REPORT_FIRST_YEAR,
    REPORT_LAST_YEAR,
    count_by_plate_type,
    count_by_state,
    count_by_violation_code,
    count_by_violation_definition,
    count_by_year,
    keep_counted_years,
    sort_by_count_desc,
    sort_by_year_desc,
)
from ticketlens.sinks.json import refuse_existing, write_sorted_json
from ticketlens.schemas import REPORT_ROWS_SCHEMA

log = logging.getLogger(__name__)

REPORT_YEARS = tuple(range(REPORT_LAST_YEAR, REPORT_FIRST_YEAR - 1, -1))

# Dimensions of the shared count table: the clean column each one counts.
DIMENSIONS = ("plateType", "registrationState", "violationCode")


@dataclass(frozen=True)
class Report:
    name: str  # output name without .json
    dimension: str  # column of the clean table it counts, or issueYear
    key: str  # key column of the written report
    lookup: str | None  # "plate_types", "states", "codes" or None
    year: int | None = None  # calendar issue year of a per-year report


def report_catalog(years=REPORT_YEARS, only: Collection[str] | None = None) -> list[Report]:
    """All reports, or those named in ``only``, in the order the job writes them."""
    reports = [
        Report("violation_by_plate_type_all", "plateType", "plateType", "plate_types"),
        Report("violation_count_by_registration_state", "registrationState", "state", "states"),
        Report("violation_count_by_year", "issueYear", "issueYear", None),
        Report("violation_count_by_violation_code", "violationCode", "violationCode", None),
        Report("violation_count_by_violation_definition", "violationCode", "definition", "codes"),
    ]
    for y in years:
        reports += [
            Report(f"violation_by_plate_type_fy{y}", "plateType", "plateType", "plate_types", y),
            Report(f"violation_count_by_registration_state_fy{y}", "registrationState", "state", "states", y),
            Report(f"violation_count_by_violation_definition_fy{y}", "violationCode", "definition", "codes", y),
        ]
    if only is None:
        return reports
    if unknown := set(only) - {r.name for r in reports}:
        raise ValueError(f"no such report: {', '.join(sorted(unknown))}")
    return [r for r in reports if r.name in only]


# ---------------------------------------------------------------------------
# Reports straight from the clean table (one aggregation each)
# ---------------------------------------------------------------------------


def report_plate_type(clean: DataFrame, plate_types: DataFrame) -> DataFrame:
    """``(plateType, count)``: violations per plate-type description, all years, largest first."""
    return sort_by_count_desc(count_by_plate_type(clean, plate_types), "plateType")


def report_state(clean: DataFrame, states: DataFrame) -> DataFrame:
    """``(state, count)``: violations per registration state name, all years, largest first."""
    return sort_by_count_desc(count_by_state(clean, states), "state")


def report_year(clean: DataFrame, first: int = REPORT_FIRST_YEAR, last: int = REPORT_LAST_YEAR) -> DataFrame:
    """``(issueYear, count)`` for calendar years in ``[first, last]`` that have rows, newest first."""
    return sort_by_year_desc(keep_counted_years(count_by_year(clean), first, last))


def report_violation_code(clean: DataFrame) -> DataFrame:
    """``(violationCode, count)``: violations per numeric code, no lookup, largest first."""
    return sort_by_count_desc(count_by_violation_code(clean), "violationCode")


def report_violation_definition(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """``(definition, count)``: violations per code-list definition, all years, largest first."""
    return sort_by_count_desc(count_by_violation_definition(clean, codes), "definition")


def report_plate_type_per_year(
    clean: DataFrame, plate_types: DataFrame, first: int = REPORT_FIRST_YEAR, last: int = REPORT_LAST_YEAR
) -> DataFrame:
    """``(issueYear, plateType, count)`` for each year; newest year first, largest count first."""
    counts = keep_counted_years(count_by_plate_type(clean, plate_types, by=["issueYear"]), first, last)
    return sort_by_count_desc(counts, "plateType", within=["issueYear"])


def report_state_per_year(
    clean: DataFrame, states: DataFrame, first: int = REPORT_FIRST_YEAR, last: int = REPORT_LAST_YEAR
) -> DataFrame:
    """``(issueYear, state, count)`` for each year; newest year first, largest count first."""
    counts = keep_counted_years(count_by_state(clean, states, by=["issueYear"]), first, last)
    return sort_by_count_desc(counts, "state", within=["issueYear"])


def report_violation_definition_per_year(
    clean: DataFrame, codes: DataFrame, first: int = REPORT_FIRST_YEAR, last: int = REPORT_LAST_YEAR
) -> DataFrame:
    """``(issueYear, definition, count)`` for each year; newest year first, largest count first."""
    counts = keep_counted_years(count_by_violation_definition(clean, codes, by=["issueYear"]), first, last)
    return sort_by_count_desc(counts, "definition", within=["issueYear"])


def report_violation_code_per_year(
    clean: DataFrame, first: int = REPORT_FIRST_YEAR, last: int = REPORT_LAST_YEAR
) -> DataFrame:
    """``(issueYear, violationCode, count)`` for each year, no lookup; null codes kept."""
    counts = keep_counted_years(count_by_violation_code(clean, by=["issueYear"]), first, last)
    return sort_by_count_desc(counts, "violationCode", within=["issueYear"])


def report_year_month(clean: DataFrame) -> DataFrame:
    """``(issueYear, issueMonth, count)`` over all clean rows; a null date forms (null, null)."""
    return clean.groupBy("issueYear", "issueMonth").agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------------------
# The one-scan suite
# ---------------------------------------------------------------------------


def dimension_counts(clean: DataFrame) -> DataFrame:
    """``(issueYear, dimension, key, count)``: clean rows per year and per key of each dimension.

    Each row yields one entry per dimension; keys are text (codes in plain
    decimal) and a null key stays null. Aggregated map-side before the
    shuffle, so hot keys cost nothing extra.
    """
    entries = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("key")) for d in DIMENSIONS]
    )
    exploded = clean.select("issueYear", F.inline(entries))
    return exploded.groupBy("issueYear", "dimension", "key").agg(F.count(F.lit(1)).alias("count"))


# Per dimension: the lookup that labels it, the all-years report and the
# prefix of the per-year reports named after it.
_LABELLED = {
    "plateType": ("violation_by_plate_type_all", "violation_by_plate_type_fy"),
    "registrationState": ("violation_count_by_registration_state", "violation_count_by_registration_state_fy"),
    "violationCode": ("violation_count_by_violation_definition", "violation_count_by_violation_definition_fy"),
}
_LABELS_TYPE = "array<struct<label:string>>"


def _labels_by_key(plate_types: DataFrame, states: DataFrame, codes: DataFrame) -> DataFrame:
    """``(dimension, key, labels)``: every label a key gets from its lookup, repeats kept.

    Gathering a key's labels into one row lets the counts join the lookups
    without multiplying rows; a code listed twice gives two labels. Null
    labels are kept (as struct fields), null keys are dropped.
    """
    parts = [
        plate_types.select(F.lit("plateType").alias("dimension"), F.col("plateType").alias("key"), F.col("description").alias("label")),
        states.select(F.lit("registrationState").alias("dimension"), F.col("code").alias("key"), F.col("state").alias("label")),
        codes.select(F.lit("violationCode").alias("dimension"), F.col("code").cast("string").alias("key"), F.col("definition").alias("label")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("key").isNotNull())


def _gather_labels(lookup_rows: DataFrame) -> DataFrame:
    return lookup_rows.groupBy("dimension", "key").agg(F.collect_list(F.struct("label")).alias("labels"))


def report_rows_from_counts(
    dc: DataFrame,
    plate_types: DataFrame,
    states: DataFrame,
    codes: DataFrame,
    years=REPORT_YEARS,
) -> DataFrame:
    """All reports as ``(report, key, count)`` from dimension counts (see :func:`dimension_counts`).

    Each dimension-count row is joined once with the combined lookups and
    expanded into the report entries it feeds (its all-years report, its
    year's report when the year is reported, and for violation codes the code
    and year reports); one aggregation then sums every report. The plan reads
    ``dc`` once, so no sharing or caching is needed to scan the violations once.
    """
    labels = _gather_labels(_labels_by_key(plate_types, states, codes))
    joined = dc.join(labels, ["dimension", "key"], "left")
    exploded = joined.selectExpr("count", f"inline({_report_entries_sql(years)})")
    return exploded.groupBy("report", "key").agg(F.sum("count").cast("long").alias("count"))


def _report_entries_sql(years) -> str:
    """SQL text: the ``(report, key)`` entries one labelled dimension-count row feeds."""
    wanted = ", ".join(str(int(y)) for y in sorted(set(years)))
    in_range = f"issueYear IN ({wanted})"
    year_text = "CAST(issueYear AS STRING)"
    found = f"coalesce(labels, CAST(array() AS {_LABELS_TYPE}))"

    def entry(report: str, key: str, keep: str) -> str:
        return f"named_struct('report', {report}, 'key', {key}, 'keep', {keep})"

    parts = []
    for dimension, (all_name, prefix) in _LABELLED.items():
        is_dim = f"dimension = '{dimension}'"
        parts.append(f"transform({found}, x -> {entry(repr(all_name), 'x.label', is_dim)})")
        per_year = entry(f"concat('{prefix}', {year_text})", "x.label", f"{is_dim} AND {in_range}")
        parts.append(f"transform({found}, x -> {per_year})")
    is_code = "dimension = 'violationCode'"
    parts.append(f"array({entry(repr('violation_count_by_violation_code'), 'key', is_code)})")
    parts.append(f"array({entry(repr('violation_count_by_year'), year_text, f'{is_code} AND {in_range}')})")
    return f"filter(concat({', '.join(parts)}), e -> coalesce(e.keep, false))"


def report_rows(
    clean: DataFrame, plate_types: DataFrame, states: DataFrame, codes: DataFrame, years=REPORT_YEARS
) -> DataFrame:
    """All reports as one lazy table ``(report, key, count)``, without writing files.

    ``report`` is the output name without ``.json`` and ``key`` the report's
    key as text. The violations are aggregated once into dimension counts;
    five small branches over that table produce the 23 reports.
    """
    return report_rows_from_counts(dimension_counts(clean), plate_types, states, codes, years)


_KEY_TYPES = {"issueYear": "int", "violationCode": "int"}


def save_shared(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate once for many jobs.

    With a checkpoint folder set on the cluster, the rows are written there and
    lineage is cut, so a lost executor does not send later jobs back to the
    scan. Without one, the rows are cached (and recomputed if lost).
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    log.warning("no checkpoint folder set; caching a shared intermediate instead")
    cached = df.persist()
    cached.count()  # computed by many tasks; else the one task that writes a report would compute all parts
    return cached


def write_report_rows(
    rows: DataFrame,
    destination: str = ".",
    partitions: int = 1,
    overwrite: bool = False,
    parallelism: int = 8,
    years=REPORT_YEARS,
    only: Collection[str] | None = None,
) -> list[str]:
    """Write saved report rows ``(report, key, count)`` as one sorted JSON output per report.

    ``rows`` must be saved (checkpointed or cached): each report is a filter
    of it, read in one task and written sorted in at most
    ``partitions`` files; a report without rows is written empty. Reports are
    independent small jobs and are submitted concurrently.
    """
    base = destination.rstrip("/")
    jobs = []
    for report in report_catalog(years, only):
        key = F.col("key").cast(_KEY_TYPES.get(report.key, "string")).alias(report.key)
        df = rows.filter(F.col("report") == report.name).select(key, "count")
        if report.dimension == "issueYear":
            order = [F.desc_nulls_last("issueYear")]
        else:
            order = [F.desc("count"), F.asc_nulls_last(report.key)]
        jobs.append((f"{base}/{report.name}.json", df, order))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [
            pool.submit(write_sorted_json, df, path, order, partitions, overwrite, small_input=True)
            for path, df, order in jobs
        ]
        for f in futures:
            f.result()
    return [path for path, _, _ in jobs]


def write_report_suite(
    clean: DataFrame,
    plate_types: DataFrame,
    states: DataFrame,
    codes: DataFrame,
    destination: str = ".",
    partitions: int = 1,
    overwrite: bool = False,
    parallelism: int = 8,
    years=REPORT_YEARS,
    only: Collection[str] | None = None,
) -> list[str]:
    """Write all reports, or those named in ``only``, under ``destination`` as ``<name>.json``; returns their paths.

    The violations are scanned and counted once; the resulting report rows
    (their number depends on the distinct keys, not on the violations) are
    saved once, so the 23 writes never go back to the violations.
    """
    names = [r.name for r in report_catalog(years, only)]
    if not overwrite:  # before any work, so that a folder never mixes two runs
        refuse_existing(clean.sparkSession, [f"{destination.rstrip('/')}/{name}.json" for name in names])
    rows = save_shared(report_rows(clean, plate_types, states, codes, years).filter(F.col("report").isin(names)))
    try:
        return write_report_rows(rows, destination, partitions, overwrite, parallelism, years, only)
    finally:
        if rows.is_cached:
            rows.unpersist()


_KEY_COLUMNS = ("plateType", "state", "issueYear", "violationCode", "definition")


def read_report_suite(spark: SparkSession, destination: str) -> DataFrame:
    """Written reports read back in one scan as ``(report, key, count)``.

    ``report`` is the output name without ``.json``; ``key`` is the report's
    key as text, null for a null key.
    """
    schema = "plateType string, state string, issueYear int, violationCode int, definition string, count long"
    df = spark.read.schema(schema).json(f"{destination.rstrip('/')}/violation_*.json")
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)\.json/[^/]*$", 1)
    key = F.coalesce(*[F.col(c).cast("string") for c in _KEY_COLUMNS])
    out = df.select(name.alias("report"), key.alias("key"), F.col("count"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_ROWS_SCHEMA.fields])


def written_report(report: DataFrame, name: str, destination: str, partitions: int = 1, overwrite: bool = False) -> DataFrame:
    """Write one report under ``destination`` as ``<name>.json`` and return it read back, in its order.

    A report with a leading ``issueYear`` and another key is written as one output
    for each report year, ``<name>_fyYYYY.json``, also for years without rows.
    """
    spark, key = report.sparkSession, report.columns[-2]
    yearly = len(report.columns) == 3
    names = [f"{name}_fy{year}" for year in REPORT_YEARS] if yearly else [name]
    if not overwrite:
        refuse_existing(spark, [f"{destination.rstrip('/')}/{each}.json" for each in names])
    output = F.concat(F.lit(f"{name}_fy"), F.col("issueYear")) if yearly else F.lit(name)
    rows = save_shared(report.select(output.alias("report"), F.col(key).cast("string").alias("key"), "count"))
    write_report_rows(rows, destination, partitions, overwrite, only=names)
    back = read_report_suite(spark, destination).filter(F.col("report").isin(names))
    year = [F.right("report", F.lit(4)).cast("int").alias("issueYear")] if yearly else []
    back = back.select(*year, F.col("key").cast(report.schema[key].dataType).alias(key), "count")
    return sort_by_year_desc(back) if key == "issueYear" else sort_by_count_desc(back, key, report.columns[:-2])


def _suite_sql() -> str:
    from ticketlens.plans.duckdb_sql import with_clean

    years = ", ".join(str(y) for y in sorted(REPORT_YEARS))
    lookups = (
        ("plate_codes p ON c.plateType = p.plate_type", "p.description", "violation_by_plate_type"),
        ("state_codes s ON c.registrationState = s.code", "s.state", "violation_count_by_registration_state"),
        ("codes d ON c.violationCode = d.code", "d.definition", "violation_count_by_violation_definition"),
    )
    parts = []
    for join, label, name in lookups:
        all_name = name + ("_all" if name == "violation_by_plate_type" else "")
        parts.append(f"SELECT '{all_name}' AS report, {label} AS key, count(*) AS count FROM clean c JOIN {join} GROUP BY {label}")
        parts.append(
            f"SELECT '{name}_fy' || CAST(c.issueYear AS VARCHAR), {label}, count(*) FROM clean c JOIN {join}"
            f" WHERE c.issueYear IN ({years}) GROUP BY c.issueYear, {label}"
        )
    parts.append("SELECT 'violation_count_by_violation_code', CAST(violationCode AS VARCHAR), count(*) FROM clean GROUP BY violationCode")
    parts.append(
        f"SELECT 'violation_count_by_year', CAST(issueYear AS VARCHAR), count(*) FROM clean WHERE issueYear IN ({years}) GROUP BY issueYear"
    )
    return with_clean(" UNION ALL ".join(parts))


# DuckDB SQL for all report rows as (report, key, count), over the stored tables.
REPORT_SUITE_SQL = _suite_sql()
