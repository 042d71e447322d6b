"""Batch jobs over a folder of stored tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``violation_rows``, ``feed_payloads``, ``plate_codes``, ``state_codes``,
``violation_code_rows``; one Parquet table each) and returns a lazy DataFrame.
Violation jobs clean the raw rows first, exactly as the report job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.parsing import violation_hour
from ticketlens.operators import cleaning, counting, joins
from ticketlens.operators.counting import filter_by_years as _filter_by_years
from ticketlens.plans import reports, duckdb_sql
from ticketlens.sinks.json import new_output_folder
from ticketlens.sources import tables


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_violations(tables.read_raw_violations(spark, folder))


def clean_violations(spark: SparkSession, folder: str) -> DataFrame:
    """The 16-column clean violations table."""
    return _clean(spark, folder)


def typed_violations(spark: SparkSession, folder: str) -> DataFrame:
    """The 43-column typed violations table with camelCase names."""
    return cleaning.type_violations(tables.read_raw_violations(spark, folder))


def reject_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw violation rows that cleaning drops, each with its reason."""
    return cleaning.reject_violations(tables.read_raw_violations(spark, folder, with_source_file=True))


def violation_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code list as ``(definition, code int)``."""
    return tables.read_violation_codes(spark, folder)


def violations_with_plate_description(spark: SparkSession, folder: str) -> DataFrame:
    """Clean violations paired with their plate-type description."""
    return joins.with_plate_description(_clean(spark, folder), tables.read_plate_types(spark, folder))


def violations_with_state(spark: SparkSession, folder: str) -> DataFrame:
    """Clean violations paired with their registration state's name."""
    return joins.with_state(_clean(spark, folder), tables.read_states(spark, folder))


def violations_with_definition(spark: SparkSession, folder: str) -> DataFrame:
    """Clean violations paired with their code's definition."""
    return joins.with_code_definition(_clean(spark, folder), tables.read_violation_codes(spark, folder))


def count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Clean violations per issue year, null and out-of-range years included, newest first."""
    return counting.sort_by_year_desc(counting.count_by_year(_clean(spark, folder)))


def report_plate_type(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per plate-type description over all years, largest first (an unmatched type drops out)."""
    return reports.report_plate_type(_clean(spark, folder), tables.read_plate_types(spark, folder))


def report_state(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per registration state name over all years, largest first (an unmatched state drops out)."""
    return reports.report_state(_clean(spark, folder), tables.read_states(spark, folder))


def report_year(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per calendar issue year 2014-2019, newest first; years without rows are absent."""
    return reports.report_year(_clean(spark, folder))


def report_violation_code(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per numeric code with no lookup, largest first; null and unlisted codes kept."""
    return reports.report_violation_code(_clean(spark, folder))


def report_violation_definition(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per code-list definition over all years, largest first."""
    return reports.report_violation_definition(_clean(spark, folder), tables.read_violation_codes(spark, folder))


def report_plate_type_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per issue year 2014-2019 and plate-type description."""
    return reports.report_plate_type_per_year(_clean(spark, folder), tables.read_plate_types(spark, folder))


def report_state_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per issue year 2014-2019 and registration state name."""
    return reports.report_state_per_year(_clean(spark, folder), tables.read_states(spark, folder))


def report_violation_definition_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per issue year 2014-2019 and code-list definition."""
    return reports.report_violation_definition_per_year(_clean(spark, folder), tables.read_violation_codes(spark, folder))


def write_report(spark: SparkSession, folder: str, report, name: str, destination: str | None) -> DataFrame:
    """Write the report that the job ``report`` makes of ``folder``; returns it read back."""
    return reports.written_report(report(spark, folder), name, destination or new_output_folder(spark))


def write_plate_type_report(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Write ``violation_by_plate_type_all.json``: violations per plate-type description, largest first."""
    return write_report(spark, folder, report_plate_type, "violation_by_plate_type_all", destination)


def write_state_report(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Write ``violation_count_by_registration_state.json``: violations per state name, largest first."""
    return write_report(spark, folder, report_state, "violation_count_by_registration_state", destination)


def write_year_report(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Write ``violation_count_by_year.json``: violations per issue year 2014-2019, newest first."""
    return write_report(spark, folder, report_year, "violation_count_by_year", destination)


def write_code_report(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Write ``violation_count_by_violation_code.json``: violations per numeric code, largest first."""
    return write_report(spark, folder, report_violation_code, "violation_count_by_violation_code", destination)


def write_definition_report(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Write ``violation_count_by_violation_definition.json``: violations per definition, largest first."""
    return write_report(spark, folder, report_violation_definition, "violation_count_by_violation_definition", destination)


def write_plate_type_reports(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Write ``violation_by_plate_type_fyYYYY.json`` for each issue year 2014-2019."""
    return write_report(spark, folder, report_plate_type_per_year, "violation_by_plate_type", destination)


def write_state_reports(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Write ``violation_count_by_registration_state_fyYYYY.json`` for each issue year 2014-2019."""
    return write_report(spark, folder, report_state_per_year, "violation_count_by_registration_state", destination)


def write_definition_reports(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Write ``violation_count_by_violation_definition_fyYYYY.json`` for each issue year 2014-2019."""
    return write_report(spark, folder, report_violation_definition_per_year, "violation_count_by_violation_definition", destination)


def report_violation_code_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per issue year 2014-2019 and numeric code, with no lookup."""
    return reports.report_violation_code_per_year(_clean(spark, folder))


def report_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per issue year and month over all rows; rows without a date form (null, null)."""
    return reports.report_year_month(_clean(spark, folder))


def filter_by_year(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """Clean violations of one calendar year."""
    return counting.filter_by_year(_clean(spark, folder), year)


def filter_by_years(spark: SparkSession, folder: str, years=(2019, 2017, 2015)) -> DataFrame:
    """Clean violations of the listed calendar years, newest year first."""
    return _filter_by_years(_clean(spark, folder), years)


def violation_hours(clean: DataFrame) -> DataFrame:
    """``(hour, count)``: clean violations per hour of the day; unreadable times form the null hour."""
    hours = clean.select(violation_hour("violationTime").alias("hour"))
    counts = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("count"))
    return counting.sort_report(counts, F.asc_nulls_last("hour"))


def report_violation_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Clean violations per hour of the day (0-23) from the ``hhmmA``/``hhmmP`` violation time."""
    return violation_hours(_clean(spark, folder))


# DuckDB SQL stating what each job returns, over the stored tables (see duckdb_sql).
REJECTED_VIOLATIONS_SQL = f"""
SELECT * FROM (
  SELECT nullif(summons_number, '') AS summons_number, nullif(violation_code, '') AS violation_code,
         nullif(vehicle_year, '') AS vehicle_year, nullif(source_file, '') AS source_file,
         CASE WHEN nullif(summons_number, '') IS NULL THEN 'null_summons'
              WHEN {duckdb_sql.whole_number_sql('summons_number', 'long')} IS NULL THEN 'bad_summons'
              WHEN {duckdb_sql.unreadable_sql('violation_code', 'int')} THEN 'bad_violation_code'
              WHEN {duckdb_sql.unreadable_sql('vehicle_year', 'int')} THEN 'bad_vehicle_year' END AS reason
  FROM violation_rows) WHERE reason IS NOT NULL
"""

VIOLATIONS_BY_PLATE_TYPE_SQL = duckdb_sql.with_clean("""
SELECT p.description AS plateType, count(*) AS count FROM clean c JOIN plate_codes p ON c.plateType = p.plate_type
GROUP BY p.description ORDER BY count DESC, plateType ASC NULLS LAST""")

VIOLATIONS_BY_STATE_SQL = duckdb_sql.with_clean("""
SELECT s.state, count(*) AS count FROM clean c JOIN state_codes s ON c.registrationState = s.code
GROUP BY s.state ORDER BY count DESC, state ASC NULLS LAST""")

VIOLATIONS_BY_YEAR_SQL = duckdb_sql.with_clean("""
SELECT issueYear, count(*) AS count FROM clean WHERE issueYear BETWEEN 2014 AND 2019
GROUP BY issueYear ORDER BY issueYear DESC""")

VIOLATIONS_BY_CODE_SQL = duckdb_sql.with_clean("""
SELECT violationCode, count(*) AS count FROM clean GROUP BY violationCode
ORDER BY count DESC, violationCode ASC NULLS LAST""")

VIOLATIONS_BY_DEFINITION_SQL = duckdb_sql.with_clean("""
SELECT d.definition, count(*) AS count FROM clean c JOIN codes d ON c.violationCode = d.code
GROUP BY d.definition ORDER BY count DESC, definition ASC NULLS LAST""")

VIOLATIONS_BY_PLATE_TYPE_PER_YEAR_SQL = duckdb_sql.with_clean("""
SELECT c.issueYear, p.description AS plateType, count(*) AS count FROM clean c
JOIN plate_codes p ON c.plateType = p.plate_type WHERE c.issueYear BETWEEN 2014 AND 2019
GROUP BY c.issueYear, p.description ORDER BY issueYear DESC, count DESC, plateType ASC NULLS LAST""")

VIOLATIONS_BY_STATE_PER_YEAR_SQL = duckdb_sql.with_clean("""
SELECT c.issueYear, s.state, count(*) AS count FROM clean c
JOIN state_codes s ON c.registrationState = s.code WHERE c.issueYear BETWEEN 2014 AND 2019
GROUP BY c.issueYear, s.state ORDER BY issueYear DESC, count DESC, state ASC NULLS LAST""")

VIOLATIONS_BY_DEFINITION_PER_YEAR_SQL = duckdb_sql.with_clean("""
SELECT c.issueYear, d.definition, count(*) AS count FROM clean c
JOIN codes d ON c.violationCode = d.code WHERE c.issueYear BETWEEN 2014 AND 2019
GROUP BY c.issueYear, d.definition ORDER BY issueYear DESC, count DESC, definition ASC NULLS LAST""")

VIOLATIONS_BY_CODE_PER_YEAR_SQL = duckdb_sql.with_clean("""
SELECT issueYear, violationCode, count(*) AS count FROM clean WHERE issueYear BETWEEN 2014 AND 2019
GROUP BY issueYear, violationCode ORDER BY issueYear DESC, count DESC, violationCode ASC NULLS LAST""")

VIOLATIONS_BY_YEAR_MONTH_SQL = duckdb_sql.with_clean("""
SELECT issueYear, issueMonth, count(*) AS count FROM clean GROUP BY issueYear, issueMonth""")

VIOLATIONS_OF_2019_2017_2015_SQL = duckdb_sql.with_clean("""
SELECT * FROM clean WHERE issueYear IN (2019, 2017, 2015) ORDER BY issueYear DESC""")

VIOLATIONS_OF_2019_SQL = duckdb_sql.with_clean("SELECT * FROM clean WHERE issueYear = 2019")

VIOLATIONS_BY_HOUR_SQL = duckdb_sql.with_clean("""
SELECT CAST(CASE WHEN upper(regexp_extract(violationTime, '^ *([0-9]{2})([0-5][0-9])([AaPp]) *$', 3)) = 'A'
                  THEN TRY_CAST(regexp_extract(violationTime, '^ *([0-9]{2})([0-5][0-9])([AaPp]) *$', 1) AS INTEGER) % 12
                 WHEN upper(regexp_extract(violationTime, '^ *([0-9]{2})([0-5][0-9])([AaPp]) *$', 3)) = 'P'
                  THEN TRY_CAST(regexp_extract(violationTime, '^ *([0-9]{2})([0-5][0-9])([AaPp]) *$', 1) AS INTEGER) % 12 + 12
            END AS INTEGER) AS hour, count(*) AS count
FROM clean GROUP BY ALL ORDER BY hour NULLS LAST""")


VIOLATIONS_WITH_PLATE_DESCRIPTION_SQL = duckdb_sql.with_clean("""
SELECT c.*, p.description FROM clean c JOIN plate_codes p ON c.plateType = p.plate_type""")

VIOLATIONS_WITH_STATE_SQL = duckdb_sql.with_clean("""
SELECT c.*, s.code, s.state FROM clean c JOIN state_codes s ON c.registrationState = s.code""")

VIOLATIONS_WITH_DEFINITION_SQL = duckdb_sql.with_clean("""
SELECT c.*, d.definition, d.code FROM clean c JOIN codes d ON c.violationCode = d.code""")

VIOLATIONS_PER_YEAR_SQL = duckdb_sql.with_clean("""
SELECT issueYear, count(*) AS count FROM clean GROUP BY issueYear ORDER BY issueYear DESC NULLS LAST""")
