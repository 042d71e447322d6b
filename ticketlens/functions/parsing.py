"""Expressions that read the dirty text of violation records.

Each rule is written once as Spark SQL expression text (the ``*_sql``
functions, which take an expression such as a quoted column name), and
offered as a ``Column`` for DataFrame code. Whole tables are typed with one
``selectExpr`` of such texts, which keeps plan building cheap; all of them are
built-in functions, so they run inside whole-stage code generation, and none
throws on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a whole number once surrounding spaces are trimmed.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"

# An issue date: one- or two-digit month and day and a four-digit year at the
# start of the text, after optional spaces, followed by the end or a non-digit.
ISSUE_DATE_PATTERN = r"^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?:[^0-9]|$)"
ISSUE_DATE_FORMAT = "M/d/yyyy"

# Dates as the JSON feed writes them: ISO date-time text or yyyy/MM/dd.
FEED_DATE_PATTERN = r"^ *([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})(?:[^0-9]|$)"

# A violation time: two-digit hour (01-12, 00 read as 12), two-digit minute and A or P.
VIOLATION_TIME_PATTERN = r"^ *([0-9]{2})([0-5][0-9])([AaPp]) *$"

_SQL_TYPES = {"int": "INT", "long": "BIGINT"}


def quoted(name: str) -> str:
    """A column name as SQL text."""
    return "`" + name.replace("`", "``") + "`"


# ---------------------------------------------------------------------------
# SQL expression text
# ---------------------------------------------------------------------------


def empty_as_null_sql(expr: str) -> str:
    return f"nullif({expr}, '')"


def whole_number_sql(expr: str, kind: str = "int") -> str:
    """Text as an integer of ``kind`` ("int" or "long") after trimming spaces, else null.

    ``try_cast`` accepts exactly an optionally signed run of digits in range,
    except that it also strips tabs and other control characters around it;
    requiring the trimmed text to begin and end with a printable character
    leaves exactly ``WHOLE_NUMBER_PATTERN``, without running a regular
    expression on every value.
    """
    t = f"trim({expr})"
    return f"CASE WHEN ascii({t}) > 32 AND ascii(substring({t}, -1)) > 32 THEN try_cast({t} AS {_SQL_TYPES[kind]}) END"


def unreadable_number_sql(expr: str, kind: str = "int") -> str:
    """True when the text is present (not null, not empty) but not a whole number of ``kind``."""
    return f"({empty_as_null_sql(expr)} IS NOT NULL AND {whole_number_sql(expr, kind)} IS NULL)"


def issue_date_sql(expr: str) -> str:
    """The M/d/yyyy date at the start of the text as a midnight timestamp, else null."""
    found = f"regexp_extract({expr}, '{ISSUE_DATE_PATTERN}', 1)"
    return f"CAST(try_to_timestamp({found}, '{ISSUE_DATE_FORMAT}') AS TIMESTAMP)"


def feed_issue_date_sql(expr: str) -> str:
    """A feed issue date (``yyyy-MM-ddT...`` or ``yyyy/MM/dd``), falling back to M/d/yyyy."""
    parts = [f"regexp_extract({expr}, '{FEED_DATE_PATTERN}', {i})" for i in (1, 2, 3)]
    iso = f"CAST(try_to_timestamp(concat_ws('-', {', '.join(parts)}), 'yyyy-M-d') AS TIMESTAMP)"
    return f"coalesce({iso}, {issue_date_sql(expr)})"


# ---------------------------------------------------------------------------
# Columns
# ---------------------------------------------------------------------------


def empty_as_null(name: str) -> Column:
    """The value, with the empty string read as null (CSV writers emit both for 'missing')."""
    return F.expr(empty_as_null_sql(quoted(name)))


def whole_number(name: str, kind: str = "int") -> Column:
    """Text as an integer of ``kind`` ("int" or "long"), or null.

    Leading and trailing spaces are ignored. Anything else that is not a plain
    optionally signed run of digits, or that overflows the type, gives null:
    ``38.0``, ``XX``, ``37-38`` and the empty string all do.
    """
    return F.expr(whole_number_sql(quoted(name), kind))


def is_unreadable_number(name: str, kind: str = "int") -> Column:
    """True when the text is present but is not a whole number of ``kind``."""
    return F.expr(unreadable_number_sql(quoted(name), kind))


def parse_issue_date(name: str) -> Column:
    """The M/d/yyyy date at the start of the text as a midnight timestamp, or null.

    Trailing text such as `` 12:00:00 AM`` is ignored; impossible dates
    (02/30/2018), two-digit years and other layouts give null.
    """
    return F.expr(issue_date_sql(quoted(name)))


def parse_feed_issue_date(name: str) -> Column:
    """Issue date text of the JSON feed (``yyyy-MM-ddT...`` or ``yyyy/MM/dd``), or null.

    Falls back to the CSV's M/d/yyyy layout, so a feed that changes its date
    format keeps its dates.
    """
    return F.expr(feed_issue_date_sql(quoted(name)))


def date_parts(ts: str) -> dict[str, Column]:
    """Day of month, month and calendar year of a timestamp column, null with it."""
    t = F.col(ts)
    return {"issueDayMonth": F.dayofmonth(t), "issueMonth": F.month(t), "issueYear": F.year(t)}


def normalize_code(name: str) -> Column:
    """A violation code as an int: spaces trimmed, ``04`` gives 4, ``37-38`` gives null."""
    return whole_number(name, "int")


def violation_hour(name: str) -> Column:
    """Hour of the day, 0-23, of an ``hhmmA``/``hhmmP`` violation time, or null.

    ``1230P`` is 12, ``1230A`` is 0, ``0000A`` is 0; ``9999``, ``12:30`` and
    hours above 12 give null.
    """
    col = F.col(name)
    hh = F.regexp_extract(col, VIOLATION_TIME_PATTERN, 1)
    ap = F.upper(F.regexp_extract(col, VIOLATION_TIME_PATTERN, 3))
    h = hh.try_cast("int")
    base = F.when(h.between(0, 12), h % 12)
    return F.when(ap == "A", base).when(ap == "P", base + 12).cast("int")


def fiscal_year(ts: Column) -> Column:
    """Fiscal year of a date: fiscal year N runs from July 1 of N-1 to June 30 of N."""
    return (F.year(ts) + F.when(F.month(ts) >= 7, 1).otherwise(0)).cast("int")
