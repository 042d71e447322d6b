"""DuckDB SQL that states what the violation jobs compute, for checking them.

The SQL reads the stored tables under their own names (``violation_rows``,
``plate_codes``, ...). ``with_clean`` prefixes a query with the clean table as
a common table expression named ``clean``, and the code list normalised as
``codes``. The cleaning SQL is derived from the same field table as the Spark
code, so a field is declared once.
"""

from __future__ import annotations

from ticketlens.schemas import VIOLATION_FIELDS

WHOLE_NUMBER_RE = "[+-]?[0-9]+"
ISSUE_DATE_RE = "^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([^0-9]|$)"

_SQL_TYPES = {"long": "BIGINT", "int": "INTEGER"}


def whole_number_sql(expr: str, kind: str) -> str:
    t = f"trim(nullif({expr}, ''))"
    return f"CASE WHEN regexp_full_match({t}, '{WHOLE_NUMBER_RE}') THEN TRY_CAST({t} AS {_SQL_TYPES[kind]}) END"


def unreadable_sql(expr: str, kind: str) -> str:
    return f"(nullif({expr}, '') IS NOT NULL AND {whole_number_sql(expr, kind)} IS NULL)"


KEPT_ROWS_SQL = (
    f"{whole_number_sql('summons_number', 'long')} IS NOT NULL"
    f" AND NOT {unreadable_sql('violation_code', 'int')}"
    f" AND NOT {unreadable_sql('vehicle_year', 'int')}"
)


def _typed(f) -> str:
    if f.kind == "string":
        return f"nullif({f.source}, '') AS {f.name}"
    return f"{whole_number_sql(f.source, f.kind)} AS {f.name}"


# The 43-column typed table.
TYPED_VIOLATIONS_SQL = (
    "SELECT " + ", ".join(_typed(f) for f in VIOLATION_FIELDS) + " FROM violation_rows WHERE " + KEPT_ROWS_SQL
)

_CLEAN_KEPT = [f for f in VIOLATION_FIELDS if f.kept and f.name != "issueDate"]

# The 16-column clean table.
CLEAN_VIOLATIONS_SQL = (
    "SELECT "
    + ", ".join(
        f"coalesce({f.name}, 'NA') AS {f.name}" if f.name == "violationDescription" else f.name for f in _CLEAN_KEPT
    )
    + ", issueDate, CAST(day(issueDate) AS INTEGER) AS issueDayMonth, CAST(month(issueDate) AS INTEGER) AS issueMonth,"
    " CAST(year(issueDate) AS INTEGER) AS issueYear FROM (SELECT "
    + ", ".join(_typed(f) for f in _CLEAN_KEPT)
    + f", try_strptime(regexp_extract(issue_date, '{ISSUE_DATE_RE}', 1), '%m/%d/%Y') AS issueDate"
    " FROM violation_rows WHERE " + KEPT_ROWS_SQL + ")"
)

# The code list as (definition, code int).
VIOLATION_CODES_SQL = f"SELECT definition, {whole_number_sql('code', 'int')} AS code FROM violation_code_rows"


def with_clean(body: str) -> str:
    """``body`` with ``clean`` and ``codes`` defined."""
    return f"WITH clean AS ({CLEAN_VIOLATIONS_SQL}), codes AS ({VIOLATION_CODES_SQL}) {body}"
