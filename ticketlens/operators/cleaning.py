"""Typing, cleaning and quarantine of raw violation rows.

A raw violation row holds the 43 CSV fields as text (see
:data:`ticketlens.schemas.RAW_VIOLATION_SCHEMA`). Three tables come from it:

* the typed table: 43 camelCase columns, numbers parsed;
* the clean table: the 16 columns every report counts;
* the rejected rows: what cleaning drops, each with its reason.

A row is rejected when its summons number is missing or unreadable, or when its
violation code or vehicle year is present but unreadable. Every other bad
number becomes null and the row stays. Rejected plus clean rows always equal
the input rows. All three are narrow transformations: no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.parsing import (
    empty_as_null_sql,
    issue_date_sql,
    quoted,
    unreadable_number_sql,
    whole_number_sql,
)
from ticketlens.schemas import (
    CLEAN_VIOLATION_SCHEMA,
    RAW_NAMES,
    TYPED_NAMES,
    VIOLATION_FIELDS,
)

# Reasons a raw row is rejected, in the order they are tested.
REJECT_REASONS = ("null_summons", "bad_summons", "bad_violation_code", "bad_vehicle_year")

_KIND = {f.source: f.kind for f in VIOLATION_FIELDS}
_SUMMONS, _CODE, _YEAR = quoted("summons_number"), quoted("violation_code"), quoted("vehicle_year")

# The rows cleaning keeps, as SQL text over the raw fields.
KEPT_ROWS_SQL = (
    f"{whole_number_sql(_SUMMONS, 'long')} IS NOT NULL"
    f" AND NOT {unreadable_number_sql(_CODE, 'int')}"
    f" AND NOT {unreadable_number_sql(_YEAR, 'int')}"
)

# Why a raw row is rejected (the first reason that applies), or null when it is kept.
REJECTION_REASON_SQL = (
    f"CASE WHEN {empty_as_null_sql(_SUMMONS)} IS NULL THEN 'null_summons'"
    f" WHEN {whole_number_sql(_SUMMONS, 'long')} IS NULL THEN 'bad_summons'"
    f" WHEN {unreadable_number_sql(_CODE, 'int')} THEN 'bad_violation_code'"
    f" WHEN {unreadable_number_sql(_YEAR, 'int')} THEN 'bad_vehicle_year' END"
)


def raw_violations(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 43 raw text fields of a table that names them, plus the ``keep`` columns."""
    types = dict(df.dtypes)
    missing = [n for n in RAW_NAMES if n not in types]
    if missing:
        raise ValueError(f"violation table lacks fields: {missing}")
    if all(types[n] == "string" for n in RAW_NAMES):
        return df.select(*RAW_NAMES, *keep)
    cols = [quoted(n) if types[n] == "string" else f"CAST({quoted(n)} AS STRING) AS {quoted(n)}" for n in RAW_NAMES]
    return df.selectExpr(*cols, *[quoted(k) for k in keep])


def bind_by_position(df: DataFrame, camel_case: bool = False) -> DataFrame:
    """Name the first 43 columns of ``df`` as the violation fields, by position.

    A CSV export binds fields by their place in the line, not by header text.
    With ``camel_case`` the typed names (``summonsNumber``) are used instead of
    the delivered ones (``summons_number``). Extra trailing columns are dropped.
    """
    if len(df.columns) < len(RAW_NAMES):
        raise ValueError(f"expected at least {len(RAW_NAMES)} columns, got {len(df.columns)}")
    names = TYPED_NAMES if camel_case else RAW_NAMES
    return df.selectExpr(*[f"{quoted(old)} AS {quoted(new)}" for old, new in zip(df.columns, names)])


def rejection_reason() -> Column:
    """Why a raw row is rejected, or null when it is kept."""
    return F.expr(REJECTION_REASON_SQL)


def is_kept() -> Column:
    """True for raw rows that cleaning keeps."""
    return F.expr(KEPT_ROWS_SQL)


def _typed_sql(source: str, name: str) -> str:
    kind = _KIND[source]
    if kind == "string":
        return f"{empty_as_null_sql(quoted(source))} AS {quoted(name)}"
    return f"{whole_number_sql(quoted(source), kind)} AS {quoted(name)}"


def type_violations(raw: DataFrame) -> DataFrame:
    """Raw text rows to the typed 43-column table with camelCase names.

    Text is copied unchanged (empty text becomes null); numbers are whole
    numbers after trimming spaces, null when unreadable. Rejected rows are
    left out; repeated rows stay repeated.
    """
    return raw.filter(KEPT_ROWS_SQL).selectExpr(*[_typed_sql(f.source, f.name) for f in VIOLATION_FIELDS])


def clean_violations(
    raw: DataFrame, date_sql: Callable[[str], str] = issue_date_sql, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Raw text rows to the 16-column clean table that every report counts.

    The issue date is the M/d/yyyy date at the start of the text, at midnight
    in the session time zone; day, month and calendar year come from it and
    are null with it. A missing description becomes ``NA``. ``date_sql``
    reads another date layout (the JSON feed's). The result is checked against
    the fixed schema; ``keep`` names further columns to carry along after it.
    """
    kept = [f for f in VIOLATION_FIELDS if f.kept and f.name != "issueDate"]
    parsed = raw.filter(KEPT_ROWS_SQL).selectExpr(
        *[_typed_sql(f.source, f.name) for f in kept],
        f"{date_sql(quoted('issue_date'))} AS issueDate",
        *map(quoted, keep),
    )
    clean = parsed.selectExpr(
        *[
            f"coalesce({quoted(f.name)}, 'NA') AS {quoted(f.name)}" if f.name == "violationDescription" else quoted(f.name)
            for f in kept
        ],
        "issueDate",
        "day(issueDate) AS issueDayMonth",
        "month(issueDate) AS issueMonth",
        "year(issueDate) AS issueYear",
        *map(quoted, keep),
    )
    kept_columns = [parsed.schema[name] for name in keep]
    return conform_schema(clean, T.StructType(CLEAN_VIOLATION_SCHEMA.fields + kept_columns))


# The same cleaning as composable steps on the typed table. ``clean_violations``
# fuses them into one projection over the raw text; these serve callers that
# already hold a typed table.


def select_kept_columns(typed: DataFrame) -> DataFrame:
    """The 12 fields the clean table keeps, in source order; other typed fields are dropped."""
    return typed.select(*[f.name for f in VIOLATION_FIELDS if f.kept])


def drop_null_summons(typed: DataFrame) -> DataFrame:
    """Rows with a summons number."""
    return typed.filter("summonsNumber IS NOT NULL")


def fill_missing_description(typed: DataFrame) -> DataFrame:
    """A missing violation description becomes ``NA``; no other column is filled."""
    return typed.fillna({"violationDescription": "NA"})


def with_issue_date_parts(typed: DataFrame) -> DataFrame:
    """The text issue date replaced by its parsed timestamp, with day, month and calendar year appended."""
    others = [quoted(c) for c in typed.columns if c != "issueDate"]
    parsed = typed.selectExpr(*others, f"{issue_date_sql(quoted('issueDate'))} AS issueDate")
    return parsed.selectExpr(
        *others, "issueDate", "day(issueDate) AS issueDayMonth", "month(issueDate) AS issueMonth", "year(issueDate) AS issueYear"
    )


def clean_typed_violations(typed: DataFrame) -> DataFrame:
    """The clean table from the typed table, step by step; equal to :func:`clean_violations` of the raw rows."""
    steps = (select_kept_columns, drop_null_summons, with_issue_date_parts, fill_missing_description)
    for step in steps:
        typed = typed.transform(step)
    return conform_schema(typed, CLEAN_VIOLATION_SCHEMA)


def reject_violations(raw: DataFrame, keep_source_file: bool = True) -> DataFrame:
    """Raw rows that cleaning drops, with the first reason that applies.

    Output: summons_number, violation_code, vehicle_year (as read, empty text
    as null), source_file (when the input has it) and reason.
    """
    has_source = keep_source_file and "source_file" in raw.columns
    source = empty_as_null_sql(quoted("source_file")) if has_source else "CAST(NULL AS STRING)"
    flagged = raw.selectExpr(
        f"{empty_as_null_sql(_SUMMONS)} AS summons_number",
        f"{empty_as_null_sql(_CODE)} AS violation_code",
        f"{empty_as_null_sql(_YEAR)} AS vehicle_year",
        f"{source} AS source_file",
        f"{REJECTION_REASON_SQL} AS reason",
    )
    return flagged.filter("reason IS NOT NULL")


_WIDENING = {
    (T.IntegerType, T.LongType),
    (T.ByteType, T.IntegerType),
    (T.ShortType, T.IntegerType),
    (T.ByteType, T.LongType),
    (T.ShortType, T.LongType),
    (T.DateType, T.TimestampType),
}


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The table with exactly ``schema``'s columns, in its order and types.

    Columns are matched by name. A missing column, or one whose type would
    have to be narrowed or reinterpreted, is an error; extra columns are
    dropped; null-typed and widening columns are cast.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in actual:
            raise ValueError(f"column {field.name!r} is missing; have {sorted(actual)}")
        have = actual[field.name]
        if have != field.dataType:
            ok = isinstance(have, T.NullType) or (type(have), type(field.dataType)) in _WIDENING
            if not ok:
                raise TypeError(f"column {field.name!r} is {have.simpleString()}, expected {field.dataType.simpleString()}")
        cols.append(F.col(field.name) if have == field.dataType else F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)

