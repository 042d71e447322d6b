"""JSON inputs: the violation code list and the per-fiscal-year violations feed.

The feed arrives as pages, each a JSON array of ticket objects. Pages are
decoded where they are stored, by the executors, with a fixed schema: unknown
fields are ignored, absent fields become null, and malformed JSON stops the job
(``FAILFAST``) instead of silently turning into empty rows. An unavailable
source gives an empty table and a warning, so the other reports still run;
``strict=True`` raises instead.
"""

from __future__ import annotations

import warnings

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.schemas import FEED_RECORD_SCHEMA, FEED_TICKET_SCHEMA, RAW_CODES_SCHEMA

class SourceUnavailable(UserWarning):
    """A source path could not be read; an empty table stands in for it."""


def _missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    name = cond() if callable(cond) else None
    return name == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_violation_codes_json(spark: SparkSession, path: str, strict: bool = False, **options) -> DataFrame:
    """A JSON array of code records as ``(all_other_areas, code, definition, manhattan_96th_st_below)``."""
    try:
        return decode_records(spark.read.options(**options).text(path, wholetext=True), "value", RAW_CODES_SCHEMA)
    except AnalysisException as err:
        if strict or not _missing_path(err):
            raise
        warnings.warn(f"violation code list unavailable at {path}; using an empty list", SourceUnavailable)
        return _empty(spark, RAW_CODES_SCHEMA)


def decode_records(df: DataFrame, column: str, record: T.StructType) -> DataFrame:
    """One row per object of the JSON array in ``column``: the other columns, then the record's fields.

    The array is decoded inside an object, so that the parser reads it to its
    end: text after it, an empty text or anything but an array stops the job.
    Text that closes the object early, or adds to it, isn't a single value of an
    array and stops the job too. Null gives no rows. Keeping the place of each
    object makes sure that each text is decoded once.
    """
    kept = [F.col(name) for name in df.columns if name != column]
    values = F.json_array_length(F.concat(F.lit("["), F.col(column), F.lit("]")))
    is_array = F.startswith(F.btrim(F.col(column), F.lit(" \t\r\n")), F.lit("[")) & (values == 1)
    whole = F.concat(F.lit('{"records":'), F.col(column), F.lit("}"))
    malformed = F.raise_error(F.concat(F.lit("malformed JSON: "), F.left(column, F.lit(200))))
    whole = F.when(F.col(column).isNull() | is_array, whole).otherwise(malformed)
    schema = T.StructType([T.StructField("records", T.ArrayType(record))])
    decoded = F.from_json(whole, schema, {"mode": "FAILFAST"})["records"]
    rows = df.select(*kept, F.posexplode_outer(decoded).alias("place", "record")).filter("place IS NOT NULL")
    return rows.select(*kept, "record.*")


def _fiscal_year_filter(df: DataFrame, fiscal_years) -> DataFrame:
    if fiscal_years is None:
        return df
    years = sorted({int(y) for y in fiscal_years})
    return df.filter(F.col("fiscal_year").isin(years)) if years else df.filter(F.lit(False))


def flatten_feed_payloads(payloads: DataFrame, fiscal_years=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fetched feed pages to one row per ticket object.

    ``payloads`` has ``payload_id``, ``fiscal_year`` and ``payload`` (the page
    text). A null payload (failed fetch) or ``[]`` gives no rows; an object
    repeated in a page gives repeated rows; a re-fetched page is decoded again.
    ``fiscal_years`` restricts the feeds read; the filter reaches the scan.
    ``keep`` names further columns of the page to repeat for its tickets.
    """
    pages = _fiscal_year_filter(payloads, fiscal_years).select(
        F.col("payload_id").cast("long").alias("payload_id"),
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        *keep,
        "payload",
    )
    return decode_records(pages, "payload", FEED_RECORD_SCHEMA)


def read_feed_payloads(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Stored feed pages (Parquet) with their fixed schema, or an empty table when they are unavailable."""
    from ticketlens.schemas import FEED_PAYLOAD_SCHEMA

    try:
        return spark.read.schema(FEED_PAYLOAD_SCHEMA).parquet(path)
    except AnalysisException as err:
        if strict or not _missing_path(err):
            raise
        warnings.warn(f"violation feed unavailable at {path}; using an empty feed", SourceUnavailable)
        return _empty(spark, FEED_PAYLOAD_SCHEMA)


def read_violation_feed_json(
    spark: SparkSession, root: str, fiscal_years=None, strict: bool = False, **options
) -> DataFrame:
    """Feed pages saved as JSON array files under ``root/fiscal_year=YYYY/``.

    Gives the same columns as :func:`flatten_feed_payloads`; ``payload_id``
    identifies the file a ticket came from. The fiscal-year filter prunes
    whole folders.
    """
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("fiscal_year", T.IntegerType())])
    try:
        files = spark.read.schema(schema).options(**options).text(root, wholetext=True)
    except AnalysisException as err:
        if strict or not _missing_path(err):
            raise
        warnings.warn(f"violation feed unavailable at {root}; using an empty feed", SourceUnavailable)
        return _empty(spark, FEED_TICKET_SCHEMA)
    files = _fiscal_year_filter(files, fiscal_years)
    pages = files.select(F.xxhash64(F.col("_metadata.file_path")).alias("payload_id"), "fiscal_year", "value")
    return decode_records(pages, "value", FEED_RECORD_SCHEMA)
