"""Tables stored as Parquet, one file or folder per table, under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.parsing import normalize_code
from ticketlens.operators.cleaning import raw_violations
from ticketlens.schemas import STORED_TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, read with its fixed schema when it is a known table.

    Columns are matched by name; a declared column missing from the files
    reads as null, as a missing CSV field does.
    """
    schema = STORED_TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_raw_violations(spark: SparkSession, folder: str, with_source_file: bool = False) -> DataFrame:
    """Violation lines as delivered (``violation_rows``): the 43 text fields.

    Parquet is columnar, so a job that needs five fields reads only those five.
    """
    df = read_table(spark, folder, "violation_rows")
    return raw_violations(df, keep=("source_file",) if with_source_file else ())


def plate_types_from_table(df: DataFrame) -> DataFrame:
    """``plate_codes`` as the plate-type lookup ``(plateType, description)``."""
    return df.select(F.col("plate_type").alias("plateType"), F.col("description"))


def states_from_table(df: DataFrame) -> DataFrame:
    """``state_codes`` as the state lookup ``(code, state)``."""
    return df.select(F.col("code"), F.col("state"))


def read_plate_types(spark: SparkSession, folder: str) -> DataFrame:
    return plate_types_from_table(read_table(spark, folder, "plate_codes"))


def read_states(spark: SparkSession, folder: str) -> DataFrame:
    return states_from_table(read_table(spark, folder, "state_codes"))


def normalize_violation_codes(raw_codes: DataFrame) -> DataFrame:
    """The code list reduced to ``(definition, code int)``; the fine columns are dropped.

    Every input row stays, repeated codes included. A code that is not a whole
    number once spaces are trimmed (``37-38``, empty) becomes null and so
    matches no violation.
    """
    return raw_codes.select(F.col("definition"), normalize_code("code").alias("code"))


def read_violation_codes(spark: SparkSession, folder: str) -> DataFrame:
    """``violation_code_rows`` normalised to ``(definition, code)``."""
    return normalize_violation_codes(read_table(spark, folder, "violation_code_rows"))
