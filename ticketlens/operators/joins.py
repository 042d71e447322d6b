"""Clean violations joined with the lookups.

No join is forced: Spark broadcasts a lookup whose measured size in bytes is
under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles a larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_plate_description(clean: DataFrame, plate_types: DataFrame) -> DataFrame:
    """Clean rows with their plate type's ``description``; unmatched and null types drop out.

    A plate type listed twice in the lookup pairs each row with both entries.
    """
    lk = plate_types.select(F.col("plateType").alias("_plate_type"), "description")
    joined = clean.join(lk, clean["plateType"] == lk["_plate_type"], "inner")
    return joined.select(*[clean[c] for c in clean.columns], lk["description"])


def with_state(clean: DataFrame, states: DataFrame) -> DataFrame:
    """Clean rows with the state lookup's ``code`` and ``state``, matched exactly on the registration state."""
    lk = states.select("code", "state")
    return clean.join(lk, clean["registrationState"] == lk["code"], "inner")


def with_code_definition(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Clean rows with the code list's ``definition`` and ``code``, matched on the numeric violation code."""
    lk = codes.select("definition", "code")
    return clean.join(lk, clean["violationCode"] == lk["code"], "inner")
