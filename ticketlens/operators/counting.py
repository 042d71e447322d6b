"""Counts of clean violations, by a key or by a lookup's label, and their order.

Lookup counts are computed as *aggregate, then join*: fact rows are first
counted per raw key (partial aggregation on the map side, so a key that holds
a third of all rows costs one row per task), and only those counts meet the
lookup. The join then touches a table whose size depends on the number of
distinct keys, never on the number of violations. The result equals the count
of (violation, lookup row) pairs: null and unmatched keys drop out, and a key
listed twice in a lookup counts its violations twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_FIRST_YEAR = 2014
REPORT_LAST_YEAR = 2019


def year_in_range(year: Column, first: int, last: int) -> Column:
    """``first <= year <= last`` written with a single reference to ``year``.

    The issue year is derived from parsing the issue date. Catalyst pushes
    year filters down to the scan by inlining that derivation into the
    predicate, once per reference, so ``between`` would parse every date two
    extra times. ``|2y - (first + last)| <= last - first`` tests the same
    range exactly with one reference. A null year gives null (not kept).
    """
    return F.abs(year * 2 - (int(first) + int(last))) <= (int(last) - int(first))


def keep_counted_years(counts: DataFrame, first: int, last: int, year: str = "issueYear") -> DataFrame:
    """Aggregated rows whose year lies in ``[first, last]``.

    The test is folded into the ``count`` column (counts are at least 1, so
    ``count * [year in range] > 0`` is the year test), so Catalyst keeps it
    above the aggregation instead of pushing it into the scan, where it would
    parse every issue date a second time. Counting the few out-of-range
    years and dropping them afterwards is far cheaper than that parse.
    """
    in_range = F.when(year_in_range(F.col(year), first, last), F.lit(1)).otherwise(F.lit(0))
    return counts.filter(F.col("count") * in_range > 0)


def filter_by_year(df: DataFrame, year: int) -> DataFrame:
    """Rows of one calendar issue year; null years never match."""
    return df.filter(F.col("issueYear") == F.lit(int(year)))


def filter_by_years(df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Rows whose issue year is in ``years``, newest year first.

    A year listed twice does not repeat rows; an empty list gives no rows.
    """
    wanted = sorted({int(y) for y in years}, reverse=True)
    if not wanted:
        return df.filter(F.lit(False))
    # Each year gets its own range of partitions, newest first, and spreads over
    # them by scan position, so nothing is sorted or sampled. The position is
    # taken before the year test, which keeps the test above the projection
    # that parses the issue date, so each date is parsed once.
    parts = -(-int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // len(wanted))
    kept = df.withColumn("_position", F.monotonically_increasing_id()).filter(F.col("issueYear").isin(wanted))
    nth_year = F.array_position(F.array(*map(F.lit, wanted)), F.col("issueYear")) - 1
    target = (nth_year * parts + F.col("_position") % parts).cast("int")
    return kept.repartitionById(len(wanted) * parts, target).drop("_position")


def filter_year_range(df: DataFrame, first: int = REPORT_FIRST_YEAR, last: int = REPORT_LAST_YEAR) -> DataFrame:
    """Rows whose issue year lies in ``[first, last]``.

    A null year is compared as 0, so it is kept only by a range that holds 0,
    and it stays null in the output.
    """
    return df.filter(year_in_range(F.coalesce(F.col("issueYear"), F.lit(0)), first, last))


def sort_report(df: DataFrame, *order: Column) -> DataFrame:
    """Globally sort a report whose size is bounded by its distinct keys.

    Report rows number in the hundreds or thousands whatever the number of
    violations, so they are gathered into one partition and sorted there;
    this skips the sampling pass of a range-partitioned sort. Row-level
    tables are sorted with ``orderBy`` instead.
    """
    return df.repartition(1).orderBy(*order)


def sort_by_count_desc(df: DataFrame, key: str | Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Largest count first, ties by key ascending with nulls last.

    ``within`` names leading columns sorted newest first (the year of a
    per-year report).
    """
    keys = [key] if isinstance(key, str) else list(key)
    order: list[Column] = [F.desc_nulls_last(c) for c in within]
    order += [F.desc("count")] + [F.asc_nulls_last(k) for k in keys]
    return sort_report(df, *order)


def sort_by_year_desc(df: DataFrame) -> DataFrame:
    """Newest issue year first, null last."""
    return sort_report(df, F.desc_nulls_last("issueYear"))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per distinct key combination, null keys forming their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def label_counts(
    counts: DataFrame,
    key: str,
    lookup: DataFrame,
    lookup_key: str,
    label: str,
    out: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregated ``counts`` (``by``, ``key``, ``count``) summed per lookup label.

    The label column is renamed ``out``; a null label forms its own group.
    """
    lk = lookup.select(F.col(lookup_key).alias("_lookup_key"), F.col(label).alias("_label"))
    joined = counts.join(lk, counts[key] == lk["_lookup_key"], "inner")
    return joined.groupBy(*by, F.col("_label").alias(out)).agg(F.sum("count").cast("long").alias("count"))


def count_by_lookup(
    clean: DataFrame,
    key: str,
    lookup: DataFrame,
    lookup_key: str,
    label: str,
    out: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Clean rows paired with a lookup by exact key equality, counted by label."""
    return label_counts(count_by(clean, *by, key), key, lookup, lookup_key, label, out, by)


def count_by_plate_type(clean: DataFrame, plate_types: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Violations per plate-type description; the column is named ``plateType``."""
    return count_by_lookup(clean, "plateType", plate_types, "plateType", "description", "plateType", by)


def count_by_state(clean: DataFrame, states: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Violations per registration state name."""
    return count_by_lookup(clean, "registrationState", states, "code", "state", "state", by)


def count_by_violation_definition(clean: DataFrame, codes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Violations per definition of the code list (not the ticket's own description)."""
    return count_by_lookup(clean, "violationCode", codes, "code", "definition", "definition", by)


def count_by_year(clean: DataFrame) -> DataFrame:
    """Violations per issue year, including a null year and out-of-range years."""
    return count_by(clean, "issueYear")


def count_by_violation_code(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Violations per numeric code; null and unlisted codes are kept."""
    return count_by(clean, *by, "violationCode")
