"""The 23 reports brought up to date after violation files were added, replaced or removed.

The counts behind the reports are kept for each file. An update counts only files
that are new or changed, drops the counts of files that are gone, and rewrites the
reports from the counts, which are small whatever the number of violations.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators.cleaning import clean_violations
from ticketlens.plans.reports import DIMENSIONS, report_rows_from_counts, save_shared, write_report_rows
from ticketlens.sources.csv import read_violation_csv

#: What tells a file and its version.
FILE = ("file_path", "file_size", "file_modification_time")
COUNTS_SCHEMA = (
    "file_path string, file_size bigint, file_modification_time timestamp, "
    "issueYear int, dimension string, key string, count bigint"
)


def present_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path, size and time of change of every CSV file in ``folder`` and below; the files aren't read."""
    options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(folder)
    return files.select(*[f"_metadata.{name}" for name in FILE])


def counts_by_file(raw: DataFrame) -> DataFrame:
    """Clean violations of each file per issue year and key of each dimension."""
    clean = clean_violations(raw, keep=FILE)
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("key")) for d in DIMENSIONS])
    counts = clean.select(*FILE, "issueYear", F.inline(entries)).groupBy(*FILE, "issueYear", "dimension", "key")
    return counts.agg(F.count(F.lit(1)).alias("count"))


def latest_counts(spark: SparkSession, counts_folder: str) -> tuple[DataFrame, int]:
    """The counts that the last complete update left, and its number; none and 0 before the first."""
    found = []
    for slot in (0, 1):
        try:
            version = spark.read.schema("version int").parquet(f"{counts_folder}/{slot}/complete").first()
        except AnalysisException:  # not written yet, or an update was stopped there
            continue
        if version:
            found.append((version["version"], slot))
    if not found:
        return spark.createDataFrame([], COUNTS_SCHEMA), 0
    version, slot = max(found)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{counts_folder}/{slot}/counts"), version


def update_report_suite(
    spark: SparkSession,
    violations_folder: str,
    plate_types: DataFrame,
    states: DataFrame,
    codes: DataFrame,
    destination: str,
    counts_folder: str,
    partitions: int = 1,
) -> list[str]:
    """Bring the 23 reports under ``destination`` up to date with the files; returns the paths of the files counted.

    ``counts_folder`` keeps the counts by file between updates, in two tables that
    take turns, so a stopped update leaves the last complete one in place. Files
    are the same if path, size and time of change are. Running it again without
    changes counts nothing. Existing reports are replaced.
    """
    counts_folder = counts_folder.rstrip("/")
    present = save_shared(present_files(spark, violations_folder))
    before, version = latest_counts(spark, counts_folder)
    changed = present.join(before.select(*FILE).distinct(), [*FILE], "left_anti")
    paths = sorted(row["file_path"] for row in changed.collect())  # Spark lists them on the driver in any case
    counts = before.join(present, [*FILE], "left_semi")
    if paths:
        raw = read_violation_csv(spark, violations_folder, recursive=True)
        raw = raw.filter(F.col("_metadata.file_path").isin(paths))  # other files aren't opened
        new = counts_by_file(raw.select("*", *[f"_metadata.{name}" for name in FILE]))
        # a file without clean rows keeps a row too, or it would be read each time
        counts = counts.unionByName(changed.join(new, [*FILE], "left"))
    slot = f"{counts_folder}/{(version + 1) % 2}"
    counts.write.mode("overwrite").parquet(f"{slot}/counts")
    spark.range(1).select(F.lit(version + 1).alias("version")).write.mode("overwrite").parquet(f"{slot}/complete")
    counted = spark.read.schema(COUNTS_SCHEMA).parquet(f"{slot}/counts").filter("dimension IS NOT NULL")
    write_report_rows(save_shared(report_rows_from_counts(counted, plate_types, states, codes)), destination, partitions, overwrite=True)
    return paths
