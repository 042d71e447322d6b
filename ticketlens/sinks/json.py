"""Sorted JSON report files."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def refuse_existing(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise ``FileExistsError`` if any of the outputs exists already."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if found := [path for path in paths if (p := hadoop(path)).getFileSystem(conf).exists(p)]:
        raise FileExistsError(f"output exists already: {', '.join(found)}")


def new_output_folder(spark: SparkSession) -> str:
    """A new folder that the whole cluster can see, for output whose place the caller leaves open.

    It lies in the session's checkpoint folder; a local session without one gets a
    temporary folder.
    """
    base, master = spark.sparkContext.getCheckpointDir(), spark.sparkContext.master
    if base:
        return f"{base.rstrip('/')}/output-{uuid.uuid4().hex}"
    if master.startswith("local") and not master.startswith("local-cluster"):
        return tempfile.mkdtemp(prefix="ticketlens-")
    raise ValueError("name a destination, or set spark.checkpoint.dir to a folder that the driver and all executors share")


def write_sorted_json(
    df: DataFrame,
    path: str,
    order: Sequence[Column],
    partitions: int = 1,
    overwrite: bool = False,
    small_input: bool = False,
) -> None:
    """Write ``df`` as JSON Lines in at most ``partitions`` files, sorted by ``order``.

    Rows are range-partitioned on the sort keys and sorted inside each part, so
    reading the part files in name order gives the rows in order (one file
    needs no range sampling: the rows are gathered and sorted). Null fields
    are left out of each line. An empty table still writes an output folder.
    An existing output is an error unless ``overwrite`` is set.
    ``small_input`` says that ``df`` reads a small saved table; one file is
    then written by merging its partitions in one task, without a shuffle.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    if partitions == 1:
        gathered = df.coalesce(1) if small_input else df.repartition(1)
        out = gathered.sortWithinPartitions(*order)
    else:
        out = df.repartitionByRange(int(partitions), *order).sortWithinPartitions(*order)
    out.write.mode("overwrite" if overwrite else "errorifexists").json(path)
