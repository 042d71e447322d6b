"""Shared plumbing: columns computed row by row in Arrow batches, and saved intermediates."""

from __future__ import annotations

import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 64
ROW_KEY = ("row_key", "row_key2")


def row_key(df: DataFrame) -> list[Column]:
    """Columns named ``ROW_KEY``: a 128-bit hash of the whole row of ``df``.

    It finds a row again whatever its id, in any partitioning. Only rows that
    are equal in all columns share it.
    """
    columns = [F.struct(F.col(name).isNull(), F.col(name)) for name in df.columns]
    return [F.xxhash64(F.lit(i), *columns).alias(name) for i, name in enumerate(ROW_KEY)]


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with the columns ``ROW_KEY``; columns that have these names are replaced."""
    return df.withColumns(dict(zip(ROW_KEY, row_key(df))))


@functools.cache
def package_archive() -> str | None:
    """This package as a zip file, or None if it already runs from one."""
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return None
    return shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)


def ship_package(spark: SparkSession) -> None:
    """Let the executors' Python import this package, however the session was started."""
    archive, context = package_archive(), spark.sparkContext
    if archive and Path(archive).name not in context._python_includes:
        context.addPyFile(archive)


def add_columns(df: DataFrame, inputs: list[str], ddl: str, make: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """``df`` with the columns of ``ddl``, computed from the ``inputs`` of each row.

    ``make`` runs once per task and returns the function that maps the input
    values to a tuple of new values. Rows are converted a few at a time, so very
    long texts cost memory one handful at a time. A column that already has one
    of the new names (in any letter case) is replaced.
    """
    ship_package(df.sparkSession)
    added = StructType.fromDDL(ddl)
    taken = {name.lower() for name in added.names}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    schema = StructType(kept + added.fields)
    kept_names, types = [f.name for f in kept], [f.type for f in to_arrow_schema(added)]
    out_names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = [part.column(name).to_pylist() for name in inputs]
                new = list(zip(*map(compute, *values), strict=True))
                arrays = [part.column(name) for name in kept_names]
                arrays += [pa.array(column, kind) for column, kind in zip(new, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=out_names)

    return df.mapInArrow(run, schema)


def shared_folder(spark: SparkSession) -> str:
    """The folder all machines of the cluster share, as ``spark.checkpoint.dir`` names it.

    Without that setting a local session gets a temporary folder; on a cluster
    it is an error, since executors do not share their local disks.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="ticketlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Cuts the lineage: what follows survives lost executors without recomputing
    ``df``. The files stay until the shared folder is cleaned, like checkpoints.
    """
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/saved-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
