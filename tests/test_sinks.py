"""Sorted JSON outputs: order holds across part files, nulls are omitted, existing output is kept."""

import json
import os

import pytest
from pyspark.sql import functions as F

from ticketlens.sinks.json import write_sorted_json


def _lines(path):
    rows = []
    for name in sorted(n for n in os.listdir(path) if n.startswith("part-")):
        with open(os.path.join(path, name)) as f:
            rows += [json.loads(line) for line in f if line.strip()]
    return rows


@pytest.mark.parametrize("partitions", [1, 4])
def test_order_across_part_files(spark, scratch, partitions):
    df = spark.range(0, 2000).select(
        (F.col("id") % 97).cast("string").alias("key"), ((F.col("id") * 7919) % 1000).alias("count")
    )
    df = df.withColumn("key", F.when(F.col("count") % 50 == 0, None).otherwise(F.col("key")))
    order = [F.desc("count"), F.asc_nulls_last("key")]
    write_sorted_json(df, f"{scratch}/out.json", order, partitions)
    rows = _lines(f"{scratch}/out.json")
    assert len(rows) == 2000
    files = [n for n in os.listdir(f"{scratch}/out.json") if n.startswith("part-")]
    assert 1 <= len(files) <= partitions
    as_tuples = [(-r["count"], r.get("key") is None, r.get("key") or "") for r in rows]
    assert as_tuples == sorted(as_tuples)
    assert any("key" not in r for r in rows)


def test_existing_output_is_an_error(spark, scratch):
    df = spark.range(3).select(F.col("id").alias("count"))
    write_sorted_json(df, f"{scratch}/out.json", [F.desc("count")])
    with pytest.raises(Exception):
        write_sorted_json(df, f"{scratch}/out.json", [F.desc("count")])
    write_sorted_json(df.limit(1), f"{scratch}/out.json", [F.desc("count")], overwrite=True)
    assert len(_lines(f"{scratch}/out.json")) == 1


def test_empty_output_is_written(spark, scratch):
    df = spark.range(3).select(F.col("id").alias("count")).filter("count < 0")
    write_sorted_json(df, f"{scratch}/empty.json", [F.desc("count")])
    assert os.path.isdir(f"{scratch}/empty.json") and _lines(f"{scratch}/empty.json") == []
    assert spark.read.schema("count long").json(f"{scratch}/empty.json").count() == 0


def test_small_saved_input_in_one_file(spark, scratch):
    df = spark.range(0, 500, numPartitions=5).select((F.col("id") % 13).alias("count"), F.col("id").cast("string").alias("key"))
    saved = df.persist()
    write_sorted_json(saved, f"{scratch}/small.json", [F.desc("count"), F.asc("key")], small_input=True)
    rows = _lines(f"{scratch}/small.json")
    assert len([n for n in os.listdir(f"{scratch}/small.json") if n.startswith("part-")]) == 1
    assert [(-r["count"], r["key"]) for r in rows] == sorted((-r["count"], r["key"]) for r in rows)
    saved.unpersist()
