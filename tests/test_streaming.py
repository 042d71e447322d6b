"""Streaming jobs: stopped and restarted on one checkpoint, they equal the batch jobs."""

import time

import pytest
from pyspark.sql import functions as F

from ticketlens.operators.cleaning import clean_violations
from ticketlens.schemas import RAW_NAMES
from ticketlens.sources import tables
from ticketlens.streaming import feed as feed_stream

CSV = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@pytest.fixture(scope="module")
def source(spark, data_dir):
    folder = str(data_dir / "odd")
    rows = tables.read_table(spark, folder, "violation_rows")
    files = sorted(r.source_file for r in rows.select("source_file").distinct().collect())
    # Newest files first, so older issue years arrive late.
    return folder, rows, list(reversed(files))


def _arrive(rows, files, folder):
    rows.filter(F.col("source_file").isin(files)).select(*RAW_NAMES).repartition(len(files), "source_file").write.options(**CSV).csv(folder)


def _stop_after_first_batch(query):
    deadline = time.time() + 120
    while time.time() < deadline and not query.recentProgress:
        time.sleep(0.2)
    query.stop()


def test_feed_stream_survives_restart(spark, data_dir, scratch):
    from ticketlens.sources.json import flatten_feed_payloads

    pages = tables.read_table(spark, str(data_dir / "odd"), "feed_payloads")
    ids = sorted(r.payload_id for r in pages.select("payload_id").collect())
    half = len(ids) // 2
    for i, wave in enumerate([ids[:half], ids[half:]]):
        pages.filter(F.col("payload_id").isin(wave)).repartition(2).write.parquet(f"{scratch}/pages/wave-{i}")
        feed_stream.start_violation_feed(spark, f"{scratch}/pages", f"{scratch}/tickets", f"{scratch}/ck", max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(f"{scratch}/tickets")
    want = flatten_feed_payloads(pages)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_feed_stream_stops_on_malformed_page(spark, scratch):
    from pyspark.errors import StreamingQueryException

    # A made-up truncated page, as a broken download would leave it.
    pages = spark.createDataFrame(
        [(1, 2015, 1, None, '[{"summons_number": "1"}]'), (2, 2015, 2, None, '[{"summons_number": "2"')],
        "payload_id long, fiscal_year int, page int, fetched_at timestamp, payload string",
    )
    pages.coalesce(1).write.parquet(f"{scratch}/pages/wave-0")
    query = feed_stream.start_violation_feed(spark, f"{scratch}/pages", f"{scratch}/tickets", f"{scratch}/ck")
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
