"""Streaming flattening of JSON feed pages as they are fetched.

Pages arrive as Parquet files of ``(payload_id, fiscal_year, page,
fetched_at, payload)`` rows in a folder. Each new page is decoded on the
executors and its ticket objects appended to a Parquet table; the checkpoint
makes every page count once across restarts. Malformed JSON stops the query
with an error instead of being skipped.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketlens.schemas import FEED_PAYLOAD_SCHEMA
from ticketlens.sources.json import flatten_feed_payloads
from ticketlens.streaming.violations import DEFAULT_TRIGGER


def start_violation_feed(
    spark: SparkSession,
    pages_folder: str,
    table_path: str,
    checkpoint: str,
    fiscal_years=None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append the ticket rows of each arriving page file to a Parquet table."""
    reader = spark.readStream.schema(FEED_PAYLOAD_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    tickets = flatten_feed_payloads(reader.parquet(pages_folder), fiscal_years)
    writer = (
        tickets.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()
