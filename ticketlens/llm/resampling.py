"""Importance resampling of documents towards the wording of a target collection.

Words fall into buckets by their CRC. A bucket that the target uses more than the
documents do gains, one that it uses less loses; a document's weight is the mean
gain of its words. Random noise is added to the weights, and the highest sums are
drawn: documents like the target are likelier, without shutting out all others.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.rows import ROW_KEY, row_key, saved, ship_package

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = "2024"
#: Text is handled about so many bytes at a time.
CHUNK_BYTES = 1 << 20
#: So long a word hardly shares its length with others; a matrix of one row would only be slow.
LONGEST_ROW = 256

# lower case for A-Z; all but digits, letters and parts of non-ASCII characters are gaps
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def crc_table() -> np.ndarray:
    """What each value of the lowest byte does to a CRC-32 as the byte is shifted out."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = crc_table()


def crc32_of_each(words: list[bytes]) -> np.ndarray:
    """CRC-32 of every word. Words of one length form a matrix, whose columns update all their CRCs at once."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    result = np.zeros(len(words), np.uint32)
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        if length > LONGEST_ROW:
            result[places] = [zlib.crc32(words[i]) for i in places]
            continue
        matrix = np.frombuffer(b"".join([words[i] for i in places]), np.uint8).reshape(len(places), length)
        crc = np.full(len(places), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        result[places] = ~crc
    return result


def chunks(texts: list[str | None]) -> Iterator[list[tuple[int, bytes]]]:
    """The texts as groups of about ``CHUNK_BYTES``, each part with the number of its text; words stay whole."""
    group, size = [], 0
    for row, text in enumerate(texts):
        letters, start = (text or "").encode().translate(LETTERS), 0
        while start < len(letters):
            end = letters.find(b" ", start + CHUNK_BYTES - size)
            part = letters[start:] if end < 0 else letters[start:end]
            group.append((row, part))
            size, start = size + len(part), start + len(part)
            if size >= CHUNK_BYTES:
                yield group
                group, size = [], 0
    yield group


def word_buckets(texts: list[str | None], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every word of the texts the number of its text and its bucket, a chunk at a time."""
    for group in chunks(texts):
        split = [part.split() for _, part in group]
        words = [word for part in split for word in part]
        distinct = list(set(words))
        known = dict(zip(distinct, (crc32_of_each(distinct) % buckets).tolist()))
        found = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        yield np.repeat([row for row, _ in group], list(map(len, split))).astype(np.int64), found


def count_buckets(df: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket. Each task counts its own before anything moves."""
    ship_package(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in word_buckets(batch.column(0).to_pylist(), buckets):
                totals += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    counted = df.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row a bucket
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, one word added to every bucket."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratio = lambda s, t: (t + 1.0) * all_source / ((s + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def with_weights(df: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """``df`` without its text, with ``n_features``, its words, and ``weight``, their mean gain rounded down (none: 0)."""
    ship_package(df.sparkSession)
    sent = df.sparkSession.sparkContext.broadcast(gains)
    df = df.select(text, *[name for name in df.columns if name != text])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, total = np.zeros((2, batch.num_rows), np.int64)
            for rows, found in word_buckets(batch.column(0).to_pylist(), len(sent.value)):
                np.add.at(count, rows, 1)
                np.add.at(total, rows, sent.value[found])
            new = [pa.array(count), pa.array(total // np.maximum(count, 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new], names=[*batch.schema.names[1:], "n_features", "weight"])

    schema = df.drop(text).schema.add("n_features", "long").add("weight", "long")
    return df.mapInArrow(weigh, schema)


def noise(key: Column, seed: str = SEED) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the key alone; drawing by it is drawing by weight."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("bigint")


def with_ranks(scored: DataFrame, order: list[Column], most: int) -> DataFrame:
    """``scored`` with ``rank``, 1 for the first row in ``order``; null after ``most`` rows.

    Rows are sorted in ranges, each by a task of its own, and numbered from where
    the range before ends.
    """
    rows = saved(scored.orderBy(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = dict(rows.groupBy(part).count().collect())  # one row a range
    starts = np.cumsum([0] + [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)])
    nth = F.get(F.lit(starts.tolist()), part.cast("int")) + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return rows.withColumn("rank", F.when(nth <= most, nth).cast("bigint")).drop("place")


def rank_by_importance(documents: DataFrame, target: DataFrame, key: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score``, ``rank`` and ``ROW_KEY`` of every document.

    Of the documents with ``MIN_WORDS`` words or more, ``percent`` in a hundred are
    drawn: those with the highest scores, ties to the smaller key, nulls last. The
    others have no rank. Null and wordless texts weigh 0. Rows with equal keys
    get the same noise.
    """
    gains = bucket_gains(count_buckets(documents), count_buckets(target))
    keyed = documents.select("text", F.col(key).alias("key"), *row_key(documents))
    scored = saved(with_weights(keyed, gains).withColumn("score", F.col("weight") + noise(F.col("key"))))
    enough = F.col("n_features") >= MIN_WORDS
    most = scored.where(enough).count() * percent // 100
    ranked = with_ranks(scored.where(enough), [F.desc("score"), F.asc_nulls_last("key"), *map(F.col, ROW_KEY)], most)
    others = scored.where(~enough).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(others).select(F.col("key").alias(key), "n_features", "weight", "score", "rank", *ROW_KEY)


def resample(documents: DataFrame, target: DataFrame, key: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """The documents drawn towards the ``target``, whole. Rows equal in all columns are drawn together."""
    drawn = rank_by_importance(documents, target, key, percent).where("rank IS NOT NULL").select(*ROW_KEY)
    rows = documents.select(F.struct(*documents.columns).alias("input"), *row_key(documents))
    return rows.join(drawn, list(ROW_KEY), "left_semi").select("input.*")
