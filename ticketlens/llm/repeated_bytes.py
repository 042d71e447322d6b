"""Removal of long byte strings that occur more than once in a collection.

Every string of the minimum length picks the smallest hash of the short strings
inside it as its anchor, so all its copies share an anchor. Texts are cut into
segments of neighbouring strings with one anchor. A fixed-size sketch of the
anchors that occur twice lets only those segments through. Segments with equal
bytes are plain copies; different segments of an anchor are compared on their
Burrows-Wheeler transform: intervals of the suffix array are extended backwards,
breadth first, which gives the common prefixes of neighbouring suffixes in rising
order. The search stops at the minimum length, and whatever has no common prefix
by then shares at least that much.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ticketlens.llm.rows import ROWS_AT_ONCE, add_columns, saved, ship_package

MIN_BYTES = 200
ANCHOR_BYTES = 64
#: Strings in a segment, at most.
SEGMENT_STARTS = 256
SKETCH_BITS = 27
#: Bytes of segments whose suffixes are sorted together.
SORTED_TOGETHER = 100_000
#: Different segments of an anchor that are sorted in one task; more are compared by hashes of their strings.
SORTED_SEGMENTS = 2_000


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes that start at each place, doubling the length step by step."""
    odd, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(31)

    def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mixed = (a ^ (a >> shift)) * odd + b
        return (mixed ^ (mixed >> shift)) * odd

    if len(data) < length:
        return np.empty(0, np.uint64)
    one = np.arange(1, 257, dtype=np.uint64)
    hashes, width = joined(one, one)[data], 1
    while width * 2 <= length:
        hashes, width = joined(hashes[:-width], hashes[width:]), width * 2
    return joined(hashes[: len(data) - length + 1], hashes[length - width :]) if width < length else hashes


def sliding(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """Least or greatest (``choose``) of the ``size`` values from each place on."""
    width = 1
    while width * 2 <= size:
        values, width = choose(values[:-width], values[width:]), width * 2
    return choose(values[: len(values) - size + width], values[size - width :]) if width < size else values


def anchors_of(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all short strings, and the anchor of each string of ``min_bytes`` bytes; none if the text is shorter."""
    hashes = string_hashes(np.frombuffer(text, np.uint8), ANCHOR_BYTES)
    size = min_bytes - ANCHOR_BYTES + 1
    return hashes, sliding(np.minimum, hashes, size) if len(hashes) >= size else hashes[:0]


def anchor_places(text: bytes, min_bytes: int) -> np.ndarray:
    """The anchors of a text, once for each place where they stand."""
    hashes, anchors = anchors_of(text, min_bytes)
    if not len(anchors):
        return anchors.view(np.int64)
    # a short string is an anchor if it is the least in one of the strings around it
    margin = np.zeros(len(hashes) - len(anchors), np.uint64)
    around = sliding(np.maximum, np.concatenate([margin, anchors, margin]), len(margin) + 1)
    return hashes[around == hashes].view(np.int64)


def segments(anchors: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first byte and number of bytes of each segment.

    Each string of ``min_bytes`` bytes lies in exactly one segment.
    """
    if not len(anchors):
        return anchors, np.empty(0, np.int64), np.empty(0, np.int64)
    runs = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    parts = -(-np.diff(np.append(runs, len(anchors))) // SEGMENT_STARTS)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(runs, parts) + nth * SEGMENT_STARTS
    lengths = np.diff(np.append(starts, len(anchors))) + min_bytes - 1
    return anchors[starts], starts, lengths


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``codes``, whose last code occurs nowhere else, by prefix doubling.

    The first round already compares as many codes as fit into one number.
    """
    n = len(codes)
    bits = int(codes.max() + 1).bit_length()
    width = min(n, 63 // bits)
    key = np.zeros(n, np.int64)
    for ahead in range(width):
        key <<= bits
        key[: n - ahead] += codes[ahead:] + 1
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
        if rank[order[-1]] == n - 1:
            return order
        following = np.zeros(n, np.int64)
        following[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + following
        width *= 2


def repeated_starts(strings: list[bytes], min_bytes: int = MIN_BYTES) -> list[np.ndarray]:
    """For each string, the places from which ``min_bytes`` bytes also occur elsewhere in ``strings``."""
    sizes = np.array([len(s) for s in strings])
    ends = np.cumsum(sizes + 1) - 1
    codes = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64)
    codes[ends] = 256 + np.arange(len(strings))  # an end of its own, so that nothing matches across strings
    order = suffix_array(codes)
    transform = codes[order - 1]
    # rows sorted by their preceding code: row rows[i] extended backwards is suffix number i
    rows = np.argsort(transform * len(codes) + np.arange(len(codes)))
    place = np.empty_like(rows)
    place[rows] = np.arange(len(rows))
    # apart[i]: suffixes i-1 and i are known to share fewer bytes than the current length
    apart = np.ones(len(codes), bool)
    apart[1:] = transform[rows[1:]] != transform[rows[:-1]]
    # where rows of other codes lie between the two rows that i-1 and i extend, any border among them counts
    wide = np.flatnonzero(~apart)
    wide = wide[rows[wide] - rows[wide - 1] > 1]
    borders = np.flatnonzero(apart)
    for _ in range(1, min_bytes):
        if not len(borders):
            break
        crossed = np.searchsorted(borders, rows[wide], "right") > np.searchsorted(borders, rows[wide - 1], "right")
        reached = np.concatenate([place[borders], wide[crossed]])
        borders = np.unique(reached[~apart[reached]])
        apart[borders] = True
        wide = wide[~apart[wide]]
    same = np.flatnonzero(~apart)
    found = np.zeros(len(codes), bool)
    found[order[same]] = found[order[same - 1]] = True
    return [np.flatnonzero(found[end - size : end]) for end, size in zip(ends, sizes)]


def runs_of(starts: np.ndarray, min_bytes: int) -> list[tuple[int, int]]:
    """The stretches of bytes, as (begin, end), that strings from these rising places cover."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > min_bytes)
    begins, ends = starts[np.append(0, gaps + 1)], starts[np.append(gaps, len(starts) - 1)] + min_bytes
    return list(zip(begins.tolist(), ends.tolist()))


def sketch_of(anchors: DataFrame) -> np.ndarray:
    """Bits, of a fixed number, that are set for all of ``anchors``; a false hit only costs a comparison.

    The low bits of an anchor choose its place: anchors are the least of many
    hashes, so their high bits are mostly zero.
    """
    bit = F.col("anchor").bitwiseAND(F.lit((1 << SKETCH_BITS) - 1)) + 1
    marks = anchors.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("position"))
    sketch = np.zeros((1 << SKETCH_BITS) // 8, np.uint8)
    for row in marks.groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits")).collect():
        start = (row["bucket"] - 1) * len(row["bits"])
        sketch[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return sketch


def repeated_anchors(texts: DataFrame, min_bytes: int) -> DataFrame:
    """The anchors that stand in two places or more."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                found = anchor_places(text.as_py().encode(), min_bytes)
                yield pa.RecordBatch.from_arrays([pa.array(found)], names=["anchor"])

    return texts.select("text").mapInArrow(anchors, "anchor bigint").groupBy("anchor").count().where("count > 1")


def segments_at(texts: DataFrame, anchors: DataFrame, min_bytes: int, with_bytes: bool) -> DataFrame:
    """The segments of ``anchors``, with few others, by place or with their bytes.

    ``segment`` is a digest of the bytes. ``inner`` marks a segment that holds
    its anchor twice, and so may repeat itself.
    """
    sketch = texts.sparkSession.sparkContext.broadcast(sketch_of(anchors).tobytes())
    fields = {"anchor": pa.int64(), "segment": pa.binary()}
    if with_bytes:
        fields |= {"bytes": pa.binary()}
    else:
        fields |= {"id": pa.int64(), "text_key": pa.int64(), "start": pa.int64(), "length": pa.int32(), "inner": pa.bool_()}
    schema = pa.schema(list(fields.items()))

    def hits(data: bytes, bits: np.ndarray) -> Iterator[tuple]:
        hashes, every = anchors_of(data, min_bytes)
        found, starts, lengths = segments(every, min_bytes)
        place = found & np.uint64((1 << SKETCH_BITS) - 1)
        hit = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        for anchor, start, length in zip(found[hit], starts[hit].tolist(), lengths[hit].tolist()):
            part = data[start : start + length]
            yield anchor, start, part, xxhash.xxh3_128_digest(part), hashes[start : start + length - ANCHOR_BYTES + 1]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(sketch.value, np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = []
                for key, text_key, text in zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)):
                    for anchor, start, part, name, hashes in hits(text.encode(), bits):
                        row = (int(anchor.view(np.int64)), name)
                        if with_bytes:
                            rows.append((*row, part))
                        else:
                            inner = np.count_nonzero(hashes == anchor) > 1
                            rows.append((*row, key, text_key, start, len(part), inner))
                columns = list(zip(*rows)) or [[]] * len(fields)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    return texts.select("id", "text_key", "text").mapInArrow(pick, from_arrow_schema(schema))


SPANS = "anchor bigint, segment binary, spans array<struct<begin:int,end:int>>"


def compare_segments(different: DataFrame, min_bytes: int) -> DataFrame:
    """``SPANS`` of the segments (``anchor``, ``segment``, ``bytes``) that share long strings with another of their anchor."""
    kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))

    def found(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        spans = [runs_of(s, min_bytes) for s in repeated_starts([r[2] for r in rows], min_bytes)] if rows else []
        hits = [(r[0], r[1], [{"begin": a, "end": b} for a, b in s]) for r, s in zip(rows, spans) if s]
        anchors, names, lists = list(zip(*hits)) or [[]] * 3
        arrays = [pa.array(anchors, pa.int64()), pa.array(names, pa.binary()), pa.array(lists, kind)]
        return pa.RecordBatch.from_arrays(arrays, names=["anchor", "segment", "spans"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, bytes, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SORTED_TOGETHER and row[0] != rows[-1][0]:
                    yield found(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        yield found(rows)

    together = different.select("anchor", "segment", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(compare, SPANS)


def compare_by_hash(different: DataFrame, min_bytes: int) -> DataFrame:
    """The same for anchors with very many different segments: count the hashes of all their strings.

    Counting starts within each task, so no task needs to hold an anchor's segments.
    """

    def strings(data: bytes) -> tuple[list[int]]:
        return (string_hashes(np.frombuffer(data, np.uint8), min_bytes).view(np.int64).tolist(),)

    hashed = add_columns(different, ["bytes"], "hashes array<bigint>", lambda: strings)
    each = hashed.select("anchor", "segment", F.posexplode("hashes").alias("begin", "hash"))
    twice = each.groupBy("anchor", "hash").count().where("count > 1").drop("count")
    span = F.struct("begin", (F.col("begin") + min_bytes).alias("end"))
    return each.join(twice, ["anchor", "hash"]).groupBy("anchor", "segment").agg(F.collect_list(span).alias("spans"))


def repeated_spans(texts: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``id``, ``text_key`` and ``spans (begin, end)`` of every text with bytes that a repeated string covers."""
    found = saved(segments_at(texts, repeated_anchors(texts, min_bytes), min_bytes, with_bytes=False))
    distinct = found.groupBy("anchor", "segment").agg(
        F.count("*").alias("copies"), F.max("length").alias("length"), F.max("inner").alias("inner")
    )
    distinct = saved(distinct)
    several = distinct.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("inner").alias("inner"))
    several = saved(several.where("kinds > 1 OR inner").drop("inner"))
    crowded = saved(several.where(F.col("kinds") > SORTED_SEGMENTS).select("anchor"))
    # only these need their bytes, and one copy of each is enough
    different = segments_at(texts, several, min_bytes, with_bytes=True).groupBy("anchor", "segment")
    different = saved(different.agg(F.first("bytes").alias("bytes")))
    few = compare_segments(different.join(crowded, "anchor", "left_anti"), min_bytes)
    many = compare_by_hash(different.join(crowded, "anchor", "left_semi"), min_bytes)
    whole = F.array(F.struct(F.lit(0).alias("begin"), F.col("length").alias("end")))
    copies = distinct.where("copies > 1").select("anchor", "segment", whole.alias("spans"))
    spans = copies.unionByName(few).unionByName(many)
    placed = found.select("id", "text_key", "anchor", "segment", "start").join(spans, ["anchor", "segment"])
    moved = F.transform("spans", lambda s: F.struct((F.col("start") + s["begin"]).alias("begin"), (F.col("start") + s["end"]).alias("end")))
    return placed.groupBy("id", "text_key").agg(F.flatten(F.collect_list(moved)).alias("spans"))


def cut(text: str | None, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
    """Bytes of the text, bytes removed, maximal runs removed, and what is left."""
    data = (text or "").encode()
    kept, at, removed, runs = [], 0, 0, 0
    last = -1
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or []):
        if begin > last:
            kept.append(data[at:begin])
            runs += 1
            at = begin
        if end > at:
            removed += end - at
            at = end
        last = max(last, end)
    kept.append(data[at:])
    return len(data), removed, runs, b"".join(kept)


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left) for every document.

    A byte is removed if a string of ``min_bytes`` bytes that covers it occurs
    anywhere else, in the same document or another, overlaps included; all
    copies go, also the first. Null texts count as empty. Rows that repeat an id
    are told apart by their text; repeated rows are copies of each other.
    """
    ship_package(documents.sparkSession)
    key = {"id": F.coalesce("doc_id", F.lit(-(2**63))), "text_key": F.xxhash64("text")}
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(key)
    spans = repeated_spans(texts, min_bytes)
    joined = texts.join(spans, ["id", "text_key"], "left").select("doc_id", "text", "spans")
    ddl = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return add_columns(joined, ["text", "spans"], ddl, lambda: cut).drop("text", "spans")
