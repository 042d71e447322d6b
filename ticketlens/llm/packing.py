"""Packing of tokenised documents into as few training sequences of a fixed length as possible.

Only the lengths of the pieces matter for a good packing, and there are no more
different lengths than a sequence has tokens. So the plan is made from the number
of pieces of each length: how many sequences hold which lengths. Each piece then
finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketlens.llm.byte_bpe import encode
from ticketlens.llm.rows import ROWS_AT_ONCE, add_columns, saved, ship_package

CAPACITY = 1024
#: Token that ends every document.
END_ID = 2
#: Text that stands for a token of its own, and the token.
SPECIAL_TEXT, SPECIAL_ID = "<|endoftext|>", 50256


def token_ids(text: str | None, ranks_path: str) -> bytes:
    """Ids of the whole text as little-endian 32-bit numbers, none for null."""
    first, *others = [encode(part, ranks_path) for part in (text or "").split(SPECIAL_TEXT)]
    for ids in others:
        first += [SPECIAL_ID, *ids]
    return np.array(first, "<u4").tobytes()


def token_pieces(documents: DataFrame, ranks_path: str, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Each document's tokens in pieces of at most ``capacity``, the last one ending with ``END_ID``.

    In place of ``text`` come ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids`` (little-endian 32-bit numbers). Only longer
    documents are cut, so that just their first piece may be short. Null texts are
    empty: a piece with the end token alone. ``part`` and ``nth`` number the pieces
    of one length within a task; they hold once the table is saved.
    """
    ship_package(documents.sparkSession)
    others = [name for name in documents.columns if name != text]
    documents = documents.select(text, *others)
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows, new = batch.slice(at, ROWS_AT_ONCE), []
                for row, value in enumerate(rows.column(0).to_pylist()):
                    ids = token_ids(value, ranks_path) + end
                    total = len(ids) // 4
                    starts = [0, *range(total % capacity or capacity, total, capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                        new.append((row, piece, a, b - a, ids[4 * a : 4 * b], part, seen[b - a]))
                        seen[b - a] += 1
                row, *new = zip(*new)
                same = rows.take(pa.array(row)).columns[1:]
                new = [pa.array(column, kind) for column, kind in zip(new, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*same, *new], names=schema.names)

    added = StructType.fromDDL("piece int, start bigint, length bigint, ids binary, part int, nth bigint")
    types = to_arrow_schema(added).types
    schema = StructType(documents.drop(text).schema.fields + added.fields)
    return documents.mapInArrow(cut, schema)


class Placement(NamedTuple):
    """Pieces of one ``length``, from rank ``first`` on: ``each`` in every sequence from ``sequence`` on, at ``offset``."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Where the pieces go, given how many there are of each length.

    Of pieces over a third of the capacity at most two fit together. From the
    longest on, each is matched with the longest other one that fits, which gives
    the most pairs. Shorter pieces, from the longest on, go where the least room
    is left over. Sequences with the same room are handled together, so the work
    depends on the capacity, not on the number of pieces.
    """
    left, ranks, plan = dict(counts), defaultdict(int), []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: first sequence and number of sequences
    used = 0

    def put(length: int, each: int, sequence: int, number: int, free: int) -> int:
        plan.append(Placement(length, ranks[length], each, sequence, capacity - free))
        ranks[length] += each * number
        left[length] -= each * number
        return free - each * length

    for length in sorted((n for n in counts if 3 * n > capacity), reverse=True):
        while left[length]:
            fits = [n for n in left if 3 * n > capacity and n <= min(length, capacity - length) and left[n] > (n == length)]
            other = max(fits, default=None)
            number = left[length] if other is None else left[length] // 2 if other == length else min(left[length], left[other])
            free = put(length, 1, used, number, capacity)
            if other is not None:
                free = put(other, 1, used, number, free)
            room[free].append((used, number))
            used += number
    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            free = next((n for n in range(length, capacity + 1) if room[n]), None)
            if free is None:
                free, number = capacity, -(-left[length] // (capacity // length))
                room[free].append((used, number))
                used += number
            sequence, number = room[free].pop()
            each = min(free // length, left[length])
            filled = min(number, left[length] // each)
            room[put(length, each, sequence, filled, free)].append((sequence, filled))
            if number > filled:
                room[free].append((sequence + filled, number - filled))
    return plan


def with_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Saved ``pieces`` with ``sequence_id`` and ``offset``, their place in the packed sequences, instead of ``part`` and ``nth``."""
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), "n")
    counts = sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()  # one row a length
    plan = sorted(plan_sequences({row["length"]: row["n"] for row in counts}, capacity))
    sent = pieces.sparkSession.sparkContext.broadcast(np.array(plan, np.int64).reshape(-1, len(Placement._fields)))

    def place():
        table = sent.value
        starts = {length: int(np.searchsorted(table[:, 0], length)) for length in set(table[:, 0].tolist())}
        firsts = {length: table[table[:, 0] == length, 1] for length in starts}

        def find(length: int, rank: int) -> tuple[int, int]:
            row = starts[length] + int(np.searchsorted(firsts[length], rank, "right")) - 1
            _, first, each, sequence, offset = table[row].tolist()
            return sequence + (rank - first) // each, offset + (rank - first) % each * length

        return find

    ranked = pieces.join(sizes.drop("n"), ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    placed = add_columns(ranked, ["length", "rank"], "sequence_id bigint, offset bigint", place)
    return placed.select(*[name for name in pieces.columns if name not in ("part", "nth")], "sequence_id", "offset")


def pack(documents: DataFrame, ranks_path: str, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Packed sequences of all documents: ``sequence_id``, ``length``, ``ids``, and the ``starts`` of the pieces in them."""
    pieces = saved(token_pieces(documents.select(text), ranks_path, text, capacity))
    placed = with_sequences(pieces, capacity).groupBy("sequence_id")
    inside = placed.agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    ids = F.aggregate("pieces", F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"]))
    return inside.select("sequence_id", (F.length(ids) / 4).cast("int").alias("length"), ids.alias("ids"), F.col("pieces.offset").alias("starts"))
