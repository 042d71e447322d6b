"""Near-duplicate texts by SimHash fingerprints, found through a Gray-order hierarchical index.

A fingerprint has one bit for each bit position of the shingles' hashes: set if
it is set in over half of them. Texts whose fingerprints differ in few bits are
linked, and everything reachable through links is one group.

Fingerprints within the distance agree on some whole blocks of bits, so they
meet in a bucket of such blocks. Inside a bucket they are sorted by Gray rank,
which puts alike patterns side by side; runs of neighbours form nodes that keep
the bits all their members share, runs of nodes form upper nodes, and two nodes
whose shared bits already differ too much are skipped with all their members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.components import smallest_reachable
from ticketlens.llm.rows import ROW_KEY, add_columns, saved, ship_package, row_key

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCKS = 6
HASH_SEED = 42
#: Fingerprints of a bucket that one task compares; larger buckets are split and compared part by part.
BUCKET_PART = 8192
NODE = 64
SHINGLES_AT_ONCE = 200_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles, as a signed integer; 0 for a text without words.

    A-Z are lower-cased, words are separated by ASCII white space, and a text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate([[0], np.cumsum([len(word) + 1 for word in words])])
    width = min(shingle_words, len(words))
    begins, ends = starts[:-width].tolist(), (starts[width:] - 1).tolist()
    votes = np.zeros(64, np.int64)
    for i in range(0, len(begins), SHINGLES_AT_ONCE):
        spans = zip(begins[i : i + SHINGLES_AT_ONCE], ends[i : i + SHINGLES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(begins), bitorder="little")
    return int(bits.view("<i8")[0])


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each pattern in the Gray order, where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def shared_bits(patterns: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Upper nodes over runs of ``NODE`` patterns: the common bits, and which bits are common."""
    starts = np.arange(0, len(patterns), NODE)
    ones = np.bitwise_and.reduceat(patterns | ~masks, starts)
    any_one = np.bitwise_or.reduceat(patterns & masks, starts)
    mask = np.bitwise_and.reduceat(masks, starts) & ~(ones ^ any_one)
    return ones & mask, mask


def near_nodes(left: int, patterns: np.ndarray, masks: np.ndarray, among: np.ndarray, distance: int) -> np.ndarray:
    """The nodes of ``among`` that the bits they share don't put beyond the distance from node ``left``."""
    known = masks[left] & masks[among]
    return among[np.bitwise_count((patterns[left] ^ patterns[among]) & known) <= distance]


class Forest:
    """Union-find over the members of a bucket."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the groups of each pair; every member then points at the smallest of its group."""
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            low, high = np.minimum(x, y)[apart], np.maximum(x, y)[apart]
            np.minimum.at(self.root, high, low)
            while (deeper := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = deeper


def link_bucket(values: np.ndarray, distance: int) -> np.ndarray:
    """For each distinct fingerprint of a bucket, the place of one it is linked to, directly or through others."""
    order = np.argsort(gray_rank(values))
    ranked, forest = values[order], Forest(len(values))
    full = np.full(len(ranked), ~np.uint64(0))
    nodes = shared_bits(ranked, full)
    tops = shared_bits(*nodes)
    count = len(nodes[0])
    for top in range(len(tops[0])):
        later = near_nodes(top, *tops, np.arange(top, len(tops[0])), distance)
        members = np.concatenate([np.arange(t * NODE, min(count, (t + 1) * NODE)) for t in later])
        for node in range(top * NODE, min(count, (top + 1) * NODE)):
            near = near_nodes(node, *nodes, members[members >= node], distance)
            own = np.arange(node * NODE, min(len(ranked), (node + 1) * NODE))
            others = (near[:, None] * NODE + np.arange(NODE)).ravel()
            others = others[others < len(ranked)]
            # members that are all in one group already have nothing to learn from each other
            if (forest.root[own] == forest.root[own[0]]).all():
                others = others[forest.root[others] != forest.root[own[0]]]
            if len(others):
                close = np.bitwise_count(ranked[own][:, None] ^ ranked[others]) <= distance
                a, b = np.nonzero(close)
                forest.link(own[a], others[b])
    linked = np.empty(len(values), np.int64)
    linked[order] = order[forest.root]
    return linked


def link_sorted(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same key, at most one for each place; equal keys lie together."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    to = np.arange(len(keys))
    pairs = starts[sizes == 2]  # most shared buckets hold two, which need no index
    close = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
    to[close + 1] = close
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        to[start : start + size] = start + link_bucket(values[start : start + size], distance)
    found = np.flatnonzero(to != np.arange(len(keys)))
    return values[found], values[to[found]]


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints (column ``f``) at ``distance`` or fewer bits.

    Not every close pair is listed: within a bucket the links form trees over
    its groups, so their number stays proportional to the fingerprints, however
    many are alike. Nothing close is left apart. ``blocks`` must exceed
    ``distance``; more blocks give smaller buckets and more of them.
    """
    if blocks <= distance:
        raise ValueError("blocks must exceed the distance")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    choices = [signed(sum(chosen)) for chosen in combinations(masks, blocks - distance)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("f").bitwiseAND(F.lit(m))) for i, m in enumerate(choices)])
    keyed = fingerprints.select("f", F.explode(keys).alias("key"))
    # parts of a large bucket meet pairwise, each pair in a task of its own
    large = keyed.groupBy("key").count().where(F.col("count") > BUCKET_PART)
    parts = large.select("key", F.ceil(F.col("count") / (BUCKET_PART // 2)).cast("int").alias("parts"))
    keyed = keyed.join(parts, "key", "left").withColumn("part", F.pmod(F.xxhash64("f"), F.coalesce("parts", F.lit(1))))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    keyed = keyed.select("f", "key", "part", "parts", other.alias("other"))
    cell = F.when(F.col("parts").isNull(), F.col("key")).otherwise(
        F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    )
    ship_package(fingerprints.sparkSession)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last bucket may go on
            yield links_of(keys[:done], values[:done])
            keys, values = keys[done:], values[done:]
        yield links_of(keys, values)

    def links_of(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = link_sorted(keys, values, distance) if len(keys) else (values, values)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"])

    cells = keyed.select(cell.alias("cell"), "f").repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(link, "a bigint, b bigint").distinct()


def with_fingerprints(df: DataFrame, keys: list[str], shingle_words: int) -> DataFrame:
    """``keys`` and fingerprint ``f`` of each row of ``df``, saved."""
    make = lambda: lambda t: (fingerprint(t, shingle_words),)
    return saved(add_columns(df.select(*keys, "text"), ["text"], "f bigint", make).drop("text"))


def with_roots(distinct: DataFrame, distance: int) -> DataFrame:
    """``distinct`` fingerprints ``f`` with ``root``, the smallest one reachable through links."""
    roots = smallest_reachable(near_links(distinct.select("f"), distance))
    rooted = distinct.join(roots, distinct["f"] == roots["node"], "left")
    return rooted.select(*distinct.columns, F.coalesce("root", "f").alias("root"))


def with_groups(
    df: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, key: str = "doc_id"
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` (smallest key reachable) for each row of ``df``.

    Texts are in column ``text``; null and wordless ones have fingerprint 0 and
    are linked like any other. Rows with a null key keep their fingerprint and
    get the group's id, which is null only if no row of the group has a key.
    """
    prints = with_fingerprints(df, [key], shingle_words)
    # one row for each distinct fingerprint: copies need no comparing
    rooted = saved(with_roots(prints.groupBy("f").agg(F.min(key).alias("first")), distance))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(firsts, "root").select("f", "component_id")
    return prints.join(groups, "f").select(key, F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(df: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``df`` for each group of near-duplicates: the one with the smallest ``doc_id``, null last.

    Of rows that share this id, the content decides; of equal rows one is kept.
    """
    keyed = df.select(F.struct(*df.columns).alias("input"), "doc_id", "text", *row_key(df))
    prints = with_fingerprints(keyed, ["doc_id", *ROW_KEY], shingle_words)
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ROW_KEY)
    rooted = with_roots(prints.groupBy("f").agg(F.min(first).alias("first")), distance)
    kept = rooted.groupBy("root").agg(F.min("first").alias("first")).select(*[f"first.{name}" for name in ROW_KEY])
    equal_row = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(ROW_KEY[0]))
    rows = keyed.withColumn("equal_row", equal_row).where("equal_row = 1")
    return rows.join(kept, list(ROW_KEY), "left_semi").select("input.*")
