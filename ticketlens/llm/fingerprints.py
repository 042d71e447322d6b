"""SimHash fingerprints of whole texts, and the search for near ones through permuted block tables.

Every word votes on each bit of the fingerprint: for it if the word's hash has
the bit, else against it, with the weight of the word. Long words say most about
a text, so weights grow with length. Alike texts get fingerprints that differ in
few bits. The 64-bit sums hold texts of up to 29 million long words.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.components import smallest_reachable
from ticketlens.llm.rows import saved

HALF = 64
BITS = 2 * HALF
LONGEST = 12
#: Of copies of texts of 100 to 600 words with 2% of their words replaced, 79% lie within 10 bits, and 42% with 5%
#: replaced; within 4 bits 36% and 10%.
MAX_DISTANCE = 10
#: Unrelated fingerprints share a key by chance. The keys are long enough for so few to do so, on average.
BY_CHANCE = 8
#: Fingerprints with a common key are compared so many at a time.
PART = 256
WORD_GAP = r"[\x20\x09-\x0D]+"
#: Two votes fit one 64-bit sum: a bit and the one 32 places further up.
LOW = (1 << 32) | 1


def word_votes() -> list[Column]:
    """Sums over words, in columns ``word``, that hold the votes for all bits; two bits in each sum."""
    weight = F.pow(F.least(F.length("word"), F.lit(LONGEST)), F.lit(2)).cast("bigint")
    sums = []
    for half, value in (("h1", F.xxhash64("word")), ("h2", F.xxhash64("word", F.lit(1)))):
        for bit in range(32):
            pair = F.shiftrightunsigned(value, bit).bitwiseAND(F.lit(LOW))
            sums.append(F.sum(weight * pair).alias(f"{half}_{bit}"))
    return [F.sum(weight).alias("weight"), *sums]


def voted_bits(half: str) -> Column:
    """The 64 bits that more than half of the weight voted for."""
    bits = []
    for bit in range(32):
        votes = F.col(f"{half}_{bit}")
        for place, count in ((bit, votes.bitwiseAND(F.lit(0xFFFFFFFF))), (bit + 32, F.shiftrightunsigned(votes, 32))):
            one = 1 << place if place < 63 else -(1 << 63)
            bits.append(F.when(2 * count > F.col("weight"), F.lit(one).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    total = bits[0]
    for column in bits[1:]:
        total = total.bitwiseOR(column)
    return total


def fingerprint_texts(df: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """``key`` columns with ``h1`` and ``h2``, the halves of a 128-bit fingerprint, for each distinct key.

    Equal texts get equal fingerprints. Null and wordless texts get zero. The
    votes of a text are summed where it lies, so a very long one moves no more
    data than a short one.
    """
    word = F.explode_outer(F.split(text, WORD_GAP)).alias("word")
    votes = df.select(*key, word).groupBy(*key).agg(*word_votes())
    halves = {half: F.coalesce(voted_bits(half), F.lit(0).cast("bigint")) for half in ("h1", "h2")}
    return votes.withColumns(halves).select(*key, "h1", "h2")


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def halves(row: Column) -> tuple[Column, Column]:
    return row["h1"], row["h2"]


def number_of_blocks(fingerprints: int, radius: int) -> int:
    """The fewest blocks whose keys tell so many unrelated fingerprints apart.

    Each further block makes all keys longer, and adds block tables.
    """
    blocks = radius + 1
    while (blocks - radius) * BITS / blocks < math.log2(max(fingerprints, 1) / BY_CHANCE):
        blocks += 1
    return max(blocks, radius + 2)


def block_masks(blocks: int) -> list[tuple[int, int]]:
    """The bits of each block in ``h1`` and ``h2``, as signed integers."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    masks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    return [(signed(mask & (2**64 - 1)), signed(mask >> 64)) for mask in masks]


def block_keys(blocks: int, radius: int) -> Column:
    """A key for each choice of ``blocks - radius`` blocks: the fingerprint's bits in those blocks.

    Fingerprints within ``radius`` bits agree on at least that many whole
    blocks, so they share a key in some table. The lowest ``blocks`` bits of a
    key say which blocks are chosen.
    """
    masks, tables = block_masks(blocks), []
    for chosen in combinations(range(blocks), blocks - radius):
        low, high = (sum(masks[i][half] for i in chosen) for half in (0, 1))
        parts = F.col("h1").bitwiseAND(F.lit(low)), F.col("h2").bitwiseAND(F.lit(high))
        number = F.lit(sum(1 << i for i in chosen)).cast("bigint")
        tables.append(F.shiftleft(F.xxhash64(*parts), blocks).bitwiseOR(number))
    return F.array(*tables)


def bounded_cells(distinct: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Fingerprints that share a key, as arrays ``members`` of bounded size; ``key`` and ``within`` describe the cell.

    Most keys that two fingerprints share, they share by chance. Such a pair is
    known by its differing bits and left out at once. The fingerprints of a
    frequent key are dealt into parts of about ``PART``. Each pair of parts makes a
    cell, and each part one of its own (``within``), so every two fingerprints with
    a common key meet.
    """
    keyed = distinct.select("h1", "h2", F.explode(block_keys(blocks, radius)).alias("key"))
    same = Window.partitionBy("key")
    # of two fingerprints, this is their distance
    apart = F.bit_count(F.bit_xor("h1").over(same)) + F.bit_count(F.bit_xor("h2").over(same))
    shared = keyed.withColumns({"n": F.count("*").over(same), "apart": apart})
    shared = shared.where((F.col("n") > 2) | ((F.col("n") == 2) & (F.col("apart") <= radius)))
    parts = F.ceil(F.col("n") / PART).cast("int")
    shared = shared.select("key", "h1", "h2", F.xxhash64("h1", "h2").alias("node"), parts.alias("parts"))
    shared = shared.withColumn("part", F.pmod("node", "parts").cast("int"))
    shared = shared.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    shared = shared.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    # the cells of a frequent key are spread over all tasks
    cells = shared.repartition("key", "low", "high").groupBy("key", "low", "high")
    members = cells.agg(F.collect_list(F.struct("h1", "h2", "node", "part")).alias("members"))
    return members.where(F.size("members") > 1).select("key", (F.col("low") == F.col("high")).alias("within"), "members")


def first_common_key(x: Column, y: Column, key: Column, blocks: int) -> Column:
    """Whether no earlier choice of blocks has a key that ``x`` and ``y`` share.

    So it is unless they agree on a block before the last chosen one that isn't chosen.
    """
    chosen, first = key.bitwiseAND(F.lit((1 << blocks) - 1)), F.lit(True)
    for i, masks in enumerate(block_masks(blocks)):
        differs = lambda half, mask: x[half].bitwiseXOR(y[half]).bitwiseAND(F.lit(mask)) != 0
        told = [differs(half, mask) for half, mask in zip(("h1", "h2"), masks) if mask]
        first = first & ((chosen < (1 << i)) | (chosen.bitwiseAND(F.lit(1 << i)) != 0) | reduce(Column.__or__, told))
    return first


def linked_members(members: Column, radius: int) -> Column:
    """``node`` and ``root`` of all members: those linked directly or through others have the smallest node as root."""
    kind = "array<struct<h1:bigint,h2:bigint,node:bigint,root:bigint>>"

    def add(done: Column, x: Column) -> Column:
        near = F.filter(done, lambda d: distance(halves(d), halves(x)) <= radius)
        roots = F.array_distinct(F.transform(near, lambda d: d["root"]))
        row = lambda d, root: F.struct(d["h1"], d["h2"], d["node"], root.alias("root"))

        def merge(found: Column) -> Column:
            root = F.least(x["node"], F.array_min(found["roots"]))
            moved = F.transform(done, lambda d: row(d, F.when(F.array_contains(found["roots"], d["root"]), root).otherwise(d["root"])))
            return F.concat(F.when(F.size(found["roots"]) == 0, done).otherwise(moved), F.array(row(x, root)))

        # as a variable of the outer function, the roots are looked for once
        return F.element_at(F.transform(F.array(F.struct(roots.alias("roots"))), merge), 1)

    return F.aggregate(members, F.array().cast(kind), add)


def near_members(distinct: DataFrame, radius: int, blocks: int) -> DataFrame:
    """``node``, ``n`` and ``root`` for the fingerprints that have others within ``radius`` bits, once for each cell.

    The ``n`` of a node add up to its number of links, and the roots lead to all
    that it is linked with. The rows grow with the fingerprints, not with the
    number of links: near copies of one text are compared inside their cells.
    """
    if blocks <= radius:
        raise ValueError("blocks must exceed the radius")

    def count(x: Column) -> Column:
        counts = lambda y: (
            (distance(halves(x), halves(y)) <= radius)
            & (x["node"] != y["node"])
            & (F.col("within") | (x["part"] != y["part"]))
            & first_common_key(x, y, F.col("key"), blocks)
        )
        return F.size(F.filter("members", counts))

    counts = F.transform("members", lambda x: F.struct(x["node"].alias("node"), count(x).alias("n"), F.lit(None).cast("bigint").alias("root")))
    roots = F.transform(linked_members(F.col("members"), radius), lambda x: F.struct(x["node"].alias("node"), F.lit(0).alias("n"), x["root"].alias("root")))
    told = F.filter(F.concat(counts, roots), lambda x: (x["n"] > 0) | (x["root"] != x["node"]))
    return bounded_cells(distinct, radius, blocks).select(F.inline(told))


def with_near_copies(fingerprints: DataFrame, radius: int = MAX_DISTANCE, blocks: int | None = None) -> DataFrame:
    """``fingerprints (h1, h2, ...)`` with their links to all others within ``radius`` bits.

    ``n_links`` counts the different fingerprints that near, ``has_near`` says
    whether another row's is equal or near, and ``near_group`` is one number for
    all rows linked directly or through others. Equal fingerprints are counted,
    not compared. Without ``blocks``, their number follows from that of the rows.
    """
    distinct = fingerprints.groupBy("h1", "h2").agg(F.count("*").alias("copies"))
    blocks = blocks or number_of_blocks(fingerprints.count(), radius)
    near = saved(near_members(distinct, radius, blocks))
    links = near.where("root IS NOT NULL").select(F.col("node").alias("a"), F.col("root").alias("b"))
    nodes = near.groupBy("node").agg(F.sum("n").alias("n_links")).join(smallest_reachable(links), "node")
    found = distinct.withColumn("node", F.xxhash64("h1", "h2")).join(nodes, "node", "left")
    found = found.withColumn("n_links", F.coalesce("n_links", F.lit(0).cast("bigint")))
    has_near = (F.col("copies") > 1) | (F.col("n_links") > 0)
    found = found.select("h1", "h2", has_near.alias("has_near"), "n_links", F.coalesce("root", "node").alias("near_group"))
    return fingerprints.join(found, ["h1", "h2"])


def with_next_text(documents: DataFrame, parts: int) -> DataFrame:
    """Each document with the text of the one before it by id; the first gets the last one's.

    Adds ``part`` and ``place``, which identify a row, ``next_text``, and
    ``borrowed`` for the row that ends a part: a copy of the next part's first.
    Documents are dealt by ranges of ids, so each part finds its neighbours
    alone and every text moves once. Null ids come last.
    """
    keyed = documents.withColumn("id", F.coalesce("doc_id", F.lit(-(2**63))))
    shares = F.array(*[F.lit(1 - i / parts) for i in range(parts)])
    tops = keyed.agg(F.percentile_approx("id", shares, F.lit(100 * parts)), F.max("id")).first()
    tops = sorted({*(tops[0] or []), tops[1]} - {None}, reverse=True) or [0]
    top = F.array(*map(F.lit, tops))
    part = F.size(F.filter(top, lambda t: t >= F.col("id"))) - 1
    before = F.pmod(F.col("part") - 1, F.lit(len(tops)))
    own = F.struct(F.col("part"), F.lit(False).alias("borrowed"))
    lent = F.struct(before.alias("part"), F.lit(True).alias("borrowed"))
    is_top = F.array_contains(top, F.col("id"))
    homes = F.when(is_top, F.array(own, lent)).otherwise(F.array(own))
    rows = keyed.withColumn("part", part).withColumn("home", F.explode(homes)).drop("part").select("*", "home.*").drop("home")
    order = Window.partitionBy("part").orderBy("borrowed", F.desc("id"), F.xxhash64("text"))
    return rows.withColumns({"place": F.row_number().over(order), "next_text": F.lead("text").over(order)}).drop("id")


def likeness(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Share of equal bits: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - distance(tuple(map(F.col, a)), tuple(map(F.col, b))) / BITS


def compare_with_edits(documents: DataFrame, parts: int) -> DataFrame:
    """Fingerprint every text and an edited version of it, to see how well likeness survives an edit.

    The edit replaces the second half of the text by the start of the document
    before it by id. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both
    fingerprints in hex, ``near_edited`` and ``near_next`` (likeness to the edited
    text and to that other document), ``has_near`` (another document is a copy or
    near copy), ``n_links`` and ``near_group`` (see ``with_near_copies``). Null texts count as empty. All steps after the texts
    are dealt into ``parts`` ranges of ids work where the texts lie.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    rows = with_next_text(texts, parts).withColumn("edited", F.when(~F.col("borrowed"), edited))
    row = ["part", "place", "borrowed", "doc_id", "n_chars", "edited_sha256"]
    rows = rows.withColumns({"n_chars": length.cast("bigint"), "edited_sha256": F.sha2("edited", 256)})
    both = rows.select(*row, F.posexplode(F.array("text", "edited")).alias("version", "text"))
    prints = fingerprint_texts(both, [*row, "version"]).groupBy(*row)
    pick = lambda half, version: F.max(F.when(F.col("version") == version, F.col(half)))
    prints = prints.agg(
        pick("h1", 0).alias("h1"), pick("h2", 0).alias("h2"), pick("h1", 1).alias("e1"), pick("h2", 1).alias("e2")
    )
    order = Window.partitionBy("part").orderBy("place")
    prints = prints.withColumns({"n1": F.lead("h1").over(order), "n2": F.lead("h2").over(order)}).where(~F.col("borrowed"))
    digits = lambda a, b: F.lower(F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0")))
    return with_near_copies(saved(prints)).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        digits("h1", "h2").alias("fingerprint"),
        digits("e1", "e2").alias("edited_fingerprint"),
        likeness(("h1", "h2"), ("e1", "e2")).alias("near_edited"),
        likeness(("h1", "h2"), ("n1", "n2")).alias("near_next"),
        "has_near",
        "n_links",
        "near_group",
    )
