"""Mixing sources to target weights, in fixed-length blocks of words.

The words of a source form one long stream, cut into blocks. Each source has
as many slots in the mix as its target needs. A slot goes to a random shard, so
the source counts of a shard are a multinomial draw, while each source's total
meets its target. A pseudorandom permutation of the source's block numbers, a
new one for each pass over the source, says which block fills which slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.rows import ROW_KEY, row_key, with_row_key

BLOCK_WORDS = 1024
SHARDS = 256
#: A source is taken at most so many times.
MAX_PASSES = 3
WEIGHTS = (1, 2, 3)
#: Parts of a source whose words are numbered independently.
PARTS = 1024
ROUNDS = 24
SLOTS_AT_ONCE = 10_000


def count_words(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the words each source gives to the mix.

    Weights 1, 2, 3 repeat over the sources by code point, null last. All words
    are shared by weight; what a source's limit leaves over goes to the others
    by weight. The shares therefore rise to one common level per weight, the
    highest that the sources still below their limit could fill.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), place % len(WEIGHTS) + 1)
    weighted = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * MAX_PASSES)
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(after))
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def permuted(x: Column, size: Column, key: Column, back: bool = False) -> Column:
    """Pseudorandom permutation of 0 .. size-1, by a swap-or-not shuffle; ``back`` inverts it."""

    def swap_or_not(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.xxhash64(key, turn) % size - x, size)
        swap = F.xxhash64(key, turn, F.greatest(x, partner)) % 2 == 0
        return F.when(swap, partner).otherwise(x)

    rounds = F.sequence(F.lit(ROUNDS), F.lit(1)) if back else F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(rounds, x.cast("bigint"), swap_or_not)


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """The slots of the mix: ``source``, ``turn``, ``slot``, ``shard``, ``block`` and ``words``, taken from the block's start.

    Whole passes take every block; the last pass takes permuted blocks until the
    target is met to the word, so its last block may be cut.
    """
    asked = F.least(F.round("target").cast("bigint"), F.col("source_size") * MAX_PASSES)
    plans = (
        targets.where("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words).cast("bigint"))
        .withColumn("short", F.col("source_size") - (F.col("blocks") - 1) * block_words)
        .withColumn("passes", F.floor(asked / F.col("source_size")).cast("bigint"))
        .withColumn("rest", asked - F.col("passes") * F.col("source_size"))
    )
    pass_key = lambda n: F.xxhash64("source", n)
    last = permuted(F.col("blocks") - 1, F.col("blocks"), pass_key(F.col("passes")), back=True)
    in_rest = F.least("blocks", F.ceil(F.col("rest") / block_words) + 1)
    plans = plans.withColumn("short_place", last).withColumn("slots", F.col("passes") * F.col("blocks") + in_rest)
    # number the slots in two steps, so that those of a large source spread over many tasks
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1, F.lit(SLOTS_AT_ONCE).cast("bigint")))
    runs = plans.withColumn("start", starts).repartition("source", "start")
    until = F.least(F.col("start") + SLOTS_AT_ONCE, "slots") - 1
    slots = runs.withColumn("slot", F.explode(F.sequence("start", until)))
    slots = slots.withColumn("turn", F.floor(F.col("slot") / F.col("blocks")).cast("bigint"))
    slots = slots.withColumn("place", F.col("slot") % F.col("blocks"))
    slots = slots.withColumn("block", permuted(F.col("place"), F.col("blocks"), pass_key(F.col("turn"))))
    length = F.when(F.col("block") == F.col("blocks") - 1, F.col("short")).otherwise(block_words)
    missing = F.when(F.col("place") > F.col("short_place"), block_words - F.col("short")).otherwise(0)
    left = F.col("rest") - (F.col("place") * block_words - missing)
    words = F.when(F.col("turn") < F.col("passes"), length).otherwise(F.least(length, left))
    shard = F.pmod(F.xxhash64("source", "slot"), F.lit(shards))
    return slots.select("source", "turn", "slot", shard.alias("shard"), "block", words.alias("words")).where("words > 0")


def number_words(sized: DataFrame) -> DataFrame:
    """``sized`` with ``start``, the place of each text's first word in its source's stream.

    Sources are numbered in parts by a hash of the id (or of the row, if it has
    none), so one that holds most rows is still numbered by many tasks. ``part``
    and ``row`` identify a row within its source, also when ids repeat.
    """
    parted = sized.withColumn("part", F.pmod(F.xxhash64(F.coalesce("doc_id", ROW_KEY[0])), F.lit(PARTS)))
    totals = parted.groupBy("source", "part").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("source", "part").orderBy("doc_id", "size", *ROW_KEY)
    rows = parted.withColumn("row", F.row_number().over(within))
    before = F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("before", before)
    joined = rows.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    return joined.withColumn("start", F.col("offset") + F.col("before")).drop("s", "p", "offset", "before")


def draw_words(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Which words of every document fill which slots of the mix.

    ``drawn`` lists them as ``turn`` (the pass over the source), ``first`` and
    ``until`` (places of words in the document, the last one excluded), ``slot``
    and ``shard``, by turn and place. ``size`` counts the words of ``text``
    (null: 0), ``taken`` those drawn, repeats counted. The same documents give
    the same mix in any partitioning. Rows are told apart even if they repeat;
    the columns of ``ROW_KEY`` lead back to them.
    """
    sized = with_row_key(documents).select("doc_id", "source", *ROW_KEY, count_words().alias("size"))
    targets = source_targets(sized)
    slots = draw_slots(targets, block_words).withColumnRenamed("source", "s")
    end = F.col("start") + F.greatest("size", F.lit(1)) - 1
    spans = F.sequence(F.floor(F.col("start") / block_words).cast("bigint"), F.floor(end / block_words).cast("bigint"))
    pieces = number_words(sized).withColumn("piece", F.explode(spans))
    found = pieces.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("piece") == F.col("block")), "left")
    block_start = F.col("piece") * block_words - F.col("start")
    found = found.withColumns(
        {"first": F.greatest(block_start, F.lit(0)), "until": F.least(block_start + F.col("words"), F.col("size"))}
    )
    some = F.col("slot").isNotNull() & (F.col("until") > F.col("first"))
    result = found.groupBy("source", "part", "row", "doc_id", *ROW_KEY, "size").agg(
        F.coalesce(F.sum(F.when(some, F.col("until") - F.col("first"))), F.lit(0)).alias("taken"),
        F.array_sort(F.collect_list(F.when(some, F.struct("turn", "first", "until", "slot", "shard")))).alias("drawn"),
    )
    about = targets.select(F.col("source").alias("s"), "source_size", "target")
    joined = result.join(about, F.col("source").eqNullSafe(F.col("s")))
    return joined.select("doc_id", "source", "size", "source_size", "target", "taken", "drawn", *ROW_KEY)


def mix(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` for every document.

    ``taken`` is at most three times the size; documents without words take part with 0.
    """
    return draw_words(documents, block_words).drop("drawn", *ROW_KEY)


def stretches(drawn: Column) -> Column:
    """``first`` and ``until`` of the unbroken stretches that the words drawn in one turn form."""
    breaks = lambda a, b: a.isNull() | b.isNull() | (a["turn"] != b["turn"]) | (a["until"] != b["first"])
    starts = F.filter(drawn, lambda d, i: (i == 0) | breaks(F.get(drawn, i - 1), d))
    ends = F.filter(drawn, lambda d, i: breaks(d, F.get(drawn, i + 1)))
    return F.arrays_zip(starts["first"].alias("first"), ends["until"].alias("until"))


def mixed_documents(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as documents, with the columns of ``documents``: just the words drawn, as often as they are drawn.

    Each pass over a source gives a row for every unbroken stretch of a document
    that it draws, so words that don't follow each other are never joined. White
    space stays with the word after it. A document of which nothing is drawn is
    left out. ``n_chars`` follows the text.
    """
    shares = draw_words(documents, block_words).where("taken > 0")
    shares = shares.select(*ROW_KEY, "size", stretches(F.col("drawn")).alias("stretches"))
    # equal rows share a key; each takes one of the shares
    shares = shares.groupBy(*ROW_KEY).agg(F.first("size").alias("size"), F.collect_list("stretches").alias("shares"))
    order = Window.partitionBy(*ROW_KEY).orderBy(ROW_KEY[0])
    keyed = documents.select(F.struct(*documents.columns).alias("input"), "text", *row_key(documents))
    rows = keyed.withColumn("equal_row", F.row_number().over(order)).join(shares, list(ROW_KEY))
    own = F.get("shares", F.col("equal_row") - 1)
    rows = rows.withColumn("stretches", own).where("stretches IS NOT NULL")
    is_whole = lambda s: (s["first"] == 0) & (s["until"] == F.col("size"))
    words = F.when(
        ~F.forall("stretches", is_whole), F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    )

    def part(words: Column, s: Column) -> Column:
        length = s["until"] - s["first"] + (s["until"] == F.col("size")).cast("int")  # white space at the end
        cut = F.slice(words, (s["first"] + 1).cast("int"), length.cast("int"))
        return F.when(is_whole(s), F.col("text")).otherwise(F.array_join(cut, ""))

    # as a variable of the outer function, the words are split once for all stretches
    texts = F.flatten(F.transform(F.array(words), lambda w: F.transform("stretches", lambda s: part(w, s))))
    drawn = rows.select("input", F.explode(texts).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return drawn.select(*[new.get(name, F.col("input")[name]).alias(name) for name in documents.columns])
