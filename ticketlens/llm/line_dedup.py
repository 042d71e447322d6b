"""Removal of repeated runs of lines, through a suffix array over the lines of all documents.

Every document is a sequence of line ids. Its suffixes are put in order by prefix
doubling: first by their first line, then by two lines, four, eight. At each depth
suffixes that agree share a rank, and lie side by side in the suffix array as one
interval whose common prefix is at least that long. A suffix that agrees with no
other leaves, so only repeated text is carried on, and doubling ends at the longest
stretch that it takes to hold enough text.

A repeated run is covered by its shortest stretches with enough text: from each line
on, and back from each line. The interval of a stretch follows from the ranks of two
prefixes that cover it. Within an interval all places but the first are later copies;
together they make up the maximal runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.rows import saved

MIN_LINES = 2
MIN_CHARS = 40
WHITE_SPACE = " \t\n\v\f\r"


def with_rank(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """``suffixes`` whose ``keys`` occur more than once, with ``rank``, the place of the keys in rising order.

    Equal keys are counted within each task first and sorted once, so a line that
    a third of all documents share is one row of the sort. The sorted keys are
    written, since ranks must be the same for all who read them.
    """
    intervals = suffixes.groupBy(*keys).agg(F.count("*").alias("copies")).where("copies > 1").select(*keys)
    in_order = intervals.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return suffixes.join(saved(in_order.withColumn("rank", F.monotonically_increasing_id())), keys).drop(*keys)


def repeated_runs(documents: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Runs of lines that each occur more than once: ``doc``, ``lines`` and their ``stretches``.

    ``lines`` holds ``n`` (the line's number without blank lines), ``line_no``,
    ``chars`` and ``rank``. Runs with less than ``min_chars`` characters are left out.
    """
    chars = lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE)))
    line = lambda line, n: F.struct(
        n.alias("line_no"), chars(line).alias("chars"), F.xxhash64(line).alias("id"), F.hash(line).alias("id2")
    )
    lines = F.filter(F.transform(F.split("text", "\n"), line), lambda x: x["chars"] > 0)
    doc = F.struct("doc_id", F.xxhash64("text").alias("row")).alias("doc")
    places = documents.select(doc, F.posexplode(lines).alias("n", "line")).select("doc", "n", "line.*")
    # rows with the same id and text are one document, whose lines have the same numbers
    run = F.col("n") - F.dense_rank().over(Window.partitionBy("doc").orderBy("n"))
    repeated = with_rank(places, ["id", "id2"]).withColumn("run", run)
    found = F.array_sort(F.collect_set(F.struct("n", "line_no", "chars", "rank")))
    runs = repeated.groupBy("doc", "run").agg(found.alias("lines"), F.sum("chars").alias("chars"))
    runs = runs.where(F.col("chars") >= min_chars)
    return runs.select("doc", "lines", shortest_stretches(F.col("lines"), min_lines, min_chars).alias("stretches"))


def suffix_ranks(lines: DataFrame, longest: int) -> DataFrame:
    """``doc``, ``n``, ``level`` and ``rank``: suffixes in the order of their first ``2 ** level`` lines.

    ``lines`` has ``doc``, ``n``, ``line_no`` and ``rank``, by single lines. Levels
    go as far as ``longest`` lines. Where blank lines lie between two halves, their
    number counts for equality.
    """
    level, ranks = 0, lines.select("doc", "n", "line_no", "rank")
    levels = ranks.withColumn("level", F.lit(level))
    while 2 ** (level + 1) <= longest:
        half = 2**level
        ahead = Window.partitionBy("doc").orderBy("n").rangeBetween(half, half)
        both = ranks.withColumn("next", F.max(F.struct("rank", "line_no")).over(ahead)).where("next IS NOT NULL")
        apart = (F.col("next.line_no") - F.col("line_no")).alias("apart")
        halves = both.select("doc", "n", "line_no", F.col("rank").alias("first"), apart, F.col("next.rank").alias("second"))
        ranks = saved(with_rank(halves, ["first", "apart", "second"]))
        level += 1
        levels = levels.unionByName(ranks.withColumn("level", F.lit(level)))
    return levels.drop("line_no")


def first_places(places: DataFrame, keys: list[str]) -> DataFrame:
    """``places`` whose ``keys`` occur more than once, with ``name``, the first place that has them.

    Counting and finding the first place start within each task, so a line that
    a third of all documents share costs one row per task. The keys of the names
    are turned over and back, so that Spark deals out both sides of the join for
    it alone; it can then split the places of a very common line over many tasks.
    """
    place = F.struct("doc", "line_no")
    repeated = places.groupBy(*keys).agg(F.min(place).alias("name"), F.count("*").alias("copies")).where("copies > 1")
    names = repeated.select("name", *[F.bitwise_not(key).alias(f"{key}_over") for key in keys])
    same = [F.col(key) == F.bitwise_not(f"{key}_over") for key in keys]
    return places.join(names, same).drop(*[f"{key}_over" for key in keys])


def shortest_stretches(lines: Column, min_lines: int, min_chars: int) -> Column:
    """The shortest stretches of ``lines`` with enough text: ``n``, ``length``, ``line_no`` and ``until`` (its last line).

    ``lines`` follow one another but for blank lines, and have ``n``, ``line_no``
    and ``chars``. Each has a character at least, which bounds the stretches.
    """
    min_lines = max(min_lines, 2)  # single lines are looked at apart
    most = max(min_lines, min_chars)
    is_enough = lambda s: (s["n"] >= min_lines) & (s["chars"] >= min_chars)
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("chars"))
    add = lambda s, x: F.when(is_enough(s), s).otherwise(
        F.struct((s["n"] + 1).alias("n"), (s["chars"] + x["chars"]).alias("chars"))
    )
    length = lambda near: F.aggregate(near, none, add, lambda s: F.when(is_enough(s), s["n"]).otherwise(0))

    def from_line(x: Column, i: Column) -> Column:
        back = F.reverse(F.slice(lines, F.greatest(i + 2 - most, F.lit(1)), F.least(i + 1, F.lit(most))))
        ahead_n, back_n = length(F.slice(lines, i + 1, most)), length(back)
        single = F.when(x["chars"] >= min_chars, F.slice(lines, i + 1, 1))
        return F.array(single, F.slice(lines, i + 1, ahead_n), F.slice(lines, F.greatest(i + 2 - back_n, F.lit(1)), back_n))

    def ends(run: Column) -> Column:
        first = F.get(run, F.lit(0))
        until = F.element_at(run, -1)["line_no"].alias("until")
        return F.struct(first["n"].alias("n"), F.size(run).alias("length"), first["line_no"].alias("line_no"), until)

    # where each line is enough by itself, longer stretches tell only of the blank lines in them
    span = lambda run: F.element_at(run, -1)["line_no"] - F.get(run, F.lit(0))["line_no"] + 1
    tells = lambda run: (F.size(run) == 1) | (span(run) > F.size(run)) | F.exists(run, lambda x: x["chars"] < min_chars)
    runs = F.filter(F.flatten(F.transform(lines, from_line)), lambda run: run.isNotNull() & (F.size(run) > 0) & tells(run))
    return F.array_distinct(F.transform(runs, ends))


def later_copies(documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, row, line_no)`` of every line in a repeated run, other than the run's first copy.

    A run counts if it holds ``min_chars`` characters, white space at the ends
    of lines left out, in a single line or in ``min_lines`` or more. Blank lines
    count neither as lines nor as text: they go with a run that has text on both
    sides of them, and stay at its ends. The first copy is the one with the
    smallest document id, null before all others. ``row``, a hash of the text,
    tells documents with the same id apart.
    """
    runs = saved(repeated_runs(documents, min_lines, min_chars))
    stretches = runs.select("doc", F.inline("stretches"))
    longest = stretches.agg(F.max("length")).first()[0] or 0
    ranks = suffix_ranks(runs.select("doc", F.inline("lines")), longest)
    # two prefixes of the level cover the stretch: one from its start, one up to its end
    covered = stretches.withColumn("level", F.length(F.bin("length")) - 1)
    covered = covered.withColumn("last", F.expr("n + length - shiftleft(1, level)"))
    covered = covered.join(ranks.withColumnRenamed("rank", "head"), ["doc", "level", "n"]).drop("n")
    covered = covered.withColumnRenamed("last", "n").join(ranks.withColumnRenamed("rank", "tail"), ["doc", "level", "n"])
    named = first_places(covered.select("doc", "line_no", "until", "length", "head", "tail"), ["length", "head", "tail"])
    later = named.where(F.col("name") != F.struct("doc", "line_no"))
    return later.select("doc.*", F.explode(F.sequence("line_no", "until")).alias("line_no")).distinct()


def without(lines: Column, removed: Column) -> Column:
    """``lines`` without the places listed, in rising order, in ``removed``: the stretches between them."""
    edges = F.arrays_zip(
        F.concat(F.array(F.lit(-1)), removed).alias("a"), F.concat(removed, F.array(F.size(lines))).alias("b")
    )
    return F.flatten(F.transform(edges, lambda e: F.slice(lines, e["a"] + 2, e["b"] - e["a"] - 1)))


def remove_repeated_lines(documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS) -> DataFrame:
    """``documents`` with later copies of repeated line runs cut from ``text``.

    Adds ``n_lines`` (of the input), ``n_removed`` and ``n_runs`` (maximal runs
    of removed lines), in place of columns that have these names. A document that
    only repeats others keeps its row with an empty text; null texts stay null.
    Rows with the same id and text are one document, and lose the same lines.
    """
    removed = later_copies(documents, min_lines, min_chars).groupBy("doc_id", "row")
    removed = removed.agg(F.array_sort(F.collect_list("line_no")).alias("removed")).withColumnRenamed("doc_id", "id")
    rows = documents.select(F.struct(*documents.columns).alias("input"), "doc_id", "text")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("row"))
    lines, places = F.split("text", "\n"), F.coalesce("removed", F.array().cast("array<int>"))
    runs = F.size(F.filter(places, lambda p, i: (i == 0) | (F.get("removed", i - 1) < p - 1)))
    cut = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(without(lines, places), "\n"))
    added = {"n_lines": F.coalesce(F.size(lines), F.lit(0)), "n_removed": F.size(places), "n_runs": runs}
    done = rows.join(removed, same, "left").select("input", cut.alias("text"), *[v.alias(name) for name, v in added.items()])
    kept = [name for name in documents.columns if name.lower() not in added]
    return done.select(*["text" if name == "text" else F.col("input")[name].alias(name) for name in kept], *added)
