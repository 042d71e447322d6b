"""Quality rules whose cutoffs are proven, on labelled texts, to reject few good ones.

Each rule rejects texts with too much of one fault. Its cutoff is chosen per
stratum (such as a language) from labelled holdouts: an exact binomial bound
(Clopper-Pearson) on the share of good texts rejected must stay under the
allowed risk, at a confidence corrected for every cutoff, rule and stratum
tried. A stratum with too few labels to prove a cutoff gets none, so the rule
rejects nothing there.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.rows import add_columns, saved

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
STATS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
#: Faults measured per word (null without words), and the cutoffs tried for each.
FAULTS = {
    "symbols": ("try_divide(n_symbols, n_words)", [round(0.02 * 1.25**i, 4) for i in range(24)]),
    "word_length": ("try_divide(word_chars, n_words)", [round(6 * 1.08**i, 3) for i in range(24)]),
    "dup_lines": ("try_divide(n_dup_lines, n_words)", [round(0.002 * 1.25**i, 5) for i in range(24)]),
    "repeats": ("try_divide(n_repeat_words, n_words)", [round(0.01 * 1.16**i, 4) for i in range(24)]),
}


def text_stats(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and words inside repeated 8-word windows.

    Words are separated by ASCII white space only. Null counts as an empty text.
    """
    text = text or ""
    words = text.encode().split()
    chars = len(b"".join(words).decode())
    symbols = sum(map(text.count, SYMBOLS))
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        if line in seen:
            repeated += 1
        elif line.encode().split(None, 1):
            seen.add(line)
    return len(words), chars, symbols, repeated, words_in_repeats(words)


def words_in_repeats(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of words that occurs twice or more, overlaps included."""
    if len(words) <= window:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.uint64, len(words))
    count = len(words) - window + 1
    name = np.zeros(count, np.uint64)
    for i in range(window):
        name = (name ^ codes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        name ^= name >> np.uint64(29)
    order = np.argsort(name)
    same = name[order[1:]] == name[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def with_text_stats(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the counts of ``text_stats`` and ``base_failed``: too short, or mostly repeats."""
    counted = add_columns(df, [text], STATS, lambda: text_stats)
    too_short = F.col("n_words") < MIN_WORDS
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return counted.withColumn("base_failed", too_short | repeats)


def upper_bound(rejected: int, total: int, alpha: float) -> float:
    """Exact (Clopper-Pearson) upper bound on a rejection rate, wrong with probability ``alpha`` at most."""
    if rejected >= total:
        return 1.0
    k = np.arange(rejected + 1)
    choose = np.array([math.lgamma(total + 1) - math.lgamma(i + 1) - math.lgamma(total - i + 1) for i in k])
    low, high = rejected / total, 1.0
    for _ in range(50):
        p = (low + high) / 2
        terms = choose + k * math.log(p) + (total - k) * math.log1p(-p) if p < 1 else np.array([-np.inf])
        low, high = (p, high) if np.exp(terms).sum() > alpha else (low, p)
    return high


def choose_cutoffs(
    labelled: DataFrame, stratum: str, good: str, max_false_rejection: float, alpha: float
) -> dict[tuple[str | None, str], float]:
    """Cutoff per (stratum, fault) for rows with text stats and a boolean ``good`` label.

    The risk is shared evenly by the faults, so that all rules together reject
    at most ``max_false_rejection`` of a stratum's good texts. The cutoffs of a
    fault are tested from the loosest on, up to the first that isn't proven. This
    fixed order needs no correction between them, so ``alpha`` is only shared by
    the strata and faults. Of the proven cutoffs, the one that best separates bad
    from good texts is taken. Only counts per cutoff reach the driver.
    """
    places = F.array(
        *[
            F.struct(
                F.lit(name).alias("fault"),
                sum(((F.expr(ratio) > F.lit(float(c))).cast("int") for c in cutoffs), F.lit(0)).alias("above"),
            )
            for name, (ratio, cutoffs) in FAULTS.items()
        ]
    )
    counts = (
        labelled.where(~F.col("base_failed") & F.col(good).isNotNull())
        .select(F.col(stratum).alias("stratum"), F.col(good).alias("good"), F.inline(places))
        .groupBy("stratum", "good", "fault", "above")
        .count()
        .collect()
    )
    tallies: dict = defaultdict(lambda: np.zeros((2, 25), np.int64))
    for row in counts:
        tallies[row["stratum"], row["fault"]][int(row["good"]), row["above"]] += row["count"]
    risk, level = max_false_rejection / len(FAULTS), alpha / max(1, len(tallies))
    cutoffs = {}
    for (value, fault), tally in tallies.items():
        bad_total, good_total = (int(x) for x in tally.sum(axis=1))
        best = 0.0
        for i, cutoff in reversed(list(enumerate(FAULTS[fault][1]))):
            bad, fine = (int(x) for x in tally[:, i + 1 :].sum(axis=1))
            # a rejection rate already over the risk can't have a bound under it
            if fine > risk * good_total or upper_bound(fine, good_total, level) > risk:
                break
            gain = bad / max(1, bad_total) - fine / max(1, good_total)
            if gain > 0 and gain >= best:  # of equally good cutoffs the strictest
                best, cutoffs[value, fault] = gain, cutoff
    return cutoffs


def passes(cutoffs: dict[tuple[str | None, str], float], stratum: str) -> Column:
    """True where no fault exceeds the cutoff of the row's stratum."""
    verdict = F.lit(True)
    for (value, fault), cutoff in cutoffs.items():
        exceeds = F.coalesce(F.expr(FAULTS[fault][0]) > F.lit(cutoff), F.lit(False))
        verdict = verdict & ~(F.col(stratum).eqNullSafe(F.lit(value)) & exceeds)
    return verdict


def judge_documents(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.02,
    alpha: float = 0.05,
) -> DataFrame:
    """Text stats, ``base_failed`` and ``kept`` for every document.

    ``labels`` marks some documents by ``quality`` (1 good, 0 bad; null is no
    label). Null texts count as empty and fail. Without labels only the base
    rules apply. The texts are read once; the counts are saved and used both to
    choose the cutoffs and to apply them.
    """
    stats = saved(with_text_stats(documents.select("doc_id", F.col(stratum).alias("stratum"), "text")).drop("text"))
    marks = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))
    cutoffs = choose_cutoffs(stats.join(marks, "doc_id"), "stratum", "good", max_false_rejection, alpha)
    return stats.withColumn("kept", ~F.col("base_failed") & passes(cutoffs, "stratum")).drop("stratum")
