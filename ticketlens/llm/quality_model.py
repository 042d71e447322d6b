"""Quality scores from a factorisation machine over hashed words and text structure.

The machine weighs every feature and, through low-rank factors, every pair of
features; by the sum-of-squares identity a text is scored in time linear in its
distinct words. It is fitted on a bounded sample of labelled texts and then
applied to every text where it lies.
"""

from __future__ import annotations

import math
import operator
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.rows import add_columns

WORD_BUCKETS = 8192
FACTORS = 8
#: Labelled texts the machine is fitted on, at most.
SAMPLE_ROWS = 5000
SYMBOLS = "#*$%&|<>"


def structure(text: str, words: list[str], distinct: int) -> list[float]:
    """Numbers between about 0 and 2 that describe the form of a text, its length included."""
    n, chars = max(1, len(words)), max(1, len(text))
    lines = text.split("\n")
    upper = sum(map(str.isupper, words))
    same_as_last = sum(map(operator.eq, words, words[1:]))
    return [
        1.0,
        math.log1p(len(words)) / 8,
        math.log1p(len(text)) / 10,
        distinct / n,
        same_as_last / n,
        upper / n,
        min(2.0, sum(map(text.count, SYMBOLS)) / n),
        min(2.0, text.count("!") / n),
        min(2.0, (text.count(".") + text.count(",")) * 4 / n),
        min(2.0, sum(map(text.count, "0123456789")) / chars * 5),
        min(2.0, chars / n / 10),
        1 - len(set(lines)) / len(lines),
        min(2.0, len(lines) * 10 / n),
    ]


STRUCTURE_SIZE = len(structure("", [], 0))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: structure first, then hashed words with damped counts of unit length."""
    text = text or ""
    words = text.split()
    counts = Counter(text.lower().split())
    values = np.log1p(np.fromiter(counts.values(), float, len(counts)))
    values /= max(1e-9, math.sqrt(float(values @ values)))
    hashes = np.fromiter((zlib.crc32(word.encode()) for word in counts), np.int64, len(counts))
    numbers = np.concatenate([np.arange(STRUCTURE_SIZE), STRUCTURE_SIZE + hashes % WORD_BUCKETS])
    return numbers, np.concatenate([structure(text, words, len(counts)), values])


class FactorisationMachine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, numbers: np.ndarray, x: np.ndarray) -> float:
        """Probability of label 1."""
        vx = self.factors[numbers] * x[:, None]
        pairs = 0.5 * float((vx.sum(axis=0) ** 2).sum() - (vx**2).sum())
        z = self.bias + float(self.weights[numbers] @ x) + pairs
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 12, step: float = 0.02) -> FactorisationMachine:
    """Fit by Adam on mini-batches of the logistic loss; the same rows in the same order give the same machine."""
    size = STRUCTURE_SIZE + WORD_BUCKETS
    random = np.random.default_rng(7)
    good = sum(label for *_, label in rows)
    prior = math.log((good + 1) / (len(rows) - good + 1))
    theta = np.zeros((size, 1 + FACTORS))
    theta[:, 1:] = random.normal(0, 0.02, (size, FACTORS))
    if not 0 < good < len(rows):
        return FactorisationMachine(prior, theta[:, 0], theta[:, 1:] * 0)
    bias, mean, spread, t = prior, np.zeros_like(theta), np.zeros_like(theta), 0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(order), 64):
            batch = [rows[i] for i in order[start : start + 64]]
            numbers = np.concatenate([b[0] for b in batch])
            x = np.concatenate([b[1] for b in batch])[:, None]
            lengths = np.array([len(b[0]) for b in batch])
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            own = theta[numbers]
            vx = own * x
            sums = np.add.reduceat(vx, starts)
            squares = np.add.reduceat(vx[:, 1:] ** 2, starts)
            z = bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - np.array([b[2] for b in batch])) / len(batch)
            each = np.repeat(error, lengths)[:, None]
            slope = np.empty_like(own)
            slope[:, :1] = each * x
            slope[:, 1:] = each * x * (np.repeat(sums[:, 1:], lengths, axis=0) - vx[:, 1:])
            gradient = np.stack([np.bincount(numbers, column, size) for column in slope.T], axis=1) + 1e-5 * theta
            t += 1
            mean += 0.1 * (gradient - mean)
            spread += 0.001 * (gradient**2 - spread)
            theta -= step * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.999**t)) + 1e-8)
            bias -= step * error.sum()
    return FactorisationMachine(bias, theta[:, 0].copy(), theta[:, 1:].copy())


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on the labelled documents, or on ``sample_rows`` of them picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); other values and
    null are no labels. Only the features of the sample reach the driver. With
    labels of one kind only, every text scores the share of that kind.
    """
    picked = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = add_columns(texts, ["text"], "numbers array<int>, features array<float>", lambda: features).drop("text")
    found = sorted(rows.collect(), key=lambda row: (row["doc_id"], row["quality"], len(row["numbers"])))
    return fit([(np.array(row["numbers"]), np.array(row["features"]), row["quality"]) for row in found])


def with_scores(df: DataFrame, machine: FactorisationMachine, cutoff: float = 0.7, text: str = "text") -> DataFrame:
    """``df`` with ``score`` (0 to 1, higher: likelier good) and ``predicted`` (1 from ``cutoff`` on).

    Null and empty texts are scored like any other, by their structure alone.
    Columns of the two names are replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(tuple(machine))

    def make():
        fitted = FactorisationMachine(*sent.value)

        def score(value: str | None) -> tuple[float, int]:
            found = fitted.score(*features(value))
            return found, int(found >= cutoff)

        return score

    return add_columns(df, [text], "score double, predicted int", make)
