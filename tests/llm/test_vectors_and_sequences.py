"""Whitening, importance resampling and packing, against brute force. All rows are made up."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticketlens.llm import packing, resampling, whitening

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string, n int")


def made_up_vectors(count=300, size=6):
    rng = np.random.default_rng(1)
    found = (rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) / 4).astype(np.float32).tolist()
    return found + found[:5] + [found[0]] * 20


def test_whitening_by_brute_force(spark):
    good = made_up_vectors()
    bad = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, "old", i) for i, v in enumerate(good)] + [(None, v, None, None) for v in bad]
    x = np.floor(np.array(good, np.float32).astype(float) * 256)
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, axes = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / n)
    want = (x - mean) @ (axes / np.sqrt(values))[:, ::-1][:, :4]
    frame = vectors(spark, rows).repartition(5)
    got = whitening.whiten(frame).collect()
    assert {r.vec_id for r in got} == set(range(len(good))) and len(got) == len(good)
    for r in got:
        assert np.allclose(np.abs(r.whitened), np.abs(want[r.vec_id])) and r.n == r.vec_id
    described = whitening.describe_components(frame, "vec_id").collect()
    assert len(described) == 4 * len(good)
    for r in described:
        assert r.deviation == int(((n * x[r.vec_id] - distinct.sum(axis=0)) ** 2).sum()) and r.n == n
        assert math.isclose(r.explained, values[-r.component] / values.sum()) and r.identity_error < 1e-9
        assert math.isclose(abs(r.whitened), abs(want[r.vec_id][r.component - 1]), abs_tol=1e-9)


def test_whitening_without_variance_or_rows(spark):
    for rows, left in (([], 0), ([(1, None, None, None)], 0), ([(1, [0.5, 1.0], None, None)] * 3, 3)):
        frame = vectors(spark, rows)
        assert [r.whitened for r in whitening.whiten(frame).collect()] == [[]] * left
        assert whitening.describe_components(frame, "vec_id").count() == 0
    line = vectors(spark, [(i, [float(i), 2.0 * i, 1.0], None, None) for i in range(9)])  # varies in one direction only
    assert {len(r.whitened) for r in whitening.whiten(line).collect()} == {1}


def test_crc_of_each_word():
    rng = random.Random(2)
    words = [bytes(rng.choices(range(256), k=rng.choice([0, 1, 2, 5, 5, 9, 256, 257, 700]))) for _ in range(300)]
    assert resampling.crc32_of_each(words).tolist() == [zlib.crc32(word) for word in words]
    assert resampling.crc32_of_each([]).tolist() == []


def test_importance_ranks_by_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(1, 3)))
    texts = [rng.choice(" ,\n").join(word("abcÀé7XYZ") for _ in range(rng.choice([3, 19, 20, 21, 60]))) for _ in range(150)]
    texts += [None, "", "...", texts[0], "long" * 500 + " word" * 30]
    target = [" ".join(word("abc") for _ in range(40)) for _ in range(5)] + [None]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, weight int, rank string").repartition(7)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    monkeypatch.setattr(resampling, "CHUNK_BYTES", 50)  # long texts are then handled in many chunks

    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    buckets = lambda text: [zlib.crc32(w.encode()) % 10_000 for w in words(text)]
    source, wanted = (Counter(b for t in some for b in buckets(t)) for some in (texts, target))
    totals = source.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * totals[0] / ((source[b] + 1) * totals[1])))
    want = {}
    for i, text in enumerate(texts):
        gains = [gain(b) for b in buckets(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for place, i in enumerate(order[: len(order) // 10], 1):
        want[i][3] = place
    got = resampling.rank_by_importance(documents, benchmark).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got} == want and len(got) == len(texts)
    drawn = resampling.resample(documents, benchmark)
    assert {r.doc_id: r.text for r in drawn.collect()} == {i: texts[i] for i in order[: len(order) // 10]}
    assert drawn.columns == documents.columns


def test_importance_of_empty_tables_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    empty = spark.createDataFrame([], schema)
    assert resampling.rank_by_importance(empty, empty).count() == 0
    rows = [(i, "some words " * 10) for i in [None, None, 5, 5, *range(6, 22)]]
    got = resampling.rank_by_importance(spark.createDataFrame(rows, schema), empty).collect()
    assert len(got) == 20 and sorted(r.rank for r in got if r.rank) == [1, 2]


def test_token_ids_equal_those_of_another_library():
    rng, library = random.Random(4), Tokenizer.from_file(TOKENIZER)
    signs = ["a", "Bc", "é", "7", " ", "  ", "\n", "\t", ".", "'s", "<", "　", "\x85", "\x1c", "漢", "😀", "<|endoftext|>", "_", " "]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)]
    points = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts += [f"a{c}b {c}1 {c}{c}. '{c}  {c}" for c in points]
    for text, found in zip(texts, library.encode_batch_fast(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(packing.token_ids(text, RANKS), "<u4").tolist() == found.ids, repr(text)


def test_packing_by_brute_force(spark):
    rng = random.Random(5)
    texts = ["word " * rng.choice([0, 1, 3, 9, 14, 17, 20, 33, 70]) + "end" for _ in range(200)] + [None, "", "x" * 900]
    rows = [(i % 150 or None, t, "old", 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, nr int").repartition(6)
    library = Tokenizer.from_file(TOKENIZER)
    want, tokens = Counter(), 0
    for i, text, _, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        starts = [0, *range(len(ids) % 32 or 32, len(ids), 32)]
        want.update((i, k, a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])))
        tokens += len(ids)
    pieces = packing.saved(packing.token_pieces(documents, RANKS, capacity=32))
    got = packing.with_sequences(pieces, 32).collect()
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in got) == want and {r.source for r in got} == {"old"}
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in map(sorted, sequences.values()):
        assert [a for a, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(n for _, n in held) <= 32
    packed = packing.pack(documents, RANKS, capacity=32).collect()
    assert len(packed) == len(sequences) and sum(r.length for r in packed) == tokens
    assert packing.pack(documents.limit(0), RANKS).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_plan_holds_every_piece_and_wastes_little(seed):
    rng = random.Random(seed)
    counts = {length: rng.randint(1, 300) for length in rng.sample(range(1, 101), rng.randint(1, 60))}
    sequences, seen = defaultdict(list), Counter()
    for p in packing.plan_sequences(counts, 100):
        uses = [q.first for q in packing.plan_sequences(counts, 100) if q.length == p.length and q.first > p.first]
        number = min([*uses, counts[p.length]]) - p.first
        assert number > 0 and number % p.each == 0
        seen[p.length] += number
        for k in range(number):
            sequences[p.sequence + k // p.each].append((p.offset + k % p.each * p.length, p.length))
    assert seen == counts
    for held in map(sorted, sequences.values()):
        assert [a for a, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(n for _, n in held) <= 100
    # long pieces can't share: with them apart, a plain first-fit by falling length needs no fewer sequences
    free = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        place = next((i for i, room in enumerate(free) if room >= length), None)
        if place is None:
            free.append(100 - length)
        else:
            free[place] -= length
    assert len(sequences) <= len(free) * 1.01 + 1
