"""Operators that compare documents with each other, against brute force. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from ticketlens.llm import fingerprints, jobs, line_dedup, mixing, near_dedup, repeated_bytes, resampling
from ticketlens.llm.components import smallest_reachable

COLUMNS = "doc_id long, text string, source string, N_CHARS string"


def frame(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "s" * (k % 3) or None, "x") for k, (i, t) in enumerate(zip(ids, texts))], COLUMNS)


def made_up_texts(seed, count=40):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7)))
    lines = [" ".join(word() for _ in range(rng.randint(1, 14))) for _ in range(60)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9))) for _ in range(count)]
    return texts + [texts[0], texts[0] + " more", None, "", " ", None, "z" * 700, "é" * 200]


def test_repeated_bytes(spark):
    texts = made_up_texts(1)
    strings = [(t or "").encode() for t in texts]
    seen = Counter(s[i : i + 200] for s in strings for i in range(len(s) - 199))
    got = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(frame(spark, texts)).collect()}
    for i, s in enumerate(strings):
        covered = {j for k in range(len(s) - 199) if seen[s[k : k + 200]] > 1 for j in range(k, k + 200)}
        kept = bytes(b for j, b in enumerate(s) if j not in covered)
        runs = sum(j - 1 not in covered for j in covered)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(s), len(covered), runs, kept)
    assert repeated_bytes.remove_repeated_bytes(frame(spark, [])).count() == 0


def test_crowded_anchors_are_compared_by_hash(spark, monkeypatch):
    want = {r.doc_id: r.n_removed for r in repeated_bytes.remove_repeated_bytes(frame(spark, made_up_texts(1))).collect()}
    monkeypatch.setattr(repeated_bytes, "SORTED_SEGMENTS", 1)
    got = {r.doc_id: r.n_removed for r in repeated_bytes.remove_repeated_bytes(frame(spark, made_up_texts(1))).collect()}
    assert got == want and sum(got.values())


def test_repeated_lines(spark):
    texts = made_up_texts(2)
    texts += ["\n\n".join(t.split("\n")) + "\n" for t in texts[:9] + texts[3:12] if t]  # with blank lines
    rng = random.Random(9)
    short = [rng.choice(["a", "b", "cd", ""]) for _ in range(120)]  # only long runs of these hold enough text
    texts += ["\n".join(short[a:b]) for a, b in ((0, 70), (20, 90), (50, 120), (65, 85), (20, 90))] + ["a\n" * 99]
    lines = [t.split("\n") if t is not None else [] for t in texts]
    first = {}
    for i, own in enumerate(lines):
        for k in range(len(own)):
            for end in range(k + 1, len(own) + 1):
                first.setdefault(tuple(own[k:end]), (i, k))
    for min_lines in (2, 3):
        got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(frame(spark, texts), min_lines, 40).collect()}
        for i, own in enumerate(lines):
            cut = set()
            for k in range(len(own)):
                for end in range(k + 1, len(own) + 1):
                    chars = [len(line.strip()) for line in own[k:end]]
                    enough = sum(chars) >= 40 and (end == k + 1 or sum(map(bool, chars)) >= min_lines)
                    if enough and chars[0] and chars[-1] and first[tuple(own[k:end])] != (i, k):
                        cut |= set(range(k, end))
            kept = None if texts[i] is None else "\n".join(line for k, line in enumerate(own) if k not in cut)
            assert (got[i].text, got[i].n_removed) == (kept, len(cut))
            assert got[i].n_runs == sum(k - 1 not in cut for k in cut)


def test_short_repeated_runs_stay(spark):
    long = "a line that is long enough by itself to be cut"
    texts = ["Yes.\nNo.\n\n\nSummary\nx", "Yes.\nNo.\n\n\nSummary\ny", f"{long}\nEnd.\nz", f"w\n{long}\nEnd."]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: texts[2], 3: "w"}


def test_repeated_lines_with_null_and_repeated_ids(spark):
    a, b = "a line that is long enough by itself to be cut", "only here: an important sentence of some length"
    rows = [(7, f"{a}\nx"), (7, f"{b}\ny"), (8, f"z\n{a}"), (None, f"{a}\nw"), (None, b), (9, None), (9, f"{a}\n\n{a}")]
    documents = spark.createDataFrame([(*r, "mine", 5) for r in rows], "doc_id long, text string, removed string, id int")
    got = line_dedup.remove_repeated_lines(documents)
    # null ids come first, so their copies stay
    want = [(7, "x"), (7, "y"), (8, "z"), (None, f"{a}\nw"), (None, b), (9, None), (9, "")]
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(want)
    assert {(r.removed, r.id) for r in got.collect()} == {("mine", 5)}


def test_columns_of_the_caller_are_kept(spark):
    rows = [(i, f"some words of document {i} " * 9, "s", 5, "a", "b", "c", "d", "e") for i in range(9)] * 2
    names = "size int, shares string, stretches string, row_key string, equal_row string, input string"
    documents = spark.createDataFrame(rows, f"doc_id long, text string, source string, {names}")
    for kept in (mixing.mixed_documents(documents), near_dedup.keep_one_of_each_group(documents)):
        assert kept.columns == documents.columns
        assert {tuple(r)[3:] for r in kept.collect()} == {(5, "a", "b", "c", "d", "e")}
    benchmark = documents.limit(3)
    assert {tuple(r)[3:] for r in resampling.resample(documents, benchmark).collect()} == {(5, "a", "b", "c", "d", "e")}


def test_near_duplicate_fingerprint_by_brute_force():
    for text in made_up_texts(10) + ["One two THREE", "Ärger ÄRGER a b c\x0bd", "one\u00a0word \x1c still"]:
        words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert near_dedup.fingerprint(text) % 2**64 == want


def test_near_duplicate_groups(spark):
    texts = made_up_texts(3)
    prints = np.array([near_dedup.fingerprint(t) for t in texts]).view(np.uint64)
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if int(prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    got = near_dedup.with_groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (format(int(p), "016x"), g) for i, (p, g) in enumerate(zip(prints, group))
    }
    assert near_dedup.keep_one_of_each_group(frame(spark, texts)).count() == len(set(group))
    assert near_dedup.with_groups(frame(spark, [])).count() == 0


def test_one_of_each_group_with_null_and_repeated_ids(spark):
    a, b, c, d = ("alpha beta gamma delta", "one two three four", "red green blue black", "north south east west")
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (None, d), (9, d)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(near_dedup.keep_one_of_each_group(documents).collect(), key=lambda r: r.text)
    assert [tuple(r) for r in got] == [(None, a), (7, d), (None, b), (7, c)]


def test_gray_index_finds_every_link():
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = {rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(1500)}
    values = np.array(sorted(values), np.uint64)
    want, got = near_dedup.Forest(len(values)), near_dedup.Forest(len(values))
    want.link(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 4))
    got.link(np.arange(len(values)), near_dedup.link_bucket(values, 4))
    assert (want.root == got.root).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101), (101, 100)], "a long, b long")
    got = {r.node: r.root for r in smallest_reachable(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_fingerprints_and_edits(spark):
    texts = made_up_texts(5)
    for ids in (None, [None, 7, 7] + list(range(10, 10 + len(texts) - 3))):
        rows = fingerprints.compare_with_edits(frame(spark, texts, ids), parts=5).collect()
        assert len(rows) == len(texts)
        order = sorted(zip(ids or range(len(texts)), texts), key=lambda r: -1 if r[0] is None else r[0], reverse=True)
        for k, (i, text) in enumerate(order if ids is None else []):
            row = next(r for r in rows if r.doc_id == i)
            near = next(r for r in rows if r.doc_id == order[(k + 1) % len(order)][0])
            apart = (int(row.fingerprint, 16) ^ int(near.fingerprint, 16)).bit_count()
            assert row.n_chars == len(text or "") and row.near_next == 1 - apart / 128
    same = {r.fingerprint for r in rows if r.doc_id in (None, 10 + len(texts) - 3 - 8)}
    assert len(same) == 1  # equal texts


def test_near_copies_by_brute_force(spark):
    rng = random.Random(6)
    centre = rng.getrandbits(128)
    values = [centre ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 9))) for _ in range(80)] + [centre, centre]
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    halves = [(i, signed(v & (2**64 - 1)), signed(v >> 64)) for i, v in enumerate(values)]
    got = fingerprints.with_near_copies(spark.createDataFrame(halves, "i int, h1 long, h2 long"), 4)
    want = {i: any(i != j and (v ^ w).bit_count() <= 4 for j, w in enumerate(values)) for i, v in enumerate(values)}
    assert {r.i: r.has_near for r in got.collect()} == want


@pytest.mark.parametrize("part", [fingerprints.PART, 7])
@pytest.mark.parametrize("radius, blocks", [(4, 6), (fingerprints.MAX_DISTANCE, None)])
def test_links_by_brute_force(spark, monkeypatch, radius, blocks, part):
    monkeypatch.setattr(fingerprints, "PART", part)
    rng = random.Random(8)
    centres = [rng.getrandbits(128) for _ in range(6)]
    values = [rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 9))) for _ in range(90)]
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    halves = [(i, signed(v & (2**64 - 1)), signed(v >> 64)) for i, v in enumerate(values)]
    frame = spark.createDataFrame(halves, "i int, h1 long, h2 long")
    got = {r.i: r for r in fingerprints.with_near_copies(frame, radius, blocks).collect()}
    near = [{w for w in values if (v ^ w).bit_count() <= radius} for v in values]
    assert [got[i].n_links for i in range(len(values))] == [len(n) - 1 for n in near]
    group = list(range(len(values)))
    for _ in values:
        group = [min(group[j] for j, w in enumerate(values) if w in near[i]) for i in range(len(values))]
    assert len({(got[i].near_group, g) for i, g in enumerate(group)}) == len(set(group)) == len({r.near_group for r in got.values()})


def test_pairs_that_share_a_key_by_chance_are_left_out(spark):
    radius, blocks = fingerprints.MAX_DISTANCE, 12
    far = ~sum(low for low, _ in fingerprints.block_masks(blocks)[:2])  # differs in all blocks but the first two
    cells = lambda *pair: fingerprints.bounded_cells(spark.createDataFrame(pair, "h1 long, h2 long"), radius, blocks).count()
    assert cells((5, 7), (5 ^ far, ~7)) == 0 < cells((5, 7), (5, 3))


def test_keys_grow_with_the_table():
    blocks = [fingerprints.number_of_blocks(n, 10) for n in (0, 1, 10**6, 10**7, 10**9, 10**11)]
    assert blocks == [12, 12, 12, 12, 13, 14]


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 900, "é": 50, "z": 7, None: 33}, {"a": 5, None: 5}, {"b": 0, "c": 8}])
def test_source_targets_by_brute_force(spark, sizes):
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, full = {}, set()
    while True:  # sources at three times their size are full, the others share what is left
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        shares = sum(w for s, w in weights.items() if s not in full)
        target = {s: 3 * n if s in full else left * weights[s] / shares for s, n in sizes.items()}
        above = {s for s, n in sizes.items() if target[s] > 3 * n}
        if not above:
            break
        full |= above
    rows = [(s, n) for s, size in sizes.items() for n in (size - size // 3, size // 3)]
    got = {r.source: r for r in mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert {s: r.source_size for s, r in got.items()} == sizes
    assert {s: r.target for s, r in got.items()} == pytest.approx(target)


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    sizes = [rng.choice([0, 3, 40, 900]) for _ in range(200)]
    texts = [" ".join(["w"] * n) for n in sizes] + [None]
    rows = [(i % 150, t, rng.choice(["a", "a", "a", "b", None])) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(documents, block_words=64).collect()
    assert len(got) == len(texts) and all(r.taken <= 3 * r.size for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and sum(r.size for r in own) == own[0].source_size
    assert abs(sum({r.source: r.target for r in got}.values()) - sum(sizes)) < 1e-6
    again = mixing.mix(documents.repartition(5), block_words=64).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert mixing.mix(documents.limit(0)).count() == 0


def test_mixed_documents_hold_just_the_words_drawn(spark):
    texts = [" ".join(f"w{k}" for k in range(n)) for n in (900, 800, 120, 3)] + [None, " a\nb  "]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "0L AS n_chars")
    drawn, got = Counter(), Counter()
    for row in mixing.draw_words(documents, 16).collect():
        assert row.taken == sum(d.until - d.first for d in row.drawn)
        drawn.update((row.doc_id, k) for d in row.drawn for k in range(d.first, d.until))
    for row in mixing.mixed_documents(documents, 16).collect():
        assert row.text in texts[row.doc_id] and row.n_chars == len(row.text)
        places = {word: k for k, word in enumerate(texts[row.doc_id].split())}
        got.update((row.doc_id, places[word]) for word in row.text.split())
    assert got == drawn
    long = [k for i, k in drawn if i == 0]
    assert 0 < len(long) < 900 and max(long) >= len(long)  # not just the first words


def test_slots_of_the_mix_are_filled_once(spark):
    texts = [" ".join(["w"] * n) for n in (50, 7, 120, 3, 33)]
    documents = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    filled, shards = Counter(), {}
    for row in mixing.draw_words(documents, 16).collect():
        for d in row.drawn:
            filled[row.source, d.slot] += d.until - d.first
            assert shards.setdefault((row.source, d.slot), d.shard) == d.shard
    slots = mixing.draw_slots(mixing.source_targets(documents.select("source", mixing.count_words().alias("size"))), 16)
    assert {(r.source, r.slot): (r.words, r.shard) for r in slots.collect()} == {k: (n, shards[k]) for k, n in filled.items()}


def test_the_mix_job_returns_slots_and_shards(spark, data_dir):
    rows = jobs.mix_documents(spark, f"{data_dir}/sf0.001").collect()
    assert all(r.taken == sum(d.until - d.first for d in r.drawn) for r in rows)
    assert len({d.shard for r in rows for d in r.drawn}) > 1


def test_mixed_documents_with_null_and_repeated_ids(spark):
    texts = ["a b c", "d e", "d e", "f g h i", "k", "k"]
    rows = list(zip([None, None, None, 5, 5, 5], texts, ["s"] * 6))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "0L AS n_chars")
    got = [(r.doc_id, r.text) for r in mixing.mixed_documents(documents, 4).collect()]
    assert Counter(got) == Counter((i, t) for i, t, _ in rows)  # a single source is taken once, as it is


@pytest.mark.parametrize("length", [1, 2, 3, 7, 12])
def test_string_comparison_finds_what_counting_finds(length):
    rng = random.Random(length)
    for letters in [b"a", b"ab", b"abcd"] * 20:
        texts = [bytes(rng.choices(letters, k=rng.randrange(40))) for _ in range(rng.randrange(1, 8))]
        places = [range(len(t) - length + 1) for t in texts]
        copies = Counter(t[i : i + length] for t, at in zip(texts, places) for i in at)
        expected = [[i for i in at if copies[t[i : i + length]] > 1] for t, at in zip(texts, places)]
        assert [found.tolist() for found in repeated_bytes.repeated_starts(texts, length)] == expected
