"""Operators that work text by text: token counts, byte-level BPE, quality rules, quality scores, main text.

All texts and pages here are made up for the tests.
"""

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from ticketlens.llm import boosted_trees, byte_bpe, main_text, quality_model, quality_rules, token_counts
from ticketlens.llm.page_tree import PageTree

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD = [None, "", " ", "a", "a  b ", "▁a▁ b", "<s> </s>", "\n\t x", "日本語 🙂🙂", "\0", "x" * 3000, "word " * 4000]


def frame(spark, texts, columns="doc_id long, text string, N_TOKENS string"):
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], columns)


def test_token_counts_equal_the_library(spark):
    model = SentencePieceProcessor(model_file=PIECES)
    rows = token_counts.with_token_counts(frame(spark, ODD), PIECES).collect()
    assert [r.n_tokens for r in rows] == [len(model.encode(t or "")) for t in ODD]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in ODD]
    assert [r.over_limit for r in rows] == [r.n_tokens > 4096 for r in rows]
    assert token_counts.with_token_counts(frame(spark, []), PIECES).count() == 0


def test_token_counts_don_t_depend_on_chunks():
    rng, counter = random.Random(1), token_counts.TokenCounter(PIECES)
    model = SentencePieceProcessor(model_file=PIECES)
    for _ in range(300):
        text = "".join(rng.choice("ab  ▁<\né9") for _ in range(rng.randrange(40)))
        assert {counter.count(text, size) for size in (1, 3, 7, 1000)} == {len(model.encode(text))}, text


def test_byte_bpe_round_trip(spark):
    encoder: tiktoken.Encoding = byte_bpe.encoding(RANKS)
    ids = byte_bpe.with_token_ids(frame(spark, ODD), RANKS)
    rows = byte_bpe.with_decoded_bytes(ids, RANKS).collect()
    for text, row in zip(ODD, rows):
        assert row.token_ids == encoder.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
    text = "it's  12 dogs,\n\n and a cat  " * 20
    assert [t for p in byte_bpe.safe_pieces(text, 5) for t in encoder.encode_ordinary(p)] == encoder.encode_ordinary(text)


def test_very_long_white_space(monkeypatch):
    library = tiktoken.Encoding("x", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.encoding(RANKS)._mergeable_ranks, special_tokens={})
    for gap in (" " * 20_000, "\n" * 12_000, " \n\t\u3000" * 5_000):
        for text in (gap, f"a{gap}b", f"a{gap}\nb", f"{gap}.{gap}", f"a {gap}"):
            assert byte_bpe.encode(text, RANKS) == library.encode_ordinary(text)
    for gap in (" " * 1_000_000, "\n" * 1_000_000):  # too long for the library's split pattern
        for text in (gap, f"some{gap}words"):
            assert byte_bpe.encoding(RANKS).decode(byte_bpe.encode(text, RANKS)) == text


@pytest.mark.parametrize(
    "html, runs",
    [
        ("<article><p>Text<div class='comments'><p>I liked this.</div>More</article>", [("p", "Text"), ("p", "I liked this."), ("article", "More")]),
        ("<ul><li>One<ul><li>Two<li>Three</ul><li>Four</ul>", [("li", "One"), ("li", "Two"), ("li", "Three"), ("li", "Four")]),
        ("<table><tr><td>A<table><tr><td>B</table><td>C<tr><td>D</table>", [("td", "A"), ("td", "B"), ("td", "C"), ("td", "D")]),
        ("<div><table><tr><td>A</div></p>B</table>C</div>", [("td", "AB"), ("div", "C")]),
        ("<dl><dt>A<dd>B<dt>C</dl>", [("dt", "A"), ("dd", "B"), ("dt", "C")]),
    ],
)
def test_elements_end_without_their_end_tags(html, runs):
    nodes = PageTree(html).nodes
    assert [(nodes[n.parent].tag, n.text) for n in nodes if n.tag == "#text"] == runs
    depth = lambda i: 0 if i <= 0 else 1 + depth(nodes[i].parent)
    items = [i for i, n in enumerate(nodes) if n.tag == "li"]
    assert [depth(i) for i in items] == ([2, 4, 4, 2] if items else [])


def test_text_stats_by_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choice(["a", "b", " ", " ", "\n", "#", "é"]) for _ in range(rng.randrange(120)))
        words = text.split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = text.split("\n")
        again = sum(bool(line.split()) and line in lines[:i] for i, line in enumerate(lines))
        assert quality_rules.text_stats(text) == (len(words), sum(map(len, words)), text.count("#"), again, len(repeated))
    assert quality_rules.text_stats(None) == (0, 0, 0, 0, 0)


def test_binomial_bound():
    assert quality_rules.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100), abs=1e-6)
    assert quality_rules.upper_bound(5, 5, 0.05) == 1
    assert 0.1 < quality_rules.upper_bound(10, 100, 0.05) < 0.2


@pytest.mark.parametrize("count", [3000, 1000])
def test_rules_reject_faults_and_keep_good_texts(spark, count):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    good = [" ".join(word() for _ in range(30)) for _ in range(count)]
    bad = [" ".join(word() + "###" for _ in range(30)) for _ in range(300)]
    texts = good + bad + [None, "", "a " * 50]
    documents = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = [(i, int(i < count)) for i in range(count + 300)] + [(1, None)]
    judged = quality_rules.judge_documents(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
    kept = {r.doc_id for r in judged.where("kept").collect()}
    assert judged.count() == len(texts) and len(kept & set(range(count))) > 0.98 * count and not kept - set(range(count))
    nothing = quality_rules.judge_documents(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert nothing.where("kept").count() == count + 300  # without labels only the base rules apply


def test_texts_without_words_fail_where_several_languages_have_cutoffs(spark):
    words = " ".join(f"w{i}" for i in range(30))
    rows = [(i, "en" if i % 2 else "fr", words + " #####" * 9 * (i % 3 == 0)) for i in range(9000)]
    documents = spark.createDataFrame(rows + [(9000, "en", ""), (9001, "fr", None), (9002, None, " \n")], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(9000)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(documents, labels).collect()}
    assert kept == {i: i % 3 > 0 and i < 9000 for i in range(9003)}


def test_quality_scores_on_held_out_texts(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [" ".join(word() + "&&&" * (i % 3 == 0) for _ in range(rng.randint(5, 60))) for i in range(900)] + ODD
    documents = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    machine = quality_model.train(documents, labels)
    rows = {r.doc_id: r for r in quality_model.with_scores(documents, machine).collect()}
    right = [rows[i].predicted == int(i % 3 > 0) for i in range(600, 900)]
    assert len(rows) == len(texts) and np.mean(right) > 0.95 and all(0 <= r.score <= 1 for r in rows.values())
    assert quality_model.train(documents, labels.where("quality = 1")).score(*quality_model.features("a")) > 0.9


def test_factor_pairs_equal_the_double_sum():
    rng = np.random.default_rng(5)
    machine = quality_model.FactorisationMachine(0.1, rng.normal(size=6), rng.normal(size=(6, 3)))
    numbers, x = np.array([0, 2, 5]), np.array([0.5, -1.0, 2.0])
    pairs = sum(machine.factors[numbers[i]] @ machine.factors[numbers[j]] * x[i] * x[j] for i in range(3) for j in range(i))
    z = 0.1 + machine.weights[numbers] @ x + pairs
    assert machine.score(numbers, x) == pytest.approx(1 / (1 + np.exp(-z)))


def test_main_text(spark):
    prose = ["one two three, four five. " * n for n in range(3, 9)]
    page = f"""<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a> <a href=y>News</a></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>Title &amp; more</h1><p><b>{prose[0]}<br><p>{prose[3]}</p></article>
    <aside><ul><li><a href=z>Other story</a></li></ul></aside><div class=comments><p>I liked it.</p></div><footer>&copy; us</footer>"""
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, page, "x")], "page_id long, html string, Text string")
    trees = main_text.train(pages)
    rows = main_text.with_main_text(pages, trees).collect()
    want = " ".join(f"Title & more {prose[0]} {prose[3]}".split())
    assert [r.text for r in rows] == [want, "", "", want] and rows[0].n_chars == len(want)
    rng, right = random.Random(6), 0
    for _ in range(100):
        html = main_text.training_page(prose, rng)
        right += main_text.extract(html, trees) == " ".join(n.text for n in PageTree(html).nodes if n.text and n.truth)
    assert right > 85


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>t</title><script>x</script><body><p>Shown.</p></body></html>",
        "<head><meta charset=utf-8><title>t</title><p>Shown.</p>",
        "<head><style>p {}</style><template><p>x</p></template>\n<b>Shown.</b>",
        "<head><head><title>t</title>Shown.",
        "<head><title>t</title></head><body><p>Shown.</p>",
    ],
)
def test_a_head_ends_without_its_end_tag(page):
    assert [node.text for node in PageTree(page).nodes if node.text] == ["Shown."]


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(7).random((2000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 1] > 0.3)).astype(float)
    trees = boosted_trees.fit(x[:1500], y[:1500])
    assert ((trees.probability(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
