"""The main text of web pages: boosted trees judge every node, and a tree-wide decision keeps choices consistent.

No page comes with its main text marked, so the trees are fitted on pages made
for it: prose sampled from the real pages, set in the layouts that sites use,
where it is known what belongs to the article.
"""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.boosted_trees import BoostedTrees, fit
from ticketlens.llm.page_tree import Node, PageTree
from ticketlens.llm.rows import add_columns

SAMPLE_PAGES = 100
TRAINING_PAGES = 500
#: Words that sites use in class names, ids and roles, by what they mark.
ATTRIBUTE_WORDS = {
    "main": "article articlebody body content entry main page post prose story text",
    "menu": "breadcrumb breadcrumbs links menu nav navbar navigation pager pagination tabs toc toolbar",
    "header": "banner brand header logo masthead topbar",
    "footer": "bottom copyright footer legal",
    "side": "aside complementary popular recommended related rail share sharing sidebar social tags trending widget",
    "notice": "alert consent cookie cookies disclaimer gdpr message modal newsletter notice overlay paywall popup subscribe",
    "advert": "ad ads adsense advert advertisement advertising promo promotion sponsor sponsored",
    "form": "contact form login search signup",
    "comment": "comment comments discussion disqus feedback replies reply respond responses",
}
KINDS = {word: kind for kind, words in enumerate(ATTRIBUTE_WORDS.values()) for word in words.split()}
#: Elements that mean the same as such a word.
ELEMENT_KINDS = {
    "article": 0, "main": 0, "nav": 1, "menu": 1, "header": 2, "footer": 3, "aside": 4, "dialog": 5, "form": 7, "fieldset": 7,
}
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
LISTS = frozenset("ul ol li dl dt dd table tbody tr td th".split())
SPLIT_COST = 0.7


def node_features(nodes: list[Node]) -> np.ndarray:
    """Text, links, density, place, siblings and attribute words of every node, its subtree and its ancestors."""
    n, kinds = len(nodes), len(ATTRIBUTE_WORDS)
    parent = [node.parent for node in nodes]
    chars, links = [len(node.text) for node in nodes], [node.link_chars for node in nodes]
    tags, controls = [1] * n, [node.controls for node in nodes]
    marks = [node.text.count(".") + node.text.count(",") for node in nodes]
    for i in range(n - 1, 0, -1):
        p = parent[i]
        for sums in (chars, links, tags, controls, marks):
            sums[p] += sums[i]
    depth, own, above, before = [0] * n, np.zeros((n, kinds)), np.zeros((n, kinds)), 0
    siblings: list[list[int]] = [[] for _ in range(n)]
    rows = []
    for i in range(1, n):
        siblings[parent[i]].append(i)
    place = {child: (k, group) for group in siblings for k, child in enumerate(group)}
    for i, node in enumerate(nodes):
        p = max(0, parent[i])
        depth[i] = depth[p] + 1
        for kind in [KINDS[word] for word in node.words if word in KINDS] + [ELEMENT_KINDS.get(node.tag, -1)]:
            if kind >= 0:
                own[i, kind] = 1
        if i:
            above[i] = np.maximum(above[p], own[p])
        k, group = place.get(i, (0, [i]))
        earlier, later = chars[group[k - 1]] if k else 0, chars[group[k + 1]] if k + 1 < len(group) else 0
        rows.append(
            (
                math.log1p(chars[i]),
                links[i] / max(1, chars[i]),
                math.log1p(chars[i] / tags[i]),
                depth[i],
                k / len(group),
                math.log1p(len(group)),
                chars[i] / max(1, chars[0]),
                chars[i] / max(1, chars[p]),
                before / max(1, chars[0]),
                marks[i] / max(1, chars[i]),
                math.log1p(earlier),
                math.log1p(later),
                controls[i],
                node.tag == "#text",
                node.tag in PROSE,
                node.tag in LISTS,
                nodes[p].tag in PROSE,
                links[p] / max(1, chars[p]),
            )
        )
        before += len(node.text)
    return np.hstack([np.array(rows, float), own, above])


def choose_text(nodes: list[Node], chance: np.ndarray) -> list[str]:
    """Text runs to keep: the likeliest choice in which a dropped element has no kept part, nor a kept one a dropped part.

    Each element is kept whole, dropped whole, or divided among its children at a small cost.
    """
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    keep, drop, divide = np.log(chance), np.log(1 - chance), np.full(len(nodes), -SPLIT_COST)
    for i in range(len(nodes) - 1, 0, -1):
        p = nodes[i].parent
        if nodes[i].tag == "#text":
            divide[i] = -np.inf
        keep[p] += keep[i]
        drop[p] += drop[i]
        divide[p] += max(keep[i], drop[i], divide[i])
    verdict, kept = np.zeros(len(nodes), int), []
    for i, node in enumerate(nodes):
        above = verdict[node.parent] if i else 0
        verdict[i] = above or (0 if divide[i] > max(keep[i], drop[i]) else 1 if keep[i] > drop[i] else -1)
        if node.text and verdict[i] == 1:
            kept.append(node.text)
    return kept


def training_page(prose: list[str], rng: random.Random) -> str:
    """A page in one of many common layouts, made up for fitting; ``data-main`` says what the article is."""
    text = lambda least, most: " ".join(rng.choice(prose).split(None, most)[: rng.randint(least, most)])
    link = lambda: f'<a href="/x">{text(1, 4)}</a>'
    word = lambda kind: rng.choice(ATTRIBUTE_WORDS[kind].split())

    def element(tag: str, kind: str | None, inner: str, main: int | None = None) -> str:
        name = f' {rng.choice(["class", "class", "id"])}="{word(kind)}{rng.choice(["", "-box", " wide", "_1"])}"' if kind else ""
        mark = "" if main is None else f' data-main="{main}"'
        return f"<{tag}{name}{mark}>{inner}</{tag}>"

    def linked(count: int) -> str:
        if rng.random() < 0.7:
            return "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(count)) + "</ul>"
        return " | ".join(link() for _ in range(count))

    def paragraph() -> str:
        body, form = text(3, 120), rng.random()
        if form < 0.1:
            return "<ul>" + "".join(f"<li>{text(2, 25)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>"
        if form < 0.16:
            return f"<blockquote>{body}</blockquote>"
        if form < 0.2:
            return "<table>" + "".join(f"<tr><td>{text(1, 4)}</td><td>{text(1, 6)}</td></tr>" for _ in range(3)) + "</table>"
        if form < 0.3:
            return f"<h2>{text(1, 8)}</h2><p>{body}</p>"
        return f"<p>{body} {link() if form < 0.5 else ''} {text(1, 30)}</p>" if form < 0.7 else f"<p>{body}</p>"

    def extra() -> str:
        kind = rng.choice(["menu", "side", "notice", "advert", "form", "comment", "side", "advert"])
        tag = rng.choice({"menu": ["nav", "div"], "side": ["aside", "div"], "form": ["form"]}.get(kind, ["div", "section"]))
        inner = {
            "menu": lambda: linked(rng.randint(3, 9)),
            "side": lambda: f"<h3>{text(1, 4)}</h3>" + (linked(4) if rng.random() < 0.6 else f"<p>{text(5, 60)}</p>"),
            "form": lambda: f"<label>{text(1, 5)}</label><input name=q><button>{text(1, 2)}</button>",
            "comment": lambda: "".join(f"<div><b>{text(1, 2)}</b><p>{text(3, 60)}</p></div>" for _ in range(rng.randint(1, 5))),
        }.get(kind, lambda: text(3, 40) if rng.random() < 0.6 else f"<p>{text(3, 40)}</p>")()
        plain = tag in ("nav", "aside", "form") and rng.random() < 0.6
        return element(tag, None if plain else kind, inner, 0)

    parts = [f"<h1>{text(2, 14)}</h1>"] * (rng.random() < 0.8) + [paragraph() for _ in range(rng.randint(1, 12))]
    for _ in range(rng.choice([0, 0, 1, 2])):
        parts.insert(rng.randint(1, len(parts)), extra())
    if rng.random() < 0.1:  # nothing but the article
        return f"<div data-main=1>{rng.choice([''.join(parts), text(5, 200)])}</div>"
    tag = rng.choice(["article", "article", "main", "div", "div", "section"])
    named = tag in ("div", "section") and rng.random() < 0.85
    article = element(tag, "main" if named else None, "".join(parts), 1)
    if rng.random() < 0.4:
        article = element(rng.choice(["div", "main"]), rng.choice([None, "main"]), article + extra() * (rng.random() < 0.5))
    top = element(rng.choice(["header", "div"]), "header", f"<h2>{text(1, 4)}</h2>" + linked(rng.randint(0, 6)), 0)
    menu = element("nav", None, linked(rng.randint(2, 9)), 0)
    end = element("footer", None, f"&copy; {text(2, 40)}", 0) if rng.random() < 0.7 else element("div", "footer", text(2, 40), 0)
    around = [x for x in (top, menu) if rng.random() < 0.6] + [extra() for _ in range(rng.randint(0, 3))]
    after = [extra() for _ in range(rng.randint(0, 3))] + [end] * (rng.random() < 0.9)
    return f"<html><body data-main=0>{''.join(around)}{article}{''.join(after)}</body></html>"


def train(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> BoostedTrees:
    """Fit on made-up layouts around the prose of at most ``sample_pages`` pages, picked by a hash of the page.

    Only the hashes are sorted; then just the picked pages are read, each once.
    """
    hashed = pages.where("html IS NOT NULL").select(F.xxhash64("html").alias("hash"), "html")
    lowest = [row["hash"] for row in hashed.select("hash").distinct().orderBy("hash").limit(sample_pages).collect()]
    picked = hashed.where(F.col("hash").isin(lowest)).groupBy("hash").agg(F.first("html").alias("html")).orderBy("hash")
    runs = [node.text for row in picked.collect() for node in PageTree(row["html"]).nodes]
    prose = [text for text in runs if len(text) > 40] or ["Some text, to fit layouts without any page at hand."]
    rng, rows, labels = random.Random(5), [], []
    for _ in range(TRAINING_PAGES):
        nodes = PageTree(training_page(prose, rng)).nodes
        below = [set() if node.tag != "#text" else {node.truth or 0} for node in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            below[nodes[i].parent] |= below[i]
        pure = [i for i, found in enumerate(below) if len(found) == 1]  # a mixed element has no right answer
        rows.append(node_features(nodes)[pure])
        labels += [next(iter(below[i])) for i in pure]
    return fit(np.vstack(rows), np.array(labels, float))


def extract(html: str | None, trees: BoostedTrees) -> str:
    """Main text of a page, its blocks joined by spaces; empty if there is none."""
    nodes = PageTree(html).nodes
    return " ".join(choose_text(nodes, trees.probability(node_features(nodes)))) if len(nodes) > 1 else ""


def with_main_text(pages: DataFrame, trees: BoostedTrees, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the whole html, and ``n_chars``, its code points.

    Null and empty pages have an empty text. Columns of the two names are replaced.
    """
    sent = pages.sparkSession.sparkContext.broadcast(tuple(trees))

    def make():
        fitted = BoostedTrees(*sent.value)

        def run(value: str | None) -> tuple[str, int]:
            text = extract(value, fitted)
            return text, len(text)

        return run

    return add_columns(pages, [html], "text string, n_chars bigint", make)
