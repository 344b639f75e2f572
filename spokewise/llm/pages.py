"""Main text of web pages by a linear-chain conditional random field over their leaf blocks.

A page becomes a row of blocks: runs of text between tags that start a new line. Each block has
features of its ancestors (tags, class and id words) and of its text (length, links, sentence
ends). The field weighs features by label and labels by their neighbour's, so that a short line
amid an article stays in and a lone sentence amid menus stays out; the Viterbi path decides.

It learns from labelled pages: a few built in, and a bounded sample of the given pages that mark
their article themselves. Half of those hide the marking tags from the field, so that it also
learns what articles look like elsewhere. The built-in ones are also read without their class and
id words, for layouts whose words are new. Every whole page is read, in one pass; null and empty pages
have no text, an empty table gives an empty one, and repeated rows are read alike, but learned from once.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.layouts import LAYOUTS
from spokewise.llm.rows import annotate

#: Pages of the corpus that the field learns from, at most, and how often it sees each.
SAMPLE = 200
EPOCHS = 8

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code em font i img kbd mark q s small span strong sub sup svg time u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags that mark an article, and those that never belong to one.
MARKS = frozenset(("article", "main"))
ASIDE = frozenset("nav header footer aside form menu dialog".split())

#: Class and id words of what is no article even inside one.
UNWANTED = frozenset("comment ad advert sidebar related newsletter cookie banner promo share discussion".split())
#: Tags that may stand in a page's head. Any other one ends it, as its end tag may be left out.
HEAD = frozenset("head title base link meta style script noscript template".split())

#: A tag's name and attributes, in one pass: quotes count only around a whole value.
_TAG = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|))*+)>"""
)
#: Elements without text of the page, and where each ends. Lists of options and buttons also end
#: before a tag that cannot stand in them.
_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>{also}", re.IGNORECASE)
    for name, also in {
        **dict.fromkeys(("script", "style", "noscript", "template", "svg", "textarea", "title"), ""),
        "select": r"|(?=</?(?!option|optgroup|hr)[a-z])",
        "button": r"|(?=</?(?:button|div|p|h[1-6]|ul|ol|table|form|section|article|main)[\s/>])",
    }.items()
}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Labelled pages made up for training; `data-main` marks the blocks of the article.
LABELLED = (
    """<header><h1>Daily News</h1><p>All the news of today.</p></header><div class="cookie notice"><p>We use
    cookies. Read our policy.</p></div><div class="content"><h2 data-main>Bridge opens</h2><p data-main>The new bridge
    opened on Monday, after two years of work. Many people came to see it.</p><p data-main>It is long.</p></div>
    <div class="comments"><h3>Comments</h3><p>I was there. It was a great day for all of us!</p></div>
    <aside class="sidebar"><p>Most read this week in our paper.</p></aside><footer><p>Imprint</p></footer>""",
    """<div id="menu"><ul><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul></div><div class="post">
    <h1 data-main>Baking bread</h1><p data-main>Mix flour, water and salt. Wait for an hour, then fold the dough.</p>
    <ul><li data-main>Flour, one pound.</li><li data-main>Water, two cups.</li></ul></div><div class="advert"><p>Buy our
    new oven now, it is the best one. Free delivery!</p></div><form class="newsletter"><p>Sign up for our letter.
    You can leave at any time.</p></form><div class="comment"><p>My bread did not rise. What did I do wrong?</p></div>""",
    """<div class="banner"><p>This site is for readers over 18. Please confirm.</p></div><article><h1 data-main>On
    walking</h1><p data-main>Walking is slow. That is why we see more, hear more, and think more on the way.</p><div
    class="related"><p>Read this next: ten trails near you.</p></div><blockquote data-main>Go on foot.</blockquote>
    <section class="comments"><p>Thank you for this text, I liked it. More of this, please.</p></section></article>
    <div class="footer"><p>All rights reserved. Use of this site means you agree to our terms.</p></div>""",
)


class Block(NamedTuple):
    text: str
    features: list[str]
    main: bool
    marked: bool


def read_tags(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """The page as (text, tag, whether it is an end tag, attributes); a tag follows its text.

    Comments and elements without text of the page are left out. A comment or tag that never ends
    takes the rest of the page, as browsers read it; an element that never ends is only its tag.
    """
    place = done = 0
    endless: set[str] = set()
    while (start := page.find("<", place)) >= 0:
        following = page[start + 1 : start + 2]
        if following in ("!", "?"):
            comment = page.startswith("<!--", start)
            end = page.find("-->" if comment else ">", start)
            yield page[done:start], "", False, ""
            if end < 0:
                return
            place = done = end + (3 if comment else 1)
            continue
        if not (following.isalpha() or following == "/") or not following.isascii():
            place = start + 1
            continue
        match = _TAG.match(page, start)
        if not match:
            if following == "/" and not page[start + 2 : start + 3].isalpha():
                place = start + 1
                continue
            yield page[done:start], "", False, ""
            return
        tag, place = match[2].lower(), match.end()
        hidden = tag in _ENDS and not match[1]
        yield page[done:start], "" if tag in _ENDS else tag, bool(match[1]), match[3]
        if hidden and tag not in endless and not (tag == "svg" and match[3].endswith("/")):
            end = _ENDS[tag].search(page, place)
            if end:
                place = end.end()
            else:
                endless.add(tag)
        done = place
    yield page[done:], "", False, ""


def read_blocks(page: str) -> list[Block]:
    """The page's blocks in order; `main` tells which have a `data-main` ancestor."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked = 0
    stack: list[tuple[str, list[str], bool]] = []

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not any(tag == "head" for tag, _, _ in stack):
            own = {name for tag, names, _ in stack for name in (f"in:{tag}", *names)}
            share = 2 if 2 * linked > len(text) else 1 if linked else 0
            ends = sum(map(text.count, ".!?"))
            own |= {"any", f"size:{min(8, len(text).bit_length())}", f"links:{share}", f"ends:{min(2, ends)}"}
            tags = [tag for tag, _, _ in stack if tag not in INLINE]
            own.add(f"tag:{tags[-1] if tags else ''}")
            unwanted = bool(ASIDE & set(tags)) or any(f"named:{word}" in own for word in UNWANTED)
            if unwanted:
                own.add("unwanted")
            marked = any(tag in MARKS for tag in tags) and not unwanted
            blocks.append(Block(text, sorted(own), any(main for _, _, main in stack), marked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if any(tag == "a" for tag, _, _ in stack):
            linked += len(text)

    for text, tag, ends, attributes in read_tags(page):
        if text:
            add(text)
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        if ends:
            opened = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if opened is not None:
                del stack[opened:]
        elif tag not in VOID and not attributes.endswith("/"):
            if tag not in HEAD:
                del stack[next((i for i, (above, _, _) in enumerate(stack) if above == "head"), len(stack)) :]
            if tag not in INLINE:
                while stack and (stack[-1][0] in INLINE or stack[-1][0] == "p" or stack[-1][0] == tag == "li"):
                    stack.pop()
            words = [w for names in _NAMES.findall(attributes) for w in re.findall(r"[a-z]+", "".join(names).lower())]
            stack.append((tag, [f"named:{word.removesuffix('s')}" for word in words], "data-main" in attributes))
    flush()
    return blocks


class Field(dict):
    """Weights of (feature) for the label `main`, and of label pairs under (before, after)."""

    def scores(self, rows: list[list[str]]) -> list[float]:
        return [sum(self.get(feature, 0.0) for feature in row) for row in rows]

    def step(self, before: int, after: int) -> float:
        return self.get((before, after), 0.0)

    def decode(self, rows: list[list[str]]) -> list[int]:
        """The Viterbi path: the most likely labels of all blocks together."""
        best, back = [0.0, 0.0], []
        for i, score in enumerate(self.scores(rows)):
            options = [[best[a] + (self.step(a, b) if i else 0.0) for a in (0, 1)] for b in (0, 1)]
            back.append([int(option[1] > option[0]) for option in options])
            best = [max(options[0]), max(options[1]) + score]
        label, path = int(best[1] > best[0]), []
        for choice in reversed(back):
            path.append(label)
            label = choice[label]
        return path[::-1]

    def learn(self, rows: list[list[str]], labels: list[int], rate: float) -> None:
        """One gradient step on a page's log-likelihood, by the forward and backward sums."""
        scores = self.scores(rows)
        step = [[math.exp(self.step(a, b)) for b in (0, 1)] for a in (0, 1)]
        emit = [[1.0, math.exp(max(-30.0, min(30.0, s)))] for s in scores]
        ahead = [[x / sum(emit[0]) for x in emit[0]]]
        for e in emit[1:]:
            row = [e[b] * (ahead[-1][0] * step[0][b] + ahead[-1][1] * step[1][b]) for b in (0, 1)]
            ahead.append([x / sum(row) for x in row])
        behind = [1.0, 1.0]
        for i in range(len(rows) - 1, -1, -1):
            total = ahead[i][0] * behind[0] + ahead[i][1] * behind[1]
            error = labels[i] - ahead[i][1] * behind[1] / total
            for feature in rows[i]:
                self[feature] = self.get(feature, 0.0) * (1 - 0.01 * rate) + rate * error
            if i:
                pairs = {(a, b): ahead[i - 1][a] * step[a][b] * emit[i][b] * behind[b] for a in (0, 1) for b in (0, 1)}
                for pair, weight in pairs.items():
                    hit = pair == (labels[i - 1], labels[i])
                    self[pair] = self.get(pair, 0.0) + rate * (hit - weight / sum(pairs.values()))
                behind = [sum(step[a][b] * emit[i][b] * behind[b] for b in (0, 1)) for a in (0, 1)]
                behind = [x / sum(behind) for x in behind]


def train(pages: list[str], labelled: tuple[str, ...] = (*LABELLED, *LAYOUTS)) -> Field:
    """Learns from the built-in pages and from those of `pages` that mark their article."""
    lessons = []
    for page in labelled:
        blocks = read_blocks(page)
        unnamed = [[f for f in b.features if not f.startswith("named:")] for b in blocks]
        for rows in ([b.features for b in blocks], unnamed):
            lessons += [(rows, [int(b.main) for b in blocks])] * max(1, len(pages) // 20)
    hidden = {f"{kind}:{tag}" for kind in ("in", "tag") for tag in MARKS}
    for i, page in enumerate(pages):
        blocks = read_blocks(page)
        if any(block.marked for block in blocks):
            rows = [[f for f in b.features if i % 2 or f not in hidden] for b in blocks]
            lessons.append((rows, [int(b.marked) for b in blocks]))
    field = Field()
    for epoch in range(EPOCHS * (1 if pages else 10)):
        for rows, labels in lessons:
            field.learn(rows, labels, 0.2 / (1 + epoch / 4))
    return field


def main_text(field: Field, page: str) -> str:
    """The blocks that the field labels as the article, with blank lines between them."""
    blocks = read_blocks(page)
    labels = field.decode([block.features for block in blocks])
    return "\n\n".join(block.text for block, label in zip(blocks, labels, strict=True) if label)


def extract_pages(pages: DataFrame, text: str = "html", sample: int = SAMPLE) -> DataFrame:
    """Rows as the struct `row`, with the main `text` of each page."""
    # Distinct pages with the lowest hashes: first their hashes alone, then only those pages.
    hashed = pages.select(F.col(text).cast("string").alias("page")).where("length(page) < 200000")
    hashed = hashed.withColumn("key", F.xxhash64("page"))
    keys = [row.key for row in hashed.select("key").distinct().orderBy("key").limit(sample).collect()]
    chosen = hashed.where(F.col("key") <= keys[-1]).dropDuplicates(["key"]).orderBy("key").collect() if keys else []
    field = train([row.page for row in chosen])

    def make():
        return lambda texts: [pa.array([main_text(field, t.as_py() or "") for t in texts], pa.string())]

    return annotate(pages, make, "main string", text).select("row", F.col("main").alias("text"))


def page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_pages(pages).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
