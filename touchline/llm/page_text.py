"""Main text of web pages by maximum-scoring subsequence.

A page is a row of blocks of text with tags between them. The words of a block score by the elements
around it: their tags and the words of their class, id and role have weights, learned as log odds
from labelled pages. Every tag costs a little. One linear scan finds the contiguous region with
the highest total; blocks inside it whose words score below zero, such as an advert, are left out.
Within an article such a block costs no more than a tag, so that no list of links can cut the article.
Outside of one, text that is mostly links or states a copyright scores less too, whatever surrounds it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.labelled_pages import PAGES

_REST = r"""[^<>"']*+(?:(?:"[^"]*"|'[^']*')[^<>"']*+)*+>"""
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|select|title|svg|object)\b{_REST}.*?(?:</\1\s*>|\Z)"""
    rf"""|<(/?)([a-z][a-z0-9:-]*)({_REST}|[^>]*>)|<[!?/][^>]*>|([^<]+|<)""",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(class|id|role|style|hidden|data-main)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
COPYRIGHT = re.compile(r"©|\bcopyright\b|\ball rights reserved\b", re.IGNORECASE)
PART = re.compile(r"[A-Z]?[a-z]+")
INLINE = frozenset("b i u s em strong span small big sub sup code kbd abbr cite q mark font tt var samp time del ins label bdi bdo wbr img input br".split())
VOID = frozenset("hr meta link base col source track embed area param".split())
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BLOCKS_END_P = frozenset("div article section aside nav header footer main ul ol dl table form blockquote pre h1 h2 h3 h4 h5 h6".split())
TAG_COST, CLEAR, LONGEST_WEIGHT = 0.05, 1.4, 4.0
# Characters of a line that does no more than state a copyright.
SHORT = 200
# The least weight of a single feature, such as <article> or the class "post", that marks the main text's element.
MAIN = 3.5


def _features(tag: str, rest: str) -> list[str]:
    out = [f"<{tag}>"]
    if len(rest) > 1:
        for name, value in NAMED.findall(rest):
            if name.lower() in ("hidden", "data-main"):
                out.append(name.lower())
            elif name.lower() == "style":
                out += ["hidden"] * bool(UNSEEN.search(value))
            else:
                out += [x.lower() for x in PART.findall(value)]
    return out


def blocks(page: str, weigh) -> list[tuple[str, object, int, list[str]]]:
    """``(text, state, tags before it, signs in the text)`` in page order. ``weigh(state, features)`` gives
    the state inside an element from the one around it; the outermost is None."""
    out, stack, state, text, tags, in_link, linked = [], [], None, [], 0, False, 0

    def flush():
        nonlocal text, tags, in_link, linked
        words = " ".join(html.unescape("".join(text)).split()) if text else ""
        if words:
            signs = ["links"] * (2 * linked > len(words)) + ["copyright"] * bool(len(words) < SHORT and COPYRIGHT.search(words))
            out.append((words, state, tags, [f"text: {sign}" for sign in signs]))
            tags = 0
        text, in_link, linked = [], False, 0

    for m in TOKEN.finditer(page):
        if m[5] is not None:
            text.append(m[5])
            linked += in_link * len(m[5])
            continue
        tag = (m[3] or "").lower()
        if not tag:
            continue
        tags += 1
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if tag == "a":  # stays within its block, so the block keeps its own state
            in_link = not m[2]
            continue
        flush()
        if m[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                state = stack[at][1]
                del stack[at:]
        elif tag not in VOID:
            ends = CLOSED_BY_NEXT.get(tag, {"p"} if tag in BLOCKS_END_P else ())
            if stack and stack[-1][0] in ends:
                state = stack.pop()[1]
            stack.append((tag, state))
            state = weigh(state, _features(tag, m[4] or ""))
    flush()
    return out


@lru_cache
def learned_weights() -> dict[str, float]:
    """Log odds of main text for every feature of the labelled pages, with 0.5 added to each count."""
    main, other = Counter(), Counter()
    for page in PAGES:
        for words, seen, _, signs in blocks(page, lambda state, new: (state or frozenset()) | frozenset(new)):
            seen = (seen or frozenset()) | set(signs)
            (main if "data-main" in seen else other).update({f: len(words.split()) for f in seen - {"data-main"}})
            (main if "data-main" in seen else other)[""] += len(words.split())
    share = log((main[""] + 0.5) / (other[""] + 0.5))
    out = {f: log((main[f] + 0.5) / (other[f] + 0.5)) - share for f in {*main, *other} if f}
    return out | {"": 0.5}  # a word says something by itself: text is more often content than not


def _inside(state: tuple[float, bool] | None, features: list[str]) -> tuple[float, bool]:
    """The weight of a word inside an element, and whether the main text's element is around it.
    What is clearly no main text is judged by itself, also within an article, and nothing inside it counts as main text again but an article of its own."""
    weights = learned_weights()
    own = sum(weights.get(f, 0.0) for f in set(features))
    around, within = (weights[""], False) if state is None else state
    if own < -CLEAR or (around < 0 and own < LONGEST_WEIGHT):
        total = min(around, own)
    else:
        total = around + own
    within = within or (total > 0 and own > CLEAR and max(weights.get(f, 0.0) for f in features) >= MAIN)
    return max(-LONGEST_WEIGHT, min(LONGEST_WEIGHT, total)), within


def main_text(page: str | None) -> str:
    """The main text of a page, one line per block; empty for null and for pages without content."""
    weights, found = learned_weights(), []
    for text, state, tags, signs in blocks(page or "", _inside):
        weight, within = state or (weights[""], False)
        found.append((text, weight if within else weight + sum(weights[sign] for sign in signs), within, tags))
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, (text, weight, within, tags) in enumerate(found):
        if total <= 0:
            total, start = 0.0, i
        # A block that is left out anyway counts once: a long advert does not end an article.
        if weight <= 0 and within:
            total -= TAG_COST
        else:
            total += weight * (text.count(" ") + 1 if weight > 0 else 1) - TAG_COST * tags * (i > start)
        if total > best:
            best, region = total, (start, i + 1)
    return "\n".join(text for text, weight, *_ in found[slice(*region)] if weight > 0)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``). A null page is
    an empty one; repeated rows each get a row; other columns are not read."""

    def extract(batches):
        for batch in batches:
            texts = [main_text(x) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, rows.select("page_id", "url").schema.add("text", "string").add("n_chars", "long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
