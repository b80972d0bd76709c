"""Main text of web pages as the maximum-scoring subsequence of words and tags.

Words score by the element they stand in, tags cost something, and one linear scan finds the run of
a page with the highest sum. The weights are log odds from labelled pages: those whose author
marked the content with ``<article>`` or ``<main>``. Pages without such markup are then read with
the same weights.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.sources.tables import read_table

#: Pages that weights are learned from, about, at most.
LABELLED_PAGES = 5_000
#: Tag names with a weight of their own, at most: the most frequent.
MOST_TAGS = 500
WORD_WEIGHT, TAG_WEIGHT, MOST_WEIGHT = 1.0, -0.25, 3.0

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text, and words in a class, id or role that say the same unless the
#: element is a wrapper of the content.
ASIDE = set("nav footer aside script style noscript template head svg button select textarea iframe menu dialog object".split())
ASIDE_NAMES = re.compile(
    r"(^|[\s_-])(ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|masthead|menu|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|related|repl(y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)($|[\s_-])",
    re.IGNORECASE,
)
CONTENT = {"article", "main"}


class _Reader(HTMLParser):
    """The elements of a page, and its events (key, words, text, parent, own element)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [0]
        self.tags, self.parents, self.words = [""], [0], [0]
        self.content, self.never, self.named = [False], [False], [False]
        self.events: list[tuple[str, int, str, int, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self.open[-1]
        if tag in VOID:
            self.events.append((tag, 0, "", parent, parent))
            return
        own = len(self.tags)
        named = any(k in ("class", "id", "role") and v and ASIDE_NAMES.search(v) for k, v in attrs)
        page_header = tag == "header" and not self.content[parent]
        self.tags.append(tag)
        self.parents.append(parent)
        self.words.append(0)
        self.content.append(self.content[parent] or tag in CONTENT)
        self.never.append(self.never[parent] or tag in ASIDE)
        self.named.append(tag == "form" or named and tag not in ("html", "body") or page_header)
        self.events.append((tag, 0, "", parent, own))
        self.open.append(own)

    def handle_endtag(self, tag: str) -> None:
        own = None
        for at in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[at]] == tag:
                own = self.open[at]
                del self.open[at:]
                break
        parent = self.open[-1]
        self.events.append((f"/{tag}", 0, "", parent, parent if own is None else own))

    def handle_data(self, data: str) -> None:
        own, words = self.open[-1], len(data.split())
        if not self.never[own]:
            self.words[own] += words
        self.events.append((f"in {self.tags[own]}", words, data, own, own))

    def asides(self) -> list[bool]:
        """Whether each element lies in an aside.

        A form or an element with the name of an aside is none if it holds the page's content: its
        largest article (without one, its largest ``<main>``), or most words and no such element
        lies elsewhere."""
        words = self.words.copy()
        for i in range(len(words) - 1, 0, -1):
            words[self.parents[i]] += words[i]
        marked = [i for i, tag in enumerate(self.tags) if tag in CONTENT and not self.never[i] and words[i]]
        # Single comments are often articles, too.
        marked = [i for i in marked if not self.named[i] or 2 * words[i] > words[0]]
        core = at = max(marked, key=lambda i: (self.tags[i] == "article", words[i]), default=0)
        around = {core}
        while at:
            at = self.parents[at]
            around.add(at)
        out, within = [False], [core == 0]
        for i in range(1, len(words)):
            parent = self.parents[i]
            within.append(within[parent] or i == core)  # anywhere, if there is no such element
            holds = i in around or within[i] and 2 * words[i] > words[0]
            out.append(out[parent] or self.never[i] or self.named[i] and not holds)
        return out

    def paragraphs(self) -> list[tuple[int, int]]:
        """The events, from and to, of the paragraph that each element belongs to: its nearest element
        that isn't inline, short of the whole page (0, 0)."""
        first, last = [len(self.events)] * len(self.tags), [0] * len(self.tags)
        for i, (*_, own) in enumerate(self.events):
            first[own], last[own] = min(first[own], i), i + 1
        near = [0]
        for i in range(1, len(self.tags)):
            near.append(near[self.parents[i]] if self.tags[i] in INLINE else i)
        for i in range(len(self.tags) - 1, 0, -1):
            if near[i] != i:
                up = self.parents[i]
                first[up], last[up] = min(first[up], first[i]), max(last[up], last[i])
        return [(first[b], last[b]) if self.tags[b] not in ("", "html", "body") else (0, 0) for b in near]


def read_page(html: str | None) -> tuple[list[tuple[str, int, str, bool, bool, int]], list[tuple[int, int]]]:
    """The page as events (key, words, text, in content, aside, element), a tag has no text, and the
    paragraph of each element."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    asides = reader.asides()
    events = [(key, words, text, reader.content[parent], asides[own], own) for key, words, text, parent, own in reader.events]
    return events, reader.paragraphs()


def best_run(scores: list[float]) -> tuple[int, int]:
    """From and to of the run of ``scores`` with the greatest sum, by one scan; (0, 0) if none is above 0."""
    total = best = 0.0
    start = first = last = 0
    for i, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    return first, last


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best-scoring run of a page, joined by ``\\n``; "" if nothing scores.

    Asides neither add nor cost anything. Of the paragraphs that the run starts and ends in, all is
    kept."""
    events, around = read_page(html)
    scores = [
        0.0 if aside else words * weights.get(key, WORD_WEIGHT) if key[:3] == "in " else weights.get(key, TAG_WEIGHT)
        for key, words, _, _, aside, _ in events
    ]
    first, last = best_run(scores)
    if last:
        start, end = around[events[first][-1]], around[events[last - 1][-1]]
        first, last = min(first, start[0]) if start[1] else first, max(last, end[1])
    blocks, block = [], []
    for key, _, text, _, aside, _ in events[first:last]:
        if key[:3] == "in ":
            if not aside:
                block.append(text)
        elif key.lstrip("/") not in INLINE:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif key == "br":
            block.append(" ")
    blocks.append(" ".join("".join(block).split()))
    return "\n".join(b for b in blocks if b)


def learn_weights(pages: DataFrame, most_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """Weights of tags and of words by their element, from pages (html) that mark their content.

    Reads about ``most_pages`` pages at most, those of the smallest hash, without their asides.
    Tags never score above a small cost and words in content elements never below a small gain, so that a run grows by
    words alone. Without marked pages there are no weights and the defaults hold."""
    n = pages.count()
    share = int(1_000_000 * min(1.0, most_pages / max(n, 1)))
    some = pages.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for html in batch.column(0).to_pylist():
                events, _ = read_page(html)
                if not any(content for *_, content, _, _ in events):
                    continue
                for key, words, _, content, aside, _ in events:
                    if not aside and (words or key[:3] != "in "):
                        (inside if content else outside)[key] += words or 1
        keys = sorted(inside | outside)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array([inside[k] for k in keys], pa.int64()), pa.array([outside[k] for k in keys], pa.int64())],
            names=["key", "inside", "outside"],
        )

    counts = some.mapInArrow(count, "key string, inside long, outside long").groupBy("key").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside")
    )
    out = {}
    for key, inside, outside in counts.orderBy(F.desc(F.col("inside") + F.col("outside")), "key").limit(MOST_TAGS).collect():
        odds = float(np.clip(np.log((inside + 1) / (outside + 1)), -MOST_WEIGHT, MOST_WEIGHT))
        if key.startswith("in "):
            out[key] = max(odds, WORD_WEIGHT / 2) if inside > outside else odds
        else:
            out[key] = min(odds - MOST_WEIGHT, -0.1)
    return out


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    A null or empty page gives an empty text. Repeated rows each give one."""
    weights = learn_weights(pages) if weights is None else weights

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), weights) for html in batch.column("html")]
            kept = batch.drop_columns(["html"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=[*kept.schema.names, "text", "n_chars"],
            )

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(extract, rows.drop("html").schema.add("text", "string").add("n_chars", "long"))


def main_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages of ``folder``."""
    return extract_main_text(read_table(spark, folder, "pages"))
