"""Main-text extraction from HTML by the distribution of text over the page's line blocks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table

#: Elements that never hold main text. ``head`` is not among them: its end tag may be missing, and all it holds is.
SKIPPED_TAGS = frozenset("title script style noscript template nav header footer aside button select textarea "
                         "iframe svg canvas object menu dialog".split())

#: Words in a class, id or role that mark a part of the page as something else than main text, unless it holds most of it.
MARKS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies copyright disqus footer gdpr header masthead menu nav navbar navigation newsletter notice "
                  "pagination popup promo promoted related share sharing sidebar social sponsor sponsored subscribe "
                  "toolbar widget".split())
#: Before a mark, these words describe what lies around or beside: ``has-sidebar``, ``page-with-comments``.
LAYOUT_WORDS = frozenset("has no with without".split())
#: These parts often outgrow the text they come with, so their length says nothing.
CLEAR_MARKS = frozenset("comment comments disqus consent cookie cookies gdpr".split())
#: Marked elements nested deeper than this are judged together with the one around them.
MARK_LEVELS = 50

#: Elements that end the line before them and start a new one.
BLOCK_TAGS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 "
                       "h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SCOPE_TAGS = ("article", "main")

WINDOW = 3
SURGE_CHARS = 80
#: Text in an article or main element counts as much as so many times the text elsewhere.
RAISE = 5


class Line(NamedTuple):
    """The text of one block element.

    ``linked`` counts its characters in links, ``titled`` tells that it is the page's heading or in its main element,
    ``scope`` numbers its article or main element (0: none), and ``marks`` has the marks of each marked element around
    it; ``outer`` of these are around the scope.
    """

    text: str
    linked: int
    titled: bool
    scope: int
    outer: int
    marks: tuple[frozenset[str], ...]

    @property
    def own(self) -> int:
        """Weight of the text outside links."""
        return max(0, len(self.text) - 2 * self.linked)


def marks_of(tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """What marks an element as something else than main text."""
    if tag in ("html", "body", *SCOPE_TAGS):
        return frozenset()
    words = re.split(r"[^a-z0-9]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
    found = {word for before, word in zip(["", *words], words) if word in MARKS and before not in LAYOUT_WORDS}
    return frozenset(found | {"form"} if tag == "form" else found)


class LineReader(HTMLParser):
    """Strips markup and collects the lines of a page.

    Skipped parts and empty elements leave no line, so they do not part the text around them.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, bool]] = []
        self.depth: Counter[str] = Counter()
        self.text: list[str] = []
        self.scopes = [(0, 0)]
        self.marks: list[tuple[frozenset[str], ...]] = [()]
        self.linked = self.skipping = self.last_scope = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            titled = self.depth["h1"] + self.depth["main"] > 0
            self.lines.append(Line(text, self.linked, titled, *self.scopes[-1], self.marks[-1]))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            if self.depth["p"]:  # a paragraph ends where the next block starts
                self.close_element("p")
        if tag == "br":
            self.text.append("\n")
        if tag in VOID_TAGS:
            return
        skipped, marks = tag in SKIPPED_TAGS, marks_of(tag, attrs)
        if skipped or marks:
            self.end_line()
        self.open.append((tag, skipped, bool(marks)))
        if marks:
            around = self.marks[-1]
            self.marks.append((*around, marks) if len(around) < MARK_LEVELS else around)
        if tag in SCOPE_TAGS:
            self.last_scope += 1
            self.scopes.append((self.last_scope, len(self.marks[-1])))
        self.depth[tag] += 1
        self.skipping += skipped

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag in SKIPPED_TAGS:
            self.end_line()
        if self.depth[tag]:
            self.close_element(tag)

    def close_element(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all that was left open in it."""
        name = None
        while name != tag:
            name, skipped, marked = self.open.pop()
            if skipped or marked:
                self.end_line()
            if marked:
                self.marks.pop()
            if name in SCOPE_TAGS:
                self.scopes.pop()
            self.depth[name] -= 1
            self.skipping -= skipped

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if x]>`` are comments in a page, whatever they are called."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if self.skipping:
            return
        self.text.append(data)
        if self.depth["a"]:
            self.linked += len(data.strip())


def unmarked(lines: list[Line], level: int = 0) -> list[Line]:
    """``lines`` without the marked parts that are something else than main text.

    Parts with the same marks are judged together, by their text outside links. They stay if they outweigh all other
    marked parts and the unmarked rest, or if they hold an article or main element and the rest has none. What stays
    is a wrapper, and the marked parts in it are judged in the same way. Comments and cookie notices do not stay beside
    a text of any length, unless they hold the page's heading or main element and the rest does not.
    """
    def weight(part: list[Line]) -> int:
        return sum(x.own * (RAISE if x.scope else 1) for x in part)

    rest, parts = [], defaultdict(list)
    for line in lines:
        (parts[line.marks[level]] if len(line.marks) > level else rest).append(line)
    if not parts:
        return lines
    clear = {marks for marks in parts if not marks.isdisjoint(CLEAR_MARKS)}
    others = [*rest, *chain(*(part for marks, part in parts.items() if marks not in clear))]
    if weight(others) >= SURGE_CHARS:
        titled = any(x.titled for x in others)
        parts = {marks: part for marks, part in parts.items()
                 if marks not in clear or (not titled and any(x.titled for x in part))}
    weights = {marks: weight(part) for marks, part in parts.items()}
    least = max([weight(rest), *weights.values()])
    scoped = any(x.scope and x.text for x in rest)
    kept = {id(x) for x in rest}
    for marks, part in parts.items():
        wrapper = marks in clear and any(x.titled for x in part)
        if wrapper or weights[marks] >= least > 0 or (not scoped and any(x.outer > level and x.text for x in part)):
            kept.update(id(x) for x in unmarked(part, level + 1))
    return [x for x in lines if id(x) in kept]


def stretches(lines: list[Line], window: int, surge_chars: int) -> list[tuple[int, list[Line]]]:
    """The stretches of ``lines`` between dive points of the text distribution, each with its highest sum.

    The distribution is the weight of the next ``window`` lines; it dives where these have nothing. A stretch
    with a sum of ``surge_chars`` or more has a surge point. The weight of a line is its text outside links. In an
    article or main element it is raised so far that any text is a surge.
    """
    weights = np.array([surge_chars + len(x.text) if x.scope else x.own for x in lines] + [0] * window)
    sums = np.convolve(weights, np.ones(window, int))[window - 1:len(lines) + window - 1]
    found, inside = [], False
    for line, weight, total in zip(lines, weights.tolist(), sums.tolist()):
        before, inside = inside, total > 0 and (inside or weight > 0)
        if inside:
            peak, stretch = found.pop() if before else (0, [])
            stretch.append(line)
            found.append((max(peak, total), stretch))
    return found


def main_lines(lines: list[Line], window: int = WINDOW, surge_chars: int = SURGE_CHARS) -> list[str]:
    """The text of the stretches that hold the main text, in page order.

    Article and main elements compete with the rest of the page by their longest text. The rest is main text
    if it has a longer stretch than any of these elements; they are main text unless that
    stretch is over ``RAISE`` times as long, as beside mere teasers. If no sum of the page surges, its densest
    stretch is the main text.
    """
    marked = [s for _, s in stretches([x for x in lines if x.scope], window, surge_chars)]
    rest = stretches([x for x in lines if not x.scope], window, surge_chars)
    other = [s for peak, s in rest if peak >= surge_chars]
    if rest and not marked and not other:
        other = [max(rest, key=lambda found: found[0])[1]]
    sizes = Counter()
    for line in chain(*marked):
        sizes[line.scope] += line.own
    longest, longest_other = max(sizes.values(), default=0), max((sum(x.own for x in s) for s in other), default=0)
    kept = {id(x) for x in chain(*(marked if RAISE * longest >= longest_other else []), *(other if longest_other > longest else []))}
    return [x.text for x in lines if id(x) in kept]


def main_text(html: str) -> str:
    """Main text of a page: its blocks joined by an empty line; empty if there is none."""
    reader = LineReader()
    reader.feed(html)
    reader.close()
    reader.end_line()
    return "\n\n".join(main_lines(unmarked(reader.lines)))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``html_col`` replaced by its main text.

    A null or empty page gives an empty text. Rows keep their other columns; repeated rows give repeated
    results and an empty table an empty one. An input column named ``text_col`` is replaced.
    """
    keep = [c for c in pages.columns if c not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py() or "") for page in batch.column(html_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], texts], [*keep, text_col])

    schema = pages.select(*keep, F.lit("").cast("string").alias(text_col)).schema
    return pages.select(*keep, html_col).mapInArrow(run, schema)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = raw_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
