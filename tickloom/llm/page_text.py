"""The main text of web pages, from parser events and text-to-tag ratios.

The standard library's parser streams a page's events into lines: runs of text
between block tags, each with the number of tags it took. The lines' ratios of
text to tags, in which linked text counts little, are smoothed with a Gaussian;
regions whose smoothed ratio reaches a share of the best one are content. A
region is an article or else the nearest container, so a short paragraph stays
with the longer ones around it; blocks of links are regions of their own.

Elements that by their name, class, id or role hold menus, adverts, forms,
comments and the like are left out. Layout wrappers carry such words as well, so
they do not count on containers around the largest body of text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrow import extended, utf8_rows

#: Elements without article text.
LEFT_OUT = frozenset(
    "aside button datalist dialog embed footer head iframe menu nav noscript object script select style svg template textarea".split()
)
#: Words in a class, id or role that mark such elements.
LEFT_OUT_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies consent disqus footer login menu nav navbar navigation newsletter notice popup promo promotion related replies search share "
    "sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
#: Those that also occur in the names of ordinary sections, such as "related-work" or "share-price",
#: and words of layout that may stand beside them where they do mark an element.
ORDINARY_MARKS = frozenset("banner comment comments complementary consent login menu notice promotion related replies search share sharing social".split())
LAYOUT_WORDS = frozenset(
    "area bar block bottom box btn button buttons col column container content entries entry form header icon icons inner item items left link "
    "links list main module news page panel post posts right row section site text title top wrap wrapper".split()
)
#: Elements whose id often is their own text.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that do not break a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph.
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: Elements that the head of a page can hold; any other one ends it.
HEAD_PARTS = frozenset("base link meta noscript object script style template title".split())
#: Elements that make a region, and those that do so only as blocks of links.
CONTAINERS, LISTS = frozenset("article body div form main section table".split()), frozenset("dl ol ul".split())
#: Marks of readers' comments, which can be longer than the article.
COMMENT_MARKS = frozenset("comment comments disqus replies".split())
#: Width of the smoothing, in lines, and the share of the best ratio that content reaches.
SMOOTHING, CONTENT_SHARE = 2.0, 0.3
#: What a linked character counts, and the links that make a block of links where they hold most of its text.
LINKED, LEAST_LINKS = 0.1, 3
#: What text in a marked container counts against unmarked text if no heading, article or main element speaks for it.
MARKED = 0.1


def marks_of(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """The marks in an element's class, id and role; an ordinary word counts only by itself or among words of layout."""
    found = set()
    for key, value in attrs:
        if value and (key in ("class", "role") or key == "id" and tag not in HEADINGS):
            for name in value.lower().split():
                words = {w for w in re.split(r"[^a-z]+", name) if len(w) > 1}
                marks = words & LEFT_OUT_MARKS
                if marks - ORDINARY_MARKS or words <= LEFT_OUT_MARKS | LAYOUT_WORDS:
                    found |= marks
    return found


class _Tags(list):
    """The tags of open elements, outermost first, and how often each is among them."""

    def __init__(self, tags: tuple[str, ...] = ()) -> None:
        super().__init__(tags)
        self.number = Counter(tags)

    def append(self, tag: str) -> None:
        super().append(tag)
        self.number[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost element of this tag and what is open inside it."""
        while (last := self.pop()) != tag:
            self.number[last] -= 1
        self.number[tag] -= 1


@dataclass(slots=True, eq=False)
class _Element:
    """An open container or list, and what is known of the text directly in it."""

    tag: str
    parent: _Element | None = None
    article: _Element | None = None  #: the outermost article around it
    marked: _Element | None = None  #: the nearest marked container, itself included
    mark: tuple | None = None  #: what a marked container shares with others of its kind
    inside: bool = False  #: in an article or main element
    told: bool = False  #: a heading, article or main element speaks for its text
    base: _Element | None = None  #: the nearest element that is no list, if it is not this one
    plain: int = 0
    linked: int = 0
    links: int = 0

    def region(self) -> tuple[_Element, bool]:
        """The element whose text is kept or dropped together with this one's, and whether it is smoothed apart."""
        own = self.tag == "article" or self.article and self.tag in LISTS  # sources at the end of an article belong to it
        if not own and self.links >= LEAST_LINKS and self.linked > self.plain:
            return self, True
        return (self.article, True) if self.article else (self.base or self, False)


class _Lines(HTMLParser):
    """Collects ``lines``: text, its length with linked text counting little, tags before and in it, and its element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, float, int, _Element]] = []
        self.text: list[str] = []
        self.tags, self.linked, self.in_link = 0, 0, False
        self.left_out = _Tags()  # the element being left out and what is open inside it
        self.open, self.open_tags = [_Element("")], _Tags(("",))
        self.marked: list[_Element] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            element, linked = self.open[-1], min(self.linked, len(text))
            element.plain += len(text) - linked
            element.linked += linked
            self.lines.append((text, len(text) - linked + LINKED * linked, self.tags, element))
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if self.left_out:
            ends_head = self.left_out[0] == "head" and (tag == "body" or self.left_out == ["head"] and tag not in HEAD_PARTS)
            if not (ends_head or self.left_out == ["p"] and tag in PARAGRAPH_ENDS or self.left_out == ["li"] == [tag]):
                follows = tag in ("p", "li") and self.left_out[-1] == tag  # a new paragraph or item ends the one before
                if not follows and tag not in VOID and (tag not in INLINE or tag == self.left_out[0]):
                    self.left_out.append(tag)
                return
            self.left_out = _Tags()
        if tag not in INLINE:
            self.end_line()
        around = self.open[-1]
        marks = marks_of(tag, attrs)
        hidden = any(k == "hidden" for k, _ in attrs)
        if tag not in VOID and tag not in ("html", "body", "main") and (
            tag in LEFT_OUT or hidden or marks and tag not in CONTAINERS or tag == "header" and not around.inside
        ):
            self.end_line()
            self.left_out = _Tags((tag,))
        elif tag in CONTAINERS or tag in LISTS:
            element = _Element(tag, around, around.article, around.marked, None, around.inside or tag in ("article", "main"), around.told)
            if tag == "form" or marks and tag not in ("body", "main"):
                names = dict(attrs).get("class") or ""
                element.mark = (tag, names if marks & set(re.split(r"[^a-z]+", names.lower())) else len(self.marked))
                element.marked, element.told = element, False
                self.marked.append(element)
            if tag == "article":
                element.article = element.article or element
            element.told |= tag == "main" or tag == "article" and not marks & COMMENT_MARKS
            element.base = (around.base or around) if tag in LISTS else None
            self.open.append(element)
            self.open_tags.append(tag)
        elif tag == "h1":
            around.told = True
        elif tag == "a":
            self.in_link = True
            around.links += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        is_open = self.open_tags.number[tag] > 0
        if self.left_out:
            if self.left_out.number[tag]:
                self.left_out.end(tag)
                return
            if not is_open and not (self.left_out[0] == "li" and tag in ("ol", "ul")):
                return
            self.left_out = _Tags()  # the element around it ends
        if tag not in INLINE:
            self.end_line()
        if tag == "a" or is_open:
            self.in_link = False
        if is_open:
            self.open_tags.end(tag)
            del self.open[len(self.open_tags) :]

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.text.append(data)
            if self.in_link:
                self.linked += len(" ".join(data.split()))


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Weighted means of neighbouring values under a Gaussian, edges included."""
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    cut = slice(reach, reach + len(ratios))
    return np.convolve(ratios, kernel)[cut] / np.convolve(np.ones(len(ratios)), kernel)[cut]


def unmarked(parser: _Lines) -> list[tuple[str, float, int, _Element]]:
    """The lines outside of marked containers; the marks around the largest body of text do not count."""
    plain, bodies = 0.0, {}
    for _, length, _, element in parser.lines:
        if element.marked:
            body = bodies.setdefault((element.marked, element.article), [0.0, False])
            body[0] += length
            body[1] |= element.told
        else:
            plain += length
    weights = {key: length * (1 if told else MARKED) for key, (length, told) in bodies.items()}
    wrappers, largest = set(), max(weights, key=weights.__getitem__, default=None)
    if largest and weights[largest] > plain:
        at = largest[0]
        while at:
            wrappers.add(at.mark)
            at = at.parent.marked
    kept = {None}
    for element in parser.marked:  # outer ones come first
        if element.mark in wrappers and element.parent.marked in kept:
            kept.add(element)
    return [line for line in parser.lines if line[3].marked in kept]


def main_text(html: str) -> str:
    """The content lines of a page, joined by spaces; white space within a line becomes one space."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = unmarked(parser)
    if not lines:
        return ""
    regions = [element.region() for _, _, _, element in lines]
    runs: dict[_Element | None, list[int]] = {}
    for place, (region, apart) in enumerate(regions):
        runs.setdefault(region if apart else None, []).append(place)
    best: dict[_Element, float] = {}
    for places in runs.values():
        ratios = smoothed(np.array([lines[place][1] / max(1, lines[place][2]) for place in places]))
        for place, ratio in zip(places, ratios.tolist(), strict=True):
            region = regions[place][0]
            best[region] = max(best.get(region, 0.0), ratio)
    least = CONTENT_SHARE * max(best.values())
    return " ".join(text for (text, *_), (region, _) in zip(lines, regions, strict=True) if best[region] >= least)


def page_texts(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of every page: the ``keep`` columns, ``text`` and ``n_chars``, its code points.

    A null page, and one without content, gives an empty text. Broken markup is
    read as far as it goes. Repeated rows each give a row; an empty table gives
    an empty result.
    """
    rows = pages.select(*keep, F.col(html).alias("__html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.decode()) for page in utf8_rows(batch.column(len(keep)))]
            columns = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *columns], [*keep, "text", "n_chars"])

    return rows.mapInArrow(extract, extended(pages.select(*keep).schema, text="string", n_chars="long"))
