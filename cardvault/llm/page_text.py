"""Extract the main text of web pages by rules over their blocks of text.

A page is read once into blocks: the stretches of text between tags that start
or end a paragraph, a heading, a list item, a table cell and so on. Elements
that never hold an article (menus, footers, forms, scripts, adverts, reader
comments) are known by their tags, roles and class names, and are left out.

Two passes judge the other blocks. The first decides by link density, length
and stop-word density: mostly links is not text, long enough prose is. The
second gives each undecided short block, such as a heading or a one-word
paragraph, the verdict of the nearest decided block. If the page marks its
article or its main part, only that part counts, and the page's own mark keeps
what the rules leave open.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Container, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.llm.columns import add_column

# Characters from which a block is long, and below which it is short.
LONG, SHORT = 200, 70
# From this share of characters inside links, a block is a list of links.
LINK_SHARE = 0.5
# From this share of stop words, a block that is neither long nor short is prose.
STOP_SHARE = 0.1

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was were
    which will with you aber als am an auch auf aus bei das dass dem den der des die durch ein eine einem einen einer es für hat ich im
    in ist mit nach nicht noch oder sich sie sind so über um und von vor war wie wird zu zum zur au aux avec ce cette dans de des du elle
    en est et il ils je la le les leur mais ne nous on ou où par pas plus pour qu que qui sa se ses son sont sur un une vous al como con
    de del el ella en entre era es esta este fue ha hay la las lo los más muy no o para pero por que se si sin sobre su sus también un una
    y ya""".split())

# Elements that break the line, so that text before and after them lies in different blocks.
_BREAKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
_OUTSIDE = frozenset("""aside audio button canvas datalist dialog footer form head iframe map math menu nav noscript object script select
    style svg template textarea title video""".split())
_OUTSIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in class names and ids of such elements.
_OUTSIDE_NAMES = frozenset("""ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    notification notifications pager pagination paywall popup privacy promo promoted promotion recommended related replies respond
    share sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget""".split())
# Of these, names of elements that may hold small articles of their own.
_OTHER_ARTICLES = frozenset("comment comments discussion recommended related replies respond teaser".split())
# Start tags that end an unclosed element of the same kind, unless one of the named elements lies between.
_ENDED_BY = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
_NAMES = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*")
_STOPS = re.compile(r"[^\W\d_]+")

# How closely a block's surroundings are marked as the article.
PAGE, MAIN, ARTICLE = range(3)


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    mark: int
    is_text: bool | None = None


class Element(NamedTuple):
    tag: str
    mark: int
    outside: bool  # its text isn't part of the article
    firmly: bool  # not even that of an article inside


class BlockReader(HTMLParser):
    """Reads a page into its blocks, without those in elements that hold no article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element("", PAGE, False, False)]
        self.parts: list[str] = []
        self.linked = self.links = 0

    @classmethod
    def read(cls, page: str) -> list[Block]:
        reader = cls()
        reader.feed(page)
        reader.close()
        reader.end_block()
        return reader.blocks

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.open[-1].mark))
        self.parts, self.linked = [], 0

    def handle_data(self, data: str) -> None:
        if not self.open[-1].outside:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash at the end of a start tag means nothing in HTML.
        self.handle_starttag(tag, attrs)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BREAKS:
            self.end_block()
            self._end_open("p", _BREAKS - {"p"})
            if tag in _ENDED_BY:
                self._end_open(tag, _ENDED_BY[tag])
        elif tag == "br":
            self.parts.append(" ")
        if tag not in _VOID:
            self.open.append(self._element(tag, dict(attrs)))
            self.links += tag == "a"

    def _element(self, tag: str, told: dict[str, str | None]) -> Element:
        _, mark, outside, firmly = self.open[-1]
        role = told.get("role")
        names = {name.lower() for name in _NAMES.findall(f"{told.get('class') or ''} {told.get('id') or ''}")} if told else set()
        if tag in ("html", "body"):
            return Element(tag, mark, outside, firmly)
        firmly = firmly or tag in _OUTSIDE or not names.isdisjoint(_OTHER_ARTICLES)
        if tag in ("article", "main") or role in ("article", "main"):
            # A wrapper may merely be named like an advert.
            return Element(tag, max(mark, ARTICLE if "article" in (tag, role) else MAIN), firmly, firmly)
        # An article's own header holds its title.
        outside = (outside or firmly or tag == "header" and mark < ARTICLE or "hidden" in told or role in _OUTSIDE_ROLES
                   or not names.isdisjoint(_OUTSIDE_NAMES))
        return Element(tag, mark, outside, firmly)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BREAKS:
            self.end_block()
        self._end_open(tag, ())

    def _end_open(self, tag: str, within: Container[str]) -> None:
        """End the innermost open element of a kind with everything in it, unless one of ``within`` lies between."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self.links -= sum(element.tag == "a" for element in self.open[at:])
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return


def judge_blocks(blocks: list[Block]) -> None:
    """Decide for every block whether it is text of the article."""
    for block in blocks:
        size = len(block.text)
        if block.linked >= LINK_SHARE * size:
            block.is_text = False
        elif size >= LONG and block.mark:
            block.is_text = True
        elif size >= SHORT:
            words = _STOPS.findall(block.text.lower())
            if sum(word in STOP_WORDS for word in words) >= STOP_SHARE * max(1, len(words)):
                block.is_text = True
            elif size >= LONG:
                block.is_text = False
    decided = [i for i, block in enumerate(blocks) if block.is_text is not None]
    verdicts = {i: blocks[i].is_text for i in decided}
    for i, block in enumerate(blocks):
        if block.is_text is None:
            after = bisect(decided, i)
            near = decided[max(0, after - 1):after + 1]
            closest = min((abs(i - at) for at in near), default=0)
            # Between text and something else at the same distance, text wins; so it does if nothing is decided.
            block.is_text = not near or any(verdicts[at] for at in near if abs(i - at) == closest)


def main_text(page: str | None) -> str:
    """The blocks of a page's article, one a line."""
    blocks = BlockReader.read(page or "")
    # Of the page's own marks the closest that holds any text counts.
    closest = max((block.mark for block in blocks), default=PAGE)
    blocks = [block for block in blocks if block.mark == closest]
    judge_blocks(blocks)
    return "\n".join(block.text for block in blocks if block.is_text)


def extract_main_text(pages: DataFrame, *, html: str = "html", into: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Every page with the text of its article in the string column ``into``.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by line breaks in page order. Whole pages are
    read, however long and however broken their markup. Null and empty pages,
    and pages without an article, have an empty text; repeated rows are read
    each. A column called ``into`` is replaced.
    """
    def make():
        return lambda piece: pa.array([main_text(page) for page in piece.column(html).to_pylist()], pa.string())

    return add_column(pages, html, into, "string", make, keep)


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Every page's address, main text and its number of characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, keep=["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))
