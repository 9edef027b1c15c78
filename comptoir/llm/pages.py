"""The main text of web pages, by two passes over their text blocks.

The first pass decides the clear blocks: those in menus, notices and other furniture or made of links are out, those
long enough and with the function words of running text are in. The second pass gives every undecided block the label
of its nearest decided neighbour in the same article or page section.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.work import read

#: Elements that end a block of text where they begin and end.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead "
    "tr ul".split())
#: Elements that hold no text for readers of the article.
UNREAD = frozenset(
    "aside audio button canvas datalist dialog embed footer form head iframe input map menu nav noscript object option select "
    "script style svg template textarea title video".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id and role that mark page furniture and reader comments.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo "
    "promotion related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Those of them whose own text may be running text; the others also name layouts around an article.
WORDY = frozenset(
    "ad ads advert adverts advertisement advertising alert comment comments consent cookie cookies copyright disqus modal newsletter popup "
    "promo promotion replies respond sponsor sponsored subscribe".split())
#: Names such as has-sidebar or no-comments tell what stands beside the text.
BESIDE = re.compile(r"(?<![\w-])(?:has|no|with|without)[-_][\w-]*")
#: Frequent function words of English, French, German, Spanish, Italian and Portuguese.
FUNCTION_WORDS = frozenset(
    "a al an and are as at au auf avec be by che con da das de del dem den der des di die do du e ein eine el en es est et for from "
    "für had has have he i il in is ist it la las le les lo los mit nicht no not o of on or os ou para pas por pour que qui se sie "
    "sont sur that the this to um un una und une von was we with y you zu".split())
LONG, DENSE, LINKED = 60, 0.15, 0.5


@dataclass
class Block:
    """One block of text, the section it lies in, and its label: True in, False out, None undecided."""

    text: str
    linked: int
    section: int
    label: bool | None
    marks: tuple[int, ...] = ()
    heading: bool = False


class BlockReader(HTMLParser):
    """Splits a page into blocks, each with the characters that stand in links and whether furniture surrounds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, tuple[int, ...]]] = []  # element, inside furniture, section, marked elements around
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.articles: set[int] = set()
        self.heading = False
        self.linked = self.links = self.sections = self.marked = 0

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            _, furniture, section, marks = self.open[-1] if self.open else ("", False, 0, ())
            self.blocks.append(Block(text, self.linked, section, False if furniture else None, marks, self.heading))
        self.parts, self.linked, self.heading = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self.end_block()
            self.heading = tag in HEADINGS
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd") and self.open and self.open[-1][0] == tag:
                self.open.pop()
        if tag in VOID:
            return
        if tag == "a":
            self.links += 1
        if tag in BLOCKS or tag in UNREAD:
            _, furniture, section, marks = self.open[-1] if self.open else ("", False, 0, ())
            inside_article = section in self.articles
            furniture |= tag in UNREAD or tag == "header" and not inside_article
            if attrs and not furniture and tag not in ("html", "body", "article", "main"):
                named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
                found = FURNITURE.intersection(re.findall(r"[a-z]+", BESIDE.sub(" ", named)))
                furniture = not WORDY.isdisjoint(found)
                if found and not furniture:
                    self.marked += 1
                    marks += (self.marked,)
            if tag == "main":
                marks = ()
            if tag in ("article", "main", "section"):
                self.sections += 1
                section = self.sections
                if tag != "section" or inside_article:
                    self.articles.add(section)
            self.open.append((tag, furniture, section, marks))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS or tag in UNREAD:
            self.end_block()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] in ("script", "style"):
            return
        self.parts.append(data)
        if self.links:
            self.linked += len(data)


def is_running_text(block: Block) -> bool:
    """Whether a block is long, hardly linked and has the function words of running text."""
    if len(block.text) < LONG or block.linked > LINKED * len(block.text):
        return False
    words = block.text.lower().split()
    return sum(map(FUNCTION_WORDS.__contains__, words)) >= DENSE * len(words)


def decide(blocks: list[Block]) -> None:
    """First pass: labels the blocks that are clear by themselves.

    An element named like furniture that holds most of the page's running text is a layout around the article.
    """
    running = [b.label is None and is_running_text(b) for b in blocks]
    inside: Counter[int] = Counter()
    for b, runs in zip(blocks, running):
        for mark in b.marks if runs else ():
            inside[mark] += len(b.text)
    total = sum(len(b.text) for b, runs in zip(blocks, running) if runs)
    for b, runs in zip(blocks, running):
        if b.label is None:
            if b.linked > LINKED * len(b.text) or any(2 * inside[m] <= total for m in b.marks):
                b.label = False
            elif runs:
                b.label = True


def settle(blocks: list[Block], articles: set[int]) -> None:
    """Second pass: an undecided block takes the label of the nearest decided one in its section, the earlier on a tie.

    Blocks that are out count as neighbours too. A heading belongs to what follows it, so it looks ahead first.
    A section without any decided block counts as text if it is an article, or if the page has no article.
    """
    sections: dict[int, list[Block]] = {}
    for b in blocks:
        sections.setdefault(b.section, []).append(b)
    for section, own in sections.items():
        fallback = section in articles or not articles
        before, last = [], None
        for i, b in enumerate(own):
            last = i if b.label is not None else last
            before.append(last)
        after = None
        for i in range(len(own) - 1, -1, -1):
            if own[i].label is not None and before[i] == i:
                after = i
                continue
            near = [j for j in (before[i], after) if j is not None]
            if own[i].heading and after is not None:
                near = [after]
            own[i].label = own[min(near, key=lambda j: abs(j - i))].label if near else fallback


def main_text(html: str | None) -> str:
    """The article of a page: white space collapsed inside a block, blocks joined by a line feed."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    decide(reader.blocks)
    settle(reader.blocks, reader.articles)
    return "\n".join(b.text for b in reader.blocks if b.label)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without the html but with ``text`` and ``n_chars``; columns of those names are replaced.

    A null, blank or textless page gives an empty text. Pages are read one by one, so repeated rows give equal texts.
    """

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    others = [f"`{c}`" for c in pages.columns if c not in (html_col, "text", "n_chars")]
    found = pages.select(*others, text_of(F.coalesce(F.col(html_col).cast("string"), F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract(read(spark, root, "pages").select("page_id", "url", "html"))
