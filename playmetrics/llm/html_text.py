"""Extracts the main text of web pages by two passes of block rules.

Blocks that the markup sets apart, such as menus and adverts, are left out.  The
first pass decides the others by their share of link text, their length and
their share of stop words.  Short and middling blocks stay open; the second pass
gives them the label of the nearest decided block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block with a greater share of link text is no article text.
MOST_LINKS = 0.4

# Characters of a short and of a long block, and shares of stop words.
SHORT, LONG = 70, 200
SOME_STOP_WORDS, MANY_STOP_WORDS = 0.15, 0.2

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to
    was we were which who will with you au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais
    ne nous par pas plus pour que qui sa se ses son sont sur un une vous aber als am auch auf aus bei bin bis das dass dem den der
    die ein eine einem einen einer er es für hat ich ihr im ist mit nach nicht noch nur oder sich sie sind so über um und von vor
    war wie wir zu zum zur al como con del el ella ellos era esta este fue ha hay las lo los más muy no nos o para pero por sin
    sobre su sus también una y ya""".split()
)

#: Elements that hold no text of a page, whatever is in them.
_SILENT = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object"

#: Elements that begin and end a block.
_BLOCKS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4
    h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)

#: Elements whose end matters: they may hold an article or set a part of the page apart.
_CONTAINERS = frozenset("article main aside nav footer header form fieldset dialog menu div section ul ol dl table figure details".split())
_ARTICLES = frozenset(["article", "main"])
_APART = frozenset("aside nav footer form fieldset dialog menu".split())

#: Words in a class, id or role that set an element apart from the article.
_APART_WORDS = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|share|sharing|sidebar|signup|social|sponsor(?:ed)?"
    r"|subscribe|toolbar|widget)(?![a-z])"
)

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<({_SILENT})\b(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
    |<(/?)([a-z][a-z0-9:-]*)((?>(?:[^>"']|"[^"]*"|'[^']*')*)>|[^>]*(?:>|\Z))
    |<[!?][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """Text between block elements, and where it stands."""

    in_article: bool
    apart: bool
    heading: bool
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def blocks(html: str) -> list[Block]:
    """The page's blocks that have text, in order.

    White space is one space within a block; character references are decoded.
    Elements that are never closed, or closed twice, do no harm.
    """
    found, opened, at, in_link = [Block(False, False, False)], [], 0, False

    def add(raw: str) -> None:
        if raw:
            text = unescape(raw)
            found[-1].parts.append(text)
            found[-1].link_chars += in_link * len(text.strip())

    for markup in _MARKUP.finditer(html):
        add(html[at : markup.start()])
        at = markup.end()
        closing, name, rest = markup[2], (markup[3] or "").lower(), markup[4]
        if name == "a":
            in_link = not closing
        elif name == "br":
            add(" ")
        if name in _CONTAINERS:
            if not closing:
                inside = any(article for _, article, _ in opened)
                named = " ".join(_NAMED.findall(rest)).lower()
                apart = name in _APART or (name == "header" and not inside) or bool(_APART_WORDS.search(named))
                opened.append((name, name in _ARTICLES, apart))
            elif name in (known := [tag for tag, _, _ in opened]):
                del opened[len(known) - 1 - known[::-1].index(name) :]
        if name in _BLOCKS:
            heading = not closing and re.fullmatch("h[1-6]", name) is not None
            found.append(Block(any(a for _, a, _ in opened), any(x for _, _, x in opened), heading))
            in_link = False
    add(html[at:])
    for block in found:
        block.text = " ".join("".join(block.parts).split())
    return [block for block in found if block.text]


def first_label(block: Block) -> bool | None:
    """Whether a block is article text by its links, length and stop words, or None if they can't tell.

    Long blocks with few stop words are lists and notices.  Inside a marked
    article they may also be code or a language of other stop words, and
    stay open.
    """
    if block.link_chars > MOST_LINKS * len(block.text):
        return False
    if block.heading or len(block.text) < SHORT:
        return None
    words = _WORD.findall(block.text.lower())
    stop_words = sum(word in STOP_WORDS for word in words) / max(len(words), 1)
    long = len(block.text) >= LONG
    if stop_words >= (SOME_STOP_WORDS if long else MANY_STOP_WORDS):
        return True
    return False if long and not block.in_article else None


def _inherit(flow: list[Block], labels: list[bool | None], otherwise: bool) -> list[bool]:
    """Gives open blocks the label of the nearest decided one.

    Of two equally near ones a heading follows the next; other blocks are
    article text if either is.  With none decided at all it is ``otherwise``.
    """
    decided = [i for i, label in enumerate(labels) if label is not None]
    if not decided:
        return [otherwise] * len(flow)
    full, after = [], 0
    for i, (block, label) in enumerate(zip(flow, labels)):
        while after < len(decided) - 1 and decided[after] < i:
            after += 1
        later, earlier = decided[after], decided[max(after - 1, 0)]
        to_later, to_earlier = abs(later - i), abs(i - earlier)
        if label is None and to_later == to_earlier:
            label = labels[later] or (labels[earlier] and not block.heading)
        elif label is None:
            label = labels[later if to_later < to_earlier else earlier]
        full.append(bool(label))
    return full


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if the page has none.

    What the markup sets apart is left out first, and so is all that stands
    outside of a marked article.  The block rules decide on the rest.
    """
    page = blocks(html or "")
    flow = [block for block in page if not block.apart]
    has_article = any(block.in_article for block in flow)
    flow = [block for block in flow if block.in_article or not has_article]
    kept = _inherit(flow, [first_label(block) for block in flow], has_article or len(flow) == len(page))
    return "\n".join(block.text for block, keep in zip(flow, kept) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars for every page; a null page has an empty text."""
    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
