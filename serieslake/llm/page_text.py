"""Main text of web pages: blocks classified by their words, then by their neighbours.

The markup is cut into blocks of running text.  Containers that never hold the
article (menus, footers, forms, scripts, adverts, reader comments) are left out
by tag or by class name.  The first pass judges each other block by its length,
its share of link text and its share of stop words.  Short and doubtful blocks
stay open; the second pass gives them the label of the nearest decided block.
Blocks inside an article or main element count as text unless they are mostly links.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.stages import read_table

# A script or style element is one token up to its own end tag, because nothing inside it is markup.
_RAW = "|".join(rf"(?ai:<{name}(?=[\s/>])[^>]*(?<!/)>[^<]*+(?:<(?!/{name}[\s/>])[^<]*+)*+)" for name in ("script", "style"))
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|{_RAW}|<[/!?]?[A-Za-z?][^>]*(?:>|\Z)|[^<]+|<", re.S)
_TAG = re.compile(r"<(/?)([A-Za-z][A-Za-z0-9:-]*)")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_PARTS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
_HTML_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"[^\W\d_]+")

# Elements that break running text into blocks.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table"
    " tbody td tfoot th thead title tr ul".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never part of the article.
OUTSIDE_TAGS = frozenset(
    "aside button footer form head header iframe menu nav noscript object option script select style svg template"
    " textarea".split()
)
# Words in a class, id or role that mark a container as not part of the article.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo related"
    " reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# First words of names that tell what a container has inside or beside it, as in "with-sidebar", not what it is.
LAYOUT_NAMES = frozenset("has have hide hides no show shows with without".split())
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their"
    " they this to was we were which with you"
    " aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer es für hat ich im ist mit"
    " nach nicht noch oder sich sie sind so um und von war wie wir zu zum zur über"
    " au aux avec ce ces cette dans de du elle en est et il ils je la le les leur lui mais ne nous on ou par pas plus"
    " pour qu que qui sa se ses son sont sur un une vous à été"
    " al como con del el ella ellos era esta este ha las lo los más no o para pero por se si sin su sus una uno y ya".split()
)

SHORT_CHARS = 70
MOST_LINKS = 0.5
STOP_SHARE_TEXT, STOP_SHARE_DOUBT = 0.3, 0.15


class Block(NamedTuple):
    text: str
    link_chars: int
    in_article: bool


def _outside(tag: str, markup: str) -> bool:
    if tag in OUTSIDE_TAGS:
        return True
    if tag in ("html", "body", "article", "main") or "=" not in markup:
        return False
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(markup)).split()
    parts = ([part.lower() for part in _NAME_PARTS.findall(name)] for name in names)
    return any(not OUTSIDE_NAMES.isdisjoint(own) and own[0] not in LAYOUT_NAMES for own in parts)


def page_blocks(page: str) -> list[Block]:
    """Blocks of running text in page order, without containers that never hold the article."""
    blocks: list[Block] = []
    words: list[str] = []
    link_chars = 0
    open_tags: list[tuple[str, bool]] = []  # with whether the element is outside of the article
    outside = links = articles = 0

    def close_block() -> None:
        nonlocal link_chars
        text = _HTML_SPACE.sub(" ", html.unescape("".join(words))).strip()
        if text:
            blocks.append(Block(text, link_chars, articles > 0))
        words.clear()
        link_chars = 0

    def pop_until(tags: tuple[str, ...], stop: tuple[str, ...] = ()) -> None:
        nonlocal outside, links, articles
        for at in range(len(open_tags) - 1, -1, -1):
            if open_tags[at][0] in tags:
                for name, hidden in open_tags[at:]:
                    outside -= hidden
                    links -= name == "a"
                    articles -= name in ("article", "main")
                del open_tags[at:]
                return
            if open_tags[at][0] in stop:
                return

    for token in _TOKEN.findall(page):
        tag = _TAG.match(token)
        if not tag:
            if token.startswith(("<!", "<?")) and len(token) > 2 or outside:
                continue
            words.append(token)
            link_chars += len(token) * (links > 0)
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in BLOCK_TAGS:
            close_block()
        elif name == "br":
            words.append(" ")
        if closing:
            pop_until((name,))
        elif name not in VOID_TAGS and not token.endswith("/>"):
            if name in BLOCK_TAGS:
                pop_until(("p",), ("table", "td", "div", "article", "section", "li"))
            if name == "li":
                pop_until(("li",), ("ul", "ol", "menu"))
            hidden = _outside(name, token)
            open_tags.append((name, hidden))
            outside += hidden
            links += name == "a"
            articles += name in ("article", "main")
    close_block()
    return blocks


def first_pass(block: Block) -> bool | None:
    """True for text, False for anything else, None if the block alone doesn't tell."""
    if block.link_chars > MOST_LINKS * len(block.text):
        return None if block.in_article else False
    if block.in_article:
        return True
    if len(block.text) < SHORT_CHARS:
        return None
    words = _WORD.findall(block.text.lower())
    share = sum(word in STOP_WORDS for word in words) / max(1, len(words))
    return True if share >= STOP_SHARE_TEXT else None if share >= STOP_SHARE_DOUBT else False


def second_pass(labels: list[bool | None]) -> list[bool]:
    """Give open blocks the label of the nearest decided one, text if both sides are as near; text if none is decided."""
    near: list[tuple[int, bool]] = []
    last: tuple[int, bool] | None = None
    for place, label in enumerate(labels):
        last = (place, label) if label is not None else last
        near.append((place - last[0], last[1]) if last else (len(labels), True))
    last = None
    for place in range(len(labels) - 1, -1, -1):
        last = (place, bool(labels[place])) if labels[place] is not None else last
        if last and (last[0] - place, not last[1]) < (near[place][0], not near[place][1]):
            near[place] = (last[0] - place, last[1])
    return [label for _, label in near]


def main_text(page: str | None) -> str:
    """The article of one page: its text blocks in page order, one per line."""
    blocks = page_blocks(page or "")
    kept = second_pass([first_pass(block) for block in blocks])
    return "\n".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def page_text(markup: Column) -> Column:
    """Main text of a column of HTML pages; NULL, empty and text-free pages give an empty text."""

    @F.pandas_udf("string")
    def extract(pages):
        return pages.map(main_text)

    return extract(markup.cast("string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
