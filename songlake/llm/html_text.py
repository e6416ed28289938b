"""Extract the main text of web pages by rules on their text blocks.

A page is cut into blocks at block-level tags. The first pass decides the
clear cases: blocks in menus, forms, adverts and other furniture, and blocks
made of links, are boilerplate; blocks with the density of function words
that prose has are content, and so are long blocks in any language. Short
blocks, titles and lists are left open, and
the second pass gives them the label of the nearest decided block of the same
region. A page that marks its article or main region has its text there:
blocks outside are boilerplate, and open blocks inside are content.

Script, style and comments never become blocks. Character references are
decoded, white space in a block becomes one space, and the content blocks are
joined by one space. A null or empty page gives an empty text. Tags that are
never closed end with the element around them. Repeated rows give equal
results, extra columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame

#: Function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be by for from has have he in is it its not of on or that the this to was were which with you
    aber als auch auf aus bei das dem den der des die ein eine einen er es für im in ist mit nicht sich sie so und von wie zu zum
    au aux avec ce dans de des du elle en est et il je la le les ne ou par pas pour que qui se sur un une
    al como con de del el en es la las lo los más no o para pero por que se sin su sus un una y
    """.split()
)
#: Elements whose text is never part of the article.
FURNITURE = frozenset("head nav header footer aside button select menu dialog".split())
#: The same by an element's class, id or role. A name is read part by part: blog-sidebar, sidebarWrapper and sidebar_2 all have
#: the part sidebar. Parts of the first kind also stand in names of wrappers around a whole page, such as layout-sidebar.
LAYOUT_PART = re.compile(r"headers?|nav(bar|igation|list|menu|links?)?|side(bars?|nav)?|toolbars?")
OTHER_PART = re.compile(
    r"ad(s|v|sense|slots?|units?|box|block|wrap|vert\w*)?|banners?|breadcrumbs?|comment(s|ers?|list|form|thread|box|section|area)?|disqus|replies|"
    r"consent|cookies?(bar|banner|notice)?|gdpr|modals?|newsletters?|notices?|popups?|promo\w*|sponsor\w*|subscri\w*|complementary|contentinfo|"
    r"footers?|menus?|masthead|related|shar(e|ing)|social|search"
)
PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: After these parts a name tells what else the page has or lacks: with-sidebar, no-comments.
ABOUT_OTHERS = frozenset("with without has have no not non is hide show".split())
#: How surely an element is furniture: not at all; an article element in an element named like it; by a name that wrappers
#: have too, or as a form, which can hold a whole page; by another name; by element.
FREE, DOUBTFUL, LAYOUT, NAMED, SURE = range(5)
REGIONS = frozenset(["article", "main"])
#: Elements that stay open until their end tag; they can hold furniture or the article.
CONTAINERS = FURNITURE | REGIONS | frozenset("body form div section ul ol dl table figure details blockquote p".split())
#: Elements with running text; in an article they can consist of a link.
TEXT_ELEMENTS = frozenset("p blockquote figcaption dd h1 h2 h3 h4 h5 h6".split())
#: Elements within a line; their tags don't end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())

DROPPED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)/?>|<[!?][^>]*>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

LINKS_AT_LEAST = 0.5
STOP_WORDS_AT_LEAST = 0.15
#: Characters from which a block can be told by its function words, and from which it is text in any language.
LONG_BLOCK = 40
LONG_TEXT = 200


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    furniture: int  # FREE to SURE
    region: int  # number of the article or main element around it, 0 outside
    element: str  # the last element that began before it


def named_like(names: str) -> int:
    """How surely an element with these class names, ids and roles is furniture."""
    found = FREE
    for name in names.split():
        for part in PARTS.findall(name):
            part = part.lower()
            if part in ABOUT_OTHERS:
                break
            found = max(found, NAMED * bool(OTHER_PART.fullmatch(part)), LAYOUT * bool(LAYOUT_PART.fullmatch(part)))
    return found


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order."""
    found: list[Block] = []
    texts: list[str] = []
    linked = regions = in_link = 0
    element = ""
    open_elements: list[tuple[str, int, int]] = [("", FREE, 0)]  # name, furniture, region

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            found.append(Block(text, linked, *open_elements[-1][1:], element))
        texts.clear()
        linked = 0

    page = DROPPED.sub("", page)
    at = 0
    for tag in TAG.finditer(page):
        texts.append(page[at : tag.start()])
        linked += in_link * (tag.start() - at)
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "a":
            in_link = int(not tag[1])
        if name in INLINE:
            continue
        close_block()
        element = "" if tag[1] else name
        if tag[1]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth][0] == name:
                    del open_elements[depth:]
                    break
        elif name in CONTAINERS:
            if name == "p" and open_elements[-1][0] == "p":
                open_elements.pop()
            _, furniture, region = open_elements[-1]
            names = " ".join("".join(n) for n in NAMES.findall(tag[3])) if tag[3] else ""
            named = named_like(names) if name != "body" else FREE
            if name in REGIONS and not region:
                regions += 1
                region = regions
            if name in FURNITURE:
                furniture = SURE
            elif name == "form":
                furniture = max(furniture, LAYOUT)
            elif name not in REGIONS:
                furniture = max(furniture, named)
            elif furniture in (LAYOUT, NAMED) and not named:
                furniture = DOUBTFUL if name == "article" else FREE
            open_elements.append((name, furniture, region))
    texts.append(page[at:])
    close_block()
    return found


def prose(block: Block) -> float:
    """Share of function words."""
    words = block.text.lower().split()
    return sum(word.strip(".,;:!?#*$%&\"'()") in STOP_WORDS for word in words) / len(words)


def decided(block: Block, has_region: bool, long_text: int) -> bool | None:
    """Content or not, by the block alone; None if it can't be told."""
    if block.furniture or (has_region and not block.region):
        return False
    if block.linked > LINKS_AT_LEAST * len(block.text):
        return None if block.region and block.element in TEXT_ELEMENTS else False
    long = len(block.text) >= LONG_BLOCK and prose(block) >= STOP_WORDS_AT_LEAST
    return True if long or len(block.text) >= long_text else None


def text_length(found: list[Block]) -> int:
    """Characters that make a block with few links text: fewer where the page's language has other function words."""
    texts = [b for b in found if not b.furniture and len(b.text) >= LONG_BLOCK and b.linked <= LINKS_AT_LEAST * len(b.text)]
    known = sum(len(b.text) for b in texts if prose(b) >= STOP_WORDS_AT_LEAST)
    return LONG_TEXT if 2 * known >= sum(len(b.text) for b in texts) else LONG_BLOCK


def main_text(page: str | None) -> str:
    """The page's content blocks, joined by a space."""
    found = blocks(page or "")
    long_text = text_length(found)
    # A layout element is a wrapper if it has text and the rest of the page none.
    if not any(b.furniture <= DOUBTFUL and decided(b, False, long_text) for b in found):
        inside = [b for b in found if b.furniture == LAYOUT]
        if any(decided(replace(b, furniture=FREE), False, long_text) for b in inside):
            for block in inside:
                block.furniture = FREE
            long_text = text_length(found)
    # Articles in an element named like furniture are teasers or comments if the page has an article elsewhere.
    if any(b.furniture == DOUBTFUL for b in found) and not any(b.region and decided(b, True, long_text) for b in found):
        for block in found:
            if block.furniture == DOUBTFUL:
                block.furniture = FREE
        long_text = text_length(found)
    has_region = any(block.region and not block.furniture for block in found)
    labels = [decided(block, has_region, long_text) for block in found]
    nearest: list[list[int]] = [[] for _ in found]
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        last: dict[int, int] = {}
        for i in order:
            region = found[i].region
            if labels[i] is None and region in last:
                nearest[i].append(last[region])
            elif labels[i] is not None and not found[i].furniture and (labels[i] or not region):
                last[region] = i
    content = []
    for i, block in enumerate(found):
        label = labels[i]
        if label is None:
            # Content wins where both neighbours are equally near, and where a region has nothing decided.
            ranked = sorted(nearest[i], key=lambda j: (abs(i - j), not labels[j]))
            label = labels[ranked[0]] if ranked else True
        if label:
            content.append(block.text)
    return " ".join(content)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    kind = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")
