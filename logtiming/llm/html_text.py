"""The main text of web pages, by rules over blocks in two passes.

A page is cut into blocks at block-level tags.  Blocks in menus, headers, footers, sidebars, forms and
hidden elements are left out by tag or role.  The words of a class or id are only a hint, as layouts
use them too ("with-sidebar"): elements named as adverts, notices, comments and the like are left out
unless they are an article, hold the page's first article or main element, hold its title with clear
content, or hold all of its clear content.  Then:

1. Link density, length and the share of stop words decide the clear blocks: text full of links
   is boilerplate unless a marked article holds it, long text with stop words is content.
2. The others (headings, short lines, text in other languages) take the label of the nearest
   decided block.  Between two unlike ones as near, a heading goes with what follows and another line
   with what comes before; inside an article it stays.

Where a page marks an article, blocks outside it are boilerplate.

Defined results: null and empty pages, and pages without content, have an empty text; broken markup
is read as far as it goes (an unclosed script or comment ends with the page); repeated pages each get
their row; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from has have he in is it its not of on or she that the their they this to was we were which will with you "
    "als am auch auf aus bei das dass dem den der des die ein eine einer es für hat ich im ist mit nach nicht noch oder sich sie sind so über und von war wie wird zu zum zur "
    "au aux avec ce ces cette dans de du elle en est et il je la le les leur mais ne nous on ou par pas plus pour qu que qui sa se ses son sont sur un une vous "
    "al como con del el ella entre era esta este fue ha hay las lo los más muy no o para pero por sin sobre su sus también una y ya".split()
)
SHORT = 60
STOP_SHARE = 0.12
LINK_SHARE = 0.5

_RAW = "script|style|noscript|template|iframe|svg|textarea|select|title|object"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br input".split())
_VOID = frozenset("br img input wbr hr meta link area base col embed source track param".split())
_LEFT_OUT = frozenset("nav footer aside form button dialog menu".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs sidebar aside footer "
    "cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup comment comments disqus respond share sharing social related recommended".split()
)
#: Beside these, a name tells of the layout or a setting, not of what the element is.
_SETTINGS = frozenset("no not non with without has have is open opened closed on off enabled disabled".split())
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    text: str
    linked: int
    in_article: bool
    heading: bool
    title: bool = False
    #: The elements around it, by number, that are named as something else than content.
    named: frozenset[int] = frozenset()
    content: bool | None = None


def _left_out(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _LEFT_OUT or (tag == "header" and not in_article):
        return True
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        name, value = name.lower(), next((v for v in values if v), "").lower()
        if name == "role" and value in _ROLES:
            return True
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and "display:none" in value.replace(" ", "")):
            return True
    return False


def _is_named(tag: str, attributes: str) -> bool:
    """Whether a class or id names the element as something else than content."""
    if tag in ("html", "body", "main", "article") or not attributes.strip():
        return False
    values = [next((v for v in values if v), "").lower() for name, *values in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id")]
    words = [set(re.split(r"[^a-z]+", name)) for value in values for name in value.split()]
    return any(not _NAMES.isdisjoint(said) and _SETTINGS.isdisjoint(said) for said in words)


def page_blocks(html: str) -> list[Block]:
    """The blocks that no tag or role leaves out, in page order, with white space made single."""
    blocks: list[Block] = []
    #: Open elements: tag, whether it is left out, whether it is in an article, named elements around.
    opened: list[tuple[str, bool, bool, frozenset[int]]] = []
    cleared: frozenset[int] | None = None
    parts: list[str] = []
    linked, in_link, heading, title = 0, False, False, False

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, linked, bool(opened) and opened[-1][2], heading, title, opened[-1][3] if opened else frozenset()))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        hidden = bool(opened) and opened[-1][1]
        if token["text"]:
            if not hidden:
                text = unescape(token["text"])
                parts.append(text)
                linked += len(text) * in_link
            continue
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag == "a":
            in_link = not token["close"]
        if tag == "br":
            parts.append(" ")
        if tag in _INLINE and (tag in _VOID or token["close"] or not (_left_out(tag, token["attributes"], True) or _is_named(tag, token["attributes"]))):
            if token["close"] and any(name == tag for name, *_ in opened[-3:]):
                while opened.pop()[0] != tag:
                    pass
            continue
        if tag not in _INLINE:
            close_block()
            in_link = False
            heading = not token["close"] and tag in ("h1", "h2", "h3", "h4", "h5", "h6")
            title = heading and tag == "h1"
        if token["close"]:
            if any(name == tag for name, *_ in opened):
                while opened.pop()[0] != tag:
                    pass
        elif tag not in _VOID and not token["attributes"].endswith("/"):
            if opened and opened[-1][0] == "p":
                opened.pop()  # a paragraph ends where another block begins
            hidden, in_article, named = opened[-1][1:] if opened else (False, False, frozenset())
            hidden = hidden or _left_out(tag, token["attributes"], in_article)
            if _is_named(tag, token["attributes"]):
                # Inside a line there is no block to judge.
                hidden, named = hidden or tag in _INLINE, named | {token.start()}
            if tag in ("article", "main") and not hidden and cleared is None:
                cleared = named
            opened.append((tag, hidden, in_article or tag in ("article", "main"), named))
    close_block()
    for block in blocks:
        block.named -= cleared or frozenset()
    return blocks


def _without_named(blocks: list[Block]) -> list[Block]:
    """The judged blocks without those in named elements, unless these hold the page's content."""
    clear = [block for block in blocks if block.content]
    kept = {at for block in blocks if block.title for at in block.named} & {at for block in clear for at in block.named}
    fewest = min((len(block.named - kept) for block in clear), default=0)
    kept |= {at for block in clear if len(block.named - kept) == fewest for at in block.named}
    return [block for block in blocks if block.named <= kept]


def main_text(html: str | None) -> str:
    """The content blocks of a page, one a line."""
    blocks = page_blocks(html or "")
    for block in blocks:
        words = _WORD.findall(block.text.lower())
        if block.linked > LINK_SHARE * len(block.text) and not block.in_article:
            block.content = False
        elif len(block.text) >= SHORT and sum(word in STOP_WORDS for word in words) >= STOP_SHARE * len(words) > 0:
            block.content = True
    blocks = _without_named(blocks)
    if any(block.in_article for block in blocks):
        blocks = [block for block in blocks if block.in_article]
    decided = [at for at, block in enumerate(blocks) if block.content is not None]
    labels = []
    after = 0
    for at, block in enumerate(blocks):
        while after < len(decided) and decided[after] < at:
            after += 1
        following = decided[after] if after < len(decided) else None
        before = decided[after - 1] if after else None
        if block.content is not None:
            labels.append(block.content)
        elif following is None and before is None:
            labels.append(block.in_article)
        elif before is None or (following is not None and following - at < at - before):
            labels.append(blocks[following].content)
        elif following is None or at - before < following - at or blocks[before].content == blocks[following].content:
            labels.append(blocks[before].content)
        else:
            labels.append(blocks[following].content if block.heading else blocks[before].content or block.in_article)
    return "\n".join(block.text for block, content in zip(blocks, labels, strict=True) if content)


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, html): page_id, url, text and n_chars."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.selectExpr("cast(page_id as bigint) page_id", "url", "html")
    return rows.mapInArrow(extracted, "page_id bigint, url string, text string, n_chars bigint")
