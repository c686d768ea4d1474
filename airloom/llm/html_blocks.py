"""Linear-time parsing of HTML into blocks of visible text, tolerant of malformed markup."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# Page regions, inferred from a block's enclosing markup. FURNITURE denotes boilerplate.
PLAIN, MAIN, ARTICLE, FURNITURE = range(4)

# Elements that start a new block, void elements, and elements with an optional end tag.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre "
    "section select summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("br hr".split())
SELF_ENDING_TAGS = frozenset("dd dt li p td th tr".split())

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)
        .*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_STATE_CLASS = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Block(NamedTuple):
    """A block of visible ``text``. ``slot`` is a hash of its enclosing elements and classes."""

    text: str
    slot: int
    region: int
    is_link: bool


class _Element(NamedTuple):
    name: str
    slot: int
    region: int
    heading_region: int


def parse_blocks(page_html: str) -> list[Block]:
    """Return a page's blocks in order, with HTML entities decoded and whitespace collapsed."""
    blocks: list[Block] = []
    stack = [_Element("", 0, PLAIN, PLAIN)]
    open_counts = Counter()
    text_parts: list[str] = []
    link_parts: list[str] = []

    def flush_block() -> None:
        if text := " ".join("".join(text_parts).split()):
            is_link = bool(link_parts) and 2 * len(
                " ".join("".join(link_parts).split())
            ) > len(text)
            blocks.append(Block(text, stack[-1].slot, stack[-1].region, is_link))
        text_parts.clear()
        link_parts.clear()

    def close_element(name: str) -> None:
        remaining = open_counts[name] - 1
        while open_counts[name] > remaining >= 0:
            open_counts[stack.pop().name] -= 1

    position, in_link = 0, False
    for tag in _MARKUP.finditer(page_html):
        if tag.start() > position:
            text_parts.append(html.unescape(page_html[position : tag.start()]))
            if in_link:
                link_parts.append(text_parts[-1])
        position = tag.end()
        is_end_tag, name, attributes = tag.group("end", "name", "attributes")
        name = (name or "").lower()
        if name in BLOCK_TAGS:
            flush_block()
            if is_end_tag or (name in SELF_ENDING_TAGS and stack[-1].name == name):
                close_element(name)
            elif stack[-1].name == "p" and name not in ("br", "button", "select"):
                close_element("p")
            if not is_end_tag and name not in VOID_TAGS:
                stack.append(_open_element(stack[-1], name, attributes))
                open_counts[name] += 1
        elif name == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
    text_parts.append(html.unescape(page_html[position:]))
    flush_block()
    return blocks


def _open_element(parent: _Element, name: str, raw_attrs: str) -> _Element:
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(raw_attrs)
    }
    identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    words = [
        word.lower() for word in _NAME_PART.findall(_STATE_CLASS.sub("", identifiers))
    ]
    slot = zlib.crc32(" ".join([name, *words]).encode(), parent.slot)
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    markers = (
        set() if name in ("body", "main") else BOILERPLATE_WORDS.intersection(words)
    )
    markers |= BOILERPLATE_TAGS & {name}
    if markers == {"header"} and parent.region in (MAIN, ARTICLE):
        # An article's header is boilerplate, but its headline is still article content.
        return _Element(name, slot, FURNITURE, parent.region)
    if markers or is_hidden:
        return _Element(name, slot, FURNITURE, FURNITURE)
    region = (
        ARTICLE
        if name == "article"
        else MAIN if "main" in (name, attrs.get("role")) else PLAIN
    )
    if region == MAIN and parent.region == FURNITURE:
        # Some pages are wrapped entirely in a form, or in a layout named after its sidebar.
        return _Element(name, slot, MAIN, MAIN)
    inherited_region = parent.heading_region if name in ("h1", "h2") else parent.region
    return _Element(
        name, slot, max(inherited_region, region), max(parent.heading_region, region)
    )
