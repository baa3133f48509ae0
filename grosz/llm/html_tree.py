"""Web pages as text blocks with the path of the elements around them."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# A comment or other declaration, the content of an element that holds no markup, or a tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Before an element of the key, innermost open elements of these kinds end.
_IMPLIED_END = dict.fromkeys(BLOCKS, ("p",)) | {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "option": ("option",),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_UNWANTED_TAGS = frozenset("nav aside footer form button select menu dialog head".split())
_UNWANTED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies|respond|share|sharing"
    r"|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# Names that tell an element's layout or state, not what it is.
_STATE_NAMES = re.compile(
    r"(?<!\S)(?:(?:no|has|with|without)[_-]\S+|\S+[_-](?:open|opened|closed|enabled|disabled))(?!\S)", re.I
)
_NEVER_UNWANTED = frozenset("html body main article".split())  # themes put names of all kinds of parts on them


class Element(NamedTuple):
    tag: str
    path: str  # generalised, from the root
    unwanted: bool  # it or an element around it is navigation, advertising, comments and the like


class Block(NamedTuple):
    text: str
    inside: tuple[Element, ...]  # the block elements around it, outermost first
    linked: int  # characters of it that are link text


def _named(tag: str, attributes: str) -> tuple[str, str]:
    """The element's step in a path, without digits as they tell pages apart, and all of its names."""
    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)} if attributes else {}
    classes = sorted({re.sub(r"\d+", "#", c) for c in names.get("class", "").split()})
    return ".".join([tag, *classes]), " ".join(names.values())


def blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space turned into single spaces.

    Scripts, styles and comments have no text.  Elements left open end where
    their parent ends, or where HTML implies their end.
    """
    found: list[Block] = []
    if not page:
        return found
    open_tags: list[str] = []
    stack: list[Element] = []
    pieces: list[str] = []
    in_link = linked = 0

    def flush() -> None:
        nonlocal linked
        if pieces:
            if text := " ".join(html.unescape("".join(pieces)).split()):
                found.append(Block(text, tuple(stack), linked))
            pieces.clear()
        linked = 0

    def close(depth: int) -> None:
        del open_tags[depth:], stack[depth:]

    end = 0
    for m in _MARKUP.finditer(page):
        if m.start() > end:
            pieces.append(page[end : m.start()])
            if in_link:
                linked += m.start() - end
        end = m.end()
        if not m[3]:
            continue
        tag, closing = m[3].lower(), m[2]
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        in_link = 0
        if closing:
            if tag in open_tags:
                close(len(open_tags) - 1 - open_tags[::-1].index(tag))
            continue
        depth = len(open_tags)
        while depth and open_tags[depth - 1] in _IMPLIED_END[tag]:
            depth -= 1
        close(depth)
        if tag in _VOID:
            continue
        step, names = _named(tag, m[4])
        above = stack[-1] if stack else Element("", "", False)
        unwanted = above.unwanted or tag in _UNWANTED_TAGS
        if names and not unwanted and tag not in _NEVER_UNWANTED and _UNWANTED_NAMES.search(names):
            unwanted = bool(_UNWANTED_NAMES.search(_STATE_NAMES.sub("", names)))
        if tag == "header" and not any(e.tag in ("article", "main") for e in stack):
            unwanted = True
        open_tags.append(tag)
        stack.append(Element(tag, f"{above.path}/{step}" if above.path else step, unwanted))
    pieces.append(page[end:])
    flush()
    return found
