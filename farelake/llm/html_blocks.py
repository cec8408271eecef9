"""Parse an HTML page into blocks of visible text, annotated with metadata from the markup."""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags grouped by layout behaviour. Text blocks belong to their enclosing container.
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary table tbody td"
    " tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS
BREAK_TAGS = frozenset(("br", "hr"))
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, ARIA roles, and class or id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer"
    " menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share sidebar"
    " signup social sponsor sponsored subscribe widget".split()
)
HEADER_WORDS = frozenset(("header", "masthead", "topbar"))

# Prefixes of class names that describe the page or its topic, as in "has-sidebar" or "tag-cookies".
MODIFIER_WORDS = frozenset(("category", "has", "no", "tag", "with"))

# Class or id keywords that identify part of the article, as in "entry-header".
ARTICLE_WORDS = frozenset(("article", "content", "entry", "post", "story"))

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
       | (iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
       | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
       | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the context inherited from its ancestors.

    `slot` identifies the nearest container, or block element with a class. Siblings with the same tag and class share
    a slot, and slot 0 is the body. `article` is the nearest element marked up as the page's main content. `mark` is
    the reason the element is classified as boilerplate: "sure", "header", or "named" (tentative, since the element
    may turn out to wrap the article).
    """

    tag: str
    parent: Element | None = None
    slot: int = 0
    article: Element | None = None
    mark: str = ""
    in_link: bool = False
    muted: bool = False
    furniture: bool = False


class Block(NamedTuple):
    """Decoded, whitespace-normalised text with its link density and enclosing block element."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return blocks in document order. Accepts any input: unmatched end tags are ignored and missing ones inferred."""
    parser = _ParserState()
    parts = _MARKUP.split(html)
    parser.add_text(parts[0])
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag and tag[0] == "/":
            parser.close(tag[1:].lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


def pack_blocks(blocks: list[Block]) -> bytes:
    """Serialise blocks to compressed JSON, including each element's `tag`, `slot`, `article` and `furniture`."""
    articles = {None: 0}
    rows = [
        (
            text,
            link_share,
            element.tag,
            element.slot,
            articles.setdefault(element.article, len(articles)),
            element.furniture,
        )
        for text, link_share, element in blocks
    ]
    payload = [[article.slot for article in articles if article], *zip(*rows)]
    return zlib.compress(
        json.dumps(payload, ensure_ascii=False, separators=(",", ":")).encode()
    )


def unpack_blocks(packed: bytes) -> list[Block]:
    article_slots, *columns = json.loads(zlib.decompress(packed))
    articles = [None, *(Element("article", slot=slot) for slot in article_slots)]
    return [
        Block(
            text,
            link_share,
            Element(
                tag,
                slot=slot,
                article=articles[article_index],
                furniture=is_boilerplate,
            ),
        )
        for text, link_share, tag, slot, article_index, is_boilerplate in zip(*columns)
    ]


class _ParserState:
    """Tracks the stack of open block elements, the innermost open element and the current block's text buffer."""

    def __init__(self) -> None:
        self._current = Element("body")
        self._open_blocks = [self._current]
        self._open_tags = Counter()
        self._elements = []
        self._slots = {}
        self._blocks = []
        self._pieces, self._linked = [], 0

    def add_text(self, text: str) -> None:
        if not self._current.muted:
            self._pieces.append(unescape(text))
            self._linked += (
                len(self._pieces[-1].strip()) if self._current.in_link else 0
            )

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block or tag in BREAK_TAGS:
            self._end_block()
        if (
            tag in BREAK_TAGS
            or tag in IGNORED_TAGS
            or (not is_block and tag != "a" and attributes.endswith("/"))
        ):
            return
        while is_block and (
            (top_tag := self._open_blocks[-1].tag) == "p"
            or top_tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self.close(top_tag)
        parent, (css_class, mark, is_article) = self._current, _classify_element(
            tag, attributes if tag != "a" else ""
        )
        skip_text = parent.muted or (bool(mark) and not is_block)
        element = Element(
            tag,
            parent,
            parent.slot,
            parent.article,
            mark,
            parent.in_link or tag == "a",
            skip_text,
        )
        if tag in CONTAINER_TAGS or (is_block and css_class):
            element.slot = self._slots.setdefault(
                (parent, tag, css_class) if css_class else element, len(self._slots) + 1
            )
        if is_article:
            element.article = element
        if tag in ("main", "h1"):
            self._excuse_wrappers()
        if is_block:
            self._open_blocks.append(element)
        self._open_tags[tag if is_block else (tag, self._open_blocks[-1])] += 1
        self._elements.append(element)
        self._current = element

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag. Inline elements are matched only within the current block."""
        if tag in BLOCK_TAGS:
            self._end_block()
        done = not self._open_tags[
            tag if tag in BLOCK_TAGS else (tag, self._open_blocks[-1])
        ]
        while not done:
            closed, self._current = self._current, self._current.parent
            key = (
                self._open_blocks.pop().tag
                if closed.tag in BLOCK_TAGS
                else (closed.tag, self._open_blocks[-1])
            )
            self._open_tags[key] -= 1
            done = closed.tag == tag

    def finish(self) -> list[Block]:
        self._end_block()
        for element in self._elements:
            element.furniture = bool(element.mark) or element.parent.furniture
        return self._blocks

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append(
                    Block(text, min(self._linked / len(text), 1), self._open_blocks[-1])
                )
            self._pieces, self._linked = [], 0

    def _excuse_wrappers(self) -> None:
        """Clear boilerplate marks on ancestors of the main content or title: "named", or "header" within an article."""
        for element in reversed(self._open_blocks):
            if element.mark == "named" or (
                element.mark == "header" and element.article
            ):
                element.mark = ""
            if element.tag in ("main", "h1"):
                break


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return a start tag's class attribute, its boilerplate mark, and whether it is marked up as main content."""
    attrs = {
        key: "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE.findall(attributes.lower())
    }
    split_names = (
        re.findall("[a-z0-9]+", name)
        for key in ("class", "id")
        for name in attrs.get(key, "").split()
    )
    words = {
        word
        for parts in split_names
        if not MODIFIER_WORDS.intersection(parts[:1])
        for word in parts
    }
    role = attrs.get("role")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if is_hidden or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        mark = "sure"
    elif tag == "form" or (words & BOILERPLATE_WORDS and tag != "main"):
        mark = "named"
    else:
        mark = (
            "header"
            if (tag == "header" or words & HEADER_WORDS) and not words & ARTICLE_WORDS
            else ""
        )
    is_article = (
        bool({tag, role} & {"article", "main"})
        or attrs.get("itemprop") == "articlebody"
    )
    return attrs.get("class", ""), mark, is_article
