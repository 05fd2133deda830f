"""Parse a page's visible text into blocks, each linked to its position in the element tree.

Pages are rarely well formed, so unmatched end tags are ignored and omitted optional end tags are
inferred. Parsing takes linear time in the page size, regardless of nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import Self


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


_BLOCK_TAGS = _name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_SKIPPED_TAGS = _name_set(
    "audio button canvas datalist object select svg template video"
)

# Maps a start tag to the elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": _name_set("li"),
    "dt": _name_set("dt dd"),
    "dd": _name_set("dt dd"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Tags and class, id or role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion disqus foot footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply respond search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar trending widget"
)
_CONTENT_TAGS = _name_set("article main")
_CONTENT_WORDS = _name_set("article content entry main post story")

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?i)</{tag}\b[^>]*>?|\Z") for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DESCRIPTIVE_CLASS = re.compile(r"(?<![\w-])(?:category|has|is|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_NUMBER_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with flags derived from its markup or inherited from its ancestors."""

    tag: str
    parent: Self | None
    says_furniture: bool = False
    says_content: bool = False
    is_hidden: bool = False
    is_link: bool = False
    # The innermost block-level element enclosing this element's text, possibly the element itself.
    container: Self | None = None


@dataclass(frozen=True, slots=True)
class Block:
    """Text between two block-level tags, with HTML entities decoded and whitespace collapsed."""

    text: str
    element: Element
    link_share: float


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's non-empty blocks and its elements, with parents before their children."""
    parser, pos = _PageParser(), 0
    while markup := _MARKUP.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            pos = _RAW_TEXT_ENDS[tag].search(html, pos).end()
        else:
            parser.open(tag, attributes)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.blocks, parser.elements


class _PageParser:
    def __init__(self) -> None:
        self._current = Element("", None)
        self._current.container = self._current
        self.elements = [self._current]
        self.blocks: list[Block] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element]] = []

    def add_text(self, raw: str) -> None:
        if raw and not self._current.is_hidden:
            decoded = (
                unescape(_LONG_NUMBER_REFERENCE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append((decoded, self._current))

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            tags_to_close = _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            while (
                open_tag := self._current.container.tag
            ) == "p" or open_tag in tags_to_close:
                self.close(open_tag)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or tag in _SKIPPED_TAGS and attributes.endswith("/"):
            return
        parent = self._current
        element = Element(
            tag,
            parent,
            tag in _BOILERPLATE_TAGS,
            tag in _CONTENT_TAGS,
            parent.is_hidden or tag in _SKIPPED_TAGS,
            parent.is_link,
        )
        element.container = element if is_block else parent.container
        in_article = self._open["article"] > 0
        element.says_furniture &= not (tag == "header" and in_article)
        if attributes:
            _apply_attributes(element, attributes, in_article)
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open[tag]:
            element = self._current
            if (
                element is element.container
                and tag not in _BLOCK_TAGS
                and element.parent.tag != tag
            ):
                return
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return

    def end_block(self) -> None:
        chunks, self._pieces = self._pieces, []
        if text := " ".join("".join(chunk for chunk, _ in chunks).split()):
            chunk_sizes = [
                (size, node) for chunk, node in chunks if (size := len(chunk.strip()))
            ]
            link_chars = sum(size for size, node in chunk_sizes if node.is_link)
            first = chunk_sizes[0][1]
            last = chunk_sizes[-1][1]
            element = first if first is last else first.container
            self.blocks.append(
                Block(text, element, link_chars / sum(size for size, _ in chunk_sizes))
            )


def _apply_attributes(element: Element, attributes: str, in_article: bool) -> None:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    element.is_link |= element.tag == "a" and "href" in values
    element.is_hidden |= (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    )
    if element.tag in ("html", "body"):
        return
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
    }
    element.says_content |= not words.isdisjoint(_CONTENT_WORDS)
    is_site_header = "header" in words and not (
        in_article or words & (_CONTENT_WORDS - {"main"})
    )
    element.says_furniture |= is_site_header or not words.isdisjoint(_BOILERPLATE_WORDS)
