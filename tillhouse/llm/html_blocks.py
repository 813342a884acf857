"""Parse a web page into blocks of visible text, each with its position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by layout behaviour.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre summary td th".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset("""
    address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html legend
    main menu nav ol section table tbody tfoot thead tr ul
""".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset("""
    audio button canvas datalist iframe noframes noscript object script select style svg template textarea title video
""".split())
# The open elements that each start tag implicitly closes. Any block-level tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, ARIA roles, and class or id keywords that identify the boilerplate around an article.
LANDMARK_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget
""".split())
# A class that starts with one of these describes the article itself, as in "has-comments" or "tag-social".
_MODIFIER_WORDS = frozenset("category has no tag with".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Very long character references can exceed Python's integer parsing limit, and aren't valid code points anyway.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """A block-level element. ``parent`` is an index into the page's element list, where the root is at index 0."""

    tag: str
    parent: int
    is_furniture: bool


@dataclass(slots=True)
class Block:
    text: str
    element: int
    link_share: float


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements (parents first) and text blocks (in document order). Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(
        _OVERSIZED_CHAR_REF.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


@dataclass(slots=True)
class _OpenTag:
    tag: str
    element: int
    hidden: bool
    linked: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", 0, False)]
        self.blocks = []
        self._stack = [_OpenTag("", 0, False, False)]
        self._open = Counter()
        self._pieces, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS and not self._stack[-1].hidden:
            while (
                current_tag := self.elements[self._stack[-1].element].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(current_tag)
        top = self._stack[-1]
        element_index = top.element
        parent = self.elements[top.element]
        is_hidden = top.hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        is_boilerplate = _is_boilerplate(tag, attributes)
        # On an inline element inside a paragraph, a class such as "comment" is styling rather than boilerplate.
        is_block = not is_hidden and (
            tag in _BLOCK_TAGS or is_boilerplate and parent.tag not in PARAGRAPH_TAGS
        )
        if is_block:
            self.end_block()
        elif tag == "br":
            self._break_line(parent.tag)
        if tag in _VOID_TAGS:
            return
        if is_block:
            element_index = len(self.elements)
            effective_tag = (
                attributes["role"]
                if attributes.get("role") in ("article", "main")
                else tag
            )
            self.elements.append(Element(effective_tag, top.element, is_boilerplate))
        self._stack.append(
            _OpenTag(
                tag,
                element_index,
                is_hidden,
                top.linked or tag == "a" and "href" in attributes,
            )
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            if self._stack[-1].element != self._stack[-2].element:
                self.end_block()
            self._open[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._pieces.append(data)
            if self._stack[-1].linked:
                self._linked += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. Some versions of ``HTMLParser`` fail on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._stack[-1].element, min(self._linked / len(text), 1.0))
            )
        self._pieces, self._linked = [], 0

    def _break_line(self, parent_tag: str) -> None:
        """Treat ``<br>`` as whitespace inside a paragraph, and as a block boundary in text with no paragraph markup."""
        if parent_tag in PARAGRAPH_TAGS:
            self.handle_data(" ")
        elif not self._stack[-1].hidden:
            self.end_block()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and _HIDDEN_STYLE.search(attributes["style"]) is not None
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if (
        tag in LANDMARK_TAGS
        or tag == "form"
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    if tag in ("html", "body"):
        return False
    # Ignore heading ids, which are often generated from the heading text.
    names = attributes.get("class", "").split() + (
        [] if tag in _HEADING_TAGS else attributes.get("id", "").split()
    )
    for name in names:
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if not _BOILERPLATE_WORDS.isdisjoint(words) and words[0] not in _MODIFIER_WORDS:
            return True
    return False
