"""Parse HTML into one line per text block using the standard library's event-based parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset("p pre blockquote li dt dd figcaption caption".split())
# Elements that structure article text without starting a separate container.
STRUCTURAL_TAGS = frozenset(
    "ul ol dl table thead tbody tfoot tr figure hgroup details summary".split()
)

_SECTIONS = frozenset(
    "html body main article section div center address fieldset td th".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu aside header footer form dialog".split())
_BLOCKS = PROSE | STRUCTURAL_TAGS | _SECTIONS | _BOILERPLATE_TAGS
_NON_TEXT_TAGS = frozenset(
    """title script style noscript template svg iframe object canvas audio video
       button select textarea""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag closes, innermost first, when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tokens in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager search toolbar
       header masthead topbar banner footer contentinfo copyright
       sidebar aside complementary widget related recommended share sharing social
       cookie cookies consent gdpr notice alert popup modal overlay dialog
       ad ads advert adverts advertisement advertising sponsor sponsored promo
       newsletter subscribe signup login
       comment comments commentlist disqus reply replies""".split()
)
_ARTICLE_WORDS = frozenset("article post entry story".split())
_WRAPPER_WORDS = _ARTICLE_WORDS | frozenset("content main layout form".split())
_COMMENT_WORDS = frozenset("comment comments reply replies related recommended".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME = re.compile(
    r"\S*\b(?:has|with|no|tag|category)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled)\Z"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and its line range. ``path`` hashes the tags and classes from the root."""

    tag: str
    parent: "Element | None" = None
    path: int = 0
    first_line: int = 0
    end_line: int = 0
    article: "Element | None" = None
    in_main: bool = False
    unseen: bool = False
    furniture: bool = False
    named_as_wrapper: bool = False
    has_headline: bool = False

    @property
    def span(self) -> slice:
        """The slice of line indices covered by this element."""
        return slice(self.first_line, self.end_line)

    def holder(self) -> "Element":
        """Return the nearest multi-line container or article, searching up from this element."""
        element = self
        while element.parent and element is not element.article and element._is_inner():
            element = element.parent
        return element

    def _is_inner(self) -> bool:
        return (
            self.end_line - self.first_line <= 1
            or self.tag in PROSE
            or self.tag in STRUCTURAL_TAGS
        )


@dataclass(slots=True)
class TextLine:
    """A text block with its non-link character count and the tag count since the previous block."""

    text: str
    n_plain: int
    n_tags: int
    element: Element
    is_dated: bool


class LineParser(HTMLParser):
    """Collects the ``lines`` and ``elements`` of one page, tolerating malformed nesting."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._current = Element("html")
        self.elements, self.lines = [self._current], []
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_tags = self._n_linked = 0
        self._in_link = self._after_break = self._is_dated = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS or tag == "hr" or (tag == "br" and self._after_break):
            self._end_line()
        self._n_tags += 1
        if tag in _VOID_TAGS:
            if tag == "br":
                self._parts.append(" ")
                self._after_break = True
            return
        attributes = {name: value or "" for name, value in attrs}
        # Ignore heading ids (derived from the heading text) and syntax-highlighting classes.
        if tag in HEADINGS:
            attributes.pop("id", None)
        elif self._current.tag == "pre" and tag not in _BLOCKS:
            attributes.pop("class", None)
        self._is_dated |= tag == "time"
        if tag in _BLOCKS:
            self._in_link = self._in_link and self._current.tag not in PROSE
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._current.tag == implied_end_tag:
                    self._leave()
            self._enter(tag, attributes, _is_hidden(attributes))
        elif (
            tag in _NON_TEXT_TAGS
            or _is_hidden(attributes)
            or _extract_name_tokens(attributes) & _BOILERPLATE_WORDS
        ):
            self._enter(tag, attributes, unseen=True)
        elif self._open[tag]:
            self._enter(tag, attributes, unseen=True)
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if tag in _BLOCKS:
            self._end_line()
        if tag == "a" or tag in _BLOCKS:
            self._in_link = False
        if self._open[tag]:
            while self._leave().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._parts.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._in_link:
                self._n_linked += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` like a comment; some Python versions raise on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._current.parent:
            self._leave()
            self._end_line()
        self._current.end_line = len(self.lines)

    def _end_line(self) -> None:
        if not self._parts:
            return
        element = self._current
        while element.unseen:
            element = element.parent
        if text := " ".join("".join(self._parts).split()):
            non_link_length = max(len(text) - self._n_linked, 0)
            self.lines.append(
                TextLine(text, non_link_length, self._n_tags, element, self._is_dated)
            )
            self._n_tags = 0
        self._parts, self._n_linked = [], 0
        self._after_break = self._is_dated = False

    def _enter(self, tag: str, attributes: dict[str, str], unseen: bool) -> None:
        parent = self._current
        name_tokens = _extract_name_tokens(attributes) | {tag}
        path_hash = hash((parent.path, tag, *attributes.get("class", "").split()[:1]))
        element = Element(
            tag, parent, path_hash, len(self.lines), unseen=unseen or parent.unseen
        )
        element.article = element if tag == "article" else parent.article
        element.in_main = parent.in_main or "main" in name_tokens
        if element.article or element.in_main or name_tokens & _ARTICLE_WORDS:
            name_tokens.discard("header")
        if tag not in ("html", "body", "main"):
            element.furniture = tag == "form" or bool(name_tokens & _BOILERPLATE_WORDS)
            element.named_as_wrapper = (
                bool(name_tokens & _WRAPPER_WORDS) and not name_tokens & _COMMENT_WORDS
            )
        element.has_headline = tag in ("h1", "main")
        self._current = element
        self._open[tag] += 1
        self.elements.append(element)

    def _leave(self) -> Element:
        element, self._current = self._current, self._current.parent
        element.end_line = len(self.lines)
        self._current.has_headline |= element.has_headline
        self._open[element.tag] -= 1
        return element


def _extract_name_tokens(attributes: dict[str, str]) -> set[str]:
    """Return lowercase class, id and role tokens, ignoring modifiers such as ``has-sidebar``."""
    attribute_values = [
        attributes[key] for key in ("class", "id", "role") if key in attributes
    ]
    names = (
        name
        for value in attribute_values
        for name in value.split()
        if not _STATE_NAME.match(name)
    )
    return {token.lower() for name in names for token in _NAME_WORD.findall(name)}


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or ("style" in attributes and bool(_HIDING_STYLE.search(attributes["style"])))
    )
