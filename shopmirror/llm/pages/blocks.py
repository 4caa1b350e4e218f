"""Parse possibly malformed HTML into text blocks and their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by role.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TEXT_STRUCTURE_TAGS = _HEADINGS | set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption details summary hgroup "
    "table caption thead tbody tfoot tr td th".split()
)
_LAYOUT_TAGS = set(
    "div section article main header footer nav aside form menu dialog center".split()
)
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "menu", "dialog"}
_IGNORED_TAGS = set(
    "script style title noscript template svg canvas iframe object video audio "
    "select textarea button label".split()
)
_LANDMARK_TAGS = frozenset({"h1", "article", "main"})
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising alert author banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "discussion foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply search share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADER_WORDS = {"header", "head"}
_ARTICLE_WORDS = {"article", "post", "entry", "story"}
_MAIN_WORDS = _ARTICLE_WORDS | {"main", "content"}

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate numeric character references: eight digits already exceed the Unicode range, and Python
# rejects integer strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds the words in its class, id and role.

    ``characters`` is the visible text length of its subtree, and ``landmarks`` holds the landmark
    tags in that subtree. Both include the element itself.
    """

    parent: "Element | None"
    tag: str
    names: frozenset[str] = frozenset()
    characters: int = 0
    landmarks: frozenset[str] = frozenset()

    @property
    def label(self) -> tuple:
        """The grouping key shared by elements on the same tag path."""
        return self.tag, self.names if self.is_layout else None, "h1" in self.landmarks

    @property
    def is_layout(self) -> bool:
        """Whether the element defines page layout rather than text structure."""
        return (
            self.tag not in _TEXT_STRUCTURE_TAGS
            or self.tag == "td"
            and bool(self.landmarks)
        )

    def is_furniture(self, root: "Element", in_main: bool) -> bool:
        """Return whether the element's tag or names mark it as boilerplate.

        A form tag or a name like 'has-sidebar' is ignored if the element wraps the article.
        """
        if self.tag in _BOILERPLATE_TAGS:
            return True
        has_most_text = 2 * self.characters > root.characters
        has_article = "h1" in self.landmarks and (
            has_most_text or "article" in self.landmarks
        )
        wraps_article = "main" in self.landmarks or has_article
        if self.tag == "form" or self.names & _BOILERPLATE_WORDS:
            return not wraps_article
        is_header = (
            self.tag == "header" or self.is_layout and bool(self.names & _HEADER_WORDS)
        )
        is_article_header = (
            in_main or self.names & _ARTICLE_WORDS or self.landmarks - {"h1"}
        )
        return is_header and not is_article_header

    @property
    def seems_main(self) -> bool:
        """Whether the element's tag or names suggest the article or a main-content container."""
        return self.tag in _MAIN_WORDS or not self.names.isdisjoint(_MAIN_WORDS)


@dataclass(frozen=True)
class Block:
    """The text between two block-level tags. ``linked`` counts the characters inside links."""

    element: Element
    text: str
    linked: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block-level elements (parents first) and visible blocks, in document order."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    for element in reversed(parser.elements[1:]):
        element.parent.characters += element.characters
        element.parent.landmarks |= element.landmarks
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element(None, "body")]
        self.blocks = []
        self._open: list[tuple[str, Element, bool]] = [("", self.elements[0], False)]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _VOID_TAGS:
            return self._handle_void(tag)
        attributes = dict(attrs)
        # Ignore a heading's id, which only repeats its text.
        name_attrs = (
            ("class",) if tag in _HEADINGS else ("class", "id", "role", "itemprop")
        )
        attr_text = " ".join(attributes.get(name) or "" for name in name_attrs)
        names = frozenset(map(str.lower, _NAME_WORD_PATTERN.findall(attr_text)))
        is_block = tag in _TEXT_STRUCTURE_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            self._close_implied(tag)
        _, element, hidden = self._open[-1]
        hidden = hidden or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if is_block and not hidden:
            self._end_block()
            element = Element(element, tag, names, landmarks=_LANDMARK_TAGS & {tag})
            self.elements.append(element)
        self._in_link = "href" in attributes if tag == "a" else self._in_link
        self._open.append((tag, element, hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADINGS and self._open[-1][1].tag in _HEADINGS:
            tag = self._open[-1][1].tag
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1][1] is not self._open[-2][1]:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            self._in_link &= closed_tag != "a"

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(data)
            self._linked += len(data.strip()) * self._in_link
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; some versions of the base class raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _handle_void(self, tag: str) -> None:
        """Treat one ``<br>`` as whitespace; end the block on a repeated ``<br>`` or an ``<hr>``."""
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _close_implied(self, tag: str) -> None:
        _, element, hidden = self._open[-1]
        if not hidden and (element.tag == "p" or element.tag in _HEADINGS):
            self.handle_endtag(element.tag)
        elif self._open[-1][0] == "p":
            self.handle_endtag("p")
        targets, scopes = _IMPLICIT_CLOSE_RULES.get(tag, ((), ()))
        if any(self._open_tags[name] for name in targets):
            nearest = next(
                name for name, *_ in reversed(self._open) if name in targets | scopes
            )
            if nearest in targets:
                self.handle_endtag(nearest)

    def _end_block(self) -> None:
        element = self._open[-1][1]
        text = " ".join("".join(self._pieces).split())
        if text:
            self.blocks.append(Block(element, text, min(self._linked, len(text))))
            element.characters += len(text)
        self._pieces, self._linked, self._after_break = [], 0, False


def _is_hidden(attributes: dict) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return has_hidden_attr or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
