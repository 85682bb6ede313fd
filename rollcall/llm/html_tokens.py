"""Tokenize possibly malformed HTML into tags and text, each annotated with context from its enclosing elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# Element names from the HTML standard, grouped by behavior.
CONTAINERS = frozenset(
    "article aside body div footer form head header html main nav section".split()
)
BLOCKS = CONTAINERS | frozenset(
    "address blockquote br caption center dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup "
    "hr legend li menu ol option p pre summary table tbody td tfoot th thead tr ul".split()
)
_CONTENT_CONTAINERS = frozenset("article body div form main td".split())
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_ENDED_BY_SIBLING = frozenset("dd dt li option td th tr".split())

# Element names and class, id and role keywords that identify boilerplate or article content.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form header menu nav noscript object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "recommended related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|iframe)(?:\s[^<>]*/>|(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as has-sidebar or tag-social describe an element's context or topic rather than its role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{1,8})\d*+|&#0++")


class Landmark(IntEnum):
    """How strongly an element's markup indicates that it contains the main content."""

    NONE = 0
    STORY_CLASS = 1
    MAIN = 2
    ARTICLE = 3


@dataclass(eq=False)
class TokenSpan:
    """The range of tokens that an element spans. ``end`` is ``None`` if the element is never closed."""

    start: int
    end: int | None = None


class Scope(NamedTuple):
    """An open element and the context that applies to its contents.

    ``furniture`` is the span of the nearest boilerplate element (menu, ad, comment, etc.), and ``box`` is the span
    of the nearest layout container.
    """

    element: str = ""
    block: str = "body"
    in_link: bool = False
    landmark: Landmark = Landmark.NONE
    furniture: TokenSpan | None = None
    box: TokenSpan = TokenSpan(0)


class Token(NamedTuple):
    """An opening or closing ``tag`` or, if ``tag`` is empty, the decoded ``text`` between tags and its word count."""

    tag: str
    text: str
    words: int
    scope: Scope


def tokenize(page: str) -> list[Token]:
    """Tokenize an HTML page in linear time, skipping comments, scripts, styles and the title."""
    tokens: list[Token] = []
    open_elements = _OpenElements(tokens)

    def add_text(text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text))
        # Estimate one word per ten characters for languages written without spaces.
        tokens.append(
            Token(
                "",
                text,
                max(len(text.split()), len(text.strip()) // 10),
                open_elements.scope,
            )
        )

    position = 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            add_text(page[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            open_elements.close(markup["name"].lower())
        elif markup["name"]:
            open_elements.open(markup["name"].lower(), markup["attributes"])
    if position < len(page):
        add_text(page[position:])
    return tokens


class _OpenElements:
    """A stack of open elements that emits tag tokens and tolerates missing or unmatched end tags, as browsers do."""

    def __init__(self, tokens: list[Token]) -> None:
        self.tokens = tokens
        self.scope = Scope()
        self._outer: list[Scope] = []
        self._open = Counter()

    def open(self, name: str, attributes: str) -> None:
        if (
            name in BLOCKS
            and self.scope.block == "p"
            or name == self.scope.block
            and name in _ENDED_BY_SIBLING
        ):
            self._leave(self.scope.block)
        landmark, is_boilerplate = _classify_element(name, attributes)
        span = TokenSpan(len(self.tokens))
        scope = Scope(
            name,
            name if name in BLOCKS else self.scope.block,
            name == "a" or self.scope.in_link,
            max(landmark, self.scope.landmark),
            span if is_boilerplate else self.scope.furniture,
            span if name in _CONTENT_CONTAINERS else self.scope.box,
        )
        if name not in _VOID_ELEMENTS and (
            name in BLOCKS or not attributes.endswith("/")
        ):
            self._outer.append(self.scope)
            self._open[name] += 1
            self.scope = scope
        self.tokens.append(Token(name, "", 0, self.scope))

    def close(self, name: str) -> None:
        self.tokens.append(Token(name, "", 0, self.scope))
        self._leave(name)

    def _leave(self, name: str) -> None:
        target_count = self._open[name] - 1
        while self._open[name] > target_count >= 0:
            closed_scope, self.scope = self.scope, self._outer.pop()
            self._open[closed_scope.element] -= 1
            if closed_scope.furniture is not self.scope.furniture:
                closed_scope.furniture.end = len(self.tokens)
            if closed_scope.box is not self.scope.box:
                closed_scope.box.end = len(self.tokens)


def _classify_element(name: str, attributes: str) -> tuple[Landmark, bool]:
    """Return an element's landmark type and whether it is boilerplate."""
    keywords, is_hidden, role = set(), False, name
    if attributes and name not in ("html", "body"):
        attr_values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        # Ignore heading ids because they are derived from the heading text.
        keyword_attrs = (
            ("class", "role")
            if name[0] == "h" and name[1:].isdigit()
            else ("class", "role", "id", "itemprop")
        )
        keyword_text = _DESCRIPTIVE_CLASS.sub(
            "", " ".join(attr_values.get(key, "") for key in keyword_attrs)
        )
        keywords = {word.lower() for word in _NAME_WORD.findall(keyword_text)}
        is_hidden = "hidden" in attr_values or bool(
            _INVISIBLE_STYLE.search(attr_values.get("style", ""))
        )
        role = attr_values.get("role", name)
    if (
        is_hidden
        or name in _BOILERPLATE_ELEMENTS
        or (keywords & _BOILERPLATE_KEYWORDS and name != "main")
    ):
        return Landmark.NONE, True
    if "article" in (name, role):
        return Landmark.ARTICLE, False
    if "main" in (name, role):
        return Landmark.MAIN, False
    return (
        Landmark.STORY_CLASS if keywords & _ARTICLE_KEYWORDS else Landmark.NONE
    ), False
