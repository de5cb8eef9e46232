"""Fault-tolerant HTML tokenizer that converts a page into a sequence of tag and text block tokens.

Each token hashes its content together with its DOM path, so the same tag or text under a different
path yields a different token. Inline tags produce no tokens and do not delimit blocks.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum, auto

from xxhash import xxh3_64_intdigest

# HTML tags grouped by structural role.
_CONTAINER_TAGS = {
    "article",
    "aside",
    "center",
    "div",
    "footer",
    "header",
    "main",
    "section",
    "td",
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BOILERPLATE_BLOCK_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_INLINE_TAGS = {
    "audio",
    "button",
    "canvas",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | _BOILERPLATE_BLOCK_TAGS
    | set(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre "
        "summary table tbody tfoot th thead tr ul".split()
    )
)
_NO_CONTENT_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog footer masthead modal newsletter notice pager "
    "pagination popup promo related replies reply share sharing social sponsor sponsored "
    "subscribe".split()
)
# Keywords that usually mark boilerplate, but that some sites also use for full-page wrappers.
_LAYOUT_WORDS = {"banner", "menu", "nav", "navbar", "navigation", "sidebar"}
# Keywords that only describe position or presentation and are ignored during classification.
_NEUTRAL_WORDS = set(
    "area articles bar block body bottom box button buttons container form icons inner item left "
    "link links list main outer panel posts primary right secondary section signup site slot "
    "stories text thread top unit widget wrap wrapper".split()
)
# Keywords that indicate article content, e.g. "entry-header".
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_CODE_TAGS = {"code", "pre", "samp"}
# Prefixes of modifier classes, which describe an element rather than name it, e.g. "has-sidebar".
_MODIFIER_WORDS = {"category", "has", "is", "layout", "no", "tag", "with", "without"}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_LETTERS_PATTERN = re.compile("[a-z]+")


class ElementKind(IntEnum):
    """Element classification from its tag and attributes, ordered from plain content to hidden."""

    PLAIN = auto()
    #: A boilerplate keyword appears as part of a longer name, e.g. "social-impact".
    SUSPECT = auto()
    LAYOUT = auto()
    FURNITURE = auto()
    HIDDEN = auto()


def _hash_token(content: str, parent_token: int) -> int:
    return xxh3_64_intdigest(content.encode(), parent_token) >> 1


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``slot`` is the nearest container or non-``PLAIN`` ancestor-or-self."""

    tag: str
    role: str
    token: int
    parent: "Element | None"
    kind: ElementKind = ElementKind.PLAIN
    in_story: bool = False
    article: "Element | None" = None
    slot: "Element | None" = None
    first_block: int = 0
    end_block: int | None = None
    n_children: dict[str, int] = field(default_factory=dict)


@dataclass(eq=False, slots=True)
class Block:
    """Text between two block tags, with HTML entities decoded and whitespace collapsed."""

    text: str
    token: int
    link_chars: int
    n_links: int
    element: Element

    @property
    def prose(self) -> int:
        """Number of non-link characters. Link text in an ``h1`` counts as non-link text."""
        return len(self.text) - self.link_chars


def _classify_name(words: list[str], is_class: bool) -> ElementKind:
    """Classify a class, id or role name by its boilerplate and layout keywords.

    Ignoring neutral words, a name is a full match if it contains only keywords or is a class that
    ends in one. Partial matches are ``SUSPECT``.
    """
    significant_words = [word for word in words if word not in _NEUTRAL_WORDS]
    is_keyword = [
        word in _BOILERPLATE_WORDS or word in _LAYOUT_WORDS
        for word in significant_words
    ]
    if not any(is_keyword):
        return ElementKind.PLAIN
    if not (all(is_keyword) or is_class and is_keyword[-1]):
        return ElementKind.SUSPECT
    return (
        ElementKind.LAYOUT
        if _BOILERPLATE_WORDS.isdisjoint(significant_words)
        else ElementKind.FURNITURE
    )


def _classify_element(tag: str, attributes: str) -> tuple[str, ElementKind]:
    """Return an element's role (its tag plus its first non-modifier name) and its kind."""
    is_boilerplate = tag in _BOILERPLATE_BLOCK_TAGS or tag in _BOILERPLATE_INLINE_TAGS
    kind = (
        ElementKind.LAYOUT
        if tag == "form"
        else ElementKind.FURNITURE if is_boilerplate else ElementKind.PLAIN
    )
    if not attributes:
        return tag, kind
    values = {
        name: a or b or c
        for name, a, b, c in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        kind = ElementKind.HIDDEN
    role = tag
    # Skip heading ids, which are usually generated from the heading text.
    for key in ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role"):
        for words in map(_LETTERS_PATTERN.findall, values.get(key, "").split()):
            if words and words[0] not in _MODIFIER_WORDS:
                role = ".".join([tag, *words]) if role == tag else role
                kind = max(kind, _classify_name(words, key == "class"))
    return role, kind


class Page:
    """A parsed HTML page with its ``tokens``, ``elements`` and ``blocks`` in document order."""

    def __init__(self, source: str):
        root = Element("body", "body", 0, None)
        root.slot = root
        self.tokens = [root.token]
        self.elements = [root]
        self.blocks = []
        self._open, self._n_open = [root], Counter()
        self._parts = []
        self._links = []
        self._in_link = False
        self._in_code = False
        self._muted_by = None
        self._muted_depth = 0
        self._muted_in = root
        position = 0
        for match in _MARKUP_PATTERN.finditer(source):
            self._add_text(source[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(source[position:])
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if text and not self._muted_by:
            if "&" in text:
                text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._parts.append(text)
            if self._in_link and not text.isspace():
                self._links.append(len(text))

    def _end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            element = self._open[-1]
            if text:
                token = _hash_token(f" {text}", element.token)
                link_lengths = [] if element.tag == "h1" else self._links
                link_chars = min(sum(link_lengths), len(text))
                self.blocks.append(
                    Block(text, token, link_chars, len(link_lengths), element)
                )
                self.tokens.append(token)
            self._parts, self._links = [], []

    def _close(self) -> Element:
        self._end_block()
        element = self._open.pop()
        element.end_block = len(self.blocks)
        self._n_open[element.tag] -= 1
        self._in_link = self._in_code = False
        if element is self._muted_in:
            self._muted_by = None
        self.tokens.append(~element.token)
        return element

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _NO_CONTENT_TAGS or attributes.endswith("/") and tag != "a":
            return
        elif self._muted_by:
            self._muted_depth += tag == self._muted_by
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _CODE_TAGS:
            self._in_code = True
        elif (
            _classify_element(tag, "" if self._is_in_code() else attributes)[1]
            >= ElementKind.LAYOUT
        ):
            self._muted_by, self._muted_depth, self._muted_in = tag, 1, self._open[-1]

    def _is_in_code(self) -> bool:
        """Return True inside code, where classes like "comment" denote syntax, not boilerplate."""
        return self._in_code or self._n_open["pre"] > 0

    def _open_block(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close()
        parent = self._open[-1]
        role, kind = _classify_element(tag, "" if self._is_in_code() else attributes)
        words, sibling_index = role.split("."), 0
        if tag in _CONTAINER_TAGS:
            sibling_index = parent.n_children[role] = parent.n_children.get(role, 0) + 1
        in_story = (
            parent.in_story or tag == "main" or not _ARTICLE_WORDS.isdisjoint(words)
        )
        if (
            "header" in words
            and tag in _CONTAINER_TAGS
            and ("site" in words or not in_story)
        ):
            kind = max(kind, ElementKind.FURNITURE)
        token = _hash_token(f"{role}[{sibling_index}]", parent.token)
        element = Element(
            tag, role, token, parent, kind, in_story, first_block=len(self.blocks)
        )
        element.article = element if tag == "article" else parent.article
        element.slot = (
            element
            if tag in _CONTAINER_TAGS or kind > ElementKind.PLAIN
            else parent.slot
        )
        self._open.append(element)
        self._n_open[tag] += 1
        self.elements.append(element)
        self.tokens.append(token)

    def _end_tag(self, tag: str) -> None:
        if tag == self._muted_by:
            self._muted_depth -= 1
            self._muted_by = tag if self._muted_depth else None
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS and self._n_open[tag]:
            while self._close().tag != tag:
                pass
        elif tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
