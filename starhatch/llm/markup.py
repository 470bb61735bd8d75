"""Tokenize an HTML page into block elements and text blocks, each with a hash of its DOM path (its ``role``)."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# HTML tags grouped by how text extraction treats them. All other tags are inline.
CONTAINER_TAGS = frozenset("article center div main table tbody td tr".split())
PROSE_TAGS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup li ol p
    pre section summary tfoot th thead ul""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
IGNORED_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
BREAK_TAGS = frozenset("body br hr html".split())
VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)

# Keywords in a class, id or ARIA role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo
    related replies share sidebar social sponsor sponsored subscribe""".split()
)
SITE_HEADER_NAMES = frozenset("header site-header top-bar topbar".split())

# Maps a start tag to the open elements it implicitly closes. <p> is omitted because any block tag closes it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
_BLOCK_TAGS = CONTAINER_TAGS | PROSE_TAGS | BOILERPLATE_TAGS
_NUMBERED_SIBLINGS = 8

_TAG = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CLOSING_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE) for name in IGNORED_TAGS
}
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")
# Truncate numeric character references to avoid Python's int parsing limit; eight digits already exceed any code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``role`` hashes the tags and classes on its DOM path, so it is stable across a site's pages."""

    name: str
    role: int
    parent: "Element | None" = None
    is_plain: bool = True
    is_furniture: bool = False
    children: list["Element"] = field(default_factory=list)


@dataclass(slots=True, eq=False)
class Text:
    """A text block. ``role`` hashes the text together with the parent element's ``role``."""

    text: str
    role: int
    parent: Element
    link_chars: int


def tokenize_html(page: str) -> list[Element | Text]:
    """Return a root element followed by the page's elements and text blocks in order. Tolerates malformed HTML."""
    tokenizer = _HtmlTokenizer()
    pos = 0
    unclosed_tags = set()
    while tag_match := _TAG.search(page, pos):
        start, end = tag_match.span()
        if start > pos:
            tokenizer.add_text(page[pos:start])
        pos = end
        is_end_tag, name, attributes = tag_match.groups()
        if not name:
            continue
        name = name.lower()
        if is_end_tag:
            tokenizer.end(name)
        elif name not in IGNORED_TAGS:
            tokenizer.start(name, attributes)
        elif not attributes.endswith("/") and name not in unclosed_tags:
            if closing_match := _CLOSING_TAG_PATTERNS[name].search(page, pos):
                pos = closing_match.end()
            elif name in ("script", "style"):
                pos = len(page)
            else:
                unclosed_tags.add(name)
    tokenizer.add_text(page[pos:])
    tokenizer.end_block()
    return tokenizer.tokens


class _HtmlTokenizer:
    def __init__(self):
        self._open = [Element("", 0)]
        self._open_names: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._hidden_by: str | None = None
        self.tokens: list[Element | Text] = [*self._open]

    def add_text(self, raw: str) -> None:
        if not self._hidden_by:
            self._parts.append(
                html.unescape(_LONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            if self._in_link:
                self._link_chars += len(self._parts[-1])

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                parent = self._open[-1]
                self.tokens.append(
                    Text(
                        text,
                        _role_hash(text, parent),
                        parent,
                        min(self._link_chars, len(text)),
                    )
                )
            self._parts, self._link_chars = [], 0
        self._hidden_by = None

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
            while self._open[-1].name == "p" or self._open[
                -1
            ].name in _IMPLICITLY_CLOSED_BY.get(name, ()):
                self._close()
            self._push(name, _parse_attributes(attributes) if attributes else {})
        elif name in BREAK_TAGS:
            self.end_block()
        elif name == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            attributes
            and name not in VOID_TAGS
            and _is_hidden(_parse_attributes(attributes))
        ):
            self._hidden_by = self._hidden_by or name

    def end(self, name: str) -> None:
        if name in _BLOCK_TAGS or name in BREAK_TAGS:
            self.end_block()
            while self._open_names[name] and self._close() != name:
                pass
        elif name == "a":
            self._in_link = False
        elif name == self._hidden_by:
            self._hidden_by = None

    def _push(self, name: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        label = ""
        is_boilerplate = name in BOILERPLATE_TAGS
        if attributes:
            attribute_text = " ".join(
                attributes.get(key, "") for key in ("class", "id", "role")
            )
            label = _SERIAL_NUMBER.sub(
                "", attributes.get("class") or attributes.get("id", "")
            )
            words = re.findall("[a-z]+", attribute_text)
            is_boilerplate |= _is_hidden(
                attributes
            ) or not BOILERPLATE_KEYWORDS.isdisjoint(words)
        if self._open_names["article"] or self._open_names["main"]:
            # Treat a nested <article> as a user comment on the outer article.
            is_boilerplate |= name == "article" and self._open_names["article"] > 0
        else:
            is_boilerplate |= name == "header" or label in SITE_HEADER_NAMES
        # Containers with no class or id can only be distinguished by their sibling index.
        index = (
            min(len(parent.children), _NUMBERED_SIBLINGS)
            if name in ("div", "td", "tr") and not label
            else ""
        )
        element = Element(
            name,
            _role_hash(f"<{name} {label}{index}", parent),
            parent,
            not label,
            is_boilerplate,
        )
        parent.children.append(element)
        self._open.append(element)
        self._open_names[name] += 1
        self.tokens.append(element)

    def _close(self) -> str:
        name = self._open.pop().name
        self._open_names[name] -= 1
        return name


def _role_hash(label: str, parent: Element) -> int:
    return xxh3_64_intdigest(label.encode(), parent.role) >> 1


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name: "".join(values) for name, *values in _ATTRIBUTE.findall(source.lower())
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
