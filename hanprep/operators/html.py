"""A small HTML tree builder and CSS selector matcher for stored pages.

Stored pages are not rendered, so fields are read from a tree built the way a
browser builds one for the markup that crawled pages contain: void elements,
paragraphs closed by the next block, list items and table cells closed by their
siblings, a ``<tbody>`` implied around rows written directly in a table, end
tags without a matching open element ignored, script and style kept as raw
text, and pages cut off part-way closed at the end of input.  Entities are
decoded by the standard library tokenizer.

Selectors support type, ``#id``, ``.class``, ``:nth-child(an+b)``, the child
combinator ``>`` and the descendant combinator (white space).  Matching runs
right to left from each candidate element, as browsers do, and a search inside
an element follows ``querySelector`` rules: candidates are the element's
descendants, while ancestors outside it may satisfy the leading steps.

This is a per-row helper for the extraction stages in ``operators.extract``;
it is not meant for general web documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
# Start tags that close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p pre "
    "section summary table ul dd dt".split())
# Elements that bound the search for an open element of a block end tag.
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
# Elements an inline end tag may not close through.
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button caption "
    "center col colgroup dd details dir div dl dt embed fieldset figcaption figure footer form "
    "frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input li link listing "
    "main marquee menu meta nav noembed noframes noscript object ol p param plaintext pre script "
    "section select source style summary table tbody td template textarea tfoot th thead title tr "
    "track ul wbr xmp".split())
TABLE_SECTIONS = frozenset(("tbody", "thead", "tfoot"))
TABLE_PARTS = TABLE_SECTIONS | {"tr", "td", "th", "caption", "colgroup"}
HIDDEN_TEXT = frozenset(("script", "style", "template"))


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "index", "_n_elements")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent
        self.index = 0
        self._n_elements = 0

    def append(self, node: Element | str) -> None:
        if isinstance(node, str):
            if self.children and isinstance(self.children[-1], str):
                self.children[-1] += node
            else:
                self.children.append(node)
            return
        self._n_elements += 1
        node.index = self._n_elements
        self.children.append(node)

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    def iter(self):
        """Descendant elements in document order (not the element itself)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            el = stack.pop()
            yield el
            stack.extend(c for c in reversed(el.children) if isinstance(c, Element))

    def text(self) -> str:
        """Text content of the subtree, script and style excluded."""
        parts: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node is self or node.tag not in HIDDEN_TEXT:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack: list[Element] = [self.root]

    # -- helpers
    @property
    def current(self) -> Element:
        return self.stack[-1]

    def _open(self, tag: str, attrs: dict[str, str | None]) -> Element:
        el = Element(tag, attrs, self.current)
        self.current.append(el)
        if tag not in VOID:
            self.stack.append(el)
        return el

    def _find_open(self, tags: frozenset[str] | set[str], boundary: frozenset[str]) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in boundary:
                return -1
        return -1

    def _pop_to(self, i: int) -> None:
        del self.stack[i:]

    def _close_if_open(self, tags: set[str] | frozenset[str], boundary: frozenset[str]) -> None:
        i = self._find_open(tags, boundary)
        if i > 0:
            self._pop_to(i)

    # -- tokens
    def handle_starttag(self, tag, attrs):
        attrs = {k: v for k, v in attrs}
        if tag in CLOSES_P:
            self._close_if_open({"p"}, SCOPE_BOUNDARY | {"button"})
        if tag == "li":
            self._close_if_open({"li"}, SCOPE_BOUNDARY | {"ul", "ol"})
        elif tag in ("dd", "dt"):
            self._close_if_open({"dd", "dt"}, SCOPE_BOUNDARY | {"dl"})
        elif tag in TABLE_SECTIONS:
            self._close_if_open(TABLE_SECTIONS, frozenset({"table", "html", "template"}))
        elif tag == "tr":
            self._close_if_open({"tr"}, frozenset({"table", "html", "template"} | TABLE_SECTIONS))
            if self.current.tag == "table":
                self._open("tbody", {})
        elif tag in ("td", "th"):
            self._close_if_open({"td", "th"}, frozenset({"table", "html", "template", "tr"}))
            if self.current.tag in TABLE_SECTIONS:
                self._open("tr", {})
            elif self.current.tag == "table":
                self._open("tbody", {})
                self._open("tr", {})
        self._open(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        # browsers ignore the self-closing flag on non-void HTML elements
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self._open("br", {})
            return
        if tag == "p":
            i = self._find_open({"p"}, SCOPE_BOUNDARY | {"button"})
            if i < 0:
                self._open("p", {})
                self.stack.pop()
            else:
                self._pop_to(i)
            return
        if tag == "table":
            i = self._find_open({tag}, frozenset({"html", "template"}))
        elif tag in TABLE_PARTS:
            i = self._find_open({tag}, frozenset({"table", "html", "template"}))
        elif tag in SPECIAL:
            i = self._find_open({tag}, SCOPE_BOUNDARY - {tag})
        else:
            i = -1
            for j in range(len(self.stack) - 1, 0, -1):
                if self.stack[j].tag == tag:
                    i = j
                    break
                if self.stack[j].tag in SPECIAL:
                    break
        if i > 0:
            self._pop_to(i)

    def handle_data(self, data):
        self.current.append(data)


# A tag, comment or declaration still open at the end of the input.
_OPEN_TAG_AT_END = re.compile(r"<[A-Za-z/!?][^>]*\Z")


def parse_html(markup: str) -> Element:
    """Build the element tree of ``markup``; the root is a document node.

    A page cut off inside a tag loses that partial tag, as in a browser,
    instead of showing it as text.
    """
    builder = _TreeBuilder()
    builder.feed(_OPEN_TAG_AT_END.sub("", markup))
    builder.close()
    return builder.root


# ---------------------------------------------------------------- selectors


@dataclass(frozen=True)
class _Compound:
    tag: str | None
    id: str | None
    classes: tuple[str, ...]
    nth: tuple[int, int] | None  # (a, b) of :nth-child(an+b)

    def matches(self, el: Element) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        if self.id is not None and el.get("id") != self.id:
            return False
        if self.classes:
            have = el.classes
            if any(c not in have for c in self.classes):
                return False
        if self.nth is not None:
            a, b = self.nth
            pos = el.index
            if a == 0:
                if pos != b:
                    return False
            else:
                k, rem = divmod(pos - b, a)
                if rem != 0 or k < 0:
                    return False
        return True


_TOKEN = re.compile(r"\s*(>)\s*|\s+")
_PART = re.compile(r"([#.]?)([A-Za-z0-9_\-]+)|:nth-child\(\s*([^)]*)\)|(\*)")


def _parse_nth(arg: str) -> tuple[int, int]:
    arg = arg.replace(" ", "").lower()
    if arg == "odd":
        return 2, 1
    if arg == "even":
        return 2, 0
    if "n" not in arg:
        return 0, int(arg)
    a_text, _, b_text = arg.partition("n")
    a = -1 if a_text == "-" else (1 if a_text in ("", "+") else int(a_text))
    return a, int(b_text) if b_text else 0


def _parse_compound(text: str) -> _Compound:
    tag = ident = None
    classes: list[str] = []
    nth = None
    pos = 0
    while pos < len(text):
        m = _PART.match(text, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported selector part {text[pos:]!r}")
        prefix, name, nth_arg, star = m.groups()
        if nth_arg is not None:
            nth = _parse_nth(nth_arg)
        elif star:
            pass
        elif prefix == "#":
            ident = name
        elif prefix == ".":
            classes.append(name)
        else:
            tag = name.lower()
        pos = m.end()
    return _Compound(tag, ident, tuple(classes), nth)


_COMPILED: dict[str, tuple[tuple[str, _Compound], ...]] = {}


def compile_selector(selector: str) -> tuple[tuple[str, _Compound], ...]:
    """Parse a selector into (combinator, compound) steps, left to right (cached)."""
    steps = _COMPILED.get(selector)
    if steps is None:
        steps = _COMPILED[selector] = _compile(selector)
    return steps


def _compile(selector: str) -> tuple[tuple[str, _Compound], ...]:
    steps: list[tuple[str, _Compound]] = []
    pos = 0
    text = selector.strip()
    combinator = ""
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if m and m.end() > pos:
            combinator = ">" if m.group(1) else (combinator or " ")
            pos = m.end()
            continue
        end = pos
        while end < len(text) and not text[end].isspace() and text[end] != ">":
            if text.startswith(":nth-child(", end):
                end = text.index(")", end) + 1
            else:
                end += 1
        steps.append((combinator if steps else "", _parse_compound(text[pos:end])))
        combinator = ""
        pos = end
    if not steps:
        raise ValueError("empty selector")
    return tuple(steps)


def _matches(el: Element, steps, i: int) -> bool:
    combinator, compound = steps[i]
    if not compound.matches(el):
        return False
    if i == 0:
        return True
    parent = el.parent
    if steps[i][0] == ">":
        return parent is not None and parent.tag != "#document" and _matches(parent, steps, i - 1)
    while parent is not None and parent.tag != "#document":
        if _matches(parent, steps, i - 1):
            return True
        parent = parent.parent
    return False


def select(scope: Element, selector: str) -> list[Element]:
    """All elements under ``scope`` matching ``selector``, in document order."""
    steps = compile_selector(selector)
    last = len(steps) - 1
    return [el for el in scope.iter() if _matches(el, steps, last)]


def select_one(scope: Element, selector: str) -> Element | None:
    steps = compile_selector(selector)
    last = len(steps) - 1
    for el in scope.iter():
        if _matches(el, steps, last):
            return el
    return None
