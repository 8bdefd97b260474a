"""Parse HTML into an element tree with browser-style error recovery, and resolve visibility."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import count
from typing import NamedTuple

# Elements nested beyond this depth are flattened into siblings; their text is preserved.
MAX_DEPTH = 120

# Element categories from the HTML standard's parsing and rendering rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("ul ol menu dir".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | set("blockquote dl figure hr p pre table xmp".split())
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """address article aside center dd details dialog div dt fieldset figcaption footer form header
    hgroup legend li main nav search section summary""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist iframe noembed noframes noscript object rp script style svg template
    title video""".split()
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup"}
_SCOPE_TAGS = CELL_TAGS | {"table", "caption", "template", "object"}
# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "dt": ({"dt", "dd"}, _SCOPE_TAGS | {"dl"}),
    "dd": ({"dt", "dd"}, _SCOPE_TAGS | {"dl"}),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPE_TAGS | {"select"}),
    "rt": ({"rt", "rp"}, _SCOPE_TAGS | {"ruby"}),
    "rp": ({"rt", "rp"}, _SCOPE_TAGS | {"ruby"}),
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([A-Za-z][^\s/>]*+) ((?:=\s*+"[^"]*+" | =\s*+'[^']*+' | [^>])*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([\w-]++)\s*+(?:(!)\s*+important)?"
)
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)


@dataclass(slots=True)
class Element:
    """An HTML element whose children are elements or text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def children_named(self, tag: str) -> list[Element]:
        """Return the direct child elements with the given tag."""
        return [
            child
            for child in self.children
            if not isinstance(child, str) and child.tag == tag
        ]


class _CssDeclaration(NamedTuple):
    """A stylesheet declaration. Higher specificity takes precedence, then later source position."""

    specificity: tuple[bool, bool, bool]
    position: int
    name: str
    value: str


class Page:
    """A parsed HTML page with its tree at `root`. Parses any input in linear time."""

    def __init__(self, html: str) -> None:
        self.root = Element("body")
        self._open = [self.root]
        self._rules: dict[str, dict[str, _CssDeclaration]] = {}
        self._positions = count()
        offset = 0
        while match := _MARKUP.search(html, offset):
            self._add_text(html[offset : match.start()])
            offset = match.end()
            is_end_tag, tag, attributes = match.groups()
            tag = (tag or "").lower()
            # Head content is never rendered, so html, head and body need no elements of their own.
            if tag in ("", "html", "head", "body"):
                continue
            if is_end_tag:
                self._end(tag)
                continue
            self._start(tag, attributes)
            if tag in _RAW_TEXT_TAGS and self._open[-1].tag == tag:
                start = offset
                offset = _RAW_TEXT_END[tag].search(html, offset).start()
                self._add_raw_text(tag, html[start:offset])
        self._add_text(html[offset:])

    def style_of(self, element: Element) -> dict[str, str]:
        """Return the `display`, `visibility` and `white-space` values set on the element itself.

        Values come from its tag, its attributes, and CSS rules for a single tag, class or ID.
        """
        tag, attributes = element.tag, element.attributes
        if tag in _HIDDEN_TAGS:
            return {"display": "none"}
        style = {}
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style["display"] = "none"
        if self._rules:
            rules = filter(None, map(self._rules.get, _matching_selectors(element)))
            for declaration in sorted(
                declaration for rule in rules for declaration in rule.values()
            ):
                style[declaration.name] = declaration.value
        if "style" in attributes:
            style.update(_parse_declarations(attributes["style"]))
        return style and style | {
            name[1:]: style[name] for name in style if name[0] == "!"
        }

    def _add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(_decode_entities(text).replace("\0", ""))

    def _add_raw_text(self, tag: str, text: str) -> None:
        if tag == "style":
            self._add_rules(text)
        elif tag == "textarea":
            self._add_text(text)
        else:
            self._open[-1].children.append(text)

    def _add_rules(self, stylesheet: str) -> None:
        """Register top-level CSS rules. Nested rules, such as in media queries, are ignored."""
        tokens = re.split("([{}])", _CSS_COMMENT.sub("", stylesheet))
        depth = 0
        for prelude, brace, body in zip(tokens[::2], tokens[1::2], tokens[2::2]):
            if brace == "{" and not depth and (style := _parse_declarations(body)):
                for selector in prelude.rpartition(";")[2].split(","):
                    self._add_rule(selector.strip(), style)
            depth = depth + 1 if brace == "{" else max(0, depth - 1)

    def _add_rule(self, selector: str, style: dict[str, str]) -> None:
        specificity = "#" in selector, "." in selector, selector[:1].isalpha()
        rule = self._rules.setdefault(selector, {})
        for name, value in style.items():
            rule[name] = _CssDeclaration(
                specificity, next(self._positions), name, value
            )

    def _start(self, tag: str, attributes: str = "") -> None:
        if tag in _TABLE_PART_TAGS and not self._make_room_in_table(tag):
            return
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        matches = reversed(_ATTRIBUTE.findall(attributes))
        self._push(
            Element(tag, {name.lower(): "".join(value) for name, *value in matches})
        )
        is_self_closing = attributes.endswith("/") and self._find({"svg", "math"}, ())
        if tag in _VOID_TAGS or is_self_closing:
            self._open.pop()

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._start(tag)
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, {"table", "template"})
        elif tag in _HIDDEN_TAGS:
            self._close({tag}, ())
        elif tag in BLOCK_TAGS:
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE_TAGS
                )
                and tag == "p"
            ):
                self._open[-1].children.append(Element(tag))
        elif depth := self._find({tag}, _SCOPE_TAGS):
            self._end_inline(depth)

    def _end_inline(self, depth: int) -> None:
        """Close an inline element. An unclosed block inside it is reparented and stays open."""
        inline, *descendants = self._open[depth:]
        del self._open[depth:]
        for i, (parent, child) in enumerate(zip([inline, *descendants], descendants)):
            if child.tag in BLOCK_TAGS:
                self._open[-1].children.append(parent.children.pop())
                self._open += descendants[i:]
                break

    def _make_room_in_table(self, tag: str) -> bool:
        """Close elements up to a valid parent for `tag`, adding an implied `tr` for a cell.

        Returns False if no table is in scope.
        """
        parent_tags = {"table"}
        if tag == "tr" or tag in CELL_TAGS:
            parent_tags |= ROW_GROUP_TAGS
        if tag in CELL_TAGS:
            parent_tags.add("tr")
        depth = self._find(parent_tags, {"template"})
        if not depth:
            self._add_text(" ")
            return False
        del self._open[depth + 1 :]
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._push(Element("tr"))
        return True

    def _push(self, element: Element) -> None:
        del self._open[MAX_DEPTH:]
        self._open[-1].children.append(element)
        self._open.append(element)

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                return depth
            if tag in boundary_tags:
                break
        return 0

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        if depth := self._find(tags, boundary_tags):
            del self._open[depth:]
        return depth > 0


def _parse_declarations(css: str) -> dict[str, str]:
    """Parse layout-related CSS properties, prefixing the names of `!important` ones with `!`."""
    return {
        priority + name: value
        for name, value, priority in _DECLARATION.findall(css.lower())
    }


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _matching_selectors(element: Element) -> Iterator[str]:
    """Yield the simple selectors that match an element."""
    yield element.tag
    classes = [f".{name}" for name in element.attributes.get("class", "").split()]
    ids = [f"#{name}" for name in element.attributes.get("id", "").split()]
    for selectors in (classes, ids):
        yield from selectors
        yield from (element.tag + selector for selector in selectors)
