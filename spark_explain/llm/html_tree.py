"""A lenient HTML tree builder that applies the HTML standard's implied-tag rules where they affect layout.

It accepts any string, runs in linear time and does not use recursion.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape


def tag_set(names: str) -> frozenset[str]:
    """Build a set from whitespace-separated tag names."""
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("tbody tfoot thead")
TABLE_PART_TAGS = CELLS | ROW_GROUPS | tag_set("caption colgroup tr")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr li listing main nav p pre search section summary table xmp"""
    )
)
# Scope boundaries: a tag inside one of these elements cannot close an element outside it.
SCOPE_TAGS = CELLS | tag_set("applet button caption marquee object table template")

# Start tag -> (tags it implicitly closes, boundary tags). An element stays open if a boundary is open inside it.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "button": ({"button"}, SCOPE_TAGS),
    "dd": ({"dd", "dt"}, SCOPE_TAGS | {"dl"}),
    "dt": ({"dd", "dt"}, SCOPE_TAGS | {"dl"}),
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "optgroup": ({"optgroup"}, {"select"}),
    "option": ({"option"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
}
# Matches a tag, comment or declaration. Unterminated markup extends to the end of the input.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.ASCII | re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=\d{9})0*+(\d{0,8})\d*+", re.ASCII)


class Element:
    """A tree node whose ``children`` are elements and text strings."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []


class Page:
    """A parsed page: the element tree rooted at ``body``, the ``title`` and the CSS source in ``style_sheets``.

    The ``html``, ``head`` and ``body`` elements are always implied, so explicit tags only contribute attributes.
    """

    def __init__(self, html: str):
        self.html = Element("html", {})
        self.body = Element("body", {})
        self.title = None
        self.style_sheets = []
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._ended_early: set[int] = set()
        html = html.replace("\r\n", "\n").replace("\0", "").removeprefix("\ufeff")
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._open[-1].children.append(
                    _decode_charrefs(html[position : markup.start()])
                )
            position = markup.end()
            is_end_tag, name, attributes = markup.groups()
            if is_end_tag:
                self._end(name.lower())
            elif (
                name
                and self._start(tag := name.lower(), attributes)
                and tag in RAW_TEXT_TAGS
            ):
                start = position
                position = _RAW_TEXT_END[tag].search(html, position).start()
                self._raw_text(tag, html[start:position])
        self._open[-1].children.append(_decode_charrefs(html[position:]))

    def _raw_text(self, tag: str, text: str) -> None:
        self._open[-1].children.append(
            _decode_charrefs(text) if tag == "textarea" else text
        )
        if tag == "style" and self._open[-1].attributes.get("media", "all").lower() in (
            "",
            "all",
            "screen",
        ):
            self.style_sheets.append(text)
        elif tag == "title" and self.title is None and not self._innermost(["svg"]):
            self.title = " ".join(_decode_charrefs(text).split())

    def _start(self, tag: str, attributes: str) -> bool:
        """Handle a start tag, applying any implied tags first. Return whether the element stays open."""
        if tag in ("html", "body"):
            root = self.html if tag == "html" else self.body
            for name, value in _parse_attributes(attributes).items():
                root.attributes.setdefault(name, value)
        if (
            tag in ("html", "head", "body")
            or tag in TABLE_PART_TAGS
            and not self._enter_table(tag)
        ):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(["p"], SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close_from(len(self._open) - 1)
        self._push(tag, _parse_attributes(attributes) if attributes else {})
        if (
            tag in VOID_TAGS
            or attributes.endswith("/")
            and self._innermost(["math", "svg"])
        ):
            self._close_from(len(self._open) - 1)
            return False
        return True

    def _enter_table(self, tag: str) -> bool:
        """Close and open elements as needed to reach a table part's parent. Return False outside a table."""
        depth = self._innermost(["table"])
        if depth <= self._innermost(["template"]):
            return False
        parents = [("tbody", ROW_GROUPS), ("tr", ["tr"])][
            : 2 if tag in CELLS else tag == "tr"
        ]
        for implied_tag, parent_tags in parents:
            if self._innermost(parent_tags) < depth:
                self._close_from(depth + 1)
                self._push(implied_tag, {})
            depth = self._innermost(parent_tags)
        self._close_from(depth + 1)
        return True

    def _end(self, tag: str) -> None:
        if tag == self._open[-1].tag != "body":
            self._close_from(len(self._open) - 1)
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._close([tag], ["table", "template"])
        elif tag == "template":
            self._close([tag], [])
        elif tag in BLOCK_TAGS or tag in SCOPE_TAGS or tag == "br":
            if not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else [tag], SCOPE_TAGS
            ) and tag in ("br", "p"):
                self._open[-1].children.append(Element(tag, {}))
        elif not self._close([tag], SCOPE_TAGS | BLOCK_TAGS) and self._innermost(
            [tag]
        ) > self._innermost(SCOPE_TAGS):
            # An inline end tag cannot close its enclosing block, so defer it until that block ends.
            self._ended_early.add(self._innermost([tag]))

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element among ``tags``, or 0 if none is open."""
        max_depth = 0
        for tag in tags:
            if (depths := self._depths.get(tag)) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        if not depth or self._innermost(boundary_tags) > depth:
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or len(self._open) - 1 in self._ended_early:
            self._ended_early.discard(self._depths[self._open.pop().tag].pop())

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes)
        self._open[-1].children.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a start tag's attributes, keeping the first value for duplicate names."""
    matches = reversed(_ATTRIBUTE.findall(text))
    return {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _decode_charrefs(text: str) -> str:
    """Decode character references, first truncating long numeric ones that could exceed Python's int digit limit."""
    return unescape(_LONG_NUMERIC_CHARREF.sub(r"&#0\1", text)) if "&" in text else text
