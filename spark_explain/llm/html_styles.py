"""Resolve the CSS properties that control text rendering: ``display``, ``visibility`` and ``white-space``.

Selectors are matched top-down. Each element passes its children the compound selectors that it and its ancestors
have matched, so matching never needs to inspect another element.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

from spark_explain.llm.html_tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)\s*+(!\s*+important)?"
)
_SELECTOR_PART = re.compile(
    r"""(?P<child> \s*+ > \s*+ ) | (?P<descendant> \s++ )
      | (?P<negated> :not\( )?
        (?: (?P<tag> [\w-]++ | \* ) | (?P<name> [.\#] [\w-]++ )
          | \[ (?P<attribute> [\w-]++ ) (?: = ["']? (?P<value> [^\[\]"']*+ ) ["']? )? \] )
        (?(negated) \) )""",
    re.VERBOSE,
)
# Commas inside parentheses or brackets do not end a selector.
_SELECTOR = re.compile(r"(?:\([^)]*+\)?|\[[^\]]*+\]?|[^,(\[]++)++")
# Specificity is a tuple of counts: (inline styles, ids, classes and attributes, tags).
_INLINE_SPECIFICITY = (1, 0, 0, 0)


class _CompoundSelector(NamedTuple):
    """The simple selectors that an element must and must not match. ``after`` is the id of the preceding compound."""

    after: int | None
    is_child: bool
    required: frozenset[str]
    forbidden: frozenset[str]


class AncestorMatches(NamedTuple):
    """Ids of the compound selectors matched by an element's parent and by any of its ancestors."""

    parent: frozenset[int] = frozenset()
    ancestors: frozenset[int] = frozenset()

    def allows(self, compound: _CompoundSelector) -> bool:
        """Return whether the selector prefix before ``compound`` has been matched."""
        return compound.after is None or compound.after in (
            self.parent if compound.is_child else self.ancestors
        )


class Styles:
    """A page's embedded style sheets.

    Supports tag, class, id and attribute selectors, ``:not`` of any one of these, and descendant and child
    combinators. Unsupported selectors, such as ``:hover``, and rules inside ``@`` blocks are ignored.
    """

    def __init__(self, sheets: Iterable[str]):
        self._order, compound_ids = count(), {}
        self._declared: dict[int, dict[str, tuple]] = {}
        for sheet in sheets:
            for selectors, body in _top_level_rules(_COMMENT.sub("", sheet)):
                if declarations := _DECLARATION.findall(body.lower()):
                    for selector in _SELECTOR.findall(selectors):
                        self._add(compound_ids, selector.strip(), declarations)
        self._steps_by_mark = defaultdict(list)
        for compound, compound_id in compound_ids.items():
            self._steps_by_mark[min(compound.required - {"*"}, default="*")].append(
                (compound_id, compound)
            )

    def of(
        self, element: Element, ancestry: AncestorMatches
    ) -> tuple[dict[str, str], AncestorMatches]:
        """Return the element's cascaded values and the ancestor matches to pass to its children.

        Declarations are ranked by importance, specificity and source order.
        """
        if not self._declared and "style" not in element.attributes:
            return {}, ancestry
        selectors = _matching_simple_selectors(element)
        matched_ids = frozenset(
            compound_id
            for selector in selectors
            for compound_id, compound in self._steps_by_mark.get(selector, ())
            if ancestry.allows(compound)
            and compound.required <= selectors
            and selectors.isdisjoint(compound.forbidden)
        )
        declarations = self._ranked(
            _DECLARATION.findall(element.attributes.get("style", "").lower()),
            _INLINE_SPECIFICITY,
        )
        for compound_id in matched_ids:
            declarations += self._declared.get(compound_id, {}).values()
        ancestors = (
            ancestry.ancestors
            if matched_ids <= ancestry.ancestors
            else ancestry.ancestors | matched_ids
        )
        return {
            name: value for *_, name, value in sorted(declarations)
        }, AncestorMatches(matched_ids, ancestors)

    def _add(
        self,
        compound_ids: dict[_CompoundSelector, int],
        selector: str,
        declarations: list[tuple[str, str, str]],
    ) -> None:
        """Register a selector, keeping only its highest-priority declaration for each property.

        Selectors with a common prefix share the compound ids of that prefix.
        """
        last_id, first_chars = None, ""
        for is_child, required, forbidden in _parse_compound_selectors(selector):
            last_id = compound_ids.setdefault(
                _CompoundSelector(
                    last_id, is_child, frozenset(required), frozenset(forbidden)
                ),
                len(compound_ids),
            )
            first_chars += "".join(
                simple_selector[0]
                for simple_selector in required + forbidden
                if simple_selector != "*"
            )
        if last_id is not None:
            n_ids, n_classes = first_chars.count("#"), first_chars.count(
                "."
            ) + first_chars.count("[")
            declared = self._declared.setdefault(last_id, {})
            for ranked in self._ranked(
                declarations,
                (0, n_ids, n_classes, len(first_chars) - n_ids - n_classes),
            ):
                name = ranked[-2]
                declared[name] = max(ranked, declared.get(name, ranked))

    def _ranked(
        self, declarations: list[tuple[str, str, str]], specificity: tuple[int, ...]
    ) -> list[tuple]:
        return [
            (bool(important), specificity, next(self._order), name, value)
            for name, value, important in declarations
        ]


def _matching_simple_selectors(element: Element) -> set[str]:
    """Return every simple selector that matches the element."""
    attributes = element.attributes
    selectors = {"*", element.tag, f"#{attributes.get('id', '')}"}
    selectors.update(f".{name}" for name in attributes.get("class", "").split())
    for name, value in attributes.items():
        selectors.update((f"[{name}]", f"[{name}={value}]"))
    return selectors


def _parse_compound_selectors(selector: str) -> list[tuple[bool, list[str], list[str]]]:
    """Parse a selector into one ``(is_child, required, forbidden)`` tuple per compound selector.

    Returns an empty list if the selector uses unsupported syntax.
    """
    compounds, position = [(False, [], [])], 0
    while token := _SELECTOR_PART.match(selector, position):
        position, (_, required, forbidden) = token.end(), compounds[-1]
        if token["child"] or token["descendant"]:
            compounds.append((bool(token["child"]), [], []))
        else:
            (forbidden if token["negated"] else required).append(
                _normalize_simple_selector(token)
            )
    is_valid = position == len(selector) and all(
        required or forbidden for _, required, forbidden in compounds
    )
    return compounds if is_valid else []


def _normalize_simple_selector(token: re.Match[str]) -> str:
    if token["attribute"]:
        return f"[{token['attribute'].lower()}{'' if token['value'] is None else '=' + token['value']}]"
    return token["name"] or token["tag"].lower()


def _top_level_rules(sheet: str) -> Iterator[tuple[str, str]]:
    depth, start, selectors = 0, 0, ""
    for brace in re.finditer("[{}]", sheet):
        text = sheet[start : brace.start()]
        start = brace.end()
        if brace[0] == "{" and depth == 0:
            selectors = text.rpartition(";")[2].strip()
        elif brace[0] == "}" and depth == 1 and not selectors.startswith("@"):
            yield selectors, text
        depth = depth + 1 if brace[0] == "{" else max(depth - 1, 0)
