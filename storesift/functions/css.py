"""Parser for the subset of CSS selectors supported by extraction fields."""

import re
from typing import NamedTuple

_NAME = r"-?[^\W\d][\w-]*+"
_CONDITION = re.compile(
    rf"""
    \#(?P<id>{_NAME})
    | \.(?P<word>{_NAME})
    | :not\(\#(?P<other_id>{_NAME})\)
    | \[(?P<attribute>{_NAME}) (?:\*=(?P<part>'[^']*'|"[^"]*"))? \]
    | (?P<last>:last-child)
    """,
    re.VERBOSE,
)
_STEP = re.compile(
    rf"(?=\S) (?:(?P<tag>{_NAME})|\*)? (?:{_CONDITION.pattern})*+ (?!\S)", re.VERBOSE
)

# In CSS, `[name*='']` matches nothing.
_NEVER_MATCH = r"[^\s\S]"


class AttributeCondition(NamedTuple):
    """A predicate that `attribute` exists and matches `pattern`, negated if `wanted` is false."""

    attribute: str
    pattern: str
    wanted: bool = True


class CompoundSelector(NamedTuple):
    """The conditions a single element must satisfy, such as `a.tag[href]`."""

    tag: str | None
    conditions: tuple[AttributeCondition, ...]
    last_child: bool


def parse_selector(css: str) -> list[CompoundSelector]:
    """Split a selector at its descendant combinators; raise ValueError if it is unsupported."""
    if _STEP.sub("", css).strip():
        raise ValueError(f"unsupported selector: {css!r}")
    return [_parse_compound_selector(match) for match in _STEP.finditer(css)]


def _parse_compound_selector(selector_match: re.Match) -> CompoundSelector:
    matches = list(_CONDITION.finditer(selector_match[0]))
    return CompoundSelector(
        tag=selector_match["tag"] and selector_match["tag"].lower(),
        conditions=tuple(
            _parse_condition(match) for match in matches if not match["last"]
        ),
        last_child=any(match["last"] for match in matches),
    )


def _parse_condition(match: re.Match) -> AttributeCondition:
    if match["word"]:
        return AttributeCondition("class", rf"(^|\s){match['word']}(\s|$)")
    if match["part"]:
        return AttributeCondition(
            match["attribute"].lower(), re.escape(match["part"][1:-1]) or _NEVER_MATCH
        )
    if match["attribute"]:
        return AttributeCondition(match["attribute"].lower(), "")
    return AttributeCondition(
        "id", f"^{match['id'] or match['other_id']}$", wanted=bool(match["id"])
    )
