"""Licence definitions and an SPDX expression evaluator.

Supports expressions such as `MIT OR (GPL-2.0 WITH Font-exception-2.0)`.

Restriction scores range from 0 (no conditions) to 1 (no reuse). OR takes the minimum because the
user may choose either licence. AND takes the maximum because both apply. WITH followed by a known
exception downgrades copyleft to weak copyleft.
"""

import re
from typing import NamedTuple

PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
LIMITED_USE = 0.8
CLOSED = 1.0
UNKNOWN = "unknown"


class Licence(NamedTuple):
    """A licence family with its restriction score, SPDX identifiers and notice phrases."""

    restriction: float
    identifiers: tuple[str, ...]
    notices: tuple[str, ...]


LICENCES = {
    "cc0": Licence(PUBLIC_DOMAIN, ("CC0-1.0",), ("creative commons zero",)),
    "unlicense": Licence(
        PUBLIC_DOMAIN, ("Unlicense",), ("free and unencumbered software",)
    ),
    "mit": Licence(
        PERMISSIVE,
        ("MIT",),
        ("mit license", "mit licence", "permission is hereby granted free"),
    ),
    "apache": Licence(
        PERMISSIVE, ("Apache-1.1", "Apache-2.0"), ("apache license", "apache licence")
    ),
    "bsd": Licence(
        PERMISSIVE,
        ("0BSD", "BSD-2-Clause", "BSD-3-Clause"),
        ("bsd license", "redistribution and use in source and binary forms"),
    ),
    "isc": Licence(PERMISSIVE, ("ISC",), ("isc license",)),
    "cc-by": Licence(
        PERMISSIVE, ("CC-BY-3.0", "CC-BY-4.0"), ("creative commons attribution 4",)
    ),
    "mpl": Licence(WEAK_COPYLEFT, ("MPL-1.1", "MPL-2.0"), ("mozilla public license",)),
    "epl": Licence(WEAK_COPYLEFT, ("EPL-1.0", "EPL-2.0"), ("eclipse public license",)),
    "lgpl": Licence(
        WEAK_COPYLEFT, ("LGPL-2.1", "LGPL-3.0"), ("lesser general public license",)
    ),
    "gpl": Licence(
        COPYLEFT, ("GPL-2.0", "GPL-3.0"), ("general public license", "gnu gpl")
    ),
    "agpl": Licence(COPYLEFT, ("AGPL-3.0",), ("affero general public license",)),
    "cc-by-sa": Licence(
        COPYLEFT,
        ("CC-BY-SA-3.0", "CC-BY-SA-4.0"),
        ("cc by sa", "attribution sharealike"),
    ),
    "cc-by-nc": Licence(
        LIMITED_USE,
        ("CC-BY-NC-4.0", "CC-BY-NC-ND-4.0", "CC-BY-NC-SA-4.0"),
        ("cc by nc", "attribution noncommercial"),
    ),
    "cc-by-nd": Licence(
        LIMITED_USE, ("CC-BY-ND-4.0",), ("cc by nd", "attribution noderivatives")
    ),
    "proprietary": Licence(CLOSED, (), ("all rights reserved",)),
    UNKNOWN: Licence(CLOSED, (), ()),
}
EXCEPTIONS = {
    "autoconf-exception-3.0",
    "bison-exception-2.2",
    "classpath-exception-2.0",
    "font-exception-2.0",
    "gcc-exception-3.1",
    "linux-syscall-note",
    "llvm-exception",
}

_LABELS = {
    name.lower(): label
    for label, family in LICENCES.items()
    for name in family.identifiers
}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?")
_VERSION_RANGE = re.compile(r"(\+|-only|-or-later)$")


class LicenceTerms(NamedTuple):
    """The restriction score and licence labels of an evaluated expression."""

    restriction: float
    labels: frozenset[str]


def evaluate(expression: str) -> LicenceTerms:
    """Evaluate an SPDX expression case-insensitively. Raises ValueError if it is malformed."""
    operands: list[str | LicenceTerms] = []
    for token in to_postfix(expression):
        if token in _PRECEDENCE:
            right, left = operands.pop(), operands.pop()
            operands.append(_apply_operator(token, left, right))
        else:
            operands.append(token)
    return _resolve_terms(operands.pop())


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to postfix tokens (shunting-yard), skipping comment delimiters."""
    output: list[str] = []
    operator_stack = ["("]
    expects_operand = True
    for token in [*_TOKEN.findall(expression.lower()), ")"]:
        follows_operand = token == ")" or token in _PRECEDENCE
        if follows_operand == expects_operand or not operator_stack:
            raise ValueError(f"malformed licence expression: {expression!r}")
        expects_operand = token == "(" or token in _PRECEDENCE
        while follows_operand and _PRECEDENCE.get(
            operator_stack[-1], -1
        ) >= _PRECEDENCE.get(token, 0):
            output.append(operator_stack.pop())
        if token == ")":
            operator_stack.pop()
        elif expects_operand:
            operator_stack.append(token)
        else:
            output.append(token)
    if operator_stack:
        raise ValueError(f"unclosed parenthesis in licence expression: {expression!r}")
    return output


def _apply_operator(
    operator: str, left: str | LicenceTerms, right: str | LicenceTerms
) -> LicenceTerms:
    if operator != "with":
        left = _resolve_terms(left)
        right = _resolve_terms(right)
        combine = min if operator == "or" else max
        return LicenceTerms(
            combine(left.restriction, right.restriction), left.labels | right.labels
        )
    if not isinstance(left, str) or not isinstance(right, str):
        raise ValueError("WITH joins one licence and one exception")
    terms = _resolve_terms(left)
    exception_applies = right in EXCEPTIONS and terms.restriction == COPYLEFT
    return LicenceTerms(WEAK_COPYLEFT, terms.labels) if exception_applies else terms


def _resolve_terms(operand: str | LicenceTerms) -> LicenceTerms:
    if not isinstance(operand, str):
        return operand
    label = _LABELS.get(_VERSION_RANGE.sub("", operand), UNKNOWN)
    return LicenceTerms(LICENCES[label].restriction, frozenset([label]))
