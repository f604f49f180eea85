"""SPDX licence expressions such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND Zlib``."""

from __future__ import annotations

import re
from enum import IntEnum
from typing import NamedTuple


class LicenseCategory(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5


# Families of licence identifiers. A label is assigned to a family by longest prefix match.
FAMILIES_BY_CATEGORY = {
    LicenseCategory.PUBLIC_DOMAIN: "cc0 unlicense 0bsd pddl public-domain",
    LicenseCategory.PERMISSIVE: "mit apache bsd isc zlib bsl psf python postgresql x11 cc-by odc-by",
    LicenseCategory.WEAK_COPYLEFT: "lgpl mpl epl cddl",
    LicenseCategory.COPYLEFT: "gpl agpl gfdl eupl odbl cc-by-sa",
    LicenseCategory.RESTRICTED: "cc-by-nc cc-by-nd busl sspl all-rights-reserved",
}
CATEGORY_BY_FAMILY = {
    family: category
    for category, families in FAMILIES_BY_CATEGORY.items()
    for family in families.split()
}

# Exceptions that let other works link to a copyleft one.
LINKING_EXCEPTION = re.compile("classpath|gcc|llvm|linking|syscall|font|bison|autoconf")

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.:+-]*(?<![.:-]))")


class LicenseGrant(NamedTuple):
    """The licences in an expression and the least restrictive category that satisfies it."""

    labels: list[str]
    terms: LicenseCategory


def normalize_license_id(identifier: str) -> str:
    """Shorten a lower-case identifier to its canonical label: ``gpl-3.0-or-later`` becomes ``gpl-3``."""
    return re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier, count=1)


def get_license_category(label: str) -> LicenseCategory:
    parts = label.split("-", 3)[:3]
    families = ("-".join(parts[:count]) for count in range(len(parts), 0, -1))
    return next(
        (
            CATEGORY_BY_FAMILY[family]
            for family in families
            if family in CATEGORY_BY_FAMILY
        ),
        LicenseCategory.UNKNOWN,
    )


def to_postfix(text: str, start: int = 0) -> list[str] | None:
    """Convert the expression at ``start`` to postfix with the shunting-yard algorithm, or return None if malformed.

    Parsing stops at the end of the line, or where anything but an operator follows a complete expression.
    """
    output = []
    operator_stack = []
    expects_operand = True
    while match := TOKEN.match(text, start):
        token, start = match[1].lower(), match.end()
        if expects_operand:
            if token in PRECEDENCE or token == ")":
                return None
            (operator_stack if token == "(" else output).append(token)
            expects_operand = token == "("
        elif token in PRECEDENCE or token == ")":
            while (
                operator_stack
                and operator_stack[-1] != "("
                and PRECEDENCE[operator_stack[-1]] >= PRECEDENCE.get(token, 0)
            ):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
                expects_operand = True
            elif operator_stack:
                operator_stack.pop()
            else:
                break
        else:
            break
    return (
        None
        if expects_operand or "(" in operator_stack
        else output + operator_stack[::-1]
    )


def evaluate(postfix: list[str]) -> LicenseGrant:
    """Evaluate a postfix licence expression.

    ``OR`` takes the less restrictive category and ``AND`` the more restrictive. ``WITH`` downgrades copyleft to weak
    copyleft if its right operand is a linking exception.
    """
    stack: list[LicenseGrant] = []
    for token in postfix:
        if token not in PRECEDENCE:
            stack.append(
                LicenseGrant(
                    [normalize_license_id(token)],
                    get_license_category(normalize_license_id(token)),
                )
            )
            continue
        right, (labels, category) = stack.pop(), stack.pop()
        if token != "with":
            labels += right.labels
            category = (
                min(category, right.terms)
                if token == "or"
                else max(category, right.terms)
            )
        elif category == LicenseCategory.COPYLEFT and LINKING_EXCEPTION.search(
            right.labels[0]
        ):
            category = LicenseCategory.WEAK_COPYLEFT
        stack.append(LicenseGrant(labels, category))
    return stack.pop()
