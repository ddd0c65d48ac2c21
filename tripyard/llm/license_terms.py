"""License classification and SPDX expression evaluation."""

import re
from collections.abc import Iterator
from enum import IntEnum


class LicenseCategory(IntEnum):
    """License categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    UNKNOWN = 4
    RESTRICTED = 5
    PROPRIETARY = 6


# Category of each license family, keyed by SPDX identifier prefix.
FAMILIES = {
    **dict.fromkeys(
        ["cc0", "unlicense", "public-domain"], LicenseCategory.PUBLIC_DOMAIN
    ),
    **dict.fromkeys(
        ["mit", "apache", "bsd", "0bsd", "isc", "zlib", "bsl"],
        LicenseCategory.PERMISSIVE,
    ),
    **dict.fromkeys(["cc-by", "odc-by", "psf", "python"], LicenseCategory.PERMISSIVE),
    **dict.fromkeys(["lgpl", "mpl", "epl", "cddl"], LicenseCategory.WEAK_COPYLEFT),
    **dict.fromkeys(
        ["gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"], LicenseCategory.COPYLEFT
    ),
    **dict.fromkeys(
        ["cc-by-nc", "cc-by-nd", "busl", "sspl"], LicenseCategory.RESTRICTED
    ),
    "proprietary": LicenseCategory.PROPRIETARY,
}
# Exceptions that let other code link to a copyleft work, and clauses that forbid selling a work.
_LINKING_EXCEPTIONS = (
    "classpath",
    "gcc",
    "llvm",
    "linux-syscall",
    "font",
    "autoconf",
    "bison",
)
_RESTRICTIVE_CLAUSES = ("commons-clause",)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(FAMILIES, key=len, reverse=True))})(?=$|[-+]|v?[0-9])"
)


def get_license_family(identifier: str) -> str:
    """Return a lowercase identifier's family, such as ``gpl`` for ``gpl-2.0+``, or ``unknown``."""
    match = _FAMILY_PATTERN.match(identifier)
    return match[1] if match else "unknown"


def to_postfix(expression: str) -> list[str]:
    """Convert to postfix with the shunting-yard algorithm. WITH binds tightest, then AND, then OR.

    Parsing is case-insensitive and stops at trailing prose or a comment terminator. Raises
    ``ValueError`` if an operand is missing or a parenthesis is left unclosed.
    """
    output, operators, needs_operand = [], [], True
    for token in _tokenize(expression.lower()):
        if needs_operand and token == "(":
            operators.append(token)
        elif needs_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            needs_operand = False
        elif not needs_operand and token in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
            needs_operand = True
        elif not needs_operand and token == ")":
            while operators and operators[-1] != "(":
                output.append(operators.pop())
            if not operators:
                break
            operators.pop()
        else:
            break
    if needs_operand or "(" in operators:
        raise ValueError("incomplete licence expression")
    return output + operators[::-1]


def evaluate_license_expression(expression: str) -> tuple[LicenseCategory, set[str]]:
    """Return an SPDX expression's effective category and the license families it references.

    OR takes the less restrictive operand, AND takes the more restrictive one, and WITH applies an
    exception to a license. Raises ``ValueError`` for a malformed expression.
    """
    stack: list[tuple[LicenseCategory, set[str], str | None]] = []
    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            family = get_license_family(token)
            stack.append(
                (FAMILIES.get(family, LicenseCategory.UNKNOWN), {family}, token)
            )
            continue
        (right, right_families, exception_id), (left, left_families, license_id) = (
            stack.pop(),
            stack.pop(),
        )
        if token != "with":
            category = min(left, right) if token == "or" else max(left, right)
            stack.append((category, left_families | right_families, None))
        elif license_id and exception_id:
            stack.append((_apply_exception(left, exception_id), left_families, None))
        else:
            raise ValueError("WITH takes one licence and one exception")
    return stack[0][:2]


def _tokenize(text: str) -> Iterator[str]:
    position = 0
    while match := _TOKEN_PATTERN.match(text, position):
        yield match[1]
        position = match.end()


def _apply_exception(category: LicenseCategory, exception_id: str) -> LicenseCategory:
    if exception_id.startswith(_RESTRICTIVE_CLAUSES):
        return max(category, LicenseCategory.RESTRICTED)
    if category == LicenseCategory.COPYLEFT and exception_id.startswith(
        _LINKING_EXCEPTIONS
    ):
        return LicenseCategory.WEAK_COPYLEFT
    return category
