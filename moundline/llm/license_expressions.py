"""Licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``, and how restrictive they are."""

import re
from collections.abc import Iterable
from typing import NamedTuple

PUBLIC_DOMAIN = 0.05
PERMISSIVE = 0.1
ATTRIBUTION = 0.2
WEAK_COPYLEFT = 0.4
UNKNOWN = 0.5
COPYLEFT = 0.7
NONCOMMERCIAL = 0.9
PROPRIETARY = 1.0

# Restriction score of each license family, keyed by lowercase identifier prefix.
_RESTRICTIONS = {
    "0bsd": PUBLIC_DOMAIN,
    "cc0": PUBLIC_DOMAIN,
    "unlicense": PUBLIC_DOMAIN,
    "apache": PERMISSIVE,
    "bsd": PERMISSIVE,
    "isc": PERMISSIVE,
    "mit": PERMISSIVE,
    "zlib": PERMISSIVE,
    "cc-by": ATTRIBUTION,
    "epl": WEAK_COPYLEFT,
    "lgpl": WEAK_COPYLEFT,
    "mpl": WEAK_COPYLEFT,
    "agpl": COPYLEFT,
    "cc-by-sa": COPYLEFT,
    "gfdl": COPYLEFT,
    "gpl": COPYLEFT,
    "cc-by-nc": NONCOMMERCIAL,
    "cc-by-nd": NONCOMMERCIAL,
    "reserved": PROPRIETARY,
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|\S")


class LicenseTerms(NamedTuple):
    """An evaluated expression: its restriction score from 0 to 1 and the licenses it references."""

    restriction: float
    licenses: frozenset[str]


def get_restriction(identifier: str) -> float:
    """Return the restriction score of the most specific known family matching a lowercase identifier."""
    parts = identifier.rstrip("+").split("-", 3)
    families = ("-".join(parts[:n_parts]) for n_parts in range(len(parts), 0, -1))
    return next(
        (_RESTRICTIONS[family] for family in families if family in _RESTRICTIONS),
        UNKNOWN,
    )


def evaluate(text: str) -> LicenseTerms:
    """Evaluate the expression at the start of ``text``, ignoring case. Raises ``ValueError`` if it is malformed.

    OR offers a choice, so it takes the less restrictive operand. AND requires both, so it takes the more restrictive.
    WITH grants an exception, which downgrades copyleft to weak copyleft. Precedence is WITH, then AND, then OR.
    """
    stack: list[LicenseTerms] = []
    for token in _to_postfix(match[0] for match in _TOKEN.finditer(text.lower())):
        if token not in _PRECEDENCE:
            stack.append(LicenseTerms(get_restriction(token), frozenset([token])))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(
                left._replace(restriction=WEAK_COPYLEFT)
                if left.restriction == COPYLEFT
                else left
            )
        else:
            combine = min if token == "or" else max
            stack.append(
                LicenseTerms(
                    combine(left.restriction, right.restriction),
                    left.licenses | right.licenses,
                )
            )
    return stack.pop()


def _to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert to postfix with the shunting-yard algorithm, stopping at the first unexpected token, such as ``*/``."""
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand = True

    def pop_operators(min_precedence: int) -> None:
        while (
            operator_stack and _PRECEDENCE.get(operator_stack[-1], 0) >= min_precedence
        ):
            output.append(operator_stack.pop())

    for token in tokens:
        if expects_operand and token == "(":
            operator_stack.append(token)
        elif (
            expects_operand
            and token.isascii()
            and token[0].isalnum()
            and token not in _PRECEDENCE
        ):
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            pop_operators(_PRECEDENCE[token])
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and "(" in operator_stack:
            pop_operators(1)
            operator_stack.pop()
        else:
            break
    pop_operators(1)
    if expects_operand or operator_stack:
        raise ValueError("A licence or a closing bracket is missing")
    return output
