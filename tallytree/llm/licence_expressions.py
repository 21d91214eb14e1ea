"""Parse and evaluate SPDX expressions like ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Callable
from enum import IntEnum
from typing import NamedTuple

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[.:-]+[a-z0-9]+)*\+?)")


class LicenceCategory(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5
    PROPRIETARY = 6


class Evaluation(NamedTuple):
    """The least restrictive category that satisfies an expression, and its licence identifiers."""

    terms: LicenceCategory
    identifiers: frozenset[str]


class MalformedExpression(ValueError):
    """Raised when an operator lacks a valid operand or a parenthesis is unclosed."""


def to_postfix(line: str) -> list[str]:
    """Convert the expression at the start of a lower-case line to postfix (shunting-yard).

    WITH has the highest precedence, then AND, then OR. Tags are often embedded in comments or
    prose, so parsing stops at the first token that cannot continue a complete expression.
    """
    output = []
    operator_stack = []
    expects_operand = True
    depth = 0
    pos = 0
    while match := _TOKEN_PATTERN.match(line, pos):
        token, pos = match[1], match.end()
        if expects_operand == (token in _PRECEDENCE or token == ")") or (
            token == ")" and not depth
        ):
            break
        if token == "(":
            operator_stack.append(token)
            depth += 1
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        else:
            output.append(token)
            expects_operand = False
    if expects_operand or depth:
        raise MalformedExpression(line[:pos])
    return output + operator_stack[::-1]


def evaluate(
    postfix: list[str], get_category: Callable[[str], LicenceCategory]
) -> Evaluation:
    """Evaluate a postfix licence expression.

    OR takes the less restrictive operand and AND the more restrictive. A WITH exception downgrades
    copyleft to weak copyleft.
    """
    stack: list[Evaluation] = []
    for prev_token, token in zip([None, *postfix], postfix):
        if token not in _PRECEDENCE:
            stack.append(Evaluation(get_category(token), frozenset([token])))
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            category = (min if token == "or" else max)(left.terms, right.terms)
            stack.append(Evaluation(category, left.identifiers | right.identifiers))
        elif prev_token in _PRECEDENCE:
            raise MalformedExpression(
                "WITH must be followed by the name of one exception"
            )
        else:
            is_copyleft = left.terms == LicenceCategory.COPYLEFT
            stack.append(
                left._replace(terms=LicenceCategory.WEAK_COPYLEFT)
                if is_copyleft
                else left
            )
    return stack[0]
