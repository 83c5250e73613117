"""Regex detection of PII in standard formats: email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of a text, measured in code points."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _has_valid_octets(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(_extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


class _PatternRule(NamedTuple):
    kind: str
    clues: str
    pattern: regex.Pattern
    has_shape: Callable[[str], bool]


_DIGIT_CHARS = "0123456789"

# Every match contains one of the ``clues`` characters, so they serve as a prefilter.
# (*SKIP) skips an entire run of characters on failure, which keeps matching linear on long runs.
_RULES = (
    _PatternRule(
        "email",
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    _PatternRule(
        "ip",
        _DIGIT_CHARS,
        regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
        _has_valid_octets,
    ),
    _PatternRule(
        "card",
        _DIGIT_CHARS,
        regex.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda value: 14 <= len(_extract_digits(value)) <= 19,
    ),
    _PatternRule(
        "phone",
        "+",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
)
PII_KINDS = [rule.kind for rule in _RULES]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost matches of each kind that pass format validation, without applying the Luhn check."""
    for rule in _RULES:
        if any(char in text for char in rule.clues):
            matches = rule.pattern.finditer(text)
            yield from (
                Span(rule.kind, *match.span())
                for match in matches
                if rule.has_shape(match[0])
            )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the candidate spans, excluding card numbers that fail the Luhn check."""
    return [
        span
        for span in find_candidate_spans(text)
        if span.kind != "card" or passes_luhn(text[span.start : span.end])
    ]
