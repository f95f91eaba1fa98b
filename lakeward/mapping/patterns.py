"""Parse the datetime patterns used in mappings, such as ``YYYYMMdd HH.mm.ss``.

These follow the Joda-Time conventions, where ``YYYY`` is the calendar year and ``ZZ`` an offset
with a colon. Spark interprets both differently, so patterns are never passed to it directly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

from lakeward.errors import MappingError

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
WEEKDAY_NAMES = "monday tuesday wednesday thursday friday saturday sunday".split()


def _build_alternation(names: list[str], prefix_length: int | None = None) -> str:
    return f"(?i:{'|'.join(name[:prefix_length] for name in names)})"


# Maps each supported specifier to (datetime component, regex, fixed width or None).
_FORMAT_SPECIFIERS = {
    "YYYY": ("year", r"(?!0000)\d{4}", 4),
    "YY": ("short_year", r"\d\d", 2),
    "MMMM": ("month_name", _build_alternation(MONTH_NAMES), None),
    "MMM": ("month_name", _build_alternation(MONTH_NAMES, 3), 3),
    "MM": ("month", r"[01]\d", 2),
    "M": ("month", r"\d\d?", None),
    "dd": ("day", r"[0-3]\d", 2),
    "d": ("day", r"\d\d?", None),
    "DDD": ("day_of_year", r"[0-3]\d\d", 3),
    "D": ("day_of_year", r"\d{1,3}", None),
    "EEEE": ("weekday", _build_alternation(WEEKDAY_NAMES), None),
    "EEE": ("weekday", _build_alternation(WEEKDAY_NAMES, 3), 3),
    "E": ("weekday", _build_alternation(WEEKDAY_NAMES, 3), 3),
    "HH": ("hour", r"[01]\d|2[0-3]", 2),
    "H": ("hour", r"2[0-3]|[01]?\d", None),
    "hh": ("clock_hour", r"1[0-2]|0[1-9]", 2),
    "h": ("clock_hour", r"1[0-2]|0?[1-9]", None),
    "a": ("half_day", r"(?i:am|pm)", 2),
    "mm": ("minute", r"[0-5]\d", 2),
    "m": ("minute", r"[0-5]?\d", None),
    "ss": ("second", r"[0-5]\d", 2),
    "s": ("second", r"[0-5]?\d", None),
    **{
        "S" * digits: ("fraction", rf"\d{{{digits}}}", digits)
        for digits in range(1, 10)
    },
    "Z": ("zone", r"Z|[+-]\d\d[0-5]\d", None),
    "ZZ": ("zone", r"Z|[+-]\d\d:[0-5]\d", None),
    "ZZZ": ("zone", r"[A-Za-z][\w/+-]*", None),
}

_TOKEN_PATTERN = re.compile(
    r"(?P<letters>([A-Za-z])\2*)|''|'(?P<quoted>(?:[^']|'')+)'|.", re.DOTALL
)


class Token(NamedTuple):
    """A format specifier, or literal text when ``part`` is None."""

    text: str
    part: str | None
    regex: str
    width: int | None


@dataclass(frozen=True)
class TimePattern:
    """A validated datetime pattern, stored as a sequence of tokens."""

    tokens: tuple[Token, ...]

    @classmethod
    def parse(cls, pattern: str) -> TimePattern:
        """Split a pattern into tokens, rejecting unsupported specifiers."""
        tokens = tuple(
            _parse_token(match, pattern) for match in _TOKEN_PATTERN.finditer(pattern)
        )
        parts = [token.part for token in tokens if token.part]
        if not parts or len(parts) != len(set(parts)):
            raise MappingError(
                f"time pattern {pattern!r} must name each of its parts once"
            )
        return cls(tokens)

    @property
    def regex(self) -> str:
        """An anchored regex for this pattern, with one capture group per specifier."""
        fragments = (
            f"({token.regex})" if token.part else token.regex for token in self.tokens
        )
        return rf"\A{''.join(fragments)}\z"


def _parse_token(match: re.Match, pattern: str) -> Token:
    if letters := match["letters"]:
        spec = _FORMAT_SPECIFIERS.get(letters.replace("y", "Y"))
        if spec is None:
            raise MappingError(
                f"time pattern {pattern!r} has unsupported letters {letters!r}"
            )
        return Token(letters, *spec)
    if match[0] == "'":
        raise MappingError(f"time pattern {pattern!r} has an unclosed quote")
    literal = (match["quoted"] or match[0]).replace("''", "'")
    return Token(literal, None, re.escape(literal), len(literal))
