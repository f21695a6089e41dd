"""Parsing and validation of numbers, points, rectangles and timestamps in raw text."""

from __future__ import annotations

import sys
from collections.abc import Sequence

# Patterns for the text formats. Characters up to U+0020 count as whitespace. The quantifiers are
# possessive, so matching takes linear time even on long malformed lines.
BLANKS_PATTERN = r"[\x00-\x20]*+"
NUMBER_PATTERN = (
    BLANKS_PATTERN
    + r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
    + BLANKS_PATTERN
)
TIMESTAMP_PATTERN = (
    BLANKS_PATTERN + r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d" + BLANKS_PATTERN
)


def is_blank(text: str) -> str:
    """Test whether the text is null, empty or only whitespace."""
    return rf"({text} IS NULL OR {text} RLIKE r'\A{BLANKS_PATTERN}\z')"


def is_finite(*values: str) -> str:
    """Test that no value is infinite or NaN. Relies on Spark ordering NaN above every number."""
    return (
        "("
        + " AND ".join(f"abs({value}) <= {sys.float_info.max!r}D" for value in values)
        + ")"
    )


def token(text: str, index: int, separator: str = ",") -> str:
    """Extract the token at the zero-based ``index``, or an empty string if it is out of range."""
    if index == 0:
        return f"substring_index({text}, '{separator}', 1)"
    # Append a separator so that an out-of-range index gives an empty string instead of the last token.
    prefix = (
        f"substring_index(concat({text}, '{separator}'), '{separator}', {index + 1})"
    )
    return f"substring_index({prefix}, '{separator}', -1)"


def token_as_double(text: str, index: int) -> str:
    """Cast the comma-separated token at the zero-based ``index`` to a double; see :func:`starts_with_numbers`."""
    return f"try_cast({token(text, index)} AS DOUBLE)"


def starts_with_numbers(text: str, values: Sequence[str]) -> str:
    """Test whether the leading tokens, which cast to ``values``, are finite numbers in decimal notation.

    The cast alone also accepts ``1d`` and ``0x1p3``. Both contain a letter, so only text with a character
    above ``9`` is matched against the full pattern, which is as expensive as the casts.
    """
    pattern = ",".join([NUMBER_PATTERN] * len(values))
    return rf"({is_finite(*values)} AND ({text} RLIKE r'\A[\x00-9]*\z' OR {text} RLIKE r'\A{pattern}(?:,|\z)'))"


def number(text: str) -> str:
    """Parse the whole text as a finite double, or return null if it is invalid."""
    value = f"try_cast({text} AS DOUBLE)"
    return rf"IF({text} RLIKE r'\A{NUMBER_PATTERN}\z' AND {is_finite(value)}, {value}, NULL)"


def time(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``, or return null if it is invalid."""
    return rf"IF({text} RLIKE r'\A{TIMESTAMP_PATTERN}\z', try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def strip_parentheses(text: str) -> str:
    """Remove parentheses, turning a trip's ``(x,y)`` into ``x,y``."""
    return f"replace(replace({text}, '('), ')')"


def has_fields(text: str, separator: str, count: int) -> str:
    """Test whether splitting on ``separator`` gives at least ``count`` fields."""
    return f"(size(split({text}, '{separator}', {count})) = {count})"
