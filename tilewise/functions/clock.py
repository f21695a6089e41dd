"""Wall-clock arithmetic on ``timestamp_ntz``.

Spark's ``date_trunc``, ``unix_seconds`` and ``date_format`` use the session time zone and shift
timestamps that fall in a daylight saving gap. These expressions ignore time zones: every day has 24 hours.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds(ts: str) -> str:
    """Return the whole seconds since 1970-01-01 00:00:00."""
    return seconds_between(_EPOCH, ts)


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"CAST({end} - {start} AS BIGINT)"


def from_seconds(value: str) -> str:
    """Convert epoch seconds to a timestamp. The inverse of :func:`seconds`."""
    return f"({_EPOCH} + CAST({value} AS INTERVAL SECOND))"


def micros(ts: str) -> str:
    """Return the microseconds since 1970-01-01 00:00:00."""
    return f"CAST(CAST({ts} - {_EPOCH} AS DECIMAL(19, 6)) * 1000000 AS BIGINT)"


def from_micros(value: str) -> str:
    """Convert epoch microseconds to a timestamp. The inverse of :func:`micros`."""
    return from_seconds(f"{value} * 0.000001")


def slot(ts: str, slot_seconds: int) -> str:
    """Return the index of the fixed-length time slot that contains the timestamp."""
    return f"floor({seconds(ts)} / {slot_seconds})"


def month(value: str) -> str:
    """Format a date or wall-clock timestamp as ``yyyy-MM``."""
    return f"substring_index(CAST(CAST({value} AS DATE) AS STRING), '-', 2)"


def year_month_key(value: str) -> str:
    """Return the month as the integer ``yyyyMM``, which is cheaper to compute than the string form."""
    return f"(year({value}) * 100 + month({value}))"


@dataclass(frozen=True)
class Period:
    """An inclusive date range whose days are numbered from 1."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    @property
    def days(self) -> int:
        return self.number_of(self.last)

    def number_of(self, day: date) -> int:
        return (day - self.first).days + 1

    def day_sql(self, ts: str) -> str:
        """Return SQL for a timestamp's day number, which is below 1 or above :attr:`days` outside the period."""
        return f"(datediff(CAST({ts} AS DATE), DATE '{self.first}') + 1)"

    def date_sql(self, day: str) -> str:
        """Return SQL that converts a day number to a date."""
        return f"date_add(DATE '{self.first}', {day} - 1)"

    def months(self) -> list[str]:
        """List every month that overlaps the period, as ``yyyy-MM``."""
        first, last = (day.year * 12 + day.month - 1 for day in (self.first, self.last))
        return [
            f"{index // 12:04d}-{index % 12 + 1:02d}"
            for index in range(first, last + 1)
        ]
