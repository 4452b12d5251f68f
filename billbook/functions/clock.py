"""The report clock.

Jobs never read the wall clock: each takes ``as_of``, a UTC timestamp, and
derives "today" from it. Date windows are computed here on the driver as plain
literals so Catalyst can push them into the Parquet scan.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime

# Clock used when a job is run without an explicit ``as_of``: the end of the
# bundled example data's billing month.
DEFAULT_AS_OF = "2024-01-31 12:00:00"


def report_clock(as_of=None) -> datetime:
    """``as_of`` as a naive UTC datetime (string, date or datetime accepted)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, date):
        return datetime(as_of.year, as_of.month, as_of.day)
    text = str(as_of).strip().replace("T", " ").rstrip("Z")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"cannot read as_of {as_of!r}")


def clock_text(as_of=None) -> str:
    return report_clock(as_of).strftime("%Y-%m-%d %H:%M:%S.%f")


def month_start(clock: datetime) -> datetime:
    return datetime(clock.year, clock.month, 1)


def add_calendar_months(value: datetime, months: int, clamp: bool = False) -> datetime:
    """Shift by calendar months; with ``clamp`` the day is cut to the month's end."""
    index = value.year * 12 + (value.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    day = min(value.day, last) if clamp else value.day
    if day > last:
        raise ValueError("day overflows the month; use clamp=True")
    return value.replace(year=year, month=month + 1, day=day)
