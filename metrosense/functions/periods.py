"""Calendar periods: a year, optionally narrowed to a month, day, hour or minute.

A period is half-open, ``[start, end)``, so fractional seconds are kept; the
inclusive end that reports echo is ``end - 1 second``. A part is ignored when a
coarser part is absent, and no year means no period at all (every row).

Zoned periods are given in a local zone (Melbourne by default) and compared
against UTC instants. The bounds are converted once, on the Spark driver, as two
literals, never the column: a local time that a clock change skips or repeats
is read as standard time."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MELBOURNE = "Australia/Melbourne"
ONE_SECOND = timedelta(seconds=1)


@dataclass(frozen=True)
class Period:
    year: int | None = None
    month: int | None = None
    day: int | None = None
    hour: int | None = None
    minute: int | None = None

    def effective(self) -> "Period":
        """Drop every part whose coarser part is absent."""
        if self.year is None:
            return Period()
        if self.month is None:
            return Period(self.year)
        if self.day is None:
            return Period(self.year, self.month)
        if self.hour is None:
            return Period(self.year, self.month, self.day)
        return Period(self.year, self.month, self.day, self.hour, self.minute)

    @property
    def grain(self) -> str | None:
        p = self.effective()
        for name in ("minute", "hour", "day", "month", "year"):
            if getattr(p, name) is not None:
                return name
        return None

    def bounds(self) -> tuple[datetime, datetime] | None:
        """``(start, end)`` as naive wall-clock datetimes, end exclusive; None if no year."""
        p = self.effective()
        if p.year is None:
            return None
        for name in ("year", "month", "day", "hour", "minute"):
            value = getattr(p, name)
            if value is not None and not isinstance(value, int):
                raise ValueError(f"{name} must be an integer, got {value!r}")
        if not 1 <= p.year <= 9998:
            raise ValueError(f"year out of range: {p.year}")
        if p.month is None:
            return datetime(p.year, 1, 1), datetime(p.year + 1, 1, 1)
        if not 1 <= p.month <= 12:
            raise ValueError(f"month out of range: {p.month}")
        if p.day is None:
            start = datetime(p.year, p.month, 1)
            end = datetime(p.year + (p.month == 12), p.month % 12 + 1, 1)
            return start, end
        month_days = calendar.monthrange(p.year, p.month)[1]
        if not 1 <= p.day <= month_days:
            raise ValueError(f"day out of range for {p.year}-{p.month:02d}: {p.day}")
        if p.hour is None:
            start = datetime(p.year, p.month, p.day)
            return start, start + timedelta(days=1)
        if not 0 <= p.hour <= 23:
            raise ValueError(f"hour out of range: {p.hour}")
        if p.minute is None:
            start = datetime(p.year, p.month, p.day, p.hour)
            return start, start + timedelta(hours=1)
        if not 0 <= p.minute <= 59:
            raise ValueError(f"minute out of range: {p.minute}")
        start = datetime(p.year, p.month, p.day, p.hour, p.minute)
        return start, start + timedelta(minutes=1)

    def echo(self) -> tuple[datetime | None, datetime | None]:
        """First instant and last whole second, as reports show them."""
        b = self.bounds()
        if b is None:
            return None, None
        return b[0], b[1] - ONE_SECOND


def local_to_utc(local: datetime, zone: str = MELBOURNE) -> datetime:
    """Naive local wall-clock time -> aware UTC datetime.

    Skipped and repeated local times are read as standard time (the offset with
    no daylight saving)."""
    tz = ZoneInfo(zone)
    early = local.replace(tzinfo=tz, fold=0)
    late = local.replace(tzinfo=tz, fold=1)
    chosen = early
    if early.utcoffset() != late.utcoffset():
        chosen = early if early.dst() == timedelta(0) else late
    return (local - chosen.utcoffset()).replace(tzinfo=timezone.utc)


def zoned_bounds(period: Period, zone: str = MELBOURNE) -> tuple[datetime, datetime] | None:
    """UTC ``[start, end)`` of a local period: the first and last local seconds
    are converted, and one second is added to the last."""
    b = period.bounds()
    if b is None:
        return None
    start, end = b
    return local_to_utc(start, zone), local_to_utc(end - ONE_SECOND, zone) + ONE_SECOND


def ntz_literal(value: datetime | None) -> Column:
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S}'")


def instant_literal(value: datetime) -> Column:
    """An aware datetime as a TIMESTAMP literal (independent of the session zone)."""
    return F.lit(value.astimezone(timezone.utc))


def in_local_period(ts: Column, period: Period) -> Column:
    """Predicate: zoneless ``ts`` lies in ``period`` (true for every row,
    unparseable times included, when the period has no year)."""
    b = period.bounds()
    if b is None:
        return F.lit(True)
    return (ts >= ntz_literal(b[0])) & (ts < ntz_literal(b[1]))


def in_zoned_period(ts: Column, period: Period, zone: str = MELBOURNE) -> Column:
    """Predicate: instant ``ts`` lies in the local ``period`` of ``zone``."""
    b = zoned_bounds(period, zone)
    if b is None:
        return F.lit(True)
    return (ts >= instant_literal(b[0])) & (ts < instant_literal(b[1]))


def text_range(text: Column, period: Period, fmt: str, widen: timedelta = timedelta(0)) -> Column | None:
    """A pushable necessary condition on fixed-width time text.

    For texts whose lexical order is their time order (``yyyyMMddHHmmss``,
    ``yyyy-MM-ddTHH:mm:ss``), this lets Parquet skip row groups by min/max
    statistics. The exact parsed test is always applied as well. ``widen``
    loosens the range (for texts carrying a zone offset)."""
    b = period.bounds()
    if b is None:
        return None
    lo = (b[0] - widen).strftime(fmt)
    hi = (b[1] + widen).strftime(fmt)
    return (text >= F.lit(lo)) & (text < F.lit(hi))


def truncate_local(ts: Column, grain: str) -> Column:
    """Zoneless timestamp truncated to ``hour``, ``day`` or ``month``.

    Built from calendar parts rather than ``date_trunc``, which returns a
    zoned timestamp and would read the wall-clock value in the session zone."""
    y, m, d = F.year(ts), F.month(ts), F.dayofmonth(ts)
    zero = F.lit(0)
    if grain == "hour":
        parts = [y, m, d, F.hour(ts), zero, zero]
    elif grain == "day":
        parts = [y, m, d, zero, zero, zero]
    elif grain == "month":
        parts = [y, m, F.lit(1), zero, zero, zero]
    else:
        raise ValueError(f"grain must be 'hour', 'day' or 'month', got {grain!r}")
    return F.make_timestamp_ntz(*parts)
