"""Time helpers: ``as_of`` literals and epoch-millisecond conversions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgate.config import DEFAULT_AS_OF

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def as_datetime(as_of: datetime | str | None) -> datetime:
    """A UTC datetime from a datetime, ISO text or None (the default as_of)."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def ts(as_of: datetime | str | None, minus: timedelta = timedelta(0)) -> Column:
    """TIMESTAMP literal of ``as_of - minus``; a literal keeps filters pushable."""
    return F.lit(as_datetime(as_of) - minus)


def epoch_ms(as_of: datetime | str | None) -> int:
    return int(as_datetime(as_of).timestamp() * 1000)


def millis(c: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, microseconds dropped."""
    return F.unix_millis(F.col(c) if isinstance(c, str) else c)
