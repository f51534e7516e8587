"""Time arithmetic that does not depend on the session time zone.

All window and day boundaries are computed on epoch milliseconds, so results
are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
DAY_MS = 86_400_000

# Window size and grace of the windowed mean: 30 minutes, and the default
# grace of one day minus the window size (23 h 30 min).
DEFAULT_WINDOW = "30 minutes"
DAY = "24 hours"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_ms(text: str | int) -> int:
    """Parse a duration such as ``"30 minutes"`` or ``"23 h 30 min"`` into ms.

    Integers are taken as milliseconds already.
    """
    if isinstance(text, int):
        return text
    units = {
        "ms": 1, "millisecond": 1, "milliseconds": 1,
        "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
        "m": MINUTE_MS, "min": MINUTE_MS, "minute": MINUTE_MS, "minutes": MINUTE_MS,
        "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
        "d": DAY_MS, "day": DAY_MS, "days": DAY_MS,
    }
    parts = text.replace(",", " ").split()
    total, i = 0, 0
    while i < len(parts):
        number = float(parts[i])
        unit = parts[i + 1].lower() if i + 1 < len(parts) else "ms"
        if unit not in units:
            raise ValueError(f"unknown duration unit in {text!r}")
        total += int(number * units[unit])
        i += 2
    return total


def default_grace_ms(size: str | int) -> int:
    """Grace that follows from a window size: ``max(24 h - size, 0)``."""
    return max(DAY_MS - duration_ms(size), 0)


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, dropping sub-millisecond digits."""
    return F.unix_millis(_col(ts))


def truncate_ms(ts: str | Column) -> Column:
    """The timestamp truncated to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(_col(ts)))


def floor_ms(ms: str | Column, step_ms: int) -> Column:
    """Floor epoch milliseconds to a multiple of ``step_ms`` counted from the epoch."""
    m = _col(ms)
    return m - F.pmod(m, F.lit(step_ms))


def window_start_ms(ts: str | Column, size: str | int = DEFAULT_WINDOW) -> Column:
    """Start (epoch ms) of the epoch-aligned tumbling window holding ``ts``."""
    return floor_ms(epoch_ms(ts), duration_ms(size))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    ms = epoch_ms(ts)
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int"))
