"""Epoch-aligned tumbling windows and the count / sum / mean aggregate.

A window is ``[start, start + size)`` with ``start`` a multiple of ``size``
counted from 1970-01-01 00:00 UTC.  The aggregate keeps a count and a sum per
key and window; Spark computes it as a partial aggregate before the shuffle
and a final one after, so only one row per key and window and map task
crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogflow.functions import times


def with_window(
    df: DataFrame, size: str | int = times.DEFAULT_WINDOW, ts: str = "ts", prefix: str = "window"
) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for the tumbling window holding ``ts``."""
    size_ms = times.duration_ms(size)
    start_ms = times.window_start_ms(ts, size_ms)
    return df.withColumns({
        f"{prefix}_start": F.timestamp_millis(start_ms),
        f"{prefix}_end": F.timestamp_millis(start_ms + F.lit(size_ms)),
    })


def window_totals(
    readings: DataFrame,
    size: str | int = times.DEFAULT_WINDOW,
    keys: Sequence[str] = ("city",),
    value: str = "aqi",
) -> DataFrame:
    """Count ``n`` and sum ``total`` of readings per key and tumbling window."""
    windowed = with_window(readings, size)
    return windowed.groupBy(*keys, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(value).alias("total"),
    )


def with_mean(totals: DataFrame) -> DataFrame:
    """``mean_aqi = total / n`` in double arithmetic; ``n`` is never 0."""
    return totals.withColumn("mean_aqi", F.col("total") / F.col("n"))


def window_means(
    readings: DataFrame, size: str | int = times.DEFAULT_WINDOW, keys: Sequence[str] = ("city",)
) -> DataFrame:
    """Mean AQI per key and tumbling window: ``n``, ``total`` and ``mean_aqi``."""
    return with_mean(window_totals(readings, size, keys))


def mean_of(c: str | Column) -> Column:
    """Mean of the finite values of a column (NaN and infinities left out)."""
    col = F.col(c) if isinstance(c, str) else c
    finite = F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)
    return F.avg(finite)
