"""Running (prefix) aggregates that never hold a whole group in one task.

A running aggregate ordered within a group is usually written as a window
``partitionBy(group).orderBy(order)``; that sorts each group in a single
task, which breaks down when one group (a hot topic partition, a hot city)
holds a large share of the data.

Here each group is cut into chunks by a column that rises with the order
(for example ``offset div 1_000_000``).  Rows are shuffled by
``(group, chunk)`` and aggregated within their chunk; a small table of chunk
totals gives, per chunk, the aggregate of all earlier chunks of the group;
joining that back completes the prefix.  No task ever sees more than one
chunk, and the chunk table is a tiny fraction of the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per chunk: a chunk holds at most this many records of a partition.  It is small
# enough that also a micro-batch from few partitions is shared by many tasks.
DEFAULT_CHUNK = 1 << 16

_COMBINE = {
    "max": (F.max, F.max, F.greatest),
    "min": (F.min, F.min, F.least),
    "sum": (F.sum, F.sum, lambda a, b: a + b),
    "count": (F.count, F.sum, lambda a, b: a + b),
}


def _name(c: str | Column, i: int) -> tuple[str, Column | None]:
    """Name of a chunk column, and its expression when it must be added."""
    return (c, None) if isinstance(c, str) else (f"_chunk{i}", c)


def distinct_in_order(
    df: DataFrame, by: Sequence[str], chunks: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep one row per ``by + order`` key, using the chunk shuffle and sort.

    Rows with equal keys are copies of one record, so whichever one stays is
    the same.  Runs in the same exchange and sort as the running aggregate.
    """
    w = Window.partitionBy(*by, *chunks).orderBy(*order)
    same = F.lit(True)
    for c in order:
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    return df.withColumn("_copy", same).where(~F.col("_copy")).drop("_copy")


def running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    chunk: Sequence[str | Column],
    aggs: Mapping[str, tuple[str, str | Column]],
    distinct: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add running aggregates over ``order`` within each ``by`` group.

    ``aggs`` maps an output name to ``(kind, column)`` with kind ``max``,
    ``min``, ``sum`` or ``count``; each output covers the rows of the group
    up to and including the current one.  ``chunk`` columns must not decrease
    along ``order`` within a group.  With ``distinct`` rows equal on
    ``by + order`` count once.  ``tasks`` is the number of tasks that share the
    rows, chunk by chunk; without it the session's settings decide.
    """
    named = [_name(c, i) for i, c in enumerate(chunk)]
    chunk_names = [n for n, _ in named]
    df = df.withColumns({n: c for n, c in named if c is not None})
    source = df
    if tasks:
        df = df.repartition(tasks, *by, *chunk_names)
    if distinct:
        df = distinct_in_order(df, by, chunk_names, order)
    # Copies cannot change a maximum or minimum, so chunk totals of those are
    # taken straight from the input, aggregated before their (tiny) shuffle.
    idempotent = all(kind in ("max", "min") for kind, _ in aggs.values())
    totals_input = source if idempotent else df

    inner_w = (
        Window.partitionBy(*by, *chunk_names)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    value_cols = {out: (F.col(c) if isinstance(c, str) else c) for out, (_, c) in aggs.items()}
    inner = df.withColumns(
        {f"_in_{out}": _COMBINE[kind][0](value_cols[out]).over(inner_w) for out, (kind, _) in aggs.items()}
    )

    totals = totals_input.groupBy(*by, *chunk_names).agg(
        *[_COMBINE[kind][0](value_cols[out]).alias(f"_tot_{out}") for out, (kind, _) in aggs.items()]
    )
    before_w = (
        Window.partitionBy(*by).orderBy(*chunk_names).rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = totals.select(
        *by,
        *chunk_names,
        *[_COMBINE[kind][1](F.col(f"_tot_{out}")).over(before_w).alias(f"_pre_{out}") for out, (kind, _) in aggs.items()],
    )
    joined = inner.join(earlier, on=[*by, *chunk_names], how="left")
    result = joined.withColumns(
        {
            out: F.coalesce(_COMBINE[kind][2](F.col(f"_in_{out}"), F.col(f"_pre_{out}")), F.col(f"_in_{out}"))
            for out, (kind, _) in aggs.items()
        }
    )
    drop = [f"_in_{o}" for o in aggs] + [f"_pre_{o}" for o in aggs]
    drop += [n for n, c in named if c is not None]
    return result.drop(*drop)
