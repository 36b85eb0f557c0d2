"""Order-dependent numbering without a window over a whole group.

A window partitioned by batch (or with no partition at all) sends every row of that batch to one task.
These helpers split the ordered rows into chunks by ranges of the ordering, total each chunk with an
ordinary partial aggregate, turn the small table of chunk totals into offsets, and finish with a window
inside each chunk. Each window then spans at most one chunk, however large the group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 16


def range_chunks(df: DataFrame, order_col: str, target_chunks: int = 4096) -> Column:
    """Chunk number of a numeric column, in ranges that hold about equally many rows.

    The ranges end at approximate quantiles, so extreme values move no other row. `target_chunks` is a power of two; a row's
    range is found by bisection. Nulls have no chunk.
    """
    shares = [i / target_chunks for i in range(1, target_chunks)]
    ends = df.select(F.percentile_approx(order_col, shares, 5 * target_chunks)).first()[0]
    if ends is None:
        return F.lit(0).cast("long")
    ends = F.split(F.lit(",".join(map(str, ends))), ",").cast(f"array<{df.schema[order_col].dataType.simpleString()}>")
    steps = F.array(*[F.lit(target_chunks >> i).cast("long") for i in range(1, target_chunks.bit_length())])
    value = F.col(order_col)
    found = F.aggregate(steps, F.lit(0).cast("long"), lambda at, step: F.when(F.get(ends, (at + step - 1).cast("int")) <= value, at + step).otherwise(at))
    return F.when(value.isNotNull(), found)


def fixed_chunks(order_col: str, width: int = DEFAULT_CHUNK_ROWS) -> Column:
    """Chunk number from fixed ranges of a row position."""
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def prefix_sum(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: Column,
               out_col: str, inclusive: bool = True, chunk: Column | None = None) -> DataFrame:
    """Add `out_col`: the running sum of `value` within `group_cols` in `order_cols` order.

    `order_cols` must order the rows of a group uniquely. `chunk` must be non-decreasing in that order
    (by default, fixed ranges of the first order column, which suits row positions).
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    chunk_col = "__chunk"
    val = "__val"
    base = df.withColumn(chunk_col, chunk if chunk is not None else fixed_chunks(order_cols[0])).withColumn(val, value)
    totals = base.groupBy(*group_cols, chunk_col).agg(F.sum(val).alias("__chunk_total"))
    before = Window.partitionBy(*group_cols).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group_cols, chunk_col]
    offsets = totals.select(
        *(F.col(c).alias(f"__at_{c}") for c in keys),
        F.coalesce(F.sum("__chunk_total").over(before), F.lit(0)).alias("__offset"),
    )
    frame_end = Window.currentRow if inclusive else -1
    within = (Window.partitionBy(*group_cols, chunk_col).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, frame_end))
    # null-safe: rows without an order key or group are numbered too, first in their group
    joined = base.join(offsets, reduce(and_, (F.col(c).eqNullSafe(F.col(f"__at_{c}")) for c in keys)))
    joined = joined.drop(*(f"__at_{c}" for c in keys))
    return joined.withColumn(
        out_col, F.col("__offset") + F.coalesce(F.sum(val).over(within), F.lit(0))
    ).drop(chunk_col, val, "__offset")


def position(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], out_col: str,
             chunk: Column | None = None, start: int = 1) -> DataFrame:
    """Add `out_col`: the row's position within `group_cols` in `order_cols` order, counting from `start`."""
    out = prefix_sum(df, group_cols, order_cols, F.lit(1).cast("long"), out_col, inclusive=True, chunk=chunk)
    if start != 1:
        out = out.withColumn(out_col, F.col(out_col) + F.lit(start - 1))
    return out
