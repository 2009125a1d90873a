"""Ordered scans over a log partition without putting the partition in one task.

Questions such as "is this record's timestamp behind any lower offset?" or
"how far is this offset from the previous one?" are prefix scans in offset
order.  A window over a whole topic partition would sort that partition in
one task, and one partition may hold a third of the log.  Instead the order
key is cut into chunks of bounded width (offsets are unique per partition,
so a chunk of width W holds at most W records):

1. aggregate each chunk (one row per chunk);
2. scan the chunk summaries in order (a window over chunk rows only);
3. scan inside each chunk with a window partitioned by the chunk;
4. join the carried-in value of earlier chunks back onto the rows.

All of it is built-in aggregates, windows and an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per chunk: bounds the rows one window task sorts.
CHUNK_WIDTH = 1 << 20


def offset_chunk(offset: Column, width: int = CHUNK_WIDTH) -> Column:
    return F.floor(offset / F.lit(width)).cast("long")


def digit_chunk(name: str, low_digits: int = 6) -> list[Column]:
    """Chunk columns of a digit string ordered by length, then as text.

    Dropping the last ``low_digits`` digits keeps the order and bounds a
    chunk to 10**low_digits distinct values.
    """
    digits = F.col(name)
    prefix_len = F.greatest(F.length(digits) - F.lit(low_digits), F.lit(0))
    return [
        F.length(digits).alias("_clen"),
        F.substring(digits, F.lit(1), prefix_len).alias(f"_cprefix{low_digits}"),
    ]


def digit_levels(name: str, steps: Sequence[int] = (6, 12, 18, 24)) -> tuple[list[Column], list[list[str]]]:
    """Columns and chunk levels (finest first) for a hierarchical scan over digit strings."""
    cols = [F.length(name).alias("_clen")]
    levels = []
    for low in steps:
        cols.append(digit_chunk(name, low)[1])
        levels.append(["_clen", f"_cprefix{low}"])
    return cols, levels


def offset_levels(name: str, bits: Sequence[int] = (20, 40)) -> tuple[list[Column], list[list[str]]]:
    """Columns and chunk levels (finest first) for a hierarchical scan over offsets."""
    cols = [F.shiftright(F.col(name), b).alias(f"_chunk{b}") for b in bits]
    return cols, [[f"_chunk{b}"] for b in bits]


def running_max_before(
    df: DataFrame,
    group_cols: Sequence[str],
    chunk_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    outer_chunks: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows earlier in order.

    Rows are ordered by ``chunk_cols`` then ``order_cols`` within each
    ``group_cols`` group; ``out_col`` is NULL for the first row of a group.
    The chunk columns must be monotone in the order.  ``outer_chunks`` lists
    coarser chunkings (each monotone, coarsest last); the chunk summaries are
    then scanned the same way, so no window ever holds more than one chunk's
    worth of rows, however sparse the order key.
    """
    group_cols, chunk_cols, order_cols = list(group_cols), list(chunk_cols), list(order_cols)
    outer = [list(c) for c in outer_chunks]
    outer_cols = [c for level in outer for c in level if c not in chunk_cols]
    summaries = df.groupBy(*group_cols, *outer_cols, *chunk_cols).agg(F.max(value_col).alias("_chunk_max"))
    if outer:
        carry = running_max_before(summaries, group_cols, outer[0], chunk_cols, "_chunk_max", "_carry", outer[1:])
    else:
        earlier_chunks = (
            Window.partitionBy(*group_cols).orderBy(*chunk_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = summaries.withColumn("_carry", F.max("_chunk_max").over(earlier_chunks))
    carry = carry.select(*group_cols, *chunk_cols, F.col("_carry").alias("_carry_in"))
    earlier_rows = (
        Window.partitionBy(*group_cols, *chunk_cols).orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = df.withColumn("_local", F.max(value_col).over(earlier_rows))
    return (
        local.join(carry, [*group_cols, *chunk_cols], "left")
        .withColumn(out_col, F.greatest("_local", "_carry_in"))
        .drop("_local", "_carry_in")
    )


def running_max_strictly_before(
    df: DataFrame,
    group_cols: Sequence[str],
    chunk_col: str,
    order_col: str,
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows with a strictly smaller ``order_col``.

    Like :func:`running_max_before`, but rows that tie on the numeric
    ``order_col`` do not see each other; ``chunk_col`` must be a monotone
    function of ``order_col`` (such as the day of a time).
    """
    group_cols = list(group_cols)
    earlier_chunks = (
        Window.partitionBy(*group_cols).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = (
        df.groupBy(*group_cols, chunk_col)
        .agg(F.max(value_col).alias("_chunk_max"))
        .withColumn("_carry", F.max("_chunk_max").over(earlier_chunks))
        .drop("_chunk_max")
    )
    earlier_rows = (
        Window.partitionBy(*group_cols, chunk_col).orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_local", F.max(value_col).over(earlier_rows))
        .join(carry, [*group_cols, chunk_col], "left")
        .withColumn(out_col, F.greatest("_local", "_carry"))
        .drop("_local", "_carry")
    )


def ordered_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    chunk_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in its group's order."""
    group_cols, chunk_cols, order_cols = list(group_cols), list(chunk_cols), list(order_cols)
    chunk_order = Window.partitionBy(*group_cols).orderBy(*chunk_cols) if group_cols else \
        Window.orderBy(*chunk_cols)
    base = (
        df.groupBy(*group_cols, *chunk_cols)
        .agg(F.count(F.lit(1)).alias("_chunk_rows"))
        .withColumn("_base", F.sum("_chunk_rows").over(chunk_order.rowsBetween(Window.unboundedPreceding, -1)))
        .select(*group_cols, *chunk_cols, F.coalesce("_base", F.lit(0)).alias("_base"))
    )
    within = Window.partitionBy(*group_cols, *chunk_cols).orderBy(*order_cols)
    return (
        df.withColumn("_in_chunk", F.row_number().over(within))
        .join(base, [*group_cols, *chunk_cols], "left")
        .withColumn(out_col, (F.col("_base") + F.col("_in_chunk")).cast("long"))
        .drop("_in_chunk", "_base")
    )
