"""Offset ranges without holes: progress that also knows what is missing.

A highest offset says nothing about records that arrive late below it.  A set
of ranges does: each is a series of consecutive offsets of one topic
partition.  Ranges are built inside blocks of offsets and joined block by
block at ever larger sizes, so a partition with most of the records is still
worked on by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of an offset inside a block, from the blocks that stored ranges are cut at to a whole partition.
BLOCK_BITS = (12, 24, 36, 63)
RANGE_COLUMNS = ["topic", "partition", "first_offset", "last_offset"]


def _block(offset: str, bits: int) -> Column:
    return F.shiftright(F.col(offset), bits) if bits < 63 else F.lit(0).cast("long")


def offset_ranges(records: DataFrame) -> DataFrame:
    """The records' offsets as longest series of consecutive ones, cut where a block ends; copies count once."""
    single = records.select("topic", "partition", F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"))
    block = _block("first_offset", BLOCK_BITS[0])
    return _joined(single.repartition("topic", "partition", block).dropDuplicates(RANGE_COLUMNS), block, ())


def joined_ranges(ranges: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """Ranges that follow each other joined to longest ones, with the columns ``sums`` added up.

    The ranges don't overlap, and none crosses a block's end, as :func:`offset_ranges` returns them.
    """
    out = _joined(ranges, _block("first_offset", BLOCK_BITS[0]), sums)
    for inner, bits in zip(BLOCK_BITS, BLOCK_BITS[1:]):
        within = F.lit((1 << inner) - 1)
        at_edge = (F.col("first_offset").bitwiseAND(within) == 0) | ((F.col("last_offset") + 1).bitwiseAND(within) == 0)
        # A range that touches no edge is complete: it gets a group of its own.
        out = _joined(out, F.when(at_edge, _block("first_offset", bits)).otherwise(-1 - F.col("first_offset")), sums)
    return out


def _joined(ranges: DataFrame, block: Column, sums: Sequence[str]) -> DataFrame:
    order = Window.partitionBy("topic", "partition", "_block").orderBy("first_offset")
    follows = F.coalesce(F.lag("last_offset").over(order) + 1 == F.col("first_offset"), F.lit(False))
    numbered = ranges.withColumn("_block", block).withColumn("_starts", F.when(follows, 0).otherwise(1)) \
        .withColumn("_series", F.sum("_starts").over(order))
    return numbered.groupBy("topic", "partition", "_block", "_series").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), *[F.sum(c).alias(c) for c in sums],
    ).drop("_block", "_series")


def outside_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Log records whose offset lies in none of the ranges, which are cut at blocks.

    A record is compared with the ranges of its own block only.
    """
    held = ranges.select(*[F.col(c).alias(f"_{c}") for c in RANGE_COLUMNS])
    inside = ((F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
              & (_block("offset", BLOCK_BITS[0]) == _block("_first_offset", BLOCK_BITS[0]))
              & F.col("offset").between(F.col("_first_offset"), F.col("_last_offset")))
    return log.join(held, inside, "left_anti")
