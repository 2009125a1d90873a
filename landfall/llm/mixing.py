"""Mixing sources to target weights along a time-varying curriculum.

Every source has a target number of words and a schedule that says how its
weight moves during training.  The integral of the schedule is the source's
cumulative demand; a document whose first word is the x-th that the mix takes
from its source gets the training time at which demand reaches x.  Documents
are then sorted by range of that position.

Everything is a DataFrame expression.  Running totals inside a source are
taken over hash buckets, so a source with most of the rows is spread over as
many tasks as there are buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Weights of the sources in code point order, repeating; null is last.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words in the mix as a share of all words, and the most often that a word may be taken.
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
#: Relative weight at evenly spaced training times, for each of the repeating weights: falling, level, rising.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
#: Hash buckets per source for running totals.
BUCKETS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE,
                   repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source: source_size, rank (0 up) and target, from rows of (source, size).

    A target is the source's weight times one common level, but at most
    ``repeats`` times its size.  Sources are ranked by the level at which they are
    full; the common level is the one at which the targets add up to the total.
    """
    by_code_point = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("full_at", "rank")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    after = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = full_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    most = F.col("source_size") * repeats
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(by_code_point) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("rank") % len(weights) + 1))
        .withColumn("full_at", most / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum(most).over(before), F.lit(0)))
                    / F.sum("weight").over(after))
        .withColumn("level", F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "rank", "level")))
                    .over(everywhere)["level"])
        .select("source", "source_size", "rank",
                F.least(most.cast("double"), F.coalesce(F.col("level") * F.col("weight"), most)).alias("target"))
    )


def _running_start(sized: DataFrame) -> DataFrame:
    """Adds ``start``: words of the same source in documents before this one, in hash order."""
    order = F.xxhash64("doc_id", "size")
    # A struct is never null, so rows stay where the window needs them when the totals are joined by plain equality.
    bucketed = (sized.withColumn("order", order).withColumn("bucket", F.pmod(order, F.lit(BUCKETS)))
                .withColumn("source_key", F.struct("source")))
    totals = bucketed.groupBy("source_key", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_key", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("bucket_start"))
    within = (Window.partitionBy("source_key", "bucket").orderBy("order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (
        bucketed.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(totals, ["source_key", "bucket"])
        .withColumn("start", F.col("start") + F.col("bucket_start"))
        .drop("order", "bucket", "source_key", "bucket_start")
    )


def training_time(demand: Column, rank: Column, schedules: Sequence[Sequence[float]] = SCHEDULES) -> Column:
    """Time (0 to 1) at which a source's cumulative demand reaches the given share of its target.

    Weights run linearly between the schedule's points, so demand is quadratic in
    each stretch: the time spent in a stretch solves a*t + (b - a)/(2h)*t^2 = d for
    the demand d met there, and the times of all stretches add up.
    """
    result = F.lit(None).cast("double")
    for kind, points in enumerate(schedules):
        h = 1 / (len(points) - 1)
        areas = [(a + b) / 2 * h for a, b in zip(points, points[1:])]
        time, met = F.lit(0.0), 0.0
        for a, b, area in zip(points, points[1:], areas):
            part = F.greatest(F.lit(0.0), F.least(F.lit(area), demand * sum(areas) - met))
            time += 2 * part / (a + F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * (b - a) / h * part))) if a or b else 0
            met += area
        result = F.when(rank % len(schedules) == kind, time).otherwise(result)
    return result


def _scheduled(docs: DataFrame, *row: Column) -> DataFrame:
    """The columns of :func:`curriculum`, unsorted, and ``row`` if it is given: a column of that name."""
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *row)
    targets = source_targets(sized.select("source", "size")).withColumnRenamed("source", "s")
    joined = _running_start(sized).join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("s")))
    quota = F.floor("target")

    def taken(turn: int) -> Column:
        left = quota - turn * F.col("source_size") - F.col("start")
        return F.greatest(F.lit(0), F.least(F.col("size"), left))

    def position(turn: int) -> Column:
        share = (turn * F.col("source_size") + F.col("start")) / F.col("target")
        return F.when(taken(turn) > 0, training_time(share, F.col("rank")))

    return joined.select(
        "doc_id", "size", "source_size", "target", (taken(0) + taken(1)).cast("long").alias("taken"),
        ((taken(0) > 0).cast("int") + (taken(1) > 0).cast("int")).alias("passes"),
        position(0).alias("position"), position(1).alias("second_position"), *["row"] * len(row),
    )


def curriculum(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``, sorted by range of training position.

    Columns: doc_id, size (words; null and empty texts: 0), source_size, target (words
    the mix takes from the source), taken (words it takes from the document, repeats
    counted), passes (times the document appears, the last perhaps in part), position
    and second_position (training time of each appearance, null without one).  The
    taken words of a source add up to its target, rounded down.
    """
    return _scheduled(docs).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def documents_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The training curriculum of all documents of a tables folder."""
    return curriculum(spark.read.parquet(f"{tables}/documents.parquet"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the mix orders them: left out, once or twice, sorted by training position."""
    mix = _scheduled(docs, F.struct(*docs.columns).alias("row"))
    positions = F.filter(F.array("position", "second_position"), lambda p: p.isNotNull())
    return mix.select("doc_id", "row", F.explode(positions).alias("mix_position")).orderBy("mix_position", "doc_id").select("row.*")
