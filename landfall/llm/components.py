"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in edges (a, b); the component is its smallest id.

    Alternates two steps until nothing changes: every node's larger neighbours are
    linked to its smallest one, then every node's smaller neighbours.  Smallest
    neighbours are found by partial aggregation, so a node with very many edges is
    never gathered in one task.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links = stored(links, "edges")  # every step reads them several times
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        lower = larger.join(lowest, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(lower.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct(), "components")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
