"""Prepare a training corpus: drop toxic text and copies, mix the sources, encode the result.

Each stage takes (spark, documents, tables folder) and works on all rows that
the stage before it kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.exact_dedup import without_exact_duplicates
from landfall.llm.jaccard_join import near_duplicates
from landfall.llm.mixing import mixed_documents
from landfall.llm.pieces import token_ids
from landfall.llm.toxicity import fit, toxicity_score
from landfall.session import stored, with_place


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id, null included, is in ``kept``."""
    return docs.join(kept.select(F.col("doc_id").alias("kept_id")), docs["doc_id"].eqNullSafe(F.col("kept_id")), "left_semi")


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a classifier learned from the folder's labels does not take for toxic."""
    model = fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.filter(toxicity_score("text", model) < 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The best document of each group that is equal but for white space."""
    return without_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _only(docs, near_duplicates(docs).filter("doc_id <=> class_id"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often, and in the order, that the sources' target weights ask for."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """doc_id, place in the training order (from 0) and token ids, sorted by place.  Null and empty texts have no ids."""
    ids = token_ids(with_place(docs), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", keep=["place"])
    # Ids below 32,768 are sent in half the bytes.
    short = ids.withColumn("token_ids", F.col("token_ids").cast("array<smallint>"))
    # Places have no gaps, so each range of them is known without a first look at the rows.
    ranges, rows = int(spark.conf.get("spark.sql.shuffle.partitions")), max(docs.count(), 1)
    dealt = short.repartitionById(ranges, F.floor(F.col("place") * ranges / rows).cast("int")).sortWithinPartitions("place")
    return dealt.withColumn("token_ids", F.col("token_ids").cast("array<int>"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a tables folder, each stage's result written before the next one."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
