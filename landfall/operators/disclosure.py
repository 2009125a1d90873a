"""Everything that message streams hold about one account, for a request for disclosure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.jsonvalue import field, json_kind, parse_strict, variant_kind
from landfall.functions.text import lossy_text
from landfall.operators.records import neutral_records, shard_neutral_rows


def concerns_account(key: Column, payload: Column, account: str) -> Column:
    """Whether a record's key is the account, or its payload is a JSON object whose ``account_id`` is the account.

    Case and white space matter.  Payloads are parsed only if they hold the
    account's bytes, or a backslash that may spell some of them.
    """
    named = F.encode(F.lit(account), "UTF-8")
    text = lossy_text(payload)
    member = field(parse_strict(text), "account_id")
    stated = (json_kind(text) == "object") & (variant_kind(member) == "string") & (F.try_variant_get(member, "$", "string") == account)
    possible = F.contains(payload, named) | F.contains(payload, F.encode(F.lit("\\"), "UTF-8"))
    return F.coalesce(key == named, F.lit(False)) | (F.coalesce(possible, F.lit(False)) & F.coalesce(stated, F.lit(False)))


def account_records(log: DataFrame, shards: DataFrame, account: str) -> DataFrame:
    """Records of the topic log and of the shard export that concern the account, each once, in broker-neutral columns.

    Copies are identical, so records are picked before copies are dropped and few rows are sent.  Delete markers hold nothing.
    """
    logged = log.where(F.col("value").isNotNull()).where(concerns_account(F.col("key"), F.col("value"), account))
    exported = shards.where(concerns_account(F.encode("partition_key", "UTF-8"), F.col("data"), account))
    return neutral_records(logged).select(F.lit("kafka").alias("source"), "*").unionByName(
        shard_neutral_rows(exported).select(F.lit("kinesis").alias("source"), "*"))
