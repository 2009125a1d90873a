"""Legacy ARC archives converted to WARC, repeated payloads written once.

An ARC file opens with a version block that names the fields of its record
lines (five in version 1, ten in version 2); each record is such a line, as
many bytes as it declares, and a line feed.  The converter reads both versions
and writes equivalent WARC records: identifiers derived from the record's own
fields, ISO timestamps, record types and payload digests.  Of records with
equal payloads, the one with the highest record number keeps the payload and
the others become ``revisit`` records that refer to it.

Archives are read as whole files and written with Spark's text writer, whose
line separator is the blank line that ends a WARC record, so any file system
that Spark can reach will do and retried tasks leave no partial files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are always stored in full.
REVISIT_BYTES = 1000
#: HTTP header with the number that a record had in its collection.
NUMBER_HEADER = b"x-record-number"
BATCH_BYTES = 16 << 20

ARC_SCHEMA = ("url string, ip string, archived string, content_type string, number long, http binary, payload binary, "
              "truncated boolean")
WARC_SCHEMA = "record_id string, record_type string, refers_to_id string, digest string, number long, payload_bytes long, payload binary"


def _unpacked(content: bytes) -> bytes:
    """The archive's bytes; all members of a gzip file."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts) if parts else content


def http_parts(block: bytes) -> tuple[bytes, bytes, dict[bytes, bytes]]:
    """HTTP head, payload and headers by lower-case name; a block that is no HTTP response is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block, {}
    head, blank, payload = block.partition(b"\r\n\r\n")
    fields = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return head + blank, payload, {name.strip().lower(): value.strip() for name, _, value in fields}


def parse_arc(data: bytes) -> Iterator[dict]:
    """Records of one ARC file.  A record cut off by the end of the file keeps what is left and is marked truncated."""
    at = 0
    names: list[bytes] = []
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].strip()
        at = end + 1 if end >= 0 else len(data)
        if not line:
            continue
        fields = line.split(b" ")
        length = int(fields[-1])
        block = data[at:at + length]
        at += length
        if not names and fields[0].startswith(b"filedesc:"):  # later on, it is the url of a record
            version, names_line = block.split(b"\n")[:2]
            if version.split(b" ")[0] not in (b"1", b"2"):
                raise ValueError(f"unknown ARC version: {version!r}")
            names = names_line.lower().split(b" ")
            continue
        if len(fields) != len(names):
            raise ValueError(f"an ARC record line has {len(fields)} fields, its version block names {len(names)}")
        record = dict(zip(names, fields, strict=True))
        http, payload, headers = http_parts(block)
        number = headers.get(NUMBER_HEADER, b"")
        yield {"url": record[b"url"].decode(errors="replace"), "ip": record[b"ip-address"].decode(),
               "archived": record[b"archive-date"].decode(), "content_type": record[b"content-type"].decode(),
               "number": int(number) if number else None, "http": http, "payload": payload, "truncated": len(block) < length}


def parse_warc(data: bytes) -> Iterator[dict]:
    """Records of one WARC file; a revisit's payload is null and its length is that of the full payload."""
    at = 0
    while (start := data.find(b"WARC/1.", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        named = (line.partition(b":") for line in data[start:end].split(b"\r\n")[1:])
        head = {name.lower(): value.strip().decode() for name, _, value in named}
        at = end + 4 + int(head[b"content-length"])
        _, payload, headers = http_parts(data[end + 4:at])
        revisit = head[b"warc-type"] == "revisit"
        number = headers.get(NUMBER_HEADER, b"")
        yield {"record_id": head[b"warc-record-id"], "record_type": head[b"warc-type"],
               "refers_to_id": head.get(b"warc-refers-to"), "digest": head[b"warc-payload-digest"].removeprefix("sha1:"),
               "number": int(number) if number else None,
               "payload_bytes": int(head[b"warc-payload-length"]), "payload": None if revisit else payload}


def _reader(parse, schema: pa.Schema):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for record in parse(_unpacked(content.as_py())):
                    rows.append(record)
                    held += len(record["payload"] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    return read


_ARC_FIELDS = pa.schema([("url", pa.string()), ("ip", pa.string()), ("archived", pa.string()), ("content_type", pa.string()),
                         ("number", pa.int64()), ("http", pa.binary()), ("payload", pa.binary()), ("truncated", pa.bool_())])
_WARC_FIELDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to_id", pa.string()),
                          ("digest", pa.string()), ("number", pa.int64()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content")


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all ARC files, plain or gzip, in a folder."""
    return _files(spark, folder).mapInArrow(_reader(parse_arc, _ARC_FIELDS), ARC_SCHEMA)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all WARC files, plain or gzip, in a folder."""
    return _files(spark, folder).mapInArrow(_reader(parse_warc, _WARC_FIELDS), WARC_SCHEMA)


def _record_id(number: Column, digest: Column, url: Column, archived: Column) -> Column:
    """A UUID made from what identifies the record, so that a repeated conversion gives the same one."""
    name = F.sha1(F.concat_ws(" ", number.cast("string"), digest, url, archived))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-5$3-8$4-$5"), F.lit(">"))


def warc_records(records: DataFrame) -> DataFrame:
    """One ``record`` (binary, without its closing blank line) per row of :func:`read_arc`."""
    digest = F.sha1("payload")
    rows = (records.withColumn("digest", digest).withColumn("size", F.octet_length("payload").cast("long"))
            .withColumn("record_id", _record_id(F.col("number"), F.col("digest"), F.col("url"), F.col("archived"))))
    keepers = (
        records.select(digest.alias("k_digest"), F.octet_length("payload").cast("long").alias("k_size"), "number", "url", "archived")
        .filter(F.col("k_size") >= REVISIT_BYTES).groupBy("k_digest", "k_size")
        .agg(F.max(F.struct("number", "url", "archived")).alias("k"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("k_digest", "k_size", _record_id(F.col("k.number"), F.col("k_digest"), F.col("k.url"), F.col("k.archived")).alias("keeper_id"))
    )
    joined = rows.join(keepers, (F.col("digest") == F.col("k_digest")) & (F.col("size") == F.col("k_size")), "left")
    revisit = F.coalesce(F.col("keeper_id") != F.col("record_id"), F.lit(False))
    block_bytes = F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("size"))
    stamp = F.date_format(F.try_to_timestamp("archived", F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(F.octet_length("http") > 0, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), stamp),
        F.concat(F.lit("WARC-Target-URI: "), F.when(F.col("url") != "-", F.col("url"))),
        F.concat(F.lit("WARC-IP-Address: "), F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("size").cast("string")),
        F.when(F.col("truncated"), "WARC-Truncated: length"),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), "keeper_id")),
        F.when(F.octet_length("http") > 0, "Content-Type: application/http;msgtype=response")
        .otherwise(F.concat(F.lit("Content-Type: "), "content_type")),
        F.concat(F.lit("Content-Length: "), block_bytes.cast("string")), F.lit("\r\n"))
    return joined.select(F.concat(F.encode(lines, "utf-8"), "http", F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))).alias("record"))


def write_archives(records: DataFrame, folder: str, separator: str) -> None:
    """Write binary records to gzip files of a folder, each record followed by the separator."""
    (records.select(F.col("record").cast("string").alias("value")).write.mode("errorifexists")
     .option("lineSep", separator).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(folder))


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str) -> None:
    """Convert the ARC files of one folder to WARC files in another, new folder."""
    write_archives(warc_records(read_arc(spark, arc_folder)), warc_folder, "\r\n\r\n")


def archive_inventory(spark: SparkSession, warc_folder: str) -> DataFrame:
    """Per WARC record: number, payload_bytes, payload_digest (both of the full payload), record_type, refers_to (a number)."""
    records = read_warc(spark, warc_folder).drop("payload")
    kept = records.filter("record_type != 'revisit'").select(F.col("record_id").alias("kept_id"), F.col("number").alias("refers_to"))
    revisits = records.filter("record_type = 'revisit'").join(kept, F.col("refers_to_id") == F.col("kept_id"), "left")
    columns = ["number", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type"]
    return (records.filter("record_type != 'revisit'").select(*columns, F.lit(None).cast("long").alias("refers_to"))
            .unionByName(revisits.select(*columns, "refers_to")))
