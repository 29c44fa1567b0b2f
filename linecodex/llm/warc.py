"""Convert legacy ARC archives to WARC, and read WARC archives back.

An ARC file begins with a version block, which names the fields of the header line of every
record: five in version 1, ten in version 2. The last field is the length of the record's
block. A record becomes a WARC record with an identifier derived from its file and offset,
an ISO timestamp, and SHA-1 digests. Where several records hold the same payload, one keeps
it and the others become revisits that refer to it.

Archives are written by Spark's text writer, with the blank lines that end a WARC record as
line separator, so they can go to any file system. Payloads may hold any bytes.

Defined cases: an empty payload is a payload like any other; a record without an HTTP header
is all payload; an empty table gives no record; a header line that does not fit the version's
fields raises an error that names its file and offset.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import small_side

#: Records per WARC file, which keeps single files small enough to be read by one task.
RECORDS_PER_FILE = 4096
_BREAK = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_blocks(name: str, content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, block) of every record behind the version block."""
    fields: list[str] = []
    at = 0
    while at < len(content):
        end = content.find(b"\n", at)
        header = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        if end < 0 or not header:
            at = end + 1 if end >= 0 else len(content)  # blank lines part records
            continue
        # The URL comes first and may hold spaces; the length is the last field.
        values = header.rsplit(" ", len(fields) - 1) if fields else header.split(" ")
        if fields and len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"not an ARC record header at byte {at} of {name}: {header[:200]!r}")
        start, size = end + 1, int(values[-1])
        block = content[start : start + size]
        if len(block) < size:
            raise ValueError(f"the ARC record at byte {at} of {name} is cut short")
        if fields:
            yield at, dict(zip(fields, values)), block
        else:
            # Second line of the version block: the names of the fields.
            fields = block.decode("utf-8", "replace").splitlines()[1].split(" ")
        at = start + size


def read_arc(files: DataFrame) -> DataFrame:
    """The records of ARC files given as (path, content), as ``binaryFile`` reads them.

    Columns: record_id, uri, ip, date (ISO, UTC), http_header and payload (binary),
    payload_digest, payload_bytes, block_digest.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for offset, fields, block in arc_blocks(path, content):
                    head, gap, payload = block.partition(b"\r\n\r\n")
                    if not (gap and head.startswith(b"HTTP/")):
                        head, gap, payload = b"", b"", block
                    d = fields["Archive-date"]
                    rows.append(
                        (
                            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}')}>",
                            fields["URL"],
                            fields["IP-address"],
                            f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                            head + gap,
                            payload,
                            sha1_base32(payload),
                            len(payload),
                            sha1_base32(block),
                        )
                    )
                yield pd.DataFrame(rows, columns=names)

    schema = (
        "record_id string, uri string, ip string, date string, http_header binary, payload binary, "
        "payload_digest string, payload_bytes long, block_digest string"
    )
    names = [part.split(" ")[0] for part in schema.split(", ")]
    return files.select("path", "content").mapInPandas(parse, schema)


def mark_revisits(records: DataFrame, order: Column, *, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: for all but one of the records with equal payloads, the record_id
    of the one that keeps it, which is the one with the greatest ``order``.

    Payloads below ``min_bytes`` are always kept. Only digests that occur more than once are
    looked up, so a payload shared by many records is counted where it is read.
    """
    rows = records.withColumn("_order", order)
    kept = (
        rows.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max(F.struct("_order", "record_id")).alias("_kept"), F.count("*").alias("_n"))
        .where("_n > 1")
        .select("payload_digest", F.col("_kept.record_id").alias("_first"))
    )
    found = rows.join(small_side(kept), "payload_digest", "left")
    other = (F.col("_first") != F.col("record_id")) & (F.col("payload_bytes") >= min_bytes)
    return found.withColumn("refers_to", F.when(other, F.col("_first"))).drop("_order", "_first")


def write_warc(records: DataFrame, out_dir: str) -> None:
    """Write records (``read_arc`` with ``refers_to``) as gzip-compressed WARC files."""

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(_BREAK))

    revisit = F.col("refers_to").isNotNull()
    block = F.concat("http_header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    refers = F.concat(line("WARC-Refers-To", F.col("refers_to")), line("WARC-Profile", F.lit(_REVISIT_PROFILE)))
    header = F.concat(
        F.lit(f"WARC/1.1{_BREAK}"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Target-URI", F.col("uri")),
        line("WARC-Date", F.col("date")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, refers).otherwise(line("WARC-Block-Digest", F.concat(F.lit("sha1:"), "block_digest"))),
        # An extension field: a revisit does not hold the payload that it had.
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.length(block).cast("string")),
        F.lit(_BREAK),
    )
    record = F.concat(header.cast("binary"), block).cast("string")
    writer = records.select(record.alias("value")).write.option("lineSep", _BREAK * 2)
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(out_dir)


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of every record of an uncompressed WARC stream."""
    while version := stream.readline():
        if version.strip() == b"":
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:80]!r}")
        fields = {}
        while (header := stream.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = header.decode("utf-8", "replace").partition(":")
            fields[name] = value.strip()
        yield fields, stream.read(int(fields["Content-Length"]))


def read_warc(spark: SparkSession, warc_dir: str) -> DataFrame:
    """The records of the WARC files in a folder, payloads included.

    Columns: record_id, record_type, uri, date, refers_to, payload_digest, payload_bytes,
    http_header, payload (NULL for a revisit). A response whose payload does not have the
    digest that its header states raises an error.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in warc_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    head, gap, payload = block.partition(b"\r\n\r\n")
                    if not (gap and head.startswith(b"HTTP/")):
                        head, gap, payload = b"", b"", block
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    whole = fields["WARC-Type"] == "response"
                    if whole and sha1_base32(payload) != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
                    rows.append(
                        (
                            fields["WARC-Record-ID"],
                            fields["WARC-Type"],
                            fields["WARC-Target-URI"],
                            fields["WARC-Date"],
                            fields.get("WARC-Refers-To"),
                            digest,
                            len(payload) if whole else int(fields["X-Payload-Length"]),
                            head + gap,
                            payload if whole else None,
                        )
                    )
                    if len(rows) == 256:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    schema = (
        "record_id string, record_type string, uri string, date string, refers_to string, "
        "payload_digest string, payload_bytes long, http_header binary, payload binary"
    )
    names = [part.split(" ")[0] for part in schema.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(warc_dir)
    return files.select("content").mapInPandas(parse, schema)
