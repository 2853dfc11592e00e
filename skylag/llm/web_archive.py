"""Writes web pages as WARC archives and assembles captures from them.

A capture is a transaction of three records: the response (or a revisit, if an
equal payload is stored elsewhere), its request and its metadata.  The latter
two name the first in ``WARC-Concurrent-To``.  Reading parses the records and
joins them by that identifier into one nested row per capture.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.llm.text_tables import read_text_table
from skylag.session import new_run_dir, store

_RECORD_END = "\r\n\r\n"
_SOFTWARE_DATE = "2024-01-01T00:00:00Z"
RECORDS_PER_FILE = 5_000
_PARSED = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, "
           "payload_bytes long, fields string, payload binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in base 32, as WARC headers write it."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str | Column, headers: dict[str, Column], block: Column) -> Column:
    """A WARC record without its closing line ends; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
                       F.lit(f"WARC-Date: {_SOFTWARE_DATE}"), *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
                       F.concat(F.lit("\r\n"), block))


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages with ``digest``, ``bytes``, ``copy``, ``record_type`` and ``original``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest ``page_id`` is the response and the others revisit it.  ``copy``
    numbers rows that repeat both id and payload; only the first can be the
    response.
    """
    sized = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")).alias("page"),
                         F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("bytes", F.octet_length("html").cast("long")).withColumn("digest", payload_digest(F.col("html").cast("binary")))
    # Which payloads are shared is settled on ids and digests alone, so the texts move once, for the last join.
    keys = sized.select("page_id", "page", "digest")
    originals = keys.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = keys.select("page", "digest").distinct().join(originals, "digest").withColumn("known", F.lit(True))
    rows = sized.join(shared, ["page", "digest"], "left").withColumn("copy", F.row_number().over(Window.partitionBy("page", "digest").orderBy("url")))
    first = F.col("page_id").eqNullSafe(F.col("original")) & (F.col("copy") == 1)
    revisit = F.col("known").isNotNull() & ~first & (F.col("bytes") >= min_bytes)
    return (rows.withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("original", F.when(revisit, F.col("original"))))


def _page_record_id(page_id: Column, digest: Column, copy: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(":"), digest, F.lit(":"), copy.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write the captures of ``pages`` (``page_id``, ``url``, ``html``) as compressed WARC files under ``path``.

    A null page text is an empty payload.  Line breaks in a URL are dropped.
    """
    rows = with_revisits(pages, min_bytes)
    own = _page_record_id(F.col("page_id"), F.col("digest"), F.col("copy"))
    url = F.regexp_replace("url", r"[\r\n]", "")
    digest = F.concat(F.lit("sha1:"), "digest")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("record_type") == "revisit"
    main = _record(F.col("record_type"), {
        "WARC-Record-ID": own, "WARC-Target-URI": url, "WARC-Payload-Digest": digest,
        "WARC-Refers-To": F.when(revisit, _page_record_id(F.col("original"), F.col("digest"), F.lit(1))),
        "WARC-Profile": F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        "Content-Type": F.lit("application/http; msgtype=response")}, F.when(revisit, http).otherwise(F.concat(http, "html")))

    def beside(kind: str, content_type: str, block: Column) -> Column:
        return _record(kind, {"WARC-Record-ID": F.concat(F.lit(f"<urn:{kind}:"), F.substring_index(own, "<urn:", -1)), "WARC-Target-URI": url,
                              "WARC-Concurrent-To": own, "Content-Type": F.lit(content_type)}, block)

    request = beside("request", "application/http; msgtype=request", F.concat(F.lit("GET "), url, F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = beside("metadata", "application/warc-fields", F.concat(F.lit("pageId: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")))
    (rows.select(F.concat_ws(_RECORD_END, main, request, metadata).alias("value")).write
     .option("lineSep", _RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


class _Stream:
    """Bytes of a gzip file, unpacked as they are asked for."""

    def __init__(self, packed: bytes, step: int = 1 << 20):
        self.packed, self.step, self.at, self.ready = memoryview(packed), step, 0, bytearray()
        self.unpack = zlib.decompressobj(31)

    def more(self) -> bool:
        if self.at >= len(self.packed):
            return False
        part = self.packed[self.at:self.at + self.step]
        self.at += len(part)
        while len(part):
            self.ready += self.unpack.decompress(part)
            part = self.unpack.unused_data
            if self.unpack.eof:
                self.unpack = zlib.decompressobj(31)
            else:
                break
        return True

    def until(self, mark: bytes) -> bytes | None:
        start = 0
        while (found := self.ready.find(mark, start)) < 0:
            start = max(0, len(self.ready) - len(mark))
            if not self.more():
                return None
        return self.take(found + len(mark))[:found]

    def take(self, n: int) -> bytes:
        while len(self.ready) < n and self.more():
            pass
        out = bytes(self.ready[:n])
        del self.ready[:n]
        return out


def _records(packed: bytes) -> Iterator[dict]:
    """Records of one file.  Size and digest of a response are those of the payload read; a revisit holds none, so its headers give them."""
    stream = _Stream(packed)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
        block = stream.take(int(headers["Content-Length"]))
        stream.take(len(_RECORD_END))
        http, _, payload = block.partition(b"\r\n\r\n") if headers.get("Content-Type", "").startswith("application/http") else (b"", b"", block)
        whole = headers["WARC-Type"] == "response"
        length = None if whole else re.search(rb"(?im)^content-length: *(\d+)", http)
        yield {"record_id": headers["WARC-Record-ID"], "type": headers["WARC-Type"], "concurrent_to": headers.get("WARC-Concurrent-To"),
               "refers_to": headers.get("WARC-Refers-To"), "target_uri": headers.get("WARC-Target-URI"),
               "payload_digest": "sha1:" + b32encode(sha1(payload).digest()).decode() if whole else headers.get("WARC-Payload-Digest"),
               "payload_bytes": int(length[1]) if length else len(payload),
               "fields": payload.decode("utf-8", "replace") if headers["WARC-Type"] == "metadata" else None,
               "payload": payload if whole else None}


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the WARC files under ``path``; each task unpacks its files piece by piece."""
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in _PARSED.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("content"):
                rows, held = [], 0
                for record in _records(packed.as_py()):
                    held += len(record["payload"] or b"")
                    rows.append(record if with_payload else record | {"payload": None})
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(run, _PARSED)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit with the request and metadata that name it.

    Missing requests or metadata are null.  Records of other types, and those
    that name no known capture, are left out.
    """
    records = store(records, "warc_records")
    main = records.where(F.col("type").isin("response", "revisit")).select(
        "record_id", F.struct("type", "target_uri", "payload_digest", "payload_bytes", "refers_to", "payload").alias("response"))
    request = records.where("type = 'request'").select(F.col("concurrent_to").alias("record_id"), F.struct(F.col("record_id").alias("id"), "target_uri").alias("request"))
    metadata = records.where("type = 'metadata'").select(F.col("concurrent_to").alias("record_id"), F.struct(F.col("record_id").alias("id"), "fields").alias("metadata"))
    return main.join(request, "record_id", "left").join(metadata, "record_id", "left")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all ``pages`` as archives, reads them back and reports each capture."""
    path = new_run_dir(spark, "warc")
    write_archives(read_text_table(spark, tables_dir, "pages"), path)
    captures = assemble_captures(read_records(spark, path, with_payload=False))
    referred = F.regexp_extract("response.refers_to", r"page:(-?\d+):", 1)
    return captures.select(
        F.expr("try_cast(regexp_extract(metadata.fields, 'pageId: (-?[0-9]+)', 1) as bigint)").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"), F.substring_index("response.payload_digest", ":", -1).alias("payload_digest"),
        F.col("response.type").alias("record_type"), F.when(referred != "", referred.cast("bigint")).alias("refers_to"))
