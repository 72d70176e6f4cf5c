"""Write pages to WARC archives and read archives back.

Records are written by Spark's text writer, so a failed task leaves nothing
behind. Pages with equal payloads of ``least_bytes`` or more are stored once:
the one with the largest id is the response, the others are revisits of it.

A payload may itself contain what looks like the start of a record. The reader
therefore treats every such place as a candidate, works out where the record
after it would start, and keeps only candidates that a chain of such steps from
the start of the file reaches. All chains are followed together by pointer
jumping. A chain that does not end with the file is an error.

A null page is an empty payload. Rows that repeat the largest id are responses
too. Line breaks in a url are percent-encoded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.session import run_location

_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_LENGTH = re.compile(rb"(?im)^content-length:\s*(\d+)\s*$")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, records_per_file: int = 2000) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to new archives under ``path``."""
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest"))
    shared = sized.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").select(F.col("digest").alias("same"), "first_id")
    # Stored first: Spark then knows how small the table is, and need not shuffle the payloads to join it.
    stored = run_location(pages.sparkSession, "shared-payloads")
    shared.write.parquet(stored)
    rows = sized.join(pages.sparkSession.read.parquet(stored), F.col("digest") == F.col("same"), "left")
    revisit = F.col("same").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    kind = F.when(revisit, F.concat(
        F.lit("revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
        urn("first_id"))).otherwise("response")
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), urn("page_id"), F.lit("\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        size, F.lit("\r\n\r\n"), http, F.when(revisit, "").otherwise(F.col("payload")))
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(path)


def record_starts(data: bytes) -> list[tuple[int, int, int]]:
    """Start, end of the header and end of the block of every true record of an archive."""
    found = []
    for m in _MAGIC.finditer(data):
        head = data.find(b"\r\n\r\n", m.end() - 2)
        length = _LENGTH.search(data, m.end(), head + 2) if head >= 0 else None
        found.append((m.start(), head + 4, head + 4 + int(length[1]) if length else -1))
    if not found:
        if data:
            raise ValueError("no record in a file that is not empty")
        return []
    starts = np.array([f[0] for f in found] + [len(data)])
    after = np.array([f[2] + 4 if f[2] >= 0 else -1 for f in found])
    lost = len(starts)
    place = np.searchsorted(starts, after)
    jump = np.where((place < lost) & (starts[np.minimum(place, lost - 1)] == after), place, lost)
    jump = np.append(jump, [lost - 1, lost])
    reached = np.zeros(lost + 1, bool)
    reached[0] = starts[0] == 0
    for _ in range(lost.bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    if not reached[lost - 1]:
        raise ValueError("the records do not fill the file")
    return [f for f, ok in zip(found, reached) if ok]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under ``path``.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (SHA-1) of the full payload, and
    ``payload`` (null for revisits).
    """

    def number(head: dict[bytes, bytes], name: bytes) -> int | None:
        digits = re.sub(rb"\D", b"", head.get(name, b""))
        return int(digits) if digits else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held in batch.column(0):
                data, rows = held.as_py(), []
                for start, block, end in record_starts(data):
                    lines = data[start:block - 4].split(b"\r\n")[1:]
                    head = {k.lower(): v.strip() for k, _, v in (x.partition(b":") for x in lines)}
                    http, _, payload = data[block:end].partition(b"\r\n\r\n")
                    revisit = head[b"warc-type"] == b"revisit"
                    digest = head[b"warc-payload-digest"].removeprefix(b"sha1:").decode() if revisit else hashlib.sha1(payload).hexdigest()
                    size = int(_LENGTH.search(http + b"\r\n")[1]) if revisit else len(payload)
                    rows.append((number(head, b"warc-record-id"), head[b"warc-target-uri"].decode(), head[b"warc-type"].decode(),
                                 number(head, b"warc-refers-to"), size, digest, None if revisit else payload))
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                columns = zip(*rows) if rows else [[]] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        parse, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
