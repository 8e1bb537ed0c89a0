"""WARC archives in which repeated payloads are stored once.

The first page with a payload (smallest id) becomes a response record; the others become
revisit records that refer to it and keep only its HTTP headers. Digests travel without
their payloads to find the first page. Records are text between blank lines, so Spark's
text writer and reader move them with a blank line as separator; the reader then follows
Content-Length, so payloads may contain any text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
HEX, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC headers write it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEX, BASE32)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0, key: str = "page_id", payload: str = "html") -> DataFrame:
    """Add ``payload``, its digest and size, and ``refers_to`` to ``row``, a struct of the page.

    ``refers_to`` is the smallest id with an equal payload of at least ``min_bytes``; it is
    null for that page itself (and rows that repeat its id), for smaller payloads and for
    pages without an id. Null payloads are empty.
    """
    rows = pages.select(F.struct("*").alias("row"), pages[key].alias("id"), F.coalesce(pages[payload], F.lit("")).alias("payload"))
    rows = rows.withColumn("payload_digest", payload_digest(F.col("payload"))).withColumn("payload_bytes", F.octet_length("payload"))
    firsts = (
        rows.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .select("payload_digest", "first")
    )
    found = rows.join(firsts, "payload_digest", "left")
    repeat = (F.col("payload_bytes") >= min_bytes) & (F.col("id") > F.col("first"))
    return found.select("row", "id", "payload", "payload_digest", "payload_bytes", F.when(repeat, F.col("first")).alias("refers_to"))


def _headers(*pairs: tuple[str, Column]) -> Column:
    """Header lines; those with a null value are left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in pairs])


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), key.cast("string"), F.lit(">"))


def write_archives(resolved: DataFrame, path: str, date: str, url: str = "url", compression: str = "gzip") -> None:
    """Write resolved pages as WARC files under a new folder, one file for each task."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _headers(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("payload_bytes").cast("string"))),
        F.lit("\r\n"),
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    warc = _headers(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("id"))),
        ("WARC-Target-URI", F.regexp_replace(F.col("row")[url], r"[\x00-\x20]+", "%20")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        ("WARC-Refers-To", _record_id(F.col("refers_to"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", length.cast("string")),
    )
    record = F.concat(F.lit("WARC/1.1\r\n"), warc, F.lit("\r\n"), http, F.when(revisit, "").otherwise(F.col("payload")))
    resolved.select(record).write.option("lineSep", END).option("compression", compression).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzip-compressed archives; a revisit's payload is null.

    A revisit's size and digest are those of the full payload, from the stored headers.
    """
    return spark.read.option("lineSep", END).text(path).mapInArrow(_parse, RECORDS)


def _fields(head: str) -> dict[str, str]:
    return dict(re.findall(r"([^:\r\n]+): ?([^\r\n]*)", head))


def _page(record_id: str | None) -> int | None:
    found = re.search(r"page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def _records(pieces: Iterator[str]) -> Iterator[tuple]:
    """Records from the pieces between blank lines, joined up to each record's length."""
    end = END.encode()
    for piece in pieces:
        head = piece.lstrip("\r\n")  # a payload that ends in a line end shifts the separator
        if not head:
            continue
        warc = _fields(head)
        length, block = int(warc["Content-Length"]), bytearray()
        while len(block) < length:
            block += next(pieces).encode() + end
        http, _, body = bytes(block[:length]).partition(end)
        revisit = warc["WARC-Type"] == "revisit"
        size = int(_fields(http.decode())["Content-Length"])
        yield (
            _page(warc.get("WARC-Record-ID")),
            warc.get("WARC-Target-URI"),
            warc["WARC-Type"],
            _page(warc.get("WARC-Refers-To")),
            size,
            warc["WARC-Payload-Digest"].removeprefix("sha1:"),
            None if revisit else body.decode(),
        )


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in RECORDS.split(", ")]
    kinds = [pa.int64() if part.endswith("long") else pa.string() for part in RECORDS.split(", ")]
    held: list[tuple] = []
    chars = 0
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], schema=schema)

    for record in _records(piece.as_py() for b in batches for piece in b.column(0)):
        held.append(record)
        chars += len(record[-1] or "")
        if len(held) == 1000 or chars > 1 << 23:
            yield batch()
            held, chars = [], 0
    if held:
        yield batch()
