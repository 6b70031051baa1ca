"""Web archives: a writer, and a reader that salvages damaged files.

The writer stores pages as WARC/1.1 records, repeated payloads as revisits of
the first. The reader walks through an archive record by record, in plain text
or in gzip members. Where a record fails its checks (header, length, end mark,
digest) it searches on for the next member or version line that starts a valid
record, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.storage import stored

END = b"\r\n\r\n"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
RECORDS_PER_FILE = 5_000
CHUNK = 1 << 15               # bytes of an archive that the decompressor gets at once


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def archive_records(pages: DataFrame, least_revisit: int = 0, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """One WARC record per page, as text without its end mark, in column ``record``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty
    payload, a null url leaves the target out. Of the pages with equal payloads
    of at least ``least_revisit`` bytes, those with the smallest id become
    responses and the others revisits of it.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).alias("html"))
    hashed = pages.withColumn("hash", F.sha1(F.encode("html", "UTF-8")))
    # Only payloads that occur more than once are looked up. Stored, their size
    # is known before the join, so a short list doesn't make the pages move.
    firsts = stored(hashed.where(F.octet_length("html") >= least_revisit).groupBy("hash")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "firsts")

    def record(page_id, url, page, first) -> str:
        payload = page.encode("utf-8", "replace")
        revisit = first is not None and page_id != first
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}",
                "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
                f"Content-Length: {len(http) + (0 if revisit else len(payload))}"]
        if page_id is not None:
            head.append(f"WARC-Record-ID: <urn:page:{page_id}>")
        if url:
            head.append(f"WARC-Target-URI: {'%20'.join(url.split())}")
        if revisit:
            head += [f"WARC-Refers-To: <urn:page:{first}>",
                     "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        return "\r\n".join(head) + "\r\n\r\n" + http + ("" if revisit else page)

    @F.pandas_udf("string")
    def recorded(page_id: pd.Series, url: pd.Series, page: pd.Series, first: pd.Series) -> pd.Series:
        whole = lambda ids: [None if pd.isna(i) else int(i) for i in ids]
        return pd.Series([record(*row) for row in zip(whole(page_id), url, page, whole(first))], dtype=object)

    joined = hashed.join(firsts, "hash", "left")
    return joined.select(recorded(F.col("page_id").cast("string"), "url", "html",
                                  F.col("first").cast("string")).alias("record"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write ``record`` texts to new archives in the folder ``path``; the end mark is the line separator."""
    (records.select("record").write.option("lineSep", END.decode())
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _parsed(data: bytes, at: int) -> tuple[dict, bytes, int] | None:
    """Header fields, block and end of the valid plain record that starts at ``at``."""
    split = data.find(END, at, at + (1 << 16))
    if not data.startswith(b"WARC/1.", at) or split < 0:
        return None
    fields = {}
    for line in data[at:split].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            return None
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    length = fields.get("content-length", "")
    if not length.isdigit() or "warc-type" not in fields:
        return None
    start, end = split + 4, split + 4 + int(length)
    if data[end:end + 4] != END:
        return None
    return fields, data[start:end], end + 4


def _payload(fields: dict, block: bytes) -> tuple[bytes, int]:
    """Payload and its full length; a revisit only names the length."""
    if not fields.get("content-type", "").startswith("application/http"):
        return block, len(block)
    head, _, body = block.partition(END)
    named = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    return body, int(named[1]) if named and fields["warc-type"] == "revisit" else len(body)


def _unzipped(data: bytes, at: int) -> tuple[bytes, int] | None:
    """Content and end of the whole gzip member that starts at ``at``."""
    member, parts, end = zlib.decompressobj(31), [], at
    try:
        while not member.eof and end < len(data):
            parts.append(member.decompress(data[end:end + CHUNK]))
            end = min(end + CHUNK, len(data))
    except zlib.error:
        return None
    return (b"".join(parts), end - len(member.unused_data)) if member.eof else None


def read_archive(data: bytes) -> Iterator[tuple[int, int, dict | None, bytes, int]]:
    """Offset, length, fields, payload and payload length of each record; gaps have no fields."""
    at = gap = 0
    while at < len(data):
        found = end = None
        if data.startswith(b"\x1f\x8b", at):
            member = _unzipped(data, at)
            if member:
                found, end = _parsed(member[0], 0), member[1]
        else:
            found = _parsed(data, at)
            end = found and found[2]
        if found:
            fields, block, _ = found
            payload, length = _payload(fields, block)
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            if fields["warc-type"] == "revisit" or not digest or digest == _digest(payload):
                if gap < at:
                    yield gap, at - gap, None, b"", 0
                yield at, end - at, fields, payload, length
                at = gap = end
                continue
        following = START.search(data, at + 1)
        at = following.start() if following else len(data)
    if gap < len(data):
        yield gap, len(data) - gap, None, b"", 0


def read_archives(spark, path: str) -> DataFrame:
    """All records and gaps of the archives under ``path``.

    Columns: ``file``, ``offset``, ``length`` (bytes in the file), ``type``
    (the record's, or ``gap``), ``record_id``, ``target_uri``, ``refers_to``,
    ``payload``, ``payload_bytes`` (of the full payload, also for revisits) and
    ``payload_digest``. Fields that a record lacks are null. A task holds one
    archive at a time, so archives should be far smaller than an executor's memory.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file, data in zip(pdf["path"], pdf["content"]):
                rows = []
                for offset, length, fields, payload, size in read_archive(bytes(data)):
                    f = fields or {"warc-type": "gap"}
                    rows.append((file, offset, length, f["warc-type"], f.get("warc-record-id"), f.get("warc-target-uri"),
                                 f.get("warc-refers-to"), payload if fields else None, size if fields else None,
                                 f.get("warc-payload-digest", "").removeprefix("sha1:") or None))
                for i in range(0, len(rows), 1_000):
                    out = pd.DataFrame(rows[i:i + 1_000], columns=[c.split()[0] for c in schema.split(", ")])
                    yield out.astype({"payload_bytes": "Int64"})

    schema = ("file string, offset long, length long, type string, record_id string, target_uri string, "
              "refers_to string, payload binary, payload_bytes long, payload_digest string")
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(records, schema)
