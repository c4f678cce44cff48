"""Web archives (WARC): writing pages, and reading archives that may be damaged.

Spark writes the archives as text, one record after the other, so they can go to any
storage that Spark writes. The first page with a payload is a response record; later
pages with the same payload are revisit records that refer to it. The salvage reader
takes archives whole, plain or gzipped record by record. After a failed check it looks
for the next gzip member or version line, goes on from there, and reports the bytes in
between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import shared_folder, stored
from tallyframe.operators.lookup import attach

#: Archives are cut at about this size, so that a task can hold one whole.
ARCHIVE_BYTES = 64 << 20
#: Bytes that the gzip reader takes in at once.
GZIP_BYTES = 1 << 16
#: Says that a revisit record stands for a payload with the same digest.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
VERSION = b"WARC/1.0\r\n"
GZIP_MEMBER = b"\x1f\x8b\x08"
END = "\r\n\r\n"
_LENGTH = re.compile(rb"^Content-Length:\s*(\d+)\s*$", re.IGNORECASE | re.MULTILINE)
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RADIX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
FIELDS = "offset long, record_type string, record_id string, refers_to string, uri string, payload_digest string, payload_bytes long, payload binary, problem string, gap_bytes long"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), _RADIX32, BASE32)


def write_archives(
    pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES, written: datetime | None = None
) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files below ``path``.

    A NULL html is an empty payload and a NULL url an empty target. Of pages with equal
    payloads the one with the smallest page_id is the response. Revisit records state
    their payload's length and digest and leave the payload out. Records carry the time
    ``written``, by default now.

    Only the revisits are looked up by page; while they are few enough to broadcast, the
    payloads are not shuffled at all.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    described = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"), payload_digest(payload).alias("digest"),
        F.octet_length(payload).alias("bytes"),
    )
    narrow = stored(described.select("page_id", "digest", "bytes"))
    first = narrow.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisits = narrow.join(first, "digest").where("page_id > first_id").select("page_id", "digest", "first_id").distinct()
    count, total = narrow.agg(F.count(F.lit(1)), F.sum(F.col("bytes") + 600)).first()
    is_first = F.col("first_id").isNull()
    record_id = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    time = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    block_bytes = F.octet_length(http) + F.when(is_first, F.col("bytes")).otherwise(0)
    record = F.concat(
        F.lit(VERSION.decode()),
        line("WARC-Type", F.when(is_first, "response").otherwise("revisit")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(time)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("X-Payload-Length", F.col("bytes").cast("string")),
        F.when(is_first, "").otherwise(
            F.concat(line("WARC-Refers-To", record_id(F.col("first_id"))), line("WARC-Profile", F.lit(SAME_PAYLOAD)))
        ),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", block_bytes.cast("string")),
        F.lit("\r\n"),
        http,
        F.when(is_first, F.col("html")).otherwise(""),
    )
    together = max(1, archive_bytes * count // total) if count else 1
    attach(described, revisits, ["page_id", "digest"]).select(record.alias("value")).write.option("lineSep", END).option(
        "maxRecordsPerFile", together
    ).text(path)


class Record(NamedTuple):
    offset: int
    headers: dict[str, str]
    block: bytes
    problem: str | None = None
    gap: int = 0


def _parse(data: bytes, start: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record at ``start``; ValueError when a check fails."""
    if not data.startswith(VERSION, start):
        raise ValueError("no version line")
    head_end = data.find(b"\r\n\r\n", start)
    found = _LENGTH.search(data, start, head_end + 2) if head_end >= 0 else None
    if not found:
        raise ValueError("no content length")
    begin, end = head_end + 4, head_end + 4 + int(found[1])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("block does not end where its length says")
    headers = {}
    for header in data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = header.partition(":")
        headers[name.strip().lower()] = value.strip()
    block = data[begin:end]
    stated = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and stated.startswith("sha1:"):
        payload = block.partition(b"\r\n\r\n")[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != stated[5:]:
            raise ValueError("payload digest differs")
    return headers, block, end + 4


def _member(data: bytes, start: int) -> tuple[dict[str, str], bytes, int]:
    """The record in the gzip member at ``start`` and the member's end."""
    member, plain, at = zlib.decompressobj(31), [], start
    try:
        while at < len(data) and not member.eof:
            plain.append(member.decompress(data[at : at + GZIP_BYTES]))
            at += GZIP_BYTES
    except zlib.error as error:
        raise ValueError(f"gzip: {error}") from error
    plain, at = b"".join(plain), min(at, len(data))
    if not member.eof:
        raise ValueError("gzip member is cut short")
    headers, block, end = _parse(plain, 0)
    if end != len(plain):
        raise ValueError("gzip member holds more than one record")
    return headers, block, at - len(member.unused_data)


def salvage(data: bytes) -> Iterator[Record]:
    """Every sound record of an archive, and one Record with ``problem`` per damaged stretch.

    A stretch runs from the failed check to the next place where a record can be read.
    """
    at, gap_start, problem = 0, None, None
    while at < len(data):
        try:
            headers, block, end = (_member if data.startswith(GZIP_MEMBER, at) else _parse)(data, at)
        except ValueError as error:
            if gap_start is None:
                gap_start, problem = at, str(error)
            places = [p for p in (data.find(VERSION, at + 1), data.find(GZIP_MEMBER, at + 1)) if p >= 0]
            at = min(places, default=len(data))
            continue
        if gap_start is not None:
            yield Record(gap_start, {}, b"", problem, at - gap_start)
            gap_start = None
        yield Record(at, headers, block)
        at = end
    if gap_start is not None:
        yield Record(gap_start, {}, b"", problem, len(data) - gap_start)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives below ``path``, with the archive's ``path``.

    A gap has ``problem`` and ``gap_bytes`` and no other field but its offset. Each
    archive is read whole by one task.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for record in salvage(content):
                    get = record.headers.get
                    payload = record.block.partition(b"\r\n\r\n")[2] if get("warc-type") == "response" else None
                    rows.append((
                        path, record.offset, get("warc-type"), get("warc-record-id"), get("warc-refers-to"),
                        get("warc-target-uri"), get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        int(get("x-payload-length", len(payload or b""))) if record.headers else None,
                        payload, record.problem, record.gap or None,
                    ))
                    if len(rows) == 200:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    names = ["path", *[field.split()[0] for field in FIELDS.split(", ")]]
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(read, f"path string, {FIELDS}")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives on shared storage, read them back and list every page's record.

    Equal rows are written and read as separate records. An empty table gives an empty
    result.
    """
    path = shared_folder(pages.sparkSession)
    write_archives(pages.select("page_id", "url", "html"), path)
    number = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    return read_archives(pages.sparkSession, path).where("record_type is not null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"),
    )
