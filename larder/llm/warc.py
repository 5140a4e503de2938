"""Web archives: writing pages as WARC records and reading archives, damaged ones too.

A payload that several pages share is stored once; the other pages revisit it.  Archives
are written by Spark's own text writer, whose separator is the two line breaks that end a
record, so a task that is lost or run twice leaves no partial archive.

The reader checks every record.  After a failed check it looks for the next version line or
gzip member, whichever comes first, goes on from there, and reports the bytes in between as
a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import new_run_dir

#: Pages in one archive at most; an archive is read by one task.
ARCHIVE_PAGES = 2000

PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
VERSION = re.compile(rb"WARC/1\.\d\r\n")
MEMBER = b"\x1f\x8b\x08"
START = re.compile(VERSION.pattern + b"|" + MEMBER)

#: Compressed bytes taken from a gzip member at once; a power of 16.
STEP = 1 << 16

FOUND = ("archive string, position long, record_type string, record_id string, uri string, "
         "refers_to string, payload binary, payload_bytes long, payload_digest string, "
         "gap_bytes long, gap_reason string")


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    size: int
    reason: str


def digest_of(payload: str) -> Column:
    """The bare base32 SHA-1 of a text column's UTF-8 bytes."""
    sha = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url",
                   html: str = "html") -> None:
    """Writes a record for every page to gzip-compressed archives in the new folder ``path``.

    Of pages with equal payloads the one with the largest key is a response and the others
    revisit it.  A null payload is an empty one.  A page without a key is stored under an
    empty one, and is a response only if no page with a key has its payload."""
    rows = pages.select(F.col(key).alias("id"), F.regexp_replace(uri, r"\s", "%20").alias("uri"),
                        F.coalesce(html, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", digest_of("payload"))
    heads = rows.groupBy("digest").agg(F.max("id").alias("head"))
    again = ~F.col("id").eqNullSafe(F.col("head"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")),
                              F.lit(">"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("id")),
        F.concat(F.lit("WARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("uri")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), name("head"))),
        F.when(again, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")))
    rows.join(heads, "digest") \
        .withColumn("block", F.concat(http, F.when(again, "").otherwise(F.col("payload")))) \
        .select(F.concat(header, F.lit("\r\n\r\n"), F.col("block")).alias("value")) \
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip") \
        .option("maxRecordsPerFile", ARCHIVE_PAGES).text(path)


def payload_of(record: Record) -> tuple[dict[str, str], bytes]:
    """HTTP headers and the body of a record's block; without HTTP, the whole block."""
    if not record.headers.get("content-type", "").startswith("application/http"):
        return {}, record.block
    head, _, body = record.block.partition(b"\r\n\r\n")
    return _headers(head), body


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (x.partition(b":") for x in lines.split(b"\r\n")[1:])
    return {a.strip().lower().decode("latin-1"): b.strip().decode("utf-8", "replace")
            for a, _, b in pairs}


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_at(data: bytes, at: int) -> tuple[Record | None, int, str]:
    """The record that begins at a place and where it ends; or what is wrong with it."""
    if not VERSION.match(data, at):
        return None, at, "no version line"
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        return None, at, "header without end"
    headers = _headers(data[at:end])
    size = headers.get("content-length", "")
    if not size.isdigit():
        return None, at, "no length"
    close = end + 4 + int(size)
    if data[close:close + 4] != b"\r\n\r\n":
        return None, at, "wrong length"
    record = Record(headers, data[end + 4:close])
    wanted = headers.get("warc-payload-digest", "")
    if wanted.startswith("sha1:") and headers.get("warc-type") != "revisit" and \
            sha1(payload_of(record)[1]) != wanted[5:]:
        return None, at, "wrong digest"
    return record, close + 4, ""


def plain_records(data: bytes) -> Iterator[tuple[int, Record | Gap]]:
    """Records and gaps of uncompressed archive bytes, in order, with their positions."""
    at = 0
    while at < len(data):
        record, end, reason = _record_at(data, at)
        if record is None:
            later = VERSION.search(data, at + 1)
            end = later.start() if later else len(data)
            yield at, Gap(end - at, reason)
        else:
            yield at, record
        at = end


def _member(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """What can be read of the gzip member at a place, where reading ends, and if it is whole.

    The library gives no output for a step in which it meets damage.  Such a step is taken
    again in smaller ones, the last byte by single bytes of output, so all text before the
    damage is read."""
    inflate, parts, step = zlib.decompressobj(31), [], STEP
    while not inflate.eof and at < len(data):
        before = inflate.copy()
        try:
            parts.append(inflate.decompress(data[at:at + step]))
            at = min(at + step, len(data))
        except zlib.error:
            if step == 1:
                parts.extend(_last_bytes(before, data[at:at + 1]))
                return b"".join(parts), at, False
            inflate, step = before, step // 16
    return b"".join(parts), at - len(inflate.unused_data), inflate.eof


def _last_bytes(inflate, rest: bytes) -> Iterator[bytes]:
    """The output before the damage in ``rest``, byte by byte."""
    try:
        while out := inflate.decompress(rest, 1):
            yield out
            rest = inflate.unconsumed_tail
    except zlib.error:
        return


def _next_start(data: bytes, at: int, unread: int) -> int:
    """The next place from ``at`` on where reading can go on: a gzip member that holds a
    version line, or a version line that isn't before ``unread``."""
    for start in START.finditer(data, at):
        if start[0] != MEMBER:
            if start.start() >= unread:
                return start.start()
        elif VERSION.search(_member(data, start.start())[0]):
            return start.start()
    return len(data)


def archive_records(data: bytes) -> Iterator[tuple[int, Record | Gap]]:
    """Records and gaps of an archive, compressed or not.  In compressed archives positions
    are those of gzip members, and a gap within a readable member counts its plain bytes."""
    at = 0
    while at < len(data):
        if data.startswith(MEMBER, at):
            text, end, whole = _member(data, at)
            yield from ((at, x) for _, x in plain_records(text))
            reason = "" if whole else "broken gzip member"
        else:
            record, end, reason = _record_at(data, at)
            if record:
                yield at, record
        if reason:
            end = _next_start(data, at + 1, end)
            yield at, Gap(end - at, reason)
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for every record, and one for every gap (with gap_bytes and gap_reason), of the
    archives under ``path``.  For revisits, payload is null and its size and digest are
    those that the record states.  An empty archive gives no rows."""

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in FOUND.split(", ")]
        for part in parts:
            for archive, content in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                rows = []
                for at, x in archive_records(content.as_py()):
                    row = dict.fromkeys(names) | {"archive": archive, "position": at}
                    if isinstance(x, Gap):
                        row |= {"gap_bytes": x.size, "gap_reason": x.reason}
                    else:
                        http, body = payload_of(x)
                        kind = x.headers.get("warc-type")
                        row |= {"record_type": kind, "record_id": x.headers.get("warc-record-id"),
                                "uri": x.headers.get("warc-target-uri"),
                                "refers_to": x.headers.get("warc-refers-to")}
                        if kind == "revisit":
                            size = http.get("content-length", "")
                            row |= {"payload_bytes": int(size) if size.isdigit() else None,
                                    "payload_digest":
                                        x.headers.get("warc-payload-digest", "").removeprefix("sha1:")}
                        else:
                            row |= {"payload": body, "payload_bytes": len(body),
                                    "payload_digest": sha1(body)}
                    rows.append(row)
                    if len(rows) == 500:
                        yield _batch(rows, names)
                        rows = []
                yield _batch(rows, names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, FOUND)


def _batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array([r[n] for r in rows], kinds[f.split()[1]])
         for n, f in zip(names, FOUND.split(", "), strict=True)], names)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages, written to archives in the cluster's shared folder and read back."""
    path = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_archives(spark, path).where("record_type IS NOT NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
