"""Write web pages as WARC archives and read archives in parallel.

Archives hold one gzip member per record, so reading can start at any member. The reader
cuts files into byte ranges. A task looks for gzip's magic number in its range and accepts
a place if decoding there gives a WARC header. It reads every record that starts in its
range, past the range's end if need be, and leaves the others to their owners.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
READ = 1 << 20
HEAD = 1 << 17  # packed bytes that surely hold the start of a member's content
RECORDS = ("record_id string, record_type string, refers_to string, url string, "
           "payload_bytes long, payload_digest string, payload binary")


def digest(payload: bytes) -> str:
    """SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(key, url, payload: bytes, first, moment: str) -> bytes:
    """A gzip member with a response, or with a revisit of record ``first``, which has no payload."""
    again = first != key
    kind = "revisit" if again else "response"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if again else payload)
    head = [f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{quote(str(key))}>\r\nWARC-Date: {moment}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$&'()*+,/:;=?@[]~"))
    if again:
        head.append(f"WARC-Refers-To: <urn:page:{quote(str(first))}>\r\n"
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head.append(f"WARC-Payload-Digest: sha1:{digest(payload)}\r\n"
                f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


_EMPTY = zlib.compressobj(wbits=31).flush()


def write_archives(pages: DataFrame, path: str, least: int = 0, moment: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as archives into the new folder ``path``.

    Of pages with equal html of at least ``least`` bytes, the one with the smallest page_id
    becomes a response; the others become revisits of it. Null html counts as empty, a null url
    has no header. Spark's own writer commits the files, so a lost task leaves nothing behind.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", body.alias("body"), F.sha1(body).alias("sum"))
    # The bytes of the digest as another key than its text: the join then deals both sides out
    # anew and can split a digest that very many pages share.
    first = rows.groupBy(F.unhex("sum").alias("key")).agg(F.min("page_id").alias("first")).select(
        F.lower(F.hex("key")).alias("sum"), "first")
    rows = rows.join(first, "sum").select("page_id", "url", "body", F.when(
        F.octet_length("body") >= least, F.col("first")).otherwise(F.col("page_id")).alias("first"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            members = (_record(*row, moment) for row in
                       zip(batch["page_id"], batch["url"], batch["body"], batch["first"], strict=True))
            # The writer ends each row with a zero byte. A member ends with one as well, unless it
            # unpacks to 16 MB or more; an empty member after it then does.
            yield pd.DataFrame({"value": [(m if m[-1] == 0 else m + _EMPTY)[:-1] for m in members]})

    members = rows.mapInPandas(pack, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str, split: int = 64 << 20, payloads: bool = True) -> DataFrame:
    """The records of all archives in the folder ``path``, see RECORDS.

    ``split``: bytes of a file that one task looks after. ``payload_bytes`` and
    ``payload_digest`` are computed from a response's payload; a revisit has those of its
    headers. Without ``payloads`` that column is null. A folder without files has no records.
    A record that begins well but is damaged or cut off has the type ``damaged`` and no other values.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length"), F.lit(split).cast("long"))).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        for batch in batches:
            for name, start in zip(batch["path"], batch["start"], strict=True):
                out, size = [], 0
                for member in members(name, start, start + split):
                    out.append(_parsed(member, payloads))
                    size += len(member)
                    if size > 16 * READ:
                        yield pd.DataFrame(out, columns=names)
                        out, size = [], 0
                yield pd.DataFrame(out, columns=names)

    # The list is so short that Spark would give it to one task, though the bytes behind it are many.
    return ranges.repartitionByRange(max(1, ranges.count()), "path", "start").mapInPandas(read, RECORDS)


def members(path: str, start: int, end: int) -> Iterator[bytes]:
    """The unpacked WARC records whose gzip members start in [start, end) of a file; a damaged one is empty."""
    store, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path[:7] != "file://" else path)
    with store.open_input_file(unquote(name) if path.startswith("file:") else name) as file:
        at, window = start, b""
        file.seek(start)
        while True:
            place = window.find(MAGIC)
            if place < 0:
                keep = min(2, len(window))
                at += len(window) - keep
                more = file.read(READ)
                if at >= end or not more:
                    return
                window = window[len(window) - keep:] + more
                continue
            at, window = at + place, window[place:]
            if at >= end:
                return
            record, rest = _unpacked(window, file)
            if record is not None:
                yield record
            if record:
                at, window = file.tell() - len(rest), rest
            else:
                # The search goes on behind the place, which may mean reading some bytes again.
                at, window = at + 1, window[1:]
                file.seek(at + len(window))


def _unpacked(window: bytes, file) -> tuple[bytes | None, bytes]:
    """The record at the start of ``window`` and the bytes read beyond it.

    It is empty if it begins as a WARC record but can't be unpacked to its end, and None if it is none.
    """
    if len(window) < HEAD:
        window += file.read(READ)
    try:
        begins = zlib.decompressobj(wbits=31).decompress(window[:HEAD], 5) == b"WARC/"
    except zlib.error:
        begins = False
    if not begins:
        return None, b""
    unpack, parts, piece = zlib.decompressobj(wbits=31), [], window
    try:
        while piece:
            parts.append(unpack.decompress(piece))
            if unpack.eof:
                return b"".join(parts), unpack.unused_data
            piece = file.read(READ)
    except zlib.error:
        pass
    return b"", b""


def _parsed(record: bytes, payloads: bool) -> tuple:
    if not record:
        return None, "damaged", None, None, None, None, None
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    name = lambda x: None if x is None else unquote(x.removeprefix("<urn:page:").removesuffix(">"))
    url = fields.get("warc-target-uri")
    if fields["warc-type"] == "revisit":
        size = next((int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
        found, payload = fields.get("warc-payload-digest", "").removeprefix("sha1:"), None
    else:
        size, found = len(payload), digest(payload)
    return (name(fields.get("warc-record-id")), fields["warc-type"], name(fields.get("warc-refers-to")),
            None if url is None else unquote(url), size, found, payload if payloads else None)
