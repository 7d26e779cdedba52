"""WARC archives: one gzip member per record, written and read record by record.

A page becomes a ``response`` record that carries its payload, or a ``revisit`` record that
refers to the response with the same payload. Archives follow WARC/1.1 (ISO 28500): the record
block is an HTTP message, digests are base32 SHA-1. The reader walks an archive in order,
inflating one member at a time, takes each record's block by its Content-Length, and checks
the digests; it holds one record, never a whole archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.files import open_shared
from panelcast.llm.tables import stored
from panelcast.runs import new_run_dir

RECORD_ID = "<urn:page:{}>"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, whose block has HTTP headers only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url:
        # A header value is one line.
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": IDENTICAL}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(source, chunk: int = 1 << 18) -> Iterator[bytes]:
    """The gzip members of an open file, each inflated on its own."""
    data = source.read(chunk)
    while data:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else source.read(chunk)
        yield b"".join(parts)
        data = data or source.read(chunk)


def _headers(lines: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


def parse(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and body of one record; digests that do not fit raise ValueError."""
    lines, _, rest = member.partition(b"\r\n\r\n")
    fields = _headers(lines)
    size = int(fields["content-length"])
    block = rest[:size]
    if len(block) < size or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['warc-record-id']} is not as long as it says")
    http, _, body = block.partition(b"\r\n\r\n")
    sums = {"warc-block-digest": block} | ({"warc-payload-digest": body} if fields["warc-type"] == "response" else {})
    for name, data in sums.items():
        if name in fields and fields[name] != f"sha1:{digest(data)}":
            raise ValueError(f"record {fields['warc-record-id']} does not match its {name}")
    return fields, _headers(http), body


def _number(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); returns the archives' list (path, n_records).

    A null html is an empty payload, a null url leaves the target out. Of equal payloads of
    ``least_revisit_bytes`` or more, the row with the largest page_id is the response; rows
    repeated with that page_id are responses too, as are all rows whose group has no page_id.
    Each task attempt writes an archive of its own name and only finished ones are listed.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload")).withColumn("sum", F.sha1("payload"))
    shared = (
        rows.filter(F.length("payload") >= least_revisit_bytes)
        .groupBy("sum")
        .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        count = 0
        with open_shared(path, "wb") as out:
            for pdf in batches:
                for page_id, url, payload, refers_to in pdf.itertuples(index=False, name=None):
                    page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                    out.write(record(page_id, url, payload, refers_to, date))
                    count += 1
        yield pd.DataFrame({"path": [path], "n_records": [count]})

    # Ids as text: a column with nulls would turn long ids into floating point.
    placed = rows.join(shared, "sum", "left").select(
        F.col("page_id").cast("string"), "url", "payload", refers.cast("string").alias("refers_to")
    )
    return stored(placed.mapInPandas(write, "path string, n_records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the listed archives, digests verified.

    ``payload_bytes`` and ``payload_digest`` are of the full payload, for revisits as well.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path in pdf["path"]:
                with open_shared(path, "rb") as source:
                    rows = []
                    for fields, http, _ in map(parse, members(source)):
                        rows.append((
                            _number(fields["warc-record-id"]), int(http["content-length"]),
                            fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"],
                            _number(fields.get("warc-refers-to")),
                        ))
                frame = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    parallel = archives.sparkSession.sparkContext.defaultParallelism
    return archives.repartition(4 * parallel, "path").mapInPandas(read, READ)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives in the shared folder and read every record back."""
    return read_archives(write_archives(pages, new_run_dir(pages.sparkSession, "llm/warc")))
