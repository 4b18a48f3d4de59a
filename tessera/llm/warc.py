"""Write pages as WARC archives and read archives back record by record.

Every record is a gzip member of its own.  Archives go to the session's
shared folder through ``pyarrow.fs``, so local, HDFS and object-store paths
work alike.  A write lists its finished archives in a manifest; archives of
failed or repeated task attempts are in no manifest and are never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import workspace

CHUNK = 1 << 16
#: Profile of records that repeat another record's payload (WARC 1.1).
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def header(value: str) -> str:
    """A value fit for one header line."""
    return " ".join((value or "").split())


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member that holds a response, or a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {header(url)}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    if page_id is not None:
        lines.append(f"X-Page-ID: {page_id}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT}", f"X-Refers-To-Page-ID: {refers_to}"]
    data = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """Content of each gzip member of a stream, read and inflated in small steps."""
    data = b""
    while data or (data := stream.read(CHUNK)):
        inflater, parts = zlib.decompressobj(31), []
        while not inflater.eof:
            if not data and not (data := stream.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
            parts.append(inflater.decompress(data))
            data = inflater.unused_data
        yield b"".join(parts)


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (lower-case names) and payload of one record.

    Raises ``ValueError`` where the framing or a digest doesn't hold.
    """
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not gap or not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = int(fields["content-length"])
    block = rest[:size]
    if len(block) != size or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record's length is not its content length")
    if (given := fields.get("warc-block-digest")) and given != f"sha1:{digest(block)}":
        raise ValueError("a record's block digest is wrong")
    http, _, payload = block.partition(b"\r\n\r\n")
    for line in http.decode("latin-1").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[f"http-{name.strip().lower()}"] = value.strip()
    if fields.get("warc-type") == "response" and fields["warc-payload-digest"] != f"sha1:{digest(payload)}":
        raise ValueError("a record's payload digest is wrong")
    return fields, payload


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, refers_to): ``refers_to`` is the smallest page_id
    with an equal payload of at least ``min_bytes``, null for that page itself."""
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha", F.sha1("payload"))
    copies = (
        rows.filter(F.length("payload") >= min_bytes).groupBy("sha")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1")
    )
    return rows.join(copies, "sha", "left").select(
        "page_id", "url", "payload", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to")
    )


def write_archives(spark: SparkSession, rows: DataFrame, folder: str, archive_bytes: int = 64 << 20) -> DataFrame:
    """Write (page_id, url, payload, refers_to) rows as archives of about
    ``archive_bytes``; returns the manifest (path, records)."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, count, size = "", None, 0, 0
        done = []
        for batch in batches:
            for page_id, url, payload, refers_to in zip(batch.page_id, batch.url, batch.payload, batch.refers_to):
                if out is None:
                    name, count, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(name, compression=None)
                known = lambda value: None if pd.isna(value) else int(value)
                member = record(known(page_id), url, bytes(payload), known(refers_to))
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= archive_bytes:
                    out.close()
                    out = None
                    done.append((name.rpartition("/")[2], count))
        if out is not None:
            out.close()
            done.append((name.rpartition("/")[2], count))
        yield pd.DataFrame(done, columns=["archive", "records"])

    ids = rows.withColumn("page_id", F.col("page_id").cast("string")).withColumn("refers_to", F.col("refers_to").cast("string"))
    ids.mapInPandas(write, "archive string, records long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives in a manifest, one streamed archive at a time."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        number = lambda text: int(text) if text is not None else None
        for batch in batches:
            for name in batch.archive:
                out = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for data in members(stream):
                        fields, _ = parse(data)
                        out.append((
                            number(fields.get("x-page-id")), fields["warc-target-uri"], int(fields["http-content-length"]),
                            fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"],
                            number(fields.get("x-refers-to-page-id")),
                        ))
                yield pd.DataFrame(
                    out, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                ).astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.select("archive").mapInPandas(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archive_pages(spark: SparkSession, pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write every page to archives in the shared folder and read them back.

    A null html is an empty payload.  Rows that repeat the page with the
    smallest id are responses as well; a null page_id stays null.
    """
    folder = workspace(spark, "warc")
    folder = folder if ":" in folder else f"file://{folder}"
    manifest = write_archives(spark, with_originals(pages, min_bytes), folder)
    return read_archives(manifest.repartition(max(1, spark.sparkContext.defaultParallelism), "archive"), folder)
