"""Web archives of WARC records, compressed one by one with a shared Zstandard dictionary.

Pages of one site share most of their markup, which a dictionary trained on a sample of the
records captures. Each archive carries the dictionary in a leading skippable frame, and each
record is a frame of its own, so any record can be read without those before it.

Archives are written by the tasks into the cluster's shared folder, through Arrow's file
systems. A task that is run again writes files with new names. The manifest lists the files
of the attempts that counted, and readers go by the manifest.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorframe.llm.tables import stored
from motorframe.session import run_folder

SMALLEST_REVISIT = 100
DICTIONARY_BYTES = 64 << 10
SAMPLE_RECORDS, SAMPLE_RECORD_BYTES = 1_000, 16 << 10
ARCHIVE_BYTES = 256 << 20
#: Type of the skippable frame that holds a dictionary in front of WARC records.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Leading half of the record ids; the other half is the page's own number.
NUMBERED, UNNUMBERED = 0x6D6F746F_7266_4000, 0x6D6F746F_7266_4001


def record_id(page_id: int | None) -> str:
    """A record's URN, from which ``page_of`` reads the page number back."""
    high, low = (NUMBERED, page_id & (1 << 64) - 1) if page_id is not None else (UNNUMBERED, uuid.uuid4().int >> 64)
    return f"<urn:uuid:{uuid.UUID(int=high << 64 | low)}>"


def page_of(urn: str) -> int | None:
    high, low = divmod(uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:")).int, 1 << 64)
    return (low - (1 << 64) if low >> 63 else low) if high == NUMBERED else None


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from about ``SAMPLE_RECORDS`` page starts, chosen by a hash of ``page_id``."""
    rows = pages.count()
    if not rows:
        return b""
    draw = F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = pages.where(draw < min(1.0, SAMPLE_RECORDS / rows)).limit(2 * SAMPLE_RECORDS)
    start = F.substring(F.encode(F.coalesce("html", F.lit("")), "UTF-8"), 1, SAMPLE_RECORD_BYTES)
    samples = [bytes(r[0]) for r in chosen.select(start).collect() if r[0]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too short samples to find common parts
        return b"".join(samples)[-DICTIONARY_BYTES:]


def as_dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload an earlier page already holds."""
    payload = F.coalesce("html", F.lit(""))
    rows = stored(
        pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")), "payloads"
    ).where(F.col("size") >= SMALLEST_REVISIT)
    shared = rows.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return rows.join(shared, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers, with the payload's length, and drops the payload."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, date: str | None = None) -> DataFrame:
    """Archive every row of ``pages`` (``page_id, url, html``); returns the manifest ``archive, records``.

    Payloads are the pages in UTF-8, empty for null. Of pages with equal payloads of at least
    ``SMALLEST_REVISIT`` bytes, the one with the smallest ``page_id`` is a response and the
    others revisit it. Rows that repeat page and payload are all responses, as are pages without
    an id. An empty table writes nothing. ``folder`` defaults to a new one in the shared folder.
    """
    folder = folder or run_folder(pages.sparkSession, "archives")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = train_dictionary(pages)
    head = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        frames = zstandard.ZstdCompressor(level=6, dict_data=as_dictionary(dictionary))
        out, name, done, names, records = None, "", 0, [], []
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    out, done = system.open_output_stream(f"{path}/{name}"), 0
                    out.write(head)
                    names.append(f"{folder}/{name}")
                    records.append(0)
                done += out.write(frames.compress(record(page_id, url, (html or "").encode(), digest, refers_to, date)))
                records[-1] += 1
                if done >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(records, pa.int64())], ["archive", "records"])

    rows = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    planned = rows.join(revisits(pages), ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")
    return stored(planned.mapInArrow(write, "archive string, records long"), "archive-manifest")


def headers(source: BufferedReader) -> dict[str, str]:
    """The header lines up to the next empty line; none at the end of the archive."""
    found = {}
    while line := source.readline().strip():
        name, _, value = line.decode().partition(": ")
        found[name] = value
    return found


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the listed archives, one row each.

    Columns: ``page_id, url, record_type, refers_to, payload_digest, payload_bytes`` and, with
    ``payloads``, ``payload`` (null for revisits). Digest and length describe the full payload,
    also for revisits. A response whose payload does not match its digest raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                system, path = fs.FileSystem.from_uri(archive)
                with system.open_input_stream(path) as file:
                    _, size = struct.unpack("<II", file.read(8))
                    frames = zstandard.ZstdDecompressor(dict_data=as_dictionary(file.read(size)))
                    yield from records(BufferedReader(frames.stream_reader(file, read_across_frames=True)))

    def records(source: BufferedReader) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        while warc := headers(source):
            http_and_payload = source.read(int(warc["Content-Length"]))
            source.read(4)
            http, _, payload = http_and_payload.partition(b"\r\n\r\n")
            length = int(http.rpartition(b"Content-Length: ")[2])
            digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
            is_response = warc["WARC-Type"] == "response"
            if is_response and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"payload of {warc['WARC-Record-ID']} does not match its digest")
            earlier = warc.get("WARC-Refers-To")
            row = [page_of(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), warc["WARC-Type"]]
            row += [page_of(earlier) if earlier else None, digest, length]
            rows.append([*row, payload if is_response else None] if payloads else row)
            held += len(payload) if payloads else 100
            if held > 16 << 20:
                yield as_batch(rows)
                rows, held = [], 0
        if rows:
            yield as_batch(rows)

    fields = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    fields += [("payload_digest", pa.string()), ("payload_bytes", pa.int64())]
    fields += [("payload", pa.binary())] if payloads else []

    def as_batch(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), fields)], [n for n, _ in fields])

    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"
    archives = max(1, manifest.count())
    return manifest.select("archive").repartition(archives).mapInArrow(read, schema + ", payload binary" * payloads)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives and read back what the archives say about each."""
    return read_archives(write_archives(pages), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
