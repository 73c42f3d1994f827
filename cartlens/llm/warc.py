"""Web archives compressed record by record with Zstandard (.warc.zst): writer, deduplication and checked reader.

A file begins with a skippable frame that holds its dictionary; each record is a frame of its own.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.components import stored
from cartlens.llm.sharedfiles import opened

# The skippable frame that .warc.zst files keep their dictionary in, and the mark of a compressed frame.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = 0xFD2FB528
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20
ARCHIVE_BYTES = 32 << 20
_STEP = 16 << 10
_ID = "urn:record:"

RECORD = ("record_id string, url string, record_type string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary")


def base32_sha1(data: bytes) -> str:
    """The SHA-1 digest of ``data`` as archives state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(record_id: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record: the whole HTTP response, or for a revisit its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_ID}{record_id}>",
              "WARC-Target-URI": " ".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_ID}{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _headers(lines: bytes) -> tuple[str, dict[str, str]]:
    first, *rest = lines.decode().split("\r\n")
    return first, {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in rest)}


def parse(data: bytes) -> tuple[str, str, str, str | None, int, str, bytes | None]:
    """The fields of one record as in ``RECORD``; raises ``ValueError`` if its headers, lengths or digest don't hold."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    if not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    missing = {"warc-type", "warc-record-id", "content-length", "warc-payload-digest"} - fields.keys()
    if missing:
        raise ValueError(f"a record lacks {', '.join(sorted(missing))}")
    if not fields["content-length"].isdecimal() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"the length of record {fields['warc-record-id']} is not what it states")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = int(_headers(http)[1]["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or base32_sha1(payload) != digest):
        raise ValueError(f"the payload of record {fields['warc-record-id']} is not what it states")
    name = lambda field: field.strip("<>").removeprefix(_ID)
    return (name(fields["warc-record-id"]), fields.get("warc-target-uri", ""), fields["warc-type"],
            name(fields["warc-refers-to"]) if revisit else None, size, digest, None if revisit else payload)


def trained_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for records like ``samples``; empty if they are too few or too short to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def archive(records: Iterator[bytes], write) -> int:
    """Write records until the archive is full or none are left; returns how many bytes it has."""
    samples, sampled = [], 0
    for data in records:
        samples.append(data)
        sampled += len(data)
        if sampled >= SAMPLE_BYTES:
            break
    dictionary = trained_dictionary(samples)
    lead = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
    write(lead)
    written = len(lead)
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    while samples or written < ARCHIVE_BYTES:
        data = samples.pop(0) if samples else next(records, None)
        if data is None:
            break
        frame = compressor.compress(data)
        write(frame)
        written += len(frame)
    return written


def records_of(content: memoryview) -> Iterator[bytes]:
    """The records of an archive, one frame each."""
    at, dictionary = 0, None
    if len(content) >= 8 and struct.unpack_from("<I", content)[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack_from("<I", content, 4)[0]
        lead = bytes(content[8:at])
        if lead[:4] == struct.pack("<I", ZSTD_FRAME):
            lead = zstandard.ZstdDecompressor().decompressobj().decompress(lead)
        dictionary = zstandard.ZstdCompressionDict(lead)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(content):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(content[at:at + _STEP]))
            at = min(at + _STEP, len(content))
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = opened(folder)
    files.create_dir(root, recursive=True)

    def rows() -> Iterator[bytes]:
        for batch in batches:
            for row in zip(*[batch.column(name) for name in ("id", "url", "payload", "digest", "refers_to")]):
                own, url, payload, digest, refers_to = (value.as_py() for value in row)
                yield record(own or "", url or "", (payload or "").encode(),
                             base64.b32encode(bytes.fromhex(digest)).decode(), refers_to)

    left = rows()
    for first in left:
        name = f"{uuid.uuid4().hex}.warc.zst"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            # A chain leaves the rest of the rows open for the next archive when this one is full.
            archive(chain([first], left), out.write)
        yield pa.RecordBatch.from_arrays([pa.array([name])], ["name"])


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", least_bytes: int = 0) -> list[str]:
    """Write ``pages(<id_column>, url, html)`` as archives in ``folder``/archives; returns their paths.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest ID is a response and those
    with smaller IDs are revisits of it. A null page has an empty payload; rows that repeat the largest ID are
    responses, too, and one without ID is a revisit where another has one. Each task attempt writes files of its
    own and only those of finished tasks are listed, so a lost executor leaves no record twice.
    """
    payload = F.coalesce("html", F.lit(""))
    named = pages.select(F.col(id_column).alias("id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    last = pages.select(F.col(id_column).alias("id"), payload.alias("payload")).select("id", F.sha1("payload").alias("digest"),
                                                                                     F.octet_length("payload").alias("size")) \
        .where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.max("id").alias("last"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    marked = named.join(last, "digest", "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload", "digest",
        F.when(F.col("last").isNotNull() & ~F.col("id").eqNullSafe(F.col("last")), F.col("last").cast("string")).alias("refers_to"))
    names = stored(marked.mapInArrow(lambda batches: _write(batches, f"{folder}/archives"), "name string"), f"{folder}/names")
    return [f"{folder}/archives/{row.name}" for row in names.toLocalIterator()]


def _parsed(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            for data in records_of(memoryview(content.as_buffer())):
                row = parse(data)
                rows.append(row if payloads else (*row[:-1], None))
                held += len(data) if payloads else 200
                if held >= SAMPLE_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      [field.split()[0] for field in RECORD.split(", ")])


def read_archives(spark: SparkSession, paths: list[str], payloads: bool = True) -> DataFrame:
    """The records of .warc.zst files as rows of ``RECORD``; every header, length and payload digest is checked.

    A revisit has the size and digest of the payload it repeats, and no payload. Without ``payloads`` that column is
    null. A damaged record fails the job with its ID. No paths give no rows.
    """
    if not paths:
        return spark.createDataFrame([], RECORD)
    return spark.read.format("binaryFile").load(paths).select("content").mapInArrow(
        lambda batches: _parsed(batches, payloads), RECORD)
