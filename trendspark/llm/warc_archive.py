"""Web archives of Zstandard-compressed WARC records: writing and reading.

Each archive begins with a skippable frame that holds the compression
dictionary, followed by one frame for each record.  Pages with one payload are
stored once; the others are revisit records that refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.sources.tables import materialize

DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = 0xFD2FB528
ARCHIVE_BYTES = 32_000_000
DICTIONARY_BYTES = 65_536
DICTIONARY_PAGES = 500
RECORD = (
    "record_id string, record_type string, target_uri string, payload binary, payload_bytes long, "
    "payload_digest string, refers_to string, problem string"
)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit if ``first_id`` is another page."""
    revisit = first_id != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'urn:unknown', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        headers.insert(3, f"WARC-Refers-To: <urn:page:{first_id}>")
        headers.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD``; ``problem`` says what is malformed, if anything."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else -1
    block, end = rest[: max(length, 0)], rest[max(length, 0) :]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    stated_bytes = int(stated[1]) if stated else len(payload)
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    missing = [n for n in ("warc-type", "warc-record-id", "warc-date", "content-length") if n not in fields]
    problem = None
    if not re.fullmatch(r"WARC/1\.[01]", version):
        problem = "no WARC version line"
    elif missing:
        problem = f"missing {', '.join(missing)}"
    elif length < 0 or len(block) != length or end != b"\r\n\r\n":
        problem = "Content-Length differs from the record's length"
    elif kind == "response" and len(payload) != stated_bytes:
        problem = "the payload's length differs from its header"
    elif kind == "response" and sha1_base32(payload) != digest:
        problem = "the payload differs from its digest"
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "payload": None if kind == "revisit" else payload,
        "payload_bytes": stated_bytes,
        "payload_digest": digest,
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "problem": problem,
    }


def read_frames(data: bytes) -> Iterator[bytes]:
    """The content of each record frame of an archive, by its own dictionary."""
    at, dictionary = 0, None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_MAGIC:
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        content = data[8:at]
        if content[:4] == struct.pack("<I", ZSTD_MAGIC):  # the dictionary may itself be compressed
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while at < len(data):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise zstandard.ZstdError("the archive ends inside a frame")
            parts.append(frame.decompress(data[at : at + 65_536]))
            at = min(len(data), at + 65_536)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def open_folder(path: str) -> tuple[FileSystem, str]:
    """The file system and folder of a path as Spark writes it."""
    path = re.sub("^s3[an]://", "s3://", path)
    try:
        return FileSystem.from_uri(path)
    except pa.ArrowInvalid as error:
        raise ValueError(f"archives cannot be written to {path}: use a local, hdfs, s3, gs or abfs folder") from error


def _dictionary(pages: DataFrame) -> bytes | None:
    """A dictionary trained on a bounded sample; None if there is too little."""
    # Ids are chosen first, so that only the sample's texts leave their tasks.
    filled = pages.where("length(html) > 0")
    chosen = filled.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(DICTIONARY_PAGES)
    ids = [r[0] for r in chosen.collect()]
    rows = filled.where(F.col("page_id").isin(ids)).groupBy("page_id").agg(F.min(F.substring("html", 1, 20_000)))
    samples = [r[1].encode("utf-8", "surrogatepass") for r in rows.orderBy("page_id").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives in folder
    ``path`` and return their names, one row each (``name``, ``n_records``).

    Of pages with one payload, that with the smallest page_id is a response and
    the others revisit it; a page repeated under one id is a response each
    time.  A NULL html is an empty payload.  Tasks that run again write new
    files, so only the returned names count.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    dictionary = _dictionary(pages)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=trained) if trained else zstandard.ZstdCompressor(level=3)
        system, folder = open_folder(path)
        system.create_dir(folder, recursive=True)
        out, name, size, n = None, "", 0, 0
        for batch in batches:
            for page, url, html, first in zip(*(batch.column(c) for c in ("page_id", "url", "html", "first_id"))):
                if out is None:
                    name, size, n = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = system.open_output_stream(f"{folder}/{name}", compression=None)
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                record = record_bytes(page.as_py(), url.as_py(), html.as_py().encode(), first.as_py(), date)
                frame = packer.compress(record)
                out.write(frame)
                size, n = size + len(frame), n + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"name": [name], "n_records": [n]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "n_records": [n]})

    return materialize(rows.join(firsts, "digest").mapInArrow(write, "name string, n_records long"), "archive-names")


def read_archives(spark: SparkSession, path: str, names: DataFrame | None = None) -> DataFrame:
    """Every record of the archives in folder ``path``, or of those in
    ``names``, with the fields of ``RECORD``.  A malformed record has a
    ``problem``; one that cannot be decompressed ends its archive."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path)
    files = files.select("content", F.element_at(F.split("path", "/"), -1).alias("name"))
    if names is not None:
        files = files.join(names.select("name"), "name", "left_semi")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [(f.name, pa.int64() if f.name == "payload_bytes" else pa.binary() if f.name == "payload" else pa.string()) for f in fields]
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                try:
                    for frame in read_frames(content.as_py()):
                        rows.append(parse_record(frame))
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
                            rows = []
                except zstandard.ZstdError as error:
                    rows.append({"problem": f"unreadable frame: {error}"})
                yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    from pyspark.sql.types import StructType

    fields = StructType.fromDDL(RECORD).fields
    return files.select("content").mapInArrow(read, RECORD)
