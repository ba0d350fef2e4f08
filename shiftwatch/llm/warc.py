"""Web archives: writing pages as WARC records, and reading these or other archives record by record."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import freeze, shared_folder, table

# Payloads from this size on are stored once; equal ones refer to it.
MIN_SHARED_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 16
PAGE = "urn:page:"
# What a revisit must name as its reason: an equal payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("record_id", pa.string()),
        ("refers_to_id", pa.string()),
    ]
)
RECORDS_DDL = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long, record_id string, refers_to_id string"


def headers(first: str, fields: dict[str, object]) -> bytes:
    """A header block; fields that are None are left out, and line breaks in values become spaces."""
    lines = [f"{k}: {' '.join(str(v).splitlines())}" for k, v in fields.items() if v is not None]
    return "\r\n".join([first, *lines, "", ""]).encode()


def parse_headers(block: bytes) -> dict[str, str]:
    """Fields of a header block, by lower-case name, without its first line."""
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs if name}


def record_id(page: int | None) -> str | None:
    return None if page is None else f"<{PAGE}{page}>"


def page_of(identifier: str | None) -> int | None:
    """The page_id in an identifier of `record_id`; None for any other one."""
    number = (identifier or "").strip("<>").removeprefix(PAGE)
    return int(number) if record_id(number) == identifier and number.removeprefix("-").isdecimal() else None


def sha1_label(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def parse_digest(label: str | None) -> tuple[str, bytes] | None:
    """Algorithm and value of a digest like `sha1:...`, in base 32 or hexadecimal; None if there is none or it isn't known."""
    name, _, value = (label or "").partition(":")
    name = name.lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return None
    size = hashlib.new(name).digest_size
    return name, bytes.fromhex(value) if len(value) == 2 * size else base64.b32decode(value.upper() + "=" * (-len(value) % 8))


def differs(data: bytes, digest: tuple[str, bytes] | None) -> bool:
    return digest is not None and hashlib.new(digest[0], data).digest() != digest[1]


def format_record(row: dict) -> bytes:
    """One WARC record as a gzip member of its own, dated now. A revisit holds the HTTP headers only."""
    http = headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": row["payload_bytes"]})
    block = http + (row["payload"] or b"")
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    head = headers(
        "WARC/1.1",
        {
            "WARC-Type": row["record_type"],
            "WARC-Record-ID": record_id(row["page_id"]) or f"<{uuid.uuid4().urn}>",
            "WARC-Date": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
            "WARC-Profile": SAME_PAYLOAD if row["record_type"] == "revisit" else None,
            "WARC-Target-URI": row["url"],
            "WARC-Refers-To": record_id(row["refers_to"]),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Block-Digest": sha1_label(block),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        },
    )
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member in turn, decompressed piece by piece."""
    data = stream.read(READ_BYTES)
    while data:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order, of whatever type; raises ValueError where a length or digest is wrong.

    The payload is what follows the HTTP headers, or the whole block of a record without any. Digests are
    optional: those given are checked, except that of a payload sent in chunks, which may mean either form.
    A revisit has no payload of its own, but the size and digest of the one it refers to, where given.
    """
    for member in members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = parse_headers(head)
        kind, name = fields["warc-type"], fields.get("warc-record-id")
        length = int(fields["content-length"])
        block = rest[:length]
        if rest[length:] != b"\r\n\r\n":
            raise ValueError(f"{name}: the record is not as long as it says")
        if differs(block, parse_digest(fields.get("warc-block-digest"))):
            raise ValueError(f"{name}: the block does not match its digest")
        http, payload = {}, block
        if fields.get("content-type", "").startswith("application/http"):
            first, _, payload = block.partition(b"\r\n\r\n")
            http = parse_headers(first)
        digest, size = parse_digest(fields.get("warc-payload-digest")), http.get("content-length", "")
        revisit = kind == "revisit"
        if not revisit and "transfer-encoding" not in http and differs(payload, digest):
            raise ValueError(f"{name}: the payload does not match its digest")
        known = digest[1].hex() if digest and digest[0] == "sha1" else None
        yield {
            "page_id": page_of(name),
            "url": fields.get("warc-target-uri"),
            "record_type": kind,
            "payload": None if revisit else payload,
            "payload_bytes": (int(size) if size.isdecimal() else None) if revisit else len(payload),
            "payload_digest": known if revisit else hashlib.sha1(payload).hexdigest(),
            "refers_to": page_of(fields.get("warc-refers-to")),
            "record_id": name,
            "refers_to_id": fields.get("warc-refers-to"),
        }


def plan_records(pages: DataFrame, min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """What `write_archives` takes, for all `pages` (page_id, url, html).

    Of equal payloads of at least `min_shared_bytes`, the one with the largest page_id keeps it as a
    response and the others become revisits of that page, without payload. A null html is an empty
    payload. Rows that repeat the largest page_id are responses as well; where all page_ids of a
    group are null, so are all its rows.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")})
    leaders = (
        rows.filter(F.col("payload_bytes") >= min_shared_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("leader"), F.count("*").alias("copies"))
        .filter("copies > 1 and leader is not null")
    )
    revisit = F.col("leader").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("leader"))
    return rows.join(leaders, "payload_digest", "left").select(
        "page_id",
        "url",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(~revisit, F.col("payload")).alias("payload"),
        "payload_bytes",
        "payload_digest",
        F.when(revisit, F.col("leader")).alias("refers_to"),
    )


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write rows of `plan_records` as .warc.gz files below `folder`, which all executors must reach.

    Each task writes archives of its own, a new one after `archive_bytes`. Returns (path, records),
    one row per finished archive. A task that runs again writes new files, and only those of the
    attempt that counted are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        row = next(rows, None)
        while row:
            name, count = f"{uuid.uuid4().hex}.warc.gz", 0
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                while row and (not count or out.tell() < archive_bytes):
                    out.write(format_record(row))
                    count += 1
                    row = next(rows, None)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([count], pa.int64())})

    return freeze(records.mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in column `path`, each archive read front to back by one task.

    With `payloads` off, payloads are checked but not returned.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            files, inner = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with files.open_input_stream(inner, compression=None) as stream:
                for record in read_records(stream):
                    held += len(record["payload"] or b"")
                    rows.append(record if payloads else record | {"payload": None})
                    if held > 1 << 24 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return archives.select("path").mapInArrow(read, RECORDS_DDL)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and report every record."""
    archives = write_archives(plan_records(table(spark, folder, "pages")), f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}")
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
