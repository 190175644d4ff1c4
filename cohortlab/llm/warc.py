"""Web archives (WARC 1.1, a gzip member per record) written and read by Spark tasks.

The reader splits files at any byte. A task looks for gzip's magic bytes from the start of its range on, accepts a
place only if a record's header decodes from there, and owns each record that starts inside its range, wherever the
record ends.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _record(kind: str, record_id: str, uri: str, date: str, digest: str, refers_to: str | None, payload: bytes) -> bytes:
    """One record as a gzip member. A revisit keeps the response's HTTP header, but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    header = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, "WARC-Target-URI": uri,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        **({"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{refers_to}>"} if kind == "revisit" else {}),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write a record per page into archives below `folder`, and return path, records and bytes of each.

    pages: page_id, url, html; other columns are ignored. A null html is an empty payload, a null url gives the record's
    own id as target. An empty table gives a folder without records. Among pages with equal payloads of at least `least_bytes`, the one with the largest page_id
    is the response and the others revisit it. `folder` must be open to all executors. A task writes to a name of its
    own and renames at the end, so a repeated task leaves one whole file.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    latest = pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("latest"))
    records = pages.join(latest, "digest", "left").select("page_id", "url", "payload", "digest", F.when(F.col("page_id") < F.col("latest"), F.col("latest")).alias("refers_to"))
    # An empty table may run no task at all, and its folder must be there to be read.
    storage, place = fs.FileSystem.from_uri(folder)
    storage.create_dir(place, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        path, count, size = f"{root}/part-{task.partitionId():06d}.warc.gz", 0, 0
        draft = f"{root}/_draft-{task.partitionId():06d}-{task.taskAttemptId()}"
        store.create_dir(root, recursive=True)
        with store.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for page, url, body, digest, refers_to in zip(*(column for column in batch.columns), strict=True):
                    own = f"urn:page:{page.as_py()}"
                    uri = quote(url.as_py(), safe="%/:=&?~#+!$,;'@()*[]") if url.is_valid else own
                    kind, other = ("revisit", f"urn:page:{refers_to.as_py()}") if refers_to.is_valid else ("response", None)
                    record = _record(kind, own, uri, date, digest.as_py(), other, body.as_py())
                    out.write(record)
                    count, size = count + 1, size + len(record)
        store.move(draft, path)
        yield pa.record_batch([pa.array([path]), pa.array([count]), pa.array([size])], ["path", "records", "bytes"])

    written = records.mapInArrow(run, "path string, records long, bytes long").checkpoint()
    return written


def _member(source, at: int, data: bytes) -> tuple[bytes, int] | None:
    """The record whose gzip member starts at `at`, and where it ends; None if there is none. data: bytes from `at` on."""
    unpacker, out, place = zlib.decompressobj(31), bytearray(), at
    while True:
        place += len(data)
        try:
            out += unpacker.decompress(data)
        except zlib.error:
            return None
        if len(out) >= 5 and not out.startswith(b"WARC/"):
            return None
        if unpacker.eof:
            return (bytes(out), place - len(unpacker.unused_data)) if out.startswith(b"WARC/") else None
        source.seek(place)
        data = source.read(CHUNK)
        if not data:
            return None


def records_between(source, start: int, end: int) -> Iterator[bytes]:
    """The records of a seekable archive that start at a byte from `start` to `end` - 1."""
    at = start
    while at < end:
        source.seek(at)
        data = source.read(CHUNK)
        found = data.find(MAGIC)
        if found < 0:
            if len(data) < CHUNK:
                return
            at += len(data) - len(MAGIC) + 1
            continue
        at += found
        if at >= end:
            return
        member = _member(source, at, data[found:])
        if member:
            yield member[0]
            at = member[1]
        else:
            at += 1


def parsed(record: bytes) -> tuple:
    """The columns of `read_archives`. Length and digest of a payload that is there are computed from it."""
    head, _, rest = record.partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = rest[: int(header.get("Content-Length", len(rest)))]
    http, _, payload = block.partition(b"\r\n\r\n")
    size, digest, kind = len(payload), hashlib.sha1(payload).hexdigest(), header.get("WARC-Type")
    if kind == "revisit":
        size = int(next((line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")), b"0"))
        digest = base64.b32decode(header["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    strip = lambda name: header[name].strip("<>") if name in header else None
    return strip("WARC-Record-ID"), kind, header.get("WARC-Target-URI"), strip("WARC-Refers-To"), size, digest, payload


def read_archives(spark: SparkSession, folder: str, split_bytes: int = 64 << 20) -> DataFrame:
    """A row for each record of the archives (*.warc.gz) in a folder, read in ranges of `split_bytes`.

    Returns record_id, record_type, target_uri, refers_to, payload_bytes, payload_digest (SHA-1, hexadecimal) and the
    payload. A revisit has no payload of its own; its length and digest are those of the response.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string())) for name, kind in (c.split() for c in RECORDS.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                store, place = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)
                with store.open_input_file(place) as source:
                    rows, size = [], 0
                    for record in records_between(source, start, start + split_bytes):
                        rows.append(parsed(record))
                        size += len(record)
                        if size > 8 << 20:
                            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(run, RECORDS)
