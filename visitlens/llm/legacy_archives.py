"""Conversion of legacy ARC web archives to WARC files, and reading WARC files back.

An ARC file begins with a record about itself. Its second line names the file's version,
and its third the fields that every record's header line has: URL, address, date, type and
length in version 1; status, checksum, redirect, offset and file name besides in version 2.
Each record's content takes exactly its declared length. From these, WARC identifiers,
timestamps, types and digests are derived, always the same for the same archive.

Of records with equal payloads, the one with the largest key is written whole; the others
are revisits, which hold their HTTP headers alone and refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.shared import new_folder, saved, small

FIELDS = {
    b"1": ("url", "address", "date", "type", "length"),
    b"2": ("url", "address", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes at which a WARC file ends, after the record that reaches them. Reading holds a file in memory.
FILE_BYTES = 16 << 20

RECORD = "key long, record_id string, uri string, address string, time string, mime string, head binary, payload binary, payload_bytes long, payload_digest string"
READ = "key long, record_id string, record_type string, uri string, time string, refers_to_id string, refers_to long, payload binary, payload_bytes long, payload_digest string"


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(content: bytes) -> Iterator[dict]:
    """The header fields, and as ``content`` the declared bytes, of each record after the one about the file."""
    line, _, rest = content.partition(b"\n")
    size = int(line.rsplit(b" ", 1)[1])
    fields = FIELDS.get(rest[:size].split(b" ", 1)[0])
    if not line.startswith(b"filedesc://") or fields is None:
        raise ValueError("not an ARC file of version 1 or 2")
    at = len(line) + 1 + size
    while at < len(content):
        end = content.find(b"\n", at)
        if end == at:  # records are set apart by blank lines
            at += 1
            continue
        values = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
        if end < 0 or len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"no record header at byte {at}")
        record = dict(zip(fields, values, strict=True))
        start, at = end + 1, end + 1 + int(record["length"])
        if at > len(content):
            raise ValueError(f"the record at byte {start} is cut short")
        yield record | {"content": content[start:at]}


def _split(content: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with their closing blank line, and the payload after them. Old servers sent no headers."""
    if content.startswith(b"HTTP/"):
        end = content.find(b"\r\n\r\n")
        if end >= 0:
            return content[: end + 4], content[end + 4 :]
    return b"", content


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), *[pa.string()] * 5, pa.binary(), pa.binary(), pa.int64(), pa.string())
    names = [f.split(" ")[0] for f in RECORD.split(", ")]
    for batch in batches:
        for row in range(batch.num_rows):
            name, content, keys = (batch.column(c)[row].as_py() for c in ("archive", "content", "keys"))
            out = []
            for i, r in enumerate(arc_records(content)):
                head, payload = _split(r["content"])
                time = datetime.strptime(r["date"], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
                record_id = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{i}')}"
                out.append((keys[i] if keys else None, record_id, r["url"], r["address"], time, r["type"], head, payload, len(payload), digest(payload)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*out, strict=True), kinds, strict=True)], names)


def _written(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The content of whole WARC files less the last line end, which the writer of lines adds."""
    records, size = [], 0

    def file() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([b"\r\n".join(records)], pa.binary())], ["value"])

    for batch in batches:
        for r in batch.to_pylist():
            revisit = r["response_id"] is not None
            block = r["head"] if revisit else r["head"] + r["payload"]
            web = bool(r["head"])
            lines = [
                "WARC/1.1",
                f"WARC-Type: {'revisit' if revisit else 'response' if web else 'resource'}",
                f"WARC-Record-ID: <{r['record_id']}>",
                f"WARC-Date: {r['time']}",
                f"WARC-Target-URI: {r['uri']}",
                f"WARC-IP-Address: {r['address']}",
                f"WARC-Payload-Digest: sha1:{r['payload_digest']}",
                f"Content-Type: {'application/http; msgtype=response' if web else r['mime']}",
                f"Content-Length: {len(block)}",
                f"X-Payload-Length: {r['payload_bytes']}",
            ]
            if r["key"] is not None:
                lines.append(f"X-Key: {r['key']}")
            if revisit:
                lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{r['response_id']}>", f"X-Refers-To-Key: {r['response_key']}"]
            records.append("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n")
            size += len(records[-1])
            if size >= FILE_BYTES:
                yield file()
                records, size = [], 0
    if records:
        yield file()


def convert(archives: DataFrame, folder: str | None = None) -> str:
    """Write the records of ARC files as WARC files into a new folder, and return it.

    ``archives`` has a file's name (archive), its bytes (content) and the caller's own
    numbers of its records in order (keys, may be null). Each record becomes a response (a
    resource if it has no HTTP headers) or, if one with an equal payload has a larger key, a
    revisit. Records without a key, and those that share the largest, are written whole.
    """
    folder = folder or new_folder(archives.sparkSession, "warc")
    records = archives.select("archive", "content", "keys").mapInArrow(_parsed, RECORD)
    copies = records.where("key is not null").groupBy("payload_digest", "payload_bytes")
    copies = copies.agg(F.max(F.struct("key", "record_id")).alias("last"), F.count("*").alias("n")).where("n > 1")
    copies = saved(copies.select("payload_digest", "payload_bytes", F.col("last.key").alias("response_key"), F.col("last.record_id").alias("of")), "copies")
    records = records.join(small(copies, 120), ["payload_digest", "payload_bytes"], "left")
    records = records.withColumn("response_id", F.when(F.col("key") < F.col("response_key"), F.col("of"))).drop("of")
    files = records.mapInArrow(_written, "value binary").select(F.col("value").cast("string").alias("value"))
    files.write.option("lineSep", "\r\n").option("maxRecordsPerFile", 1).text(folder)
    return folder


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The named fields (in lower case) and the block of each record of an uncompressed WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        stop = start + int(fields["content-length"])
        if content[stop : stop + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} doesn't end where it declares")
        yield fields, content[start:stop]
        at = stop + 4


def _number(value: str | None) -> int | None:
    return None if value is None else int(value)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split(" ")[0] for f in READ.split(", ")]
    kinds = (pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary(), pa.int64(), pa.string())
    for batch in batches:
        for row in range(batch.num_rows):
            out = []
            for f, block in warc_records(batch.column("content")[row].as_py()):
                revisit = f["warc-type"] == "revisit"
                payload = None if revisit else _split(block)[1]
                size = int(f["x-payload-length"]) if revisit else len(payload)
                own = f["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload)
                ids = [f[n].strip("<>") if n in f else None for n in ("warc-record-id", "warc-refers-to")]
                out.append((_number(f.get("x-key")), ids[0], f["warc-type"], f["warc-target-uri"], f["warc-date"], ids[1], _number(f.get("x-refers-to-key")), payload, size, own))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*out, strict=True), kinds, strict=True)], names)


def read_warc(spark, folder: str) -> DataFrame:
    """All records of a folder's WARC files. Digests and sizes of whole payloads are taken anew from the bytes."""
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_read, READ)
