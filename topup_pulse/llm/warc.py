"""WARC archives as a table of payload chunks.

Archives hold records of any size.  Tasks write them one record at a time and read them back in
chunks: each row has a record's id, a chunk's number and bytes, and the digest of the payload so
far.  No task holds a whole payload while reading, and a reader can check or resume at any chunk.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_pulse.llm.samples import stored

#: Bytes of payload in a chunk row.
CHUNK_BYTES = 1 << 20
#: Bytes of archive after which a new part begins that another task can read.
PART_BYTES = 32 << 20
#: Bytes read from storage at once, and bytes of chunks handed to Spark at once.
READ_BYTES, BATCH_BYTES = 1 << 20, 8 << 20
#: Payloads shorter than this are written anew even if they repeat.
LEAST_REVISIT = 100

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PARTS = "path string, start long, end long"
_CHUNKS = "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, chunk_no long, data binary, digest string, last boolean"


def mark_revisits(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``payload``) with ``digest`` and ``refers_to``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the smallest id is kept
    whole and the others refer to it.  Only ids and digests are grouped, never payloads.
    """
    digests = pages.select("page_id", F.sha2("payload", 256).alias("digest"), F.length("payload").alias("bytes"))
    first = digests.where(F.col("bytes") >= least).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    repeats = digests.where(F.col("bytes") >= least).join(first, "digest").where("page_id > refers_to")
    repeats = repeats.select("page_id", "refers_to").distinct()
    return pages.withColumn("digest", F.sha2("payload", 256)).join(repeats, "page_id", "left")


def _record(row: dict, date: str) -> Iterator[bytes | memoryview]:
    """A record in pieces: its headers, the payload as it lies in memory, and the end."""
    payload = memoryview(b"" if row["payload"] is None else row["payload"])
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = memoryview(b"") if revisit else payload
    uri = "".join(c for c in row["url"] or "" if c not in "\r\n") or f"urn:page:{row['page_id']}"
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + len(body)),
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": _SAME_PAYLOAD}
    yield ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n").encode() + http
    for start in range(0, len(body), CHUNK_BYTES):
        yield body[start : start + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write a compressed WARC record for each page into ``folder``, which all tasks must share.

    ``pages`` comes from :func:`mark_revisits`.  Returns the archives' parts ``(path, start, end)``,
    already written: files that a failed or repeated task left behind are not among them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
        ends = [0]
        out = None
        for batch in batches:
            for at in range(batch.num_rows):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                packer = zlib.compressobj(1, wbits=31)
                for piece in _record(batch.slice(at, 1).to_pylist()[0], date):
                    out.write(packer.compress(piece))
                out.write(packer.flush())
                if out.tell() - ends[-1] >= PART_BYTES:
                    ends.append(out.tell())
        if out is not None:
            if out.tell() > ends[-1]:
                ends.append(out.tell())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path] * (len(ends) - 1), "start": ends[:-1], "end": ends[1:]})

    return stored(pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, _PARTS), "warc-parts")


class _Unpacked:
    """The bytes of consecutive gzip members between two offsets, unpacked a little at a time."""

    def __init__(self, source: pa.NativeFile, start: int, end: int) -> None:
        source.seek(start)
        self.source, self.left = source, end - start
        self.packed, self.plain = b"", b""
        self.member = zlib.decompressobj(31)

    def more(self) -> bool:
        """Unpack up to one read's worth more; false at the end."""
        while True:
            if self.member.eof:
                self.packed, self.member = self.member.unused_data or self.packed, zlib.decompressobj(31)
            if not self.packed and self.left:
                self.packed = self.source.read(min(READ_BYTES, self.left))
                self.left -= len(self.packed)
            if not self.packed:
                return False
            found = self.member.decompress(self.packed, READ_BYTES)
            self.packed = self.member.unconsumed_tail
            if found:
                self.plain += found
                return True

    def line(self) -> bytes:
        while b"\r\n" not in self.plain and self.more():
            pass
        line, _, self.plain = self.plain.partition(b"\r\n")
        return line

    def take(self, size: int) -> bytes:
        while len(self.plain) < size and self.more():
            pass
        taken, self.plain = self.plain[:size], self.plain[size:]
        return taken


def _headers(source: _Unpacked) -> dict[str, str]:
    found = {}
    while line := source.line():
        name, _, value = line.decode("utf-8", "replace").partition(": ")
        found[name] = value
    return found


def _chunks(source: _Unpacked) -> Iterator[dict]:
    """The chunk rows of all records; a revisit has one row, without data."""
    while source.line():
        head = _headers(source)
        source.line()
        http = _headers(source)
        size = int(http["Content-Length"])
        row = {
            "record_id": head["WARC-Record-ID"].strip("<>"),
            "record_type": head["WARC-Type"],
            "refers_to": head["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in head else None,
            "target_uri": head["WARC-Target-URI"],
            "payload_bytes": size,
        }
        declared = head["WARC-Payload-Digest"].removeprefix("sha256:")
        if row["record_type"] == "revisit":
            yield row | {"chunk_no": 0, "data": None, "digest": declared, "last": True}
        else:
            digest, read, number = hashlib.sha256(), 0, 0
            while number == 0 or read < size:
                data = source.take(min(CHUNK_BYTES, size - read))
                read += len(data)
                digest.update(data)
                if not data and read < size or read == size and digest.hexdigest() != declared:
                    raise ValueError(f"damaged payload in {row['record_id']}")
                yield row | {"chunk_no": number, "data": data, "digest": digest.hexdigest(), "last": read == size}
                number += 1
        source.take(4)


def read_chunks(parts: DataFrame, folder: str) -> DataFrame:
    """The chunk table of the archive ``parts`` in ``folder``.

    ``digest`` is the SHA-256 of the payload up to and with the row's chunk; in the ``last`` row it
    is the whole payload's.  A revisit has one row with the digest and size of the payload that it
    refers to.  A payload that does not match its declared digest fails the read.
    """
    schema = pa.schema(
        [(n, pa.string()) for n in ("record_id", "record_type", "refers_to", "target_uri")]
        + [("payload_bytes", pa.int64()), ("chunk_no", pa.int64()), ("data", pa.binary()), ("digest", pa.string()), ("last", pa.bool_())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        rows, held = [], 0
        for batch in batches:
            for part in batch.to_pylist():
                with store.open_input_file(part["path"]) as source:
                    for row in _chunks(_Unpacked(source, part["start"], part["end"])):
                        rows.append(row)
                        held += len(row["data"] or b"") + 500
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return parts.repartition(max(1, parts.count()), F.xxhash64("path", "start")).mapInArrow(read, _CHUNKS)
