"""WARC archives with a two-level capture index.

Pages are written as gzipped WARC records. The index lists them by
reversed-host URL key: its lines are sorted, packed into compressed blocks, and
each index file ends in a sparse directory of its blocks' first keys. A lookup
finds the file, then the block by binary search, reads that block's range, and
then the record's range of the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.arrow import map_batches

_ARCHIVE_BYTES = 256 << 20
_BLOCK_LINES = 1000
_DATE = "1970-01-01T00:00:00Z"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """Sort key with the host's labels reversed: ``http://www.a.com/x`` gives ``com,a,www)/x``."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^:/?#]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"^[^/?#]*", ""))
    return F.regexp_replace(key, r"\s", "%20")


def capture_key(pages: DataFrame) -> Column:
    """The index key of each row (page_id, url, html): URL key, id and payload digest, never null."""
    page_id = F.coalesce(pages["page_id"].cast("string"), F.lit("-"))
    return F.concat_ws(" ", url_key(pages["url"]), page_id, F.sha1(F.coalesce(pages["html"], F.lit(""))))


@lru_cache(maxsize=1)
def _files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


@lru_cache(maxsize=16)
def _open(folder: str, name: str) -> pa.NativeFile:
    files, path = _files(folder)
    return files.open_input_file(f"{path}/{name}")


def _range(folder: str, name: str, offset: int, length: int) -> bytes:
    return _open(folder, name).read_at(length, offset)


def record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, n_bytes: int) -> bytes:
    """One gzipped WARC record: a response with its payload, or a revisit that only names it."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": re.sub(r"\s", "%20", url) or "about:blank",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(_HTTP) + len(payload),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}:{digest}>", "WARC-Profile": _REVISIT, "Payload-Length": n_bytes}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + _HTTP + payload + b"\r\n\r\n", 5, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers by lower-case name, and the payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    headers = {k.lower(): v for k, v in headers.items()}
    return headers, rest[len(_HTTP) : int(headers["content-length"])]


def write_archives(pages: DataFrame, folder: str, store, least_bytes: int = 1000) -> DataFrame:
    """Writes a record for each row (page_id, url, html); returns where each lies.

    A null page has an empty payload, a null URL the target ``about:blank``.
    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id holds the payload and the others refer to it. Files have unique
    names and only those of tasks that ended well are in the result (key,
    file, offset, length), so lost executors leave stray files but no wrong
    entries. ``store`` writes a table and reads it back.
    """
    payload = F.coalesce("html", F.lit(""))
    facts = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n_bytes"))
    alike = facts.where(F.col("n_bytes") >= least_bytes).groupBy("digest")
    holders = store(alike.agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    key = capture_key(pages).alias("key")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("html"), key)
    rows = rows.withColumns({"digest": F.sha1("html"), "n_bytes": F.octet_length("html")})
    refers_to = F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to")
    rows = rows.join(holders, "digest", "left").select(
        "page_id", "url", F.when(refers_to.isNull(), F.col("html")).alias("html"), "digest", refers_to, "n_bytes", "key"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        files.create_dir(path)
        out, name = None, ""
        for batch in batches:
            entries = []
            for page_id, url, page, digest, refers, n_bytes, key in zip(*map(pa.Array.to_pylist, batch), strict=True):
                if out is None or out.tell() >= _ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                data = record(page_id, url, (page or "").encode(), digest, refers, n_bytes)
                entries.append((key, name, out.tell(), len(data)))
                out.write(data)
            columns = [pa.array(c) for c in zip(*entries, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "file", "offset", "length"])
        if out:
            out.close()

    return store(map_batches(rows, write, "key string, file string, offset long, length long"))


def write_index(entries: DataFrame, folder: str, store) -> DataFrame:
    """Writes the sorted index; returns one row a file: its first key and where its directory lies."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        directory: list[tuple[str, int, int]] = []
        lines: list[str] = []
        name = f"index-{uuid.uuid4().hex}.gz"
        out = None

        def close_block() -> None:
            data = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            directory.append((lines[0].split("\t", 1)[0], out.tell(), len(data)))
            out.write(data)
            lines.clear()

        for batch in batches:
            for key, file, offset, length in zip(*map(pa.Array.to_pylist, batch), strict=True):
                out = out or files.open_output_stream(f"{path}/{name}", compression=None)
                lines.append(f"{key}\t{file}\t{offset}\t{length}")
                if len(lines) == _BLOCK_LINES:
                    close_block()
        if lines:
            close_block()
        if out:
            data = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
            columns = [[directory[0][0]], [name], [out.tell()], [len(data)]]
            out.write(data)
            out.close()
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["first", "file", "offset", "length"])

    ordered = entries.repartitionByRange("key").sortWithinPartitions("key")
    return store(ordered.mapInArrow(write, "first string, file string, offset long, length long"))


@lru_cache(maxsize=4)
def _directory(folder: str, file: str, offset: int, length: int) -> tuple[list[bytes], list[list]]:
    blocks = json.loads(gzip.decompress(_range(folder, file, offset, length)))
    return [b[0].encode() for b in blocks], blocks


@lru_cache(maxsize=8)
def _block(folder: str, file: str, offset: int, length: int) -> tuple[list[bytes], list[list[str]]]:
    lines = [line.split("\t") for line in gzip.decompress(_range(folder, file, offset, length)).decode().split("\n")]
    return [line[0].encode() for line in lines], lines


def find(folder: str, index: list[tuple[str, str, int, int]], firsts: list[bytes], key: str) -> list[str] | None:
    """The index line of a key: binary search over files, then blocks, then lines."""
    wanted = key.encode()
    at = bisect_right(firsts, wanted) - 1
    if at < 0:
        return None
    file = index[at][1]
    starts, blocks = _directory(folder, *index[at][1:])
    at = bisect_right(starts, wanted) - 1
    if at < 0:
        return None
    keys, lines = _block(folder, file, *blocks[at][1:])
    at = bisect_right(keys, wanted) - 1
    return lines[at] if at >= 0 and keys[at] == wanted else None


def read_captures(wanted: DataFrame, folder: str, index: DataFrame) -> DataFrame:
    """Looks up rows (page_id, url, html) and reads their records.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to,
    payload) for every row; one without a capture is an error. Rows are dealt by ranges of the key, so that
    neighbours share a block. The index has one row for each of its files.
    """
    files = [tuple(r) for r in index.collect()]
    files.sort(key=lambda f: f[0].encode())
    firsts = [f[0].encode() for f in files]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = []
                part = batch.slice(start, 200)
                for key, page_id in zip(*map(pa.Array.to_pylist, part), strict=True):
                    line = find(folder, files, firsts, key)
                    if line is None:
                        raise LookupError(f"the archive has no capture {key!r}")
                    headers, payload = parse_record(_range(folder, line[1], int(line[2]), int(line[3])))
                    if headers["warc-type"] == "revisit":
                        digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
                        refers = int(headers["warc-refers-to"].removeprefix("<urn:page:").partition(":")[0])
                        rows.append((page_id, int(headers["payload-length"]), digest, "revisit", refers, None))
                    else:
                        digest = hashlib.sha1(payload).hexdigest()
                        rows.append((page_id, len(payload), digest, "response", None, payload))
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                columns = zip(*rows, strict=True) if rows else [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    keyed = wanted.select(capture_key(wanted).alias("key"), F.col("page_id").cast("long").alias("page_id"))
    return keyed.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        read,
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary",
    )
