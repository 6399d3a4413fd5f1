"""Web archives: WARC files with one record per page, and a two-level index of their captures.

Records are gzip members of their own, so each can be read by its byte range.
A page whose payload equals that of an earlier page is stored as a revisit,
which names the earlier page instead of repeating the payload.

The index holds a line per capture, sorted by the URL with its host reversed
(``com,example,www)/path``), which puts the pages of a site together. The
sorted lines are cut into compressed blocks, and each index file ends with a
sparse directory of its blocks' first lines. A lookup searches the list of
index files, then one directory, and reads a single block.

Files are written and read through the file system that their path names, by
the tasks themselves. A task that runs again writes a new file; only files
named in a finished task's rows are ever read.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworks.llm.url_filter import url_host
from sessionworks.operators.broadcast import broadcast_bounded

#: Payloads shorter than this are always stored in full.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 3000
#: Captures are sorted into at least this many index files, and into more where a file would exceed its lines.
INDEX_FILES = 64
FILE_LINES = 1_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LOCATION = "surt string, page_id long, file string, offset long, length long"


def reversed_host_key(url):
    """Sort key of a URL column: reversed host, ``)``, and the rest; the URL itself if it has no host."""
    host = url_host(url)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.coalesce(F.when(host != "", key), url, F.lit(""))


@lru_cache(maxsize=8)
def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _read(folder: str, file: str, spans: Iterable[tuple[int, int]]) -> Iterator[bytes]:
    """The unpacked gzip members at these offsets and lengths of a file."""
    store, path = _storage(folder)
    with store.open_input_file(f"{path}/{file}") as source:
        for offset, length in spans:
            source.seek(offset)
            yield zlib.decompress(source.read(length), wbits=31)


class _Writer:
    """A new file of gzip members; ``add`` returns the member's offset and length."""

    def __init__(self, folder: str, kind: str):
        store, path = _storage(folder)
        store.create_dir(path, recursive=True)
        self.name = f"{kind}-{uuid.uuid4().hex}.gz"
        self.size = 0
        self._out = store.open_output_stream(f"{path}/{self.name}", compression=None)

    def add(self, data: bytes) -> tuple[int, int]:
        packer = zlib.compressobj(wbits=31)
        packed = packer.compress(data) + packer.flush()
        self._out.write(packed)
        self.size += len(packed)
        return self.size - len(packed), len(packed)

    def close(self) -> None:
        self._out.close()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit (``refers_to`` is set) keeps the HTTP header and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        *([] if url is None else [f"WARC-Target-URI: {url.replace('\r', '%0D').replace('\n', '%0A')}"]),
        f"WARC-Payload-Digest: sha256:{digest}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``payload`` of a record.

    A response's size and digest are those of the payload read. A revisit has no
    payload; its size and digest are the ones it was stored with.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.rpartition(b": ")[2]) if revisit else len(payload)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
    return {
        "page_id": page("WARC-Record-ID"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, captured_at: datetime | None = None) -> DataFrame:
    """Write every row ``(page_id, url, html)`` as a WARC record below ``folder``; return the captures' places.

    Of rows with equal payloads of at least 100 bytes, those with the smallest
    ``page_id`` are responses and the others revisit it; rows without an id
    are always responses. A NULL ``html`` is an empty payload, a NULL ``url``
    a record without a target. Other columns are not read. The result has a
    row ``(surt, page_id, file, offset, length)`` per record and is stored
    beside the archives.
    """
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", "url", payload.alias("html"), F.sha2(payload.cast("binary"), 256).alias("digest"), reversed_host_key(F.col("url")).alias("surt")
    )
    repeated = rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
    repeated = repeated.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(F.col("page_id") > F.col("first_id"), F.col("first_id"))
    rows = rows.join(broadcast_bounded(repeated), "digest", "left").withColumn("refers_to", refers_to).drop("first_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                if out is None:
                    out = _Writer(folder, "archive")
                html = row["html"].encode("utf-8", "surrogatepass")
                record = record_bytes(row["page_id"], row["url"], html, row["digest"], row["refers_to"], date)
                places.append((row["surt"], row["page_id"], out.name, *out.add(record)))
                if out.size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
            yield _batch(places)
        if out is not None:
            out.close()

    table = f"{folder}/captures"
    rows.mapInArrow(write, LOCATION).write.parquet(table)
    return pages.sparkSession.read.parquet(table)


def _batch(places: list[tuple]) -> pa.RecordBatch:
    columns = zip(*places, strict=True) if places else [[]] * 5
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    names = [x.split()[0] for x in LOCATION.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _order(surt: str, page_id: int | None) -> tuple[bytes, int]:
    """Sort order of captures, the same in Spark and Python: by UTF-8 bytes, rows without an id first."""
    return surt.encode("utf-8", "surrogatepass"), -(1 << 63) if page_id is None else page_id


def write_index(captures: DataFrame, folder: str, files: int | None = None) -> list[tuple]:
    """Sort captures into at most ``files`` index files below ``folder``; by default their number follows the captures'.

    Returns a sorted list with an entry per file, ``(first key, first id,
    file, offset, length)``; the last three place the file's directory.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, directory, lines = None, [], []

        def end_block() -> None:
            directory.append([lines[0][0], lines[0][1], *out.add("\n".join(map(json.dumps, lines)).encode())])
            lines.clear()

        for batch in batches:
            for row in batch.to_pylist():
                out = out or _Writer(folder, "index")
                lines.append(list(row.values()))
                if len(lines) == BLOCK_LINES:
                    end_block()
        if out is not None:
            if lines:
                end_block()
            place = out.add(json.dumps(directory).encode())
            out.close()
            yield _batch([(*directory[0][:2], out.name, *place)])

    files = files or max(INDEX_FILES, -(-captures.count() // FILE_LINES))
    ordered = captures.repartitionByRange(files, "surt", "page_id").sortWithinPartitions("surt", "page_id", "file", "offset")
    tops = ordered.mapInArrow(write, LOCATION).collect()
    return sorted(map(tuple, tops), key=lambda t: _order(t[0], t[1]))


def find_captures(wanted: DataFrame, index: list[tuple], folder: str) -> DataFrame:
    """Places of the captures of the rows ``(surt, page_id)``, found through the index.

    A capture is returned once however often it is asked for; rows without a
    capture have no result.
    """
    tops = [_order(t[0], t[1]) for t in index]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=4)
        def directory(file_no: int) -> tuple[list, list]:
            _, _, file, offset, length = index[file_no]
            entries = json.loads(next(_read(folder, file, [(offset, length)])))
            return entries, [_order(*e[:2]) for e in entries]

        @lru_cache(maxsize=4)
        def block(file_no: int, block_no: int) -> tuple[list, list]:
            place = directory(file_no)[0][block_no][2:]
            lines = [json.loads(x) for x in next(_read(folder, index[file_no][2], [place])).split(b"\n")]
            return lines, [_order(*x[:2]) for x in lines]

        def captures(key: tuple[bytes, int]) -> Iterator[list]:
            # Equal keys may begin in an earlier file or block than the last one that starts with them.
            for file_no in range(max(0, bisect.bisect_left(tops, key) - 1), bisect.bisect_right(tops, key)):
                firsts = directory(file_no)[1]
                for block_no in range(max(0, bisect.bisect_left(firsts, key) - 1), bisect.bisect_right(firsts, key)):
                    lines, keys = block(file_no, block_no)
                    yield from lines[bisect.bisect_left(keys, key) : bisect.bisect_right(keys, key)]

        for batch in batches:
            keys = zip(batch["surt"].to_pylist(), batch["page_id"].to_pylist(), strict=True)
            yield _batch([tuple(line) for key in keys for line in captures(_order(*key))])

    wanted = wanted.select("surt", "page_id").distinct()
    wanted = wanted.repartitionByRange("surt", "page_id").sortWithinPartitions("surt", "page_id")
    return wanted.mapInArrow(find, LOCATION)


def read_captures(places: DataFrame, folder: str) -> DataFrame:
    """The records at these places, parsed: see :func:`parse_record`; payloads are left out."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            by_file: dict[str, list[tuple[int, int]]] = {}
            for row in batch.to_pylist():
                by_file.setdefault(row["file"], []).append((row["offset"], row["length"]))
            for file, spans in by_file.items():
                found += [parse_record(r) for r in _read(folder, file, sorted(spans))]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], t) for n, t in zip(names, types, strict=True)], names)

    # Ranges of a file are read in order, and a large file by several tasks.
    ordered = places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, schema)
