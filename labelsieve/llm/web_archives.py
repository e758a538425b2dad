"""Web pages in WARC files, with a capture index of two levels.

Each task writes its pages to one archive, a compressed member per record, so any
record can be read alone. Of pages with the same payload one is stored and the
others refer to it. The index lists all captures by URL, with the host's parts
reversed, so that a site's pages stand together. It is cut into compressed blocks;
each index file ends with a directory of its blocks' first keys. A look-up
binary-searches the index files, the directory of one and a block, and then reads
the bytes of the records it found.

A task that runs again writes new files, and the tables returned here name only
those of the tasks that counted. Files are written and read through Arrow's file
systems, so the folder may be local, on HDFS or in an object store.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from base64 import b32encode
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelsieve.llm.worktables import WorkTables

LINES_IN_BLOCK = 3_000
# Bytes of an archive read at once; a longer record is read alone.
READ_BYTES = 16 << 20
COMPRESSION = 3

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 31  # zlib's name for members with a gzip header
_LOCATION = "key string, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """The host's parts in reverse order, then the path: ``org,example,www)/a?b=1``.
    Scheme, user and fragment say nothing about where a page stands. A null URL has an empty key."""
    if url is None:
        return ""
    host, path = re.match(r"(?:[a-z][a-z0-9+.-]*:)?(?://)?([^/?#]*)([^#]*)", _written_url(url), re.I).groups()
    name, port = re.match(r"(.*?)(:\d*)?$", host.rpartition("@")[2]).groups()
    return ",".join(reversed(name.lower().split("."))) + (port or "") + ")" + (path or "/")


def _written_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)


def write_archives(pages: DataFrame, tables: WorkTables, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_revisit_bytes: int = 0) -> DataFrame:
    """Writes every page as a WARC record and indexes them; returns the index, one row per index file.

    The payload is the text in UTF-8, or the bytes of a binary column. Of pages with
    equal payloads of ``least_revisit_bytes`` or more, that with the largest id is a
    response and the others are revisits; rows that share the largest id are all
    responses. A null payload is an empty one. Null ids are the smallest. Control characters and
    spaces in URLs are written percent-encoded; a null URL is left out of its record.
    """
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    # Kept first: Spark then knows its size, and broadcasts it only if it is small.
    shared = tables.keep(rows.groupBy("digest").agg(F.max("id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared")
    revisits = (F.octet_length("payload") >= least_revisit_bytes) & ~F.col("id").eqNullSafe(F.col("stored"))
    refers_to = F.when(revisits, F.col("stored")).cast("string")
    records = rows.join(shared, "digest", "left").select(F.col("id").cast("string"), "url", "payload", "digest", refers_to.alias("refers_to"))
    folder, date = tables.folder("archives"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = tables.keep(records.mapInArrow(lambda batches: _archived(batches, folder, date), _LOCATION), "captures")
    order, index_folder = ["key", "file", "offset"], tables.folder("index")
    return tables.keep(
        captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            lambda batches: _indexed(batches, index_folder), "first_key string, last_key string, index_file string, directory long, size long"),
        "index")


def all_captures(index: DataFrame) -> DataFrame:
    """Every capture of the index: key, file, offset and length."""
    files = index.repartition(max(1, index.count()), "index_file")
    return files.mapInArrow(_listed, _LOCATION)


def look_up(urls: DataFrame, index: DataFrame, url_column: str = "url") -> DataFrame:
    """All captures under each URL's key, with ``url``. Null URLs find the pages without one."""
    # One row per index file, which is one per task that wrote.
    files = sorted(index.collect(), key=lambda f: f.last_key)
    wanted = urls.select(F.col(url_column).alias("url"))
    return wanted.sortWithinPartitions("url").mapInArrow(lambda batches: _looked_up(batches, files), f"url string, {_LOCATION}")


def read_records(captures: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records at the given places, each checked against its digest: id (as
    text), url, record_type, refers_to (id of the stored response, as text),
    payload_digest, payload_bytes and, if asked for, payload, null for revisits."""
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long"
    return captures.select("file", "offset", "length").repartition(parts, "file").sortWithinPartitions("file", "offset").mapInArrow(
        lambda batches: _read(batches, with_payload), schema + ", payload binary" * with_payload)


def _record(page: str | None, url: str | None, payload: bytes, digest: bytes, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _urn(page)),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", "sha1:" + b32encode(digest).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", _written_url(url)))
    if refers_to is not None:
        fields += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", _urn(refers_to))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _urn(page: str | None) -> str:
    return "<urn:capture>" if page is None else f"<urn:capture:{quote(page, safe='')}>"


def _page(urn: str | None) -> str | None:
    return unquote(urn[len("<urn:capture:") : -1]) if urn and urn != "<urn:capture>" else None


def _compressed(data: bytes) -> bytes:
    member = zlib.compressobj(COMPRESSION, wbits=_GZIP)
    return member.compress(data) + member.flush()


class _NewFile:
    """A file that is made when something is written to it."""

    def __init__(self, path: str):
        self.path, self.at, self.out = path, 0, None

    def write(self, data: bytes) -> int:
        if self.out is None:
            system, path = fs.FileSystem.from_uri(self.path)
            system.create_dir(path.rpartition("/")[0], recursive=True)
            self.out = system.open_output_stream(path, compression=None)  # members are compressed already
        self.out.write(data)
        self.at += len(data)
        return self.at - len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


def _locations(rows: list[tuple], *before: str) -> pa.RecordBatch:
    types = [*[pa.string()] * (len(before) + 2), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*before, "key", "file", "offset", "length"])


def _archived(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    archive = _NewFile(f"{folder}/{uuid.uuid4().hex}.warc.gz")
    for batch in batches:
        rows = []
        for i in range(len(batch)):
            page, url, payload, digest, refers_to = (batch[c][i].as_py() for c in ("id", "url", "payload", "digest", "refers_to"))
            member = _compressed(_record(page, url, payload, digest, refers_to, date))
            rows.append((url_key(url), archive.path, archive.write(member), len(member)))
        yield _locations(rows)
    archive.close()


def _indexed(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """One index file from captures in order: blocks of lines, then their directory."""
    index = _NewFile(f"{folder}/{uuid.uuid4().hex}.index")
    directory: list[tuple[str, int, int]] = []
    held: list[tuple] = []

    def write_block(rows: list[tuple]) -> None:
        data = _compressed("\n".join("\t".join(map(str, row)) for row in rows).encode())
        directory.append((rows[0][0], index.write(data), len(data)))

    last = ""
    for batch in batches:
        held += zip(*(batch[c].to_pylist() for c in ("key", "file", "offset", "length")))
        last = held[-1][0] if held else last
        while len(held) >= LINES_IN_BLOCK:
            write_block(held[:LINES_IN_BLOCK])
            held = held[LINES_IN_BLOCK:]
    if held:
        write_block(held)
    if directory:
        data = _compressed(json.dumps(directory).encode())
        yield pa.RecordBatch.from_pylist([{
            "first_key": directory[0][0], "last_key": last, "index_file": index.path, "directory": index.write(data), "size": len(data)}])
    index.close()


class _Index:
    """One index file, open for range reads."""

    def __init__(self, path: str, directory: int, size: int):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        self.blocks = json.loads(zlib.decompress(self.file.read_at(size, directory), _GZIP))
        self.last: tuple[int, list[tuple]] = (-1, [])

    def block(self, i: int) -> list[tuple]:
        """(key, file, offset, length) of each capture in a block."""
        if self.last[0] != i:
            _, offset, size = self.blocks[i]
            lines = zlib.decompress(self.file.read_at(size, offset), _GZIP).decode().split("\n")
            self.last = i, [(key, file, int(at), int(n)) for key, file, at, n in (line.split("\t") for line in lines)]
        return self.last[1]

    def find(self, key: str) -> Iterator[tuple]:
        """Captures with this key, which can go on over several blocks."""
        for i in range(max(0, bisect_left(self.blocks, key, key=lambda b: b[0]) - 1), len(self.blocks)):
            if self.blocks[i][0] > key:
                return
            rows = self.block(i)
            for row in rows[bisect_left(rows, key, key=lambda r: r[0]) :]:
                if row[0] != key:
                    return
                yield row


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            index = _Index(row["index_file"], row["directory"], row["size"])
            for i in range(len(index.blocks)):
                yield _locations(index.block(i))


def _looked_up(batches: Iterator[pa.RecordBatch], files: list) -> Iterator[pa.RecordBatch]:
    current, index = -1, None
    for batch in batches:
        found = []
        for url in batch["url"].to_pylist():
            key = url_key(url)
            # A key can go on over several files.
            for i in range(bisect_left(files, key, key=lambda f: f.last_key), len(files)):
                if files[i].first_key > key:
                    break
                if i != current:
                    current, index = i, _Index(files[i].index_file, files[i].directory, files[i].size)
                found += [(url, *row) for row in index.find(key)]
        yield _locations(found, "url")


def _read(batches: Iterator[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    names = ["id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"][: 6 + with_payload]
    types = [*[pa.string()] * 5, pa.int64(), pa.binary()]
    for batch in batches:
        files, offsets, lengths = (batch[c].to_pylist() for c in ("file", "offset", "length"))
        start = 0
        while start < len(files):
            end = start + 1
            while end < len(files) and files[end] == files[start] and offsets[end] + lengths[end] - offsets[start] <= READ_BYTES:
                end += 1
            system, path = fs.FileSystem.from_uri(files[start])
            with system.open_input_file(path) as source:
                data = memoryview(source.read_at(offsets[end - 1] + lengths[end - 1] - offsets[start], offsets[start]))
            rows = []
            for offset, length in zip(offsets[start:end], lengths[start:end]):
                at = offset - offsets[start]
                rows.append(_parsed(zlib.decompress(data[at : at + length], _GZIP))[: len(names)])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
            start = end


def _parsed(record: bytes) -> tuple:
    """The columns of ``read_records``. Raises ValueError where a digest or a length does not fit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    if len(rest) != int(fields["Content-Length"]) + 4:
        raise ValueError("record cut short")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size, digest = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].partition(":")[2]
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload) != size or b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError("damaged payload")
    return (_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], _page(fields.get("WARC-Refers-To")),
            digest, size, payload if stored else None)
