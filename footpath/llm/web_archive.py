"""WARC archives of web pages, with a two-level index of their captures.

An archive folder holds

* ``archives/``: gzip-compressed WARC files, every record a gzip member of its own, so
  that a reader can start at any record;
* ``captures``: a table with the place of every record;
* ``index/``: the captures as text lines in the order of their reversed-host URL keys
  (``com,example,www)/path``), cut into compressed blocks;
* ``directory``: the sparse upper level: the first key, file, offset and length of each block.

A lookup finds the blocks of a key by binary search in the directory, reads only
those blocks, searches their lines, and then reads only the records' own bytes.
Tasks give their files new names, and only files named by a committed row count,
so a task that is lost and run again leaves no trace in the results.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footpath.llm.words import in_slices
from footpath.session import new_work_folder

ARCHIVE_BYTES = 1 << 30
BLOCK_CAPTURES = 3000
#: The directory has at most about this many blocks; larger archives get larger blocks.
DIRECTORY_BLOCKS = 50_000
#: First keys are cut to this length in the directory, which bounds its size.
DIRECTORY_KEY_BYTES = 256
READ_BYTES = 8 << 20
TASK_BYTES = 256 << 20

_URL = r"(?s)\A[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(:[0-9]+)?([^#]*).*\z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID_PREFIX = "urn:capture:"
_CAPTURE = "url_key string, capture_id string, file string, offset long, length long"
_BLOCK = "first_key binary, file string, offset long, length long"
_WANTED = "url_key string, file string, offset long, length long"
_RECORD = "capture_id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def _printable(url: Column) -> Column:
    """The URL with white space and control characters removed, as browsers do; '' for null."""
    return F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "")


def url_key(url: Column) -> Column:
    """The sort key of a URL: its host's labels in reverse, port, path and query.

    Scheme, user info and fragment do not count, nor does the case of the host.
    Text that is no URL is its own key, and a null URL has the empty key.
    """
    url = _printable(url)
    host = F.lower(F.regexp_extract(url, _URL, 1))
    rest = F.regexp_extract(url, _URL, 3)
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    key = F.concat(labels, F.regexp_extract(url, _URL, 2), F.lit(")"), F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))
    return F.when(host != "", key).otherwise(url)


def _uri(spark: SparkSession, path: str) -> str:
    """The full address of a path, with the file system that Spark would use for it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    full = hadoop_path.makeQualified(system.getUri(), system.getWorkingDirectory()).toString()
    return full.removeprefix("file:") if full.startswith("file:/") else full


def _record(headers: list[tuple[str, str]], content: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers)
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(content)}\r\n\r\n".encode()
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + content + b"\r\n\r\n") + packer.flush()


def _capture_record(capture_id: str | None, url: str, date: str, digest: bytes, size: int, payload: bytes | None, refers_to: str | None) -> bytes:
    """A response with its payload, or a revisit that names the response with the same one."""
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_ID_PREFIX}{quote(capture_id or '')}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(digest).decode()),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if url:
        headers.append(("WARC-Target-URI", url))
    if refers_to is not None:
        headers += [("WARC-Profile", _REVISIT_PROFILE), ("WARC-Refers-To", f"<{_ID_PREFIX}{quote(refers_to)}>")]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    return _record(headers, http + (payload or b""))


class _Files:
    """Files of one task, each with a new name, closed once they reach a size."""

    def __init__(self, folder: str, suffix: str, most: int = ARCHIVE_BYTES):
        self.system, self.folder = fs.FileSystem.from_uri(folder)
        self.suffix, self.most, self.stream = suffix, most, None

    def append(self, data: bytes) -> tuple[str, int]:
        """Write the data and say where: the file's name and the offset in it."""
        if self.stream is None or self.at >= self.most:
            self.close()
            self.system.create_dir(self.folder, recursive=True)
            self.name, self.at = f"{uuid.uuid4().hex}{self.suffix}", 0
            self.stream = self.system.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        place = self.name, self.at
        self.stream.write(data)
        self.at += len(data)
        return place

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None


def _rows(rows: list[tuple], names: str) -> pa.RecordBatch:
    """A record batch of tuples; ``names`` is its schema as Spark writes it."""
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in names.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _with_original(rows: DataFrame, folder: str, smallest: int) -> DataFrame:
    """Add ``original``: the largest id among rows with the same digest, where several share it.

    Payloads that more than a ten-thousandth of all rows share are fewer than ten
    thousand, so they are broadcast, and only rarer ones are joined by digest.
    A frequent payload is dropped before the join wherever it need not be stored.
    """
    spark = rows.sparkSession
    groups = rows.where(F.col("size") >= smallest).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n"))
    groups.write.parquet(folder)
    groups = spark.read.parquet(folder)
    total = groups.agg(F.sum("n")).first()[0] or 0
    limit = max(total // 10_000, 1)
    frequent = groups.where(F.col("n") > limit).select(F.col("digest").alias("d"), F.col("original").alias("frequent"))
    rare = groups.where((F.col("n") > 1) & (F.col("n") <= limit)).select(F.col("digest").alias("key"), "original")
    rows = rows.join(F.broadcast(frequent), F.col("digest") == F.col("d"), "left")
    stored = F.col("d").isNull() | F.col("frequent").isNull() | F.col("id").eqNullSafe(F.col("frequent"))
    # Rows of frequent payloads need no partner: their keys only spread them over the tasks.
    key = F.when(F.col("d").isNull(), F.col("digest")).otherwise(F.xxhash64("id", "url").cast("string"))
    rows = rows.select("id", "url", "size", "digest", "frequent", F.when(stored, F.col("payload")).alias("payload"), key.alias("key"))
    return rows.join(rare, "key", "left").withColumn("original", F.coalesce("frequent", "original"))


def write_archives(
    pages: DataFrame, path: str, capture_id: str = "page_id", url: str = "url", payload: str = "html", date: str = "2026-01-01T00:00:00Z", smallest_revisit: int = 0
) -> None:
    """Write one WARC record for each row, then the index of all records.

    Of rows with equal payloads of at least ``smallest_revisit`` bytes, the one with
    the largest id is a response and the others revisit it; all others are
    responses.  A null payload is empty.  Rows that share an id are all
    written, under the same record id; where they share the payload as well, both are
    responses or both are revisits.  A null id is smaller than any other and
    reads back as null.  Without rows, the archive is empty and still readable.
    """
    spark = pages.sparkSession
    address = _uri(spark, path)
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(capture_id).alias("id"), _printable(F.col(url)).alias("url"), body.alias("payload"), F.length(body).alias("size"), F.sha1(body).alias("digest"))
    rows = _with_original(rows, new_work_folder(spark, "payloads"), smallest_revisit)
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original").cast("string"))
    rows = rows.select(url_key(F.col("url")).alias("url_key"), F.col("id").cast("string").alias("id"), "url", "size", F.unhex("digest").alias("digest"), "payload", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(f"{address}/archives", ".warc.gz")
        for batch in in_slices(batches):
            found = []
            for key, own_id, target, size, digest, content, original in zip(*(c.to_pylist() for c in batch.columns)):
                record = _capture_record(own_id, target, date, digest, size, content if original is None else None, original)
                found.append((key, own_id, *files.append(record), len(record)))
            yield _rows(found, _CAPTURE)
        files.close()

    rows.mapInArrow(write, _CAPTURE).write.parquet(f"{path}/captures")
    _write_index(spark, path, address)


def _write_index(spark: SparkSession, path: str, address: str) -> None:
    """Sort the captures by key and write them in compressed blocks, with the directory of blocks."""
    captures = spark.read.parquet(f"{path}/captures")
    size = max(BLOCK_CAPTURES, -(-captures.count() // DIRECTORY_BLOCKS))
    ordered = captures.repartitionByRange("url_key", "file", "offset").sortWithinPartitions("url_key", "file", "offset")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(f"{address}/index", ".cdxj.z")
        lines = []

        def block() -> tuple:
            packed = zlib.compress("\n".join(lines).encode())
            first = lines[0].split(" ", 1)[0].encode()[:DIRECTORY_KEY_BYTES]
            return first, *files.append(packed), len(packed)

        for batch in batches:
            found = []
            for key, capture_id, file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(f"{key} {json.dumps([capture_id, file, offset, length])}")
                if len(lines) == size:
                    found.append(block())
                    lines.clear()
            yield _rows(found, _BLOCK)
        if lines:
            yield _rows([block()], _BLOCK)
        files.close()

    ordered.mapInArrow(write, _BLOCK).write.parquet(f"{path}/directory")


def find_captures(urls: DataFrame, path: str, url: str = "url") -> DataFrame:
    """All captures of the given URLs, each once: (url_key, capture_id, file, offset, length).

    URLs with the same key (see ``url_key``) have the same captures.  URLs that
    were never captured have no row.
    """
    spark = urls.sparkSession
    address = _uri(spark, path)
    # Its size is bounded by DIRECTORY_BLOCKS and DIRECTORY_KEY_BYTES.
    directory = spark.read.parquet(f"{path}/directory").orderBy("first_key").collect()
    blocks = spark.sparkContext.broadcast(([bytes(b.first_key) for b in directory], [(b.file, b.offset, b.length) for b in directory]))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks that may hold a key: from the last that starts before it to the last that starts with it."""
        first_keys, places = blocks.value
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                start = key.encode()[:DIRECTORY_KEY_BYTES]
                low, high = bisect_left(first_keys, start), bisect_right(first_keys, start)
                found += [(key, *place) for place in places[max(low - 1, 0) : high]]
            yield _rows(found, _WANTED)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = fs.FileSystem.from_uri(f"{address}/index")
        current, lines = None, []
        for batch in batches:
            found = []
            for key, *place in zip(*(c.to_pylist() for c in batch.columns)):
                if place != current:
                    current, (file, offset, length) = place, place
                    with system.open_input_file(f"{folder}/{file}") as stream:
                        lines = zlib.decompress(stream.read_at(length, offset)).split(b"\n")
                # Keys hold no spaces, and "!" is the character after the space.
                start = key.encode()
                for line in lines[bisect_left(lines, start + b" ") : bisect_left(lines, start + b"!")]:
                    found.append((key, *json.loads(line[len(start) + 1 :])))
                if len(found) >= BLOCK_CAPTURES:
                    yield _rows(found, _CAPTURE)
                    found = []
            yield _rows(found, _CAPTURE)

    keys = urls.select(url_key(F.col(url)).alias("url_key")).distinct()
    wanted = keys.mapInArrow(candidates, _WANTED)
    by_block = wanted.repartition("file", "offset").sortWithinPartitions("file", "offset", "url_key")
    return by_block.mapInArrow(search, _CAPTURE)


def _read_record(packed: bytes, with_payload: bool) -> tuple:
    head, _, content = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = content[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    response = headers["WARC-Type"] == "response"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if response and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")

    def id_of(name: str) -> str | None:
        return unquote(headers.get(name, "").strip("<>").removeprefix(_ID_PREFIX)) or None

    return id_of("WARC-Record-ID"), headers["WARC-Type"], headers.get("WARC-Target-URI"), size, digest, id_of("WARC-Refers-To"), payload if response and with_payload else None


def read_captures(captures: DataFrame, path: str, with_payload: bool = True) -> DataFrame:
    """Read the records of captures from the archives, and check their payloads against their digests.

    Returns (capture_id, record_type, url, payload_bytes, payload_digest,
    refers_to, payload).  Size and digest are those of the full payload for
    revisits too, whose own payload is null.  Neighbouring records are read together.
    """
    address = _uri(captures.sparkSession, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = fs.FileSystem.from_uri(f"{address}/archives")
        for batch in batches:
            runs: list[list] = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                last = runs[-1] if runs else None
                if last and last[0] == file and last[2] == offset and offset - last[1] < READ_BYTES:
                    last[2] += length
                    last[3].append(length)
                else:
                    runs.append([file, offset, offset + length, [length]])
            for file, start, end, lengths in runs:
                with system.open_input_file(f"{folder}/{file}") as stream:
                    data = stream.read_at(end - start, start)
                found, at = [], 0
                for length in lengths:
                    found.append(_read_record(data[at : at + length], with_payload))
                    at += length
                yield _rows(found, _RECORD)

    # The rows are tiny next to the records they stand for, so tasks are cut by the bytes of the archives.
    spark = captures.sparkSession
    total = spark.read.parquet(f"{path}/captures").agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total // TASK_BYTES)
    part = F.floor(F.col("offset") / (4 * READ_BYTES))
    placed = captures.select("file", "offset", "length").repartition(tasks, "file", part).sortWithinPartitions("file", "offset")
    return placed.mapInArrow(read, _RECORD)
