"""WARC archives of web pages with a two-level capture index.

Pages are written as plain WARC files by Spark's text writer, whose line
separator is what ends a record; its committer leaves each file whole even if
tasks are repeated.  The index lists each capture under its address with the
host's labels reversed, so a site's captures lie together.  Sorted entries are
packed into compressed blocks, and a directory keeps only each block's first
key.  A capture is found by binary search in the directory, then in one block,
and its record is read by its byte range.

Defined cases: null html is an empty payload; a null address is an empty one;
line breaks in addresses are left out of the headers; rows that repeat an id
are captures of their own and count as equal.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.tables import new_folder, read_corpus, text_column

#: Records in a file, so that a task can hold one whole.
FILE_RECORDS = 2000
BLOCK_ENTRIES = 1000
#: Most blocks in a directory; with more captures the blocks grow instead.
DIRECTORY_ENTRIES = 100_000
_END = "\r\n\r\n"


class CaptureIndex(NamedTuple):
    archives: str  #: folder of the WARC files
    blocks: DataFrame  #: block number, first key and compressed entries
    directory: list[str]  #: first key of every block, in order


def write_archives(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """One WARC response record for each row of ``pages`` (page_id, url, html)."""
    payload = text_column("html")
    address = F.regexp_replace(text_column("url"), r"[\r\n]", "")
    header = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"),
                      F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                      F.lit(f">\r\nWARC-Date: {captured}\r\nWARC-Target-URI: "), address,
                      F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.octet_length(payload).cast("string"), F.lit(_END))
    (pages.select(F.concat(header, payload).alias("value")).write
     .option("lineSep", _END).option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def capture_key(url: str, page_id: str) -> str:
    """Host with reversed labels, rest of the address, and the record's id."""
    url = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", re.sub(r"[\r\n]", "", url))
    host, rest = re.match(r"(?:[^:/?#]*://)?([^/?#]*)(.*)", url, re.DOTALL).groups()
    return f"{','.join(reversed(host.lower().split('.')))}){rest} {page_id}"


def records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and payload of every record of an archive file."""
    at = 0
    while at < len(content):
        body = content.index(_END.encode(), at) + len(_END)
        headers = dict(line.split(": ", 1) for line in content[at:body].decode().split("\r\n")[1:] if ": " in line)
        end = body + int(headers["Content-Length"])
        yield at, headers, content[body:end]
        at = end + len(_END)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_id(headers: dict[str, str]) -> str:
    return headers["WARC-Record-ID"][len("<urn:page:"):-1]


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows = [(capture_key(h.get("WARC-Target-URI", ""), _page_id(h)),
                     f"{path}\t{at}\t{len(payload)}\t{payload_digest(payload)}")
                    for at, h, payload in records(content.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], ["key", "entry"])


def _pack(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[str, str]] = []

        def block(rows):
            data = "\n".join(f"{k}\v{e}" for k, e in rows).encode()
            return pa.RecordBatch.from_arrays([pa.array([rows[0][0]]), pa.array([zlib.compress(data)])], ["first_key", "data"])

        for batch in batches:
            held += zip(batch.column("key").to_pylist(), batch.column("entry").to_pylist())
            while len(held) >= size:
                yield block(held[:size])
                held = held[size:]
        if held:
            yield block(held)

    return run


def build_index(spark: SparkSession, archives: str, folder: str) -> CaptureIndex:
    """Index the archive files in ``archives``; the index is written to ``folder``."""
    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    files.mapInArrow(_entries, "key string, entry string").write.parquet(f"{folder}/entries")
    entries = spark.read.schema("key string, entry string").parquet(f"{folder}/entries")
    size = max(BLOCK_ENTRIES, entries.count() // DIRECTORY_ENTRIES + 1)
    (entries.repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(_pack(size), "first_key string, data binary").write.parquet(f"{folder}/blocks"))
    blocks = spark.read.schema("first_key string, data binary").parquet(f"{folder}/blocks")
    return CaptureIndex(archives, blocks, sorted(r.first_key for r in blocks.select("first_key").toLocalIterator()))


def _find(data: bytes, key: str) -> str | None:
    lines = zlib.decompress(data).decode().split("\n")
    at = bisect.bisect_left(lines, f"{key}\v")
    return lines[at].split("\v")[1] if at < len(lines) and lines[at].startswith(f"{key}\v") else None


def fetch(spark: SparkSession, index: CaptureIndex, url: str, page_id: int) -> bytes | None:
    """Payload of one capture, reading one index block and the record's byte range."""
    key = capture_key(url, str(page_id))
    at = bisect.bisect_right(index.directory, key) - 1
    block = index.blocks.where(F.col("first_key") == index.directory[at]).first() if at >= 0 else None
    entry = _find(bytes(block.data), key) if block else None
    if entry is None:
        return None
    path, offset, size, _ = entry.split("\t")
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        stream.seek(int(offset))
        room = int(size) + 4096 + 4 * len(url)
        return next(records(bytes(stream.readNBytes(room))))[2]
    finally:
        stream.close()


def look_up(index: CaptureIndex, wanted: DataFrame) -> DataFrame:
    """Size and digest of the payload of every capture in ``wanted`` (page_id, url)."""
    directory = index.directory

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [capture_key(u or "", "" if i is None else str(i))
                    for i, u in zip(batch.column("page_id").to_pylist(), batch.column("url").to_pylist())]
            first = [directory[max(0, bisect.bisect_right(directory, k) - 1)] for k in keys]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(keys, pa.string()),
                                              pa.array(first, pa.string())], ["page_id", "key", "first_key"])

    def read(asked: pa.Table, block: pa.Table) -> pa.Table:
        lines = dict(line.split("\v") for data in block.column("data").to_pylist()
                     for line in zlib.decompress(data).decode().split("\n"))
        found = [lines[k].split("\t") for k in asked.column("key").to_pylist()]
        return pa.table({"page_id": asked.column("page_id"), "payload_bytes": pa.array([int(f[2]) for f in found], pa.int64()),
                         "payload_digest": pa.array([f[3] for f in found], pa.string())})

    placed = wanted.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(
        place, "page_id long, key string, first_key string")
    return (placed.groupBy("first_key").cogroup(index.blocks.groupBy("first_key"))
            .applyInArrow(read, "page_id long, payload_bytes long, payload_digest string"))


def mark_revisits(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Of captures with equal payloads the one with the largest id is the response; the others revisit it."""
    large = F.col("payload_bytes") >= least_bytes
    latest = (captures.where(large).groupBy("payload_digest", "payload_bytes")
              .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisit = F.col("page_id") != F.col("latest")
    return (captures.join(latest, ["payload_digest", "payload_bytes"], "left")
            .select("page_id", "payload_bytes", "payload_digest",
                    F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                    F.when(revisit, F.col("latest")).alias("refers_to")))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all ``pages`` to archives, index these and look every capture up again."""
    spark = pages.sparkSession
    folder = new_folder(spark, "archives")
    write_archives(pages, f"{folder}/warc")
    index = build_index(spark, f"{folder}/warc", f"{folder}/index")
    return mark_revisits(look_up(index, pages))


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives of all pages, and what each capture holds."""
    return archive_pages(read_corpus(spark, data_dir, "pages"))
