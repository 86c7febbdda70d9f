"""Web pages to WARC archives and back.

The writer stores equal payloads once: one page's record holds it and the others point to
that page. Every record is a gzip member of its own, so a reader can start at any member.
The reader goes through an archive in sequence: it inflates a member piece by piece, cuts
the record by its stated length and checks its digests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.corpus import read_corpus
from linkrank.session import new_work_dir

EMPTY_MEMBER = gzip.compress(b"", mtime=0)
PIECE = 1 << 16
RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, valid boolean"
)


def _batched(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as record batches that hold about ``limit`` bytes of binary values each."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, bytes))
        if size >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items() if v is not None), "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def members(archive: bytes) -> Iterator[bytes]:
    """Each gzip member's content, inflated piece by piece."""
    view, at = memoryview(archive), 0
    while at < len(view):
        inflate, content = zlib.decompressobj(31), []
        while not inflate.eof:
            piece = view[at : at + PIECE]
            if not piece:
                raise ValueError("the archive ends within a record")
            content.append(inflate.decompress(piece))
            at += len(piece) - len(inflate.unused_data)
        if data := b"".join(content):
            yield data


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(record: bytes) -> tuple:
    """The record's fields in the order of RECORD; ``valid`` if lengths and digests hold."""
    head, _, rest = record.partition(b"\r\n\r\n")
    head, length = _fields(head), 0
    length = int(head["content-length"])
    block, end = rest[:length], rest[length:]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = head["warc-type"] == "revisit"
    stated, size = head["warc-payload-digest"].removeprefix("sha1:"), int(_fields(http)["content-length"])
    valid = len(block) == length and end == b"\r\n\r\n" and head["warc-block-digest"] == f"sha1:{digest(block)}"
    valid = valid and (revisit or (len(payload) == size and digest(payload) == stated))
    page = lambda name: int(x) if (x := head.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return page("warc-record-id"), head.get("warc-target-uri"), head["warc-type"], page("warc-refers-to"), size, stated, None if revisit else payload, valid


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 0, archive_bytes: int = 1 << 25, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write every page as one record into ``.warc.gz`` archives in the new folder ``path``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the largest
    key is a response and the others revisit it. Shorter payloads and pages with a NULL key
    are always responses. A NULL payload counts as empty. Rows repeated under the largest
    key are all responses. Without pages there are no records.

    An archive ends before it would exceed ``archive_bytes``; only a single larger record
    makes a larger one. So neither writing nor reading needs more memory for more pages.

    Archives go through Spark's text writer, which reaches any file system and keeps only
    complete tasks' files. Each row is one archive. The writer ends it with a separator; here
    that is the zero byte that ends a gzip member. The rare last member of 16 MiB or more that
    ends otherwise is followed by an empty one.
    """
    pages = pages.select(F.col(f"`{key}`").cast("long").alias("k"), F.col(f"`{url}`").alias("u"), F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary").alias("p"))
    pages = pages.withColumns({"sha": F.sha1("p"), "n": F.octet_length("p")})
    newest = pages.where(F.col("n") >= min_revisit_bytes).groupBy("sha", "n").agg(F.max("k").alias("newest"), F.count("*").alias("copies"))
    newest = newest.where("copies > 1").drop("copies")
    rows = pages.join(newest, ["sha", "n"], "left").select("k", "u", "p", F.when(F.col("k") < F.col("newest"), F.col("newest")).alias("r"))

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                member = write_record(*(batch.column(j)[i].as_py() for j in range(4)), date)
                if held and size + len(member) > archive_bytes:
                    yield _archive(held)
                    held, size = [], 0
                held.append(member)
                size += len(member)
        if held:
            yield _archive(held)

    whole = rows.mapInArrow(archives, "archive binary").select(F.col("archive").cast("string"))
    whole.write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def _archive(records: list[bytes]) -> pa.RecordBatch:
    """Records as one row, without the zero byte at its end."""
    content = b"".join(records if not records[-1][-1] else [*records, EMPTY_MEMBER])
    return pa.RecordBatch.from_arrays([pa.array([memoryview(content)[:-1]], pa.binary())], names=["archive"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``, one row each, with the columns of RECORD.

    A task takes its archives one at a time and their records leave in small batches. A
    record whose length or digest does not hold has ``valid`` false; an archive cut off
    within a record fails.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (archive for batch in batches for archive in batch.column(0))
        return _batched((read_record(r) for a in archives for r in members(a.as_buffer())), NAMES, TYPES)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


NAMES = [x.split()[0] for x in RECORD.split(", ")]
TYPES = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}[x.split()[1]] for x in RECORD.split(", ")]


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then report every record as read back and verified."""
    path = new_work_dir(spark, "warc")
    write_archives(read_corpus(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).drop("payload", "url")
