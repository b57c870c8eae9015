"""Web pages written to and read from WARC archives.

Payloads pass as a table of chunks, keyed by record and chunk number. An oversized payload
becomes a segmented record, one segment per chunk, and its digest is carried from chunk to chunk,
so neither writing nor reading has to build a whole record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpatterns.sources.storage import fresh_folder
from sparkpatterns.sources.tables import read_table

#: Characters of payload in a segment, and records in an archive file.
CHUNK = 1 << 16
RECORDS_PER_FILE = 2000
#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000

_END = "\r\n\r\n"


def page_records(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``digest`` and ``refers_to``: of pages with an equal,
    large enough payload, all but the one with the largest id refer to that one. Repeated rows of
    that page are stored each."""
    html = F.coalesce("html", F.lit("")).alias("html")
    pages = pages.select("page_id", "url", html).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = pages.where(F.octet_length("html") >= REVISIT_BYTES)
    shared = (
        large.groupBy("digest")
        .agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "last")
    )
    joined = pages.join(shared, "digest", "left")
    return joined.select("page_id", "url", "html", "digest", F.when(~F.col("last").eqNullSafe(F.col("page_id")), F.col("last")).alias("refers_to"))


def _record(kind: str, name: str, fields: list[tuple[str, object]], block: str) -> str:
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{name}>"), *fields, ("Content-Length", len(block.encode()))]
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n" + block


def _page(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None, series: str, date: str) -> Iterator[str]:
    """The records of one page: a revisit, a response, or a response and its continuations."""
    name = "" if page_id is None else page_id
    target = [("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%"))] if url else []
    size = sum(len(html[at : at + CHUNK].encode()) for at in range(0, len(html), CHUNK))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    common = [("WARC-Date", date), *target, ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response")]
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", name, [*common, ("WARC-Profile", profile), ("WARC-Refers-To", f"<urn:page:{refers_to}>")], http)
    elif len(html) <= CHUNK:
        yield _record("response", name, common, http + html)
    else:
        # the series tells the segments of repeated pages apart
        yield _record("response", name, [*common, ("WARC-Segment-Number", 1), ("Segment-Series", series)], http + html[:CHUNK])
        for k, at in enumerate(range(CHUNK, len(html), CHUNK), 2):
            fields = [("WARC-Date", date), ("WARC-Segment-Origin-ID", f"<urn:page:{name}>"), ("WARC-Segment-Number", k), ("Segment-Series", series)]
            if at + CHUNK >= len(html):
                fields.append(("WARC-Segment-Total-Length", len(http) + size))
            yield _record("continuation", f"{name}:{k}", fields, html[at : at + CHUNK])


def write_archives(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write :func:`page_records` as gzipped WARC files into the new folder ``path``.

    Every file is a sequence of WARC records and holds a bounded number of them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            out: list[str] = []
            held = 0
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "refers_to"))):
                n += 1
                for record in _page(*(x.as_py() for x in row), f"{task}-{n}", date):
                    out.append(record)
                    held += len(record)
                    if held > 64 * CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])
                        out, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])

    lines = records.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, "value string")
    options = {"lineSep": _END, "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE}
    lines.write.options(**options).text(path)


def _id(urn: str | None) -> int | None:
    name = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(name) if name else None


def _chunks(content: bytes) -> Iterator[dict]:
    """The records of one archive as rows of the chunk table."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as f:
        while line := f.readline():
            if not line.strip():
                continue
            head = {}
            while line := f.readline().strip():
                key, _, value = line.decode().partition(": ")
                head[key] = value
            left = int(head["Content-Length"])
            row = {"series": head.get("Segment-Series"), "chunk": int(head.get("WARC-Segment-Number", 1))}
            if head["WARC-Type"] != "continuation":
                while line := f.readline():
                    left -= len(line)
                    if line.startswith(b"Content-Length: "):
                        row["payload_bytes"] = int(line[16:])
                    if line == b"\r\n":
                        break
                row |= {"page_id": _id(head["WARC-Record-ID"]), "record_type": head["WARC-Type"], "refers_to": _id(head.get("WARC-Refers-To"))}
                row["url"], row["declared"] = head.get("WARC-Target-URI"), head["WARC-Payload-Digest"].removeprefix("sha1:")
            row["payload"] = f.read(left)
            yield row


_CHUNK_TABLE = (
    "series string, chunk int, page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "declared string, payload binary"
)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives in ``path`` as a chunk table: one row per record or segment. Rows of a segmented
    record share ``series``; its first chunk has the header fields."""
    names = [c.split()[0] for c in _CHUNK_TABLE.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for content in batch["content"]:
                rows: list[dict] = []
                held = 0
                for row in _chunks(content.as_py()):
                    rows.append(row)
                    held += len(row["payload"])
                    if held > 64 * CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], k) for c, k in zip(names, kinds)], names)
                        rows, held = [], 0
                yield pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], k) for c, k in zip(names, kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _CHUNK_TABLE)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to of every archived page.

    Digests are computed anew from the chunks in order and must equal the declared ones; a
    damaged archive fails the job.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, size, digest = None, 0, None
        out: list[tuple] = []

        def close() -> None:
            if first is None:
                return
            found = digest.hexdigest() if first["record_type"] == "response" else first["declared"]
            if found != first["declared"] or first["record_type"] == "response" and size != first["payload_bytes"]:
                raise ValueError(f"archived payload of page {first['page_id']} is damaged")
            out.append((first["page_id"], first["payload_bytes"], found, first["record_type"], first["refers_to"]))

        def rows() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names)

        for batch in batches:
            for k in range(len(batch)):
                row = {c: batch[c][k].as_py() for c in batch.schema.names}
                if row["chunk"] == 1:
                    close()
                    first, size, digest = row, 0, hashlib.sha1()
                digest.update(row["payload"])
                size += len(row["payload"])
            yield rows()
            out.clear()
        close()
        yield rows()

    chunks = read_chunks(spark, path).drop("url")
    # chunks of a series must meet; records in one chunk spread by their page
    spread = F.coalesce("series", F.col("page_id").cast("string"))
    dealt = chunks.repartition(spread).sortWithinPartitions("series", "chunk")
    return dealt.mapInArrow(fold, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back from them."""
    path = fresh_folder(spark, "archives")
    write_archives(page_records(read_table(spark, data_dir, "pages")), path)
    return read_records(spark, path)
