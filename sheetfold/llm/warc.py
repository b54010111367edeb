"""Web pages as WARC archives with an index, read back by coalesced byte ranges.

Each task writes its pages to a .warc.gz file, one gzip member a record, and returns an index row
for every record: file, offset, length, URL and payload digest. The index is a table, so
records are chosen with ordinary filters and joins. A read sorts the chosen records by place and
fetches neighbours with one request.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.shared_files import locate, new_file
from sheetfold.session import fresh_path, ship_library, stage_table

#: A file is closed beyond this size.
FILE_BYTES = 1 << 30
#: Records this close are fetched together, up to this many bytes.
GAP_BYTES, FETCH_BYTES = 1 << 16, 1 << 23
#: Payloads shorter than this are always stored.
SHORTEST_REVISIT = 100
INDEX = "file string, offset long, length long, url string, digest string, page_id long"
PAGES = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
         "payload_digest string, payload binary")


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One WARC record and its payload digest. A revisit keeps the HTTP headers but no payload."""
    digest = hashlib.sha256(payload).hexdigest()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}"}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n", digest


def _parsed(record: bytes) -> tuple:
    """A record as a row of ``PAGES``. The digest of a response is computed from its payload."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda name: int(m[1]) if (m := re.search(r":page:(-?\d+)>", fields.get(name, ""))) else None
    response = fields["WARC-Type"] == "response"
    size = len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = hashlib.sha256(payload).hexdigest() if response else fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"),
            size, digest, payload if response else None)


def _repeats(pages: DataFrame) -> DataFrame:
    """The pages whose payload an earlier page_id holds already, with that page_id."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digests = (pages.where(F.octet_length(payload) >= SHORTEST_REVISIT)
               .select(F.col("page_id").alias("_page"), F.unhex(F.sha2(payload, 256)).alias("_digest")))
    first = (digests.groupBy("_digest").agg(F.min("_page").alias("_refers_to"), F.max("_page").alias("_last"))
             .where("_refers_to < _last").drop("_last"))
    return digests.join(first, "_digest").where("_page > _refers_to").select("_page", "_refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, captured_at: datetime | None = None) -> DataFrame:
    """Write every page as a WARC record under ``folder`` and return the index.

    Takes ``page_id``, ``url`` and ``html``; a null html is an empty payload and a null url is left
    out. Of pages with equal payloads of 100 bytes or more, the smallest page_id is stored and the
    others refer to it. A page without page_id is stored. An empty table gives an empty index.
    """
    ship_library(pages.sparkSession)
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = new_file(folder, ".warc.gz"), 0
                    store, path = locate(name)
                    out = store.open_output_stream(path, compression=None)
                record, digest = _record(page_id, url, html or b"", refers_to, date)
                packed = gzip.compress(record, 6, mtime=0)
                out.write(packed)
                rows.append((name, offset, len(packed), url, digest, page_id))
                offset += len(packed)
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["file", "offset", "length", "url", "digest", "page_id"])
        if out is not None:
            out.close()

    own = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                       F.col("html").cast("string").alias("html"))
    rows = (own.join(_repeats(own), F.col("page_id") == F.col("_page"), "left")
            .select("page_id", "url", F.col("html").cast("binary"), "_refers_to"))
    return stage_table(rows.mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` rows point to, as ``PAGES``; neighbours are fetched together."""
    ship_library(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = list(zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True))
            at = 0
            while at < len(places):
                file, start, length = places[at]
                end, stop = start + length, at + 1
                while (stop < len(places) and places[stop][0] == file and places[stop][1] <= end + GAP_BYTES
                       and places[stop][1] + places[stop][2] <= start + FETCH_BYTES):
                    end, stop = max(end, places[stop][1] + places[stop][2]), stop + 1
                store, path = locate(file)
                with store.open_input_file(path) as source:
                    data = source.read_at(end - start, start)
                rows = [_parsed(gzip.decompress(data[p - start:p - start + n])) for _, p, n in places[at:stop]]
                if not with_payload:
                    rows = [(*r[:-1], None) for r in rows]
                yield pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, r, strict=True)) for r in rows], schema=SCHEMA)
                at = stop

    # Parts of a file are read by different tasks. Their number comes from the bytes to read: left to itself,
    # Spark reads so few index rows in one task.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // (8 * FETCH_BYTES)
    return (index.select("file", "offset", "length", F.floor(F.col("offset") / (8 * FETCH_BYTES)).alias("part"))
            .repartition(tasks, "file", "part").sortWithinPartitions("file", "offset").mapInArrow(read, PAGES))


SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``pages`` written to WARC archives in the shared work folder and read back."""
    index = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), fresh_path(spark, "warc"))
    return read_records(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
