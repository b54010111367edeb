"""Removal of lines that repeat across documents, found with two Bloom filters.

The first filter holds the hashes of lines seen once. It grows with the number of lines and never
leaves the tasks that build it, a segment each; they pass on the hashes that come up again. Those
fill the second filter, which is sent to all tasks as long as it is small. Only lines that it
suspects are shuffled: there an exact grouping confirms the repeat and picks the document that
keeps the line. If too many lines repeat for a filter that fits every task, the hashes of all lines
are joined with the repeated ones instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.batches import in_parts
from sheetfold.llm.lines import has_chars, key_hash, line_key, without_lines
from sheetfold.llm.words import mix
from sheetfold.session import ship_library, stage_table

#: Bits of a filter for each line, at least. About one line in seventy is suspected without cause.
LINE_BITS = 16
#: Lines in a segment of the first filter (16 to 32 MB of a task's memory).
SEGMENT_LINES = 1 << 23
#: Repeated lines up to which their filter is sent to all tasks (64 MB).
BROADCAST_LINES = 1 << 25
#: Segments of the second filter, and the fewest of the first.
SEGMENTS = 16
#: Hashes that a task gathers before it passes them on.
GATHERED = 1 << 20
#: A line is hot if it has more than this share of all suspected rows, so there are fewer than a thousand hot lines.
HOT_SHARE = 0.001


def power_of_two(least: float) -> int:
    """The smallest power of two that is not below ``least``."""
    return 1 << max(0, int(np.ceil(np.log2(max(least, 1)))))


def places(hashes: np.ndarray, n_bits: int) -> list[np.ndarray]:
    """The two bits that stand for each hash."""
    return [x & np.uint64(n_bits - 1) for x in (hashes, mix(hashes))]


def add(bits: np.ndarray, hashes: np.ndarray) -> None:
    """Enter the hashes into the filter."""
    for at in places(hashes, 8 * len(bits)):
        np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))


def holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter may hold."""
    found = np.ones(len(hashes), bool)
    for at in places(hashes, 8 * len(bits)):
        found &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def by_segment(hashes: np.ndarray, segments: int) -> Iterator[tuple[int, np.ndarray]]:
    """The segments that the hashes fall in (a power of two, by the leading bits), with the places of their hashes."""
    own = hashes >> np.uint64(64 - (segments.bit_length() - 1))
    order = np.argsort(own, kind="stable")
    found, starts = np.unique(own[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]), strict=False)


def _keys(text: bytes | None, min_chars: int) -> dict[int, bytes]:
    """The distinct line keys of one text by their hash."""
    keys = {line_key(x) for x in (text or b"").split(b"\n")}
    return {key_hash(k): k for k in keys if has_chars(k, min_chars)}


def repeated_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hashes of the lines that two or more rows of ``docs`` hold, and of a few others."""
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    n_lines = docs.select(F.sum(breaks.cast("long"))).first()[0] or 1
    segments = max(SEGMENTS, power_of_two(n_lines / SEGMENT_LINES))
    n_bytes = power_of_two(max(64, LINE_BITS * n_lines / segments)) // 8

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[int] = []

        def passed_on() -> pa.RecordBatch:
            # A hash that many documents of this task share goes on twice, no more.
            distinct, counts = np.unique(np.array(held, np.int64).view(np.uint64), return_counts=True)
            hashes = np.concatenate([distinct, distinct[counts > 1]])
            parts = [(segment, hashes[at].tobytes()) for segment, at in by_segment(hashes, segments)] if len(hashes) else []
            return pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int32()), pa.array([x for _, x in parts], pa.binary())],
                                              names=["segment", "hashes"])

        for batch in batches:
            for text in batch.column(0):
                held.extend(_keys(text.as_py(), min_chars))
                if len(held) >= GATHERED:
                    yield passed_on()
                    held = []
        yield passed_on()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once = seen.setdefault(segment, np.zeros(n_bytes, np.uint8))
                distinct, counts = np.unique(np.frombuffer(data, np.uint64), return_counts=True)
                again = distinct[(counts > 1) | holds(once, distinct)]
                add(once, distinct)
                yield pa.RecordBatch.from_arrays([pa.array(again.view(np.int64))], names=["hash"])

    return (docs.select(F.col("text").cast("binary")).mapInArrow(gather, "segment int, hashes binary")
            .repartition(segments, "segment").mapInArrow(find, "hash long").distinct())


def repeated_filter(repeated: DataFrame, n_repeated: int) -> Callable[[np.ndarray], np.ndarray]:
    """A test for hashes in ``repeated``, backed by a filter that is sent to all tasks."""
    n_bytes = power_of_two(max(64, LINE_BITS * n_repeated / SEGMENTS)) // 8

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, np.ndarray] = {}
        for batch in batches:
            hashes = batch.column(0).to_numpy().view(np.uint64)
            for segment, at in by_segment(hashes, SEGMENTS) if len(hashes) else ():
                add(filters.setdefault(segment, np.zeros(n_bytes, np.uint8)), hashes[at])
        for segment, bits in filters.items():
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([bits.tobytes()])], names=["segment", "bits"])

    built = (repeated.repartition(SEGMENTS, F.shiftrightunsigned("hash", 65 - SEGMENTS.bit_length()))
             .mapInArrow(build, "segment int, bits binary"))
    bits = np.zeros((SEGMENTS, n_bytes), np.uint8)
    for row in built.toLocalIterator():
        bits[row.segment] |= np.frombuffer(row.bits, np.uint8)
    sent = repeated.sparkSession.sparkContext.broadcast(bits)

    def test(hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        for segment, at in by_segment(hashes, SEGMENTS) if len(hashes) else ():
            found[at] = holds(sent.value[segment], hashes[at])
        return found

    return test


def document_lines(docs: DataFrame, min_chars: int, test: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """doc_id, hash and SHA-256 digest of every distinct line of a document, or of those whose hash passes the test."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            ids, keys, hashes = [], [], []
            for doc_id, text in zip(*batch.columns, strict=True):
                own = _keys(text.as_py(), min_chars)
                ids += [doc_id.as_py()] * len(own)
                keys += own.values()
                hashes += own
            known = np.array(hashes, np.int64)
            at = np.flatnonzero(test(known.view(np.uint64))) if test else np.arange(len(known))
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[k] for k in at], pa.int64()), pa.array(known[at]),
                 pa.array([hashlib.sha256(keys[k]).digest() for k in at], pa.binary())], names=["doc_id", "hash", "digest"])

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(lines, "doc_id long, hash long, digest binary"))


def suspected_lines(docs: DataFrame, min_chars: int = 10, broadcast_lines: int = BROADCAST_LINES) -> DataFrame:
    """doc_id, hash and digest of all lines that several documents hold, and of a few others."""
    repeated = stage_table(repeated_hashes(docs, min_chars), "repeated-lines")
    n_repeated = repeated.count()
    if n_repeated <= broadcast_lines:
        return stage_table(document_lines(docs, min_chars, repeated_filter(repeated, n_repeated)), "suspected-lines")
    return stage_table(document_lines(docs, min_chars).join(repeated, "hash", "left_semi"), "suspected-lines")


def _later_lines(suspects: DataFrame) -> DataFrame:
    """doc_id and hash of the suspected lines that an earlier document holds too."""
    keepers = stage_table(suspects.groupBy("digest").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
                          .where("keeper < last").drop("last"), "line-keepers")
    hot = F.col("n") > HOT_SHARE * suspects.count()
    # Rows of hot lines stay where they are; the others are dealt by their line.
    split = suspects.join(F.broadcast(keepers.where(hot).select("digest", F.col("keeper").alias("hot_keeper"))), "digest", "left")
    others = split.where("hot_keeper is null").join(keepers.where(~hot), "digest").where("doc_id > keeper")
    return split.where("doc_id > hot_keeper").select("doc_id", "hash").unionByName(others.select("doc_id", "hash"))


def dedup_lines(docs: DataFrame, min_chars: int = 10, broadcast_lines: int = BROADCAST_LINES) -> DataFrame:
    """``docs`` with every line that occurs in several documents left only in the smallest doc_id.

    Lines are compared without ASCII white space at both ends and with A-Z lower-cased; lines
    shorter than ``min_chars`` code points always stay. The document that keeps a line keeps all
    its copies. Rows with an equal doc_id are one document. A row without doc_id keeps all lines
    and counts for none. A null text stays null. Adds ``n_lines`` (before) and ``n_dropped`` and
    keeps all other columns; a column of these names is replaced. ``broadcast_lines`` is the number of
    repeated lines up to which their filter is sent to all tasks.
    """
    ship_library(docs.sparkSession)
    dropped = (_later_lines(suspected_lines(docs, min_chars, broadcast_lines))
               .groupBy(F.col("doc_id").alias("_line_doc")).agg(F.collect_set("hash").alias("_line_hashes")))
    joined = (docs.drop("n_lines", "n_dropped").join(dropped, F.col("doc_id") == F.col("_line_doc"), "left")
              .withColumn("_line_made", without_lines(F.col("text"), F.col("_line_hashes"))))
    columns = [F.col("_line_made.text").alias("text") if c == "text" else F.col(f"`{c}`")
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, "_line_made.n_lines", "_line_made.n_dropped")


def document_lines_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each of ``documents`` loses to earlier documents, and a digest of the rest."""
    kept = dedup_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
