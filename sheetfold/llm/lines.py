"""Lines of documents: their normalised keys, key hashes, and texts without chosen lines."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F


def line_key(line: bytes) -> bytes:
    """The line without ASCII white space at both ends, with A-Z lower-cased."""
    return line.strip().lower()


def has_chars(key: bytes, least: int) -> bool:
    """Whether the UTF-8 text has at least ``least`` code points."""
    return len(key) >= 4 * least or len(key) >= least and sum(b & 0xC0 != 0x80 for b in key) >= least


def key_hash(key: bytes) -> int:
    """A signed 64-bit hash of a line key."""
    value = xxhash.xxh3_64_intdigest(key)
    return value - (1 << 64) if value >> 63 else value


def without_lines(text: Column, hashes: Column) -> Column:
    """``text`` without the lines whose key hash is in ``hashes`` (null: none), with counts.

    Returns a struct: text, n_lines (before) and n_dropped. A null text stays null and counts
    as one empty line.
    """
    @F.arrow_udf("struct<text: binary, n_lines: long, n_dropped: long>")
    def rebuild(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, before, gone = [], [], []
        for text, drop in zip(texts, dropped, strict=True):
            data = text.as_py()
            lines = (data or b"").split(b"\n")
            before.append(len(lines))
            if drop.is_valid and len(drop):
                chosen = set(drop.as_py())
                lines = [x for x in lines if key_hash(line_key(x)) not in chosen]
                data = b"\n".join(lines)
            kept.append(data)
            gone.append(before[-1] - len(lines))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(before, pa.int64()),
                                           pa.array(gone, pa.int64())], ["text", "n_lines", "n_dropped"])

    made = rebuild(text.cast("binary"), hashes)
    return made.withField("text", made["text"].cast("string"))
