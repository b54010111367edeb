"""Counts that describe the make-up of a text: words, symbols, letters and repetition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.batches import in_parts
from sheetfold.llm.words import each_word_hashes, window_hashes

SYMBOLS = b"#*$%&|<>"
#: Consecutive words that count as a repeated passage when found again in the same text.
REPEAT_WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_upper", "n_digits", "n_marks"]


def repeated_words(words: np.ndarray, width: int = REPEAT_WINDOW) -> int:
    """How many words lie in windows of ``width`` words that the text holds twice or more."""
    windows = window_hashes(words, width)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(edges, again, 1)
    np.add.at(edges, again + width, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def count_text(text: bytes, words: np.ndarray) -> list[int]:
    """The ``COUNTS`` of one text, given the hashes of its words."""
    codes = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    spaces = int(codes[9:14].sum() + codes[32])
    return [len(words), len(text) - int(codes[0x80:0xC0].sum()) - spaces, int(codes[list(SYMBOLS)].sum()),
            repeated_lines(text), repeated_words(words), text.count(b"\n") + 1, len(np.unique(words)),
            int(codes[65:91].sum()), int(codes[48:58].sum()), int(codes[[33, 63]].sum())]


def text_counts(docs: DataFrame, *kept: str) -> DataFrame:
    """The columns ``kept`` and the ``COUNTS`` of every whole ``text`` (null: an empty text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [t or b"" for t in batch.column(len(kept)).to_pylist()]
            counts = [count_text(t, w) for t, w in zip(texts, each_word_hashes(texts), strict=True)]
            columns = np.array(counts, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, columns)], names=[*kept, *COUNTS])

    source = docs.select(*kept, F.col("text").cast("binary"))
    types = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in source.schema[:-1]] + [f"{c} long" for c in COUNTS])
    return source.mapInArrow(count, types)
