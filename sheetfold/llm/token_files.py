"""Token-id files for training: one compressed, searchable file per shard of the corpus.

A shard holds consecutive documents in ascending doc_id order. Its file has the doc_ids, the end
of each document and a wavelet matrix of all ids, so a reader can fetch, count and find tokens
without unpacking the shard.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sheetfold.llm.shared_files import locate, new_file
from sheetfold.llm.wavelet import WaveletMatrix
from sheetfold.llm.words import closing_mark
from sheetfold.session import fresh_path, ship_library, stage_table

#: A shard is closed at the end of the document that brings it to this many tokens.
SHARD_TOKENS = 4_000_000
#: Words in use that a Python worker remembers, and as many that were before.
REMEMBERED_WORDS = 400_000
SHARDS = "file string, part int, number int, n_docs long, n_tokens long"


class Remembered(dict):
    """What was found out about each word; it is found out when a word is first looked up."""

    def __init__(self, learn: Callable[[bytes], bytes | int], older: dict[bytes, bytes | int] | None = None):
        super().__init__()
        # Words that were in use before; those that come up again move over.
        self.learn, self.older = learn, older or {}

    def __missing__(self, word: bytes) -> bytes | int:
        found = self.older.get(word)
        if found is None:
            mark = closing_mark(word)
            found = self[word[:-1]] + self[mark] if mark else self.learn(word)
        self[word] = found
        return found

    def in_bounds(self) -> Remembered:
        """This memory, or once it is full, an empty one that still knows its words."""
        if len(self) <= REMEMBERED_WORDS:
            return self
        self.older = {}
        return Remembered(self.learn, self)


class WordEncoder:
    """Encodes texts word by word, remembering the ids of each word.

    Right for byte-level tokenizers that lower-case, drop white space, and merge neither across it nor
    letters with punctuation.
    """

    current: tuple[int, WordEncoder] | None = None

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.ids = Remembered(self._ids_of)
        # Counts take less memory than ids.
        self.counts = Remembered(lambda word: len(self._ids_of(word)) // self.dtype.itemsize)

    @classmethod
    def of(cls, definition: str) -> WordEncoder:
        """The worker's encoder, kept from one task to the next."""
        key = hash(definition)
        if cls.current is None or cls.current[0] != key:
            cls.current = key, cls(definition)
        return cls.current[1]

    def encode(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        for text in texts:
            self.ids = self.ids.in_bounds()
            yield np.frombuffer(b"".join(map(self.ids.__getitem__, text.lower().split())), self.dtype)

    def count(self, texts: Iterable[bytes]) -> Iterator[int]:
        """The number of tokens of each text."""
        for text in texts:
            self.counts = self.counts.in_bounds()
            yield sum(map(self.counts.__getitem__, text.lower().split()))

    def _ids_of(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if text.isalpha() and text.islower() and is_normalized("NFC", text):
            # One run of lower-case letters: only the merges are left to do.
            mapped = text if text.isascii() else self.byte_level.pre_tokenize_str(text)[0][0]
            found = [t.id for t in self.tokenizer.model.tokenize(mapped)]
        else:
            found = self.tokenizer.encode([text], is_pretokenized=True, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}{'H' if self.dtype.itemsize == 2 else 'I'}", *found)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                      shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode ``text`` by ``doc_id`` order, each document closed by ``end_id``; return the shards.

    ``tokenizer`` is the path of a definition for the tokenizers library that drops white space. A
    null text has only the end id. Rows that repeat a doc_id stay, in any order among themselves; a
    null doc_id comes first. An empty table gives no shards.
    """
    ship_library(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = WordEncoder.of(definition.value), 0
        end = np.array([end_id], encoder.dtype)
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        held = 0

        def closed() -> pa.RecordBatch:
            name = new_file(folder, ".tokens")
            store, path = locate(name)
            lengths = np.array([len(t) for t in tokens], np.int64)
            matrix = WaveletMatrix.build(np.concatenate(tokens), int(encoder.tokenizer.get_vocab_size() - 1).bit_length())
            known = np.array([i is not None for i in ids])
            with store.open_output_stream(path) as out:
                out.write(struct.pack("<Q", len(ids)) + known.tobytes() + np.array([i or 0 for i in ids], "<i8").tobytes()
                          + np.cumsum(lengths).astype("<i8").tobytes() + matrix.dump())
            return pa.RecordBatch.from_pylist([{"file": name, "part": TaskContext.get().partitionId(), "number": number,
                                                "n_docs": len(ids), "n_tokens": held}],
                                              schema=pa.schema([("file", pa.string()), ("part", pa.int32()), ("number", pa.int32()),
                                                                ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

        for batch in batches:
            # Texts leave the batch one by one, so that they are not held twice.
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encode(t.as_py() or b"" for t in batch.column(1)), strict=True):
                ids.append(doc_id)
                tokens.append(np.concatenate([found, end]))
                held += len(found) + 1
                if held >= shard_tokens:
                    yield closed()
                    ids, tokens, held, number = [], [], 0, number + 1
        if ids:
            yield closed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    shards = stage_table(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, SHARDS), "token-shards")
    # One row a shard: a running total over millions of tokens each.
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))


def count_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and n_tokens, without an end id, of every row of ``docs``; null texts have no tokens."""
    ship_library(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(definition.value)
        for batch in batches:
            sizes = pa.array(encoder.count(t.as_py() or b"" for t in batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes], names=["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(count, "doc_id long, n_tokens long")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """The word-level BPE in a folder of tokenizers (default: the one TOKENIZER_DIR names)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def load_shard(file: str) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """The doc_ids, document ends and token ids of one file."""
    store, path = locate(file)
    with store.open_input_file(path) as source:
        data = source.read()
    n = struct.unpack_from("<Q", data)[0]
    known = np.frombuffer(data, bool, n, 8)
    ids = np.frombuffer(data, "<i8", n, 8 + n)
    ends = np.frombuffer(data, "<i8", n, 8 + 9 * n)
    return [i if k else None for i, k in zip(ids.tolist(), known, strict=True)], ends, WaveletMatrix.load(data[8 + 17 * n:])


def read_documents(shards: DataFrame) -> DataFrame:
    """Every document in the files: doc_id, start in the whole corpus, n_tokens and a checksum."""
    ship_library(shards.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, ends, matrix = load_shard(file)
                values = matrix.values(np.uint32 if len(matrix.planes) > 16 else np.uint16)
                begins = np.append(0, ends[:-1])
                sums = [zlib.crc32(values[a:b].astype("<u4").tobytes()) for a, b in zip(begins, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(begins + start), pa.array(ends - begins), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # As many tasks as files: left to itself, Spark reads so few index rows in one task.
    return (shards.select("file", "start").repartition(max(1, shards.count()), "file")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` written as token-id files in the shared work folder and read back."""
    return read_documents(write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                            fresh_path(spark, "token-files"), tokenizer_file()))
