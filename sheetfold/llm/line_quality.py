"""Quality rules from the frequency of lines across the documents of a host.

Navigation, notices and other boilerplate stand in many documents of the same host. Lines over a
limit are removed, and a document of which little remains is rejected, as are texts that are
very short or repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.batches import in_parts
from sheetfold.llm.lines import key_hash, line_key, without_lines
from sheetfold.llm.text_statistics import COUNTS, count_text
from sheetfold.llm.words import each_word_hashes, mix, window_hashes
from sheetfold.operators.components import connected_components
from sheetfold.session import ship_library, stage_table

#: A line is boilerplate if more than this share of the host's different documents hold it ...
LINE_SHARE = 0.05
#: ... and more than this many do.
LINE_DOCUMENTS = 20
#: A document is depleted if fewer words than this remain, or less than this share of them.
WORDS_LEFT = 10
SHARE_LEFT = 0.3
#: Texts are near copies if one of this many bands of minima over their word sequences is equal ...
BANDS = 16
#: ... each of this many minima: nearly always with 80% of the sequences in common, seldom with 30%.
BAND_MINIMA = 5
BAND_WORDS = 3

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, BANDS * BAND_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_copy_bands(words: np.ndarray) -> np.ndarray:
    """Hashes of which near copies of a text share one at least; none for a text without words."""
    windows = window_hashes(words, min(BAND_WORDS, len(words))) if len(words) else words
    if not len(windows):
        return np.zeros(0, np.int64)
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(windows), 512):  # pieces that stay in CPU caches
        np.minimum(least, (windows[at:at + 512, None] * _FACTORS).min(axis=0), out=least)
    parts = mix(least + np.arange(len(least), dtype=np.uint64)).reshape(BANDS, BAND_MINIMA)
    return mix(parts.sum(axis=1, dtype=np.uint64)).view(np.int64)


def _profiles(docs: DataFrame, host: str) -> DataFrame:
    """Per row: its counts, hashes of its content, and the key hash and word count of its lines."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [t or b"" for t in batch.column(2).to_pylist()]
            counts, contents, bands, hashes, sizes = [], [], [], [], []
            lowered = each_word_hashes([t.lower() for t in texts])
            for text, words, lower in zip(texts, each_word_hashes(texts), lowered, strict=True):
                bands.append(near_copy_bands(lower))
                counts.append(count_text(text, words))
                order = mix(words + np.arange(len(words), dtype=np.uint64))
                contents.append(int(order.sum(dtype=np.uint64).view(np.int64)))
                lines: dict[int, int] = {}
                for line in text.split(b"\n"):
                    if n := len(line.split()):
                        k = key_hash(line_key(line))
                        lines[k] = lines.get(k, 0) + n
                hashes.append(list(lines))
                sizes.append(list(lines.values()))
            columns = np.array(counts, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *map(pa.array, columns), pa.array(contents, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(hashes, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int64()))],
                names=["doc_id", "host", *COUNTS, "content", "bands", "lines", "line_words"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                        F.col("text").cast("binary"))
            .mapInArrow(profile, "doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS)
                        + ", content long, bands array<long>, lines array<long>, line_words array<long>")
            .withColumn("content", F.xxhash64("host", "content")))


def _first_near_copies(depleted: DataFrame) -> DataFrame:
    """row_id of the smallest doc_id in each group of near copies within a host; texts without copies are in no group."""
    bands = depleted.select("row_id", "host", F.explode("bands").alias("band")).select("row_id", F.xxhash64("host", "band").alias("band"))
    first = bands.groupBy("band").agg(F.min("row_id").alias("dst"), F.max("row_id").alias("last")).where("dst < last").drop("last")
    links = stage_table(bands.join(first, "band").where("row_id != dst").select(F.col("row_id").alias("src"), "dst").distinct(),
                        "near-copies")
    groups = connected_components(links, scope=[]).withColumnRenamed("vertex", "row_id")
    smallest = F.min(F.struct("doc_id", "row_id"))["row_id"].alias("row_id")
    return depleted.select("row_id", "doc_id").join(groups, "row_id").groupBy("component").agg(smallest).select("row_id")


def judge_documents(docs: DataFrame, host: str = "source", line_share: float = LINE_SHARE,
                    line_documents: int = LINE_DOCUMENTS, words_left: int = WORDS_LEFT,
                    share_left: float = SHARE_LEFT) -> DataFrame:
    """Counts, common lines and a verdict for every row of ``docs``.

    Lines are compared without white space at both ends and with A-Z lower-cased. Exact copies of a text
    count as one document, so that copying alone makes no line boilerplate. Lines over the limits are
    removed, and a document of which too little remains is depleted and rejected. But of near copies
    that deplete each other, the smallest doc_id stays with its whole text. Null texts have no words and
    fail; a null host is a host of its own. Returns doc_id, the text's counts, ``base_failed`` (under 10
    words, or over a fifth of the words in repeated passages), ``common_lines`` (key hashes of the lines to
    remove, or null) and ``kept``.
    """
    ship_library(docs.sparkSession)
    rows = stage_table(_profiles(docs, host).withColumn("row_id", F.monotonically_increasing_id()), "line-quality")
    lines = rows.select("row_id", "host", "content", F.explode(F.arrays_zip("lines", "line_words")).alias("line"))
    hosts = rows.groupBy("host").agg(F.count_distinct("content").alias("n_docs"))
    common = (lines.select("host", "line.lines", "content").distinct().groupBy("host", "lines").count()
              .where(F.col("count") > line_documents).join(hosts, "host")
              .where(F.col("count") > line_share * F.col("n_docs")).select("host", "lines"))
    removed = (lines.select("row_id", "host", "line.lines", "line.line_words").join(common, ["host", "lines"])
               .groupBy("row_id").agg(F.sum("line_words").alias("removed_words"), F.collect_list("lines").alias("common_lines")))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = stage_table(rows.drop("lines", "line_words", "content").join(removed, "row_id", "left")
                         .withColumn("base_failed", base_failed)
                         .withColumn("depleted", ~F.col("base_failed") & ((left < words_left) | (left < share_left * F.col("n_words")))),
                         "line-verdicts")
    spared = _first_near_copies(judged.where("depleted")).withColumn("spared", F.lit(True))
    return (judged.join(spared, "row_id", "left")
            .withColumn("common_lines", F.when(F.col("spared").isNull(), F.col("common_lines")))
            .withColumn("kept", ~F.col("base_failed") & (~F.col("depleted") | F.col("spared").isNotNull()))
            .drop("row_id", "bands", "removed_words", "depleted", "spared"))


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without the rejected documents, and without common lines in the others.

    All columns stay. Rows that share a doc_id are kept if one of them is good, and lose the
    common lines of all. Rows without a doc_id are dropped, as no verdict can be tied to them.
    """
    good = (judge_documents(docs, host).where("kept").groupBy(F.col("doc_id").alias("_good_doc"))
            .agg(F.flatten(F.collect_list(F.coalesce("common_lines", F.array().cast("array<long>")))).alias("_common_lines")))
    joined = docs.join(good, F.col("doc_id") == F.col("_good_doc"))
    return joined.select(*[without_lines(F.col("text"), F.col("_common_lines"))["text"].alias("text") if c == "text"
                           else F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdicts for all ``documents``, with each source as a host."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
