"""Benchmark questions found in documents, also when their numbers, names or units were changed.

Texts are turned into templates: numbers, names and units become typed slots. Windows of the
plain words and of the template are hashed and joined with those of the benchmark. Windows with equal
words always count, whatever their capitals. Those that match by template alone count only if they hold some
words besides slots, and if the slots agree: within one copy, each value of the question stands for one value of the document throughout.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.session import stage_table

#: Words in a template window.
WINDOW = 8
#: Words other than slots that a window needs to count as a template.
PLAIN_WORDS = 3
#: Share of a question's windows that a document must hold.
LEAST_SHARE = 0.3
#: Benchmark windows up to which they are sent to every task (about 32 bytes each).
BROADCAST_WINDOWS = 2_000_000

UNITS = ("km|cm|mm|m|mi|ft|in|kg|mg|g|lb|oz|l|ml|h|min|s|ms|years?|months?|weeks?|days?|hours?|minutes?|seconds?|miles?|"
         "meters?|metres?|feet|inches|grams?|pounds?|liters?|litres?|dollars?|euros?|cents?|percent|degrees?")
# Private-use characters that mark slots; texts lose their own copies of them first.
_NAME, _NUMBER, _UNIT = "\ue000", "\ue001", "\ue002"
_SLOT = f"[{_NAME}{_NUMBER}{_UNIT}]"


def _marked(text: Column) -> Column:
    """The text's words in lower case, with a slot mark before each number, name and unit.

    A name is a capitalised word that does not open a sentence. Punctuation is dropped.
    """
    out = F.regexp_replace(F.coalesce(text, F.lit("")), _SLOT, "")
    out = F.regexp_replace(out, r"(?<=[\p{Ll}\p{N},;] )(?=\p{Lu}\p{Ll})", _NAME)
    out = F.regexp_replace(out, r"(?<![\p{L}\p{N}.,])\d+(?:[.,]\d+)*", _NUMBER + "$0")
    out = F.regexp_replace(out, rf"(?<=\d) ?(?=(?i:{UNITS})(?![\p{{L}}\p{{N}}]))", " " + _UNIT)
    # A decimal point or comma stays inside its number.
    out = F.regexp_replace(F.lower(out), rf"(?:(?<!\d)[.,]|[.,](?!\d)|[^\p{{L}}\p{{M}}\p{{N}}.,{_NAME}{_NUMBER}{_UNIT}])+", " ")
    return F.trim(out)


def marked_words(text: Column) -> Column:
    """The words of the text, with a mark before those that are slots of the template."""
    return F.split(_marked(text), " +")


def _word_hashes(marked: Column) -> tuple[Column, Column]:
    """A hash of each word of a marked text, and the same with every slot reduced to its mark."""
    words, marks = F.split(marked, " +"), [_NAME, _NUMBER, _UNIT]
    first = lambda word: F.substring(word, 1, 1)
    return (F.transform(words, lambda w: F.when(first(w).isin(marks), F.xxhash64(F.substring(w, 2, 1 << 30))).otherwise(F.xxhash64(w))),
            F.transform(words, lambda w: F.when(first(w).isin(marks), F.xxhash64(first(w))).otherwise(F.xxhash64(w))))


def _windows(rows: DataFrame, key: str) -> DataFrame:
    """Every window of the text with its plain words (``plain``), and those with slots also as a template.

    Templates of which fewer than ``PLAIN_WORDS`` words are left say too little: one run of numbers looks like any other.
    """
    words, forms = _word_hashes(F.col("marked"))
    hashed = rows.select(key, _marked(F.col("text")).alias("marked")).select(key, words.alias("words"), forms.alias("forms"))
    # The outer form of the generator keeps Spark from computing the hashes once more to look for empty texts.
    placed = hashed.select(key, "words", "forms", F.posexplode_outer("words").alias("at", "_first")).where(F.col("at") <= F.size("words") - WINDOW)
    window = lambda column: [F.get(column, F.col("at") + k) for k in range(WINDOW)]
    n_plain = sum((a == b).cast("int") for a, b in zip(window("words"), window("forms"), strict=True))
    return (placed.select(key, "at", F.xxhash64(*window("words")).alias("words"), F.xxhash64(*window("forms")).alias("form"), n_plain.alias("n_plain"))
            .select(key, "at", F.posexplode_outer(F.when(F.col("n_plain").between(PLAIN_WORDS, WINDOW - 1), F.array("words", "form"))
                                                  .otherwise(F.array("words"))).alias("kind", "window"))
            .select(key, "at", (F.col("kind") == 0).alias("plain"), "window"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``. Returns doc_id, item_id, n_windows (of the
    item, found with equal words or consistent slots) and share. Rows with null ids are ignored, null texts match
    nothing, and neither do items of fewer than eight words. Rows with equal ids count as one text. Other columns are
    ignored, and an empty table gives no pairs.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    items = benchmark.where("item_id is not null").select("item_id", F.col("text").cast("string").alias("text"))
    wanted = stage_table(_windows(items, "item_id").withColumnRenamed("at", "item_at"), "benchmark-windows")
    known = F.broadcast(wanted) if wanted.count() <= BROADCAST_WINDOWS else wanted
    hits = stage_table(_windows(docs, "doc_id").drop("plain").join(known, "window")
                       .select("doc_id", "item_id", "at", "item_at", "plain"), "template-hits")
    sizes = wanted.groupBy("item_id").agg(F.count_distinct("item_at").alias("n_item"))
    copy = ["doc_id", "item_id", "shift"]
    placed = hits.withColumn("shift", F.col("at") - F.col("item_at"))
    # A plain window of an item has no marks, so whatever equals it has the same words.
    by_template = placed.where("not plain").join(_inconsistent(placed, docs, items), copy, "left_anti")
    found = (placed.where("plain").unionByName(by_template)
             .groupBy("doc_id", "item_id").agg(F.count_distinct("item_at").alias("n_windows")).join(sizes, "item_id"))
    return (found.withColumn("share", F.col("n_windows") / F.col("n_item")).where(F.col("share") >= least_share)
            .select("doc_id", "item_id", "n_windows", "share"))


def _inconsistent(placed: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Copies (doc_id, item_id, shift) in which one value of the item stands for several values."""
    slots = (items.select("item_id", F.posexplode(marked_words(F.col("text"))).alias("item_at", "item_value"))
             .where(F.col("item_value").rlike(f"^{_SLOT}")))
    runs = placed.groupBy("doc_id", "item_id", "shift").agg(F.min("item_at").alias("low"), F.max("item_at").alias("high"))
    needed = (runs.join(slots, "item_id").where((F.col("item_at") >= F.col("low")) & (F.col("item_at") < F.col("high") + WINDOW)))
    texts = docs.join(needed.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", marked_words(F.col("text")).alias("words"))
    pairs = needed.join(texts, "doc_id").withColumn("value", F.get("words", F.col("item_at") + F.col("shift")))
    # Values that differ between the words of a window pair up only where both hold a slot.
    return (pairs.where(F.substring("value", 1, 1) == F.substring("item_value", 1, 1))
            .groupBy("doc_id", "item_id", "shift", "item_value").agg(F.count_distinct("value").alias("n"))
            .where("n > 1").select("doc_id", "item_id", "shift").distinct())


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without doc_id stay."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.col("doc_id") == F.col("_leaked"), "left_anti")


def documents_with_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and the ``benchmark`` item found in it."""
    return find_leaks(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark")))
