"""Similarity join of documents on their sets of hashed word n-grams (Jaccard), with signature trees.

How the work is spread:

1. Every document becomes a set of hashed n-grams. Documents with equal sets are one vertex.
2. A set is cut into more parts, by ranges of the hash, than two linked sets can have
   differences, so linked sets agree on at least one whole part. Each part's hash is a routing
   key. Only sets that share a key with another one go on. Keys are brought together first within a
   batch of documents, so that a frequent key is shuffled once a batch, then across the cluster.
3. Two linked sets also share one of their rarest n-grams: as many of these are looked at as a
   set may lack in the other, and one more. Sets that share such an n-gram form blocks, and no link
   crosses two blocks. Passages that many documents quote are frequent, so they tie no blocks.
4. Blocks are joined by signature trees. A block too large for one task is cut into chunks:
   first each chunk meets one pivot chunk, then only those chunk pairs meet that hold more than
   one connected group.

Nothing is capped or sampled: the components are those of all links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.batches import in_parts
from sheetfold.llm.signature_tree import spanning_links
from sheetfold.llm.words import each_word_hashes, mix, shingles
from sheetfold.operators.components import connected_components
from sheetfold.session import ship_library, stage_table

#: n-grams in one chunk of a block (8 bytes each), which bounds what one task holds.
CHUNK_NGRAMS = 2_000_000
#: n-grams of all sets in one pack. Packs ask for the counts of their n-grams together.
PACK_NGRAMS = 1_000_000
#: n-grams counted in one task, by range of the hash.
RANGE_NGRAMS = 4_000_000
#: n-grams in no more sets than this are equally rare.
RARE = 2
#: Routing keys that a task gathers before it sends them on.
ROUTED_KEYS = 500_000
#: Routing keys compared in one task, by range of the key; a set has fewer of them than n-grams, as a rule.
RANGE_ROUTES = 2_000_000
#: Bytes of a routing key that are compared. Sets that agree on them by chance only cost time later.
ROUTE_BYTES = 6


def most_differences(total: int, percent: int) -> int:
    """The most tokens in just one of two linked sets whose sizes add up to ``total``."""
    return total * (100 - percent) // (100 + percent)


@cache
def size_classes(percent: int, largest: int) -> list[tuple[int, int, int, int]]:
    """Classes of set sizes: lowest size, first size above, parts to cut a set into, and parts that may be empty.

    Sets below the first class can only link with equal ones. Of the parts of two linked sets, more
    agree than may be empty.
    """
    classes, low = [], max(1, 100 // (100 - percent) - 1)
    while low <= largest:
        above = low * 7 // 5 + 1
        needed = most_differences(2 * (above - 1), percent) + 1
        smallest, spare = low * percent / 100, 1
        for _ in range(40):
            empty = (needed + spare) * math.exp(-smallest / (needed + spare))
            spare = 1 + math.ceil(empty + 2 * math.sqrt(empty))
        classes.append((low, above, needed + spare, spare))
        low = above
    return classes


def routing_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two different linked sets have at least one in common.

    ``tokens`` is a sorted set of hashes. Its hash range is cut into more parts than two linked sets of
    its size class can have differences. If more parts are empty than the class allows for, which
    is rare, the set is cut anew by another hash as well; two sets then meet on the first cut that suits
    either of them.
    """
    n, keys = len(tokens), []
    reach = n * 100 // percent
    for low, above, parts, spare in size_classes(percent, 1 << reach.bit_length()):
        if above <= n or low > reach:
            continue
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        hashes, cut = tokens, 0
        while True:
            at = np.concatenate([[0], np.searchsorted(hashes, edges), [n]])
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
            filled = np.flatnonzero(at[1:] > at[:-1])
            place = mix(np.array([low, cut], np.uint64)).sum(dtype=np.uint64) + filled.astype(np.uint64)
            keys.append(mix((sums[at[filled + 1]] - sums[at[filled]]) ^ mix(place)))
            if parts - len(filled) <= spare:
                break
            cut += 1
            hashes = np.sort(mix(tokens + np.uint64(cut)))
    return np.concatenate(keys) if keys else tokens[:0]


def _texts(column: pa.Array) -> list[bytes]:
    return [(t or b"").lower() for t in column.to_pylist()]


def _set_key(tokens: np.ndarray) -> int:
    return int(mix(mix(tokens).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def _ngram_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_ngrams and set_key (null without words) of every document."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = [(len(t), _set_key(t) if len(t) else None)
                    for t in (shingles(w, width) for w in each_word_hashes(_texts(batch.column(1))))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in sets], pa.int64()),
                                              pa.array([k for _, k in sets], pa.int64())], names=["doc_id", "n_ngrams", "set_key"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(profile, "doc_id long, n_ngrams long, set_key long"))


def _pack(values: np.ndarray, size: int) -> bytes:
    """The highest ``size`` bytes of 8-byte numbers, all first bytes first, so that shuffles compress them well."""
    return values.view(np.uint8).reshape(-1, 8)[:, 8 - size:].T.tobytes()


def _unpack(packed: bytes, size: int) -> np.ndarray:
    held = np.zeros((len(packed) // size, 8), np.uint8)
    held[:, 8 - size:] = np.frombuffer(packed, np.uint8).reshape(size, -1).T
    return held.view(np.uint64).ravel()


def packed_routes(found: dict[int, np.ndarray], ranges: int) -> pa.RecordBatch:
    """The routing keys of some sets by range of the key: cut short, with the place of their set in ``sets``.

    Sets that share a key among themselves are in ``met``, and the key goes on with one of them.
    """
    sets = np.array(list(found), np.int64)
    routes = np.concatenate(list(found.values()))
    owners = np.repeat(np.arange(len(sets), dtype=np.uint64), [len(r) for r in found.values()])
    order = np.argsort(routes, kind="stable")
    routes, owners = routes[order], owners[order]
    same = (routes[1:] == routes[:-1])
    tied = same & (owners[1:] != owners[:-1])
    met = np.unique(np.concatenate([owners[1:][tied], owners[:-1][tied]]))
    first = np.append(True, ~same)[:len(routes)]
    routes, owners = routes[first], owners[first]
    edges = np.searchsorted((routes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
    filled = np.flatnonzero(edges[1:] > edges[:-1])
    rows = []
    for low, high in zip(edges[filled], edges[filled + 1], strict=True):
        held, place = np.unique(owners[low:high], return_inverse=True)
        rows.append((_pack(routes[low:high], ROUTE_BYTES), place.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(),
                     sets[held.astype(np.int64)].tobytes(), b"" if rows else sets[met.astype(np.int64)].tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(filled), *(pa.array([r[k] for r in rows], pa.binary()) for k in range(4))],
                                      names=["range", "routes", "places", "sets", "met"])


def sets_that_meet(table: pa.Table) -> pa.Table:
    """The sets of one range that share a routing key with another set."""
    routes, keys, met = [], [], []
    for packed, places, sets, known in zip(*(table[c].to_pylist() for c in ("routes", "places", "sets", "met")), strict=True):
        routes.append(_unpack(packed, ROUTE_BYTES))
        place = np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
        keys.append(np.frombuffer(sets, np.int64)[place])
        met.append(np.frombuffer(known, np.int64))
    held = np.concatenate(routes)
    order = np.argsort(held)
    held, owners = held[order], np.concatenate(keys)[order]
    starts = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
    several = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(owners, starts)
    shared = np.repeat(several, np.diff(np.append(starts, len(held))))
    return pa.table({"set_key": np.unique(np.concatenate([owners[shared], *met]))})


def _meeting_sets(docs: DataFrame, width: int, percent: int, n_ngrams: int) -> DataFrame:
    """set_key of every set that shares a routing key with another one. There are ``n_ngrams`` in all sets.

    As keys are cut short, a few sets may be among them that share none.
    """
    ranges = 1 + n_ngrams // RANGE_ROUTES

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        held = 0
        for batch in in_parts(batches):
            for words in each_word_hashes(_texts(batch.column(0))):
                tokens = shingles(words, width)
                if len(tokens) and (key := _set_key(tokens)) not in found:
                    found[key] = routing_keys(tokens, percent)
                    held += len(found[key])
                if held > ROUTED_KEYS:
                    yield packed_routes(found, ranges)
                    found, held = {}, 0
        if held:
            yield packed_routes(found, ranges)

    return (docs.select(F.col("text").cast("binary"))
            .mapInArrow(route, "range long, routes binary, places binary, sets binary, met binary")
            .groupBy("range").applyInArrow(sets_that_meet, "set_key long").distinct())


def _root(up: np.ndarray, k: int) -> int:
    while up[k] != k:
        up[k] = up[up[k]]
        k = up[k]
    return k


def _tree_links(rows: DataFrame, percent: int) -> DataFrame:
    """Links inside each ``task`` of rows (task, block, label, set_key, tokens), from every set of a
    connected group (src) to its smallest (dst)."""

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("set_key", "ascending")])
        blocks, keys, labels = (table.column(c).to_numpy() for c in ("block", "set_key", "label"))
        tokens = [np.frombuffer(t, np.uint64) for t in table.column("tokens").to_pylist()]
        cuts = np.flatnonzero(np.diff(blocks)) + 1
        up = np.arange(len(keys))
        for low, high in zip(np.append(0, cuts), np.append(cuts, len(keys)), strict=True):
            for pair in spanning_links(tokens[low:high], labels[low:high], percent):
                a, b = (_root(up, low + k) for k in pair)
                up[max(a, b)] = min(a, b)
        roots = np.array([_root(up, k) for k in range(len(keys))], np.int64)
        moved = roots != np.arange(len(keys))
        return pa.table({"src": pa.array(keys[moved]), "dst": pa.array(keys[roots[moved]])})

    return rows.groupBy("task").applyInArrow(join, "src long, dst long")


def _candidate_sets(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """The n-gram sets, as bytes, of the chosen documents, and the pack that each belongs to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, held = TaskContext.get().partitionId() << 32, 0
        for batch in in_parts(batches):
            tokens, packs = [], []
            for words in each_word_hashes(_texts(batch.column(2))):
                own = shingles(words, width)
                if held and held + len(own) > PACK_NGRAMS:
                    pack, held = pack + 1, 0
                held += len(own)
                tokens.append(own.tobytes())
                packs.append(pack)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(tokens, pa.large_binary()).cast(pa.binary()),
                                              pa.array(packs, pa.int64())], names=["set_key", "n_ngrams", "tokens", "pack"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    # Every set has one doc_id here, by which the texts have been dealt already.
    return (texts.join(chosen, "doc_id").dropDuplicates(["doc_id", "set_key"]).select("set_key", "n_ngrams", "text")
            .mapInArrow(read, "set_key long, n_ngrams long, tokens binary, pack long"))


def ngram_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents whose word n-gram sets have a Jaccard similarity of percent/100.

    Takes ``doc_id`` and ``text``; other columns are ignored. A-Z are lower-cased first. A text
    with fewer than ``width`` words is one n-gram. A null or blank text has no n-grams and links
    with nothing. Rows that repeat a doc_id are kept; a null doc_id gets a component of its own
    text's group, or null. Returns ``doc_id``, ``n_ngrams`` and ``component_id``, the smallest
    doc_id of the group. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_library(spark)
    if not 75 <= percent < 100:
        raise ValueError("percent must be from 75 to 99; further apart, sets need not agree on any part")
    sets = stage_table(_ngram_sets(docs, width), "ngram-sets")
    met = _meeting_sets(docs, width, percent, sets.agg(F.sum("n_ngrams")).first()[0] or 0)
    # One document stands for all with an equal set.
    chosen = (sets.where("set_key is not null").groupBy("set_key")
              .agg(F.min("doc_id").alias("doc_id"), F.first("n_ngrams").alias("n_ngrams")).join(met, "set_key"))
    candidates = stage_table(_candidate_sets(docs, chosen, width), "ngram-candidates")
    blocks = connected_components(_rare_meetings(candidates, percent), scope=[])
    # Sets get their places first and their n-grams after that, so that these are shuffled once less.
    sizes = (candidates.select("set_key", "n_ngrams")
             .join(blocks.select(F.col("vertex").alias("set_key"), F.col("component").alias("block")), "set_key"))
    chunks = stage_table(sizes.groupBy("block").agg(F.ceil(F.sum("n_ngrams") / F.lit(CHUNK_NGRAMS)).alias("n_chunks")), "ngram-chunks")
    places = stage_table(sizes.select("set_key", "block").join(chunks, "block"), "ngram-places")
    placed = (candidates.join(places, "set_key")
              .withColumn("chunk", F.pmod(F.xxhash64("set_key"), F.col("n_chunks")))
              .withColumn("label", F.col("set_key")))
    links = stage_table(_first_meetings(placed, percent), "ngram-links")
    if chunks.where("n_chunks > 1").isEmpty():
        # Every block was joined in one task, so its groups are complete.
        labels = links.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
    else:
        labels = connected_components(links, scope=[])
    if not chunks.where("n_chunks > 2").isEmpty():
        more = stage_table(_later_meetings(placed, labels, percent), "ngram-links")
        labels = connected_components(links.unionByName(more), scope=[])
    grouped = (sets.select("doc_id", "n_ngrams", "set_key")
               .join(labels.select(F.col("vertex").alias("set_key"), "component"), "set_key", "left")
               .withColumn("component", F.coalesce("component", "set_key")))
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "component", "left")
            .select("doc_id", "n_ngrams", F.coalesce("component_id", "doc_id").alias("component_id")))


def _frequent_ngrams(members: DataFrame) -> DataFrame:
    """For every pack those of its n-grams that more than ``RARE`` sets hold, with the number of sets.

    Packs send each n-gram once, packed by ranges of the hash, so that neither a frequent n-gram nor the
    number of all n-grams fills a task.
    """
    ranges = 1 + (members.agg(F.sum("n_ngrams")).first()[0] or 0) // RANGE_NGRAMS

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packs = batch.column(0).to_numpy()
            cuts = [0, *np.flatnonzero(np.diff(packs)) + 1, len(packs)]
            for low, high in zip(cuts, cuts[1:], strict=False):
                if low == high:
                    continue
                held = np.concatenate([np.frombuffer(t, np.uint64) for t in batch.column(1)[low:high].to_pylist()])
                tokens, counts = np.unique(held, return_counts=True)
                edges = np.searchsorted((tokens >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
                filled = np.flatnonzero(edges[1:] > edges[:-1])
                parts = [(tokens[a:b].tobytes(), counts[a:b].astype(np.int64).tobytes())
                         for a, b in zip(edges[filled], edges[filled + 1], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(np.full(len(filled), packs[low])),
                                                  *(pa.array([p[k] for p in parts], pa.binary()) for k in range(2))],
                                                 names=["range", "pack", "tokens", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(t, np.uint64) for t in table["tokens"].to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.int64) for c in table["counts"].to_pylist()])
        tokens, place = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.zeros(len(tokens), np.int64)
        np.add.at(totals, place, counts)
        found = []
        for own, sums in zip(asked, np.split(totals[place], np.cumsum([len(a) for a in asked])[:-1]), strict=True):
            frequent = sums > RARE
            found.append((own[frequent].tobytes(), sums[frequent].tobytes()))
        return pa.table({"pack": table["pack"], **{c: pa.array([f[k] for f in found], pa.binary())
                                                   for k, c in enumerate(("tokens", "counts"))}})

    asked = members.select("pack", "tokens").mapInArrow(ask, "range long, pack long, tokens binary, counts binary")
    return asked.groupBy("range").applyInArrow(answer, "pack long, tokens binary, counts binary")


def _rare_meetings(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets (src, dst) that connect all sets with one of their rarest n-grams in common.

    Any order of n-grams that is the same for all sets finds every link. With that of their
    frequency, passages that many documents quote connect none of them.
    """
    def rarest(sets: pa.Table, frequent: pa.Table) -> pa.Table:
        known, counts = (np.concatenate([np.zeros(0, t), *(np.frombuffer(x, t) for x in frequent[c].to_pylist())])
                         for c, t in (("tokens", np.uint64), ("counts", np.int64)))
        # A pack that was read in two parts has two answers with the same counts.
        known, first = np.unique(known, return_index=True)
        counts = np.append(counts[first], 0)
        keys, chosen = [], []
        for key, tokens in zip(sets["set_key"].to_pylist(), sets["tokens"].to_pylist(), strict=True):
            held = np.frombuffer(tokens, np.uint64)
            place = np.searchsorted(known, held)
            missing = np.append(known, 0)[place] != held
            order = np.lexsort((held, np.where(missing, 0, counts[place])))
            chosen.append(held[order[:len(held) * (100 - percent) // 100 + 1]].view(np.int64))
            keys.append(np.full(len(chosen[-1]), key, np.int64))
        return pa.table({"token": np.concatenate([np.zeros(0, np.int64), *chosen]),
                         "set_key": np.concatenate([np.zeros(0, np.int64), *keys])})

    chosen = (members.select("pack", "set_key", "tokens").groupBy("pack").cogroup(_frequent_ngrams(members).groupBy("pack"))
              .applyInArrow(rarest, "token long, set_key long"))
    met = stage_table(chosen, "ngram-rarest")
    first = met.groupBy("token").agg(F.min("set_key").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return met.join(first, "token").where("set_key != dst").select(F.col("set_key").alias("src"), "dst").distinct()


def _first_meetings(placed: DataFrame, percent: int) -> DataFrame:
    """Links within small blocks, and in larger ones between the first chunk and every chunk."""
    small = placed.where("n_chunks = 1").withColumn("task", F.concat(F.lit("s"), F.pmod(F.xxhash64("block"), F.lit(_tasks(placed)))))
    spread = placed.where("n_chunks > 1").withColumn(
        "with", F.explode(F.when(F.col("chunk") == 0, F.sequence(F.lit(1), F.col("n_chunks") - 1))
                          .otherwise(F.array("chunk"))))
    large = spread.withColumn("task", F.concat_ws("-", "block", "with")).drop("with")
    return _tree_links(small.unionByName(large).select("task", "block", "label", "set_key", "tokens"), percent)


def _tasks(placed: DataFrame) -> int:
    """How many tasks share the small blocks, in proportion to their n-grams."""
    total = placed.where("n_chunks = 1").agg(F.sum("n_ngrams")).first()[0] or 0
    return 1 + 4 * total // CHUNK_NGRAMS


def _later_meetings(placed: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links between the other chunks of large blocks, where these hold more than one group."""
    rows = (placed.where("n_chunks > 2 and chunk > 0").drop("label")
            .join(labels.select(F.col("vertex").alias("set_key"), F.col("component").alias("label")), "set_key", "left")
            .withColumn("label", F.coalesce("label", "set_key")))
    held = rows.groupBy("block", "chunk").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    other = held.select("block", F.col("chunk").alias("other"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    pairs = (held.join(other, "block").where("chunk < other and least(low, low2) != greatest(high, high2)")
             .select("block", F.array("chunk", "other").alias("both"), F.concat_ws("-", "block", "chunk", "other").alias("task")))
    return _tree_links(rows.join(pairs.withColumn("chunk", F.explode("both")), ["block", "chunk"])
                       .select("task", "block", "label", "set_key", "tokens"), percent)


def document_ngram_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of ``documents`` linked by 3-word shingles with a Jaccard similarity of 0.9 or more."""
    found = ngram_components(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, percent=90)
    return found.withColumnRenamed("n_ngrams", "n_shingles")
