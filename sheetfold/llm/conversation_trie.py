"""The prefix trie of a set of conversations: which openings they share, and what sharing them saves.

Identical conversations are first collapsed into one weighted sequence, so that popular ones cost no more
than rare ones. Each distinct sequence then hands its weight to all of its prefixes, the nodes of the trie.
Turns travel as digests; texts are read once and never shuffled. A conversation's digests must fit into
one row (about 50 bytes a turn).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.session import ship_library, stage_table

WORD = r"[^\x20\x09-\x0D]+"

# Lists of conversations are kept in parts, each for this range of ids (a power of two).
PART_BITS = 10

# At most this many nodes are looked up as broadcast parents.
WIDEST_PARENTS = 1000

PREFIX = "conv_id long, n_convs long, turns int, depth int, node string, parent string, words_left long"


class Trie(NamedTuple):
    """``nodes`` has one row per distinct prefix; ``ends`` lists the conversations that end at a node, in parts."""

    nodes: DataFrame
    ends: DataFrame


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _digest() -> Column:
    role = _text("role")
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, _text("text")))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every prefix of each sequence, with the words from its last turn to the sequence's end."""
    for batch in batches:
        columns = [[] for _ in range(7)]
        for conv_id, n_convs, digests, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            prefix, parent, left = hashlib.md5(usedforsecurity=False), None, sum(words)
            for depth, (digest, spent) in enumerate(zip(["", *digests], [0, 0, *words], strict=False)):
                prefix.update(digest.encode())
                node, left = prefix.hexdigest(), left - spent
                for column, value in zip(columns, (conv_id, n_convs, len(digests), depth, node, parent, left), strict=True):
                    column.append(value)
                parent = node
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         names=["conv_id", "n_convs", "turns", "depth", "node", "parent", "words_left"])


def _with_parent_conversation(nodes: DataFrame) -> DataFrame:
    """Add each parent's conv_id. Parents of very many nodes are broadcast: there can only be few of these."""
    most = nodes.count() / WIDEST_PARENTS
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    wide = F.broadcast(parents.where(F.col("n_children") > most)
                       .select(F.col("parent").alias("wide"), F.col("parent_conv_id").alias("wide_conv_id")))
    others = parents.where(F.col("n_children").between(1, most)).drop("n_children")
    found = nodes.join(wide, F.col("parent") == F.col("wide"), "left")
    # Children of wide parents leave the second join's key empty, so they don't meet in one task.
    narrow = F.when(F.col("wide").isNull() & F.col("parent").isNotNull(), F.col("parent")).otherwise(F.col("node"))
    return (found.withColumn("_key", narrow).join(others.withColumnRenamed("parent", "_key"), "_key", "left")
            .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("wide_conv_id", "parent_conv_id")))
            .drop("_key", "wide", "wide_conv_id"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text; other columns don't matter).

    Turns are ordered by ``turn``, null first; equal ones by a digest of role and text. A null role or text
    counts as empty. ``conversations`` may name further conv_ids, which count as conversations without
    turns. Rows without conv_id form one conversation, which counts as the smallest. Without any conversation
    there are no nodes.

    Columns of nodes: node (id of the prefix), parent (null for the root), depth, conv_id (the smallest of the
    conversations that start with it), parent_conv_id, n_convs (their number), n_children, n_leaves (nodes
    without children in its subtree, itself included) and saved_tokens (over its subtree: the words of a
    node's last text, times the conversations beyond the first that share it).
    Columns of ends: node, part and conv_ids, ascending within and over the parts.
    """
    ship_library(turns.sparkSession)
    words = F.regexp_count(_text("text"), F.lit(WORD)).cast("long")
    rows = turns.select("conv_id", F.struct("turn", _digest().alias("digest"), words.alias("words")).alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    whole = stage_table(whole.select("conv_id", F.col("items.digest").alias("digests"), F.col("items.words").alias("words"))
                        .withColumn("node", F.md5(F.array_join("digests", ""))), "conversation-digests")

    collapsed = whole.groupBy("node").agg(
        F.min(F.struct("conv_id"))["conv_id"].alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.first("digests").alias("digests"), F.first("words").alias("words")).drop("node")
    prefixes = stage_table(collapsed.mapInArrow(_prefixes, PREFIX), "conversation-prefixes")

    first = F.min(F.struct("conv_id", "words_left")).alias("first")
    nodes = stage_table(prefixes.groupBy("node").agg(F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                                                     first, F.sum("n_convs").alias("n_convs"))
                        .select("*", "first.*").drop("first"), "conversation-nodes")

    # A sequence is a leaf if no other one continues it.
    continued = nodes.where("parent is not null").select(F.col("parent").alias("node")).distinct()
    leaves = prefixes.where("depth = turns").join(continued, "node", "left_anti").select("conv_id", F.lit(True).alias("is_leaf"))
    # Each node is owned by the sequence of its smallest conversation. A sequence owns the last nodes of its path.
    owned = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "words_left")).alias("own"))
    marks = (owned.join(leaves.withColumnRenamed("conv_id", "leaf"), F.col("conv_id").eqNullSafe(F.col("leaf")), "full")
             .select(F.when(F.col("own").isNotNull(), F.col("conv_id")).otherwise(F.col("leaf")).alias("sequence"), "own", "is_leaf"))
    marked = prefixes.join(marks, F.col("conv_id").eqNullSafe(F.col("sequence")), "left")
    owned_words = F.coalesce(F.when(F.col("depth") < F.col("own.depth"), F.col("own.words_left"))
                             .when(F.col("own").isNotNull(), F.col("words_left")), F.lit(0))
    owns_child = (F.col("depth") + 1 >= F.col("own.depth")) & (F.col("depth") < F.col("turns"))
    sums = marked.groupBy("node").agg(
        F.count(F.when(owns_child, 1)).alias("n_children"), F.count("is_leaf").alias("n_leaves"),
        F.sum(F.col("n_convs") * F.col("words_left") - owned_words).alias("saved_tokens"))
    full = _with_parent_conversation(stage_table(nodes.drop("words_left").join(sums, "node"), "conversation-trie"))

    part = F.shiftright("conv_id", PART_BITS).alias("part")
    ends = whole.groupBy("node", part).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    return Trie(full, ends)


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add role and text of each node's last turn (null for the root), given the turns that the trie was built from."""
    order = Window.partitionBy("conv_id").orderBy("turn", _digest())
    placed = turns.select("conv_id", F.row_number().over(order).alias("depth"), "role", "text")
    return nodes.join(placed, ["conv_id", "depth"], "left")


def list_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's whole list of conversations, as decimal ids joined by commas.

    The lists are hashed part by part, so a list of any length needs little memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            nodes, hashes = [], []
            for own, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if own == node:
                    state.update(b",")
                else:
                    if node is not None:
                        nodes.append(node)
                        hashes.append(state.hexdigest())
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(hashes, pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    ids = F.array_join(F.transform("conv_ids", lambda c: c.cast("string")), ",")
    return (ends.select("node", "part", ids.alias("ids")).repartition("node").sortWithinPartitions("node", "part")
            .mapInArrow(digest, "node string, ends_sha256 string"))
