"""Merkle manifests: a root hash for a whole dataset, and a proof for each of its rows.

Every row is a leaf. The leaves of a group (say, a source) form one tree, and the tops of these trees,
ordered by group, form another one, whose top is the root. A node is the SHA-256 of the hexadecimal
digests of up to 16 nodes below it. Only every second level is stored. A proof regenerates the level
between from the stored nodes of one aligned subtree (at most 256), keeps the siblings that it needs and
discards the rest. So no task ever holds more than one such subtree, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.session import ship_library, stage_table

ARITY = 16
LEVELS_A_STEP = 2
SUBTREE = ARITY ** LEVELS_A_STEP

NODE = "tree string, place long, size long, node string"
PROOF = "array<struct<place: int, siblings: string>>"


def row_hash(columns: list[str]) -> Column:
    """SHA-256 of the columns in order: each as its UTF-8 byte count, a colon and its text, or ``-`` if null."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def levels_above(size: int) -> int:
    """How many levels a tree has above a level of ``size`` nodes, at most those of one stored step."""
    return min(LEVELS_A_STEP, len(f"{size - 1:x}")) if size > 1 else 0


def _level_up(nodes: list[str]) -> list[str]:
    return [digest(nodes[k:k + ARITY]) for k in range(0, len(nodes), ARITY)]


def _top_of_subtree(key: tuple, members: pa.Table) -> pa.Table:
    """The node on the next stored level that covers these nodes."""
    members = members.sort_by("place")
    nodes, size = members["node"].to_pylist(), members["size"][0].as_py()
    for _ in range(levels_above(size)):
        nodes = _level_up(nodes)
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // SUBTREE)],
                     "node": nodes}, pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()),
                                                ("node", pa.string())]))


def _siblings(nodes: list[str], levels: int) -> Iterator[list[dict]]:
    """For each node: its place among its siblings, and these, on each of the levels above it."""
    heights = [nodes]
    for _ in range(levels - 1):
        heights.append(_level_up(heights[-1]))
    for k in range(len(nodes)):
        steps = []
        for height in heights[:levels]:
            first = k - k % ARITY
            steps.append({"place": k % ARITY,
                          "siblings": "".join(height[first:k] + height[k + 1:first + ARITY])})
            k //= ARITY
        yield steps


def _extend_proofs(members: pa.Table, above: pa.Table) -> pa.Table:
    """Proofs of the nodes of one subtree, from the proof of the node that covers them."""
    members = members.sort_by("place")
    upper = above["proof"][0].as_py()
    levels = levels_above(members["size"][0].as_py())
    proofs = [own + upper for own in _siblings(members["node"].to_pylist(), levels)]
    kind = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())]))
    top = pa.array([above["top"][0].as_py()] * len(members), pa.string())
    return members.append_column("top", top).append_column("proof", pa.array(proofs, kind))


def _subtree() -> Column:
    return F.floor(F.col("place") / SUBTREE).cast("long").alias("subtree")


def _placed(leaves: DataFrame, order: list[str], path: str) -> DataFrame:
    """Number the leaves of each tree from 0 in the given order, and add the tree's size.

    Leaves are range-partitioned, so that a large tree spans many tasks. They are written with their
    running number in their task; a small table of tasks and trees gives what to add to it.
    """
    spark = leaves.sparkSession
    (leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path).withColumn("_task", F.shiftright("_at", 33))
    tasks = stored.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    tasks = tasks.select("tree", "_task", F.sum("_n").over(tree).alias("size"),
                         (F.sum("_n").over(tree.orderBy("_task")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return (stored.join(tasks, ["tree", "_task"]).withColumn("place", F.col("_at") + F.col("_shift"))
            .drop("_at", "_task", "_shift"))


def _grow(leaves: DataFrame, order: list[str], path: str) -> int:
    """Store the trees over ``leaves`` (tree, node, ...) below ``path``; returns the number of stored levels."""
    spark = leaves.sparkSession
    _placed(leaves, order, f"{path}/unplaced").write.parquet(f"{path}/level-0")
    level = spark.read.parquet(f"{path}/level-0")
    stored, largest = 1, level.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        (level.select("tree", "place", "size", "node", _subtree()).groupBy("tree", "subtree")
         .applyInArrow(_top_of_subtree, NODE).write.parquet(f"{path}/level-{stored}"))
        level = spark.read.parquet(f"{path}/level-{stored}")
        stored, largest = stored + 1, -(-largest // SUBTREE)
    return stored


def build_manifest(rows: DataFrame, path: str, columns: list[str], key: str, group: str) -> None:
    """Store the manifest of ``rows`` in the new folder ``path``.

    ``columns`` are hashed; other columns don't matter. Leaves ascend by ``key`` within each ``group``
    (nulls first; rows with equal keys by their hashes), and groups ascend by name, null first.
    An empty table has no root.
    """
    ship_library(rows.sparkSession)
    name = F.col(f"`{group}`").cast("string")
    # Marks that keep a missing group apart from any name, and before all of them.
    tree = F.coalesce(F.concat(F.lit("="), name), F.lit("-"))
    leaves = stage_table(rows.select(tree.alias("tree"), F.col(f"`{key}`").alias("key"), row_hash(columns).alias("node")),
                         "row-hashes")
    levels = _grow(leaves, ["key", "node"], f"{path}/rows")
    spark = rows.sparkSession
    tops = spark.read.parquet(f"{path}/rows/level-{levels - 1}")
    group_levels = _grow(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node"), ["key"],
                         f"{path}/groups")
    spark.createDataFrame([(columns, key, levels, group_levels)],
                          "columns array<string>, key string, levels int, group_levels int").write.parquet(f"{path}/about")


def _proofs(level: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of all nodes of a stored level, given those of the next one (tree, place, top, proof)."""
    upper = above.select("tree", F.col("place").alias("subtree"), "top", "proof")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in level.schema.fields)
    return (level.withColumn("subtree", _subtree()).groupBy("tree", "subtree")
            .cogroup(upper.groupBy("tree", "subtree"))
            .applyInArrow(_extend_proofs, f"{fields}, subtree long, top string, proof {PROOF}").drop("subtree"))


def _descend(path: str, levels: int, tops: DataFrame) -> DataFrame:
    """From the proofs of the tops, those of the nodes on the stored level above the leaves."""
    for k in range(levels - 2, 0, -1):
        tops = _proofs(tops.sparkSession.read.parquet(f"{path}/level-{k}"), tops)
    return tops


def _fold(node: Column, step: Column) -> Column:
    """The digest one level up: the node put back among its siblings."""
    left = step["place"] * 64
    return F.sha2(F.concat(F.substring(step["siblings"], F.lit(1), left), node,
                           F.substring(step["siblings"], left + 1, F.length(step["siblings"]))), 256)


def check_rows(rows: DataFrame, path: str) -> DataFrame:
    """Prove every row of the manifest at ``path``, and check ``rows``, a later copy of the data, against it.

    Returns per row of the manifest: key, leaf, subroot (its group's top), root, proof (from the leaf
    up: its place among its siblings, and their digests from left to right), folded_root (the root that the
    copy's row gives with these siblings) and verified (whether that is the root). If the copy has
    several rows with a key, an unchanged one counts. Without any, folded_root is null and verified is false.
    Rows that only the copy has are not listed.
    """
    spark = rows.sparkSession
    ship_library(spark)
    about = spark.read.parquet(f"{path}/about").first()
    found = stage_table(rows.select(F.col(f"`{about.key}`").alias("found_key"), row_hash(about.columns).alias("found"))
                        .distinct(), "row-hashes")
    changed = found.groupBy(F.col("found_key").alias("changed_key")).agg(F.min("found").alias("changed"))
    leaves = spark.read.parquet(f"{path}/rows/level-0")
    leaves = (leaves.join(found, F.col("key").eqNullSafe(F.col("found_key")) & (F.col("node") == F.col("found")), "left")
              .join(changed, F.col("key").eqNullSafe(F.col("changed_key")), "left")
              .select("tree", "place", "size", "node", "key", F.coalesce("found", "changed").alias("claimed")))

    groups = f"{path}/groups"
    last = spark.read.parquet(f"{groups}/level-{about.group_levels - 1}")
    root = F.lit((last.first() or {"node": None})["node"]).cast("string")
    start = last.select("tree", "place", F.col("node").alias("top"), F.array().cast(PROOF).alias("proof"))
    # The top of each group's tree is a leaf of the tree over groups.
    tops = _proofs(spark.read.parquet(f"{groups}/level-0"), _descend(groups, about.group_levels, start))
    tops = tops.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("node").alias("top"), "proof")
    proved = _proofs(leaves, _descend(f"{path}/rows", about.levels, tops))
    folded = F.aggregate("proof", F.col("claimed"), _fold)
    return proved.select("key", F.col("node").alias("leaf"), F.col("top").alias("subroot"), root.alias("root"), "proof",
                         folded.alias("folded_root"), F.coalesce(folded == root, F.lit(False)).alias("verified"))
