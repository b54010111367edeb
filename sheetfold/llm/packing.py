"""Packing of documents into training sequences of several permitted lengths.

Documents are dealt at random to groups of bounded size, and each group is packed by best fit,
longest first. A new sequence gets the length that costs least for what can still fill it. At the
end every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.token_files import count_ids, tokenizer_file
from sheetfold.session import stage_table

#: Permitted sequence lengths with the cost of a training step on each; long ones cost more a token.
SEQUENCE_COSTS = {1024: 1.0, 2048: 2.0, 4096: 4.1, 8192: 8.6}
#: Pieces of documents in a group, about.
GROUP_PIECES = 50_000


def pack(lengths: list[int], costs: dict[int, float]) -> list[tuple[int, list[int]]]:
    """Sequences as (permitted length, positions in ``lengths``); no length may exceed the largest."""
    open_bins: dict[int, list[int]] = {}  # by free room
    rooms = 0  # bit r: some sequence has room r
    bins: list[list[int]] = []
    sizes = sorted(costs)
    left = sum(lengths)
    for position in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        need = lengths[position]
        if fitting := rooms >> need:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            # What remains to be packed may not fill a large sequence.
            room = min((s for s in sizes if s >= need), key=lambda s: (costs[s] / max(1, min(s, left)), -s))
            chosen = len(bins)
            bins.append([])
        bins[chosen].append(position)
        left -= need
        open_bins.setdefault(room - need, []).append(chosen)
        rooms |= 1 << room - need
    used = [sum(lengths[k] for k in held) for held in bins]
    return [(next(s for s in sizes if s >= n), held) for n, held in zip(used, bins, strict=True)]


def pack_documents(lengths: DataFrame, costs: dict[int, float] | None = None, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack documents, given as (doc_id, n_tokens), into sequences.

    Each document takes one token more, its end mark, so empty ones stay too; a null count is 0. A
    document longer than the longest sequence is cut into pieces. Repeated rows are packed each for
    itself. Returns one row a sequence: sequence_id, capacity, n_used, doc_ids and pieces (doc_id,
    start, length) in order. An empty table gives no sequences.
    """
    costs = costs or SEQUENCE_COSTS
    longest = max(costs)
    whole = lengths.select(F.col("doc_id").cast("long").alias("doc_id"), (F.coalesce("n_tokens", F.lit(0)) + 1).cast("long").alias("n"))
    pieces = whole.select("doc_id", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(longest))).alias("start"))
    total = lengths.count()
    groups = max(1, -(-total // group_pieces))
    dealt = pieces.select(F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("part"), "doc_id", "start",
                          F.least(F.col("n") - F.col("start"), F.lit(longest)).alias("length"))

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = table.sort_by([("doc_id", "ascending"), ("start", "ascending")]).select(["doc_id", "start", "length"]).to_pylist()
        found = pack([r["length"] for r in rows], costs)
        held = [[rows[k] for k in positions] for _, positions in found]
        part = key[0].as_py()
        return pa.table({"sequence_id": pa.array([(part << 32) + k for k in range(len(found))], pa.int64()),
                         "capacity": pa.array([size for size, _ in found], pa.int32()),
                         "n_used": pa.array([sum(r["length"] for r in h) for h in held], pa.int64()),
                         "doc_ids": pa.array([[r["doc_id"] for r in h] for h in held], pa.list_(pa.int64())),
                         "pieces": pa.array(held, pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])))})

    return dealt.groupBy("part").applyInArrow(
        pack_group, "sequence_id long, capacity int, n_used long, doc_ids array<long>, "
                    "pieces array<struct<doc_id: long, start: long, length: long>>")


def pack_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack whole documents (doc_id, text) by their token counts."""
    return pack_documents(stage_table(count_ids(docs, tokenizer or tokenizer_file()), "token-counts"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` packed into training sequences."""
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
