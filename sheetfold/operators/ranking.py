"""Consecutive numbering of sorted values within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.session import stage_table


def consecutive_rank(df: DataFrame, groups: list[str], order: str, name: str = "level") -> DataFrame:
    """Number the rows of each group 1, 2, 3... in ascending ``order`` (ties are not expected).

    The rows are range-partitioned on (groups, order), so a large group spans several tasks.
    Each task numbers its rows locally; a small table of per-task counts, one row per task and
    group, then gives every task the offset to add. The numbered rows are staged, because the
    bounds of a range partitioning may come out differently when it is computed again.
    """
    ranged = (df.repartitionByRange(*groups, order)
              .withColumn("_part", F.spark_partition_id()))
    local = stage_table(ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *groups).orderBy(order))), "ranked")
    counts = local.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = local.join(offsets, ["_part", *groups])
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")) \
        .drop("_part", "_local", "_offset")
