"""Connected components of a graph given as an edge DataFrame, by distributed label propagation.

Every vertex starts with its own id as label. Each round, a vertex takes the smallest label
among itself and its neighbours, then jumps to the label of its label (pointer jumping), so
long chains settle in a few rounds rather than one round per link. Every round is a few joins
and grouped minimums; its labels are written to a fresh folder under the shared work folder
and read back, so the lineage stays short however many rounds run.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.session import fresh_path


def _persist(df: DataFrame, base: str, name: str) -> DataFrame:
    path = f"{base}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``edges`` has columns ``scope`` (vertices of different scopes never connect), ``src`` and
    ``dst`` (vertex ids of one type). Returns ``scope``, ``vertex``, ``component``. Labels only ever
    decrease, so the rounds end by themselves.
    """
    base = fresh_path(edges.sparkSession, "components")
    both = _persist(edges.select(*scope, F.col("src").alias("a"), F.col("dst").alias("b"))
                    .unionByName(edges.select(*scope, F.col("dst").alias("a"), F.col("src").alias("b")))
                    .distinct(), base, "edges")
    labels = _persist(both.select(*scope, F.col("a").alias("vertex")).distinct()
                      .withColumn("component", F.col("vertex")), base, "labels-0")
    for n in count(1):
        offered = (both.join(labels.withColumnRenamed("vertex", "b"), [*scope, "b"])
                   .select(*scope, F.col("a").alias("vertex"), F.col("component").alias("offer")))
        hooked = (labels.join(offered, [*scope, "vertex"], "left")
                  .groupBy(*scope, "vertex")
                  .agg(F.least(F.min("component"), F.min("offer")).alias("component"),
                       F.min("component").alias("_old")))
        # Pointer jumping: take the label of the vertex named by the new label.
        parent = hooked.select(*scope, F.col("vertex").alias("component"), F.col("component").alias("_up"))
        jumped = (hooked.join(parent, [*scope, "component"], "left")
                  .select(*scope, "vertex", F.least("component", "_up").alias("component"), "_old"))
        updated = _persist(jumped, base, f"labels-{n}")
        changed = updated.where(F.col("component") != F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if changed == 0:
            return labels
