"""A text quality score made of short rules on text statistics.

Shallow trees propose the rules: every path from a root is a conjunction of thresholds. A lasso
logistic regression keeps the few that matter and weighs them. The result is one Spark column
expression, which can be read, stored and applied without a model server.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.text_statistics import text_counts
from sheetfold.session import ship_library, stage_table

#: Labelled documents that the ensemble is fitted on, at most.
TRAINING_DOCUMENTS = 30_000
#: Every statistic that a rule may use, by name.
STATISTICS = {
    "words": "n_words", "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)", "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)", "mark_share": "n_marks / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)", "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / n_lines", "words_per_line": "n_words / n_lines",
}

Condition = tuple[str, str, float]


def _holds(rule: tuple[Condition, ...]) -> Column:
    """Whether all conditions of a rule hold."""
    tests = [F.col(name) <= limit if sign == "<=" else F.col(name) > limit for name, sign, limit in rule]
    return reduce(lambda a, b: a & b, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of label 1."""

    intercept: float
    weights: dict[tuple[Condition, ...], float]

    def score(self) -> Column:
        total = reduce(lambda a, b: a + b, [F.when(_holds(r), F.lit(w)).otherwise(F.lit(0.0)) for r, w in self.weights.items()],
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """Every path, from the root to any node, in Spark's text description of trees."""
    rules, path = set(), {}
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        path = {d: c for d, c in path.items() if d < depth}
        if m := re.search(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path[depth] = (names[int(m[1])], m[2], float(m[3]))
            rules.add(tuple(path.values()))
    return rules


def fit_rule_ensemble(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.0005,
                      max_rows: int = TRAINING_DOCUMENTS) -> RuleEnsemble:
    """Fit on rows with ``doc_id``, ``label`` (0 or 1) and all ``STATISTICS``.

    Of more than ``max_rows`` rows, those with the smallest doc_id hashes are taken. With no rows,
    or labels of one kind only, the ensemble is a constant.
    """
    names = list(STATISTICS)
    rows = stage_table(labelled.select("label", *names, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows), "labelled-statistics")
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return RuleEnsemble(0.0 if share is None else 30.0 * (2 * share - 1), {})
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=7, featuresCol="_vector")
    found = forest.fit(VectorAssembler(inputCols=names, outputCol="_vector").transform(rows))
    rules = sorted(tree_rules(found.toDebugString, names))
    tested = rows.select("label", *[_holds(r).cast("double").alias(f"r{k}") for k, r in enumerate(rules)])
    vectors = VectorAssembler(inputCols=tested.columns[1:], outputCol="_vector").transform(tested).select("label", "_vector")
    lasso = LogisticRegression(labelCol="label", featuresCol="_vector", regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(vectors)
    return RuleEnsemble(lasso.intercept, {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w})


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) for the quality marked in ``labels`` (doc_id, quality).

    Documents whose crc32(doc_id) is divisible by 5 are held out of training. Only the text enters a
    score; null and empty texts are scored by their zero counts. Repeated rows are scored alike, null
    labels are ignored. Returns doc_id, held_out, score and predicted (1 from ``threshold`` on).
    """
    ship_library(docs.sparkSession)
    counts = stage_table(text_counts(docs, "doc_id"), "text-counts")
    stats = counts.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
                          *[F.expr(e).cast("double").alias(n) for n, e in STATISTICS.items()])
    marked = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    ensemble = fit_rule_ensemble(stats.where("not held_out").join(marked, "doc_id"))
    score = ensemble.score()
    return stats.select("doc_id", "held_out", score.alias("score"), (score >= threshold).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores for all ``documents``, learned from ``labels``."""
    return score_documents(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels")))
