"""Allow or block verdicts for URLs: explicit rules first, else a model of host and path.

The model is a logistic regression on hashed character n-grams. Everything runs as DataFrame
expressions and Spark ML on the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdicts by host and path prefix. A rule covers the host and its subdomains.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Labelled URLs that the model is fitted on, at most.
TRAINING_URLS = 20_000
FEATURES = 1 << 14

_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers the host and starts the path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        covers = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def character_ngrams(text: Column, widths: tuple[int, ...] = (3, 5)) -> Column:
    """All character n-grams of the text; a text shorter than a width gives itself."""
    def grams(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))

    return reduce(F.concat, [grams(n) for n in widths])


def train_url_model(labelled: DataFrame, max_rows: int = TRAINING_URLS) -> PipelineModel | None:
    """Fit the model on rows (host, path, verdict); None if there are none.

    Of more than ``max_rows`` different rows, those with the smallest hashes are taken.
    """
    rows = (labelled.select("host", "path", "verdict").distinct()
            .orderBy(F.xxhash64("host", "path", "verdict"), "host", "path").limit(max_rows)
            .select(character_ngrams(F.concat("host", "path")).alias("_url_grams"),
                    (F.col("verdict") == "block").cast("double").alias("_url_label")))
    if rows.isEmpty():
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="_url_grams", outputCol="_url_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_url_features", labelCol="_url_label", predictionCol="_url_block", rawPredictionCol="_url_raw",
                           probabilityCol="_url_probability", regParam=0.001, maxIter=40)]).fit(rows)


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    URLs that a rule covers take its verdict and are the labelled table for the model, which
    judges the rest. A null URL, or one without ``://``, has an empty host and path, and the model
    judges that. If no URL is labelled, the rest is allowed. Other columns are ignored.
    """
    rules = RULES if rules is None else rules
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = reduce(lambda rest, rule: F.when(F.col("rule") == rule, F.lit(rules[rule])).otherwise(rest), rules,
                     F.lit(None).cast("string"))
    named = ruled.withColumn("verdict", by_rule)
    model = train_url_model(named.where("rule is not null"))
    if model is None:
        return named.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    scored = model.transform(named.withColumn("_url_grams", character_ngrams(F.concat("host", "path"))))
    by_model = F.when(F.col("_url_block") == 1, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
