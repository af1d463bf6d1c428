"""Judge documents by their own text and by the company they keep.

A logistic regression on text measures gives each document's own evidence. The
quality of its host, and of the path within the host, adds to that: both are
posterior means in a hierarchy corpus > host > path. How strongly a level is
shrunk towards the one above is estimated from how much its members differ, so a
site with few documents hardly moves from the prior, and a large one speaks for
itself. All site statistics are grouped sums, combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACE, UPPER, read_table, saved

FEATURES = ("log_words", "word_length", "distinct_share", "dup_line_share", "symbol_rate", "shout_rate", "upper_share", "digit_share")
SITE = ("_host", "_path")


def text_features(docs: DataFrame) -> DataFrame:
    """doc_id, host, path and the text measures that the classifier uses."""
    text = F.coalesce("text", F.lit(""))
    count = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    df = docs.select("doc_id", *SITE, F.array_remove(F.split(text, f"[{SPACE}]+"), "").alias("words"),
                     F.split(text, "\n").alias("lines"), F.length(text).alias("chars"),
                     count("#*$%&|<>").alias("symbols"), count("!?").alias("shouts"),
                     count(UPPER).alias("upper"), count("0123456789").alias("digits"), count(" \t\n\x0b\f\r").alias("spaces"))
    words, chars = F.greatest(F.size("words"), F.lit(1)), F.greatest("chars", F.lit(1))
    return df.select(
        "doc_id", *SITE, F.log1p(F.size("words")).alias("log_words"), ((F.col("chars") - F.col("spaces")) / words).alias("word_length"),
        (F.size(F.array_distinct("words")) / words).alias("distinct_share"),
        (1 - F.size(F.array_distinct("lines")) / F.size("lines")).alias("dup_line_share"),
        (F.col("symbols") / words).alias("symbol_rate"), (F.col("shouts") / words).alias("shout_rate"),
        (F.col("upper") / chars).alias("upper_share"), (F.col("digits") / chars).alias("digit_share"))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _shrunk(level: DataFrame, prior: str, name: str) -> DataFrame:
    """Add ``name``: each group's mean evidence, shrunk towards the column ``prior``.

    The strength, in documents, is the binomial variance over the variance between
    groups that sampling does not explain.
    """
    m = F.col(prior)
    gap = F.pow(F.col("good") / F.col("n") - m, 2)
    noise = F.greatest(m * (1 - m), F.lit(1e-4))
    between = F.sum(F.col("n") * (gap - noise / F.col("n"))) / F.sum("n")
    strength = level.agg(F.coalesce(F.least(F.greatest(F.avg(noise) / F.greatest(between, F.lit(1e-6)), F.lit(10.0)), F.lit(1e5)), F.lit(1e5)).alias("strength"))
    return level.join(F.broadcast(strength)).withColumn(
        name, (F.col("good") + F.col("strength") * m) / (F.col("n") + F.col("strength"))).drop("strength")


def site_posteriors(scored: DataFrame) -> DataFrame:
    """The posterior quality of every host and path, from the evidence of all their documents."""
    paths = saved(scored.groupBy(*SITE).agg(F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("good")), "site-evidence")
    whole = paths.agg((F.sum("good") / F.sum("n")).alias("corpus"))
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).join(F.broadcast(whole))
    hosts = _shrunk(hosts, "corpus", "host_quality").select("_host", "corpus", "host_quality")
    return _shrunk(paths.join(hosts, "_host"), "host_quality", "path_quality").select(*SITE, "corpus", "host_quality", "path_quality")


def classify_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                     max_examples: int = 200_000, threshold: float = 0.5) -> DataFrame:
    """One row per document: its own evidence, its site's posteriors, ``quality`` and ``kept``.

    ``labels`` holds doc_id and quality (1 good, 0 bad); the regression learns from at
    most about ``max_examples`` of them, chosen by a hash of the id. ``host`` and ``path``
    name the columns that place a document; NULL counts as an empty name. NULL texts
    count as empty. Without labels of both kinds every document is kept. An id that has
    several labels counts once, as good only if all are good.
    """
    placed = docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host"),
                         F.coalesce(F.col(path).cast("string"), F.lit("")).alias("_path"))
    df = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        saved(text_features(placed), "text-features"))
    truth = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    n, kinds = truth.agg(F.count(F.lit(1)), F.count_distinct("label")).first()
    examples = truth.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(1.0, max_examples / max(n, 1)) * 1_000_000))
    examples = df.select("doc_id", "features").join(examples, "doc_id").select("features", "label")
    evidence = F.lit(1.0)
    if kinds == 2 and examples.agg(F.count_distinct("label")).first()[0] == 2:
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(examples)
        df, evidence = model.transform(df), F.get(vector_to_array("probability"), F.lit(1))
    scored = df.select("doc_id", *SITE, evidence.alias("evidence"))
    quality = F.lit(1.0) / (1 + F.exp(-(_logit(F.col("evidence")) + _logit(F.col("path_quality")) - _logit(F.col("corpus")))))
    return scored.join(site_posteriors(scored), list(SITE)).withColumn("quality", quality).select(
        "doc_id", "evidence", "host_quality", "path_quality", "quality", (F.col("quality") >= threshold).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document, learning from the labelled ones."""
    return classify_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
