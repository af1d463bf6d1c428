"""Judge page addresses: by a list of rules, and by learned trees where no rule fits.

A rule names a host, with all its subdomains, and the start of a path. The
addresses that rules cover are the labelled examples from which gradient-boosted
trees learn what a blocked address looks like: its length, depth, digits,
randomness, parameters, and how often addresses with its host endings are blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ascii_lower, read_table, saved

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
FEATURES = ("url_length", "host_length", "path_length", "depth", "labels", "digit_ratio", "dashes", "entropy",
            "parameters", "secure", "ending1", "ending2", "folder")


def split_address(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for NULL or without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return ascii_lower(part(1)), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host and path, else NULL."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        out = F.when(fits, rule).otherwise(out)
    return out


def _entropy(text: Column) -> Column:
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    return F.aggregate(F.array_distinct(F.array_remove(F.split(text, ""), "")), F.lit(0.0), lambda a, c: a - share(c) * F.log2(share(c)))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add the features that the address alone gives, and the keys of the suffix statistics."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return pages.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"), "depth": count(path, "/[^/]"), "labels": count(host, "[^.]+"),
        "digit_ratio": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)), "dashes": count(url, "[-_%]"),
        "entropy": _entropy(url), "parameters": count(url, "[?&][^?&#]+"), "secure": F.startswith(url, F.lit("https:")).cast("double"),
        "ending1_key": F.substring_index(host, ".", -1), "ending2_key": F.substring_index(host, ".", -2),
        "folder_key": F.regexp_extract(path, "^/([^/]*)/", 1),
    })


def with_suffix_statistics(pages: DataFrame, smoothing: float) -> DataFrame:
    """Add, for each key, the smoothed share of blocked addresses among the labelled ones.

    A labelled address doesn't count towards its own share.
    """
    blocked = F.col("blocked").cast("double")
    prior = pages.agg(F.coalesce(F.avg(blocked), F.lit(0.0)).alias("prior"))
    pages = pages.join(F.broadcast(prior))
    for key in ("ending1", "ending2", "folder"):
        seen = pages.groupBy(f"{key}_key").agg(F.count("blocked").alias("n"), F.coalesce(F.sum(blocked), F.lit(0.0)).alias("sum"))
        own, known = F.coalesce(blocked, F.lit(0.0)), F.col("blocked").isNotNull().cast("int")
        pages = pages.join(seen, f"{key}_key").withColumn(
            key, (F.col("sum") - own + smoothing * F.col("prior")) / (F.col("n") - known + smoothing)).drop("n", "sum", f"{key}_key")
    return pages.drop("prior")


def judge_addresses(pages: DataFrame, rules: dict[str, str] | None = None, max_examples: int = 500_000,
                    trees: int = 20, depth: int = 4, smoothing: float = 10.0, threshold: float = 0.5) -> DataFrame:
    """page_id, host, path, the fitting rule or NULL, the verdict, and the model's block probability.

    The trees learn from at most about ``max_examples`` of the labelled addresses, chosen
    by a hash of the address. Where the labelled addresses are all of one kind, or there
    are none, the rest are allowed. Rows are judged one by one; a NULL address has an
    empty host and path. An empty table gives no rows.
    """
    rules = RULES if rules is None else rules
    host, path = split_address(F.col("url"))
    df = pages.select("page_id", F.col("url").cast("string").alias("url")).withColumns({"host": host, "path": path})
    df = df.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdicts = reduce(lambda c, r: F.when(F.col("rule") == r, rules[r]).otherwise(c), rules, F.lit(None).cast("string"))
    df = df.withColumn("blocked", (verdicts == "block").cast("int"))
    df = saved(with_suffix_statistics(lexical_features(df), smoothing), "addresses")
    n, n_blocked = df.agg(F.count("blocked"), F.sum("blocked")).first()
    probability = F.lit(0.0)
    if n_blocked and n_blocked < n:
        share = int(min(1.0, max_examples / n) * 1_000_000)
        df = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)
        examples = df.where(F.col("blocked").isNotNull() & (F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share))
        model = GBTClassifier(labelCol="blocked", featuresCol="features", maxIter=trees, maxDepth=depth, seed=1)
        df = model.fit(examples.select("blocked", "features")).transform(df)
        probability = F.get(vector_to_array("probability"), F.lit(1))
    learned = F.when(probability >= threshold, "block").otherwise("allow")
    verdict = F.when(F.col("blocked") == 1, "block").when(F.col("blocked") == 0, "allow").otherwise(learned)
    return df.select("page_id", "host", "path", "rule", verdict.alias("verdict"), probability.alias("block_probability"))


def page_address_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every page."""
    return judge_addresses(read_table(spark, root, "pages"))
