"""Find credentials in texts, and link the parts of multipart ones.

Three kinds are certain enough to stand alone: assignments to a name such as
``password``, access key identifiers, and long hexadecimal runs. Other candidates
are weak: a client identifier, a random-looking string or an endpoint address is
mostly harmless. They are reported when their counterparts stand close by: the
candidates of a document are joined on overlapping stretches of text (scopes), a
weak identifier needs a secret in its scope, a weak secret an identifier, and an
endpoint both.

Everything is a DataFrame expression. Only positions are shuffled, never texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, saved, text_key

#: Kind -> (pattern, group whose length counts, least length, what any match contains).
#: The order breaks ties between spans with one start.
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8, r"[:=]"),
    "access": (r"AKIA[A-Z0-9]+", 0, 16, "AKIA"),
    "hex": (r"[0-9a-f]{32,}", 0, 32, r"[0-9a-f]{32}"),
}
WEAK = {
    "client": (r"""(?i:client|account|user|tenant)[_-]?(?i:id|name)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 1, 4, r"[:=]"),
    "random": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}", 0, 20, r"[A-Za-z0-9+/_-]{20}"),
    "endpoint": (r"(?i:https?|wss?|jdbc:[a-z]+)://[A-Za-z0-9._:/-]+", 0, 12, "://"),
}
KINDS = {**STRONG, **WEAK}
PARTS = {"access": "id", "client": "id", "assign": "secret", "hex": "secret", "random": "secret", "endpoint": "endpoint"}


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, kind, start and end (code points, end exclusive) of every match, weak ones too.

    A match's start is the length of all text before it: the pieces between the
    matches and the matches themselves, summed in order.
    """
    text = F.coalesce("text", F.lit(""))
    found = []
    for order, (kind, (pattern, group, least, hint)) in enumerate(KINDS.items()):
        lengths = lambda g: F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(g)), F.length)
        found.append(F.when(text.rlike(hint), F.struct(
            F.lit(order).alias("kind"), F.lit(least).alias("least"),
            F.transform(F.split(text, pattern), F.length).alias("gap"),
            lengths(0).alias("length"), lengths(group).alias("value"))))
    # Repeated rows are measured one by one, and their equal spans merged at the end.
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                       F.explode(F.filter(F.array(*found), lambda x: F.size(x["length"]) > 0)).alias("x"))
    rows = rows.select("doc_id", "row", "x.kind", "x.least", F.posexplode(
        F.arrays_zip("x.gap", "x.length", "x.value")).alias("at", "m"))
    before = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("m.gap") + F.coalesce("m.length", F.lit(0))).over(before)
    return (rows.withColumn("end", end.cast("long")).where(F.col("m.value") >= F.col("least"))
            .select("doc_id", "kind", (F.col("end") - F.col("m.length")).alias("start"), "end")
            .distinct())


def linked_spans(found: DataFrame, scope: int) -> DataFrame:
    """The weak candidates whose counterparts lie within ``scope`` code points: from the end of one to the start of the other."""
    names = F.array(*(F.lit(k) for k in KINDS))
    part = reduce(lambda c, k: c.when(F.get(names, "kind") == k, PARTS[k]), PARTS, F.when(F.lit(False), ""))
    found = found.withColumn("part", part)
    # A candidate has all the cells that it covers, and a weak one those beside them too.
    cells = lambda beside: F.explode(F.sequence(F.floor(F.col("start") / scope) - beside, F.floor(F.col("end") / scope) + beside))
    weak = found.where(F.col("kind") >= len(STRONG)).withColumn("cell", cells(1))
    # One row for each part and place.
    other = found.where("part != 'endpoint'").select(
        F.col("doc_id").alias("other_id"), cells(0).alias("cell"), F.col("part").alias("other"),
        F.col("start").alias("other_start"), F.col("end").alias("other_end")).distinct()
    near = weak.join(other, (
        weak["doc_id"].eqNullSafe(other["other_id"]) & (weak["cell"] == other["cell"]) & (F.col("part") != F.col("other"))
        & (F.greatest("start", "other_start") - F.least("end", "other_end") <= scope)))
    return (near.groupBy("doc_id", "kind", "start", "end", "part")
            .agg(F.max(F.col("other") == "id").alias("id"), F.max(F.col("other") == "secret").alias("secret"))
            .where("CASE part WHEN 'id' THEN secret WHEN 'secret' THEN id ELSE id AND secret END")
            .select("doc_id", "kind", "start", "end"))


def secret_spans(docs: DataFrame, scope: int = 400) -> DataFrame:
    """All reported spans: doc_id, kind (its place in ``KINDS``), start, end.

    Here doc_id is the row's ``text_key``, so that texts that share an id, or have none,
    keep their own spans. NULL and empty texts hold no span. A text may hold any number
    of spans.
    """
    found = saved(candidates(docs.select(text_key().alias("doc_id"), "text")), "secret-candidates")
    return found.where(F.col("kind") < len(STRONG)).unionByName(linked_spans(found, scope))


def _joined(spans):
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, scope: int = 400) -> DataFrame:
    """One row per input row: counts of the three strong kinds, a digest of their spans, all spans.

    Spans read ``kind:start:end``, are sorted by start and then kind, and joined by commas.
    """
    by_doc = secret_spans(docs, scope).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("all"))
    ids = docs.select("doc_id", text_key().alias("_key"))
    df = ids.join(by_doc.withColumnRenamed("doc_id", "_key"), "_key", "left")
    df = df.withColumn("all", F.coalesce("all", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")))
    strong = F.filter("all", lambda s: s["kind"] < len(STRONG))
    count = lambda k: F.size(F.filter("all", lambda s: s["kind"] == k)).cast("long")
    return df.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(STRONG)),
                     F.sha2(_joined(strong), 256).alias("base_sha256"), _joined(F.col("all")).alias("spans"))


def redact_secrets(docs: DataFrame, scope: int = 400, mask: str = "[secret]") -> DataFrame:
    """The documents with every reported span, or run of overlapping spans, replaced by ``mask``."""
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = secret_spans(docs, scope).withColumn("cut", F.coalesce(F.max("end").over(before), F.lit(0)))
    cuts = spans.where("end > cut").groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.collect_list(F.struct("start", "cut", "end"))).alias("_cuts"))
    df = docs.join(cuts, text_key() == cuts["_id"], "left")
    text, cut = F.col("text"), cuts["_cuts"]
    part = lambda a, b: F.substr(text, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    kept = F.transform(cut, lambda c: F.concat(part(c["cut"], c["start"]), F.when(c["start"] >= c["cut"], mask).otherwise("")))
    rest = part(F.array_max(F.transform(cut, lambda c: c["end"])), F.length(text).cast("long"))
    redacted = F.when(cut.isNull(), text).otherwise(F.concat(F.array_join(kept, ""), rest))
    return df.select(*(redacted.alias(c) if c == "text" else docs[c] for c in docs.columns))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Scan every document of the corpus for credentials."""
    return scan_secrets(read_table(spark, root, "documents"))
