"""Join documents whose sets of word n-grams are alike, and group them.

The n-grams are hashed, and the order of the hashes is cut into fragments, so that a
long document is a few short arrays and overlaps are counted fragment by fragment and
summed. With a least Jaccard similarity t, a document of n n-grams can link with another
only if at most (1 - t) n of its n-grams are its own. That rules out most documents after
the first fragment alone, without comparing any two.

For the rest, n-grams are ordered from rare to frequent. Two linked documents then meet
at a rare n-gram, early in both orders. Groups of copies would still give all their pairs,
so each document is first compared with one hub, the most typical document that it meets.
Documents that the hubs already connect need no further comparison. All others are compared
if sizes, positions and distances to the hub allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, saved
from .components import connected_components

FRAGMENTS = 4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Word (bytes) -> 64-bit hash, remembered for the words of a task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 2_000_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def ngram_hashes(text: str | None, words: int, known: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of a text's word n-grams; a shorter text is one n-gram.

    A-Z are lower-cased. Words are separated by ASCII white space.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if len(tokens) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(tokens))] if tokens else [], np.uint64).view(np.int64)
    hashes = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    out = np.zeros(len(tokens) - words + 1, np.uint64)
    for k in range(words):
        out = (out ^ (out >> np.uint64(32))) * _FACTOR + hashes[k:k + len(out)]
    out = (out ^ (out >> np.uint64(29))) * _FACTOR
    return np.unique((out ^ (out >> np.uint64(32))).view(np.int64))


def ngram_sets(docs: DataFrame, words: int, fragments: int) -> DataFrame:
    """doc_id, n (set size), set_id (a hash of the set, NULL if empty), and its first ``fragments`` fragments."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ends = WordHashes(), [(k << 62) - (1 << 63) for k in range(1, FRAGMENTS)]
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = [ngram_hashes(t.as_py(), words, known) for t in part["text"]]
                cuts = [np.split(s, np.searchsorted(s, ends))[:fragments] for s in sets]
                flat = [f for c in cuts for f in c]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, flat)], dtype=np.int32), pa.array(np.concatenate(flat)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n": pa.array(map(len, sets), pa.int64()),
                    "set_id": pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], pa.int64()),
                    "grams": pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * fragments, lists)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(build, f"doc_id {kind}, n long, set_id long, grams array<array<long>>")


def _own_limit(n: Column, percent: int) -> Column:
    """How many of its n n-grams a linked set may have for itself."""
    return F.floor((100 - percent) * n / 100)


def _gap_fits(gap: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of n and m n-grams that differ in ``gap`` n-grams at least can link."""
    return (100 + percent) * gap <= (100 - percent) * (n + m)


def possible_sets(sets: DataFrame, percent: int) -> DataFrame:
    """One document (doc_id) for each set that the first fragment doesn't rule out."""
    one = sets.where("set_id IS NOT NULL").groupBy("set_id", "n").agg(F.min("doc_id").alias("doc_id"))
    grams = sets.select("set_id", F.explode(F.get("grams", F.lit(0))).alias("gram"))
    own = (grams.groupBy("gram").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
           .where("set_id = last").groupBy("set_id").agg(F.count(F.lit(1)).alias("own")))
    return one.join(own, "set_id", "left").where(F.coalesce("own", F.lit(0)) <= _own_limit(F.col("n"), percent)).select("doc_id")


def rare_first(grams: DataFrame, percent: int) -> DataFrame:
    """set_id, n, own, gram, at: the n-grams at which a set may first meet a linked one.

    ``at`` is the n-gram's place among the set's, from rare to frequent.
    """
    rows = grams.select("set_id", "n", F.explode("grams").alias("gram"))
    shared = rows.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ranked = rows.join(shared, "gram").groupBy("set_id", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("shared"))
    own = F.col("n") - F.size("shared")
    free = _own_limit(F.col("n"), percent) - own
    first = ranked.withColumn("own", own).where(free >= 0).select(
        "set_id", "n", "own", F.posexplode(F.slice("shared", F.lit(1), (free + 1).cast("int"))).alias("k", "g"))
    return first.select("set_id", "n", "own", F.col("g.gram").alias("gram"), (F.col("k") + F.col("own")).alias("at"))


def overlaps(pairs: DataFrame, grams: DataFrame) -> DataFrame:
    """Add n_a, n_b and ``common`` to the pairs (a, b): overlaps counted by fragment, then summed."""
    side = lambda s: grams.select(F.col("set_id").alias(s), "fragment", F.col("n").alias(f"n_{s}"), F.col("grams").alias(f"grams_{s}"))
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), ["b", "fragment"])
    return both.groupBy("a", "b", "n_a", "n_b").agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("common"))


def _linked(percent: int) -> Column:
    return 100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))


def hub_pairs(first: DataFrame) -> DataFrame:
    """(a, b): each set with the most typical set, the one with the smallest own share, that it meets."""
    typical = F.struct((F.col("own") / F.col("n")).alias("share"), F.col("set_id").alias("hub"))
    hubs = first.groupBy("gram").agg(F.min(typical).alias("hub"))
    best = first.join(hubs, "gram").groupBy(F.col("set_id").alias("a")).agg(F.min("hub")["hub"].alias("b"))
    return best.where("a != b")


def open_pairs(first: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """(a, b): pairs that may link and that the hubs have not connected.

    ``known`` holds label, hub and gap (distance to the hub) of the sets.
    """
    first = first.join(known, "set_id", "left").withColumns({
        "label": F.coalesce("label", "set_id"), "hub": F.coalesce("hub", "set_id"), "gap": F.coalesce("gap", F.lit(0))})
    first = saved(first, "meeting-points")
    # At each n-gram, sets outside the main group are compared with all sets of other groups.
    main = first.groupBy("gram").agg(F.min(F.struct(F.col("own") / F.col("n"), "set_id", "label"))["label"].alias("main"),
                                     F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("gram", "main")
    right = first.join(main, "gram")
    left = right.where("label != main").drop("main")
    named = lambda df, s: df.select("gram", *(F.col(c).alias(f"{c}_{s}") for c in df.columns if c != "gram"))
    a, b = named(left, "a"), named(right, "b")
    n_a, n_b = F.col("n_a"), F.col("n_b")
    return a.join(b, (
        (a["gram"] == b["gram"]) & (F.col("label_a") != F.col("label_b"))
        & ((F.col("label_b") == F.col("main_b")) | (F.col("set_id_a") < F.col("set_id_b")))
        & (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
        & _gap_fits(F.col("at_a") + F.col("at_b") + F.abs((n_a - F.col("at_a")) - (n_b - F.col("at_b"))), n_a, n_b, percent)
        & ((F.col("hub_a") != F.col("hub_b")) | _gap_fits(F.abs(F.col("gap_a") - F.col("gap_b")), n_a, n_b, percent))
    )).select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct()


def group_similar(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Two documents link when their sets of word n-grams have a Jaccard similarity of
    ``percent`` / 100 or more; component_id is the smallest doc_id that links reach. A text
    shorter than ``words`` words is a single n-gram. NULL, empty and blank texts have no
    n-gram and link with nothing. Repeated rows are copies and share a component. Sets and
    n-grams are told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    sets = saved(ngram_sets(docs, words, 1), "ngram-sets")
    # Written first, so that its size is known and texts are shuffled only if it is large.
    one = saved(possible_sets(sets, percent).withColumnRenamed("doc_id", "_id"), "possible-sets")
    left = docs.join(one, docs["doc_id"].eqNullSafe(F.col("_id")), "left_semi")
    grams = ngram_sets(left, words, FRAGMENTS).where("set_id IS NOT NULL").dropDuplicates(["set_id"])
    grams = saved(grams.select("set_id", "n", F.posexplode("grams").alias("fragment", "grams")), "ngram-fragments")
    first = saved(rare_first(grams, percent), "rare-first")

    stars = saved(overlaps(hub_pairs(first), grams), "hub-overlaps")
    links = stars.where(_linked(percent)).select("a", "b")
    label = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("label"))
    gaps = stars.select(F.col("a").alias("set_id"), F.col("b").alias("hub"), (F.col("n_a") + F.col("n_b") - 2 * F.col("common")).alias("gap"))
    more = overlaps(saved(open_pairs(first, gaps.join(label, "set_id", "full"), percent), "open-pairs"), grams)
    links = saved(links.unionByName(more.where(_linked(percent)).select("a", "b")), "links")

    member = connected_components(links).withColumnRenamed("node", "set_id")
    members = sets.select("doc_id", "n", "set_id").join(member, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = members.where("set_id IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group the near copies of the whole corpus."""
    return group_similar(read_table(spark, root, "documents"))
