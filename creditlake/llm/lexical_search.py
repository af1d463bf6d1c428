"""Rank documents for search items by the terms that they share.

Only terms of the items matter, so each document is reduced to a bag: the items' terms in
it with their frequencies, and a length factor. Documents with equal bags get equal scores.
Each class of equal bags is therefore scored once, for all items together, and only its
smallest ids are kept, as no more can be among the best. Copies, and the many short
documents that look alike after the reduction, thus cost nothing beyond their bags.

Items are searched in blocks of bounded text size, each in one pass over the documents, so
that the vocabulary held by the driver and by each task doesn't grow with their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import UPPER, read_table, saved

# Terms are runs of letters, digits and all characters beyond ASCII. In UTF-8 those have no byte below 128.
_OTHERS = bytes(c for c in range(128) if not chr(c).isalnum())
_BYTES = bytes.maketrans(_OTHERS + UPPER.encode(), b" " * len(_OTHERS) + UPPER.lower().encode())


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_BYTES).split()


def term_bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms of a document), and its terms in the vocabulary (``ids``, ascending) with their frequencies."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, lengths, ids, counts = batch.slice(at, 1000), [], [], []
                for text in part["text"]:
                    found = terms(text.as_py())
                    known = np.array([i for i in map(vocabulary.get, found) if i is not None], np.int32)
                    some = np.unique(known, return_counts=True)
                    lengths.append(len(found))
                    ids.append(some[0])
                    counts.append(some[1].astype(np.int32))
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n": pa.array(lengths, pa.int64()),
                    "ids": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))),
                    "counts": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts)))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(build, f"doc_id {kind}, n long, ids array<int>, counts array<int>")


def bag_classes(bags: DataFrame, documents: int, total: int, k: int) -> DataFrame:
    """ids, counts, m, and the ``k`` smallest doc_ids of each class of equal bags.

    Rows are dealt by a hash of the bag, and the bags themselves are compared. Each task
    keeps k ids of a class before the shuffle, so a class of any size is no burden.
    """
    factor = F.expr(f"10 + (90 * n * {documents}L) div {max(total, 1)}L")
    bags = bags.where("doc_id IS NOT NULL AND size(ids) > 0").select("ids", "counts", factor.alias("m"), "doc_id")
    place = F.row_number().over(Window.partitionBy("ids", "counts", "m").orderBy("doc_id"))
    least = bags.withColumn("place", place).where(F.col("place") <= k)
    return least.groupBy("ids", "counts", "m").agg(F.sort_array(F.collect_list("doc_id")).alias("members"))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores above 0, ties by id."""
    place = np.flatnonzero(scores > 0)
    if len(place) > k:
        place = place[scores[place] >= np.partition(scores[place], -k)[-k]]
    return place[np.lexsort((ids[place], -scores[place]))][:k]


def class_scores(classes: DataFrame, postings: list[np.ndarray], weights: np.ndarray, k: int, kind: str) -> DataFrame:
    """item (its place among the items), doc_id and score: the best of each task."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, best = max(1, min(500, 4_000_000 // max(1, len(weights)))), {}
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                ids, tf = (part[c].flatten().to_numpy().astype(np.int64) for c in ("ids", "counts"))
                row = np.repeat(np.arange(len(part)), part["ids"].value_lengths().to_numpy())
                gains = np.zeros((len(part), len(weights)), np.int64)
                gains[row, ids] = weights[ids] * ((1_000_000_000 * tf) // (1000 * tf + 8 * part["m"].to_numpy()[row]))
                members, owner = part["members"].flatten().to_numpy(False), np.repeat(np.arange(len(part)), part["members"].value_lengths().to_numpy())
                for item, wanted in enumerate(postings):
                    scores, docs = gains[:, wanted].sum(axis=1)[owner], members
                    if item in best:
                        scores, docs = np.concatenate([best[item][0], scores]), np.concatenate([best[item][1], docs])
                    place = _best(scores, docs, k)
                    best[item] = scores[place], docs[place]
        for item, (scores, docs) in best.items():
            yield pa.RecordBatch.from_pydict({"item": pa.array(np.full(len(docs), item), pa.int32()), "doc_id": pa.array(docs.tolist(), doc_type), "score": pa.array(scores)})

    from pyspark.sql.pandas.types import to_arrow_type
    doc_type = to_arrow_type(classes.schema["members"].dataType.elementType)
    return classes.mapInArrow(score, f"item int, doc_id {kind}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_characters: int = 2_000_000) -> DataFrame:
    """The k best documents for each item: item_id, rank, doc_id and score.

    Scores are whole numbers above 0; equal ones are ordered by doc_id. NULL texts have no
    terms, and items without terms, or whose terms no document has, get no rows. Documents
    without doc_id count in the statistics but aren't returned, and repeated rows are
    documents of their own. Items equal in id and text count once.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    items = saved(items.select("item_id", "text").where("text IS NOT NULL").distinct(), "search-items")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_characters
    out = None
    for block in range(blocks):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = [sorted(set(terms(r.text))) for r in asked]
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*found)))}
        bags = saved(term_bags(docs, vocabulary), "term-bags")
        documents, total = bags.agg(F.count_if(F.expr("n > 0")), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = np.zeros(len(vocabulary), np.int64)
        for r in bags.select(F.explode("ids").alias("id")).groupBy("id").count().collect():
            held[r["id"]] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
        postings = [np.array([vocabulary[t] for t in ts], np.int64) for ts in found]
        best = class_scores(bag_classes(bags, documents, total, k), postings, weights, k, kind)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(asked)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= k).join(names, "item").select("item_id", "rank", "doc_id", "score")
        out = best if out is None else out.unionByName(best)
    return out


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents nearest to each benchmark item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
