"""Exact search for the vectors with the highest inner products, with an approximation file.

Vectors are stored twice: exactly, and as one byte's cell per component. Scanning the cells
gives bounds of every inner product. A first pass over the cells alone finds, for each query,
a score that its k best surely reach. A second one reads exact vectors in the order of their
bounds, best first, until no vector left can be among the k best.

Equal vectors are stored and asked once. Vectors are dealt into shards, and the queries
stream through each shard, so a task holds one shard whatever the number of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, saved

LARGEST = 2 ** 26  # of a component, so that inner products fit into 64 bits
LEVELS = 16  # cells per component


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, dim and the components times ``scale``, rounded down, as bytes; the usable vectors only."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, v in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist()):
                v = np.floor(np.array(v or [], np.float64) * scale)
                if i is not None and len(v) and (np.abs(v) < LARGEST).all():
                    rows.append((i, len(v), v.astype(np.int32).tobytes()))
            ids, dims, data = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({"vec_id": pa.array(ids, batch["vec_id"].type), "dim": pa.array(dims, pa.int32()), "vector": pa.array(data, pa.binary())})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(read, f"vec_id {kind}, dim int, vector binary")


def component_ranges(vectors: DataFrame) -> DataFrame:
    """dim, low and high: the smallest and largest value of each component, as bytes."""
    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for dim, v in zip(batch["dim"].to_pylist(), batch["vector"].to_pylist()):
                v = np.frombuffer(v, np.int32)
                low, high = found.get(dim, (v, v))
                found[dim] = np.minimum(low, v), np.maximum(high, v)
        for dim, (low, high) in found.items():
            yield pa.RecordBatch.from_pydict({"dim": pa.array(np.full(dim, dim), pa.int32()), "place": pa.array(np.arange(dim), pa.int32()),
                                              "low": pa.array(low), "high": pa.array(high)})

    parts = vectors.select("dim", "vector").mapInArrow(extremes, "dim int, place int, low int, high int")
    return parts.groupBy("dim", "place").agg(F.min("low").alias("low"), F.max("high").alias("high"))


class Shard:
    """The distinct vectors of a shard: cells, and the exact vectors unless only bounds are asked."""

    def __init__(self, rows: list[dict], low: np.ndarray, high: np.ndarray):
        self.keys = [r["vector"] for r in rows]
        self.place = {key: i for i, key in enumerate(self.keys)}
        self.members = [r["members"] for r in rows]
        exact = np.frombuffer(b"".join(self.keys), np.int32).reshape(len(rows), -1)
        self.step = (high.astype(np.int64) - low) // LEVELS + 1
        self.low, self.exact = low.astype(np.int64), exact
        self.cells = ((exact - self.low) // self.step).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least inner product (query, vector) that the cells allow, and how much more it may be for each query."""
        least = (queries * self.step) @ self.cells.T.astype(np.float64) + (queries @ self.low + np.minimum(queries, 0) @ (self.step - 1))[:, None]
        rounding = 1e-12 * (np.abs(queries) @ (np.abs(self.low) + LEVELS * self.step))
        return least - rounding[:, None], np.abs(queries) @ (self.step - 1) + 2 * rounding


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    return np.partition(values, -k, axis=1)[:, -k] if values.shape[1] >= k else np.full(len(values), -np.inf)


def sure_scores(shard: Shard, keys: list[bytes], queries: np.ndarray, _: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query a score that k vectors other than itself surely reach."""
    least, _ = shard.bounds(queries)
    for row, key in enumerate(keys):
        if key in shard.place:
            least[row, shard.place[key]] = -np.inf
    for key, score in zip(keys, _kth(least, k)):
        if np.isfinite(score):
            yield key, math.floor(score), None


def best_members(shard: Shard, keys: list[bytes], queries: np.ndarray, sure: np.ndarray, k: int) -> Iterator[tuple]:
    """The k + 1 best vec_ids for each query that reach its sure score. One of them may be the query's own."""
    least, more = shard.bounds(queries)
    most = least + more[:, None]
    for row, key in enumerate(keys):
        open_ = np.flatnonzero(most[row] >= sure[row])
        open_ = open_[np.argsort(-most[row][open_], kind="stable")]
        query, found, at, size, kth = queries[row].astype(np.int64), [], 0, 4 * k, -np.inf
        while at < len(open_) and most[row][open_[at]] >= kth:
            part = open_[at:at + size]
            scores = shard.exact[part].astype(np.int64) @ query
            good = scores >= max(sure[row], kth)
            found += [(-s, i) for s, p in zip(scores[good].tolist(), part[good].tolist()) for i in shard.members[p]]
            found = sorted(found)[:k + 1]
            kth = -found[k][0] if len(found) > k else -np.inf
            at, size = at + size, size * 2
        yield from ((key, -s, i) for s, i in found)


def _ask(shards: DataFrame, queries: DataFrame, ranges: dict, answer, k: int, kind: str) -> DataFrame:
    """``answer`` for all queries (dim, vector, sure) in every shard: vector, score and vec_id."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rows, shard = None, [], None
        for batch in batches:
            for r_at in range(0, len(batch), 256):
                asked = []
                for r in batch.slice(r_at, 256).to_pylist():
                    if (r["dim"], r["shard"]) != at:
                        if asked:
                            yield reply(shard, asked)
                        at, rows, shard, asked = (r["dim"], r["shard"]), [], None, []
                    if r["members"] is not None:
                        rows.append(r)
                    elif rows:
                        shard = shard or Shard(rows, *ranges[at[0]])
                        asked.append(r)
                if asked:
                    yield reply(shard, asked)

    def reply(shard: Shard, asked: list[dict]) -> pa.RecordBatch:
        size, out = max(1, 4_000_000 // len(shard.keys)), []
        for n in range(0, len(asked), size):
            part = asked[n:n + size]
            keys = [r["vector"] for r in part]
            data = np.frombuffer(b"".join(keys), np.int32).reshape(len(part), -1).astype(np.float64)
            out += answer(shard, keys, data, np.array([r["sure"] for r in part], np.float64), k)
        keys, scores, ids = zip(*out) if out else ((), (), ())
        return pa.RecordBatch.from_pydict({"vector": pa.array(keys, pa.binary()), "score": pa.array(scores, pa.int64()), "vec_id": pa.array(ids, id_type)})

    from pyspark.sql.pandas.types import to_arrow_type
    id_type = to_arrow_type(shards.schema["members"].dataType.elementType)
    places = shards.select("dim", "shard").distinct()
    asked = queries.join(places, "dim").select("dim", "shard", "vector", F.lit(None).cast(shards.schema["members"].dataType).alias("members"), "sure")
    rows = shards.select("dim", "shard", "vector", "members", F.lit(0).cast("long").alias("sure")).unionByName(asked)
    rows = rows.repartition("dim", "shard").sortWithinPartitions("dim", "shard", F.col("members").isNull())
    return rows.mapInArrow(search, f"vector binary, score long, vec_id {kind}")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, shard_size: int = 100_000, least_shards: int = 12) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id and score.

    ``queries`` holds the vec_ids of ``vectors`` that are asked; a query isn't its own answer.
    Components are multiplied by ``scale`` and rounded down first. Equal scores are ordered by
    vec_id. Vectors without id, that are NULL or empty, or that hold components which are NULL,
    not finite, or 2 ** 26 or more after scaling, take no part. Vectors of different lengths
    don't meet. Repeated rows count once.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    usable = saved(whole_vectors(vectors, scale), "whole-vectors").distinct()
    place = F.row_number().over(Window.partitionBy("dim", "vector").orderBy("vec_id"))
    one = usable.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("dim", "vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
    one = saved(one, "distinct-vectors")
    count = max(least_shards, -(-one.count() // shard_size))
    shards = one.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(count)).cast("int"))
    ranges: dict = {}
    for dim, rows in _grouped(component_ranges(one).orderBy("dim", "place").collect()):
        ranges[dim] = tuple(np.array([r[c] for r in rows], np.int64) for c in ("low", "high"))

    asked = usable.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    distinct = saved(asked.select("dim", "vector").distinct(), "distinct-queries")
    sure = _ask(shards, distinct.withColumn("sure", F.lit(0).cast("long")), ranges, sure_scores, k, kind).groupBy("vector").agg(F.max("score").alias("sure"))
    least = distinct.join(sure, "vector", "left").withColumn("sure", F.coalesce("sure", F.lit(-2 ** 62)))
    found = _ask(shards, saved(least, "sure-scores"), ranges, best_members, k, kind)
    order = [F.desc("score"), F.col("vec_id")]
    found = found.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy(*order))).where(F.col("place") <= k + 1)
    best = found.groupBy("vector").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    answers = asked.join(best, "vector").select(F.col("vec_id").alias("query_id"), F.slice(
        F.filter("best", lambda b: b["vec_id"] != F.col("vec_id")), 1, k).alias("best"))
    return answers.select("query_id", F.posexplode("best").alias("place", "b")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", "b.score")


def _grouped(rows: list) -> Iterator[tuple]:
    from itertools import groupby
    return ((dim, list(group)) for dim, group in groupby(rows, lambda r: r["dim"]))


def sampled_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
