"""Group embeddings that point in nearly the same direction.

Equal vectors are counted once. The rest are dealt into shards, and each shard gets a
hierarchical navigable small-world graph. Blocks of queries then search every shard, so
that a task holds one shard and one block however many there are. A beam is widened for
the queries that fill it with links, and for all while a sample of queries that have links,
compared with the whole shard, shows some missing. Cosines are verified in double precision. A task returns the
number of links of each query and a spanning forest of the links, not the links themselves,
since a group of copies has as many links as its size squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, saved
from .components import connected_components
from .hnsw import LINKS, Graph


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, key (a hash of the direction's bytes), dim and the vector as doubles; the usable ones only."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, np.array(v, np.float64) + 0.0) for i, v in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist()) if v]
            rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
            data = [(v / np.abs(v).max()).tobytes() for _, v in rows]
            yield pa.RecordBatch.from_pydict({
                "vec_id": pa.array([i for i, _ in rows], batch["vec_id"].type), "key": pa.array([xxhash.xxh3_64_intdigest(d) - (1 << 63) for d in data], pa.int64()),
                "dim": pa.array([len(v) for _, v in rows], pa.int32()), "vector": pa.array(data, pa.binary())})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(read, f"vec_id {kind}, key long, dim int, vector binary")


def _units(column: pd.Series) -> np.ndarray:
    v = np.stack([np.frombuffer(x, np.float64) for x in column])
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("key")
    graph = Graph.build(_units(rows["vector"]).astype(np.float32))
    return pd.DataFrame({
        "dim": rows["dim"].iloc[:1].to_numpy(), "shard": rows["shard"].iloc[:1].to_numpy(), "keys": [rows["key"].to_numpy().tobytes()],
        "copies": [rows["copies"].to_numpy().tobytes()], "vectors": [b"".join(rows["vector"])],
        "layers": [[m.astype(np.int32).tobytes() + near.tobytes() for m, near in graph.layers]]})


def _load(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, Graph]:
    keys, copies = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["copies"], np.int64)
    units = np.frombuffer(row["vectors"], np.float64).reshape(len(keys), -1)
    units = units / np.linalg.norm(units, axis=1, keepdims=True)
    layers = []
    for data in row["layers"]:
        data = np.frombuffer(data, np.int32)
        near = len(keys) * LINKS
        layers.append((data[:-near], data[-near:].reshape(len(keys), LINKS)))
    return keys, copies, units, Graph(units.astype(np.float32), layers)


def _links(graph: Graph, units: np.ndarray, queries: np.ndarray, least: float, beam: int, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) of all links found, with cosines verified in double precision."""
    rough, near = queries.astype(np.float32), least - 1e-5
    # Only queries with a link can show that links are missing, and each counts alike, whatever its group's size.
    audit = np.arange(0, len(queries), max(1, len(queries) // 1024))
    there = np.concatenate([(rough[audit[k:k + 64]] @ graph.vectors.T >= near).sum(axis=1) for k in range(0, len(audit), 64)])
    audit, there = audit[there > 1][:128], there[there > 1][:128]  # a query mostly meets itself
    while beam < len(units) and len(audit) and ((graph.search(rough[audit], beam)[1] >= near).sum(axis=1) / np.minimum(there, beam)).mean() < recall:
        beam *= 2
    left, found = np.arange(len(queries)), []
    while len(left):
        for at in range(0, len(left), 1024):
            part = left[at:at + 1024]
            if beam >= len(units):  # a beam as wide as the shard meets every node
                q, node = np.nonzero(rough[part] @ graph.vectors.T >= near)
                full = np.zeros(len(part), bool)
            else:
                ids, cosine = graph.search(rough[part], beam)
                full = cosine[:, -1] >= near
                q, k = np.nonzero((cosine >= near) & ~full[:, None])
                node = ids[q, k]
            for k in range(0, len(q), 100_000):
                a, b = part[q[k:k + 100_000]], node[k:k + 100_000]
                ok = np.einsum("nd,nd->n", queries[a], units[b]) >= least
                found.append((a[ok], b[ok]))
            left[at:at + 1024] = np.where(full, part, -1)
        left, beam = left[left >= 0], beam * 4
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), ())))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key of the links (a, b) with the smallest key that links reach."""
    keys, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = at[:len(a)], at[len(a):], np.arange(len(keys))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (a, b, label[a], label[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == label).all():
            return keys, keys[label]
        label = new


def group_vectors(vectors: DataFrame, cosine: float = 0.95, shard_size: int = 100_000, least_shards: int = 8,
                  block_size: int = 50_000, beam: int = 64, recall: float = 0.99) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``n_links`` counts the other vectors with a cosine of ``cosine`` or more that were found,
    component_id is the smallest vec_id that links reach, and ``kept`` marks that vector.
    Vectors that are NULL, empty, zero, or hold NULL or non-finite components link with
    nothing, and vectors of different lengths don't link. Repeated rows are copies.
    """
    usable = saved(usable_vectors(vectors), "vectors")
    one = usable.groupBy("key", "dim").agg(F.count(F.lit(1)).alias("copies"), F.min("vector").alias("vector"))
    one = saved(one, "distinct-vectors")
    n = one.count()
    shards, blocks = max(least_shards, -(-n // shard_size)), max(2, -(-n // block_size))
    one = one.withColumns({"shard": F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"), "block": F.pmod(F.xxhash64("key", F.lit(1)), F.lit(blocks)).cast("int")})
    graphs = saved(one.groupBy("dim", "shard").applyInPandas(
        _build, "dim int, shard int, keys binary, copies binary, vectors binary, layers array<binary>"), "graphs")

    def search(queries: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(graph):
            return pd.DataFrame({"key": [], "links": [], "to": []}).astype("int64")
        keys, copies, units, index = _load(graph.iloc[0])
        own = queries["key"].to_numpy()
        q, node = _links(index, units, _units(queries["vector"]), cosine, beam, recall)
        other = own[q] != keys[node]
        q, node = q[other], node[other]
        links = np.bincount(q, copies[node], len(own)).astype(np.int64)
        ends, to = _forest(own[q], keys[node])
        return pd.DataFrame({"key": np.concatenate([own, ends]), "links": np.concatenate([links, np.zeros(len(ends), np.int64)]), "to": np.concatenate([own, to])})

    asked = one.select("key", "dim", "vector", "block", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    spread = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = saved(asked.groupBy("dim", "shard", "block").cogroup(spread.groupBy("dim", "shard", "block")).applyInPandas(
        search, "key long, links long, to long"), "vector-links")

    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    member = connected_components(found.select(F.col("key").alias("a"), F.col("to").alias("b"))).withColumnRenamed("node", "key")
    groups = one.select("key", "copies").join(links, "key").join(member, "key", "left").select(
        "key", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("component"))
    placed = usable.select("vec_id", "key").join(groups, "key")
    smallest = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    placed = placed.join(smallest, "component").select(F.col("vec_id").alias("_id"), "n_links", "component_id").distinct()
    ids = vectors.select("vec_id")
    return ids.join(placed, ids["vec_id"].eqNullSafe(F.col("_id")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Group the near copies among all embeddings."""
    return group_vectors(read_table(spark, root, "embeddings"))
