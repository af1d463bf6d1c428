"""Sample a corpus so that its sources, languages and topics have target weights.

Iterative proportional fitting (raking): documents are summed into cells of source,
language and topic, and the cells' sampling probabilities are scaled to each list of
targets in turn until all three hold. A document is then kept with the probability of
its cell. Only the table of cells takes part in the fitting, in memory: it has a row for each
source, language and topic that occur together, however many documents there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, saved

CELL = ("source", "lang", "topic")


def key_words(docs: DataFrame, n: int, min_letters: int = 6, flush: int = 500_000) -> list[str]:
    """The ``n`` most frequent long words of the corpus; ties go to the first in code-point order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        out = lambda: pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})
        for batch in batches:
            for text in batch["text"]:
                seen.update(text.as_py().split())
            if len(seen) > flush:
                yield out()
                seen.clear()
        yield out()

    counts = docs.select("text").where("text IS NOT NULL").mapInArrow(count, "word string, n long")
    top = counts.where(F.col("word").rlike(r"^\p{L}{%d,}$" % min_letters)).groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in top.orderBy(F.desc("n"), "word").limit(n).collect()]


def with_topics(docs: DataFrame, words: list[str]) -> DataFrame:
    """doc_id, source, lang, topic and tokens (words) of each document.

    The topic is the key word that the text holds most often, the earlier one in
    ``words`` for ties, and empty for none.
    """
    rank = {w: -k for k, w in enumerate(words)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [(t.as_py() or "").split() for t in batch["text"]]
            found = [Counter(w for w in s if w in rank) for s in split]
            topics = [max(c, key=lambda w: (c[w], rank[w]), default="") for c in found]
            yield pa.RecordBatch.from_pydict({
                **{c: batch[c] for c in ("doc_id", *CELL[:2])}, "topic": pa.array(topics, pa.string()),
                "tokens": pa.array([len(s) for s in split], pa.int64())})

    df = docs.select("doc_id", "text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in CELL[:2]))
    schema = f"doc_id {df.schema['doc_id'].dataType.simpleString()}, source string, lang string, topic string, tokens long"
    return df.select("doc_id", *CELL[:2], "text").mapInArrow(find, schema)


def tempered_targets(cells: DataFrame, column: str, power: float) -> DataFrame:
    """A target share for each value of ``column``: its share of tokens to a power, adding up to 1."""
    shares = cells.groupBy(column).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("target"))
    return shares.join(F.broadcast(shares.agg(F.sum("target").alias("all")))).select(column, (F.col("target") / F.col("all")).alias("target"))


def reachable(target: np.ndarray, tokens: np.ndarray, budget: float) -> np.ndarray:
    """Tokens to sample of each group: in proportion to the targets, but no more than the group has."""
    whole = np.zeros(len(target), bool)
    while True:
        rest, shares = budget - tokens[whole].sum(), target[~whole].sum()
        goal = np.where(whole, tokens, target * (max(rest, 0.0) / shares if shares > 0 else 0.0))
        if not (goal > tokens).any():
            return goal
        whole |= goal > tokens


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float, tolerance: float) -> DataFrame:
    """Add ``probability`` to each cell so that the expected tokens meet the targets.

    ``keep`` is the share of all tokens to sample. A group that has too few tokens for its
    target is taken whole, and the others of its kind make up for it in proportion. A group
    without a target has target 0, so none of it is sampled. The sweeps
    end when every group's share is within ``tolerance`` of what it should be or, where the
    lists contradict each other, when the largest error has not fallen by a thousandth in 100
    sweeps.
    """
    table = cells.toPandas()
    budget = table["tokens"].sum() * keep
    goals = {column: target.toPandas().set_index(column)["target"].astype(float) for column, target in targets.items()}
    tokens, sides = table["tokens"].to_numpy(float), []
    for column, goal in goals.items():
        group, names = pd.factorize(table[column])
        sides.append((group, goal.reindex(names).fillna(0.0).to_numpy(), np.bincount(group, tokens, len(names))))
    budget = min([budget, *(has[target > 0].sum() for _, target, has in sides)])
    sides = [(group, reachable(target, has, budget)) for group, target, has in sides]
    chance = np.full(len(table), float(keep))
    best, since = np.inf, 0
    while budget > 0 and since < 100:
        for group, goal in sides:
            now = np.bincount(group, tokens * chance, len(goal))
            chance = np.minimum(chance * np.divide(goal, now, out=np.ones(len(goal)), where=now > 0)[group], 1.0)
        error = max(np.abs(np.bincount(group, tokens * chance, len(goal)) - goal).max() for group, goal in sides) / budget
        if error <= tolerance:
            break
        best, since = (error, 0) if error < best * 0.999 else (best, since + 1)
    rows = pa.Table.from_pandas(table.assign(probability=chance), preserve_index=False)
    return cells.sparkSession.createDataFrame(rows, schema=f"{', '.join(f'{c} string' for c in CELL)}, tokens long, probability double")


def mix_documents(docs: DataFrame, targets: dict[str, DataFrame] | None = None, keep: float = 0.7,
                  power: float = 0.8, topics: int = 24, tolerance: float = 1e-5, seed: int = 0) -> DataFrame:
    """One row per document: its cell, tokens, sampling probability and whether it is ``kept``.

    ``targets`` gives a frame (value, target share) for source, lang and topic; a missing
    one is the present share to ``power``, which favours small groups. Documents whose value a
    frame lacks are returned with probability 0. NULL names count as
    empty, and so do NULL texts, which weigh nothing. A hash of the id and ``seed`` decides,
    so repeated rows are kept or left together and a rerun gives the same sample.
    """
    placed = saved(with_topics(docs, key_words(docs, topics)), "topics")
    cells = saved(placed.groupBy(*CELL).agg(F.sum("tokens").alias("tokens")), "cells")
    goals = {c: targets[c] if c in (targets or {}) else tempered_targets(cells, c, power) for c in CELL}
    raked = rake(cells, goals, keep, tolerance).drop("tokens")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(1 << 30)
    return placed.join(raked, list(CELL)).select(
        "doc_id", *CELL, "tokens", "probability", (draw < F.col("probability")).alias("kept"))


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Sample the corpus to balanced sources, languages and topics."""
    return mix_documents(read_table(spark, root, "documents"))
