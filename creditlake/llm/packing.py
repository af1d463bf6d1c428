"""Pack tokenized documents into training sequences of one length, with little padding.

Bounded-space packing: every task keeps a fixed number of open windows. What is left
of a document after its full windows goes into the fullest window that it fits; if it
fits none, the fullest is closed and a new one opened. The windows still open at the
end of all tasks are then packed by the same rule, in groups of tasks, until one group
is left. Memory depends on the number of open windows, not on the data.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, saved
from .tokens import default_tokenizer, encoder

PIECE = "start long, length long, ids_crc32 long, doc_tokens long, task long, window long, offset long, full boolean"


class Windows:
    """At most ``limit`` open windows of ``size`` tokens, found by their free space."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit, self.opened = size, limit, 0
        self.free: list[tuple[int, int]] = []

    def new(self) -> int:
        self.opened += 1
        return self.opened - 1

    def place(self, length: int) -> tuple[int, int]:
        """The window and offset for a piece; it goes where it leaves the least space."""
        k = bisect_left(self.free, (length, -1))
        if k < len(self.free):
            space, window = self.free.pop(k)
        else:
            if len(self.free) == self.limit:
                self.free.pop(0)
            space, window = self.size, self.new()
        if space > length:
            insort(self.free, (space - length, window))
        return window, self.size - space


def _pack_task(spec, size: int, limit: int, end_id: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task = encoder(spec.value), TaskContext.get().partitionId()
        windows = Windows(size, limit)
        waiting: dict[int, list[tuple]] = {}
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                for start in range(0, len(ids), size):
                    part = ids[start:start + size]
                    window, offset = (windows.new(), 0) if len(part) == size else windows.place(len(part))
                    out.append((doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids), task, window, offset, False))
            # Pieces of windows that are still open wait, as only these may be merged.
            still = {w for _, w in windows.free}
            for piece in out:
                waiting.setdefault(piece[6], []).append(piece)
            yield _frame([p for w in [w for w in waiting if w not in still] for p in waiting.pop(w)], True)
        yield _frame([p for pieces in waiting.values() for p in pieces], False)

    return pack


def _frame(pieces: list[tuple], full: bool) -> pd.DataFrame:
    names = ["doc_id", *(c.split()[0] for c in PIECE.split(", "))]
    return pd.DataFrame(pieces, columns=names).assign(full=full)


def _merge_group(size: int, limit: int):
    def merge(key, pieces: pd.DataFrame) -> pd.DataFrame:
        windows = Windows(size, limit)
        fill = pieces.groupby(["task", "window"], sort=True)["length"].sum().sort_values(ascending=False, kind="stable")
        placed = {old: windows.place(int(n)) for old, n in fill.items()}
        moved = [placed[old] for old in zip(pieces["task"], pieces["window"])]
        still = {w for _, w in windows.free}
        return pieces.drop(columns="_group").assign(
            task=key[0], window=[w for w, _ in moved], offset=pieces["offset"] + [o for _, o in moved],
            full=[w not in still for w, _ in moved])

    return merge


def pack_documents(docs: DataFrame, size: int = 1024, tokenizer: str | None = None, end_id: int = 0,
                   open_windows: int = 64, group: int = 64) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    Every document ends with ``end_id``, so a NULL or empty text is that one id. A document
    is cut only where it exceeds ``size``. Repeated rows are packed as documents of their
    own; an empty table gives no pieces. ``ids_crc32`` is over little-endian 32-bit ids.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECE}"
    packed = saved(docs.select("doc_id", "text").mapInPandas(_pack_task(spec, size, open_windows, end_id), schema), "packed")
    done, left, level = [packed.where("full")], packed.where("NOT full"), 0
    tasks = packed.agg(F.coalesce(F.max("task") + 1, F.lit(1))).first()[0]
    while tasks > 1:
        merged = left.withColumn("_group", F.floor(F.col("task") / group).cast("long")).groupBy("_group").applyInPandas(
            _merge_group(size, open_windows), schema)
        level, tasks = level + 1, -(-tasks // group)
        # Windows of this level are told from those of earlier ones by a task range of their own.
        merged = saved(merged, "merged-windows")
        done.append(merged.where("full").withColumn("task", F.col("task") + (level << 24)))
        left = merged.where("NOT full")
    out = left.withColumn("task", F.col("task") + (level << 24))
    for pieces in done:
        out = out.unionByName(pieces)
    return out.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                      F.expr("task * 4294967296L + window").alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole corpus into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
