"""Score texts with a hashed maximum-entropy language model, and with a unigram baseline.

The probability of a word is factored into that of its class, that of its part of the class,
and that of the word within the part. Softmaxes give the first two. Their features are the
word before and, skipping that one, the word before it, both hashed into tables of weights.
Within a part, words keep their relative frequency. Words that the corpus has not shown count
as one word more. Its probability is, summed over the classes, the share of tokens that are
words seen once (Good-Turing).

Classes follow from a word's ending, parts from its hash. Texts are turned into word numbers once. Each training step sums the gradient, which is the observed
less the expected count of every feature and outcome, over all training tokens: tasks add up
their own tokens, and the sums are added block by block. The tables of weights grow with the
corpus as far as ``max_bits`` allows, since every task holds them. In scoring, frequent words
are looked up in memory and all others joined.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, saved

#: Classes, and parts of each class. A word's number ends in its part and class, 4 bits each.
WIDTH = 16
END = 0
#: How many occurrences of a feature it takes to count as much as the prior: the word before, the one before that.
PRIORS = (10.0, 60.0)
BLOCK = 4096
SLOTS = 1 << 20


class WordNumbers(dict):
    """Word -> number: a hash whose last four bits are the word's class (1 and up)."""

    def __missing__(self, word: bytes) -> int:
        number = xxhash.xxh3_64_intdigest(word) & ~(WIDTH - 1) | 1 + zlib.crc32(word[-3:]) % (WIDTH - 1)
        self[word] = number
        return number


def numbered(docs: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """doc_id, held_out and the numbers of each text's words and its end, as 64-bit integers."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                if len(numbers) > limit:
                    numbers.clear()
                texts = [(t or "").encode("utf-8", "replace").lower().split() for t in part["text"].to_pylist()]
                tokens = [np.fromiter(map(numbers.__getitem__, t), np.uint64, len(t)).tobytes() + bytes(8) for t in texts]
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "held_out": part["held_out"], "tokens": pa.array(tokens, pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(number, f"doc_id {kind}, held_out boolean, tokens binary")


def _batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            yield part, np.frombuffer(b"".join(part["tokens"].to_pylist()), np.uint64)


def count_words(tokens: DataFrame, flush: int = 2_000_000) -> DataFrame:
    """key (the word's number) and n, for every word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted():
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": n.astype(np.int64)})

        held, size = [], 0
        for _, flat in _batches(batches):
            held.append(flat)
            size += len(flat)
            if size > flush:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    return tokens.select("tokens").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _steps(flat: np.ndarray, bits: int, size: int = 8192) -> Iterator[tuple[slice, list[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]]]:
    """For each run of tokens and both softmaxes: the prior's row, the outcome, and the weight row of each feature."""
    before = np.concatenate([np.zeros(1, np.uint64), flat[:-1]])
    skipped = np.where(before == END, np.uint64(END), np.concatenate([np.zeros(1, np.uint64), before[:-1]]))
    for at in range(0, len(flat), size):
        run = slice(at, at + size)
        kind, part = ((flat[run] >> np.uint64(s) & np.uint64(WIDTH - 1)).astype(np.int64) for s in (0, 4))
        out = []
        for prior, outcome in ((np.zeros_like(kind), kind), (kind + 1, part)):
            salt = (prior + 1).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
            rows = [((word[run] + salt) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64) for word in (before, skipped)]
            out.append((prior, outcome, rows))
        yield run, out


def _factors(weights: np.ndarray) -> list[np.ndarray | None]:
    """What each feature multiplies the outcomes' chances by; None for a feature without weights as yet."""
    return [np.exp(table) if table.any() else None for table in weights]


def _softmax(prior: np.ndarray, factors: list[np.ndarray | None], at: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    scores = prior.take(at, axis=0)
    for table, row in zip(factors, rows):
        if table is not None:
            scores *= table.take(row, axis=0)
    scores /= (scores @ np.ones(WIDTH, np.float32))[:, None]
    return scores


def gradient_sums(tokens: DataFrame, prior: np.ndarray, weights: np.ndarray, feature: int) -> np.ndarray:
    """Observed and expected counts (second axis) of each outcome, for every weight row of one feature.

    There are as many partial sums as the cluster has cores, whatever the corpus. As long as no
    feature has weights, what is expected follows from how often each row meets each prior.
    """
    spark, shape = tokens.sparkSession, (weights.shape[1], 2, WIDTH)
    model = spark.sparkContext.broadcast((prior, _factors(weights)))
    bits = int(weights.shape[1]).bit_length() - 1
    packed = lambda sums: pa.RecordBatch.from_pydict(
        {"block": pa.array(list(sums), pa.int32()), "sums": pa.array([s.astype(np.float32).tobytes() for s in sums.values()], pa.binary())})

    def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prior, factors = model.value
        weighted = any(table is not None for table in factors)
        sums, met = np.zeros(shape), np.zeros((shape[0], len(prior)) if not weighted else 0)
        for _, flat in _batches(batches):
            for _, softmaxes in _steps(flat, bits):
                for at, outcome, rows in softmaxes:
                    np.add.at(sums.reshape(-1), rows[feature] * 2 * WIDTH + outcome, 1.0)
                    if not weighted:
                        np.add.at(met.reshape(-1), rows[feature] * len(prior) + at, 1.0)
                        continue
                    order = np.argsort(rows[feature])
                    rows = [row[order] for row in rows]
                    expected = _softmax(prior, factors, at[order], rows)
                    first = np.flatnonzero(np.diff(rows[feature], prepend=-1))
                    sums[rows[feature][first], 1] += np.add.reduceat(expected, first)
        if not weighted:
            sums[:, 1] = met @ prior
        for k, block in enumerate(sums.reshape(-1, min(BLOCK, shape[0]) * 2 * WIDTH)):
            yield packed({k: block})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, s in zip(batch["block"].to_pylist(), batch["sums"]):
                total[k] = total.get(k, 0.0) + np.frombuffer(s.as_buffer(), np.float32).astype(float)
        yield packed(total)

    cores = spark.sparkContext.defaultParallelism
    parts = tokens.select("tokens").coalesce(cores).mapInArrow(gradient, "block int, sums binary")
    blocks = parts.repartition(cores, "block").mapInArrow(add_up, "block int, sums binary").collect()
    model.unpersist()
    return np.concatenate([np.frombuffer(b.sums, np.float32) for b in sorted(blocks, key=lambda b: b.block)]).reshape(shape)


def fit_weights(tokens: DataFrame, prior: np.ndarray, bits: int, sweeps: int, rate: float) -> np.ndarray:
    """Weights of the features, after ``sweeps`` steps for each along its gradient over all tokens.

    A step moves the weights of one feature by ``rate`` towards the values at which observed and
    expected counts agree, given the other weights. The prior adds occurrences that agree with weight 0.
    """
    weights = np.zeros((len(PRIORS), 1 << bits, WIDTH), np.float32)
    for _ in range(sweeps):
        for feature, (table, strength) in enumerate(zip(weights, PRIORS)):
            observed, expected = gradient_sums(tokens, prior, weights, feature).transpose(1, 0, 2)
            plain = expected / np.exp(table)
            added = strength * plain / np.maximum(plain.sum(axis=1, keepdims=True), 1e-9) + 1e-9
            table += rate * (np.log((observed + added) / (plain + added)) - table)
    return weights


def _score_tasks(model, bits: int):
    """Score what is in memory: classes, parts and frequent words; list the other words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, prior, factors, new, known, inside = model.value
        row = TaskContext.get().partitionId() << 40
        for part, flat in _batches(batches):
            within, unseen = np.empty(len(flat), np.float32), np.empty(len(flat), np.float32)
            for run, softmaxes in _steps(flat, bits):
                classes, parts = (_softmax(prior, factors, at, rows) for at, _, rows in softmaxes)
                each, (kind, place) = np.arange(len(classes)), (outcome for _, outcome, _ in softmaxes)
                within[run] = np.log10(classes[each, kind]) + np.log10(parts[each, place])
                unseen[run] = np.log10(classes @ new)
            slot = (flat >> np.uint64(8) & np.uint64(SLOTS - 1)).astype(np.int64)
            seen = (keys[slot] == flat) & (counts[slot] > 0)
            ends = np.flatnonzero(flat == END) + 1
            lengths = np.diff(ends, prepend=0)
            doc = np.repeat(np.arange(len(part)), lengths)
            add = lambda values, which: np.bincount(doc[which], values, minlength=len(part)).astype(float)
            n = counts[slot[seen]].astype(float)
            leaf = (flat[seen] & np.uint64(WIDTH * WIDTH - 1)).astype(np.int64)
            rare = np.concatenate([[0], np.cumsum(~seen)[ends - 1]]).astype(np.int32)
            words = pa.StructArray.from_arrays([pa.array(flat[~seen].view(np.int64)), pa.array(within[~seen]), pa.array(unseen[~seen])], ["key", "within", "unseen"])
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(np.arange(row, row + len(part))), "doc_id": part["doc_id"], "held_out": part["held_out"],
                "n_tokens": pa.array(lengths.astype(np.int64)), "n_known": pa.array(add(None, seen).astype(np.int64)),
                "base": pa.array(add(np.log10(n + 0.5), seen)),
                "score": pa.array(add(within[seen] + np.log10(n) + known[leaf % WIDTH] - inside[leaf], seen)),
                "rare": pa.ListArray.from_arrays(rare, words)})
            row += len(part)

    return score


def frequent_words(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """A table in memory of at most ``most`` frequent words: their numbers and counts, by slot.

    Of words that share a slot, the most frequent one stays.
    """
    level = F.floor(8 * F.log2("n"))
    found, least = 0, None
    for r in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        found += r["count"]
        if found > most:
            break
        least = r["level"]
    keys, counts = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64)
    if least is not None:
        top = words.where(level >= least).toPandas().sort_values(["n", "key"])
        number = top["key"].to_numpy(np.int64).view(np.uint64)
        slot = (number >> np.uint64(8) & np.uint64(SLOTS - 1)).astype(np.int64)
        keys[slot], counts[slot] = number, top["n"]
    return keys, counts


def score_texts(docs: DataFrame, held_out: Column, frequent: int = 100_000, sweeps: int = 1, rate: float = 0.8, max_bits: int = 17) -> DataFrame:
    """One row per document with its log10 probabilities, learning from the rows that aren't ``held_out``.

    Words are lower-cased (A-Z) and separated by ASCII white space; each text ends with one
    more token, which is all that a NULL or empty text has. ``base_score`` is that of
    add-one-half smoothed word frequencies, ``score`` the model's, and ``n_known`` counts the
    tokens that the training rows hold. At most ``frequent`` words are looked up in memory, and
    each feature has at most ``2 ** max_bits`` rows of 16 weights. Repeated rows are scored, and
    learnt from, one by one. Words are told apart by 60 bits of a hash. An empty table gives no rows.
    """
    tokens = saved(numbered(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))), "tokens")
    training = tokens.where("NOT held_out")
    words = saved(count_words(training), "token-counts")

    leaves, once, distinct = np.zeros(WIDTH * WIDTH), np.zeros(WIDTH), 0
    for r in words.groupBy(F.expr(f"key & {WIDTH * WIDTH - 1}").alias("leaf")).agg(
            F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once"), F.count(F.lit(1)).alias("distinct")).collect():
        leaves[r.leaf] = r.n
        once[r.leaf % WIDTH] += r.once
        distinct += r.distinct
    parts = leaves.reshape(WIDTH, WIDTH).T
    total = parts.sum(axis=1)
    new = np.where(total > 0, (once + 0.5) / (total + 1), 1.0)
    known = np.log10(np.maximum(1 - new, 1e-300))
    shares = np.vstack([total, parts]) + 0.1
    prior = (shares / shares.sum(axis=1, keepdims=True)).astype(np.float32)
    inside = np.log10(np.maximum(leaves, 1))
    all_tokens = int(total.sum())
    bits = min(max_bits, max(8, (all_tokens // 16).bit_length()))
    weights = fit_weights(training, prior, bits, sweeps, rate) if all_tokens else np.zeros((len(PRIORS), 1 << bits, WIDTH), np.float32)

    model = docs.sparkSession.sparkContext.broadcast((*frequent_words(words, frequent), prior, _factors(weights), new, known, inside))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = saved(tokens.mapInArrow(_score_tasks(model, bits), (
        f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, score double, "
        "rare array<struct<key:long,within:float,unseen:float>>")), "scored")
    rare = scored.select("row", F.inline("rare")).join(words, "key", "left")
    of = lambda values, width: F.get(F.array(*map(F.lit, values.tolist())), F.expr(f"int(key & {width - 1})"))
    each = F.when(F.col("n").isNull(), F.col("unseen")).otherwise(
        F.col("within") + F.log10("n") + of(known, WIDTH) - of(inside, WIDTH * WIDTH))
    rare = rare.groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_base"), F.sum(each).alias("more"))
    per_token = math.log10(all_tokens + 0.5 * (distinct + 1))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "more_known").alias("n_known"), F.lit(all_tokens).cast("long").alias("train_tokens"),
        (plus("base", "more_base") - F.col("n_tokens") * per_token).alias("base_score"), plus("score", "more").alias("score"))


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Score the whole corpus; a fifth of the documents, by a hash of the id, is held out."""
    return score_texts(read_table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
