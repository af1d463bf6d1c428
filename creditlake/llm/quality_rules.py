"""Quality rules with thresholds that follow the data.

Fixed rules reject documents that are too short or repeat themselves. The other
thresholds are not constants: for every language and source, quantile sketches
(KLL) of four text measures give a median range, and a document far outside the
range of its own group is rejected. The sketches merge, so a group with few
documents takes the merged sketch of its language, and a language with few
documents the sketch of the whole corpus.

Everything is a DataFrame expression. Texts are measured within their row, so no
text is shuffled, and a source that holds most of the corpus is sketched in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACE, read_table, saved

SYMBOLS = "#*$%&|<>"
#: Measure -> least distance from the quartiles that counts as far.
MEASURES = {"symbol_rate": 0.2, "dup_line_rate": 0.3, "repeat_rate": 0.2, "word_length": 3.0}


def _window_hashes(words: Column) -> Column:
    """A hash of every three-word window, in text order."""
    return F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )).otherwise(F.array().cast("array<bigint>"))


def text_measures(docs: DataFrame, keys: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """Keys, n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of each text.

    A NULL text counts as empty; all its measures are 0.
    """
    text = F.coalesce("text", F.lit(""))
    has_word = f"[^{SPACE}]"
    df = docs.select(
        *keys,
        F.array_remove(F.split(text, f"[{SPACE}]+"), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(has_word)).alias("_lines"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    df = df.select(
        *keys, "word_chars", "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _window_hashes(F.col("_words")).alias("_windows"),
    )
    # Only texts with a repeated window are sorted to find where it stands.
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    at = F.col("_sorted")
    repeated = F.filter(at, lambda x, k: (
        F.coalesce(F.get(at, k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(at, k + 1)["h"] == x["h"], F.lit(False))))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return df.withColumn("n_repeat_words", F.coalesce(
        F.size(F.array_distinct(covered)), F.lit(0)).cast("long")).drop("_windows", "_sorted")


def _rates(df: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return df.withColumns({
        "symbol_rate": F.col("n_symbols") / words,
        "dup_line_rate": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_rate": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    })


def group_ranges(rated: DataFrame, min_group: int, spread: float) -> DataFrame:
    """The accepted range (low, high) of each measure for every (lang, source).

    The range reaches ``spread`` times the distance between the quartiles, or the
    measure's least distance, beyond them.
    """
    own = rated.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    own = saved(own, "sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    by_lang = own.groupBy("lang").agg(*merged)
    whole = own.agg(*merged)
    named = lambda df, tag: df.select(*(F.col(c).alias(c if c == "lang" else f"{tag}_{c}") for c in df.columns))
    df = own.join(named(by_lang, "lang"), "lang").join(F.broadcast(named(whole, "all")))
    out = ["lang", "source"]
    for m, least in MEASURES.items():
        sketch = (F.when(F.col("n") >= min_group, F.col(m))
                  .when(F.col("lang_n") >= min_group, F.col(f"lang_{m}")).otherwise(F.col(f"all_{m}")))
        q1, q3 = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        far = F.greatest(spread * (q3 - q1), F.lit(least))
        out += [(q1 - far).alias(f"{m}_low"), (q3 + far).alias(f"{m}_high")]
    return df.select(*out)


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                  min_group: int = 200, spread: float = 3.0) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of the words in repeated three-word windows.
    ``kept``: the document passes these and lies in the range of its group. A NULL
    language or source counts as an empty one, a NULL text as empty. Rows are judged
    one by one, so repeated rows give repeated results; an empty table gives none.
    """
    df = text_measures(docs.select(
        "doc_id", "text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rated = _rates(saved(df.withColumn("base_failed", failed), "text-measures"))
    ranges = group_ranges(rated.where(~F.col("base_failed")), min_group, spread)
    within = F.lit(True)
    for m in MEASURES:
        within = within & F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    return rated.join(ranges, ["lang", "source"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measure and judge every document of the corpus."""
    return judge_quality(read_table(spark, root, "documents"))
