"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder of tables) and returns the documents that go
on; the last returns where each piece of a document lies in the sequences. Between the
stages the documents are written out, so a stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.common import read_table, saved, text_key
from creditlake.llm.mixing import mix_documents
from creditlake.llm.ngram_join import group_similar
from creditlake.llm.packing import pack_documents
from creditlake.llm.quality_classifier import classify_quality
from creditlake.llm.secrets import redact_secrets


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with ids that differ where texts do, for ids that are NULL or repeat."""
    return docs.withColumn("doc_id", text_key())


def _chosen(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents whose key is a doc_id of ``judged``."""
    keys = judged.select(F.col("doc_id").alias("_key"))
    return docs.join(keys, text_key() == keys["_key"], "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = docs.select("doc_id", text_key().alias("_key")).join(read_table(spark, root, "labels").select("doc_id", "quality"), "doc_id")
    labels = labels.select(F.col("_key").alias("doc_id"), "quality")
    return _chosen(docs, classify_quality(_keyed(docs), labels).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    groups = group_similar(_keyed(docs), words=5, percent=80)
    return _chosen(docs, groups.where("doc_id = component_id")).dropDuplicates(["doc_id", "text"])


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials masked and n_chars brought up to date."""
    masked = redact_secrets(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return masked


def balance_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample with balanced sources, languages and topics."""
    return _chosen(docs, mix_documents(_keyed(docs)).where("kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near copies", drop_near_copies),
    ("secret scan", mask_secrets),
    ("source mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents in ``root``, writing the result of each."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
