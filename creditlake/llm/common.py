"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import saved

# ASCII white space (space, tab to carriage return) as a regular expression class.
SPACE = r"\x20\x09-\x0D"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ascii_lower(column):
    """Lower-case A-Z and nothing else."""
    return F.translate(column, UPPER, UPPER.lower())


def text_key():
    """Tells apart rows that share a doc_id, or have none, but differ in their text."""
    return F.struct("doc_id", F.xxhash64("text").alias("hash"))
