"""Readers for raw feeds.

Raw tables live in one folder, one table each, as Parquet
(``<root>/<table>.parquet``) or as CSV with a header bound by position to
the feed's declared schema. Reading with the declared schema never infers
types, so the scan is a single pass with column pruning and filter
pushdown into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import (DROP_COLUMNS, DROP_FILE_PREFIX, DROP_FILE_SUFFIX, DROPS_SCHEMA,
                     DROPS_TABLE, FeedSpec)
from ..operators.cleaning import conform_raw


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, table))


def read_feed(spark: SparkSession, root: str, spec: FeedSpec,
              fmt: str = "parquet") -> DataFrame:
    """A raw feed with its declared columns and types.

    ``fmt='csv'`` reads ``<root>/<table>.csv`` (a file or a folder of files)
    with a header row, binding columns by position as the feed declares them;
    unparseable fields become NULL and the row is kept.
    """
    if fmt == "csv":
        return (spark.read.schema(spec.raw_schema).option("header", True)
                .option("mode", "PERMISSIVE").csv(f"{root.rstrip('/')}/{spec.table}.csv"))
    return conform_raw(read_table(spark, root, spec.table), spec)


def drop_file_name(day: dt.date) -> str:
    """File name of the customer drop of ``day``: customer_drop_<ddMMyyyy>.csv."""
    return f"{DROP_FILE_PREFIX}{day.strftime('%d%m%Y')}{DROP_FILE_SUFFIX}"


def read_drops(spark: SparkSession, root: str) -> DataFrame:
    """All daily customer drops, every column as text, with their file name."""
    raw = read_table(spark, root, DROPS_TABLE)
    return raw.select([F.col(f.name).cast("string").alias(f.name) for f in DROPS_SCHEMA.fields])


def previous_day_drop(drops: DataFrame, run_date: dt.date) -> DataFrame:
    """Rows of the drop dated the day before ``run_date``, all text, unchanged.

    The filter on the file name is an equality, so it is pushed into the
    Parquet scan and row groups of other days are skipped by their statistics.
    """
    name = drop_file_name(run_date - dt.timedelta(days=1))
    return (drops.where(F.col("drop_file") == name)
            .select([F.col(c).cast("string") for c in DROP_COLUMNS]))


def read_dated_feed(spark: SparkSession, root: str, run_date: dt.date,
                    fmt: str = "parquet") -> DataFrame:
    """The previous day's customer drop.

    With ``fmt='csv'`` the drop is its own file, ``<root>/customer_drop_<ddMMyyyy>.csv``,
    read with the all-text schema; otherwise the drops table is filtered by
    file name.
    """
    if fmt == "csv":
        from pyspark.sql import types as T
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in DROP_COLUMNS])
        name = drop_file_name(run_date - dt.timedelta(days=1))
        return spark.read.schema(schema).option("header", True).csv(f"{root.rstrip('/')}/{name}")
    return previous_day_drop(read_drops(spark, root), run_date)
