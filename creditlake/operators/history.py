"""Version history (type-2 slowly changing dimension) of customer records
built from the daily drops.

Per customer record, drops are walked in date order; a new version starts
at the first drop and at every drop whose values differ from the version
in force. Work is per customer record, so the window partitions are one
record's drops (at most one row per day), however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import DROP_COLUMNS
from ..functions.columns import drop_date, text_int
from .customers import MASTER_COLUMNS

VALUE_COLUMNS = tuple(c for c in DROP_COLUMNS if c != "cust_id")


def drop_history(drops: DataFrame) -> DataFrame:
    """One row per version: cust_id, the values, valid_from, valid_to, is_current."""
    d = drops.distinct().withColumn("drop_date", drop_date("drop_file"))
    vals = F.struct(*[F.col(c).cast("string").alias(c) for c in VALUE_COLUMNS])
    # Several distinct rows of one record in one drop: keep the greatest
    # (structs order field by field, NULL lowest).
    per_day = d.groupBy("cust_id", "drop_date").agg(F.max(vals).alias("v"))
    w = Window.partitionBy("cust_id").orderBy("drop_date")
    prev = F.lag("v").over(w)
    starts = per_day.withColumn("_new", prev.isNull() | ~F.col("v").eqNullSafe(prev)) \
        .where("_new")
    nxt = F.lead("drop_date").over(Window.partitionBy("cust_id").orderBy("drop_date"))
    versions = starts.select("cust_id", "v", F.col("drop_date").alias("valid_from"),
                             nxt.alias("valid_to"))
    return versions.select("cust_id", *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS],
                           "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def change_log(customers: DataFrame, drops: DataFrame) -> DataFrame:
    """Every value of a customer that changed from its feed row through its drops, with the old and the new one.

    ``customers`` is the cleaned feed, ``drops`` has customer_id, last_drop (its date) and the
    same columns, with age as text. Of several rows of a day the greatest counts, as in the
    customer master, so the changes lead from the feed row to the master's row.
    """
    names = MASTER_COLUMNS[1:]
    feed = customers.select("customer_id", F.lit(None).cast("date").alias("last_drop"), *(F.col(c).cast("string").alias(c) for c in names))
    daily = feed.unionByName(drops).groupBy("customer_id", "last_drop").agg(F.max(F.struct(*names)).alias("v"))
    value = lambda c: text_int("v.age").cast("string") if c == "age" else F.col(f"v.{c}")
    daily = daily.select("customer_id", "last_drop", F.array(*map(value, names)).alias("new"))
    old = F.lag("new").over(Window.partitionBy("customer_id").orderBy("last_drop"))
    change = F.arrays_zip(F.array(*map(F.lit, names)).alias("column_name"), F.col("old").alias("old_value"), F.col("new").alias("new_value"))
    changed = F.filter(change, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return daily.withColumn("old", old).where("old IS NOT NULL").select("customer_id", F.col("last_drop").alias("drop_date"), F.inline(changed))
