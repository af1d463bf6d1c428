"""Jobs that run again on one store, with new input, keep every row."""

import datetime as dt

from pyspark.sql import functions as F

from creditlake.feeds import CUSTOMERS
from creditlake.operators.scorecard import expand
from creditlake.plans import jobs
from creditlake.sources.store import read_store


def _tables(spark, data_dir, target, share):
    """A folder of raw tables with a share of the customers and drops; the rest as they are."""
    for name in ("borrowers", "borrower_drops", "loan_accounts", "loans", "loan_payments", "credit_history", "loan_investors"):
        df = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name.startswith("borrower"):
            df = df.where(F.pmod(F.xxhash64("cust_id"), F.lit(4)) < share)
        df.write.parquet(f"{target}/{name}.parquet")
    return target


def test_loads_without_a_time_are_new(spark, data_dir, work_dir):
    small, large = (_tables(spark, data_dir, f"{work_dir}/{k}", k) for k in (1, 4))
    store = f"{work_dir}/store"
    first = jobs.clean_customers_feed(spark, small, store_root=store).count()
    second = jobs.clean_customers_feed(spark, large, store_root=store).count()
    assert second == spark.read.parquet(f"{large}/borrowers.parquet").count() > first
    assert read_store(spark, store, CUSTOMERS).count() == first + second


def test_history_and_quarantine_follow_their_input(spark, data_dir, work_dir):
    small, large = (_tables(spark, data_dir, f"{work_dir}/{k}", k) for k in (1, 4))
    for job in (jobs.customer_drop_history, jobs.raw_feed_quarantine):
        job(spark, small, store_root=f"{work_dir}/store").count()
        assert job(spark, large, store_root=f"{work_dir}/store").count() == job(spark, large).count()


def test_backfill_without_drops_in_range(spark, data_dir, work_dir):
    root, day = f"{data_dir}/sf0.001", dt.date(2020, 1, 1)
    assert jobs.customer_drops_backfill(spark, root, day, day, store_root=work_dir).count() == 0


def test_copies_of_one_row_come_from_many_tasks(spark):
    df = spark.createDataFrame([("a", 300_000), ("b", 1)], "k string, n long")
    sizes = [r["count"] for r in expand(df).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 300_001 and len(sizes) >= 6 and max(sizes) <= 2.5 * sum(sizes) / len(sizes)
