"""Stored and forecast rows take no more room than they need."""

import os

from pyspark.sql import functions as F

from creditlake.feeds import INVESTORS
from creditlake.functions.columns import packed_key, unpacked_key
from creditlake.plans import jobs
from creditlake.sources.store import commit_folder, rewrite_store, write_load


def parquet_files(folder):
    return [os.path.join(d, n) for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet")]


def test_surrogate_keys_are_stored_in_about_half_their_length(spark, work_dir):
    commit_folder(spark, spark.range(0, 20_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("key")), f"{work_dir}/keys")
    assert sum(map(os.path.getsize, parquet_files(f"{work_dir}/keys"))) < 45 * 20_000


def test_packed_keys_come_back(spark):
    keys = spark.range(50).select(F.when(F.col("id") > 0, F.sha2(F.col("id").cast("string"), 256)).alias("key"))
    packed = keys.select(packed_key("key"))
    assert packed.agg(F.max(F.length("key"))).first()[0] == 32
    assert [r.key for r in packed.select(unpacked_key("key")).collect()] == [r.key for r in keys.collect()]


def test_rewriting_few_loads_leaves_rows_in_their_tasks(spark, work_dir):
    rows = spark.range(0, 4000, 1, 4).select(*(F.col("id").cast(f.dataType).alias(f.name) if f.dataType.typeName() != "timestamp" else F.lit(None).cast("timestamp").alias(f.name)
                                               for f in INVESTORS.clean_schema))
    write_load(spark, rows, work_dir, INVESTORS, "2027-01-01 00:00:00")
    assert len(parquet_files(rewrite_store(spark, work_dir, INVESTORS, lambda df: df))) > 1


def test_cash_forecast_keeps_no_loan_ids_per_month(spark, data_dir, capsys):
    jobs.investor_cash_forecast(spark, f"{data_dir}/sf0.001").explain()
    assert "distinct" not in capsys.readouterr().out
