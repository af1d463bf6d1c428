"""Cleaning cases, load-store restarts, catalog registration and publication.

Raw rows below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlake.feeds import ACCOUNTS, CUSTOMERS, LOANS
from creditlake.functions import columns as X
from creditlake.operators.cleaning import clean_feed
from creditlake.plans import jobs


@pytest.mark.parametrize("raw,want", [
    (" 36 months", 36), ("36 months", 36), ("60 months", 60), ("null", None), (None, None),
    ("7.6 months", None)])
def test_term(spark, raw, want):
    assert spark.createDataFrame([(raw,)], "t string").select(X.term_months("t")).first()[0] == want


@pytest.mark.parametrize("raw,want", [
    ("13.50%", 13.5), (" 7.9%", 7.9), ("null", None), (None, None), ("abc%", None)])
def test_interest(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "t string").select(X.interest_percent("t")).first()[0]
    assert (got is None and want is None) or abs(got - want) < 1e-5


@pytest.mark.parametrize("raw,want", [
    ("n/a", None), ("< 1 year", 1), ("1 year", 1), ("9 years", 9), ("10+ years", 10),
    ("null", None), (None, None)])
def test_employment_years(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "t string").select(X.employment_years("t")).first()[0]
    assert got == want


def test_loan_cleaning_keeps_text_null_until_after_key(spark):
    raw = spark.createDataFrame(
        [("null", "M1", "A1", 17225.0, 17225.0, " 36 months", "13.50%", 10.0, "2020-01-05",
          "Current", "car", "NULL", "Cash")],
        LOANS.raw_schema)
    row = clean_feed(raw, LOANS, "2027-01-01 00:00:00").first()
    import hashlib
    assert row.loan_key == hashlib.sha256(b"nullM117225.0").hexdigest()
    assert row.loan_id is None and row.title == "NULL" and row.term == 36
    assert row.issue_date == dt.date(2020, 1, 5)


def test_account_key_after_null_replacement(spark):
    raw = spark.createDataFrame(
        [("null", "M1", "L1", "A", "A1", "x", "n/a", "OWN", 1.0, "v", 2.0, "Individual", None,
          "null")], ACCOUNTS.raw_schema)
    row = clean_feed(raw, ACCOUNTS).first()
    assert row.account_key is None and row.employee_experience is None
    assert row.verification_status_joint is None


def test_customer_cleaning_keeps_everything(spark):
    raw = spark.createDataFrame([("C1", "M1", "null", " Ann", "true", 23, "texas", None)] * 2,
                                CUSTOMERS.raw_schema)
    rows = clean_feed(raw, CUSTOMERS).collect()
    assert len(rows) == 2
    assert rows[0].first_name == "null" and rows[0].last_name == " Ann"
    import hashlib
    assert rows[0].customer_key == hashlib.sha256(b"M123texas").hexdigest()
    nulls = spark.createDataFrame([("C2", "M2", "a", "b", "TRUE", None, "S", "X")],
                                  CUSTOMERS.raw_schema)
    assert clean_feed(nulls, CUSTOMERS).first().customer_key is None


def test_publish_twice_keeps_one_copy(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.001"
    out = {r.table_name: r.row_count for r in
           jobs.publish_results_rerun(spark, root, db="pub_test", store_root=work_dir).collect()}
    assert out["customers_loan_score"] == jobs.scorecard_rows(spark, root).count()
    again = {r.table_name: r.row_count for r in
             jobs.publish_results_rerun(spark, root, db="pub_test", store_root=work_dir,
                                        runs=1).collect()}
    assert again == out


def test_drops_backfill_is_rerunnable(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.001"
    first = jobs.customer_drops_backfill(spark, root, dt.date(2026, 10, 1), dt.date(2026, 10, 31),
                                         store_root=work_dir).collect()
    wider = jobs.customer_drops_backfill(spark, root, dt.date(2026, 10, 15), dt.date(2026, 11, 30),
                                         store_root=work_dir).collect()
    again = jobs.customer_drops_backfill(spark, root, dt.date(2026, 10, 1), dt.date(2026, 11, 30),
                                         store_root=work_dir).collect()
    drops = spark.read.parquet(f"{root}/borrower_drops.parquet")
    want = {r.d: r["count"] for r in drops.select(X.drop_date("drop_file").alias("d"))
            .where(F.col("d") <= dt.date(2026, 11, 30)).groupBy("d").count().collect()}
    assert {r.drop_date: r.rows for r in again} == want
    assert {r.drop_date: r.rows for r in first}.items() <= want.items()
    assert {r.drop_date: r.rows for r in wider}.items() <= want.items()


def test_csv_feed_binds_by_position_and_keeps_bad_fields(spark, work_dir):
    # A made-up loans CSV: header names differ from the schema, one amount is
    # not a number and one row is short.
    path = f"{work_dir}/loans.csv"
    with open(path, "w") as f:
        f.write("a,b,c,d,e,f,g,h,i,j,k,l,m\n")
        f.write("L1,M1,A1,1000.0,1000.0, 36 months,5.5%,50.0,2020-01-05,Current,car,t,Cash\n")
        f.write("L2,M2,A2,oops,2000.0,60 months,null,70.0,2021-02-03,Fully Paid,car,t,Cash\n")
        f.write("L3,M3\n")
    from creditlake.sources.feeds import read_feed
    rows = {r.loan_id: r for r in read_feed(spark, work_dir, LOANS, fmt="csv").collect()}
    assert rows["L1"].term == " 36 months" and rows["L1"].loan_amnt == 1000.0
    assert rows["L2"].loan_amnt is None and rows["L2"].fnd_amt == 2000.0
    assert rows["L3"].mem_id == "M3" and rows["L3"].acc_id is None
    cleaned = {r.loan_id: r for r in clean_feed(read_feed(spark, work_dir, LOANS, fmt="csv"),
                                                 LOANS).collect()}
    assert cleaned["L1"].term == 36 and cleaned["L2"].interest is None


def test_dated_csv_drop_is_the_previous_day(spark, work_dir):
    from creditlake.sources.feeds import read_dated_feed
    # A made-up daily drop file for 3 November 2026.
    with open(f"{work_dir}/customer_drop_03112026.csv", "w") as f:
        f.write("cust_id,mem_id,fst_name,lst_name,prm_status,age,state,country\n")
        f.write("C1,M1,Ann,Lee,TRUE, 42 ,Ohio,United States\n")
    rows = read_dated_feed(spark, work_dir, dt.date(2026, 11, 4), fmt="csv").collect()
    assert [tuple(r) for r in rows] == [("C1", "M1", "Ann", "Lee", "TRUE", " 42 ", "Ohio",
                                         "United States")]
