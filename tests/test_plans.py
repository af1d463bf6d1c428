"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import datetime as dt
import io

import pytest

from creditlake.plans import jobs


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


NO_UDF_JOBS = ["customers_by_place", "premium_member_share", "scorecard_rows",
               "loan_level_scorecard", "investor_exposure", "member_credit_profile",
               "amortization_schedule", "sentinel_text_profile", "unparseable_values_report"]


@pytest.mark.parametrize("name", NO_UDF_JOBS)
def test_no_python_udfs(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("spec", ["CUSTOMERS", "ACCOUNTS", "LOANS", "PAYMENTS", "DEFAULTERS",
                                  "INVESTORS"])
def test_cleaning_is_one_narrow_stage(spark, data_dir, spec):
    text = plan(jobs.cleaned(spark, f"{data_dir}/sf0.001", getattr(jobs, spec)), "simple")
    assert "Exchange" not in text
    assert text.count("FileScan parquet") == 1


def test_drop_filter_reaches_the_scan(spark, data_dir):
    df = jobs.previous_day_customer_drop(spark, f"{data_dir}/sf0.001", dt.date(2026, 11, 4))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(drop_file), EqualTo(drop_file,customer_drop_03112026.csv)]" \
        in text


def test_scorecard_reads_only_the_columns_it_scores(spark, data_dir):
    text = plan(jobs.scorecard_rows(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<mem_id:string,fnd_amt:double,loan_status:string>" in text
    assert "Generate" in text


def test_review_sample_limits_before_the_shuffle(spark, data_dir):
    text = plan(jobs.review_sample_by_grade(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_top_k_is_a_per_partition_top_k(spark, data_dir):
    text = plan(jobs.top_investors_by_funding(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text


def test_loan_reports_read_each_table_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job, tables in ((jobs.loan_book_by_grade, 2), (jobs.issue_vintage_summary, 1), (jobs.members_with_several_loans, 1),
                        (jobs.loan_level_scorecard, 4)):
        assert plan(job(spark, root), "simple").count("FileScan parquet") == tables
