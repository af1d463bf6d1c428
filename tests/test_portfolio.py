"""Jobs that load and publish several tables, and the reports built on them."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from creditlake import __main__ as command_line
from creditlake.functions import rules
from creditlake.functions.rules import PointScale, Scorecard
from creditlake.operators import scorecard
from creditlake.plans import jobs

AT = "2027-01-05 02:00:00"


def test_daily_run_publishes_its_own_load_and_repeats_safely(spark, data_dir, tmp_path):
    root, store = f"{data_dir}/sf0.001", str(tmp_path)
    jobs.clean_customers_feed(spark, root, "2027-01-04 02:00:00", store)
    first = sorted(jobs.daily_lending_run(spark, root, AT, "daily_test", store).collect())
    assert sorted(jobs.daily_lending_run(spark, root, AT, "daily_test", store).collect()) == first
    places = spark.table("daily_test.customers_by_place")
    assert sorted(places.collect(), key=str) == sorted(jobs.customers_by_place(spark, root).collect(), key=str)
    assert dict(map(tuple, first))["customers_loan_score"] == jobs.scorecard_rows(spark, root).count()


def test_customer_master_merges_again_without_change(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    first = sorted(jobs.customer_master(spark, root, str(tmp_path)).collect(), key=str)
    assert sorted(jobs.customer_master(spark, root, str(tmp_path)).collect(), key=str) == first


def test_drops_backfill_takes_open_ranges(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    rows = {r.drop_date: r.rows for r in jobs.customer_drops_backfill(spark, root).collect()}
    middle = sorted(rows)[len(rows) // 2]
    upto = {r.drop_date: r.rows for r in jobs.customer_drops_backfill(spark, root, to_date=middle, store_root=str(tmp_path)).collect()}
    rest = {r.drop_date: r.rows for r in jobs.customer_drops_backfill(spark, root, from_date=middle, store_root=str(tmp_path)).collect()}
    assert len(rows) > 50 and {**upto, **rest} == rows and upto.keys() & rest.keys() == {middle}


def test_policy_change_counts_every_row_once(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root, changed = f"{data_dir}/{folder}", rules.PROPOSED_CARD
        def grades(card):
            return {r[0]: r[1] for r in jobs.scorecard_rows(spark, root, card).groupBy("loan_final_grade").count().collect()}
        def sums(rows, column):
            return {g: sum(r.scorecard_rows for r in rows if r[column] == g) for g in {r[column] for r in rows}}
        rows = jobs.scorecard_policy_change(spark, root).collect()
        assert sums(rows, "old_grade") == grades(rules.DEFAULT_CARD) and sums(rows, "new_grade") == grades(changed)
        assert any(r.old_grade != r.new_grade for r in rows)
        same = jobs.scorecard_policy_change(spark, root, changed=rules.DEFAULT_CARD).collect()
        assert all(r.old_grade == r.new_grade for r in same)


def test_sql_reads_the_cleaned_feeds(spark, data_dir):
    root = f"{data_dir}/odd"
    row, = jobs.query_feeds(spark, root, "SELECT count(*) AS n, count(l.interest) AS rates FROM loans l").collect()
    loans = jobs.cleaned(spark, root, jobs.LOANS)
    assert (row.n, row.rates) == (loans.count(), loans.where("interest IS NOT NULL").count())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_member_overlaps_are_within_their_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    sets = lambda spec, *by: {tuple(r[:-1]): set(r[-1]) for r in jobs.cleaned(spark, root, spec).groupBy(*by).agg(F.collect_set("member_id")).collect()}
    places, grades = sets(jobs.CUSTOMERS, "country", "state"), sets(jobs.ACCOUNTS, "grade")
    rows = jobs.approx_members_by_place_and_grade(spark, root).collect()
    assert len(rows) == len(places) * len(grades)
    for r in rows:
        a, b = places[r.country, r.state], grades[r.grade,]
        for got, exact in ((r.with_grade, len(a & b)), (r.without_grade, len(a - b))):
            assert abs(got - exact) <= max(2, 0.04 * (exact * len(a | b)) ** 0.5)


def test_member_skew_adds_up_to_the_scorecard(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    skew = jobs.scorecard_member_skew(spark, root).collect()
    assert sum(r.expanded_rows for r in skew) == jobs.scorecard_rows(spark, root).count()
    assert all(1 <= r.combinations <= r.expanded_rows <= r.combinations * r.largest_combination for r in skew)
    assert {(r.member_id, r.scorecard_rows) for r in jobs.scorecard_member_fanout(spark, root).collect()} == {
        (r.member_id, r.expanded_rows) for r in skew if r.member_id is not None}


def test_member_skew_counts_scores_without_names(spark, data_dir):
    root = f"{data_dir}/odd"
    skew = jobs.scorecard_member_skew(spark, root)
    want = {}
    for r in jobs._scorecard(spark, root, rules.DEFAULT_CARD).scores_keyed.collect():
        rows = want.setdefault(r.d_member, {})
        rows[r[1:-1]] = rows.get(r[1:-1], 0) + r.n
    assert {tuple(r) for r in skew.collect()} == {(m, sum(rows.values()), len(rows), max(rows.values())) for m, rows in want.items()}
    # Names beside every score of a member would fill a task's memory.
    plan = skew._jdf.queryExecution().optimizedPlan().toString().splitlines()
    by_score = [line.split("], [")[0] for line in plan if "Aggregate [" in line and "loan_score" in line.split("], [")[0]]
    assert by_score and not any("first_name" in keys for keys in by_score)


def test_member_skew_deals_members_over_all_tasks(spark):
    ids = [None, *(f"M{i}" for i in range(200))]
    rows = lambda *columns: spark.createDataFrame([(i,) for i in ids], "member_id string").selectExpr("member_id", *columns)
    sc = scorecard.MemberScorecard(
        rows("'Ann' AS first_name", "'Lee' AS last_name", "'Ohio' AS state", "'United States' AS country"),
        rows("10D AS last_payment_amount", "10D AS installment", "50D AS total_payment_recorded", "100D AS funded_amount_investor"),
        rows("0 AS defaulters_2yrs", "0 AS public_records", "0 AS public_record_bankruptcies", "0 AS enquiries_6mnths", "'N' AS hardship_flag"),
        rows("'Current' AS loan_status", "100D AS funded_amount"),
        rows("'OWN' AS home_ownership", "'A' AS grade", "'A1' AS sub_grade", "900D AS total_high_credit_limit"))
    got = scorecard.member_skew(sc).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((tuple(r[:4]) for r in got), key=str) == sorted(((i, 1, 1, 1) for i in ids), key=str)
    assert len({r.task for r in got}) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_grade_points_follow_the_scale():
    card = Scorecard(points=PointScale(0, 200, 500, 1000, 1300, 1600))
    assert card.grade_points()["E5"] == 120 and Scorecard().grade_points()["E5"] == 60
    assert replace(card, points=PointScale(very_bad=101)).grade_points()["E2"] * 10 == 808


def test_refitted_weights_ignore_status_points(spark, data_dir, monkeypatch):
    fit = lambda: [(r.component, round(r.fitted_weight, 6)) for r in jobs.score_weight_fit(spark, f"{data_dir}/sf0.001").collect()]
    before = fit()
    monkeypatch.setattr(rules, "loan_status_pts", lambda *_: F.lit(7))
    assert fit() == before


def test_command_line_passes_load_options(tmp_path, monkeypatch, spark):
    seen = {}

    def clean_all_feeds(spark, root, at=None, store_root=None):
        seen.update(root=root, at=at, store_root=store_root)
        return spark.range(1)

    monkeypatch.setattr(jobs, "clean_all_feeds", clean_all_feeds)
    monkeypatch.setattr(command_line, "job_names", lambda: ["clean_all_feeds", "customers_by_place"])
    command_line.main(["run", "clean_all_feeds", "raw", "--at", AT, "--store-root", str(tmp_path)])
    assert seen == {"root": "raw", "at": AT, "store_root": str(tmp_path)}
    with pytest.raises(SystemExit):
        command_line.main(["run", "customers_by_place", "raw", "--at", AT])
