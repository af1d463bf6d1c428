"""Jobs without reference SQL, checked against brute-force Python on small tables."""

import hashlib
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditlake.feeds import CUSTOMERS, FEEDS, LOANS, RAW_TABLES
from creditlake.operators import models as M
from creditlake.operators import quality as Q
from creditlake.plans import jobs


def raw(data_dir, folder, table) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{folder}/{table}.parquet")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_coinvestment_groups_match_union_find(spark, data_dir, folder):
    got = {r.investor_id: (r.group_id, r.group_size)
           for r in jobs.investor_coinvestment_groups(spark, f"{data_dir}/{folder}").collect()}
    stakes = raw(data_dir, folder, "loan_investors")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_investor = {}
    for inv, loan in zip(stakes.investor_id, stakes.loan_id):
        find(inv)
        if loan is None:
            continue
        if loan in first_investor:
            a, b = find(first_investor[loan]), find(inv)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_investor[loan] = inv
    groups = {}
    for i in list(parent):
        groups.setdefault(find(i), []).append(i)
    want = {m: (min(ms), len(ms)) for ms in groups.values() for m in ms}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_members_within_bounds(spark, data_dir, folder):
    got = {(r.country, r.state): r.members
           for r in jobs.approx_members_by_state(spark, f"{data_dir}/{folder}").collect()}
    b = raw(data_dir, folder, "borrowers")
    exact = b.groupby(["country", "state"], dropna=False)["mem_id"].nunique()
    want = {(None if pd.isna(k[0]) else k[0], None if pd.isna(k[1]) else k[1]): v
            for k, v in exact.items()}
    assert set(got) == set(want)
    for k, v in want.items():
        bound = 1 if v < 20 else 0.05 * v
        assert abs(got[k] - v) <= bound, k


def test_amount_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = jobs.approx_amount_quantiles_by_grade(spark, root).collect()
    loans = jobs.cleaned(spark, root, LOANS).distinct()
    accts = jobs.cleaned(spark, root, jobs.ACCOUNTS).distinct()
    pairs = (loans.where(F.col("loan_id").isNotNull() & F.col("funded_amount").isNotNull())
             .select("loan_id", "funded_amount")
             .join(accts.where(F.col("loan_id").isNotNull()).select("loan_id", "grade"), "loan_id")
             .toPandas())
    for r in rows:
        vals = sorted(pairs[pairs.grade.isna()].funded_amount if r.grade is None
                      else pairs[pairs.grade == r.grade].funded_amount)
        m = len(vals)
        assert r.pairs == m
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * m + 1e-9


def test_top_employer_titles_exact(spark, data_dir):
    root = f"{data_dir}/odd"
    got = jobs.approx_top_employer_titles(spark, root).collect()
    a = raw(data_dir, "odd", "loan_accounts").emp_title
    titles = [re.sub(r"\s+", " ", t.strip()).lower() for t in a
              if t is not None and t != "null" and t.strip() != ""]
    titles = [t for t in titles if t]
    counts = pd.Series(titles).value_counts()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r.title, r.accounts, r.rank) for r in got] == [
        (t, c, i + 1) for i, (t, c) in enumerate(ranked)]


def test_amortization_balances(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    sched = jobs.amortization_schedule(spark, root)
    per_loan = sched.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("months"), F.sum("principal_due").alias("principal"),
        F.max_by("closing_balance", "payment_no").alias("last_balance"),
        F.max("payment_no").alias("last_no")).collect()
    loans = {r.loan_id: r for r in jobs.cleaned(spark, root, LOANS).distinct().collect()}
    assert per_loan
    for r in per_loan:
        loan = loans[r.loan_id]
        assert r.months == r.last_no == loan.term
        assert abs(r.last_balance) < 1e-6
        assert abs(r.principal - loan.funded_amount) < 1e-6
    first = sched.where(F.col("payment_no") == 1).first()
    loan = loans[first.loan_id]
    rate = float(loan.interest) / 1200
    assert abs(first.interest_due - loan.funded_amount * rate) < 1e-6


def test_sentinel_profile_counts(spark, data_dir):
    got = {(r.table_name, r.column_name): (r.null_text_rows, r.other_case_rows, r.null_rows)
           for r in jobs.sentinel_text_profile(spark, f"{data_dir}/odd").collect()}
    for table in RAW_TABLES:
        df = raw(data_dir, "odd", table)
        for col in df.columns:
            if df[col].dtype != object or not df[col].map(lambda v: v is None or isinstance(v, str)).all():
                continue
            v = df[col]
            exact = int((v == "null").sum())
            other = int(v.map(lambda s: s is not None and s.strip(" ").lower() == "null"
                              and s != "null").sum())
            assert got[(table, col)] == (exact, other, int(v.isna().sum())), (table, col)


def test_quarantine_reasons(spark, data_dir, work_dir):
    root = f"{data_dir}/odd"
    got = pd.DataFrame([r.asDict() for r in
                        jobs.raw_feed_quarantine(spark, root, store_root=work_dir).collect()])
    missing = got[got.reason == "missing"].groupby(["feed", "column_name"]).size().to_dict()
    for spec in FEEDS:
        df = raw(data_dir, "odd", spec.table)
        for col in spec.not_null_columns:
            v = df[col]
            want = int((v.isna() | (v.astype(object) == "null")).sum())
            assert missing.get((spec.feed, col), 0) == want, (spec.feed, col)
    loans = raw(data_dir, "odd", "loans")
    bad_terms = loans.term.map(lambda t: t is not None and t != "null" and
                               re.fullmatch(r" *[+-]?\d+ *", t.replace("months", "")) is None)
    assert len(got[(got.feed == "loans") & (got.column_name == "term")]) == int(bad_terms.sum())


def test_key_collisions_found(spark):
    # Made-up customers: (M1, 23) and (M12, 3) in one state hash to the same key.
    rows = [("C1", "M1", "a", "b", "TRUE", 23, "S", "X"), ("C2", "M12", "a", "b", "TRUE", 3, "S", "X"),
            ("C3", "M2", "a", "b", "TRUE", 40, "S", "X")]
    df = spark.createDataFrame(rows, CUSTOMERS.raw_schema)
    got = Q.key_collisions(CUSTOMERS, df).collect()
    assert [(r.feed, r.key, r.triples) for r in got] == [
        ("customers", hashlib.sha256(b"M123S").hexdigest(), 2)]


def test_default_risk_model_quality(spark, data_dir):
    # A write counted with an observation first: scoring must still ship.
    jobs.clean_all_feeds(spark, f"{data_dir}/sf0.001").collect()
    scored = jobs.default_risk_model(spark, f"{data_dir}/sf0.01")
    assert scored.where(~F.col("default_probability").between(0, 1)).count() == 0
    assert M.auc(scored, "default_probability") >= 0.68
    held = scored.select(M.is_held_out().alias("h")).where(~F.col("h")).count()
    assert held == 0


def test_weight_fit_and_segments(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    w = jobs.score_weight_fit(spark, root).collect()
    assert len(w) == 3 and abs(sum(r.fitted_weight for r in w) - 1) < 1e-9
    seg = jobs.borrower_segments(spark, root, k=4)
    members = jobs.cleaned(spark, root, LOANS).where(F.col("member_id").isNotNull()) \
        .select("member_id").distinct().count()
    assert seg.count() == members == seg.select("member_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_issue_month_needs_one_known_month(spark):
    # Made-up loans: one with a single month, one with two months, one with an
    # unknown date beside a known one.
    from creditlake.operators.investors import loan_issue_months
    import datetime as dt
    rows = [("L1", dt.date(2020, 1, 5)), ("L1", dt.date(2020, 1, 20)),
            ("L2", dt.date(2020, 1, 5)), ("L2", dt.date(2020, 2, 5)),
            ("L3", dt.date(2020, 3, 5)), ("L3", None)]
    df = spark.createDataFrame(rows, "loan_id string, issue_date date")
    got = {r.loan_id: r.issue_month for r in loan_issue_months(df).collect()}
    assert got == {"L1": dt.date(2020, 1, 1), "L2": None, "L3": None}


def test_coinvestment_groups_follow_long_chains_and_odd_stakes(spark):
    from creditlake.operators.investors import coinvestment_groups
    chain = [(f"L{k}", f"I{k + d:04d}") for k in range(500) for d in (0, 1)]
    odd = [("X", "alone"), ("X", "alone"), (None, "no loan"), (None, "no loan either"), ("L3", None)]
    stakes = spark.createDataFrame(chain + odd, "loan_id string, investor_id string")
    got = {r.investor_id: (r.group_id, r.group_size) for r in coinvestment_groups(spark, stakes).collect()}
    assert got == {f"I{k:04d}": ("I0000", 501) for k in range(501)} | {n: (n, 1) for n in ("alone", "no loan", "no loan either")}
    assert coinvestment_groups(spark, stakes.where("false")).count() == 0
