"""Scorecard rules, weights, grades and join shape on small hand-made borrowers.

All borrowers below are made up for the test.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditlake.feeds import ACCOUNTS, CUSTOMERS, DEFAULTERS, LOANS, PAYMENTS
from creditlake.functions import rules as R
from creditlake.operators import scorecard as SC


def frame(spark, spec, rows):
    """A cleaned table of ``spec`` from dicts; unspecified columns are NULL."""
    names = spec.clean_names
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, spec.clean_schema)


# (member, last paid, total paid, (delinq, records, bankruptcies, enquiries),
#  hardship, status, home, limit, grade, sub-grade, expected score, expected grade)
CASES = [
    ("best", 200, 5000, (0, 0, 0, 0), "N", "Fully Paid", "OWN", 200000, "A", "A1", "3142.5", "A"),
    ("cutoff", 150, 5000, (0, 0, 0, 0), "N", "Current", "RENT", 20000, "D", "D2", "2500", "B"),
    ("typical", 100, 1000, (0, 0, 0, 1), "N", "Current", "RENT", 40000, "B", "B3", "2346.5", "B"),
    ("middling", 120, 5000, (1, 0, 2, 3), "N", "In Grace Period", "MORTGAGE", 25000, "C", "C2",
     "1585", "C"),
    ("late", 50, 1000, (2, 1, 1, 5), "N", "Late (16-30 days)", "RENT", 16000, "D", "D1",
     "1157.5", "D"),
    ("quirks", 10, 1000, (3, 9, 1, 2), "N", "Charged Off", "ANY", 16000, "E", "E5", "818.5", "E"),
    ("worst", None, 0, (6, 6, 6, None), "Y", "Charged Off", None, 10000, "G", "G5", "192.5", "F"),
    ("unscored", 100, 1000, (0, 0, 0, 1), "N", "Late (31-120 days)", "RENT", 40000, "B", "B3",
     None, None),
]


def tables(spark, cases, copies=None):
    copies = copies or {}
    cust, pay, cred, loan, acct = [], [], [], [], []
    for (m, last, total, counts, hard, status, home, limit, grade, sub, *_rest) in cases:
        c = copies.get(m, (1, 1, 1, 1, 1))
        cust += [{"member_id": m, "first_name": "F" + m, "last_name": "L" + m,
                  "state": "S", "country": "X"}] * c[0]
        pay += [{"member_id": m, "loan_id": "L" + m, "installment": 100.0,
                 "last_payment_amount": None if last is None else float(last),
                 "total_payment_recorded": float(total),
                 "funded_amount_investor": 10000.0}] * c[1]
        cred += [{"member_id": m, "loan_id": "L" + m, "defaulters_2yrs": counts[0],
                  "public_records": counts[1], "public_record_bankruptcies": counts[2],
                  "enquiries_6mnths": counts[3], "hardship_flag": hard}] * c[2]
        loan += [{"member_id": m, "loan_id": "L" + m, "funded_amount": 10000.0,
                  "loan_status": status}] * c[3]
        acct += [{"member_id": m, "loan_id": "L" + m, "home_ownership": home,
                  "total_high_credit_limit": float(limit), "grade": grade,
                  "sub_grade": sub}] * c[4]
    return (frame(spark, CUSTOMERS, cust), frame(spark, PAYMENTS, pay),
            frame(spark, DEFAULTERS, cred), frame(spark, LOANS, loan),
            frame(spark, ACCOUNTS, acct))


def test_hand_worked_scores(spark):
    got = {r.member_id: (r.loan_score, r.loan_final_grade)
           for r in SC.score_loans(*tables(spark, CASES)).collect()}
    for case in CASES:
        m, score, grade = case[0], case[-2], case[-1]
        want = None if score is None else Decimal(score)
        assert got[m] == (want, grade), m


def test_components_of_best_and_quirks(spark):
    comps = {r.member_id: r for r in SC.score_components(*tables(spark, CASES)).collect()}
    assert comps["best"].payment_history_pts == Decimal("290")
    assert comps["best"].defaulters_history_pts == Decimal("1732.5")
    assert comps["quirks"].financial_health_pts == Decimal("91")


@pytest.mark.parametrize("copies,rows,all_null,null_score", [
    ((1, 1, 0, 1, 1), 0, 0, 0),
    ((1, 0, 1, 1, 1), 1, 1, 0),
    ((0, 1, 1, 1, 1), 1, 1, 0),
    ((1, 1, 1, 0, 1), 1, 0, 1),
    ((1, 1, 1, 1, 0), 1, 0, 1),
    ((1, 2, 2, 2, 2), 16, 0, 0),
    ((2, 2, 2, 2, 2), 32, 0, 0),
    ((3, 5, 7, 4, 6), 2520, 0, 0),
])
def test_join_shape(spark, copies, rows, all_null, null_score):
    case = [CASES[0]]
    out = SC.score_loans(*tables(spark, case, {"best": copies}))
    assert out.count() == rows
    assert out.where(F.col("member_id").isNull() & F.col("loan_score").isNull()).count() == all_null
    assert out.where(F.col("member_id").isNotNull() & F.col("loan_score").isNull()).count() \
        == null_score


def test_expand_repeats_rows_in_bounded_chunks(spark):
    df = spark.createDataFrame([("a", 10000), ("b", 3), ("c", 4097)], "k string, n long")
    counts = {r.k: r["count"] for r in SC.expand(df, chunk=4096).groupBy("k").count().collect()}
    assert counts == {"a": 10000, "b": 3, "c": 4097}


@pytest.mark.parametrize("a,i,want", [
    (49.0, 100.0, 100), (50.0, 100.0, 250), (99.0, 100.0, 250), (100.0, 100.0, 500),
    (150.0, 100.0, 650), (150.5, 100.0, 800), (None, 100.0, 0), (10.0, None, 0)])
def test_last_payment_boundaries(spark, a, i, want):
    df = spark.createDataFrame([(a, i)], "a double, i double")
    assert df.select(R.last_payment_pts("a", "i")).first()[0] == want


@pytest.mark.parametrize("t,f,want", [
    (5000.0, 10000.0, 650), (4999.0, 10000.0, 500), (0.0, 10000.0, 0), (None, 10000.0, 0),
    (0.0, 0.0, 650), (10.0, None, None), (-5.0, 100.0, None)])
def test_total_payment_boundaries(spark, t, f, want):
    df = spark.createDataFrame([(t, f)], "t double, f double")
    assert df.select(R.total_payment_pts("t", "f")).first()[0] == want


@pytest.mark.parametrize("count,normal,records", [
    (0, 800, 800), (1, 250, 250), (2, 250, 250), (3, 100, 100), (5, 100, 100),
    (6, 0, 100), (None, 0, 100), (-1, None, None)])
def test_count_rules(spark, count, normal, records):
    df = spark.createDataFrame([(count,)], "c int")
    row = df.select(R.delinq_pts("c"), R.public_records_pts("c"),
                    R.public_bankruptcies_pts("c"), R.enq_pts("c")).first()
    assert tuple(row) == (normal, records, normal, normal)


@pytest.mark.parametrize("value,want", [
    ("Fully Paid", 800), ("FULLY PAID ", 800), ("Current", 500), ("In Grace Period", 250),
    ("Late (16-30 days)", 100), ("Late (31-120)", 100), ("Late (31-120 days)", None),
    ("Charged Off", 0), ("Outside credit policy. Status:Charged Off", 0), ("Default", None),
    (None, None)])
def test_status_points(spark, value, want):
    df = spark.createDataFrame([(value,)], "s string")
    assert df.select(R.loan_status_pts("s")).first()[0] == want


@pytest.mark.parametrize("value,want", [
    ("OWN", 800), ("Own", 800), ("UNKNOWN", 800), ("RENT", 500), ("rent", 500),
    ("MORTGAGE", 250), ("ANY", 100), (None, 100), ("OTHER", None), ("NONE", None)])
def test_home_points(spark, value, want):
    df = spark.createDataFrame([(value,)], "h string")
    assert df.select(R.home_pts("h")).first()[0] == want


@pytest.mark.parametrize("flag,want", [("N", 650), ("Y", 250), (None, 250), ("n", None)])
def test_hardship_points(spark, flag, want):
    df = spark.createDataFrame([(flag,)], "h string")
    assert df.select(R.hardship_pts("h")).first()[0] == want


@pytest.mark.parametrize("f,lim,want", [
    (1000.0, 10000.0, 800), (1000.1, 10000.0, 650), (2000.0, 10000.0, 650),
    (3000.0, 10000.0, 500), (5000.0, 10000.0, 250), (7000.0, 10000.0, 100),
    (7000.1, 10000.0, 0), (10.0, 0.0, 0), (None, 100.0, None), (10.0, None, None)])
def test_credit_limit_points(spark, f, lim, want):
    df = spark.createDataFrame([(f, lim)], "f double, l double")
    assert df.select(R.credit_limit_pts("f", "l")).first()[0] == want


def test_grade_points_table(spark):
    rows = [(g, f"{g}{n}") for g in "ABCDE" for n in range(1, 6)]
    rows += [("F", "G3"), ("G", "F1"), ("B", "C3"), (None, "A1"), ("A", None), ("A", "A6")]
    df = spark.createDataFrame(rows, "g string, s string")
    got = {(r.g, r.s): r.p for r in df.select("g", "s", R.grade_pts("g", "s").alias("p")).collect()}
    base = {"A": 800, "B": 650, "C": 500, "D": 250, "E": 100}
    factors = [1, 0.8, 0.6, 0.4, 0.2]
    for g in "ABCDE":
        for n in range(1, 6):
            want = 60 if (g, n) == ("E", 5) else int(round(base[g] * factors[n - 1]))
            assert got[(g, f"{g}{n}")] == want
    assert got[("F", "G3")] == 0 and got[("G", "F1")] == 0
    assert got[("B", "C3")] is None and got[(None, "A1")] is None
    assert got[("A", None)] is None and got[("A", "A6")] is None


def test_custom_card_changes_cutoffs(spark):
    card = R.Scorecard(cutoffs=((3000, "A"), (2000, "B"), (1500, "C"), (1000, "D"), (750, "E")))
    got = {r.member_id: r.loan_final_grade
           for r in SC.score_loans(*tables(spark, CASES[:2]), card=card).collect()}
    assert got == {"best": "A", "cutoff": "B"}
    card2 = R.Scorecard(cutoffs=((3500, "A"), (2000, "B"), (1500, "C"), (1000, "D"), (750, "E")))
    got2 = {r.member_id: r.loan_final_grade
            for r in SC.score_loans(*tables(spark, CASES[:1]), card=card2).collect()}
    assert got2 == {"best": "B"}


def test_hot_member_joins_as_a_few_combinations(spark):
    # A made-up member holding most of all payment rows (20,000 of them).
    case = [CASES[0], CASES[2]]
    customers, payments, defaulters, loans, accounts = tables(spark, case)
    hot = spark.range(20000).select(
        F.lit("best").alias("member_id"), F.lit("Lbest").alias("loan_id"),
        F.lit(100.0).cast("float").alias("installment"),
        (F.col("id") % 3 * 100.0).cast("float").alias("last_payment_amount"),
        F.lit(5000.0).cast("float").alias("total_payment_recorded"),
        F.lit(10000.0).alias("funded_amount_investor"))
    payments = payments.unionByName(hot, allowMissingColumns=True)
    sc = SC.MemberScorecard(customers, payments, defaulters, loans, accounts)
    assert sc.payers.where(F.col("member_id") == "best").count() <= 24
    out = SC.expand(sc.scores)
    assert out.count() == 20002
    assert out.where(F.col("member_id") == "best").count() == 20001


def test_rule_power_matches_all_pairs(spark, data_dir):
    from creditlake.functions.rules import POINT_COLUMNS
    from creditlake.operators import scorecard
    from creditlake.plans import jobs
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        feeds = [jobs.cleaned(spark, root, s) for s in (jobs.PAYMENTS, jobs.DEFAULTERS, jobs.LOANS, jobs.ACCOUNTS)]
        points = {r.loan_id: r for r in scorecard.loan_level_points(*feeds).where("usable").collect()}
        scores = {r.loan_id: r.loan_score for r in jobs.loan_level_scorecard(spark, root).collect()}
        repaid, lost = [], []
        for loan, r in points.items():
            status = (r.loan_status or "").strip(" ").lower().removeprefix("outside credit policy. status:")
            values = {**{c: r[c] for c in POINT_COLUMNS}, "loan_score": scores[loan]}
            (repaid if status == "fully paid" else lost if status in ("charged off", "default") else []).append(values)
        rows = jobs.scorecard_rule_power(spark, root).collect()
        assert {r.rule for r in rows} == {*POINT_COLUMNS, "loan_score"} and len(rows) == 12 and repaid and lost
        for r in rows:
            a, b = ([v[r.rule] for v in kind if v[r.rule] is not None] for kind in (repaid, lost))
            won = sum((x > y) + (x == y) / 2 for x in a for y in b)
            assert (r.repaid, r.lost) == (len(a), len(b))
            assert r.power == (pytest.approx(won / len(a) / len(b)) if a and b else None)
