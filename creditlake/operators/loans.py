"""Loan-book reports over the cleaned loans, accounts, credit history and
payments tables.

Cleaned feeds may carry re-sent copies, so most reports first count rows
identical in all columns once (``distinct``). Per-loan picks (newest payment
state, a loan's single grade) are reductions that combine on the map side
(``max_by``, ``min``/``max``) rather than windows, so a loan or member with
very many rows never has to fit in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.columns import normalized_status

PAYMENT_STATE_COLUMNS = ("loan_id", "member_id", "latest_transaction", "funded_amount_investor",
                         "total_payment_recorded", "installment", "last_payment_amount",
                         "last_payment_date", "next_payment_date", "payment_method")

BAD_STATUSES = ("charged off", "default")
OPEN_STATUSES = ("current", "in grace period", "late (16-30 days)", "late (31-120 days)")


def payment_order(prefix: str = "") -> Column:
    """Recency of a payment row: newest payment date (NULL oldest), then transaction.

    The remaining columns break exact ties so the pick is deterministic.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return F.struct(c("last_payment_date").isNotNull(), c("last_payment_date"),
                    c("latest_transaction").isNotNull(), c("latest_transaction"),
                    *[c(n) for n in PAYMENT_STATE_COLUMNS if n not in
                      ("loan_id", "last_payment_date", "latest_transaction")])


def loans_by_term_and_rate(loans: DataFrame, term: int = 36, above: float = 5.0) -> DataFrame:
    """Cleaned loans with the given term and an interest rate strictly above ``above``."""
    return loans.where((F.col("term") == term) & (F.col("interest") > above))


def newest_payment_state(payments: DataFrame) -> DataFrame:
    """The newest payment row per non-NULL loan (one row per loan)."""
    p = payments.where(F.col("loan_id").isNotNull()).select(*PAYMENT_STATE_COLUMNS)
    row = F.struct(*[F.col(c) for c in PAYMENT_STATE_COLUMNS if c != "loan_id"])
    picked = p.groupBy("loan_id").agg(F.max_by(row, payment_order()).alias("s"))
    return picked.select("loan_id", *[F.col(f"s.{c}").alias(c)
                                      for c in PAYMENT_STATE_COLUMNS if c != "loan_id"])


def single_row_per_loan(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per loan: ``cols`` of its row, and whether the loan has exactly one distinct row.

    ``common`` is the value of the first of ``cols`` if all rows of the loan agree on it,
    though they may differ elsewhere.

    The min and max of the whole-row struct (every column of ``df``) agree
    exactly when all rows of the loan are identical, so repeated copies need
    no separate de-duplication; both reductions combine on the map side.
    """
    rest = [c for c in df.columns if c != "loan_id"]
    ordered = cols + [c for c in rest if c not in cols]
    row = F.struct(*[F.col(c) for c in ordered])
    g = df.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.min(row).alias("lo"), F.max(row).alias("hi"))
    low, high = F.col(f"lo.{cols[0]}"), F.col(f"hi.{cols[0]}")
    return g.select("loan_id", F.col("lo").eqNullSafe(F.col("hi")).alias("single"),
                    F.when(low == high, low).alias("common"),
                    *[F.col(f"lo.{c}").alias(c) for c in cols])


def distinct_pair_measures(df: DataFrame, keys: list[str], entity: str,
                           sums: dict[str, str] | None = None,
                           means: dict[str, str] | None = None,
                           counts: dict[str, Column] | None = None) -> DataFrame:
    """Per group: distinct entities, and sums / means over distinct (entity, value) pairs.

    ``counts`` adds the distinct entities with a row that meets a condition.
    Every row emits one value per measure, so the input is read once, and one
    ``distinct`` serves all measures.
    """
    sums, means = sums or {}, means or {}
    counted = {entity + "s": F.lit(True), **(counts or {})}
    values = {**{n: F.when(c, 0.0) for n, c in counted.items()},
              **{n: F.col(c).cast("double") for n, c in {**sums, **means}.items()}}
    pairs = F.array(*[F.struct(F.lit(n).alias("_k"), v.alias("_v")) for n, v in values.items()])
    u = (df.select(*keys, F.col(entity).alias("_e"), F.inline(pairs))
         .where(F.col("_v").isNotNull()).distinct())
    aggs = [F.count(F.when(F.col("_k") == n, F.col("_e"))).alias(n) for n in counted]
    aggs += [F.sum(F.when(F.col("_k") == n, F.col("_v"))).alias(n) for n in sums]
    aggs += [F.avg(F.when(F.col("_k") == n, F.col("_v"))).alias(n) for n in means]
    return u.groupBy(*keys).agg(*aggs)


def loan_book_by_grade(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Loans, funded total and mean interest per (grade, term)."""
    # Every measure is over distinct values, so narrow projections are
    # de-duplicated instead of whole rows.
    ld = (loans.where(F.col("loan_id").isNotNull())
          .select("loan_id", "term", "funded_amount", "interest").distinct())
    ad = accounts.where(F.col("loan_id").isNotNull()).select("loan_id", "grade").distinct()
    j = ld.join(ad, "loan_id", "left")
    m = distinct_pair_measures(j, ["grade", "term"], "loan_id",
                               sums={"funded_total": "funded_amount"},
                               means={"avg_interest": "interest"})
    return m.select("grade", "term", F.col("loan_ids").alias("loans"), "funded_total",
                    "avg_interest")


def issue_vintage_summary(loans: DataFrame) -> DataFrame:
    """Per issue month: loans, funded total and the share that went bad."""
    # Distinct counts and distinct (loan, amount) pairs need no row de-duplication.
    ld = (loans.where(F.col("loan_id").isNotNull())
          .withColumn("issue_month", F.trunc("issue_date", "month")))
    m = distinct_pair_measures(ld, ["issue_month"], "loan_id", sums={"funded_total": "funded_amount"}, counts={
        "bad": normalized_status("loan_status").isin(*BAD_STATUSES), "known": F.col("loan_status").isNotNull()})
    share = F.when(F.col("known") > 0, F.col("bad").cast("double") / F.col("known"))
    return m.select("issue_month", F.col("loan_ids").alias("loans"), "funded_total",
                    share.alias("bad_share"))


def hardship_summary(credit: DataFrame) -> DataFrame:
    d = credit.distinct().where(F.col("hardship_flag") == "Y")
    return d.groupBy("hardship_type").agg(
        F.count_distinct("loan_id").alias("loans"),
        F.avg(F.col("hardship_length").cast("double")).alias("avg_length"),
        F.sum(F.col("hardship_amount").cast("double")).alias("total_amount"))


def loan_to_income_by_grade(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    ld = loans.distinct().where(F.col("loan_id").isNotNull() & F.col("funded_amount").isNotNull())
    ad = accounts.distinct().where(F.col("loan_id").isNotNull() & (F.col("annual_income") > 0))
    j = ld.select("loan_id", "funded_amount").join(
        ad.select("loan_id", "grade", "annual_income"), "loan_id")
    ratio = F.col("funded_amount").cast("double") / F.col("annual_income").cast("double")
    return j.groupBy("grade").agg(F.count(F.lit(1)).alias("pairs"), F.avg(ratio).alias("avg_ratio"))


def amount_quantiles_by_grade(loans: DataFrame, accounts: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of funded amount per grade.

    ``percentile_approx`` keeps a mergeable quantile sketch per group with
    rank error 1/accuracy, combined on the map side.
    """
    ld = loans.distinct().where(F.col("loan_id").isNotNull() & F.col("funded_amount").isNotNull())
    ad = accounts.distinct().where(F.col("loan_id").isNotNull())
    j = ld.select("loan_id", "funded_amount").join(ad.select("loan_id", "grade"), "loan_id")
    q = F.percentile_approx(F.col("funded_amount").cast("double"),
                            [0.5, 0.9, 0.99], accuracy)
    g = j.groupBy("grade").agg(F.count(F.lit(1)).alias("pairs"), q.alias("q"))
    return g.select("grade", "pairs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def top_employer_titles(accounts: DataFrame, k: int = 20) -> DataFrame:
    """The k most common normalised job titles, counted exactly.

    Titles are trimmed, inner white space collapsed and lower-cased. The
    count is a map-side-combined aggregation and the top k a per-partition
    top-k merge, so counts are exact at no more cost than a sketch.
    """
    # All white space, non-breaking and ideographic spaces included.
    title = F.lower(F.trim(F.regexp_replace("employee_designation", r"(?U)\s+", " ")))
    raw = F.col("employee_designation")
    t = accounts.where(raw.isNotNull() & (raw != "null")).select(title.alias("title")) \
        .where(F.col("title") != "")
    counts = t.groupBy("title").agg(F.count(F.lit(1)).alias("accounts"))
    top = counts.orderBy(F.col("accounts").desc(), F.col("title")).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("accounts").desc(), F.col("title"))
    return top.select("title", "accounts", F.row_number().over(w).cast("int").alias("rank"))


def overdue_open_loans(payments: DataFrame, loans: DataFrame,
                       as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    state = newest_payment_state(payments).select("loan_id", "next_payment_date")
    single = single_row_per_loan(loans, ["member_id", "loan_status"]).where("single")
    s = F.lower(F.trim(F.col("loan_status")))
    j = single.join(state, "loan_id")
    cutoff = F.lit(as_of).cast("date")
    return j.where(s.isin(*OPEN_STATUSES) & (F.col("next_payment_date") < cutoff)).select(
        "loan_id", "member_id", "loan_status", "next_payment_date",
        F.datediff(cutoff, F.col("next_payment_date")).cast("int").alias("days_overdue"))


def member_credit_profile(loans: DataFrame, accounts: DataFrame, credit: DataFrame) -> DataFrame:
    """One row per borrower; every measure is a distinct count, distinct-pair sum or maximum,
    so repeated rows need no de-duplication."""
    ld = loans.where(F.col("member_id").isNotNull())
    base = ld.groupBy("member_id").agg(F.count_distinct("loan_id").alias("loans"))
    funded = (ld.select("member_id", "loan_id", "funded_amount").distinct()
              .groupBy("member_id").agg(F.sum("funded_amount").alias("funded_total")))
    grade_rank = F.when(F.col("grade").isin(*"ABCDEFG"), F.col("grade"))
    worst = (accounts.where(F.col("member_id").isNotNull()).groupBy("member_id")
             .agg(F.max(grade_rank).alias("worst_grade")))
    hist = (credit.where(F.col("member_id").isNotNull()).groupBy("member_id")
            .agg(F.max("defaulters_2yrs").alias("max_delinquencies"),
                 F.max((F.col("hardship_flag") == "Y").cast("int")).alias("hs")))
    out = (base.join(funded, "member_id", "left").join(worst, "member_id", "left")
           .join(hist, "member_id", "left"))
    return out.select("member_id", "loans", "funded_total", "worst_grade", "max_delinquencies",
                      (F.coalesce(F.col("hs"), F.lit(0)) == 1).alias("any_hardship"))


def status_points_coverage(loans: DataFrame) -> DataFrame:
    g = loans.groupBy("loan_status").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("loan_status", "rows", R.loan_status_pts("loan_status").alias("loan_status_pts"))


def amortization_schedule(loans: DataFrame) -> DataFrame:
    """Monthly repayment schedule of every loan with usable terms.

    Closed forms make every month independent: with r the monthly rate,
    B(k) = F(1+r)^k - P((1+r)^k - 1)/r (or F - kP when r = 0), so the
    schedule is one generator per loan with no sequential state and no
    shuffle beyond the per-loan de-duplication.
    """
    cols = ["member_id", "funded_amount", "term", "interest", "issue_date"]
    single = single_row_per_loan(loans, cols).where("single")
    usable = single.where((F.col("term") > 0) & (F.col("interest") >= 0)
                          & F.col("issue_date").isNotNull() & (F.col("funded_amount") > 0))
    r = F.col("interest").cast("double") / 1200
    fa = F.col("funded_amount").cast("double")
    n = F.col("term")
    pay = F.when(r == 0, fa / n).otherwise(fa * r / (1 - F.pow(1 + r, -n)))
    base = usable.select("loan_id", "issue_date", r.alias("r"), fa.alias("fa"), n.alias("n"),
                         pay.alias("pmt"))
    k = F.col("payment_no")
    months = base.select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("payment_no"))
    rr, f, p = F.col("r"), F.col("fa"), F.col("pmt")

    def balance(m: Column) -> Column:
        g = F.pow(1 + rr, m)
        return F.when(rr == 0, f - m * p).otherwise(f * g - p * (g - 1) / rr)

    prev = balance(k - 1)
    interest_due = rr * prev
    return months.select(
        "loan_id", k.cast("int").alias("payment_no"),
        F.add_months(F.col("issue_date"), k).alias("due_date"),
        interest_due.alias("interest_due"), (p - interest_due).alias("principal_due"),
        balance(k).alias("closing_balance"))
