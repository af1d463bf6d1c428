"""The member-joined borrower scorecard and its stages.

Shape of the result. Payments join customers on the member (payers); every
credit-history row then takes each payer row of its member, or one row of
NULL payer columns when there is none; each of those rows takes every loan
and every account row of the payer's member (NULLs when none). So a member
with c customer, p payment, d credit, l loan and a account rows yields
c*p*d*max(l,1)*max(a,1) rows, or d rows of NULLs when c*p is zero.

How it runs. Every rule but the credit-limit rule reads one table, so each
input is scored first and reduced to its distinct (member, points)
combinations with a multiplicity ``n``. The joins then work on those
combinations: a member with a million identical rows joins one combination
with n = 1e6, so the shuffles carry small numbers, not text, and a hot
member does not inflate the join. The rows are expanded from ``n`` only at
the end (``expand``), which also spreads very large multiplicities over
many tasks. Reports that only count or average (grade mix, histograms,
rule NULL counts, percentiles) aggregate the compact form with ``n`` as a
weight and never expand at all.

All joins use the credit row's member as key, with "has a payer" as an
extra join condition, so one hash partitioning on the member serves all
three joins. Credit rows with a NULL member match nothing; they bypass the
joins and are added back at the end, so they cannot pile into one task.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.columns import normalized_status
from ..functions.rules import DEFAULT_CARD, Scorecard
from ..session import saved
from .loans import BAD_STATUSES

PAYER_COLUMNS = ("member_id", "first_name", "last_name", "state", "country")
SCORE_COLUMNS = PAYER_COLUMNS + ("loan_score", "loan_final_grade")
COMPONENT_COLUMNS = ("payment_history_pts", "defaulters_history_pts", "financial_health_pts")

# Largest array built while expanding multiplicities back into rows.
EXPAND_CHUNK = 4096


def compact(df: DataFrame, cols: list[str] | tuple[str, ...], n: str = "n") -> DataFrame:
    """Distinct rows of ``cols`` with their multiplicity (map-side combined)."""
    if n in df.columns:
        return df.groupBy(*cols).agg(F.sum(n).alias(n))
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(n))


def expand(df: DataFrame, n: str = "n", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``n`` times and drop ``n``.

    Each row first becomes ceil(n / chunk) pieces. The pieces are dealt out
    evenly, and each then yields at most ``chunk`` copies. So neither a row
    with a large n nor a task full of them emits most of the result. The
    number of partitions is given, as adaptive execution would otherwise
    merge the small pieces into one task.
    """
    cols = [c for c in df.columns if c != n]
    pieces = df.select(*cols, F.col(n),
                       F.explode(F.sequence(F.lit(0).cast("long"),
                                            F.floor((F.col(n) - 1) / chunk).cast("long")))
                       .alias("_p"))
    size = F.least(F.lit(chunk).cast("long"), F.col(n) - F.col("_p") * chunk)
    conf = df.sparkSession.conf
    pieces = pieces.repartition(int(conf.get("spark.sql.shuffle.partitions")), *cols, F.col(n), "_p")
    return pieces.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_i")) \
        .drop("_i")


def _product(*cols: str | Column) -> Column:
    out = None
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out = c if out is None else out * c
    return out


@dataclass
class MemberScorecard:
    """Compact stages of the member-joined scorecard over cleaned tables."""

    customers: DataFrame
    payments: DataFrame
    defaulters: DataFrame
    loans: DataFrame
    accounts: DataFrame
    card: Scorecard = DEFAULT_CARD
    # With a second card, all points are pairs (now, changed), so that each row can be graded by both.
    changed: Scorecard | None = None

    def _pts(self, rule, *values) -> Column:
        now = rule(*values, self.card)
        return now if self.changed is None else F.struct(now.alias("now"), rule(*values, self.changed).alias("changed"))

    def for_payments(self, payments: DataFrame) -> MemberScorecard:
        """The same scorecard over other payments. It shares the credit, loan and account points, which this one saves once."""
        if "fixed_points" not in self.__dict__:
            self.fixed_points = saved(self._credit_points(), "credit-points"), saved(self.loan_account_points, "loan-points")
        other = replace(self, payments=payments)
        other._credit, other.loan_account_points = self.fixed_points
        return other

    # ----------------------------------------------------------- payers
    @cached_property
    def payers(self) -> DataFrame:
        """Payer combinations: customer columns, R1, R2 and multiplicity n."""
        pays = compact(
            self.payments.where(F.col("member_id").isNotNull()).select(
                "member_id",
                self._pts(R.last_payment_pts, "last_payment_amount", "installment")
                .alias("last_payment_pts"),
                self._pts(R.total_payment_pts, "total_payment_recorded", "funded_amount_investor")
                .alias("total_payment_pts")),
            ["member_id", "last_payment_pts", "total_payment_pts"]).withColumnRenamed("n", "n_p")
        custs = compact(
            self.customers.where(F.col("member_id").isNotNull()).select(*PAYER_COLUMNS),
            PAYER_COLUMNS).withColumnRenamed("n", "n_c")
        joined = pays.join(custs, "member_id")
        return joined.select(*PAYER_COLUMNS, "last_payment_pts", "total_payment_pts",
                             _product("n_p", "n_c").alias("n"))

    # -------------------------------------------------- default history
    def _credit_points(self) -> DataFrame:
        return compact(self.defaulters.select(
            F.col("member_id").alias("d_member"),
            self._pts(R.delinq_pts, "defaulters_2yrs").alias("delinq_pts"),
            self._pts(R.public_records_pts, "public_records").alias("public_records_pts"),
            self._pts(R.public_bankruptcies_pts, "public_record_bankruptcies")
            .alias("public_bankruptcies_pts"),
            self._pts(R.enq_pts, "enquiries_6mnths").alias("enq_pts"),
            self._pts(R.hardship_pts, "hardship_flag").alias("hardship_pts")),
            ["d_member", *R.DEFAULT_POINTS])

    @cached_property
    def _credit(self) -> DataFrame:
        return self._credit_points()

    @cached_property
    def defaults_keyed(self) -> DataFrame:
        """Credit combinations with a non-NULL member, each with its payer rows.

        Keeps ``d_member`` (the credit row's member) and ``matched`` for the
        later joins; ``n`` multiplies credit and payer multiplicities.
        """
        credit = self._credit.where(F.col("d_member").isNotNull()).withColumnRenamed("n", "n_d")
        payers = self.payers.withColumnRenamed("n", "n_pay")
        j = credit.join(payers, credit["d_member"] == payers["member_id"], "left")
        return j.select(
            "d_member", F.col("member_id").isNotNull().alias("matched"),
            *[payers[c] for c in PAYER_COLUMNS], "last_payment_pts", "total_payment_pts",
            *R.DEFAULT_POINTS,
            (F.col("n_d") * F.coalesce(F.col("n_pay"), F.lit(1))).alias("n"))

    def _null_member_credit(self) -> DataFrame:
        """Credit combinations with a NULL member (``d_member``): no payer, loan or account."""
        credit = self._credit.where(F.col("d_member").isNull())
        return credit.select(
            "d_member", *[F.lit(None).cast("string").alias(c) for c in PAYER_COLUMNS],
            *(F.lit(None).cast(self.payers.schema[c].dataType).alias(c) for c in R.PAYMENT_POINTS),
            *R.DEFAULT_POINTS, "n")

    @cached_property
    def defaults(self) -> DataFrame:
        """Default-history combinations (payer columns, R1-R7, n)."""
        keyed = self.defaults_keyed.select(*PAYER_COLUMNS, *R.PAYMENT_POINTS,
                                           *R.DEFAULT_POINTS, "n")
        return keyed.unionByName(self._null_member_credit().drop("d_member"))

    # ------------------------------------------------- financial health
    @cached_property
    def loan_account_points(self) -> DataFrame:
        """Financial points of each member's loans with its accounts, with multiplicity n_o.

        Amounts and limits meet here, member by member, and only their points go into the
        join with the payers. A member without loans, or without accounts, keeps the other's rows.
        """
        loans = compact(self.loans.where(F.col("member_id").isNotNull()).select(
            F.col("member_id").alias("l_member"),
            self._pts(R.loan_status_pts, "loan_status").alias("loan_status_pts"),
            F.col("funded_amount").cast("double").alias("funded_amount")),
            ["l_member", "loan_status_pts", "funded_amount"]).withColumnRenamed("n", "n_l")
        accts = compact(self.accounts.where(F.col("member_id").isNotNull()).select(
            F.col("member_id").alias("a_member"),
            self._pts(R.home_pts, "home_ownership").alias("home_pts"),
            self._pts(R.grade_pts, "grade", "sub_grade").alias("grade_pts"),
            F.col("total_high_credit_limit").cast("double").alias("credit_limit")),
            ["a_member", "home_pts", "grade_pts", "credit_limit"]).withColumnRenamed("n", "n_a")
        both = loans.join(accts, loans["l_member"] == accts["a_member"], "full").select(
            F.coalesce("l_member", "a_member").alias("o_member"), "loan_status_pts",
            F.when(F.col("a_member").isNull(), self._pts(R.home_pts, F.lit(None).cast("string"))).otherwise(F.col("home_pts")).alias("home_pts"),
            self._pts(R.credit_limit_pts, "funded_amount", "credit_limit").alias("credit_limit_pts"), "grade_pts",
            _product(F.coalesce("n_l", F.lit(1)), F.coalesce("n_a", F.lit(1))).alias("n"))
        return compact(both, ["o_member", *R.FINANCIAL_POINTS]).withColumnRenamed("n", "n_o")

    @cached_property
    def financial_keyed(self) -> DataFrame:
        """All eleven points per combination, with multiplicity n and the
        credit row's member as ``d_member`` (NULL for NULL-member credit rows)."""
        d, own = self.defaults_keyed, self.loan_account_points
        j = d.join(own, (d["d_member"] == own["o_member"]) & d["matched"], "left")
        no_account_home = self._pts(R.home_pts, F.lit(None).cast("string"))
        keyed = j.select(
            "d_member", *PAYER_COLUMNS, *R.PAYMENT_POINTS, *R.DEFAULT_POINTS, "loan_status_pts",
            F.when(F.col("o_member").isNull(), no_account_home).otherwise(F.col("home_pts")).alias("home_pts"),
            "credit_limit_pts", "grade_pts", _product(F.col("n"), F.coalesce(F.col("n_o"), F.lit(1))).alias("n"))
        nulls = self._null_member_credit().select(
            "d_member", *PAYER_COLUMNS, *R.PAYMENT_POINTS, *R.DEFAULT_POINTS,
            *(F.lit(None).cast(keyed.schema[c].dataType).alias(c) if c != "home_pts" else no_account_home.alias(c)
              for c in R.FINANCIAL_POINTS), "n")
        return keyed.unionByName(nulls)

    @cached_property
    def financial(self) -> DataFrame:
        """All eleven points per combination, with multiplicity n."""
        return self.financial_keyed.drop("d_member")

    # --------------------------------------------------- score and grade
    def _components(self, source: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        card = self.card
        return source.select(
            *extra, *PAYER_COLUMNS,
            R.payment_history_pts(card).alias("payment_history_pts"),
            R.defaulters_history_pts(card).alias("defaulters_history_pts"),
            R.financial_health_pts(card).alias("financial_health_pts"), "n")

    def _scores(self, comps: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        score = R.total_score(*COMPONENT_COLUMNS)
        return comps.select(
            *extra, *PAYER_COLUMNS, score.alias("loan_score"),
            R.final_grade(score, self.card).alias("loan_final_grade"), "n")

    @cached_property
    def components(self) -> DataFrame:
        return self._components(self.financial)

    @cached_property
    def scores(self) -> DataFrame:
        return self._scores(self.components)

    @cached_property
    def scores_keyed(self) -> DataFrame:
        """Scores with the credit row's member kept as ``d_member``."""
        keep = ("d_member",)
        return self._scores(self._components(self.financial_keyed, keep), keep)


def payment_history_points(customers, payments, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Payer rows (payment x customer of the same member) with R1 and R2."""
    sc = MemberScorecard(customers, payments, None, None, None, card)
    return expand(sc.payers.select(*PAYER_COLUMNS, *R.PAYMENT_POINTS, "n"))


def off_par_payers(customers, payments, par: int = 500,
                   card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Payer rows whose R1 or R2 differs from ``par`` (a NULL never differs)."""
    sc = MemberScorecard(customers, payments, None, None, None, card)
    p = sc.payers.where((F.col("last_payment_pts") != par) | (F.col("total_payment_pts") != par))
    return expand(p.select(*PAYER_COLUMNS, *R.PAYMENT_POINTS, "n"))


def default_history_points(customers, payments, defaulters,
                           card: Scorecard = DEFAULT_CARD) -> DataFrame:
    sc = MemberScorecard(customers, payments, defaulters, None, None, card)
    return expand(sc.defaults)


def financial_health_points(customers, payments, defaulters, loans, accounts,
                            card: Scorecard = DEFAULT_CARD) -> DataFrame:
    sc = MemberScorecard(customers, payments, defaulters, loans, accounts, card)
    return expand(sc.financial)


def score_components(customers, payments, defaulters, loans, accounts,
                     card: Scorecard = DEFAULT_CARD) -> DataFrame:
    sc = MemberScorecard(customers, payments, defaulters, loans, accounts, card)
    return expand(sc.components)


def score_loans(customers, payments, defaulters, loans, accounts,
                card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """The borrower scorecard: member, names, place, loan_score, loan_final_grade."""
    sc = MemberScorecard(customers, payments, defaulters, loans, accounts, card)
    return expand(sc.scores)


def with_grades(scores: DataFrame, grades=("B",)) -> DataFrame:
    """Scorecard rows whose final grade is one of ``grades`` (exact match)."""
    return scores.where(F.col("loan_final_grade").isin(list(grades)))


# ------------------------------------------------------ compact reports

def grade_changes(sc: MemberScorecard) -> DataFrame:
    """Scorecard rows and distinct members by their grade under ``sc.card`` and under ``sc.changed``.

    Both grades come from one pass over the joined inputs.
    """
    def grade(version: str, card: Scorecard) -> Column:
        total = lambda weight, names: R.weighted(weight, *(F.col(f"{c}.{version}") for c in names))
        return R.final_grade(R.total_score(total(card.payment_weight, R.PAYMENT_POINTS), total(card.default_weight, R.DEFAULT_POINTS),
                                           total(card.financial_weight, R.FINANCIAL_POINTS)), card)

    graded = sc.financial.select("member_id", grade("now", sc.card).alias("old_grade"), grade("changed", sc.changed).alias("new_grade"), "n")
    members = compact(graded, ["member_id", "old_grade", "new_grade"])
    return members.groupBy("old_grade", "new_grade").agg(F.sum("n").cast("long").alias("scorecard_rows"), F.count("member_id").alias("members"))


def rule_null_counts(sc: MemberScorecard) -> DataFrame:
    """Per rule, rows where it gave no points, and all rows (one pass, no expansion)."""
    f = sc.financial
    aggs = [F.sum(F.when(F.col(c).isNull(), F.col("n")).otherwise(0)).alias(c)
            for c in R.POINT_COLUMNS]
    totals = f.agg(*aggs, F.sum("n").alias("__total"))
    pairs = F.array(*[F.struct(F.lit(c).alias("rule"), F.col(c).cast("long").alias("null_rows"))
                      for c in R.POINT_COLUMNS])
    return totals.select(F.inline(pairs), F.col("__total")).select(
        "rule", F.coalesce("null_rows", F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce("__total", F.lit(0)).cast("long").alias("total_rows"))


def grade_mix_by_place(sc: MemberScorecard) -> DataFrame:
    s = sc.scores
    return s.groupBy("country", "state", "loan_final_grade").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum(F.col("loan_score").cast("double") * F.col("n"))
         / F.sum(F.when(F.col("loan_score").isNotNull(), F.col("n")))).alias("avg_score"))


def score_band_histogram(sc: MemberScorecard, width: int = 250) -> DataFrame:
    band = (F.floor(F.col("loan_score") / width) * width).cast("int")
    return sc.scores.groupBy(band.alias("band_start")).agg(
        F.sum("n").cast("long").alias("rows"))


def score_percentiles(sc: MemberScorecard, percents=(1, 5, 25, 50, 75, 95, 99)) -> DataFrame:
    """Exact percentiles of the non-NULL scores, counted with multiplicity.

    Scores are sums of a finite lattice of points in [192.5, 3142.5] at a
    step of 0.05, so there are at most 59,001 distinct values whatever the
    data size; the ordered running count runs over that bounded table.
    """
    from pyspark.sql import Window
    per_score = (sc.scores.where(F.col("loan_score").isNotNull())
                 .groupBy("loan_score").agg(F.sum("n").alias("cnt")))
    w = Window.orderBy("loan_score").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_score.select("loan_score", F.sum("cnt").over(w).alias("upto"),
                           F.sum("cnt").over(Window.partitionBy()).alias("total"))
    ps = F.array(*[F.lit(p) for p in percents])
    targets = cum.select("loan_score", "upto", "total",
                         F.explode(ps).alias("percentile"))
    # The value at rank ceil(p/100 * total) is the smallest score whose running
    # count reaches that rank.
    rank = F.ceil(F.col("percentile") * F.col("total") / 100)
    hit = targets.where(F.col("upto") >= F.greatest(rank, F.lit(1)))
    return hit.groupBy("percentile").agg(F.min("loan_score").cast("double").alias("score")) \
        .select(F.col("percentile").cast("int"), "score")


def review_sample(scores: DataFrame, k: int = 100) -> DataFrame:
    """Up to k members per grade, ordered by SHA-256 of the member id.

    ``row_number() <= k`` lets Spark cut each partition to its own top k per
    grade before the shuffle, so only k rows per grade per task move.
    """
    from pyspark.sql import Window
    d = (scores.where(F.col("member_id").isNotNull() & F.col("loan_final_grade").isNotNull())
         .select("loan_final_grade", "member_id").distinct()
         .withColumn("h", F.sha2(F.col("member_id"), 256)))
    w = Window.partitionBy("loan_final_grade").orderBy("h", "member_id")
    return (d.withColumn("sample_rank", F.row_number().over(w))
            .where(F.col("sample_rank") <= k)
            .select("loan_final_grade", "member_id", F.col("sample_rank").cast("int")))


# ------------------------------------------------------ per-loan scoring

def _single_rows(df: DataFrame, name: str) -> DataFrame:
    """Per loan: whether all its distinct rows are one row, and that row's columns."""
    from .loans import single_row_per_loan
    cols = [c for c in df.columns if c != "loan_id"]
    s = single_row_per_loan(df, cols)
    return s.select("loan_id", F.col("single").alias(f"{name}_single"), F.col("common").alias(f"{name}_common"),
                    *[F.col(c).alias(f"{name}_{c}") for c in cols])


def loan_level_points(payments: DataFrame, defaulters: DataFrame, loans: DataFrame,
                      accounts: DataFrame, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """The eleven points of each loan of the credit history from its own rows, joined by loan.

    Adds the loan's status and ``usable``: whether each feed has exactly one row of the loan
    (its newest, for payments).

    Every input is reduced to one row per loan by a map-side-combinable
    aggregation (newest payment; the single distinct row elsewhere), so all
    four inputs are hash-partitioned on the loan and the joins add no
    further shuffle.
    """
    from .loans import newest_payment_state
    credit = defaulters.where(F.col("loan_id").isNotNull())
    c = _single_rows(credit.select("member_id", *[n for n in credit.columns if n != "member_id"]), "c")
    p = newest_payment_state(payments).select(
        "loan_id", F.lit(True).alias("p_present"),
        R.last_payment_pts("last_payment_amount", "installment", card).alias("last_payment_pts"),
        R.total_payment_pts("total_payment_recorded", "funded_amount_investor", card)
        .alias("total_payment_pts"))
    ln = _single_rows(loans.where(F.col("loan_id").isNotNull()), "l")
    ac = _single_rows(accounts.where(F.col("loan_id").isNotNull()), "a")
    j = (c.withColumnRenamed("c_common", "member_id").join(p, "loan_id", "left")
         .join(ln, "loan_id", "left").join(ac, "loan_id", "left"))
    pts = {
        "last_payment_pts": F.col("last_payment_pts"),
        "total_payment_pts": F.col("total_payment_pts"),
        "delinq_pts": R.delinq_pts("c_defaulters_2yrs", card),
        "public_records_pts": R.public_records_pts("c_public_records", card),
        "public_bankruptcies_pts": R.public_bankruptcies_pts("c_public_record_bankruptcies", card),
        "enq_pts": R.enq_pts("c_enquiries_6mnths", card),
        "hardship_pts": R.hardship_pts("c_hardship_flag", card),
        "loan_status_pts": R.loan_status_pts("l_loan_status", card),
        "home_pts": R.home_pts("a_home_ownership", card),
        "credit_limit_pts": R.credit_limit_pts("l_funded_amount", "a_total_high_credit_limit", card),
        "grade_pts": R.grade_pts("a_grade", "a_sub_grade", card),
    }
    usable = (F.col("c_single") & F.col("p_present").isNotNull()
              & F.coalesce(F.col("l_single"), F.lit(False))
              & F.coalesce(F.col("a_single"), F.lit(False)))
    return j.select("loan_id", "member_id", F.col("l_loan_status").alias("loan_status"), usable.alias("usable"),
                    *[v.alias(k) for k, v in pts.items()])


def loan_level_components(payments: DataFrame, defaulters: DataFrame, loans: DataFrame,
                          accounts: DataFrame, card: Scorecard = DEFAULT_CARD,
                          financial: tuple[str, ...] = R.FINANCIAL_POINTS) -> DataFrame:
    """Score components of each loan (see ``loan_level_points``), NULL for loans that aren't usable.

    ``financial`` names the points that make up the financial component.
    """
    return loan_level_points(payments, defaulters, loans, accounts, card).select(
        "loan_id", "member_id",
        *[F.when(F.col("usable"), c).alias(name) for c, name in (
            (R.payment_history_pts(card), "payment_history_pts"),
            (R.defaulters_history_pts(card), "defaulters_history_pts"),
            (R.weighted(card.financial_weight, *financial), "financial_health_pts"))])


def rule_power(points: DataFrame, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """How well each rule, and the score, tells repaid loans from lost ones: the area under the ROC curve.

    ``points`` are ``loan_level_points``. All pairs of a repaid and a lost loan count, equal values
    as half. They are counted from the number of loans at each value, of which there are few.
    """
    from pyspark.sql import Window
    status = normalized_status("loan_status")
    repaid, lost = status == "fully paid", status.isin(*BAD_STATUSES)
    score = R.total_score(R.payment_history_pts(card), R.defaulters_history_pts(card), R.financial_health_pts(card))
    values = F.array(*(F.struct(F.lit(c).alias("rule"), v.cast(R.SCORE_TYPE).alias("value")) for c, v in
                       [*((c, F.col(c)) for c in R.POINT_COLUMNS), ("loan_score", score)]))
    known = points.where(F.col("usable") & (repaid | lost)).select(repaid.cast("long").alias("repaid"), F.inline(values))
    counts = known.groupBy("rule", "value").agg(F.sum("repaid").alias("repaid"), F.sum(1 - F.col("repaid")).alias("lost"))
    counts = counts.withColumns({c: F.when(F.col("value").isNull(), 0).otherwise(F.col(c)) for c in ("repaid", "lost")})
    upto = F.sum("lost").over(Window.partitionBy("rule").orderBy("value"))
    sums = counts.withColumn("won", F.col("repaid") * (upto - F.col("lost") / 2)).groupBy("rule").agg(*(F.sum(c).alias(c) for c in ("repaid", "lost", "won")))
    rules = points.sparkSession.createDataFrame([(c,) for c in (*R.POINT_COLUMNS, "loan_score")], "rule string")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return rules.join(sums, "rule", "left").select("rule", count("repaid"), count("lost"), F.when(
        F.col("repaid") * F.col("lost") > 0, F.col("won") / F.col("repaid") / F.col("lost")).alias("power"))


def loan_level_scores(payments: DataFrame, defaulters: DataFrame, loans: DataFrame,
                      accounts: DataFrame, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Per-loan score and grade (see ``loan_level_components``)."""
    comps = loan_level_components(payments, defaulters, loans, accounts, card)
    score = R.total_score(*COMPONENT_COLUMNS)
    return comps.select("loan_id", "member_id", score.alias("loan_score"),
                        R.final_grade(score, card).alias("loan_final_grade"))


def member_fanout(customers: DataFrame, payments: DataFrame, defaulters: DataFrame,
                  loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per credit-history member: row counts per input and the scorecard rows produced."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("member_id").isNotNull()).groupBy("member_id")
                .agg(F.count(F.lit(1)).alias(name)))

    j = (counts(defaulters, "credit_rows")
         .join(counts(customers, "customer_rows"), "member_id", "left")
         .join(counts(payments, "payment_rows"), "member_id", "left")
         .join(counts(loans, "loan_rows"), "member_id", "left")
         .join(counts(accounts, "account_rows"), "member_id", "left"))
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    cp = z("customer_rows") * z("payment_rows")
    rows = F.when(cp == 0, z("credit_rows")).otherwise(
        cp * z("credit_rows") * F.greatest(z("loan_rows"), F.lit(1))
        * F.greatest(z("account_rows"), F.lit(1)))
    return j.select("member_id", z("customer_rows").alias("customer_rows"),
                    z("payment_rows").alias("payment_rows"), z("credit_rows").alias("credit_rows"),
                    z("loan_rows").alias("loan_rows"), z("account_rows").alias("account_rows"),
                    rows.alias("scorecard_rows"))


def member_skew(sc: MemberScorecard) -> DataFrame:
    """Per credit-history member: scorecard rows, distinct ones, and copies of the most frequent one.

    Counted on the compact form, without expanding it. Every customer row of a member meets the
    same scores, and the grade follows from the score. So scores are counted without the names,
    which would fill the memory, and then spread over the member's distinct customer rows.
    """
    customers = compact(sc.customers.where(F.col("member_id").isNotNull()), PAYER_COLUMNS).groupBy(F.col("member_id").alias("c_member")).agg(
        F.sum("n").alias("c_rows"), F.count(F.lit(1)).alias("c_distinct"), F.max("n").alias("c_most"))
    nameless = replace(sc, customers=sc.customers.select("member_id", *(F.lit(None).cast("string").alias(c) for c in PAYER_COLUMNS[1:])))
    # All steps from the first join on run in the same tasks, and each holds its rows in memory. So the number of
    # tasks is given, as adaptive execution would otherwise merge them into a few large ones.
    tasks = int(sc.defaulters.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nameless._credit = sc._credit.repartition(tasks, "d_member")
    scores = compact(nameless.scores_keyed.withColumn("paid", F.col("member_id").isNotNull()), ["d_member", "paid", "loan_score"])
    members = scores.groupBy("d_member", "paid").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("scores"), F.max("n").alias("most"))
    whole = lambda c: c.cast("long")
    return members.join(customers, F.col("paid") & (F.col("d_member") == F.col("c_member")), "left").select(
        F.col("d_member").alias("member_id"), whole(F.col("rows")).alias("expanded_rows"),
        whole(F.col("scores") * F.coalesce("c_distinct", F.lit(1))).alias("combinations"),
        whole(F.coalesce(F.expr("most div c_rows") * F.col("c_most"), "most")).alias("largest_combination"))


def orphan_credit_history(customers: DataFrame, payments: DataFrame,
                          defaulters: DataFrame) -> DataFrame:
    """Credit rows whose member has no payer, with the reason.

    Rows with a NULL member can match nothing and skip the joins, so they
    never gather in one task.
    """
    pay_members = (payments.where(F.col("member_id").isNotNull()).select("member_id")
                   .distinct().withColumn("has_payment", F.lit(True)))
    cust_members = (customers.where(F.col("member_id").isNotNull()).select("member_id")
                    .distinct().withColumn("has_customer", F.lit(True)))
    base = defaulters.select("loan_id", "member_id", "loan_defaulter_id")
    keyed = (base.where(F.col("member_id").isNotNull())
             .join(pay_members, "member_id", "left").join(cust_members, "member_id", "left"))
    has_p = F.coalesce(F.col("has_payment"), F.lit(False))
    has_c = F.coalesce(F.col("has_customer"), F.lit(False))
    orphans = keyed.where(~(has_p & has_c)).select(
        "loan_id", "member_id", "loan_defaulter_id",
        F.when(~has_p, F.lit("no_payment")).otherwise(F.lit("no_customer")).alias("reason"))
    nulls = base.where(F.col("member_id").isNull()).select(
        "loan_id", "member_id", "loan_defaulter_id", F.lit("no_payment").alias("reason"))
    return orphans.unionByName(nulls)
