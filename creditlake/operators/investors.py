"""Investor-stake reports.

One investor holds about a tenth of all stakes, so nothing here groups an
investor's rows into one task unaggregated: sums and counts combine on the
map side, distinct counts are planned by Spark as an exchange on
(investor, value) before the exchange on the investor, and joins against
the hot investor's rows are left to adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def investor_exposure(stakes: DataFrame) -> DataFrame:
    """Per investor: distinct stakes, distinct loans and total staked over distinct rows."""
    d = stakes.distinct()
    return d.groupBy("investor_id").agg(
        F.count_distinct("investor_loan_id").alias("stakes"),
        F.count_distinct("loan_id").alias("loans"),
        F.sum("loan_fund_amnt").alias("funded_total"))


def top_investors(exposure: DataFrame, k: int = 10) -> DataFrame:
    """The k investors with the largest total staked (ties by id).

    ``orderBy().limit()`` runs as a per-partition top k merged on one task,
    so only k rows per partition move.
    """
    top = (exposure.where(F.col("funded_total").isNotNull())
           .orderBy(F.col("funded_total").desc(), F.col("investor_id").asc()).limit(k))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("funded_total").desc(), F.col("investor_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "investor_id", "funded_total", "loans")


def loan_funding_gap(loans: DataFrame, stakes: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Loans whose distinct investor stakes do not add up to the funded amount."""
    funded = (loans.select("loan_id", "funded_amount").distinct()
              .where(F.col("loan_id").isNotNull() & F.col("funded_amount").isNotNull()))
    staked = (stakes.distinct().where(F.col("loan_id").isNotNull())
              .groupBy("loan_id").agg(F.sum("loan_fund_amnt").alias("staked")))
    j = funded.join(staked, "loan_id", "left").select(
        "loan_id", "funded_amount",
        F.coalesce(F.col("staked"), F.lit(0.0)).alias("staked"))
    gap = F.col("funded_amount") - F.col("staked")
    return j.where(F.abs(gap) > tolerance).select("loan_id", "funded_amount", "staked",
                                                   gap.alias("gap"))


def investor_concentration(stakes: DataFrame) -> DataFrame:
    """Per loan: distinct investors, total staked and the largest investor's share."""
    per_investor = (stakes.distinct().groupBy("loan_id", "investor_id")
                    .agg(F.sum("loan_fund_amnt").alias("amt")))
    per_loan = per_investor.groupBy("loan_id").agg(
        F.count_distinct("investor_id").alias("investors"),
        F.sum("amt").alias("staked"),
        F.max("amt").alias("top"))
    share = F.when(F.col("staked").isNull() | (F.col("staked") == 0), F.lit(None)) \
        .otherwise(F.col("top") / F.col("staked"))
    return per_loan.select("loan_id", "investors", "staked", share.cast("double").alias("top_share"))


def investors_by_place_and_type(stakes: DataFrame) -> DataFrame:
    d = stakes.distinct()
    return d.groupBy("country", "state", "investor_type").agg(
        F.count_distinct("investor_id").alias("investors"),
        F.count(F.lit(1)).alias("stakes"),
        F.sum("loan_fund_amnt").alias("funded_total"))


def loan_grades(accounts: DataFrame) -> DataFrame:
    """The grade of each loan: its single non-NULL account grade, else NULL.

    min == max over the non-NULL grades decides "single" with a reduction
    that combines on the map side.
    """
    g = accounts.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.min("grade").alias("lo"), F.max("grade").alias("hi"))
    return g.select("loan_id", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("grade"))


def investor_grade_exposure(stakes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (investor, loan grade): distinct stakes and amount staked."""
    d = stakes.distinct()
    grades = loan_grades(accounts)
    j = d.join(grades, "loan_id", "left")
    return j.groupBy("investor_id", "grade").agg(
        F.count_distinct("investor_loan_id").alias("stakes"),
        F.sum("loan_fund_amnt").alias("funded_total"))


def loan_issue_months(loans: DataFrame) -> DataFrame:
    """The issue month of each loan: its single distinct month, else NULL.

    A loan with rows of different months, or with some rows of unknown
    date, has no single month.
    """
    month = F.trunc("issue_date", "month")
    g = loans.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.min(month).alias("lo"), F.max(month).alias("hi"),
        F.count(month).alias("dated"), F.count(F.lit(1)).alias("rows"))
    single = (F.col("lo") == F.col("hi")) & (F.col("dated") == F.col("rows"))
    return g.select("loan_id", F.when(single, F.col("lo")).alias("issue_month"))


def investor_exposure_by_vintage(stakes: DataFrame, loans: DataFrame) -> DataFrame:
    """Per (investor, loan issue month): distinct stakes and amount staked.

    The per-loan month is a min/max reduction keyed by loan, so the join
    pairs every stake with at most one row and the hot investor's stakes
    are spread by loan before being summed per investor.
    """
    d = stakes.distinct()
    j = d.join(loan_issue_months(loans), "loan_id", "left")
    return j.groupBy("investor_id", "issue_month").agg(
        F.count_distinct("investor_loan_id").alias("stakes"),
        F.sum("loan_fund_amnt").alias("funded_total"))


def _to_smallest(links: DataFrame) -> DataFrame:
    """One round of ``coinvestment_groups``: links (id, to) with id > to, moved to smaller ends within their group."""
    both = links.unionByName(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
    smallest = both.groupBy("id").agg(F.least(F.min("to"), "id").alias("smallest"))
    raised = both.where("to > id").join(smallest, "id").select(F.col("to").alias("id"), F.col("smallest").alias("to"))
    first = raised.groupBy("id").agg(F.min("to").alias("first"))
    return raised.join(first, "id").select(F.when(F.col("to") == F.col("first"), F.col("id")).otherwise(F.col("to")).alias("id"),
                                           F.col("first").alias("to")).distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether every investor has one link at most, to one that has none."""
    ends = links.select(F.inline(F.array(F.struct(F.col("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                         F.struct(F.col("to").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).where("up > 1 OR (up = 1 AND down > 0)").isEmpty()


def coinvestment_groups(spark: SparkSession, stakes: DataFrame) -> DataFrame:
    """Connected components of investors linked by co-funding a loan.

    Each investor of a loan is linked to the loan's smallest investor, which says the same as
    all pairs. In each round, an investor's larger neighbours move to its smallest one, and then
    its smaller ones do. The groups end as stars around their smallest investors, after a number
    of rounds that grows with the logarithm of the graph, not with the length of its chains.
    Links are checkpointed to the shared folder every round, so a lost executor repeats one round.
    """
    from ..session import shared_dir
    shared_dir(spark)
    investors = stakes.where("investor_id IS NOT NULL").select("investor_id").distinct()
    held = stakes.where("investor_id IS NOT NULL AND loan_id IS NOT NULL").select("loan_id", F.col("investor_id").alias("id"))
    links = held.join(held.groupBy("loan_id").agg(F.min("id").alias("to")), "loan_id").where("id > to").select("id", "to").distinct().checkpoint()
    while not _is_settled(links):
        links = _to_smallest(links).checkpoint()
    labels = investors.join(links.withColumnRenamed("id", "investor_id"), "investor_id", "left").select(
        "investor_id", F.coalesce("to", "investor_id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("investor_id", F.col("label").alias("group_id"), "group_size")
