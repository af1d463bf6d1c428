"""Which borrowers' data need not be kept any longer."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .histories import RANK
from .portfolio import usable_states


def closed_loans(states: DataFrame, cutoff: dt.date) -> DataFrame:
    """loan_id of the loans whose newest state is paid or charged off, and no later than ``cutoff``."""
    newest = usable_states(states).groupBy("loan_id").agg(F.max(F.struct("state_d", "rank")).alias("newest"))
    return newest.where(F.col("newest.rank").isin(RANK["paid"], RANK["charged_off"]) & (F.col("newest.state_d") <= F.lit(cutoff))).select("loan_id")


def _all_in(pairs: DataFrame, key: str, other: str, chosen: DataFrame) -> DataFrame:
    """The values of ``key`` whose values of ``other`` are all in ``chosen``."""
    marked = pairs.join(chosen.withColumn("chosen", F.lit(True)), other, "left")
    return marked.groupBy(key).agg(F.every(F.coalesce("chosen", F.lit(False))).alias("every")).where("every").select(key)


def expired_borrowers(feeds: Iterable[DataFrame], states: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """The members whose loans had all closed by ``cutoff``, and the loans that only such members have.

    ``feeds`` say which loans a member has, each with member_id and loan_id. A loan without
    states isn't closed, and a member without loans isn't expired.
    """
    owned = reduce(DataFrame.unionByName, (feed.select("member_id", "loan_id").where("member_id IS NOT NULL AND loan_id IS NOT NULL") for feed in feeds)).distinct()
    members = _all_in(owned, "member_id", "loan_id", closed_loans(states, cutoff))
    return members, _all_in(owned, "loan_id", "member_id", members)
