"""Purging removes expired borrowers, and only them, from the cleaned stores."""

import datetime as dt
from creditlake.operators.retention import expired_borrowers
from creditlake.sources.store import list_names

CUTOFF = dt.date(2019, 12, 31)


def test_who_is_expired(spark):
    day = dt.date
    states = spark.createDataFrame([
        ("paid", "Fully Paid", day(2018, 1, 1)), ("paid", "Current", day(2017, 1, 1)), ("lost", " charged off ", day(2019, 12, 31)),
        ("recent", "Fully Paid", day(2020, 1, 1)), ("open", "Current", day(2015, 1, 1)), ("again", "Fully Paid", day(2015, 1, 1)),
        ("again", "Current", day(2016, 1, 1)), ("null", "Fully Paid", day(2015, 1, 1))], "loan_id string, loan_status string, state_d date")
    one = spark.createDataFrame([("a", "paid"), ("a", "lost"), ("a", "lost"), ("b", "paid"), ("c", "recent"), ("d", "again"), (None, "lost"), ("e", None)],
                                "member_id string, loan_id string")
    two = spark.createDataFrame([("b", "open"), ("f", "unknown"), ("g", "lost")], "member_id string, loan_id string")
    members, loans = expired_borrowers([one, two], states, CUTOFF)
    assert sorted(r[0] for r in members.collect()) == ["a", "g"]
    assert [r[0] for r in loans.collect()] == ["lost"]  # "paid" also belongs to b
