"""Data-quality audits over the raw feeds.

Each audit is one scan per table and one aggregation. Several columns are
checked in the same pass by unpivoting them with ``stack``/``inline``
inside the scan stage, so a table is never read once per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import FeedSpec
from ..functions.columns import (employment_years, interest_percent, parse_date, surrogate_key,
                                 term_months, text_int)


def sentinel_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per text column: exact 'null' texts, other-case 'null' texts and NULLs."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, null_text_rows bigint, "
                "other_case_rows bigint, null_rows bigint")
    aggs = []
    for c in text_cols:
        v = F.col(c)
        aggs += [F.count_if(v == "null").alias(f"{c}__t"),
                 F.count_if((F.lower(F.trim(v)) == "null") & (v != "null")).alias(f"{c}__o"),
                 F.count_if(v.isNull()).alias(f"{c}__n")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col(f"{c}__t").alias("null_text_rows"),
                              F.col(f"{c}__o").alias("other_case_rows"),
                              F.col(f"{c}__n").alias("null_rows")) for c in text_cols])
    return one.select(F.inline(rows))


def duplicate_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and extra copies of a table.

    Counting per whole-row group and summing keeps it one shuffle keyed by
    the full row, which spreads even a heavily repeated row's copies only
    as partial counts.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    tot = per_row.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("rows"),
                      F.count(F.lit(1)).cast("long").alias("distinct_rows"))
    return tot.select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"))


def _missing(c: str, text: bool) -> Column:
    """NULL, or for text columns the text 'null'."""
    return (F.col(c).isNull() | (F.col(c) == "null")) if text else F.col(c).isNull()


def _unparseable(value: Column, parsed: Column) -> Column:
    return value.isNotNull() & (value != "null") & parsed.isNull()


# Typed text columns checked for values that do not parse, by feed.
def _parse_checks(spec: FeedSpec) -> dict[str, Column]:
    if spec.feed == "loans":
        return {"term": term_months("term"), "interest": interest_percent("interest"),
                "issue_date": parse_date("issue_date")}
    if spec.feed == "accounts":
        return {"emp_length": employment_years("emp_length")}
    return {}


def quarantine_rows(spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """Failing (row, column) pairs of one feed: feed, record_id, column_name, reason.

    Also returns every raw column so the failing rows can be stored whole.
    """
    checks = []
    for c in spec.not_null_columns:
        text = isinstance(spec.raw_type(c), T.StringType)
        checks.append(F.when(_missing(c, text), F.struct(F.lit(c).alias("column_name"),
                                                   F.lit("missing").alias("reason"))))
    for c, parsed in _parse_checks(spec).items():
        ok_na = (F.col(c) == "n/a") if c == "emp_length" else F.lit(False)
        checks.append(F.when(_unparseable(F.col(c), parsed) & ~ok_na,
                             F.struct(F.lit(c).alias("column_name"),
                                      F.lit("unparseable").alias("reason"))))
    if not checks:
        schema = ("feed string, record_id string, column_name string, reason string, "
                  + ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in spec.raw))
        return raw.sparkSession.createDataFrame([], schema)
    fails = F.filter(F.array(*checks), lambda x: x.isNotNull())
    first = spec.raw[0].name
    exploded = raw.select(F.lit(spec.feed).alias("feed"),
                          F.col(first).cast("string").alias("record_id"),
                          *spec.raw_names, F.explode(fails).alias("f"))
    return exploded.select("feed", "record_id", "f.column_name", "f.reason", *spec.raw_names)


def unparseable_values(loans: DataFrame, accounts: DataFrame, drops: DataFrame) -> DataFrame:
    """Raw values of typed text columns that do not parse, with their counts."""
    parts = []
    for c, parsed in (("term", term_months("term")), ("interest", interest_percent("interest")),
                      ("issue_date", parse_date("issue_date"))):
        parts.append(loans.where(_unparseable(F.col(c), parsed))
                     .select(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
    parts.append(accounts.where(_unparseable(F.col("emp_length"), employment_years("emp_length"))
                                & (F.col("emp_length") != "n/a"))
                 .select(F.lit("emp_length").alias("column_name"),
                         F.col("emp_length").alias("raw_value")))
    parts.append(drops.where(_unparseable(F.col("age"), text_int("age")))
                 .select(F.lit("age").alias("column_name"), F.col("age").alias("raw_value")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def key_collisions(spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """Keys of one feed that two or more distinct source triples share."""
    is_text = {c.name: isinstance(c.dtype, T.StringType) for c in spec.raw}
    parts = []
    for p in spec.key_parts:
        v = F.col(p)
        if spec.key_after_null and is_text[p]:
            v = F.nullif(v, F.lit("null"))
        parts.append(v.cast("string").alias(p))
    keyed = raw.select(surrogate_key(*parts).alias("key"), *parts).where(F.col("key").isNotNull())
    triples = keyed.groupBy("key").agg(
        F.count_distinct(*[F.col(p) for p in spec.key_parts]).alias("triples"))
    return triples.where(F.col("triples") >= 2).select(F.lit(spec.feed).alias("feed"), "key",
                                                       "triples")


def members_with_several_loans(loans: DataFrame) -> DataFrame:
    """Members holding two or more distinct loans, with their funded total."""
    ld = loans.where(F.col("loan_id").isNotNull() & F.col("member_id").isNotNull())
    from .loans import distinct_pair_measures
    m = distinct_pair_measures(ld, ["member_id"], "loan_id",
                               sums={"funded_total": "funded_amount"})
    return m.where(F.col("loan_ids") >= 2).select(
        "member_id", F.col("loan_ids").alias("loans"), "funded_total")

