"""Cleaning of raw feeds into keyed, load-stamped tables.

A cleaner is one narrow projection over the raw scan: parse the typed
text columns, add the surrogate key, stamp the load time, turn the text
``null`` into NULL and rename, all in a single ``select``. It never drops,
deduplicates or reorders rows, so it runs inside the scan stage with no
shuffle at any scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import (ACCOUNTS, CUSTOMERS, DEFAULTERS, INVESTORS, LOANS, PAYMENTS,
                     FeedSpec)
from ..functions.columns import PARSERS, nullify_text, surrogate_key

# Load time used when a job is given none: a fixed instant, so that reruns of
# a job produce the same rows. Pass ``at`` for real batch loads.
DEFAULT_LOAD_TIME = "2027-01-01 00:00:00"


def load_instant(at: dt.datetime | str | None) -> dt.datetime:
    """The load time as an aware UTC datetime; naive values and text are UTC."""
    if at is None:
        at = DEFAULT_LOAD_TIME
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return at.astimezone(dt.timezone.utc)


def load_time_literal(at: dt.datetime | str | None) -> Column:
    """The load time as a TIMESTAMP literal, independent of the session time zone."""
    return F.lit(load_instant(at)).cast("timestamp")


def conform_raw(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Select the feed's declared columns, in order, cast to declared types."""
    return raw.select([F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.raw])


def clean_feed(raw: DataFrame, spec: FeedSpec, at: dt.datetime | str | None = None,
               date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Clean one raw feed per its spec; one output row per input row."""
    raw = conform_raw(raw, spec)
    is_text = {c.name: isinstance(c.dtype, T.StringType) for c in spec.raw}

    def maybe_nullify(name: str, c: Column) -> Column:
        return nullify_text(c) if (spec.replace_null_text and is_text[name]) else c

    if spec.key_after_null:
        parts = [maybe_nullify(p, F.col(p)) for p in spec.key_parts]
    else:
        parts = [F.col(p) for p in spec.key_parts]
    cols = [surrogate_key(*parts).alias(spec.key),
            load_time_literal(at).alias("ingest_date")]
    for c in spec.columns:
        if c.parse is None:
            value = maybe_nullify(c.source, F.col(c.source))
        elif c.parse == "issue_date":
            value = PARSERS[c.parse](F.col(c.source), date_format)
        else:
            value = PARSERS[c.parse](F.col(c.source))
        cols.append(value.cast(c.dtype).alias(c.name))
    return raw.select(cols)


def clean_customers(raw: DataFrame, at=None) -> DataFrame:
    """Customers: rename, stamp and key; the text 'null' is kept as text."""
    return clean_feed(raw, CUSTOMERS, at)


def clean_accounts(raw: DataFrame, at=None) -> DataFrame:
    """Accounts: employment years parsed, key hashed after 'null' became NULL."""
    return clean_feed(raw, ACCOUNTS, at)


def clean_loans(raw: DataFrame, at=None, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Loans: term, interest and issue date typed; key hashed before 'null' replacement."""
    return clean_feed(raw, LOANS, at, date_format)


def clean_payments(raw: DataFrame, at=None) -> DataFrame:
    return clean_feed(raw, PAYMENTS, at)


def clean_defaulters(raw: DataFrame, at=None) -> DataFrame:
    """Credit history: delinquent amount widened to DOUBLE."""
    return clean_feed(raw, DEFAULTERS, at)


def clean_investors(raw: DataFrame, at=None) -> DataFrame:
    return clean_feed(raw, INVESTORS, at)


# ------------------------------------------------------------------ audits

def sentinel_rows(raw_loans: DataFrame, column: str = "interest") -> DataFrame:
    """Raw rows whose ``column`` is exactly the text 'null'."""
    return conform_raw(raw_loans, LOANS).where(F.col(column) == "null")


def missing_counts(raw_loans: DataFrame, column: str = "interest") -> DataFrame:
    """Rows with a NULL ``column`` before cleaning and after it (stage, rows).

    The cleaned value is computed beside the raw one inside one aggregate,
    so the feed is scanned once and only two counters are shuffled.
    """
    raw = conform_raw(raw_loans, LOANS)
    spec_col = next(c for c in LOANS.columns if c.name == column)
    if spec_col.parse:
        clean_expr = PARSERS[spec_col.parse](F.col(spec_col.source))
    else:
        clean_expr = nullify_text(F.col(spec_col.source))
    agg = raw.agg(
        F.count_if(F.col(spec_col.source).isNull()).alias("raw"),
        F.count_if(clean_expr.isNull()).alias("cleaned"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("rows")),
        F.struct(F.lit("cleaned").alias("stage"), F.col("cleaned").alias("rows")))))
