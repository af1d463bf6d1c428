"""Column expressions shared by the cleaners and the reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_text(c: str | Column, token: str = NULL_TEXT) -> Column:
    """NULL where the value is exactly ``token`` (whole value, case-sensitive)."""
    return F.nullif(col_of(c), F.lit(token))


def term_months(c: str | Column) -> Column:
    """Loan term: delete every 'months', read the rest as a whole number."""
    return _to_int(F.regexp_replace(col_of(c), "months", ""))


def interest_percent(c: str | Column) -> Column:
    """Interest rate: delete every '%', read the rest as a plain decimal (not /100), else NULL."""
    text = F.trim(F.regexp_replace(col_of(c), "%", ""))
    return _to_float(F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text))


def employment_years(c: str | Column) -> Column:
    """Employment length in whole years.

    'n/a' gives NULL, '< 1 year' gives 1, '10+ years' gives 10; otherwise
    'years' then 'year' are deleted and the rest is read as a number.
    """
    c = col_of(c)
    stripped = F.regexp_replace(F.regexp_replace(c, "years", ""), "year", "")
    return (F.when(c == "n/a", F.lit(None).cast("int"))
            .when(c == "< 1 year", F.lit(1))
            .when(c == "10+ years", F.lit(10))
            .otherwise(_to_int(stripped)))


def parse_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text parsed as a date with ``fmt``; NULL when it does not parse."""
    return F.try_to_date(col_of(c), fmt)


def _to_int(c: Column) -> Column:
    return F.trim(c).try_cast("int")


def _to_float(c: Column) -> Column:
    return F.trim(c).try_cast("float")


def text_int(c: str | Column) -> Column:
    """Whole number from text with surrounding spaces removed, else NULL."""
    return _to_int(col_of(c))


def surrogate_key(*parts: str | Column) -> Column:
    """Lowercase hex SHA-256 of the parts joined with no separator.

    NULL when any part is NULL. Numbers are written as Spark writes them as
    text (integers in plain digits, doubles such as 17225.0 or 1.0E7).
    """
    return F.sha2(F.concat(*[col_of(p).cast("string") for p in parts]), 256)


def packed_key(key: str) -> Column:
    """A surrogate key as bytes, half as long and in the same order, for rows that are shuffled whole."""
    return F.unhex(key).alias(key)


def unpacked_key(key: str) -> Column:
    """The surrogate key that ``packed_key`` has packed."""
    return F.lower(F.hex(key)).alias(key)


def age_band(c: str | Column) -> Column:
    """Customer age band, bounds inclusive; anything else is 'Senior Citizens'."""
    c = col_of(c)
    # Age bands of the customer reports: (lowest, highest, label).
    bands = ((18, 25, "Youngsters"), (26, 35, "Working class"), (36, 45, "Middle Age"))
    out = None
    for lo, hi, label in bands:
        cond = c.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise("Senior Citizens")


def percentage(part: str | Column, whole: str | Column, digits: int = 2) -> Column:
    """part / whole * 100 in double precision, rounded half away from zero."""
    return F.round(col_of(part).cast("double") / col_of(whole).cast("double") * 100, digits)


def match_text(c: str | Column, cases: Sequence[tuple[Sequence[str], object]],
               null_value: object = None) -> Column:
    """Case-insensitive substring lookup; the first matching case wins.

    ``cases`` is a list of (substrings, value). ``null_value`` is returned
    for a NULL input; anything unmatched is NULL.
    """
    c = col_of(c)
    low = F.lower(c)
    out = None
    if null_value is not None:
        out = F.when(c.isNull(), F.lit(null_value))
    for needles, value in cases:
        cond = None
        for n in needles:
            term = low.contains(n)
            cond = term if cond is None else (cond | term)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def drop_date(c: str | Column, prefix: str = "customer_drop_",
              suffix: str = ".csv", fmt: str = "ddMMyyyy") -> Column:
    """The date written in a daily drop file name such as customer_drop_03112026.csv."""
    c = col_of(c)
    inner = F.regexp_extract(c, "^" + prefix.replace(".", r"\.") + r"(\d{8})"
                             + suffix.replace(".", r"\.") + "$", 1)
    return F.try_to_date(F.nullif(inner, F.lit("")), fmt)


def normalized_status(c: str | Column) -> Column:
    """Loan status trimmed, lower-cased, without the 'outside credit policy' prefix."""
    s = F.lower(F.trim(col_of(c)))
    return F.regexp_replace(s, r"^outside credit policy\. status:", "")


# Parsers named by the feed specs.
PARSERS = {
    "term_months": term_months,
    "interest_percent": interest_percent,
    "employment_years": employment_years,
    "issue_date": parse_date,
}
