"""Specifications of the raw lending feeds and their cleaned tables.

Each feed is data: its declared raw schema, the renames applied while
cleaning, the three raw columns its surrogate key hashes, and whether the
text ``null`` is hashed as text (key before replacement) or turned into
NULL first. One spec-driven cleaner (``operators.cleaning``) serves all six.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
FLOAT = T.FloatType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()


@dataclass(frozen=True)
class RawColumn:
    name: str
    dtype: T.DataType
    not_null: bool = False


@dataclass(frozen=True)
class CleanColumn:
    """One column of a cleaned table.

    ``source`` is the raw column it comes from; ``parse`` names a parser in
    ``functions.columns.PARSERS`` (or None to keep the value); ``dtype`` is
    the cleaned type.
    """

    name: str
    source: str
    dtype: T.DataType
    parse: str | None = None


@dataclass(frozen=True)
class FeedSpec:
    feed: str                      # short feed name: customers, loans, ...
    table: str                     # raw table name in a folder of tables
    store: str                     # folder name of the cleaned store
    raw: tuple[RawColumn, ...]
    key: str                       # surrogate key column name
    key_parts: tuple[str, ...]     # raw columns hashed into the key
    key_after_null: bool           # hash after the text 'null' became NULL
    replace_null_text: bool        # turn the text 'null' into NULL
    columns: tuple[CleanColumn, ...] = field(default=())

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.raw])

    @property
    def raw_names(self) -> list[str]:
        return [c.name for c in self.raw]

    @property
    def not_null_columns(self) -> list[str]:
        return [c.name for c in self.raw if c.not_null]

    @property
    def clean_schema(self) -> T.StructType:
        fields = [T.StructField(self.key, STRING, True),
                  T.StructField("ingest_date", TIMESTAMP, True)]
        fields += [T.StructField(c.name, c.dtype, True) for c in self.columns]
        return T.StructType(fields)

    @property
    def clean_names(self) -> list[str]:
        return [f.name for f in self.clean_schema.fields]

    def raw_type(self, name: str) -> T.DataType:
        for c in self.raw:
            if c.name == name:
                return c.dtype
        raise KeyError(name)


def _keep(spec_raw: tuple[RawColumn, ...], renames: dict[str, str],
          parsed: dict[str, tuple[T.DataType, str]] | None = None,
          retyped: dict[str, T.DataType] | None = None) -> tuple[CleanColumn, ...]:
    """Cleaned columns in raw order with renames, parsers and widenings."""
    parsed = parsed or {}
    retyped = retyped or {}
    out = []
    for c in spec_raw:
        name = renames.get(c.name, c.name)
        if c.name in parsed:
            dtype, parser = parsed[c.name]
            out.append(CleanColumn(name, c.name, dtype, parser))
        else:
            out.append(CleanColumn(name, c.name, retyped.get(c.name, c.dtype)))
    return tuple(out)


# ---------------------------------------------------------------- customers
_CUSTOMERS_RAW = (
    RawColumn("cust_id", STRING), RawColumn("mem_id", STRING),
    RawColumn("fst_name", STRING), RawColumn("lst_name", STRING),
    RawColumn("prm_status", STRING), RawColumn("age", INT),
    RawColumn("state", STRING), RawColumn("country", STRING),
)
# Renames of the customer feed.
_CUSTOMERS_RENAMES = {"cust_id": "customer_id", "mem_id": "member_id",
                      "fst_name": "first_name", "lst_name": "last_name",
                      "prm_status": "permanent_status"}
CUSTOMERS = FeedSpec(
    feed="customers", table="borrowers", store="customer_details",
    raw=_CUSTOMERS_RAW, key="customer_key",
    key_parts=("mem_id", "age", "state"), key_after_null=False,
    replace_null_text=False,
    columns=_keep(_CUSTOMERS_RAW, _CUSTOMERS_RENAMES),
)

# ----------------------------------------------------------------- accounts
_ACCOUNTS_RAW = (
    RawColumn("acc_id", STRING, True), RawColumn("mem_id", STRING, True),
    RawColumn("loan_id", STRING, True), RawColumn("grade", STRING),
    RawColumn("sub_grade", STRING), RawColumn("emp_title", STRING),
    RawColumn("emp_length", STRING), RawColumn("home_ownership", STRING),
    RawColumn("annual_inc", FLOAT), RawColumn("verification_status", STRING),
    RawColumn("tot_hi_cred_lim", FLOAT), RawColumn("application_type", STRING),
    RawColumn("annual_inc_joint", FLOAT),
    RawColumn("verification_status_joint", STRING),
)
# Renames of the account feed.
_ACCOUNTS_RENAMES = {"acc_id": "account_id", "mem_id": "member_id",
                     "emp_title": "employee_designation",
                     "emp_length": "employee_experience",
                     "annual_inc": "annual_income",
                     "tot_hi_cred_lim": "total_high_credit_limit",
                     "annual_inc_joint": "annual_income_joint"}
ACCOUNTS = FeedSpec(
    feed="accounts", table="loan_accounts", store="account_details",
    raw=_ACCOUNTS_RAW, key="account_key",
    key_parts=("acc_id", "mem_id", "loan_id"), key_after_null=True,
    replace_null_text=True,
    columns=_keep(_ACCOUNTS_RAW, _ACCOUNTS_RENAMES,
                  parsed={"emp_length": (INT, "employment_years")}),
)

# -------------------------------------------------------------------- loans
_LOANS_RAW = (
    RawColumn("loan_id", STRING, True), RawColumn("mem_id", STRING, True),
    RawColumn("acc_id", STRING, True), RawColumn("loan_amnt", DOUBLE),
    RawColumn("fnd_amt", DOUBLE), RawColumn("term", STRING),
    RawColumn("interest", STRING), RawColumn("installment", FLOAT),
    RawColumn("issue_date", STRING), RawColumn("loan_status", STRING),
    RawColumn("purpose", STRING), RawColumn("title", STRING),
    RawColumn("disbursement_method", STRING),
)
# Renames of the loan feed.
_LOANS_RENAMES = {"mem_id": "member_id", "acc_id": "account_id",
                  "loan_amnt": "loan_amount", "fnd_amt": "funded_amount"}
LOANS = FeedSpec(
    feed="loans", table="loans", store="loan_details",
    raw=_LOANS_RAW, key="loan_key",
    key_parts=("loan_id", "mem_id", "loan_amnt"), key_after_null=False,
    replace_null_text=True,
    columns=_keep(_LOANS_RAW, _LOANS_RENAMES,
                  parsed={"term": (INT, "term_months"),
                          "interest": (FLOAT, "interest_percent"),
                          "issue_date": (DATE, "issue_date")}),
)

# ----------------------------------------------------------------- payments
_PAYMENTS_RAW = (
    RawColumn("loan_id", STRING, True), RawColumn("mem_id", STRING, True),
    RawColumn("latest_transaction", STRING, True),
    RawColumn("funded_amnt_inv", DOUBLE), RawColumn("total_pymnt_rec", FLOAT),
    RawColumn("installment", FLOAT), RawColumn("last_pymnt_amnt", FLOAT),
    RawColumn("last_pymnt_d", DATE), RawColumn("next_pymnt_d", DATE),
    RawColumn("pymnt_method", STRING),
)
# Renames of the payment feed.
_PAYMENTS_RENAMES = {"mem_id": "member_id",
                     "funded_amnt_inv": "funded_amount_investor",
                     "total_pymnt_rec": "total_payment_recorded",
                     "last_pymnt_amnt": "last_payment_amount",
                     "last_pymnt_d": "last_payment_date",
                     "next_pymnt_d": "next_payment_date",
                     "pymnt_method": "payment_method"}
PAYMENTS = FeedSpec(
    feed="payments", table="loan_payments", store="loan_payment",
    raw=_PAYMENTS_RAW, key="payments_key",
    key_parts=("loan_id", "mem_id", "latest_transaction"), key_after_null=False,
    replace_null_text=True,
    columns=_keep(_PAYMENTS_RAW, _PAYMENTS_RENAMES),
)

# --------------------------------------------------------------- defaulters
_DEFAULTERS_RAW = (
    RawColumn("loan_id", STRING, True), RawColumn("mem_id", STRING, True),
    RawColumn("def_id", STRING, True), RawColumn("delinq_2yrs", INT),
    RawColumn("delinq_amnt", FLOAT), RawColumn("pub_rec", INT),
    RawColumn("pub_rec_bankruptcies", INT), RawColumn("inq_last_6mths", INT),
    RawColumn("total_rec_late_fee", FLOAT), RawColumn("hardship_flag", STRING),
    RawColumn("hardship_type", STRING), RawColumn("hardship_length", INT),
    RawColumn("hardship_amount", FLOAT),
)
# Renames of the credit-history feed.
_DEFAULTERS_RENAMES = {"mem_id": "member_id", "def_id": "loan_defaulter_id",
                       "delinq_2yrs": "defaulters_2yrs",
                       "delinq_amnt": "defaulters_amount",
                       "pub_rec": "public_records",
                       "pub_rec_bankruptcies": "public_record_bankruptcies",
                       "inq_last_6mths": "enquiries_6mnths",
                       "total_rec_late_fee": "late_fee"}
DEFAULTERS = FeedSpec(
    feed="defaulters", table="credit_history", store="loan_defaulters",
    raw=_DEFAULTERS_RAW, key="loan_default_key",
    key_parts=("loan_id", "mem_id", "def_id"), key_after_null=False,
    replace_null_text=True,
    columns=_keep(_DEFAULTERS_RAW, _DEFAULTERS_RENAMES,
                  retyped={"delinq_amnt": DOUBLE}),
)

# ---------------------------------------------------------------- investors
_INVESTORS_RAW = (
    RawColumn("investor_loan_id", STRING, True), RawColumn("loan_id", STRING, True),
    RawColumn("investor_id", STRING, True), RawColumn("loan_fund_amnt", DOUBLE),
    RawColumn("investor_type", STRING, True), RawColumn("age", INT, True),
    RawColumn("state", STRING, True), RawColumn("country", STRING, True),
)
INVESTORS = FeedSpec(
    feed="investors", table="loan_investors", store="loan_investors",
    raw=_INVESTORS_RAW, key="investors_key",
    key_parts=("investor_loan_id", "loan_id", "investor_type"),
    key_after_null=False, replace_null_text=True,
    columns=_keep(_INVESTORS_RAW, {}),
)

# Feeds in batch-load order.
FEEDS: tuple[FeedSpec, ...] = (CUSTOMERS, ACCOUNTS, LOANS, PAYMENTS, DEFAULTERS, INVESTORS)
FEED_BY_NAME = {f.feed: f for f in FEEDS}

# ------------------------------------------------------------ customer drops
# The daily customer drop: the customer columns, all as text, plus the file
# the row came in (customer_drop_<ddMMyyyy>.csv).
DROP_COLUMNS = ("cust_id", "mem_id", "fst_name", "lst_name", "prm_status",
                "age", "state", "country")
DROPS_SCHEMA = T.StructType([T.StructField(c, STRING, True) for c in DROP_COLUMNS]
                            + [T.StructField("drop_file", STRING, True)])
DROP_FILE_PREFIX = "customer_drop_"
DROP_FILE_SUFFIX = ".csv"
DROP_DATE_FORMAT = "ddMMyyyy"
DROPS_TABLE = "borrower_drops"

# Every raw table, for whole-feed profiles.
RAW_TABLES = ("borrowers", "borrower_drops", "loan_accounts", "loans",
              "loan_payments", "credit_history", "loan_investors")
