"""End-to-end jobs over a folder of raw lending tables.

Each job takes ``(spark, root)``, where ``root`` holds the raw tables
(``borrowers``, ``borrower_drops``, ``loan_accounts``, ``loans``,
``loan_payments``, ``credit_history``, ``loan_investors``) as Parquet, and
returns a DataFrame. Optional keyword arguments carry the business
parameters with their usual defaults.

Jobs that write (cleaning loads, catalog tables, published results, merged
state) take a ``store_root``; when it is omitted they use a new folder under
the session's shared checkpoint folder, so one run never sees another's
output.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import ACCOUNTS, CUSTOMERS, DEFAULTERS, FEEDS, INVESTORS, LOANS, PAYMENTS, RAW_TABLES
from ..functions.rules import DEFAULT_CARD, FINANCIAL_POINTS, PROPOSED_CARD, Scorecard
from ..operators import cleaning as C
from ..operators import customers as CU
from ..operators import forecasts as FC
from ..operators import histories as HI
from ..operators import investors as INV
from ..operators import linkage as LK
from ..operators import loans as LN
from ..operators import portfolio as PF
from ..operators import quality as Q
from ..operators import scorecard as SC
from ..session import new_work_dir
from ..sources import catalog as CAT
from ..sources.feeds import read_drops, read_feed, read_table
from ..sources.store import path_exists, read_load, read_store, store_dir
from . import pipeline as P

SCORE_DB = "lending"


def _store(spark: SparkSession, store_root: str | None) -> str:
    return store_root or new_work_dir(spark, "lending-store")


def _load_time(store_root: str | None, at):
    """``at``; without one, a load into a given store is new and takes the present time."""
    return dt.datetime.now(dt.timezone.utc) if at is None and store_root else at


def cleaned(spark: SparkSession, root: str, spec, at=None) -> DataFrame:
    """A feed cleaned in flight (a projection fused into the raw scan)."""
    return C.clean_feed(read_feed(spark, root, spec), spec, at)


def _scorecard(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD, changed: Scorecard | None = None):
    return SC.MemberScorecard(cleaned(spark, root, CUSTOMERS), cleaned(spark, root, PAYMENTS),
                              cleaned(spark, root, DEFAULTERS), cleaned(spark, root, LOANS),
                              cleaned(spark, root, ACCOUNTS), card, changed)


# ---------------------------------------------------------------- audits

def interest_sentinel_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw loans whose interest is exactly the text 'null', before cleaning."""
    return C.sentinel_rows(read_feed(spark, root, LOANS), "interest")


def interest_missing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Loans with a NULL interest rate in the raw feed and after cleaning."""
    return C.missing_counts(read_feed(spark, root, LOANS), "interest")


def term36_rate_above5_loans(spark: SparkSession, root: str, term: int = 36,
                             above: float = 5.0) -> DataFrame:
    """Cleaned loans with the given term and an interest rate above ``above``."""
    return LN.loans_by_term_and_rate(cleaned(spark, root, LOANS), term, above).select(
        "loan_id", "member_id", "account_id", "funded_amount", "term", "interest",
        "issue_date", "loan_status")


def surrogate_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys that two or more distinct source triples share, per feed."""
    parts = [Q.key_collisions(spec, read_feed(spark, root, spec)) for spec in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_key_changes(spark: SparkSession, root: str) -> DataFrame:
    """Members whose customer records carry several keys because age or state differ."""
    return CU.customer_key_changes(cleaned(spark, root, CUSTOMERS))


def sentinel_text_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per text column of every raw table: exact 'null' texts, other-case variants and NULLs."""
    parts = [Q.sentinel_profile(t, read_table(spark, root, t)) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_feed_quarantine(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Validate feeds; failing rows are written whole, with reasons, to a quarantine store."""
    store = _store(spark, store_root)
    out = None
    for spec in FEEDS:
        bad = Q.quarantine_rows(spec, read_feed(spark, root, spec))
        target = f"{store}/quarantine/{spec.feed}/run_{uuid.uuid4().hex}"
        from ..sources.store import commit_folder
        commit_folder(spark, bad, target, count_rows=False)
        part = spark.read.parquet(target).select("feed", "record_id", "column_name", "reason")
        out = part if out is None else out.unionByName(part)
    return out


def unparseable_values_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw values of typed text columns that do not parse, with their row counts."""
    return Q.unparseable_values(read_feed(spark, root, LOANS), read_feed(spark, root, ACCOUNTS),
                                read_drops(spark, root))


def reload_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and extra copies of every raw table."""
    parts = [Q.duplicate_rows(t, read_table(spark, root, t)) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def members_with_several_loans(spark: SparkSession, root: str) -> DataFrame:
    """Members holding two or more distinct loans, with their funded total."""
    return Q.members_with_several_loans(cleaned(spark, root, LOANS))


# -------------------------------------------------------------- cleaning

def _clean_job(spark, root, spec, at, store_root, date_format="yyyy-MM-dd") -> DataFrame:
    store, at = _store(spark, store_root), _load_time(store_root, at)
    df = C.clean_feed(read_feed(spark, root, spec), spec, at, date_format)
    from ..sources.store import write_load
    write_load(spark, df, store, spec, at)
    return read_load(spark, store, spec, at)


def clean_customers_feed(spark: SparkSession, root: str, at=None,
                         store_root: str | None = None) -> DataFrame:
    """Clean the customer feed and append it to its store as the load of time ``at``."""
    return _clean_job(spark, root, CUSTOMERS, at, store_root)


def clean_accounts_feed(spark: SparkSession, root: str, at=None,
                        store_root: str | None = None) -> DataFrame:
    """Clean the account feed and append it to its store as the load of time ``at``."""
    return _clean_job(spark, root, ACCOUNTS, at, store_root)


def clean_loans_feed(spark: SparkSession, root: str, at=None, store_root: str | None = None,
                     date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Clean the loan feed and append it to its store as the load of time ``at``."""
    return _clean_job(spark, root, LOANS, at, store_root, date_format)


def clean_payments_feed(spark: SparkSession, root: str, at=None,
                        store_root: str | None = None) -> DataFrame:
    """Clean the payment feed and append it to its store as the load of time ``at``."""
    return _clean_job(spark, root, PAYMENTS, at, store_root)


def clean_defaulters_feed(spark: SparkSession, root: str, at=None,
                          store_root: str | None = None) -> DataFrame:
    """Clean the credit-history feed and append it to its store as the load of time ``at``."""
    return _clean_job(spark, root, DEFAULTERS, at, store_root)


def clean_investors_feed(spark: SparkSession, root: str, at=None,
                         store_root: str | None = None) -> DataFrame:
    """Clean the investor-stake feed and append it to its store as the load of time ``at``."""
    return _clean_job(spark, root, INVESTORS, at, store_root)


def clean_all_feeds(spark: SparkSession, root: str, at=None,
                    store_root: str | None = None) -> DataFrame:
    """Batch load of all six feeds with one load time; rows written per feed."""
    return P.clean_all(spark, root, _store(spark, store_root), _load_time(store_root, at),
                       count_held=False)


def clean_all_feeds_restart(spark: SparkSession, root: str, at=None,
                            store_root: str | None = None) -> DataFrame:
    """Resumable batch load; reports the rows each store holds for load time ``at``."""
    store, at = _store(spark, store_root), _load_time(store_root, at)
    P.clean_all(spark, root, store, at)
    stamp = C.load_time_literal(at)
    rows = []
    for spec in FEEDS:
        n = read_store(spark, store, spec).where(F.col("ingest_date") == stamp).count()
        rows.append((spec.feed, n))
    return spark.createDataFrame(rows, P.FEED_ROWS_SCHEMA)


def previous_day_customer_drop(spark: SparkSession, root: str,
                               run_date: dt.date | None = None) -> DataFrame:
    """The drop of the day before ``run_date`` (default: the day after the newest drop)."""
    from ..sources.feeds import previous_day_drop
    from ..functions.columns import drop_date
    drops = read_drops(spark, root)
    if run_date is None:
        newest = drops.agg(F.max(drop_date("drop_file"))).first()[0]
        run_date = (newest or dt.date.today()) + dt.timedelta(days=1)
    return previous_day_drop(drops, run_date)


# --------------------------------------------------------------- catalog

def _filled_store(spark: SparkSession, root: str, store_root: str | None, at) -> str:
    """The cleaned store; the feeds are loaded into it if ``at`` is given or it lacks any."""
    store = _store(spark, store_root)
    lacking = FEEDS if at else tuple(s for s in FEEDS if not path_exists(spark, store_dir(spark, store, s)))
    P.clean_all(spark, root, store, _load_time(store_root, at), feeds=lacking)
    return store


def register_lending_catalog(spark: SparkSession, root: str, db: str = SCORE_DB,
                             store_root: str | None = None, at=None) -> DataFrame:
    """Register the six cleaned stores as external tables; one row per declared column."""
    store = _filled_store(spark, root, store_root, at)
    names = CAT.register_lending_tables(spark, db, store)
    return CAT.declared_columns(spark, db, names)


def catalog_row_counts(spark: SparkSession, root: str, db: str = SCORE_DB,
                       store_root: str | None = None, at=None) -> DataFrame:
    """Rows held by each registered lending table except investors."""
    store = _filled_store(spark, root, store_root, at)
    CAT.register_lending_tables(spark, db, store)
    names = [CAT.TABLE_NAMES[s.feed] for s in FEEDS if s.feed != "investors"]
    return CAT.row_counts({n: CAT.read_catalog_table(spark, db, n) for n in names})


def daily_lending_run(spark: SparkSession, root: str, at=None, db: str = SCORE_DB,
                      store_root: str | None = None, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """The daily job: load the six feeds, register them, publish the customer reports and the scorecard.

    The four tables are made from the registered tables, of the rows of load time ``at``
    alone. Repeating a load time adds nothing. Returns the rows of each published table.
    """
    store, at = _store(spark, store_root), _load_time(store_root, at)
    P.clean_all(spark, root, store, at)
    CAT.register_lending_tables(spark, db, store)
    feeds = {}
    for feed, name in CAT.TABLE_NAMES.items():
        spark.catalog.refreshTable(f"{db}.{name}")
        feeds[feed] = CAT.read_catalog_table(spark, db, name).where(F.col("ingest_date") == C.load_time_literal(at))
    results = {
        "customers_by_place": CU.customers_by_place(feeds["customers"]),
        "premium_customers_by_age": CU.premium_by_age(feeds["customers"]),
        "customer_premium_details": CU.premium_share(feeds["customers"]),
        "customers_loan_score": SC.score_loans(feeds["customers"], feeds["payments"], feeds["defaulters"], feeds["loans"], feeds["accounts"], card),
    }
    for name, df in results.items():
        CAT.publish_table(spark, df, name, f"{store}/published/{name}", db)
    return CAT.row_counts({name: CAT.read_catalog_table(spark, db, name) for name in results})


def expired_borrower_purge(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2019, 12, 31), store_root: str | None = None,
                           at=None, db: str | None = None) -> DataFrame:
    """Remove the borrowers whose loans had all closed by ``cutoff`` from the six cleaned stores.

    With ``db``, the tables registered there are pointed to the new stores. The replaced folders
    still hold the removed rows until someone deletes them; ``sources.store.replaced_dirs`` lists them.
    """
    store = _filled_store(spark, root, store_root, at)
    purged = P.purge_expired(spark, store, read_table(spark, root, "loan_states"), cutoff)
    if db:
        CAT.register_lending_tables(spark, db, store)
    return purged


def query_feeds(spark: SparkSession, root: str, statement: str) -> DataFrame:
    """The result of a SQL statement over the cleaned feeds, each a view named after its feed."""
    CAT.register_views({spec.feed: cleaned(spark, root, spec) for spec in FEEDS})
    return spark.sql(statement)


# ------------------------------------------------------------- customers

def customer_master(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """One current row per customer, from the customer feed and the newer daily drops."""
    return P.upsert_customer_master(spark, f"{_store(spark, store_root)}/customer_master",
                                    cleaned(spark, root, CUSTOMERS), read_drops(spark, root))


def customers_by_place(spark: SparkSession, root: str) -> DataFrame:
    """Customer records per (state, country)."""
    return CU.customers_by_place(cleaned(spark, root, CUSTOMERS))


def premium_customers_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Premium customer records per (country, age band)."""
    return CU.premium_by_age(cleaned(spark, root, CUSTOMERS))


def premium_members_by_place(spark: SparkSession, root: str) -> DataFrame:
    """Distinct premium members per (country, state)."""
    return CU.premium_members(cleaned(spark, root, CUSTOMERS))


def premium_member_share(spark: SparkSession, root: str, db: str = SCORE_DB,
                         store_root: str | None = None) -> DataFrame:
    """Premium share per place, published as the table customer_premium_details."""
    store = _store(spark, store_root)
    share = CU.premium_share(cleaned(spark, root, CUSTOMERS))
    CAT.publish_table(spark, share, "customer_premium_details",
                      f"{store}/published/customer_premium_details", db)
    return CAT.read_catalog_table(spark, db, "customer_premium_details")


def approx_members_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct members per (country, state), from mergeable sketches."""
    return CU.approx_members_by_place(cleaned(spark, root, CUSTOMERS))


def approx_members_by_place_and_grade(spark: SparkSession, root: str) -> DataFrame:
    """Estimated members of each place with and without a loan of each grade, from sketches."""
    return CU.members_by_place_and_grade(cleaned(spark, root, CUSTOMERS), cleaned(spark, root, ACCOUNTS))


def customer_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every value of a customer that changed from the customer feed through the daily drops."""
    from ..operators.history import change_log
    return change_log(cleaned(spark, root, CUSTOMERS), P.dated_drops(read_drops(spark, root)))


def duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of member ids that seem to be one person."""
    return LK.duplicate_members(read_feed(spark, root, CUSTOMERS))


# ------------------------------------------------------------- investors

def investor_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per investor: distinct stakes, loans funded and total amount staked."""
    return INV.investor_exposure(cleaned(spark, root, INVESTORS))


def top_investors_by_funding(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k investors with the largest total amount staked."""
    return INV.top_investors(INV.investor_exposure(cleaned(spark, root, INVESTORS)), k)


def loan_funding_gap(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose investor stakes do not add up to the funded amount."""
    return INV.loan_funding_gap(cleaned(spark, root, LOANS), cleaned(spark, root, INVESTORS))


def investor_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per loan: investors, total staked and the largest investor's share."""
    return INV.investor_concentration(cleaned(spark, root, INVESTORS))


def investor_coinvestment_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of investors linked, transitively, by co-funding loans."""
    return INV.coinvestment_groups(spark, read_feed(spark, root, INVESTORS))


def investors_by_place_and_type(spark: SparkSession, root: str) -> DataFrame:
    """Investors, stakes and amount staked per investor country, state and type."""
    return INV.investors_by_place_and_type(cleaned(spark, root, INVESTORS))


def investor_grade_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per investor and loan grade: stakes held and amount staked."""
    return INV.investor_grade_exposure(cleaned(spark, root, INVESTORS),
                                       cleaned(spark, root, ACCOUNTS))


def investor_exposure_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    """Per investor and loan issue month: stakes held and amount staked."""
    return INV.investor_exposure_by_vintage(cleaned(spark, root, INVESTORS),
                                            cleaned(spark, root, LOANS))


def investor_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per investor: amount staked and its part of the payments received."""
    return PF.investor_returns(cleaned(spark, root, INVESTORS), cleaned(spark, root, PAYMENTS))


def investor_cash_forecast(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """The payments that each investor can expect per month from its stakes in open loans."""
    return FC.cash_forecast(cleaned(spark, root, INVESTORS), cleaned(spark, root, LOANS), read_table(spark, root, "loan_states"), as_of)


# ----------------------------------------------------------------- loans

def loan_loss_reserve(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """The reserve for the open loan book, from losses observed so far; ``as_of`` is a month's last day."""
    return FC.loss_reserve(cleaned(spark, root, LOANS), cleaned(spark, root, ACCOUNTS), read_table(spark, root, "loan_states"), as_of)


def member_history_at_issue(spark: SparkSession, root: str) -> DataFrame:
    """What was known on each loan's issue day about its member's earlier loans."""
    return HI.history_at_issue(cleaned(spark, root, LOANS), read_table(spark, root, "loan_states"))


def payment_delinquency_roll_rates(spark: SparkSession, root: str, last_month: dt.date = dt.date(2026, 12, 1)) -> DataFrame:
    """Movements of loans between payment states from month to month."""
    return PF.roll_rates(read_table(spark, root, "loan_states"), last_month)


def vintage_loss_curves(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Share of each issue year's loans charged off by each month after issue."""
    return PF.vintage_losses(cleaned(spark, root, LOANS), read_table(spark, root, "loan_states"), as_of)


def payments_with_loan_state(spark: SparkSession, root: str) -> DataFrame:
    """Each payment with the state that its loan was in on that day."""
    return HI.payments_with_state(cleaned(spark, root, PAYMENTS), read_table(spark, root, "loan_states"))


def member_late_peak(spark: SparkSession, root: str) -> DataFrame:
    """The most loans of each member that were late at the same time, and when."""
    return HI.member_late_peaks(cleaned(spark, root, LOANS), read_table(spark, root, "loan_states"))


def loan_relapses(spark: SparkSession, root: str) -> DataFrame:
    """Loans that went late, recovered and went late again."""
    return HI.relapses(read_table(spark, root, "loan_states"))


def loan_book_totals(spark: SparkSession, root: str) -> DataFrame:
    """The loan book by grade, term and payment state, with all subtotals."""
    return PF.book_totals(cleaned(spark, root, LOANS), cleaned(spark, root, ACCOUNTS), read_table(spark, root, "loan_states"))


def loan_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """How many loans are missing from which feeds, or have different members in them."""
    feeds = {"loans": LOANS, "accounts": ACCOUNTS, "payments": PAYMENTS, "credit_history": DEFAULTERS, "investors": INVESTORS}
    return PF.feed_reconciliation({name: cleaned(spark, root, spec) for name, spec in feeds.items()})


def payment_state_upsert(spark: SparkSession, root: str,
                         store_root: str | None = None) -> DataFrame:
    """Merge the cleaned payment feed into the payment-state table."""
    store = _store(spark, store_root)
    return P.upsert_payment_state(spark, f"{store}/payment_state",
                                  cleaned(spark, root, PAYMENTS))


def loan_book_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Loans, funded total and mean interest per (grade, term)."""
    return LN.loan_book_by_grade(cleaned(spark, root, LOANS), cleaned(spark, root, ACCOUNTS))


def issue_vintage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per issue month: loans, funded total and the share that went bad."""
    return LN.issue_vintage_summary(cleaned(spark, root, LOANS))


def hardship_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hardship plans by type: loans, mean length and total amount."""
    return LN.hardship_summary(cleaned(spark, root, DEFAULTERS))


def loan_to_income_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Mean ratio of funded amount to annual income per grade."""
    return LN.loan_to_income_by_grade(cleaned(spark, root, LOANS), cleaned(spark, root, ACCOUNTS))


def amortization_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Monthly repayment schedule of every loan with usable terms."""
    return LN.amortization_schedule(cleaned(spark, root, LOANS))


def approx_amount_quantiles_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of funded amount per grade."""
    return LN.amount_quantiles_by_grade(cleaned(spark, root, LOANS),
                                        cleaned(spark, root, ACCOUNTS))


def approx_top_employer_titles(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most common normalised job titles among accounts."""
    return LN.top_employer_titles(cleaned(spark, root, ACCOUNTS), k)


def overdue_open_loans(spark: SparkSession, root: str,
                       as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Open loans whose newest payment state is past its next payment date."""
    return LN.overdue_open_loans(cleaned(spark, root, PAYMENTS), cleaned(spark, root, LOANS),
                                 as_of)


def member_credit_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per borrower across all of their loans."""
    return LN.member_credit_profile(cleaned(spark, root, LOANS), cleaned(spark, root, ACCOUNTS),
                                    cleaned(spark, root, DEFAULTERS))


def status_points_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per raw loan status: rows carrying it and the status points it earns."""
    return LN.status_points_coverage(cleaned(spark, root, LOANS))


# ------------------------------------------------------------- scorecard

def payment_history_points(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Payer rows (payment x customer of a member) with their payment points."""
    return SC.payment_history_points(cleaned(spark, root, CUSTOMERS),
                                     cleaned(spark, root, PAYMENTS), card)


def off_par_payers(spark: SparkSession, root: str, par: int = 500,
                   card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Payer rows whose last-payment or total-payment points differ from ``par``."""
    return SC.off_par_payers(cleaned(spark, root, CUSTOMERS), cleaned(spark, root, PAYMENTS), par, card)


def default_history_points(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Credit-history rows with their payer rows and five default-history points."""
    return SC.expand(_scorecard(spark, root, card).defaults)


def financial_health_points(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Scorecard rows with all eleven rule points."""
    return SC.expand(_scorecard(spark, root, card).financial)


def score_components(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Scorecard rows with the three weighted components."""
    return SC.expand(_scorecard(spark, root, card).components)


def scorecard_rows(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """The member-joined scorecard rows, computed in flight and not published."""
    return SC.expand(_scorecard(spark, root, card).scores)


def borrower_scorecard(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD,
                       db: str = SCORE_DB, store_root: str | None = None,
                       at=None) -> DataFrame:
    """Flagship: load the five scored feeds into the cleaned store, read them
    back, score and grade every borrower, and publish customers_loan_score."""
    store, at = _store(spark, store_root), _load_time(store_root, at)
    specs = (CUSTOMERS, PAYMENTS, DEFAULTERS, LOANS, ACCOUNTS)
    P.clean_all(spark, root, store, at, feeds=specs)
    t = {s.feed: read_load(spark, store, s, at) for s in specs}
    scores = SC.score_loans(t["customers"], t["payments"], t["defaulters"], t["loans"],
                            t["accounts"], card)
    CAT.publish_table(spark, scores, "customers_loan_score",
                      f"{store}/published/customers_loan_score", db)
    return CAT.read_catalog_table(spark, db, "customers_loan_score")


def borrowers_in_grades(spark: SparkSession, root: str, grades=("B",),
                        card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Scorecard rows whose final grade is one of ``grades``."""
    return SC.with_grades(scorecard_rows(spark, root, card), grades)


def loan_level_scorecard(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Score and grade of each loan from its own rows, joined by loan."""
    return SC.loan_level_scores(cleaned(spark, root, PAYMENTS), cleaned(spark, root, DEFAULTERS),
                                cleaned(spark, root, LOANS), cleaned(spark, root, ACCOUNTS), card)


def scorecard_rule_power(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """How well each scorecard rule, and the score itself, separates repaid loans from lost ones."""
    return SC.rule_power(SC.loan_level_points(cleaned(spark, root, PAYMENTS), cleaned(spark, root, DEFAULTERS), cleaned(spark, root, LOANS),
                                              cleaned(spark, root, ACCOUNTS), card), card)


def scorecard_policy_change(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD, changed: Scorecard = PROPOSED_CARD) -> DataFrame:
    """How many scorecard rows and members would move between grades if ``changed`` replaced ``card``. Nothing is published."""
    return SC.grade_changes(_scorecard(spark, root, card, changed))


def scorecard_member_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per member: rows in each scorecard input and the scorecard rows they produce."""
    return SC.member_fanout(cleaned(spark, root, CUSTOMERS), cleaned(spark, root, PAYMENTS),
                            cleaned(spark, root, DEFAULTERS), cleaned(spark, root, LOANS),
                            cleaned(spark, root, ACCOUNTS))


def scorecard_member_skew(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Per credit-history member: scorecard rows, distinct ones, and the most frequent one's copies."""
    return SC.member_skew(_scorecard(spark, root, card))


def orphan_credit_history(spark: SparkSession, root: str) -> DataFrame:
    """Credit-history rows whose member has no payer, with the reason."""
    return SC.orphan_credit_history(cleaned(spark, root, CUSTOMERS),
                                    cleaned(spark, root, PAYMENTS),
                                    cleaned(spark, root, DEFAULTERS))


def rule_null_counts(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Per scorecard rule: rows where it gave no points, and all rows."""
    return SC.rule_null_counts(_scorecard(spark, root, card))


def grade_mix_by_place(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Scorecard rows and mean score per (country, state, grade)."""
    return SC.grade_mix_by_place(_scorecard(spark, root, card))


def score_band_histogram(spark: SparkSession, root: str, width: int = 250,
                         card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Scorecard rows per score band of ``width`` points."""
    return SC.score_band_histogram(_scorecard(spark, root, card), width)


def approx_score_percentiles(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Percentiles of the non-NULL scorecard scores (exact nearest rank)."""
    return SC.score_percentiles(_scorecard(spark, root, card))


def review_sample_by_grade(spark: SparkSession, root: str, k: int = 100,
                           card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Up to k members per grade, chosen by SHA-256 of the member id."""
    sc = _scorecard(spark, root, card)
    s = sc.scores.select("member_id", "loan_final_grade")
    return SC.review_sample(s, k)


def publish_results_rerun(spark: SparkSession, root: str, db: str = SCORE_DB,
                          store_root: str | None = None, runs: int = 1, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Publish premium share and scorecard; re-running replaces, never mixes."""
    store = _store(spark, store_root)
    results = {
        "customer_premium_details": CU.premium_share(cleaned(spark, root, CUSTOMERS)),
        "customers_loan_score": scorecard_rows(spark, root, card),
    }
    for _ in range(runs):
        for name, df in results.items():
            CAT.publish_table(spark, df, name, f"{store}/published/{name}", db)
    rows = [(name, CAT.read_catalog_table(spark, db, name).count()) for name in results]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def customer_drops_backfill(spark: SparkSession, root: str,
                            from_date: dt.date | None = None, to_date: dt.date | None = None,
                            store_root: str | None = None) -> DataFrame:
    """Load every daily drop of a date range not yet in the store; rows held per drop.

    Without a first or last date the range is open on that side.
    """
    return P.backfill_drops(spark, read_drops(spark, root), _store(spark, store_root), from_date, to_date)


def customer_drop_history(spark: SparkSession, root: str,
                          store_root: str | None = None) -> DataFrame:
    """Version history of each customer record across the daily drops."""
    from ..operators.history import drop_history
    store = _store(spark, store_root)
    hist = drop_history(read_drops(spark, root))
    target = f"{store}/customer_drop_history/run_{uuid.uuid4().hex}"
    from ..sources.store import commit_folder
    commit_folder(spark, hist, target, count_rows=False)
    return spark.read.parquet(target)


# ----------------------------------------------------------------- models

def default_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Default probability of every held-out labelled loan."""
    from ..operators.models import default_risk
    return default_risk(cleaned(spark, root, LOANS), cleaned(spark, root, ACCOUNTS),
                        cleaned(spark, root, DEFAULTERS))


def score_weight_fit(spark: SparkSession, root: str, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Current and refitted component weights with their held-out AUC.

    The points for the loan's status take no part, as it decides the label.
    """
    from ..operators.models import score_weight_fit as fit
    comps = SC.loan_level_components(cleaned(spark, root, PAYMENTS), cleaned(spark, root, DEFAULTERS),
                                     cleaned(spark, root, LOANS), cleaned(spark, root, ACCOUNTS), card,
                                     tuple(c for c in FINANCIAL_POINTS if c != "loan_status_pts"))
    return fit(comps, cleaned(spark, root, LOANS), card)


def borrower_segments(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """K-means segments of borrowers by income, loan size, rate and credit history."""
    from ..operators.models import borrower_segments as segments
    return segments(cleaned(spark, root, LOANS), cleaned(spark, root, ACCOUNTS),
                    cleaned(spark, root, DEFAULTERS), k)
