"""Job entry points: each takes a session and the folder of raw tables.

Every job reads the raw Parquet tables under ``raw_dir`` with their declared
schemas, builds its plan and returns a DataFrame. Jobs whose result is a
stored table write it to the warehouse (a versioned store inside the
cluster's shared checkpoint folder) and return the stored table, so the
result is computed once and its lineage is cut.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators.merge import high_water_mark, late_rows
from loanbook.plans import builds as B
from loanbook.plans import checks as CK
from loanbook.plans import cohorts as C
from loanbook.plans import delivery as DL
from loanbook.plans import dimensions as D
from loanbook.plans import facts as FC
from loanbook.plans import forecasts as FO
from loanbook.plans import insights as I
from loanbook.plans import loading as L
from loanbook.plans import marts as M
from loanbook.plans import offers as O
from loanbook.plans import repairs as RP
from loanbook.plans import settlement as SE
from loanbook.plans import staging as S
from loanbook.plans import successions as SU
from loanbook.schemas import RAW_LOANS, RAW_PAYMENTS
from loanbook.session import run_folder, shared_dir
from loanbook.sources.csv_lines import parse_lines, rejected_lines
from loanbook.sources.raw import raw_schema_report, read_raw, table_path
from loanbook.sources.store import TableStore
from loanbook.streaming import arrivals as ST

# Scoring date used by the segmentation reports when none is given.
DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Runtime settings every job relies on: adaptive execution re-plans joins from
# measured sizes, splits skewed partitions and merges tiny ones.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
}


def configure(spark: SparkSession) -> None:
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def warehouse(spark: SparkSession, raw_dir: str) -> TableStore:
    """The warehouse for tables built from ``raw_dir``."""
    tag = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, shared_dir(spark, "loanbook-warehouse", tag))


def publish(spark: SparkSession, raw_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return the stored table."""
    store = warehouse(spark, raw_dir)
    store.write(name, df)
    return store.read(name)


def raw_table(spark: SparkSession, raw_dir: str, name: str, store: TableStore | None = None) -> DataFrame:
    """Raw table ``name`` with the rows that CSV loads have appended to it in ``store``, the warehouse by default."""
    return L.grown(store or warehouse(spark, raw_dir), name, read_raw(spark, raw_dir, name))


# -- staging -------------------------------------------------------------------

def staged_loans(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.stg_loans(raw_table(spark, raw_dir, "raw_loans"))


def staged_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.stg_payments(raw_table(spark, raw_dir, "raw_payments"))


def staged_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.stg_customers(read_raw(spark, raw_dir, "raw_customers"))


def stg_loans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean loans, published as the ``stg_loans`` view."""
    configure(spark)
    df = staged_loans(spark, raw_dir)
    df.createOrReplaceTempView("stg_loans")
    return df


def stg_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean payments, published as the ``stg_payments`` view."""
    configure(spark)
    df = staged_payments(spark, raw_dir)
    df.createOrReplaceTempView("stg_payments")
    return df


def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean customers, published as the ``stg_customers`` view."""
    configure(spark)
    df = staged_customers(spark, raw_dir)
    df.createOrReplaceTempView("stg_customers")
    return df


# -- dimensions and facts --------------------------------------------------------

def borrowers_plan(spark: SparkSession, raw_dir: str, loans: DataFrame | None = None) -> DataFrame:
    """Borrower dimension plan; ``loans`` reuses already staged loans."""
    loans = loans if loans is not None else staged_loans(spark, raw_dir)
    return D.dim_borrowers(staged_customers(spark, raw_dir), loans)


def loans_plan(spark: SparkSession, raw_dir: str, loans: DataFrame | None = None) -> DataFrame:
    """Loan fact plan; ``loans`` reuses already staged loans."""
    return FC.fct_loan_originations(loans if loans is not None else staged_loans(spark, raw_dir))


def _fact_and_borrowers(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame]:
    loans = staged_loans(spark, raw_dir)
    return loans_plan(spark, raw_dir, loans), borrowers_plan(spark, raw_dir, loans)


def dim_borrowers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Borrower dimension, written to the warehouse."""
    configure(spark)
    return publish(spark, raw_dir, "dim_borrowers", borrowers_plan(spark, raw_dir))


def dim_loan_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product dimension, written to the warehouse."""
    configure(spark)
    return publish(spark, raw_dir, "dim_loan_products", D.dim_loan_products(staged_loans(spark, raw_dir)))


def dim_geography(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Geography dimension, written to the warehouse."""
    configure(spark)
    return publish(spark, raw_dir, "dim_geography", D.dim_geography(staged_loans(spark, raw_dir)))


def fct_loan_originations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loan fact (a first, full load), written to the warehouse."""
    configure(spark)
    return publish(spark, raw_dir, "fct_loan_originations", loans_plan(spark, raw_dir))


def fct_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment fact (a first, full load), written to the warehouse."""
    configure(spark)
    return publish(spark, raw_dir, "fct_payments", FC.fct_payments(staged_payments(spark, raw_dir)))


# -- marts ---------------------------------------------------------------------------

def default_analysis_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.mart_default_analysis(*_fact_and_borrowers(spark, raw_dir))


def product_penetration_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.mart_product_penetration(*_fact_and_borrowers(spark, raw_dir))


def portfolio_performance_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.mart_portfolio_performance(loans_plan(spark, raw_dir))


def customer_segmentation_plan(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    fact, borrowers = _fact_and_borrowers(spark, raw_dir)
    return M.mart_customer_segmentation(borrowers, fact, as_of)


def mart_default_analysis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Default-risk mart, written to the warehouse."""
    configure(spark)
    return publish(spark, raw_dir, "mart_default_analysis", default_analysis_plan(spark, raw_dir))


def mart_product_penetration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product-penetration mart, written to the warehouse."""
    configure(spark)
    return publish(spark, raw_dir, "mart_product_penetration", product_penetration_plan(spark, raw_dir))


def mart_portfolio_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Portfolio-performance mart, written to the warehouse; newest month first."""
    configure(spark)
    stored = publish(spark, raw_dir, "mart_portfolio_performance", portfolio_performance_plan(spark, raw_dir))
    return stored.orderBy(stored["origination_month"].desc_nulls_first())


def mart_customer_segmentation(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer-segmentation mart scored at ``as_of``, written to the warehouse."""
    configure(spark)
    return publish(spark, raw_dir, "mart_customer_segmentation", customer_segmentation_plan(spark, raw_dir, as_of))


# -- builds ------------------------------------------------------------------------------

def _raw(spark: SparkSession, raw_dir: str, *names: str) -> list[DataFrame]:
    return [read_raw(spark, raw_dir, name) for name in names]


def run_store(spark: SparkSession, job: str) -> TableStore:
    """A fresh store for one run of ``job`` (incremental jobs start from a first load)."""
    return TableStore(spark, run_folder(spark, job))


def full_build(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF,
               store: TableStore | None = None) -> DataFrame:
    """Write all thirteen tables from the raw tables; one (table_name, row_count) row per table."""
    configure(spark)
    store = store or warehouse(spark, raw_dir)
    loans, payments, customers = [raw_table(spark, raw_dir, name, store) for name in ("raw_loans", "raw_payments", "raw_customers")]
    return B.full_build(spark, loans, payments, customers, store, as_of)


def incremental_build(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                      store: TableStore | None = None) -> DataFrame:
    """First build from the raw tables, then a later run merging the loan and payment updates."""
    configure(spark)
    loans, payments, customers, loan_updates, payment_updates = _raw(
        spark, raw_dir, "raw_loans", "raw_payments", "raw_customers", "loan_updates", "payment_updates")
    return B.incremental_build(spark, loans, payments, customers, loan_updates, payment_updates,
                               store or run_store(spark, "incremental_build"), as_of)


def _fresh_fact_loans(spark: SparkSession, raw_dir: str, table: str = "loan_updates") -> DataFrame:
    return FC.fct_loan_originations(S.stg_loans(read_raw(spark, raw_dir, table)))


def _fresh_fact_payments(spark: SparkSession, raw_dir: str, table: str = "payment_updates") -> DataFrame:
    return FC.fct_payments(S.stg_payments(read_raw(spark, raw_dir, table)))


def fct_loan_upsert(spark: SparkSession, raw_dir: str, store: TableStore | None = None,
                    latest_wins: bool = True, raw_mark: dt.datetime | None = None) -> DataFrame:
    """Loan fact loaded from raw loans, then merged with the loan updates by loan_id.

    Without ``latest_wins`` the job stops, and the fact stays as it was, when a
    key arrives in differing versions. ``raw_mark``, the newest load time of the
    raw loans, saves looking for it in a fact that is first loaded here.
    """
    configure(spark)
    store = store or run_store(spark, "fct_loan_upsert")
    if store.exists("fct_loan_originations"):
        raw_mark = None
    else:
        store.write("fct_loan_originations", loans_plan(spark, raw_dir))
    return B.refresh_fact(store, "fct_loan_originations", _fresh_fact_loans(spark, raw_dir), "loan_id", latest_wins, raw_mark)


def fct_payment_upsert(spark: SparkSession, raw_dir: str, store: TableStore | None = None,
                       latest_wins: bool = True, raw_mark: dt.datetime | None = None) -> DataFrame:
    """Payment fact loaded from raw payments, then merged with the payment updates by payment_id.

    Without ``latest_wins`` the job stops, and the fact stays as it was, when a
    key arrives in differing versions. ``raw_mark``, the newest load time of the
    raw payments, saves looking for it in a fact that is first loaded here.
    """
    configure(spark)
    store = store or run_store(spark, "fct_payment_upsert")
    if store.exists("fct_payments"):
        raw_mark = None
    else:
        store.write("fct_payments", FC.fct_payments(staged_payments(spark, raw_dir)))
    return B.refresh_fact(store, "fct_payments", _fresh_fact_payments(spark, raw_dir), "payment_id", latest_wins, raw_mark)


def fct_loan_full_refresh(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Loan fact replaced by one rebuilt over raw loans plus every update row, without merging."""
    configure(spark)
    loans, updates = _raw(spark, raw_dir, "raw_loans", "loan_updates")
    rebuilt = FC.fct_loan_originations(S.stg_loans(loans.unionByName(updates)))
    return B.full_refresh(store or warehouse(spark, raw_dir), "fct_loan_originations", rebuilt)


def fct_payment_full_refresh(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Payment fact replaced by one rebuilt over raw payments plus every update row, without merging."""
    configure(spark)
    payments, updates = _raw(spark, raw_dir, "raw_payments", "payment_updates")
    rebuilt = FC.fct_payments(S.stg_payments(payments.unionByName(updates)))
    return B.full_refresh(store or warehouse(spark, raw_dir), "fct_payments", rebuilt)


def _batched(spark: SparkSession, raw_dir: str, fact: str, base: DataFrame, updates_table: str,
             fresh: DataFrame, key: str) -> DataFrame:
    store = run_store(spark, f"batched_{fact}")
    store.write(fact, base)
    log = B.daily_runs(store, fact, read_raw(spark, raw_dir, updates_table), fresh, key)
    store.write(f"{fact}_batch_log", log)
    return store.read(f"{fact}_batch_log").orderBy("batch_date")


def batched_loan_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loan updates replayed as daily incremental runs; one log row per load day."""
    configure(spark)
    return _batched(spark, raw_dir, "fct_loan_originations", loans_plan(spark, raw_dir), "loan_updates",
                    _fresh_fact_loans(spark, raw_dir), "loan_id")


def batched_payment_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment updates replayed as daily incremental runs; one log row per load day."""
    configure(spark)
    return _batched(spark, raw_dir, "fct_payments", FC.fct_payments(staged_payments(spark, raw_dir)),
                    "payment_updates", _fresh_fact_payments(spark, raw_dir), "payment_id")


def _marks(spark: SparkSession, raw_dir: str) -> tuple:
    return (high_water_mark(loans_plan(spark, raw_dir)),
            high_water_mark(FC.fct_payments(staged_payments(spark, raw_dir))))


def delta_key_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keys repeated among the update rows a fact merge would apply, with their version counts."""
    configure(spark)
    loan_mark, payment_mark = _marks(spark, raw_dir)
    loan_updates, payment_updates = _raw(spark, raw_dir, "loan_updates", "payment_updates")
    loans = B.delta_versions(loan_updates, lambda df: df.where(df["loan_amnt"] > 0), loan_mark,
                             "loan_id", "loan_updates")
    payments = B.delta_versions(payment_updates, lambda df: df.where(df["payment_amnt"].isNotNull()),
                                payment_mark, "payment_id", "payment_updates")
    return loans.unionByName(payments)


def skipped_late_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Update rows an incremental run skips: no load time, or loaded at or before the fact's mark."""
    configure(spark)
    loan_mark, payment_mark = _marks(spark, raw_dir)
    loans = B.skipped_rows(S.stg_loans(read_raw(spark, raw_dir, "loan_updates")), loan_mark, "loan_id",
                           "loan_updates")
    payments = B.skipped_rows(S.stg_payments(read_raw(spark, raw_dir, "payment_updates")), payment_mark,
                              "payment_id", "payment_updates")
    return loans.unionByName(payments)


def borrower_history_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Members whose staging-based history disagrees with the merged loan fact after an incremental run."""
    configure(spark)
    loans, customers, updates = _raw(spark, raw_dir, "raw_loans", "raw_customers", "loan_updates")
    borrowers = D.dim_borrowers(S.stg_customers(customers), S.stg_loans(loans.unionByName(updates)))
    merged = B.plan_merge(FC.fct_loan_originations(S.stg_loans(loans)),
                          FC.fct_loan_originations(S.stg_loans(updates)), "loan_id").merged
    return B.history_drift(borrowers, merged)


# -- data checks ------------------------------------------------------------------------------

def _raw_three(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    names = ["raw_loans", "raw_payments", "raw_customers"]
    return dict(zip(names, _raw(spark, raw_dir, *names)))


def raw_key_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key values held by more than one row in the raw tables."""
    configure(spark)
    return CK.raw_key_duplicates(_raw_three(spark, raw_dir))


def raw_key_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows without a key, per raw table."""
    configure(spark)
    return CK.raw_key_nulls(_raw_three(spark, raw_dir))


def unmapped_loan_statuses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw loan statuses outside the known seven."""
    configure(spark)
    return CK.unmapped_loan_statuses(read_raw(spark, raw_dir, "raw_loans"))


def negative_loan_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw loans with a negative amount."""
    configure(spark)
    return CK.negative_loan_amounts(read_raw(spark, raw_dir, "raw_loans"))


def orphan_loans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean loans with a missing or unknown member."""
    configure(spark)
    return CK.orphan_loans(staged_loans(spark, raw_dir), staged_customers(spark, raw_dir))


def orphan_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean payments pointing at no raw loan."""
    configure(spark)
    return CK.orphan_payments(staged_payments(spark, raw_dir), read_raw(spark, raw_dir, "raw_loans"))


def quality_report(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Builds all tables, then evaluates the 23 data tests over raw and built tables."""
    configure(spark)
    store = run_store(spark, "quality_report")
    full_build(spark, raw_dir, as_of, store=store)
    tables = _raw_three(spark, raw_dir)
    for name in CK.QUALITY_CHECKS:
        if name not in tables:
            tables[name] = store.read(name)
    return CK.quality_report(tables)


def raw_schema_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Problems of the stored raw tables against their declared schemas; empty when they conform."""
    return raw_schema_report(spark, raw_dir, ["raw_loans", "raw_payments", "raw_customers"])


# Clock and age limits used by the freshness report when none are given.
DEFAULT_NOW = dt.datetime(2025, 4, 1, 0, 0, 0)
DEFAULT_WARN_AFTER = dt.timedelta(hours=12)
DEFAULT_ERROR_AFTER = dt.timedelta(hours=24)


def source_freshness(spark: SparkSession, raw_dir: str, now: dt.datetime = DEFAULT_NOW,
                     warn_after: dt.timedelta = DEFAULT_WARN_AFTER,
                     error_after: dt.timedelta = DEFAULT_ERROR_AFTER) -> DataFrame:
    """Age of each raw table's newest load against warn and error limits."""
    configure(spark)
    return CK.source_freshness(_raw_three(spark, raw_dir), now, warn_after, error_after)


# -- reports -----------------------------------------------------------------------------------

def at_risk_loans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loans in grace or delinquent with unpaid principal."""
    configure(spark)
    return I.at_risk_loans(loans_plan(spark, raw_dir))


def risk_segment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Borrowers and borrowing per risk segment and income tier."""
    configure(spark)
    return I.risk_segment_summary(borrowers_plan(spark, raw_dir))


def regional_penetration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purpose penetration among each region's borrowers."""
    configure(spark)
    return I.regional_penetration(loans_plan(spark, raw_dir))


def default_by_dti_region(spark: SparkSession, raw_dir: str, threshold: float = 30.0) -> DataFrame:
    """Default rate by grade, debt-to-income band and region."""
    configure(spark)
    return I.default_by_dti_region(loans_plan(spark, raw_dir), threshold)


def single_product_cross_sell_targets(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """High-value cross-sell targets with a single loan purpose."""
    configure(spark)
    return I.single_product_cross_sell_targets(customer_segmentation_plan(spark, raw_dir, as_of))


def monthly_growth_by_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    """True month-over-month growth per grade and purpose series."""
    configure(spark)
    return I.monthly_growth_by_series(loans_plan(spark, raw_dir))


def top_product_per_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Most profitable product cells per income tier and state."""
    configure(spark)
    return I.top_product_per_segment(product_penetration_plan(spark, raw_dir))


def sales_action_summary(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers and revenue per sales action and priority."""
    configure(spark)
    return I.sales_action_summary(customer_segmentation_plan(spark, raw_dir, as_of))


def portfolio_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-line portfolio headline."""
    configure(spark)
    return I.portfolio_totals(loans_plan(spark, raw_dir))


def state_risk_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """States ranked by default rate."""
    configure(spark)
    return I.state_risk_ranking(loans_plan(spark, raw_dir))


def loan_payment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-loan payment behaviour."""
    configure(spark)
    return I.loan_payment_summary(staged_payments(spark, raw_dir))


def payment_monthly_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly payment volume by classification."""
    configure(spark)
    return I.payment_monthly_summary(staged_payments(spark, raw_dir))


def late_payment_rate_by_grade(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late and missed payment shares by loan grade."""
    configure(spark)
    return I.late_payment_rate_by_grade(staged_payments(spark, raw_dir), loans_plan(spark, raw_dir))


def product_penetration_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct borrowers and penetration per product and segment cell."""
    configure(spark)
    return M.product_penetration_approx(*_fact_and_borrowers(spark, raw_dir))


def borrowers_by_region_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loans and approximate distinct borrowers per region and origination year."""
    configure(spark)
    return I.borrowers_by_region_approx(loans_plan(spark, raw_dir))


# -- outlook: lateness, defaults, forecasts and what comes next -------------------------------------

# The last day of the given history: what the reports below count as today when no date is given.
DEFAULT_REPORT_DATE = dt.date(2024, 12, 31)
DEFAULT_CUTOFF = dt.date(2022, 1, 1)


def loan_days_past_due(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """How late each billed loan is once payments have settled its earliest instalments."""
    configure(spark)
    return SE.days_past_due(read_raw(spark, raw_dir, "scheduled_payments"), staged_payments(spark, raw_dir), as_of)


def default_probability_scores(spark: SparkSession, raw_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Likelihood of default of every loan issued since ``cutoff``, learnt from all loans before."""
    configure(spark)
    return FO.default_probability_scores(loans_plan(spark, raw_dir), cutoff)


def next_loan_purposes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What borrowers take next after a loan for each purpose, and how soon."""
    configure(spark)
    return SU.next_loan_purposes(loans_plan(spark, raw_dir))


def cash_flow_forecast(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Principal and interest still to come in from open loans, month by month."""
    configure(spark)
    return FO.cash_flow_forecast(loans_plan(spark, raw_dir), as_of)


def vintage_default_curve(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Cumulative default rate of each origination month by months on book."""
    configure(spark)
    return C.vintage_default_curve(loans_plan(spark, raw_dir), as_of)


def customer_version_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer records whose income, ownership or utilization changed, with the version before."""
    configure(spark)
    return SU.customer_version_changes(staged_customers(spark, raw_dir))


def loan_status_migration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How loans moved between status categories when the loan updates were merged."""
    configure(spark)
    before = loans_plan(spark, raw_dir)
    return C.status_migration(before, B.plan_merge(before, _fresh_fact_loans(spark, raw_dir), "loan_id").winners)


def expected_loan_losses(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Expected loss on every open loan until it matures."""
    configure(spark)
    return FO.expected_loan_losses(loans_plan(spark, raw_dir), as_of)


def cross_sell_offers(spark: SparkSession, raw_dir: str, offers: int = 3, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Loan purposes to offer each high-value cross-sell customer, best first."""
    configure(spark)
    customers = customer_segmentation_plan(spark, raw_dir, as_of).where("sales_action = 'HIGH_VALUE_CROSS_SELL'")
    return O.cross_sell_offers(customers, loans_plan(spark, raw_dir), offers)


def quarterly_business_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lending, borrowers, revenue and defaults per quarter with all subtotals and growth over the year before."""
    configure(spark)
    return I.quarterly_business_review(loans_plan(spark, raw_dir))


# -- payments and records to reconcile -------------------------------------------------------

# The loan that payments are booked to until they are matched.
POOLED_LOAN_ID = 8999000001


def payment_reversal_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reversed, returned and negative payments per loan grade and month."""
    configure(spark)
    return I.payment_reversal_summary(staged_payments(spark, raw_dir), loans_plan(spark, raw_dir))


def pooled_loan_payments(spark: SparkSession, raw_dir: str, pooled_loan_id: int = POOLED_LOAN_ID) -> DataFrame:
    """Payments booked to the pooled servicing loan, per month and status."""
    configure(spark)
    return I.pooled_loan_payments(staged_payments(spark, raw_dir), pooled_loan_id)


def orphan_loan_borrowers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The likely borrower of each loan without a known member, by credit record."""
    configure(spark)
    return RP.orphan_loan_borrowers(staged_loans(spark, raw_dir), staged_customers(spark, raw_dir))


def late_row_repair(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge the updates into both facts, then bring in the rows that the merges skipped as late; one row per record changed."""
    configure(spark)
    store = store or run_store(spark, "late_row_repair")
    loan_mark, payment_mark = _marks(spark, raw_dir)
    fct_loan_upsert(spark, raw_dir, store, raw_mark=loan_mark)
    fct_payment_upsert(spark, raw_dir, store, raw_mark=payment_mark)
    return RP.repair_facts(store, {
        "fct_loan_originations": (late_rows(_fresh_fact_loans(spark, raw_dir), loan_mark), "loan_updates", "loan_id"),
        "fct_payments": (late_rows(_fresh_fact_payments(spark, raw_dir), payment_mark), "payment_updates", "payment_id")})


# -- loading CSV files ----------------------------------------------------------------------

# Load times stamped on loaded CSV rows when none is given.
DEFAULT_LOAD_TIME = dt.datetime(2025, 1, 2, 6, 0, 0)
DEFAULT_DELIVERY_TIME = dt.datetime(2025, 5, 1, 0, 0, 0)


def _csv_plan(spark: SparkSession, raw_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> L.CsvLoadPlan:
    lines = read_raw(spark, raw_dir, L.LOANS.lines)
    return L.plan_csv_load(parse_lines(lines, L.LOANS.fields), raw_table(spark, raw_dir, "raw_loans"), load_time)


def loan_csv_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Non-header CSV lines that cannot become a raw loan row, unchanged."""
    configure(spark)
    return rejected_lines(parse_lines(read_raw(spark, raw_dir, L.LOANS.lines), L.LOANS.fields))


def assign_loan_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loan id of every accepted CSV line: the supplied one, or a new unused one."""
    configure(spark)
    return _csv_plan(spark, raw_dir).ids


def raw_loan_csv_load(spark: SparkSession, raw_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME,
                      store: TableStore | None = None) -> DataFrame:
    """Load the loan CSV files that the warehouse hasn't loaded before; return the raw loan rows appended."""
    configure(spark)
    return L.load_csv(store or warehouse(spark, raw_dir), read_raw(spark, raw_dir, L.LOANS.lines),
                      read_raw(spark, raw_dir, "raw_loans"), load_time)


def trial_loan_csv_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``raw_loan_csv_load`` of all delivered files into a store of its own, which leaves the warehouse as it is."""
    return raw_loan_csv_load(spark, raw_dir, store=run_store(spark, "raw_loan_csv_load"))


def delivery_build(spark: SparkSession, raw_dir: str, load_time: dt.datetime = DEFAULT_DELIVERY_TIME, as_of: dt.date = DEFAULT_AS_OF,
                   store: TableStore | None = None) -> DataFrame:
    """Take new loan and payment CSV files into the warehouse's raw tables, facts, dimensions and marts; rows per table before and after."""
    configure(spark)
    delivered = {name: read_raw(spark, raw_dir, name) for name in ("raw_loans", "raw_payments", "raw_customers")}
    lines = {feed.table: read_raw(spark, raw_dir, feed.lines) for feed in L.FEEDS.values()}
    return DL.deliver(spark, store or warehouse(spark, raw_dir), delivered, lines, load_time, as_of)


def trial_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``delivery_build`` of all delivered files in a store of its own, which leaves the warehouse as it is."""
    return delivery_build(spark, raw_dir, store=run_store(spark, "delivery_build"))


# -- streams --------------------------------------------------------------------------------
#
# Each stream reads its source (by default the update table under ``raw_dir``;
# any folder where files arrive can be given as ``source``) and runs until every
# file present has been processed. Passing the same ``root`` or ``store`` again
# resumes from the checkpoint kept there: files already processed are skipped.

def _append_stream(spark: SparkSession, raw_dir: str, job: str, table: str, schema, clean,
                   root: str | None, source: str | None, max_files_per_trigger: int | None) -> DataFrame:
    root = (root or run_folder(spark, job)).rstrip("/")
    arrivals = ST.read_arrivals(spark, source or table_path(raw_dir, table), schema, max_files_per_trigger)
    ST.append_stream(clean(arrivals), f"{root}/table", f"{root}/_checkpoint")
    return ST.streamed_rows(spark, f"{root}/table")


def stream_loan_staging(spark: SparkSession, raw_dir: str, root: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving loan records cleaned as stg_loans does and appended to a staging table."""
    configure(spark)
    return _append_stream(spark, raw_dir, "stream_loan_staging", "loan_updates", RAW_LOANS, S.stg_loans,
                          root, source, max_files_per_trigger)


def stream_payment_staging(spark: SparkSession, raw_dir: str, root: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving payment records cleaned as stg_payments does and appended to a staging table."""
    configure(spark)
    return _append_stream(spark, raw_dir, "stream_payment_staging", "payment_updates", RAW_PAYMENTS,
                          S.stg_payments, root, source, max_files_per_trigger)


def stream_loan_upsert(spark: SparkSession, raw_dir: str, store: TableStore | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Loan fact loaded from raw loans, then merged with arriving loan records batch by batch."""
    configure(spark)
    store = store or run_store(spark, "stream_loan_upsert")
    arrivals = ST.read_arrivals(spark, source or table_path(raw_dir, "loan_updates"), RAW_LOANS,
                                max_files_per_trigger)
    fresh = FC.fct_loan_originations(S.stg_loans(arrivals))
    return ST.merge_stream(store, "fct_loan_originations", "loan_id", fresh,
                           f"{store.root}/_checkpoints/fct_loan_originations",
                           initial=lambda: loans_plan(spark, raw_dir))


def stream_payment_upsert(spark: SparkSession, raw_dir: str, store: TableStore | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment fact loaded from raw payments, then merged with arriving payment records batch by batch."""
    configure(spark)
    store = store or run_store(spark, "stream_payment_upsert")
    arrivals = ST.read_arrivals(spark, source or table_path(raw_dir, "payment_updates"), RAW_PAYMENTS,
                                max_files_per_trigger)
    fresh = FC.fct_payments(S.stg_payments(arrivals))
    return ST.merge_stream(store, "fct_payments", "payment_id", fresh, f"{store.root}/_checkpoints/fct_payments",
                           initial=lambda: FC.fct_payments(staged_payments(spark, raw_dir)))
