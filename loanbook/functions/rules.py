"""Business rules as ``Column -> Column`` functions.

Every rule is built from Spark's own expressions, so it runs inside
whole-stage code generation. Branches are evaluated in the order written;
matching is exact and case-sensitive unless a rule says otherwise, and a NULL
condition falls through to the next branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(text: Column, what: str) -> Column:
    """Cast text to a 64-bit integer; text that is not an integer fails the job.

    Independent of ANSI mode: ``try_cast`` gives NULL for bad text, and a NULL
    from a non-NULL input raises.
    """
    parsed = text.try_cast("long")
    return F.when(parsed.isNull() & text.isNotNull(),
                  F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), text))).otherwise(parsed)


def trim_spaces(c: ColumnLike) -> Column:
    """Remove outer U+0020 spaces only; tabs and other whitespace stay."""
    return F.trim(_col(c))


def normalize_code(c: ColumnLike) -> Column:
    """Coded text (ownership, verification, application type, payment status)."""
    return F.upper(trim_spaces(c))


def term_months(term: ColumnLike, strict: bool = True) -> Column:
    """' 36 months' -> 36: drop ' months', then every space, then read an integer."""
    digits = F.replace(F.replace(_col(term), F.lit(" months"), F.lit("")), F.lit(" "), F.lit(""))
    return strict_long(digits, "term") if strict else digits.try_cast("long")


def emp_length_years(emp_length: ColumnLike, strict: bool = True) -> Column:
    """'< 1 year' 0, '10+ years' 10, else the number left after removing ' years'/' year'."""
    s = _col(emp_length)
    rest = F.replace(F.replace(s, F.lit(" years"), F.lit("")), F.lit(" year"), F.lit(""))
    parsed = strict_long(rest, "emp_length") if strict else rest.try_cast("long")
    return (F.when(s == "< 1 year", F.lit(0).cast("long"))
            .when(s == "10+ years", F.lit(10).cast("long"))
            .otherwise(parsed))


# Raw loan status values and the category each one maps to.
LOAN_STATUS_CATEGORIES = {
    "Fully Paid": "PERFORMING",
    "Current": "PERFORMING",
    "In Grace Period": "WATCH",
    "Late (16-30 days)": "DELINQUENT",
    "Late (31-120 days)": "DELINQUENT",
    "Default": "DEFAULT",
    "Charged Off": "CHARGED_OFF",
}
LOAN_STATUS_LABELS = ["PERFORMING", "WATCH", "DELINQUENT", "DEFAULT", "CHARGED_OFF", "OTHER"]


def loan_status_category(status: ColumnLike) -> Column:
    s = _col(status)
    out = None
    for raw, label in LOAN_STATUS_CATEGORIES.items():
        out = F.when(s == raw, F.lit(label)) if out is None else out.when(s == raw, F.lit(label))
    return out.otherwise(F.lit("OTHER"))


PAYMENT_CLASSIFICATIONS = ["LATE", "MISSED", "ON_TIME"]


def payment_classification(late_fee: ColumnLike, amount: ColumnLike) -> Column:
    """LATE if a fee was charged, MISSED if nothing was paid, else ON_TIME."""
    return (F.when(_col(late_fee) > 0, F.lit("LATE"))
            .when(_col(amount) == 0, F.lit("MISSED"))
            .otherwise(F.lit("ON_TIME")))


INCOME_TIERS = ["LOW", "LOWER_MIDDLE", "UPPER_MIDDLE", "HIGH", "ULTRA_HIGH", "UNKNOWN"]


def income_tier(income: ColumnLike) -> Column:
    x = _col(income)
    return (F.when(x < 30000, F.lit("LOW"))
            .when(x < 60000, F.lit("LOWER_MIDDLE"))
            .when(x < 100000, F.lit("UPPER_MIDDLE"))
            .when(x < 200000, F.lit("HIGH"))
            .when(x >= 200000, F.lit("ULTRA_HIGH"))
            .otherwise(F.lit("UNKNOWN")))


def risk_segment(defaults: ColumnLike, chargeoffs: ColumnLike, performing: ColumnLike,
                 public_records: ColumnLike, utilization: ColumnLike) -> Column:
    util = _col(utilization)
    return (F.when(_col(defaults) + _col(chargeoffs) > 0, F.lit("HIGH_RISK"))
            .when((_col(public_records) > 0) | (util > 80), F.lit("MEDIUM_RISK"))
            .when((util <= 30) & (_col(performing) > 0), F.lit("LOW_RISK"))
            .otherwise(F.lit("UNSCORED")))


def estimated_lifetime_interest(total_borrowed: ColumnLike, avg_rate: ColumnLike) -> Column:
    """Total borrowed times the unweighted mean rate (a percentage); NULLs count as 0."""
    return (F.coalesce(_col(total_borrowed), F.lit(0.0))
            * F.coalesce(_col(avg_rate), F.lit(0.0)) / 100)


def product_tier(grade: ColumnLike) -> Column:
    g = _col(grade)
    return (F.when(g.isin("A", "B"), F.lit("PRIME"))
            .when(g.isin("C", "D"), F.lit("NEAR_PRIME"))
            .when(g.isin("E", "F", "G"), F.lit("SUBPRIME"))
            .otherwise(F.lit("UNCLASSIFIED")))


def term_category(months: ColumnLike) -> Column:
    m = _col(months)
    return (F.when(m == 36, F.lit("SHORT_TERM"))
            .when(m == 60, F.lit("LONG_TERM"))
            .otherwise(F.lit("OTHER")))


# Loan purposes grouped into product families.
PURPOSE_GROUPS = {
    "DEBT_MANAGEMENT": ["debt_consolidation", "credit_card"],
    "HOUSING": ["home_improvement", "house", "moving"],
    "ASSET_ACQUISITION": ["car", "major_purchase"],
    "BUSINESS": ["small_business"],
    "PERSONAL": ["medical", "wedding", "vacation"],
    "EDUCATION": ["educational"],
}


def purpose_group(purpose: ColumnLike) -> Column:
    p = _col(purpose)
    out = None
    for label, values in PURPOSE_GROUPS.items():
        cond = p.isin(*values)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit("OTHER"))


# US states (two-letter codes) by sales region.
REGIONS = {
    "WEST": ["CA", "OR", "WA", "NV", "AZ", "HI", "AK"],
    "SOUTH": ["TX", "OK", "AR", "LA", "MS", "AL", "TN", "KY", "WV", "VA", "NC", "SC", "GA", "FL"],
    "NORTHEAST": ["NY", "NJ", "PA", "CT", "RI", "MA", "VT", "NH", "ME", "DE", "MD", "DC"],
    "MIDWEST": ["OH", "MI", "IN", "IL", "WI", "MN", "IA", "MO", "ND", "SD", "NE", "KS"],
    "MOUNTAIN": ["CO", "UT", "ID", "MT", "WY", "NM"],
}


def region(state: ColumnLike) -> Column:
    s = _col(state)
    out = None
    for label, states in REGIONS.items():
        cond = s.isin(*states)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit("OTHER"))


def net_revenue(interest: ColumnLike, late_fees: ColumnLike, recoveries: ColumnLike,
                collection_fee: ColumnLike) -> Column:
    """Interest + late fees + recoveries - collection fee; NULL if any part is NULL."""
    return _col(interest) + _col(late_fees) + _col(recoveries) - _col(collection_fee)


DEFAULT_CATEGORIES = ["DEFAULT", "CHARGED_OFF"]


def is_default(category: ColumnLike) -> Column:
    return F.coalesce(_col(category).isin(*DEFAULT_CATEGORIES), F.lit(False))


def loss_amount(category: ColumnLike, amount: ColumnLike, paid: ColumnLike) -> Column:
    """Principal not paid back on a defaulted loan (may be negative); 0 otherwise."""
    return F.when(is_default(category), _col(amount) - _col(paid)).otherwise(F.lit(0.0))


def risk_alert_level(default_rate: ColumnLike, exposure: ColumnLike) -> Column:
    rate = _col(default_rate)
    return (F.when((rate > 0.20) & (_col(exposure) > 100000), F.lit("CRITICAL"))
            .when(rate > 0.15, F.lit("HIGH"))
            .when(rate > 0.10, F.lit("ELEVATED"))
            .otherwise(F.lit("NORMAL")))


def recency_score(days: ColumnLike) -> Column:
    d = _col(days)
    return F.when(d <= 180, F.lit(3)).when(d <= 365, F.lit(2)).otherwise(F.lit(1)).cast("long")


def frequency_score(total_loans: ColumnLike) -> Column:
    n = _col(total_loans)
    return F.when(n >= 3, F.lit(3)).when(n == 2, F.lit(2)).otherwise(F.lit(1)).cast("long")


def monetary_score(revenue: ColumnLike) -> Column:
    r = _col(revenue)
    return F.when(r >= 5000, F.lit(3)).when(r >= 1000, F.lit(2)).otherwise(F.lit(1)).cast("long")


def sales_action(revenue: ColumnLike, defaults: ColumnLike, diversity: ColumnLike,
                 days: ColumnLike) -> Column:
    r, d = _col(revenue), _col(defaults)
    return (F.when((r >= 5000) & (d == 0) & (_col(diversity) < 3), F.lit("HIGH_VALUE_CROSS_SELL"))
            .when((r >= 1000) & (d == 0), F.lit("GROW_RELATIONSHIP"))
            .when((_col(days) > 365) & (d == 0), F.lit("REACTIVATION_TARGET"))
            .when(d > 0, F.lit("RISK_MANAGEMENT"))
            .otherwise(F.lit("NURTURE")))


def rm_priority(revenue: ColumnLike, defaults: ColumnLike) -> Column:
    r = _col(revenue)
    return (F.when((r >= 5000) & (_col(defaults) == 0), F.lit("P1_HIGH"))
            .when(r >= 1000, F.lit("P2_MEDIUM"))
            .otherwise(F.lit("P3_LOW")))


def fiscal_quarter(d: ColumnLike) -> Column:
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def day_of_week(d: ColumnLike) -> Column:
    """Sunday 0 to Saturday 6."""
    return (F.dayofweek(_col(d)) - 1).cast("long")


def is_weekend(d: ColumnLike) -> Column:
    return F.dayofweek(_col(d)).isin(1, 7)


def year_month(d: ColumnLike) -> Column:
    return F.date_format(_col(d), "yyyy-MM")


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    den = _col(denominator).cast("double")
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(_col(numerator).cast("double") / den)


def payment_failed(status: ColumnLike, amount: ColumnLike) -> Column:
    """Whether a payment was reversed or returned, by its status as staged or by a negative amount."""
    return F.coalesce(_col(status).isin("REVERSED", "RETURNED"), F.lit(False)) | F.coalesce(_col(amount) < 0, F.lit(False))


def month_number(d: ColumnLike) -> Column:
    """Months since the year 0, so that differences count calendar months."""
    return F.year(_col(d)) * 12 + F.month(_col(d)) - 1


def delinquency(days_past_due: ColumnLike) -> Column:
    """The usual status label for so many days past due."""
    days = _col(days_past_due)
    return (F.when(days <= 0, F.lit("Current")).when(days <= 15, F.lit("In Grace Period"))
            .when(days <= 30, F.lit("Late (16-30 days)")).when(days <= 120, F.lit("Late (31-120 days)"))
            .otherwise(F.lit("Default")))
