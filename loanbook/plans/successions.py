"""What follows what: a member's next loan, and the next version of a customer record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_loans(loans: DataFrame) -> DataFrame:
    """``loan_purpose``, ``next_purpose`` and ``days`` between each loan and its member's next one.

    Loans follow each other by issue date, then id. A member's loans are cut by
    issue date: inside a date, each is paired with the next in its own task, and
    only the first and the last loan of every date meet the member's other dates.
    So a member who holds a large share of all loans is spread over as many
    tasks as dates, and the pairs are those of one window over all its loans.
    """
    known = loans.where("member_id is not null and issue_date is not null")
    loan = F.struct("loan_id", "loan_purpose").alias("loan")
    same_date = Window.partitionBy("member_id", "issue_date").orderBy("loan")
    inside = (known.select("member_id", "issue_date", loan).withColumn("next", F.lead("loan").over(same_date)).where("next is not null")
              .select("loan.loan_purpose", F.col("next.loan_purpose").alias("next_purpose"), F.lit(0).alias("days")))
    dates = known.groupBy("member_id", "issue_date").agg(F.min(loan).alias("first"), F.max(loan).alias("last"))
    following = F.lead(F.struct("issue_date", "first")).over(Window.partitionBy("member_id").orderBy("issue_date"))
    across = (dates.withColumn("next", following).where("next is not null")
              .select("last.loan_purpose", F.col("next.first.loan_purpose").alias("next_purpose"), F.date_diff("next.issue_date", "issue_date").alias("days")))
    return inside.unionByName(across)


def next_loan_purposes(loans: DataFrame) -> DataFrame:
    """How often a loan for one purpose follows one for another, and after how many days on average."""
    pairs = next_loans(loans).groupBy("loan_purpose", "next_purpose").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("days").alias("avg_days_between"))
    return pairs.select("loan_purpose", "next_purpose", "pairs",
                        (F.col("pairs") / F.sum("pairs").over(Window.partitionBy("loan_purpose"))).alias("share"), "avg_days_between")


VERSIONED = ["annual_income", "home_ownership", "revolving_utilization"]


def customer_version_changes(customers: DataFrame) -> DataFrame:
    """Each version of a customer record whose income, ownership or utilization differ from the version before.

    A version is a distinct combination of load time and these three, numbered
    from 1 in that order with nulls first; a null equals only a null.
    """
    values = ["loaded_at", *VERSIONED]
    order = Window.partitionBy("member_id").orderBy(*values)
    versions = customers.select("member_id", *values).distinct()
    compared = versions.select("*", F.row_number().over(order).cast("long").alias("version"),
                               *[F.lag(c).over(order).alias(f"previous_{c}") for c in values])
    same = F.lit(True)
    for c in VERSIONED:
        same = same & F.col(c).eqNullSafe(F.col(f"previous_{c}"))
    return compared.where((F.col("version") > 1) & ~same).select(
        "member_id", "version", *[name for c in values for name in (f"previous_{c}", c)])
