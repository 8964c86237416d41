"""Settling billed instalments with the payments received."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import rules as R


def cents(amount: str) -> Column:
    """Dollars as whole cents, whose sums are exact in any order."""
    return F.round(F.col(amount) * 100).cast("long")


def days_past_due(scheduled: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """How late each billed loan is at ``as_of``, if payments settle the earliest instalments first.

    ``payments`` are staged payments. Instalments without a due date or a
    positive amount bill nothing, exact repeats count once, and failed payments
    settle nothing. Loans without an instalment have no row.

    Payments are only added up, never ordered, so it doesn't matter how many one
    loan has. Instalments are added up by due date first: what is ordered per
    loan is at most one row a day.
    """
    due = (scheduled.where((F.col("due_date") <= F.lit(as_of)) & (F.col("amount_due") > 0))
           .groupBy("loan_id", "due_date").agg(F.sum_distinct(cents("amount_due")).alias("due")))
    so_far = Window.partitionBy("loan_id").orderBy("due_date").rowsBetween(Window.unboundedPreceding, 0)
    received = payments.where((F.col("payment_date") <= F.lit(as_of)) & ~R.payment_failed("payment_status", "payment_amount"))
    paid = received.groupBy("loan_id").agg(F.sum(cents("payment_amount")).alias("paid"))
    settled = due.withColumn("due_so_far", F.sum("due").over(so_far)).join(paid, "loan_id", "left").fillna(0, ["paid"])
    loans = settled.groupBy("loan_id").agg(F.max("due_so_far").alias("due"), F.first("paid").alias("paid"), F.min(
        F.when(F.col("due_so_far") > F.col("paid"), F.col("due_date"))).alias("oldest_unpaid_date"))
    days = F.coalesce(F.date_diff(F.lit(as_of), "oldest_unpaid_date"), F.lit(0)).cast("long")
    return (loans.withColumn("days_past_due", days)
            .select("loan_id", (F.col("due") / 100).alias("total_due"), (F.col("paid") / 100).alias("total_paid"),
                    (F.greatest(F.col("due") - F.col("paid"), F.lit(0)) / 100).alias("overdue_amount"),
                    "oldest_unpaid_date", "days_past_due", R.delinquency("days_past_due").alias("delinquency")))
