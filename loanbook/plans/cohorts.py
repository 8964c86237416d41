"""How loans fare after they are issued: default curves by cohort and moves between status categories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import rules as R


def vintage_default_curve(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each origination month's loans that had defaulted after so many months on book.

    A loan defaults in the month of its last payment, or in its issue month if
    there was none. Every month up to ``as_of`` has a row, also one without a
    default; defaults after ``as_of``'s month don't count.
    """
    after = F.greatest(R.month_number("last_payment_date") - R.month_number("issue_date"), F.lit(0))
    by_month = (loans.where(F.col("issue_date") <= F.lit(as_of))
                .groupBy(R.year_month("issue_date").alias("origination_month"), R.month_number("issue_date").alias("month"),
                         F.when(F.col("is_default"), F.coalesce(after, F.lit(0))).alias("months_on_book"))
                .agg(F.count(F.lit(1)).alias("loans")))
    cohorts = by_month.groupBy("origination_month", "month").agg(F.sum("loans").alias("loans"))
    age = R.month_number(F.lit(as_of)) - F.col("month")
    grid = cohorts.select("origination_month", "loans", F.explode(F.sequence(F.lit(0), age)).alias("months_on_book"))
    defaults = by_month.select("origination_month", "months_on_book", F.col("loans").alias("new_defaults"))
    so_far = Window.partitionBy("origination_month").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(defaults, ["origination_month", "months_on_book"], "left")
            .withColumn("defaults", F.sum(F.coalesce("new_defaults", F.lit(0))).over(so_far))
            .select("origination_month", F.col("months_on_book").cast("long").alias("months_on_book"), "loans", "defaults",
                    R.safe_ratio("defaults", "loans").alias("default_rate")))


def status_migration(before: DataFrame, winners: DataFrame) -> DataFrame:
    """How many loans moved from each status category to each other one when ``winners`` were merged into ``before``.

    ``winners`` holds the one row per loan that the merge takes, so the merged
    fact itself isn't needed. Loans that only the merge brought don't count.
    """
    now = winners.select("loan_id", F.col("loan_status_category").alias("new_category"))
    moves = (before.select("loan_id", "loan_amount", F.col("loan_status_category").alias("from_category")).join(now, "loan_id", "left")
             .groupBy("from_category", F.coalesce("new_category", "from_category").alias("to_category"))
             .agg(F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("exposure")))
    return moves.withColumn("share", F.col("loans") / F.sum("loans").over(Window.partitionBy("from_category")))
