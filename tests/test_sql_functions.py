"""The rule functions offered to SQL agree with the loan fact."""

from __future__ import annotations

from loanbook import jobs
from loanbook.functions.sql_functions import register_sql_functions


def test_sql_functions_match_fact(spark, odd_dir):
    register_sql_functions(spark)
    jobs.fct_loan_originations(spark, odd_dir).createOrReplaceTempView("loans_for_sql")
    mismatches = spark.sql("""
        SELECT count(*) AS n FROM loans_for_sql
        WHERE NOT (net_revenue(total_interest_received, total_late_fees, recoveries, collection_recovery_fee)
                   <=> net_revenue)
           OR NOT (loss_amount(loan_status_category, loan_amount, total_payment) <=> loss_amount)
    """).first()["n"]
    assert mismatches == 0


def test_net_revenue_is_null_when_a_part_is_null(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT net_revenue(1.0, 2.0, 3.0, 4.0) AS a, net_revenue(1.0, NULL, 3.0, 4.0) AS b").first()
    assert row["a"] == 2.0 and row["b"] is None
