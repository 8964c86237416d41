"""Business rules callable from Spark SQL.

SQL users get the same formulas as the DataFrame plans through temporary SQL
functions. A SQL function is expanded into the query that calls it, so it runs
as ordinary expressions inside generated code, not as a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Net revenue of a loan: interest plus late fees plus recoveries, less the
# collection fee; NULL when any part is NULL (the loan fact's formula).
NET_REVENUE = """
CREATE OR REPLACE TEMPORARY FUNCTION net_revenue(
    interest DOUBLE, late_fees DOUBLE, recoveries DOUBLE, collection_fee DOUBLE)
RETURNS DOUBLE
RETURN interest + late_fees + recoveries - collection_fee
"""

# Loss on a loan: amount less what was paid for defaulted or charged-off loans,
# else zero.
LOSS_AMOUNT = """
CREATE OR REPLACE TEMPORARY FUNCTION loss_amount(category STRING, amount DOUBLE, paid DOUBLE)
RETURNS DOUBLE
RETURN CASE WHEN category IN ('DEFAULT', 'CHARGED_OFF') THEN amount - paid ELSE 0.0 END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Define the rule functions for SQL in this session."""
    for statement in (NET_REVENUE, LOSS_AMOUNT):
        spark.sql(statement)
