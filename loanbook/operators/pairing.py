"""Loan x borrower pairing with aggregation pushed below the join.

The marts pair every loan with every borrower row of its member and then
aggregate the pairs by cell. Joining raw loans to borrowers first would shuffle
every loan on ``member_id``, and one member (an aggregator) may hold a large
share of all loans, so a single reducer would receive all of them.

Instead the loans are first reduced to additive partial aggregates per
(member_id, loan-side cell keys). That ``groupBy`` combines map-side and
shuffles on the full key, so a hot member is spread over all its cells. The
borrowers are reduced to (member_id, borrower-side keys, multiplicity). The
join then sees at most one partial row per member and cell, and every
partial is weighted by the number of borrower rows it pairs with. Counts stay
exact; sums and means equal the pairwise ones up to floating-point
reassociation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRS = "_pairs"


def pair_partials(loans: DataFrame, borrowers: DataFrame, loan_keys: list[str], borrower_keys: list[str],
                  partials: dict[str, Column]) -> DataFrame:
    """Partial aggregates per (member_id, loan_keys), each joined to its borrower groups.

    A loan whose member has no borrower row stays once, with NULL borrower keys
    and a multiplicity of 1.
    """
    loan_side = loans.groupBy("member_id", *loan_keys).agg(*[expr.alias(name) for name, expr in partials.items()])
    borrower_side = (borrowers.groupBy("member_id", *borrower_keys)
                     .agg(F.count(F.lit(1)).alias(PAIRS)))
    return (loan_side.join(borrower_side, "member_id", "left")
            .withColumn(PAIRS, F.coalesce(F.col(PAIRS), F.lit(1).cast("long"))))


def weighted_sum(partial: str) -> Column:
    """Sum of a partial over the pairs it stands for; NULL when every partial is NULL."""
    return F.sum(F.col(partial) * F.col(PAIRS))


def weighted_mean(sum_col: str, count_col: str) -> Column:
    """Mean over pairs from partial sums and non-NULL counts; NULL when there are none."""
    total = F.sum(F.col(count_col) * F.col(PAIRS))
    return F.when(total > 0, F.sum(F.col(sum_col) * F.col(PAIRS)) / total)


def sum_and_count(name: str, value: Column) -> dict[str, Column]:
    """Partials that rebuild both the sum and the mean of ``value``."""
    return {f"{name}_sum": F.sum(value), f"{name}_n": F.count(value)}
