"""Which loans to offer to whom, by what borrowers with the same loans also took."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import rules as R


def purpose_sets(loans: DataFrame) -> DataFrame:
    """``purposes``, sorted, that each ``member_id`` has borrowed for."""
    known = loans.where("member_id is not null and loan_purpose is not null")
    return known.groupBy("member_id").agg(F.sort_array(F.collect_set("loan_purpose")).alias("purposes"))


def closeness(kinds: DataFrame) -> DataFrame:
    """How often members with ``purpose`` also have the ``other``: both, over the root of the product of each."""
    held = kinds.select("members", "purposes", F.explode("purposes").alias("purpose"))
    having = held.groupBy("purpose").agg(F.sum("members").alias("having"))
    both = (held.select("members", "purpose", F.explode("purposes").alias("other")).where("purpose <> other")
            .groupBy("purpose", "other").agg(F.sum("members").alias("both")))
    others = having.select(F.col("purpose").alias("other"), F.col("having").alias("having_other"))
    return both.join(having, "purpose").join(others, "other").select(
        "purpose", "other", (F.col("both") / F.sqrt(F.col("having").cast("double") * F.col("having_other"))).alias("closeness"))


def cross_sell_offers(customers: DataFrame, loans: DataFrame, offers: int = 3) -> DataFrame:
    """The best ``offers`` loan purposes for each of ``customers`` (``member_id``) that they don't have yet.

    Members with the same purposes get the same offers, so these are worked out
    once per set of purposes. A purpose scores the sum of its closeness to each
    one in the set; purposes outside the named groups aren't offered.
    """
    sets = purpose_sets(loans)
    kinds = sets.groupBy("purposes").agg(F.count(F.lit(1)).alias("members"))
    scored = (kinds.select("purposes", F.explode("purposes").alias("purpose")).join(closeness(kinds), "purpose")
              .where(~F.array_contains("purposes", F.col("other")) & (R.purpose_group("other") != "OTHER"))
              .groupBy("purposes", "other").agg(F.round(F.sum("closeness"), 6).alias("score")).where("score > 0"))
    best_first = Window.partitionBy("purposes").orderBy(F.desc("score"), "other")
    ranked = scored.withColumn("offer_rank", F.row_number().over(best_first).cast("long")).where(F.col("offer_rank") <= offers)
    return (customers.select("member_id").distinct().join(sets, "member_id").join(ranked, "purposes")
            .select("member_id", "offer_rank", F.col("other").alias("loan_purpose"), "score"))
