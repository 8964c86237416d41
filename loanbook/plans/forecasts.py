"""What to expect from loans: the cash still to come in, and how likely they are to default."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import rules as R
from loanbook.session import run_folder


def balance_after(payments: Column) -> Column:
    """A loan's balance after so many monthly payments, from its ``balance``, monthly ``rate`` and ``installment``.

    This is the annuity formula, so no month depends on the one before. A loan
    whose instalment doesn't cover the interest keeps its balance.
    """
    balance, rate, installment = F.col("balance"), F.col("rate"), F.col("installment")
    grown = F.pow(1 + rate, payments)
    left = F.when(rate == 0, balance - installment * payments).otherwise(
        balance * grown - installment * (grown - 1) / F.when(rate != 0, rate))
    return F.when(installment <= balance * rate, balance).otherwise(F.greatest(left, F.lit(0.0)))


def open_loans(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Loans with a ``balance`` to pay after ``as_of``, their monthly ``rate`` and the ``months`` until they mature, 1 at least."""
    balance = F.col("loan_amount") - F.col("total_principal_received")
    months = R.month_number("issue_date") + F.col("term_months") - R.month_number(F.lit(as_of))
    return (loans.where((F.col("issue_date") <= F.lit(as_of)) & ~F.col("is_default") & (balance > 0))
            .where("term_months is not null and interest_rate is not null and installment is not null")
            .withColumns({"balance": balance, "rate": F.col("interest_rate") / 1200, "months": F.greatest(months, F.lit(1)).cast("int")}))


def cash_flow_forecast(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Principal and interest that the open loans will pay in each month after ``as_of`` until the last one matures.

    Each loan pays its instalment every month; at maturity it pays all that is
    left. Loans past their maturity pay in the first month. Each loan is spread
    over its months and added up again at once, before anything is shuffled.
    """
    owed = open_loans(loans, as_of).select("balance", "rate", "installment", "months")
    monthly = owed.select("*", F.explode(F.sequence(F.lit(1), "months")).alias("month")).withColumn(
        "before", balance_after(F.col("month") - 1))
    interest = F.col("before") * F.col("rate")
    principal = F.when(F.col("month") == F.col("months"), F.col("before")).otherwise(
        F.least(F.greatest(F.col("installment") - interest, F.lit(0.0)), F.col("before")))
    by_month = monthly.groupBy("month").agg(F.sum(principal).alias("expected_principal"), F.sum(interest).alias("expected_interest"))
    due = F.add_months(F.trunc(F.lit(as_of), "month"), F.col("month"))
    return by_month.select(R.year_month(due).alias("due_month"), "expected_principal", "expected_interest")


def default_risks(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """``risk`` of each ``grade`` and ``age``: defaults at that age over the loans that reached it; ages without one have no row.

    A loan's age counts calendar months from its issue. Defaulted and repaid
    loans end in the month of their last payment, or of their issue if there was
    none; all others, and those that end later, run through ``as_of``'s month.
    """
    issued = R.month_number("issue_date")
    now = R.month_number(F.lit(as_of)) - issued
    end = F.coalesce(F.greatest(R.month_number("last_payment_date") - issued, F.lit(0)), F.lit(0))
    over = (F.col("is_default") | F.coalesce(F.col("loan_status_raw") == "Fully Paid", F.lit(False))) & (end <= now)
    ages = (loans.where(F.col("issue_date") <= F.lit(as_of))
            .groupBy("grade", F.when(over, end).otherwise(now).alias("age"))
            .agg(F.count(F.lit(1)).alias("loans"), F.count_if(over & F.col("is_default")).alias("defaults")))
    reached = F.sum("loans").over(Window.partitionBy("grade").orderBy(F.desc("age")))
    return ages.select("grade", "age", "defaults", (F.col("defaults") / reached).alias("risk")).where("defaults > 0").drop("defaults")


def loss_share(loans: DataFrame, as_of: dt.date) -> float:
    """Part of the balance at default that was lost, over all defaulted loans: one number, read by the Spark driver."""
    balance = F.col("loan_amount") - F.col("total_principal_received")
    known = loans.where((F.col("issue_date") <= F.lit(as_of)) & F.col("is_default") & F.col("loss_amount").isNotNull() & balance.isNotNull())
    return known.agg(R.safe_ratio(F.sum("loss_amount"), F.sum(balance)).alias("share")).first()["share"] or 0.0


def expected_loan_losses(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Balance, likelihood of default until maturity and expected loss of every open loan.

    Loans of one grade, age and maturity share their likelihood, so it is worked
    out once for each such group; their number is bounded by the calendar.
    """
    group = ["grade", "age", "months"]
    age = R.month_number(F.lit(as_of)) - R.month_number("issue_date")
    owed = open_loans(loans, as_of).select("loan_id", "balance", "grade", age.alias("age"), "months")
    groups, risks = owed.select(*group).distinct().alias("g"), default_risks(loans, as_of).alias("r")
    ahead = F.col("g.grade").eqNullSafe(F.col("r.grade")) & (F.col("r.age") > F.col("g.age")) & (F.col("r.age") <= F.col("g.age") + F.col("g.months"))
    survival = (groups.join(risks, ahead, "left").groupBy(*[F.col(f"g.{c}").alias(f"group_{c}") for c in group])
                .agg(F.product(1 - F.coalesce("r.risk", F.lit(0.0))).alias("survival")))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"group_{c}")) for c in group])
    return (owed.join(survival, same).withColumn("default_probability", 1 - F.col("survival"))
            .select("loan_id", "balance", "default_probability",
                    (F.col("balance") * F.col("default_probability") * loss_share(loans, as_of)).alias("expected_loss")))


# What is known of a loan when it is issued. Amounts count by their logarithm, as what matters is their ratio.
AMOUNTS = ["loan_amount", "installment", "annual_income"]
NUMBERS = ["term_months", "interest_rate", "debt_to_income"]
LABELS = ["grade", "sub_grade", "loan_purpose", "home_ownership", "state"]
HIGHEST_DTI = 100.0  # higher debt-to-income values stand for borrowers without an income


def issue_features(loans: DataFrame) -> DataFrame:
    """``loans`` with a number, or zero and a flag where it is unknown, for each amount and number known at issue."""
    found = {c: F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in AMOUNTS} | {c: F.col(c).cast("double") for c in NUMBERS}
    found["debt_to_income"] = F.least("debt_to_income", F.lit(HIGHEST_DTI))
    known = {c: F.when(value.isNotNull() & ~F.isnan(value), value) for c, value in found.items()}
    return loans.withColumns({f"{c}_value": F.coalesce(value, F.lit(0.0)) for c, value in known.items()}
                             | {f"{c}_unknown": value.isNull().cast("double") for c, value in known.items()})


def default_probability_scores(loans: DataFrame, cutoff: dt.date) -> DataFrame:
    """``loan_id`` and ``default_probability`` of every loan issued on or after ``cutoff``.

    A logistic regression learns from all loans issued before whose outcome is
    known: defaulted or fully paid. It sees only what is known at issue. Unknown
    and new labels count as one further label. Without any outcome to learn
    from, every loan scores 0.5.
    """
    before = loans.where((F.col("issue_date") < F.lit(cutoff)) & (F.col("is_default") | (F.col("loan_status_raw") == "Fully Paid")))
    later = issue_features(loans.where(F.col("issue_date") >= F.lit(cutoff)))
    training = issue_features(before).withColumn("label", F.col("is_default").cast("double"))
    if training.isEmpty():
        return later.select("loan_id", F.lit(0.5).alias("default_probability"))
    codes = [f"{c}_code" for c in LABELS]
    fitted = Pipeline(stages=[
        StringIndexer(inputCols=LABELS, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=[f"{c}_flags" for c in LABELS], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_{kind}" for c in AMOUNTS + NUMBERS for kind in ("value", "unknown")]
                        + [f"{c}_flags" for c in LABELS], outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=50),
    ]).fit(training)
    # Read back from the shared folder, the model no longer holds on to the session that it was fitted in.
    folder = run_folder(loans.sparkSession, "default-model")
    fitted.save(folder)
    model = PipelineModel.load(folder)
    return model.transform(later).select("loan_id", vector_to_array("probability")[1].alias("default_probability"))
