"""Predictive reports: churn risk scores and an ARR forecast.

Features come from per-account windows over the gap-filled fact table (at
most one row per calendar month per account) and use only rows up to the
month being scored.  The classifier is Spark ML's logistic regression,
trained and applied on the cluster.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrlens.functions.columns import exact_money, to_double

HORIZON_MONTHS = 3
HOLDOUT_MONTHS = 12

FEATURES = [
    "log_arr",
    "log_prev_arr",
    "arr_change_ratio",
    "change_3m_ratio",
    "tenure_months",
    "downgrades_12m",
    "upgrades_12m",
    "churns_so_far",
    "reactivations_so_far",
    "peak_ratio",
    "active_share",
    "months_since_move",
    "cycle_9",
    "cycle_10",
    "cycle_11",
    "tenure_cycle_9_11",
]


def churn_features(fact: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Per account-month: features from the account's rows up to that month, and
    ``label`` = 1 when the account doesn't pay, or has no row, in one of the next ``horizon`` months."""
    w = Window.partitionBy("account_id").orderBy("date_month")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last12 = w.rowsBetween(-11, Window.currentRow)
    ahead = w.rowsBetween(1, horizon)
    arr = F.col("monthly_arr")

    def count_label(label: str, frame) -> F.Column:
        return F.sum((F.col("change_category") == label).cast("int")).over(frame).cast("double")

    peak = F.max(arr).over(upto)
    arr_3m = F.lag(arr, 3).over(w)
    # Contracts mostly run in whole years, so where the account stands in a
    # yearly cycle since its last movement (new, upgrade, reactivation, ...)
    # carries the renewal date the fact rows do not show.
    moved = F.when(F.col("change_category") != "no_change", F.col("date_month"))
    since_move = F.months_between("date_month", F.last(moved, ignorenulls=True).over(upto))
    cycle = F.pmod(F.coalesce(since_move, F.lit(0.0)).cast("int"), F.lit(12))
    tenure_cycle = F.pmod(F.months_between("date_month", F.min("date_month").over(upto)).cast("int"), F.lit(12))
    return fact.select(
        "account_id",
        "date_month",
        "is_active",
        F.log1p(arr).alias("log_arr"),
        F.log1p("previous_month_arr").alias("log_prev_arr"),
        (F.col("arr_change") / F.greatest(F.col("previous_month_arr"), F.lit(1.0))).alias("arr_change_ratio"),
        F.coalesce((arr - arr_3m) / F.greatest(arr_3m, F.lit(1.0)), F.lit(0.0)).alias("change_3m_ratio"),
        F.months_between("date_month", F.min("date_month").over(upto)).alias("tenure_months"),
        count_label("downgrade", last12).alias("downgrades_12m"),
        count_label("upgrade", last12).alias("upgrades_12m"),
        count_label("churn", upto).alias("churns_so_far"),
        count_label("reactivation", upto).alias("reactivations_so_far"),
        (arr / F.greatest(peak, F.lit(1.0))).alias("peak_ratio"),
        (F.sum(F.col("is_active").cast("double")).over(upto) / F.count(F.lit(1)).over(upto)).alias("active_share"),
        F.coalesce(since_move, F.lit(0.0)).alias("months_since_move"),
        (cycle == 9).cast("double").alias("cycle_9"),
        (cycle == 10).cast("double").alias("cycle_10"),
        (cycle == 11).cast("double").alias("cycle_11"),
        (tenure_cycle >= 9).cast("double").alias("tenure_cycle_9_11"),
        (F.count_if("is_active").over(ahead) < horizon).cast("double").alias("label"),
    )


def _months(fact: DataFrame, as_of: date, horizon: int, holdout: int) -> tuple[DataFrame, date, date]:
    """Feature rows of the paying months observed by ``as_of``, the last month to train on and the last with a label.

    Months are held out as long as their labels, and those of the months
    trained on, do not overlap.
    """
    observed = last_observed_month(as_of)
    labelled = months_later(observed, -horizon)
    rows = churn_features(fact.where(F.col("date_month") <= F.lit(observed)), horizon).where("is_active")
    return rows, months_later(labelled, -holdout - horizon), labelled


def last_observed_month(as_of: date) -> date:
    """The last month that was over at the end of ``as_of``."""
    return months_later((as_of + timedelta(days=1)).replace(day=1), -1)


def months_later(month: date, count: int) -> date:
    number = month.year * 12 + month.month - 1 + count
    return date(number // 12, number % 12 + 1, 1)


def _fit(train: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    model = LogisticRegression(maxIter=50, regParam=0.01, labelCol="label").fit(assembler.transform(train))
    return assembler, model


def _scored(fact: DataFrame, as_of: date, horizon: int, holdout: int) -> tuple[DataFrame, date]:
    rows, train_until, labelled = _months(fact, as_of, horizon, holdout)
    assembler, model = _fit(rows.where(F.col("date_month") <= F.lit(train_until)))
    held = rows.where(F.col("date_month") > F.lit(months_later(labelled, -holdout)))
    scored = model.transform(assembler.transform(held))
    return scored.select("account_id", "date_month", "label", vector_to_array("probability")[1].alias("churn_probability")), labelled


def churn_risk_scores(fact: DataFrame, as_of: date, horizon: int = HORIZON_MONTHS, holdout: int = HOLDOUT_MONTHS) -> DataFrame:
    """Probability that a paying account stops paying within ``horizon`` months.

    Only months that were over at ``as_of`` are used.  Scored are the last
    ``holdout`` months with a known outcome and those after them; the model is
    trained on months whose outcomes were known before.
    """
    return _scored(fact, as_of, horizon, holdout)[0].drop("label")


def holdout_scores(fact: DataFrame, as_of: date, horizon: int = HORIZON_MONTHS, holdout: int = HOLDOUT_MONTHS) -> DataFrame:
    """Scores and labels of every paying account-month that was held out and has a known outcome."""
    scored, labelled = _scored(fact, as_of, horizon, holdout)
    return scored.where(F.col("date_month") <= F.lit(labelled))


def monthly_retention(fact: DataFrame, observed: date) -> DataFrame:
    """Share of ARR that is still there a month later, over the year up to ``observed``, as one row.

    An account that stops for good has no later row and counts as lost.
    """
    rows = fact.where((F.col("date_month") <= F.lit(observed)) & (F.col("date_month") >= F.lit(months_later(observed, -12))))
    later = F.lead("monthly_arr", 1, 0.0).over(Window.partitionBy("account_id").orderBy("date_month"))
    pairs = rows.withColumn("later", later).where(F.col("date_month") < F.lit(observed))
    kept = to_double(F.sum(exact_money(F.least("later", "monthly_arr"))))
    base = to_double(F.sum(exact_money("monthly_arr")))
    return pairs.agg(F.when(base > 0, kept / base).otherwise(F.lit(1.0)).alias("retention"))


def arr_forecast(fact: DataFrame, as_of: date, horizon: int = 12) -> DataFrame:
    """Expected ARR per account and in total for ``horizon`` months after the
    last month that was over at ``as_of``.

    Contracted ARR (already signed, in the fact table) is kept; where an
    account's ARR at the observed month exceeds what is contracted, the gap
    is expected to renew at the monthly retention of the year up to the
    observed month, compounded per month ahead.  Rows with ``account_id`` null
    are the totals.
    """
    observed = F.lit(last_observed_month(as_of))
    retention = monthly_retention(fact, last_observed_month(as_of)).scalar()

    at_observed = fact.where(F.col("date_month") == observed).select(
        "account_id", F.col("monthly_arr").alias("observed_arr")
    ).where(F.col("observed_arr") > 0)
    months = at_observed.select(
        "account_id",
        "observed_arr",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"),
    ).withColumn("date_month", F.add_months(observed, F.col("ahead")))
    contracted = fact.select("account_id", "date_month", F.col("monthly_arr").alias("contracted_arr"))
    per_account = (
        months.join(contracted, ["account_id", "date_month"], "left")
        .select(
            "account_id",
            "date_month",
            F.coalesce("contracted_arr", F.lit(0.0)).alias("contracted_arr"),
            "observed_arr",
            "ahead",
        )
        .select(
            "account_id",
            "date_month",
            "contracted_arr",
            F.greatest(
                F.col("contracted_arr"),
                F.col("contracted_arr")
                + (F.col("observed_arr") - F.col("contracted_arr")) * F.pow(retention, F.col("ahead")),
            ).alias("forecast_arr"),
        )
    )
    totals = per_account.groupBy("date_month").agg(
        F.sum("contracted_arr").alias("contracted_arr"), F.sum("forecast_arr").alias("forecast_arr")
    )
    return per_account.unionByName(
        totals.select(F.lit(None).cast("int").alias("account_id"), "date_month", "contracted_arr", "forecast_arr")
    )
