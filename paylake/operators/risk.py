"""How likely payments still to come are to be late, learned from payments made so far."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.expressions import floor_days, nan_to_null, ntz_literal, usd_rate
from paylake.functions.rules import KNOWN_CHANNELS, KNOWN_CURRENCIES
from paylake.operators.quality import latest_payment_versions
from paylake.operators.skew import hot_keys, salted_join

SETTLED_DAYS = 60  # by then nearly every payment is made, so late ones are not missing from what is learned
PRIOR_PAYMENTS = 20  # weight of the share of all customers in a customer's own share


def _is_late() -> Column:
    return floor_days("due_date", "paid_at") > 0


def _shares(past: DataFrame, path: str) -> DataFrame:
    """Each customer's payments and late ones, stored under ``path``."""
    past.groupBy("customer_id").agg(F.count(F.lit(1)).alias("paid"), F.count_if(_is_late()).alias("late")).write.parquet(path)
    return past.sparkSession.read.parquet(path)


def _with_features(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Adds ``features``, among them how often the payment's customer was late before."""
    paid, late = customers.agg(F.sum("paid"), F.sum("late")).first()
    share = ((late or 0) + 1) / ((paid or 0) + 2)
    known = salted_join(payments, customers.where("customer_id IS NOT NULL"), "customer_id", "left", hot_keys(customers, "customer_id", "paid"))
    rate = F.when(F.col("paid").isNull(), share).otherwise(
        (F.col("late") + PRIOR_PAYMENTS * share) / (F.col("paid") + PRIOR_PAYMENTS))
    amount = F.least(F.greatest(F.coalesce(nan_to_null("amount"), F.lit(0.0)), F.lit(0.0)), F.lit(1e9))
    notice = F.least(F.greatest(F.coalesce(floor_days("created_at", "due_date"), F.lit(0)), F.lit(0)), F.lit(60))
    flags = {f"is_{v}": F.coalesce(F.col(c) == v, F.lit(False)).cast("double")
             for c, values in (("channel", KNOWN_CHANNELS), ("currency", KNOWN_CURRENCIES)) for v in values}
    columns = {"customer_odds": F.ln(rate / (1 - rate)), "size": F.log1p(amount * usd_rate("currency")), "notice": notice.cast("double"),
               "weekend": F.coalesce(F.dayofweek("due_date").isin(1, 7), F.lit(False)).cast("double"), **flags}
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(known.withColumns(columns)).drop(*columns, "paid", "late")


def learn_late_risk(payments: DataFrame, cut_off: dt.datetime, path: str) -> None:
    """Learns from payments made before ``cut_off`` and stores what was learned under ``path``.

    That is each customer's payments and late ones, and a logistic regression over them and the
    payment's own amount, currency, channel, notice and weekday. Only payments due SETTLED_DAYS
    or more before ``cut_off`` teach: the regression learns from the later half of them, with what
    the earlier half says of their customers, so no outcome explains itself. One late and one
    punctual payment without any features are added, so that the model is defined for any
    history, an empty one included.
    """
    spark = payments.sparkSession
    past = latest_payment_versions(payments.where(F.col("paid_at") < ntz_literal(cut_off))).where(
        F.col("due_date") < ntz_literal(cut_off - dt.timedelta(days=SETTLED_DAYS)))
    past.write.parquet(os.path.join(path, "learned_from"))
    past = spark.read.parquet(os.path.join(path, "learned_from"))
    day = F.unix_date(F.to_date("due_date"))
    middle = past.agg(F.percentile_approx(day, 0.5)).first()[0] or 0
    earlier = _shares(past.where(day < middle), os.path.join(path, "earlier_customers"))
    _shares(past, os.path.join(path, "customers"))
    rows = _with_features(past.where(day >= middle), earlier).select("features", _is_late().cast("double").alias("label"))
    plain = spark.range(2).select(F.col("id").cast("double").alias("label"), *(F.lit(None).cast(t).alias(c) for c, t in past.dtypes))
    plain = _with_features(plain, earlier).select("features", "label")
    model = LogisticRegression(regParam=1e-4).fit(rows.union(plain))
    model.write().save(os.path.join(path, "model"))


def late_payment_risk(spark: SparkSession, payments: DataFrame, cut_off: dt.datetime, path: str) -> DataFrame:
    """The risk, from 0 to 1, that each payment still to come at ``cut_off`` will be late, by the model under ``path``.

    Still to come are payments due from ``cut_off`` on and not made before it, each once by its
    latest version. ``is_late`` tells what happened, NULL while unpaid. Unknown customers and
    missing values count as average or zero.
    """
    coming = latest_payment_versions(payments).where(
        (F.col("due_date") >= ntz_literal(cut_off)) & F.coalesce(F.col("paid_at") >= ntz_literal(cut_off), F.lit(True)))
    rows = _with_features(coming, spark.read.parquet(os.path.join(path, "customers")))
    scored = LogisticRegressionModel.load(os.path.join(path, "model")).transform(rows)
    return scored.select("payment_id", "customer_id", "due_date", vector_to_array("probability")[1].alias("late_risk"), _is_late().alias("is_late"))


def risk_error(risks: DataFrame) -> DataFrame:
    """Mean squared error of the risks whose outcome is known, beside that of the best single guess."""
    late = F.col("is_late").cast("double")
    return risks.where("is_late IS NOT NULL").agg(
        F.count(F.lit(1)).alias("payments"), F.avg((F.col("late_risk") - late) ** 2).alias("error"),
        (F.avg(late) * (1 - F.avg(late))).alias("single_guess_error"))
