"""Daily cash flow and its seven-row moving mean.

The daily roll-up is a partial aggregation; the moving mean then runs over one row per
day, a few thousand rows even for decades of history, so its single ordered window
partition stays small at any data size.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.expressions import amount_usd, floor_days, joined_sum, money_sum, ntz_literal, sum_parts
from paylake.functions.rules import DEFAULT_AS_OF, ROLLING_ROWS


def _rolling_mean(total: str, order_col: F.Column, rows: int) -> F.Column:
    w = Window.orderBy(order_col).rowsBetween(-(rows - 1), Window.currentRow)
    window_sum = joined_sum(*[part.over(w) for part in sum_parts(total)])
    return F.try_divide(window_sum, F.count(total).over(w).cast("double"))


def daily_cashflow(payments: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """USD total per day of ``paid_at`` (elapsed rules: unpaid rows left out, 0.0 if no amount)."""
    return (
        payments.where(F.col("paid_at").isNotNull())
        .withColumn("_usd", amount_usd("amount", "currency", rates))
        .groupBy(F.to_date("paid_at").alias("date"))
        .agg(F.coalesce(money_sum("_usd"), F.lit(0.0)).alias("total_paid_usd"))
    )


def rolling_cashflow_elapsed(payments: DataFrame, rows: int = ROLLING_ROWS,
                             rates: dict[str, float] | None = None) -> DataFrame:
    daily = daily_cashflow(payments, rates)
    return daily.withColumn("rolling_7d", _rolling_mean("total_paid_usd", F.col("date").asc(), rows))


def rolling_cashflow_calendar(payments: DataFrame, rows: int = ROLLING_ROWS,
                              rates: dict[str, float] | None = None) -> DataFrame:
    """Calendar rules: unpaid rows form a NULL day that sorts first; NULL sums stay NULL."""
    daily = (
        payments.withColumn("_usd", amount_usd("amount", "currency", rates))
        .groupBy(F.to_date("paid_at").alias("payment_day"))
        .agg(money_sum("_usd").alias("total_paid_usd"))
    )
    return daily.withColumn(
        "rolling_7d_avg", _rolling_mean("total_paid_usd", F.col("payment_day").asc_nulls_first(), rows)
    )


def rolling_cashflow(payments: DataFrame, rules: str = "elapsed", rows: int = ROLLING_ROWS) -> DataFrame:
    """Daily cash flow with its moving mean under either rule set."""
    if rules == "elapsed":
        return rolling_cashflow_elapsed(payments, rows)
    return rolling_cashflow_calendar(payments, rows)


def cashflow_forecast(versions: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """USD expected per day from payments open at ``as_of``, each as late as its customer usually pays.

    The usual delay is the customer's mean over payments made before, in whole days; 0
    without any. Days already past are summed in one row with a NULL day. ``versions`` has
    one row per payment and is read twice. Open payments are summed per customer and due
    day before they meet the delays, so a customer with very many of them is no hot key.
    """
    now = ntz_literal(as_of)
    is_open = F.coalesce(F.col("paid_at") >= now, F.lit(True))
    usual = (versions.where(~is_open & F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.bround(F.avg(floor_days("due_date", "paid_at")), 0).cast("int").alias("usual")))
    due = (versions.where(is_open).withColumn("usd", amount_usd())
           .groupBy("customer_id", F.to_date("due_date").alias("due")).agg(F.count(F.lit(1)).alias("n"), money_sum("usd").alias("usd")))
    day = F.date_add("due", F.coalesce("usual", F.lit(0)))
    return (due.join(usual, "customer_id", "left").groupBy(F.when(day >= F.to_date(now), day).alias("day"))
            .agg(F.sum("n").alias("expected_payments"), F.coalesce(money_sum("usd"), F.lit(0.0)).alias("expected_usd")))


def daily_totals(payments: DataFrame) -> DataFrame:
    """Number of payments and USD total per ``day`` of payment; those without an amount count as 0.0."""
    return (payments.where("paid_at IS NOT NULL").withColumn("_usd", amount_usd()).groupBy(F.to_date("paid_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("payments"), F.coalesce(money_sum("_usd"), F.lit(0.0)).alias("usd")))


def changed_days(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Days on which two tables of daily totals differ, with both figures; a missing day has 0."""
    side = lambda df, name: df.select("day", *(F.col(c).alias(f"{name}_{c}") for c in ("payments", "usd")))
    both = side(published, "published").join(side(restated, "restated"), "day", "full").fillna(0)
    change = (F.col("restated_usd").cast("decimal(18,2)") - F.col("published_usd").cast("decimal(18,2)")).cast("double")
    return (both.where("published_payments <> restated_payments OR published_usd <> restated_usd")
            .select("day", "published_payments", "restated_payments", "published_usd", "restated_usd",
                    F.coalesce(change, F.col("restated_usd") - F.col("published_usd")).alias("change_usd")))
