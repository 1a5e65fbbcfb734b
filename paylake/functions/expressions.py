"""Native column expressions behind both rule sets.

Everything here is a plain ``Column`` built from built-in Spark functions, so it runs
inside whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.functions.rules import DEFAULT_RATE, USD_RATES

MICROS_PER_DAY = 86_400_000_000
LARGEST_EXACT = 1e15  # amounts from here on are added as doubles

# Timestamp text accepted from files and messages: date, 'T' or a blank, time and an
# optional fraction of up to six digits, without a zone.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# How timestamps are written to text (CSV, JSON, messages): ISO 8601, six fraction digits.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A NaN double becomes NULL; every other value passes through."""
    c = col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def round_cents(x: str | Column) -> Column:
    """Round a double to cents by its exact binary value, as Python's ``round(x, 2)``.

    ``format_number`` formats the exact binary value half-to-even, so 20.65 * 1.1
    (stored as 22.71499...) gives 22.71, where ``round``/``bround`` give 22.72.
    """
    return F.call_function("format_number", col(x), F.lit("0.00")).try_cast("double")


def usd_rate(currency: str | Column, rates: dict[str, float] | None = None,
             default: float = DEFAULT_RATE) -> Column:
    """Conversion rate of a currency code; exact, case-sensitive match, else ``default``."""
    rates = USD_RATES if rates is None else rates
    currency = col(currency)
    expr = None
    for code, rate in rates.items():
        expr = (F.when(currency == F.lit(code), F.lit(float(rate))) if expr is None
                else expr.when(currency == F.lit(code), F.lit(float(rate))))
    if expr is None:
        return F.lit(float(default))
    return expr.otherwise(F.lit(float(default)))


def amount_usd(amount: str | Column = "amount", currency: str | Column = "currency",
               rates: dict[str, float] | None = None) -> Column:
    """Amount in US dollars rounded to cents; NULL or NaN amount gives NULL."""
    return round_cents(nan_to_null(amount) * usd_rate(currency, rates))


def floor_days(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed days from ``start`` to ``end``, floored (one hour early is -1).

    Works on the exact microsecond difference of two zone-free timestamps, so no time
    zone or daylight-saving shift applies.
    """
    seconds = (col(end) - col(start)).cast("decimal(20,6)")
    return F.floor(seconds / F.lit(86400)).cast("long")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Days from the date of ``start`` to the date of ``end`` (23:00 -> 01:00 is 1)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def ntz_literal(value: _dt.datetime | str) -> Column:
    """A zone-free timestamp literal, independent of the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def parse_timestamp_text(text: str | Column) -> Column:
    """Zone-free timestamp from text of the accepted form, else NULL."""
    text = col(text)
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_text(ts: str | Column) -> Column:
    """ISO 8601 text with all six fraction digits."""
    return F.date_format(col(ts), TIMESTAMP_TEXT_FORMAT)


def sum_parts(x: str | Column, digits: int = 2) -> tuple[Column, Column]:
    """Two sums of ``x``: exact for amounts that fit a decimal, as doubles for larger ones."""
    x = col(x)
    fits = F.abs(x) < F.lit(LARGEST_EXACT)
    return F.sum(F.when(fits, x).cast(f"decimal({16 + digits},{digits})")), F.sum(F.when(~fits, x))


def joined_sum(exact: str | Column, large: str | Column) -> Column:
    """The sum that two ``sum_parts`` make; NULL if both are."""
    exact, large = col(exact).cast("double"), col(large)
    return F.coalesce(exact + large, exact, large)


def money_sum(x: str | Column) -> Column:
    """Sum of cent amounts, exact and independent of row order; NULL if all are NULL."""
    return joined_sum(*sum_parts(x))


def money_mean(x: str | Column) -> Column:
    """Mean of cent amounts: the exact sum divided once by the count; NULL if none."""
    return F.try_divide(money_sum(x), F.count(col(x)).cast("double"))


def exact_mean(x: str | Column) -> Column:
    """Mean of short decimals (up to six places), summed exactly as decimals."""
    return F.try_divide(joined_sum(*sum_parts(x, 6)), F.count(col(x)).cast("double"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def percent(num: str | Column, den: str | Column, digits: int = 1) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    return F.round(F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double")), digits)
