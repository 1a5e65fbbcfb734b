"""Business constants of both rule sets; every operator takes them as parameters."""

from __future__ import annotations

import datetime as _dt

# Fixed conversion rates to US dollars; any other currency text (or NULL) converts at 1.0.
USD_RATES: dict[str, float] = {"USD": 1.0, "EUR": 1.1, "MAD": 0.10}
DEFAULT_RATE = 1.0

# "Now" for churn when the caller gives none: the day after the payment history ends.
DEFAULT_AS_OF = _dt.datetime(2026, 1, 1, 0, 0, 0)

# Churn thresholds in days: elapsed rules flag more than 45 whole days,
# calendar rules more than 30 calendar days.
CHURN_DAYS_ELAPSED = 45
CHURN_DAYS_CALENDAR = 30

# Rolling cash-flow frame: the current payment day and the six before it (rows, not days).
ROLLING_ROWS = 7

# Report sizes and segment bounds.
TOP_CUSTOMERS = 5
TOP_LATE_PAYMENTS = 10
ON_TIME_MAX_DELAY = 5

# Fallbacks of the elapsed habit profile.
UNKNOWN_CHANNEL = "unknown"
UNKNOWN_HOUR = -1

# Values the payment file is expected to hold.
KNOWN_CURRENCIES = ("USD", "EUR", "MAD")
KNOWN_STATUSES = ("completed", "pending", "failed")
KNOWN_CHANNELS = ("credit_card", "paypal", "bank_transfer", "cash")

PAYMENT_TOPIC = "payment_stream"
CUSTOMER_TOPIC = "customer_stream"

RULE_SETS = ("elapsed", "calendar")


def check_rules(rules: str) -> str:
    if rules not in RULE_SETS:
        raise ValueError(f"rules must be one of {RULE_SETS}, got {rules!r}")
    return rules
