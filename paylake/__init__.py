"""paylake: payments analytics on Spark.

From a customer file and a payment file the library derives payment delays, US dollar
amounts, per-customer metrics, personal grace periods, daily and rolling cash flow,
churn flags, habit profiles and a set of revenue and lateness reports. Payment and
customer messages from a topic are parsed into a raw (bronze) layer, enriched into a
silver layer and copied into a database.

Two rule sets exist side by side:

* ``elapsed`` -- the batch rules the reports read: delays are whole elapsed days,
  missing values count as zero, flags are booleans.
* ``calendar`` -- the stream-side rules: delays are differences of calendar dates,
  SQL NULL semantics, flags are 0/1 integers.

Every operator is a ``DataFrame -> DataFrame`` function built from native Spark
expressions, so Catalyst can prune columns, push filters into the scan and keep the
work inside whole-stage code generation.
"""

__version__ = "0.1.0"
