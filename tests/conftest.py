from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from paylake.session import build_session

    scratch = tempfile.mkdtemp(prefix="paylake-tests-")
    session = build_session(
        "local[4]",
        "paylake-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


@pytest.fixture(scope="session")
def edge_payments(spark):
    """Nine hand-made payments covering each rule difference (all values invented)."""
    from paylake.functions.schemas import PAYMENT_SCHEMA

    rows = [
        ("p1", "c1", "2025-01-01 10:00:00", "2025-01-01 10:00:00", 100.00, "USD", "completed", "paypal"),
        ("p2", "c1", "2025-01-02 20:00:00", "2025-01-09 20:00:00", 20.65, "EUR", "completed", "cash"),
        ("p3", "c2", "2025-01-10 23:00:00", "2025-01-11 01:00:00", 21.95, "MAD", "failed", "cash"),
        ("p4", "c2", "2025-01-12 12:00:00", "2025-01-12 11:00:00", 50.00, "GBP", "pending", "cash"),
        ("p5", "c2", "2025-01-13 15:00:00", "2025-01-15 15:00:00", 200.00, "EUR", "completed", "paypal"),
        ("p6", "c3", "2025-01-20 08:00:00", None, 30.00, "USD", "pending", None),
        ("p7", None, "2025-02-01 09:00:00", "2025-02-03 09:00:00", 40.00, "USD", "completed", "cash"),
        ("p8", "c9", "2025-02-10 07:00:00", "2025-02-10 07:00:00", None, "USD", "completed", "credit_card"),
        ("p9", "c9", "2025-02-27 07:00:00", "2025-03-04 07:00:00", 500.00, "MAD", "completed", "credit_card"),
    ]
    data = [(p, c, ts(d), ts(a), amt, cur, st, ch, ts(d) - dt.timedelta(days=1)) for p, c, d, a, amt, cur, st, ch in rows]
    return spark.createDataFrame(data, PAYMENT_SCHEMA)


@pytest.fixture(scope="session")
def edge_customers(spark):
    """Four invented customers; c4 has no payments and c9 is missing on purpose."""
    from paylake.functions.schemas import CUSTOMER_SCHEMA

    created = dt.datetime(2024, 1, 1)
    rows = [("c1", "Ada", "ada@example.com", created), ("c2", "Ben", "ben@example.com", created),
            ("c3", "Cy", "cy@example.com", created), ("c4", "Dee", "dee@example.com", created)]
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)
