"""Customers entered twice, against comparing every pair."""

from __future__ import annotations

import random
from collections import Counter

from paylake import jobs
from paylake.operators.duplicates import duplicate_customers


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_groups(rows):
    clean = lambda t: (t or "").strip(" ").lower()
    rows = [r for r in rows if clean(r.name) and clean(r.email)]
    root = {r.customer_id: r.customer_id for r in rows}
    pairs = [(a.customer_id, b.customer_id) for a in rows for b in rows if clean(a.email) == clean(b.email) and edits(clean(a.name), clean(b.name)) <= 2]
    for _ in rows:
        before = dict(root)
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    size = Counter(root.values())
    return {(r.customer_id, root[r.customer_id], size[root[r.customer_id]], r.name, r.email) for r in rows if size[root[r.customer_id]] > 1}


def test_duplicates_equal_comparing_all(spark):
    draw = random.Random(4)  # made-up names: an office address, chains of edits, accents, blanks
    names = ["Ann Lee", "Zoé", "Al", "B", "Maria del Mar"]
    rows = [("c0", None, "x@example.com"), ("c1", "  ", "x@example.com"), ("c2", "Ann Lee", None), ("c3", "Ann Lee", " ")]
    for i in range(70):
        name = list(draw.choice(names))
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(name) + 1)
            name[at : at + draw.randint(0, 1)] = draw.choice(["", "e", "é", "X"])
        rows.append((f"d{i * 37 % 71:02}", " " * (i % 2) + "".join(name), ["Office@example.com", " office@example.com", f"m{i % 9}@example.com"][i % 3]))
    table = spark.createDataFrame(rows, "customer_id string, name string, email string")
    want = plain_groups(table.collect())
    assert len({g for _, g, *_ in want}) > 3
    assert {tuple(r) for r in duplicate_customers(table).collect()} == want


def test_duplicates_in_the_customer_file(spark, odd_dir):
    assert {tuple(r) for r in jobs.duplicate_customers(spark, odd_dir).collect()} == plain_groups(
        spark.read.parquet(f"{odd_dir}/customers.parquet").collect())
