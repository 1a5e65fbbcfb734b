"""The command-line entry and the synthesizer's distributed dense ranking."""

from __future__ import annotations

import os
import tempfile

from paylake.__main__ import available_jobs, main
from paylake.operators.synth import dense_rank_ids, synthesize_customers


def test_cli_lists_and_runs_a_job(spark, small_dir, capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "top_customers" in listed and set(listed) == set(available_jobs())
    out = os.path.join(tempfile.mkdtemp(prefix="paylake-cli-"), "top")
    main(["top_customers", small_dir, out])
    assert spark.read.parquet(out).count() == 5


def test_dense_rank_matches_sorted_order(spark):
    customers = synthesize_customers(spark, 777, seed=11).repartition(5)
    ranked = sorted((r.customer_id, r.rank) for r in dense_rank_ids(customers, partitions=6).collect())
    ids = sorted(r.customer_id for r in customers.select("customer_id").collect())
    assert ranked == [(cid, i) for i, cid in enumerate(ids)]
