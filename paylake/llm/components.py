"""Connected components by repeated contraction, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.tokens import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for all nodes of ``links`` (``a``, ``b``); linked nodes share a root.

    In each round every node moves to the neighbour, or itself, that a hash of the round
    puts first, and links follow their ends. Chains and stars alike shrink by a constant
    factor a round, and no node's neighbours are ever gathered. Self-links and repeated
    links do no harm; a null end is ignored.
    """
    edges = stored(links.select("a", "b").dropna().union(links.select("b", "a").dropna()).distinct(), "links")
    at = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    edges, turn = edges.filter("a <> b"), 0
    while not edges.isEmpty():
        first = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("to"))
        moves = stored(edges.groupBy("a").agg(F.min(first("b")).alias("near"))
                       .select("a", F.least(F.col("near"), first("a"))["to"].alias("to")), "moves")
        at = stored(at.join(moves, at["root"] == moves["a"], "left")
                    .select("node", F.coalesce("to", "root").alias("root")), "roots")
        edges = stored(edges.join(moves, "a").select("b", F.col("to").alias("x"))
                       .join(moves.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
                       .filter("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
        turn += 1
    return at
