"""Exact top-k search by inner product: every query against every vector, term by term.

Vectors are turned into integers and held as weighted postings per component. For a block
of queries and a block of vectors, each component's postings are scattered into a dense
array of scores; the best of each block are selected by partition and merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
TILE = 512  # vectors and queries scored at a time, so that their scores stay in cache


def quantised(vectors: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the integers floor(scale * x) of each vector.

    Vectors that are null or hold a null or a non-finite component are left out.
    """
    x = F.transform(F.col(vector), lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter(F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("bigint"), F.transform(x, lambda v: F.floor(v * scale).cast("bigint")).alias("v"))


def _matrix(rows) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    values, lengths = np.asarray(rows.flatten()), np.diff(np.asarray(rows.offsets))
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _score(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products (vectors by queries), accumulated over the components that both have."""
    terms = min(vectors.shape[1], queries.shape[1])
    bound = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * terms
    kind = np.int32 if bound < 2**31 else np.int64 if bound < 2**63 else object
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    scores = np.zeros((len(vectors), len(queries)), kind)
    for term in range(terms):
        asked = np.flatnonzero(queries[:, term])
        posted = np.flatnonzero(vectors[:, term])
        if len(asked) and len(posted):
            weights = np.multiply.outer(vectors[posted, term], queries[:, term])
            if len(posted) == len(vectors):
                scores += weights
            else:
                scores[posted] += weights
    return scores


def _best(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> np.ndarray:
    """Positions of a query's k highest scores, ties to smaller ids; ids ascend."""
    at = np.flatnonzero(ids != own)
    if len(at) <= k:
        return at
    scores = scores[at]
    least = np.partition(scores, len(at) - k)[len(at) - k]
    above = np.flatnonzero(scores > least)
    return at[np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])]


def _packed(vectors: DataFrame, block: Column, name: str) -> DataFrame:
    return (vectors.groupBy(block.alias(name)).agg(F.array_sort(F.collect_list(F.struct("vec_id", "v"))).alias(name + "_rows")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Per query its k highest integer inner products among all vectors with another id.

    Both sides have ``vec_id`` and the integers ``v``. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. Queries that repeat an id
    count once, with the least of their vectors; repeated vectors rank one by one. Scores
    beyond 64 bits count as the nearest 64-bit number. Each query
    block meets each vector block once, so both sides are read whole but no block exceeds its size.
    """
    queries = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    n_vectors, n_queries = vectors.count(), queries.count()
    blocks, asked = -(-n_vectors // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    by_hash = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    held = _packed(vectors, by_hash(blocks), "block")
    asking = _packed(queries, by_hash(asked), "asked").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, ask = (batch[c].slice(i, 1).flatten() for c in ("block_rows", "asked_rows"))
                ids, query_ids = np.asarray(rows.field("vec_id")), np.asarray(ask.field("vec_id"))
                held_, asked_ = _matrix(rows.field("v")), _matrix(ask.field("v"))
                for at in range(0, len(ids), TILE * 8):
                    near = slice(at, at + TILE * 8)
                    for first in range(0, len(query_ids), TILE):
                        some = slice(first, first + TILE)
                        scores = np.concatenate([_score(held_[j : min(j + TILE, near.stop)], asked_[some])
                                                 for j in range(at, min(near.stop, len(ids)), TILE)])
                        if scores.dtype == object:
                            scores = np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
                        scores = np.ascontiguousarray(scores.T)
                        best = [_best(ids[near], s, own, k) for s, own in zip(scores, query_ids[some])]
                        n = [len(b) for b in best]
                        found = np.concatenate(best)
                        yield pa.record_batch([
                            pa.array(np.repeat(query_ids[some], n)), pa.array(ids[near][found]),
                            pa.array(scores[np.repeat(np.arange(len(n)), n), found].astype(np.int64))],
                            ["query_id", "vec_id", "score"])

    # The queries are repeated for each block, which the planner's estimate leaves out: it would send them all through the driver.
    found = asking.join(held.hint("merge"), "block").select("block_rows", "asked_rows").mapInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
