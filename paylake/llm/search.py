"""Ranked lexical search: the best documents for each query, found without scoring them all.

Documents are held in segments of posting lists. Each segment's lists carry a sparse table
of range maxima, so the greatest impact of a term within any interval of documents takes two
look-ups. Summed over a query's terms, these maxima bound what a document of the interval
can score. The search always opens the intervals of the highest bounds: it scores the
document where one term has its greatest impact and goes on with the intervals on either
side. Intervals that cannot reach the best documents found so far are never opened.

All but a term's weight is integer arithmetic, so ranks do not depend on how rows are dealt out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.tokens import slices, stored

ITEMS_AT_ONCE = 5000  # queries whose terms are sent to every task
SEGMENT_DOCS = 1 << 12
SEGMENT_POSTINGS = 1_000_000  # with repeats; range maxima take some 50 bytes each
OPENED = 64  # intervals split at a time
PLACE = (1 << 13) - 1  # a posting's document within its segment, below its impact

# Bytes that belong to terms: digits, letters (A-Z as a-z) and everything beyond ASCII.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_LOG2 = np.array([0, *(n.bit_length() - 1 for n in range(1, PLACE + 2))])


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, with repeats; none for a null text."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def _segment(docs: list[tuple[int, int]], terms: list[np.ndarray]) -> pa.RecordBatch:
    """Posting lists of some documents, given as (id, number of terms) and the known terms of each."""
    order = sorted(range(len(docs)), key=lambda i: docs[i])
    place = np.repeat(np.arange(len(docs)), [len(terms[i]) for i in order])
    found = np.concatenate([terms[i] for i in order]).astype(np.int64)
    keys, times = np.unique(found * (PLACE + 1) + place, return_counts=True)
    seen, held = np.unique(keys // (PLACE + 1), return_counts=True)
    binary = lambda values: pa.array([np.asarray(values, np.int64).tobytes()], pa.binary())
    lists = lambda values: pa.array([values.astype(np.int64)], pa.list_(pa.int64()))
    return pa.record_batch(
        [binary([docs[i][0] for i in order]), binary([docs[i][1] for i in order]), binary(keys), binary(times), lists(seen), lists(held),
         pa.array([sum(n > 0 for _, n in docs)], pa.int64()), pa.array([sum(n for _, n in docs)], pa.int64())],
        ["ids", "sizes", "keys", "times", "seen", "held", "docs", "terms"])


def index_documents(documents: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Segments with the posting lists of the ``known`` terms, and the counts that weights need."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, terms, postings = [], [], 0
        for part in slices(batches):
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                words = terms_of(text)
                found = np.array([known[w] for w in words if w in known], np.int32)
                if len(docs) == SEGMENT_DOCS or (docs and postings + len(found) > SEGMENT_POSTINGS):
                    yield _segment(docs, terms)
                    docs, terms, postings = [], [], 0
                docs.append((doc_id, len(words)))
                terms.append(found)
                postings += len(found)
        if docs:
            yield _segment(docs, terms)

    return documents.mapInArrow(index, "ids binary, sizes binary, keys binary, times binary, "
                                       "seen array<bigint>, held array<bigint>, docs bigint, terms bigint")


class Segment:
    """Posting lists with their impacts and range maxima.

    A posting is ``impact << 13 | (PLACE - place)``: the maximum of a range also tells its
    first document.
    """

    def __init__(self, row: dict[str, bytes], weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids, sizes, self.keys, times = (np.frombuffer(row[c], np.int64) for c in ("ids", "sizes", "keys", "times"))
        term, place = self.keys // (PLACE + 1), self.keys & PLACE
        m = 75 + 25 * sizes * n_docs // max(n_terms, 1)
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * m[place]))
        self.starts = np.searchsorted(term, np.arange(len(weights) + 1))
        longest = int(np.diff(self.starts).max(initial=1))
        self.maxima = np.zeros((longest.bit_length(), len(self.keys) + 1), np.int64)
        self.maxima[0, :-1] = impact << 13 | PLACE - place
        for level in range(1, len(self.maxima)):
            half, below = 1 << level - 1, self.maxima[level - 1]
            np.maximum(below[:-half], below[half:], out=self.maxima[level, :-half])

    def tops(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The greatest posting of each range of postings, 0 for an empty range."""
        level = _LOG2[last - first]
        return np.where(last > first, np.maximum(self.maxima[level, first], self.maxima[level, last - (1 << level)]), 0)

    def search(self, terms: np.ndarray, times: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """``best`` (rows of score and id, highest first) with this segment's documents taken in."""
        first, last, left = self.starts[terms][None], self.starts[terms + 1][None], np.zeros(1, np.int64)
        tops = self.tops(first, last)
        while len(first):
            bound = (tops >> 13) @ times
            score, doc_id = best[k - 1] if len(best) == k else (0, -(2**63))
            able = (bound > score) | ((bound == score) & (self.ids[np.minimum(left, len(self.ids) - 1)] < doc_id))
            first, last, left, tops, bound = (x[able] for x in (first, last, left, tops, bound))
            if not len(bound):
                break
            chosen = np.argsort(-bound, kind="stable")
            rest, chosen = chosen[OPENED:], chosen[:OPENED]
            dominant = tops[chosen, ((tops[chosen] >> 13) * times).argmax(axis=1)]
            split = PLACE - (dominant & PLACE)
            wanted = terms * (PLACE + 1) + split[:, None]
            at = np.searchsorted(self.keys, wanted)
            held = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
            scores = ((self.maxima[0, at] >> 13) * held) @ times
            found = np.concatenate([best, np.stack([scores, self.ids[split]], axis=1)])
            best = found[np.lexsort((found[:, 1], -found[:, 0]))[:k]]
            # What lies before and after the split documents.
            sides = (np.concatenate([first[chosen], at + held]), np.concatenate([at, last[chosen]]))
            first, last = np.concatenate([first[rest], sides[0]]), np.concatenate([last[rest], sides[1]])
            left = np.concatenate([left[rest], left[chosen], split + 1])
            tops = np.concatenate([tops[rest], self.tops(*sides)])
        return best


def _search_block(documents: DataFrame, items: list[tuple[int, str]], k: int) -> DataFrame:
    known: dict[bytes, int] = {}
    asked = []
    for item, text in items:
        terms, times = np.unique([known.setdefault(t, len(known)) for t in terms_of(text)], return_counts=True)
        asked.append((item, terms.astype(np.int64), times.astype(np.int64)))
    segments = stored(index_documents(documents, known), "segments")
    n_docs, n_terms = (n or 0 for n in segments.agg(F.sum("docs"), F.sum("terms")).first())
    weights = np.zeros(len(known), np.int64)
    for term, df in (segments.select(F.explode(F.arrays_zip("seen", "held")).alias("t")).groupBy("t.seen").agg(F.sum("t.held")).collect()):
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), np.int64)] * len(asked)
        for part in slices(batches, 1):
            segment = Segment(part.to_pylist()[0], weights, n_docs, n_terms)
            if len(segment.keys):
                best = [segment.search(terms, times, b, k) if len(terms) else b for b, (_, terms, times) in zip(best, asked)]
        found = np.concatenate([*best, np.zeros((0, 2), np.int64)])
        yield pa.record_batch([pa.array(np.repeat([item for item, _, _ in asked], [len(b) for b in best]).astype(np.int64)),
                               pa.array(found[:, 1]), pa.array(found[:, 0])], ["item", "doc_id", "score"])

    return segments.select("ids", "sizes", "keys", "times").mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents of each item.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. Only scores above 0 count, and equal scores rank by ``doc_id``. Rows
    of items with the same id are one item with the terms of all its different texts. A null
    text has no terms; documents without an id are left out. Repeated documents rank one by
    one. Items are taken in blocks, each of which reads all documents.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).filter("doc_id is not null")
    merged = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set(F.col("text").cast("string"))), " ").alias("text"))
    blocks = max(-(-merged.count() // ITEMS_AT_ONCE), 1)
    out = None
    for block in range(blocks):
        rows = merged.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        names = items.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        found = (_search_block(documents, [(i, r.text) for i, r in enumerate(rows)], k).withColumn("rank", F.row_number().over(order))
                 .filter(F.col("rank") <= k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
        out = found if out is None else out.union(found)
    return out
