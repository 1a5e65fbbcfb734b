"""Repeated passages: every byte inside a string of given length that starts elsewhere too.

A string ("window") is looked for where its anchor is: the part of it with the smallest
hash. Neighbouring windows with one anchor form a stretch, and equal windows have equal
anchors at equal distances. So a stretch whose anchor stands nowhere else holds no repeated
window, and a stretch that stands twice holds nothing else. What is left lies at the borders
of repeated passages. It goes through the same sieve with longer anchors, which leaves short
stretches, and suffix arrays then tell which of their windows are equal. Since stretches of
one anchor have it in common, it enters the suffix array as a single letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.suffixes import suffix_array
from paylake.llm.tokens import slices, stored

LENGTH = 200
FREE = 31  # letters of a window outside a long anchor
PIECE = 1 << 17  # bytes of text searched at a time, about
LETTERS_AT_ONCE = 100_000  # in a suffix array, about
HOT_MEMBERS = 1000  # stretches of one anchor beyond which their windows are counted one by one

_PLACES = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(1 << 19, np.uint64(_BASE)))
_INVERSE = np.cumprod(np.full(1 << 19, np.uint64(pow(_BASE, -1, 2**64))))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def stretches(texts: list[bytes], anchor: int, length: int) -> dict[str, np.ndarray]:
    """Stretches of all texts: ``text`` (its number), ``start``, ``n`` windows, where the anchor is (``place``) and hashes of anchor and stretch."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < length:
        return {c: np.zeros(0, np.int64) for c in ("text", "start", "n", "place", "anchor", "stretch")}
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * _POWERS[: len(data)])])
    hashes = _mix((sums[anchor:] - sums[:-anchor]) * _INVERSE[: len(data) - anchor + 1])
    least = hashes & ~_PLACES | np.arange(len(hashes), dtype=np.uint64)  # so that the first of equal ones is the least
    span, width = 1, length - anchor + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    windows = len(data) - length + 1
    place = (np.minimum(least[:windows], least[width - span :]) & _PLACES).astype(np.int64)
    starts = np.arange(windows)
    text = np.searchsorted(ends, starts, side="right")
    inside = ends[text] >= starts + length
    starts, place, text = starts[inside], place[inside], text[inside]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    start, n = starts[first], np.diff(np.append(first, len(starts)))
    offset = (ends - [len(t) for t in texts])[text[first]]
    whole = _mix((sums[start + n - 1 + length] - sums[start]) * _INVERSE[start])
    return {"text": text[first], "start": start - offset, "n": n, "place": place[first] - offset,
            "anchor": hashes[place[first]].astype(np.int64), "stretch": whole.astype(np.int64)}


def _pieces(part: pa.RecordBatch, length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Rows' texts in groups of about PIECE bytes, as row numbers, offsets and bytes; long texts are cut, all windows kept."""
    rows, offsets, texts, size = [], [], [], 0
    for row, text in enumerate(part["text"].to_pylist()):
        coded = (text or "").encode("utf-8", "surrogatepass")
        for at in range(0, max(len(coded) - length + 1, 0), PIECE):
            rows.append(row)
            offsets.append(at)
            texts.append(coded[at : at + PIECE + length - 1])
            size += len(texts[-1])
            if size >= PIECE:
                yield rows, offsets, texts
                rows, offsets, texts, size = [], [], [], 0
    if rows:
        yield rows, offsets, texts


def _all_stretches(texts: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for rows, offsets, pieces in _pieces(part, length):
                found = stretches(pieces, length * 8 // 25, length)
                row = np.array(rows)[found["text"]]
                yield pa.record_batch([pa.array(found["anchor"]), pa.array(found["stretch"]), *(part[c].take(pa.array(row)) for c in ("doc_id", "digest")),
                                       pa.array(found["start"] + np.array(offsets)[found["text"]]), pa.array(found["n"].astype(np.int32))],
                                      ["anchor", "stretch", "doc_id", "digest", "start", "n"])

    return texts.mapInArrow(cut, "anchor bigint, stretch bigint, doc_id bigint, digest bigint, start bigint, n int")


def _sieved(rows: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """From stretches (``anchor``, ``stretch`` and where they are) those that stand twice, and one of
    each that may share some windows with another stretch.
    """
    rows = stored(rows, label)
    anchors = rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("anchor")
    met = stored(rows.join(anchors, "anchor", "left_semi"), label + "-met")
    others = [c for c in rows.columns if c not in ("anchor", "stretch")]
    distinct = stored(met.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct(*others)).alias("one")), label + "-distinct")
    twice = met.join(distinct.filter("times > 1").select("anchor", "stretch"), ["anchor", "stretch"], "left_semi")
    # Of one anchor's stretches all may stand twice; then nothing is left to find out.
    unsure = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("members"), F.min("times").alias("least")).filter("members > 1 and least = 1")
    return twice, distinct.join(unsure.select("anchor", "members"), "anchor").select("anchor", "stretch", "members", "one.*")


def _border_stretches(texts: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """The asked stretches cut by long anchors; ``stretch`` is what lies before (``at`` bytes) and after the anchor."""
    anchor = length - FREE

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 32):
            rows, offsets, pieces = [], [], []
            for row, (text, spans) in enumerate(zip(part["text"].to_pylist(), part["spans"].to_pylist())):
                coded = text.encode("utf-8", "surrogatepass")
                for span in spans:
                    rows.append(row)
                    offsets.append(span["start"])
                    pieces.append(coded[span["start"] : span["start"] + span["n"] - 1 + length])
            for first in range(0, len(pieces), 256):
                some = pieces[first : first + 256]
                found = stretches(some, anchor, length)
                cores, sides = [], []
                for text, start, n, place in zip(*(found[c].tolist() for c in ("text", "start", "n", "place"))):
                    piece = some[text]
                    cores.append(hashlib.blake2b(piece[place : place + anchor], digest_size=16).digest())
                    sides.append(piece[start:place] + piece[place + anchor : start + n - 1 + length])
                text = found["text"] + first
                yield pa.record_batch([pa.array(cores, pa.binary()), pa.array(sides, pa.binary()), pa.array((found["place"] - found["start"]).astype(np.int32)),
                                       *(part[c].take(pa.array(np.array(rows, np.int64)[text])) for c in ("doc_id", "digest")),
                                       pa.array(found["start"] + np.array(offsets, np.int64)[text]), pa.array(found["n"].astype(np.int32))],
                                      ["core", "stretch", "at", "doc_id", "digest", "start", "n"])

    spans = stored(asked.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("start", "n")).alias("spans")), "asked")
    return (texts.join(spans, ["doc_id", "digest"]).mapInArrow(
        cut, "core binary, stretch binary, at int, doc_id bigint, digest bigint, start bigint, n int")
        .select("core", F.struct("at", "stretch").alias("stretch"), "doc_id", "digest", "start", "n").withColumnRenamed("core", "anchor"))


def equal_windows(members: list[tuple[int, int, bytes]]) -> list[np.ndarray]:
    """Which windows of each member another one has, found in a suffix array.

    A member is its anchor's number, the bytes before the anchor and all bytes around it.
    """
    letters: list[int] = []
    starts, counts = [], []
    for anchor, at, sides in members:
        starts.append(len(letters))
        counts.append(len(sides) - FREE + 1)
        letters += [*sides[:at], 256 + anchor, *sides[at:]]
    coded = np.array(letters)
    opens = np.zeros(len(letters), bool)
    for start, n in zip(starts, counts):
        opens[start : start + n] = True
    order = np.array(suffix_array(letters))
    order = order[opens[order]]  # windows in ascending order, so equal ones are neighbours
    windows = np.lib.stride_tricks.sliding_window_view(coded, FREE + 1)
    same = (windows[order[1:]] == windows[order[:-1]]).all(axis=1)
    shared = np.zeros(len(letters), bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return [shared[start : start + n] for start, n in zip(starts, counts)]


def _shared_windows(border: DataFrame) -> DataFrame:
    """Runs of windows (``start``, ``n``) that different stretches of one anchor share."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, rows, numbers, size = [], [], {}, 0

        def runs() -> pa.RecordBatch:
            found = []
            for (doc_id, digest, start), shared in zip(rows, equal_windows(members)):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], shared, [False]]).astype(np.int8))).tolist()
                found += [(doc_id, digest, start + i, j - i) for i, j in zip(edges[::2], edges[1::2])]
            return pa.record_batch([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.int32()))],
                                   ["doc_id", "digest", "start", "n"])

        for part in slices(batches):
            for anchor, at, sides, *row in zip(*(c.to_pylist() for c in part.columns)):
                if anchor not in numbers:  # all members of an anchor go into one array
                    if size > LETTERS_AT_ONCE:
                        yield runs()
                        members, rows, numbers, size = [], [], {}, 0
                    numbers[anchor] = len(numbers)
                members.append((numbers[anchor], at, sides))
                rows.append(row)
                size += len(sides) + 1
        if members:
            yield runs()

    columns = ["anchor", "stretch.at", "stretch.stretch", "doc_id", "digest", "start"]
    found = (border.filter(F.col("members") <= HOT_MEMBERS).select(columns).repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(compare, "doc_id bigint, digest bigint, start bigint, n int"))
    # A passage in very many documents has as many borders: count their windows, spread over all tasks.
    hot = (border.filter(F.col("members") > HOT_MEMBERS).select(*columns, F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
           .select("anchor", (F.col("at") - F.col("i")).alias("at"), F.substring("stretch", F.col("i") + 1, F.lit(FREE)).alias("window"),
                   "doc_id", "digest", (F.col("start") + F.col("i")).alias("start")))
    window = ["anchor", "at", "window"]
    repeated = hot.groupBy(window).agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select(window)
    return found.union(hot.join(repeated, window, "left_semi").select("doc_id", "digest", "start", F.lit(1).alias("n")))


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``digest`` (a hash of the text) and ``spans`` (start, end in bytes) of texts with repeated passages.

    A span is covered by strings of ``length`` bytes, 64 or more, each of which also starts
    anywhere else, in the same text or another. Spans may overlap.
    """
    texts = _texts(documents)
    twice, unsure = _sieved(_all_stretches(texts, length), "stretches")
    twice_at_borders, border = _sieved(_border_stretches(texts, unsure, length), "borders")
    where = ["doc_id", "digest", "start", "n"]
    runs = twice.select(where).union(twice_at_borders.select(where)).union(_shared_windows(stored(border, "border")))
    return runs.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("start", (F.col("start") + F.col("n") - 1 + length).alias("end"))).alias("spans"))


def _texts(documents: DataFrame) -> DataFrame:
    """Texts by id and hash, which tell rows with a repeated id apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("doc_id"), F.xxhash64(text).alias("digest"), text.alias("text"))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``: what is left of each text, in bytes.

    Every byte goes that lies in a string of ``length`` bytes which starts anywhere else
    too; all copies go, and strings are judged as they stand in the input. ``n_spans`` counts
    the unbroken runs removed. A null text counts as empty, repeated rows count as copies of
    each other, and a null id comes back as null. Other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 64):
            sizes, removed, runs, kept = [], [], [], []
            for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                coded = text.encode("utf-8", "surrogatepass")
                left, at, n = [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                    if start > at or not n:
                        left.append(coded[at:start])
                        n += 1
                    at = max(at, end)
                left.append(coded[at:])
                sizes.append(len(coded))
                kept.append(b"".join(left))
                removed.append(len(coded) - len(kept[-1]))
                runs.append(n)
            yield pa.record_batch([part["doc_id"], *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = stored(repeated_spans(documents, length), "spans")
    return (_texts(documents).join(spans, ["doc_id", "digest"], "left").select(F.nullif("doc_id", F.lit(-(2**63))).alias("doc_id"), "text", "spans")
            .mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
