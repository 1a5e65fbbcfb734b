"""Document fingerprints: digests of chunks whose borders depend on the text alone.

A gear hash over the last 32 bytes decides where a text is cut, so an insertion moves the
borders near it and leaves the other chunks as they were. Cutting is normalised: a rare
pattern always cuts, a more common one only once a chunk has its normal size, and chunks
end at a greatest size at the latest. A fingerprint lists the distinct chunks with their
lengths; two fingerprints are compared by the length of what they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.tokens import slices

NORMAL_SIZE = 64
GREATEST_SIZE = 255
RARE_BITS, COMMON_BITS = 7, 5
WINDOW = 32


def _mixed(n: int, seed: int) -> np.ndarray:
    """n well-spread 64-bit numbers."""
    x = (np.arange(n, dtype=np.uint64) + np.uint64(seed * 1_000_003 + 1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift in (30, 27, 31):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


GEAR = (_mixed(256, 1) >> np.uint64(32)).astype(np.uint32)
LETTERS = _mixed(256, 2)
PLACES = _mixed(GREATEST_SIZE, 3) | np.uint64(1)


def _starts(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Where chunks start in ``data``: texts one after the other, each after WINDOW zero bytes.

    ``borders`` are the places where texts begin and end.
    """
    hashes = GEAR[data]
    step = 1
    while step < WINDOW:
        longer = hashes.copy()
        longer[step:] += hashes[:-step] << np.uint32(step)
        hashes, step = longer, 2 * step
    rare = np.flatnonzero(hashes >> np.uint32(32 - RARE_BITS) == 0) + 1
    common = np.flatnonzero(hashes >> np.uint32(32 - COMMON_BITS) == 0) + 1
    fixed = np.union1d(rare, borders)
    since = common - fixed[np.maximum(np.searchsorted(fixed, common, side="right") - 1, 0)]
    cuts = np.union1d(fixed, common[since >= NORMAL_SIZE])
    cuts = cuts[cuts < len(data)]
    sizes = np.diff(np.append(cuts, len(data)))
    parts = -(-sizes // GREATEST_SIZE)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(cuts, parts) + nth * GREATEST_SIZE


def fingerprint_texts(texts: list[str]) -> list[str]:
    """Per text its distinct chunks in ascending order, each as 8 hex digits of digest and 2 of length."""
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(c) for c in coded], np.int64)
    pad = bytes(WINDOW)
    data = np.frombuffer(pad + pad.join(coded), np.uint8)
    begins = np.cumsum(sizes + WINDOW) - sizes
    if not len(data) or not sizes.any():
        return [""] * len(texts)
    starts = _starts(data, np.concatenate([[0], begins, begins + sizes]))
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    digests = np.add.reduceat(LETTERS[data] * PLACES[place], starts)
    digests ^= digests >> np.uint64(29)
    digests *= np.uint64(0x94D049BB133111EB)
    chunks = digests >> np.uint64(32) << np.uint64(8) | lengths.astype(np.uint64)
    first = np.searchsorted(starts, begins)
    last = np.searchsorted(starts, begins + sizes)
    return [_as_text(np.unique(chunks[i:j])) if n else "" for i, j, n in zip(first, last, sizes)]


def _as_text(chunks: np.ndarray) -> str:
    return chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def likeness_of(a: str, b: str) -> float:
    """Share of the smaller fingerprint's length that the other holds too, from 0 to 1.

    Two empty fingerprints are alike (1), an empty one and another are not (0).
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    sets = [{x[i : i + 10] for i in range(0, len(x), 10)} for x in (a, b)]
    weigh = lambda chunks: sum(int(c[8:], 16) for c in chunks)
    return weigh(sets[0] & sets[1]) / min(map(weigh, sets))


def fingerprinted(batches: Iterator[pa.RecordBatch], columns: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """Replaces text columns by their fingerprints; texts that rows nearby share are taken once."""
    for part in slices(batches):
        texts = {c: [t or "" for t in part[c].to_pylist()] for c in set(columns.values())}
        distinct = list(dict.fromkeys(t for column in texts.values() for t in column))
        prints = dict(zip(distinct, fingerprint_texts(distinct)))
        kept = [c for c in part.schema.names if c not in columns and c not in texts]
        made = [pa.array([prints[t] for t in texts[c]], pa.string()) for c in columns.values()]
        yield pa.record_batch([*(part[c] for c in kept), *made], [*kept, *columns])


def likened(batches: Iterator[pa.RecordBatch], columns: dict[str, tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    """Adds a likeness column for each pair of fingerprint columns; null counts as empty."""
    for part in slices(batches):
        kept = [c for c in part.schema.names if c not in columns]
        made = [pa.array([likeness_of(a or "", b or "") for a, b in zip(part[x].to_pylist(), part[y].to_pylist())], pa.float64())
                for x, y in columns.values()]
        yield pa.record_batch([*(part[c] for c in kept), *made], [*kept, *columns])


def with_fingerprints(df: DataFrame, columns: dict[str, str], likeness: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replaces text columns by their fingerprints: ``columns`` maps each new name to a text column.

    ``likeness`` maps the names of further columns to the two fingerprint columns that each
    compares. A null text counts as empty and has the empty fingerprint. Other columns stay.
    """
    likeness = likeness or {}
    kept = [f for f in df.schema if f.name not in {*columns.values(), *columns, *likeness}]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from likened(fingerprinted(batches, columns), likeness)

    return df.select(*(F.col(f"`{f.name}`") for f in kept), *(F.col(c).cast("string") for c in dict.fromkeys(columns.values()))).mapInArrow(
        add, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        *(f"`{c}` string" for c in columns), *(f"`{c}` double" for c in likeness)]))
