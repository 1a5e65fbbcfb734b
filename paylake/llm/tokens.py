"""Shared pieces of the token operators: cached encoding, Arrow slices, running totals."""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_CHUNKS = 1_000_000
CHUNKS_AT_ONCE = 1000


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file, by default the word BPE of ``$TOKENIZER_DIR``.

    The content travels to the executors with the task, so they need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in pieces small enough that a piece's working arrays stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


class ChunkCache:
    """Packed token ids of texts, encoding each distinct blank-separated chunk once.

    Right for tokenizers that drop white space and case, and never join text across white
    space or across a letter and the full stop or comma after it. ``marks`` are the
    texts of added tokens, which are matched before case is dropped. A full cache keeps the half
    that it met first, where the frequent chunks are, so its memory is bounded on any corpus.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]], marks: list[str],
                 limit: int = CACHED_CHUNKS):
        self._encode_chunks, self._marks, self._limit = encode_chunks, marks, limit
        self._known: dict[str, bytes] = {}

    def _chunks(self, text: str) -> list[str]:
        if text.isascii() or _is_latin(text):
            lower = text.lower()
            if not any(m in lower for m in self._marks):
                text = lower
        return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        split, known = [self._chunks(t) for t in texts], self._known
        new = set().union(*split).difference(known)
        if len(known) + len(new) > self._limit:
            known = self._known = dict(itertools.islice(known.items(), self._limit // 2))
            new = set().union(*split).difference(known)
        closed = [c for c in new if c[-1:] in (".", ",") and c[-2:-1].isalpha() and c[-2] < "\u0100"]
        plain = list(new.difference(closed).union([c[:-1] for c in closed], ".,").difference(known))
        known.update(zip(plain, self._encode_chunks(plain)))
        for c in closed:
            known[c] = known[c[:-1]] + known[c[-1]]
        return [b"".join(map(known.__getitem__, chunks)) for chunks in split]


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@functools.lru_cache(maxsize=1)
def library_encoder(content: str, dtype: str = "<u4") -> Callable[[list[str]], list[bytes]]:
    """Encodes texts with the tokenizers library into packed ids, without added special tokens.

    Where the tokenizer drops white space, only chunks not seen before go to the library,
    many in one text with a special token between them. A Python worker keeps its encoder,
    and so what it has seen, for the tasks that follow.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = next(((i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special), None)

    def encode_each(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype).tobytes()
                for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        separator, mark = special
        out: list[bytes] = []
        for at in range(0, len(chunks), CHUNKS_AT_ONCE):
            some = chunks[at : at + CHUNKS_AT_ONCE]
            ids = np.array(tokenizer.encode_batch_fast([mark.join(some)], add_special_tokens=False)[0].ids, dtype)
            cuts = np.flatnonzero(ids == separator)
            if len(cuts) != len(some) - 1:  # a chunk holds the special token's own text
                out += encode_each(some)
                continue
            packed, width = ids.tobytes(), ids.itemsize
            starts = [0, *((cuts + 1) * width).tolist()]
            out += [packed[i:j] for i, j in zip(starts, [*(cuts * width).tolist(), len(packed)])]
        return out

    whole, *parts = [tokenizer.encode(t, add_special_tokens=False).ids for t in ("AB, cd.", "ab", ",", " \t\r\n", "cd", ".")]
    marks = [t.content.lower() for t in tokenizer.get_added_tokens_decoder().values()]
    return ChunkCache(encode_chunks, marks).encode if special and whole == sum(parts, []) else encode_each


def with_running_start(df: DataFrame, key: str, value: str, tie: str, blocks: int = 256) -> DataFrame:
    """Adds ``start``: the sum of ``value`` over all rows that precede in order of ``key``, ``tie``.

    Rows fall into blocks of consecutive keys; the blocks' totals (at most ``blocks`` rows)
    are summed once and each block then sums its own rows, so no task sees all of them.
    ``df`` should be stored or checkpointed, since it is read three times.
    """
    from pyspark.ml.feature import Bucketizer  # here, since Python workers import this module and need the memory

    cuts = df.select(F.percentile_approx(key, [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0]
    splits = [float("-inf"), *sorted({float(c) for c in cuts or []}), float("inf")]
    blocked = Bucketizer(splits=splits, inputCol="_key", outputCol="_block").transform(
        df.withColumn("_key", F.col(key).cast("double")))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocked.groupBy("_block").agg(F.sum(value).alias("_total"))
    offsets = totals.select("_block", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_block").orderBy(key, tie).rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.withColumn("_before", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(F.broadcast(offsets), "_block")
            .withColumn("start", F.col("_offset") + F.col("_before"))
            .drop("_key", "_block", "_offset", "_before"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared work folder and read back, which ends their lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
