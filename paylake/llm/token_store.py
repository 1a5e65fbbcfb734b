"""Token store: a corpus' token ids in files that give any token by its position.

Each row of the store holds one document as directly addressable codes. Ids are cut into
8-bit chunks: level 0 has the lowest chunk of every id, level 1 the next chunk of the ids
that have one, and so on. A bitmap per level marks the ids that continue, and a directory
of running bit counts turns a position into its position one level up, so that a token is
read from a few bytes without decoding its neighbours. Rows lie in ascending ``doc_id``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.tokens import library_encoder, slices, with_running_start
from paylake.session import ensure_checkpoint_dir

END_ID = 2
BLOCK_BYTES = 32  # of a bitmap between two entries of its rank directory

SCHEMA = "doc_id bigint, n_tokens bigint, codes binary"


def pack_codes(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest >> 8
        goes_on = more > 0
        levels.append(struct.pack("<I", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes())
        if not goes_on.any():
            return bytes([len(levels)]) + b"".join(levels)
        bits = np.packbits(goes_on, bitorder="little")
        counts = np.add.reduceat(np.bitwise_count(bits).astype(np.uint32), np.arange(0, len(bits), BLOCK_BYTES))
        ranks = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<u4")
        levels[-1] += bits.tobytes() + ranks.tobytes()
        rest = more[goes_on]


def _levels(codes: bytes) -> Iterator[tuple[int, int, int, int]]:
    """Per level: number of ids, and the offsets of chunks, bitmap and rank directory."""
    at = 1
    for level in range(codes[0]):
        n = struct.unpack_from("<I", codes, at)[0]
        chunks, bits = at + 4, at + 4 + n
        ranks = bits + (n + 7) // 8
        yield n, chunks, bits, ranks
        at = ranks + 4 * -(-((n + 7) // 8) // BLOCK_BYTES)


def unpack_codes(codes: bytes) -> np.ndarray:
    """All ids of a document."""
    ids = np.zeros(0, np.uint32)
    for level, (n, chunks, bits, _) in reversed(list(enumerate(_levels(codes)))):
        here = np.frombuffer(codes, np.uint8, n, chunks).astype(np.uint32)
        if level < codes[0] - 1:
            marks = np.unpackbits(np.frombuffer(codes, np.uint8, (n + 7) // 8, bits), count=n, bitorder="little")
            here[marks.astype(bool)] |= ids << np.uint32(8)
        ids = here
    return ids


def token_at(codes: bytes, position: int) -> int:
    """One id by its position, from one chunk and one directory entry per level."""
    token = 0
    for level, (n, chunks, bits, ranks) in enumerate(_levels(codes)):
        if not 0 <= position < n:
            raise IndexError(position)
        token |= codes[chunks + position] << 8 * level
        byte, bit = divmod(position, 8)
        if level == codes[0] - 1 or not codes[bits + byte] >> bit & 1:
            break
        block = byte // BLOCK_BYTES
        before = int.from_bytes(codes[bits + block * BLOCK_BYTES : bits + byte], "little").bit_count()
        position = (struct.unpack_from("<I", codes, ranks + 4 * block)[0] + before
                    + (codes[bits + byte] & (1 << bit) - 1).bit_count())
    return token


def write_token_store(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encodes ``text`` of every document, adds ``end_id`` and writes the store to ``path``.

    A null text counts as empty, so its document holds the end id alone; rows that repeat
    a ``doc_id`` are stored one after the other. Other columns are ignored. Texts are
    dealt out by ranges of ``doc_id`` before they are encoded, so each is encoded once.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        for part in slices(batches):
            ids = [np.frombuffer(x + end, "<u4") for x in encoder([t or "" for t in part["text"].to_pylist()])]
            yield pa.record_batch([part["doc_id"], pa.array(map(len, ids), pa.int64()),
                                   pa.array(map(pack_codes, ids), pa.binary())], ["doc_id", "n_tokens", "codes"])

    (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SCHEMA).write.parquet(path))


def store_digest(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``start`` (tokens before it), ``n_tokens`` and the CRC-32 of its ids.

    The checksum is taken over the decoded ids as little-endian unsigned 32-bit integers.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids = [unpack_codes(c) for c in part["codes"].to_pylist()]
            yield pa.record_batch([part["doc_id"], pa.array(map(len, ids), pa.int64()),
                                   pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())],
                                  ["doc_id", "n_tokens", "ids_crc32"])

    ensure_checkpoint_dir(spark)
    rows = spark.read.schema(SCHEMA).parquet(path).mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_crc32 bigint").checkpoint()
    return with_running_start(rows, "doc_id", "n_tokens", "ids_crc32").select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def tokens_at(store: DataFrame, positions: DataFrame) -> DataFrame:
    """The ids at the asked positions (``doc_id``, ``position`` from 0) of a store's documents.

    Positions outside their document, or null, give a null ``token``.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [token_at(c, p) if p is not None and 0 <= p < n else None
                     for c, n, p in zip(*(part[k].to_pylist() for k in ("codes", "n_tokens", "position")))]
            yield pa.record_batch([part["doc_id"], part["position"], pa.array(found, pa.int64())],
                                  ["doc_id", "position", "token"])

    asked = positions.select(F.col("doc_id").cast("bigint"), F.col("position").cast("bigint"))
    return (asked.join(store.select("doc_id", "n_tokens", "codes"), "doc_id")
            .mapInArrow(look_up, "doc_id bigint, position bigint, token bigint"))
