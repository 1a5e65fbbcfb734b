"""Token counts: document lengths read off flat token files that have no index.

A flat file is nothing but token ids of two bytes, each document closed by an end id.
Files are read in blocks; every block is searched for end ids with one vector comparison,
and a running maximum over the blocks' last end ids tells each block where the document
that it opens with began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.tokens import library_encoder, slices

END_ID = 0xC280  # above the vocabulary, so that no text holds it
ID_TYPE = ">u2"
BLOCK_TOKENS = 1 << 18


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Writes the ids of every ``text`` to flat files, one per partition.

    A null text counts as empty and leaves only its end id. Spark's text writer lays down
    the bytes: a line is a document's ids, and the line separator is the end id, whose two
    bytes must be a character in UTF-8. The vocabulary must end below it.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer, ID_TYPE)
        for part in slices(batches):
            yield pa.record_batch([pa.array(encoder([t or "" for t in part["text"].to_pylist()]), pa.binary())], ["ids"])

    (documents.select(F.col("text").cast("string")).mapInArrow(encode, "ids binary")
     .select(F.col("ids").cast("string").alias("value"))
     .write.option("lineSep", end_id.to_bytes(2, "big").decode("utf-8")).text(path))


def count_document_tokens(spark: SparkSession, path: str, end_id: int = END_ID,
                          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the flat files under ``path``, in the order they are stored.

    Returns ``file`` (its name), ``ordinal`` (from 0 in the file), ``start`` (position of
    the first token), ``n_tokens`` (with the end id) and ``closed``: false for tokens at
    the end of a file that no end id follows. Empty files have no rows; bytes that do not
    fill an id at the end of a file are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            content = part["content"][0].as_buffer()
            ids = np.frombuffer(content, ID_TYPE, content.size // 2)
            for at in range(0, len(ids), block_tokens):
                ends = np.flatnonzero(ids[at : at + block_tokens] == end_id) + at + 1
                tail = at + block_tokens >= len(ids) and ids[-1] != end_id
                yield pa.record_batch(
                    [part["file"], pa.array([at], pa.int64()), pa.array([np.append(ends, len(ids)) if tail else ends],
                                                                        pa.list_(pa.int64())), pa.array([tail])],
                    ["file", "at", "ends", "tail"])

    files = spark.read.format("binaryFile").load(path).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    blocks = files.mapInArrow(search, "file string, at bigint, ends array<bigint>, tail boolean")
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.select(
        "file", "ends", "tail",
        F.coalesce(F.max(F.element_at("ends", F.when(F.size("ends") > 0, -1))).over(before), F.lit(0)).alias("open"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("seen"))
    starts = F.concat(F.array("open"), F.col("ends"))
    return (stitched.select("file", "seen", "tail", F.size("ends").alias("n"), starts.alias("starts"),
                            F.posexplode("ends").alias("i", "end"))
            .select("file", (F.col("seen") + F.col("i")).alias("ordinal"),
                    F.get("starts", F.col("i")).alias("start"),
                    (F.col("end") - F.get("starts", F.col("i"))).alias("n_tokens"),
                    (~(F.col("tail") & (F.col("i") == F.col("n") - 1))).alias("closed")))
