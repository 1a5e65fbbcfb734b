"""Corpus pipeline: from raw documents to token ids for training.

Documents in no recognised language go, one of each group of near duplicates stays, the
sources are mixed to their target weights, and what is left is encoded. Each stage takes
``(spark, docs, data_dir)`` and works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import bpe, jaccard, language, mixing
from paylake.llm.tokens import stored, tokenizer_json
from paylake.sources.tables import load_table

BROADCAST_IDS = 2_000_000
TEXTS_AT_ONCE = 256


def _small_batches(spark: SparkSession) -> None:
    """Sends few rows at a time to Python, for the rest of the session.

    Rows hold whole texts, and an executor keeps several batches outside its heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sets ``lang`` to the predicted language and drops documents that have none.

    The model learns from the labels that the documents bring. Without any, ``lang`` stays
    as it is and only documents without letters go.
    """
    _small_batches(spark)
    model = language.train(docs.select("text", "lang"))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predicted = language.predict(docs, model, keep_text=True)
    return (predicted.filter(F.col("lang_pred") != language.UNKNOWN)
            .withColumn("lang", F.col("lang_pred")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Of rows that repeat both id and text one stays.
    """
    _small_batches(spark)
    ids = jaccard.near_duplicates(docs).groupBy("doc_id").agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("dropped"), F.count(F.lit(1)).alias("rows"))
    ids = stored(ids.filter("dropped or rows > 1").select("doc_id", "dropped"), "dropped")
    dropped, repeated = ids.filter("dropped").select("doc_id"), ids.filter("not dropped").select("doc_id")
    alone = repeated.isEmpty()
    if ids.count() <= BROADCAST_IDS:  # else the texts are shuffled to meet the ids
        ids, dropped, repeated = map(F.broadcast, (ids, dropped, repeated))
    if alone:
        return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    once = docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns).union(once)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats each document as often as the target mix takes it, which may be never."""
    copies = mixing.mix_sources(mixing.document_sizes(docs)).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    return (docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select(docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces the text by its token ids."""
    _small_batches(spark)
    return bpe.encode_documents(docs, tokenizer_json())


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode_texts", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a lake folder, each stored before the next."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
