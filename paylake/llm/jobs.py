"""Corpus jobs over a lake folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Texts are always read whole. Jobs that write files put them in a fresh folder inside the
session's ``spark.checkpoint.dir``. Tokenizer files come from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from paylake.llm import bpe, jaccard, language, licenses, mixing, repeats, search, token_store, topk
from paylake.llm.tokens import tokenizer_json
from paylake.session import new_work_dir
from paylake.sources.tables import load_table


def store_tokens(spark, data_dir):
    """Writes all documents to a token store and returns what it holds per document."""
    path = new_work_dir(spark, "token-store")
    token_store.write_token_store(load_table(spark, data_dir, "documents"), path, tokenizer_json())
    return token_store.store_digest(spark, path)


def bpe_round_trip(spark, data_dir):
    """Encodes and decodes all documents and returns digests of both."""
    return bpe.round_trip_digest(load_table(spark, data_dir, "documents"), tokenizer_json())


def nearest_vectors(spark, data_dir):
    """The five nearest embeddings of every 50th vector, by exact integer inner product."""
    vectors = topk.quantised(load_table(spark, data_dir, "embeddings"))
    return topk.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def mix_documents(spark, data_dir):
    """How often the target mix takes each document, with its source's size and target."""
    return mixing.mix_sources(mixing.document_sizes(load_table(spark, data_dir, "documents"))).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def predict_languages(spark, data_dir):
    """Predicted language of all documents, learned from three quarters of the labelled ones."""
    documents = load_table(spark, data_dir, "documents")
    out = language.held_out(F.col("doc_id"))
    model = language.train(documents.filter(~out).select("text", "lang"))
    return language.predict(documents.select("doc_id", out.alias("held_out"), "text"), model)


def scan_licenses(spark, data_dir):
    """Licence notices in all documents, by paragraph and licence family."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan(documents, licenses.train(documents))


def near_duplicates(spark, data_dir):
    """Groups of near duplicates among all documents, by shared five-word shingles."""
    return jaccard.near_duplicates(load_table(spark, data_dir, "documents"))


def search_benchmark(spark, data_dir):
    """The twenty documents that match each benchmark item best, by its words."""
    return search.rank_documents(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def remove_repeats(spark, data_dir):
    """What stays of each document without passages of 200 bytes or more that stand elsewhere too."""
    return repeats.remove_repeats(load_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
