"""Language identification with a string kernel.

Two texts are as alike as the letter n-grams that both have: the blended-spectrum presence
kernel counts common n-grams of one to three bytes, scaled by the texts' own counts. The
kernel is approximated through landmark texts (Nyström) and one ridge regression per
language is solved on a bounded sample. A batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.tokens import slices

FEATURES = 1 << 14  # n-grams are hashed to so many presence flags
ORDERS = 3
SAMPLE_ROWS = 3000  # labelled texts that the model is fitted on, over all languages
LEAST_ROWS = 15  # of each language, if it has them, however many languages there are
LANDMARKS = 96
RIDGE = 1e-2
TEXTS_AT_ONCE = 64  # their flags take FEATURES numbers each
UNKNOWN = "und"

# Everything in ASCII but letters becomes a blank.
BLANKED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def presence(texts: list[str]) -> np.ndarray:
    """Flags (texts by FEATURES) of the n-grams that each text has, upper and lower case alike."""
    flags = np.zeros((len(texts), FEATURES), np.uint8)
    for row, text in zip(flags, texts):
        words = text.lower().encode("utf-8", "replace").translate(BLANKED).split()
        data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
        gram = np.zeros(len(data), np.uint32)
        for order in range(min(ORDERS, len(data))):
            gram = gram[: len(data) - order] * np.uint32(257) + data[order:] + np.uint32(1)
            row[gram * np.uint32(0x9E3779B1) >> np.uint32(18)] = 1
    return flags


@dataclass(frozen=True)
class LanguageModel:
    """Landmarks' n-gram flags (FEATURES by landmarks), scaled, and the languages' weights."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, flags: np.ndarray) -> np.ndarray:
        """About 1 for a text's own language and -1 for others (texts by languages)."""
        return _kernel(flags, self.landmarks) @ self.weights


def _scaled(flags: np.ndarray) -> np.ndarray:
    return flags.astype(np.float32) / np.sqrt(np.maximum(flags.sum(axis=1, dtype=np.float32), 1))[:, None]


def _kernel(flags: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    out = np.empty((len(flags), landmarks.shape[1]), np.float32)
    for at in range(0, len(flags), TEXTS_AT_ONCE):
        out[at : at + TEXTS_AT_ONCE] = _scaled(flags[at : at + TEXTS_AT_ONCE]) @ landmarks
    return out


def fit_model(flags: np.ndarray, labels: list[str]) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, through evenly drawn landmarks."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0), np.float32))
    codes = np.searchsorted(languages, labels)
    nth = np.zeros(len(labels), int)
    for code in range(len(languages)):
        nth[codes == code] = np.arange((codes == code).sum())
    chosen = np.lexsort((codes, nth))[: max(LANDMARKS, 2 * len(languages))]
    landmarks = np.ascontiguousarray(_scaled(flags[chosen]).T)
    values, vectors = np.linalg.eigh(_kernel(flags[chosen], landmarks).astype(np.float64))
    kept = values > values[-1] * 1e-6
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    features = _kernel(flags, landmarks) @ to_features
    wanted = np.where(codes[:, None] == np.arange(len(languages)), 1.0, -1.0)
    even = (1 / np.bincount(codes))[codes][:, None]  # every language counts the same
    solved = np.linalg.solve((features * even).T @ features + RIDGE * np.eye(features.shape[1]), (features * even).T @ wanted)
    return LanguageModel(languages, landmarks, (to_features @ solved).astype(np.float32))


def train(labelled: DataFrame) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of rows drawn by a hash of the text.

    About SAMPLE_ROWS rows are shared evenly among all labels; with very many labels the
    sample grows, so that each has about LEAST_ROWS. Only their n-gram flags reach the driver. Rows without label or
    letters are passed over; without any left the model knows no language.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    counts = rows.groupBy("lang").count().collect()
    each = max(SAMPLE_ROWS // max(len(counts), 1), LEAST_ROWS)
    shares = labelled.sparkSession.createDataFrame([(lang, min(1.0, each / count)) for lang, count in counts], "lang string, share double")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, TEXTS_AT_ONCE):
            found = [(t, lang) for t, lang in zip(part["text"].to_pylist(), part["lang"].to_pylist()) if has_letter(t)]
            flags = np.packbits(presence([t for t, _ in found]), axis=1)
            yield pa.record_batch([pa.array([lang for _, lang in found], pa.string()),
                                   pa.array([f.tobytes() for f in flags], pa.binary())], ["lang", "flags"])

    # Sorted, so that the model does not depend on how rows were dealt out.
    sample = sorted((r.lang, bytes(r.flags)) for r in rows.join(F.broadcast(shares), "lang").filter(drawn).select("text", "lang").mapInArrow(flag, "lang string, flags binary").collect())
    flags = np.unpackbits(np.frombuffer(b"".join(f for _, f in sample), np.uint8)).reshape(len(sample), FEATURES)
    return fit_model(flags, [lang for lang, _ in sample])


def predict(documents: DataFrame, model: LanguageModel, keep_text: bool = False) -> DataFrame:
    """All columns of ``documents``, ``text`` only if asked for, with ``lang_pred`` and ``score`` from 0 to 1.

    A null text, one without letters and, if the model knows no language, every text gets
    ``und`` and score 0. Columns of those names are replaced; repeated rows stay.
    """
    kept = [f for f in documents.schema if f.name not in ("lang_pred", "score") and (keep_text or f.name != "text")]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for part in slices(batches, TEXTS_AT_ONCE):
            texts = part["text"].to_pylist()
            known = np.array([has_letter(t) and bool(model.languages) for t in texts], bool)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if known.any():
                scores = model.scores(presence([t for t, k in zip(texts, known) if k]))
                best[known] = scores.argmax(axis=1)
                score[known] = np.clip((scores.max(axis=1) + 1) / 2, 0, 1)
            yield pa.record_batch([*(part[f.name] for f in kept), pa.array(names[best], pa.string()), pa.array(score)],
                                  [*(f.name for f in kept), "lang_pred", "score"])

    return (documents.select(*(f.name for f in kept if f.name != "text"), F.col("text").cast("string"))
            .mapInArrow(identify, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                                             "lang_pred string", "score double"])))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that training leaves out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
