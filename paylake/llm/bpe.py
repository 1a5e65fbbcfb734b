"""BPE encoding by speculation: propose tokens greedily, verify them, merge only what fails.

For every new word the longest vocabulary entries are proposed from left to right. A row
of tokens is what byte-pair merging gives exactly when each two neighbours would stay
apart if merged on their own, so all neighbours of a batch of words are tested together
with array operations. Only words with a neighbour that fails are merged step by step.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.tokens import ChunkCache, slices

CACHED_CHUNKS = 200_000  # some 30 MB in each Python worker
NEVER = np.int64(2**62)
SHORT = 40  # letters of a word that is merged together with others
WORD_END = "\n"  # stands for the word-end suffix; byte-level text never holds a line break
# Characters on which Python and the tokenizer agree about case, letters and composition.
PLAIN = re.compile(r"[!-~¡-ĮıĲ-ž]*")


class SpeculativeBpe:
    """Encoder and decoder for a tokenizers file with a word-level BPE model.

    Follows the file's added tokens, normalizer, split and merges; decoding joins the
    vocabulary's entries by blanks, as the library does for a file without a decoder.
    """

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import regex
        from tokenizers import Tokenizer

        spec = json.loads(content)
        model = spec["model"]
        # The library only normalizes and splits unusual texts, so it needs no vocabulary.
        self._library = Tokenizer.from_str(json.dumps({**spec, "added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}}))
        suffix = model["end_of_word_suffix"]
        self._split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")").split
        own = lambda s: s.removesuffix(suffix) + WORD_END if s.endswith(suffix) and s != suffix else s
        self._ids = {own(s): i for s, i in model["vocab"].items() if s not in self._added}
        self._longest: dict[str, int] = {}  # length of the longest entry by its first two letters
        for s in self._ids:
            self._longest[s[:2]] = max(len(s), self._longest.get(s[:2], 1))
        self._size = max([*model["vocab"].values(), *self._added.values()]) + 1
        self.strings = [""] * self._size
        for s, i in [*model["vocab"].items(), *self._added.items()]:
            self.strings[i] = s
        self.decimals = [str(i) for i in range(self._size)]
        self._bytes = _byte_letters()
        self._load_merges([m.split(" ") if isinstance(m, str) else m for m in model["merges"]], own)
        self._cache = ChunkCache(self._encode_chunks, [m.lower() for m in self._added], CACHED_CHUNKS)

    def _load_merges(self, merges: list, own) -> None:
        left = np.array([self._ids[own(a)] for a, _ in merges], np.int64)
        right = np.array([self._ids[own(b)] for _, b in merges], np.int64)
        made = np.array([self._ids[own(a + b)] for a, b in merges], np.int64)
        rank = np.arange(len(merges), dtype=np.int64)
        self._made = made
        self._merge = dict(zip((left * self._size + right).tolist(), range(len(merges))))  # ranks of pairs
        order = np.argsort(left * self._size + right)
        self._pairs, self._pair_rank = (left * self._size + right)[order], rank[order]
        self._born = np.full(self._size, -1, np.int64)  # rank of the merge that makes a token
        self._left, self._right = np.arange(self._size), np.arange(self._size)
        self._born[made], self._left[made], self._right[made] = rank, left, right
        # A token may be proposed if merging its own text gives it back: its parts do so,
        # and stay apart until the merge that joins them.
        sound = np.ones(self._size, bool)
        apart = self._stay_apart(left, right, until=rank)
        for a, b, c, ok in zip(left.tolist(), right.tolist(), made.tolist(), apart.tolist()):
            sound[c] = ok and sound[a] and sound[b]
        self._sound = sound

    def _stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the texts of tokens a and b in one word leaves the border between them.

        Walks back in time from the finished tokens: at each step the part next to the
        border that was made last is undone. The border falls if the two parts that face
        each other at some time have a merge of lower rank than the merge that takes one
        of them away; merges of equal rank run from left to right. ``until`` looks only at
        the time before merges of that rank.
        """
        a, b = a.copy(), b.copy()
        end_a = np.full(len(a), NEVER) if until is None else until.copy()
        end_b = end_a.copy()
        apart, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * self._size + y
            at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
            rank = np.where(self._pairs[at] == key, self._pair_rank[at], NEVER)
            limit_b = end_b[open_]
            falls = (rank < end_a[open_]) & ((rank < limit_b) | ((rank == limit_b) & (limit_b < NEVER)
                                                                 & (until is None)))
            apart[open_[falls]] = False
            undo_b = self._born[y] >= self._born[x]
            alive = ~falls & (np.maximum(self._born[x], self._born[y]) >= 0)
            i = open_[alive & undo_b]
            end_b[i], b[i] = self._born[b[i]], self._left[b[i]]
            i = open_[alive & ~undo_b]
            end_a[i], a[i] = self._born[a[i]], self._right[a[i]]
            open_ = open_[alive]
        return apart

    def _propose(self, word: str) -> list[int]:
        """Longest entries from left to right; -1 where the vocabulary has none."""
        ids, out, at, n, longest = self._ids, [], 0, len(word), self._longest
        while at < n:
            for end in range(min(n, at + longest.get(word[at : at + 2], 1)), at, -1):
                if end != n - 1 and (i := ids.get(word[at:end])) is not None:
                    out.append(i)
                    at = end
                    break
            else:
                return [-1]
        return out

    def _merge_word(self, word: str) -> list[int]:
        """Exact merging: the pair of lowest rank first, the leftmost among equals."""
        units = [*word[:-2], word[-2:]]
        ids = [self._ids.get(u, -1) for u in units]
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        rank_of = lambda a, b: self._merge.get(a * self._size + b) if a >= 0 and b >= 0 else None
        heap = [(m, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := rank_of(ids[i], ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self._made[rank]), -2, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k, right in ((before[i], i), (i, after[i])):
                if k >= 0 and right >= 0 and (m := rank_of(ids[k], ids[right])) is not None:
                    heapq.heappush(heap, (m, k, ids[k], ids[right]))
        return [i for i in ids if i >= 0]

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Ranks of the merges of tokens a and b; NEVER where there is none."""
        key = a * self._size + b
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where((self._pairs[at] == key) & (b >= 0), self._pair_rank[at], NEVER)

    def _merge_short(self, words: list[str]) -> list[list[int]]:
        """As ``_merge_word``, with the next merge of every word in one go."""
        sizes = np.array([len(w) - 1 for w in words])
        ids = np.full((len(words), sizes.max(initial=0) + 1), -1)
        letter = self._ids.get
        ids[np.arange(ids.shape[1]) < sizes[:, None]] = np.fromiter(
            (letter(u, -1) for w in words for u in (*w[:-2], w[-2:])), np.int64, int(sizes.sum()))
        rank, out, open_ = self._ranks(ids[:, :-1], ids[:, 1:]), np.full(ids.shape, -1), np.arange(len(words))
        while True:
            at = rank.argmin(axis=1)
            least = rank[np.arange(len(at)), at]
            ready = least == NEVER
            out[open_[ready], : ids.shape[1]] = ids[ready]
            if ready.all():
                break
            ids, rank, open_, at, least = (x[~ready] for x in (ids, rank, open_, at, least))
            row, behind = np.arange(len(at)), np.arange(ids.shape[1] - 1) > at[:, None]
            ids = np.where(behind, ids[:, 1:], ids[:, :-1])  # each word has one token less now
            rank = np.where(behind[:, :-1], rank[:, 1:], rank[:, :-1])
            ids[row, at] = self._made[least]
            rank[row, at] = self._ranks(ids[row, at], ids[row, at + 1])
            row, at = row[at > 0], at[at > 0]
            rank[row, at - 1] = self._ranks(ids[row, at - 1], ids[row, at])
        left = out >= 0
        flat, ends = out[left].tolist(), np.cumsum(left.sum(axis=1)).tolist()
        return [flat[i:j] for i, j in zip([0, *ends], ends)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of byte-level words, each closed by ``WORD_END``."""
        proposed = [self._propose(w) for w in words]
        flat = np.fromiter((i for p in proposed for i in p), np.int64)
        word = np.repeat(np.arange(len(words)), [len(p) for p in proposed])
        bad = np.zeros(len(words), bool)
        bad[word[(flat < 0) | ~self._sound[flat]]] = True
        inside = np.flatnonzero(word[:-1] == word[1:])
        inside = inside[~bad[word[inside]]]
        pairs, back = np.unique(flat[inside] * self._size + flat[inside + 1], return_inverse=True)
        bad[word[inside[~self._stay_apart(pairs // self._size, pairs % self._size)[back]]]] = True
        failed = np.flatnonzero(bad).tolist()
        short = [i for i in failed if len(words[i]) <= SHORT]
        for i, ids in zip(short, self._merge_short([words[i] for i in short]) if short else []):
            proposed[i] = ids
        for i in failed:
            if len(words[i]) > SHORT:
                proposed[i] = self._merge_word(words[i])
        return proposed

    def _words(self, text: str) -> list[str]:
        """Byte-level words of a text without added tokens."""
        if text.isascii() and PLAIN.fullmatch(text):
            return [w + WORD_END for w in self._split(text.lower())]
        if PLAIN.fullmatch(text):
            letters = self._bytes
            return ["".join([letters[b] for b in w.encode()]) + WORD_END for w in self._split(text.lower())]
        text = self._library.normalizer.normalize_str(text)
        return [w + WORD_END for w, _ in self._library.pre_tokenizer.pre_tokenize_str(text)] if text else []

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        rows = []
        for chunk in chunks:
            parts = self._cut(chunk) if "<" in chunk else [chunk]
            rows.append([x for part in parts for x in ([part] if part in self._added else self._words(part))])
        words = list({w for row in rows for w in row if w[-1] == WORD_END})
        encoded = self.encode_words(words) if words else []
        packed = np.fromiter(itertools.chain.from_iterable(encoded), "<u4").tobytes()
        ends = [4 * n for n in itertools.accumulate(map(len, encoded))]
        ids = {s: np.array([i], "<u4").tobytes() for s, i in self._added.items()}
        ids.update(zip(words, [packed[i:j] for i, j in zip([0, *ends], ends)]))
        return [b"".join([ids[w] for w in row]) for row in rows]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(x, "<u4") for x in self._cache.encode(texts)]

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=1)
def bpe_encoder(content: str) -> SpeculativeBpe:
    """The encoder of a tokenizers file, kept by a Python worker for the tasks that follow."""
    return SpeculativeBpe(content)


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next free one from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in shown else next(free)) for b in range(256)]


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """All columns of ``documents`` but ``text``, with ``n_tokens`` and the packed ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. A null or blank text has none.
    Columns named ``n_tokens`` or ``ids`` are replaced.
    """
    kept = documents.drop("n_tokens", "ids").withColumn("text", F.col("text").cast("string"))
    names = [c for c in kept.columns if c != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_encoder(tokenizer)
        for part in slices(batches):
            ids = bpe.encode([t or "" for t in part["text"].to_pylist()])
            yield pa.record_batch([*(part[c] for c in names), pa.array(map(len, ids), pa.int64()),
                                   pa.array([x.tobytes() for x in ids], pa.binary())], [*names, "n_tokens", "ids"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text"),
                        "n_tokens bigint", "ids binary"])
    return kept.mapInArrow(encode, schema)


def round_trip_digest(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: ``n_tokens`` and SHA-256 digests of its decimal ids and of the decoded text.

    Ids are joined by one blank. A null text counts as empty. Repeated rows repeat.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_encoder(tokenizer)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for part in slices(batches):
            ids = bpe.encode([t or "" for t in part["text"].to_pylist()])
            yield pa.record_batch(
                [part["doc_id"], pa.array(map(len, ids), pa.int64()),
                 pa.array([sha(" ".join(map(bpe.decimals.__getitem__, x.tolist()))) for x in ids], pa.string()),
                 pa.array([sha(bpe.decode(x)) for x in ids], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"))
