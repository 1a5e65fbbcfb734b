"""N-gram Jaccard join: all documents whose sets of word shingles overlap enough.

Two sets with a Jaccard likeness of 0.75 or more must share several of their first
shingles in any fixed order. The order here puts shingles of many documents last, so few
documents meet by chance. Documents with equal sets, and then those of equal size that
would meet others by the very same shingles, are collapsed into groups. Only pairs of groups that
share enough first shingles are looked into, and their members' whole sets decide.

Among near copies not every pair is looked at. Each document is first compared with one
pivot, such as the text that the copies were edited from. Two documents of one pivot that
are not joined through it can only be linked if they share much of what sets them apart from
it; so only such pairs follow.
The connected components are those of all links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.components import connected_components
from paylake.llm.tokens import slices, stored

SHINGLE_WORDS = 5
BITS = 48  # of a shingle's hash
EARLY = int(0.4 * 2**BITS)  # shingles below come first in the order
FREQUENT = 50  # documents from which an early shingle comes after the other early ones
COMMON_SHARE = 0.01  # of all documents: very common shingles come last; 100 times a text's size at most
LEAST_COMMON = 20  # documents that have a very common shingle
BUCKETS = 1 << 18  # in which very common shingles are looked for
ALIKE = 500  # members with one shingle that their leader lacks, from which they get a leader of their own
SALTS = 64
PIECE = 1 << 18  # bytes of text hashed at a time
BROADCAST_IDS = 4_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(PIECE, _BASE))
_INVERSE = np.cumprod(np.full(PIECE, np.uint64(pow(int(_BASE), -1, 2**64))))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words: bytes times powers of the base by place, as differences of running sums.

    Works on pieces of PIECE bytes, so that a text of any length needs little memory.
    """
    out, i = np.zeros(len(starts), np.uint64), 0
    while i < len(starts):
        j, at = int(np.searchsorted(ends, starts[i] + PIECE, side="right")), starts[i]
        if j <= i:  # a single word longer than a piece
            out[i] = int.from_bytes(hashlib.blake2b(data[at : ends[i]].tobytes(), digest_size=8).digest(), "little")
            i += 1
            continue
        piece = data[at : ends[j - 1]].astype(np.uint64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum((piece + np.uint64(1)) * _POWERS[: len(piece)])])
        out[i:j] = (sums[ends[i:j] - at] - sums[starts[i:j] - at]) * _INVERSE[starts[i:j] - at]
        i = j
    return _mix(out)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Per text the ascending hashes of its distinct shingles of SHINGLE_WORDS words.

    A-Z count as a-z. A text of fewer words has one shingle of all its words, and one
    without words (or null) has none.
    """
    coded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b" " + b" ".join(coded) + b" ", np.uint8)
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in texts]
    words = _word_hashes(data, starts, ends)
    text_ends = np.cumsum([len(c) + 1 for c in coded])
    first = np.concatenate([[0], np.searchsorted(starts, text_ends, side="right")])
    rolled = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * _BASE + words[k : k + len(rolled)]
    rolled = _mix(rolled) >> np.uint64(64 - BITS)
    out = []
    for i, j in zip(first[:-1].tolist(), first[1:].tolist()):
        if j - i >= SHINGLE_WORDS:
            out.append(np.unique(rolled[i : j - SHINGLE_WORDS + 1]))
        else:
            whole = np.full(min(j - i, 1), j - i, np.uint64)
            for word in words[i:j]:
                whole = whole * _BASE + word
            out.append(_mix(whole) >> np.uint64(64 - BITS))
    return out


def _pack(shingles: np.ndarray) -> bytes:
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : BITS // 8].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // (BITS // 8), 8), np.uint8)
    out[:, : BITS // 8] = np.frombuffer(packed, np.uint8).reshape(-1, BITS // 8)
    return out.view("<u8").ravel()


def _common_shingles(documents: DataFrame) -> np.ndarray:
    """Shingles that stand in COMMON_SHARE of all documents, and in LEAST_COMMON or more.

    The texts are read twice. First each task counts its shingles by buckets. A shingle with such a
    share of all documents has it in some task too, so it is in a bucket that is as full there. Then
    the shingles of these buckets are counted one by one.
    """
    n = documents.count()
    least = max(COMMON_SHARE * n, LEAST_COMMON)

    def full_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, read = np.zeros(BUCKETS, np.int64), 0
        for part in slices(batches):
            found = np.concatenate(shingle_sets(part["text"].to_pylist()))
            met += np.bincount((found % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
            read += part.num_rows
        yield pa.record_batch([pa.array(np.flatnonzero((met > 0) & (met * n >= least * read)))], ["bucket"])

    full = np.zeros(BUCKETS, bool)
    full[[r[0] for r in documents.select("text").mapInArrow(full_buckets, "bucket bigint").distinct().collect()]] = True

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = np.concatenate(shingle_sets(part["text"].to_pylist()))
            found, met = np.unique(found[full[(found % np.uint64(BUCKETS)).astype(np.int64)]], return_counts=True)
            yield pa.record_batch([pa.array(found.astype(np.int64)), pa.array(met)], ["shingle", "met"])

    if not full.any():
        return np.zeros(0, np.uint64)
    rows = (documents.select("text").mapInArrow(counted, "shingle bigint, met bigint").groupBy("shingle").agg(F.sum("met").alias("met"))
            .filter(F.col("met") >= least).select("shingle").collect())
    return np.array(sorted(r[0] for r in rows), np.uint64)


def _needed(n: int) -> int:
    """How many first shingles of a set of n must be looked at to meet the count in ``_shared``."""
    return n - (3 * n + 3) // 4 + 1 + n // 20


def _among(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return np.zeros(len(shingles), bool)
    return common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles


def _first_shingles(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """Rows (``shingle``, ``doc_id``) of first shingles, and one row ``about`` each document.

    Shingles that only one document has are dropped.
    """
    about_type = pa.struct([("n", pa.int32()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("early", pa.int32())])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids, about, taken, salts = np.asarray(part["doc_id"]), [], [], []
            for doc_id, s in zip(ids.tolist(), shingle_sets(part["text"].to_pylist())):
                n = len(s)
                last = _among(s, common)
                own, early = s[~last], int(np.searchsorted(s[~last], EARLY))
                own = own[: max(early, _needed(n))]
                rest = s[last][: max(_needed(n) - len(own), 0)]
                taken.append(np.concatenate([own, rest]))
                salts.append(np.repeat([0, 1 + doc_id % SALTS], [len(own), len(rest)]))
                keys = [int(_mix(x + np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for k, x in ((1, s), (2, s))]
                about.append({"n": n, "set_a": keys[0], "set_b": keys[1], "early": early})
            sizes = [len(t) for t in taken]
            shingles = np.concatenate([*taken, _mix(ids.astype(np.uint64)) >> np.uint64(1)]).astype(np.int64)
            yield pa.record_batch([
                pa.array(shingles), pa.array(np.concatenate([*salts, np.full(len(ids), -1)]).astype(np.int32)),
                pa.array(np.concatenate([np.repeat(ids, sizes), ids])),
                pa.concat_arrays([pa.nulls(sum(sizes), about_type), pa.array(about, about_type)])],
                ["shingle", "salt", "doc_id", "about"])

    rows = documents.mapInArrow(emit, "shingle bigint, salt int, doc_id bigint, "
                                      "about struct<n:int,set_a:bigint,set_b:bigint,early:int>")
    met = F.count(F.lit(1)).over(Window.partitionBy("shingle", "salt"))
    return stored(rows.withColumn("met", met).filter("met > 1 or salt <> 0").drop("met"), "first-shingles")


def _candidates(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """First shingles of distinct sets that could have a partner: ``shingle``, ``doc_id``, ``n``.

    Early shingles of more than FREQUENT documents are ``late``. ``short`` is how many
    shingles a set needs besides its other early ones; sets that need none lose their late ones.
    """
    own = rows.filter("salt >= 0").select("shingle", "salt", "doc_id").join(sets, "doc_id")
    counted = own.join(own.groupBy("shingle").agg(F.count(F.lit(1)).alias("met")).filter("met > 1"), "shingle")
    held = stored(counted.withColumn("late", (F.col("met") > FREQUENT) & (F.col("salt") == 0) & (F.col("shingle") < EARLY)), "shared")
    needed = F.expr("n - (3 * n + 3) div 4 + 1 + n div 20")
    keep = (held.groupBy("doc_id", "n", "early").agg(F.count_if("late").alias("lates"), F.count(F.lit(1)).alias("all"))
            .withColumn("short", F.greatest(needed - F.col("early") + F.col("lates"), F.lit(0)).cast("int"))
            .filter(F.when(F.col("short") > 0, F.col("all")).otherwise(F.col("all") - F.col("lates")) >= F.expr("1 + 3 * n div 80"))
            .select("doc_id", "short"))
    return stored(held.join(keep, "doc_id").filter("short > 0 or not late")
                  .select("shingle", "salt", "late", "doc_id", "n", "short"), "candidates")


def _completed(shared: DataFrame, sets: DataFrame, common: np.ndarray) -> DataFrame:
    """The candidates' first shingles, where ``short`` sets take the rarest ones that they have.

    So a passage that many documents hold brings together only those that consist of little else.
    """
    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [s[(s >= EARLY) & ~_among(s, common)] for s in map(_unpack, part["shingles"].to_pylist())]
            at = pa.array(np.repeat(np.arange(len(found)), [len(s) for s in found]))
            yield pa.record_batch([pa.array(np.concatenate(found).astype(np.int64)), *(part[c].take(at) for c in ("doc_id", "n", "short"))],
                                  ["shingle", "doc_id", "n", "short"])

    short = shared.filter("short > 0")
    asked = short.select("doc_id", "n", "short").distinct()
    rest = stored(sets.join(asked, "doc_id").select("doc_id", "n", "short", "shingles")
                  .mapInArrow(others, "shingle bigint, doc_id bigint, n int, short int")
                  .union(short.filter("late").select("shingle", "doc_id", "n", "short")), "other-shingles")
    met = rest.groupBy("shingle").agg(F.count(F.lit(1)).alias("met"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("met", "shingle"))
    rarest = rest.join(met, "shingle").withColumn("place", place).filter("place <= short and met > 1")
    settled = shared.filter((F.col("short") == 0) | (F.col("salt") > 0) | ((F.col("shingle") < EARLY) & ~F.col("late")))
    return settled.select("shingle", "doc_id", "n").union(rarest.select("shingle", "doc_id", "n"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) by their whole sets: whether they are ``linked``, how many shingles
    are ``common``, the ``extra`` ones of ``a`` and those ``missing`` in it.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            linked, common, extra, missing = [], [], [], []
            for x, y in zip(part["set_a"].to_pylist(), part["set_b"].to_pylist()):
                x, y = _unpack(x), _unpack(y)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                met = y[at] == x
                common.append(int(met.sum()))
                linked.append(100 * common[-1] >= 75 * (len(x) + len(y) - common[-1]))
                extra.append(x[~met].astype(np.int64))
                missing.append(np.delete(y, at[met]).astype(np.int64))
            yield pa.record_batch([part["a"], part["b"], pa.array(linked, pa.bool_()), pa.array(common, pa.int32()),
                                   *(pa.array(x, pa.list_(pa.int64())) for x in (extra, missing))],
                                  ["a", "b", "linked", "common", "extra", "missing"])

    pairs = stored(pairs.select("a", "b"), "pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if asked.count() <= BROADCAST_IDS:  # then only the sets that are asked for are shuffled
        sets = sets.join(F.broadcast(asked), "doc_id", "left_semi")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b")
            .mapInArrow(compare, "a bigint, b bigint, linked boolean, common int, extra array<bigint>, missing array<bigint>"))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return stored(_compared(pairs, sets).filter("linked").select("a", "b"), "links")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Component labels (``doc_id``, ``part``) after joining the components that ``links`` connect."""
    ends = (links.join(labels.select(F.col("doc_id").alias("a"), F.col("part").alias("x")), "a")
            .join(labels.select(F.col("doc_id").alias("b"), F.col("part").alias("y")), "b")
            .filter("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")))
    roots = connected_components(ends)
    return stored(labels.join(roots, labels["part"] == roots["node"], "left")
                  .select("doc_id", F.coalesce("root", "part").alias("part")), "labels")


def _divided(rows: DataFrame, key: str, salts: int = 1) -> DataFrame:
    """The rows whose ``key`` has documents of several components (``part``); each key's rows are dealt to ``salts`` tasks."""
    several = rows.groupBy(key).agg(F.min("part").alias("x"), F.max("part").alias("y")).filter("x <> y").select(key)
    if salts == 1:
        return rows.join(several, key)
    return (rows.withColumn("salt", F.pmod("doc_id", F.lit(salts)))
            .join(several.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>"))), [key, "salt"]).drop("salt"))


def _pivots(rows: DataFrame) -> DataFrame:
    """For each document (``a``) the pivot (``b``) with which it shares the most first shingles.

    Each shingle's pivot is its document whose first shingles the most others have.
    """
    met = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("met"))
    central = rows.join(met, "shingle").groupBy("doc_id").agg((F.sum("met") / F.max("n")).alias("central"))
    pivots = rows.join(central, "doc_id").groupBy("shingle").agg(
        F.max_by(F.struct(F.col("doc_id").alias("b"), F.col("n").alias("m")), F.struct("central", "doc_id")).alias("p")).select("shingle", "p.*")
    return (rows.join(pivots, "shingle").filter("doc_id <> b and 4 * n >= 3 * m and 4 * m >= 3 * n")
            .groupBy("doc_id", "b").count().groupBy(F.col("doc_id").alias("a")).agg(F.max_by("b", F.struct("count", "b")).alias("b")))


def _pairs_of_one_pivot(near: DataFrame) -> DataFrame:
    """Pairs of different components that a common pivot does not rule out.

    ``near`` has for each document and ``pivot`` their sizes ``n`` and ``m`` and the shingles
    that only one of them has (``apart``). Sets of na and nb shingles are linked when at most
    (na + nb) / 7 are in one of them only. What sets the two apart from each other also sets one
    of them apart from the pivot, so linked documents share much of what sets them apart from it.
    In an order that puts rare ones first, their first common one therefore has enough others
    behind it in both; only pairs with such a one are given.
    """
    apart = near.select("pivot", "doc_id", "part", "n", "m", F.size("apart").alias("d"), F.explode("apart").alias("shingle"))
    met = apart.groupBy("pivot", "shingle").agg(F.count(F.lit(1)).alias("met")).filter("met > 1")
    behind = F.row_number().over(Window.partitionBy("pivot", "doc_id").orderBy(F.desc("met"), F.desc("shingle")))
    # Of two components, one at most is linked with the pivot; the other then is far from it.
    first = stored(apart.join(met, ["pivot", "shingle"]).withColumn("behind", behind)
                   .filter("14 * behind >= 7 * d - n + if(7 * d <= n + m, m, -m)"), "apart")
    side = lambda x: first.select("pivot", "shingle", F.col("doc_id").alias(x), F.col("part").alias("p" + x), F.col("behind").alias("behind_" + x),
                                  F.expr("7 * d - n").alias("far_" + x))
    return (side("a").join(side("b"), ["pivot", "shingle"])
            .filter("a < b and pa <> pb and 14 * least(behind_a, behind_b) >= far_a + far_b").select("a", "b").distinct())


def _links_to_groups(pairs: DataFrame, leads: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the documents of two groups, for each pair (``a``, ``b``) of their leaders.

    Each document of the smaller group is compared with the other group's leader. A group's
    members have their leader's size, so what the leader and a document have in common tells
    how many of the shingles that the leader lacks a member must share with the document
    (``lack``); members that do not differ from their leader by so many are passed over, and only
    those that share one follow. ``members`` has the ``extra`` shingles of each member ``a`` of
    leader ``b``. Where more than ALIKE members have one such shingle, they get a leader of
    their own and are asked again.
    """
    held = leads.groupBy("group").agg(F.count(F.lit(1)).alias("held"))
    sized = pairs.join(held.select(F.col("group").alias("a"), F.col("held").alias("na")), "a").join(
        held.select(F.col("group").alias("b"), F.col("held").alias("nb")), "b")
    asks = (sized.select(F.when(F.expr("na <= nb"), F.col("a")).otherwise(F.col("b")).alias("group"),
                         F.when(F.expr("na <= nb"), F.col("b")).otherwise(F.col("a")).alias("b")).distinct()
            .join(leads, "group").select(F.col("doc_id").alias("a"), "b"))
    differing = lambda compared: stored(compared.select(
        F.col("b").alias("leader"), F.col("a").alias("member"), F.size("extra").alias("differs"), (F.col("common") + F.size("extra")).alias("n"),
        F.explode("extra").alias("shingle")), "differing")
    extra, links = differing(members), None
    while True:
        compared = stored(_compared(asks, sets).drop("missing"), "asked")
        groups = extra.groupBy(F.col("leader").alias("b")).agg(F.max("differs").alias("most"), F.max("n").alias("m"))
        lacking = stored(compared.filter("not linked").join(groups, "b")
                         .withColumn("lack", F.expr("(3 * (common + size(extra) + m) + 6) div 7 - common")).filter("lack <= most")
                         .select("a", F.col("b").alias("leader"), "lack", F.explode("extra").alias("shingle")), "lacking")
        found = compared.filter("linked").select("a", "b")
        links = found if links is None else links.union(found)
        if lacking.isEmpty():
            return links
        key = ["leader", "shingle"]
        usual = stored(extra.groupBy(key).agg(F.count(F.lit(1)).alias("held"), F.min("member").alias("own"))
                       .filter(F.col("held") > ALIKE).select(*key, "own"), "usual")
        some = extra.join(usual, key, "left_anti").alias("m")
        sharing = lacking.alias("x").join(some, (F.col("x.leader") == F.col("m.leader")) & (F.col("x.shingle") == F.col("m.shingle"))
                                          & (F.col("lack") <= F.col("differs")))
        sharing = sharing.groupBy("a", "m.leader", "member", "lack").count().filter("count >= lack").select("a", F.col("member").alias("b")).distinct()
        links = links.union(_linked(sharing, sets))
        asks = stored(lacking.join(usual, key).select("a", F.col("own").alias("b")).distinct(), "asks")
        if asks.isEmpty():
            return links
        under = extra.join(usual, key).filter("member <> own").select(F.col("member").alias("a"), F.col("own").alias("b")).distinct()
        extra = differing(_compared(under, sets))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the own one included.
    Documents without words have no shingles and stay alone, even if repeated; other
    columns are ignored. Rows that repeat a ``doc_id`` give one row each.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    common = _common_shingles(documents)
    rows = _first_shingles(documents, common)
    about = rows.filter("salt = -1").select("doc_id", "about.*")
    equal = stored(about.filter("n > 0").groupBy("n", "set_a", "set_b").agg(
        F.min("doc_id").alias("same_as"), F.first("early").alias("early")), "sets")
    shared = _candidates(rows, equal.select(F.col("same_as").alias("doc_id"), "n", "early"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            packed = [_pack(s) for s in shingle_sets(part["text"].to_pylist())]
            yield pa.record_batch([part["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "shingles"])

    members = stored(shared.select("doc_id", "n").distinct(), "members")
    ids, packing = members.select("doc_id"), "doc_id bigint, shingles binary"
    if members.count() <= BROADCAST_IDS:
        sets = documents.join(F.broadcast(ids), "doc_id", "left_semi").mapInArrow(pack, packing)
    else:
        sets = documents.mapInArrow(pack, packing).join(ids, "doc_id", "left_semi")
    sets = stored(sets.dropDuplicates(["doc_id"]), "whole-sets")

    # Groups: same size and completed shingles, and linked with the group's smallest document.
    # Whoever meets a member then meets the one that stands for the group.
    rows = stored(_completed(shared, sets, common), "completed")
    mixed = F.xxhash64("shingle")
    keyed = stored(rows.groupBy("doc_id", "n").agg(F.sum(F.shiftright(mixed, 32)).alias("key_a"),
                                                   F.sum(mixed.bitwiseAND(F.lit(2**32 - 1))).alias("key_b")), "keys")
    leaders = keyed.groupBy("n", "key_a", "key_b").agg(F.min("doc_id").alias("b"))
    grouped = stored(_compared(keyed.join(leaders, ["n", "key_a", "key_b"]).select(F.col("doc_id").alias("a"), "b").filter("a <> b"), sets)
                     .filter("linked").drop("missing"), "grouped")
    leads = stored(members.select("doc_id").join(grouped.withColumnRenamed("a", "doc_id"), "doc_id", "left")
                   .select("doc_id", F.coalesce("b", "doc_id").alias("group")), "groups")
    rows = stored(rows.join(grouped.select(F.col("a").alias("doc_id")), "doc_id", "left_anti"), "group-shingles")
    labels = stored(leads.select("doc_id", F.col("group").alias("part")), "labels")

    compared = stored(_compared(_pivots(rows), sets), "pivots")
    # A pivot's own pivot is a second one for its documents, so that large groups have one in common.
    above = compared.select(F.col("a").alias("b"), F.col("b").alias("above"))
    second = compared.join(above, "b").filter("above <> a").select("a", F.col("above").alias("b"))
    compared = stored(compared.union(_compared(second, sets)), "pivots")
    # Documents with little in common with a pivot count as having none.
    near = compared.filter("common >= size(extra)")
    # A group's members differ from its leader, so each is compared with the leader's pivots itself.
    following = near.select(F.col("a").alias("group"), "b").join(
        grouped.select(F.col("b").alias("group"), "a"), "group").select("a", "b")
    following = stored(_compared(following, sets), "following")
    labels = _merged(labels, compared.union(following).filter("linked"))
    apart = near.union(following).select(
        F.col("a").alias("doc_id"), F.col("b").alias("pivot"), (F.col("common") + F.size("extra")).alias("n"),
        (F.col("common") + F.size("missing")).alias("m"), F.concat("extra", "missing").alias("apart"))
    close = _linked(_pairs_of_one_pivot(_divided(apart.join(labels, "doc_id"), "pivot", SALTS)), sets)
    pivots = near.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("v"), F.max("b").alias("w"))  # two at most
    left = stored(_divided(rows.join(labels, "doc_id"), "shingle").join(pivots, "doc_id", "left")
                  .withColumns({"v": F.coalesce("v", "doc_id"), "w": F.coalesce("w", "doc_id")}), "open")
    of_leaders = near.select("a", "b").join(grouped.select("b").distinct(), "b", "left_semi").select("a", "b")

    side = lambda x: left.select("shingle", F.col("doc_id").alias(x), F.col("n").alias("n" + x),
                                 F.col("part").alias("p" + x), F.col("v").alias("v" + x), F.col("w").alias("w" + x))
    pairs = (side("a").join(side("b"), "shingle")
             .filter("a < b and pa <> pb and 4 * na >= 3 * nb and 4 * nb >= 3 * na "
                     "and a not in (vb, wb) and b not in (va, wa) and va not in (vb, wb) and wa not in (vb, wb)")
             .groupBy("a", "b", "na", "nb").count().filter("count >= 1 + least(na, nb) div 20").select("a", "b").union(of_leaders))
    part = lambda x: labels.select(F.col("doc_id").alias(x), F.col("part").alias("p" + x))
    pairs = stored(pairs.join(part("a"), "a").join(part("b"), "b").filter("pa <> pb").select("a", "b"), "pairs")
    labels = _merged(labels, _links_to_groups(pairs, leads, grouped, sets).union(close))

    smallest = labels.join(labels.groupBy("part").agg(F.min("doc_id").alias("component_id")), "part").select(
        F.col("doc_id").alias("same_as"), "component_id")
    placed = equal.join(smallest, "same_as", "left").select(
        "n", "set_a", "set_b", F.coalesce("component_id", "same_as").alias("component_id"))
    return (about.join(placed, ["n", "set_a", "set_b"], "left")
            .select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
