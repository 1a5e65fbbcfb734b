"""Ranked search and the dataset manifest against plain restatements.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from paylake.llm import manifest, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def all_scores(documents, items, k=20):
    """The best documents of each item from scoring every document."""
    docs = [(r.doc_id, terms(r.text)) for r in documents.collect()]
    n = sum(bool(c) for _, c in docs)
    total = sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = set()
    for item in items.collect():
        scored = []
        for doc_id, held in docs:
            m = 75 + 25 * sum(held.values()) * n // max(total, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * m))
                        for t, times in terms(item.text).items() if t in held)
            scored += [(-score, doc_id)] if score else []
        out |= {(item.item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scored)[:k])}
    return out


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(8)
    words = ["the", *(f"w{i}" for i in range(80)), "É", "日本", "x1"]
    texts = [None, "", "... \n", "THE the The", "the-W1_w2", "w3 " * 4000]
    texts += [" ".join(draw.choices(words, [60, *[1] * 83], k=draw.randint(1, 60))) for _ in range(150)]
    texts += ["w1 w2 w3 copy"] * 30
    return spark.createDataFrame([(i * 7 % 1009, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, score int").repartition(3)


@pytest.mark.parametrize("segment, opened", [(4096, 64), (16, 2)])
def test_search_equals_scoring_every_document(spark, documents, monkeypatch, segment, opened):
    monkeypatch.setattr(search, "OPENED", opened)
    monkeypatch.setattr(search, "SEGMENT_DOCS", segment)
    rows = [("a", "the W1 w2, w2 w3"), ("b", "É 日本 é nowhere"), ("c", None), ("d", ""), ("e", "copy"), (None, "the")]
    items = spark.createDataFrame(rows, "item_id string, text string")
    want = all_scores(documents, items)
    assert len({item for item, *_ in want}) == 4
    assert {tuple(r) for r in search.rank_documents(documents, items).collect()} == want
    assert search.rank_documents(documents.limit(0), items).count() == 0
    assert search.rank_documents(documents, items.limit(0)).count() == 0


def test_items_in_several_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 2)
    items = spark.createDataFrame([(i, f"w{i} the w{i + 9}") for i in range(7)], "item_id int, text string")
    assert {tuple(r) for r in search.rank_documents(documents, items, 3).collect()} == all_scores(documents, items, 3)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root over all nodes, and for each the siblings on its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run = nodes[at[i] // 8 * 8 :][:8]
            path += run[: at[i] % 8] + run[at[i] % 8 + 1 :]
            at[i] //= 8
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "b": 1, "é": 600, "a": 64}, {str(i): 2 for i in range(70)}])
def test_manifest_equals_plain_tree(spark, sizes):
    rows = [(i, lang, f"text {i}" if i % 5 else None) for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, root string").repartition(5)
    leaves = table.select("doc_id", "lang", manifest.leaf_digest("doc_id", "root").alias("leaf"), "root").withColumnRenamed("root", "tree")
    said = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    want, subroots = {}, []
    for lang in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(r for r in rows if r[1] == lang)
        hashes = [digest(said(i) + said(text)) for i, _, text in own]
        top, paths = plain_tree(hashes)
        subroots.append(top)
        want |= {r[0]: [leaf, top, path, len(subroots) - 1] for r, leaf, path in zip(own, hashes, paths)}
    root, above = plain_tree(subroots)
    got = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in manifest.verify(manifest.build_manifest(leaves)).collect()}
    assert got == {i: (leaf, top, root, digest("".join(path + above[n])), True) for i, (leaf, top, path, n) in want.items()}


def test_manifest_tells_changed_rows(spark):
    leaves = spark.createDataFrame([(i, None, digest(str(i)), digest(str(i - i % 2))) for i in range(20)], "doc_id int, lang string, leaf string, now string")
    checked = manifest.verify(manifest.build_manifest(leaves), "now").collect()
    assert all(r.verified == (r.doc_id % 2 == 0) == (r.folded_root == r.root) for r in checked)
    assert manifest.verify(manifest.build_manifest(leaves.limit(0))).count() == 0
    again = manifest.build_manifest(leaves.union(leaves))
    assert again.count() == 40 and again.select("root").distinct().count() == 1
