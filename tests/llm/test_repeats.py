"""Repeated passages against a plain search for every string of the length. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paylake.llm import repeats
from paylake.llm.suffixes import suffix_array


def test_suffix_array_equals_sorting():
    draw = random.Random(1)
    for _ in range(3000):
        letters = [draw.randrange(draw.randint(1, 4)) for _ in range(draw.randint(0, 40))]
        assert suffix_array(letters) == sorted(range(len(letters)), key=lambda i: letters[i:])


def plainly_removed(rows, length=200):
    """Per row its id, size, number of removed bytes and runs, and what is left."""
    coded = [(i, (text or "").encode()) for i, text in rows]
    counts = Counter(t[i : i + length] for _, t in coded for i in range(len(t) - length + 1))
    out = []
    for doc_id, t in coded:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((doc_id, len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


def texts():
    draw = random.Random(9)
    words = lambda n: " ".join("".join(draw.choice("abdeinoé") for _ in range(draw.randint(1, 8))) for _ in range(n))
    passage = words(90)
    base = words(300)
    rows = [None, "", "short", "x" * 700, "x" * 199 + "y", "ab" * 300, (words(8) + "\n") * 30, base, base]
    for _ in range(25):  # edited copies
        at = draw.randrange(len(base) - 9)
        rows.append(base[:at] + words(1) + base[at + draw.randint(0, 9) :])
    for i in range(40):  # a passage amid other words, cut differently
        cut = draw.randint(0, 120)
        rows.append(words(draw.randint(0, 30)) + passage[cut : len(passage) - draw.randint(0, 99)] + words(draw.randint(0, 30)))
    edge = words(60)
    rows += ["1" + edge.encode()[:200].decode("utf-8", "ignore"), "2" + edge.encode()[:200].decode("utf-8", "ignore")]
    return [(i // 2 if i < 6 else i, t) for i, t in enumerate(rows)] + [(None, base[:400]), (7, base)]


@pytest.mark.parametrize("changed", [{}, {"HOT_MEMBERS": 3, "PIECE": 300, "LETTERS_AT_ONCE": 50}])
def test_repeats_equal_plain_search(spark, monkeypatch, changed):
    for name, value in changed.items():
        monkeypatch.setattr(repeats, name, value)
    rows = texts()
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, spans int").repartition(4)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(table).collect()]
    want = plainly_removed(rows)
    assert 0 < sum(r[2] for r in want) < sum(r[1] for r in want)
    assert sorted(got, key=repr) == want
    assert repeats.remove_repeats(table.limit(0)).agg(F.count("*")).first()[0] == 0
