"""The corpus operators against plain restatements, on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylake.llm import bpe, chat, fingerprints, jaccard, language, licenses, mixing, token_counts, token_store, topk
from paylake.llm.tokens import TOKENIZER_FILE, tokenizer_json
from paylake.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with copies, edits, nulls and extremes; one column's name clashes with an output."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abdeinorst") for _ in range(draw.randint(2, 9))) for _ in range(400)]
    base = [draw.choice(words) for _ in range(120)]
    texts = [None, "", " \t\n", "One two", "one  TWO", "x" * 5000, "a<|endoftext|>b, İ. Σ é 日本 ### don't", " ".join(base)]
    for _ in range(30):  # edited copies, and copies of some of them
        edited = list(base)
        for _ in range(draw.randint(1, 7)):
            edited[draw.randrange(120)] = draw.choice(words)
        texts += [" ".join(edited)] * draw.randint(1, 2)
    texts += [" ".join(draw.choice(words) for _ in range(draw.randint(1, 300))) + "." for _ in range(60)]
    rows = [(i * 3 - 20, t, (None, "a", "b", "c")[i % 4], i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int").repartition(3)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_store_gives_back_ids_and_positions(spark, documents, library):
    path = new_work_dir(spark, "store")
    token_store.write_token_store(documents, path, tokenizer_json())
    got, at = {r.doc_id: r for r in token_store.store_digest(spark, path).collect()}, 0
    for doc_id, text in sorted(((r.doc_id, r.text) for r in documents.collect()), key=lambda r: r[0]):
        ids = np.array([*library(text), 2], "<u4")
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_codes_address_every_id():
    ids = np.random.default_rng(1).integers(0, 2**32, 3000, dtype=np.uint64).astype(np.uint32) >> np.arange(3000, dtype=np.uint32) % 32
    codes = token_store.pack_codes(ids)
    assert (token_store.unpack_codes(codes) == ids).all()
    assert [token_store.token_at(codes, i) for i in range(3000)] == ids.tolist()
    assert len(token_store.unpack_codes(token_store.pack_codes(ids[:0]))) == 0


def test_bpe_equals_library(documents, library):
    rows = {r.doc_id: r for r in bpe.encode_documents(documents, tokenizer_json()).collect()}
    for r in documents.collect():
        assert np.frombuffer(rows[r.doc_id].ids, "<u4").tolist() == library(r.text)


def test_words_merged_together_equal_words_merged_alone():
    draw, encoder = random.Random(7), bpe.SpeculativeBpe(tokenizer_json())
    words = ["".join(draw.choice("aeinorstthé") for _ in range(draw.randint(1, 39))) + bpe.WORD_END for _ in range(3000)]
    assert encoder._merge_short(words) == [encoder._merge_word(w) for w in words]


def test_token_counts_across_blocks(spark, documents, library):
    path = new_work_dir(spark, "flat")
    token_counts.write_token_files(documents, path, tokenizer_json())
    rows = token_counts.count_document_tokens(spark, path, block_tokens=7).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(len(library(r.text)) + 1 for r in documents.collect())
    assert all(r.closed for r in rows)


def test_top_k_with_ties_and_odd_vectors(spark):
    draw = random.Random(2)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.1, 0.25]) for _ in range(6)]) for i in range(120)]
    rows += [(200, None), (201, [None] * 6), (202, [math.nan] * 6), (203, [math.inf] * 6)]
    held = {i: [math.floor(256 * x) for x in v] for i, v in rows[:120]}
    vectors = topk.quantised(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    got = {tuple(r) for r in topk.top_k(vectors, vectors.filter("vec_id % 10 = 0")).collect()}
    want = {(q, k + 1, i, -s) for q in range(0, 120, 10) for k, (s, i) in enumerate(
        sorted((-sum(a * b for a, b in zip(held[q], held[i])), i) for i in held if i != q)[:5])}
    assert got == want
    assert topk.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_top_k_with_repeated_queries_and_large_values(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3e12, 0.0]), (4, [1e16, 0.0]), (5, [-1e16, 1.0])]
    vectors = topk.quantised(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    got = topk.top_k(vectors, vectors.filter("vec_id in (1, 4)")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(1, 4), (1, 3), (1, 2), (1, 5), (4, 1), (4, 1), (4, 2), (4, 3), (4, 5)]
    assert got[4].score == 2**63 - 1 and got[-1].score == -(2**63)


def test_top_k_never_gathers_repeated_queries(spark):
    vectors = spark.range(200).selectExpr("id AS vec_id", "array(id % 7, id % 5) AS v")
    found = topk.top_k(vectors, vectors.filter("vec_id % 50 = 0"))
    assert found.count() == 20 and "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_mix_meets_targets(spark, documents):
    rows = mixing.mix_sources(mixing.document_sizes(documents)).collect()
    sizes, sources = ({r.doc_id: f(r) for r in documents.collect()} for f in (lambda r: len(WORD.findall(r.text or "")), lambda r: r.source))
    taken, target = Counter(), {}
    for r in rows:
        assert r.size == sizes[r.doc_id] and 0 <= r.taken <= 2 * r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert len(rows) == len(sizes) and sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - t) <= 0.05 * t for s, t in target.items())
    assert mixing.mix_sources(mixing.document_sizes(documents.limit(0))).count() == 0


def all_pairs(documents):
    """``doc_id``, number of shingles and smallest linked ``doc_id``, from comparing all texts."""
    sets = {}
    for r in documents.collect():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(r.text or "")]
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:  # smallest label among linked documents, until nothing changes
        before = dict(root)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return {(i, len(s), root[i]) for i, s in sets.items()}


def test_near_duplicates_equal_all_pairs(documents):
    assert {tuple(r) for r in jaccard.near_duplicates(documents).collect()} == all_pairs(documents)
    assert jaccard.near_duplicates(documents.limit(0)).count() == 0


def test_common_shingles_are_counted_in_all_documents(spark):
    often = {"a b c d e": 60, "f g h i j": 59, "k l m n o": 61}  # one in a hundred of 6000 is 60
    texts = [text for text, n in often.items() for _ in range(n)]
    texts += [f"only {i}" for i in range(6000 - len(texts))]
    random.Random(3).shuffle(texts)
    got = jaccard._common_shingles(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert got.tolist() == sorted(int(jaccard.shingle_sets([t])[0][0]) for t, n in often.items() if n >= 60)


def test_near_duplicates_through_a_middle_text(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "EARLY", 0)
    rows = []  # of each length a text with another end, the text itself, and it with another start
    for n in range(11, 101):
        text, other, k = [f"t{n}w{i}" for i in range(n)], [f"t{n}v{i}" for i in range(n)], (n - 4) // 7
        rows += [" ".join(t) for t in (text[:-k] + other[-k:], text, other[:k] + text[k:])]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    want = all_pairs(table)
    assert len({root for _, _, root in want}) == 90
    assert {tuple(r) for r in jaccard.near_duplicates(table).collect()} == want


def test_near_duplicates_with_a_passage_that_many_share(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "FREQUENT", 3)
    draw = random.Random(5)
    words = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    passage, rows = words(60), []
    for own in [0, 2, 4, 6, 9, 12, 15, 18, 30, 45, 60, 90, 150]:
        text = words(own // 2) + passage + words(own - own // 2)
        rows += [" ".join(text), " ".join(text[:-1] + words(1))][: 1 + (own % 3 == 0)]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    want = all_pairs(table)
    assert 3 < len({root for _, _, root in want}) < len(rows)
    assert {tuple(r) for r in jaccard.near_duplicates(table).collect()} == want


def test_near_duplicates_among_edits_of_one_text(spark):
    """Texts edited from one are too far apart to be linked; some have nearer copies of their own."""
    draw = random.Random(3)
    base = [f"b{i}" for i in range(200)]
    edit = lambda text, times: [f"e{draw.randrange(10**6)}" if i in places else w
                                for places in [set(draw.sample(range(200), times))] for i, w in enumerate(text)]
    rows = [edit(base, 5) for _ in range(70)]
    rows += [edit(row, times) for row, times in zip(rows, [1, 2, 3, 4] * 8)]
    rows += [row[: 190 - 3 * i] for i, row in enumerate(rows[40:50])]
    table = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id bigint, text string")
    want = all_pairs(table)
    assert 20 < len({root for _, _, root in want}) < 90
    assert {tuple(r) for r in jaccard.near_duplicates(table).collect()} == want


@pytest.mark.parametrize("alike", [500, 2])
def test_near_duplicates_around_a_large_group(spark, monkeypatch, alike):
    """Many texts close to a group of copies, some linked with its first text, some only with another, most with none."""
    monkeypatch.setattr(jaccard, "ALIKE", alike)
    draw = random.Random(11)
    base = [f"b{i}" for i in range(60)]
    edit = lambda text, places: [f"e{draw.randrange(10**6)}" if i in places else w for i, w in enumerate(text)]
    rows = [edit(base, {draw.randrange(4)}) for _ in range(25)]  # one size, the same later words
    shared = edit(base, {0, 30})
    rows += [edit(shared, {59 - draw.randrange(3)}) for _ in range(8)]
    for row in rows[:33:2]:
        rows.append(edit(row, {draw.randrange(8, 20), draw.randrange(40, 50)}))
        rows.append(edit(row, {10, 20, 36}))
    table = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id bigint, text string")
    want = all_pairs(table)
    assert 1 < len({root for _, _, root in want}) < len(rows)
    assert {tuple(r) for r in jaccard.near_duplicates(table).collect()} == want


def test_languages_are_told_apart(spark):
    draw = random.Random(3)
    parts = {"x": ["the", "ing", "er", "and"], "y": ["ñó", "qué", "los", "ción"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=draw.randint(1, 3))) for _ in range(40))
    rows = [(i, text(lang), lang) for i in range(60) for lang in parts] + [(900, None, "x"), (901, "12 %", "y"), (902, "", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = language.predict(table, language.train(table.filter("doc_id < 40"))).collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 900 else r.lang) and 0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language.predict(table, language.train(table.limit(0))).collect()} == {"und"}


def test_rare_languages_are_learned_too(spark):
    rows = [(i, " ".join(f"{chr(0x4E00 + 40 * i + j)}{chr(0x4E01 + 40 * i + j)}" for j in range(20)), f"l{i:03}") for i in range(220)]
    table = spark.createDataFrame(rows + rows[:200], "doc_id bigint, text string, lang string")
    assert all(r.lang_pred == r.lang for r in language.predict(table, language.train(table)).collect())


def test_licences_are_found(spark):
    noise = [(i, f"word{i} and other things of no note\nsecond line {i}") for i in range(40)]
    rows = noise + [(100, "intro text\n\nReleased under the MIT License."), (101, "Licensed under the Apache License, Version 2.0."), (102, None), (103, ""),
                    (104, "# This program is free software: you can redistribute it and/or modify\r\n# it under the terms of the GNU General Public License as published by\r\n"
                          "# the Free Software Foundation, either version 3 of the License, or\r\n# (at your option) any later version.\r\n\r\nimport os"),
                    (105, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"),
                    (106, "Licensed under the MIT license. Licensed under the Apache License, Version 2.0."),
                    (107, "Licensed under the Eclipse Public License 2.0."), (108, "Licensed under the GNU AGPL version 3."),
                    (109, " ".join(["other things of no note"] * 6) + " Licensed under the GNU LGPL version 3. " + "and more " * 30)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {(r.doc_id, r.paragraph, r.license) for r in licenses.scan(table, licenses.train(table)).collect()}
    assert got == {(100, 1, "mit"), (101, 0, "apache"), (104, 0, "gpl"), (105, 0, "bsd"), (106, 0, "mit"), (106, 0, "apache"),
                   (107, 0, "unknown"), (108, 0, "unknown"), (109, 0, "lgpl")}


def test_short_notices_and_plain_talk_of_licences(spark):
    notices = [("Distributed under the MIT License", "mit"), ("See the GNU General Public License", "gpl"), ("SPDX-License-Identifier: MIT", "mit"),
               ("SPDX-License-Identifier: Apache-2.0", "apache"), ("License: MIT", "mit"), ("Code is MIT licensed", "mit"),
               ("licensed under CC-BY-4.0", "cc-by"), ("Use of this source code is governed by a BSD-style license", "bsd"),
               ("This project is licensed under the Eclipse Public License v2.0", "unknown"), ("ISC License", "unknown")]
    plain = ["My driving licence expired in May.", "A driving license must be shown to the police on request.", "Ich komme mit dem Zug.",
             "The teacher refused permission.", "He drove to MIT."]
    noise = [f"word{i} and other things of no note, mit Wort{i}" for i in range(60)]
    table = spark.createDataFrame(list(enumerate([*(n for n, _ in notices), *plain, *noise])), "doc_id bigint, text string")
    got = {(r.doc_id, r.license) for r in licenses.scan(table, licenses.train(table)).collect()}
    assert got == {(i, family) for i, (_, family) in enumerate(notices)}


def test_chats_read_back(spark):
    odd = "\\<turn </turn>\n|>|> \\\\</turn>"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (2, 0, "assistant", None), (2, 1, None, "x"), (3, 0, "sys|>tem", "")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    formatted = chat.format_conversations(table)
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", chat.parse_turns(F.col("formatted")).alias("turns")).collect()}
    want = defaultdict(list)
    for conv_id, _, role, text in rows:
        want[conv_id].append((role or "", text or ""))
    assert turns == want
    assert {r.conv_id: r.valid for r in formatted.collect()} == {1: True, 2: False, 3: False}


def test_chats_of_other_templates_read_back(spark):
    template = chat.ChatTemplate(head="[INST ", body="(*)", end="[/INST]")
    said = "a [/INST] b (*) [INST c \\ +"  # made up: the template's own marks inside a text
    table = spark.createDataFrame([(1, 0, "user", said), (1, 1, "assistant", "")], "conv_id bigint, turn int, role string, text string")
    row = chat.format_conversations(table, template).select(chat.parse_turns(F.col("formatted"), template).alias("turns")).first()
    assert [tuple(t) for t in row.turns] == [("user", said), ("assistant", "")]


def test_fingerprints_resist_shifts():
    draw = random.Random(4)
    text = "".join(draw.choice("abcdefgh ") for _ in range(6000))
    prints = fingerprints.fingerprint_texts([text, "", "inserted " + text, text[::-1], text])
    assert prints[0] == prints[4] == fingerprints.fingerprint_texts([text])[0] and prints[1] == ""
    assert fingerprints.likeness_of(prints[0], prints[2]) > 0.9
    assert fingerprints.likeness_of(prints[0], prints[3]) < 0.1
    assert fingerprints.likeness_of("", "") == 1 and fingerprints.likeness_of("", prints[0]) == 0
