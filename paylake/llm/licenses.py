"""Licence scans: which licence notices stand in which paragraphs, in Spark functions alone.

Paragraphs are cut into windows of words. A sparse logistic regression over word n-grams
tells the licence families, other licences and ordinary text apart, and a second one turns
its odds into a calibrated probability. Template notices confirm the families that the
classifier finds; notices of other licences are reported as unknown.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Usual wordings of notices by licence family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Licensed under the BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU GPL version 2 or later.",
        "See the GNU General Public License for more details.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the GNU LGPL version 3.",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "public-domain": (
        "Released into the public domain under CC0 1.0.",
        "This work has been dedicated to the public domain.",
    ),
}
# Short names by family, as they stand in the short forms below.
SHORT_NAMES = {
    "apache": ("apache-2.0",),
    "bsd": ("bsd", "bsd-2-clause", "bsd-3-clause"),
    "cc-by": ("cc-by-4.0", "cc-by"),
    "cc-by-nc": ("cc-by-nc-4.0", "cc-by-nc"),
    "cc-by-sa": ("cc-by-sa-4.0", "cc-by-sa"),
    "gpl": ("gpl", "gplv3", "gpl-2.0-only", "gpl-2.0-or-later", "gpl-3.0-only", "gpl-3.0-or-later"),
    "lgpl": ("lgpl", "lgplv3", "lgpl-2.1-only", "lgpl-2.1-or-later", "lgpl-3.0-only", "lgpl-3.0-or-later"),
    "mit": ("mit",),
    "mpl": ("mpl", "mpl-2.0"),
    "public-domain": ("cc0", "cc0-1.0"),
}
SHORT_FORMS = ("spdx-license-identifier {}", "license {}", "{} license", "{} licensed", "under {}")
# Notices of licences outside the families.
OTHER_NOTICES = (
    "Licensed under the Eclipse Public License 2.0.",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "SPDX-License-Identifier: EPL-2.0",
    "ISC License",
    "Released under the ISC License.",
    "License: ISC",
    "SPDX-License-Identifier: ISC",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Licensed under the GNU Affero General Public License, version 3.",
    "Licensed under the GNU AGPL version 3.",
    "SPDX-License-Identifier: AGPL-3.0-only",
    "Released under the zlib License.",
    "Licensed under the Artistic License 2.0.",
    "Licensed under the European Union Public Licence 1.2.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Licensed under the terms of our own license agreement.",
)
# Sentences that speak of licences and permissions without being notices.
NO_NOTICES = (
    "She lost her driving licence and had to apply for a new one.",
    "A driving license is needed to rent a car.",
    "The bar lost its liquor license last year.",
    "You need a fishing licence to fish in this river.",
    "He asked for permission to leave the room early.",
    "The author takes some poetic license with the dates.",
    "Licensed electricians must renew their license every two years.",
    "The court heard a case about copyright and music.",
    "She studied at MIT under a famous professor.",
)
# What a text must say, in lower-case words, to be a notice of the family: its licence's name or own first words.
NAMES = {
    "apache": r"apache (software )?(licen[sc]e|2\.0)|apache-2\.0",
    "bsd": r"bsd(-style|-\d-clause)?|redistribution and use in source",
    "cc-by": r"cc[ -]by(-\d\.\d)?|commons attribution( \d\.\d| international| licen[sc]e)",
    "cc-by-nc": r"(cc[ -])?by-nc(-\d\.\d)?|attribution-noncommercial",
    "cc-by-sa": r"(cc[ -])?by-sa(-\d\.\d)?|attribution-sharealike",
    "gpl": r"gnu general public|(gnu )?gpl(v\d|-\d\.\d(-only|-or-later)?)?",
    "lgpl": r"gnu lesser general public|(gnu )?lgpl(v\d|-\d\.\d(-only|-or-later)?)?",
    "mit": r"mit licen[sc]ed?|(licen[sc]e|spdx-license-identifier|under) mit|permission is hereby granted free of charge",
    "mpl": r"mozilla public|mpl(-\d\.\d)?",
    "public-domain": r"public domain|cc0(-1\.0)?",
}
UNKNOWN = "unknown"  # a notice of none of the families
TELLING = ("license", "licensed", "licence", "licenced", "copyright", "permission", "redistribution", "cc0")
FAMILIES = tuple(sorted(NOTICES))  # class 0 is no licence, class i the i-th family, the last class any other licence
PIECE_WORDS = 16  # the numbers of words below are multiples of it
WINDOW_WORDS, STEP_WORDS = 48, 32
MARGIN_WORDS = 32  # on both sides of a window, no fewer than a template has: notices that it cuts are compared whole
NGRAM_FEATURES = 1 << 13
OTHER_ROWS = 4000  # paragraphs of the corpus that the model learns as no licence, about
LEAST_PROBABILITY = 0.5  # of a notice that no template confirms
POSSIBLE = 0.05  # probability from which templates are asked: amid other words a notice is less sure
LEAST_SIMILARITY = 0.6


@dataclass(frozen=True)
class LicenseModel:
    features: PipelineModel
    families: LogisticRegressionModel
    calibration: LogisticRegressionModel


WORD = r"[\p{L}\p{N}]++(?:[-.][\p{L}\p{N}]++)*+"


def words_of(text: Column) -> Column:
    """Lower-case words; hyphens and dots inside a word stay."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def word_windows(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (number from 0) and ``words`` of each window.

    ``around`` is its text with up to MARGIN_WORDS more words on both sides. Texts are cut into
    pieces first and windows put together from those, so the work grows with a text's length only.
    """
    parts = documents.select("doc_id", F.posexplode(F.split("text", r"\n\s*\n")).alias("paragraph", "part"))
    piece = rf"(?:{WORD}[^\p{{L}}\p{{N}}]*+){{1,{PIECE_WORDS}}}+"
    cut = parts.select("doc_id", "paragraph", F.regexp_extract_all("part", F.lit(piece), F.lit(0)).alias("pieces")).filter(F.size("pieces") > 0)
    window, step, margin = (n // PIECE_WORDS for n in (WINDOW_WORDS, STEP_WORDS, MARGIN_WORDS))
    joined = lambda at, first, end: F.concat_ws("", *(F.get("pieces", at + i) for i in range(first, end)))
    last = F.greatest(F.size("pieces") - (window - step) - 1, F.lit(0))
    return cut.select("doc_id", "paragraph", F.inline(F.transform(
        F.sequence(F.lit(0), last, F.lit(step)), lambda at: F.struct(
            words_of(joined(at, 0, window)).alias("words"), joined(at, -margin, window + margin).alias("around")))))


def _ngram_features() -> PipelineModel:
    return PipelineModel([
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(numFeatures=NGRAM_FEATURES, binary=True, inputCol="words", outputCol="word_flags"),
        HashingTF(numFeatures=NGRAM_FEATURES, binary=True, inputCol="pairs", outputCol="pair_flags"),
        VectorAssembler(inputCols=["word_flags", "pair_flags"], outputCol="features"),
    ])


def _short_forms(family: str) -> list[str]:
    return [form.format(name) for name in SHORT_NAMES[family] for form in SHORT_FORMS]


def _labelled(spark: SparkSession, rows: list[tuple[int, str]]) -> DataFrame:
    return spark.createDataFrame([(float(label), text) for label, text in rows], "label double, notice string").select(
        "label", words_of(F.col("notice")).alias("notice"))


def _notices(spark: SparkSession) -> DataFrame:
    """All notices to learn from: those of the families, their short forms and those of other licences."""
    rows = [(i, text) for i, f in enumerate(FAMILIES, 1) for text in [*NOTICES[f], *_short_forms(f)]]
    return _labelled(spark, rows + [(len(FAMILIES) + 1, text) for text in OTHER_NOTICES])


def _templates(spark: SparkSession) -> DataFrame:
    """One row with all ``templates``: word pairs of a notice, and how many of them make a whole one.

    A family's short forms are one template, of which a single pair is enough.
    """
    whole = _labelled(spark, [(i, text) for i, f in enumerate(FAMILIES, 1) for text in NOTICES[f]]).select(
        "label", _pairs(F.col("notice")).alias("pairs")).withColumn("enough", F.size("pairs"))
    short = spark.createDataFrame([(float(i), _short_forms(f), 1) for i, f in enumerate(FAMILIES, 1)], "label double, pairs array<string>, enough int")
    of_family = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("label").cast("int"))
    return whole.union(short).select(F.struct(
        F.col("label").cast("int").alias("label"), of_family(FAMILIES).alias("license"),
        of_family([rf"\b(?<![-.])({NAMES[f]})(?![-.\w])" for f in FAMILIES]).alias("name"), "pairs", "enough",
    ).alias("template")).agg(F.collect_list("template").alias("templates"))


def _odds(probability: Column) -> Column:
    """Log-odds that a window holds any licence, from the families' probabilities."""
    none = F.least(F.greatest(F.get(vector_to_array(probability), F.lit(0)), F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log((1 - none) / none)


def train(documents: DataFrame) -> LicenseModel:
    """Learns notices, alone and amid words of the corpus, against about OTHER_ROWS other windows.

    The windows are drawn by a hash of their words from all documents; those that share
    a telling pair of words with a notice are left out. Half of all examples fit the
    families, the other half calibrates the odds. An empty corpus is no hindrance.
    """
    spark = documents.sparkSession
    notices = _notices(spark).cache()
    windows = documents.filter(F.length("text") > 0).count() * 10
    drawn = F.pmod(F.xxhash64("words"), F.lit(1 << 30)) < int(min(1.0, OTHER_ROWS / max(windows, 1)) * (1 << 30))
    other = word_windows(documents).filter(drawn & ~F.arrays_overlap("words", F.array(*map(F.lit, TELLING)))).select("words").cache()
    around = other.select("words", F.pmod(F.xxhash64("words"), F.lit(40)).alias("nth")).groupBy("nth").agg(F.min("words").alias("near"))
    alone = notices.union(_labelled(spark, [(0, text) for text in NO_NOTICES])).select("label", F.col("notice").alias("words"))
    cut = notices.select("label", F.explode(F.array(
        F.slice("notice", 1, 12), F.expr("slice(notice, greatest(size(notice) - 11, 1), 12)"))).alias("words"))
    amid = notices.crossJoin(F.broadcast(around)).select("label", F.concat(  # at most 40 surroundings for each notice
        F.slice("near", 1, F.pmod(F.xxhash64("near"), F.lit(20)).cast("int")), "notice", F.slice("near", 21, 12)).alias("words"))
    examples = (alone.union(cut).union(amid).union(other.select(F.lit(0.0).alias("label"), "words"))
                .union(other.select(F.lit(0.0).alias("label"), F.slice("words", 1, 1 + F.pmod(F.xxhash64("words"), F.lit(15)).cast("int"))))  # short ones too
                .withColumn("half", F.pmod(F.xxhash64("words", F.lit(7)), F.lit(2))))
    features = _ngram_features()
    flagged = features.transform(examples.union(alone.withColumn("half", F.lit(0))).union(
        spark.createDataFrame([(0.0, ["and"], 0), (0.0, ["and"], 1)], "label double, words array<string>, half int")).coalesce(2)).cache()  # some thousand rows
    families = LogisticRegression(regParam=1e-3, maxIter=30, family="multinomial").fit(flagged.filter("half = 0"))
    odds = VectorAssembler(inputCols=["odds"], outputCol="odds_only").transform(
        families.transform(flagged.filter("half = 1")).select((F.col("label") > 0).cast("double").alias("any"),
                                                             _odds(F.col("probability")).alias("odds")))
    calibration = LogisticRegression(featuresCol="odds_only", labelCol="any", regParam=1e-3).fit(odds)
    for frame in (notices, other, flagged):
        frame.unpersist()
    return LicenseModel(features, families, calibration)


def _pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def scan(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """One row per licence family found in a paragraph, or ``unknown`` for a notice of no family.

    Returns ``doc_id``, ``paragraph``, ``license``, the calibrated ``probability`` that the
    paragraph holds a notice, and ``similarity``: the share of the closest template's word
    pairs that stand in it. Null and empty texts have no rows; repeated documents count once.
    """
    scored = model.families.transform(model.features.transform(word_windows(documents)))
    slope, offset = float(model.calibration.coefficients[0]), float(model.calibration.intercept)
    found = scored.select(
        "doc_id", "paragraph", "around", vector_to_array("probability").alias("classes"),
        (1 / (1 + F.exp(-(_odds(F.col("probability")) * slope + offset)))).alias("probability"),
    ).filter(F.col("probability") >= POSSIBLE)
    compared = (found.withColumn("near", words_of(F.col("around"))).withColumn("pairs", _pairs(F.col("near"))).withColumn("said", F.concat_ws(" ", "near"))
                .crossJoin(F.broadcast(_templates(documents.sparkSession)))  # one row
                # Each family is weighed against no licence alone, so one window can hold several.
                .withColumn("matches", F.transform(
                    F.filter("templates", lambda t: F.get("classes", t["label"]) > POSSIBLE * F.get("classes", F.lit(0))), lambda t: F.struct(
                        t["license"].alias("license"),
                        F.least(F.size(F.array_intersect(F.col("pairs"), t["pairs"])) / t["enough"], F.lit(1.0)).alias("similarity"),
                        F.rlike(F.col("said"), t["name"]).alias("named")))))
    confirmed = compared.withColumn("confirmed", F.filter("matches", lambda m: (m["similarity"] >= LEAST_SIMILARITY) & m["named"]))
    other = F.get("classes", F.lit(len(FAMILIES) + 1)) > F.get("classes", F.lit(0))
    unknown = F.when(other & (F.col("probability") >= LEAST_PROBABILITY), F.array(F.struct(
        F.lit(UNKNOWN).alias("license"), F.coalesce(F.array_max(F.transform("matches", lambda m: m["similarity"])), F.lit(0.0)).alias("similarity"),
        F.lit(False).alias("named"))))
    return (confirmed.select("doc_id", "paragraph", "probability", F.explode(
                F.when(F.size("confirmed") > 0, F.col("confirmed")).otherwise(unknown)).alias("match"))
            .groupBy("doc_id", "paragraph", F.col("match.license").alias("license"))
            .agg(F.max("probability").alias("probability"), F.max("match.similarity").alias("similarity")))
