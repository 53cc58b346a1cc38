"""Licence notices in texts, found by a trained classifier and checked against templates.

Single lines, and lines of a paragraph read together, become sparse sets of words
and word pairs. Logistic regression gives each a licence family or none, with a
probability scaled on notices that training had not seen. Notices of licences
outside the families have a class of their own, ``unknown``. A notice counts as
confirmed if it also holds most of what one of the family's templates says.
Everything here is DataFrame code. The model's weights stand in the plan as a
constant and are summed inside each row, so only found notices leave it.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NONE, UNKNOWN = "none", "unknown"

# Short notices as projects and sites print them, by licence family.
NOTICES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.", "This program is distributed under the terms of the GNU Affero General Public License."],
    "apache": ["Licensed under the Apache License, Version 2.0.", "This project is released under the Apache License 2.0.", "You may not use this file except in compliance with the Apache License."],
    "bsd": ["Released under the BSD 3-Clause License.", "This software is distributed under the BSD License.", "Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc0": ["Released under CC0 1.0, dedicated to the public domain.", "To the extent possible under law, the author has waived all copyright to this work."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU GPL, version 2 or later.", "This program is free software under the terms of the GNU General Public License."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.", "This library is distributed under the terms of the GNU Lesser General Public License."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mpl": ["This file is subject to the terms of the Mozilla Public License, version 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "proprietary": ["All rights reserved.", "Copyright of the owner. All rights reserved.", "No part of this publication may be copied without permission of the publisher, all rights reserved."],
}
# Sentences written for training that use the same words without being a notice.
OTHER = [
    "Her driving license was renewed in May.", "The city issued a license to sell food at the market.", "He asked for permission to leave early.",
    "The warranty covers the machine for two years.", "They talked about copyright at the conference.", "Human rights are reserved for nobody in particular.",
    "The software was released under pressure in version 4.0.", "This work is distributed among all the members.", "The public library is free for any person.",
    "We may use this file in the general meeting.", "The terms of the agreement are under review.", "A creative person works in the commons.",
    "The attribution of the painting is disputed.", "All seats in the first row are reserved.", "The new version of the program is on the air.",
]
# Names that licences go by, and notices in several languages that they stand in.
NAMES = {
    "agpl": ["AGPL", "AGPLv3"], "apache": ["Apache", "Apache 2.0"], "bsd": ["BSD", "BSD 3-Clause"], "cc-by": ["CC BY", "CC BY 4.0"],
    "cc-by-nc": ["CC BY-NC", "CC BY-NC 4.0"], "cc-by-sa": ["CC BY-SA", "CC BY-SA 4.0"], "cc0": ["CC0", "CC0 1.0"], "gpl": ["GPL", "GPLv2", "GPLv3"],
    "lgpl": ["LGPL", "LGPLv3"], "mit": ["MIT"], "mpl": ["MPL", "MPL 2.0"],
}
PHRASES = ["SPDX-License-Identifier: {}", "Distributed under {}.", "Shared under the {} license.", "Publicado bajo la licencia {}.", "Lizenziert unter der {}-Lizenz.", "Distribué sous licence {}."]
for _family, _names in NAMES.items():
    NOTICES[_family] += [phrase.format(name) for name in _names for phrase in PHRASES]
NOTICES["proprietary"] += ["Todos los derechos reservados.", "Alle Rechte vorbehalten.", "Tous droits réservés."]
OTHER += [
    "Er kam mit dem Zug und ging mit den Kindern unter der Brücke durch.", "Sie hat ihre Lizenz mit der Post erhalten.", "Die Rechte der Kinder stehen unter Schutz.",
    "La licencia de obras fue aprobada bajo la lluvia.", "Los derechos de la ciudad fueron publicado en la prensa.", "Elle a obtenu sa licence de droit sous la pluie.",
    "Der Mann, der mit der Bahn kam, ist mit ihr befreundet.", "Auch mit ein wenig Geduld und mit viel Zeit geht es nicht.", "Das Haus mit dem Garten liegt auf der Höhe.", "Wir sind mit den Gästen und mit euch zufrieden.",
    "Le livre a été distribué dans tous les pays.", "The Apache helicopter landed by the river.", "A professor at MIT shared the results under embargo.", "The food was distributed under the bridge by 4 people.",
]
# Licences outside the families, from which the model learns what any notice looks like.
FURTHER_NAMES = [
    "Eclipse Public License 2.0", "EPL-2.0", "Boost Software License, Version 1.0", "BSL-1.0", "Artistic License 2.0", "ISC License", "zlib License",
    "European Union Public Licence 1.2", "SIL Open Font License, Version 1.1", "Common Development and Distribution License 1.0", "Python Software Foundation License",
    "Microsoft Public License", "PostgreSQL License", "Open Database License", "Academic Free License 3.0", "Open Software License 3.0", "Unlicense",
]
FURTHER_NOTICES = [
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "This is free and unencumbered software released into the public domain.",
    "This software is provided as is, without any express or implied warranty. Permission is granted to anyone to use this software for any purpose.",
    *(phrase.format(name) for name in FURTHER_NAMES for phrase in ("Licensed under the {}.", "Distributed under the {}.", "Released under the {}.", "SPDX-License-Identifier: {}")),
]
LICENCE = ["license", "licence", "licencia", "lizenz"]
_OTHERS = 10  # passages without a notice for each one with, other than in training
_TOGETHER = 8  # lines of a long paragraph that are read together


def words(text: Column) -> Column:
    """The words of a text, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def grams(text: Column) -> Column:
    """The distinct words of a text, in lower case, and its pairs of neighbours."""

    def with_pairs(found: Column) -> Column:
        first, second = F.slice(found, F.lit(1), F.greatest(F.size(found) - 1, F.lit(0))), F.slice(found, F.lit(2), F.size(found))
        return F.array_distinct(F.concat(found, F.zip_with(first, second, lambda a, b: F.concat_ws(" ", a, b))))

    return _named(words(text), with_pairs)


def _passages(text: Column) -> Column:
    """All lines of a text, and its paragraphs of two lines or more with the line
    breaks read as spaces. Long paragraphs also come in overlapping parts, since
    a notice is hard to tell among many other words. A line without a letter or
    digit, such as an empty comment line, ends a paragraph."""

    def together(lines: Column) -> Column:
        def passage(block: Column, first: Column, count: Column) -> Column:
            return F.struct(block.alias("block"), first.alias("paragraph"), count.alias("lines"), F.array_join(F.slice(lines, first + 1, count), " ").alias("passage"))

        def parts(block: Column) -> Column:
            first, count = block["first"], block["count"]
            starts = F.when(count > _TOGETHER, F.sequence(first, first + count - _TOGETHER // 2 - 1, F.lit(_TOGETHER // 2))).otherwise(F.array().cast("array<int>"))
            alone = F.transform(F.sequence(first, first + count - 1), lambda i: passage(first, i, F.lit(1)))
            some = F.transform(starts, lambda i: passage(first, i, F.least(F.lit(_TOGETHER), first + count - i)))
            return F.concat(alone, some, F.when(count > 1, F.array(passage(first, first, count))).otherwise(F.slice(alone, 1, 0)))

        breaks = F.filter(F.transform(lines, lambda line, i: F.when(~line.rlike(r"[\p{L}\p{N}]"), i)), lambda i: i.isNotNull())
        blocks = F.zip_with(
            F.concat(F.array(F.lit(-1)), breaks), F.concat(breaks, F.array(F.size(lines))), lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("count"))
        )
        return F.flatten(F.transform(F.filter(blocks, lambda block: block["count"] > 0), parts))

    return _named(F.split(text, "\n"), together)


def _constant(value: object, schema: str) -> Column:
    """A small table or map that stands in the plan as one constant."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _paragraphs(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    table = [{"family": family, "paragraph": text} for family, text in rows]
    return spark.range(1).select(F.inline(_constant(table, "array<struct<family: string, paragraph: string>>")))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


class LicenceModel:
    """Weights for each gram and family, and the scale of the probabilities."""

    def __init__(self, spark: SparkSession, notices: dict[str, list[str]] | None = None, other: list[str] | None = None):
        notices, other = {**(notices or NOTICES), UNKNOWN: FURTHER_NOTICES}, other or OTHER
        self.families = [NONE, *sorted(notices)]
        templates = _paragraphs(spark, [(family, text) for family, texts in notices.items() for text in texts])
        self.templates = [row.asDict() for row in templates.select("family", grams(F.col("paragraph")).alias("held")).collect()]
        rows = [(NONE, text) for text in other] + [(family, text) for family in sorted(notices) for text in notices[family]]
        unseen = rows[::5]
        self._fit(spark, [row for row in rows if row not in unseen])
        self.scale = self._calibrated(spark, unseen)
        self._fit(spark, rows)
        self.intercepts[0] += math.log(_OTHERS) / self.scale
        self.telling = self._telling_words(Counter(re.findall(r"\w+", " ".join(other).lower())))

    def _fit(self, spark: SparkSession, rows: list[tuple[str, str]]) -> None:
        # Each notice also beside another sentence, which doesn't speak against it.
        other = [text for family, text in rows if family == NONE]
        rows = rows + [(family, f"{text} {other[i % len(other)]}") for i, (family, text) in enumerate(rows) if other and family != NONE]
        number = F.array_position(F.array(*map(F.lit, self.families)), F.col("family")) - 1
        table = _paragraphs(spark, rows).select(number.cast("double").alias("label"), grams(F.col("paragraph")).alias("grams"))
        words = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(table)
        fitted = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.2, maxIter=60).fit(words.transform(table))
        self.intercepts = (fitted.interceptVector.toArray().tolist() + [-9.0] * len(self.families))[: len(self.families)]
        matrix = fitted.coefficientMatrix.toArray().T.tolist()
        self._weights = {gram: row + [0.0] * (len(self.families) - len(row)) for gram, row in zip(words.vocabulary, matrix) if any(row)}

    def _telling_words(self, ordinary: Counter[str]) -> list[str]:
        """The words for licence, and a few others of which each training notice
        has at least one, and two if it has two long ones that no ordinary sentence
        uses. Numbers never count."""
        left, wanted = [], []
        for template in self.templates:
            held = {gram for gram in template["held"] if gram[:-1].isalpha()}
            own = {word for word in held if len(word) > 4 and not ordinary[word]}
            left.append(own or held)
            wanted.append(min(2, len(own)) or 1)
        telling = list(LICENCE)
        while any(wanted):
            covered = Counter(word for held, more in zip(left, wanted) if more for word in held.difference(telling))
            telling.append(max(covered, key=lambda word: (covered[word] / (1 + ordinary[word]) ** 2, len(word), word)))
            wanted = [more - (telling[-1] in held) if more else 0 for held, more in zip(left, wanted)]
        return telling

    def may_name(self, text: Column) -> Column:
        """Whether a text has any telling word. Without one, it holds no notice."""
        return F.arrays_overlap(words(text), F.array(*map(F.lit, self.telling)))

    def judge(self, passage: Column) -> Column:
        """A passage's most likely ``predicted`` family, its ``probability``, and
        the words and pairs ``held`` that the model or a template knows."""
        none = [0.0] * len(self.families)
        known = {gram: none for template in self.templates for gram in template["held"]} | self._weights
        weights, vocabulary = _constant(known, "map<string, array<double>>"), _constant(sorted(known), "array<string>")
        start = _constant(self.intercepts, "array<double>")

        def likeliest(held: Column, odds: Column) -> Column:
            best = F.array_max(odds)
            family = F.element_at(F.array(*map(F.lit, self.families)), F.array_position(odds, best).cast("int"))
            share = best / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)
            return F.struct(family.alias("predicted"), share.alias("probability"), held.alias("held"))

        def rated(held: Column) -> Column:
            scores = F.aggregate(held, start, lambda sums, gram: F.zip_with(sums, weights[gram], lambda a, b: a + b))
            return _named(F.transform(scores, lambda x: F.exp(self.scale * x)), lambda odds: likeliest(held, odds))

        return _named(F.array_intersect(grams(passage), vocabulary), rated)

    def nearest(self, held: Column, family: Column) -> Column:
        """The largest ``share`` of a template's words and pairs that is held, and
        the family ``of`` that template; of one family's templates unless null."""
        templates = _constant(self.templates, "array<struct<family: string, held: array<string>>>")
        fitting = F.filter(templates, lambda x: family.isNull() | (x["family"] == family))
        share = lambda x: F.size(F.array_intersect(x["held"], held)) / F.size(x["held"])
        return F.array_max(F.transform(fitting, lambda x: F.struct(share(x).alias("share"), x["family"].alias("of"))))

    def _calibrated(self, spark: SparkSession, unseen: list[tuple[str, str]]) -> float:
        """The factor on the scores that makes unseen notices most likely."""
        scored = []
        for family, held in _paragraphs(spark, unseen).select("family", grams(F.col("paragraph"))).collect():
            weights = (self._weights[gram] for gram in held if gram in self._weights)
            scored.append((self.families.index(family), [sum(x) for x in zip(self.intercepts, *weights)]))

        def loss(scale: float) -> float:
            return sum(math.log(sum(math.exp(scale * (x - scores[at])) for x in scores)) for at, scores in scored)

        return min((step / 10 for step in range(2, 31)), key=loss)


def scan(docs: DataFrame, model: LicenceModel, min_probability: float = 0.5, min_template: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each licence notice: ``key``, ``paragraph`` (the number of its
    first line, from 0), ``lines`` (how many it was read from), ``family``,
    ``probability``, ``template_share`` (of a template's words and pairs, how
    many it holds) and ``confirmed``.

    Each line is judged alone. A notice that only shows when lines of a
    paragraph are read together gives one row for each paragraph and family.
    Notices of other licences are ``unknown``, as are those of which no family
    has enough probability. Null and empty texts have none. Repeated rows stay
    repeated.
    """

    def judged(passage: Column) -> Column:
        return F.struct(passage["block"], passage["paragraph"], passage["lines"], model.judge(passage["passage"]).alias("verdict"))

    texts = docs.select(F.col(key), F.col(text).alias("text")).where(model.may_name(F.col("text")))
    passages = F.filter(_passages(F.col("text")), lambda passage: model.may_name(passage["passage"]))
    notices = F.filter(F.transform(passages, judged), lambda passage: passage["verdict"]["predicted"] != NONE)
    found = texts.withColumn("row", F.monotonically_increasing_id()).select("row", key, F.inline(notices))

    sure = (F.col("verdict.predicted") != UNKNOWN) & (F.col("verdict.probability") >= min_probability)
    found = found.withColumn("family", F.when(sure, F.col("verdict.predicted")))
    found = found.select("*", F.inline(F.array(model.nearest(F.col("verdict.held"), F.col("family")))))
    found = found.select(
        "row", key, "block", "paragraph", "lines", F.col("of").alias("near"), F.coalesce("family", F.lit(UNKNOWN)).alias("family"), "verdict.probability",
        F.col("share").alias("template_share"), (F.col("family").isNotNull() & (F.col("share") >= min_template)).alias("confirmed"),
    )
    return _narrowest(found).select(key, "paragraph", "lines", "family", "probability", "template_share", "confirmed")


def _narrowest(found: DataFrame) -> DataFrame:
    """Leaves out lines read together that say no more of a family than one of
    them does alone, keeps the best of the others for each paragraph and family,
    and leaves out the single lines that are parts of it. An unknown notice
    counts to the family whose template is nearest."""
    group = Window.partitionBy("row", "block", "near")
    alone = F.when(F.col("lines") == 1, F.col("template_share"))
    near = F.max(alone).over(group.orderBy("paragraph").rangeBetween(0, _TOGETHER - 1))
    inside = F.when(F.col("lines") <= _TOGETHER, near).otherwise(F.max(alone).over(group))
    found = found.withColumn("inside", inside).where("lines = 1 OR inside IS NULL OR template_share > inside")
    rank = F.struct("template_share", "probability", (-F.col("lines")).alias("short"), (-F.col("paragraph")).alias("early"))
    found = found.withColumn("rank", rank).withColumn("best", F.max(F.when(F.col("lines") > 1, F.col("rank"))).over(group))
    start, end = -F.col("best.early"), -F.col("best.early") - F.col("best.short")
    part = (F.col("paragraph") >= start) & (F.col("paragraph") < end) & (F.col("template_share") < F.col("best.template_share"))
    return found.where(F.when(F.col("lines") > 1, F.col("rank") == F.col("best")).otherwise(~F.coalesce(part, F.lit(False))))
