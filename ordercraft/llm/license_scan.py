"""Licence notices in texts, found by likeness to templates.

Every line, and every paragraph of several lines, is normalised to lower-case words and compared
with licence templates by the Dice coefficient of their word bigrams. The numbers of bigrams
bound the coefficient, so only templates of a similar size are compared, and only with passages
that share enough bigrams with any template. A few of these tell which passages can, before any
is cut into words. A passage that is no notice as a whole is searched
for one inside: stretches of about a template's size, from each bigram of the template on. Where
stretches overlap, the likest names the licence. All steps are column expressions over one scan;
only the notices found are shuffled.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.tables import table

#: A notice must be at least this alike to a template.
LIKENESS = 0.8

#: Licences of one family by SPDX identifier, with their names and versions.
GNU = [
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"),
]
CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

#: Licence notices and texts by SPDX identifier, as they are commonly written. Several may share an identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    *[(f"{key}-only", f"This work is licensed under the GNU {name}, version {v}.") for key, name, v in GNU],
    *[(f"{key}-or-later", f"This work is licensed under the GNU {name}, version {v} or later.") for key, name, v in GNU],
    *[(f"{key}-or-later", f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version.") for key, name, v in GNU],
    *[(f"CC-{key}-4.0", f"Licensed under CC {key} 4.0.") for key, _ in CREATIVE_COMMONS],
    *[(f"CC-{key}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for key, name in CREATIVE_COMMONS],
]

#: Words that set licences of a family apart. A notice has those of its template and no others; it also has the template's numbers.
MARKS = ["affero", "lesser", "library", "later", "nc", "noncommercial", "nd", "noderivatives", "sa", "sharealike"]

#: Licences that begin like a longer one, with words found only in the longer one's text, and its identifier.
CONTINUED = {"BSD-2-Clause": ("neither the name", "BSD-3-Clause")}


def _marks(template: str) -> tuple[list[str], list[str]]:
    """Words, between spaces, that a notice of this template must have, and those that it must not."""
    own = set(re.findall(r"[^\W_]+", template.lower()))
    return [f" {w} " for w in sorted(own) if w in MARKS or w.isdigit()], [f" {w} " for w in MARKS if w not in own]


def _plain(words_: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words_, " "), F.lit(" "))


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words_: Column) -> Column:
    """Distinct neighbouring words."""
    n = F.size(words_)
    pairs = F.zip_with(F.slice(words_, 1, F.greatest(n - 1, F.lit(0))), F.slice(words_, 2, F.greatest(n - 1, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def telling_bigrams(templates: list[list[str]], part: float) -> list[str]:
    """Bigrams, of which every passage with this share of a template's bigrams has at least one.

    Each template gives its longest ones, which are rare elsewhere, until the others are too few.
    """
    found: set[str] = set()
    for own in sorted(templates, key=len):
        left = sorted(set(own) - found, key=lambda g: (len(g), g))
        while left and len(left) >= part * len(own):
            found.add(left.pop())
    return sorted(found)


def _has_any(text: Column, grams: list[str]) -> Column:
    return F.lower(text).rlike(r"(?<![\p{L}\p{N}])(?:" + "|".join(grams).replace(" ", r"[^\p{L}\p{N}]+") + ")")


def _inside(notice: Column, close: Column, likeness: float) -> Column:
    """Notices (unlike, license, notice) within a passage, for the templates (license, grams, has, lacks) close to it."""
    tokens = F.regexp_extract_all(notice, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))

    def stretches(pairs, plain, template):
        grams, m = template["grams"], F.size(template["grams"])
        starts = F.filter(F.sequence(F.lit(1), F.size(pairs)), lambda i: F.array_contains(grams, F.get(pairs, i - 1)))

        def measured(i, size):
            unlike = F.transform(F.array(F.array_distinct(F.slice(pairs, i, size))), lambda own: -(
                2 * F.size(F.array_intersect(own, grams)) / (F.size(own) + m)))
            return F.struct(F.get(unlike, F.lit(0)).alias("unlike"), template["license"].alias("license"), i.alias("begin"), (i + size).alias("end"))

        def fits(x):
            text = _plain(F.slice(plain, x["begin"], x["end"] - x["begin"] + 1))
            return F.exists(F.array(text), lambda text: F.forall(
                template["has"], lambda w: F.contains(text, w)) & ~F.exists(template["lacks"], lambda w: F.contains(text, w)))

        sizes = [F.ceil(m * f).cast("int") for f in (0.75, 1.0, 1.25, 1.5)]
        alike = F.filter(F.flatten(F.transform(starts, lambda i: F.array(*[measured(i, n) for n in sizes]))), lambda x: x["unlike"] <= -likeness)
        return F.filter(alike, fits)

    def likest(found):
        def better(y, x):
            return (y["unlike"] < x["unlike"]) | ((y["unlike"] == x["unlike"]) & (y["end"] - y["begin"] > x["end"] - x["begin"]))

        return F.filter(found, lambda x: ~F.exists(found, lambda y: better(y, x) & (y["begin"] <= x["end"]) & (x["begin"] <= y["end"])))

    def among(plain):
        pairs = F.zip_with(F.slice(plain, 1, F.size(plain) - 1), F.slice(plain, 2, F.size(plain) - 1), lambda a, b: F.concat_ws(" ", a, b))
        return F.flatten(F.transform(F.array(pairs), lambda p: F.flatten(F.transform(close, lambda t: stretches(p, plain, t)))))

    def search(tokens):
        # Words, bigrams and stretches reach inner functions as values, so none is made again for each test.
        plain = F.transform(tokens, lambda t: F.lower(F.regexp_extract(t, r"^[\p{L}\p{N}]+", 0)))
        found = F.flatten(F.transform(F.array(plain), among))
        return F.transform(F.flatten(F.transform(F.array(found), likest)), lambda x: F.struct(
            x["unlike"].alias("unlike"), x["license"].alias("license"),
            F.rtrim(F.array_join(F.slice(tokens, x["begin"], x["end"] - x["begin"] + 1), "")).alias("notice")))

    return F.flatten(F.transform(F.array(tokens), search))


def scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, likeness: float = LIKENESS,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences named in each text: (doc_id, license, likeness, notice), one row per text and licence.

    A passage counts for the licence whose template it is most like, among those of which it has
    the marks: the version, and words such as "Affero", "later" or "NoDerivatives". ``notice`` is the likest
    passage, the alphabetically first among equals. Texts without a notice, null and empty ones give no row. Repeated rows give
    repeated results, and null ids are passed through. Other columns are ignored.
    """
    read = F.array(*[bigrams(words(F.lit(text))) for _, text in templates])
    known = [(name, grams, *_marks(text)) for (name, text), grams in zip(templates, docs.sparkSession.range(1).select(read).first()[0])]
    every = sorted({g for _, grams, *_ in known for g in grams})
    least = min(len(grams) for _, grams, *_ in known)
    # A notice has at least this share of its template's bigrams, however few others it has.
    part = likeness / (2 - likeness)
    telling = telling_bigrams([grams for _, grams, *_ in known], part)
    paragraphs = F.filter(F.split("text", r"\n\s*\n"), lambda p: F.instr(F.rtrim(p), "\n") > 0)
    longer = F.array_compact(F.array(*[F.when(F.contains(F.lower("text"), F.lit(told)), F.lit(name)) for name, (told, _) in CONTINUED.items()]))
    passages = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where(_has_any(F.col("text"), telling)).withColumn(
        "row", F.monotonically_increasing_id()).select("doc_id", "row", longer.alias("longer"), F.explode(
            F.array_distinct(F.concat(F.split("text", r"\r?\n"), paragraphs))).alias("notice")).where(_has_any(F.col("notice"), telling))

    # Inner functions get words and bigrams as values, so each is made once per passage.
    sizes = F.transform(
        F.transform(F.array(words(F.col("notice"))), bigrams),
        lambda grams: F.struct(F.size(grams).alias("n"), F.filter(grams, lambda g: g.isin(every)).alias("shared")))
    sized = passages.select("doc_id", "row", "longer", "notice", F.inline(sizes)).where(F.size("shared") >= part * least).withColumn("plain", _plain(words(F.col("notice"))))

    def told(has, lacks=()):
        return reduce(and_, [F.contains("plain", F.lit(w)) for w in has] + [~F.contains("plain", F.lit(w)) for w in lacks], F.lit(True))

    def compared(name, grams, has, lacks):
        m = len(grams)
        fits = 2 * F.least("n", F.lit(m)) >= likeness * (F.col("n") + m)
        dice = 2 * F.size(F.array_intersect("shared", F.array(*map(F.lit, grams)))) / (F.col("n") + m)
        return F.when(fits & told(has, lacks), F.struct((-dice).alias("unlike"), F.lit(name).alias("license")))

    def close(name, grams, has, lacks):
        own, texts = F.array(*map(F.lit, grams)), [F.lit(x).cast("array<string>") for x in (has, lacks)]
        alike = (F.size(F.array_intersect("shared", own)) >= part * len(grams)) & told(has)
        return F.when(alike, F.struct(F.lit(name).alias("license"), own.alias("grams"), texts[0].alias("has"), texts[1].alias("lacks")))

    whole = F.array_min(F.array(*[compared(*t) for t in known]))
    near = sized.withColumn("close", F.array_compact(F.array(*[close(*t) for t in known]))).where(F.size("close") > 0)
    alike = F.struct(F.col("whole.unlike").alias("unlike"), F.col("whole.license").alias("license"), "notice")
    found = F.when(F.col("whole.unlike") <= -likeness, F.array(alike)).otherwise(_inside(F.col("notice"), F.col("close"), likeness))
    license_ = F.col("found.license")
    for name, (_, other) in CONTINUED.items():
        license_ = F.when((F.col("found.license") == name) & F.array_contains("longer", name), other).otherwise(license_)
    scored = near.withColumn("whole", whole).select("doc_id", "row", "longer", F.explode(found).alias("found")).select(
        "doc_id", "row", "found", "found.notice", license_.alias("license"))
    best = scored.groupBy("row", "doc_id", "license").agg(F.min(F.struct("found.unlike", "notice")).alias("best"))
    return best.select("doc_id", "license", (-F.col("best.unlike")).alias("likeness"), "best.notice")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan(table(spark, root, "documents"))
