"""Find the licence of every file of a source tree.

The lines and paragraphs of a file are compared with licence notices, file headers and passages of
licence texts by the cosine of their TF-IDF vectors, in which a word counts once and weighs more
the fewer files hold it. Comment marks are left out, so a header may be wrapped over several
comment lines. A file without a notice of its own takes the licence of the nearest directory
above it that has a licence file (LICENSE, COPYING and the like).

Few passages can match at all: a notice's rarest words carry most of its length, and a passage
without any of them stays below the limit (Cauchy-Schwarz). Those words are searched
first, in whole files and then in their passages; only passages that hold one are weighed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.words import word_array
from cityflow.session import saved

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} General Public "
        "License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:")

#: Notices, file headers and passages of licence texts, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": [_GNU.format(name="Affero", version=3), "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0", "Released under the Apache License 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "BSD-2-Clause": [_BSD, "Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license", "Licensed under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        _BSD_NAMES, "3. " + _BSD_NAMES],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 Universal", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "GPL-2.0": [_GNU.format(name="", version=2), "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
                "This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0": [_GNU.format(name="", version=3), "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
                "This work is licensed under the GNU General Public License, version 3"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": [_GNU.format(name="Lesser", version="2.1"), "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": [_GNU.format(name="Lesser", version=3), "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MIT": [
        "Released under the MIT License", "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.", "Mozilla Public License Version 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
#: An identifier line is known for each of them, also with these endings.
_IDENTIFIER, _ENDINGS = "SPDX-License-Identifier: ", ("", "-only", "-or-later")
#: Words that often stand around a notice. They are weighed like those of notices; all other words
#: count as found in no other file.
_AROUND = "a all and are by code copyright details file for in is it library of package project see software that this was with work"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
MIN_COSINE = 0.8
_COMMENT = r"\s/*#;!%>-"


def _terms(text: Column) -> Column:
    """The different words of a text, lower-cased, without marks at their ends."""
    words = F.array_distinct(word_array(F.lower(text)))
    return F.array_remove(F.array_distinct(F.transform(words, lambda w: F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))), "")


def _python_terms(text: str) -> set[str]:
    return {re.sub(r"^[\W_]+|[\W_]+$", "", w) for w in text.lower().split()} - {""}


def _any_word(words: set[str]) -> str:
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(map(re.escape, sorted(words)))})(?![\p{{L}}\p{{N}}])"


def _passages(text: Column) -> Column:
    """The lines of a text, and its paragraphs of several lines. Lines without a word part them."""
    paragraphs = F.filter(F.split(text, rf"\n[{_COMMENT}]*\n"), lambda p: F.contains(p, F.lit("\n")))
    return F.concat(F.split(text, "\n"), paragraphs)


def scan(files: DataFrame, notices: Mapping[str, list[str]] = NOTICES, path_col: str = "path", text_col: str = "text",
         min_cosine: float = MIN_COSINE) -> DataFrame:
    """Add ``license``, ``similarity`` and ``license_dir`` to every row, without its text.

    ``license_dir`` is null for a licence found in the file itself, else the directory that
    it is inherited from ("" is the top). All three are null if there is none. Of equally
    similar notices the last identifier by name wins; so does the last of several licences
    in one directory. Null paths inherit nothing.
    """
    identifiers = lambda name: [_IDENTIFIER + name + ending for ending in _ENDINGS]
    templates = [(name, _python_terms(line)) for name, lines in notices.items() for line in [*lines, *identifiers(name)]]
    vocabulary = sorted(set(_AROUND.split()).union(*(t for _, t in templates))) if templates else []
    text = F.col(text_col).cast("string")
    listed = F.array(*map(F.lit, vocabulary)) if vocabulary else F.array().cast("array<string>")
    counts = dict(files.select(F.explode(F.array_intersect(_terms(text), listed)).alias("term")).groupBy("term").count().collect())
    total = files.count()
    weight = {t: math.log((total + 1) / (counts.get(t, 0) + 1)) + 1 for t in vocabulary}
    unseen = math.log(total + 1) + 1

    rare: set[str] = set()
    for _, terms in templates:
        size = sum(weight[t] ** 2 for t in terms)
        rest = size
        for term in sorted(terms, key=lambda t: (-weight[t], -len(t), t)):
            if rest < (min_cosine ** 2) * size:
                break
            rare.add(term)
            rest -= weight[term] ** 2

    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))  # the value is computed a single time

    def similarity(line: Column) -> Column:
        weights = F.create_map(*[F.lit(x) for t in vocabulary for x in (t, weight[t] ** 2)])
        squares = lambda some: F.aggregate(some, F.lit(0.0), lambda n, t: n + F.element_at(weights, t))
        known_templates = F.array(*[F.struct(F.lit(name).alias("name"), F.array(*map(F.lit, sorted(terms))).alias("terms"),
                                             F.lit(sum(weight[t] ** 2 for t in terms)).alias("length")) for name, terms in templates])

        def best(passage: Column) -> Column:
            return F.array_max(F.transform(known_templates, lambda t: F.struct(
                F.round(squares(F.array_intersect(passage["known"], t["terms"])) / F.sqrt(passage["length"] * t["length"]), 6).alias("similarity"),
                t["name"].alias("license"))))

        def weigh(both: Column) -> Column:
            length = squares(both["known"]) + unseen ** 2 * (F.size(both["terms"]) - F.size(both["known"]))
            return once(F.struct(both["known"].alias("known"), length.alias("length")), best)

        return once(_terms(line), lambda terms: once(F.struct(terms.alias("terms"), F.array_intersect(terms, listed).alias("known")), weigh))

    kept = [c for c in files.columns if c not in (text_col, "license", "similarity", "license_dir")]
    path = F.col(path_col)
    hopeful = F.filter(_passages(text), lambda passage: F.lower(passage).rlike(_any_word(rare)))
    promising = F.arrays_overlap(_terms(text), F.array(*map(F.lit, sorted(rare)))) if rare else F.lit(False)
    rows = files.select(
        F.struct(*[F.col(c) for c in kept]).alias("row"), F.regexp_extract(path, r"(?s)^(.*/)?([^/]*)$", 1).alias("dir"),
        F.regexp_extract(path, r"(?s)^(.*/)?([^/]*)$", 2).alias("name"),
        (F.when(promising, F.array_max(F.transform(hopeful, similarity)))
         if rare else F.lit(None).cast("struct<similarity:double,license:string>")).alias("own"))
    rows = saved(rows.withColumn("own", F.when(F.col("own.similarity") >= min_cosine, F.col("own"))))

    governed = rows.where(F.col("own").isNotNull() & F.col("name").rlike(LICENSE_FILE)).groupBy(F.col("dir").alias("above")).agg(
        F.max("own").alias("inherited"))
    dirs = rows.where(F.col("own").isNull() & F.col("dir").isNotNull()).select("dir").distinct()
    steps = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.concat(F.array_join(F.slice(steps, F.lit(1), n), "/"), F.when(n > 0, "/").otherwise("")))
    nearest = dirs.select("dir", F.explode(above).alias("above")).join(governed, "above").groupBy("dir").agg(
        F.max(F.struct(F.length("above"), "above", "inherited")).alias("from")).select(F.col("dir").alias("of"), "from")
    found = rows.join(nearest, F.col("own").isNull() & (F.col("dir") == F.col("of")), "left")
    best = F.coalesce("own", "from.inherited")
    return found.select(*[F.col("row").getField(c).alias(c) for c in kept], best.getField("license").alias("license"),
                        best.getField("similarity").alias("similarity"), F.when(F.col("own").isNull(), F.col("from.above")).alias("license_dir"))
