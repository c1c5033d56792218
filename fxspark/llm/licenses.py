"""Licence notices in documents, found by comparing passages with templates."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)

#: Licence ids and the wording of their usual notices, and of the titles that long licence texts begin with.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-2.0", _GNU_HEADER.format(work="program", name="General Public License", version="2")),
    ("GPL-3.0", _GNU_HEADER.format(work="program", name="General Public License", version="3")),
    ("LGPL-2.1", _GNU_HEADER.format(work="library", name="Lesser General Public License", version="2.1")),
    ("LGPL-3.0", _GNU_HEADER.format(work="library", name="Lesser General Public License", version="3")),
    ("AGPL-3.0", _GNU_HEADER.format(work="program", name="Affero General Public License", version="3")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

#: Words that most English texts hold, so that they tell little about a licence.
COMMON = {"a", "an", "and", "any", "as", "by", "following", "for", "in", "is", "it", "of", "or", "that", "the", "this", "to", "under", "with"}


def _template_pairs(text: str) -> list[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted(set(zip(words, words[1:])))


def _marker_words(templates: list[list[tuple[str, str]]], least: float) -> list[str]:
    """Words of which every passage that is alike enough to a template holds at least one.

    Long words come first and common ones last: few other texts hold them, so few are cut up in vain.
    """
    markers: set[str] = set()
    for pairs in sorted(templates, key=len):
        for word in sorted({w for pair in pairs for w in pair}, key=lambda w: (w in COMMON, -len(w), w)):
            rest = sum(not any(m in w for m in markers for w in pair) for pair in pairs)
            if 2 * rest < least * (rest + len(pairs)):
                break
            if not any(m in word for m in markers):
                markers.add(word)
    return sorted(m for m in markers if not any(other in m for other in markers - {m}))


def _words(passage: Column) -> Column:
    return F.filter(F.split(F.regexp_replace(passage, r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")


def _word_pairs(words: Column) -> Column:
    follows = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(
        F.zip_with(F.slice(words, 1, follows), F.slice(words, 2, follows), lambda a, b: F.concat_ws(" ", a, b))
    )


def scan_licenses(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """Find the licence notices that each document holds.

    ``documents`` needs ``doc_id`` and ``text``. Passages are the whole text,
    its paragraphs, its lines, the sentences of both, and two neighbouring
    sentences of a paragraph. A line without letters and digits, such as a lone
    comment mark, ends a paragraph. A passage is a notice if the
    Dice coefficient of its distinct word pairs and a template's is ``least`` or
    more. Case and everything but letters and digits are ignored. Returns, for
    every row, ``doc_id``, ``license`` and ``score`` (the best match, ties to the
    greater id, or null) and ``licenses`` (the best match of every
    notice, sorted). Null,
    empty and one-word texts match nothing.

    A text without any of the templates' marker words cannot match and is not
    cut up. A template is compared only with passages whose size allows the
    coefficient. Nothing is shuffled.
    """
    templates = [(name, pairs) for name, text in notices if (pairs := _template_pairs(text))]
    markers = _marker_words([pairs for _, pairs in templates], least)
    low, high = (least / (2 - least), (2 - least) / least)
    known = F.array(
        *[
            F.struct(F.lit(name).alias("license"), F.array(*[F.lit(" ".join(p)) for p in pairs]).alias("pairs"))
            for name, pairs in templates
        ]
    )
    text = F.col("lower")
    lines = F.split(text, r"\R")
    paragraphs = F.split(text, r"\R(?:[^\p{L}\p{N}\r\n]*+\R)+")

    def clauses(parts: Column) -> Column:
        return F.flatten(F.transform(parts, lambda part: F.split(part, r"(?<=[.!?;:])\s+")))

    def sentences(paragraph: Column) -> Column:
        # Not cut at colons and semicolons: the version may stand behind one.
        found = F.split(paragraph, r"(?<=[.!?])\s+")
        following = F.slice(found, 2, F.size(found))
        return F.concat(found, F.zip_with(found, following, lambda a, b: F.concat_ws(" ", a, b)))

    passages = F.array_distinct(
        F.concat(
            F.array(text), paragraphs, lines, clauses(lines), clauses(paragraphs), F.flatten(F.transform(paragraphs, sentences))
        )
    )
    # Lower-cased once, in a projection of its own, for all markers.
    rows = documents.select("doc_id", "text", F.lower("text").alias("lower"))

    def has_marker(passage: Column) -> Column:
        return reduce(or_, [passage.contains(marker) for marker in markers])

    marked = F.when(has_marker(text), F.filter(passages, has_marker))

    def best_match(pairs: Column) -> Column:
        fitting = F.filter(known, lambda t: F.size(pairs).between(F.size(t["pairs"]) * low, F.size(t["pairs"]) * high))
        scored = F.transform(
            fitting,
            lambda t: F.struct(
                (2 * F.size(F.array_intersect(pairs, t["pairs"])) / (F.size(pairs) + F.size(t["pairs"]))).alias("score"),
                t["license"].alias("license"),
            ),
        )
        return F.array_max(scored)

    matches = F.filter(F.transform(F.transform(F.transform(marked, _words), _word_pairs), best_match), lambda m: m["score"] >= least)
    return rows.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        F.array_max("matches")["license"].alias("license"),
        F.array_max("matches")["score"].alias("score"),
        F.coalesce(F.array_sort(F.array_distinct("matches.license")), F.array().cast("array<string>")).alias("licenses"),
    )
