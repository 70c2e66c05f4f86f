"""Find licences in texts by comparing passages with licence templates.

Every line, sentence and paragraph is normalised (lower case, letters and digits
only, no comment marks) and compared with each template by the Dice coefficient
of their word pairs.  So is every run of words that opens like a template and is
as long, which finds notices within longer sentences.  A coefficient of at least
``t`` needs pair counts within a factor of ``(2 - t) / t`` of each other, so most
templates are ruled out by size alone.

Tags and notices that list several licences, or call them by short names, are first
put as one plain notice for each licence.  A notice that is denied ("not licensed
under ...") is none.
All of it is built-in column expressions within a row; nothing is shuffled.
"""

from __future__ import annotations

import re
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licences by SPDX identifier with the names they go by in notices.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0",
                        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"],
}

#: Notices that name a licence.
NOTICES = ["Licensed under {}", "Released under {}", "Distributed under {}",
           "This work is licensed under {}", "Licensed under the terms of {}"]

#: GNU licences are also called by their initials and main version, as in GPLv3 or GPL v3.
SHORT_NAMES = {spdx: [spdx] for spdx in NAMES} | {
    spdx: [spdx, *(f"{family}{gap}v{version.removesuffix('.0')}" for gap in ("", " "))]
    for spdx in NAMES if "GPL" in spdx for family, version in [spdx.split("-")]}

#: What comes before the licences of a notice or tag, in normalised text.
BEFORE_NAMES = (r"(?:(?:licensed|released|distributed)(?: under)?(?: the terms of)?(?: either)?(?: of)?"
                r"|spdx license identifier)")
#: Words of which every such notice or tag has one.
NOTICE_WORDS = ["licensed", "released", "distributed", "spdx"]
#: A notice that is denied, up to its verb.
DENIED = (r"(?i)(?:\b(?:not|never|longer)|n['’]t)\s+(?:(?:be|been|being|yet|dual)[\s-]+)*"
          r"(?:licensed|released|distributed)\b")

#: Words of everyday prose that are poor signs of a licence.
COMMON = {"a", "and", "any", "by", "for", "in", "is", "of", "or", "the", "this", "to", "under",
          "with", "work", "you"}

#: Grants and short licence texts, without copyright line and disclaimer.
GRANTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files (the \"Software\"), to deal in the Software "
           "without restriction, including without limitation the rights to use, copy, modify, "
           "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
           "permit persons to whom the Software is furnished to do so, subject to the following "
           "conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
           "without fee is hereby granted, provided that the above copyright notice and this "
           "permission notice appear in all copies.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                  "this file except in compliance with the License. You may obtain a copy of the "
                  "License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are "
                    "permitted provided that the following conditions are met: 1. Redistributions of source "
                    "code must retain the above copyright notice, this list of conditions and the following "
                    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
                    "this list of conditions and the following disclaimer in the documentation and/or other "
                    "materials provided with the distribution.",
    "Zlib": "Permission is granted to anyone to use this software for any purpose, including commercial "
            "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
               "of the MPL was not distributed with this file, You can obtain one at "
               "http://mozilla.org/MPL/2.0/.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse "
               "Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
               "neighboring rights to this software to the public domain worldwide.",
}
GRANTS["BSD-3-Clause"] = GRANTS["BSD-2-Clause"] + (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.")

#: The grant that GNU licences ask for, with what it calls the work, the licence and its version.
GNU_GRANT = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} "
             "License as published by the Free Software Foundation, either version {} of the License, or (at your "
             "option) any later version.")
GNU = {"GPL-2.0": ("program", ";", "General Public", "2"), "GPL-3.0": ("program", ":", "General Public", "3"),
       "LGPL-2.1": ("library", ";", "Lesser General Public", "2.1"),
       "LGPL-3.0": ("library", ":", "Lesser General Public", "3"),
       "AGPL-3.0": ("program", ":", "Affero General Public", "3")}
GRANTS |= {spdx: GNU_GRANT.format(*words) for spdx, words in GNU.items()}

#: The notice that Creative Commons asks for, by the terms of the licence.
GRANTS |= {f"CC-{code}-4.0": f"This work is licensed under a Creative Commons {terms} 4.0 International License."
           for code, terms in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike",
                               "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                               "BY-NC-SA": "Attribution-NonCommercial-ShareAlike"}.items()}

#: Marks that open a line of a comment in common programming languages, and those that end one.
COMMENT_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/|\*+|//+|#+|;+|%+|--+|<!--|dnl\b|REM\b|\.\.)[ \t]*|[ \t]*(?:\*+/|-->)[ \t]*$"
#: Words that a run must share with the opening of a template.
OPENING = 2


def normalised(text: str) -> str:
    return " ".join(re.sub(r"[\W_]+", " ", text.lower()).split())


def templates() -> list[tuple[str, str]]:
    """Notices and grants with their licences; they may stand anywhere in a text."""
    def article(name: str) -> str:
        return f"the {name}" if name.endswith("License") or "License," in name else name

    notices = [(spdx, notice.format(article(name)))
               for spdx, names in NAMES.items() for name in names for notice in NOTICES]
    return notices + list(GRANTS.items())


def titles() -> list[tuple[str, str]]:
    """Headings and short notices with their licences; they count only as passages of their own.

    Names such as "CC BY-ND 4.0" hold no word that is rare elsewhere, so they need a notice."""
    return [(spdx, form.format(name, spdx)) for spdx, names in NAMES.items() for name in names
            for form in ("{}", "The {} ({})") if not name.startswith("CC")] + [
        (spdx, form.format(name)) for spdx, names in SHORT_NAMES.items() for name in names
        for form in ("Licensed under {}", "License: {}")]


def listed_notices(plain: Column) -> Column:
    """A notice of its own for every licence that a notice or tag of a normalised text lists."""
    known = {normalised(name) for names in (*NAMES.values(), *SHORT_NAMES.values()) for name in names}
    # "MIT" and "MIT License" are one name, and the longest comes first.
    name = f"(?:{'|'.join(sorted(known, key=lambda n: (-len(n), n)))})(?![^ ])"
    between = "(?: (?:or|and|the|gnu|license))*"
    lists = F.regexp_extract_all(plain, F.lit(f"(?<![^ ]){BEFORE_NAMES}(?:{between} {name})+"), F.lit(0))
    names = F.array_distinct(F.flatten(F.transform(
        lists, lambda one: F.regexp_extract_all(one, F.lit(f"(?<= ){name}"), F.lit(0)))))
    return F.flatten(F.transform(names, lambda n: F.array(
        F.concat(F.lit("licensed under "), n), F.concat(F.lit("licensed under the "), n))))


def word_pairs(text: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words of a normalised text."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    pairs = F.transform(F.array(words), lambda w: F.transform(
        F.slice(w, 1, F.size(w) - 1), lambda first, i: F.xxhash64(first, F.get(w, i + 1))))
    return F.array_distinct(F.element_at(pairs, 1))


def marker_words(texts: list[str], threshold: float) -> list[str]:
    """Words of which every passage that matches a template has at least one.

    A match shares at least ``t / (2 - t)`` of the template's word pairs, so it
    holds a marker as soon as markers touch more than the rest of the pairs.
    """
    spare, markers = 1 - threshold / (2 - threshold), set()
    for text in texts:
        words = normalised(text).split()
        pairs = set(pairwise(words))
        touched = {p for p in pairs if markers & {*p}}
        while len(touched) <= spare * len(pairs):
            new = lambda w: sum(w in p for p in pairs - touched)
            markers.add(max(sorted({*words} - markers), key=lambda w: (
                new(w) > 0, w not in COMMON, len(w))))
            touched = {p for p in pairs if markers & {*p}}
    return sorted(markers)


def find_licenses(docs: DataFrame, threshold: float = 0.8, text_col: str = "text") -> DataFrame:
    """Add ``licenses`` to every row: the licences that passages of the text
    resemble most, each with its best Dice coefficient (structs of ``license``
    and ``score``, by name).

    Null, empty and unlicensed texts get an empty array; rows that repeat are
    rated each on their own; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    anywhere = templates()
    known = anywhere + titles()
    rated = spark.createDataFrame(known, "license string, text string").select(
        "license", word_pairs(F.col("text")).alias("pairs")).collect()
    worded = [normalised(text).split() for _, text in anywhere]
    lengths = [len(w) for w in worded]
    array = F.expr("array(" + ", ".join(
        f"named_struct('license', '{r['license']}', 'words', {words}, "
        f"'pairs', array({', '.join(f'{p}L' for p in r['pairs'])}))"
        for r, words in zip(rated, lengths + [0] * len(titles()), strict=True)) + ")")
    widest = (2 - threshold) / threshold
    sizes = [len(r["pairs"]) for r in rated]
    longest = int(2 * widest * max(len(text) for _, text in known))
    openings = sorted({" ".join(w[:OPENING]) for w in worded})
    lengths = sorted({*lengths})

    def matches(passage: Column, length: Column | None = None) -> Column:
        """Best matches of a passage among all templates, or among those with ``length`` words."""
        def rate(pairs: Column) -> Column:
            n = F.size(pairs)
            close = F.filter(array, lambda t: (F.size(t["pairs"]) <= n * widest)
                             & (n <= F.size(t["pairs"]) * widest) if length is None else t["words"] == length)
            scored = F.transform(close, lambda t: F.struct(
                t["license"].alias("license"),
                (2.0 * F.size(F.array_intersect(t["pairs"], pairs)) / (F.size(t["pairs"]) + n))
                .alias("score")))
            best = F.array_max(F.transform(scored, lambda s: s["score"]))
            return F.filter(scored, lambda s: (s["score"] >= threshold) & (s["score"] == best))
        return F.element_at(F.transform(F.array(word_pairs(passage)), rate), 1)

    def within(run: Column) -> Column:
        """Matches of the first words of a run, as many as a template has; those that explain most words."""
        def rate(words: Column) -> Column:
            sizes = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.size(words))
            tried = F.flatten(F.transform(sizes, lambda n: F.transform(
                matches(F.array_join(F.slice(words, 1, n), " "), n),
                lambda m: F.struct((m["score"] * n).alias("words"), m["license"].alias("license"),
                                   m["score"].alias("score")))))
            most = F.array_max(F.transform(tried, lambda m: m["words"]))
            return F.transform(F.filter(tried, lambda m: m["words"] == most),
                               lambda m: F.struct(m["license"].alias("license"), m["score"].alias("score")))
        return F.element_at(F.transform(F.array(F.split(run, " ")), rate), 1)

    whole = F.coalesce(F.col(text_col), F.lit(""))
    text = F.regexp_replace(F.regexp_replace(whole, F.lit(COMMENT_MARKS), F.lit("")),
                            F.lit(DENIED), F.lit("unlicensed"))
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    runs = F.regexp_extract_all(plain, F.lit(
        rf"(?<![^ ])(?=((?:{'|'.join(openings)})(?: [^ ]++){{0,{max(lengths) - OPENING}}}+))"), F.lit(1))
    any_case = ("".join(f"[{c.upper()}{c}]" for c in word)
                for word in {*NOTICE_WORDS, *marker_words([t for _, t in known], threshold)})
    marker = f"(?<![A-Za-z0-9])(?:{'|'.join(any_case)})(?![A-Za-z0-9])"
    fits = lambda p: F.length(p).between(min(sizes), longest) & p.rlike(marker)
    lines = F.filter(F.split(text, "\n"), fits)
    paragraphs = F.filter(F.split(text, r"\n\s*\n"), lambda p: fits(p) & p.contains("\n"))
    sentences = F.filter(F.split(text, r"(?<=[.!?])\s+"), fits)
    # Given as it is, ``matches`` would take a passage's place in the list for its length.
    found = F.concat(F.flatten(F.transform(F.array_distinct(F.concat(
        lines, sentences, paragraphs, listed_notices(plain))), lambda p: matches(p))),
                     F.flatten(F.transform(runs, within)))
    names = F.array_sort(F.array_distinct(F.transform(found, lambda s: s["license"])))
    best = F.transform(F.array(found), lambda all_found: F.transform(names, lambda name: F.struct(
        name.alias("license"), F.array_max(F.transform(
            F.filter(all_found, lambda s: s["license"] == name), lambda s: s["score"]))
        .alias("score"))))
    none = F.array().cast("array<struct<license:string,score:double>>")
    return docs.withColumn("licenses", F.when(whole.rlike(marker), F.element_at(best, 1)).otherwise(none))
