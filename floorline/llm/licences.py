"""Finds licence notices in documents by conditional compression.

Lines that speak of licensing are cut out as candidate blocks. A block that repeats a known notice
compresses far better with that notice as dictionary than without. Notices are ranked by that
gain, and the best is confirmed by its exact wording: the words that differ are reported, and too
many of them, or one that tells licences apart, make it no match.
"""

from __future__ import annotations

import difflib
import re
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.texts import table

#: Known notices by licence, as their publishers word them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)
#: Licences that open alike: the shared opening, words that show that the conditions follow, the licence
#: without any further clause, and the clauses that make it another one. All as words in lower case.
FAMILIES = {
    "MIT": (
        "permission is hereby granted free of charge to any person obtaining a copy", "furnished to do so",
        "MIT-0", (("this permission notice shall be included", "MIT"),),
    ),
    "BSD-3-Clause": (
        "redistribution and use in source and binary forms", "redistributions in binary form must reproduce",
        "BSD-2-Clause", (("all advertising materials", "BSD-4-Clause"), ("endorse or promote products", "BSD-3-Clause")),
    ),
}
#: With these words the conditions of those licences end.
DISCLAIMER = "software is provided"
#: A machine-readable statement: identifiers joined by AND or OR, each perhaps WITH an exception.
SPDX = re.compile(r"SPDX-License-Identifier:[ \t(]*([A-Za-z0-9][\w.+-]*(?:[ \t()]+(?:AND|OR|WITH)[ \t(]+[A-Za-z0-9][\w.+-]*)*)")
#: A document without any of these words, in any case, has no notice.
CANDIDATE = r"(?i)licen[sc]e|permission is hereby|permission to use|redistribution and use"
WORD = re.compile(r"[\w.-]*\w")
#: Words that may differ without making another notice.
FREE_WORDS = frozenset("a an the this work file software program document project code content text is are was under and of in to by it".split())
#: Part of the most it can save that a notice must save for its wording to be compared.
LEAST_GAIN = 0.3
#: Notices are looked for in pieces of so many words, each overlapping the next by half, which holds the longest notice.
PIECE = 60


@cache
def compressors() -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    raw = [zstandard.ZstdCompressionDict(t.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for _, t in NOTICES]
    return zstandard.ZstdCompressor(level=19), [zstandard.ZstdCompressor(level=19, dict_data=d) for d in raw]


def compressed(data: bytes) -> tuple[int, list[int]]:
    """The compressed size without help and with each notice as dictionary."""
    plain, helped = compressors()
    return len(plain.compress(data)), [len(c.compress(data)) for c in helped]


@cache
def own_gains() -> list[int]:
    """What each notice saves on itself: the most it can save."""
    gains = []
    for i, (_, text) in enumerate(NOTICES):
        alone, helped = compressed(text.lower().encode())
        gains.append(max(alone - helped[i], 1))
    return gains


def wording(notice: str, block: str) -> tuple[list[str], range] | None:
    """The words by which a block's best copy of a notice differs and its place, or None if it is another wording."""
    wanted, given = WORD.findall(notice.lower()), WORD.findall(block.lower())
    matcher = difflib.SequenceMatcher(None, wanted, given, autojunk=False)
    same = [m for m in matcher.get_matching_blocks() if m.size]
    if not same:
        return None
    place = range(same[0].b, same[-1].b + same[-1].size)
    inside = given[place.start : place.stop]
    changes: list[str] = []
    for kind, a, b, c, d in difflib.SequenceMatcher(None, wanted, inside, autojunk=False).get_opcodes():
        if kind != "equal":
            changes += [f"-{w}" for w in wanted[a:b]] + [f"+{w}" for w in inside[c:d]]
    free = all(c[1:] in FREE_WORDS for c in changes)
    return (changes, place) if free and 5 * len(changes) <= 2 * len(wanted) else None


def pieces(text: str) -> list[str]:
    """The parts of a text around words on licensing: runs of lines, long ones cut into overlapping pieces."""
    lines, runs, last = text.split("\n"), [], -2
    candidate = re.compile(CANDIDATE)
    for i, line in enumerate(lines):
        if candidate.search(line):
            for j in range(max(last + 1, i - 1), min(i + 2, len(lines))):
                runs.append([lines[j]]) if j != last + 1 or not runs else runs[-1].append(lines[j])
                last = j
    found = [line for line in lines if candidate.search(line) and len(line.split()) <= PIECE]
    for run in runs:
        words = " ".join(run).split()
        cut = [" ".join(words[i : i + PIECE]) for i in range(0, max(len(words) - PIECE // 2, 1), PIECE // 2)]
        found += [c for c in cut if candidate.search(c)]
    return found


def family_members(licence: str, text: str) -> set[str]:
    """Which licences of its family a text holds where the opening of ``licence`` was found.

    An opening without conditions after it counts as ``licence`` itself.
    """
    if licence not in FAMILIES:
        return {licence}
    opening, conditions, plain, clauses = FAMILIES[licence]
    members = set()
    for rest in " ".join(WORD.findall(text.lower())).split(opening)[1:]:
        rest = rest.split(DISCLAIMER)[0]
        members.add(next((other for clause, other in clauses if clause in rest), plain) if conditions in rest else licence)
    return members or {licence}


def stated_identifiers(text: str) -> set[str]:
    """The licences that a text's machine-readable statements name."""
    parts = (part for found in SPDX.findall(text) for part in re.split(r"[ \t()]+(?:AND|OR)[ \t(]+", found))
    return {re.split(r"[ \t()]+WITH", part)[0].rstrip(".") for part in parts}


def notices_in(text: str) -> dict[str, tuple[float, list[str]]]:
    """Licences in a text, each with its best gain and the words that differ from its notice."""
    best: dict[str, tuple[float, list[str]]] = {}
    for piece in set(pieces(text)):
        alone, helped = compressed(piece.lower().encode())
        gains = (((alone - h) / own, i) for i, (h, own) in enumerate(zip(helped, own_gains(), strict=True)))
        found = [(gain, NOTICES[i][0], *w) for gain, i in sorted((g for g in gains if g[0] >= LEAST_GAIN), reverse=True) if (w := wording(NOTICES[i][1], piece))]
        for gain, licence, changes, place in found:
            # of the notices that the same words resemble, only the nearest count
            nearer = any(len(c) < len(changes) and p.start < place.stop and place.start < p.stop for _, _, c, p in found)
            if not nearer and (licence not in best or len(changes) < len(best[licence][1])):
                best[licence] = (round(min(gain, 1.0), 4), changes)
    named = {member: found for licence, found in best.items() for member in family_members(licence, text)}
    return named | {licence: (1.0, []) for licence in stated_identifiers(text)}


def licence_notices(docs: DataFrame) -> DataFrame:
    """``doc_id, licence, gain, changes`` for every licence notice in a document.

    A licence is reported once a document. NULL and empty texts have none; repeated rows each
    report theirs. Other columns are not read.
    """
    kind = "array<struct<licence:string,gain:double,changes:array<string>>>"

    @F.arrow_udf(kind)
    def scan(texts: pa.Array) -> pa.Array:
        rows = [[{"licence": k, "gain": g, "changes": c} for k, (g, c) in sorted(notices_in(t).items())] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("licence", pa.string()), ("gain", pa.float64()), ("changes", pa.list_(pa.string()))])))

    candidates = docs.where(F.regexp_like("text", F.lit(CANDIDATE)))
    return candidates.select("doc_id", F.explode(scan("text")).alias("n")).select("doc_id", "n.*")


def run_licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents, with how their wording differs from the known one."""
    return licence_notices(table(spark, root, "documents"))
