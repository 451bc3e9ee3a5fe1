"""Licence notices in texts, by a trained passage classifier and template comparison.

A passage is a stretch of one sentence in which words of licence notices follow each other
closely. Sentences go on over line breaks, so wrapped notices are judged whole. The
classifier is a sparse logistic regression on words and word pairs. It learns each licence
family from the usual wordings of its notice and from short forms (a name in a phrase such
as "released under the ..."), and the class ``unknown`` from the corpus's own sentences, from
the same phrases with other names in them, and from legal language that names no licence.
Its scores are calibrated on held-out rows. A passage predicted to be of a family is
reported only if it also shares enough word pairs with one of the family's wordings.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm import linear

UNKNOWN = "unknown"
#: Usual wordings of each family's notice.
NOTICES = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU Affero General Public License, version 3",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "Released under the Apache License 2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License",
    ),
    "cc-by": ("This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC 4.0",
    ),
    "cc-by-nc-nd": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "Licensed under CC BY-NC-ND 4.0",
    ),
    "cc-by-nc-sa": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Licensed under CC BY-NC-SA 4.0",
    ),
    "cc-by-nd": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Licensed under CC BY-ND 4.0",
    ),
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Licensed under CC BY-SA 4.0",
    ),
    "cc0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "Released under CC0 1.0 Universal",
        "Licensed under CC0 1.0",
        "This work is dedicated to the public domain under CC0",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0",
        "Released under the Eclipse Public License 2.0",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU General Public License, version 3",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Released under the ISC License",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU Lesser General Public License, version 3",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
        "Released under the MIT License",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Released under the Mozilla Public License 2.0"),
    "unlicense": ("This is free and unencumbered software released into the public domain", "Released under the Unlicense"),
}
#: Short names of each family, as they stand in tags and short notices.
NAMES = {
    "agpl": ("AGPL", "GNU AGPL", "AGPL-3.0-or-later", "Affero General Public License", "GNU Affero GPL"),
    "apache": ("Apache", "Apache-2.0", "Apache License", "Apache Software License", "ASL 2.0"),
    "bsd": ("BSD", "BSD-3-Clause", "BSD 2-Clause License", "New BSD License", "simplified BSD license"),
    "cc-by": ("CC BY", "CC-BY-4.0", "Creative Commons Attribution"),
    "cc-by-nc": ("CC BY-NC", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nc-nd": ("CC BY-NC-ND", "CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    "cc-by-nc-sa": ("CC BY-NC-SA", "CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    "cc-by-nd": ("CC BY-ND", "CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0", "CC0-1.0", "Creative Commons Zero"),
    "epl": ("EPL", "EPL-2.0", "Eclipse Public License"),
    "gpl": ("GPL", "GPLv2", "GPL-3.0-or-later", "GNU GPL", "GNU General Public License"),
    "isc": ("ISC", "ISC License"),
    "lgpl": ("LGPL", "LGPL-2.1-or-later", "GNU LGPL", "GNU Lesser General Public License", "GNU Library General Public License"),
    "mit": ("MIT", "MIT License", "MIT/X11", "Expat"),
    "mpl": ("MPL", "MPL-2.0", "Mozilla Public License"),
    "unlicense": ("Unlicense", "Unlicense License"),
}
#: Phrases that a licence's name stands in.
PHRASES = (
    "Licensed under {}", "Licensed under the {}", "Released under the {}", "Distributed under the {}, version 2 or later", "License: {}",
    "SPDX-License-Identifier: {}", "This code is {} licensed", "This project is licensed under the terms of the {} license", "{} License",
    "available under the {} license", "published under {}", "governed by a {} style license", "this text and these pictures are {}", "subject to the terms of the {}, v. 2.0",
)
#: What else stands in such phrases: licences of no family here, and no licences at all.
OTHERS = (
    "Artistic License", "Boost Software License", "Zlib", "WTFPL", "European Union Public Licence", "Microsoft Public License", "PostgreSQL License",
    "Python Software Foundation License", "GNU Free Documentation License", "Open Font License", "Academic Free License", "proprietary",
    "commercial", "name of the author", "driving", "software", "public", "fishing", "this", "general", "free", "company", "state",
)
#: Legal language that names no licence.
LEGAL = (
    "you need a license to drive", "all rights reserved", "the license of this work is not known", "a version of this software",
    "permission was granted by the public", "the terms of use of this program", "free of charge for any person",
    "the software is provided as is, without warranty of any kind, express or implied", "copyright 2020 by the authors and contributors",
    "see the license for the specific language governing permissions and limitations", "without any warranty, without even the implied warranty",
    "the copyright notice and the permission of the owner", "this software may be redistributed by the holder of the license",
)
_WORD = re.compile(r"cc0|[al]?gpl(?=v?[0-9])|[a-z]+")
_SENTENCE = re.compile(r"[.!?](?=\s+[^\s0-9a-z])|\n\s*\n")

#: Marks, numbers and single signs around a notice that belong to it, such as its version.
_BEFORE = re.compile(r"(?:[^\sA-Za-z0-9.!?][^A-Za-z0-9\n.!?]*)?$")
_BEHIND = re.compile(r"(?:[^A-Za-z\n.!?]|[.!?](?=[0-9]))*[.!?]?")


def _spelled(text: str) -> str:
    """Lower case and one spelling of "license", every character in its place."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters get longer
        lower = "".join(low if len(low := letter.lower()) == 1 else letter for letter in text)
    return lower.replace("licenc", "licens")


def _words(text: str) -> list[str]:
    return _WORD.findall(_spelled(text))


def _pairs(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


WORDINGS = {family: [_words(text) for text in (*NOTICES[family], *(phrase.format(name) for name in NAMES[family] for phrase in PHRASES))]
            for family in NOTICES}
_KNOWN = {family: list({frozenset(_pairs(words)) for words in wordings}) for family, wordings in WORDINGS.items()}
_NOTICE_WORDS = {word for wordings in WORDINGS.values() for words in wordings for word in words}


def terms(words: list[str]) -> list[str]:
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def resemblance(words: list[str], family: str) -> float:
    """The largest share of word pairs common to the words and one wording of the family."""
    pairs = _pairs(words)
    return max(len(pairs & known) / max(1, min(len(pairs), len(known))) for known in _KNOWN[family])


def _row(words: list[str], vocabulary: dict[str, int]) -> linear.Row:
    index = np.array(sorted({vocabulary[term] for term in terms(words) if term in vocabulary}), int)
    return index, np.full(len(index), 1 / np.sqrt(max(1, len(index))))


@dataclass
class LicenseModel:
    families: list[str]
    vocabulary: dict[str, int]
    telling: set[str]  # words of notices that are rare elsewhere; a passage runs from one to the next
    model: linear.Linear

    def classify(self, words: list[str]) -> tuple[str, float]:
        chances = self.model.chances(_row(words, self.vocabulary))
        return self.families[int(chances.argmax())], float(chances.max())

    def passages(self, text: str, gap: int = 8, around: int = 3) -> Iterator[list[tuple[str, int, int]]]:
        """Words with their places, from ``around`` words before the first telling word to as
        many behind the last, as long as no more than ``gap`` others lie between two."""
        lower = _spelled(text)
        if self.telling.isdisjoint(_WORD.findall(lower)):
            return
        words = [(word[0], *word.span()) for word in _WORD.finditer(lower)]
        ends = [end.start() for end in _SENTENCE.finditer(text)]
        sentence = [bisect_left(ends, start) for _, start, _ in words]
        marks = [i for i, (word, _, _) in enumerate(words) if word in self.telling]
        first = 0
        for i, mark in enumerate(marks):
            following = marks[i + 1] if i + 1 < len(marks) else None
            if following is None or following - mark > gap + 1 or sentence[following] != sentence[mark]:
                begin, end = marks[first], mark
                low = next(j for j in range(max(0, begin - around), begin + 1) if sentence[j] == sentence[begin])
                high = next(j for j in range(min(len(words) - 1, end + around), end - 1, -1) if sentence[j] == sentence[end])
                yield words[low:high + 1]
                first = i + 1

    def notices(self, text: str, sure: float, alike: float) -> Iterator[tuple[str, int, int, float]]:
        for passage in self.passages(text):
            words = [word for word, _, _ in passage]
            family, chance = self.classify(words)
            if family != UNKNOWN and chance >= sure and resemblance(words, family) >= alike:
                known = set().union(*_KNOWN[family])
                inside = [i for i, pair in enumerate(zip(words, words[1:])) if pair in known]
                start, end = passage[inside[0]][1], passage[inside[-1] + 1][2]
                yield family, start - len(_BEFORE.search(text[max(0, start - 12):start])[0]), end + len(_BEHIND.match(text[end:end + 12])[0]), chance


def _sampled_sentences(docs: DataFrame, text_col: str, id_col: str, sample_rows: int, sentences: int) -> list[list[str]]:
    """The words of up to ``sentences`` sentences from about ``sample_rows`` documents."""
    share = int(1_000_000 * sample_rows / max(1, docs.count())) + 1
    drawn = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    drawn = drawn.where(F.pmod(F.xxhash64(F.lit("sample"), "id", "text"), F.lit(1_000_000)) < share)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_words(part)[:40] for text in batch.column(0).to_pylist() for part in _SENTENCE.split(text or "")]
            yield pa.RecordBatch.from_arrays([pa.array([" ".join(words) for words in found if words], pa.string())], ["words"])

    parts = drawn.select("text").mapInArrow(split, "words string")
    # The same sentences in any order of the rows.
    rows = parts.distinct().orderBy(F.xxhash64("words"), "words").limit(sentences).collect()
    return [row.words.split() for row in rows]


def learn_licenses(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", sample_rows: int = 500, sentences: int = 4000,
                   varied: int = 30) -> LicenseModel:
    """Learn from ``varied`` variants of each long wording, every short form, and up to
    ``sentences`` sentences of about ``sample_rows`` documents."""
    rng = np.random.default_rng(5)
    prose = [words for words in _sampled_sentences(docs, text_col, id_col, sample_rows, sentences)
             if max(resemblance(words, family) for family in NOTICES) < 0.3 or len(words) < 3]
    often = Counter(word for words in prose for word in set(words))
    telling = {word for word in _NOTICE_WORDS if often[word] <= 0.01 * len(prose) and len(word) > 1}

    def among(words: list[str]) -> list[str]:
        """The words with up to three of some sentence before and behind them."""
        before, behind = (prose[int(rng.integers(len(prose)))] if prose and rng.random() < 0.5 else [] for _ in range(2))
        return before[:int(rng.integers(1, 4))] + words + behind[:int(rng.integers(1, 4))]

    families, unknown = [*NOTICES, UNKNOWN], len(NOTICES)
    rows, labels = [*prose, *([[]] * 20)], [unknown] * (len(prose) + 20)
    for text in [*LEGAL, *(phrase.format(name) for name in OTHERS for phrase in PHRASES)]:
        for _ in range(10 if text in LEGAL else 3):
            rows.append(among(_words(text)))
            labels.append(unknown)
    for label, family in enumerate(NOTICES):
        for number, words in enumerate(WORDINGS[family]):
            for _ in range(varied if number < len(NOTICES[family]) else 3):
                start = int(rng.integers(0, len(words) - 11)) if len(words) > 12 else 0
                rows.append(among([word for word in words[start:] if len(words) < 8 or rng.random() > 0.05]))
                labels.append(label)
    seen = Counter(term for words in rows for term in set(terms(words)))
    vocabulary = {term: i for i, term in enumerate(sorted(term for term, n in seen.items() if n >= 3))}
    marks, held = np.array(labels), rng.random(len(rows)) < 0.2
    known = [_row(words, vocabulary) for words in rows]
    model = linear.fit([r for r, h in zip(known, held) if not h], marks[~held], len(vocabulary), len(families), l1=0.1)
    model.calibrate([r for r, h in zip(known, held) if h], marks[held])
    return LicenseModel(families, vocabulary, telling, model)


def find_licenses(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text", sure: float = 0.5,
                  alike: float = 0.5) -> DataFrame:
    """``id_col`` and ``licenses`` of each row: an array of ``family, start, end, score`` in text order.

    Places are in code points. A null or empty text has no licences; repeated rows and null
    ids are scanned each for itself; other columns are ignored.
    """
    kind = "array<struct<family:string,start:int,end:int,score:double>>"
    arrow = pa.list_(pa.struct([("family", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf(kind)
    def found(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("family", "start", "end", "score"), notice)) for notice in model.notices(text or "", sure, alike)]
                for text in texts.to_pylist()]
        return pa.array(rows, arrow)

    return docs.select(F.col(id_col), found(F.col(text_col).cast("string")).alias("licenses"))
