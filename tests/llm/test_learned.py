"""Language, quality and licence models: held-out accuracy and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from riskframe.llm import cotraining, language_id, license_scan

SYLLABLES = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["schu", "ber", "ung", "ö"], "cc": ["eau", "ité", "que", "les"]}


@pytest.fixture(scope="module")
def invented(spark):
    """Invented languages; every fourth text is junk, and every fifth of the others has insults."""
    rng, rows = random.Random(8), []
    for i in range(900):
        lang = sorted(SYLLABLES)[i % 3]
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(20, 90))]
        junk, toxic = i % 4 == 0, i % 5 == 0
        if junk:
            words = [f"{word} |" for word in words]
        if toxic:
            for word in ("scumword", "vileword"):
                words.insert(rng.randrange(len(words)), word)
        rows.append((i, " ".join(words), lang, f"src{i % 7}", None, int(not junk), int(toxic)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, quality int, toxic int")


def test_few_labels_do_not_bring_the_whole_table_to_the_driver(invented, monkeypatch):
    seen, described = set(), cotraining._described

    def noted(docs):
        rows = described(docs)
        assert all("text" not in row for row in rows)
        seen.update(row["key"] for row in rows)
        return rows

    monkeypatch.setattr(cotraining, "_described", noted)
    cotraining.learn_quality(invented.drop("quality", "toxic"), invented.where("doc_id < 200").select("doc_id", "quality", "toxic"),
                             rounds=2, exchanged=20)
    assert 200 < len(seen) <= 200 + 2 * 2 * 20


def test_licence_families_are_told_from_their_neighbours(spark, invented):
    gnu, commons = "This program is licensed under the GNU {}General Public License, version 3.", "This work is under a Creative Commons Attribution{} 4.0 License."
    texts = [
        ("gpl", gnu.format("")), ("lgpl", gnu.format("Lesser ")), ("agpl", gnu.format("Affero ")),
        ("cc-by", commons.format("")), ("cc-by-nd", commons.format("-NoDerivatives")), ("cc-by-nc", commons.format("-NonCommercial")),
        ("cc-by-sa", commons.format("-ShareAlike")), ("cc-by-nc-sa", commons.format("-NonCommercial-ShareAlike")),
        ("cc-by-nc-nd", commons.format("-NonCommercial-NoDerivatives")),
        *[(f"cc-{name.lower()}", f"Licensed under CC {name} 3.0.") for name in ("BY", "BY-ND", "BY-NC", "BY-SA", "BY-NC-SA", "BY-NC-ND")],
        ("cc0", "Licensed under CC0 1.0."), ("mit", "Released under the MIT License."), ("isc", "Released under the ISC License."),
        ("unlicense", "Released under the Unlicense."), ("epl", "Released under the Eclipse Public License 1.0."),
        ("mpl", "Released under the Mozilla Public License 1.1."),
        *[(family, notice) for family, notices in license_scan.NOTICES.items() for notice in notices],
    ]
    model = license_scan.learn_licenses(invented)
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: {x.family for x in r.licenses} for r in license_scan.find_licenses(docs, model).collect()}
    assert [(text, found[i]) for i, (family, text) in enumerate(texts) if found[i] != {family}] == []


QUOTED = {
    "Licensed under GPLv3.": "gpl", "SPDX-License-Identifier: MIT": "mit", "License: Apache 2.0": "apache", "This code is MIT licensed.": "mit",
    "Distributed under the GPL, version 2 or later.": "gpl",
    "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
    "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": "lgpl",
}
#: Phrases that the model doesn't learn from.
UNSEEN = ("Use of these files is allowed under the {} licence", "You may copy this text under the\n{} license", "{} licensed, see the file COPYING",
          "Everything in this folder is covered by the {} License, unless noted", "The contents are offered to you under the {} license.")
UNLISTED = ("Open Software License 3.0", "Sleepycat", "Ruby", "CeCILL", "NASA Open Source Agreement", "Q Public License", "Beerware", "municipal")


def test_short_wrapped_and_unlisted_notices(spark, invented):
    model = license_scan.learn_licenses(invented)

    def families(texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        found = {r.doc_id: {x.family for x in r.licenses} for r in license_scan.find_licenses(docs, model).collect()}
        return [found[i] for i in range(len(texts))]

    assert families(list(QUOTED)) == [{family} for family in QUOTED.values()]
    cases = [(family, phrase.format(name)) for family, names in license_scan.NAMES.items() for name in names[:2] for phrase in UNSEEN]
    found = families([text for _, text in cases])
    right, reported = sum(f == {family} for f, (family, _) in zip(found, cases)), sum(map(bool, found))
    assert right >= 0.9 * len(cases) and right >= 0.95 * reported, [(text, f) for f, (family, text) in zip(found, cases) if f != {family}]
    other = families([phrase.format(name) for name in UNLISTED for phrase in UNSEEN])
    assert sum(map(bool, other)) <= 0.05 * len(other), other


def test_languages_are_learned_alike_from_rows_in_any_order(spark):
    rows = [(i, word * (1 + i % 7) + f" {i}", lang) for i in range(60) for word, lang in (("the cat and ", "en"), ("der Hund und ", "de"))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    first, second = (language_id.learn_languages(docs).model for docs in (table.repartition(5, "text"), table.orderBy(F.desc("doc_id"))))
    assert (first.weights == second.weights).all() and first.temperature == second.temperature
