"""Quality rules against a plain reading of their measures; learned models on documents held out."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from trackscope.llm import jobs, language, licenses, quality_classifier, quality_rules
from trackscope.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_measures(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    seen, copies = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, copies, len(repeated), failed


def check_rules(docs):
    rows = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        assert tuple(rows[i])[1:7] == slow_measures(text), text[:60]
        assert not (rows[i]["base_failed"] and rows[i]["kept"])
    return {i for i, r in rows.items() if r["kept"]}


def test_measures_and_verdicts(spark, tables, odd_docs, no_docs):
    docs = jobs.documents(spark, tables)
    kept = check_rules(docs)
    assert {r["doc_id"] for r in quality_rules.keep_good(docs).collect()} == kept
    marks = {r["doc_id"]: r["quality"] for r in read_table(spark, tables, "labels").collect()}
    good = [i in kept for i, q in marks.items() if q == 1]
    bad = [i in kept for i, q in marks.items() if q == 0]
    assert np.mean(good) > 0.95
    assert np.mean(bad) < 0.1
    assert {r["doc_id"] for r in quality_rules.keep_good(odd_docs).collect()} == check_rules(odd_docs)
    assert quality_rules.judge(no_docs).count() == 0


def test_rules_know_all_scripts():
    """Made-up prose in several scripts, each with an acronym and no small Latin letter."""
    clean = [
        "Компания IBM открыла новый завод у реки, и жители города пришли посмотреть на него утром.",
        "Η εταιρεία IBM άνοιξε ένα νέο εργοστάσιο κοντά στο ποτάμι και όλοι ήρθαν να το δουν.",
        "افتتحت شركة IBM مصنعا جديدا قرب النهر وجاء سكان المدينة كلهم في الصباح لرؤيته",
        "कंपनी IBM ने नदी के पास नया कारखाना खोला और शहर के लोग सुबह उसे देखने आए",
        "தொழிற்சாலைகளுக்கான பல்கலைக்கழகங்களிலிருந்து வந்தவர்களுக்கெல்லாம் IBM நிறுவனத்தினருடைய வாழ்த்துக்களைத் தெரிவித்துக்கொள்கிறோம்",
        "今天早上城里的人都来看河边的新工厂。\nIBM 公司说，工厂明年春天开始生产， 需要很多工人。\n大家听了都很高兴。",
        "我 们 今 天 早 上 去 看 河 边 的 新 工 厂",
    ]
    for text in map(str.encode, clean):
        assert [r.name for r in quality_rules.RULES if r.rejects(text, text.split())] == [], text.decode()
    for text in ("КУПИТЕ СЕЙЧАС НОВЫЙ ЗАВОД у реки", "BUY THE NEW PLANT BY THE RIVER now"):
        assert quality_rules._mostly_capitals(text.encode(), [])


def test_order_of_rules_does_not_change_verdicts(spark, tables):
    docs = jobs.documents(spark, tables)
    assert sorted(quality_rules.order_rules(docs)) == list(range(len(quality_rules.RULES)))
    turned = quality_rules.judge(docs, quality_rules.RULES[::-1]).where("kept").count()
    assert turned == quality_rules.judge(docs).where("kept").count()


def test_quality_score_on_held_out_documents(spark, tables):
    rows = jobs.score_quality(spark, tables).join(read_table(spark, tables, "labels"), "doc_id").where("held_out").collect()
    assert len(rows) > 50
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95


def test_quality_score_of_odd_input(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1), (5, 0), (5, 0), (7, None), (None, 1)], "doc_id long, quality int")
    model = quality_classifier.fit(odd_docs, labels)
    scored = quality_classifier.score(odd_docs, model).collect()
    assert len(scored) == odd_docs.count()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert quality_classifier.keep_good(no_docs, model).count() == 0
    blank = quality_classifier.fit(odd_docs, labels.where("quality > 5"))
    assert {r["score"] for r in quality_classifier.score(odd_docs, blank).collect()} == {0.5}


def test_isotonic_pools_neighbours():
    fitted = quality_classifier.isotonic(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1, 1, 3, 1]))
    assert np.allclose(fitted, [0.1, 0.35, 0.35, 0.9])


def test_language_of_held_out_documents(spark, tables, odd_docs, no_docs):
    rows = jobs.identify_language(spark, tables).join(jobs.documents(spark, tables).select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)
    network = language.fit(jobs.documents(spark, tables), texts_per_language=50)
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify(odd_docs, network).collect()}
    assert len(odd) == odd_docs.count()
    assert odd[0] == odd[1] == odd[2] == odd[12] == "und" != odd[3]
    assert language.identify(no_docs, language.fit(no_docs)).count() == 0


def test_windows_cover_every_byte():
    texts = [b"", b"a", bytes(range(97, 123)) * 39, b"z" * 253, b"y" * 254]
    rows, owner, sizes = language.windows(texts)
    for i, text in enumerate(texts):
        step = language.WINDOW - language.PAD
        joined = b"".join(r[:step].tobytes() for r in rows[owner == i])
        assert joined.rstrip() == text.rstrip()
        assert sizes[owner == i].sum() == max(1, len(text)) or len(text) % step == 0


def test_license_notices(spark):
    lines = [
        "Released under the MIT License.",
        "This work is licensed under the GNU General Public License, version 3.",
        "this work is licensed under the gnu general public license, version 2.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        "Licensed under the Apache License, Version 2.0.",
        "We talked about licences and the copyright of old songs at length.",
        "Der Text steht mit anderen hier.",
    ]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, None), (3, ""), (1, lines[0])], "doc_id long, text string")
    found = sorted((r["doc_id"], r["line"], r["license"]) for r in licenses.scan(docs).collect())
    names = ["MIT", "MIT", "GPL-3.0", "GPL-2.0", "CC-BY-NC-4.0", "CC-BY-4.0", "Apache-2.0"]
    assert found == list(zip([1] * 7, [0, 0, 1, 2, 3, 4, 5], names))


def test_wrapped_and_tagged_license_notices():
    """Headers as source files have them; the texts between are made up for the test."""
    text = """/* Copyright 2020 The Song Writers.
 *
 * Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this software and associated
 * documentation files, under some conditions.

 This Source Code Form is subject to the terms of the Mozilla Public
 License, v. 2.0.
 Licensed under CC BY 4.0.
 The copyright of old songs is a topic of its own.

 // SPDX-License-Identifier: GPL-2.0
 (c) 2021. All rights reserved."""
    found = [(line, name) for line, name, _, _ in licenses.notices_in(text.encode())]
    assert found == [(0, "MIT"), (7, "MPL-2.0"), (8, "CC-BY-4.0"), (11, "GPL-2.0"), (12, "LicenseRef-All-Rights-Reserved")]


def names_in(text: str) -> list[str]:
    return [name for _, name, _, _ in licenses.notices_in(text.encode())]


GNU = "This {} is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version."
BSD = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the notice.\n2. Redistributions in binary form must reproduce it.\n"


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("Licensed under the MIT License", ["MIT"]),
        ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
        ("SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
        ("Released under the GPLv3.", ["GPL-3.0"]),
        ("Distributed under the terms of the 2-Clause BSD License", ["BSD-2-Clause"]),
        ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        (GNU.format("program", "General Public License", "2"), ["GPL-2.0"]),
        (GNU.format("program", "General Public License", "3"), ["GPL-3.0"]),
        (GNU.format("program", "General Public License", "9"), []),
        (GNU.format("library", "Lesser General Public License", "2.1"), ["LGPL-2.1"]),
        (GNU.format("program", "Affero General Public License", "3"), ["AGPL-3.0"]),
        (BSD + "\nTHIS SOFTWARE IS PROVIDED AS IS", ["BSD-2-Clause"]),
        (BSD + "3. Neither the name of the holder may be used to endorse or promote products.\n\nTHIS SOFTWARE IS PROVIDED AS IS", ["BSD-3-Clause"]),
        ("The research was done under MIT supervision", []),
        ("This code is not licensed under the MIT License.", []),
        ("We compared the MIT License with others.", []),
        ("MIT License\n\nCopyright (c) 2020 A", ["MIT"]),
        ("    GNU GENERAL PUBLIC LICENSE\n       Version 3, 29 June 2007\n\nEveryone may copy", ["GPL-3.0"]),
        ("      Apache License\n   Version 2.0, January 2004\n http://www.apache.org/licenses/", ["Apache-2.0"]),
        ("Released under CC0 1.0.", ["CC0-1.0"]),
        ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
        ("Licensed under the Eclipse Public License 2.0", ["EPL-2.0"]),
        ("Licensed under MIT or Apache-2.0", ["MIT", "Apache-2.0"]),
        ("We talked about the general public and the license of the library, version 3.", []),
    ],
)
def test_usual_license_wordings(text, names):
    assert names_in(text) == names


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("Released under the MIT License. Licensed under CC BY 4.0.", ["MIT", "CC-BY-4.0"]),
        ("Licensed under the MIT License or the Apache License, Version 2.0, at your option.", ["MIT", "Apache-2.0"]),
        ("SPDX-License-Identifier: (MIT OR GPL-2.0-or-later)", ["MIT", "GPL-2.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.\n" + GNU.format("program", "General Public License", "2"), ["MPL-2.0", "GPL-2.0"]),
        ("Released under the MIT License. " * 300, ["MIT"] * 300),
    ],
)
def test_several_licenses_in_one_block(text, names):
    assert names_in(text) == names


def test_windows_are_spread_over_the_whole_text():
    from trackscope.llm.language import spread

    assert spread(7, 4) == [0, 2, 4, 6] and spread(3, 4) == [0, 1, 2] and spread(1, 4) == [0]
    assert spread(1000, 4)[-1] == 999


def test_compression_decides_between_notices(monkeypatch):
    """With the ranking turned round, the notice that helps least wins and its wording rejects it."""
    text = GNU.format("library", "Lesser General Public License", "2.1")
    assert names_in(text) == ["LGPL-2.1"]
    size = licenses._size
    monkeypatch.setattr(licenses, "_size", lambda block, wording: -size(block, wording))
    assert names_in(text) == []
