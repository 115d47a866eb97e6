"""Licence notices in documents, found by conditional compression.

A block of text that quotes a licence compresses far better once the compressor has seen that
licence.  Every candidate block is compressed with each notice whose words it has as a raw zstandard
dictionary.  The notice that makes it smallest wins; the words in which block and notice differ then
confirm or reject it, and settle it between notices that save the same.  The rest of the block is
searched again.
"""

from __future__ import annotations

import difflib
import re
from collections import Counter, defaultdict
from functools import lru_cache
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame

from trackscope.llm.frames import map_rows, text_bytes

#: Headers of the GNU licences, by the name and version that they give.
GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Usual wordings of licence notices, by SPDX name without ``-only`` and ``-or-later``.
NOTICES = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "GPL-3.0": [GNU_HEADER.format("General Public License", "3")],
    "GPL-2.0": [GNU_HEADER.format("General Public License", "2")],
    "LGPL-3.0": [GNU_HEADER.format("Lesser General Public License", "3")],
    "LGPL-2.1": [GNU_HEADER.format("Lesser General Public License", "2.1")],
    "LGPL-2.0": [GNU_HEADER.format("Library General Public License", "2"), GNU_HEADER.format("Lesser General Public License", "2")],
    "AGPL-3.0": [GNU_HEADER.format("Affero General Public License", "3")],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0-1.0": [
        "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or neighboring rights to this work.",
        "CC0 1.0 Universal",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
        "Boost Software License - Version 1.0 - August 17th, 2003",
    ],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "Eclipse Public License - v 2.0"],
    "EPL-1.0": ["Eclipse Public License - v 1.0"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}
#: How the full texts of licences open.
for _name, _opening in {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
}.items():
    NOTICES[_name].append(_opening)
#: Titles that count where they have a line to themselves.
TITLES = {"MIT": "MIT License", "ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License"}
#: What licences are called in short notices such as "Released under the MIT License".
CALLED = {
    "Apache-2.0": ["Apache License Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License v2", "Apache 2.0", "Apache 2", "Apache Software License 2.0"],
    "MIT": ["MIT License", "Expat License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "Mozilla Public License v. 2.0", "MPL 2.0", "MPL v2.0"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero"],
    "BSL-1.0": ["Boost Software License", "Boost License"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License Version 2.0", "EPL 2.0", "EPL v2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License v. 1.0", "Eclipse Public License Version 1.0", "EPL 1.0", "EPL v1.0"],
    "Unlicense": [],
}
for _short, _long, _versions in (
    ("GPL", "General Public License", ("2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("AGPL", "Affero General Public License", ("3",)),
):
    for _v in _versions:
        _names = [f"{_gnu}{_name}" for _gnu in ("GNU ", "") for _name in (_long, _short)]
        CALLED.setdefault(f"{_short}-{_v if '.' in _v else _v + '.0'}", []).extend(
            [f"{_short}v{_v}", f"GNU {_short}v{_v}", f"{_short}-{_v}"]
            + [f"{n} {x}" for n in _names for x in dict.fromkeys((f"version {_v}", f"v{_v}", _v, f"version {float(_v)}", f"v{float(_v)}", f"{float(_v)}"))]
            + [f"version {_v} of the {n}" for n in _names]
        )
for _code, _long in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _v in ("3.0", "4.0"):
        CALLED[f"CC-{_code}-{_v}"] = [f"CC {_code} {_v}", f"CC-{_code} {_v}", f"Creative Commons {_long} {_v}", f"Creative Commons {_code} {_v}"]
#: What stands before the name of a licence in a short notice.
BEFORE = ("under", "under the", "under a", "under an", "under either", "under either of", "under either the", "terms of", "terms of the", "license")
#: The same where a bare name such as MIT could also be an institution.
LICENSED = ("licensed under", "licensed under the", "released under", "distributed under", "available under", "published under", "license")
#: Words before a notice that deny it.
DENIED = re.compile(rb"\b(?:not|never|n't|neither|cannot)\s+(?!only\b)(?:\w+\s+){0,2}$")
#: Bytes by which compressed sizes may differ and still count as the same.
CLOSE = 2
BSD_WARRANTY = re.compile(rb"software\W+is\W+provided")
CUE = re.compile(
    rb"license|permission is hereby|permission to use|public domain|free software|redistribution and use|all rights reserved|copyright|\bcc[ -]by|\bcc0\b|"
    rb"\bunder (?:\w+ ){0,3}(?:[al]?gpl|mpl|mit|apache|bsd)"
)
WORD = re.compile(rb"[\w.+-]*\w")
#: Words that tell one licence or version from another.
TELLING = re.compile(rb"v?\d[\d.]*|affero|lesser|library|apache|mit|bsd|isc|mozilla")
SPACE = re.compile(rb"\s")
EMPTY_LINE = re.compile(rb"\n[^\S\n]*\n")
#: Licence expressions such as ``MIT OR Apache-2.0``, and what joins a second licence to a short notice.
JOINED = re.compile(rb"(?:\W*licenses?\b)?[\s,()]*(?:and/or|and|or)\b[\s(]*(?:the\b)?")


def _wordings() -> list[tuple[str, str]]:
    """``name, text`` of every notice, and of the tags that name a licence in source files."""
    found = [(name, text) for name, texts in NOTICES.items() for text in texts]
    for name in dict.fromkeys([*NOTICES, *CALLED]):
        tags = [name, f"{name}-only", f"{name}-or-later"] if "GPL" in name else [name]
        found += [(name, f"SPDX-License-Identifier: {tag}") for tag in tags]
        found += [(name, f"{before} {called}") for called in CALLED.get(name, []) for before in BEFORE]
        found += [(name, f"{before} {tag}") for tag in tags for before in (LICENSED if name.isalpha() else BEFORE)]
    return list(dict.fromkeys(found + list(TITLES.items())))


LONGEST = 2 * max(len(text) for _, text in _wordings())


class Wording(NamedTuple):
    license: str
    text: bytes
    words: tuple[bytes, ...]
    unique: frozenset[bytes]


class Notice(NamedTuple):
    """A notice at ``start`` to ``end`` of a block, with its differing words; no wording if it was rejected."""

    start: int
    end: int
    wording: Wording | None
    differing: list[str]


@lru_cache(maxsize=100)
def _compressor(dictionary: bytes = b"") -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if dictionary else None
    return zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False)


def _size(block: bytes, wording: Wording) -> int:
    """Compressed bytes of a block for a reader who knows the notice."""
    return len(_compressor(wording.text).compress(block))


def _saved(block: bytes, wording: Wording) -> float:
    """Share of a block's compressed bytes that knowing the notice saves."""
    return 1 - _size(block, wording) / len(_compressor().compress(block))


@lru_cache(maxsize=1)
def _known() -> tuple[list[Wording], dict[bytes, list[Wording]]]:
    """Long notices, and short ones by their rarest word; these must be quoted in full."""
    texts = [(name, text.lower().encode()) for name, text in _wordings()]
    wordings = [Wording(name, text, tuple(WORD.findall(text)), frozenset(WORD.findall(text))) for name, text in texts]
    times = Counter(word for w in wordings for word in w.words)
    short = defaultdict(list)
    for w in wordings:
        if len(w.words) < 10:
            short[min(w.words, key=times.__getitem__)].append(w)
    return [w for w in wordings if len(w.words) >= 10], dict(short)


def differing_words(block: list[bytes], notice: tuple[bytes, ...]) -> tuple[list[bytes], int, int]:
    """Words of the notice that the block lacks (``-``) and words put among them (``+``), and where it lies.

    What stands before and after the notice in the block doesn't count.
    """
    steps = difflib.SequenceMatcher(None, notice, block, autojunk=False).get_opcodes()
    found = []
    for kind, a0, a1, b0, b1 in steps:
        if kind != "equal":
            found += [b"-" + w for w in notice[a0:a1]]
            if 0 < a0 and a1 < len(notice):
                found += [b"+" + w for w in block[b0:b1]]
    equal = [(b0, b1) for kind, _, _, b0, b1 in steps if kind == "equal"]
    return found, *((equal[0][0], equal[-1][1]) if equal else (0, 0))


def _quoted(block: bytes, places: list[re.Match[bytes]], line: bytes, wording: Wording) -> int | None:
    """Number of the word where a block quotes a short notice in full, unless it denies it.

    ``line`` has all words of the block with single spaces between and around them.
    """
    at, wanted = -1, b" " + b" ".join(wording.words) + b" "
    while (at := line.find(wanted, at + 1)) >= 0:
        first = line.count(b" ", 0, at)
        start, end = places[first].start(), places[first + len(wording.words) - 1].end()
        if (wording.license, wording.text) in _titles():
            stop = block.find(b"\n", end)
            around = WORD.findall(block[block.rfind(b"\n", 0, start) + 1 : start] + b" " + block[end : stop if stop >= 0 else len(block)])
            if set(around) <= {b"the", *wording.words}:
                return first
        elif not DENIED.search(block, max(0, start - 60), start):
            return first
    return None


@lru_cache(maxsize=1)
def _titles() -> set[tuple[str, bytes]]:
    return {(name, title.lower().encode()) for name, title in TITLES.items()}


def match(block: bytes) -> Notice | None:
    """The notice that makes a lower-case block smallest, confirmed or rejected by its wording.

    Short notices must be quoted in full.  Of long ones a tenth of the words may differ, unless they name
    another licence or version.  A rejected one is returned without wording, at the longest part that it
    shares with the block.
    """
    long, short = _known()
    places = list(WORD.finditer(block))
    words = [m[0] for m in places]
    present, line = set(words), b" " + b" ".join(words) + b" "
    quoted = {w: at for word in present for w in short.get(word, ()) if (at := _quoted(block, places, line, w)) is not None}
    likely = [*quoted, *(w for w in long if 10 * len(w.unique - present) <= len(w.words))]
    if not likely:
        return None
    sizes = [_size(block, w) for w in likely]
    winners = [w for w, size in zip(likely, sizes) if size <= min(sizes) + CLOSE]
    confirmed = []
    for wording in winners:
        if wording in quoted:
            differing, first, last = [], quoted[wording], quoted[wording] + len(wording.words)
        else:
            differing, first, last = differing_words(words, wording.words)
            if 10 * len(differing) > len(wording.words) or any(TELLING.fullmatch(w[1:]) for w in differing):
                continue
        found = Notice(places[first].start(), places[last - 1].end(), wording, [w.decode() for w in differing])
        confirmed.append((len(differing), -len(wording.text), wording.text, found))
    if confirmed:
        return min(confirmed)[-1]
    shared = difflib.SequenceMatcher(None, winners[0].words, words, autojunk=False).find_longest_match()
    return Notice(places[shared.b].start(), places[shared.b + shared.size - 1].end(), None, [])


def matches(block: bytes) -> list[Notice]:
    """All notices of a lower-case block in order; what a notice leaves over is searched again."""
    found, open_ = [], [(0, len(block), b"")]
    while open_:
        start, end, lead = open_.pop()
        if one := match(lead + block[start:end]):
            shift = start - len(lead)
            at, to = max(start, one.start + shift), max(start, one.end + shift)
            if one.wording:
                found.append(one._replace(start=at, end=to))
            joined = JOINED.match(block, to, end) if one.wording and len(one.wording.words) < 10 else None
            if joined:
                tag = one.wording.words[0] == b"spdx-license-identifier"
                open_.append((joined.end(), end, b"spdx-license-identifier: " if tag else b"licensed under "))
            else:
                open_.append((to, end, b""))
            open_.append((start, at, b""))
    return sorted(found, key=lambda n: n.start)


def _bsd_clauses(after: bytes) -> str:
    """Which BSD licence goes on like this after its first sentence, which they share."""
    clauses = b" ".join(WORD.findall(after.lower())).partition(b"software is provided")[0]
    if b"advertising materials" in clauses:
        return "BSD-4-Clause"
    return "BSD-2-Clause" if b"in binary form" in clauses and b"endorse or promote" not in clauses else "BSD-3-Clause"


def _bsd_end(text: bytes, start: int) -> int:
    """Where the clauses of a BSD licence end: at its warranty notice or, without one, with the text."""
    warranty = BSD_WARRANTY.search(text, start)
    return warranty.end() if warranty else len(text)


def notices_in(text: bytes) -> list[tuple[int, str, float, list[str]]]:
    """``line, license, saved, differing words`` of every notice in a text.

    Each word that notices use is searched with the text around it, up to empty lines and the longest notice.
    """
    lowered = text.lower().replace(b"licence", b"license")
    found, done, at, line, counted = [], 0, 0, 0, 0
    while cue := CUE.search(lowered, at):
        at = cue.end()
        first, last = _around(lowered, cue, done)
        for number, notice in enumerate(matches(lowered[first:last])):
            start, end = first + notice.start, first + notice.end
            stands = start
            if b"\n" in lowered[start:end]:
                own = cue if number == 0 else CUE.search(lowered, start, end)
                stands = own.start() if own else start
            line += lowered.count(b"\n", counted, stands) - lowered.count(b"\n", stands, counted)
            counted = stands
            line_start, line_end = lowered.rfind(b"\n", first, start) + 1, lowered.find(b"\n", end, last)
            block = lowered[line_start or first : last if line_end < 0 else line_end]
            name = _bsd_clauses(lowered[end : _bsd_end(lowered, end)]) if notice.wording.words[0] == b"redistribution" else notice.wording.license
            found.append((line, name, _saved(block, notice.wording), notice.differing))
            done = at = max(at, end)
    return found


def _around(text: bytes, cue: re.Match[bytes], done: int) -> tuple[int, int]:
    """Start and end of what may belong to a notice with this word, in whole words and after ``done``."""
    first, last = max(done, cue.start() - LONGEST), min(len(text), cue.end() + LONGEST)
    if first > done:
        space = SPACE.search(text, first, cue.start())
        first = space.start() if space else cue.start()
    for gap in EMPTY_LINE.finditer(text, first, cue.start()):
        first = gap.end()
    if gap := EMPTY_LINE.search(text, cue.end(), last):
        return first, gap.start()
    space = SPACE.search(text, last)
    return first, space.start() if space else len(text)


def scan(docs: DataFrame) -> DataFrame:
    """One row per licence notice in the documents (``doc_id, text``; other columns are ignored).

    Returns ``doc_id, line`` (from 0), ``license`` (SPDX name), ``saved`` (share of the compressed
    bytes that knowing the notice saves) and ``differences``, the words that differ.  Candidates
    are all places with a word that licence notices use; the first such line of a wrapped notice stands for it.
    Null and empty texts have none, and repeated rows give their notices once each.
    """

    def work(ids, texts):
        rows = [(doc_id, *found) for doc_id, text in zip(ids, texts) for found in notices_in(text)]
        return [[*column] for column in zip(*((*row[:4], " ".join(row[4])) for row in rows))]

    return map_rows(docs.select("doc_id", text_bytes()), "doc_id long, line int, license string, saved double, differences string", work)
