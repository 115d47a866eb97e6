"""Benchmark passages found through the index equal those of a plain search."""

from __future__ import annotations

import hashlib
import re

from trackscope.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
COLUMNS = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]


def words(text):
    return WORD.findall((text or "").translate(CAPITALS))


def plain(docs, items, length=10):
    """The same measures by sliding every phrase of every item over every document."""
    phrases = {}
    for item_id, text in items:
        w = words(text)
        for at in range(max(1, len(w) - length + 1) if w else 0):
            phrases.setdefault(tuple(w[at : at + length]), set()).add(item_id)
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(p) for p in phrases}:
            for at in range(len(w) - n + 1):
                holders = phrases.get(tuple(w[at : at + n]))
                if holders:
                    hit.update(range(at, at + n))
                    found |= holders
        names = ",".join(sorted(str(i) for i in found if i is not None)).encode()
        yield doc_id, len(w), len(hit), len(found - {None}), hashlib.sha256(names).hexdigest(), bool(hit)


def check(spark, docs, items, length=10):
    d = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, term string, anchor long")
    i = spark.createDataFrame([(*r, "x", 1) for r in items], "item_id long, text string, doc string, start long")
    found = [tuple(r[c] for c in COLUMNS) for r in contamination(d, i, length).collect()]
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(found, key=key) == sorted(plain(docs, items, length), key=key)


def test_odd_documents_and_items_match_a_plain_search(spark):
    ten = "One two THREE four five six seven eight nine ten"
    items = [
        (1, f"{ten} eleven twelve, thirteen!"),
        (2, "short question"),
        (3, "solo"),
        (4, None),
        (5, "... --- ..."),
        (6, "the " * 15),
        (7, f"{ten} eleven twelve, thirteen!"),
        (None, "an item without an id has ten words to find here"),
        (9, "a word that xyzzy nobody else ever uses in any text at all but here"),
    ]
    docs = [
        (1, f"start {ten.lower()} eleven; end"),
        (2, "a SHORT\tquestion, asked twice: short question"),
        (3, None),
        (4, ""),
        (5, "The " * 40),
        (6, "solo"),
        (7, "Two three four five six seven eight nine ten eleven twelve thirteen"),
        (8, "filler " * 20_000 + ten + " eleven twelve thirteen " + "the " * 10),
        (8, "another text with the same id and a short question"),
        (8, "another text with the same id and a short question"),
        (None, "solo work without an id"),
        (None, "nothing"),
        (11, "it is said that an item without an id has ten words to find here"),
        (12, "Éins zwei ÉINS short  question１"),
        (13, "one two three four five six seven eight nine"),
    ]
    check(spark, docs, items)
    check(spark, docs, items, length=3)


def test_empty_tables(spark):
    check(spark, [], [(1, "some text")])
    check(spark, [(1, "some text"), (2, None)], [])


def test_proximity_matches_are_counted_apart(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = [
        (1, f"before {item} after"),
        (2, item.replace("gamma", "gamma gamma")),
        (3, item.replace("beta gamma", "gamma beta")),
        (4, item.replace("gamma", "one two three four")),
        (5, " ".join(reversed(item.split()))),
    ]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    i = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r["doc_id"]: (r["n_items"], r["n_near_items"]) for r in contamination(d, i).collect()}
    assert found == {1: (1, 1), 2: (0, 1), 3: (0, 1), 4: (0, 0), 5: (0, 0)}
