"""The best documents equal those of scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from trackscope.llm import ranked_search
from trackscope.llm.ranked_search import decode, encode, rank, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain(docs, items, k):
    bags = [(d, Counter(TERM.findall((t or "").translate(CAPITALS)))) for d, t in docs]
    bags = [(d, b, b.total()) for d, b in bags if b]
    count, total = len(bags), sum(n for *_, n in bags)
    df = Counter(t for _, b, _ in bags for t in b)
    for item_id, text in items:
        query = Counter(TERM.findall((text or "").translate(CAPITALS)))
        scored = []
        for doc_id, bag, n in bags:
            m = 75 + 25 * n * count // total
            score = sum(
                times * math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                for t, times in query.items() if t in bag
            )
            if score:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        for place, (score, _, _, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item_id, place, doc_id, -score


def check(spark, docs, items, k=20):
    d = spark.createDataFrame([(*r, 1, "x") for r in docs], "doc_id long, text string, score long, query string").repartition(3)
    i = spark.createDataFrame([(*r, 1, "x") for r in items], "item_id long, text string, rank long, doc_id string")
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, rank(d, i, k).collect()), key=key) == sorted(plain(docs, items, k), key=key)


def random_texts(count, longest, seed=5):
    """Made-up texts whose words are frequent and rare, as in real ones."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(2000)]
    weights = [1 / (n + 1) for n in range(2000)]
    return [" ".join(rng.choices(words, weights, k=rng.randint(1, longest))) for _ in range(count)]


def test_matches_scoring_all_documents(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 16)
    monkeypatch.setattr(ranked_search, "RANGE", 64)
    docs = list(enumerate(random_texts(3000, 60)))
    docs += [(i + 5000, docs[7][1]) for i in range(400)]  # many equal scores
    items = list(enumerate(random_texts(40, 30, seed=6))) + [(100, docs[7][1]), (101, "w0 w0 w1")]
    check(spark, docs, items)
    check(spark, docs, items, k=3)


def test_odd_texts(spark, odd_docs):
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()] + [(None, "ok word"), (3, "a"), (3, "a")]
    check(spark, docs, [(1, "A word"), (1, "a WORD"), (None, "ok"), (3, None), (4, ""), (5, "--"), (6, "日本語のテキスト"), (7, "unseen")])
    check(spark, [], [(1, "a")])
    check(spark, [(1, "a")], [])
    check(spark, [(1, None)], [(1, "a")])


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(ranked_search, "PIECE_BYTES", 7)
    text = "Some words, äöü and verylongwordswithoutaspace 12 ".encode() * 3
    assert [t for piece in terms(text) for t in piece] == ranked_search.TERM.findall(text.lower())


@pytest.mark.parametrize("values", [[0], [1, 127, 128, 16383, 16384, 2**31, 2**55], list(range(1000))])
def test_compressed_numbers_return(values):
    import numpy as np

    assert decode(encode(np.array(values))[0]).tolist() == values
