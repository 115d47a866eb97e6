"""Encoders, counters and packing against the tokenizers library and the limits of packing."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from trackscope.llm import bpe_codec, jobs, packing, token_counts
from trackscope.llm.word_bpe import vocabulary


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def byte_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def random_texts(n: int) -> list[str]:
    """Made-up texts with many apostrophes, spaces and rare letters."""
    rng = random.Random(5)
    letters = "aaaeeinotrsthxyz'  \n.,!?-ÀÉßñçüø0123#$%\t Σσς"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(n)]


def all_texts(spark, tables, odd_docs):
    rows = jobs.documents(spark, tables).select("text").limit(300).collect() + odd_docs.select("text").collect()
    return [r["text"] or "" for r in rows] + random_texts(1000)


def test_automaton_encodes_and_decodes_like_the_library(spark, tables, odd_docs, word_tokenizer):
    own = bpe_codec.codec(bpe_codec.default_vocabulary())
    for text in all_texts(spark, tables, odd_docs):
        ids = word_tokenizer.encode(text, add_special_tokens=False).ids
        found = own.encode(text.encode())
        assert np.frombuffer(found, "<u4").tolist() == ids, text[:80]
        assert own.decode(found) == word_tokenizer.decode(ids, skip_special_tokens=False)


def test_arcs_agree_with_merging_pairs_of_tokens():
    words = vocabulary(bpe_codec.default_vocabulary())
    automaton = bpe_codec.codec(bpe_codec.default_vocabulary()).automaton
    rank = {pair: i for i, pair in enumerate(words.merges)}

    def merge(symbols):
        while True:
            pairs = [(rank.get(p, len(rank)), i) for i, p in enumerate(zip(symbols, symbols[1:]))]
            if not pairs or min(pairs)[0] == len(rank):
                return symbols
            i = min(pairs)[1]
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]

    rng = random.Random(2)
    inner = [t for t in words.ids if not t.endswith("</w>") and merge(list(t)) == [t]]
    short = [t for t in inner if len(t) < 4]
    for _ in range(3000):
        a, b = rng.choice(short), rng.choice(short)
        assert automaton.arcs[words.ids[a], words.ids[b]] == (merge(list(a + b)) == [a, b]), (a, b)


def test_counts_match_the_library(spark, tables, odd_docs, word_tokenizer):
    texts = all_texts(spark, tables, odd_docs)
    found = token_counts.counter(token_counts.default_vocabulary()).count([t.encode() for t in texts])
    assert found == [len(e.ids) for e in word_tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_long_words_are_encoded_and_counted_like_short_ones(word_tokenizer):
    """Made-up texts without spaces: letters at random, repeated ones, other scripts, and some that end in odd places."""
    rng = random.Random(7)
    texts = ["".join(rng.choices("etaoinshrdlucmfwypvbgkjqxz", k=k)) for k in (95, 96, 97, 127, 128, 129, 224, 225, 513, 5000)]
    texts += ["a" * 3001, "ha" * 2000, "-" * 4099, "abc" * 1111, "".join(rng.choices("日本語のテキストを読む", k=2000)), "thequickbrownfox" * 300]
    expected = [word_tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    codec = bpe_codec.codec(bpe_codec.default_vocabulary())
    assert [np.frombuffer(codec.encode(t.encode()), "<u4").tolist() for t in texts] == expected
    assert token_counts.counter(token_counts.default_vocabulary()).count([t.encode() for t in texts]) == list(map(len, expected))


def test_token_jobs_keep_every_row(odd_docs, no_docs, word_tokenizer):
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    counted = {r["doc_id"]: r for r in token_counts.count_tokens(odd_docs).collect()}
    tripped = {r["doc_id"]: r for r in bpe_codec.digest_round_trip(odd_docs).collect()}
    assert counted.keys() == tripped.keys() == texts.keys()
    for i, text in texts.items():
        ids = word_tokenizer.encode(text, add_special_tokens=False).ids
        assert counted[i]["n_bytes"] == len(text.encode())
        assert counted[i]["n_tokens"] == tripped[i]["n_tokens"] == len(ids)
        assert counted[i]["over_limit"] == (len(ids) > 2048)
        assert tripped[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert token_counts.count_tokens(no_docs).count() == bpe_codec.digest_round_trip(no_docs).count() == 0
    decoded = bpe_codec.decode(bpe_codec.encode(odd_docs.where("doc_id = 3"))).first()
    assert decoded["text"] == "a</w>"


def check_packing(rows, texts, tokenizer, capacity):
    whole = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    found, places = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert found.keys() == whole.keys()
    for i, pieces in found.items():
        pieces.sort(key=lambda r: r["piece"])
        assert [p["piece"] for p in pieces] == list(range(-(-len(whole[i]) // capacity)))
        assert sum(p["length"] for p in pieces) == len(whole[i])
        assert all(p["length"] == capacity for p in pieces[1:])
        for p in pieces:
            ids = whole[i][p["start"] : p["start"] + p["length"]]
            assert p["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places), sum(map(len, whole.values()))


def test_packing_places_every_piece(spark, tables, odd_docs, no_docs, byte_tokenizer):
    docs = jobs.documents(spark, tables)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    sequences, tokens = check_packing(packing.pack_documents(docs).collect(), texts, byte_tokenizer, 1024)
    assert sequences <= 1.01 * tokens / 1024 + 1
    odd = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    check_packing(packing.pack_documents(odd_docs, capacity=64).collect(), odd, byte_tokenizer, 64)
    assert packing.pack_documents(no_docs).count() == 0


def test_partitions_with_gaps_exchange_documents(spark):
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 400, 4000).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    rows = packing.pack(pieces, 1024, pieces_at_once=300).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(4000))
    sequences = len({r["sequence_id"] for r in rows})
    alone = sum(-(-sum(lengths[i : i + 300]) // 1024) for i in range(0, 4000, 300))
    assert sequences <= min(alone, 1.01 * packing.lower_bound(np.array(lengths), 1024))


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 33, rng.integers(1, 40))
        bins, offsets, free = packing.best_fit_decreasing(lengths, 32)
        assert packing.lower_bound(lengths, 32) <= len(free)
        assert np.array_equal(np.bincount(bins, lengths, len(free)), 32 - free)
    assert packing.lower_bound(np.full(10, 17), 32) == 10
    assert packing.lower_bound(np.full(9, 11), 32) == 5


def test_packing_goes_on_while_it_saves_sequences(spark):
    """Made-up pieces that pack badly in small groups; the result is at most one in fifty above the bound."""
    rng = np.random.default_rng(2)
    lengths = rng.integers(150, 700, 6000).tolist()
    rows = [(i, 0, 0, n, 0) for i, n in enumerate(lengths)]
    cut_docs = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    packed = packing.pack(cut_docs, 1024, pieces_at_once=100)
    assert packed.count() == len(rows)
    used = packed.select("sequence_id").distinct().count()
    best = packing.best_fit_decreasing(np.array(lengths), 1024)[2]
    assert used <= 1.02 * len(best)
