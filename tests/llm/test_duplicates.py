"""Exact and near deduplication against brute force."""

from __future__ import annotations

import hashlib
import string
from collections import Counter, defaultdict

import numpy as np
import xxhash

from trackscope.llm import exact_dedup, fuse_filter, jobs, simhash
from trackscope.llm.components import components, local_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def groups_by_text(rows):
    found = defaultdict(list)
    for r in rows:
        found[(r["text"] or "").translate(LOWER)].append(r["doc_id"])
    return found


def check_exact(docs):
    groups = groups_by_text(docs.select("doc_id", "text").collect())
    wanted = {}
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        wanted |= {i: (max(ids), len(ids), i == max(ids), digest) for i in ids}
    rows = exact_dedup.deduplicate(docs).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows} == wanted
    assert len(rows) == len(wanted)
    return {i for i, w in wanted.items() if w[2]}


def test_exact_copies(spark, tables, odd_docs, no_docs):
    check_exact(jobs.documents(spark, tables))
    kept = check_exact(odd_docs)
    left = exact_dedup.drop_copies(odd_docs)
    assert set(left.columns) == set(odd_docs.columns)
    assert {r["doc_id"] for r in left.collect()} == kept
    assert exact_dedup.deduplicate(no_docs).count() == 0


def test_large_group_of_copies(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'Same Text', concat('text ', id)) as text")
    check_exact(docs)


def test_colliding_digests_stay_apart(spark):
    """Texts that only share a digest, as if SHA-256 had collided, aren't merged."""
    docs = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (4, "three")], "doc_id long, text string")
    digest = hashlib.sha256(b"three").digest()
    pairs = spark.createDataFrame([(digest, 3, 4), (b"made up", 1, 2)], "digest binary, keep_id long, known_id long")
    assert [bytes(r["digest"]) for r in exact_dedup.same_bytes(pairs, docs).collect()] == [digest]


def test_fuse_filter_holds_all_keys():
    rng = np.random.default_rng(1)
    others = rng.integers(0, 2**63, 50_000, dtype=np.uint64)
    for n in (0, 1, 2, 5, 100, 20_000):
        keys = rng.integers(0, 2**63, n, dtype=np.uint64)
        packed = fuse_filter.build(np.concatenate([keys, keys]))
        assert fuse_filter.contains(packed, keys).all()
        assert fuse_filter.contains(packed, others).mean() < 0.001


def slow_fingerprint(text: str) -> int:
    words = text.translate(LOWER).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(ids, prints, distance):
    values = np.array(prints, np.uint64)
    label = {i: i for i in ids}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for n, i in enumerate(ids):
        for m in np.flatnonzero(np.bitwise_count(values[n + 1 :] ^ values[n]) <= distance):
            a, b = root(i), root(ids[n + 1 + m])
            label[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def check_near(docs, distance=4):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
    ids = sorted(texts)
    prints = [slow_fingerprint(texts[i]) for i in ids]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs, distance=distance).collect()}
    assert {i: int(r["fingerprint"], 16) for i, r in rows.items()} == dict(zip(ids, prints))
    assert all(len(r["fingerprint"]) == 16 for r in rows.values())
    assert {i: r["component_id"] for i, r in rows.items()} == slow_components(ids, prints, distance)


def test_near_duplicates(spark, tables, odd_docs, no_docs):
    check_near(jobs.documents(spark, tables))
    check_near(odd_docs.where("length(text) < 100000 or text is null"))
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.drop_near_copies(no_docs).count() == 0


def test_chains_and_crowds_of_fingerprints(spark):
    """Chains linked step by step, and a crowd of values around one centre."""
    rng = np.random.default_rng(3)
    chain = [0]
    for step in range(60):
        chain.append(chain[-1] ^ (0b1111 << step))
    centre = int(rng.integers(0, 2**63))
    crowd = [centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (1500, 2))]
    values = list(dict.fromkeys([*chain, *crowd, *(int(x) for x in rng.integers(0, 2**63, 2000))]))
    rng.shuffle(values)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    prints = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")
    links = simhash.near_links(prints, 4)
    assert links.count() < 6 * len(values)
    found = {r["node"]: r["component"] for r in components(links).collect()}
    wanted = slow_components(list(range(len(values))), values, 4)
    assert {i: found.get(i, i) for i in wanted} == wanted


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(200)]
    star = [(1000, i) for i in range(1001, 3000)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert Counter(found.values()) == {0: 201, 1000: 2000}
    a, b = np.array([x for x, _ in path]), np.array([y for _, y in path])
    assert (local_components(201, b, a) == 0).all()
