"""Near-duplicate detection by SimHash fingerprints and a binary-trie self-join.

A document's fingerprint takes the majority of every bit over the hashes of its word shingles.
Fingerprints within the bit distance share at least one of ``distance + 1`` blocks, so each is
dealt out once per block, with that block's bits in front.  A task walks the binary trie of its
fingerprints: it visits pairs of nodes together, adds up the bits in which their paths differ and
drops a pair as soon as it exceeds the distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.llm.components import components, local_components
from trackscope.llm.frames import map_rows, text_bytes
from trackscope.llm.joins import keep_one
from trackscope.session import cut_lineage

BITS = 64
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """SimHash of a text's word shingles; zero if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends.tolist()[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, ends)), np.uint64, len(ends))
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 65_536):
        rows = hashes[part : part + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id, version, fingerprint`` for every document: a hash of its text, and a long with 64 bits."""

    def work(ids, versions, texts):
        prints = np.array([fingerprint(t, shingle, seed) for t in texts], np.uint64)
        return [ids, versions, prints.view(np.int64).tolist()]

    return map_rows(docs.select("doc_id", F.xxhash64("text"), text_bytes()), "doc_id long, version long, fingerprint long", work)


def trie_pairs(values: np.ndarray, roots: np.ndarray, depth: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of values that differ in at most ``distance`` bits, within each root.

    ``values`` are sorted within ``roots``, the start of each trie in the array plus its end.  All
    values of a trie agree in their first ``depth`` bits.
    """
    low, high = roots[:-1], roots[1:]
    todo = [(depth, low, high, low, high, np.zeros(len(low), np.int8))]
    while todo:
        depth, a0, a1, b0, b1, differing = todo.pop()
        if len(a0) > PAIRS_AT_ONCE:
            half = len(a0) // 2
            todo += [(depth, *(x[:half] for x in (a0, a1, b0, b1, differing))), (depth, *(x[half:] for x in (a0, a1, b0, b1, differing)))]
            continue
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[leaves], b0[leaves]
        near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= distance)
        yield i[near], j[near]
        inner = ~leaves
        if depth == BITS or not inner.any():
            continue
        a0, a1, b0, b1, differing = (x[inner] for x in (a0, a1, b0, b1, differing))
        am, bm = _split(values, a0, a1, depth), _split(values, b0, b1, depth)
        own = a0 == b0
        steps = [(a0, am, b0, bm, 0), (am, a1, bm, b1, 0), (a0, am, bm, b1, 1), (am, a1, b0, bm, 1)]
        found = []
        for k, (p0, p1, q0, q1, more) in enumerate(steps):
            alive = (p1 > p0) & (q1 > q0) & (differing + more <= distance)
            if k == 3:
                alive &= ~own
            found.append([x[alive] for x in (p0, p1, q0, q1)] + [differing[alive] + np.int8(more)])
        todo.append((depth + 1, *(np.concatenate(x) for x in zip(*found))))


def _split(values: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> np.ndarray:
    """Where the values of each node turn from bit 0 to bit 1 at ``depth``."""
    bit = np.uint64(BITS - 1 - depth)
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (values[np.minimum(middle, len(values) - 1)] >> bit) & np.uint64(1) == 1
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all ids whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has distinct fingerprints (``id, fingerprint``).  A task returns only a star for each
    group of linked fingerprints, never all its pairs.
    """
    edges = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    own = min(b - a for a, b in zip(edges, edges[1:]))
    bits = F.col("fingerprint")
    rotated = [
        F.struct(F.lit(at).alias("block"), (F.shiftleft(bits, at).bitwiseOR(F.shiftrightunsigned(bits, BITS - at)) if at else bits).alias("turned"))
        for at in edges[:-1]
    ]
    dealt = prints.select("id", F.explode(F.array(*rotated)).alias("x")).select("id", "x.block", "x.turned")
    dealt = dealt.withColumn("front", F.shiftrightunsigned("turned", BITS - own)).repartition("block", "front")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        ids, block, turned = (table[c].to_numpy() for c in ("id", "block", "turned"))
        turned = turned.view(np.uint64)
        order = np.lexsort((turned, block))
        ids, block, turned = ids[order], block[order], turned[order]
        front = turned >> np.uint64(BITS - own)
        new = np.flatnonzero((np.diff(front) != 0) | (np.diff(block) != 0)) + 1
        roots = np.concatenate([[0], new, [len(ids)]])
        label = np.arange(len(ids))
        for a, b in trie_pairs(turned, roots, own, distance):
            if len(a):
                label = local_components(len(ids), np.concatenate([a, np.arange(len(ids))]), np.concatenate([b, label]))
        linked = label != np.arange(len(ids))
        yield pa.record_batch({"a": ids[linked], "b": ids[label[linked]]})

    return dealt.select("id", "block", "turned").mapInArrow(join, "a long, b long")


def grouped(docs: DataFrame, shingle: int, distance: int, seed: int) -> DataFrame:
    """``doc_id, version, fingerprint, component, component_id`` for every document.

    Components are numbered by fingerprint, so that documents sharing an id don't link others.
    """
    rows = cut_lineage(fingerprints(docs, shingle, seed))
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).withColumn("id", F.monotonically_increasing_id())
    prints = cut_lineage(prints)
    groups = components(near_links(prints, distance))
    linked = prints.join(groups, prints["id"] == groups["node"], "left").select("fingerprint", "first", F.coalesce("component", "id").alias("component"))
    linked = cut_lineage(linked)
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = cut_lineage(linked.join(smallest, "component").drop("first"))
    return rows.join(labelled.hint("rebalance"), "fingerprint").select("doc_id", "version", "fingerprint", "component", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes ``doc_id, text`` (other columns are ignored) and returns one row per row:
    ``doc_id, fingerprint`` (16 lowercase hex digits) and ``component_id``, the smallest doc_id
    reachable.  Null and empty texts have fingerprint zero and are linked like any other.
    """
    return grouped(docs, shingle, distance, seed).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, for each group of near-duplicates.

    This holds for each row, also where ids repeat; a row without an id stays only if its group has no other.
    """
    found = cut_lineage(grouped(docs, shingle, distance, seed))
    several = found.groupBy("component").agg(F.count("*").alias("rows")).where("rows > 1")
    members = found.join(several.hint("rebalance"), "component").select("doc_id", "version", F.col("component").alias("member_of"))
    return keep_one(docs, cut_lineage(members), F.xxhash64("text"), F.coalesce("_row.doc_id", F.lit(2**62)))
