"""Ranked search in documents with Block-Max MaxScore.

Documents are indexed in shards.  A term's postings are compressed in blocks, each with the largest term
frequency and the shortest document inside, which bound what the block can add to a score.  A query walks
a shard in document order.  Terms whose bounds together can't reach the lowest of the best scores so far
never bring up a document themselves; for the others' documents their block bounds are tried first, and
only blocks that may still matter are decompressed.  Spark merges the shards' best documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackscope.llm.frames import text_bytes
from trackscope.session import cut_lineage

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SHARD_BYTES = 16_000_000
PIECE_BYTES = 1_000_000
BLOCK = 512  # postings in a compressed block
RANGE = 4096  # documents that a query looks at together
QUERY_BYTES = 4_000_000  # texts of the queries that are answered in one pass over the index

ARRAYS = {"lengths": "<i8", "term_blocks": "<i8", "last": "<i8", "most": "<i8", "shortest": "<i8", "at": "<i8", "counts": "<i8"}
INDEX = "doc_ids array<long>, vocabulary binary, data binary, " + ", ".join(f"{a} binary" for a in ARRAYS)


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text with A-Z lower-cased, about a megabyte of text at a time."""
    start = 0
    while start < len(text):
        end = start + PIECE_BYTES
        if end < len(text):
            rest = TERM.match(text, end)  # a term that goes on belongs to this piece as a whole
            end = rest.end() if rest else end
        yield TERM.findall(text[start:end].lower())
        start = end


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variable-length bytes of non-negative integers, low seven bits first, and where each starts."""
    sizes = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in range(7, 63, 7))
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    for k in range(int(sizes.max(initial=0))):
        has = sizes > k
        more = (sizes[has] > k + 1).astype(np.uint8) << 7
        out[starts[has] + k] = ((values[has] >> (7 * k)) & 127).astype(np.uint8) | more
    return out, starts


def decode(data: np.ndarray) -> np.ndarray:
    """The integers of ``encode``."""
    ends = np.flatnonzero(data < 128) + 1
    starts = np.concatenate([[0], ends[:-1]])
    shift = 7 * (np.arange(len(data)) - np.repeat(starts, ends - starts))
    return np.add.reduceat((data & 127).astype(np.int64) << shift, starts)


def build_shard(docs: list[tuple[int | None, bytes]]) -> dict:
    """Index some documents (id and text); they are numbered by ascending id, those without one last."""
    docs = sorted(docs, key=lambda d: (d[0] is None, d[0] or 0))
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    found, lengths = [np.zeros(0, np.int64)], np.zeros(len(docs), np.int64)
    for at, (_, text) in enumerate(docs):
        for piece in terms(text):
            lengths[at] += len(piece)
            ids = np.fromiter(map(numbers.__getitem__, piece), np.int64, len(piece))
            found.append(ids * len(docs) + at)
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    term, doc = np.divmod(keys, len(docs))
    per_term = np.bincount(term, minlength=len(numbers))
    rank = np.arange(len(term)) - np.repeat(np.cumsum(per_term) - per_term, per_term)
    first = np.flatnonzero(rank % BLOCK == 0)
    gaps = np.diff(doc, prepend=0)
    gaps[first] = doc[first]
    data, starts = encode(np.column_stack([gaps, counts]).ravel())
    ends = np.append(first[1:], len(term)) - 1 if len(first) else first
    arrays = {
        "lengths": lengths,
        "term_blocks": np.concatenate([[0], np.cumsum(-(-per_term // BLOCK))]),
        "last": doc[ends],
        "most": np.maximum.reduceat(counts, first) if len(first) else first,
        "shortest": np.minimum.reduceat(lengths[doc], first) if len(first) else first,
        "at": np.append(starts[2 * first], len(data)),
        "counts": per_term,
    }
    return {"doc_ids": [d for d, _ in docs], "vocabulary": b"\n".join(numbers), "data": data.tobytes()} | {
        name: values.astype(ARRAYS[name]).tobytes() for name, values in arrays.items()
    }


def build_index(docs: DataFrame) -> DataFrame:
    """Index all documents (``doc_id, text``), one row for each shard of about 16 MB of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([pa.field("doc_ids", pa.list_(pa.int64()))] + [pa.field(n, pa.binary()) for n in ("vocabulary", "data", *ARRAYS)])
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                held.append((doc_id.as_py(), text.as_py()))
                size += len(held[-1][1])
                if size >= SHARD_BYTES:
                    yield pa.RecordBatch.from_pylist([build_shard(held)], schema)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist([build_shard(held)], schema)

    return cut_lineage(docs.select("doc_id", text_bytes()).mapInArrow(run, INDEX))


@dataclass(frozen=True)
class Scoring:
    """Counts over all documents: how many have terms, how many terms they have, and each term's weight."""

    documents: int
    terms: int
    weights: dict[bytes, int]

    def parts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds per unit of weight; more for more frequent terms and for shorter documents."""
        norm = 75 + 25 * lengths * self.documents // max(self.terms, 1)
        return 1_000_000_000 * counts // (1000 * counts + 12 * norm)


class Shard:
    """One row of the index, opened for searching."""

    def __init__(self, row: dict, scoring: Scoring):
        self.doc_ids, self.scoring = row["doc_ids"], scoring
        self.numbers = {t: n for n, t in enumerate(row["vocabulary"].split(b"\n")) if t in scoring.weights}
        self.data = np.frombuffer(row["data"], np.uint8)
        for name, kind in ARRAYS.items():
            setattr(self, name, np.frombuffer(row[name], kind))
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @cached_property
    def bounds(self) -> np.ndarray:
        """The most that each block adds per unit of weight."""
        return self.scoring.parts(self.most, self.shortest)

    def open(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what its term adds to each per unit of weight; decompressed once."""
        if block not in self.opened:
            pairs = decode(self.data[self.at[block] : self.at[block + 1]]).reshape(-1, 2)
            docs = np.cumsum(pairs[:, 0])
            self.opened[block] = docs, self.scoring.parts(pairs[:, 1], self.lengths[docs])
        return self.opened[block]

    def search(self, query: dict[bytes, int], k: int) -> list[tuple[int, int]]:
        """Score and document number of the ``k`` best documents, of equal ones those that come first."""
        lists = []
        for term, times in query.items():
            number = self.numbers.get(term)
            if number is not None and (weight := times * self.scoring.weights[term]):
                low, high = self.term_blocks[number], self.term_blocks[number + 1]
                lists.append((int(self.bounds[low:high].max()) * weight, int(low), int(high), weight))
        lists.sort()
        reach = np.cumsum([bound for bound, *_ in lists])  # of the terms up to each one together
        best_scores, best_docs, floor = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        for start in range(0, len(self.doc_ids), RANGE):
            scores = np.zeros(min(RANGE, len(self.doc_ids) - start), np.int64)
            essential = int(np.searchsorted(reach, floor, "right"))
            for _, low, high, weight in lists[essential:]:
                first = low + int(np.searchsorted(self.last[low:high], start))
                for block in range(first, high):
                    docs, parts = self.open(block)
                    a, b = np.searchsorted(docs, [start, start + RANGE])
                    scores[docs[a:b] - start] += weight * parts[a:b]
                    if b < len(docs):
                        break
            found = np.flatnonzero(scores)
            totals = scores[found]
            for n in range(essential - 1, -1, -1):
                _, low, high, weight = lists[n]
                below = int(reach[n - 1]) if n else 0
                block = low + np.searchsorted(self.last[low:high], found + start)
                most = np.where(block < high, self.bounds[np.minimum(block, high - 1)], 0) * weight
                alive = totals + most + below > floor
                found, totals, block = found[alive], totals[alive], block[alive]
                for one in np.unique(block[block < high]).tolist():
                    docs, parts = self.open(one)
                    here = np.flatnonzero(block == one)
                    place = np.minimum(np.searchsorted(docs, found[here] + start), len(docs) - 1)
                    totals[here] += np.where(docs[place] == found[here] + start, weight * parts[place], 0)
            better = totals > floor
            best_scores = np.concatenate([best_scores, totals[better]])
            best_docs = np.concatenate([best_docs, found[better] + start])
            order = np.lexsort((best_docs, -best_scores))[:k]
            best_scores, best_docs = best_scores[order], best_docs[order]
            if len(order) == k:
                floor = int(best_scores[-1])
        return list(zip(best_scores.tolist(), best_docs.tolist()))


def measure(index: DataFrame, wanted: set[bytes]) -> Scoring:
    """Count the documents and terms of the whole index and weigh the ``wanted`` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths, counts = (np.frombuffer(row[c], ARRAYS[c]) for c in ("lengths", "counts"))
                known = [(t, int(counts[n])) for n, t in enumerate(row["vocabulary"].split(b"\n")) if t in wanted and len(counts)]
                known += [(None, int((lengths > 0).sum())), (b"", int(lengths.sum()))]
                yield pa.RecordBatch.from_pydict({"term": pa.array([t for t, _ in known], pa.binary()), "n": pa.array([n for _, n in known], pa.int64())})

    counted = index.select("vocabulary", "lengths", "counts").mapInArrow(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {None if r["term"] is None else bytes(r["term"]): r["n"] for r in counted.collect()}
    documents, length = found.pop(None, 0), found.pop(b"", 0)
    weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for t, df in found.items()}
    return Scoring(documents, length, weights)


def search_shards(index: DataFrame, queries: dict[int, dict[bytes, int]], k: int) -> DataFrame:
    """``query, doc_id, score``: the best documents of every shard for each query."""
    scoring = measure(index, {t for q in queries.values() for t in q})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row, scoring)
                found = [(q, shard.doc_ids[doc], score) for q, query in queries.items() for score, doc in shard.search(query, k)]
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    return index.mapInArrow(run, "query long, doc_id long, score long")


def rank(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.  Scores are whole numbers, in
    the manner of BM25; equal ones are ranked by ascending doc_id, documents without an id last.  Documents
    that share no weighty term with an item aren't listed.  Every row counts as a document or an item of its
    own, repeated ones too; null texts have no terms.  Without documents or items the result is empty.
    """
    index = build_index(docs)
    queries = cut_lineage(items.select("item_id", text_bytes()).withColumn("query", F.monotonically_increasing_id()))
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = math.ceil(size / QUERY_BYTES) or 1
    found = None
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).collect()
        counted = {r["query"]: dict(sum((Counter(t) for t in terms(bytes(r["text"]))), Counter())) for r in rows}
        heaps = search_shards(index, counted, k)
        found = heaps if found is None else found.union(heaps)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
