"""Packing tokenised documents into as few fixed-length sequences as possible.

Pieces are dealt over partitions and packed by best-fit decreasing.  Dual feasible functions give
each partition a lower bound on its sequences: where the count equals the bound, the partition is
certified and done.  The others keep their full sequences, exchange the rest in fewer partitions
and pack it again, until all are certified or the rest fits in one partition.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.llm.frames import map_rows, text_bytes
from trackscope.session import cut_lineage

PIECES_AT_ONCE = 50_000
#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Encodes texts with a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(byte_of.get, token)): i for token, i in stored["model"]["vocab"].items() if all(c in byte_of for c in token)}
        special = {x["content"]: x["id"] for x in stored["added_tokens"]}
        for text in special:
            ranks.pop(text.encode(), None)
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a whole text; the strings of special tokens in it count as those tokens."""
        return self.encoding.encode_to_numpy(text.decode(), allowed_special="all")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``start, length`` of a document's pieces; only the first may be shorter than ``capacity``."""
    first = length - (math.ceil(length / capacity) - 1) * capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Tokenise whole texts, end each with the id ``end`` and cut those over ``capacity`` tokens."""
    def work(ids, texts):
        rows = []
        for doc_id, text in zip(ids, texts):
            ids = np.append(tokenizer(vocabulary).encode(text), end).astype("<u4")
            for number, (start, length) in enumerate(cut(len(ids), capacity)):
                rows.append((doc_id, number, start, length, zlib.crc32(ids[start : start + length])))
        return list(zip(*rows))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_rows(docs.select("doc_id", text_bytes()), schema, work)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every length, and what stays free in each bin.

    Open bins are kept by their free space, and the set of free spaces in use is one integer, so
    the tightest bin that fits is found by its lowest bit.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    in_use, free = 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = in_use >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            place = by_space[space].pop()
            if not by_space[space]:
                in_use ^= 1 << space
        else:
            space, place = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = place, capacity - space
        free[place] = left = space - size
        if left:
            by_space[left].append(place)
            in_use |= 1 << left
    return bins, offsets, np.array(free, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Bins that any packing of ``lengths`` needs, by two families of dual feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = math.ceil(int(count @ size) / capacity)
    for small in range(1, capacity // 2 + 1):
        # lengths over capacity - small count as a whole bin, those under small as nothing
        value = np.where(size > capacity - small, capacity, np.where(size < small, 0, size))
        best = max(best, math.ceil(int(count @ value) / capacity))
    for k in range(1, 21):
        # rounds shares of a bin to multiples of 1/k, exact multiples of 1/(k+1) staying as they are
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, math.ceil(int(count @ value) / (k * capacity)))
    return best


def _pack_group(capacity: int, level: int):
    """Packs the pieces of one partition; ``settled`` tells which stay where they are."""

    def pack_part(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        certified = len(free) == lower_bound(lengths, capacity)
        table = table.drop_columns(["part"])
        table = table.append_column("sequence_id", pa.array((level << 56) + (key[0].as_py() << 28) + bins))
        table = table.append_column("offset", pa.array(offsets))
        return table.append_column("settled", pa.array(certified | (free[bins] == 0)))

    return pack_part


def pack(cut_docs: DataFrame, capacity: int = 1024, pieces_at_once: int = PIECES_AT_ONCE) -> DataFrame:
    """Place the rows of :func:`pieces` in sequences: adds ``sequence_id`` and ``offset``.

    What partitions without a certificate have outside full sequences is exchanged between them and packed
    anew for as long as that saves a sequence; no task ever holds more than its share of the pieces.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, settled boolean"
    left, rest, settled = cut_docs.select(columns), cut_docs.count(), []
    used, level = math.inf, 0
    while True:
        parts = max(1, math.ceil(rest / pieces_at_once))
        part = F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(parts)).alias("part")
        packed = cut_lineage(left.select("*", part).groupBy("part").applyInArrow(_pack_group(capacity, level), schema))
        before, used = used, packed.select("sequence_id").distinct().count()
        if parts == 1 or used >= before:
            settled.append(packed.drop("settled"))
            break
        settled.append(packed.where("settled").drop("settled"))
        left = packed.where("not settled").select(columns)
        rest, used = left.count(), packed.where("not settled").select("sequence_id").distinct().count()
        level += 1
        if not rest:
            break
    return reduce(DataFrame.union, settled)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Pack every document (``doc_id, text``; other columns are ignored) into token sequences.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Null texts count as empty and still take one token, the end mark.  Repeated rows are packed
    once each.  ``vocabulary`` is a byte-level BPE file; by default the one in TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(cut_lineage(pieces(docs, vocabulary, capacity, end)), capacity)
