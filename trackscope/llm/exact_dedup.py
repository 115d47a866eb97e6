"""Exact deduplication of texts against an immutable snapshot and within a new batch.

A snapshot holds one row per distinct text it has seen, cut into buckets by digest, with one
binary-fuse filter a bucket.  A new batch first groups its own copies by digest.  The filters then
tell which of its distinct texts may be known; only those join the snapshot's buckets and have
their bytes compared.  Texts are equal when they are identical after lower-casing A-Z alone.
"""

from __future__ import annotations

import hashlib
import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackscope.llm import fuse_filter
from trackscope.llm.frames import map_rows, text_bytes
from trackscope.llm.joins import keep_one, possibly, sieve
from trackscope.session import cut_lineage

KEYS_PER_FILTER = 500_000


@dataclass(frozen=True)
class Snapshot:
    """Distinct texts seen so far (``digest, keep_id, group_size``) and a filter for each bucket."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def digests(docs: DataFrame, *also: str) -> DataFrame:
    """``doc_id, digest`` (SHA-256 of the lower-cased text) and the columns named in ``also``."""
    schema = ", ".join(["doc_id long", "digest binary", *(f"{c} {dict(docs.dtypes)[c]}" for c in also)])

    def work(ids, texts, *rest):
        return [ids, [hashlib.sha256(t.lower()).digest() for t in texts], *rest]

    return map_rows(docs.select("doc_id", text_bytes(), *also), schema, work)


def copies(rows: DataFrame) -> DataFrame:
    """One row per digest: the largest doc_id, which stays, and the number of rows."""
    return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def _keys(digest_column: pa.ChunkedArray) -> np.ndarray:
    """The first eight bytes of every digest as an unsigned integer."""
    return np.frombuffer(b"".join(d[:8] for d in digest_column.to_pylist()), "<u8")


def take_snapshot(groups: DataFrame) -> Snapshot:
    """Freeze grouped texts into a snapshot; every filter covers about 500,000 texts."""
    groups = cut_lineage(groups)
    buckets = max(1, math.ceil(groups.count() / KEYS_PER_FILTER))

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int64()), "filter": [fuse_filter.build(_keys(table["digest"]))]})

    filters = groups.select("digest", _bucket(buckets)).groupBy("bucket").applyInArrow(build, "bucket long, filter binary")
    return Snapshot(groups, filters, buckets)


def screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``maybe_known`` to grouped texts: false only if the snapshot surely lacks the text."""

    def look(table: pa.Table, filters: pa.Table) -> pa.Table:
        known = np.zeros(table.num_rows, bool)
        if filters.num_rows and table.num_rows:
            known = fuse_filter.contains(filters["filter"][0].as_py(), _keys(table["digest"]))
        return table.drop_columns(["bucket"]).append_column("maybe_known", pa.array(known))

    return (
        groups.select("digest", "keep_id", "group_size", _bucket(snapshot.buckets))
        .groupBy("bucket")
        .cogroup(snapshot.filters.groupBy("bucket"))
        .applyInArrow(look, "digest binary, keep_id long, group_size long, maybe_known boolean")
    )


def lowered() -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def same_bytes(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Digests of those pairs (``digest, keep_id, known_id``) whose two documents hold equal texts."""
    wanted = pairs.select("digest", F.explode(F.array("keep_id", "known_id")).alias("doc_id"))
    texts = (
        possibly(docs.select("doc_id", "text"), "doc_id", sieve(wanted, "doc_id"))
        .join(wanted.hint("shuffle_hash"), "doc_id")
        .select("digest", lowered().alias("text"))
        .where(F.unhex(F.sha2("text", 256)) == F.col("digest"))
    )
    return texts.groupBy("digest").agg((F.min("text") == F.max("text")).alias("same")).where("same").select("digest")


def merge_batch(batch: DataFrame, snapshot: Snapshot, docs: DataFrame) -> DataFrame:
    """Groups after a batch has met the snapshot: ``digest, is_new, keep_id, group_size``.

    ``batch`` has the grouped texts of the batch and ``docs`` the documents of both.  A text found
    in both has two rows, one for each side, with the same ``keep_id`` and ``group_size``.
    """
    screened = cut_lineage(screen(batch, snapshot))
    known = snapshot.groups.select("digest", F.col("keep_id").alias("known_id"), F.col("group_size").alias("known_size"))
    pairs = cut_lineage(screened.where("maybe_known").drop("maybe_known").join(known, "digest"))
    both = pairs.join(same_bytes(pairs, docs), "digest", "left_semi").select(
        "digest",
        F.greatest("keep_id", "known_id").alias("both_id"),
        (F.col("group_size") + F.col("known_size")).alias("both_size"),
    )
    both = cut_lineage(both)

    def side(groups: DataFrame, is_new: bool) -> DataFrame:
        return groups.join(both, "digest", "left").select(
            "digest",
            F.lit(is_new).alias("is_new"),
            F.coalesce("both_id", "keep_id").alias("keep_id"),
            F.coalesce("both_size", "group_size").alias("group_size"),
        )

    strangers = screened.where(~F.col("maybe_known")).select("digest", F.lit(True).alias("is_new"), "keep_id", "group_size")
    return side(snapshot.groups, False).union(side(screened.where("maybe_known"), True)).union(strangers)


def deduplicate(docs: DataFrame) -> DataFrame:
    """Find exact copies within a whole table (``doc_id, text``; other columns are ignored).

    Half of the rows, chosen by a hash of doc_id, form the snapshot and the rest arrive as a batch.
    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.  Of
    equal texts the row with the largest doc_id stays; null texts count as empty ones; rows that
    repeat the id and the text of the row that stays are marked as kept too.  An empty table gives
    an empty result.
    """
    halves = docs.select("doc_id", "text", (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1).alias("is_new"))
    rows = cut_lineage(digests(halves, "is_new"))
    snapshot = take_snapshot(copies(rows.where(~F.col("is_new"))))
    groups = cut_lineage(merge_batch(copies(rows.where("is_new")), snapshot, docs))
    # dealing the groups out anew lets Spark split the join at a text with very many copies
    return rows.join(groups.hint("rebalance"), ["digest", "is_new"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without exact copies, all columns kept.

    One row stays of each text, that of the largest doc_id, even where ids repeat or are null.
    """
    copied = deduplicate(docs).where("group_size > 1")
    members = cut_lineage(copied.select("doc_id", F.col("text_sha256").alias("version"), F.col("text_sha256").alias("member_of")))
    return keep_one(docs, members, F.sha2(lowered(), 256), -F.coalesce("_row.doc_id", F.lit(-(2**62))))
