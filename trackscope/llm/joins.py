"""Joins that keep long texts and very frequent keys out of a shuffle where they can."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackscope.session import cut_lineage, splittable

MOST_BROADCAST_ROWS = 100_000
SIEVE_WORDS = 1 << 20  # rows of the bit table at most, of 64 bits each


def small_or_split(df: DataFrame) -> DataFrame:
    """``df``, stored and hinted for a join with far more rows.

    Up to 100,000 rows are sent to every task, so they should be short.  More are joined by a
    shuffle in which Spark can split the rows of a frequent key.
    """
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else splittable(df)


def _bit(column: str) -> tuple[Column, Column]:
    place = F.pmod(F.xxhash64(column), F.lit(SIEVE_WORDS * 64))
    return F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")


def sieve(wanted: DataFrame, column: str) -> DataFrame:
    """A table of bits that the values of ``column`` set; it never has more than 2^20 rows."""
    word, bit = _bit(column)
    ones = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return cut_lineage(wanted.select(word.alias("word"), ones.alias("ones")).groupBy("word").agg(F.bit_or("ones").alias("ones")))


def possibly(df: DataFrame, column: str, bits: DataFrame, is_in: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be among the values in a sieve, or those that surely aren't.

    Nothing of ``df`` is shuffled.  A value in the sieve always counts as possible; the others do by
    chance, more of them the more values the sieve holds.
    """
    word, bit = _bit(column)
    hit = (F.col("_word") == word) & (F.call_function("getbit", F.col("_ones"), bit) == 1)
    table = F.broadcast(bits.select(F.col("word").alias("_word"), F.col("ones").alias("_ones")))
    return df.join(table, hit, "left_semi" if is_in else "left_anti")


def keep_one(docs: DataFrame, members: DataFrame, version: Column, order: Column) -> DataFrame:
    """``docs`` with one row left of every group, the first by ``order``; all columns stay.

    ``members`` (``doc_id, version, member_of``) lists the rows of groups with several rows; ``version`` tells
    apart rows of ``docs`` that share an id.  Only rows that may be in a group are shuffled.
    """
    bits = sieve(members, "doc_id")
    maybe = possibly(docs, "doc_id", bits).select(F.struct(*docs.columns).alias("_row"), version.alias("_version"))
    groups = members.select(F.col("doc_id").alias("_id"), F.col("version").alias("_known"), F.col("member_of").cast("string").alias("_group"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.col("_version") == F.col("_known"))
    alone = F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string"))
    found = maybe.join(splittable(groups.distinct()), same, "left").select("_row", F.coalesce("_group", alone).alias("_group"))
    left = found.groupBy("_group").agg(F.min_by("_row", order).alias("_row")).select("_row.*")
    return possibly(docs, "doc_id", bits, is_in=False).union(left)
