"""Benchmark passages in training documents, found through a distributed positional index.

The index lists, for a term, every document and position where it stands.  The phrases of a benchmark
text look up their rarest terms: the lists, moved back by the terms' places in the text, meet where a
phrase may start.  The words of the few documents found that way then confirm or reject each start.  All
of it is Spark SQL.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackscope.llm.joins import possibly, sieve, small_or_split
from trackscope.session import cut_lineage

# Between words: all of ASCII but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str = "text") -> Column:
    """The words of a text column with only A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN), "")


def document_key() -> Column:
    """Tells documents apart, also where different texts share an id or have none."""
    return F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc")


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index of ``docs`` for some ``terms``: ``term, doc, position``."""
    tokens = docs.select(document_key(), F.posexplode(words()).alias("position", "term"))
    return tokens.join(small_or_split(terms.select("term").distinct()), "term")


def anchors(items: DataFrame, docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What to look up for the phrases of ``length`` words in the items, and around which words.

    An anchor is a word that is the rarest one of some phrases.  Returns ``anchor, piece, size`` (the
    words that these phrases cover and the length of each), ``anchor, term, place, rarest`` (the terms whose
    lists are to meet: the rarest and, for each phrase, the second rarest) and ``anchor, item_id``.  Phrases
    with a word that no document has are left out.  An item with fewer words is one phrase.
    """
    texts = cut_lineage(items.select("item_id", words().alias("words")).distinct().withColumn("item", F.monotonically_increasing_id()))
    places = texts.select("item", F.posexplode("words").alias("place", "term"))
    tokens = docs.select(F.explode(words()).alias("term"))
    counts = tokens.join(small_or_split(places.select("term").distinct()), "term").groupBy("term").count()
    told = F.struct("place", F.coalesce("count", F.lit(0)).alias("count"), "term")
    texts_told = places.join(counts, "term", "left").groupBy("item").agg(F.array_sort(F.collect_list(told)).alias("told"))

    starts = F.sequence(F.lit(1), F.greatest(F.size("told") - length + 1, F.lit(1)))
    phrases = texts_told.select("item", F.explode(F.transform(starts, lambda s: F.slice("told", s, length))).alias("told"))
    by_count = F.array_sort(F.transform("told", lambda t: F.struct(t["count"], t["place"], t["term"])))
    phrases = phrases.where(~F.exists("told", lambda t: t["count"] == 0)).select(
        "item", F.col("told.term").alias("terms"), F.get("told", 0)["place"].alias("start"), by_count.alias("ranked")
    )
    grouped = phrases.groupBy("item", F.get("ranked", 0).alias("rarest")).agg(
        F.min("start").alias("start"),
        F.min_by("terms", "start").alias("piece"),
        F.max_by("terms", "start").alias("last"),
        (F.max("start") - F.min("start")).alias("more"),
        F.collect_set(F.get("ranked", 1)).alias("second"),
    )
    looked_up = F.concat(F.array("rarest"), F.array_sort("second"))
    pieces = cut_lineage(
        grouped.select(
            "item",
            F.concat("piece", F.slice("last", F.size("last") - F.col("more") + 1, F.col("more"))).alias("piece"),
            F.size("last").alias("size"),
            F.transform(looked_up, lambda t: F.struct((t["place"] - F.col("start")).alias("place"), t["term"].alias("term"))).alias("lists"),
        )
    )
    known = cut_lineage(pieces.select("piece", "size", "lists").distinct().withColumn("anchor", F.monotonically_increasing_id()))
    lists = known.select("anchor", F.posexplode("lists").alias("rank", "list"))
    holders = pieces.join(known, ["piece", "size", "lists"]).join(texts, "item").select("anchor", "item_id").distinct()
    return (
        known.select("anchor", "piece", "size"),
        cut_lineage(lists.select("anchor", "list.term", "list.place", (F.col("rank") == 0).alias("rarest"))),
        cut_lineage(holders),
    )


def meetings(index: DataFrame, lists: DataFrame, slack: int) -> DataFrame:
    """``anchor, doc, start``: where the list of an anchor's rarest term meets one of its other lists.

    Both are moved back by the terms' places, so ``start`` is where the anchor's piece would begin.
    They meet if they are at most ``slack`` words apart.  A piece of one word has one list.
    """
    alone = lists.groupBy("anchor").agg((F.count("*") == 1).alias("alone"))
    moved = index.join(small_or_split(lists.join(alone, "anchor")), "term").select(
        "anchor", "doc", (F.col("position") - F.col("place")).alias("start"), "rarest", "alone"
    )
    around = Window.partitionBy("anchor", "doc").orderBy("start").rangeBetween(-slack, slack)
    met = moved.withColumn("met", F.col("alone") | ~F.min("rarest").over(around))
    return met.where("rarest and met").select("anchor", "doc", "start")


def offsets(place: Column, slack: int) -> Column:
    """For each word of a piece put at ``place``: 0 if the document has it there, 1 if near, else 2."""
    text = F.col("words")

    def off(term: Column, at: Column) -> Column:
        here = place["start"] + at
        low = F.greatest(here - slack, F.lit(0))
        near = F.slice(text, low + 1, F.greatest(here + slack + 1 - low, F.lit(0)))
        return F.when(F.get(text, here) == term, 0).when(F.array_contains(near, term), 1).otherwise(2)

    return F.transform(place["piece"], off)


def matches() -> Column:
    """``start, off`` for the phrases of a piece whose words all are in place or near."""
    offs, start, size = F.col("place.offs"), F.col("place.start"), F.col("place.size")
    phrases = F.transform(
        F.sequence(F.lit(0), F.size(offs) - size),
        lambda s: F.struct((start + s).alias("start"), F.array_max(F.slice(offs, s + 1, size)).alias("off")),
    )
    return F.filter(phrases, lambda p: p["off"] < 2)


def find_phrases(docs: DataFrame, pieces: DataFrame, lists: DataFrame, slack: int = 0) -> DataFrame:
    """Where phrases of the anchors' pieces occur: ``anchor, doc, start, size, exact``.

    A match is exact if the document has the phrase word for word.  With ``slack``, proximity matches
    are returned too: seen from the phrase's rarest word, every other one stands at most so many words
    from its place.
    """
    index = cut_lineage(postings(docs, lists))
    met = cut_lineage(meetings(index, lists, slack))
    places = met.join(small_or_split(pieces), "anchor").groupBy("doc").agg(
        F.collect_list(F.struct("anchor", "start", "piece", "size")).alias("places")
    )
    left = possibly(docs, "doc_id", sieve(met.select("doc.doc_id"), "doc_id"))
    return (
        left.select(document_key(), words().alias("words"))
        .join(places, "doc")
        .select("doc", F.explode(F.transform("places", lambda p: p.withField("offs", offsets(p, slack)))).alias("place"))
        .select("doc", "place", F.explode(matches()).alias("phrase"))
        .select("place.anchor", "doc", "phrase.start", "place.size", (F.col("phrase.off") == 0).alias("exact"))
    )


def covered(places: DataFrame) -> DataFrame:
    """``doc, n_hit``: words of each document inside any of the ``places`` (``doc, start, size``)."""
    before = Window.partitionBy("doc").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    fresh = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0))
    return places.select("doc", fresh.alias("fresh")).groupBy("doc").agg(F.sum("fresh").cast("long").alias("n_hit"))


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, slack: int = 2) -> DataFrame:
    """How much of every document stands word for word in benchmark texts.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.  Returns one row per row of
    ``docs``: ``doc_id, n_words, n_hit`` (words inside a phrase of ``length`` words that an item holds),
    ``n_items`` (items with such a phrase), ``items_sha256`` (SHA-256 of their ids, sorted as strings and
    joined by commas), ``contaminated`` and ``n_near_items``, which also counts items with a proximity
    match only.  Null and empty texts have no words and match nothing; items without an id mark words but
    aren't counted.  Without documents the result is empty; without items nothing is hit.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    pieces, lists, holders = anchors(items, docs, length)
    found = cut_lineage(find_phrases(docs, pieces, lists, slack))
    hits = covered(found.where("exact").select("doc", "start", "size").distinct())
    per_item = (
        found.groupBy("doc", "anchor").agg(F.max("exact").alias("exact"))
        .join(small_or_split(holders), "anchor")
        .groupBy("doc", F.col("item_id").cast("string").alias("item_id")).agg(F.max("exact").alias("exact"))
        .groupBy("doc").agg(
            F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
            F.count("item_id").alias("n_near_items"),
        )
    )
    facts = cut_lineage(hits.join(per_item, "doc", "full_outer"))
    every = docs.select(document_key(), F.size(words()).cast("long").alias("n_words"))
    n_hit, items_found = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return every.join(facts, "doc", "left").select(
        "doc.doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items_found), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
    )
