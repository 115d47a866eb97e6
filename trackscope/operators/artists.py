"""Artists across sources: who is connected to whom by shared credits, and names spelt in several ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trackscope.functions.text import distinct_list_elements
from trackscope.operators.catalog import credited_artists
from trackscope.operators.profile import distinct_values
from trackscope.operators.ranking import rank_all
from trackscope.session import cut_lineage, splittable

#: Steps after which the scores' error has shrunk 10^11-fold, given that each leaves 0.56 of it.
STEPS = 44
STEPS_PER_CUT = 11


def shared_credits(raw: DataFrame) -> DataFrame:
    """(artist, partner, weight) in both directions; the weight is the number of tracks crediting both."""
    credits = raw.select("id", distinct_list_elements("artists").alias("names")).where(F.size("names") > 1).distinct()
    pairs = credits.select("id", "names", F.explode("names").alias("artist")).select("id", "artist", F.explode("names").alias("partner"))
    return pairs.where("artist != partner").distinct().groupBy("artist", "partner").agg(F.count(F.lit(1)).alias("weight"))


def connected_artists(raw: DataFrame, follow: float = 0.85) -> DataFrame:
    """(artist, partners, score): each artist's share of visits in an endless walk over shared credits.

    The walk follows a link with probability ``follow``, in proportion to its weight, and else jumps to
    any linked artist.  Links go both ways, so the walk's eigenvalues are real and Chebyshev's iteration
    converges about four times as fast as walking step by step.
    """
    links = cut_lineage(shared_credits(raw))
    totals = links.groupBy("artist").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("partners"))
    artists = cut_lineage(rank_all(totals, [F.col("artist")], "node"))
    count = artists.count()
    nodes = artists.select("artist", "node", "total")
    numbered = links.join(splittable(nodes), "artist").join(
        splittable(nodes.select(F.col("artist").alias("partner"), F.col("node").alias("to"))), "partner"
    )
    # every artist also links to itself, to carry its own last two scores along
    own = nodes.select("node", F.col("node").alias("to"), F.lit(None).cast("double").alias("part"))
    edges = cut_lineage(numbered.select("node", "to", (F.col("weight") / F.col("total")).alias("part")).union(own))

    jump = (1 - follow) / max(count, 1)
    state = nodes.select("node", F.lit(1 / max(count, 1)).alias("score"), F.lit(0.0).alias("before"))
    pull = 1.0
    for step in range(1, STEPS + 1):
        itself = F.col("part").isNull()
        walked = follow * F.coalesce(F.sum(F.col("score") * F.col("part")), F.lit(0.0)) + jump
        before = F.max(F.when(itself, F.col("before")))
        state = edges.join(state, "node").groupBy(F.col("to").alias("node")).agg(
            (before + pull * (walked - before)).alias("score"), F.max(F.when(itself, F.col("score"))).alias("before")
        )
        pull = 1 / (1 - follow**2 / 2) if step == 1 else 1 / (1 - follow**2 * pull / 4)
        if step % STEPS_PER_CUT == 0:
            state = cut_lineage(state)
    return artists.join(state, "node").select("artist", "partners", "score")


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names in Unicode's composed form (NFC), for which Spark has no function."""
    return names.map(lambda name: unicodedata.normalize("NFC", name))


def plain_name(name: str) -> Column:
    """A name as people would compare it: composed, in lower case, with single spaces and none outside."""
    ascii_only = F.octet_length(name) == F.char_length(name)
    return F.trim(F.regexp_replace(F.lower(F.when(ascii_only, F.col(name)).otherwise(composed(name))), r"(?U)\s+", " "))


def artist_spellings(raw: DataFrame, artist_summary: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """(artist, plain, in_tracks, in_summary, in_genres) for names that are spelt in several ways.

    Spellings belong together if their plain forms are equal; the flags tell which sources use each.
    """
    sources = {
        "in_tracks": credited_artists(raw).select("artist"),
        "in_summary": artist_summary.select(F.col("artists").alias("artist")),
        "in_genres": artist_genres.select(F.col("artists").alias("artist")),
    }
    named = None
    for source, names in sources.items():
        found = distinct_values(names.where("artist is not null"), "artist").select("artist", F.lit(source).alias("source"))
        named = found if named is None else named.union(found)
    flags = [F.max(F.col("source") == s).alias(s) for s in sources]
    spellings = cut_lineage(named.groupBy("artist").agg(*flags).withColumn("plain", plain_name("artist")))
    several = spellings.groupBy("plain").count().where("count > 1").select("plain")
    return spellings.join(several, "plain").select("artist", "plain", *sources)
