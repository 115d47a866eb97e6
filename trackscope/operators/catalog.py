"""Catalogue reports: artists, genres, years and decades.

Inputs are the cleaned track table and the delivered summary files.  Lists written as text
(``['a', 'b']``) are parsed with a native regular expression and exploded, never sent
through Python.  Heavy keys (one artist holds a large share of all tracks) are always
aggregated in two levels, first per (key, id) with map-side combining and only then per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackscope.functions.text import decade_label, distinct_list_elements, genre_set
from trackscope.operators.clean import FLOAT_FIELDS
from trackscope.operators.profile import value_counts
from trackscope.operators.ranking import rank_slice, top_k, top_k_per_group

# Seven audio features charted by year (loudness and tempo use other scales).
TREND_FEATURES = [
    "acousticness", "danceability", "energy", "instrumentalness", "liveness", "speechiness", "valence",
]
# Measures of the delivered yearly summary that can be recomputed from tracks.
YEAR_MEASURES = [
    "acousticness", "danceability", "duration_ms", "energy", "instrumentalness", "liveness",
    "loudness", "speechiness", "tempo", "valence", "popularity",
]


# ---------------------------------------------------------------- artists and genres


def top_artists(artist_summary: DataFrame, k: int = 10) -> DataFrame:
    """Artists with the most tracks (count, not popularity); ties by name."""
    return top_k(artist_summary, [F.desc("count"), F.asc("artists")], k).select(
        "rank", "artists", "count"
    )


def rows_of_artists(df: DataFrame, names: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``artists`` equals one of ``names.artists`` exactly.

    ``names`` is a top-k result, so its size is bounded by k and it is broadcast.
    """
    return df.join(F.broadcast(names.select("artists")), "artists", "left_semi")


def top_artist_genres(artist_summary: DataFrame, artist_genres: DataFrame, k: int = 10) -> DataFrame:
    """(genres, artists) rows of the top artists, as delivered, repeats kept."""
    return rows_of_artists(artist_genres, top_artists(artist_summary, k)).select("genres", "artists")


def genre_list_counts(artist_genres: DataFrame) -> DataFrame:
    """Artist rows per whole genre-list text (two orderings are two groups)."""
    return value_counts(artist_genres, "genres", "artist_rows")


def top_genres(artist_genres: DataFrame, first: int = 1, last: int = 11) -> DataFrame:
    """Genre-list ranking by artist rows, ranks ``first`` to ``last`` inclusive."""
    return rank_slice(
        genre_list_counts(artist_genres), [F.desc("artist_rows"), F.asc("genres")], first, last
    ).select("rank", "genres", "artist_rows")


def artist_genre_pairs(artist_genres: DataFrame) -> DataFrame:
    """(row, artists, genre) for every distinct genre element of every artist-genre row."""
    return artist_genres.select(
        "artists", F.explode(distinct_list_elements("genres")).alias("genre")
    )


def single_genre_counts(artist_genres: DataFrame) -> DataFrame:
    """Artist rows per single genre element (each genre of a list counted once per row)."""
    return artist_genre_pairs(artist_genres).groupBy("genre").agg(
        F.count(F.lit(1)).alias("artist_rows")
    )


def genre_set_counts(artist_genres: DataFrame) -> DataFrame:
    """Artist rows per set of genres, order and repeats inside a list ignored."""
    return (
        artist_genres.where(F.col("genres").isNotNull())
        .groupBy(genre_set("genres").alias("genre_set"))
        .agg(F.count(F.lit(1)).alias("artist_rows"))
    )


def top_artists_dominant_genre(artist_summary: DataFrame, artist_genres: DataFrame,
                               k: int = 10) -> DataFrame:
    """Single genres ranked by how many of the top-k artists carry them."""
    rows = rows_of_artists(artist_genres, top_artists(artist_summary, k))
    per_genre = (
        artist_genre_pairs(rows).distinct()
        .groupBy("genre").agg(F.count(F.lit(1)).alias("artists"))
    )
    # At most (k artists x their genres) rows: the ranking window is bounded by k.
    w = Window.orderBy(F.desc("artists"), F.asc("genre"))
    return per_genre.select(F.row_number().over(w).cast("int").alias("rank"), "genre", "artists")


def top_genres_leading_artists(artist_genres: DataFrame, artist_summary: DataFrame,
                               genres_k: int = 10, artists_k: int = 3) -> DataFrame:
    """For the most common single genres, the artists with the most tracks in each."""
    genres = top_k(
        single_genre_counts(artist_genres), [F.desc("artist_rows"), F.asc("genre")], genres_k,
        rank="genre_rank",
    ).select("genre_rank", "genre")
    candidates = (
        artist_genre_pairs(artist_genres)
        .join(F.broadcast(genres), "genre")
        .select("genre_rank", "genre", "artists")
        .distinct()
        .join(artist_summary.select("artists", "count"), "artists", "left")
    )
    ranked = top_k_per_group(
        candidates, ["genre"], [F.desc_nulls_last("count"), F.asc("artists")], artists_k
    )
    return ranked.select("genre_rank", "genre", "rank", "artists", "count")


def top_genres_by_popularity(genre_summary: DataFrame, k: int = 10) -> DataFrame:
    """Single genres with the highest mean popularity in the delivered genre summary."""
    rated = genre_summary.where(F.col("popularity").isNotNull() & ~F.isnan("popularity"))
    return top_k(rated, [F.desc("popularity"), F.asc("genres")], k).select(
        "rank", "genres", "popularity"
    )


def top_artists_by_popularity(artist_summary: DataFrame, k: int = 10) -> DataFrame:
    """Artists with the highest mean popularity; ties by track count, then name."""
    rated = artist_summary.where(F.col("popularity").isNotNull() & ~F.isnan("popularity"))
    return top_k(rated, [F.desc("popularity"), F.desc("count"), F.asc("artists")], k).select(
        "rank", "artists", "popularity", "count"
    )


def artists_missing_genres(artist_summary: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Summary artists with no artist-genre row of exactly the same name."""
    return artist_summary.join(
        artist_genres.select("artists"), "artists", "left_anti"
    ).select("artists", "count")


def credited_artists(raw: DataFrame) -> DataFrame:
    """(artist, id, solo) for every distinct artist element of every raw track row."""
    return raw.select(
        "id",
        F.explode(distinct_list_elements("artists")).alias("artist"),
        (F.size(distinct_list_elements("artists")) == 1).alias("solo"),
    )


def single_artist_track_counts(raw: DataFrame) -> DataFrame:
    """Distinct tracks per individual credited artist, and how many of them are solo credits."""
    per_track = credited_artists(raw).groupBy("artist", "id").agg(F.max("solo").alias("solo"))
    return per_track.groupBy("artist").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count(F.when(F.col("solo"), F.lit(1))).alias("solo"),
    )


def artist_count_check(artist_summary: DataFrame, raw: DataFrame) -> DataFrame:
    """Delivered track count of each summary artist beside the tracks the raw export credits."""
    credited = (
        credited_artists(raw).select("artist", "id").distinct()
        .groupBy("artist").agg(F.count(F.lit(1)).alias("tracks"))
        .withColumnRenamed("artist", "artists")
    )
    return artist_summary.select("artists", F.col("count").alias("given_count")).join(
        credited, "artists", "left"
    ).select("artists", "given_count", F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"))


def approx_distinct_artists(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct credited artists (1% standard error by default)."""
    return credited_artists(raw).agg(
        F.approx_count_distinct("artist", rsd).cast("bigint").alias("distinct_artists")
    )


def artist_track_counts(clean: DataFrame) -> DataFrame:
    """Distinct ids and rows per whole cleaned credit ('A; B')."""
    per_id = (
        clean.where(F.col("artists").isNotNull())
        .groupBy("artists", "id").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_id.groupBy("artists").agg(
        F.count(F.lit(1)).alias("tracks"), F.sum("n").cast("bigint").alias("rows")
    )


# ---------------------------------------------------------------- years and decades


def year_totals(clean: DataFrame) -> DataFrame:
    """Tracks per year, and for each measure the sum and number of its values there.

    One pass over the tracks and a few hundred rows, from which all reports on years and
    decades follow.  Tracks without a year form a row of their own.
    """
    measures = sorted({*FLOAT_FIELDS, *YEAR_MEASURES})
    values = [F.when(~F.isnan(F.col(m).cast("double")), F.col(m).cast("double")) for m in measures]
    return clean.groupBy("year").agg(
        F.count(F.lit(1)).alias("tracks"),
        *[F.sum(v).alias(f"sum_{m}") for m, v in zip(measures, values)],
        *[F.count(v).alias(f"n_{m}") for m, v in zip(measures, values)],
    )


def _means(totals: DataFrame, key: str, measures: list[str]) -> DataFrame:
    return totals.groupBy(key).agg(
        F.sum("tracks").alias("tracks"),
        *[F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(m) for m in measures],
    )


def _dated(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("year").isNotNull())


def _with_decade(totals: DataFrame) -> DataFrame:
    return _dated(totals).withColumn("decade", decade_label("year"))


def distinct_year_count(totals: DataFrame) -> DataFrame:
    """Number of distinct release years; tracks without one count as one more."""
    return totals.agg(F.count(F.lit(1)).alias("distinct_years"))


def tracks_per_year(totals: DataFrame) -> DataFrame:
    """Tracks per non-null year, in year order."""
    return _dated(totals).select("year", "tracks").orderBy("year")


def year_counts(totals: DataFrame) -> DataFrame:
    """Tracks per year ranked from the busiest year down (ties: earlier year first).

    The ranking window has one row per distinct year, a domain of a few hundred values.
    """
    w = Window.orderBy(F.desc("tracks"), F.asc("year"))
    return _dated(totals).select("year", "tracks", F.row_number().over(w).cast("int").alias("rank"))


def tracks_per_decade(totals: DataFrame) -> DataFrame:
    """Tracks per decade label, in label order."""
    return _with_decade(totals).groupBy("decade").agg(F.sum("tracks").alias("tracks")).orderBy("decade")


def decade_feature_means(totals: DataFrame) -> DataFrame:
    """Row count and mean audio features and popularity per decade."""
    return _means(_with_decade(totals), "decade", [*FLOAT_FIELDS, "popularity"])


def year_means_from_tracks(totals: DataFrame) -> DataFrame:
    """The yearly feature means recomputed from the track rows."""
    return _means(_dated(totals), "year", YEAR_MEASURES)


def duration_trend(year_summary: DataFrame) -> DataFrame:
    """Mean duration by year from the delivered yearly summary."""
    return year_summary.select("year", F.col("duration_ms").cast("double").alias("duration_ms"))


def feature_trends(year_summary: DataFrame) -> DataFrame:
    """The seven audio-feature series by year, in long form."""
    return year_summary.select(
        "year", *[F.col(c).cast("double").alias(c) for c in TREND_FEATURES]
    ).unpivot(["year"], TREND_FEATURES, "feature", "value")


def year_summary_diff(year_summary: DataFrame, totals: DataFrame) -> DataFrame:
    """Delivered yearly means against means recomputed from tracks, measure by measure."""
    given = year_summary.select(
        "year", *[F.col(c).cast("double").alias(c) for c in YEAR_MEASURES]
    ).unpivot(["year"], YEAR_MEASURES, "feature", "given")
    derived = year_means_from_tracks(totals).drop("tracks").unpivot(
        ["year"], YEAR_MEASURES, "feature", "derived"
    )
    return given.join(derived, ["year", "feature"], "full_outer").select(
        "year", "feature", "given", "derived",
        (F.col("derived") - F.col("given")).alias("diff"),
    )
