"""Catalogue report jobs over the cleaned tracks and the delivered summary files.

Each function takes the Spark session and the folder holding the tables and returns the
report as a DataFrame; ``catalog_report_job`` stores them all.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from trackscope.operators import catalog as cat
from trackscope.plans.common import cleaned, output_path, raw_tracks, table
from trackscope.session import cut_lineage


# Report jobs submitted to Spark at the same time by the catalogue report job.
REPORT_JOBS_AT_ONCE = 4


def year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks and sums of their measures per year, the base of all year and decade reports."""
    return cat.year_totals(cleaned(spark, tables_dir))


def top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten artists with the most tracks in the artist summary."""
    return cat.top_artists(table(spark, tables_dir, "artist_summary"))


def top_artist_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre lists of the ten top artists, as delivered."""
    return cat.top_artist_genres(table(spark, tables_dir, "artist_summary"), table(spark, tables_dir, "artist_genres"))


def top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent genre lists among artists, ranks one to eleven."""
    return cat.top_genres(table(spark, tables_dir, "artist_genres"), 1, 11)


def top_genres_after_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genre-list ranking without its leader: ranks two to twelve."""
    return cat.top_genres(table(spark, tables_dir, "artist_genres"), 2, 12)


def single_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist rows per single genre, each genre of a list counted separately."""
    return cat.single_genre_counts(table(spark, tables_dir, "artist_genres"))


def top_artists_dominant_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single genres ranked by how many of the ten top artists carry them."""
    return cat.top_artists_dominant_genre(
        table(spark, tables_dir, "artist_summary"), table(spark, tables_dir, "artist_genres")
    )


def top_genres_leading_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the ten most common single genres, the three artists with the most tracks."""
    return cat.top_genres_leading_artists(
        table(spark, tables_dir, "artist_genres"), table(spark, tables_dir, "artist_summary")
    )


def genre_set_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist rows per set of genres, whatever their order in the list."""
    return cat.genre_set_counts(table(spark, tables_dir, "artist_genres"))


def top_genres_by_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten genres with the highest mean popularity in the genre summary."""
    return cat.top_genres_by_popularity(table(spark, tables_dir, "genre_summary"))


def top_artists_by_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten artists with the highest mean popularity in the artist summary."""
    return cat.top_artists_by_popularity(table(spark, tables_dir, "artist_summary"))


def artist_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each summary artist's delivered count beside the tracks the raw export credits to it."""
    return cat.artist_count_check(table(spark, tables_dir, "artist_summary"), raw_tracks(spark, tables_dir))


def artist_track_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tracks and rows per whole cleaned artist credit."""
    return cat.artist_track_counts(cleaned(spark, tables_dir))


def single_artist_track_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tracks per individual credited artist, guests included, and solo credits."""
    return cat.single_artist_track_counts(raw_tracks(spark, tables_dir))


def approx_distinct_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct individual artists the raw export credits."""
    return cat.approx_distinct_artists(raw_tracks(spark, tables_dir))


def artists_missing_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary artists with no row in the artist-genre file."""
    return cat.artists_missing_genres(table(spark, tables_dir, "artist_summary"), table(spark, tables_dir, "artist_genres"))


def decade_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track count, mean audio features and popularity per decade."""
    return cat.decade_feature_means(year_totals(spark, tables_dir))


def distinct_year_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct release years (a null year counts as one)."""
    return cat.distinct_year_count(year_totals(spark, tables_dir))


def year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks per release year, ranked from the busiest year down."""
    return cat.year_counts(year_totals(spark, tables_dir))


def tracks_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks per release year, in year order."""
    return cat.tracks_per_year(year_totals(spark, tables_dir))


def tracks_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks per decade, labelled like 1980s."""
    return cat.tracks_per_decade(year_totals(spark, tables_dir))


def duration_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean track duration by year from the yearly summary."""
    return cat.duration_trend(table(spark, tables_dir, "year_summary"))


def feature_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven audio-feature series by year, in long form."""
    return cat.feature_trends(table(spark, tables_dir, "year_summary"))


def year_means_from_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly feature means recomputed from the track rows."""
    return cat.year_means_from_tracks(year_totals(spark, tables_dir))


def year_summary_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered yearly means against means recomputed from tracks."""
    return cat.year_summary_diff(table(spark, tables_dir, "year_summary"), year_totals(spark, tables_dir))


def catalog_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole reporting job: read the cleaned table and the four summary files, then
    compute and store every catalogue report.  Returns (report, rows, path) per stored table.

    The cleaned table is read from where the cleaning job stored it (cleaning first if it
    is missing), so the reports and the recommender see the same rows.
    """
    tracks = cleaned(spark, tables_dir)
    totals = cut_lineage(cat.year_totals(tracks))
    raw = raw_tracks(spark, tables_dir)
    years = table(spark, tables_dir, "year_summary")
    genres = table(spark, tables_dir, "genre_summary")
    artists = table(spark, tables_dir, "artist_summary")
    artist_genres = table(spark, tables_dir, "artist_genres")
    reports = {
        "distinct_year_count": cat.distinct_year_count(totals),
        "year_counts": cat.year_counts(totals),
        "tracks_per_year": cat.tracks_per_year(totals),
        "tracks_per_decade": cat.tracks_per_decade(totals),
        "decade_feature_means": cat.decade_feature_means(totals),
        "year_means_from_tracks": cat.year_means_from_tracks(totals),
        "year_summary_diff": cat.year_summary_diff(years, totals),
        "duration_trend": cat.duration_trend(years),
        "feature_trends": cat.feature_trends(years),
        "artist_track_counts": cat.artist_track_counts(tracks),
        "single_artist_track_counts": cat.single_artist_track_counts(raw),
        "artist_count_check": cat.artist_count_check(artists, raw),
        "approx_distinct_artists": cat.approx_distinct_artists(raw),
        "top_artists": cat.top_artists(artists),
        "top_artists_by_popularity": cat.top_artists_by_popularity(artists),
        "top_artist_genres": cat.top_artist_genres(artists, artist_genres),
        "top_artists_dominant_genre": cat.top_artists_dominant_genre(artists, artist_genres),
        "artists_missing_genres": cat.artists_missing_genres(artists, artist_genres),
        "top_genres": cat.top_genres(artist_genres, 1, 11),
        "top_genres_after_first": cat.top_genres(artist_genres, 2, 12),
        "single_genre_counts": cat.single_genre_counts(artist_genres),
        "genre_set_counts": cat.genre_set_counts(artist_genres),
        "top_genres_leading_artists": cat.top_genres_leading_artists(artist_genres, artists),
        "top_genres_by_popularity": cat.top_genres_by_popularity(genres),
    }

    def store(item):
        name, report = item
        out = output_path(spark, tables_dir, "reports", name)
        report.write.mode("overwrite").parquet(out)
        return name, spark.read.parquet(out).count(), out

    # The reports are independent small jobs: submitting a few at a time lets Spark's
    # scheduler run them side by side instead of leaving executors idle between them.
    with ThreadPoolExecutor(max_workers=REPORT_JOBS_AT_ONCE) as pool:
        written = list(pool.map(store, reports.items()))
    return spark.createDataFrame(written, "report string, rows bigint, path string")
