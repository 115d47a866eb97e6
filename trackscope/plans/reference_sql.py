"""Reference SQL (DuckDB dialect) stating what each exactly-defined report returns.

Tests run these over the same input tables, registered as views named like the tables,
and compare the results with the Spark jobs.  They are written for clarity, not speed.
Jobs whose output is open by design (fitted axes and clusters, approximate statistics,
samples) have no entry.
"""

from __future__ import annotations

FLOATS = ["valence", "acousticness", "danceability", "energy", "instrumentalness",
          "liveness", "loudness", "speechiness", "tempo"]
INTEGERS = ["duration_ms", "popularity", "key", "mode", "explicit"]
NUMERIC = ["year", *FLOATS, *INTEGERS]
CLEAN_ORDER = ["id", "name", "artists", "release_date", *NUMERIC]
YEAR_MEASURES = ["acousticness", "danceability", "duration_ms", "energy", "instrumentalness",
                 "liveness", "loudness", "speechiness", "tempo", "valence", "popularity"]
TREND_FEATURES = ["acousticness", "danceability", "energy", "instrumentalness", "liveness",
                  "speechiness", "valence"]


def _trim(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _int(c: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({_trim(c)}, '[+-]?[0-9]+') THEN TRY_CAST({_trim(c)} AS {t}) END"


def _dbl(c: str) -> str:
    return (
        f"CASE WHEN lower({_trim(c)}) = 'nan' THEN CAST('NaN' AS DOUBLE) "
        rf"WHEN regexp_full_match({_trim(c)}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({_trim(c)} AS DOUBLE) END"
    )


def _cleaned(c: str) -> str:
    if c == "artists":
        return r"replace(regexp_replace(artists, '[\[\]'']', '', 'g'), ',', ';')"
    if c == "year":
        return _int(c, "INTEGER")
    if c in FLOATS:
        return _dbl(c)
    if c in INTEGERS:
        return _int(c, "BIGINT")
    return c


def _elements(c: str) -> str:
    """DuckDB expression: the quoted elements of a list text, without quotes."""
    return (
        f"list_transform(regexp_extract_all({c}, '''[^'']*''|\"[^\"]*\"'), "
        "lambda x: substr(x, 2, length(x) - 2))"
    )


def _nan_free(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


CLEAN_CTE = "clean AS (SELECT " + ", ".join(f"{_cleaned(c)} AS {c}" for c in CLEAN_ORDER) + " FROM raw_tracks)"

_COMPLETE_COND = " AND ".join(
    [f"{c} IS NOT NULL" for c in CLEAN_ORDER] + [f"NOT isnan({c})" for c in FLOATS]
)
COMPLETE_CTE = (
    f"complete AS (SELECT id, artists || ' - ' || name AS label, {', '.join(NUMERIC)} "
    f"FROM clean WHERE {_COMPLETE_COND})"
)

TOP10_ARTISTS_CTE = "top10 AS (SELECT artists, count FROM artist_summary ORDER BY count DESC, artists LIMIT 10)"

# ---------------------------------------------------------------- artists and genres

TOP_ARTISTS = f"""
WITH {TOP10_ARTISTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count DESC, artists) AS INTEGER) AS rank, artists, count FROM top10
"""

TOP_ARTIST_GENRES = f"""
WITH {TOP10_ARTISTS_CTE}
SELECT genres, artists FROM artist_genres WHERE artists IN (SELECT artists FROM top10)
"""

_GENRE_RANKING = """
WITH g AS (SELECT genres, count(*) AS artist_rows FROM artist_genres WHERE genres IS NOT NULL GROUP BY genres),
r AS (SELECT CAST(row_number() OVER (ORDER BY artist_rows DESC, genres) AS INTEGER) AS rank, genres, artist_rows FROM g)
"""

TOP_GENRES = _GENRE_RANKING + "SELECT rank, genres, artist_rows FROM r WHERE rank BETWEEN 1 AND 11"

TOP_GENRES_AFTER_FIRST = _GENRE_RANKING + "SELECT rank, genres, artist_rows FROM r WHERE rank BETWEEN 2 AND 12"

_GENRE_PAIRS_CTE = f"pairs AS (SELECT artists, unnest(list_distinct({_elements('genres')})) AS genre FROM artist_genres)"

SINGLE_GENRE_COUNTS = f"""
WITH {_GENRE_PAIRS_CTE}
SELECT genre, count(*) AS artist_rows FROM pairs GROUP BY genre
"""

TOP_ARTISTS_DOMINANT_GENRE = f"""
WITH {TOP10_ARTISTS_CTE}, {_GENRE_PAIRS_CTE},
per AS (SELECT genre, count(DISTINCT artists) AS artists FROM pairs
        WHERE artists IN (SELECT artists FROM top10) GROUP BY genre)
SELECT CAST(row_number() OVER (ORDER BY artists DESC, genre) AS INTEGER) AS rank, genre, artists FROM per
"""

TOP_GENRES_LEADING_ARTISTS = f"""
WITH {_GENRE_PAIRS_CTE},
counts AS (SELECT genre, count(*) AS artist_rows FROM pairs GROUP BY genre),
top AS (SELECT genre, CAST(row_number() OVER (ORDER BY artist_rows DESC, genre) AS INTEGER) AS genre_rank FROM counts),
cands AS (SELECT DISTINCT t.genre_rank, t.genre, p.artists FROM pairs p JOIN top t ON p.genre = t.genre WHERE t.genre_rank <= 10),
ranked AS (SELECT c.genre_rank, c.genre, c.artists, s.count,
           CAST(row_number() OVER (PARTITION BY c.genre ORDER BY s.count DESC NULLS LAST, c.artists) AS INTEGER) AS rank
           FROM cands c LEFT JOIN artist_summary s ON s.artists = c.artists)
SELECT genre_rank, genre, rank, artists, count FROM ranked WHERE rank <= 3
"""

GENRE_SET_COUNTS = f"""
SELECT array_to_string(list_sort(list_distinct({_elements('genres')})), '|') AS genre_set, count(*) AS artist_rows
FROM artist_genres WHERE genres IS NOT NULL GROUP BY 1
"""

TOP_GENRES_BY_POPULARITY = """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, genres) AS INTEGER) AS rank, genres, popularity
FROM genre_summary WHERE popularity IS NOT NULL AND NOT isnan(popularity)
ORDER BY popularity DESC, genres LIMIT 10
"""

TOP_ARTISTS_BY_POPULARITY = """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, count DESC, artists) AS INTEGER) AS rank,
       artists, popularity, count
FROM artist_summary WHERE popularity IS NOT NULL AND NOT isnan(popularity)
ORDER BY popularity DESC, count DESC, artists LIMIT 10
"""

_CREDITS_CTE = f"""credits AS (
  SELECT id, unnest(list_distinct({_elements('artists')})) AS artist,
         len(list_distinct({_elements('artists')})) = 1 AS solo
  FROM raw_tracks)"""

ARTIST_COUNT_CHECK = f"""
WITH {_CREDITS_CTE},
per AS (SELECT artist, count(DISTINCT id) AS tracks FROM credits GROUP BY artist)
SELECT s.artists, s.count AS given_count, CAST(coalesce(p.tracks, 0) AS BIGINT) AS tracks
FROM artist_summary s LEFT JOIN per p ON p.artist = s.artists
"""

SINGLE_ARTIST_TRACK_COUNTS = f"""
WITH {_CREDITS_CTE}
SELECT artist, count(DISTINCT id) AS tracks, count(DISTINCT id) FILTER (WHERE solo) AS solo
FROM credits GROUP BY artist
"""

ARTIST_TRACK_COUNTS = f"""
WITH {CLEAN_CTE}
SELECT artists, count(DISTINCT id) AS tracks, count(*) AS rows FROM clean
WHERE artists IS NOT NULL GROUP BY artists
"""

ARTISTS_MISSING_GENRES = """
SELECT s.artists, s.count FROM artist_summary s
WHERE NOT EXISTS (SELECT 1 FROM artist_genres g WHERE g.artists = s.artists)
"""

# ---------------------------------------------------------------- years and decades

_DECADE = "CAST(CAST(floor(year / 10) * 10 AS BIGINT) AS VARCHAR) || 's'"

DECADE_FEATURE_MEANS = f"""
WITH {CLEAN_CTE}
SELECT {_DECADE} AS decade, count(*) AS tracks,
       {', '.join(f'avg({_nan_free(c)}) AS {c}' for c in FLOATS)},
       avg(CAST(popularity AS DOUBLE)) AS popularity
FROM clean WHERE year IS NOT NULL GROUP BY 1
"""

DISTINCT_YEAR_COUNT = f"""
WITH {CLEAN_CTE}
SELECT count(*) AS distinct_years FROM (SELECT DISTINCT year FROM clean)
"""

YEAR_COUNTS = f"""
WITH {CLEAN_CTE}, c AS (SELECT year, count(*) AS tracks FROM clean WHERE year IS NOT NULL GROUP BY year)
SELECT year, tracks, CAST(row_number() OVER (ORDER BY tracks DESC, year) AS INTEGER) AS rank FROM c
"""

TRACKS_PER_YEAR = f"""
WITH {CLEAN_CTE}
SELECT year, count(*) AS tracks FROM clean WHERE year IS NOT NULL GROUP BY year
"""

TRACKS_PER_DECADE = f"""
WITH {CLEAN_CTE}
SELECT {_DECADE} AS decade, count(*) AS tracks FROM clean WHERE year IS NOT NULL GROUP BY 1
"""

DURATION_TREND = "SELECT year, CAST(duration_ms AS DOUBLE) AS duration_ms FROM year_summary"

FEATURE_TRENDS = " UNION ALL ".join(
    f"SELECT year, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM year_summary" for c in TREND_FEATURES
)

_YEAR_MEANS_SELECT = (
    "SELECT year, count(*) AS tracks, "
    + ", ".join(
        f"avg({_nan_free(c)}) AS {c}" if c in FLOATS else f"avg(CAST({c} AS DOUBLE)) AS {c}"
        for c in YEAR_MEASURES
    )
    + " FROM clean WHERE year IS NOT NULL GROUP BY year"
)

YEAR_MEANS_FROM_TRACKS = f"WITH {CLEAN_CTE} {_YEAR_MEANS_SELECT}"

YEAR_SUMMARY_DIFF = f"""
WITH {CLEAN_CTE}, derived AS ({_YEAR_MEANS_SELECT}),
years AS (SELECT year FROM year_summary UNION SELECT year FROM derived),
given_long AS ({' UNION ALL '.join(f"SELECT year, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM year_summary" for c in YEAR_MEASURES)}),
derived_long AS ({' UNION ALL '.join(f"SELECT year, '{c}' AS feature, {c} AS v FROM derived" for c in YEAR_MEASURES)}),
grid AS (SELECT y.year, f.feature FROM years y, (VALUES {', '.join(f"('{c}')" for c in YEAR_MEASURES)}) f(feature))
SELECT g.year, g.feature, gl.v AS given, dl.v AS derived, dl.v - gl.v AS diff
FROM grid g
LEFT JOIN given_long gl ON gl.year = g.year AND gl.feature = g.feature
LEFT JOIN derived_long dl ON dl.year = g.year AND dl.feature = g.feature
"""

# ---------------------------------------------------------------- cleaning and quality

CLEAN_TRACKS = f"WITH {CLEAN_CTE} SELECT * FROM clean"

INVALID_TRACK_VALUES = " UNION ALL ".join(
    f"SELECT id, '{c}' AS field, {c} AS raw_value FROM raw_tracks "
    f"WHERE {c} IS NOT NULL AND ({_cleaned(c)}) IS NULL"
    for c in NUMERIC
)

TRACK_ID_CONFLICTS = f"""
WITH v AS (SELECT {', '.join(CLEAN_ORDER)}, count(*) AS copies FROM raw_tracks GROUP BY ALL)
SELECT id, sum(copies)::BIGINT AS rows, count(*) AS versions FROM v GROUP BY id HAVING count(*) >= 2
"""

DISTINCT_TRACKS = f"WITH {CLEAN_CTE} SELECT DISTINCT * FROM clean"

LABEL_COLLISIONS = f"""
WITH {CLEAN_CTE}, l AS (SELECT id, artists || ' - ' || name AS label FROM clean)
SELECT label, count(DISTINCT id) AS ids, count(*) AS rows FROM l WHERE label IS NOT NULL
GROUP BY label HAVING count(DISTINCT id) >= 2
"""

RELEASE_YEAR_MISMATCH = f"""
WITH {CLEAN_CTE}
SELECT id, year, release_date FROM clean
WHERE year IS NOT NULL AND regexp_matches(release_date, '^[0-9]{{4}}')
  AND CAST(substr(release_date, 1, 4) AS INTEGER) <> year
"""

COMPLETE_TRACKS = f"WITH {CLEAN_CTE}, {COMPLETE_CTE} SELECT * FROM complete"

_TYPES = {"year": "int", **{c: "double" for c in FLOATS}, **{c: "bigint" for c in INTEGERS}}
COLUMN_PROFILE = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column, '{_TYPES.get(c, 'string')}' AS type, "
    f"count({c}) AS non_null FROM clean"
    for i, c in enumerate(CLEAN_ORDER)
)

DESCRIBE_TRACKS_EXACT = f"""
WITH {CLEAN_CTE},
long AS ({' UNION ALL '.join(f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS v FROM clean" for c in NUMERIC)}),
vals AS (SELECT col, v FROM long WHERE v IS NOT NULL AND NOT isnan(v)),
ranked AS (SELECT col, v, row_number() OVER (PARTITION BY col ORDER BY v) AS rn, count(*) OVER (PARTITION BY col) AS n FROM vals),
stats AS (SELECT col, count(*) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max,
          min(v) FILTER (WHERE rn >= ceil(0.25 * n)) AS p25,
          min(v) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
          min(v) FILTER (WHERE rn >= ceil(0.75 * n)) AS p75
          FROM ranked GROUP BY col),
cols AS (SELECT * FROM (VALUES {', '.join(f"('{c}')" for c in NUMERIC)}) t(col))
SELECT c.col AS column, coalesce(s.count, 0) AS count, s.mean, s.stddev, s.min, s.p25, s.p50, s.p75, s.max
FROM cols c LEFT JOIN stats s ON s.col = c.col
"""

# ---------------------------------------------------------------- features

FEATURE_VECTORS = f"""
WITH {CLEAN_CTE}, {COMPLETE_CTE}
SELECT id, [{', '.join(f'CAST({c} AS DOUBLE)' for c in NUMERIC)}] AS features FROM complete
"""

STANDARDIZED_FEATURES = f"""
WITH {CLEAN_CTE}, {COMPLETE_CTE},
sd AS (SELECT {', '.join(f'stddev_samp(CAST({c} AS DOUBLE)) AS s_{c}' for c in NUMERIC)} FROM complete)
SELECT id, [{', '.join(f'CASE WHEN s_{c} > 0 THEN CAST({c} AS DOUBLE) / s_{c} ELSE 0.0 END' for c in NUMERIC)}] AS scaled
FROM complete, sd
"""

FEATURE_CORRELATIONS = f"""
WITH {CLEAN_CTE}, {COMPLETE_CTE},
names AS (SELECT * FROM (VALUES {', '.join(f"('{c}')" for c in NUMERIC)}) t(f)),
pairs AS (SELECT a.f AS feature_a, b.f AS feature_b FROM names a, names b),
long AS (SELECT p.feature_a, p.feature_b,
  CASE p.feature_a {' '.join(f"WHEN '{c}' THEN CAST(x.{c} AS DOUBLE)" for c in NUMERIC)} END AS va,
  CASE p.feature_b {' '.join(f"WHEN '{c}' THEN CAST(x.{c} AS DOUBLE)" for c in NUMERIC)} END AS vb
  FROM pairs p, complete x),
r AS (SELECT feature_a, feature_b, corr(va, vb) AS c, var_samp(va) AS sa, var_samp(vb) AS sb FROM long GROUP BY 1, 2)
SELECT feature_a, feature_b, CASE WHEN sa > 0 AND sb > 0 AND NOT isnan(c) THEN c END AS correlation FROM r
"""

# ---------------------------------------------------------------- requests and documents

_REQUESTS_CTE = "reqs AS (SELECT DISTINCT ON (request_id) request_id, requested_at, seed_text FROM seed_requests)"

_RESOLVED_CTES = f"""{CLEAN_CTE}, {COMPLETE_CTE}, {_REQUESTS_CTE},
by_label AS (SELECT label, min(id) AS label_id FROM complete WHERE label IS NOT NULL GROUP BY label),
by_id AS (SELECT DISTINCT id FROM complete),
m AS (SELECT r.request_id, r.seed_text, bl.label_id, bi.id AS id_match
      FROM reqs r LEFT JOIN by_label bl ON bl.label = r.seed_text LEFT JOIN by_id bi ON bi.id = r.seed_text
      WHERE r.seed_text IS NOT NULL AND r.seed_text <> ''),
s AS (SELECT *, CASE WHEN label_id IS NULL THEN id_match WHEN id_match IS NULL THEN label_id
                     ELSE least(label_id, id_match) END AS seed_id FROM m)"""

RESOLVE_SEEDS = f"""
WITH {_RESOLVED_CTES}
SELECT request_id, seed_text, seed_id, CASE WHEN seed_id = label_id THEN 'label' ELSE 'id' END AS matched_by
FROM s WHERE seed_id IS NOT NULL
"""

REQUEST_DEMAND = f"""
WITH {_RESOLVED_CTES},
clients AS (SELECT DISTINCT ON (request_id) request_id, client FROM seed_requests),
per AS (SELECT s.seed_id, count(*) AS requests, count(DISTINCT c.client) AS clients
        FROM s JOIN clients c ON c.request_id = s.request_id WHERE s.seed_id IS NOT NULL GROUP BY s.seed_id)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, seed_id) AS INTEGER) AS rank, seed_id, requests, clients FROM per
"""

SEED_REQUEST_OUTCOMES = f"""
WITH {CLEAN_CTE}, {COMPLETE_CTE}, {_REQUESTS_CTE}
SELECT request_id, requested_at,
  CASE WHEN seed_text IS NULL OR regexp_full_match(seed_text, '\\s*') THEN 'empty'
       WHEN EXISTS (SELECT 1 FROM complete c WHERE c.label = r.seed_text) THEN 'label'
       WHEN EXISTS (SELECT 1 FROM complete c WHERE c.id = r.seed_text) THEN 'id'
       ELSE 'unknown' END AS outcome
FROM reqs r
"""

_CURRENT_CTE = """current AS (
  SELECT track_id, max(fetched_at) AS fetched_at, arg_max(payload, fetched_at) AS payload
  FROM track_docs WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  GROUP BY track_id)"""

CURRENT_TRACK_DOCS = f"WITH {_CURRENT_CTE} SELECT track_id, fetched_at, payload FROM current"

_FIELDS_SELECT = """SELECT track_id,
  CASE WHEN json_type(payload, '$.name') = 'VARCHAR' THEN json_extract_string(payload, '$.name') END AS title,
  CASE WHEN json_type(payload, '$.album.images[1].url') = 'VARCHAR'
       THEN json_extract_string(payload, '$.album.images[1].url') END AS cover_url,
  CASE WHEN json_type(payload, '$.album.images') = 'ARRAY'
       THEN CAST(json_array_length(payload, '$.album.images') AS INTEGER) END AS images
FROM current"""

DOC_FIELDS = f"WITH {_CURRENT_CTE} {_FIELDS_SELECT}"

TRACKS_WITHOUT_COVER = f"""
WITH {_CURRENT_CTE}, fields AS ({_FIELDS_SELECT}),
ids AS (SELECT DISTINCT id FROM raw_tracks)
SELECT i.id, CASE WHEN f.track_id IS NULL THEN 'no_document' ELSE 'no_cover' END AS reason
FROM ids i LEFT JOIN fields f ON f.track_id = i.id
WHERE f.cover_url IS NULL
"""

DOC_FETCH_FAILURES = """
WITH f AS (SELECT DISTINCT ON (track_id, fetched_at) track_id, fetched_at, status, payload FROM track_docs),
g AS (SELECT *, NOT (status = 200 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) AS failed FROM f)
SELECT track_id, count(*) AS fetches, count(*) FILTER (WHERE failed) AS failures,
       max(fetched_at) AS last_fetched_at, CAST(arg_max(status, fetched_at) AS INTEGER) AS last_status
FROM g GROUP BY track_id HAVING count(*) FILTER (WHERE failed) > 0
"""

SAME_RECORDINGS = f"""
WITH RECURSIVE {_CREDITS_CTE.replace("SELECT id,", "SELECT id, name, duration_ms,", 1)},
named AS (SELECT DISTINCT id, artist, trim(regexp_replace(lower(name), '\\s+', ' ', 'g')) AS plain, {_int("duration_ms", "BIGINT")} AS duration FROM credits),
pairs AS (SELECT DISTINCT a.id, b.id AS other FROM named a JOIN named b USING (artist, plain)
          WHERE plain != '' AND a.id != b.id AND abs(a.duration - b.duration) <= 2000),
reached AS (SELECT id, id AS other FROM pairs UNION SELECT r.id, p.other FROM reached r JOIN pairs p ON p.id = r.other)
SELECT id, min(other) AS recording, count(*) AS ids FROM reached GROUP BY id
"""

REFERENCE_SQL = {
    "same_recordings": SAME_RECORDINGS,
    "top_artists": TOP_ARTISTS,
    "top_artist_genres": TOP_ARTIST_GENRES,
    "top_genres": TOP_GENRES,
    "top_genres_after_first": TOP_GENRES_AFTER_FIRST,
    "single_genre_counts": SINGLE_GENRE_COUNTS,
    "top_artists_dominant_genre": TOP_ARTISTS_DOMINANT_GENRE,
    "top_genres_leading_artists": TOP_GENRES_LEADING_ARTISTS,
    "genre_set_counts": GENRE_SET_COUNTS,
    "top_genres_by_popularity": TOP_GENRES_BY_POPULARITY,
    "top_artists_by_popularity": TOP_ARTISTS_BY_POPULARITY,
    "artist_count_check": ARTIST_COUNT_CHECK,
    "single_artist_track_counts": SINGLE_ARTIST_TRACK_COUNTS,
    "artist_track_counts": ARTIST_TRACK_COUNTS,
    "artists_missing_genres": ARTISTS_MISSING_GENRES,
    "decade_feature_means": DECADE_FEATURE_MEANS,
    "distinct_year_count": DISTINCT_YEAR_COUNT,
    "year_counts": YEAR_COUNTS,
    "tracks_per_year": TRACKS_PER_YEAR,
    "tracks_per_decade": TRACKS_PER_DECADE,
    "duration_trend": DURATION_TREND,
    "feature_trends": FEATURE_TRENDS,
    "year_means_from_tracks": YEAR_MEANS_FROM_TRACKS,
    "year_summary_diff": YEAR_SUMMARY_DIFF,
    "clean_tracks": CLEAN_TRACKS,
    "ingest_tracks_stream": CLEAN_TRACKS,
    "invalid_track_values": INVALID_TRACK_VALUES,
    "track_id_conflicts": TRACK_ID_CONFLICTS,
    "distinct_tracks": DISTINCT_TRACKS,
    "label_collisions": LABEL_COLLISIONS,
    "release_year_mismatch": RELEASE_YEAR_MISMATCH,
    "complete_tracks": COMPLETE_TRACKS,
    "column_profile": COLUMN_PROFILE,
    "describe_tracks_exact": DESCRIBE_TRACKS_EXACT,
    "feature_vectors": FEATURE_VECTORS,
    "standardized_features": STANDARDIZED_FEATURES,
    "feature_correlations": FEATURE_CORRELATIONS,
    "resolve_seeds": RESOLVE_SEEDS,
    "seed_request_outcomes": SEED_REQUEST_OUTCOMES,
    "request_demand": REQUEST_DEMAND,
    "track_docs_upsert_stream": CURRENT_TRACK_DOCS,
}
