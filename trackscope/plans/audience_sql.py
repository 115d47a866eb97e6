"""Reference SQL (DuckDB dialect) for the jobs on users' libraries, requests and artists."""

from __future__ import annotations

from trackscope.plans.reference_sql import _CREDITS_CTE, _GENRE_PAIRS_CTE, _RESOLVED_CTES

_LIBRARY_CTE = "library AS (SELECT DISTINCT user_id, track_id FROM saved_tracks)"

ALSO_SAVED = f"""
WITH {_LIBRARY_CTE},
savers AS (SELECT track_id, count(*) AS n FROM library GROUP BY track_id),
pairs AS (SELECT a.track_id, b.track_id AS id, count(*) AS users FROM library a JOIN library b USING (user_id)
          WHERE a.track_id != b.track_id GROUP BY ALL HAVING count(*) >= 2),
shares AS (SELECT p.*, users / (s.n + t.n - users) AS share
           FROM pairs p JOIN savers s ON s.track_id = p.track_id JOIN savers t ON t.track_id = p.id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY track_id ORDER BY share DESC, id) AS INTEGER) AS rank FROM shares)
SELECT track_id, rank, id, users, share FROM ranked WHERE rank <= 10
"""

SAVING_SPREES = """
WITH library AS (SELECT DISTINCT user_id, track_id, added_at FROM saved_tracks),
starts AS (SELECT *, CASE WHEN added_at < lag(added_at) OVER w + INTERVAL 24 HOUR THEN 0 ELSE 1 END AS fresh
           FROM library WINDOW w AS (PARTITION BY user_id ORDER BY added_at)),
sprees AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY added_at) AS spree FROM starts)
SELECT user_id, min(added_at) AS started_at, max(added_at) AS ended_at, count(*) AS tracks, count(DISTINCT added_at) AS moments
FROM sprees GROUP BY user_id, spree
"""

TASTE_PROFILES = f"""
WITH {_LIBRARY_CTE}, {_CREDITS_CTE}, {_GENRE_PAIRS_CTE},
genres AS (SELECT DISTINCT c.id AS track_id, p.genre FROM credits c JOIN pairs p ON p.artists = c.artist),
liked AS (SELECT l.user_id, l.track_id, g.genre FROM library l JOIN genres g USING (track_id)),
sizes AS (SELECT user_id, count(DISTINCT track_id) AS size FROM liked GROUP BY user_id)
SELECT user_id, genre, count(*) AS tracks, count(*) / any_value(size) AS share
FROM liked JOIN sizes USING (user_id) GROUP BY user_id, genre
"""

_PLAIN_NAME = r"trim(regexp_replace(lower(nfc_normalize(artist)), '\s+', ' ', 'g'))"

ARTIST_SPELLINGS = f"""
WITH {_CREDITS_CTE},
named AS (SELECT DISTINCT artist, 1 AS source FROM credits UNION ALL SELECT DISTINCT artists, 2 FROM artist_summary
          UNION ALL SELECT DISTINCT artists, 3 FROM artist_genres),
spelt AS (SELECT artist, {_PLAIN_NAME} AS plain, bool_or(source = 1) AS in_tracks, bool_or(source = 2) AS in_summary,
                 bool_or(source = 3) AS in_genres FROM named WHERE artist IS NOT NULL GROUP BY artist)
SELECT * FROM spelt WHERE plain IN (SELECT plain FROM spelt GROUP BY plain HAVING count(*) > 1)
"""

_PLAIN_TEXT = r"trim(regexp_replace(replace(regexp_replace(lower({}), '[\[\]'']', '', 'g'), ',', ';'), '\s+', ' ', 'g'))"

SUGGEST_SEEDS = f"""
WITH {_RESOLVED_CTES},
failed AS (SELECT r.request_id, r.seed_text, {_PLAIN_TEXT.format("r.seed_text")} AS wanted
           FROM s JOIN reqs r USING (request_id) WHERE s.seed_id IS NULL AND NOT regexp_full_match(r.seed_text, '\\s*')),
labels AS (SELECT DISTINCT id, label, {_PLAIN_TEXT.format("label")} AS plain FROM complete),
close AS (SELECT f.wanted, CAST(levenshtein(f.wanted, l.plain) AS INTEGER) AS edits, l.label, l.id
          FROM (SELECT DISTINCT wanted FROM failed) f JOIN labels l ON abs(length(f.wanted) - length(l.plain)) <= 2),
best AS (SELECT DISTINCT ON (wanted) * FROM close WHERE edits <= 2 ORDER BY wanted, edits, label, id)
SELECT f.request_id, f.seed_text, b.edits, b.label, b.id FROM failed f JOIN best b USING (wanted)
"""

CARDS_AT_REQUEST_TIME = f"""
WITH {_RESOLVED_CTES},
good AS (SELECT DISTINCT track_id, fetched_at, payload FROM track_docs
         WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
asked AS (SELECT r.request_id, r.requested_at, s.seed_id FROM s JOIN reqs r USING (request_id) WHERE s.seed_id IS NOT NULL),
shown AS (SELECT a.*, g.fetched_at, g.payload FROM asked a ASOF LEFT JOIN good g
          ON g.track_id = a.seed_id AND a.requested_at >= g.fetched_at)
SELECT request_id, requested_at, seed_id, fetched_at,
  CASE WHEN json_type(payload, '$.name') = 'VARCHAR' THEN json_extract_string(payload, '$.name') END AS title,
  CASE WHEN json_type(payload, '$.album.images[1].url') = 'VARCHAR'
       THEN json_extract_string(payload, '$.album.images[1].url') END AS cover_url
FROM shown
"""

TRENDING_SEEDS = f"""
WITH {_RESOLVED_CTES},
daily AS (SELECT s.seed_id, CAST(r.requested_at AS DATE) AS day, count(*) AS n
          FROM s JOIN reqs r USING (request_id) WHERE s.seed_id IS NOT NULL GROUP BY ALL),
moved AS (SELECT seed_id, n, shift, CAST(day + CAST(shift AS INTEGER) AS DATE) AS first FROM daily, range(-6, 8) t(shift)),
counts AS (SELECT first, seed_id, CAST(coalesce(sum(n) FILTER (WHERE shift <= 0), 0) AS BIGINT) AS requests,
                  CAST(coalesce(sum(n) FILTER (WHERE shift > 0), 0) AS BIGINT) AS previous FROM moved GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY first ORDER BY requests - previous DESC, requests DESC, seed_id) AS INTEGER) AS rank
           FROM counts WHERE requests > previous)
SELECT CAST(first AS TIMESTAMP) AS window_start, rank, seed_id, requests, previous FROM ranked WHERE rank <= 10
"""

REFERENCE_SQL = {
    "trending_seeds_stream": TRENDING_SEEDS,
}
