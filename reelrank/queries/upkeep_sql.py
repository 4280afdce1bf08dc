"""DuckDB reference queries for `reelrank.queries.upkeep`."""

from reelrank.queries.shared_sql import (
    FINITE_RATINGS,
    FINITE_SUM,
    GENRE_TEXT,
    to_utc_sql,
    build_valid_lines_sql,
)

_ALREADY_COUNTED = f"{to_utc_sql('loaded_at')} < TIMESTAMP '2024-01-01'"

LISTED_GENRES = """
SELECT * FROM (SELECT movieid, unnest(genres) AS genre FROM movies) WHERE genre IS NOT NULL
"""
GENRE_COUNTS = (
    f"SELECT genre AS name, count(*) AS count FROM ({LISTED_GENRES}) GROUP BY genre"
)
NUMBERED_GENRES = f"""
SELECT (row_number() OVER (ORDER BY name) - 1)::INTEGER AS _id, * FROM ({GENRE_COUNTS})
"""

USER_COUNTS = "SELECT userid, count(*) AS ratings FROM ratings GROUP BY userid"
MOVIE_TOTALS = f"""
SELECT movieid, count(*) AS ratings, {FINITE_SUM} AS total_rating FROM ratings GROUP BY movieid
"""

UPSERTED_USER_COUNTS = f"""
SELECT userid, nullif(earlier, 0) AS ratings_before, n - earlier AS added, n AS ratings,
       CASE earlier WHEN 0 THEN 'inserted' WHEN n THEN 'kept' ELSE 'updated' END AS action
FROM (SELECT userid, count(*) AS n, count(*) FILTER (WHERE {_ALREADY_COUNTED}) AS earlier
      FROM ratings GROUP BY userid)
"""

MERGED_MOVIE_TOTALS = f"""
SELECT movieid, title, ratings_before, total_before, ratings, total_rating
FROM movies
LEFT JOIN (SELECT movieid, count(*) AS ratings_before, {FINITE_SUM} AS total_before
           FROM ratings WHERE {_ALREADY_COUNTED} GROUP BY movieid) USING (movieid)
LEFT JOIN ({MOVIE_TOTALS}) USING (movieid)
"""

MERGED_CATALOG = f"""
WITH sent AS (
    SELECT movieid, title, genres FROM {build_valid_lines_sql("movie_csv_lines")}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movieid)),
compared AS (
    SELECT movieid, bool_and(sent.title IS NOT DISTINCT FROM movies.title
                             AND sent.genres IS NOT DISTINCT FROM movies.genres) AS same
    FROM sent JOIN movies USING (movieid) GROUP BY movieid)
SELECT movieid, title, {GENRE_TEXT} AS genres,
       CASE WHEN same THEN 'unchanged' WHEN NOT same THEN 'updated' ELSE 'inserted' END AS action
FROM sent LEFT JOIN compared USING (movieid)
UNION ALL SELECT movieid, title, {GENRE_TEXT}, 'kept' FROM movies ANTI JOIN sent USING (movieid)
"""

MERGED_LATEST_RATINGS = f"""
WITH offered AS (
    SELECT userid, movieid, rating, {to_utc_sql("ts")} AS ts, false AS delivered FROM {FINITE_RATINGS}
    UNION ALL SELECT userid, movieid, rating, ts, true FROM {build_valid_lines_sql("rating_csv_lines")}),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY userid, movieid ORDER BY ts DESC NULLS LAST, rating DESC, delivered) AS place
    FROM offered),
previous AS (
    SELECT userid, movieid, arg_min(rating, place) AS previous_rating
    FROM ranked WHERE NOT delivered GROUP BY ALL)
SELECT userid, movieid, rating, ts, previous_rating,
       CASE WHEN previous_rating IS NULL THEN 'inserted'
            WHEN delivered THEN 'updated' ELSE 'kept' END AS action
FROM ranked LEFT JOIN previous USING (userid, movieid) WHERE place = 1
"""

REPAIRED_COUNTERS = " UNION ALL ".join(
    f"""SELECT '{side}' AS side, {side}id AS id, sum(copies)::BIGINT AS ratings_before,
               count(*) AS ratings, {FINITE_SUM} AS total_rating
        FROM (SELECT userid, movieid, rating, ts, count(*) AS copies FROM ratings GROUP BY ALL)
        GROUP BY {side}id""" for side in ("user", "movie")
)

COMPACTED_STORE = f"""
SELECT 'ratings' AS table_name, userid, movieid, rating, {to_utc_sql("ts")} AS ts FROM ratings
UNION ALL BY NAME
SELECT 'movies' AS table_name, movieid, title, ratings AS n, total_rating AS total
FROM movies LEFT JOIN ({MOVIE_TOTALS}) USING (movieid)
UNION ALL BY NAME
SELECT 'users' AS table_name, userid, ratings AS n FROM ({USER_COUNTS})
"""
