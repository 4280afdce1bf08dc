"""DuckDB reference queries for `reelrank.queries.reports`."""

from reelrank.functions.movies import KNOWN_GENRES, NO_GENRES
from reelrank.queries.shared_sql import (
    RATER_COUNTS,
    FINITE_RATINGS,
    FINITE_SUM,
    GENRES,
    TITLES,
    to_utc_sql,
)

_RELEASE_YEAR_EXPR = (
    r"TRY_CAST(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INTEGER)"
)
_GENRE_LITERALS = ", ".join(f"$${genre}$$" for genre in (*KNOWN_GENRES, NO_GENRES))
_RATING_CHECKS = (
    "no_rating",
    "off_scale",
    "no_ts",
    "future_ts",
    "late",
    "unknown_movie",
)

RATING_AUDIT = f"""
SELECT month, count(*) AS ratings,
       {", ".join(f"count(*) FILTER (WHERE {check}) AS {check}" for check in _RATING_CHECKS)},
       count(*) FILTER (WHERE NOT ({" OR ".join(_RATING_CHECKS)})) AS clean
FROM (
    SELECT date_trunc('month', {to_utc_sql("loaded_at")})::DATE AS month,
           rating IS NULL OR NOT isfinite(rating) AS no_rating,
           isfinite(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) AS off_scale,
           ts IS NULL AS no_ts,
           ts > loaded_at AS future_ts,
           {to_utc_sql("loaded_at")} > {to_utc_sql("ts")} + INTERVAL 48 HOUR AS late,
           movieid NOT IN (SELECT movieid FROM movies) AS unknown_movie
    FROM ratings)
GROUP BY month
"""

CATALOG_AUDIT = f"""
WITH problems(movieid, problem) AS (
    SELECT movieid, 'repeated_id' FROM movies GROUP BY movieid HAVING count(*) > 1
    UNION SELECT movieid, 'conflicting_entries' FROM (SELECT DISTINCT * FROM movies)
          GROUP BY movieid HAVING count(*) > 1
    UNION SELECT movieid, 'no_title' FROM movies WHERE coalesce(title, '') = ''
    UNION SELECT movieid, 'no_year' FROM movies WHERE title <> '' AND {_RELEASE_YEAR_EXPR} IS NULL
    UNION SELECT movieid, 'no_genres' FROM movies
          WHERE coalesce(len(genres), 0) = 0 OR list_contains(genres, '{NO_GENRES}')
    UNION SELECT movieid, 'unknown_genre' FROM (SELECT movieid, unnest(genres) AS genre FROM movies)
          WHERE genre IS NULL OR genre NOT IN ({_GENRE_LITERALS})
    UNION SELECT movieid, 'never_rated' FROM movies ANTI JOIN ratings USING (movieid)
    UNION SELECT movieid, 'not_in_catalog' FROM ratings ANTI JOIN movies USING (movieid))
SELECT movieid, problem, coalesce(n, 0) AS ratings
FROM problems
LEFT JOIN (SELECT movieid, count(*) AS n FROM ratings GROUP BY movieid) USING (movieid)
"""

DUPLICATE_RATING_IMPACT = f"""
SELECT movieid, count(*) AS ratings, count(DISTINCT userid) AS raters,
       count(DISTINCT userid) FILTER (WHERE n > 1) AS repeaters, max(n) AS most_by_one,
       avg(rating) AS mean_rating, sum(rating / n) / raters AS fair_mean,
       mean_rating - fair_mean AS inflation
FROM (SELECT *, count(*) OVER (PARTITION BY userid, movieid) AS n FROM {FINITE_RATINGS})
GROUP BY movieid HAVING repeaters > 0
"""

MATRIX_PROFILE = f"""
SELECT count(*) AS ratings, count(DISTINCT userid) AS users, count(DISTINCT movieid) AS movies,
       count(DISTINCT (userid, movieid)) AS pairs,
       pairs / nullif(users * movies, 0) AS density,
       avg(rating) AS mean_rating, stddev_pop(rating) AS stddev_rating,
       {to_utc_sql("min(ts)")} AS first_ts, {to_utc_sql("max(ts)")} AS last_ts,
       (SELECT count(*) FROM (
           SELECT 1 FROM {FINITE_RATINGS} GROUP BY userid HAVING count(DISTINCT movieid) < 20)
       ) AS thin_users,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM {FINITE_RATINGS} GROUP BY movieid))
           / count(*) AS top_movie_share
FROM {FINITE_RATINGS}
"""

MOVIE_SUMMARIES = f"""
SELECT movieid, title, count(rating) AS ratings, count(DISTINCT userid) AS raters,
       avg(rating) AS mean_rating, median(rating) AS median_rating,
       stddev_pop(rating) AS stddev_rating
FROM {TITLES} LEFT JOIN {FINITE_RATINGS} USING (movieid) GROUP BY movieid, title
"""

GENRE_PERIOD_SUMMARIES = f"""
SELECT genre, period, count(*) AS ratings, count(DISTINCT userid) AS raters,
       count(DISTINCT movieid) AS movies, avg(rating) AS mean_rating
FROM (SELECT *, unnest(['all', coalesce(year({to_utc_sql("ts")})::VARCHAR, 'unknown')]) AS period
      FROM {FINITE_RATINGS} JOIN {GENRES} USING (movieid))
GROUP BY genre, period
"""

RELEASE_YEAR_SUMMARIES = f"""
SELECT release_year, count(DISTINCT movieid) AS movies,
       count(DISTINCT movieid) FILTER (WHERE rating IS NOT NULL) AS rated_movies,
       count(rating) AS ratings, avg(rating) AS mean_rating
FROM (SELECT movieid, coalesce(min({_RELEASE_YEAR_EXPR}), -1) AS release_year FROM movies GROUP BY movieid)
LEFT JOIN {FINITE_RATINGS} USING (movieid) GROUP BY release_year
"""

TOP_MOVIES_BY_GENRE = f"""
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n DESC, movieid)::INTEGER
           AS place,
       movieid, title, n AS ratings, mean_rating
FROM (SELECT movieid, count(*) AS n, sum(rating) / count(*) AS mean_rating
      FROM {FINITE_RATINGS} GROUP BY movieid HAVING count(DISTINCT userid) >= 20)
JOIN {GENRES} USING (movieid) JOIN {TITLES} USING (movieid)
QUALIFY place <= 10
"""

USER_GENRE_PROFILES = f"""
SELECT userid, genre, count(*) AS ratings, avg(rating) AS mean_rating, count(*) / n AS share,
       row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, genre)::INTEGER AS place
FROM (SELECT *, count(*) OVER (PARTITION BY userid) AS n FROM {FINITE_RATINGS})
JOIN {GENRES} USING (movieid) GROUP BY userid, genre, n
"""

COUNTER_HISTORY = f"""
SELECT movieid, month, count(*) AS added, sum(count(*)) OVER so_far::BIGINT AS ratings,
       sum({FINITE_SUM}) OVER so_far AS total_rating,
       sum(count(*) FILTER (WHERE visit = 1)) OVER so_far::BIGINT AS raters
FROM (SELECT *, date_trunc('month', {to_utc_sql("ts")})::DATE AS month,
             row_number() OVER (PARTITION BY movieid, userid ORDER BY ts) AS visit
      FROM ratings WHERE ts IS NOT NULL)
GROUP BY movieid, month WINDOW so_far AS (PARTITION BY movieid ORDER BY month)
"""

HEAD_AND_TAIL = f"""
SELECT movieid, raters, row_number() OVER so_far AS place,
       sum(raters) OVER so_far / sum(raters) OVER () AS cumulative_share,
       if(5 * (sum(raters) OVER so_far - raters) < 4 * sum(raters) OVER (), 'head', 'tail') AS band
FROM {RATER_COUNTS} WINDOW so_far AS (ORDER BY raters DESC, movieid)
"""
