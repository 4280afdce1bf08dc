"""DuckDB reference queries for `reelrank.queries.streams`, each run as a single full batch."""

from reelrank.queries.shared_sql import (
    FINITE_RATINGS,
    TITLES,
    to_utc_sql,
    vectors,
    build_valid_lines_sql,
)

CATALOG_GENRES = f"""
SELECT (row_number() OVER (ORDER BY name) - 1)::INTEGER AS _id, name, count(*) AS count,
       count(DISTINCT movieid) AS movies
FROM (SELECT movieid, unnest(genres) AS name FROM {build_valid_lines_sql("movie_dat_lines")}) GROUP BY name
"""

CURRENT_TOTALS = f"""
SELECT movieid, count(*) AS raters, sum(rating) AS total_rating, avg(rating) AS mean_rating
FROM (SELECT * FROM {FINITE_RATINGS} QUALIFY 1 = row_number() OVER (
    PARTITION BY userid, movieid ORDER BY ts DESC NULLS LAST, rating DESC))
GROUP BY movieid
"""

WEEKLY_TOP_MOVIES = f"""
SELECT week, row_number() OVER (PARTITION BY week ORDER BY raters DESC, movieid)::INTEGER AS place,
       movieid, title, raters, n AS ratings
FROM (SELECT date_trunc('week', {to_utc_sql("ts")})::DATE AS week, movieid,
             count(DISTINCT userid) AS raters, count(*) AS n
      FROM ratings WHERE ts IS NOT NULL GROUP BY ALL)
LEFT JOIN {TITLES} USING (movieid) QUALIFY place <= 10
"""

DAILY_ERROR = f"""
WITH u AS MATERIALIZED {vectors("user")}, m AS MATERIALIZED {vectors("movie")}
SELECT day, count(*) AS ratings, count(*) FILTER (WHERE no_user) AS cold_user,
       count(*) FILTER (WHERE NOT no_user AND miss IS NULL) AS cold_movie,
       count(miss) AS scored, avg(miss) AS mean_error, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT {to_utc_sql("ts")}::DATE AS day, u.v IS NULL AS no_user,
             list_dot_product(u.v, m.v) - rating AS miss
      FROM {FINITE_RATINGS} LEFT JOIN u USING (userid) LEFT JOIN m USING (movieid) WHERE ts IS NOT NULL)
GROUP BY day
"""
