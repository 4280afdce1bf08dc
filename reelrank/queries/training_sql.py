"""DuckDB reference queries for `reelrank.queries.training`."""

from reelrank.queries.shared_sql import RATINGS_WITH_TRAIN_FLAG, to_utc_sql

TRAIN_TEST_SPLIT = f"SELECT userid, movieid, rating, {to_utc_sql('ts')} AS ts, is_train FROM {RATINGS_WITH_TRAIN_FLAG}"

SCORABLE_HELD_OUT = f"""
WITH marked AS ({TRAIN_TEST_SPLIT})
SELECT userid, movieid, rating, ts FROM marked
WHERE NOT is_train AND userid IN (SELECT userid FROM marked WHERE is_train)
  AND movieid IN (SELECT movieid FROM marked WHERE is_train)
"""

_BIAS_SWEEPS = ", ".join(
    f"""movie_{iteration} AS MATERIALIZED (
            SELECT movieid, count(*) AS n, sum(rating - m - bias) / (count(*) + 25) AS bias
            FROM training JOIN user_{iteration - 1} USING (userid) GROUP BY movieid),
        user_{iteration} AS MATERIALIZED (
            SELECT userid, count(*) AS n, sum(rating - m - bias) / (count(*) + 10) AS bias
            FROM training JOIN movie_{iteration} USING (movieid) GROUP BY userid)"""
    for iteration in range(1, 11)
)
BIASES = f"""
WITH training AS MATERIALIZED (
    SELECT userid, movieid, rating, avg(rating) OVER () AS m FROM {RATINGS_WITH_TRAIN_FLAG} WHERE is_train),
user_0 AS (SELECT DISTINCT userid, 0 AS bias FROM training),
{_BIAS_SWEEPS}
SELECT *, bias + (SELECT min(m) FROM training) AS baseline
FROM (SELECT 'user' AS side, userid AS id, n AS ratings, bias FROM user_10
      UNION ALL SELECT 'movie', * FROM movie_10)
"""
