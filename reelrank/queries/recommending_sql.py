"""DuckDB reference queries for `reelrank.queries.recommending`.

They score every pair by brute force, so they serve as an independent check on the Spark jobs.
"""

from reelrank.queries.shared_sql import (
    RATER_COUNTS,
    GENRES,
    RATED_PAIRS,
    TITLES,
    to_utc_sql,
    vectors,
)

_MODEL_CTES = (
    f"u AS MATERIALIZED {vectors('user')}, m AS MATERIALIZED {vectors('movie')}"
)
_SCORES = "(SELECT userid, movieid, list_dot_product(u.v, m.v) AS score FROM u, m)"


def _place(partition_by: str, tie_breaker: str) -> str:
    return f"""row_number() OVER (
        PARTITION BY {partition_by} ORDER BY score DESC, {tie_breaker})::INTEGER AS place"""


TOP_MOVIES = f"""
WITH {_MODEL_CTES}
SELECT userid, {_place("userid", "movieid")}, movieid, score::FLOAT AS rating
FROM {_SCORES} QUALIFY place <= 5
"""

TOP_AUDIENCES = f"""
WITH {_MODEL_CTES}
SELECT movieid, {_place("movieid", "userid")}, userid, score::FLOAT AS rating
FROM {_SCORES} ANTI JOIN {RATED_PAIRS} USING (userid, movieid) QUALIFY place <= 20
"""

SCORED_RATINGS = f"""
WITH {_MODEL_CTES}
SELECT userid, movieid, {to_utc_sql("ts")} AS ts, list_dot_product(u.v, m.v)::FLOAT AS prediction,
       CASE WHEN isfinite(rating) THEN rating - list_dot_product(u.v, m.v) END AS residual
FROM ratings JOIN u USING (userid) JOIN m USING (movieid)
"""

LISTS_WITH_FALLBACK = f"""
WITH {_MODEL_CTES},
offers AS (
    SELECT userid, movieid, 'model' AS source, score
    FROM {_SCORES} WHERE userid IN (SELECT userid FROM ratings)
    UNION ALL
    SELECT userid, movieid, 'popular', raters
    FROM (SELECT DISTINCT userid FROM ratings ANTI JOIN u USING (userid)), {RATER_COUNTS})
SELECT userid, {_place("userid", "movieid")}, movieid, source, score
FROM offers ANTI JOIN {RATED_PAIRS} USING (userid, movieid)
WHERE movieid IN (SELECT movieid FROM movies) QUALIFY place <= 5
"""

RECOMMENDATIONS_BY_GENRE = f"""
WITH {_MODEL_CTES},
shelves AS (
    SELECT userid, genre,
           row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, genre)::INTEGER AS shelf
    FROM {RATED_PAIRS} JOIN {GENRES} USING (movieid) GROUP BY userid, genre QUALIFY shelf <= 3),
offers AS (
    SELECT userid, shelf, genre, movieid, list_dot_product(u.v, m.v) AS score
    FROM shelves JOIN u USING (userid) JOIN {GENRES} USING (genre) JOIN m USING (movieid))
SELECT userid, shelf, genre, {_place("userid, shelf", "movieid")}, movieid, score::FLOAT AS rating
FROM offers ANTI JOIN {RATED_PAIRS} USING (userid, movieid) QUALIFY place <= 5
"""

SIMILAR_MOVIES = f"""
WITH m AS MATERIALIZED {vectors("movie", nonzero=True)},
compared AS (
    SELECT a.movieid, b.movieid AS neighbour_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM m a JOIN (SELECT * FROM m SEMI JOIN movies USING (movieid)) b ON a.movieid <> b.movieid),
closest AS (
    SELECT movieid, min({{'unlike': -round(similarity, 9), 'id': neighbour_id,
                          'similarity': similarity}}, 5) AS best
    FROM compared GROUP BY movieid)
SELECT placed.movieid, place, found.id AS neighbour_id, found.similarity AS similarity, title
FROM (SELECT movieid, generate_subscripts(best, 1)::INTEGER AS place, unnest(best) AS found
      FROM closest) placed
JOIN {TITLES} titles ON titles.movieid = found.id
"""
