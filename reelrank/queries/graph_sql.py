"""DuckDB reference queries for `reelrank.queries.graph`."""

from reelrank.queries.shared_sql import RATER_COUNTS, RATED_PAIRS

CORATED_NEIGHBOURS = f"""
WITH shared AS (
    SELECT a.movieid, b.movieid AS neighbour_id, count(*) AS common
    FROM {RATED_PAIRS} a JOIN {RATED_PAIRS} b ON a.userid = b.userid AND a.movieid <> b.movieid
    GROUP BY ALL HAVING common >= 5),
scored AS (
    SELECT shared.*, common / sqrt(a.raters * b.raters) AS similarity
    FROM shared JOIN {RATER_COUNTS} a ON a.movieid = shared.movieid
    JOIN {RATER_COUNTS} b ON b.movieid = neighbour_id)
SELECT movieid,
       row_number() OVER (
           PARTITION BY movieid ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS place,
       neighbour_id, common, similarity
FROM scored QUALIFY place <= 5
"""
