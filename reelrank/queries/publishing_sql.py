"""DuckDB reference queries for `reelrank.queries.publishing`."""

from reelrank.queries.shared_sql import (
    FINITE_RATINGS,
    GENRE_TEXT,
    GENRES,
    RATED_PAIRS,
    TITLES,
    to_utc_sql,
    vectors,
)

LIST_ELEMENTS = f"""
SELECT userid, run_at, place, pick.movieid AS movieid, pick.rating AS rating
FROM (SELECT userid, {to_utc_sql("run_at")} AS run_at, unnest(recommendations) AS pick,
             generate_subscripts(recommendations, 1)::INTEGER AS place
      FROM past_lists)
"""
FLAT_RECOMMENDATIONS = f"SELECT movieid, rating, userid FROM ({LIST_ELEMENTS})"
RECOMMENDATIONS_WITH_TITLES = f"""
SELECT movieid, rating, userid, {GENRE_TEXT} AS genres, title
FROM ({LIST_ELEMENTS}) JOIN movies USING (movieid)
"""

_PUBLISHED_CTES = f"""
lists AS (SELECT DISTINCT userid, {to_utc_sql("run_at")} AS run_at FROM past_lists),
runs AS (SELECT DISTINCT run_at FROM lists),
picked AS (
    SELECT userid, run_at, movieid, min(place) AS place,
           bool_or(rating IS NULL OR isnan(rating) OR rating < 0.5 OR rating > 5) AS odd
    FROM ({LIST_ELEMENTS}) WHERE movieid IS NOT NULL GROUP BY ALL)"""

SERVED_LISTS = f"""
SELECT userid, place, movieid, rating, run_at, title
FROM (SELECT DISTINCT * FROM ({LIST_ELEMENTS}) WHERE movieid IS NOT NULL)
LEFT JOIN {TITLES} USING (movieid) QUALIFY run_at = max(run_at) OVER (PARTITION BY userid)
"""

EXPLAINED_RECOMMENDATIONS = f"""
WITH {_PUBLISHED_CTES}, m AS MATERIALIZED {vectors("movie", nonzero=True)},
latest AS (
    SELECT * FROM picked
    JOIN (SELECT userid, max(run_at) AS run_at FROM lists GROUP BY userid) USING (userid, run_at)),
reasons AS (
    SELECT latest.userid, latest.movieid, liked.movieid AS because_movieid,
           list_cosine_similarity(a.v, b.v) AS similarity
    FROM latest JOIN {FINITE_RATINGS} liked ON liked.userid = latest.userid
    JOIN m a ON a.movieid = latest.movieid JOIN m b ON b.movieid = liked.movieid
    WHERE rating >= 4 AND {to_utc_sql("ts")} < run_at AND liked.movieid <> latest.movieid
    QUALIFY 1 = row_number() OVER (PARTITION BY latest.userid, latest.movieid
                                   ORDER BY round(similarity, 9) DESC, because_movieid))
SELECT userid, movieid, because_movieid, similarity
FROM latest LEFT JOIN reasons USING (userid, movieid)
"""

LIST_AUDIT = f"""
WITH {_PUBLISHED_CTES},
sizes AS (
    SELECT userid, run_at, count(movieid) AS n
    FROM lists LEFT JOIN picked USING (userid, run_at) GROUP BY ALL),
earlier AS (
    SELECT DISTINCT run_at, userid, movieid FROM runs JOIN ratings ON {to_utc_sql("ts")} < run_at),
facts(run_at, fact) AS (
    SELECT run_at, 'lists' FROM lists
    UNION ALL SELECT run_at, 'short' FROM sizes WHERE n < 5
    UNION ALL SELECT run_at, 'picks' FROM picked
    UNION ALL SELECT run_at, 'unknown' FROM picked ANTI JOIN movies USING (movieid)
    UNION ALL SELECT run_at, 'rated' FROM picked JOIN earlier USING (run_at, userid, movieid)
    UNION ALL SELECT run_at, 'odd' FROM picked WHERE odd
    UNION ALL SELECT run_at, 'missed'
    FROM (SELECT run_at, userid FROM earlier EXCEPT SELECT run_at, userid FROM picked))
SELECT run_at,
       count(*) FILTER (WHERE fact = 'lists') AS lists,
       count(*) FILTER (WHERE fact = 'short') AS short_lists,
       count(*) FILTER (WHERE fact = 'picks') AS picks,
       count(*) FILTER (WHERE fact = 'unknown') AS unknown_movie,
       count(*) FILTER (WHERE fact = 'rated') AS already_rated,
       count(*) FILTER (WHERE fact = 'odd') AS odd_score,
       count(*) FILTER (WHERE fact = 'missed') AS missed_users
FROM facts GROUP BY run_at
"""

COVERAGE = f"""
WITH {_PUBLISHED_CTES},
exposures AS (
    SELECT run_at, count(userid) AS exposure, count(*) OVER (PARTITION BY run_at) AS n,
           row_number() OVER (PARTITION BY run_at ORDER BY count(userid)) AS i
    FROM (SELECT * FROM runs, (SELECT DISTINCT movieid FROM movies))
    LEFT JOIN picked USING (run_at, movieid) GROUP BY run_at, movieid)
SELECT run_at, coalesce(sum(exposure), 0)::BIGINT AS picks,
       count(*) FILTER (WHERE exposure > 0) AS movies,
       count(*) FILTER (WHERE exposure > 0) / max(n) AS coverage,
       sum(exposure) FILTER (WHERE i > n - 10) / nullif(picks, 0) AS top_ten_share,
       sum((2 * i - n - 1) * exposure) / nullif(max(n) * picks, 0) AS gini
FROM runs LEFT JOIN exposures USING (run_at) GROUP BY run_at
"""

GENRE_MIX = f"""
WITH {_PUBLISHED_CTES},
rated AS (
    SELECT genre, count(userid) / (SELECT nullif(count(*), 0) FROM {RATED_PAIRS}) AS rated_share
    FROM {GENRES} LEFT JOIN {RATED_PAIRS} USING (movieid) GROUP BY genre),
shown AS (
    SELECT run_at, genre, count(*) AS n FROM picked JOIN {GENRES} USING (movieid) GROUP BY ALL)
SELECT run_at, genre, coalesce(n, 0) AS picks, picks / total AS pick_share, rated_share,
       pick_share / nullif(rated_share, 0) AS lift
FROM (SELECT * FROM runs, rated) LEFT JOIN shown USING (run_at, genre)
LEFT JOIN (SELECT run_at, count(*) AS total FROM picked GROUP BY run_at) USING (run_at)
"""

CHURN = f"""
WITH {_PUBLISHED_CTES},
chosen AS (
    SELECT userid, run_at, list_distinct(list(movieid)) AS ids
    FROM lists LEFT JOIN picked USING (userid, run_at) GROUP BY ALL)
SELECT userid, run_at, previous_run_at, len(list_intersect(ids, previous))::INTEGER AS kept,
       (len(ids) - kept)::INTEGER AS added, (len(previous) - kept)::INTEGER AS dropped,
       kept / nullif(kept + added + dropped, 0) AS overlap
FROM (SELECT *, lag(run_at) OVER history AS previous_run_at, lag(ids) OVER history AS previous
      FROM chosen WINDOW history AS (PARTITION BY userid ORDER BY run_at))
WHERE previous_run_at IS NOT NULL
"""

UPTAKE = f"""
WITH {_PUBLISHED_CTES},
dated AS (SELECT userid, movieid, rating, {to_utc_sql("ts")} AS ts FROM {FINITE_RATINGS}),
outcomes AS (
    SELECT run_at, place, count(*) FILTER (WHERE ts < run_at) = 0 AS is_fresh,
           max(rating) FILTER (WHERE ts >= run_at AND ts < run_at + INTERVAL 180 DAY) AS best
    FROM picked LEFT JOIN dated USING (userid, movieid) GROUP BY run_at, place, userid)
SELECT run_at, place, count(*) AS picks, count(*) FILTER (WHERE is_fresh) AS fresh,
       count(best) FILTER (WHERE is_fresh) AS rated,
       count(*) FILTER (WHERE is_fresh AND best >= 4) AS liked,
       rated / nullif(fresh, 0) AS uptake
FROM outcomes GROUP BY run_at, place
"""

DIVERSITY = f"""
WITH {_PUBLISHED_CTES},
spans AS (
    SELECT run_at, count(DISTINCT genre) AS n
    FROM picked LEFT JOIN {GENRES} USING (movieid) GROUP BY run_at, userid),
chances AS (
    SELECT movieid, count(*) / (SELECT count(DISTINCT userid) FROM ratings) AS chance
    FROM {RATED_PAIRS} GROUP BY movieid)
SELECT * FROM (SELECT run_at, count(*) AS lists, avg(n) AS genres_per_list FROM spans GROUP BY ALL)
JOIN (SELECT run_at, avg(-log2(chance)) AS novelty
      FROM picked LEFT JOIN chances USING (movieid) GROUP BY ALL) USING (run_at)
"""
