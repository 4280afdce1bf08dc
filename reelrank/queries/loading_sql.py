"""DuckDB reference queries for `reelrank.queries.loading`."""

from reelrank.queries.shared_sql import (
    FINITE_SUM,
    PARSED_LINES,
    to_utc_sql,
    build_valid_lines_sql,
)


def _build_loaded_store_sql(file_format: str, has_history: bool) -> str:
    """Build the query for the expected store summary after a load.

    Batch 0 is the existing data and batch 1 is the new delivery. A catalog entry's counters
    exclude ratings from earlier batches.
    """
    return f"""
WITH entries AS (
    SELECT movieid, title, genres, 1 AS batch FROM {build_valid_lines_sql(f"movie_{file_format}_lines")}
    UNION ALL SELECT movieid, title, genres, 0 FROM movies WHERE {has_history}),
held AS (
    SELECT userid, movieid, rating, ts, 1 AS batch FROM {build_valid_lines_sql(f"rating_{file_format}_lines")}
    UNION ALL SELECT userid, movieid, rating, {to_utc_sql("ts")}, 0 FROM ratings WHERE {has_history}),
counters AS (
    SELECT movieid, since AS batch, count(*) AS n, {FINITE_SUM} AS total
    FROM (SELECT *, unnest(range(batch + 1)) AS since FROM held) GROUP BY ALL)
SELECT 'movies' AS table_name, movieid AS id, title AS name, n, total
FROM entries LEFT JOIN counters USING (movieid, batch)
UNION ALL SELECT 'users', userid, NULL, count(*), NULL FROM held GROUP BY userid
UNION ALL SELECT 'ratings', year(ts), NULL, count(*), {FINITE_SUM} FROM held GROUP BY year(ts)
UNION ALL SELECT 'genres', row_number() OVER (ORDER BY genre) - 1, genre, count(*), NULL
FROM (SELECT unnest(genres) AS genre FROM entries) WHERE genre IS NOT NULL GROUP BY genre
"""


CSV_STORE = _build_loaded_store_sql("csv", has_history=False)
DAT_STORE = _build_loaded_store_sql("dat", has_history=False)
EXTENDED_STORE = _build_loaded_store_sql("csv", has_history=True)
STREAMED_STORE = f"""
SELECT DISTINCT table_name, id, n, total FROM ({CSV_STORE}) WHERE table_name <> 'genres'
"""

FILE_STATUSES = " UNION ALL ".join(f"""SELECT '{file_format}' AS format, file_name,
               if(count(reason) = 0, 'loaded', 'refused') AS status,
               count(line_no) AS data_lines, count(reason) AS malformed,
               min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line,
               if(count(reason) = 0, count(line_no), 0) AS stored,
               if(count(reason) = 0, {FINITE_SUM}, 0) AS total_rating
        FROM (SELECT DISTINCT file_name FROM rating_{file_format}_lines)
        LEFT JOIN {PARSED_LINES[f"rating_{file_format}_lines"]} USING (file_name)
        GROUP BY file_name""" for file_format in ("csv", "dat"))
