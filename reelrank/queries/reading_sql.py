"""DuckDB reference queries for `reelrank.queries.reading`."""

from reelrank.queries.shared_sql import PARSED_LINES, to_utc_sql, build_valid_lines_sql

_MOVIE_COLUMNS = "movieid, title, f[3] AS genres, len(genres)::INTEGER AS n_genres"

CSV_MOVIES = f"SELECT {_MOVIE_COLUMNS} FROM {build_valid_lines_sql('movie_csv_lines')}"
DAT_MOVIES = f"SELECT {_MOVIE_COLUMNS} FROM {build_valid_lines_sql('movie_dat_lines')}"
CSV_RATINGS = f"SELECT userid, movieid, rating, ts FROM {build_valid_lines_sql('rating_csv_lines')}"
DAT_RATINGS = f"SELECT userid, movieid, rating, ts FROM {build_valid_lines_sql('rating_dat_lines')}"

TYPED_FIELDS = (
    f"SELECT line_id, userid, movieid, rating FROM {PARSED_LINES['rating_csv_lines']}"
)
LINE_TIMESTAMPS = f"SELECT line_id, ts FROM {PARSED_LINES['rating_dat_lines']}"
GENRE_ELEMENTS = f"""
SELECT line_id, generate_subscripts(genres, 1)::INTEGER AS place, unnest(genres) AS genre
FROM {PARSED_LINES["movie_csv_lines"]}
"""

MALFORMED_LINES = " UNION ALL ".join(
    f"""SELECT '{archive_name}' AS source, line_id, file_name, line_no, reason
        FROM {lines_sql} WHERE reason IS NOT NULL"""
    for archive_name, lines_sql in PARSED_LINES.items()
)

_JSON_OBJECTS_CTE = """objects AS MATERIALIZED (
    SELECT * FROM store_docs WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END)"""


def _build_integer_field_sql(field: str) -> str:
    return f"""CASE WHEN json_type(doc, '{field}') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(doc ->> '{field}' AS BIGINT) END AS {field}"""


TYPED_DOCUMENTS = rf"""
WITH {_JSON_OBJECTS_CTE}
SELECT doc_id, collection_name, {_build_integer_field_sql("userid")}, {_build_integer_field_sql("movieid")},
       CASE WHEN json_type(doc, 'rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> 'rating' AS DOUBLE) END AS rating,
       CASE WHEN regexp_full_match(doc ->> 'ts', '[0-9-]{{10}}T[0-9:.]+(Z|[+-][0-9:]+)')
            THEN {to_utc_sql("TRY_CAST(doc ->> 'ts' AS TIMESTAMPTZ)")} END AS ts,
       CASE WHEN json_type(doc, 'title') = 'VARCHAR' THEN doc ->> 'title' END AS title,
       CASE WHEN json_type(doc, 'genres') = 'ARRAY' THEN coalesce(array_to_string(list_transform(
           list_filter(json_extract(doc, '$.genres[*]'), lambda g: json_type(g) = 'VARCHAR'),
           lambda g: g ->> '$'), '|'), '') END AS genres
FROM objects
"""

DOCUMENT_SCHEMAS = f"""
WITH {_JSON_OBJECTS_CTE},
tallies AS (
    SELECT collection_name, member.key AS field,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT') THEN 'integer'
                ELSE lower(member.type) END AS json_type,
           count(*) AS docs
    FROM objects, json_each(objects.doc) AS member GROUP BY ALL),
merged AS (
    SELECT collection_name, field,
           list_sort(list(json_type) FILTER (WHERE json_type <> 'null')) AS seen
    FROM tallies GROUP BY ALL)
SELECT collection_name, field, json_type, docs, docs / readable AS share,
       CASE WHEN seen IS NULL THEN 'null' WHEN len(seen) = 1 THEN seen[1]
            WHEN seen = ['double', 'integer'] THEN 'double' ELSE 'string' END AS merged_type
FROM tallies JOIN merged USING (collection_name, field)
JOIN (SELECT collection_name, count(*) AS readable FROM objects GROUP BY ALL)
USING (collection_name)
"""
