"""DuckDB subqueries shared by the reference queries in this package."""

FINITE_RATINGS = "(SELECT * FROM ratings WHERE isfinite(rating))"
RATINGS_WITH_TRAIN_FLAG = f"""(
    SELECT *, md5('42:' || userid || ':' || movieid) < 'cccccccc' AS is_train FROM {FINITE_RATINGS})"""
RATED_PAIRS = "(SELECT DISTINCT userid, movieid FROM ratings)"
RATER_COUNTS = (
    "(SELECT movieid, count(DISTINCT userid) AS raters FROM ratings GROUP BY movieid)"
)
FINITE_SUM = "coalesce(sum(rating) FILTER (WHERE isfinite(rating)), 0)"
TITLES = "(SELECT movieid, min(title) AS title FROM movies GROUP BY movieid)"
GENRES = """(
    SELECT DISTINCT * FROM (SELECT movieid, unnest(genres) AS genre FROM movies)
    WHERE genre IS NOT NULL)"""
GENRE_TEXT = (
    "CASE WHEN genres IS NOT NULL THEN coalesce(array_to_string(genres, '|'), '') END"
)


def to_utc_sql(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to naive UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def vectors(side: str, nonzero: bool = False) -> str:
    """Build a subquery of the valid `user` or `movie` factor vectors `v`, in double precision."""
    return f"""(
        SELECT {side}id, list_transform(features, lambda x: coalesce(x, 0))::DOUBLE[] AS v
        FROM {side}_factors
        WHERE len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10
          AND (NOT {nonzero} OR len(list_filter(features, lambda x: x <> 0)) > 0))"""


def _build_data_lines_sql(table: str, text_expr: str, header: bool) -> str:
    return rf"""(
        SELECT * FROM (
            SELECT line_id, file_name, line_no, regexp_replace({text_expr}, '\r$', '') AS text
            FROM {table})
        WHERE NOT regexp_full_match(text, ' *') AND NOT ({header} AND line_no = 1))"""


def _id(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def _build_parse_number_sql(expr: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
         AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def _build_rating_lines_sql(table: str, delimiter: str, header: bool) -> str:
    return f"""(
        SELECT *, CASE WHEN f IS NULL THEN 'fields'
                       WHEN userid IS NULL OR movieid IS NULL THEN 'id'
                       WHEN rating IS NULL THEN 'rating'
                       WHEN ts IS NULL THEN 'timestamp' END AS reason
        FROM (
            SELECT *, {_id("f[1]")} AS userid, {_id("f[2]")} AS movieid,
                   {_build_parse_number_sql("f[3]")} AS rating,
                   CASE WHEN {_build_parse_number_sql("f[4]")} BETWEEN -62135596800 AND 253402300799.9999
                        THEN make_timestamp((trim(f[4])::DECIMAL(30, 6) * 1000000)::BIGINT)
                   END AS ts
            FROM (
                SELECT *, CASE WHEN len(string_split(text, '{delimiter}')) = 4
                               THEN string_split(text, '{delimiter}') END AS f
                FROM {_build_data_lines_sql(table, "line", header)})))"""


def _build_movie_lines_sql(lines_sql: str, fields_expr: str, needs_title: bool) -> str:
    return f"""(
        SELECT *, {_id("f[1]")} AS movieid, f[2] AS title,
               string_split(nullif(f[3], ''), '|') AS genres,
               CASE WHEN f IS NULL THEN 'fields'
                    WHEN movieid IS NULL THEN 'id'
                    WHEN {needs_title} AND title = '' THEN 'title'
                    WHEN genres IS NULL THEN 'genres' END AS reason
        FROM (SELECT *, {fields_expr} AS f FROM {lines_sql}))"""


_CSV_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * 3)
_CSV_FIELDS = f"""CASE WHEN regexp_full_match(text, '{_CSV_PATTERN}') THEN list_transform(
    [regexp_extract(text, '^{_CSV_PATTERN}$', 1), regexp_extract(text, '^{_CSV_PATTERN}$', 2),
     regexp_extract(text, '^{_CSV_PATTERN}$', 3)],
    lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) END"""
_DAT_PATTERN = "^(.*?)::(.*)::(.*)$"
_DAT_FIELDS = rf"""CASE WHEN regexp_matches(text, '{_DAT_PATTERN}') THEN [
    regexp_extract(text, '{_DAT_PATTERN}', 1),
    regexp_replace(regexp_extract(text, '{_DAT_PATTERN}', 2), '^"(.+)"$', '\1'),
    regexp_extract(text, '{_DAT_PATTERN}', 3)] END"""
_DECODE_LATIN_1_EXPR = """coalesce(array_to_string(list_transform(
    regexp_extract_all(hex(line), '..'), lambda byte: chr(('0x' || byte)::INTEGER)), ''), '')"""

# Each archive's data lines parsed into typed fields, with a reject `reason` for malformed lines.
PARSED_LINES = {
    "movie_csv_lines": _build_movie_lines_sql(
        _build_data_lines_sql("movie_csv_lines", "line", header=True),
        _CSV_FIELDS,
        needs_title=True,
    ),
    "movie_dat_lines": _build_movie_lines_sql(
        _build_data_lines_sql("movie_dat_lines", _DECODE_LATIN_1_EXPR, header=False),
        _DAT_FIELDS,
        needs_title=False,
    ),
    "rating_csv_lines": _build_rating_lines_sql("rating_csv_lines", ",", header=True),
    "rating_dat_lines": _build_rating_lines_sql("rating_dat_lines", "::", header=False),
}


def build_valid_lines_sql(archive: str) -> str:
    return f"(SELECT * FROM {PARSED_LINES[archive]} WHERE reason IS NULL)"
