"""Spark DDL schemas for the tables shared across jobs."""

MOVIES = "movieid bigint, title string, genres array<string>"
MOVIES_WITH_COUNTERS = f"{MOVIES}, ratings bigint, total_rating double"
RATINGS = "userid bigint, movieid bigint, rating double, ts timestamp"
RATING_HISTORY = f"{RATINGS}, loaded_at timestamp"
USERS = "userid bigint, ratings bigint"
GENRES = "_id int, name string, count bigint"

# In the recommendation schemas, `rating` is a predicted score rather than a user-submitted rating.
RECOMMENDATIONS = "movieid bigint, rating float, userid bigint"
RECOMMENDATIONS_WITH_TITLES = f"{RECOMMENDATIONS}, genres array<string>, title string"
RECOMMENDATION_LIST = "array<struct<movieid: bigint, rating: float>>"
PUBLISHED_LISTS = (
    f"userid bigint, run_at timestamp, recommendations {RECOMMENDATION_LIST}"
)

USER_FACTORS = "userid bigint, features array<float>"
MOVIE_FACTORS = "movieid bigint, features array<float>"

TEXT_LINES = "line_id bigint, file_name string, line_no bigint, line string"
BINARY_LINES = "line_id bigint, file_name string, line_no bigint, line binary"
DOCUMENTS = "doc_id bigint, collection_name string, doc string"
