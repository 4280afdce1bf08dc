"""Column expressions for the movie catalog."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, regexp_extract

# The catalog's genre vocabulary, and the placeholder for movies with no genre.
KNOWN_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children's",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)
NO_GENRES = "(no genres listed)"


def release_year(title_col: str = "title") -> Column:
    """Extract the year from a title's `(YYYY)` suffix, ignoring trailing spaces; null if absent."""
    return regexp_extract(title_col, r"\(([0-9]{4})\) *\z", 1).try_cast("int")


def format_genres(genres_col: str = "genres") -> Column:
    """Join a genre array into a pipe-delimited string, skipping null elements."""
    return array_join(genres_col, "|")
