"""DataFrame unions with a leading column that identifies each row's source."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(
    label_column: str, tables: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union tables by name, labelling each row with its table's key. Missing columns are null."""
    labelled = (
        table.select(lit(key).alias(label_column), "*") for key, table in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def union_users_and_movies(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union tables keyed by `userid` and `movieid` into one keyed by `side` and `id`."""
    users = users.withColumnRenamed("userid", "id")
    return union_with_label(
        "side", {"user": users, "movie": movies.withColumnRenamed("movieid", "id")}
    )
