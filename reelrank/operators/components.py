"""Connected components of the bipartite user-movie rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from reelrank.operators.connectivity import find_component_roots
from reelrank.operators.joins import Lookup
from reelrank.operators.splits import filter_finite_ratings
from reelrank.operators.stacking import union_users_and_movies
from reelrank.runtime import checkpoint


def compute_rating_components(ratings: DataFrame) -> DataFrame:
    """Return the `component` of each `(side, id)`, with the component's user and movie counts.

    Components are labelled by their smallest movie id. Users are projected out first by linking
    each user's movies to that user's smallest movie id. This leaves a movie-only graph that is far
    smaller than the ratings.
    """
    pairs = filter_finite_ratings(ratings).select("userid", "movieid")
    user_nodes = Lookup(
        pairs.groupBy("userid").agg(F.min("movieid").alias("node")), "userid"
    )
    links = user_nodes.join(pairs).selectExpr("node", "movieid AS root")
    roots = Lookup(find_component_roots(links), "node")
    movie_nodes = pairs.select("movieid").distinct().withColumn("node", col("movieid"))
    members = checkpoint(
        roots.join(
            union_users_and_movies(user_nodes.table, movie_nodes), "left"
        ).select("side", "id", coalesce("root", "node").alias("component"))
    )
    sizes = members.groupBy("component").agg(
        expr("count_if(side = 'user') AS users"),
        expr("count_if(side = 'movie') AS movies"),
    )
    return (
        Lookup(sizes, "component")
        .join(members)
        .select(*members.columns, "users", "movies")
    )
