"""Structural analysis of the bipartite user-movie rating graph."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.audiences import (
    find_corated_neighbours,
    find_overlapping_audiences,
)
from reelrank.operators.components import compute_rating_components
from reelrank.operators.matrix import find_k_core, filter_ratings_by_members
from reelrank.sources.store import Store
from reelrank.sources.tables import read_table


def corated_movie_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's five nearest neighbours by cosine similarity of their rater sets."""
    return find_corated_neighbours(read_table(spark, data_dir, "ratings"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie pairs whose rater sets have an estimated Jaccard similarity of at least 0.2."""
    return find_overlapping_audiences(read_table(spark, data_dir, "ratings"))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core members: users with 20+ movies and movies with 5+ raters within the core.

    The ratings between core members are written to `core_ratings`.
    """
    ratings = read_table(spark, data_dir, "ratings")
    members = find_k_core(ratings)
    Store.temporary(spark).write(
        "core_ratings", filter_ratings_by_members(ratings, members), mode="overwrite"
    )
    return members


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components. Factor model scores across components are meaningless."""
    return compute_rating_components(read_table(spark, data_dir, "ratings"))
