"""Item-item similarity based on users who rated both movies.

A self-join of the ratings would produce a row for every pair of movies per user. Instead, movies
are hashed into blocks, and each pair of blocks forms a tile that receives two movie lists per user.
A task counts the co-occurrences in its tile and emits only the selected pairs, so the cost scales
with the number of co-ratings regardless of catalog size. Users are streamed through each tile, so
the block count is bounded by the catalog size, not the user count. To handle skew, very active
users are spread across all tiles, and tiles with very popular movies are sharded by user.
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
)

from reelrank.functions.ratings import hash_fraction
from reelrank.functions.vectors import quantize_score
from reelrank.kernels.overlap import (
    Selection,
    count_tile_cooccurrences,
    nearest_by_cosine,
    possible_overlaps,
)
from reelrank.operators.counters import count_raters_from_pairs, get_rated_pairs
from reelrank.operators.factors import DEFAULT_LIST_LENGTH, SIMILARITY_DECIMALS
from reelrank.operators.joins import Lookup
from reelrank.operators.ordering import get_top_k_per_group
from reelrank.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    get_partition_count,
    get_task_count,
)

# Target number of distinct pairs per tile. Tiles with too many co-occurrences are sharded.
PAIRS_PER_TILE = 2_000_000
PAIRS_PER_SHARE = 1_000_000_000
# Approximate per-user overhead in a task, expressed as a number of pairs.
USER_COST = 200

_TILE_KEYS = ["left_block", "right_block"]


def find_corated_neighbours(
    ratings: DataFrame, k: int = DEFAULT_LIST_LENGTH, min_common: int = 5
) -> DataFrame:
    """Find each movie's exact `k` nearest neighbours by cosine similarity of their audiences."""
    pairs = checkpoint(get_rated_pairs(ratings))
    audience_sizes = _get_audience_sizes(pairs, min_common).withColumn(
        "counted", col("raters")
    )
    movies = Lookup(audience_sizes, "movieid")
    select_pairs = partial(nearest_by_cosine, k=k, decimals=SIMILARITY_DECIMALS)
    symmetric_pairs = _count_common_users(
        movies.join(pairs), movies, min_common, select_pairs
    ).selectExpr(
        "stack(2, movieid, other_id, other_id, movieid) AS (movieid, neighbour_id)",
        "common",
        "common / sqrt(double(own.raters) * other.raters) AS similarity",
    )
    order = [quantize_score("similarity", SIMILARITY_DECIMALS).desc(), "neighbour_id"]
    neighbours = get_top_k_per_group(symmetric_pairs, ["movieid"], order, k)
    return neighbours.select("movieid", "place", "neighbour_id", "common", "similarity")


def find_overlapping_audiences(
    ratings: DataFrame,
    min_overlap: float = 0.2,
    min_raters: int = 20,
    sketch_size: int = 1024,
) -> DataFrame:
    """Find movie pairs whose audiences have an estimated Jaccard index of at least `min_overlap`.

    A movie's MinHash sketch holds roughly the `sketch_size` users with the lowest hashes. Only
    movies whose sketches intersect are compared, so the cost stops growing with the number of
    users. At the default size the standard error is below 0.02; audiences that fit in the sketch
    are compared exactly.
    """
    pairs = checkpoint(get_rated_pairs(ratings))
    pairs_with_sizes = Lookup(_get_audience_sizes(pairs, min_raters), "movieid").join(
        pairs
    )
    sketches = pairs_with_sizes.filter(
        hash_fraction("userid") * col("raters") <= sketch_size
    )
    sketch_counts = sketches.groupBy("movieid", "raters").agg(
        F.count("*").alias("counted")
    )
    movies = Lookup(sketch_counts, "movieid")
    select_pairs = partial(possible_overlaps, min_overlap=min_overlap)
    min_common = (
        max(1, int(min_overlap * min_raters)) if min_raters <= sketch_size else 1
    )
    # The larger audience has the lower hash threshold, so every common user in its sketch is also
    # in the other sketch. Divide the count by the larger audience's sampling rate to scale it up.
    return (
        _count_common_users(
            movies.join(sketches.drop("raters")), movies, min_common, select_pairs
        )
        .selectExpr(
            "*", "greatest(own, other) AS larger", "least(own, other).raters AS smaller"
        )
        .selectExpr(
            "*", "least(common * (larger.raters / larger.counted), smaller) AS shared"
        )
        .selectExpr(
            "least(movieid, other_id) AS movieid",
            "greatest(movieid, other_id) AS other_id",
            "shared / (larger.raters + smaller - shared) AS overlap",
        )
        .filter(col("overlap") >= min_overlap)
    )


def _get_audience_sizes(pairs: DataFrame, min_raters: int) -> DataFrame:
    return count_raters_from_pairs(pairs).filter(col("raters") >= min_raters)


def _count_common_users(
    pairs: DataFrame, movies: Lookup, min_common: int, select_pairs: Selection
) -> DataFrame:
    """Return the `common` user count and audience sizes per unordered `(movieid, other_id)` pair.

    Includes at least the pairs with `min_common` or more common users that `select_pairs` selects
    from their tile.
    """

    def count_tile(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_tile_cooccurrences(tile, min_common, select_pairs)

    (tile_rows, num_tasks), keys = partition_into_tiles(pairs), [*_TILE_KEYS, "share"]
    tiles = tile_rows.repartition(num_tasks, *keys).sortWithinPartitions(
        *keys, isnull("shares")
    )
    counts = tiles.groupBy(keys).applyInArrow(
        count_tile, "movieid long, other_id long, common long"
    )
    totals = counts.groupBy("movieid", "other_id").agg(F.sum("common").alias("common"))
    sizes_sql = "struct(raters, counted)"
    swapped = movies.join(
        checkpoint(totals.filter(col("common") >= min_common))
    ).selectExpr(
        "other_id AS movieid", "movieid AS other_id", "common", f"{sizes_sql} AS other"
    )
    return movies.join(swapped).selectExpr(*swapped.columns, f"{sizes_sql} AS own")


def partition_into_tiles(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Group `(userid, movieid, counted)` by user and tile; return the rows and the task count.

    Each tile shard also gets a header row with the shard count (`shares`) and the audience sizes.
    """
    degrees = pairs.groupBy("userid").count()
    num_coratings = int(degrees.agg(F.sum(F.pow("count", 2))).first()[0] or 0)
    movies, metrics = checkpoint_with_metrics(
        pairs.select("movieid", "counted").distinct()
    )
    num_blocks = (
        isqrt(
            get_partition_count(
                min(num_coratings, metrics["rows"] ** 2), PAIRS_PER_TILE
            )
            - 1
        )
        + 1
    )
    block = pmod(F.hash("movieid"), lit(num_blocks)).alias("block")
    num_tasks = get_task_count(pairs.sparkSession, num_coratings, 50 * PAIRS_PER_TILE)
    by_user = pairs.select("userid", "movieid").repartition(num_tasks, "userid")
    movie_lists = checkpoint(
        by_user.groupBy("userid", block).agg(collect_list("movieid").alias("own"))
    )
    left = movie_lists.toDF("userid", "left_block", "left_movies")
    right = movie_lists.toDF("userid", "right_block", "right_movies")
    tile_rows = left.join(right.hint("merge"), "userid").filter(
        "left_block < right_block OR (left_block = right_block AND size(left_movies) > 1)"
    )
    loads = movie_lists.groupBy("block").agg(F.sum(F.pow(size("own"), 2) + USER_COST))
    sizes = movies.groupBy(block).agg(
        sort_array(collect_list(struct("movieid", "counted")))
    )
    tiles = _build_tiles(checkpoint(loads.join(sizes, "block")), num_blocks)
    sharded_tiles = Lookup(
        tiles.filter("shares > 1").select(*_TILE_KEYS, "shares"), *_TILE_KEYS
    )
    tile_rows = sharded_tiles.join(tile_rows, "left").selectExpr(
        *_TILE_KEYS,
        "left_movies",
        "right_movies",
        "pmod(xxhash64(userid), ifnull(shares, 1)) AS share",
    )
    # Spark transfers empty arrays to Python much faster than null arrays.
    tile_rows = tile_rows.withColumns({"left_sizes": array(), "right_sizes": array()})
    headers = tiles.withColumn("share", expr("explode(sequence(0, shares - 1))"))
    return tile_rows.unionByName(headers, allowMissingColumns=True), num_tasks


def _build_tiles(blocks: DataFrame, count: int) -> DataFrame:
    """Build a tile for each pair of `(block, load, sizes)` rows.

    A tile's load is bounded by the geometric mean of its two blocks' loads.
    """
    return (
        blocks.toDF("left_block", "left_load", "left_sizes")
        .withColumn("right_block", explode(sequence("left_block", lit(count - 1))))
        .join(blocks.toDF("right_block", "right_load", "right_sizes"), "right_block")
        .withColumn(
            "shares", ceil(expr("sqrt(left_load * right_load)") / PAIRS_PER_SHARE)
        )
        .select(*_TILE_KEYS, "left_sizes", "right_sizes", "shares")
    )
