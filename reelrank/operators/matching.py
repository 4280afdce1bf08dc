"""Exact top-k dot product search between two vector tables, without materializing a cross join.

Both tables have their id as the first column, under different names, and a `features` column.
"""

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from reelrank.functions.vectors import quantize_score
from reelrank.kernels.matching import match_queries, build_candidate_pools
from reelrank.operators.joins import Lookup
from reelrank.operators.ordering import get_top_k_per_group
from reelrank.runtime import checkpoint, checkpoint_with_metrics, share, get_task_count

# Approximate number of queries and candidates per tile.
TILE_QUERIES = 100_000
TILE_CANDIDATES = 25_000
QUERIES_PER_TASK = 1_000_000

_TOP_K_SCHEMA = (
    "query bigint, pool string, candidates array<bigint>, scores array<double>"
)


def find_top_k_lists(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude: DataFrame | None = None,
    exclude_self: bool = False,
    within: str | None = None,
    decimals: int | None = None,
    many_candidates: bool = False,
) -> DataFrame:
    """Return arrays of each query's top `k` `candidates` and `scores`, by descending score.

    Ties are broken by ascending id. Candidates are broadcast if they fit the size threshold.
    Otherwise only those with the largest norms are broadcast, any unresolved queries are scored
    against all candidates in bounded-size tiles, and the per-tile results are merged.

    Args:
        exclude: Query-candidate id pairs to exclude. Duplicates are allowed.
        exclude_self: Whether to exclude the candidate with the same id as the query.
        within: A string column in both tables; only rows with equal values are matched.
        decimals: Compare scores at this precision, so that numerical noise cannot break a tie.
        many_candidates: Always use tiling, for candidate sets that grow with the data.
    """
    if k < 1:
        raise ValueError(f"a list needs at least one place, not {k}")
    query_id = queries.columns[0]
    candidate_id = candidates.columns[0]
    query_vectors, candidate_vectors = _prepare_kernel_inputs(
        queries, candidates, within, exclude_self
    )
    candidate_lookup = Lookup(candidate_vectors, "candidate")
    if exclude is not None:
        excluded_pairs = exclude.select(query_id, candidate_id).toDF(
            "query", "candidate"
        )
        exclude = candidate_lookup.join(excluded_pairs, "semi")

    if many_candidates:
        per_tile = _tile_lists(
            checkpoint(query_vectors), candidate_lookup.table, k, exclude, decimals
        )
        lists = _merge_top_k_lists(per_tile, k, decimals)
    elif candidate_lookup.is_small:
        lists = _find_top_k_by_broadcast(
            query_vectors, candidate_lookup.table, k, exclude, decimals
        )
    else:
        lists = _find_top_k_with_norm_pruning(
            checkpoint(query_vectors), candidate_lookup, k, exclude, decimals
        )
    lists = lists.withColumnRenamed("pool", within) if within else lists.drop("pool")
    return lists.withColumnRenamed("query", query_id)


def find_top_k_matches(
    queries: DataFrame, candidates: DataFrame, k: int, **options: Any
) -> DataFrame:
    """Explode `find_top_k_lists` to query id, `within` if given, `place`, candidate id, `score`."""
    return _explode_matches(
        find_top_k_lists(queries, candidates, k, **options), candidates.columns[0]
    )


def find_top_k_across_pools(
    queries: DataFrame, candidates: DataFrame, k: int, within: str, exclude_self: bool
) -> DataFrame:
    """Like `find_top_k_matches`, but return a single top-k per query across all of its pools."""
    query_vectors, candidate_vectors = _prepare_kernel_inputs(
        queries, candidates, within, exclude_self
    )
    per_tile = _tile_lists(
        checkpoint(query_vectors), candidate_vectors, k, exclude=None, decimals=None
    )
    lists = _merge_top_k_lists(per_tile.drop("pool"), k, decimals=None)
    return _explode_matches(
        lists.withColumnRenamed("query", queries.columns[0]), candidates.columns[0]
    )


def _explode_matches(lists: DataFrame, candidate_id: str) -> DataFrame:
    keys = lists.columns[:-2]
    exploded = lists.select(
        *keys, "scores", posexplode("candidates").alias("at", candidate_id)
    )
    return exploded.selectExpr(
        *keys, "at + 1 AS place", candidate_id, "scores[at] AS score"
    )


def _prepare_kernel_inputs(
    queries: DataFrame, candidates: DataFrame, within: str | None, exclude_self: bool
) -> tuple[DataFrame, DataFrame]:
    """Project both tables to the schemas that the kernel expects."""
    query_id = queries.columns[0]
    candidate_id = candidates.columns[0]
    pool = col(within).cast("string") if within else lit("")
    excluded_ids = (array(query_id) if exclude_self else array()).cast("array<bigint>")
    query_vectors = queries.select(query_id, pool, "features", excluded_ids)
    candidate_vectors = candidates.select(candidate_id, pool, "features")
    return (
        query_vectors.toDF("query", "pool", "features", "barred"),
        candidate_vectors.toDF("candidate", "pool", "features"),
    )


def _add_exclusions(
    queries: DataFrame, exclude: DataFrame | None, *keys: str
) -> DataFrame:
    """Add excluded ids to each query's `barred` array, bounded by the task's candidate count."""
    if exclude is None:
        return queries
    exclusions = exclude.groupBy(*keys).agg(collect_set("candidate").alias("excluded"))
    excluded_ids = coalesce(concat("barred", "excluded"), "barred")
    return (
        queries.join(exclusions, list(keys), "left")
        .withColumn("barred", excluded_ids)
        .drop("excluded")
    )


def _find_top_k_by_broadcast(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude: DataFrame | None,
    decimals: int | None,
) -> DataFrame:
    spark = queries.sparkSession
    broadcast_pools = share(spark, build_candidate_pools(candidates.toArrow()))

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from match_queries(
                pa.table(batch), broadcast_pools.value, k, decimals
            ).to_batches()

    # Scoring is expensive relative to the input size, so set the partition count explicitly.
    queries, stats = checkpoint_with_metrics(queries)
    partitioned = queries.repartition(
        get_task_count(spark, stats["rows"], QUERIES_PER_TASK), "query"
    )
    return _add_exclusions(partitioned, exclude, "query").mapInArrow(
        match_batches, _TOP_K_SCHEMA
    )


def _find_top_k_with_norm_pruning(
    queries: DataFrame,
    candidates: Lookup,
    k: int,
    exclude: DataFrame | None,
    decimals: int | None,
) -> DataFrame:
    """Score one shard of the largest-norm candidates before replicating a query to every shard.

    By Cauchy-Schwarz, a dot product is at most the product of the two norms. A list is therefore
    final once its k-th score exceeds that upper bound for all remaining candidates.
    """
    norm = expr("sqrt(aggregate(features, 0D, (total, x) -> total + double(x) * x))")
    pruned_fraction = max(0.0, 1 - TILE_CANDIDATES / candidates.rows)
    (norm_cutoff,) = candidates.table.agg(
        percentile_approx(norm, pruned_fraction)
    ).first()
    lists = _find_top_k_by_broadcast(
        queries, candidates.table.filter(norm > norm_cutoff), k, exclude, decimals
    )
    score_threshold = get("scores", k - 1) - (
        0 if decimals is None else 10.0**-decimals
    )
    is_final = (score_threshold > norm * norm_cutoff * (1 + 1e-9)).eqNullSafe(True)
    first_pass = checkpoint(
        queries.join(lists, ["query", "pool"], "left").withColumn("final", is_final)
    )
    unresolved = first_pass.filter(~col("final")).select(*queries.columns)
    per_tile = _tile_lists(unresolved, candidates.table, k, exclude, decimals)
    return (
        first_pass.filter(col("final"))
        .select(*lists.columns)
        .union(_merge_top_k_lists(per_tile, k, decimals))
    )


def _tile_lists(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude: DataFrame | None,
    decimals: int | None,
) -> DataFrame:
    """Compute the top-k per query and tile (one query block and candidate shard of a pool)."""
    grid, num_tasks = _plan_tile_grid(queries, candidates)
    queries = grid.join(queries)
    if exclude is not None:
        exclude = Lookup(queries.select("query", "pool", "shards"), "query").join(
            exclude
        )
        exclude = exclude.withColumn("shard", _hash_to_bucket("shards", "candidate"))
    queries = queries.withColumns(
        {
            "block": _hash_to_bucket("blocks", "query"),
            "shard": _explode_buckets("shards"),
        }
    )
    queries = _add_exclusions(queries, exclude, "query", "pool", "shard")
    candidates = grid.join(candidates).withColumns(
        {
            "block": _explode_buckets("blocks"),
            "shard": _hash_to_bucket("shards", "candidate"),
        }
    )
    # Assign each pool's tiles to tasks round-robin.
    task_id = expr(
        f"int(pmod(hash(pool) + block * shards + shard, {num_tasks})) AS task"
    )

    def group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
        # Re-alias to avoid ambiguous column references when both sides derive from one table.
        aliased_columns = [
            col(name).alias(name) for name in ("pool", "block", "shard", *columns)
        ]
        partitioned = df.select(task_id, *aliased_columns).repartitionById(
            num_tasks, "task"
        )
        return partitioned.groupBy("task", "pool", "block", "shard")

    def match_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return match_queries(
            tile_queries, build_candidate_pools(tile_candidates), k, decimals
        )

    grouped_queries = group_by_tile(queries, "query", "features", "barred")
    grouped_candidates = group_by_tile(candidates, "candidate", "features")
    return grouped_queries.cogroup(grouped_candidates).applyInArrow(
        match_tile, _TOP_K_SCHEMA
    )


def _plan_tile_grid(queries: DataFrame, candidates: DataFrame) -> tuple[Lookup, int]:
    """Return the number of query `blocks` and candidate `shards` per pool, and the task count.

    Each pool gets enough tiles to bound the tile size and fill its proportional share of tasks.
    """
    combined = queries.selectExpr("pool", "true AS asks").union(
        candidates.selectExpr("pool", "false")
    )
    pair_count = col("asking").cast("double") * col("stock")
    pool_sizes, stats = checkpoint_with_metrics(
        combined.groupBy("pool")
        .agg(expr("count_if(asks) AS asking"), expr("count_if(NOT asks) AS stock"))
        .filter(pair_count > 0),
        scores=F.sum(pair_count),
    )
    total_pairs = int(stats["scores"] or 1)
    num_tasks = get_task_count(
        queries.sparkSession, total_pairs, TILE_QUERIES * TILE_CANDIDATES
    )
    num_shards = ceil(col("stock") / TILE_CANDIDATES)
    blocks_for_parallelism = floor(pair_count / (total_pairs / num_tasks) / num_shards)
    num_blocks = greatest(ceil(col("asking") / TILE_QUERIES), blocks_for_parallelism)
    return (
        Lookup(
            pool_sizes.withColumns({"blocks": num_blocks, "shards": num_shards}), "pool"
        ),
        num_tasks,
    )


def _merge_top_k_lists(lists: DataFrame, k: int, decimals: int | None) -> DataFrame:
    """Merge each query's per-tile lists into a single top-k list."""
    keys = lists.columns[:-2]
    order = [quantize_score("score", decimals).desc(), "candidate"]
    top_k = get_top_k_per_group(_explode_matches(lists, "candidate"), keys, order, k)
    sorted_matches = sort_array(
        collect_list(struct("place", "candidate", "score"))
    ).alias("best")
    merged = top_k.groupBy(*keys).agg(sorted_matches)
    return merged.selectExpr(
        *keys, "best.candidate AS candidates", "best.score AS scores"
    )


def _hash_to_bucket(count: str, key: str) -> Column:
    return pmod(xxhash64(key), col(count))


def _explode_buckets(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))
