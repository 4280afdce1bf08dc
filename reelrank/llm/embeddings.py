"""Detect near-duplicate embeddings using a random projection forest.

Each tree recursively splits a label's vectors by random hyperplanes, and vectors near a hyperplane
spill to both sides. Vectors in the same leaf are compared exactly, and the resulting links are
merged into connected components. Tasks emit counts and spanning forests, never the full pair list.

Hyperplanes cannot separate a large cluster of duplicates, so three optimisations limit the cost.
Identical vectors are deduplicated into one node. Vectors within half the threshold angle of a dense
centroid form a core, whose members are all linked without comparison. Leaves that are still
oversized are split into tiles.

Multiple trees and spill replicate each vector to many leaves, so leaves are compared in multiple
passes, each of which releases its shuffle files before the next starts.
"""

from functools import partial, reduce
from math import ceil, erf, log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    hypot,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
    zip_with,
)

from reelrank.llm.kernels import projections as kernel
from reelrank.llm.kernels.projections import NO_CORE, RandomProjectionForest
from reelrank.operators.connectivity import find_component_roots
from reelrank.operators.joins import Lookup
from reelrank.runtime import ScratchScope, ScratchTable, checkpoint

BLOCK_SIZE = 768
MAX_TREE_DEPTH = 48
# Each pass shuffles a vector to at most this many leaves on average.
LEAVES_PER_TURN = 2
# Number of vectors sampled to find dense centroids, which only serve to reduce comparisons.
CENTROID_SAMPLE_SIZE = 1024
MIN_CORE_SIZE = 8

_GROUP_KEYS = ["label", "dimensions"]
_LEAF_KEYS = [*_GROUP_KEYS, "leaf"]
_IS_COMPARABLE = """label IS NOT NULL AND size(array_compact(embedding)) = size(embedding)
    AND greatest(array_max(embedding), -array_min(embedding)) > 0
    AND greatest(array_max(embedding), -array_min(embedding)) < double('inf')"""


def find_near_duplicate_vectors(
    embeddings: DataFrame, forest: RandomProjectionForest = RandomProjectionForest()
) -> DataFrame:
    """Return `vec_id, n_links, component_id, kept` for each `vec_id, embedding, label` row.

    Rows are linked if they have the same label and dimensions and their double-precision cosine
    similarity is at least `forest.min_cosine`. There are no false positives; see
    `RandomProjectionForest` for recall. A component's id is its smallest `vec_id`, and rows with
    that id are marked `kept`.

    A row has no links if its label or vector is null, or if the vector is empty, zero or contains
    a null or non-finite element. Duplicate rows link to each other. Rows with a null id are linked
    as usual, but kept only if their component has no non-null id. Other columns are ignored.
    """
    if (
        not 0 < forest.min_cosine < 1
        or min(forest.trees, forest.leaf_size) < 1
        or forest.spill < 0
    ):
        raise ValueError(
            f"needs a cosine between 0 and 1, a tree, leaves and a spill: {forest}"
        )
    is_comparable = expr(_IS_COMPARABLE).eqNullSafe(True)
    comparable = embeddings.select("vec_id", "label", "embedding").filter(is_comparable)
    with ScratchScope() as scope:
        components = Lookup(
            _assign_components(_build_nodes(comparable, forest), forest), "digest"
        )
        linked = components.join(comparable.select("vec_id", _embedding_digest()))
        singletons = embeddings.filter(~is_comparable).selectExpr(
            "vec_id", "0L", "vec_id"
        )
        rows = linked.select("vec_id", "n_links", "component_id").union(singletons)
        return scope.keep(rows.selectExpr("*", "vec_id <=> component_id AS kept"))


def _embedding_digest() -> Column:
    """Hash the label and vector into a 128-bit join key, so joins don't shuffle the vector."""
    hashes = [xxhash64(lit(salt), "label", "embedding") for salt in range(2)]
    return array(hashes).alias("digest")


def _build_nodes(vectors: DataFrame, forest: RandomProjectionForest) -> DataFrame:
    """Build one `node` per distinct vector, with its `copies`, `first_id`, `core` and `leaves`."""
    distinct = vectors.groupBy("label", "embedding").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    with ScratchScope() as scope:
        nodes = checkpoint(distinct.withColumn("node", monotonically_increasing_id()))
        return scope.outside(
            ScratchTable,
            _assign_cores_and_leaves(nodes, forest).select("*", _embedding_digest()),
        ).frame


def _assign_components(nodes: DataFrame, forest: RandomProjectionForest) -> DataFrame:
    """Compute `n_links` and `component_id` for each node, keyed by `digest`."""
    members = nodes.filter(col("core") != NO_CORE).select("node", "copies", "core")
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    edges = _compare_nodes(nodes.drop("digest", "first_id"), forest).union(
        members.join(broadcast(cores), "core").selectExpr(
            "node", "rows - copies", "root"
        )
    )
    roots = find_component_roots(edges.select("node", "root"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    joined = checkpoint(
        nodes.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS root",
        )
    )
    component_ids = Lookup(
        joined.groupBy("root").agg(F.min("first_id").alias("component_id")), "root"
    )
    return component_ids.join(joined).select("digest", "n_links", "component_id")


def _compare_nodes(nodes: DataFrame, forest: RandomProjectionForest) -> DataFrame:
    """Compare nodes by tile, returning a partial `links` count and a local `root` per `node`."""
    members = nodes.withColumn("leaf", explode("leaves")).drop("leaves")
    oversized_leaves = Lookup(_find_oversized_leaves(members), *_LEAF_KEYS)
    (mean_leaves,) = nodes.agg(avg(size("leaves"))).first()
    num_passes = ceil((mean_leaves or 1) / LEAVES_PER_TURN)
    schema = "node bigint, links bigint, root bigint"

    def run_pass(pass_index: int) -> DataFrame:
        pass_members = members.filter(
            pmod(xxhash64(*_LEAF_KEYS), lit(num_passes)) == pass_index
        )
        tiles = _assign_tiles(pass_members, oversized_leaves).groupBy(
            *_LEAF_KEYS, "low", "high"
        )
        return checkpoint(
            tiles.applyInArrow(lambda tile: kernel.compare_tile(tile, forest), schema)
        )

    return reduce(DataFrame.union, map(run_pass, range(num_passes)))


def _assign_cores_and_leaves(
    nodes: DataFrame, forest: RandomProjectionForest
) -> DataFrame:
    """Add each node's `core` and `leaves`. Tree depth scales with group size and is at least 1."""
    nodes = nodes.withColumn("dimensions", size("embedding"))
    shrink_factor = 2 / (1 + erf(forest.margin / sqrt(2)))
    required_depth = F.ceil(F.log(count("*") / forest.leaf_size) / log(shrink_factor))
    depth = least(greatest(required_depth, lit(1)), lit(MAX_TREE_DEPTH)).alias("depth")
    nodes = Lookup(nodes.groupBy(_GROUP_KEYS).agg(depth), *_GROUP_KEYS).join(
        _with_cores(nodes, forest)
    )
    schema = nodes.withColumn("leaves", lit(None).cast("array<bigint>")).schema
    return nodes.mapInArrow(partial(kernel.drop_down, forest=forest), schema)


def _with_cores(nodes: DataFrame, forest: RandomProjectionForest) -> DataFrame:
    """Add `core`: the first dense centroid in the node's group within half the threshold angle."""
    min_core_cosine = sqrt((1 + forest.min_cosine) / 2) + 1e-9
    hash_ordered = nodes.select(*_GROUP_KEYS, "embedding").orderBy(
        xxhash64("label", "embedding")
    )
    samples_by_group: dict[tuple, list] = {}
    for *group, embedding in hash_ordered.take(CENTROID_SAMPLE_SIZE):
        samples_by_group.setdefault(tuple(group), []).append(embedding)
    centroid_rows, num_cores = [], 0
    for group, sample in samples_by_group.items():
        centroids = kernel.find_dense_centroids(
            kernel.normalize_vectors(pa.array(sample)), min_core_cosine, MIN_CORE_SIZE
        )
        centroid_rows.append(
            (
                *group,
                [
                    (num_cores + i, centroid.tolist())
                    for i, centroid in enumerate(centroids)
                ],
            )
        )
        num_cores += len(centroids)
    centroids_column = (
        lit(None)
        .cast("array<struct<core: int, centre: array<double>>>")
        .alias("centres")
    )
    centroids_df = nodes.sparkSession.createDataFrame(
        centroid_rows, nodes.select(*_GROUP_KEYS, centroids_column).schema
    )
    nearby_centroids = F.filter(
        "centres",
        lambda entry: _cosine(col("embedding"), entry["centre"]) >= min_core_cosine,
    )
    return (
        nodes.join(broadcast(centroids_df.coalesce(1)), _GROUP_KEYS, "left")
        .withColumn("core", coalesce(get(nearby_centroids, 0)["core"], lit(NO_CORE)))
        .drop("centres")
    )


def _cosine(vector: Column, unit_vector: Column) -> Column:
    double_vector = vector.cast("array<double>")
    dot = aggregate(
        zip_with(double_vector, unit_vector, lambda x, y: x * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return dot / aggregate(double_vector, lit(0.0), lambda norm, x: hypot(norm, x))


def _find_oversized_leaves(members: DataFrame) -> DataFrame:
    """Find multi-block leaves and their block counts: `dense` for `main_core`, `loose` otherwise."""
    return (
        members.groupBy(*_LEAF_KEYS, "core")
        .count()
        .withColumn("in_core", expr(f"if(core = {NO_CORE}, 0, count)"))
        .groupBy(_LEAF_KEYS)
        .agg(
            F.sum("count").alias("rows"), F.max(struct("in_core", "core")).alias("main")
        )
        .filter(col("rows") > BLOCK_SIZE)
        .selectExpr(
            *_LEAF_KEYS,
            f"nullif(main.core, {NO_CORE}) AS main_core",
            f"ceil(main.in_core / {BLOCK_SIZE}) AS dense",
            f"ceil((rows - main.in_core) / {BLOCK_SIZE}) AS loose",
        )
    )


def _assign_tiles(members: DataFrame, oversized_leaves: Lookup) -> DataFrame:
    """Return one row per node, `leaf` and tile, where a tile is the block pair (`low`, `high`).

    Most leaves fit in one block. In an oversized leaf, the largest core gets dedicated blocks,
    which are paired only with the `loose` blocks that hold all other nodes.
    """
    return (
        oversized_leaves.join(members, "left")
        .fillna({"dense": 0, "loose": 1})
        .filter("loose > 0")
        .selectExpr(
            "*",
            "if(core = main_core, loose + pmod(hash(node), dense), pmod(hash(node), loose)) block",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, if(block < loose, loose + dense, loose) - 1)) other",
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other", "main_core", "dense", "loose")
    )
