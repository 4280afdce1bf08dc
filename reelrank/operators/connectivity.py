"""Connected components of any graph with 64-bit integer node ids."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelrank.kernels.forest import collapse
from reelrank.operators.joins import Lookup
from reelrank.runtime import (
    ScratchScope,
    checkpoint,
    checkpoint_with_metrics,
    get_partition_count,
)

LINKS_IN_MEMORY = 1_000_000


def find_component_roots(links: DataFrame) -> DataFrame:
    """Given `(node, root)` edges, map each node to its root, the smallest node in its component.

    Roots have no row of their own. The large-star and small-star steps of Kiveris et al. (2014)
    shorten long paths geometrically. Before each iteration, tasks contract their local edges,
    which is enough on its own to resolve most graphs.
    """
    with ScratchScope() as scope:
        links, metrics = checkpoint_with_metrics(_contract_local_edges(links))
        while True:
            links = checkpoint(
                _contract_local_edges(
                    links.coalesce(
                        get_partition_count(metrics["rows"], LINKS_IN_MEMORY)
                    )
                )
            )
            symmetric_links = links.union(links.select("root", "node")).toDF(
                "node", "neighbour"
            )
            aggregates = F.min("neighbour").alias("lowest"), count("*").alias(
                "neighbours"
            )
            neighbour_stats = symmetric_links.groupBy("node").agg(*aggregates)
            if not neighbour_stats.filter("lowest < node AND neighbours > 1").count():
                return scope.keep(links)
            star_links = _small_star(_large_star(symmetric_links, neighbour_stats))
            links, metrics = checkpoint_with_metrics(star_links.distinct())


def _contract_local_edges(links: DataFrame) -> DataFrame:
    contract_partition = partial(collapse, most_links=LINKS_IN_MEMORY)
    return links.mapInArrow(contract_partition, "node bigint, root bigint")


def _large_star(symmetric_links: DataFrame, neighbour_stats: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    larger_neighbours = Lookup(neighbour_stats, "node", may_broadcast=False).join(
        symmetric_links.filter("neighbour > node")
    )
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(node, lowest) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("lowest"))
    root_lookup = Lookup(min_roots, "node", may_broadcast=False)
    return (
        root_lookup.join(links)
        .select("root", "lowest")
        .union(root_lookup.table)
        .toDF("node", "root")
    )
