"""Approximate top-k search that trades a measured loss of recall for scoring far fewer pairs.

Each search uses the same algorithm at every data size. Its sample size or cell count grows with
the square root of the row count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    try_divide,
    xxhash64,
)

from reelrank.functions.ratings import hash_fraction
from reelrank.kernels.arrays import as_lists, as_matrix
from reelrank.kernels.matching import find_nearest_pivots, get_top_k_scores
from reelrank.operators.matching import find_top_k_matches, find_top_k_across_pools
from reelrank.operators.ordering import get_top_k_per_group
from reelrank.runtime import run_concurrently, checkpoint_with_metrics, share

TRIAL_QUERIES_PER_ROOT = 20
CELLS_PER_ROOT = 0.5
CALIBRATION_QUERIES = 512


def find_shortlist_matches(
    queries: DataFrame, candidates: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Run `find_top_k_matches` on only the candidates in the top k for a sample of the queries.

    In a low-rank model, few candidates appear in any top-k list. The miss rate is estimated as the
    fraction of sampled matches whose candidate appears only once (Good, 1953). The sample grows
    until this estimate meets the `recall` target.
    """
    candidate_id = candidates.columns[0]
    sample_fraction = TRIAL_QUERIES_PER_ROOT / math.sqrt(queries.count() + 1)
    while True:
        query_sample = queries.filter(
            hash_fraction(queries.columns[0]) <= sample_fraction
        )
        shortlist, metrics = checkpoint_with_metrics(
            find_top_k_matches(query_sample, candidates, k)
            .groupBy(candidate_id)
            .count(),
            missed=try_divide(count_if(col("count") == 1), F.sum("count")),
        )
        if sample_fraction >= 1 or (
            metrics["rows"] and metrics["missed"] <= 1 - recall
        ):
            return find_top_k_matches(
                queries, candidates.join(shortlist, candidate_id, "semi"), k
            )
        sample_fraction *= 4


def find_ivf_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = 0.9,
    exclude_self: bool = False,
) -> DataFrame:
    """Approximate `find_top_k_matches` by probing each query's nearest inverted file (IVF) cells.

    Pivots are sampled from the candidates, so cells are small where vectors are dense. The probe
    count is calibrated to reach `recall` on these vectors, using an exact search on a query sample.
    """
    spark = queries.sparkSession
    query_id = queries.columns[0]
    candidate_id = candidates.columns[0]
    # Cap duplicate vectors: only the first k + 1 can be selected, and they all land in one cell.
    keyed = candidates.withColumn("key", xxhash64("features"))
    capped = get_top_k_per_group(keyed, ["key", "features"], [candidate_id], k + 1)
    candidates, metrics = checkpoint_with_metrics(
        capped.select(candidate_id, "features")
    )
    if not metrics["rows"]:
        return find_top_k_matches(queries, candidates, k)
    pivot_sample, query_sample = run_concurrently(
        spark,
        lambda: _sample_vectors(
            candidates, math.ceil(CELLS_PER_ROOT * math.sqrt(metrics["rows"])), seed=1
        ),
        lambda: _sample_vectors(queries, CALIBRATION_QUERIES, seed=0),
    )
    pivots = _normalize_vectors(as_matrix(pivot_sample["features"]))
    indexed, index_metrics = checkpoint_with_metrics(
        candidates.withColumn(
            "cell", _nearest_cells(spark, pivots, np.arange(len(pivots)), 1)[0]
        ),
        cells=collect_set("cell"),
    )
    nonempty_cells = np.sort(index_metrics["cells"])
    num_probes = _estimate_num_probes(
        query_sample,
        _find_ground_truth_cells(query_sample, indexed, k, exclude_self),
        pivots,
        recall,
    )
    # Probing k + 1 non-empty cells guarantees k results.
    probe_cells = _nearest_cells(
        spark, pivots, nonempty_cells, min(max(num_probes, k + 1), len(nonempty_cells))
    )
    probes = queries.repartition(query_id).withColumn("cell", explode(probe_cells))
    return find_top_k_across_pools(probes, indexed, k, "cell", exclude_self)


def _sample_vectors(vectors: DataFrame, count: int, seed: int) -> pa.Table:
    """Return a deterministic sample of up to `count` rows, selected by id hash."""
    return (
        vectors.orderBy(hash_fraction(vectors.columns[0], seed)).limit(count).toArrow()
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _nearest_cells(
    spark: SparkSession, pivots: np.ndarray, cells: np.ndarray, count: int
) -> Column:
    """Return the top `count` of `cells`, ranked by pivot score against the row's `features`."""
    shared_pivots = share(spark, pivots[cells])

    @arrow_udf("array<bigint>")
    def find_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in batches:
            yield as_lists(
                cells[
                    find_nearest_pivots(as_matrix(features), shared_pivots.value, count)
                ]
            )

    return find_nearest("features")


def _find_ground_truth_cells(
    query_sample: pa.Table, indexed: DataFrame, k: int, exclude_self: bool
) -> list[Row]:
    """Find the `cell` of each exact top-k match for every sampled query `row`, in one pass."""
    ids = query_sample[0].to_numpy()
    vectors = as_matrix(query_sample["features"])
    empty = np.empty(0, np.int64)

    def find_top_k_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(ids) else ():
            candidate_vectors = as_matrix(batch["features"])
            top_indices, scores = get_top_k_scores(
                vectors, candidate_vectors, k + 1, (empty, empty), None
            )
            is_excluded = exclude_self & (
                batch[0].to_numpy()[top_indices] == ids[:, None]
            )
            valid_indices = np.nonzero((scores > -np.inf) & ~is_excluded)
            cells = batch["cell"].to_numpy()[top_indices[valid_indices]]
            yield pa.record_batch(
                {"row": valid_indices[0], "cell": cells, "score": scores[valid_indices]}
            )

    matches = indexed.mapInArrow(
        find_top_k_per_batch, "row bigint, cell bigint, score double"
    )
    return get_top_k_per_group(matches, ["row"], [desc("score"), "cell"], k).collect()


def _estimate_num_probes(
    query_sample: pa.Table, ground_truth: list[Row], pivots: np.ndarray, recall: float
) -> int:
    """Estimate how many cells each query must probe to reach the `recall` target."""
    queries = as_matrix(query_sample["features"])
    probe_counts = []
    for match in ground_truth:
        scores = pivots @ queries[match.row]
        probe_counts.append(np.count_nonzero(scores >= scores[match.cell]))
    return (
        int(np.quantile(probe_counts, recall, method="higher")) if probe_counts else 1
    )
