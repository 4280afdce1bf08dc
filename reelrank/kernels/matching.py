"""Top-k maximum inner product search between blocks of query and candidate vectors."""

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import as_matrix, flatten_values, lengths

SCORES_PER_STEP = 2**19
TOURNAMENT_GROUP_SIZE = 128
# The first pass scores this many of the highest-norm candidates for each of the k results.
FIRST_PASS_SIZE = 50

MATCHES_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "pool": pa.string(),
        "candidates": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)

Pools = dict[str, tuple[np.ndarray, np.ndarray]]
# Row and column indices into a score matrix, sorted by row.
MatrixIndices = tuple[np.ndarray, np.ndarray]


def build_candidate_pools(candidates: pa.Table) -> Pools:
    """Map each pool to its candidate ids, in ascending order, and their vectors."""
    return {
        pool: (rows["candidate"].to_numpy(), as_matrix(rows["features"]))
        for pool, rows in _group_by_pool(candidates.sort_by("candidate"))
    }


def match_queries(
    queries: pa.Table, pools: Pools, k: int, decimals: int | None
) -> pa.Table:
    """Return the top `k` candidates in each query's pool, excluding those listed in `barred`."""
    results = [MATCHES_SCHEMA.empty_table()]
    for pool, rows in _group_by_pool(queries):
        if pool not in pools:
            continue
        ids, vectors = pools[pool]
        query_idx = np.arange(len(rows))
        excluded_pairs = np.repeat(query_idx, lengths(rows["barred"])), flatten_values(
            rows["barred"]
        )
        excluded = _get_submatrix_indices(excluded_pairs, query_idx, ids)
        top_idx, scores = get_top_k_scores(
            as_matrix(rows["features"]), vectors, k, excluded, decimals
        )
        is_valid = scores > -np.inf
        offsets = np.append(0, np.cumsum(is_valid.sum(axis=1))).astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(offsets, values[is_valid])
            for values in (ids[top_idx], scores)
        ]
        columns = [rows["query"], rows["pool"], *lists]
        results.append(pa.table(columns, schema=MATCHES_SCHEMA))
    return pa.concat_tables(results)


def get_top_k_scores(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    excluded: MatrixIndices,
    decimals: int | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and scores of each query's top `k` candidates, breaking ties by lowest index.

    A dot product is bounded by the product of the two norms. The highest-norm candidates are scored
    first, and each query's k-th score gives a minimum norm for pruning the remaining candidates
    (Teflioudi et al., "LEMP", 2015). Unfilled result slots have a score of negative infinity.
    """
    norms = np.linalg.norm(candidates, axis=1)
    norm_order = np.argsort(-norms, kind="stable")
    scan_size = (
        FIRST_PASS_SIZE * k
        if len(candidates) > 4 * FIRST_PASS_SIZE * k
        else len(candidates)
    )
    indices = np.zeros((len(queries), k), dtype=np.int64)
    scores = np.zeros((len(queries), k))

    def update_top_k(rows: np.ndarray, num_candidates: int) -> None:
        columns = np.sort(norm_order[:num_candidates])
        local_excluded = _get_submatrix_indices(excluded, rows, columns)
        top_idx, scores[rows] = _score_all_pairs(
            queries[rows], candidates[columns], k, local_excluded, decimals
        )
        indices[rows] = columns[top_idx.clip(max=len(columns) - 1)]

    update_top_k(np.arange(len(queries)), scan_size)
    thresholds = scores[:, -1] - (0 if decimals is None else 10.0**-decimals)
    query_norms = np.linalg.norm(queries, axis=1) * (1 + 1e-12)
    min_norms = np.divide(
        thresholds, query_norms, out=np.zeros(len(queries)), where=query_norms > 0
    )
    num_eligible = np.searchsorted(-norms[norm_order], -min_norms, side="right")
    while scan_size < len(candidates):
        rescore_idx = np.flatnonzero(
            (num_eligible > scan_size) & (num_eligible <= 2 * scan_size)
        )
        scan_size *= 2
        if len(rescore_idx):
            update_top_k(rescore_idx, scan_size)
    return indices, scores


def _score_all_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    excluded: MatrixIndices,
    decimals: int | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Score every pair in chunks that fit in the CPU cache, and return each query's top `k`."""
    padded = np.pad(
        candidates, ((0, -len(candidates) % TOURNAMENT_GROUP_SIZE), (0, 0))
    ).T.copy()
    chunk_size = max(16, SCORES_PER_STEP // padded.shape[1])
    results = []
    for start in range(0, len(queries), chunk_size):
        block = queries[start : start + chunk_size] @ padded
        block[:, len(candidates) :] = -np.inf
        chunk_slice = slice(*np.searchsorted(excluded[0], (start, start + chunk_size)))
        block[excluded[0][chunk_slice] - start, excluded[1][chunk_slice]] = -np.inf
        results.append(
            _select_top_k(
                block.reshape(len(block), -1, TOURNAMENT_GROUP_SIZE), k, decimals
            )
        )
    indices, scores = zip(*results)
    return np.concatenate(indices), np.concatenate(scores)


def _select_top_k(
    score_groups: np.ndarray, k: int, decimals: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top `k` scores by tournament, rescanning only the winner's group each round."""

    def quantize(values: np.ndarray) -> np.ndarray:
        return values if decimals is None else np.rint(values * 10.0**decimals)

    rows = np.arange(len(score_groups))
    maxima = quantize(score_groups.max(axis=2))
    indices, scores = [], []
    for _ in range(k):
        group_idx = maxima.argmax(axis=1)
        offset = quantize(score_groups[rows, group_idx]).argmax(axis=1)
        indices.append(group_idx * TOURNAMENT_GROUP_SIZE + offset)
        scores.append(score_groups[rows, group_idx, offset])
        score_groups[rows, group_idx, offset] = -np.inf
        maxima[rows, group_idx] = quantize(score_groups[rows, group_idx].max(axis=1))
    return np.column_stack(indices), np.column_stack(scores)


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, count: int
) -> np.ndarray:
    """Return the unordered indices of each vector's top `count` pivots by dot product."""
    chunk_size = max(1, SCORES_PER_STEP // len(pivots))
    blocks = (
        vectors[start : start + chunk_size] @ pivots.T
        for start in range(0, len(vectors), chunk_size)
    )
    return np.concatenate(
        [np.argpartition(block, -count)[:, -count:].copy() for block in blocks]
    )


def _group_by_pool(table: pa.Table) -> list[tuple[str, pa.Table]]:
    """Group rows by pool, preserving input order within each group."""
    encoded = table["pool"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    groups = np.split(np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes)))
    return [
        (pool, table.take(rows))
        for pool, rows in zip(encoded.dictionary.to_pylist(), groups)
    ]


def _get_submatrix_indices(
    indices: MatrixIndices, rows: np.ndarray, columns: np.ndarray
) -> MatrixIndices:
    """Remap indices to the submatrix of sorted `rows` and `columns`, dropping those outside it."""
    col_idx = np.searchsorted(columns, indices[1]).clip(max=len(columns) - 1)
    mask = columns[col_idx] == indices[1]
    col_idx = col_idx[mask]
    source_rows = indices[0][mask]
    row_idx = np.searchsorted(rows, source_rows).clip(max=len(rows) - 1)
    mask = rows[row_idx] == source_rows
    return row_idx[mask], col_idx[mask]
