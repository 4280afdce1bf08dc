"""Build and solve the normal equations of many small ridge regressions in batches.

Each id's equations are one row of sums over its ratings. With x the opposite side's factor vector,
the row holds the upper triangle of the weighted x x^T, then target * x, then the rating count.
These rows are additive, so an id's ratings can be distributed across any number of tasks.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.kernels.arrays import as_lists, as_matrix, flatten_values

PAIRS_PER_STEP = 8192
SYSTEMS_PER_STEP = 1024
# Ids are bucketed by pair count and padded to equal length, by less than this factor.
MAX_PADDING_RATIO = 1.15
# Maximum number of movie-side running sums per task (32 MB).
SUMS_PER_TASK = 2**22


class GroupedRatings(NamedTuple):
    """A block's pairs grouped by user or movie, stacking ids with the same padded pair count."""

    ids: np.ndarray
    ratings: np.ndarray
    stacks: list[tuple]


class MovieFactors(NamedTuple):
    """Factors needed by a group of blocks, sorted by id, and the Gram matrix of all movies."""

    ids: np.ndarray
    vectors: np.ndarray
    gram: np.ndarray | None


class Ridge(NamedTuple):
    """Per-id ridge regression, with regularization scaled by the id's rating count.

    Setting `confidence` enables implicit feedback: observed pairs have target 1 with that weight,
    and all unobserved user-movie pairs have target 0 with weight 1.
    """

    rank: int
    regularization: float
    confidence: float | None = None

    @property
    def width(self) -> int:
        return self.rank * (self.rank + 1) // 2 + self.rank + 1

    def solve(self, equations: np.ndarray, gram: np.ndarray | None) -> np.ndarray:
        """Solve for one vector per row. Implicit feedback requires `gram`, the sum of all x x^T."""
        rank = self.rank
        upper = np.triu_indices(self.rank)
        packed_idx = np.empty((rank, rank), dtype=np.int64)
        packed_idx[upper] = packed_idx.T[upper] = np.arange(len(upper[0]))
        solutions = np.empty((len(equations), rank))
        for start in range(0, len(equations), SYSTEMS_PER_STEP):
            rows = equations[start : start + SYSTEMS_PER_STEP]
            lhs = rows.take(packed_idx, axis=1)
            rhs = rows[:, -rank - 1 : -1, None]
            if self.confidence is not None:
                lhs = gram + (self.confidence - 1) * lhs
                rhs = self.confidence * rhs
            lhs[:, np.arange(rank), np.arange(rank)] += (
                self.regularization * rows[:, -1:]
            )
            solutions[start : start + len(rows)] = np.linalg.solve(lhs, rhs)[:, :, 0]
        return solutions

    def fit(
        self, terms: np.ndarray, ratings: np.ndarray, gram: np.ndarray | None
    ) -> np.ndarray:
        """Compute the same vectors as `solve` directly from all of each id's per-pair terms.

        With fewer pairs than the rank, the dual system is smaller: X^T (X X^T + lambda I)^-1 y.
        """
        if self.confidence is not None:
            return self.solve(_build_normal_equations(terms, ratings), gram)
        x = terms[:, :, :-1]
        is_dual = terms.shape[1] < self.rank
        if is_dual:
            lhs = x @ x.transpose(0, 2, 1).copy()
            rhs = terms[:, :, -1:]
        else:
            products = terms.transpose(0, 2, 1) @ x
            lhs = products[:, :-1]
            rhs = products[:, -1, :, None]
        np.einsum("nii->ni", lhs)[:] += self.regularization * ratings[:, None]
        solutions = np.linalg.solve(lhs, rhs)[:, :, 0]
        return np.einsum("np,npd->nd", solutions, x) if is_dual else solutions


def pack(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Pack user-sorted `(userid, movieid, ratings, target)` rows into blocks of complete users."""
    buffer, num_rows = [], 0
    for batch in batches:
        user_ids = batch["userid"].to_numpy()
        last_user_start = np.searchsorted(user_ids, user_ids[-1])
        if num_rows + last_user_start >= block_size and last_user_start:
            yield _build_block([*buffer, batch[:last_user_start]])
            buffer = []
            num_rows = 0
            batch = batch[last_user_start:]
        buffer.append(batch)
        num_rows += len(batch)
    if buffer:
        yield _build_block(buffer)


def _build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Group pairs by user and by movie, and serialize both for reuse across iterations."""
    pairs = pa.Table.from_batches(batches)
    users = np.unique(pairs["userid"].to_numpy(), return_inverse=True)
    movies = np.unique(pairs["movieid"].to_numpy(), return_inverse=True)
    totals = pairs["ratings"].to_numpy(), pairs["target"].to_numpy()
    sides = _group_ratings(*users, movies[1], *totals), _group_ratings(
        *movies, users[1], *totals
    )
    serialized = pickle.dumps([tuple(side) for side in sides])
    return pa.record_batch({"sides": [serialized], "movies": as_lists(movies[0][None])})


def unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[GroupedRatings, GroupedRatings]]:
    """Deserialize each block into its ratings grouped by user and by movie."""
    for batch in batches:
        for block in batch["sides"]:
            by_user, by_movie = pickle.loads(block.as_buffer())
            yield GroupedRatings(*by_user), GroupedRatings(*by_movie)


def _group_ratings(
    ids: np.ndarray,
    group_idx: np.ndarray,
    other_idx: np.ndarray,
    ratings: np.ndarray,
    target: np.ndarray,
) -> GroupedRatings:
    """Build stacks of id indices with each pair's opposite-side row, mean rating and weight.

    Row indices are 1-based so that padding can point to a zero vector in row 0.
    """
    order = np.argsort(group_idx.astype(np.min_scalar_type(len(ids))), kind="stable")
    rows = np.append(other_idx[order] + 1, 0).astype(
        np.min_scalar_type(other_idx.max() + 1)
    )
    means = np.append((target / ratings)[order], 0)
    weights = np.append(ratings[order], 1)
    sizes = np.bincount(group_idx)
    starts = np.cumsum(sizes) - sizes
    size_buckets = np.ceil(np.log(sizes) / np.log(MAX_PADDING_RATIO))
    stacks = []
    for bucket in np.unique(size_buckets):
        bucket_members = np.flatnonzero(size_buckets == bucket)
        offsets = np.arange(sizes[bucket_members].max())
        chunk_size = max(1, PAIRS_PER_STEP // max(len(offsets), 8))
        for members in np.split(
            bucket_members, range(chunk_size, len(bucket_members), chunk_size)
        ):
            pair_idx = np.where(
                offsets < sizes[members, None], starts[members, None] + offsets, -1
            )
            scales = np.sqrt(weights[pair_idx]) if weights[pair_idx].max() > 1 else None
            stacks.append(
                (members, rows[pair_idx], _downcast_floats(means[pair_idx]), scales)
            )
    return GroupedRatings(ids, np.bincount(group_idx, ratings), stacks)


def _downcast_floats(values: np.ndarray) -> np.ndarray:
    """Downcast to float32 if the conversion is lossless."""
    downcast = values.astype(np.float32)
    return downcast if np.array_equal(values, downcast) else values


def get_ids_and_factors(movies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    movies = movies.sort_by("movieid")
    return movies["movieid"].to_numpy(), as_matrix(movies["features"])


def on_groups(
    batches: Iterable[pa.RecordBatch],
    step: Callable,
    ridge: Ridge,
    gram: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    """Apply `step` to each group: `movieid, features` rows followed by the blocks that use them.

    Only one group's factors are kept in memory. Its blocks and their results are streamed.
    """
    segments = (
        segment
        for _, segment in groupby(
            _split_batches_by_type(batches), lambda rows: rows["sides"][0].is_valid
        )
    )
    for factor_batches in segments:
        movies = MovieFactors(*_collect_factors(factor_batches, ridge.rank), gram)
        yield from step(next(segments), movies, ridge)
        del movies


def _split_batches_by_type(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains only factor rows or only block rows."""
    for batch in batches:
        is_block = batch["sides"].is_valid().to_numpy(zero_copy_only=False)
        boundaries = np.flatnonzero(np.diff(is_block, prepend=-1)).tolist()
        yield from (
            batch[start:stop] for start, stop in pairwise([*boundaries, len(batch)])
        )


def _collect_factors(
    batches: Iterable[pa.RecordBatch], rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like `get_ids_and_factors`, but fill the output per batch to avoid an intermediate copy."""
    batches = list(batches)
    ids = np.sort(np.concatenate([batch["movieid"].to_numpy() for batch in batches]))
    factors = np.empty((len(ids), rank))
    for batch in batches:
        factors[np.searchsorted(ids, batch["movieid"].to_numpy())] = as_matrix(
            batch["features"]
        )
    return ids, factors


def solve_users(
    blocks: Iterable[pa.RecordBatch], movies: MovieFactors, ridge: Ridge
) -> Iterator[pa.RecordBatch]:
    """Yield the `userid` and fitted `features` of every user in the blocks."""
    for by_user, by_movie in unpack_blocks(blocks):
        rated_idx = np.searchsorted(movies.ids, by_movie.ids)
        user_factors = _solve_factors(
            by_user, movies.vectors[rated_idx], ridge, movies.gram
        )
        yield pa.record_batch(
            {"userid": by_user.ids, "features": as_lists(user_factors)}
        )


def movie_shares(
    blocks: Iterable[pa.RecordBatch], movies: MovieFactors, ridge: Ridge
) -> Iterator[pa.RecordBatch]:
    """Solve the blocks' user factors and yield partial normal equations for each `movieid`.

    An aggregated row is several times wider than one pair's terms, so a movie's first few pairs are
    emitted as raw terms and only the rest are `summed`. A null-id row holds the user Gram matrix.
    """
    max_raw_pairs = ridge.width // (ridge.rank + 2)
    pair_counts = np.zeros(len(movies.ids), np.int64)
    slots = np.full(len(movies.ids), -1)
    sums = np.zeros((min(len(slots), SUMS_PER_TASK // ridge.width), ridge.width))
    next_slot = 0
    gram = np.zeros((ridge.rank, ridge.rank))
    for by_user, by_movie in unpack_blocks(blocks):
        rated_idx = np.searchsorted(movies.ids, by_movie.ids)
        user_factors = _solve_factors(
            by_user, movies.vectors[rated_idx], ridge, movies.gram
        )
        gram += user_factors.T @ user_factors
        table = np.pad(user_factors, ((1, 0), (0, 1)))
        for members, rows, means, scales in reversed(by_movie.stacks):
            movie_idx = rated_idx[members]
            terms = _build_weighted_terms(table, rows, means, scales)
            pair_counts[movie_idx] += np.count_nonzero(rows, axis=1)
            new_idx = movie_idx[
                (pair_counts[movie_idx] > max_raw_pairs) & (slots[movie_idx] < 0)
            ][: len(sums) - next_slot]
            slots[new_idx], next_slot = next_slot + np.arange(
                len(new_idx)
            ), next_slot + len(new_idx)
            if (
                rows.shape[1] <= max_raw_pairs
                and (emit_raw := slots[movie_idx] < 0).any()
            ):
                pair_idx = np.nonzero(emit_raw[:, None] & (rows > 0))
                ratings = (
                    np.ones(len(pair_idx[0]))
                    if scales is None
                    else scales[pair_idx] ** 2
                )
                values = np.column_stack([terms[pair_idx], ratings])
                yield _build_partials_batch(
                    movies.ids[movie_idx[pair_idx[0]]], values, summed=False
                )
                movie_idx = movie_idx[~emit_raw]
                terms = terms[~emit_raw]
                members = members[~emit_raw]
            equations = _build_normal_equations(terms, by_movie.ratings[members])
            has_slot = slots[movie_idx] >= 0
            sums[slots[movie_idx[has_slot]]] += equations[has_slot]
            if not has_slot.all():
                yield _build_partials_batch(
                    movies.ids[movie_idx[~has_slot]], equations[~has_slot]
                )
    buffered_idx = np.flatnonzero(slots >= 0)
    for start in range(0, len(buffered_idx), SYSTEMS_PER_STEP):
        movie_idx = buffered_idx[start : start + SYSTEMS_PER_STEP]
        yield _build_partials_batch(movies.ids[movie_idx], sums[slots[movie_idx]])
    if ridge.confidence is not None:
        yield _build_partials_batch(pa.nulls(1, pa.int64()), gram.reshape(1, -1))


def _build_partials_batch(
    ids: np.ndarray | pa.Array, values: np.ndarray, summed: bool = True
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "movieid": ids,
            "summed": np.full(len(ids), summed),
            "values": as_lists(values),
        }
    )


def solve_movies(
    shares: Iterable[pa.RecordBatch], ridge: Ridge
) -> Iterator[pa.RecordBatch]:
    """Solve each movie's `features` from `movie_shares` output sorted by `movieid`, nulls first."""
    gram = np.zeros((ridge.rank, ridge.rank))
    ids, sums = np.zeros(0, np.int64), np.zeros((0, ridge.width))

    def solve_batch(ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"movieid": ids, "features": as_lists(ridge.solve(sums, gram))}
        )

    chunk_size = 2 * SYSTEMS_PER_STEP
    for rows in (
        batch[start : start + chunk_size]
        for batch in shares
        for start in range(0, len(batch), chunk_size)
    ):
        num_gram_rows = rows["movieid"].null_count
        gram += (
            flatten_values(rows["values"][:num_gram_rows])
            .reshape(-1, *gram.shape)
            .sum(axis=0)
        )
        rows = rows[num_gram_rows:]
        summed = rows.filter(rows["summed"])
        raw = rows.filter(pc.invert(rows["summed"]))
        terms = flatten_values(raw["values"]).reshape(-1, 1, ridge.rank + 2)
        partials = [sums, flatten_values(summed["values"]).reshape(-1, ridge.width)]
        partials = np.vstack(
            [*partials, _build_normal_equations(terms[:, :, :-1], terms[:, 0, -1])]
        )
        group_keys = np.concatenate(
            [ids, summed["movieid"].to_numpy(), raw["movieid"].to_numpy()]
        )
        ids, group_keys = np.unique(group_keys, return_inverse=True)
        flat_idx = group_keys[:, None] * ridge.width + np.arange(ridge.width)
        sums = np.bincount(flat_idx.ravel(), partials.ravel()).reshape(-1, ridge.width)
        # Carry over the last movie, since its rows may continue in the next chunk.
        if len(ids) > 1:
            yield solve_batch(ids[:-1], sums[:-1])
        ids, sums = ids[-1:], sums[-1:]
    yield solve_batch(ids, sums)


def _solve_factors(
    side: GroupedRatings,
    fixed_factors: np.ndarray,
    ridge: Ridge,
    gram: np.ndarray | None,
) -> np.ndarray:
    """Solve the factors for each id on one side, holding the opposite side's factors fixed."""
    table = np.pad(fixed_factors, ((1, 0), (0, 1)))
    factors = np.empty((len(side.ids), ridge.rank))
    for members, *pair_arrays in side.stacks:
        factors[members] = ridge.fit(
            _build_weighted_terms(table, *pair_arrays), side.ratings[members], gram
        )
    return factors


def _build_weighted_terms(
    table: np.ndarray, rows: np.ndarray, means: np.ndarray, scales: np.ndarray | None
) -> np.ndarray:
    """Return `[x, mean rating] * sqrt(weight)` for each id and pair in a stack."""
    terms = table.take(rows, axis=0)
    terms[:, :, -1] = means
    if scales is not None:
        terms *= scales[:, :, None]
    return terms


def _build_normal_equations(terms: np.ndarray, ratings: np.ndarray) -> np.ndarray:
    rank = terms.shape[2] - 1
    row, column = np.divmod(np.arange((rank + 1) * rank), rank)
    products = (terms.transpose(0, 2, 1) @ terms[:, :, :rank]).reshape(
        len(terms), len(row)
    )
    selected_idx = np.flatnonzero((row <= column) | (row == rank))
    return np.column_stack([products.take(selected_idx, axis=1), ratings])
