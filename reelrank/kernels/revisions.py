"""Track the latest rating for each (user, movie) pair in streaming state."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

# For each (user, movie) key, the latest timestamp wins, with ties broken by the higher rating.
REVISION_DTYPE = np.dtype(
    [("userid", "i8"), ("movieid", "i8"), ("micros", "i8"), ("rating", "f8")]
)


def _get_latest_indices(revisions: np.ndarray) -> np.ndarray:
    """Return the index of each key's latest revision, taking the last of any exact duplicates."""
    order = np.lexsort([revisions[name] for name in reversed(REVISION_DTYPE.names)])
    users = revisions["userid"][order]
    movies = revisions["movieid"][order]
    is_last = np.ones(len(order), bool)
    is_last[:-1] = (users[1:] != users[:-1]) | (movies[1:] != movies[:-1])
    return order[is_last]


def _to_records(batch: pd.DataFrame) -> np.ndarray:
    return np.rec.fromarrays(
        [batch[name].to_numpy() for name in REVISION_DTYPE.names], REVISION_DTYPE
    )


def drop_superseded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest revision per key in each batch, to limit shuffle volume from hot keys."""
    for batch in batches:
        yield batch.iloc[_get_latest_indices(_to_records(batch))]


def revise(
    bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert incoming rows into a bucket's state and emit `raters` deltas per movie and rating."""
    stored = np.frombuffer(state.get[0] if state.exists else b"", REVISION_DTYPE)
    changed_batches, rater_deltas = [], []
    for batch in batches:
        combined = np.concatenate([_to_records(batch), stored])
        latest_indices = _get_latest_indices(combined)
        deltas = np.bincount(latest_indices, minlength=len(combined)) - (
            np.arange(len(combined)) >= len(batch)
        )
        changed_batches.append(combined[deltas != 0])
        rater_deltas.append(deltas[deltas != 0])
        stored = combined[latest_indices]
    state.update((stored.tobytes(),))
    changed = np.concatenate(changed_batches)
    columns = {name: changed[name] for name in ("movieid", "rating")}
    yield pd.DataFrame(columns | {"raters": np.concatenate(rater_deltas)})
