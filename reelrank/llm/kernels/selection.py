"""Select whole documents to fill a token budget."""

import numpy as np
import pyarrow as pa


def fill_gap(candidates: pa.Table) -> pa.Table:
    """Greedily select documents in `draw` order while their total `size` fits the `gap` budget.

    After the first document that does not fit, any later ones that do are added as fillers. The
    smallest skipped document is also added if overshooting gives less error than undershooting.
    """
    candidates = candidates.sort_by("draw")
    draws = candidates["draw"].to_pylist()
    sizes = candidates["size"].to_pylist()
    remaining_tokens = candidates["gap"][0].as_py()
    prefix_length = int(np.searchsorted(np.cumsum(sizes), remaining_tokens, "right"))
    remaining_tokens -= sum(sizes[:prefix_length])
    fillers, skipped = [], []
    for draw, size in zip(draws[prefix_length:], sizes[prefix_length:]):
        if size <= remaining_tokens:
            fillers.append(draw)
            remaining_tokens -= size
        else:
            skipped.append((size, draw))
    if skipped and min(skipped)[0] < 2 * remaining_tokens:
        fillers.append(min(skipped)[1])
    return pa.table(
        {
            "pattern": candidates["pattern"][:1],
            "last_draw": [draws[prefix_length - 1] if prefix_length else draws[0] - 1],
            "fillers": pa.array([fillers], pa.list_(pa.int64())),
        }
    )
