from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reelrank.llm.flow import STEPS_PER_EPOCH, allocate_with_caps, solve_min_cost_flow
from reelrank.llm.mixing import Mixture, mix
from tests.llm.corpus import add_conflicting_columns, keeps_clutter, table

TOKEN_COUNT_SCHEMA = "doc_id bigint, tokens bigint, sources array<string>"


def compute_allocation_cost(sizes, allocation):
    """Sum the token costs, where each cost is the step at which the token first becomes available."""
    steps = (
        -(-token * STEPS_PER_EPOCH // size)
        for size, count in zip(sizes, allocation)
        for token in range(1, count + 1)
    )
    return sum(steps)


def is_allocation_feasible(allocation, group_sources, quotas):
    """Check that no subset of groups supplies more than the combined quota of its sources."""
    subsets = (
        subset
        for n in range(len(allocation))
        for subset in combinations(range(len(allocation)), n + 1)
    )
    return all(
        sum(allocation[g] for g in subset)
        <= sum(quotas[s] for s in {s for g in subset for s in group_sources[g]})
        for subset in subsets
    )


@settings(deadline=None, database=None)
@given(
    groups=st.lists(
        st.tuples(st.integers(0, 3), st.sets(st.integers(0, 2))), max_size=3
    ),
    quotas=st.lists(st.integers(0, 6), min_size=3, max_size=3),
)
def test_solver_finds_min_cost_max_flow(groups, quotas):
    sizes = [size for size, _ in groups]
    group_sources = [sorted(sources) for _, sources in groups]
    flows = solve_min_cost_flow(sizes, group_sources, quotas, max_epochs=2)
    assert all(
        0 <= sum(flow.get(s, 0) for flow in flows) <= quotas[s] for s in range(3)
    )
    candidates = product(*(range(2 * size + 1) for size in sizes))
    optimum = min(
        (-sum(c), compute_allocation_cost(sizes, c))
        for c in candidates
        if is_allocation_feasible(c, group_sources, quotas)
    )
    allocation = [sum(flow.values()) for flow in flows]
    assert (-sum(allocation), compute_allocation_cost(sizes, allocation)) == optimum


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_with_caps(100, [5, 2, 1, 1, 0], [10, 40, 99, 99, 99]) == [
        10,
        40,
        25,
        25,
        0,
    ]
    assert allocate_with_caps(100, [1, 1], [0, 30]) == [0, 30]


def test_overlapping_sources_meet_targets_with_edge_case_rows(spark):
    source_lists = [["web"]] * 6 + [["web", "books", "web"], ["books", None], [None]]
    input_rows = [(n, 1 + n % 50, source_lists[n % 9]) for n in range(3000)]
    input_rows += [(None, 9, ["rare"])] * 2 + [
        (-1, None, ["web"]),
        (-2, -5, ["web"]),
        (-3, 0, ["rare"]),
    ]
    input_rows += [(-4, 7, None), (-5, 7, []), (-6, 7, ["unweighted"])]
    mixture = Mixture({"web": 2, "books": 5, None: 1, "rare": 2}, total=64_054)

    def run_mix(rows):
        documents = add_conflicting_columns(
            table(spark, rows, TOKEN_COUNT_SCHEMA), "copies"
        )
        return mix(documents, mixture, col("tokens"), col("sources")).collect()

    actual = run_mix(input_rows)
    routes = {}
    sampled_tokens = Counter()
    routed_tokens = Counter()
    for row in actual:
        routes[source_set := frozenset(row.sources or [])] = row.routes
        sampled_tokens[source_set] += row.copies * (row.tokens or 0)
    for source_set, group_routes in routes.items():
        assert sampled_tokens[source_set] == pytest.approx(
            sum(route.tokens for route in group_routes), abs=25
        )
        routed_tokens.update(
            {(route.source, route.target): route.tokens for route in group_routes}
        )
    expected = {"rare": 54, "web": 16_000, "books": 40_000, None: 8000, "unweighted": 0}
    assert routed_tokens == {pair: pair[1] for pair in expected.items()}
    assert {row.copies for row in actual if (row.doc_id or 0) < 0} == {0}
    assert {row.copies for row in actual if row.sources == ["web"]} == {0, 1}
    assert max(row.copies for row in actual) == 3 and all(map(keeps_clutter, actual))
    assert sorted(map(str, run_mix(input_rows[::-1]))) == sorted(map(str, actual))
