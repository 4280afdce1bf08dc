"""Tests that sketch estimates stay within their stated error bounds."""

import numpy as np
import pytest

from reelrank.operators.sketches import (
    estimate_distinct_raters,
    build_monthly_audience_sketches,
)
from reelrank.queries import reports
from reelrank.queries.shared_sql import GENRES, to_utc_sql
from reelrank.sources.tables import read_tables
from tests import brute_force as plain
from tests.compare import rows, run_sql

EXACT_AUDIENCES_SQL = f"""
SELECT genre, period, count(*) AS ratings, count(DISTINCT userid) AS raters
FROM (SELECT *, unnest([month, month[:4], 'all']) AS period
      FROM (SELECT *, strftime({to_utc_sql("ts")}, '%Y-%m') AS month FROM ratings WHERE ts IS NOT NULL))
JOIN {GENRES} USING (movieid) GROUP BY ALL ORDER BY ALL
"""


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir", "large_dir"])
def test_distinct_raters(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    approx = rows(reports.approx_distinct_raters(spark, data_dir))
    exact = [
        tuple(row.values())
        for row in run_sql(data_dir, EXACT_AUDIENCES_SQL).to_pylist()
    ]
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert all(abs(a[3] - b[3]) <= max(2, 0.05 * b[3]) for a, b in zip(approx, exact))


def test_merging_overlapping_sketches_preserves_distinct_counts(spark, large_dir):
    ratings, movies = read_tables(spark, large_dir, "ratings", "movies")
    full_sketches = build_monthly_audience_sketches(ratings, movies)
    overlapping = build_monthly_audience_sketches(
        ratings.filter("loaded_at > '2023-06-15'").repartition(5), movies
    )
    columns = "genre", "period", "raters"
    merged = estimate_distinct_raters(overlapping.union(full_sketches))
    assert rows(merged, *columns) == rows(
        estimate_distinct_raters(full_sketches), *columns
    )


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_activity_quantiles(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    ratings = plain.table(data_dir, "ratings")
    quantiles = rows(reports.approx_activity_quantiles(spark, data_dir))
    assert [row[1] for row in quantiles] == [10, 25, 50, 75, 90, 99, 100] * 2
    for side, percentile, num_ids, estimate in quantiles:
        counts = np.sort(ratings[f"{side}id"].value_counts())
        ranks = np.flatnonzero(counts == estimate) + 1
        assert num_ids == len(counts)
        assert np.abs(ranks - percentile * num_ids / 100).min() <= 0.001 * num_ids + 1
        assert percentile < 100 or estimate == counts[-1]
