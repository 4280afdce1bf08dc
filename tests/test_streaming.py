"""Tests that streaming output is unaffected by batching, restarts and replays."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.dataset
import pyarrow.parquet
import pytest
from reelrank.queries import streams
from reelrank.streaming import figures, recommend
from tests import brute_force as plain
from tests.compare import assert_same_table, rows
from tests.files import RATING_HEADER, write_file


def write_input_file(input_dir, kind, name, ids):
    """Write one movie or rating per ID, using a rating's ID as its user, movie and week number."""
    week = 7 * 24 * 3600
    if kind == "movies":
        write_file(input_dir / name, "".join(f"{n}::Title::Drama\n" for n in ids))
    elif kind == "ratings":
        write_file(
            input_dir / name,
            RATING_HEADER + "".join(f"{n},{n},4,{n * week}\n" for n in ids),
        )
    else:
        input_dir.mkdir(exist_ok=True)
        times = pa.array([n * week * 10**6 for n in ids], pa.timestamp("us", "UTC"))
        table = pa.table(
            {"userid": ids, "movieid": ids, "rating": [4.0] * len(ids), "ts": times}
        )
        pyarrow.parquet.write_table(table, input_dir / name)


def test_streaming_refresh_matches_batch_recommendations(spark, odd_dir):
    ratings = plain.filter_finite(plain.table(odd_dir, "ratings"))
    movies = plain.load_saved_factors(odd_dir, "movie")
    users = plain.solve_als_half_step(ratings, "userid", movies)
    actual = streams.stream_refresh_recommendations(spark, odd_dir).toArrow()
    expected = plain.recommend_top_k(users, movies, plain.build_adjacency_sets(ratings))
    assert_same_table(actual, pa.Table.from_pandas(expected, actual.schema))
