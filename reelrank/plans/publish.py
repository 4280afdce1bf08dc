"""Jobs that publish nested recommendation lists, one run at a time."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from reelrank.operators.catalog import with_title
from reelrank.operators.lists import (
    build_catalog_lookup,
    flatten,
    merge_latest_lists,
    to_serving_rows,
)
from reelrank.runtime import ScratchTable, releasing_scratch
from reelrank.sources.store import Store

SERVING_SCHEMA = "userid bigint, place int, movieid bigint, rating float, run_at timestamp, title string"


def iter_runs(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame per `run_at`, oldest first, collecting only timestamps to the driver."""
    run_timestamps = df.select(unix_micros("run_at")).distinct().collect()
    for (micros,) in sorted(run_timestamps):
        yield df.filter(col("run_at") == timestamp_micros(lit(micros)))


def append_runs(store: Store, recommendations: DataFrame) -> None:
    """Flatten each run and append it to the `recommendations` table."""
    store.append_each("recommendations", map(flatten, iter_runs(recommendations)))


@releasing_scratch
def append_titled_runs(
    store: Store, recommendations: DataFrame, movies: DataFrame
) -> None:
    """Join each run to the catalog and append it to `recommendationstitle`."""
    catalog_lookup = build_catalog_lookup(movies)
    runs_with_titles = (
        catalog_lookup.join(flatten(run)) for run in iter_runs(recommendations)
    )
    store.append_each("recommendationstitle", runs_with_titles)


@releasing_scratch
def serve_runs(store: Store, recommendations: DataFrame, movies: DataFrame) -> None:
    """Upsert each run into `serving`, which holds each user's latest list with at least one movie.

    Publishing is idempotent and independent of run order.
    """
    # Sorted Parquet lets each run's scan skip the rows of the other runs.
    runs_with_titles = ScratchTable(
        with_title(to_serving_rows(recommendations), movies).sortWithinPartitions(
            "run_at"
        )
    )
    for run in iter_runs(runs_with_titles.frame):
        with store.update() as update:
            update.replace(
                "serving",
                merge_latest_lists(update.read("serving", SERVING_SCHEMA), run),
            )
