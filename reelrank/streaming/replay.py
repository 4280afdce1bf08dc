"""Backfill a streaming job from the stored rating history."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from reelrank.runtime import map_concurrently, allocate_scratch_folder
from reelrank.streaming.batches import FileStreamSource


def replay_history(
    history: DataFrame,
    start_query: Callable[[FileStreamSource], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay the full history through a job in `loaded_at` order, in roughly equal-sized batches.

    The job is restarted for each batch and resumes from its checkpoint.
    """
    spark = history.sparkSession
    staging_folder = allocate_scratch_folder(spark, "arrivals")
    quantiles = [
        batch_number / num_batches for batch_number in range(1, num_batches + 1)
    ]
    upper_bounds = history.agg(
        percentile_approx(unix_micros("loaded_at"), quantiles, 100)
    ).first()[0]
    time_ranges = list(pairwise([None, *sorted(set(upper_bounds or []))[:-1], None]))

    def stage_batch(batch_index: int) -> str:
        (lower_bound, upper_bound), batch_df = time_ranges[batch_index], history
        if lower_bound is not None:
            batch_df = batch_df.filter(f"loaded_at > timestamp_micros({lower_bound})")
        if upper_bound is not None:
            batch_df = batch_df.filter(f"loaded_at <= timestamp_micros({upper_bound})")
        batch_df.drop("loaded_at").write.parquet(
            f"{staging_folder.location}/_load-{batch_index}"
        )
        return f"load-{batch_index}"

    try:
        for batch_name in map_concurrently(spark, stage_batch, range(len(time_ranges))):
            staging_folder.reveal(batch_name)
            start_query(FileStreamSource(staging_folder.location)).awaitTermination()
    finally:
        staging_folder.remove()
