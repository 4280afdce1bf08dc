"""Ranking and running totals that avoid sorting a large table or group in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from reelrank.operators.joins import Lookup
from reelrank.runtime import checkpoint, checkpoint_with_metrics, get_partition_count

ROWS_PER_RANGE = 1_000_000


def get_top_k_per_group(
    df: DataFrame,
    group_keys: list[str],
    order: list[Column | str],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the top `k` rows per group, with a 1-based row number in the column `place`.

    Spark also applies the window group limit before the shuffle, so even a skewed group shuffles
    at most `k` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn(place, row_number).filter(col(place) <= k)


def with_running_totals(
    df: DataFrame, order: list[Column | str], **value_columns: Column
) -> DataFrame:
    """Add an inclusive cumulative sum, ordered by `order`, for each of `value_columns`.

    Rows are counted and range-partitioned. Each partition computes its own cumulative sums,
    which are then offset by the totals of the preceding partitions.
    """
    partitioned, stats = checkpoint_with_metrics(df.withColumn("range", lit(0)))
    num_partitions = get_partition_count(stats["rows"], ROWS_PER_RANGE)
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = {
        name: F.sum(column).over(running_window)
        for name, column in value_columns.items()
    }
    if num_partitions == 1:
        return partitioned.withColumns(local_totals).drop("range")

    partitioned = checkpoint(
        partitioned.repartitionByRange(num_partitions, *order).withColumn(
            "range", spark_partition_id()
        )
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = [
        coalesce(F.sum(F.sum(column)).over(preceding_window), lit(0)).alias(
            f"{name}_before"
        )
        for name, column in value_columns.items()
    ]
    global_totals = {
        name: total + col(f"{name}_before") for name, total in local_totals.items()
    }
    return (
        Lookup(partitioned.groupBy("range").agg(*offsets), "range")
        .join(partitioned)
        .withColumns(global_totals)
        .select(*df.columns, *value_columns)
    )
