"""Merge-on-read support for updating a few keys without rewriting the whole table.

A job appends its changes to a changelog table, tagged with the version it read. Readers apply them
to the base table using the table's merge strategy until compaction persists the merged result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank

from reelrank.operators.counters import (
    MOVIE_COUNTER_COLUMNS,
    add_movie_totals,
    merge_totals,
    with_counters,
)

VERSION_COLUMN = "_version"


def get_changelog_table_name(table: str) -> str:
    return f"{table}.changes"


def _add(stored: DataFrame, changes: DataFrame, *keys: str) -> DataFrame:
    return merge_totals(
        stored.drop(VERSION_COLUMN), changes.drop(VERSION_COLUMN), *keys
    )


def _replace(stored: DataFrame, changes: DataFrame, *keys: str) -> DataFrame:
    version_rank = rank().over(Window.partitionBy(*keys).orderBy(desc(VERSION_COLUMN)))
    ranked_df = stored.unionByName(changes).withColumn(VERSION_COLUMN, version_rank)
    latest_df = ranked_df.filter(col(VERSION_COLUMN) == 1).drop(VERSION_COLUMN)
    return latest_df.dropna(
        "all", subset=[name for name in latest_df.columns if name not in keys]
    )


def _merge_movie_counters(
    stored: DataFrame, changes: DataFrame, *keys: str
) -> DataFrame:
    catalog_df = with_counters(stored).unionByName(changes.filter("ratings IS NULL"))
    versions_df = with_counters(catalog_df.select(*keys, VERSION_COLUMN))
    deltas_df = merge_totals(
        versions_df, changes.select(versions_df.columns), *keys, VERSION_COLUMN
    )
    version_window = Window.partitionBy(*keys).orderBy(desc(VERSION_COLUMN))
    cumulative_df = deltas_df.withColumns(
        {name: F.sum(name).over(version_window) for name in MOVIE_COUNTER_COLUMNS}
    )
    return add_movie_totals(catalog_df, cumulative_df).drop(VERSION_COLUMN)


# `add`: add the non-key values to the matching row, inserting the row if it does not exist.
# `replace`: overwrite all rows with the same key. A key-only row is a tombstone that deletes them.
# `count`: used for the catalog. A row without counters inserts a new entry; a row with counters
# increments the movie's entries that exist as of that version.
MERGE_STRATEGIES = {"add": _add, "replace": _replace, "count": _merge_movie_counters}


def fold(stored: DataFrame, changes: DataFrame, rule: str, *keys: str) -> DataFrame:
    """Merge `changes` into `stored` using `rule`. Key filters are pushed down to both scans."""
    merged_df = MERGE_STRATEGIES[rule](
        stored.withColumn(VERSION_COLUMN, lit(-1)), changes, *keys
    )
    return merged_df.select(changes.drop(VERSION_COLUMN).columns)
