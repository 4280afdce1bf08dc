"""Store compaction, so that read cost scales with data size rather than write history."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from reelrank.filesystem import HadoopPath
from reelrank.runtime import get_partition_count
from reelrank.sources.changes import get_changelog_table_name
from reelrank.sources.store import Store, Update

TARGET_FILE_BYTES = 128 * 2**20


def compact(
    store: Store, tables: Iterable[str] | None = None, min_changelog_ratio: float = 0
) -> None:
    """Apply pending changelogs and compact small files in `tables` (all tables by default).

    Table contents and applied job labels are preserved. Folders with large enough files are
    skipped, so rerunning is a no-op. Loads and streams may run concurrently. A changelog smaller
    than `min_changelog_ratio` of its table is compacted but not applied, avoiding a table rewrite.
    """
    with store.update() as update:

        def get_folder_sizes(table: str) -> dict[str, tuple[int, int]]:
            paths = {folder: store.path_of(folder) for folder in update.folders(table)}
            return {
                folder: HadoopPath(store.spark, path).size()
                for folder, path in paths.items()
            }

        for table in update.tables() if tables is None else tables:
            base_sizes, changelog_sizes = get_folder_sizes(table), get_folder_sizes(
                get_changelog_table_name(table)
            )
            keys = update.keys(table)
            if changelog_sizes and _sum_folder_bytes(
                changelog_sizes
            ) >= min_changelog_ratio * _sum_folder_bytes(base_sizes):
                merged = _repartition_for_write(
                    update.read(table),
                    _sum_folder_bytes(base_sizes | changelog_sizes),
                    keys,
                )
                update.rewrite(table, list(base_sizes), merged)
                update.rewrite(
                    get_changelog_table_name(table), list(changelog_sizes), None
                )
            else:
                _compact_small_files(update, table, base_sizes, keys)
                _compact_small_files(
                    update, get_changelog_table_name(table), changelog_sizes, keys
                )


def _compact_small_files(
    update: Update,
    table: str,
    folder_sizes: dict[str, tuple[int, int]],
    keys: list[str],
) -> None:
    candidates = {
        name: size
        for name, size in folder_sizes.items()
        if size[0] < size[1] * TARGET_FILE_BYTES / 4
    }
    # Every folder also contains a marker file, and one extra file does not justify a rewrite.
    if (
        sum(file_count for _, file_count in candidates.values())
        > get_partition_count(_sum_folder_bytes(candidates), TARGET_FILE_BYTES) + 2
    ):
        df = update.stored(table, list(candidates))
        update.rewrite(
            table,
            list(candidates),
            _repartition_for_write(df, _sum_folder_bytes(candidates), keys),
        )


def _sum_folder_bytes(folder_sizes: dict[str, tuple[int, int]]) -> int:
    return sum(size for size, _ in folder_sizes.values())


def _repartition_for_write(df: DataFrame, size: int, keys: list[str]) -> DataFrame:
    """Repartition to the target file size, sorting partitions by any `keys` for data skipping."""
    repartitioned = df.repartition(get_partition_count(size, TARGET_FILE_BYTES))
    return repartitioned.sortWithinPartitions(keys) if keys else repartitioned
