"""Skew-aware joins between a large table and a lookup table with one or a few rows per key."""

import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, NumericType, StringType

from reelrank.runtime import checkpoint_with_metrics

BROADCAST_BYTES = 64 * 2**20
MAX_SALTED_KEYS = 1000
KEY_SAMPLE_SHARE = 0.01
# A stream cannot be sampled for hot keys up front, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 16

_ROW_OVERHEAD_BYTES = 32


class Lookup:
    """A lookup table that is checkpointed and sized once, then reused across joins.

    Tables up to `BROADCAST_BYTES` are broadcast to avoid a shuffle. Larger tables use a salted
    shuffle join: the left side's hot keys are spread across tasks, and the matching lookup rows
    are replicated for each salt. Setting `may_broadcast=False` forces the salted join.
    Any extra `metrics` are computed in the same pass and exposed in `measured`.
    """

    def __init__(
        self,
        table: DataFrame,
        *keys: str,
        may_broadcast: bool = True,
        **metrics: Column,
    ):
        self.keys = list(keys)
        self.table, stats = checkpoint_with_metrics(
            table, bytes=F.sum(_estimate_row_bytes(table)), **metrics
        )
        self.rows, self.measured = stats["rows"], stats
        self.is_small = may_broadcast and (stats["bytes"] or 0) <= BROADCAST_BYTES

    def keyed_by(self, *keys: str) -> "Lookup":
        """Return a lookup over the same table with different join keys."""
        rekeyed = copy.copy(self)
        rekeyed.keys = list(keys)
        return rekeyed

    def join(
        self, df: DataFrame, how: str = "inner", hot_key_hashes: list[int] | None = None
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join with `df` on the left.

        If the hot keys are known, pass their `xxhash64` as `hot_key_hashes` to skip sampling.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a lookup cannot do a {how} join")
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        return self._salted_join(df, how, hot_key_hashes)

    def _salted_join(
        self, df: DataFrame, how: str, hot_key_hashes: list[int] | None
    ) -> DataFrame:
        key_hash = xxhash64(*self.keys)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if df.isStreaming:
            num_salts = lit(STREAM_SALT_BUCKETS)
        else:
            is_hot = key_hash.isin(
                _sample_hot_keys(df, key_hash)
                if hot_key_hashes is None
                else hot_key_hashes
            )
            num_salts = when(is_hot, num_partitions).otherwise(1)
        # The partition id spreads duplicate rows across salts and is stable across task retries.
        hashable_columns = [
            _quote_identifier(name) for name, dtype in df.dtypes if "map<" not in dtype
        ]
        salt = pmod(F.hash(spark_partition_id(), *hashable_columns), num_salts)
        salt_column = _get_unique_column_name("salt", df, self.table)
        replicated = self.table.withColumn(
            salt_column, explode(sequence(lit(0), num_salts - 1))
        )
        return (
            df.withColumn(salt_column, salt)
            .join(replicated, [*self.keys, salt_column], how)
            .drop(salt_column)
        )


def _get_unique_column_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sample_hot_keys(df: DataFrame, key_hash: Column) -> list[int]:
    """Return the most frequent key hashes in a sample. They affect partitioning, not results."""
    sample = df.select(key_hash.alias("value")).sample(KEY_SAMPLE_SHARE, seed=0)
    counts = sample.groupBy("value").count().filter("count > 1")
    return [row.value for row in counts.orderBy(desc("count")).take(MAX_SALTED_KEYS)]


def _estimate_row_bytes(table: DataFrame) -> Column:
    size_exprs = [
        _build_value_size_sql(_quote_identifier(field.name), field.dataType)
        for field in table.schema
    ]
    return expr(" + ".join([f"{_ROW_OVERHEAD_BYTES}L", *size_exprs]))


def _build_value_size_sql(value_sql: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"8 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"24 + 8 * coalesce(array_size({value_sql}), 0)"
    if kind.typeName() in ("array", "map", "struct"):
        return f"24 + 2 * coalesce(octet_length(to_json({value_sql})), 0)"
    return "8"
