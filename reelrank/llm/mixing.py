"""Weighted mixing of potentially overlapping sources.

Token counts are aggregated by membership pattern: the set of sources a document belongs to. A
min-cost flow allocates each pattern's tokens to the source quotas while minimizing repetition. Each
pattern then contributes all its documents per full epoch, plus a seeded sample for the remainder.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelrank.llm.columns import unwrap_row, wrap_row
from reelrank.llm.flow import allocate_with_caps, solve_min_cost_flow
from reelrank.llm.kernels.selection import fill_gap
from reelrank.operators.joins import Lookup
from reelrank.runtime import ScratchScope, checkpoint

# The flow network has one node per pattern and is solved on the driver.
MAX_PATTERNS = 500_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

_PLAN_SCHEMA = """pattern array<string>, buckets bigint, epochs bigint, remainder bigint,
    routes array<struct<source: string, source_size: bigint, target: double, tokens: bigint>>"""


@dataclass(frozen=True)
class Mixture:
    """Mixing configuration: a budget of `total` tokens (default: corpus size) split by `weights`.

    `weights` may also be a function that receives the observed sources in code-point order, nulls
    last. Sources without a weight get no tokens. No document is used more than `max_epochs` times,
    so each target is capped at that multiple of its source's size and the excess is redistributed
    to the other sources.
    """

    weights: Weights
    total: int | None = None
    max_epochs: int = 3
    seed: int = 42


def mix(
    documents: DataFrame, mixture: Mixture, size: Column, sources: Column
) -> DataFrame:
    """Add each document's number of sampled `copies` and its membership pattern's `routes`.

    `size` is the document's token count and `sources` is the array of sources it belongs to. Each
    route holds one source's `source_size`, its `target` and the `tokens` allocated to it from the
    pattern. Documents are never split, so a pattern can deviate from its allocation by up to half
    a document. If overlapping sources cannot all meet their targets, those that sort last are
    underfilled.

    A null source is treated as a regular source; a null or empty array means no sources. Null or
    negative sizes count as 0, and documents of size 0 are never sampled. Rows with the same
    `doc_id`, size and sources are all counted and get the same number of copies.
    """
    token_count = greatest(size.cast("bigint"), lit(0))
    pattern = array_sort(
        array_distinct(coalesce(sources, array()).cast("array<string>"))
    )
    df = wrap_row(documents, size=token_count, pattern=pattern)
    df = df.withColumn("draw", xxhash64(lit(mixture.seed), "row.doc_id", "size"))
    with ScratchScope() as scope:
        sizes_df = checkpoint(df.drop("row"))
        plan_array = pa.array(
            _build_sampling_plan(_collect_patterns(sizes_df), mixture),
            to_arrow_type(DataType.fromDDL(_PLAN_SCHEMA)),
        )
        plan = documents.sparkSession.createDataFrame(
            pa.Table.from_struct_array(plan_array)
        )
        plan = Lookup(plan.coalesce(1), "pattern")
        selections = scope.keep(
            plan.table.join(_sample_partial_epochs(sizes_df, plan), "pattern", "left")
        )
    in_partial_epoch = expr(
        "coalesce(draw <= last_draw OR array_contains(fillers, draw), false)"
    )
    copies = when(
        col("size") > 0, col("epochs") + in_partial_epoch.cast("int")
    ).otherwise(0)
    return unwrap_row(
        Lookup(selections, "pattern").join(df), copies=copies, routes=col("routes")
    )


def repeat(mixed_df: DataFrame) -> DataFrame:
    """Explode each document into `copies` rows, numbered from 1 in `epoch`."""
    sampled_df = mixed_df.filter("copies > 0")
    return sampled_df.withColumn("epoch", explode(sequence(lit(1), "copies")))


def _collect_patterns(sizes_df: DataFrame) -> list[Row]:
    pattern_totals = sizes_df.groupBy("pattern").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    patterns = pattern_totals.take(MAX_PATTERNS + 1)
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(
            f"the sources overlap in more than {MAX_PATTERNS} ways; merge some"
        )
    return sorted(patterns, key=lambda row: list(map(_nulls_last_key, row.pattern)))


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _build_sampling_plan(patterns: list[Row], mixture: Mixture) -> list[tuple]:
    """Return `_PLAN_SCHEMA` rows: each pattern's allocation as full `epochs` and a `remainder`."""
    source_sizes: Counter[Source] = Counter()
    for row in patterns:
        source_sizes.update(dict.fromkeys(row.pattern, row.size))
    sources = sorted(source_sizes, key=_nulls_last_key)
    weights = mixture.weights(sources) if callable(mixture.weights) else mixture.weights
    if mixture.max_epochs < 1 or min([mixture.total or 0, *weights.values()]) < 0:
        raise ValueError("needs at least one epoch, and no negative weight or total")
    pattern_sizes = [row.size for row in patterns]
    targets = allocate_with_caps(
        sum(pattern_sizes) if mixture.total is None else mixture.total,
        [weights.get(source, 0) for source in sources],
        [mixture.max_epochs * source_sizes[source] for source in sources],
    )
    source_to_index = {source: index for index, source in enumerate(sources)}
    memberships = [
        [source_to_index[source] for source in row.pattern] for row in patterns
    ]
    flows = solve_min_cost_flow(
        pattern_sizes, memberships, list(map(round, targets)), mixture.max_epochs
    )
    return [
        (
            row.pattern,
            max(1, isqrt(row.rows) // 16),
            *divmod(sum(flow.values()), max(row.size, 1)),
            [
                (sources[i], source_sizes[sources[i]], targets[i], tokens)
                for i, tokens in flow.items()
            ],
        )
        for row, flow in zip(patterns, flows)
    ]


def _sample_partial_epochs(sizes_df: DataFrame, plan: Lookup) -> DataFrame:
    """Sample documents for each `pattern`'s remainder: draws up to `last_draw`, plus `fillers`.

    To avoid sorting a whole pattern, draws are range-bucketed and a cumulative sum locates the
    bucket containing the cutoff. Both the bucket count and the rows per bucket grow only with the
    square root of the pattern's document count.
    """
    df = plan.join(sizes_df.filter("size > 0")).filter("remainder > 0")
    df = df.withColumn("bucket", expr("((draw >> 32) + 2147483648) * buckets >> 32"))
    bucket_totals = df.groupBy("pattern", "bucket", "remainder").agg(
        F.sum("size").alias("tokens")
    )
    running_total = F.sum("tokens").over(
        Window.partitionBy("pattern").orderBy("bucket")
    )
    gaps = bucket_totals.withColumn(
        "gap", col("remainder") - running_total + col("tokens")
    )
    cutoff_buckets = gaps.filter("gap BETWEEN 1 AND tokens").select(
        "pattern", "bucket", "gap"
    )
    return (
        Lookup(cutoff_buckets, "pattern", "bucket")
        .join(df)
        .groupBy("pattern", "gap", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("pattern")
        .applyInArrow(
            fill_gap, "pattern array<string>, last_draw bigint, fillers array<bigint>"
        )
    )
