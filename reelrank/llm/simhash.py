"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, 2012).

Fingerprints within a small Hamming distance are even closer in at least one segment. Each segment
is therefore indexed in its own hash table, which is probed with a small Hamming ball around every
stored value. Candidates are then verified on all 64 bits. The search is exact.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from reelrank.llm.columns import document_key, map_texts, unwrap_row, wrap_row
from reelrank.llm.kernels import simhash as kernel
from reelrank.operators.connectivity import find_component_roots
from reelrank.operators.joins import Lookup
from reelrank.runtime import ScratchScope, checkpoint

# To limit skew, buckets with more fingerprints than this are split into blocks across tasks.
BLOCK_SIZE = 256


@dataclass(frozen=True)
class SimHash:
    """SimHash fingerprinting and search parameters.

    `segments` only affects cost: fewer mean larger Hamming balls, more mean larger buckets.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segments: int = 3

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 2 <= self.segments <= 64
        ):
            raise ValueError(
                f"needs a shingle length, a distance and 2 to 64 segments: {self}"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint as a strict bitwise majority of the XXH64 shingle hashes.

        ASCII letters are lowercased and words are split on ASCII whitespace. A text with too few
        words forms a single shingle. Null texts and texts without words have a fingerprint of 0.
        """
        compute_fingerprints = partial(
            kernel.fingerprints, shingle_words=self.shingle_words
        )
        return map_texts(text, compute_fingerprints, "bigint")

    def tables(self) -> list[tuple[range, int]]:
        """Return the bit range and search radius of each hash table.

        A pair outside every radius differs in at least `max_distance + 1` bits in total.
        """
        num_segments = self.segments
        radii = [
            (self.max_distance - segment) // num_segments
            for segment in range(num_segments)
        ]
        return [
            (
                range(64 * segment // num_segments, 64 * (segment + 1) // num_segments),
                radius,
            )
            for segment, radius in enumerate(radii)
            if radius >= 0
        ]


def find_near_duplicate_groups(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `kept` for each `doc_id, text` row.

    Groups are connected components of near-duplicate fingerprints. Texts without words have a
    fingerprint of 0 and are matched like any other. `component_id` is the component's smallest
    `doc_id`, or null if all its ids are null. `kept` is true for every row of the component's first
    document. Other columns are ignored, and empty input produces an empty result.
    """
    return _grouped(documents, simhash).drop("document")


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one row of each component's first document, preserving all columns.

    The lookup holds only documents with rows to drop, and only duplicate rows are sorted.
    """
    row_counts = _grouped(documents, simhash).groupBy("document", "kept").count()
    duplicates = Lookup(
        row_counts.filter("count > 1 OR NOT kept"), "document", kept=count_if("kept")
    )
    df = wrap_row(documents, document=document_key())
    deduplicated_df = duplicates.join(df, "anti").select("row")
    if duplicates.measured["kept"]:
        repeated_df = duplicates.join(df).filter("kept")
        deduplicated_df = deduplicated_df.union(
            repeated_df.dropDuplicates(["document"]).select("row")
        )
    return unwrap_row(deduplicated_df)


def _grouped(documents: DataFrame, simhash: SimHash) -> DataFrame:
    """Assign rows to components using lookup joins, which spread skewed groups across tasks."""
    with ScratchScope() as scope:
        node = simhash.fingerprint("text").alias("node")
        df = checkpoint(
            documents.select("doc_id", document_key().alias("document"), node)
        )
        roots = find_component_roots(
            find_near_duplicate_edges(checkpoint(df.select("node").distinct()), simhash)
        )
        df = Lookup(roots, "node").join(df, "left")
        df = checkpoint(df.withColumn("root", coalesce("root", "node")))
        representatives = df.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), F.min("document").alias("first")
        )
        output_exprs = (
            "node AS fingerprint",
            "component_id",
            "document = first AS kept",
            "document",
        )
        return scope.keep(
            Lookup(representatives, "root").join(df).selectExpr("doc_id", *output_exprs)
        )


def find_near_duplicate_edges(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Return `(node, root)` edges connecting all near-duplicate fingerprints.

    Expects distinct fingerprints in `node`. Buckets probe each other as a whole, so the join pairs
    blocks rather than individual fingerprints. Each task reduces its verified pairs to a spanning
    forest.
    """
    tables = simhash.tables()
    segment_values = [
        shiftrightunsigned("node", bits.start).bitwiseAND(2 ** len(bits) - 1)
        for bits, _ in tables
    ]
    entries = fingerprints.select(
        posexplode(array(segment_values)).alias("table", "value"), "node"
    )
    bucket_sizes = entries.groupBy("table", "value").agg(
        ceil(count("*") / BLOCK_SIZE).alias("blocks")
    )
    skewed_buckets = Lookup(bucket_sizes.filter("blocks > 1"), "table", "value")
    block_count = coalesce("blocks", lit(1))
    index_blocks = checkpoint(
        skewed_buckets.join(entries, "left")
        .groupBy("table", "value", pmod(xxhash64("node"), block_count).alias("block"))
        .agg(collect_list("node").alias("stored"))
    )
    probe_masks = array(
        [lit(_hamming_ball(len(bits), radius)) for bits, radius in tables]
    )
    probes = (
        index_blocks.withColumn("flips", explode(get(probe_masks, "table")))
        # Probe only from the higher bucket value so that each pair is compared once.
        .filter("value ^ flips <= value").selectExpr(
            "table", "value ^ flips AS value", "stored AS probing"
        )
    )
    candidates = (
        skewed_buckets.join(probes, "left")
        .withColumn("block", explode(sequence(lit(0), block_count - 1)))
        .join(index_blocks, ["table", "value", "block"])
        .filter("size(stored) > 1 OR probing != stored")
    )
    verify = partial(kernel.verify, max_distance=simhash.max_distance)
    edges = candidates.select("probing", "stored").mapInArrow(
        verify, "node bigint, root bigint"
    )
    # End the stage here so that a task does not need a second Python worker for the next step.
    return checkpoint(edges)


def _hamming_ball(width: int, radius: int) -> list[int]:
    """Return all `width`-bit masks with at most `radius` bits set."""
    bit_positions = (
        bits for size in range(radius + 1) for bits in combinations(range(width), size)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_positions]
