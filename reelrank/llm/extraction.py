"""Extract the main content of web pages with a graphical model over the DOM tree.

Each node is a layout container, article content or boilerplate. Unary potentials come from its tag,
names, text, links and position on the page; pairwise potentials connect it to its parent. Belief
propagation over the tree gives the exact marginal probability that each text run is article content.
Pages are processed independently, so extraction needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from reelrank.kernels.arrays import flatten_values, lengths, sizes_to_offsets
from reelrank.llm.columns import map_texts, with_fields
from reelrank.llm.kernels import page_features, page_layouts
from reelrank.llm.kernels.tree_field import Trees, maximise_likelihood

PAGES_PER_STEP = 32


@dataclass(frozen=True)
class ContentModel:
    """Content extraction model holding the few thousand log potentials learned by `train`."""

    weights: np.ndarray

    def extract(self, pages: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the main `text` of each full `html` page and the model's `confidence` in it.

        Text runs whose marginal is at least `threshold` times the page maximum are concatenated in
        document order, with character references decoded and whitespace collapsed to single
        spaces. Malformed markup is parsed on a best-effort basis. Null, empty or boilerplate-only
        pages produce empty text with confidence 0.
        """
        weights = self.weights
        extracted = map_texts(
            "html",
            lambda html_pages: page_features.extract(html_pages, weights, threshold),
            "text string, confidence double",
        )
        return with_fields(pages, extracted)


def generate_training_pages(
    spark: SparkSession, count: int = 800, seed: int = 0
) -> DataFrame:
    """Generate labelled `html, text` pages in common layouts, to use alone or with custom data."""
    page = map_texts(col("id"), page_layouts.compose, "html string, text string")
    return (
        spark.range(seed * count, (seed + 1) * count)
        .select(page.alias("page"))
        .select("page.*")
    )


def train(
    labelled_pages: DataFrame, max_pages: int = 2000, epochs: int = 8
) -> ContentModel:
    """Fit the potentials on `html` pages labelled with their main `text`.

    At most `max_pages` are used, sampled by hash. Null text means the page has no main content.
    """
    sample = labelled_pages.filter("html IS NOT NULL").selectExpr(
        "html", "string(text) AS text"
    )
    sample = (
        sample.withColumn("draw", xxhash64("html", "text"))
        .orderBy("draw")
        .limit(max_pages)
    )
    tree_schema = (
        "parents array<int>, depths array<int>, features array<int>, states array<int>"
    )
    tree = map_texts("html", page_features.label, tree_schema, col("text")).alias(
        "tree"
    )
    repartitioned = sample.repartition(
        labelled_pages.sparkSession.sparkContext.defaultParallelism
    )
    pages = (
        repartitioned.select("draw", tree)
        .select("draw", "tree.*")
        .toArrow()
        .sort_by("draw")
    )
    if not len(pages):
        raise ValueError("there are no labelled pages to learn from")
    batches = [
        _build_training_batch(pages[i : i + PAGES_PER_STEP])
        for i in range(0, len(pages), PAGES_PER_STEP)
    ]
    return ContentModel(
        maximise_likelihood(batches, page_features.NUM_FEATURES, epochs)
    )


def _build_training_batch(pages: pa.Table) -> tuple[Trees, np.ndarray, np.ndarray]:
    sizes = lengths(pages["states"])
    states = flatten_values(pages["states"])
    parents = flatten_values(pages["parents"]) + np.repeat(
        sizes_to_offsets(sizes)[:-1], sizes
    )
    features = flatten_values(pages["features"]).reshape(len(states), -1)
    return Trees(parents, flatten_values(pages["depths"])), features, states
