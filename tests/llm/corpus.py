"""Helpers for building small DataFrames for the corpus tests. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to vu we".split(),
    "bb": "schä tzü ngö ckä pfü chö ßä rrü".split(),
    "cc": "да ре ми фа со ля си ну".split(),
}
# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row results document node root size pattern draw ranges cut found edits a.b".split()


def table(
    spark: SparkSession, rows: list[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def keeps_clutter(row) -> bool:
    return all(row[name] == "extra" for name in CONFLICTING_COLUMNS)


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    """Generate `num_words` synthetic words, in sentences averaging about eight words."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return (
        " ".join(word + "." * (rng.random() < 0.12) for word in words).rstrip(".") + "."
    )


def find_connected_components(nodes: list, has_edge) -> list[int]:
    """Label each node with the lowest node index in its connected component."""
    component_ids = [None] * len(nodes)
    for start in range(len(nodes)):
        frontier = [start] if component_ids[start] is None else []
        while frontier:
            component_ids[current := frontier.pop()] = start
            frontier += [
                index
                for index, node in enumerate(nodes)
                if component_ids[index] is None
                and index not in frontier
                and has_edge(nodes[current], node)
            ]
    return component_ids
