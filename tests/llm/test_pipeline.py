from pathlib import Path

import pytest

import corpus_pipeline
from reelrank.llm import queries
from tests.llm.corpus import (
    add_conflicting_columns,
    keeps_clutter,
    generate_text,
    table,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no corpus")
    for name, schema in SCHEMAS.items():
        table(spark, [], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = generate_text("passage", 60)
    benchmark_text = generate_text("item", 30)
    long_text = generate_text("long", 30_000)
    expected = {n: generate_text(n, 200, "aa" if n % 2 else "bb") for n in range(8)}
    expected |= {
        9: f"{generate_text(9, 90)} {passage}",
        11: generate_text(11, 90),
        13: long_text,
        None: generate_text("no id", 80),
    }
    input_rows = [
        *(expected | {11: f"{passage} {expected[11]}"}).items(),
        (1, expected[1]),
        (15, f"{long_text} ka"),
    ]
    input_rows += [
        (17, f"{generate_text(17, 99)} {benchmark_text}"),
        (19, None),
        (21, ""),
        (23, "1234"),
        (25, "漢字"),
    ]
    labels = {
        doc_id: "aa" if (doc_id or 0) % 2 else "bb" for doc_id, _ in input_rows
    } | {None: None, 25: None}
    documents = [
        (doc_id, text, labels[doc_id], None, text and len(text) or None)
        for doc_id, text in input_rows
    ]
    input_df = add_conflicting_columns(
        table(spark, documents, SCHEMAS["documents"]), "score", "contaminated"
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(1, benchmark_text)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    session = spark.newSession()
    checkpoint_dir = Path(session.conf.get("spark.checkpoint.dir"))
    existing_paths = {
        *checkpoint_dir.glob("scratch-*"),
        *checkpoint_dir.glob("*/rdd-*"),
    }
    output_df = corpus_pipeline.run(session, str(tmp_path))
    actual = output_df.collect()
    assert output_df.columns == [*input_df.columns, "epoch"] and len(actual) == len(
        expected
    )
    assert {row.doc_id: row.text for row in actual} == expected
    assert all(
        row.n_chars == len(row.text) and row.lang and row.score == "extra"
        for row in actual
    )
    assert all(map(keeps_clutter, actual))
    assert (
        len(
            {*checkpoint_dir.glob("scratch-*"), *checkpoint_dir.glob("*/rdd-*")}
            - existing_paths
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.embedding_groups,
        queries.license_notices,
        queries.katz_scores,
    ],
)
def test_empty_tables_give_empty_results(spark, no_corpus, query):
    assert query(spark.newSession(), no_corpus).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept"), [*zip(dict(corpus_pipeline.STAGES), [0, 1, 4, 4, 0])]
)
def test_each_stage_handles_all_blank_documents(spark, medium_dir, stage, kept):
    blank_rows = [(None,) * 5] * 2 + [
        (1, "", "aa", "web", 0),
        (1, " \n", "aa", None, 2),
    ]
    documents = table(spark.newSession(), blank_rows, SCHEMAS["documents"])
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    assert (
        len(run_stage(documents.sparkSession, documents, medium_dir).collect()) == kept
    )
