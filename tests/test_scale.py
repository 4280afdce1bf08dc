"""Scalability tests for running the jobs on a large cluster."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id

from reelrank.operators import audits
from reelrank.operators.joins import Lookup
from reelrank.operators.ordering import with_running_totals
from reelrank.queries import publishing, reading, recommending, reports, upkeep
from reelrank.runtime import ScratchTable, checkpoint, get_shared_folder
from tests.compare import rows


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/rdd-*")), set(checkpoint_dir.iterdir())
    with ScratchTable(checkpoint(spark.range(3))) as scratch_df:
        assert set(checkpoint_dir.glob("*/rdd-*")) - before[0]
        assert all(str(checkpoint_dir) in file for file in scratch_df.inputFiles())
    assert set(checkpoint_dir.iterdir()) == before[1]


def test_lookup_broadcast_depends_on_byte_size_not_row_count(shuffling, plan_of):
    def get_join_plan(title_length):
        lookup_df = shuffling.range(100).withColumn(
            "title", repeat(lit("x"), title_length)
        )
        return plan_of(Lookup(lookup_df, "id").join(shuffling.range(5)))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(1_000_000)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_salts_skewed_key_and_preserves_rows(shuffling, as_if_huge, how):
    skewed_df = shuffling.range(6000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = shuffling.range(3000).selectExpr("id div 2 AS key", "id AS value")
    joined = Lookup(lookup_df, "key").join(skewed_df, how)
    assert rows(joined) == rows(skewed_df.join(lookup_df, "key", how))
    if how != "anti":
        partition_counts = (
            joined.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
        assert partition_counts.selectExpr("max(count) / sum(count)").first()[0] < 0.3


def test_large_lookup_preserves_colliding_and_special_column_names(
    shuffling, as_if_huge
):
    df = shuffling.range(3).selectExpr("id", "'own' AS Salt", "1 AS `a.b`")
    lookup_df = shuffling.range(2).selectExpr("id", "'other' AS salt_", "2 AS `c``d`")
    joined = Lookup(lookup_df, "id").join(df)
    assert joined.columns == ["id", "Salt", "a.b", "salt_", "c`d"]
    assert sorted(joined.collect()) == [(n, "own", 1, "other", 2) for n in range(2)]


def test_running_totals_span_multiple_partitions(shuffling, as_if_huge):
    df = shuffling.range(100).withColumn("amount", col("id"))
    totals = with_running_totals(df, [desc("id")], total=col("amount"))
    assert rows(totals, "id", "total") == [(n, sum(range(n, 100))) for n in range(100)]
    assert (
        len(
            {task for _, task in totals.select("total", spark_partition_id()).collect()}
        )
        > 1
    )


@pytest.mark.parametrize(
    "query",
    [
        reading.cast_fields,
        reports.rating_matrix_profile,
        reports.movie_popularity_tail,
        recommending.recommend_top_k,
        recommending.recommend_with_fallback,
        recommending.top_audience_per_movie,
        publishing.audit_recommendations,
        publishing.recommendation_coverage,
        publishing.recommendation_genre_mix,
    ],
)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(
    spark, odd_dir, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert not [
        node for node in ("Cartesian", "NestedLoop", "BatchEvalPython") if node in plan
    ]


def test_rating_totals_use_column_pruning_and_partial_aggregation(
    spark, odd_dir, plan_of
):
    plan = plan_of(upkeep.movie_rating_totals(spark, odd_dir))
    assert "ReadSchema: struct<movieid:bigint,rating:double>" in plan
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_top_movies_applies_group_limit_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        reports.top_movies_per_genre(spark, odd_dir)
    )


def test_explain_recommendations_avoids_sort(spark, odd_dir, plan_of):
    assert "Sort" not in plan_of(publishing.explain_recommendations(spark, odd_dir))


def test_duplicate_impact_partitions_scale_with_rating_count(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(audits, "RATINGS_PER_TASK", 100)
    ratings = spark.range(3000).selectExpr(
        "id % 7 AS movieid", "id % 50 AS userid", "3D AS rating"
    )
    impact = audits.measure_duplicate_impact(ratings)
    assert ", 30), REPARTITION_BY_NUM" in plan_of(impact).rpartition("HashAggregate")[2]
    assert rows(impact, "movieid", "raters") == [(movie, 50) for movie in range(7)]
