from reelrank.cli import main
from tests.compare import rows


def test_runs_query_by_name(spark, odd_dir, tmp_path):
    main(["query", "upkeep.genre_counts", odd_dir, "--output", f"{tmp_path}/counts"])
    assert ("Western", 1) in rows(spark.read.parquet(f"{tmp_path}/counts"))
