"""End-to-end tests for the recommender jobs."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from reelrank.operators.als import AlsSettings
from reelrank.operators.lists import flatten
from reelrank.plans import recommend as job
from reelrank.plans.recommend import Recommender
from reelrank.plans.sync import (
    OUTPUT_COLLECTION_SCHEMAS,
    load_into_database,
    sync_database,
)
from reelrank.queries import reading_sql, recommending, streams
from reelrank.queries.inputs import (
    restore_database,
    load_saved_model,
    create_store_from_inputs,
)
from reelrank.sources.database import DocumentDatabase
from tests import brute_force as plain
from tests.compare import rows, run_sql
from tests.files import MOVIES_CSV, RATINGS_CSV, write_file

FAST_RECOMMENDER = Recommender(k=2, als=AlsSettings(rank=2, iterations=2))


def check_recommendations(actual, users, movies, seen=None, tolerance=0.05):
    """Assert that recommendations have the reference model's rank positions and similar scores."""
    key = ["userid", "place"]
    actual = actual.sort_values(key, ignore_index=True)
    expected = plain.recommend_top_k(users, movies, seen).sort_values(
        key, ignore_index=True
    )
    assert list(zip(actual.userid, actual.place)) == list(
        zip(expected.userid, expected.place)
    )
    assert not actual.duplicated(["userid", "movieid"]).any()
    assert actual.groupby("userid").rating.is_monotonic_decreasing.all()
    assert set(actual.movieid) <= set(movies)
    for user, recommended in plain.build_adjacency_sets(actual).items():
        assert not recommended & (seen or {}).get(user, set())
    assert (actual.rating - expected.rating).abs().median() < tolerance
    rescored = plain.predict_ratings(actual, users, movies)
    assert (rescored.rating - rescored.prediction).abs().median() < tolerance


def check_titles(recs, catalog):
    titles_by_movie = {
        movie: list(titles) for movie, titles in catalog.groupby("movieid").title
    }
    for rec in recs.itertuples():
        titles = titles_by_movie.get(rec.movieid, [])
        assert getattr(rec, "titled_rows", len(titles)) == len(titles)
        assert rec.title == min(
            (title for title in titles if title is not None), default=None
        )


def check_run(result_df, ratings, catalog):
    recs = result_df.toPandas()
    check_recommendations(recs, *plain.fit(plain.split(ratings)[0]))
    check_titles(recs, catalog)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_recommend_from_store(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    inputs = plain.table(data_dir, "ratings"), plain.table(data_dir, "movies")
    check_run(recommending.recommend_movies(spark, data_dir), *inputs)


@pytest.mark.parametrize(
    ("query", "ratings", "movies"),
    [
        (
            recommending.recommend_from_files,
            reading_sql.DAT_RATINGS,
            reading_sql.DAT_MOVIES,
        ),
        (
            streams.stream_retrain_and_publish,
            reading_sql.CSV_RATINGS,
            reading_sql.CSV_MOVIES,
        ),
    ],
    ids=["at once", "as they arrive"],
)
def test_recommend_from_files(spark, medium_dir, query, ratings, movies):
    inputs = (run_sql(medium_dir, sql).to_pandas() for sql in (ratings, movies))
    check_run(query(spark, medium_dir), *inputs)


def test_recommend_from_documents(spark, medium_dir):
    base_sql = f"FROM ({reading_sql.TYPED_DOCUMENTS}) WHERE movieid IS NOT NULL AND collection_name"
    queries = f"{base_sql} = 'ratings' AND userid IS NOT NULL", f"{base_sql} = 'movies'"
    inputs = (run_sql(medium_dir, sql).to_pandas() for sql in queries)
    check_run(recommending.recommend_from_documents(spark, medium_dir), *inputs)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_recommend_unseen_returns_unrated_catalog_movies(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    ratings = plain.table(data_dir, "ratings")
    catalog = plain.table(data_dir, "movies")
    users, movies = plain.fit(plain.filter_finite(ratings))
    catalog_factors = {
        movie: movies[movie] for movie in catalog.movieid if movie in movies
    }
    actual = recommending.recommend_unseen(spark, data_dir).toPandas()
    check_recommendations(
        actual, users, catalog_factors, plain.build_adjacency_sets(ratings)
    )
    check_titles(actual, catalog)


def test_recommend_implicit(spark, medium_dir):
    pairs = plain.table(medium_dir, "ratings").drop_duplicates(["userid", "movieid"])
    actual = recommending.recommend_implicit(spark, medium_dir).withColumnRenamed(
        "score", "rating"
    )
    model = plain.fit(pairs, weight=0.1, implicit=True)
    check_recommendations(
        actual.toPandas(), *model, plain.build_adjacency_sets(pairs), tolerance=0.1
    )


def test_runs_append_and_retries_are_idempotent(spark, odd_dir, monkeypatch):
    store = create_store_from_inputs(spark, odd_dir, "movies", "ratings")

    def get_row_counts():
        return [
            store.read(name).count()
            for name in ("recommendations", "recommendationstitle")
        ]

    job.recommend(store, FAST_RECOMMENDER, "monday")
    single_run_counts = get_row_counts()
    assert store.read("recommendations").columns == ["movieid", "rating", "userid"]
    assert store.read("recommendationstitle").dtypes[3] == ("genres", "array<string>")

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(job, "join_titles", None)
        job.recommend(store, FAST_RECOMMENDER, "tuesday")
    assert get_row_counts() == single_run_counts
    job.recommend(store, FAST_RECOMMENDER, "tuesday")
    job.recommend(store, FAST_RECOMMENDER, "tuesday")
    assert get_row_counts() == [2 * count for count in single_run_counts]


def test_archived_outputs_come_from_same_model(spark, odd_dir):
    run = recommending.archive_recommender_run(spark, odd_dir).toArrow()
    archive = dict(list(run.to_pandas(integer_object_nulls=True).groupby("part")))
    users, movies = (
        {key: group.sort_values("position").value.to_numpy() for key, group in grouped}
        for grouped in (
            archive["user"].groupby("userid"),
            archive["movie"].groupby("movieid"),
        )
    )
    scored = plain.predict_ratings(
        plain.split(plain.table(odd_dir, "ratings"))[1], users, movies
    )
    assert sorted(archive["prediction"].value) == pytest.approx(
        sorted(scored.prediction), abs=1e-4
    )
    assert list(archive["rmse"].value) == pytest.approx([plain.rmse(scored)])
    recs = archive["pick"]
    expected = plain.recommend_top_k(users, movies)
    assert sorted(recs.value) == pytest.approx(sorted(expected.rating), abs=1e-4)
    assert sorted(zip(recs.userid, recs.position)) == sorted(
        zip(expected.userid, expected.place)
    )


def test_nested_lists_are_ordered_by_rank_and_flatten_to_rows(spark, odd_dir):
    model = load_saved_model(spark, odd_dir)
    recs = model.recommend(k=3)
    recs_by_user = dict(model.lists(k=3).collect())
    assert {len(user_recs) for user_recs in recs_by_user.values()} == {3}
    for rec in recs.collect():
        assert recs_by_user[rec.userid][rec.place - 1] == (rec.movieid, rec.rating)
    assert rows(flatten(model.lists(k=3))) == rows(recs, "movieid", "rating", "userid")


def test_second_sync_supersedes_first(spark, odd_dir):
    database = restore_database(spark, odd_dir)
    sync_database(database, FAST_RECOMMENDER)
    before = rows(
        database.latest("users", OUTPUT_COLLECTION_SCHEMAS["users"]),
        "userid",
        "ratings",
    )
    assert sum(count for _, count in before) == 301
    new_rating = spark.sql("SELECT 4242 AS userid, 1 AS movieid, 5 AS rating")
    database.upsert("ratings", new_rating, ["userid"], sync=0)
    sync_database(database, FAST_RECOMMENDER)
    after = rows(
        database.latest("users", OUTPUT_COLLECTION_SCHEMAS["users"]),
        "userid",
        "ratings",
    )
    assert after == sorted([*before, (4242, 1)])


def test_connector_sync_upserts_documents_by_id(spark, tmp_path):
    source_data = {
        "movies": (
            "_id string, movieid int, title string, genres array<string>",
            [("a", 1, "One", ["War"]), ("b", 2, "Two", ["War", "Drama"])],
        ),
        "ratings": (
            "userid int, movieid int, rating double",
            [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 9, 1.0), (None, 1, 2.0)],
        ),
    }

    class FakeCollection(DataSourceReader, DataSourceWriter):
        """Simulate a document collection by writing one file per `_id`."""

        def __init__(self, options):
            self.folder = Path(options["uri"])

        def read(self, partition):
            return iter(source_data[self.folder.name][1])

        def write(self, documents):
            self.folder.mkdir(exist_ok=True)
            for document in documents:
                text = json.dumps(document.asDict(), default=str)
                (self.folder / document["_id"]).write_text(text)
            return WriterCommitMessage()

    class Connector(DataSource):
        def schema(self):
            return source_data[Path(self.options["uri"]).name][0]

        def reader(self, schema):
            return FakeCollection(self.options)

        def writer(self, schema, overwrite):
            return FakeCollection(self.options)

    def read_field_by_id(collection, field):
        files = (tmp_path / collection).iterdir()
        return {file.name: json.loads(file.read_text())[field] for file in files}

    spark.dataSource.register(Connector)
    database = DocumentDatabase(
        spark, "Connector", {"uri": f"{tmp_path}/{{collection}}"}
    )
    for _ in range(2):
        sync_database(
            database, Recommender(k=1, train_share=1, als=FAST_RECOMMENDER.als)
        )
    assert read_field_by_id("users", "ratings") == {"1": 2, "2": 2}
    assert read_field_by_id("movies", "total_rating") == {"a": 9.0, "b": 3.0}
    assert read_field_by_id("movies", "title") == {"a": "One", "b": "Two"}
    assert read_field_by_id("genres", "name") == {"0": "Drama", "1": "War"}
    assert sorted(read_field_by_id("recommendations", "userid").values()) == [
        1,
        1,
        2,
        2,
    ]
    assert list(read_field_by_id("quarantine", "reason").values()) == ["incomplete"]


def test_database_stays_consistent_after_repeated_load_or_interrupted_sync(
    spark, tmp_path
):
    database = DocumentDatabase(spark, "json", {"path": f"{tmp_path}/{{collection}}"})
    paths = write_file(tmp_path / "movies.csv", MOVIES_CSV), write_file(
        tmp_path / "ratings.csv", RATINGS_CSV
    )
    for _ in range(2):
        load_into_database(database, *paths, load_id="first")
        sync_database(database, FAST_RECOMMENDER)
    # Simulate a later sync that was interrupted after its first write.
    database.upsert(
        "users", spark.sql("SELECT 1 AS userid, 9 AS ratings"), ["userid"], 2**62
    )
    assert rows(database.latest("users", "ratings int")) == [
        ("1", 2),
        ("2", 3),
        ("3", 1),
    ]
    movies = [json.loads(doc) for (doc,) in rows(database.documents("movies"), "doc")]
    rating_counts = sorted(
        (movie["title"][:3], movie.get("ratings")) for movie in movies
    )
    assert rating_counts == [("Caf", 1), ("Har", 3), ("Say", 1), ("Uns", None)]
    titled_recs = database.latest(
        "recommendationstitle", "movieid int, genres array<string>"
    )
    assert (1, ["Drama", "War"]) in rows(titled_recs, "movieid", "genres")
    assert database.documents("recommendationstitle").count() == 2 * titled_recs.count()


def test_sync_query_returns_all_output_collections(spark, odd_dir):
    documents = recommending.sync_document_database(spark, odd_dir).toPandas()
    assert set(documents.collection_name) == set(OUTPUT_COLLECTION_SCHEMAS)
    assert not documents.duplicated(["collection_name", "_id"]).any()


@pytest.mark.parametrize(
    "query",
    [
        recommending.recommend_movies,
        recommending.recommend_from_files,
        recommending.recommend_from_documents,
        recommending.sync_document_database,
        recommending.recommend_unseen,
        recommending.recommend_implicit,
        recommending.approx_top_k,
        recommending.approx_similar_users,
        recommending.user_taste_segments,
        streams.stream_refresh_recommendations,
        streams.stream_retrain_and_publish,
    ],
)
def test_empty_tables_produce_no_recommendations(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
