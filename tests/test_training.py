"""Tests comparing fitted models to a NumPy reference with a different random initialization."""

import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelrank.kernels import least_squares as kernel
from reelrank.kernels.arrays import flatten_values
from reelrank.operators import als, joins, least_squares
from reelrank.operators.als import AlsSettings, fit
from reelrank.operators.splits import with_train_flag, split
from reelrank.queries import training
from reelrank.sources.tables import read_table
from tests import brute_force as plain
from tests.compare import rows


def lower_limits(monkeypatch, plan):
    """Lower the size thresholds so the small edge-case tables trigger the given solver plan."""
    if plan != "one_block":
        monkeypatch.setattr(als, "HOT_ID_RATINGS", 10)
        monkeypatch.setattr(least_squares, "FEWEST_PAIRS", 100)
        monkeypatch.setattr(least_squares, "PAIRS_PER_BLOCK", 100)
        monkeypatch.setattr(least_squares, "SHARES_PER_TASK", 70)
    if plan == "joined_steps":
        monkeypatch.setattr(least_squares, "CATALOG_CELLS", 0)


@pytest.fixture(params=["one_block", "broadcast_steps", "joined_steps"])
def solver(request, monkeypatch):
    lower_limits(monkeypatch, request.param)


@pytest.fixture(scope="module")
def parts(medium_dir):
    return plain.split(plain.table(medium_dir, "ratings"))


@pytest.fixture(scope="module")
def plain_model(parts):
    return plain.fit(parts[0])


def assert_same_vectors(actual, expected, tolerance):
    assert actual.keys() == expected.keys()
    assert (
        max(np.abs(actual[key] - expected[key]).max() for key in expected) < tolerance
    )


def sides(coordinates):
    pdf = coordinates.toPandas()
    return plain.factors_from_coordinates(pdf, "user"), plain.factors_from_coordinates(
        pdf, "movie"
    )


def test_split_depends_on_seed_and_fraction_not_partitioning(spark, small_dir):
    ratings = read_table(spark, small_dir, "ratings")
    baseline = rows(
        with_train_flag(ratings, share=0.5), "userid", "movieid", "is_train"
    )
    assert np.mean([row[-1] for row in set(baseline)]) == pytest.approx(0.5, abs=0.03)
    for df, seed in [(ratings.repartition(7), 42), (ratings, 43)]:
        actual = rows(with_train_flag(df, seed, 0.5), "userid", "movieid", "is_train")
        assert (actual == baseline) == (seed == 42)
    assert split(ratings, share=1)[1].isEmpty() and split(ratings, share=0)[0].isEmpty()
    with pytest.raises(ValueError):
        split(ratings, share=80)


def test_fit_solves_user_normal_equations_and_matches_reference_objective(
    spark, odd_dir, solver
):
    train, _ = plain.split(plain.table(odd_dir, "ratings"))
    users, movies = sides(training.als_fit(spark, odd_dir))
    assert set(movies) == set(train.movieid)
    assert_same_vectors(users, plain.solve_als_half_step(train, "userid", movies), 1e-4)
    expected = plain.objective(train, *plain.fit(train))
    assert plain.objective(train, users, movies) == pytest.approx(expected, rel=0.01)


def test_implicit_fit_solves_normal_equations_ignoring_rating_values(
    spark, odd_dir, solver
):
    pairs = plain.table(odd_dir, "ratings").drop_duplicates(["userid", "movieid"])
    settings = AlsSettings(rank=3, iterations=2, regularization=0.1, confidence=10.0)
    users, movies = sides(
        fit(read_table(spark, odd_dir, "ratings"), settings).coordinates()
    )
    assert_same_vectors(
        users,
        plain.solve_als_half_step(pairs, "userid", movies, 0.1, implicit=True),
        1e-4,
    )


def test_fit_depends_on_seed_not_partitioning(spark, odd_dir, solver):
    ratings = read_table(spark, odd_dir, "ratings")
    baseline, repartitioned, reseeded = (
        sides(fit(df, AlsSettings(rank=3, iterations=2, seed=seed)).coordinates())[0]
        for df, seed in [(ratings, 1), (ratings.repartition(5), 1), (ratings, 2)]
    )
    assert_same_vectors(baseline, repartitioned, 1e-5)
    assert not np.allclose(baseline[5], reseeded[5])


def test_size_thresholds_do_not_affect_model(spark, odd_dir, monkeypatch):
    ratings = read_table(spark, odd_dir, "ratings")
    settings = AlsSettings(rank=3, iterations=3)
    baseline = sides(fit(ratings, settings).coordinates())
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    for plan in ("broadcast_steps", "joined_steps"):
        lower_limits(monkeypatch, plan)
        for actual, expected in zip(
            sides(fit(ratings, settings).coordinates()), baseline
        ):
            assert_same_vectors(actual, expected, 1e-5)


@pytest.mark.parametrize("room", [0, 2**22])
def test_rarely_rated_movies_emit_raw_pairs_instead_of_partial_sums(monkeypatch, room):
    monkeypatch.setattr(kernel, "SUMS_PER_TASK", room)
    monkeypatch.setattr(kernel, "SYSTEMS_PER_STEP", 3)
    rng = np.random.default_rng(0)
    ridge = kernel.Ridge(10, 0.5)
    users = np.repeat(np.arange(300), 2)
    movies = np.where(np.arange(600) % 2, users + 1, 0)
    weights = rng.integers(1, 3, 600).astype(float)
    ratings = rng.uniform(1, 5, 600)
    pairs = {
        "userid": users,
        "movieid": movies,
        "ratings": weights,
        "target": weights * ratings,
    }
    blocks = list(kernel.pack(pa.table(pairs).to_batches(50), 100))
    initial = kernel.MovieFactors(np.arange(301), rng.normal(size=(301, 10)), None)
    partials = pa.Table.from_batches(
        kernel.movie_shares(blocks, initial, ridge)
    ).sort_by("movieid")
    assert len(flatten_values(partials["values"])) < 301 * ridge.width / 4

    user_factors = pa.Table.from_batches(kernel.solve_users(blocks, initial, ridge))[
        "features"
    ]
    actual = pa.Table.from_batches(kernel.solve_movies(partials.to_batches(4), ridge))
    assert actual["movieid"].to_pylist() == list(range(301))
    rater_factors = flatten_values(user_factors).reshape(-1, 10)[users]
    for movie, vector in enumerate(actual["features"].to_pylist()):
        x, weight, y = (
            column[movies == movie] for column in (rater_factors, weights, ratings)
        )
        lhs = x.T * weight @ x + 0.5 * weight.sum() * np.eye(10)
        assert vector == pytest.approx(
            np.linalg.solve(lhs, x.T @ (weight * y)), abs=1e-10
        )


def test_user_block_arrow_batch_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "FEWEST_PAIRS", 10**9)
    ids = spark.newSession().range(1_200_000)
    ratings = ids.selectExpr(
        "id div 20 AS userid", "id % 997 AS movieid", "3D AS rating"
    )
    blocks = least_squares.build_user_blocks(
        least_squares.to_unaggregated_pairs(ratings), 1_200_000
    )
    sizes = blocks.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    assert max(size for (size,) in sizes.collect()) < 10 * 2**20


def test_join_solver_limits_blocks_and_results_in_memory(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "FEWEST_PAIRS", 10**9)
    monkeypatch.setattr(least_squares, "PAIRS_PER_BLOCK", 10_000)
    monkeypatch.setattr(least_squares, "BATCH_BYTES", 2**17)
    session = spark.newSession()
    ids = session.range(600_000)
    ratings = ids.selectExpr(
        "id div 20 AS userid", "id % 997 AS movieid", "3D AS rating"
    )
    blocks = least_squares.build_user_blocks(
        least_squares.to_unaggregated_pairs(ratings), 600_000
    )
    movies = session.range(997).selectExpr("id AS movieid", "array(1D, 2D) AS features")

    def count_live_objects(blocks, movies, ridge):
        result_refs = []
        for batch in blocks:
            for _ in range(len(batch)):
                live_count = np.array(
                    [len(batch) + sum(ref() is not None for ref in result_refs)]
                )
                result_refs.append(weakref.ref(live_count))
                yield pa.record_batch({"userid": live_count, "features": [[0.0]]})

    monkeypatch.setattr(kernel, "solve_users", count_live_objects)
    join_solver = least_squares.JoinAlsSolver(
        least_squares.BlockGroups(blocks), kernel.Ridge(2, 0.5)
    )
    live_counts = [row.userid for row in join_solver.users(movies).collect()]
    assert len(live_counts) == blocks.count() >= 30 and max(live_counts) <= 5


@pytest.mark.parametrize("pairs", [1, 3, 20, 50])
def test_ridge_solves_smaller_of_primal_and_dual_systems(monkeypatch, pairs):
    terms = np.random.default_rng(0).normal(size=(4, pairs, 21))
    solve = np.linalg.solve
    sizes = []

    def solve_spy(lhs, rhs):
        sizes.append(lhs.shape[-1])
        return solve(lhs, rhs)

    monkeypatch.setattr(np.linalg, "solve", solve_spy)
    actual = kernel.Ridge(20, 0.05).fit(terms, np.full(4, float(pairs)), None)
    assert sizes == [min(pairs, 20)]
    for vector, x, y in zip(actual, terms[:, :, :-1], terms[:, :, -1]):
        expected = solve(x.T @ x + 0.05 * pairs * np.eye(20), x.T @ y)
        assert vector == pytest.approx(expected, abs=1e-10)


def test_fit_recovers_synthetic_preferences(spark):
    ratings = spark.range(60 * 40).selectExpr(
        "id div 40 AS userid",
        "id % 40 AS movieid",
        "if(id div 40 % 2 = id % 2, 5D, 1D) AS rating",
    )
    train, held_out = split(ratings)
    model = fit(train)
    assert plain.rmse(model.predict(held_out).toPandas()) < 1
    recs = rows(model.recommend(), "userid", "movieid")
    assert len(recs) == 300 and all(user % 2 == movie % 2 for user, movie in recs)


def test_predictions_cover_all_scorable_rows(spark, medium_dir, parts, plain_model):
    key = ["userid", "movieid", "rating"]
    expected = plain.predict_ratings(parts[1], *plain_model).sort_values(
        key, ignore_index=True
    )
    actual = (
        training.als_predict(spark, medium_dir)
        .toPandas()
        .sort_values(key, ignore_index=True)
    )
    assert actual[key].equals(expected[key])
    assert (actual.prediction - expected.prediction).abs().median() < 0.05


def check_errors(metrics, train, held_out, model, tolerance=0.05):
    scored = plain.predict_ratings(held_out, *model)
    assert (metrics.held_out, metrics.scored) == (len(held_out), len(scored))
    if scored.empty:
        assert metrics.rmse is None and metrics.baseline_rmse is None
    else:
        assert metrics.rmse == pytest.approx(plain.rmse(scored), rel=tolerance)
        baseline = scored.assign(prediction=train.rating.mean())
        assert metrics.baseline_rmse == pytest.approx(plain.rmse(baseline))


def test_error_by_activity(spark, medium_dir, parts, plain_model):
    train, held_out = parts
    activity = held_out.userid.map(train.userid.value_counts()).fillna(0)
    bounds = {
        "all": (0, 1e9),
        "0": (0, 0),
        "1-19": (1, 19),
        "20-99": (20, 99),
        "100+": (100, 1e9),
    }
    actual = {
        row.segment: row for row in training.als_evaluate(spark, medium_dir).collect()
    }
    assert actual.keys() == bounds.keys()
    for segment, metrics in actual.items():
        check_errors(
            metrics, train, held_out[activity.between(*bounds[segment])], plain_model
        )
    assert actual["all"].mae <= actual["all"].rmse


def test_cross_validation(spark, medium_dir):
    ratings = plain.filter_finite(plain.table(medium_dir, "ratings"))
    folds = plain.compute_split_hashes(ratings).map(
        lambda digest: int(digest[:8], 16) % 5
    )
    actual = training.als_cross_validate(spark, medium_dir).collect()
    assert sorted(row.fold for row in actual) == [0, 1, 2, 3, 4]
    for metrics in actual:
        train = ratings[folds != metrics.fold]
        assert metrics.train_rows == len(train)
        check_errors(metrics, train, ratings[folds == metrics.fold], plain.fit(train))


def test_backtest(spark, medium_dir):
    ratings = plain.filter_finite(plain.table(medium_dir, "ratings"))
    actual = training.als_time_backtest(spark, medium_dir).collect()
    assert sorted(row.test_year for row in actual) == [2022, 2023, 2024]
    for metrics in actual:
        train = ratings[ratings.ts.dt.year < metrics.test_year]
        held_out = ratings[ratings.ts.dt.year == metrics.test_year]
        assert metrics.train_rows == len(train)
        check_errors(metrics, train, held_out, plain.fit(train))


def test_grid_search(spark, medium_dir, parts):
    train, held_out = parts
    actual = training.als_grid_search(spark, medium_dir).collect()
    assert len({(row.model_rank, row.reg_param) for row in actual}) == 9
    assert [row for row in actual if row.is_best] == [
        min(actual, key=lambda row: row.rmse)
    ]
    for metrics in actual:
        scored = plain.predict_ratings(
            held_out, *plain.fit(train, metrics.model_rank, metrics.reg_param)
        )
        assert (metrics.train_rows, metrics.scored) == (len(train), len(scored))
        assert metrics.rmse == pytest.approx(plain.rmse(scored), rel=0.15)


def test_ranking_quality(spark, medium_dir, parts, plain_model):
    (train, held_out), (users, movies) = parts, plain_model
    relevant = plain.build_adjacency_sets(
        plain.predict_ratings(held_out[held_out.rating >= 4], users, movies)
    )
    popularity = train.groupby("movieid").userid.nunique()
    models = {
        "als": ({user: users[user] for user in relevant}, movies),
        "popular": (
            {user: [1] for user in relevant},
            {key: [n] for key, n in popularity.items()},
        ),
    }
    actual = {
        row.metric: row
        for row in training.als_ranking_quality(spark, medium_dir).collect()
    }
    discounts = 1 / np.log2(np.arange(2, 7))
    for name, model in models.items():
        metrics = []
        for user, recs in (
            plain.recommend_top_k(*model, plain.build_adjacency_sets(train))
            .groupby("userid")
            .movieid
        ):
            hits = recs.isin(relevant[user]).values
            num_relevant = len(relevant[user])
            ndcg = discounts @ hits / discounts[:num_relevant].sum()
            metrics.append(
                [hits.sum() / 5, hits.sum() / num_relevant, hits.any(), ndcg]
            )
        tolerance = 0.01 + 3 / len(relevant) if name == "als" else 1e-12
        for metric, mean in zip(
            ["precision", "recall", "hit_rate", "ndcg"], np.mean(metrics, 0)
        ):
            assert actual[metric].users == len(relevant)
            assert actual[metric][name] == pytest.approx(mean, abs=tolerance)


def test_seed_stability_counts_recommendation_overlap(spark, odd_dir):
    train, _ = split(read_table(spark, odd_dir, "ratings"))
    models = (
        sides(fit(train, AlsSettings(seed=seed)).coordinates()) for seed in (42, 43)
    )
    first, second = (
        plain.build_adjacency_sets(plain.recommend_top_k(*model)) for model in models
    )
    expected = Counter(len(first[user] & second[user]) for user in first)
    assert (
        dict(rows(training.als_seed_stability(spark, odd_dir), "kept", "users"))
        == expected
    )


def test_convergence(spark, medium_dir, parts, plain_model):
    train, held_out = parts
    history = (
        training.als_convergence(spark, medium_dir).toPandas().sort_values("iteration")
    )
    scored = plain.predict_ratings(held_out, *plain_model)
    last = history.iloc[-1]
    assert list(history.iteration) == list(range(1, 11))
    assert set(zip(history.train_rows, history.scored)) == {(len(train), len(scored))}
    assert history.objective.is_monotonic_decreasing
    assert (history.objective > history.train_rmse**2).all()
    assert last.objective == pytest.approx(
        plain.objective(train, *plain_model), rel=0.01
    )
    assert last.test_rmse == pytest.approx(plain.rmse(scored), rel=0.05)


@pytest.mark.parametrize("solver", ["broadcast_steps", "joined_steps"], indirect=True)
def test_warm_start_matches_reference(spark, odd_dir, solver):
    ratings = plain.filter_finite(plain.table(odd_dir, "ratings"))
    movies = dict.fromkeys(ratings.movieid, np.zeros(10)) | plain.load_saved_factors(
        odd_dir, "movie"
    )
    for _ in range(10):
        users = plain.solve_als_half_step(ratings, "userid", movies)
        movies = plain.solve_als_half_step(ratings, "movieid", users)
    actual = sides(training.als_warm_start(spark, odd_dir))
    assert_same_vectors(actual[0], users, 1e-10)
    assert_same_vectors(actual[1], movies, 1e-10)


def test_fold_in_matches_reference(spark, odd_dir):
    ratings = plain.filter_finite(plain.table(odd_dir, "ratings"))
    saved = {
        side: plain.load_saved_factors(odd_dir, side) for side in ("user", "movie")
    }
    actual = training.fold_in_newcomers(spark, odd_dir).toPandas()
    for side, fixed_side in [("user", "movie"), ("movie", "user")]:
        is_new = ~ratings[f"{side}id"].isin(list(saved[side]))
        fold_in_ratings = ratings[
            is_new & ratings[f"{fixed_side}id"].isin(list(saved[fixed_side]))
        ]
        expected = plain.solve_als_half_step(
            fold_in_ratings, f"{side}id", saved[fixed_side]
        )
        assert_same_vectors(
            plain.factors_from_coordinates(actual, side), expected, 1e-10
        )
        counts = actual[actual.side == side].groupby("id").ratings.max()
        assert counts.to_dict() == fold_in_ratings[f"{side}id"].value_counts().to_dict()


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (training.als_fit, 0),
        (training.als_predict, 0),
        (training.als_evaluate, 0),
        (training.als_grid_search, 9),
        (training.als_time_backtest, 3),
        (training.als_ranking_quality, 4),
        (training.als_convergence, 10),
        (training.als_warm_start, 0),
        (training.fold_in_newcomers, 0),
    ],
)
def test_training_without_ratings(spark, empty_dir, query, row_count):
    assert len(query(spark, empty_dir).collect()) == row_count
