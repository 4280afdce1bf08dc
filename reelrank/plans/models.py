"""Factor model persistence in a store's `user_factors` and `movie_factors` tables.

Archived models are stored by `run_id` in `run_user_factors` and `run_movie_factors`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from reelrank import schemas
from reelrank.operators.als import AlsSettings, TrainingSet, fold_in
from reelrank.operators.factors import DEFAULT_RANK, FactorModel, filter_valid_vectors
from reelrank.runtime import checkpoint, map_concurrently, releasing_scratch
from reelrank.sources.store import Store, Update, job_label


def save_model(update: Update, users: DataFrame, movies: DataFrame) -> None:
    update.replace("user_factors", users)
    update.replace("movie_factors", movies)


def load_model(store: Store, rank: int = DEFAULT_RANK) -> FactorModel:
    """Load the stored model, reading both factor tables from the same snapshot."""
    with store.update() as snapshot:
        tables = snapshot.read("user_factors"), snapshot.read("movie_factors")
    return FactorModel.from_saved(*tables, rank)


def archive_run(
    update: Update, run_id: str, model: FactorModel, held_out: DataFrame
) -> None:
    """Archive a model under `run_id`, with its predictions for the held-out rows it can score."""
    tables = {
        "run_user_factors": model.users,
        "run_movie_factors": model.movies,
        "run_predictions": model.predict(
            held_out.select("userid", "movieid", "rating", "ts")
        ),
    }
    for table, df in tables.items():
        update.append(table, df.withColumn("run_id", lit(run_id)))


def load_archived_model(store: Store, run_id: str) -> FactorModel:
    """Load an archived run's model for scoring, or an empty model if the run does not exist."""
    users = _read_run_rows(store, "run_user_factors", schemas.USER_FACTORS, run_id)
    movies = _read_run_rows(store, "run_movie_factors", schemas.MOVIE_FACTORS, run_id)
    first_row = movies.first()
    return FactorModel(
        users, movies, len(first_row.features) if first_row else DEFAULT_RANK
    )


def load_archived_predictions(store: Store, run_id: str) -> DataFrame:
    """Load the held-out ratings of an archived run, each with its `prediction`."""
    return _read_run_rows(
        store, "run_predictions", f"{schemas.RATINGS}, prediction float", run_id
    )


def _read_run_rows(store: Store, table: str, schema: str, run_id: str) -> DataFrame:
    df = store.read(table, f"{schema}, run_id string")
    return df.filter(col("run_id") == run_id).drop("run_id")


def extend_model(
    store: Store,
    model: FactorModel,
    ratings: DataFrame,
    settings: AlsSettings = AlsSettings(),
) -> FactorModel:
    """Fold new users and movies into `model` and save it.

    Returns only the new factors, in double precision.
    """
    folded_in = fold_in(model, ratings, settings.regularization)
    users, movies = map_concurrently(
        store.spark, checkpoint, [folded_in.users, folded_in.movies]
    )

    def append_factors(existing: DataFrame, new: DataFrame) -> DataFrame:
        features_type = existing.schema["features"].dataType
        return existing.union(
            new.select(existing.columns[0], col("features").cast(features_type))
        )

    with store.update() as update:
        save_model(
            update,
            append_factors(model.users, users),
            append_factors(model.movies, movies),
        )
    return FactorModel(users, movies, model.rank)


@releasing_scratch
def warm_start(
    store: Store,
    ratings: DataFrame,
    movie_factors: DataFrame,
    run_id: str,
    settings: AlsSettings = AlsSettings(),
) -> FactorModel:
    """Retrain from saved movie factors, solving for users first, and save the resulting model.

    Missing movie factors are initialized to zero. Movie factors are checkpointed to `warm_start`
    between iterations, so an interrupted run resumes when called with the same `run_id`.
    """
    label = job_label("warm start", run_id)
    rank = settings.rank
    completed_iterations = store.version().steps.get(label, 0)
    if completed_iterations >= settings.iterations:
        return load_model(store, rank)
    training = TrainingSet(ratings)
    als_steps = training.steps(settings)
    movie_ids = training.counts("movieid").drop("ratings")
    initial_factors = movie_ids.join(
        filter_valid_vectors(movie_factors, rank), "movieid", "left"
    ).withColumn(
        "features", coalesce(col("features").cast("array<double>"), lit([0.0] * rank))
    )
    for iteration in range(completed_iterations + 1, settings.iterations + 1):
        with store.update(label, iteration) as update:
            movies = update.read("warm_start") if iteration > 1 else initial_factors
            if iteration < settings.iterations:
                update.replace("warm_start", als_steps.sweep(movies))
            else:
                update.clear("warm_start")
                save_model(update, als_steps.users(movies), als_steps.sweep(movies))
    return load_model(store, rank)
