"""Recommendation jobs: train on stored ratings and append each user's top-k movies."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from reelrank import schemas
from reelrank.filesystem import HadoopPath
from reelrank.functions.ratings import DEFAULT_TRAIN_FRACTION
from reelrank.operators.als import AlsSettings, fit
from reelrank.operators.factors import DEFAULT_LIST_LENGTH, FactorModel
from reelrank.operators.lists import join_titles
from reelrank.operators.ordering import get_top_k_per_group
from reelrank.operators.splits import split
from reelrank.plans.ingest import load_delivery
from reelrank.plans.models import archive_run
from reelrank.runtime import releasing_scratch
from reelrank.sources.documents import Collections, infer_schemas
from reelrank.sources.store import Store, Update, job_label


@dataclass(frozen=True)
class Recommender:
    """Recommend `k` movies per user from an ALS model trained on `train_share` of the ratings.

    The remaining ratings form the holdout set. Movies that a user has already rated may be
    recommended, and scores are not clipped to the rating scale.
    """

    k: int = DEFAULT_LIST_LENGTH
    train_share: float = DEFAULT_TRAIN_FRACTION
    als: AlsSettings = AlsSettings()

    def train(self, ratings: DataFrame) -> tuple[FactorModel, DataFrame]:
        """Fit a model on the training split and return it with the holdout ratings."""
        train_df, holdout_df = split(ratings, self.als.seed, self.train_share)
        return fit(train_df, self.als), holdout_df

    def picks(self, ratings: DataFrame) -> DataFrame:
        return self.train(ratings)[0].recommend(self.k)


@releasing_scratch
def recommend(
    store: Store,
    recommender: Recommender = Recommender(),
    run_id: str | None = None,
    archive: bool = False,
) -> None:
    """Append one run to `recommendations` and `recommendationstitle`, preserving earlier runs.

    If `archive` is set, also save the model and its holdout predictions under `run_id`.
    All tables are updated in a single commit. Rerunning with the same `run_id` is a no-op.
    """
    if archive and run_id is None:
        raise ValueError("a run needs a run_id to be archived under")
    if store.has_applied(label := job_label("run", run_id)):
        return
    with store.update(label) as update:
        model, holdout_df = recommender.train(update.read("ratings", schemas.RATINGS))
        if archive:
            archive_run(update, run_id, model, holdout_df)
        _append_run(
            update,
            model.recommend(recommender.k),
            update.read("movies", schemas.MOVIES),
        )


def load_and_recommend(
    store: Store,
    movies_path: str,
    ratings_path: str,
    recommender: Recommender = Recommender(),
    run_id: str | None = None,
) -> None:
    """Load a delivery into the store and generate recommendations. A restart skips completed steps.

    `run_id` defaults to a fingerprint of the input paths, sizes and modification times.
    """
    if run_id is None:
        paths = (HadoopPath(store.spark, path) for path in (movies_path, ratings_path))
        run_id = " ".join(path.fingerprint() for path in paths)
    load_delivery(store, movies_path, ratings_path, load_id=run_id)
    recommend(store, recommender, run_id)


@releasing_scratch
def recommend_from_collections(
    store: Store,
    documents: DataFrame,
    recommender: Recommender = Recommender(),
    run_id: str | None = None,
) -> None:
    """Like `recommend`, but read schemaless movies and ratings from `(collection_name, doc)` rows.

    Inferred schemas are written to `document_schemas` and rejected documents to
    `document_quarantine`.
    """
    if store.has_applied(label := job_label("document run", run_id)):
        return
    with Collections(documents) as collections, store.update(label) as update:
        update.append("document_quarantine", collections.rejects)
        update.replace("document_schemas", infer_schemas(documents))
        _append_run(update, recommender.picks(collections.ratings), collections.movies)


def _append_run(update: Update, recommendations: DataFrame, movies: DataFrame) -> None:
    update.append(
        "recommendations", recommendations.select("movieid", "rating", "userid")
    )
    update.append(
        "recommendationstitle", join_titles(update.added("recommendations"), movies)
    )


def get_stored_recommendations(store: Store, k: int = DEFAULT_LIST_LENGTH) -> DataFrame:
    """Return each user's top `k` stored recommendations with their titles and title row counts."""
    recommendations = store.read("recommendations", schemas.RECOMMENDATIONS)
    title_summary = (
        store.read("recommendationstitle", schemas.RECOMMENDATIONS_WITH_TITLES)
        .groupBy("userid", "movieid")
        .agg(count("*").alias("titled_rows"), F.min("title").alias("title"))
    )
    return (
        get_top_k_per_group(recommendations, ["userid"], [desc("rating"), "movieid"], k)
        .join(title_summary, ["userid", "movieid"], "left")
        .fillna(0, ["titled_rows"])
        .select("userid", "place", "movieid", "rating", "titled_rows", "title")
    )
