"""End-to-end lapse pipeline, from the panel to campaign target lists, using a single saved classifier."""

import logging
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mastlens.functions.draws import DEFAULT_SEED
from mastlens.operators.boosting import Classifier
from mastlens.operators.clustering import ClusteringModel, fit_clusters
from mastlens.operators.scaling import min_max_scaled_vector
from mastlens.plans.lapse import segments
from mastlens.plans.lapse.features import FEATURES
from mastlens.plans.lapse.model import LapseModel, LapseTrainingSpec
from mastlens.plans.lapse.tuning import ELBOW_KS, tabulate_inertia
from mastlens.plans.panel.cleaning import KEY, LABEL, read_panel
from mastlens.plans.panel.usage import USAGE_MEASURES
from mastlens.runtime import checkpoint, run_concurrently, resolve_output_dir
from mastlens.sources.csv_files import csv_writer, read_csv
from mastlens.sources.schemas import SCHEMAS
from mastlens.sources.stages import StageCache

log = logging.getLogger(__name__)

PREDICTION_SCHEMA = (
    f"{SCHEMAS['subscriber_panel']}, lapse_probability double, preds int"
)
SEGMENT_SCHEMA = f"{KEY} bigint, usage_segment int, pca_segment int"


@dataclass(frozen=True)
class FeatureSpace:
    """A feature space for clustering predicted lapsers, with the candidate values of k and the one to segment by."""

    name: str
    compared: range
    chosen: int
    seed: int


FEATURE_SPACES = (
    FeatureSpace("usage", ELBOW_KS, segments.USAGE_SEGMENTS, DEFAULT_SEED),
    FeatureSpace("pca", range(1, 20), segments.NUM_PCA_SEGMENTS, segments.PCA_SEED),
)


@dataclass(frozen=True)
class Segmentation:
    """Predicted lapsers with one vector column per feature space, and the clustering models fitted in each space."""

    placed: DataFrame
    fits: dict[FeatureSpace, dict[int, ClusteringModel]]

    def inertia(self) -> DataFrame:
        """Return the k-means inertia for each ``space`` and number of clusters."""
        spark = self.placed.sparkSession
        num_lapsers = self.placed.count()
        usage_df, pca_df = (
            tabulate_inertia(spark, models_by_k, num_lapsers).select(
                lit(space.name).alias("space"), "*"
            )
            for space, models_by_k in self.fits.items()
        )
        return usage_df.union(pca_df)

    def labels(self) -> DataFrame:
        """Return each predicted lapser's segment in each feature space."""
        df = self.placed
        for space, models_by_k in self.fits.items():
            df = (
                models_by_k[space.chosen]
                .assign(df, space.name, f"{space.name}_segment")
                .drop(space.name)
            )
        return df


def segment_lapsers(predictions_df: DataFrame) -> Segmentation:
    """Cluster predicted lapsers by scaled usage and by its principal components, for every candidate k."""
    lapsers_df = checkpoint(
        predictions_df.filter(segments.IS_PREDICTED_LAPSER).select(
            KEY, *segments.SEGMENTED_MEASURES
        )
    )
    vectors_df = segments.with_principal_components(lapsers_df, lapsers_df)
    vectors_df = checkpoint(
        vectors_df.select(
            KEY,
            min_max_scaled_vector(lapsers_df, USAGE_MEASURES).alias("usage"),
            vectors_df.point.alias("pca"),
        )
    )

    def fit_models(space: FeatureSpace) -> dict[int, ClusteringModel]:
        return fit_clusters(vectors_df, space.name, space.compared, space.seed)

    return Segmentation(
        vectors_df,
        dict(
            zip(
                FEATURE_SPACES,
                run_concurrently(
                    predictions_df.sparkSession, fit_models, FEATURE_SPACES
                ),
            )
        ),
    )


def lapse_campaign_run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train once, score all rows, compare cluster counts, segment predicted lapsers and publish; safe to restart.

    Writes four stages to ``<output_dir>/lapse_campaign``: ``model`` with its learning curve, and the CSV exports
    ``predictions``, ``inertia`` and ``segments``. Stages already completed for the same panel, features and
    settings are skipped. Returns the published prediction and segments for every panel row.
    """
    spec = LapseTrainingSpec(read_panel(spark, data_dir))
    campaign_dir = f"{resolve_output_dir(spark, output_dir)}/lapse_campaign"
    stages = StageCache(
        spark, campaign_dir, f"{spec.source}; {FEATURES}; {spec.settings}"
    )

    model = LapseModel(
        Classifier.load(spark, stages.run("model", spec.train_and_save)), spec
    )
    predictions_path = stages.run(
        "predictions",
        lambda staging_dir: csv_writer(model.predict(spec.panel)).save(staging_dir),
    )
    predictions_df = read_csv(spark, predictions_path, PREDICTION_SCHEMA)

    get_segmentation = cache(lambda: segment_lapsers(predictions_df))

    def report_inertia(staging_dir: str) -> None:
        inertia_df = get_segmentation().inertia()
        log.info(
            "Inertia of predicted lapsers: %s",
            {(row.space, row.k): row.inertia for row in inertia_df.collect()},
        )
        csv_writer(inertia_df.coalesce(1)).save(staging_dir)

    stages.run("inertia", report_inertia)
    segments_path = stages.run(
        "segments",
        lambda staging_dir: csv_writer(get_segmentation().labels()).save(staging_dir),
    )
    published_df = predictions_df.select(
        KEY, "subscriber_id", LABEL, "lapse_probability", "preds"
    )
    return published_df.join(
        read_csv(spark, segments_path, SEGMENT_SCHEMA), KEY, "left"
    )
