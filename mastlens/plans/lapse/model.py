"""The classifier that predicts which subscribers will stop making in-app purchases next month."""

import logging
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mastlens.operators.boosting import BoostingParams, Classifier, TrainingDataset
from mastlens.operators.evaluation import classification_report, confusion, predicted
from mastlens.operators.profiling import compute_content_hash
from mastlens.operators.sampling import undersample_condition
from mastlens.plans.lapse.features import (
    FEATURES,
    build_training_features,
    with_features,
)
from mastlens.plans.lapse.samples import holdout_condition
from mastlens.plans.panel.cleaning import KEY, LABEL, read_panel, fill_nulls_with_zero
from mastlens.runtime import checkpoint, resolve_output_dir, create_local_df
from mastlens.sources import files
from mastlens.sources.csv_files import write_csv
from mastlens.sources.publishing import publish

log = logging.getLogger(__name__)

BOOSTING_PARAMS = BoostingParams(
    learning_rate=0.1,
    max_depth=7,
    max_trees=100,
    patience=30,
    min_gain=0.1,
    min_child_weight=5,
)


@dataclass(frozen=True)
class LapseTrainingSpec:
    """The input panel and hyperparameters for training a lapse classifier."""

    panel: DataFrame
    settings: BoostingParams = BOOSTING_PARAMS

    @cached_property
    def source(self) -> str:
        """The panel's content hash, used to check whether a saved classifier was trained on it."""
        return compute_content_hash(self.panel)

    @cached_property
    def examples(self) -> DataFrame:
        """Features of the cleaned panel, balanced by undersampling, with 20% of rows flagged ``held_out``."""
        features_df = build_training_features(self.panel)
        seed = self.settings.seed
        labels_df = checkpoint(features_df.select(KEY, LABEL))
        is_sampled = undersample_condition(labels_df, KEY, LABEL, seed)
        return features_df.filter(is_sampled).withColumn(
            "held_out", holdout_condition(labels_df.filter(is_sampled), seed)
        )

    def train(self, train_auc: bool = False) -> Classifier:
        """Train a classifier, using the holdout set only for early stopping."""
        return TrainingDataset.prepare(
            self.examples, FEATURES, LABEL, col("held_out")
        ).fit(self.settings, train_auc)

    def train_and_save(self, model_dir: str) -> None:
        """Train a classifier and save it to a new directory with its full learning curve and the panel's hash."""
        replace(self.train(train_auc=True), source=self.source).save(
            self.panel.sparkSession, model_dir
        )

    def differences(self, saved_classifier: Classifier) -> list[str]:
        """List the training inputs that differ between a saved classifier and this spec."""
        checks = {
            "panel": saved_classifier.source == self.source,
            "features": saved_classifier.binning.features == tuple(FEATURES),
            "settings": saved_classifier.settings == self.settings,
        }
        return [name for name, matches in checks.items() if not matches]


@dataclass(frozen=True)
class LapseModel:
    """A trained classifier and its training spec."""

    classifier: Classifier
    study: LapseTrainingSpec

    @property
    def holdout(self) -> DataFrame:
        """The features of the balanced rows that were held out from training."""
        return self.study.examples.filter("held_out")

    def predict(self, panel_df: DataFrame) -> DataFrame:
        """Add ``lapse_probability`` and ``preds`` to every panel row, filling numeric nulls with 0."""
        scored_df = self._score(with_features(fill_nulls_with_zero(panel_df)))
        return scored_df.select(*panel_df.columns, "lapse_probability", "preds")

    def confusion(self, predictions_df: DataFrame) -> DataFrame:
        """Return confusion matrix counts for the ``holdout`` set and for ``all`` rows of ``predictions_df``."""
        holdout_counts_df, all_counts_df = (
            confusion(df, "preds", LABEL).select(lit(name).alias("dataset"), "*")
            for name, df in (
                ("holdout", self._score(self.holdout)),
                ("all", predictions_df),
            )
        )
        return holdout_counts_df.union(all_counts_df)

    def _score(self, features_df: DataFrame) -> DataFrame:
        scored_df = self.classifier.score(features_df, "lapse_probability")
        return scored_df.withColumn("preds", predicted("lapse_probability"))


def train_lapse_model(
    panel_df: DataFrame,
    model_dir: str | None = None,
    settings: BoostingParams = BOOSTING_PARAMS,
) -> LapseModel:
    """Train on the cleaned panel, balanced by undersampling, with 20% held out for early stopping.

    If ``model_dir`` holds a classifier trained with the same panel, features and settings, it is reused.
    Otherwise a new one is trained and, if ``model_dir`` is set, replaces the saved one.
    """
    spark = panel_df.sparkSession
    spec = LapseTrainingSpec(panel_df, settings)
    if not model_dir:
        return LapseModel(spec.train(), spec)
    load_classifier = partial(Classifier.load, spark, model_dir)
    if saved_classifier := load_classifier():
        if not (differences := spec.differences(saved_classifier)):
            return LapseModel(saved_classifier, spec)
        log.warning(
            "Training again: the classifier in %s differs in its %s",
            model_dir,
            " and ".join(differences),
        )
    elif files.list_folder(spark, model_dir):
        raise FileExistsError(f"{model_dir} holds something other than a classifier.")
    publish(spark, model_dir, spec.train_and_save)
    return LapseModel(load_classifier(), spec)


def lapse_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the lapse model and export the full panel with a prediction for every row."""
    panel_df = read_panel(spark, data_dir)
    model = train_lapse_model(panel_df, model_dir)
    predictions_df = checkpoint(model.predict(panel_df))
    for counts in model.confusion(predictions_df).collect():
        log.info("Lapse confusion counts: %s", counts.asDict())
    write_csv(
        predictions_df, f"{resolve_output_dir(spark, output_dir)}/lapse_predictions"
    )
    return predictions_df.select(
        KEY, "subscriber_id", LABEL, "lapse_probability", "preds"
    )


def lapse_model_report(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Report the lapse classifier's precision, recall and F1 per class, on the holdout set and the full panel."""
    panel_df = read_panel(spark, data_dir)
    model = train_lapse_model(panel_df, model_dir)
    return classification_report(model.confusion(model.predict(panel_df)), ["dataset"])


def lapse_feature_importance(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Rank the lapse features by how often the trained trees split on them."""
    split_counts = train_lapse_model(
        read_panel(spark, data_dir), model_dir
    ).classifier.split_counts()
    total_splits = max(sum(split_counts.values()), 1)
    ranked_features = sorted(
        split_counts, key=lambda feature: (-split_counts[feature], feature)
    )
    return create_local_df(
        spark,
        [
            (feature, split_counts[feature], split_counts[feature] / total_splits, rank)
            for rank, feature in enumerate(ranked_features, 1)
        ],
        "feature string, split_count bigint, importance double, rn int",
    )


def lapse_learning_curve(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the lapse classifier's training and holdout AUC per boosting round, showing why training stopped."""
    panel_df = read_panel(spark, data_dir)
    if model_dir:
        return train_lapse_model(panel_df, model_dir).classifier.learning_curve(spark)
    return LapseTrainingSpec(panel_df).train(train_auc=True).learning_curve(spark)
