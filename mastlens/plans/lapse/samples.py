"""Train/test splitting and class balancing for the panel, where lapsers are the minority class."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from mastlens.functions.draws import DEFAULT_SEED
from mastlens.operators.sampling import sample_condition, undersample_condition, smote
from mastlens.plans.lapse.features import FEATURES, build_training_features
from mastlens.plans.panel.cleaning import KEY, LABEL, clean_panel, read_panel
from mastlens.runtime import checkpoint


def holdout_condition(df: DataFrame, seed: int = DEFAULT_SEED) -> Column:
    """Return a filter condition that selects a random 20% of the rows, rounded up."""
    return sample_condition(
        df, KEY, lambda num_rows: -(-num_rows // 5), "test split", seed
    )


def ten_percent_sample_condition(df: DataFrame, seed: int = DEFAULT_SEED) -> Column:
    """Return a filter condition that selects a random 10% of the rows, rounded down."""
    return sample_condition(df, KEY, lambda num_rows: num_rows // 10, "tenth", seed)


def _read_clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(clean_panel(read_panel(spark, data_dir)).select(KEY, LABEL))


def lapse_train_test_split(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split the cleaned panel into exactly 80% training and 20% test rows."""
    labels_df = _read_clean_labels(spark, data_dir)
    return labels_df.withColumn(
        "dataset", when(holdout_condition(labels_df, seed), "test").otherwise("train")
    )


def lapse_undersample(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance the cleaned panel by selecting all lapsers and an equal-sized random sample of non-lapsers."""
    labels_df = _read_clean_labels(spark, data_dir)
    return labels_df.withColumn(
        "selected", undersample_condition(labels_df, KEY, LABEL, seed)
    )


def lapse_smote(
    spark: SparkSession,
    data_dir: str,
    *,
    recall: float = 0.97,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate SMOTE rows that balance the lapse classes by interpolating between minority-class neighbours.

    ``recall`` is the target recall of the approximate nearest-neighbour search; 1 makes it exact.
    """
    features_df = checkpoint(build_training_features(read_panel(spark, data_dir)))
    return smote(features_df, KEY, LABEL, FEATURES, recall=recall, seed=seed)


def panel_tenth_sample(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag a random sample of exactly 10% of the panel, for diagnostics too expensive to run on all rows."""
    keys_df = read_panel(spark, data_dir).select(KEY, "subscriber_id")
    return keys_df.withColumn("selected", ten_percent_sample_condition(keys_df, seed))
