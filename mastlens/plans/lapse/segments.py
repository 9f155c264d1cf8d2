"""Campaign segmentation of subscribers who are predicted to lapse."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from mastlens.functions.draws import DEFAULT_SEED
from mastlens.operators.clustering import fit_clusters, fit_pca
from mastlens.operators.profiling import compute_correlations
from mastlens.operators.quantiles import QUARTILES, compute_box_plot_stats, describe
from mastlens.operators.scaling import standardised_vector, min_max_scaled_vector
from mastlens.plans.lapse.model import train_lapse_model
from mastlens.plans.panel.cleaning import KEY, read_panel
from mastlens.plans.panel.usage import USAGE_MEASURES
from mastlens.runtime import checkpoint, resolve_output_dir
from mastlens.sources.csv_files import write_csv

log = logging.getLogger(__name__)

USAGE_SEGMENTS = 4
# PCA inputs: the usage measures, with voice revenue in place of voice calls.
PCA_MEASURES = [
    "m0_arpu_dls",
    "m0_rev_voice",
    "m0_vol_broadband",
    "m0_app_rev",
    "m0_app_trx",
    "m0_dur_voice",
    "m0_app_recharge_trx",
]
SEGMENTED_MEASURES = list(dict.fromkeys(USAGE_MEASURES + PCA_MEASURES))
NUM_PCA_COMPONENTS = 4
NUM_PCA_SEGMENTS = 3
PCA_SEED = 453
IS_PREDICTED_LAPSER = "preds = 1"


def segment_by_usage(
    predictions_df: DataFrame,
    segments: int = USAGE_SEGMENTS,
    measures: list[str] = USAGE_MEASURES,
) -> DataFrame:
    """Add ``segment``, each predicted lapser's k-means cluster on min-max scaled usage; null for other rows."""
    vectors_df = predictions_df.withColumn(
        "point",
        min_max_scaled_vector(predictions_df.filter(IS_PREDICTED_LAPSER), measures),
    )
    return _with_segments(vectors_df, segments, DEFAULT_SEED).drop("point")


def _with_segments(vectors_df: DataFrame, segments: int, seed: int) -> DataFrame:
    """Cluster predicted lapsers by ``point``, and set ``point`` and ``segment`` to null for other rows."""
    model = fit_clusters(
        vectors_df.filter(IS_PREDICTED_LAPSER), "point", [segments], seed
    )[segments]
    masked_cols = {
        name: expr(f"if({IS_PREDICTED_LAPSER}, {name}, NULL)")
        for name in ("point", "segment")
    }
    return model.assign(vectors_df, "point", "segment").withColumns(masked_cols)


def with_principal_components(df: DataFrame, fit_df: DataFrame) -> DataFrame:
    """Add ``point``, the top principal components of standardised usage, with scaling and PCA fitted on ``fit_df``."""
    standardised_col = standardised_vector(fit_df, PCA_MEASURES)
    pca_model = fit_pca(
        fit_df.select(standardised_col.alias("point")), "point", len(PCA_MEASURES)
    )
    return df.withColumn("point", standardised_col).withColumn(
        "point", pca_model.project("point", NUM_PCA_COMPONENTS)
    )


def segment_by_pca(
    predictions_df: DataFrame, segments: int = NUM_PCA_SEGMENTS
) -> DataFrame:
    """Add each predicted lapser's principal components and k-means ``segment`` in PCA space; null for other rows."""
    segmented_df = _with_segments(
        with_principal_components(
            predictions_df, predictions_df.filter(IS_PREDICTED_LAPSER)
        ),
        segments,
        PCA_SEED,
    )
    component_exprs = [
        f"point[{i}] AS component{i + 1}" for i in range(NUM_PCA_COMPONENTS)
    ]
    return segmented_df.selectExpr(*predictions_df.columns, *component_exprs, "segment")


def profile_segments(segmented_df: DataFrame, measures: list[str]) -> DataFrame:
    """Return each segment's size and, per measure, its quartiles, mean and min-max scaled mean."""
    measure_window = Window.partitionBy("measure")
    summary_df = describe(
        segmented_df.filter(IS_PREDICTED_LAPSER), measures, ["segment"]
    ).withColumns(
        {
            "lapsers": F.sum("value_count").over(measure_window),
            "low": F.min("min_value").over(measure_window),
            "high": F.max("max_value").over(measure_window),
        }
    )
    return summary_df.selectExpr(
        "segment",
        "measure",
        "value_count AS segment_size",
        "100 * value_count / lapsers AS percent_of_lapsers",
        "least(greatest(try_divide(mean - low, high - low), 0), 1) AS mean_scaled",
        "mean AS mean_value",
        *QUARTILES,
    )


def summarise_lapsers(segmented_df: DataFrame, measures: list[str]) -> DataFrame:
    """Return raw and ``scaled`` summary statistics per measure and ``lapser_group`` (``all`` and each segment).

    Min-max scaling uses the range over all predicted lapsers. It is linear, so it is applied after aggregation.
    """
    group_expr = "explode(array('all', string(segment))) AS lapser_group"
    summary_df = describe(
        segmented_df.filter(IS_PREDICTED_LAPSER).selectExpr(group_expr, *measures),
        measures,
        ["lapser_group"],
    )
    measure_window = Window.partitionBy("measure")
    overall_min = F.min("min_value").over(measure_window)
    overall_max = F.max("max_value").over(measure_window)
    stacked_df = summary_df.withColumns(
        {"low": overall_min, "width": overall_max - overall_min}
    ).selectExpr(
        "*", "stack(2, false, 0D, 1D, true, low, width) AS (scaled, origin, unit)"
    )

    def rescale_expr(col_name: str) -> str:
        return f"if(unit = 0, 0, ({col_name} - origin) / unit) AS {col_name}"

    return stacked_df.selectExpr(
        *[
            "lapser_group",
            "measure",
            "scaled",
            "value_count AS row_count",
            rescale_expr("mean"),
        ],
        "if(unit = 0, 0 * std, std / unit) AS std",
        *map(rescale_expr, ["min_value", *QUARTILES, "max_value"]),
    )


def build_usage_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every panel row and checkpoint the predictions with the usage measures needed for segmentation."""
    panel_df = read_panel(spark, data_dir)
    predictions_df = train_lapse_model(panel_df, model_dir).predict(panel_df)
    return checkpoint(
        predictions_df.select(KEY, "subscriber_id", "preds", *SEGMENTED_MEASURES)
    )


def _log_segment_sizes(segmented_df: DataFrame) -> None:
    sizes = dict(
        segmented_df.filter(IS_PREDICTED_LAPSER).groupBy("segment").count().collect()
    )
    for segment, size in sorted(sizes.items()):
        log.info(
            "Segment %d: %d subscribers (%.1f%%)",
            segment,
            size,
            100 * size / sum(sizes.values()),
        )


def lapser_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = USAGE_SEGMENTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster predicted lapsers into usage segments for campaigns."""
    segmented_df = segment_by_usage(
        build_usage_predictions(spark, data_dir, model_dir), segments
    )
    segmented_df = checkpoint(
        segmented_df.select(KEY, "subscriber_id", "preds", "segment")
    )
    _log_segment_sizes(segmented_df)
    return segmented_df


def lapser_segment_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = USAGE_SEGMENTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Profile the usage segments of predicted lapsers by size, mean usage and quartiles."""
    return profile_segments(
        segment_by_usage(build_usage_predictions(spark, data_dir, model_dir), segments),
        USAGE_MEASURES,
    )


def lapser_segment_box_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = USAGE_SEGMENTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return box plot statistics of usage for each usage segment of predicted lapsers."""
    segmented_df = segment_by_usage(
        build_usage_predictions(spark, data_dir, model_dir), segments
    )
    return compute_box_plot_stats(
        segmented_df.filter(IS_PREDICTED_LAPSER), USAGE_MEASURES, ["segment"]
    )


def lapser_pca_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = NUM_PCA_SEGMENTS,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Segment predicted lapsers by the principal components of their usage, and export the labels."""
    segmented_df = segment_by_pca(
        build_usage_predictions(spark, data_dir, model_dir), segments
    )
    segmented_df = checkpoint(segmented_df.drop("subscriber_id", *SEGMENTED_MEASURES))
    _log_segment_sizes(segmented_df)
    labels_df = segmented_df.filter(IS_PREDICTED_LAPSER).select(KEY, "segment")
    write_csv(labels_df, f"{resolve_output_dir(spark, output_dir)}/lapser_pca_segments")
    return segmented_df


def lapser_pca_segment_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = NUM_PCA_SEGMENTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Profile the PCA segments in terms of the original measures, which campaigns can act on."""
    segmented_df = segment_by_pca(
        build_usage_predictions(spark, data_dir, model_dir), segments
    )
    return profile_segments(checkpoint(segmented_df), PCA_MEASURES)


def lapser_segment_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = USAGE_SEGMENTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return count, mean, standard deviation, min, max and quartiles of usage per usage segment of predicted lapsers."""
    segmented_df = segment_by_usage(
        build_usage_predictions(spark, data_dir, model_dir), segments
    )
    return describe(
        checkpoint(segmented_df.filter(IS_PREDICTED_LAPSER)),
        USAGE_MEASURES,
        ["segment"],
    )


def predicted_lapser_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = USAGE_SEGMENTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return raw and scaled usage statistics for predicted lapsers, overall and per segment."""
    return summarise_lapsers(
        segment_by_usage(build_usage_predictions(spark, data_dir, model_dir), segments),
        USAGE_MEASURES,
    )


def predicted_lapser_correlation(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute correlations between the usage measures of predicted lapsers, to identify redundant features."""
    lapsers_df = build_usage_predictions(spark, data_dir, model_dir).filter(
        IS_PREDICTED_LAPSER
    )
    return compute_correlations(lapsers_df, SEGMENTED_MEASURES).withColumnRenamed(
        "pair_count", "row_count"
    )
