"""The scheduled job that publishes last month's outlet dataset and site labels."""

import traceback
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mastlens.functions.periods import month_of, shift_month
from mastlens.plans.outlets.activity import OUTLET_DATASET, build_outlet_dataset
from mastlens.plans.outlets.optimum import OPTIMUM_LABELS, optimum_outlet_labels
from mastlens.runtime import resolve_output_dir
from mastlens.sources.run_log import RunLog

DEFAULT_RUN_DATE = date(2021, 12, 31)


def open_run_log(spark: SparkSession, output_dir: str, month: str) -> RunLog:
    """Open the log shared by all runs for the given month."""
    return RunLog(spark, f"{output_dir}/logs/monthly_outlet_run/{month}")


def monthly_outlet_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the outlet dataset and site labels for the month before ``run_date``; safe to restart.

    If the month's dataset is complete but its labels are not, the run resumes from that dataset. Otherwise it
    rebuilds both, picking up late-arriving sales. Other months are never modified. Returns the published labels.
    """
    month = shift_month(month_of(run_date), -1)
    output_dir = resolve_output_dir(spark, output_dir)
    log = open_run_log(spark, output_dir, month)
    log.append("INFO", f"Run of {run_date} started for {month}.")
    try:
        if OUTLET_DATASET.is_complete(
            spark, output_dir, month
        ) and not OPTIMUM_LABELS.is_complete(spark, output_dir, month):
            log.append("INFO", "Resuming from the dataset of an earlier run.")
        else:
            OUTLET_DATASET.write(
                build_outlet_dataset(spark, data_dir, [month]), output_dir, [month]
            )
            log.append(
                "INFO",
                f"Dataset published in {OUTLET_DATASET.folder(output_dir, month)}.",
            )
        labels = optimum_outlet_labels(
            spark, data_dir, months=[month], output_dir=output_dir, reuse=True
        )
    except Exception:
        log.append("ERROR", traceback.format_exc())
        raise
    log.append(
        "INFO", f"Labels published in {OPTIMUM_LABELS.folder(output_dir, month)}."
    )
    return labels
