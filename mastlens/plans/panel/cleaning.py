"""Deduplicate and validate the subscriber panel for model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from mastlens.functions.logic import first_match, matching_condition_names
from mastlens.operators.duplicates import find_duplicate_rows, deduplicate_keep_first
from mastlens.operators.ranking import ascending_nulls_last
from mastlens.operators.running import add_row_numbers
from mastlens.runtime import checkpoint
from mastlens.sources.schemas import PANEL_MEASURES, PANEL_MONTHS
from mastlens.sources.tables import read_table

KEY = "row_no"
LABEL = "app_lapse"
NUMERIC_COLUMNS = [LABEL, *PANEL_MEASURES]
# Two rows are duplicates if they match on every column except row number and subscriber id.
DEDUP_COLUMNS = [*NUMERIC_COLUMNS, "city", "region", "area"]
# Sentinel value that the source system writes for an unknown tenure.
PLACEHOLDER_LOS = 9320

# Rules that exclude a row from training, in priority order: the first match is reported.
COMPLETENESS_RULES = {"null_los": "los IS NULL", "null_city": "city IS NULL"}
# These rules are evaluated after numeric nulls are filled with 0.
PLAUSIBILITY_RULES = {
    "placeholder_los": f"los = {PLACEHOLDER_LOS}",
    "negative_arpu": "least(m0_arpu_dls, m1_arpu_dls, m2_arpu_dls, m2_arpu_all) < 0",
    "stayed_without_revenue": "arpu_30d_after = 0 AND app_lapse = 0",
    "lapsed_without_purchase": "m0_app_rev = 0 AND app_lapse = 1",
    "new_with_history": "los = 0 AND greatest(m1_arpu_all, m2_arpu_all) > 0",
}
# Sort duplicates by the label and the first nine measures to keep each group's rows together.
DUPLICATE_SORT_COLUMNS = [*NUMERIC_COLUMNS[:10], KEY]


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the subscriber panel."""
    return read_table(spark, data_dir, "subscriber_panel")


def fill_nulls_with_zero(panel: DataFrame) -> DataFrame:
    """Fill null measures and labels with 0."""
    return panel.fillna(0, NUMERIC_COLUMNS)


def _first_rejection_reason(rules: dict[str, str]) -> Column:
    return first_match((F.expr(condition), name) for name, condition in rules.items())


def _with_cleaning_outcome(panel: DataFrame) -> DataFrame:
    """Fill numeric nulls with 0 and add ``outcome``: the first rejection reason, or ``kept`` if there is none."""
    checked = fill_nulls_with_zero(
        panel.withColumn("outcome", _first_rejection_reason(COMPLETENESS_RULES))
    )
    return checked.withColumn(
        "outcome",
        coalesce("outcome", _first_rejection_reason(PLAUSIBILITY_RULES), lit("kept")),
    )


def clean_panel(panel: DataFrame) -> DataFrame:
    """Deduplicate keeping the first row, drop incomplete or implausible rows, and fill numeric nulls with 0."""
    return (
        _with_cleaning_outcome(deduplicate_keep_first(panel, DEDUP_COLUMNS, KEY))
        .filter("outcome = 'kept'")
        .drop("outcome")
    )


def count_cleaning_outcomes(panel: DataFrame) -> DataFrame:
    """Count the rows removed by each cleaning rule and the rows kept, with the class balance of each outcome."""
    dedup_groups = _with_cleaning_outcome(panel.groupBy(*DEDUP_COLUMNS).count())
    group_counts = dedup_groups.selectExpr(
        LABEL, "stack(2, outcome, 1L, 'duplicate', count - 1) AS (outcome, count)"
    )
    outcome_counts = checkpoint(
        group_counts.filter("count > 0")
        .groupBy("outcome")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr(f"sum(if({LABEL} = 1, count, 0)) AS lapsed"),
            F.expr(f"sum(if({LABEL} = 0, count, 0)) AS stayed"),
        )
    )
    return outcome_counts.withColumn(
        "all_rows", outcome_counts.select(F.sum("row_count")).scalar()
    ).selectExpr(
        "outcome",
        "row_count",
        "100 * row_count / all_rows AS percent_of_rows",
        "lapsed",
        "stayed",
        "lapsed / row_count AS lapse_share",
        "try_divide(lapsed, stayed) AS lapse_ratio",
    )


def find_revenue_mismatches(panel: DataFrame) -> DataFrame:
    """Return rows where a revenue component, or the sum of the components, exceeds the month's total revenue."""
    rules = {}
    for month in PANEL_MONTHS:
        components = {
            "voice": f"{month}_rev_voice",
            "sms": f"{month}_rev_sms",
            "app": f"{month}_app_rev",
        }
        revenue_exprs = {
            name: column
            for name, column in components.items()
            if column in PANEL_MEASURES
        }
        revenue_exprs["sum"] = " + ".join(revenue_exprs.values())
        rules |= {
            f"{month}_{name}": F.expr(f"{expr} > {month}_arpu_all")
            for name, expr in revenue_exprs.items()
        }
    checked = panel.withColumn(
        "broken_rules", matching_condition_names(dict(sorted(rules.items())))
    )
    rule_results = checked.selectExpr(
        KEY, "subscriber_id", "size(broken_rules) AS rule_count", "broken_rules"
    )
    return rule_results.filter("rule_count > 0")


def list_duplicates(panel: DataFrame) -> DataFrame:
    """Return every row of each duplicate group, with a ``sort_position`` that keeps similar rows together."""
    output_columns = [KEY, "subscriber_id", f"first_{KEY}", "group_size"]
    duplicates = find_duplicate_rows(panel, DEDUP_COLUMNS, KEY).select(
        *dict.fromkeys([*output_columns, *DUPLICATE_SORT_COLUMNS])
    )
    return add_row_numbers(
        duplicates, ascending_nulls_last(*DUPLICATE_SORT_COLUMNS), "sort_position"
    ).select(*output_columns, "sort_position")


def lapse_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the panel for training by removing duplicate, incomplete and inconsistent rows."""
    return clean_panel(read_panel(spark, data_dir))


def lapse_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each cleaning rule removes, and whether it shifts the class balance."""
    return count_cleaning_outcomes(read_panel(spark, data_dir))


def panel_revenue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cleaned panel rows whose revenue components exceed the month's total revenue."""
    return find_revenue_mismatches(lapse_clean_panel(spark, data_dir))


def panel_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows in the panel's duplicate groups, with a sort position for manual review."""
    return list_duplicates(read_panel(spark, data_dir))
