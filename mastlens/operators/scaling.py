"""Min-max scaling and standardisation. Constant columns are scaled to 0."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit


class ScalingStats(NamedTuple):
    """A column's min, max, mean and population standard deviation; all ``None`` if it has no values."""

    column: str
    low: float | None
    high: float | None
    mean: float | None
    deviation: float | None

    def to_unit_range(self) -> Column:
        """Return the column min-max scaled to [0, 1]."""
        return (
            lit(0.0)
            if self.low == self.high
            else (col(self.column) - self.low) / (self.high - self.low)
        )

    def to_standard_score(self) -> Column:
        """Return the column as a z-score."""
        is_constant = self.low == self.high or not self.deviation
        return (
            lit(0.0) if is_constant else (col(self.column) - self.mean) / self.deviation
        )


def compute_scaling_stats(df: DataFrame, columns: Sequence[str]) -> list[ScalingStats]:
    """Compute the scaling statistics of all given columns in one pass."""
    agg_exprs = [
        f"array(min({name}), max({name}), avg({name}), stddev_pop({name}))"
        for name in columns
    ]
    return [
        ScalingStats(name, *stats)
        for name, stats in zip(columns, df.selectExpr(*agg_exprs).first())
    ]


def min_max_scaled_vector(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array of the columns, each min-max scaled to [0, 1] using statistics from ``df``."""
    return array(
        *[stats.to_unit_range() for stats in compute_scaling_stats(df, columns)]
    )


def standardised_vector(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array of the columns, each converted to a z-score using statistics from ``df``."""
    return array(
        *[stats.to_standard_score() for stats in compute_scaling_stats(df, columns)]
    )
