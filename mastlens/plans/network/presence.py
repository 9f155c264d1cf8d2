"""Attribute a subscriber's transactions to the cells where the subscriber was present that day."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from mastlens.functions.logic import sum_columns
from mastlens.functions.periods import yearmonth
from mastlens.functions.text import cell_key
from mastlens.operators.joins import find_skewed_keys, skew_join, split_by_skewed_keys
from mastlens.plans.network.cells import CELL_MONTH_KEYS
from mastlens.sources.daily import is_bucketed

SUBSCRIBER_DAY_KEYS = ["msisdn", "event_date"]


def count_sightings(presence: DataFrame) -> DataFrame:
    """Count presence rows from both feeds per subscriber, day and cell (``lacci``), as ``sightings``."""
    counts = presence.groupBy(*SUBSCRIBER_DAY_KEYS, cell_key().alias("lacci")).agg(
        count("*").alias("sightings")
    )
    return counts.withColumn("yearmonth", yearmonth("event_date"))


def aggregate_by_day(
    facts: DataFrame, group_columns: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Sum ``amount_columns`` by ``msisdn``, ``event_date`` and ``group_columns``."""
    return facts.groupBy(*SUBSCRIBER_DAY_KEYS, *group_columns).agg(
        *sum_columns(*amount_columns)
    )


def attribute_to_cells(
    daily_facts: DataFrame, sightings: DataFrame, amount_columns: Sequence[str]
) -> DataFrame:
    """Join daily totals to cells on subscriber and day, weighting the amounts by each cell's ``sightings``.

    A fact counts once per matching presence row, including duplicates, or once under a null cell if unmatched.
    When both sides are pre-aggregated, high-volume subscribers and duplicate rows cause no join explosion.
    Inputs from the daily store are already bucketed by subscriber and day, and are joined without a shuffle.
    """
    if is_bucketed(sightings, SUBSCRIBER_DAY_KEYS):
        joined_df = daily_facts.join(
            sightings.drop("yearmonth"), SUBSCRIBER_DAY_KEYS, "left"
        )
    else:
        joined_df = skew_join(
            daily_facts, sightings.drop("yearmonth"), SUBSCRIBER_DAY_KEYS, "left"
        )
    weighted_amounts = {
        column: expr(f"{column} * coalesce(sightings, 1)") for column in amount_columns
    }
    return joined_df.withColumns(
        weighted_amounts | {"yearmonth": yearmonth("event_date")}
    )


def aggregate_by_cell(
    facts: DataFrame,
    presence: DataFrame,
    group_columns: Sequence[str],
    amount_columns: Sequence[str],
) -> DataFrame:
    """Attribute facts to cells, and sum ``amount_columns`` by ``yearmonth``, ``lacci`` and ``group_columns``.

    Nearly all subscriber-days have only one or two rows, so pre-aggregating them would add a needless shuffle.
    Both sides are checked for skewed keys that would explode the join, and only those are pre-aggregated. The
    result doesn't depend on which keys are detected as skewed.
    """
    non_key_columns = [
        name for name in group_columns if name not in SUBSCRIBER_DAY_KEYS
    ]
    facts = facts.select(*SUBSCRIBER_DAY_KEYS, *non_key_columns, *amount_columns)
    join_inputs = []
    if (
        skewed_keys := find_skewed_keys(facts, presence, SUBSCRIBER_DAY_KEYS)
    ) is not None:
        facts, skewed_facts = split_by_skewed_keys(
            facts, skewed_keys, SUBSCRIBER_DAY_KEYS
        )
        presence, skewed_presence = split_by_skewed_keys(
            presence, skewed_keys, SUBSCRIBER_DAY_KEYS
        )
        join_inputs.append(
            (
                aggregate_by_day(skewed_facts, non_key_columns, amount_columns),
                count_sightings(skewed_presence),
            )
        )
    join_inputs.append(
        (
            facts,
            presence.select(
                *SUBSCRIBER_DAY_KEYS, cell_key().alias("lacci"), expr("1L AS sightings")
            ),
        )
    )

    attributed_dfs = [
        attribute_to_cells(daily_facts, sightings, amount_columns)
        for daily_facts, sightings in join_inputs
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df), attributed_dfs)
        .groupBy(*CELL_MONTH_KEYS, *group_columns)
        .agg(*sum_columns(*amount_columns))
    )
