"""Join and union helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def skew_aware_join(
    df: DataFrame, aggregated_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame to a per-key aggregate while allowing Spark to split hot keys across tasks.

    Adaptive query execution only splits a skewed partition when both sides come straight from a shuffle. An aggregate
    on the join key would share its shuffle with the join and disable that optimization. Rebalancing separates the two.
    """
    return df.join(
        aggregated_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
