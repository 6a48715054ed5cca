"""Distributed prefix sums that avoid processing a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from shardmill.scratch import stage


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows in each group. `groups` columns must be non-null.

    Rows are range-partitioned, so a large group spans many partitions. Each partition sums its own rows, and only one
    total per partition and group goes through the group-wide window. Ties are ordered arbitrarily.
    """
    partitioned = stage(
        df.repartitionByRange(*groups, *order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    keys = ["range_no", *groups]
    partition_totals = partitioned.groupBy(*keys).agg(F.sum(value).alias("total"))
    partition_offset = _sum_preceding(
        col("total"), Window.partitionBy(*groups).orderBy("range_no")
    )
    local_prefix_sum = _sum_preceding(
        value, Window.partitionBy(*keys).orderBy(*order_by)
    )
    return (
        partitioned.join(
            partition_totals.select(*keys, partition_offset.alias("range_start")), keys
        )
        .withColumn(output_col, col("range_start") + local_prefix_sum)
        .drop("range_no", "range_start")
    )


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
