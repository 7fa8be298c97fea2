"""How far apart two distributions are, without gathering either."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.session import cut_lineage


def largest_gap(df: DataFrame, by: Sequence[str], value: str, first: Column) -> DataFrame:
    """The largest difference between the running shares of two sets of values, per group.

    ``first`` is true for rows of the first set and false for those of the
    second. Output: ``by``, ``n_first``, ``n_second`` and ``gap``, from 0 for
    equal distributions to 1 for ranges that do not overlap; null when either
    set is empty. Values that are null or NaN are left out.

    Running counts come in two steps: values are dealt out in ranges that are
    summed up side by side, then each range starts from the totals of those
    before it. So a group with very many values is not one task.
    """
    by = list(by)
    x = F.col(value).cast("double") + F.lit(0.0)
    kept = df.where(x.isNotNull() & ~F.isnan(x)).select(*by, x.alias("_x"), first.alias("_first"))
    counted = kept.groupBy(*by, "_x").agg(F.count_if("_first").alias("_a"), F.count_if(~F.col("_first")).alias("_b"))
    ranged = cut_lineage(
        counted.repartitionByRange(*by, "_x").withColumn("_range", F.spark_partition_id()), "ranges"
    )
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    # One row per group and range.
    ranges = (
        ranged.groupBy(*by, "_range")
        .agg(F.sum("_a").alias("_sa"), F.sum("_b").alias("_sb"))
        .select(
            *by,
            "_range",
            F.coalesce(F.sum("_sa").over(before), F.lit(0)).alias("_a0"),
            F.coalesce(F.sum("_sb").over(before), F.lit(0)).alias("_b0"),
            F.sum("_sa").over(whole).alias("n_first"),
            F.sum("_sb").over(whole).alias("n_second"),
        )
    )
    within = Window.partitionBy(*by, "_range").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.select(*by, "_range", F.sum("_a").over(within).alias("_a"), F.sum("_b").over(within).alias("_b"))
    share = [F.try_divide((F.col(c) + F.col(f"{c}0")).cast("double"), F.col(n)) for c, n in (("_a", "n_first"), ("_b", "n_second"))]
    return running.join(ranges, [*by, "_range"]).groupBy(*by, "n_first", "n_second").agg(F.max(F.abs(share[0] - share[1])).alias("gap"))
