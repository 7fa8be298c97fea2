"""Grouped statistics, pivots, correlations and sketches.

All aggregates are declarative, so Spark runs a partial aggregate before the
shuffle: a key holding a third of all rows still sends one partial row per
partition, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mean_std(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    mean_name: str = "TempMean",
    std_name: str = "TempStd",
    count_name: str | None = None,
) -> DataFrame:
    """Mean and sample standard deviation (null for a one-row group) per group."""
    aggs = [F.avg(value).alias(mean_name), F.stddev_samp(value).alias(std_name)]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*by).agg(*aggs)


def sample_std(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Sample standard deviation of ``value`` per group."""
    return df.groupBy(*by).agg(F.stddev_samp(value).alias(name))


def pivot_months(df: DataFrame, row: str, month: str, value: str, months: Sequence[int] = range(1, 13)) -> DataFrame:
    """One row per ``row`` value and one column per month; absent cells are null.

    The month values are given, so Spark needs no extra pass to find them.
    """
    months = list(months)
    out = df.groupBy(row).pivot(month, months).agg(F.first(value))
    return out.select(row, *[F.col(str(m)).cast("double").alias(str(m)) for m in months])


def first_appearance(df: DataFrame, group: str, order: str, first_name: str, ordinal_name: str = "ordinal") -> DataFrame:
    """Distinct groups with their first ``order`` value and a gapless ordinal.

    The window runs over the aggregated table, one row per group.
    """
    firsts = df.groupBy(group).agg(F.min(order).alias(first_name))
    w = Window.orderBy(F.col(first_name), F.col(group))
    return firsts.withColumn(ordinal_name, F.row_number().over(w).cast("int"))


def correlation_with(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Pearson correlation of each feature with ``label`` from population moments.

    It is 0 when either side has zero spread (``corr`` would divide by zero).
    One aggregate computes every moment; ``unpivot`` then turns it into one
    row per feature.
    """
    y = F.col(label).cast("double")
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [
            F.covar_pop(x, y).alias(f"cov_{f}"),
            F.stddev_pop(x).alias(f"sx_{f}"),
        ]
    aggs.append(F.stddev_pop(y).alias("sy"))
    moments = df.agg(*aggs)
    cols = []
    for f in features:
        denom = F.col(f"sx_{f}") * F.col("sy")
        corr = F.when(
            (F.col(f"sx_{f}") == 0) | (F.col("sy") == 0), F.lit(0.0)
        ).otherwise(F.try_divide(F.col(f"cov_{f}"), denom))
        cols.append(corr.alias(f))
    wide = moments.select(*cols)
    return wide.unpivot([], list(features), "feature", "correlation")


def feature_value_pairs(df: DataFrame, key: Sequence[str], features: Sequence[str], label: str) -> DataFrame:
    """Long form ``(key..., feature, value, label)``: the points behind a scatter view."""
    wide = df.select(*key, F.col(label).cast("double").alias(label), *[F.col(f).cast("double").alias(f) for f in features])
    return wide.unpivot([*key, label], list(features), "feature", "value").select(
        *key, "feature", "value", label
    )


def band_summary(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean and population spread of loss and residual variance, with a 2-sigma band."""
    out = df.groupBy(*by).agg(
        F.avg("loss").alias("loss_mean"),
        F.stddev_pop("loss").alias("loss_std"),
        F.avg("residual_variance").alias("var_mean"),
        F.stddev_pop("residual_variance").alias("var_std"),
    )
    return out.withColumns(
        {
            "loss_low": F.col("loss_mean") - 2 * F.col("loss_std"),
            "loss_high": F.col("loss_mean") + 2 * F.col("loss_std"),
        }
    )


def top_n(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, ranked 1..n.

    A ``row_number() <= n`` filter is planned as ``WindowGroupLimit``: each
    partition keeps only its local top ``n`` before the shuffle, so a large
    group never reaches one task whole.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= n)


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value: str, quantiles: dict[str, float], accuracy: int = 10000, count_name: str = "n"
) -> DataFrame:
    """Approximate quantiles per group from Spark's mergeable quantile sketch.

    Each result is an input value whose rank is within ``n / accuracy`` of the
    exact rank; the sketch is merged across partitions, never sorted whole.
    """
    names = list(quantiles)
    probs = [float(quantiles[k]) for k in names]
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return agg.select(*by, count_name, *[F.col("_q").getItem(i).alias(nm) for i, nm in enumerate(names)])


def approx_distinct(
    df: DataFrame,
    by: Sequence[str],
    targets: dict[str, list[Column]],
    rsd: float = 0.01,
    exact_below: int = 100,
) -> DataFrame:
    """Distinct counts per group from HyperLogLog++ sketches.

    ``targets`` maps an output name to the columns whose distinct tuples are
    counted (rows where any is null are skipped). A sketch is exact in
    expectation only; for groups whose estimate is small, an exact count over
    just those groups replaces it, so small answers are exact while large ones
    stay sketched. The exact pass shuffles only rows of small groups.
    """
    sketches = []
    for name, cols in targets.items():
        present = F.lit(True)
        for c in cols:
            present = present & c.isNotNull()
        sketches.append(
            F.approx_count_distinct(F.when(present, F.struct(*cols)), rsd).alias(name)
        )
    est = df.groupBy(*by).agg(*sketches)
    # Anything with an estimate under the margin might truly be under the limit.
    margin = int(exact_below * (1 + 10 * rsd)) + 1
    out = est
    for name, cols in targets.items():
        small = est.where(F.col(name) <= margin).select(*by)
        present = F.lit(True)
        for c in cols:
            present = present & c.isNotNull()
        tagged = df.where(present).select(*by, *[c.alias(f"_d{i}") for i, c in enumerate(cols)])
        exact = (
            tagged.join(small, list(by), "left_semi")
            .distinct()
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias(f"_exact_{name}"))
        )
        out = out.join(exact, list(by), "left").withColumn(
            name,
            F.when(F.col(name) <= margin, F.coalesce(F.col(f"_exact_{name}"), F.lit(0)))
            .otherwise(F.col(name))
            .cast("bigint"),
        ).drop(f"_exact_{name}")
    return out
