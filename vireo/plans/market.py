"""The housing market over time: a price index, a backtest of the price model, and drift of listings."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.functions.columns import finite, sale_year
from vireo.operators import cleaning, distributions
from vireo.plans import listings as L
from vireo.plans import sales as S
from vireo.plans.experiments import fit_settings, houses_of_settings
from vireo.session import cut_lineage


def _levels(links: list[tuple[int, int, int, float]]) -> dict[int, float]:
    """The least-squares level of every quarter that links connect to the first one, whose level is 0.

    A link is an earlier and a later quarter, the number of pairs and the sum
    of their changes.
    """
    known = {min(link[0] for link in links)}
    base = min(known)
    while True:
        more = {q for a, b, _, _ in links if a in known or b in known for q in (a, b)}
        if more <= known:
            break
        known |= more
    place = {q: i for i, q in enumerate(sorted(known))}
    system, right = np.zeros((len(place), len(place))), np.zeros(len(place))
    for a, b, n, change in links:
        if a in known:
            i, j = place[a], place[b]
            system[[i, j], [i, j]] += n
            system[[i, j], [j, i]] -= n
            right[j] += change
            right[i] -= change
    levels = np.zeros(len(place))
    levels[1:] = np.linalg.solve(system[1:, 1:], right[1:])
    return {q: float(levels[i]) for q, i in place.items() if q in known} | {base: 0.0}


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price index per quarter from houses sold more than once, 100 in the first quarter.

    Every pair of sales in different quarters says how much prices rose from
    one to the other; the index fits all of them by least squares. Quarters
    that no chain of pairs links to the first one have a null index.
    """

    def quarter(day: str) -> F.Column:
        return F.year(day) * 4 + F.quarter(day) - 1

    price, before = F.col("price"), F.col("_prev.price")
    pairs = S.sale_pairs(spark, data_dir).where(finite(price) & (price > 0) & finite(before) & (before > 0))
    pairs = pairs.select(quarter("_prev._day").alias("a"), quarter("_day").alias("b"), (F.ln(price) - F.ln(before)).alias("change"))
    links = pairs.where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("change").alias("change"))
    # The calendar bounds this: at most one row for two quarters.
    found = [tuple(r) for r in links.collect()]
    levels = _levels(found) if found else {}
    sold: dict[int, int] = {}
    for a, b, n, _ in found:
        sold[a], sold[b] = sold.get(a, 0) + n, sold.get(b, 0) + n
    rows = [(q // 4, q % 4 + 1, n, float(100 * np.exp(levels[q])) if q in levels else None) for q, n in sorted(sold.items())]
    return spark.createDataFrame(rows, "year int, quarter int, n_pairs long, price_index double")


def price_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every year but the first, how the price model of all earlier sales does on that year's.

    The training sets overlap, so the models are fitted together: each sale
    carries a bit for every later year. A positive ``mean_error`` means that
    the model prices too low.
    """
    sales = S.sales(spark, data_dir).withColumn("year", sale_year("date")).where("year is not null")
    usable = cleaning.training_rows(sales)
    # One row per year.
    counts = dict(sorted((r["year"], r["count"]) for r in usable.groupBy("year").count().collect()))
    years = sorted(r["year"] for r in sales.select("year").distinct().collect())[1:]
    schema = "year int, n_train long, n_test long, n_scored long, loss double, mean_error double"
    if not years:
        return spark.createDataFrame([], schema)

    @F.pandas_udf("binary")
    def later(sold: pd.Series) -> pd.Series:
        bits = np.packbits(sold.to_numpy()[:, None] < np.array(years), axis=1)
        return pd.Series([row.tobytes() for row in bits])

    total = sum(n for year, n in counts.items() if year < years[-1])
    shares = [100 * sum(n for year, n in counts.items() if year < tested) / max(total, 1) for tested in years]
    training = usable.where(F.col("year") < years[-1]).withColumn("drawn", later("year"))
    models = {r["setting"]: r for r in fit_settings(houses_of_settings(training, len(years)), shares).collect()}
    scored = []
    for i, year in enumerate(years):
        priced = S.predict_price(S.prepare_test(sales.where(F.col("year") == year)), models[i]["coefficients"])
        error = F.when(~F.isnan("price"), F.col("price") - F.col("prediction"))
        scored.append(
            priced.agg(
                F.lit(year).alias("year"), F.lit(models[i]["n_rows"]).alias("n_train"), F.count(F.lit(1)).alias("n_test"),
                F.count(error).alias("n_scored"), F.avg(error * error).alias("loss"), F.avg(error).alias("mean_error"),
            )
        )
    return cut_lineage(reduce(DataFrame.unionByName, scored), "backtest")


def listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the houses for sale differ from those the price model learns from, for each feature.

    ``distance`` is the largest difference between the shares of sales and of
    listings up to any value.
    """
    sold, offered = S.preprocess_train(spark, data_dir), L.prepare_listings_rows(spark, data_dir)

    def values(df: DataFrame, sale: bool) -> DataFrame:
        features = df.select(*(F.col(f).cast("double").alias(f) for f in S.MODEL_FEATURES))
        return features.unpivot([], S.MODEL_FEATURES, "feature", "value").withColumn("sale", F.lit(sale))

    both = cut_lineage(values(sold, True).unionByName(values(offered, False)), "features")
    present = F.col("value").isNotNull() & ~F.isnan("value")
    counts = both.groupBy("feature").agg(
        F.count_if(present & F.col("sale")).alias("n_sales"),
        F.count_if(present & ~F.col("sale")).alias("n_listings"),
        F.count_if(~present & ~F.col("sale")).alias("n_missing"),
    )
    gaps = distributions.largest_gap(both, ["feature"], "value", F.col("sale"))
    return counts.join(gaps, "feature", "left").select("feature", "n_sales", "n_listings", "n_missing", F.col("gap").alias("distance"))
