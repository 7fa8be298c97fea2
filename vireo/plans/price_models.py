"""Other views of house prices: a model per postal area, one that prices any house, and sales that pull the model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.functions.columns import finite, sale_day
from vireo.operators.influence import leave_one_out
from vireo.operators.regression import DEFAULT_RCOND, error_metrics, linear_prediction, qr_factor
from vireo.plans import sales as S
from vireo.session import cut_lineage


def price_model_by_zipcode(spark: SparkSession, data_dir: str, p: float = 75.0, seed: int = 42) -> DataFrame:
    """The linear price model fitted to each postal area on its own, with its error on that area's test sales."""
    split = cut_lineage(S.split_sales(S.sales(spark, data_dir), p, seed), "split")
    models = S.fit_price_model(S.prepare_train(split.where("side = 'train'")), ["zipcode"])
    test = S.prepare_test(split.where("side = 'test'"))
    priced = test.join(models, "zipcode", "left").withColumn("prediction", linear_prediction(F.col("coefficients"), S.MODEL_FEATURES))
    scores = error_metrics(priced, by=["zipcode"]).withColumnRenamed("n_rows", "n_test")
    areas = split.select("zipcode").distinct()
    counted = areas.join(models.withColumnRenamed("n_rows", "n_train"), "zipcode", "left").join(scores, "zipcode", "left")
    return counted.na.fill(0, ["n_train", "n_test", "n_scored"]).select(
        "zipcode", "n_train", "n_test", "n_scored", F.col("mse").alias("loss"), "residual_variance"
    )


def influential_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each prepared sale pulls the linear price model, which shows typing errors and odd houses."""
    prepared = S.preprocess_train(spark, data_dir)
    return leave_one_out(prepared, "sale_id", S.MODEL_FEATURES, "price").select(
        "id", "sale_id", "price", "predicted", "predicted_without", "influence"
    )


#: Attributes of the proportional model; the postal area has a level of its own.
PROPORTIONAL = [a for a in S.ATTRIBUTES if a != "zipcode"]
TERMS = [f"_{a}" for a in PROPORTIONAL] + ["_size", "_years"]


def _proportional_terms(df: DataFrame) -> DataFrame:
    """``df`` with ``TERMS``: attributes, the logarithm of the living area and the time of sale; null where unknown."""
    known = {a: F.col(a).cast("double") for a in PROPORTIONAL}
    for a in known:
        usable = finite(known[a]) if a == "long" else finite(known[a]) & (known[a] >= 0)
        known[a] = F.when(usable, known[a])
    size = F.when(known["sqft_living"] > 0, F.ln(known["sqft_living"]))
    years = F.unix_date(sale_day("date")) / 365.25
    return df.withColumns({f"_{a}": c for a, c in known.items()} | {"_size": size, "_years": years})


def price_proportionally(train: DataFrame, test: DataFrame) -> DataFrame:
    """``test`` with ``predicted_price``, from a model in which attributes change the price by a factor.

    The logarithm of the price is fitted by least squares, with a level for
    each postal area. All terms are measured from the area's mean, so an
    unknown attribute counts as usual for the area, and every house gets a
    price. Predictions stay within the range of the prices learned from.
    """
    columns = [*TERMS, "_label"]
    usable = _proportional_terms(train.where(finite("price") & (F.col("price") > 0))).withColumn("_label", F.ln("price"))
    usable = cut_lineage(usable.select("zipcode", *columns), "terms")
    means = [F.avg(c).alias(f"{c}_mean") for c in columns]
    levels = cut_lineage(usable.groupBy("zipcode").agg(*means), "levels")
    overall = usable.agg(*means, F.min("_label").alias("low"), F.max("_label").alias("high")).first()
    if overall["low"] is None:
        raise ValueError("no prices to learn from")

    def level(c: str) -> F.Column:
        return F.coalesce(f"{c}_mean", F.lit(overall[f"{c}_mean"]), F.lit(0.0))

    def from_area_mean(df: DataFrame, names: list[str]) -> DataFrame:
        return df.join(levels, "zipcode", "left").withColumns({c: F.coalesce(F.col(c) - level(c), F.lit(0.0)) for c in names})

    fitted = qr_factor(from_area_mean(usable, columns), columns).first()
    factor = np.reshape(fitted["r"], (len(columns) + 1, len(columns) + 1))
    coefficients = np.linalg.pinv(factor[:, :-1], rcond=DEFAULT_RCOND) @ factor[:, -1]
    # The mean of a price whose logarithm varies lies above the price at the mean logarithm.
    spread = float(np.sum(np.square(factor[:, -1] - factor[:, :-1] @ coefficients))) / fitted["n_rows"]
    logarithm = level("_label") + linear_prediction(coefficients, TERMS) + F.lit(spread / 2)
    within = F.least(F.greatest(logarithm, F.lit(overall["low"])), F.lit(overall["high"]))
    priced = from_area_mean(_proportional_terms(test), TERMS)
    return priced.withColumn("predicted_price", F.exp(within)).select(*test.columns, "predicted_price")


def flexible_price_model(spark: SparkSession, data_dir: str, p: float = 75.0, seed: int = 42) -> DataFrame:
    """Every test sale with the price that the proportional model, learned from the training sales, gives it."""
    split = cut_lineage(S.split_sales(S.sales(spark, data_dir), p, seed), "split")
    priced = price_proportionally(split.where("side = 'train'"), split.where("side = 'test'"))
    return priced.select("sale_id", "price", "predicted_price")
