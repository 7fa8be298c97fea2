"""House sales: validation, repeats, neighbourhood features, and the price model.

Training rows are cleaned, collapsed to one row per house and given the mean
grade, view and waterfront of their 15 nearest houses; test and listing rows
are repaired instead of dropped. The linear price model is fitted by the
distributed QR.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.functions.columns import is_missing, sale_day, sale_year
from vireo.operators import cleaning, dedupe, neighbors, ranking, regression, stats
from vireo.operators.sequence import previous_in_key
from vireo.session import cut_lineage, freeing_intermediates
from vireo.sources import read_listings, read_sales, table_path, write_table

SALES = "house_sales"
LISTINGS = "house_listings"

# Features whose neighbourhood mean is added, and the suffix of those columns.
NEIGHBOR_FEATURES = ["grade", "view", "waterfront"]
NEIGHBOR_K = 15

# Columns that leave the model after preparation.
DROPPED = ["date", "yr_renovated"]

# The price model's features, in coefficient order.
MODEL_FEATURES = [
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "sqft_lot",
    "floors",
    "waterfront",
    "view",
    "condition",
    "grade",
    "sqft_above",
    "sqft_basement",
    "yr_built",
    "zipcode",
    "lat",
    "long",
    "sqft_living15",
    "sqft_lot15",
    "grade_closest15",
    "view_closest15",
    "waterfront_closest15",
]

ATTRIBUTES = [
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "sqft_lot",
    "floors",
    "waterfront",
    "view",
    "condition",
    "grade",
    "sqft_above",
    "sqft_basement",
    "yr_built",
    "zipcode",
    "lat",
    "long",
    "sqft_living15",
    "sqft_lot15",
]


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sales(spark, table_path(data_dir, SALES))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listings(spark, table_path(data_dir, LISTINGS))


# ---------------------------------------------------------------- preparation

def prepare_train(df: DataFrame, k: int = NEIGHBOR_K) -> DataFrame:
    """Raw labelled sales to one clean training row per house id.

    Complete rows passing the validity and room-area rules, with a house id,
    are collapsed per id (features from the smallest sale_id, mean price);
    neighbour means are then taken among the collapsed rows only. Fails when
    fewer than ``k`` rows remain.
    """
    kept = cleaning.training_rows(df)
    collapsed = dedupe.collapse_by_key(kept, "id", "sale_id", "price").drop("n_sales")
    collapsed = cut_lineage(collapsed)
    enriched = neighbors.neighbor_means(collapsed, collapsed, NEIGHBOR_FEATURES, k)
    return enriched.select(
        "id", "sale_id", "price", *ATTRIBUTES, *[f"{f}_closest15" for f in NEIGHBOR_FEATURES]
    )


def prepare_test(df: DataFrame, row_id: str = "sale_id", k: int = NEIGHBOR_K) -> DataFrame:
    """Every row with the training feature columns: repaired, never dropped.

    Neighbour means are taken among these same (repaired) rows; nulls stay.
    """
    repaired = cleaning.repair_invalid(df)
    enriched = neighbors.neighbor_means(repaired, repaired, NEIGHBOR_FEATURES, k, row_id, row_id)
    label = ["price"] if "price" in df.columns else []
    return enriched.select(
        row_id, "id", *label, *ATTRIBUTES, *[f"{f}_closest15" for f in NEIGHBOR_FEATURES]
    )


def check_same_features(train: DataFrame, test: DataFrame, ignore: Sequence[str] = ("sale_id", "listing_id")) -> None:
    """Refuse to score a test set whose feature columns differ by name from training."""
    a = set(train.columns) - set(ignore)
    b = set(test.columns) - set(ignore)
    if a != b:
        raise ValueError(
            "test and training features differ: "
            f"only in training {sorted(a - b)}, only in test {sorted(b - a)}"
        )


# ---------------------------------------------------------------- splits

def forced_train(df: DataFrame) -> F.Column:
    """Rows that cannot be scored as test rows: no id, no price, or a negative lot."""
    return F.col("id").isNull() | is_missing("price", df.schema["price"].dataType) | (F.col("sqft_lot15") < 0)


def split_sales(df: DataFrame, p: float = 75.0, seed: int = 42) -> DataFrame:
    """``df`` with ``side`` and ``forced``: forced rows train; the rest split exactly."""
    flagged = df.withColumn("forced", forced_train(df))
    forced = flagged.where("forced").withColumn("side", F.lit("train"))
    split = ranking.split_exact(flagged.where(~F.col("forced")), "sale_id", p, seed)
    return forced.unionByName(split)


# ---------------------------------------------------------------- models

def fit_price_model(prepared: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares price model(s) on prepared training rows (``by``, ``coefficients``, ``n_rows``)."""
    return regression.fit_linear(prepared, MODEL_FEATURES, "price", by=by)


def price_coefficients(prepared: DataFrame) -> list[float]:
    """Intercept and 20 coefficients of one price model, collected (21 numbers)."""
    row = fit_price_model(prepared).first()
    if row is None:
        raise ValueError("no training rows to fit")
    return list(row["coefficients"])


def coefficient_table(spark: SparkSession, coefs: Sequence[float]) -> DataFrame:
    rows = [(i, "intercept" if i == 0 else MODEL_FEATURES[i - 1], float(c)) for i, c in enumerate(coefs)]
    return spark.createDataFrame(rows, "position int, term string, coefficient double")


def predict_price(df: DataFrame, coefs: Sequence[float], name: str = "prediction") -> DataFrame:
    return df.withColumn(name, regression.linear_prediction(coefs, MODEL_FEATURES))


# ---------------------------------------------------------------- per-table jobs

def ingest_house_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales export with its declared types, unchanged."""
    return sales(spark, data_dir)


def write_house_sales(spark: SparkSession, data_dir: str, out: str) -> str:
    return write_table(sales(spark, data_dir), out)


def select_features(spark: SparkSession, data_dir: str, key: str = "id", label: str = "price", dropped: Sequence[str] = DROPPED) -> DataFrame:
    """Row identity, key, label and the remaining feature columns."""
    df = sales(spark, data_dir)
    rest = [c for c in df.columns if c not in {"sale_id", key, label, *dropped}]
    return df.select("sale_id", key, label, *rest)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with price and every feature present (the house id is not checked)."""
    return cleaning.sales_complete(sales(spark, data_dir)).select(
        "sale_id", "id", "price", "bedrooms", "sqft_living", "lat", "long"
    )


def filter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete sales passing the area, room, floor and renovation rules."""
    kept = cleaning.filter_rules(cleaning.sales_complete(sales(spark, data_dir)))
    return kept.select(
        "sale_id", "id", "price", "bedrooms", "bathrooms", "floors", "sqft_living", "sqft_lot15", "yr_built", "yr_renovated"
    )


def filter_room_area(spark: SparkSession, data_dir: str, base: float = 30.0, per_bathroom: float = 5.0, minimum: float = 5.0) -> DataFrame:
    """Complete sales leaving at least ``minimum`` living area per bedroom."""
    kept = cleaning.filter_room_area(
        cleaning.sales_complete(sales(spark, data_dir)), base, per_bathroom, minimum, keep_area=True
    )
    return kept.select("sale_id", "id", "price", "bedrooms", "bathrooms", "sqft_living", "room_area")


def repair_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with negatives and impossible renovation years set to 0."""
    return cleaning.repair_invalid(sales(spark, data_dir)).select(
        "sale_id", "id", "sqft_lot15", "bedrooms", "bathrooms", "floors", "sqft_living", "yr_built", "yr_renovated"
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale whose house id occurs more than once, with the id's sale count."""
    return dedupe.repeated_keys(sales(spark, data_dir), "id", "n_sales").select(
        "sale_id", "id", "date", "price", "n_sales"
    )


def collapse_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per house among clean sales: first non-null features, mean price."""
    kept = cleaning.filter_room_area(cleaning.filter_rules(cleaning.sales_complete(sales(spark, data_dir))))
    return dedupe.collapse_by_key(kept, "id", "sale_id", "price").select(
        "id", "sale_id", "price", "n_sales", "date", "bedrooms", "grade", "sqft_living", "yr_renovated", "lat", "long"
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales in house-id order (null ids last, ties by sale_id) with their position."""
    df = sales(spark, data_dir).select("sale_id", "id", "price")
    ordered = ranking.global_position(df, [F.col("id").asc_nulls_last(), F.col("sale_id").asc()])
    return ordered.select("position", "sale_id", "id", "price")


def validate_house_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the first training rule it breaks (null when it passes)."""
    df = sales(spark, data_dir)
    return df.select("sale_id", "id", cleaning.sale_reason(df).alias("reason"))


def write_validated_sales(spark: SparkSession, data_dir: str, out: str) -> dict[str | None, int]:
    """Passing rows to ``out/clean``, failing rows with reasons to ``out/quarantine``; counts per reason."""
    df = sales(spark, data_dir)
    judged = df.withColumn("reason", cleaning.sale_reason(df))
    write_table(judged.where(F.col("reason").isNull()).drop("reason"), f"{out}/clean")
    write_table(judged.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return {r["reason"]: int(r["count"]) for r in judged.groupBy("reason").count().collect()}


def rekeyed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of sales equal in every column but sale_id."""
    groups = dedupe.copy_groups(sales(spark, data_dir), "sale_id", "keep_sale_id", "n_copies")
    return groups.select("keep_sale_id", "n_copies", "id", "date", "price")


def write_deduplicated_sales(spark: SparkSession, data_dir: str, out: str) -> str:
    """Store the sales with each group of copies reduced to its smallest sale_id."""
    return write_table(dedupe.drop_copies(sales(spark, data_dir), "sale_id"), out)


def knn_self_join(spark: SparkSession, data_dir: str, k: int = NEIGHBOR_K) -> DataFrame:
    """Each sale's k nearest sales by flat distance on (lat, long), ties by sale_id."""
    df = sales(spark, data_dir)
    out = neighbors.knn_join(df, df, k, "sale_id", "sale_id")
    return out.select("sale_id", "rank", F.col("neighbor_id").alias("neighbor_sale_id"), "distance")


def approx_neighbor_lists(spark: SparkSession, data_dir: str, k: int = NEIGHBOR_K, imperfect_share: float = 0.01) -> DataFrame:
    """Near neighbours of each sale, letting a bounded share of rows keep a 2x-bounded list."""
    df = sales(spark, data_dir)
    out = neighbors.knn_join(df, df, k, "sale_id", "sale_id", approx_share=imperfect_share)
    return out.select("sale_id", "rank", F.col("neighbor_id").alias("neighbor_sale_id"), "distance")


def neighbor_mean(spark: SparkSession, data_dir: str, k: int = NEIGHBOR_K) -> DataFrame:
    """Each sale's mean grade, view and waterfront over its k nearest sales."""
    df = sales(spark, data_dir)
    out = neighbors.neighbor_means(df, df, NEIGHBOR_FEATURES, k)
    return out.select("sale_id", *[f"{f}_closest15" for f in NEIGHBOR_FEATURES])


def preprocess_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean training row per house with neighbourhood features."""
    return prepare_train(sales(spark, data_dir))


def preprocess_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the training features, repaired rather than dropped."""
    return prepare_test(sales(spark, data_dir))


def split_forced_train(spark: SparkSession, data_dir: str, p: float = 75.0, seed: int = 42) -> DataFrame:
    """Each sale's side of the 75/25 split and whether it was forced into training."""
    return split_sales(sales(spark, data_dir), p, seed).select("sale_id", "side", "forced")


def sample_exact(spark: SparkSession, data_dir: str, pct: int = 40, trial: int = 3, seed: int = 42) -> DataFrame:
    """An exact-size reproducible draw of training rows for one percentage and trial."""
    train = split_sales(sales(spark, data_dir), 75.0, seed).where("side = 'train'")
    return ranking.sample_exact(train, "sale_id", pct, trial, seed).select("sale_id", "id", "price")


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-norm least-squares price model on all prepared sales, one row per term."""
    return coefficient_table(spark, price_coefficients(preprocess_train(spark, data_dir)))


@freeing_intermediates()
def write_price_model(spark: SparkSession, data_dir: str, out: str) -> str:
    return write_table(ols_fit(spark, data_dir), out)


def ols_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's predicted price from the model fitted on all prepared sales."""
    coefs = price_coefficients(preprocess_train(spark, data_dir))
    return predict_price(preprocess_test(spark, data_dir), coefs).select("sale_id", "price", "prediction")


def mse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows, scored rows and mean squared error of the price predictions."""
    return regression.error_metrics(ols_predict(spark, data_dir)).select("n_rows", "n_scored", "mse")


def residual_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows and population variance of price minus prediction."""
    return regression.error_metrics(ols_predict(spark, data_dir)).select("n_scored", "residual_variance")


def residuals_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postal area: scored rows, mean residual, RMSE and mean absolute share of price."""
    coefs = price_coefficients(preprocess_train(spark, data_dir))
    scored = predict_price(preprocess_test(spark, data_dir), coefs)
    resid = F.col("price") - F.col("prediction")
    rows = scored.where(F.col("price").isNotNull() & F.col("prediction").isNotNull()).withColumn("_r", resid)
    return rows.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg("_r").alias("mean_residual"),
        F.sqrt(F.avg(F.col("_r") * F.col("_r"))).alias("rmse"),
        F.avg(F.try_divide(F.abs("_r"), F.col("price"))).alias("mean_abs_pct"),
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each prepared feature with price (0 for a constant side)."""
    return stats.correlation_with(preprocess_train(spark, data_dir), MODEL_FEATURES, "price")


def feature_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (id, feature, value, price) points behind each feature's scatter view."""
    return stats.feature_value_pairs(preprocess_train(spark, data_dir), ["id"], MODEL_FEATURES, "price")


def _report_rows(spark: SparkSession, data_dir: str, p: float, seed: int) -> DataFrame:
    train = split_sales(sales(spark, data_dir), p, seed).where("side = 'train'").drop("side", "forced")
    return cut_lineage(prepare_train(train))


def feature_report(spark: SparkSession, data_dir: str, p: float = 75.0, seed: int = 42) -> DataFrame:
    """Correlations with price on the prepared training part of a 75/25 split."""
    prepared = _report_rows(spark, data_dir, p, seed)
    n = prepared.count()
    return stats.correlation_with(prepared, MODEL_FEATURES, "price").withColumn("n_rows", F.lit(n).cast("bigint"))


@freeing_intermediates()
def write_feature_report(spark: SparkSession, data_dir: str, out: str, p: float = 75.0, seed: int = 42) -> dict[str, str]:
    """Store the correlation table and the scatter points, one output folder per feature."""
    prepared = _report_rows(spark, data_dir, p, seed)
    n = prepared.count()
    corr = stats.correlation_with(prepared, MODEL_FEATURES, "price").withColumn("n_rows", F.lit(n).cast("bigint"))
    pairs = stats.feature_value_pairs(prepared, ["id"], MODEL_FEATURES, "price")
    from vireo.sources import write_partitioned

    return {
        "correlation": write_table(corr, f"{out}/correlation"),
        "points": write_partitioned(pairs, f"{out}/points", ["feature"]),
    }


def zipcode_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postal area and sale year: count, mean and spread of price, mean price per area."""
    df = sales(spark, data_dir).where(F.col("price").isNotNull() & F.col("date").isNotNull())
    per_sqft = F.when(F.col("sqft_living") > 0, F.col("price") / F.col("sqft_living"))
    return df.withColumn("year", sale_year("date")).groupBy("zipcode", "year").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.avg("price").alias("price_mean"),
        F.stddev_samp("price").alias("price_std"),
        F.avg(per_sqft).alias("price_per_sqft"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of price per postal area."""
    df = sales(spark, data_dir).where(F.col("price").isNotNull() & ~F.isnan("price"))
    return stats.approx_quantiles(df, ["zipcode"], "price", {"median": 0.5, "q90": 0.9}, accuracy)


def sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale of a house but the first, with the one before it in ``_prev``.

    Sales are in (day, sale_id) order; the predecessor search runs per house
    and month, so a house with very many sales does not become one task.
    """
    df = sales(spark, data_dir).where(F.col("id").isNotNull() & F.col("date").isNotNull() & F.col("price").isNotNull())
    df = df.select("id", "sale_id", sale_day("date").alias("_day"), "price")
    paired = previous_in_key(df, "id", ["_day", "sale_id"], F.trunc("_day", "month"), ["sale_id", "_day", "price"])
    return paired.where(F.col("_prev").isNotNull())


def resale_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive sale pairs of each house sold more than once, with the change in price."""
    return sale_pairs(spark, data_dir).select(
        "id",
        "sale_id",
        F.col("_prev.sale_id").alias("prev_sale_id"),
        F.datediff("_day", "_prev._day").cast("int").alias("days"),
        (F.col("price") - F.col("_prev.price")).alias("change"),
        F.try_divide(F.col("price"), F.col("_prev.price")).alias("ratio"),
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales exported to CSV and read back with the declared schema.

    The export goes to a fresh folder under the shared checkpoint folder;
    the result equals the sales table (NaN and null survive the trip).
    """
    from vireo.session import scratch_path
    from vireo.sources import CSV_TEXT_AS_IS
    from vireo.sources import csv_scan as read_csv
    from vireo.sources.schemas import ATTRIBUTE_NAMES, SALES_SCHEMA

    path = scratch_path(spark, "sales-csv")
    sales(spark, data_dir).write.options(**CSV_TEXT_AS_IS).csv(path)
    return read_csv(spark, path, SALES_SCHEMA, required=["price", *ATTRIBUTE_NAMES], what="house sales")
