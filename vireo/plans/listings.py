"""Houses listed for sale: preparation, pricing, sale history and comparables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.functions.columns import sale_day
from vireo.operators import neighbors
from vireo.plans import sales as S
from vireo.session import freeing_intermediates
from vireo.sources import read_latest, write_table, write_version


def prepare_listings_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing repaired, with neighbour means among listings."""
    return S.prepare_test(S.listings(spark, data_dir), row_id="listing_id")


def prepare_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with the model's features; none dropped, nulls kept."""
    return prepare_listings_rows(spark, data_dir).select(
        "listing_id",
        "id",
        "bedrooms",
        "bathrooms",
        "sqft_living",
        "floors",
        "sqft_lot15",
        "grade_closest15",
        "view_closest15",
        "waterfront_closest15",
    )


@freeing_intermediates()
def write_prepared_listings(spark: SparkSession, data_dir: str, out: str) -> str:
    return write_table(prepare_listings_rows(spark, data_dir), out)


def price_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing priced by the model fitted on all prepared sales."""
    coefs = S.price_coefficients(S.preprocess_train(spark, data_dir))
    priced = S.predict_price(prepare_listings_rows(spark, data_dir), coefs, "predicted_price")
    return priced.select("listing_id", "id", "predicted_price")


@freeing_intermediates()
def write_priced_listings(spark: SparkSession, data_dir: str, out: str) -> dict[str, str]:
    """Store the coefficient table and the priced listings."""
    coefs = S.price_coefficients(S.preprocess_train(spark, data_dir))
    priced = S.predict_price(prepare_listings_rows(spark, data_dir), coefs, "predicted_price")
    return {
        "coefficients": write_table(S.coefficient_table(spark, coefs), f"{out}/coefficients"),
        "listings": write_table(priced.select("listing_id", "id", "predicted_price"), f"{out}/priced"),
    }


def listing_comparables(spark: SparkSession, data_dir: str, k: int = S.NEIGHBOR_K) -> DataFrame:
    """Mean price of the k nearest priced sales of each listing, and the k-th distance."""
    priced = S.sales(spark, data_dir).where(F.col("price").isNotNull())
    out = neighbors.neighbor_summary(S.listings(spark, data_dir), priced, "price", k, "listing_id", "sale_id")
    return out.select("listing_id", F.col("mean_value").alias("mean_price"), "max_distance")


def listings_previously_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's latest sale of the same house on or before the listing day.

    An as-of join without pairs: sales and listings of a house are merged in
    (day, sales first, record) order and each listing carries the last sale
    seen so far, searched per house and month so a house with very many rows
    is not one task.
    """
    sold = (
        S.sales(spark, data_dir)
        .where(F.col("id").isNotNull() & F.col("price").isNotNull())
        .select(
            "id",
            sale_day("date").alias("_day"),
            F.lit(0).alias("_kind"),
            F.col("sale_id").alias("_record"),
            F.struct(F.col("sale_id"), sale_day("date").alias("sale_date"), F.col("price")).alias("_sale"),
        )
        .where(F.col("_day").isNotNull())
    )
    listed = (
        S.listings(spark, data_dir)
        .where(F.col("id").isNotNull())
        .select(
            "id",
            sale_day("date").alias("_day"),
            F.lit(1).alias("_kind"),
            F.col("listing_id").alias("_record"),
            F.lit(None).cast(sold.schema["_sale"].dataType).alias("_sale"),
        )
        .where(F.col("_day").isNotNull())
    )
    from vireo.operators.sequence import last_marked_before

    merged = last_marked_before(
        sold.unionByName(listed), "id", ["_day", "_kind", "_record"], F.trunc("_day", "month"), "_sale"
    )
    return merged.where((F.col("_kind") == 1) & F.col("_last").isNotNull()).select(
        F.col("_record").alias("listing_id"),
        "id",
        F.col("_last.sale_id").alias("sale_id"),
        F.col("_last.sale_date").alias("sale_date"),
        F.col("_last.price").alias("price"),
    )


def _house_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    keep = ["id", "bedrooms", "bathrooms", "sqft_living", "grade"]
    sold = S.sales(spark, data_dir).where(F.col("id").isNotNull() & F.col("date").isNotNull())
    listed = S.listings(spark, data_dir).where(F.col("id").isNotNull() & F.col("date").isNotNull())
    records = sold.select(
        *keep, F.lit("sale").alias("source"), F.col("sale_id").alias("record_id"), sale_day("date").alias("day"),
        F.col("price"),
    ).unionByName(
        listed.select(
            *keep, F.lit("listing").alias("source"), F.col("listing_id").alias("record_id"), sale_day("date").alias("day"),
            F.lit(None).cast("double").alias("price"),
        )
    )
    return records, sold


def _partial_state(records: DataFrame) -> DataFrame:
    """Per house: the winning record and the latest priced sale, as mergeable structs.

    Merging two partial states is the same ``max_by`` reduction, so it is
    associative and idempotent: folding the same records in twice changes
    nothing. ``max_by`` aggregates partially, so a house with very many
    records is reduced on every partition before the shuffle.
    """
    priority = F.struct(
        F.col("day"), F.when(F.col("source") == "sale", 1).otherwise(0).alias("is_sale"), F.col("record_id")
    )
    winner = F.struct(
        priority.alias("key"), "source", "record_id", "day", "bedrooms", "bathrooms", "sqft_living", "grade"
    )
    priced = F.when(
        F.col("price").isNotNull() & (F.col("source") == "sale"),
        F.struct(F.col("day"), F.col("record_id"), F.col("price")),
    )
    # A null ordering key is skipped, so only priced sales compete for "priced".
    priced_key = F.when(priced.isNotNull(), F.struct(F.col("day"), F.col("record_id")))
    return records.groupBy("id").agg(
        F.max_by(winner, priority).alias("winner"),
        F.max_by(priced, priced_key).alias("priced"),
    )


def _merge_partial(states: DataFrame) -> DataFrame:
    return states.groupBy("id").agg(
        F.max_by("winner", F.col("winner.key")).alias("winner"),
        F.max_by(
            "priced", F.when(F.col("priced").isNotNull(), F.struct(F.col("priced.day"), F.col("priced.record_id")))
        ).alias("priced"),
    )


def _present(states: DataFrame) -> DataFrame:
    return states.select(
        "id",
        F.col("winner.source").alias("source"),
        F.col("winner.record_id").alias("record_id"),
        F.col("winner.day").alias("day"),
        F.col("winner.bedrooms").alias("bedrooms"),
        F.col("winner.bathrooms").alias("bathrooms"),
        F.col("winner.sqft_living").alias("sqft_living"),
        F.col("winner.grade").alias("grade"),
        F.col("priced.price").alias("last_price"),
    )


def house_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every house from its sales and listings."""
    records, _ = _house_records(spark, data_dir)
    return _present(_partial_state(records.where(F.col("day").isNotNull())))


def merge_house_state(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Upsert the current records into the stored house table keyed by id.

    The table stores the mergeable state; the new records are reduced to the
    same state and merged with it, so a rerun with the same inputs yields
    the same table. Returns the presented table.
    """
    records, _ = _house_records(spark, data_dir)
    fresh = _partial_state(records.where(F.col("day").isNotNull()))
    current = read_latest(spark, table)
    merged = fresh if current is None else _merge_partial(current.unionByName(fresh))
    version = write_version(merged, table)
    return _present(spark.read.parquet(f"{table}/version={version}"))
