"""Houses over time: their attributes from when to when, and how long they take to sell.

Records of a house are first reduced to one row per day. The calendar then
bounds the rows of one house, however often it was recorded, so windows over a
house stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.functions.columns import sale_day
from vireo.plans import sales as S
from vireo.session import scratch_path
from vireo.sources import read_slices
from vireo.streaming.tables import month_number, upsert_latest

#: Attributes whose changes start a new period of a house.
TRACKED = ["bedrooms", "bathrooms", "sqft_living", "grade", "yr_renovated"]


def _dated(df: DataFrame) -> DataFrame:
    """Rows with a house and a day."""
    return df.withColumn("day", sale_day("date")).where("id is not null and day is not null")


def house_records(df: DataFrame, record_id: str, is_sale: bool) -> DataFrame:
    """Sales or listings as records of a house: who, when, and the tracked attributes, NaN as null."""
    known = [F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if t == "double" else F.col(c) for c, t in df.select(*TRACKED).dtypes]
    return _dated(df).select("id", "day", F.lit(is_sale).alias("is_sale"), F.col(record_id).alias("record_id"), *known)


def merge_house_records(spark: SparkSession, records: DataFrame, table: str) -> DataFrame:
    """Merge a batch of records into the stored ``table`` and return the history that it now tells.

    The table keeps one record per house and day: a sale before a listing, then
    the larger record number. So neither the order of the batches nor a batch
    that comes twice changes the result, and late records find their place.
    """
    upsert_latest(spark, table, records, ["id", "day"], ["is_sale", "record_id"], month_number("day"))
    return house_periods(read_slices(spark, table, records.schema))


def house_periods(records: DataFrame) -> DataFrame:
    """Periods in which a house kept its attributes, from one record per house and day.

    A null tells nothing new: the value known before stays. ``valid_to`` is the
    day before the next period, null for the last one.
    """
    house = Window.partitionBy("id").orderBy("day")
    so_far = house.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = records.select("id", "day", *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in TRACKED))
    state = F.struct(*TRACKED)
    changed = known.withColumn("changed", ~state.eqNullSafe(F.lag(state).over(house)))
    periods = (
        changed.withColumn("period", F.count_if("changed").over(so_far))
        .groupBy("id", "period")
        .agg(F.min("day").alias("valid_from"), F.count(F.lit(1)).alias("n_records"), *(F.any_value(c).alias(c) for c in TRACKED))
    )
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("period"))
    return periods.select("id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "n_records", *TRACKED)


def house_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every house's periods, from its sales and its listings merged as two batches into a new table."""
    table = scratch_path(spark, "house-records")
    merge_house_records(spark, house_records(S.sales(spark, data_dir), "sale_id", True), table)
    return merge_house_records(spark, house_records(S.listings(spark, data_dir), "listing_id", False), table)


def time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of houses still unsold after so many days on offer, for each postal area.

    Listings of a house that end with the same sale are one offer, as are those
    not followed by a sale. Unsold offers count for as long as they were
    watched, up to the latest day in the data (the Kaplan-Meier estimate), so
    slow areas don't look fast just because their slow sales are still to come.
    """
    sold = _dated(S.sales(spark, data_dir)).select("id", "day", F.lit(True).alias("sold"), F.lit(None).cast("struct<listing_id:bigint,zipcode:bigint>").alias("listing"))
    listed = _dated(S.listings(spark, data_dir)).select("id", "day", F.lit(False).alias("sold"), F.struct("listing_id", "zipcode").alias("listing"))
    days = sold.unionByName(listed).groupBy("id", "day").agg(F.max("sold").alias("sold"), F.min("listing").alias("listing"))
    from_now = Window.partitionBy("id").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    offers = (
        days.withColumn("sale_day", F.min(F.when(F.col("sold"), F.col("day"))).over(from_now))
        .where("listing is not null")
        .groupBy("id", "sale_day")
        .agg(F.min("day").alias("start"), F.min_by("listing.zipcode", "day").alias("zipcode"))
    )
    last_day = sold.select("day").union(listed.select("day")).agg(F.max("day")).first()[0]
    lasted = F.date_diff(F.coalesce("sale_day", F.lit(last_day).cast("date")), "start")
    lengths = offers.groupBy("zipcode", lasted.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count("sale_day").alias("n_sold"))
    # One row per area and number of days.
    area = Window.partitionBy("zipcode").orderBy("days")
    still_open = F.sum("n").over(area.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = lengths.withColumn("n_open", still_open).where("n_sold > 0")
    unsold = F.product(1 - F.col("n_sold") / F.col("n_open")).over(area.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.select("zipcode", "days", "n_open", "n_sold", unsold.alias("share_unsold"))
