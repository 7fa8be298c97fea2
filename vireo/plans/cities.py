"""Daily temperature series of cities, under one name for each country.

Country names are typed differently now and then, which would cut a city's
series in two. Jobs here first bring the spellings of a country to one name,
then keep the last reading to arrive for every city and day. A city has at
most one row per calendar day, so windows over one city stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.operators import cleaning
from vireo.plans.readings import readings
from vireo.session import cut_lineage
from vireo.sources import write_table

CITY = ["Country", "City"]

#: A day is hot above the temperature that this share of a city's days, in per cent, does not exceed.
HOT_PERCENT = 90
WAVE_DAYS = 3


def _spelling(country: Column) -> Column:
    """The name without white space around it."""
    return F.btrim(country, F.lit(" \t\n\x0b\f\r"))


def standard_names(df: DataFrame) -> DataFrame:
    """``Country`` as typed, its ``standard_name`` and ``n_readings``, the rows with exactly that text.

    Texts that differ only in case or outer white space are one country. It is
    named by its most frequent spelling; on a tie by the first in code point
    order.
    """
    texts = df.groupBy("Country").agg(F.count(F.lit(1)).alias("n_readings"))
    texts = texts.withColumn("spelling", _spelling(F.col("Country")))
    spellings = texts.groupBy("spelling").agg(F.sum("n_readings").alias("n"))
    named = spellings.groupBy(F.lower("spelling").alias("name")).agg(
        F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("standard_name")
    )
    same = F.lower("spelling").eqNullSafe(F.col("name"))
    return texts.join(named, same).select("Country", "standard_name", "n_readings")


def unify_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard name of every country text in the raw readings."""
    return standard_names(readings(spark, data_dir))


def with_standard_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """``df`` with ``Country`` replaced by its standard name."""
    # Stored, the names have a known size, so Spark sends them to every task only if they are small.
    stored = cut_lineage(names.select(F.col("Country").alias("typed"), "standard_name"), "names")
    joined = df.join(stored, F.col("Country").eqNullSafe(F.col("typed")))
    return joined.withColumn("Country", F.col("standard_name")).select(df.columns)


def write_unified_readings(spark: SparkSession, data_dir: str, out: str) -> str:
    """Store all raw readings under the standard names of their countries."""
    return write_table(with_standard_names(readings(spark, data_dir), unify_country_names(spark, data_dir)), out)


def daily_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Country``, ``City``, ``Date`` and ``Temp``: the last clean reading to arrive for every city and day."""
    clean = cleaning.clean_readings(readings(spark, data_dir))
    rows = with_standard_names(clean, unify_country_names(spark, data_dir))
    return rows.groupBy(*CITY, "Date").agg(F.max_by("Temp", F.struct("recorded_at", "reading_id")).alias("Temp"))


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city's temperature for each day from its first to its last reading.

    Days without a reading lie on the straight line between their neighbours
    and are marked as ``filled``.
    """
    days = Window.partitionBy(*CITY).orderBy("Date")
    ahead = daily_temperatures(spark, data_dir).withColumns({"next_date": F.lead("Date").over(days), "next_temp": F.lead("Temp").over(days)})
    until = F.coalesce(F.date_sub("next_date", 1), F.col("Date"))
    passed = F.date_diff("day", "Date")
    line = F.col("Temp") + (F.col("next_temp") - F.col("Temp")) * passed / F.date_diff("next_date", "Date")
    return ahead.withColumn("day", F.explode(F.sequence("Date", until))).select(
        *CITY, F.col("day").alias("Date"), F.when(passed == 0, F.col("Temp")).otherwise(line).alias("Temp"), (passed > 0).alias("filled")
    )


def heat_waves(spark: SparkSession, data_dir: str, percent: int = HOT_PERCENT, wave_days: int = WAVE_DAYS) -> DataFrame:
    """Runs of at least ``wave_days`` days in a row above a city's ``hot_limit``.

    The limit is the smallest of the city's temperatures that at least
    ``percent`` per cent of its days do not exceed, found from counts per
    temperature. A day without a reading ends a run.
    """
    daily = cut_lineage(daily_temperatures(spark, data_dir), "daily")
    up_to = Window.partitionBy(*CITY).orderBy("Temp")
    counts = daily.groupBy(*CITY, "Temp").agg(F.count(F.lit(1)).alias("n"))
    running = counts.withColumns({"below": F.sum("n").over(up_to), "days": F.sum("n").over(Window.partitionBy(*CITY))})
    limits = running.where(F.col("below") * 100 >= F.col("days") * percent).groupBy(*CITY).agg(F.min("Temp").alias("hot_limit"))
    hot = daily.join(limits, CITY).where("Temp > hot_limit")
    # Days in a row keep the same distance from their number.
    run = F.date_sub("Date", F.row_number().over(Window.partitionBy(*CITY).orderBy("Date")))
    waves = hot.withColumn("run", run).groupBy(*CITY, "run", "hot_limit").agg(
        F.min("Date").alias("start_date"), F.max("Date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("n_days"), F.max("Temp").alias("peak_temp")
    )
    return waves.where(F.col("n_days") >= wave_days).select(*CITY, "start_date", "end_date", "n_days", "peak_temp", "hot_limit")
