"""How each city's temperatures behave over the years: trends, sudden shifts and forecasts.

Trends and shifts point out stations that drift or were moved. A city has one
reading per day at most where windows run over it, so the calendar bounds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.operators import cleaning
from vireo.operators.polynomial import fit_polynomial, poly_prediction
from vireo.operators.sequence import largest_shift
from vireo.plans.cities import CITY, daily_temperatures
from vireo.plans.readings import readings
from vireo.session import cut_lineage

#: Months that each side of a shift must have.
SHORTEST_PART = 12

SEASON_DEGREE = 5
DAYS_AHEAD = 7
#: Cities with fewer days than this get no forecast.
DAYS_NEEDED = 365


def city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slope of each city's annual mean temperatures, in degrees per year.

    Only years with clean readings in all twelve months count, and every month
    weighs the same, so that gaps don't pass for a trend. The slope is null
    below two such years.
    """
    clean = cleaning.clean_readings(readings(spark, data_dir))
    monthly = clean.groupBy(*CITY, "Year", "Month").agg(F.avg("Temp").alias("Temp"))
    yearly = monthly.groupBy(*CITY, "Year").agg(F.when(F.count(F.lit(1)) == 12, F.avg("Temp")).alias("annual"))
    n_years = F.count("annual").cast("int")
    slope = F.regr_slope("annual", F.col("Year").cast("double"))
    return yearly.groupBy(*CITY).agg(n_years.alias("n_years"), F.when(n_years >= 2, slope).alias("trend"))


def station_breaks(spark: SparkSession, data_dir: str, shortest: int = SHORTEST_PART) -> DataFrame:
    """The month in which each city's level moved most against the other cities of its country.

    Seasons are taken out by the city's mean for each calendar month, and
    weather by the mean anomaly of the country's other cities on the same day.
    """
    daily = cut_lineage(daily_temperatures(spark, data_dir).withColumn("season", F.month("Date")), "daily")
    usual = daily.groupBy(*CITY, "season").agg(F.avg("Temp").alias("usual"))
    anomalies = daily.join(usual, [*CITY, "season"]).select(*CITY, "Date", (F.col("Temp") - F.col("usual")).alias("anomaly"))
    country = anomalies.groupBy("Country", "Date").agg(F.sum("anomaly").alias("total"), F.count(F.lit(1)).alias("n"))
    others = F.coalesce(F.try_divide(F.col("total") - F.col("anomaly"), F.col("n") - 1), F.lit(0.0))
    months = (
        anomalies.join(country, ["Country", "Date"])
        .groupBy(*CITY, F.trunc("Date", "month").alias("month"))
        .agg(F.avg(F.col("anomaly") - others).alias("difference"))
    )
    shifts = largest_shift(months, CITY, "month", "difference", shortest)
    return shifts.select(*CITY, F.col("n").cast("int").alias("n_months"), F.col("start").alias("break_month"), "shift")


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's temperature for the seven days after its last reading, and the error to expect.

    The forecast is the season's normal (a polynomial of the day of year) plus
    what is left of the last day's departure from it. Departures fade by the
    same factor every day, which is learned from the city's own past; so is the
    error, over all past days that were forecast in this way.
    """
    daily = cut_lineage(daily_temperatures(spark, data_dir).withColumn("day_of_year", F.dayofyear("Date")), "daily")
    normals = cut_lineage(fit_polynomial(daily, "day_of_year", "Temp", SEASON_DEGREE, CITY).select(*CITY, "coefficients"), "normals")

    def normal(day_of_year: str) -> F.Column:
        return poly_prediction(F.col("coefficients"), day_of_year, SEASON_DEGREE)

    a = F.col("a")
    departures = daily.join(normals, CITY).select(*CITY, "Date", F.unix_date("Date").alias("day"), (F.col("Temp") - normal("day_of_year")).alias("a"))
    city = Window.partitionBy(*CITY).orderBy("day")
    steps = range(1, DAYS_AHEAD + 1)
    paired = departures.withColumns({f"a{h}": F.max("a").over(city.rangeBetween(h, h)) for h in steps})
    sums = [
        F.struct(
            F.lit(h).alias("days_ahead"), F.count(f"a{h}").alias("n"), F.sum(F.when(F.col(f"a{h}").isNotNull(), a * a)).alias("now"),
            F.sum(a * F.col(f"a{h}")).alias("both"), F.sum(F.col(f"a{h}") * F.col(f"a{h}")).alias("later"),
        )
        for h in steps
    ]
    past = paired.groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("n_days"), F.max("Date").alias("last"), F.max_by("a", "Date").alias("left"), F.max(F.abs("a")).alias("largest"), F.array(*sums).alias("sums")
    )
    fading = F.when(F.col("largest") > 1e-9, F.try_divide(F.col("sums")[0]["both"], F.col("sums")[0]["now"]))
    ahead = past.withColumn("fading", F.coalesce(fading, F.lit(0.0))).select("*", F.explode("sums").alias("step")).select("*", "step.*")
    ahead = ahead.withColumns({"Date": F.date_add("last", F.col("days_ahead")), "kept": F.pow("fading", "days_ahead")})
    square = (F.col("later") - 2 * F.col("kept") * F.col("both") + F.col("kept") * F.col("kept") * F.col("now")) / F.col("n")
    enough = F.col("n_days") >= DAYS_NEEDED
    return ahead.withColumn("day_of_year", F.dayofyear("Date")).join(normals, CITY).select(
        *CITY,
        "Date",
        "days_ahead",
        F.when(enough, normal("day_of_year") + F.col("kept") * F.col("left")).alias("forecast"),
        F.when(enough & (F.col("n") > 0), F.sqrt(F.greatest(square, F.lit(0.0)))).alias("error"),
    )
