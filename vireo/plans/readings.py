"""Daily temperature readings: cleaning, summaries, seasonal polynomials.

Cleaning is one narrow stage; summaries are partial aggregates; polynomial
fits use the distributed QR, one factor per country (or per country and
side), so degree sweeps and cross-country scores never revisit rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.operators import cleaning, polynomial, ranking, stats
from vireo.sources import read_readings, table_path, write_partitioned, write_table

HOME_COUNTRY = "Tamaris"
READINGS = "city_readings"

#: Readings that one task compares with their copies.
TASK_READINGS = 500_000


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw readings table with its declared schema."""
    return read_readings(spark, table_path(data_dir, READINGS))


def clean(spark: SparkSession, data_dir: str, limit: float = 50.0) -> DataFrame:
    return cleaning.clean_readings(readings(spark, data_dir), limit)


# ---------------------------------------------------------------- loading and cleaning

def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings, unchanged: unparseable dates null, markers and NaN kept."""
    return readings(spark, data_dir)


def write_readings(spark: SparkSession, data_dir: str, out: str) -> str:
    """Store the raw readings as the readings table."""
    return write_table(ingest_readings(spark, data_dir), out)


def clean_readings(spark: SparkSession, data_dir: str, limit: float = 50.0) -> DataFrame:
    """Plausible, complete readings with their day of year."""
    return clean(spark, data_dir, limit)


def write_clean_readings(spark: SparkSession, data_dir: str, out: str, limit: float = 50.0) -> str:
    return write_table(clean(spark, data_dir, limit), out)


def filter_outliers(spark: SparkSession, data_dir: str, limit: float = 50.0) -> DataFrame:
    """Readings whose temperature is finite with magnitude below ``limit``."""
    return cleaning.filter_outliers(readings(spark, data_dir), "Temp", limit)


def filter_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without an out-of-range day of year, day or month (nulls stay)."""
    return cleaning.filter_calendar(readings(spark, data_dir))


def day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``reading_id`` and the day of year of its date."""
    return cleaning.with_day_of_year(readings(spark, data_dir)).select("reading_id", "DayOfYear")


def filter_group(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY, mode: str = "keep") -> DataFrame:
    """The readings of one country (``keep``) or of all the others (``exclude``)."""
    return cleaning.filter_group(readings(spark, data_dir), "Country", country, mode)


def readings_quarantine(spark: SparkSession, data_dir: str, limit: float = 50.0) -> DataFrame:
    """Every raw reading with the first cleaning rule it breaks (null when usable)."""
    raw = readings(spark, data_dir)
    return raw.select("reading_id", "Country", cleaning.reading_reason(raw, limit).alias("reason"))


def write_readings_quarantine(spark: SparkSession, data_dir: str, out: str, limit: float = 50.0) -> dict[str, int]:
    """Write usable rows to ``out/clean`` and the rest with reasons to ``out/quarantine``.

    Returns the row count per reason (``None`` for usable rows).
    """
    raw = readings(spark, data_dir)
    judged = raw.withColumn("reason", cleaning.reading_reason(raw, limit))
    write_table(
        cleaning.with_day_of_year(judged.where(F.col("reason").isNull()).drop("reason")), f"{out}/clean"
    )
    write_table(judged.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    counts = judged.groupBy("reason").count().collect()
    return {r["reason"]: int(r["count"]) for r in counts}


# ---------------------------------------------------------------- summaries

def seasonal_series(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """One country's clean points by day of year, labelled by year as text."""
    rows = cleaning.filter_group(clean(spark, data_dir), "Country", country)
    return rows.select("reading_id", F.col("Year").cast("string").alias("Year"), "DayOfYear", "Temp")


def monthly_std(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Sample standard deviation of one country's clean temperatures per month."""
    rows = cleaning.filter_group(clean(spark, data_dir), "Country", country)
    return stats.sample_std(rows, ["Month"], "Temp", "TempStd")


def group_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of clean temperature by country and month."""
    return stats.mean_std(clean(spark, data_dir), ["Country", "Month"], "Temp")


def pivot_stats(spark: SparkSession, data_dir: str, stat: str = "mean") -> DataFrame:
    """Country by month matrix of TempMean (``stat='mean'``) or TempStd (``'std'``)."""
    value = {"mean": "TempMean", "std": "TempStd"}.get(stat)
    if value is None:
        raise ValueError("stat must be 'mean' or 'std'")
    return stats.pivot_months(group_mean_std(spark, data_dir), "Country", "Month", value)


def distinct_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries of the clean readings in order of first appearance."""
    return stats.first_appearance(clean(spark, data_dir), "Country", "reading_id", "first_reading_id")


def group_stats_with_counts(clean_rows: DataFrame) -> DataFrame:
    return stats.mean_std(clean_rows, ["Country", "Month"], "Temp", count_name="n").select(
        "Country", "Month", "n", "TempMean", "TempStd"
    )


def save_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-month statistics with the group's clean row count."""
    return group_stats_with_counts(clean(spark, data_dir))


def write_group_stats(spark: SparkSession, data_dir: str, out: str) -> dict[str, str]:
    """Store the statistics partitioned by country plus the two pivot matrices.

    Every output is overwritten, so a rerun replaces rather than adds.
    """
    grouped = save_group_stats(spark, data_dir)
    paths = {
        "stats": write_partitioned(grouped, f"{out}/stats", ["Country"]),
        "mean": write_table(stats.pivot_months(grouped, "Country", "Month", "TempMean"), f"{out}/pivot_mean"),
        "std": write_table(stats.pivot_months(grouped, "Country", "Month", "TempStd"), f"{out}/pivot_std"),
    }
    return paths


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean reading's departure from its country-month mean, raw and in deviations.

    The statistics table has one row per country and month; Spark broadcasts
    it only if its measured size is under the broadcast threshold.
    """
    rows = clean(spark, data_dir)
    grouped = stats.mean_std(rows, ["Country", "Month"], "Temp")
    out = rows.join(grouped, ["Country", "Month"]).withColumn("anomaly", F.col("Temp") - F.col("TempMean"))
    return out.select(
        "reading_id",
        "Country",
        "Month",
        "Temp",
        "anomaly",
        F.when(F.col("TempStd") != 0, F.col("anomaly") / F.col("TempStd")).alias("z"),
    )


def hottest_days(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` hottest clean readings of each country."""
    top = stats.top_n(clean(spark, data_dir), ["Country"], [F.col("Temp").desc(), F.col("reading_id")], n)
    return top.select("Country", "rank", "reading_id", "City", "Date", "Temp")


def city_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and month, across years: count, mean, spread, minimum, maximum."""
    return clean(spark, data_dir).groupBy("Country", "City", "Month").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("Temp").alias("temp_mean"),
        F.stddev_samp("Temp").alias("temp_std"),
        F.min("Temp").alias("temp_min"),
        F.max("Temp").alias("temp_max"),
    )


def approx_temp_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of clean temperature per country."""
    return stats.approx_quantiles(
        clean(spark, data_dir), ["Country"], "Temp", {"q50": 0.5, "q90": 0.9, "q99": 0.99}, accuracy
    )


def approx_distinct_cities(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cities and distinct city-days per country."""
    raw = readings(spark, data_dir)
    return stats.approx_distinct(
        raw,
        ["Country"],
        {"n_cities": [F.col("City")], "n_city_days": [F.col("City"), F.col("Date")]},
        rsd=rsd,
    ).select("Country", "n_cities", "n_city_days")


# ---------------------------------------------------------------- data quality

def resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-days reported more than once, with how their copies differ."""
    rows = readings(spark, data_dir).where(F.col("Date").isNotNull())
    # Most city-days have one reading, so summing up before the shuffle would only fill the memory of the tasks.
    rows = rows.repartition(max(1, -(-rows.count() // TASK_READINGS)), "Country", "City", "Date")
    grouped = rows.groupBy("Country", "City", "Date").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("reading_id").alias("first_reading_id"),
        F.max("reading_id").alias("last_reading_id"),
        F.count("Temp").alias("_present"),
        F.min("Temp").alias("_lo"),
        F.max("Temp").alias("_hi"),
        F.min("recorded_at").alias("_t0"),
        F.max("recorded_at").alias("_t1"),
    )
    # Spark orders NaN above every number and treats NaN = NaN as true, so
    # min = max holds exactly when all present values are equal.
    same = (F.col("_present") == 0) | ((F.col("_present") == F.col("n_copies")) & (F.col("_lo") == F.col("_hi")))
    return grouped.where(F.col("n_copies") > 1).select(
        "Country",
        "City",
        "Date",
        "n_copies",
        "first_reading_id",
        "last_reading_id",
        same.alias("same_temp"),
        F.timestamp_diff("SECOND", F.col("_t0"), F.col("_t1")).cast("bigint").alias("span_seconds"),
    )


def late_readings(spark: SparkSession, data_dir: str, max_days: int = 1) -> DataFrame:
    """Readings that arrived more than ``max_days`` after their day."""
    rows = readings(spark, data_dir).where(F.col("Date").isNotNull())
    delay = F.datediff(F.to_date("recorded_at"), F.col("Date"))
    return rows.withColumn("delay_days", delay.cast("int")).where(F.col("delay_days") > max_days).select(
        "reading_id", "Country", "City", "Date", "recorded_at", "delay_days"
    )


def city_coverage(spark: SparkSession, data_dir: str, limit: float = 50.0) -> DataFrame:
    """Per city: span of days, days present, clean days, gaps and marker days.

    Rows are first reduced to one per city-day (so copies add nothing), then
    summed per city: two partial aggregates instead of several distinct counts.
    """
    raw = readings(spark, data_dir)
    usable = cleaning.reading_reason(raw, limit).isNull()
    days = (
        raw.where(F.col("Date").isNotNull())
        .groupBy("Country", "City", "Date")
        .agg(
            F.max(usable.cast("int")).alias("_clean"),
            F.max((F.col("Temp") == F.lit(cleaning.MISSING_DAY_MARKER)).cast("int")).alias("_marker"),
        )
    )
    per_city = days.groupBy("Country", "City").agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("_clean").cast("bigint").alias("n_clean_days"),
        F.sum(F.coalesce("_marker", F.lit(0))).cast("bigint").alias("n_marker"),
    )
    gap = (F.datediff("last_date", "first_date") + 1 - F.col("n_days")).cast("bigint")
    return per_city.select(
        "Country", "City", "first_date", "last_date", "n_days", "n_clean_days", gap.alias("gap_days"), "n_marker"
    )


def missing_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive calendar days a city reported with the missing-day marker.

    Gaps and islands: within a city, ``date - row_number`` is constant along a
    run. The window holds one city's distinct marked days, which the calendar
    bounds, however many rows the city sends.
    """
    marked = (
        readings(spark, data_dir)
        .where(F.col("Date").isNotNull() & (F.col("Temp") == F.lit(cleaning.MISSING_DAY_MARKER)))
        .select("Country", "City", "Date")
        .distinct()
    )
    w = Window.partitionBy("Country", "City").orderBy("Date")
    islands = marked.withColumn("_island", F.date_sub(F.col("Date"), F.row_number().over(w)))
    runs = islands.groupBy("Country", "City", "_island").agg(
        F.min("Date").alias("start_date"), F.max("Date").alias("end_date")
    )
    return runs.select(
        "Country",
        "City",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("n_days"),
    )


# ---------------------------------------------------------------- splits and polynomials

def train_test_split(spark: SparkSession, data_dir: str, p: float = 75.0, seed: int = 42) -> DataFrame:
    """Exact-size seeded split of the clean readings into ``train`` and ``test``."""
    rows = clean(spark, data_dir).select("reading_id")
    return ranking.split_exact(rows, "reading_id", p, seed)


def polynomial_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Day of year of each clean reading in powers 0..k, as doubles."""
    from vireo.functions.poly import powers

    rows = clean(spark, data_dir)
    pw = powers("DayOfYear", k)
    return rows.select("reading_id", *[pw[j].alias(f"p{j}") for j in range(k + 1)])


def _home_rows(spark, data_dir, country):
    return cleaning.filter_group(clean(spark, data_dir), "Country", country)


def poly_model(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY, k: int = 5) -> list[float]:
    """Coefficients (scaled day) of the degree-``k`` fit to one country's clean readings."""
    return polynomial.fit_one_polynomial(_home_rows(spark, data_dir, country), "DayOfYear", "Temp", k)


def _days(spark: SparkSession) -> DataFrame:
    return spark.range(1, 367).select(F.col("id").cast("int").alias("day_of_year"))


def poly_fit(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY, k: int = 5) -> DataFrame:
    """The fitted seasonal curve of one country: its value at every day 1..366."""
    coefs = poly_model(spark, data_dir, country, k)
    return _days(spark).select("day_of_year", polynomial.poly_prediction(coefs, "day_of_year").alias("fitted"))


def write_poly_model(spark: SparkSession, data_dir: str, out: str, country: str = HOME_COUNTRY, k: int = 5) -> str:
    """Store the fitted model (scaled-day coefficients and the scale) for later prediction."""
    from vireo.functions.poly import DAY_DOMAIN

    coefs = poly_model(spark, data_dir, country, k)
    model = spark.createDataFrame(
        [(country, k, coefs, float(DAY_DOMAIN[0]), float(DAY_DOMAIN[1]))],
        "country string, degree int, coefficients array<double>, domain_low double, domain_high double",
    )
    return write_table(model, out)


def poly_predict(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY, k: int = 5) -> DataFrame:
    """Every clean reading with the home-country polynomial's prediction."""
    coefs = poly_model(spark, data_dir, country, k)
    return clean(spark, data_dir).select(
        "reading_id", "Country", "Temp", polynomial.poly_prediction(coefs, "DayOfYear").alias("prediction")
    )


def degree_sweep(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY, p: float = 75.0, seed: int = 42, max_degree: int = 10
) -> DataFrame:
    """Test loss (rounded half to even) of degrees 1..max_degree on one country, split 75/25."""
    rows = _home_rows(spark, data_dir, country)
    split = ranking.split_exact(rows, "reading_id", p, seed)
    losses = polynomial.sweep_losses(
        split.where("side = 'train'"), split.where("side = 'test'"), "DayOfYear", "Temp", range(1, max_degree + 1)
    )
    return losses.select("degree", F.bround("loss", 2).alias("loss"))


def write_degree_sweep(spark: SparkSession, data_dir: str, out: str) -> str:
    """Store the table of degrees and losses, replacing an earlier one."""
    return write_table(degree_sweep(spark, data_dir), out)


def degree_sweep_by_country(
    spark: SparkSession, data_dir: str, p: float = 75.0, seed: int = 42, max_degree: int = 10
) -> DataFrame:
    """The 75/25 degree sweep for every country, each split on its own rows."""
    rows = clean(spark, data_dir)
    split = ranking.split_exact(rows, "reading_id", p, seed, by=["Country"])
    return polynomial.sweep_losses(
        split.where("side = 'train'"),
        split.where("side = 'test'"),
        "DayOfYear",
        "Temp",
        range(1, max_degree + 1),
        by=["Country"],
    ).select("Country", "degree", "n_train", "n_test", "loss")


def cross_group_loss(
    spark: SparkSession, data_dir: str, k: int = 5, home: str = HOME_COUNTRY, train_on: str = "all"
) -> DataFrame:
    """Loss of one polynomial on every country but the home one, rounded half to even.

    ``train_on='all'`` fits on every clean reading; ``'home'`` on the home
    country's alone.
    """
    rows = clean(spark, data_dir)
    if train_on == "all":
        train = rows
    elif train_on == "home":
        train = cleaning.filter_group(rows, "Country", home)
    else:
        raise ValueError("train_on must be 'all' or 'home'")
    coefs = polynomial.fit_one_polynomial(train, "DayOfYear", "Temp", k)
    err = F.col("Temp") - polynomial.poly_prediction(coefs, "DayOfYear")
    others = cleaning.filter_group(rows, "Country", home, mode="exclude")
    return others.groupBy("Country").agg(F.bround(F.avg(err * err), 2).alias("Loss"))


def write_cross_group_loss(spark: SparkSession, data_dir: str, out: str) -> str:
    """Store the table of countries and losses, replacing an earlier one."""
    return write_table(cross_group_loss(spark, data_dir), out)


def _distinct_days(rows: DataFrame) -> DataFrame:
    return rows.select("Country", "DayOfYear").distinct().groupBy("Country").agg(F.count(F.lit(1)).alias("n_days"))


def poly_fit_by_country(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per country: degree-``k`` fit, in-sample error, and the day and value of its peak."""
    rows = clean(spark, data_dir)
    models = polynomial.fit_polynomial(rows, "DayOfYear", "Temp", k, by=["Country"])
    days = models.select("Country", "coefficients", F.explode(F.sequence(F.lit(1), F.lit(366))).alias("_day"))
    values = days.withColumn("_v", polynomial.poly_prediction(F.col("coefficients"), "_day", degree=k))
    peaks = values.groupBy("Country").agg(
        F.max_by(F.struct("_day", "_v"), F.struct(F.col("_v"), -F.col("_day"))).alias("_peak")
    )
    out = models.join(peaks, "Country").join(_distinct_days(rows), "Country")
    enough = F.col("n_days") >= k + 1
    return out.select(
        "Country",
        "n_rows",
        (F.col("sse") / F.col("n_rows")).alias("mse"),
        F.when(enough, F.col("_peak._day")).cast("int").alias("peak_day"),
        F.when(enough, F.col("_peak._v")).alias("peak_value"),
    )


def cross_group_loss_matrix(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Loss of each country's degree-``k`` model on every country's clean readings.

    One model and one test factor per country; pairing them touches
    countries squared summaries, not rows.
    """
    rows = clean(spark, data_dir)
    eligible = _distinct_days(rows).where(F.col("n_days") >= k + 1).select("Country")
    models = polynomial.fit_polynomial(rows.join(eligible, "Country", "left_semi"), "DayOfYear", "Temp", k, by=["Country"])
    factors = polynomial.poly_factors(rows, "DayOfYear", "Temp", k, by=["Country"])
    return polynomial.model_scores(
        models.withColumnRenamed("Country", "train_country"),
        factors.withColumnRenamed("Country", "test_country"),
        ["train_country"],
        ["test_country"],
        k,
    )


def csv_scan_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings exported to CSV with dates as text and read back, dates parsed.

    Unparseable date text becomes null rather than failing the read.
    """
    from vireo.session import scratch_path
    from vireo.sources import CSV_TEXT_AS_IS, READINGS_SCHEMA, csv_scan

    path = scratch_path(spark, "readings-csv")
    readings(spark, data_dir).write.options(**CSV_TEXT_AS_IS).csv(path)
    return csv_scan(spark, path, READINGS_SCHEMA, required=["Day", "Month", "Temp"], what="city readings")


def result_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the country-month statistics, one output folder per country, and read them back."""
    from vireo.session import scratch_path

    out = scratch_path(spark, "group-stats")
    write_group_stats(spark, data_dir, out)
    return spark.read.parquet(f"{out}/stats").select("Country", "Month", "n", "TempMean", "TempStd")
