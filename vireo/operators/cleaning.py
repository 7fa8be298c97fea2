"""Row filters, repairs and rule labelling for readings and house sales.

Every rule is a column expression, so Catalyst merges consecutive filters into
one predicate inside the scan's codegen stage and pushes what it can into the
Parquet reader. Rules that can meet a zero divisor use ``try_divide`` rather
than relying on filter order, and NaN is treated as missing before any
comparison (in Spark ``NaN > 0`` is true).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.functions.columns import day_of_year, finite, is_missing

# Value that marks a day with no reading in the temperature export.
MISSING_DAY_MARKER = -72.8

# Columns a sale must have positive for training (negative values are repaired
# for prediction), in the order the rules are reported.
POSITIVE_RULE_COLUMNS = ["sqft_lot15", "bedrooms", "bathrooms", "floors", "sqft_living"]


# ---------------------------------------------------------------- readings

def with_day_of_year(df: DataFrame, date: str = "Date", out: str = "DayOfYear") -> DataFrame:
    """Add the day of year of ``date`` (null when the date is null)."""
    return df.withColumn(out, day_of_year(date))


def filter_outliers(df: DataFrame, column: str = "Temp", limit: float = 50.0) -> DataFrame:
    """Keep rows whose value is finite with magnitude strictly below ``limit``."""
    c = F.col(column)
    return df.where(finite(c) & (F.abs(c) < F.lit(float(limit))))


def calendar_in_range(doy: str = "DayOfYear", day: str = "Day", month: str = "Month") -> Column:
    """False only when a present calendar part is out of range; nulls never fail."""
    bad = (
        ~F.col(doy).between(1, 366)
        | ~F.col(day).between(1, 31)
        | ~F.col(month).between(1, 12)
    )
    # OR with a null operand is null unless another operand is true.
    return ~F.coalesce(bad, F.lit(False))


def filter_calendar(df: DataFrame, doy: str = "DayOfYear", day: str = "Day", month: str = "Month") -> DataFrame:
    """Drop rows whose day of year, day or month is present and out of range."""
    if doy not in df.columns:
        df = with_day_of_year(df, out=doy)
    return df.where(calendar_in_range(doy, day, month))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with every column of ``subset`` (default: all) non-null and not NaN."""
    cols = list(subset) if subset is not None else df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(c, types[c])
    return df.where(cond)


def require_reading_columns(df: DataFrame) -> None:
    missing = [c for c in ("Day", "Month", "Temp") if c not in df.columns]
    if missing:
        raise ValueError(f"readings lack required column(s): {', '.join(missing)}")


def clean_readings(df: DataFrame, limit: float = 50.0) -> DataFrame:
    """Plausible, complete readings with their day of year.

    A row is kept when Temp is finite with magnitude below ``limit``, the date
    is present, day of year, day and month are in range, and no column is null.
    Day, month and date are not cross-checked.
    """
    require_reading_columns(df)
    out = with_day_of_year(df)
    return (
        out.transform(lambda d: filter_outliers(d, "Temp", limit))
        .where(F.col("Date").isNotNull())
        .where(
            F.col("DayOfYear").between(1, 366)
            & F.col("Day").between(1, 31)
            & F.col("Month").between(1, 12)
        )
        .transform(drop_incomplete)
    )


def reading_reason(df: DataFrame, limit: float = 50.0) -> Column:
    """The first cleaning rule a raw reading breaks, or null for a usable row."""
    temp = F.col("Temp")
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
    return (
        F.when(temp == F.lit(MISSING_DAY_MARKER), "missing_marker")
        .when(~(finite(temp) & (F.abs(temp) < F.lit(float(limit)))), "bad_temp")
        .when(F.col("Date").isNull(), "null_date")
        .when(~F.col("Day").between(1, 31), "bad_day")
        .when(~F.col("Month").between(1, 12), "bad_month")
        .when(any_null, "null_value")
    )


def filter_group(df: DataFrame, column: str, value: str, mode: str = "keep") -> DataFrame:
    """Keep (``mode='keep'``) or exclude the rows whose ``column`` equals ``value`` exactly.

    Exclusion keeps null-valued rows, so the two modes partition the input.
    """
    match = F.col(column).eqNullSafe(F.lit(value))
    if mode == "keep":
        return df.where(match)
    if mode == "exclude":
        return df.where(~match)
    raise ValueError("mode must be 'keep' or 'exclude'")


# ---------------------------------------------------------------- house sales

def feature_columns(df: DataFrame, exclude: Sequence[str] = ("sale_id", "id")) -> list[str]:
    return [c for c in df.columns if c not in set(exclude)]


def sales_complete(df: DataFrame, exclude: Sequence[str] = ("sale_id", "id", "listing_id")) -> DataFrame:
    """Keep sales whose label and every feature (date included) is present and not NaN."""
    return drop_incomplete(df, feature_columns(df, exclude))


def validity_rules(positive: Sequence[str] = POSITIVE_RULE_COLUMNS) -> Column:
    """Areas, rooms and floors above 0, and no renovation after the build year.

    The renovation rule keeps never-renovated houses (year 0) and drops houses
    renovated after they were built; callers may pass their own predicate.
    """
    cond = F.lit(True)
    for c in positive:
        cond = cond & (F.col(c) > 0)
    return cond & (F.col("yr_renovated") <= F.col("yr_built"))


def filter_rules(df: DataFrame, rule: Column | None = None) -> DataFrame:
    """Keep rows passing ``rule`` (default :func:`validity_rules`)."""
    return df.where(rule if rule is not None else validity_rules())


def room_area(base: float = 30.0, per_bathroom: float = 5.0) -> Column:
    """Living area left per bedroom after the fixed and per-bathroom allowance."""
    left = F.col("sqft_living").cast("double") - F.lit(per_bathroom) * F.col("bathrooms") - F.lit(base)
    return F.try_divide(left, F.col("bedrooms").cast("double"))


def filter_room_area(
    df: DataFrame, base: float = 30.0, per_bathroom: float = 5.0, minimum: float = 5.0, keep_area: bool = False
) -> DataFrame:
    """Drop sales that leave less than ``minimum`` of living area per bedroom."""
    out = df.withColumn("room_area", room_area(base, per_bathroom))
    out = out.where(
        (F.col("bedrooms") > 0) & (F.col("bathrooms") > 0) & (F.col("room_area") >= F.lit(minimum))
    )
    return out if keep_area else out.drop("room_area")


def repair_invalid(df: DataFrame, nonnegative: Sequence[str] = POSITIVE_RULE_COLUMNS) -> DataFrame:
    """Set negatives to 0 and impossible renovation years to 0; never drops a row.

    ``when`` keeps nulls null, unlike ``greatest(c, 0)``.
    """
    fixes = {c: F.when(F.col(c) < 0, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c)) for c in nonnegative}
    fixes["yr_renovated"] = (
        F.when(F.col("yr_renovated") > F.col("yr_built"), F.lit(0).cast(df.schema["yr_renovated"].dataType))
        .otherwise(F.col("yr_renovated"))
    )
    return df.withColumns(fixes)


def sale_reason(df: DataFrame, base: float = 30.0, per_bathroom: float = 5.0, minimum: float = 5.0) -> Column:
    """The first training rule a sale breaks, or null when it passes all of them."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    missing = F.lit(False)
    for c in feature_columns(df):
        missing = missing | is_missing(c, types[c])
    return (
        F.when(missing, "missing_value")
        .when(F.col("id").isNull(), "missing_id")
        .when(F.col("sqft_lot15") <= 0, "bad_lot")
        .when(F.col("yr_renovated") > F.col("yr_built"), "bad_renovation")
        .when((F.col("bedrooms") <= 0) | (F.col("bathrooms") <= 0), "bad_rooms")
        .when(F.col("floors") <= 0, "bad_floors")
        .when(F.col("sqft_living") <= 0, "bad_living")
        .when(room_area(base, per_bathroom) < F.lit(minimum), "small_rooms")
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Complete sales with a house id that pass the validity and room-area rules."""
    return (
        df.transform(sales_complete)
        .where(F.col("id").isNotNull())
        .transform(filter_rules)
        .transform(filter_room_area)
    )
