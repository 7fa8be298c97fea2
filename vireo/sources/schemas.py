"""Declared schemas of the three raw inputs. Reading never infers types."""

from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType(), False),
        T.StructField("Country", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Temp", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

# House attributes shared by sales and listings, in export order.
HOUSE_ATTRIBUTES = [
    ("bedrooms", T.LongType()),
    ("bathrooms", T.DoubleType()),
    ("sqft_living", T.LongType()),
    ("sqft_lot", T.LongType()),
    ("floors", T.DoubleType()),
    ("waterfront", T.LongType()),
    ("view", T.LongType()),
    ("condition", T.LongType()),
    ("grade", T.LongType()),
    ("sqft_above", T.LongType()),
    ("sqft_basement", T.LongType()),
    ("yr_built", T.LongType()),
    ("yr_renovated", T.LongType()),
    ("zipcode", T.LongType()),
    ("lat", T.DoubleType()),
    ("long", T.DoubleType()),
    ("sqft_living15", T.LongType()),
    ("sqft_lot15", T.LongType()),
]

SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType(), False),
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
    + [T.StructField(name, dtype) for name, dtype in HOUSE_ATTRIBUTES]
)

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType(), False),
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
    ]
    + [T.StructField(name, dtype) for name, dtype in HOUSE_ATTRIBUTES]
)

ATTRIBUTE_NAMES = [name for name, _ in HOUSE_ATTRIBUTES]
