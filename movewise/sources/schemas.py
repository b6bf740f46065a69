"""Declared schemas of the input tables.

Every table is read with one of these schemas so that no type is inferred:
keys with leading zeros stay text, measures are doubles and timestamps are
microsecond UTC.
"""

from pyspark.sql import types as T

#: The nine per-area indicator columns, in export order.
INDICATORS = [
    "median_income",
    "unemployment",
    "population",
    "home_value",
    "leaning",
    "commute",
    "broadband",
    "air_quality",
    "sunny_days",
]

#: Survey variables: current and prior individual income, current and prior
#: median income, median household income and per capita income.
SURVEY_MEASURES = [
    "B07010_001E",
    "B07410_001E",
    "B07011_001E",
    "B07411_001E",
    "B19013_001E",
    "B19301_001E",
]

AREA_FEATURES = T.StructType(
    [T.StructField("fips", T.StringType()), T.StructField("name", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in INDICATORS]
)

FEATURE_CATALOG = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("scale", T.StringType()),
        T.StructField("bands", T.IntegerType()),
        T.StructField("ticks", T.StringType()),
        T.StructField("options", T.StringType()),
        T.StructField("color_scale", T.StringType()),
        T.StructField("color_scale_rev", T.BooleanType()),
    ]
)

SURVEY_RECORDS = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("tract", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in SURVEY_MEASURES]
    + [T.StructField("landed_at", T.TimestampType())]
)

POSTAL_LINKS = T.StructType(
    [
        T.StructField("zip", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("fips", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

AREA_NAMES = T.StructType(
    [
        T.StructField("fips", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

AREA_SHAPES = T.StructType(
    [
        T.StructField("shape_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("geometry_type", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]
)

TARGET = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("value_num", T.DoubleType()),
        T.StructField("value_label", T.StringType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("zip", T.StringType()),
        T.StructField("county_choice", T.StringType()),
        T.StructField("income", T.LongType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("picks", T.ArrayType(T.StringType())),
        T.StructField("targets", T.ArrayType(TARGET)),
    ]
)

SCHEMAS = {
    "area_features": AREA_FEATURES,
    "feature_catalog": FEATURE_CATALOG,
    "survey_records": SURVEY_RECORDS,
    "postal_links": POSTAL_LINKS,
    "area_names": AREA_NAMES,
    "area_shapes": AREA_SHAPES,
    "requests": REQUESTS,
}
