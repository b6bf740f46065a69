"""Scans of the input tables with declared schemas, plus the cleaning each one needs.

A table lives at ``{tables_dir}/{name}.parquet``.  CSV input is accepted by
:func:`read_table` too: every column is read as text and cast by name, so a
code such as ``01001`` never loses its leading zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from movewise.functions.columns import nan_to_null, pad_code, split_list
from movewise.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table with a declared schema, never inferring types."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name), schemas.SCHEMAS[name])


def clean_area_features(raw: DataFrame) -> DataFrame:
    """One row per fips, NaN as NULL, every other value as stored.

    Rows that repeat a fips are exact copies, so keeping any one of them is
    deterministic.
    """
    cols = [F.col("fips"), F.col("name")] + [nan_to_null(c).alias(c) for c in schemas.INDICATORS]
    return raw.dropDuplicates(["fips"]).select(cols)


def scan_area_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_area_features(read_named(spark, tables_dir, "area_features"))


def parse_catalog(raw: DataFrame) -> DataFrame:
    """Typed catalog rows: list columns split, ticks as bigint, the score row flagged."""
    top = raw.agg(F.max("position").alias("_top"))
    return (
        raw.join(F.broadcast(top), how="inner", on=F.lit(True))
        .select(
            "position",
            "feature",
            "name",
            "label",
            "type",
            "direction",
            "scale",
            "bands",
            F.transform(split_list("ticks"), lambda t: t.try_cast("bigint")).alias("ticks"),
            split_list("options").alias("options"),
            "color_scale",
            "color_scale_rev",
            (F.col("position") == F.col("_top")).alias("is_score"),
        )
    )


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_catalog(read_named(spark, tables_dir, "feature_catalog"))


def clean_postal_links(raw: DataFrame) -> DataFrame:
    """Every line kept under its own line_no, codes padded back to five characters."""
    return raw.select(pad_code("zip").alias("zip"), "county", "fips", "line_no")


def scan_postal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_postal_links(read_named(spark, tables_dir, "postal_links"))


def latest_names(raw: DataFrame) -> DataFrame:
    """fips -> name from its line with the largest line_no, exactly as written."""
    return raw.groupBy("fips").agg(F.max_by("name", "line_no").alias("name"))


def load_area_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_names(read_named(spark, tables_dir, "area_names"))


_RING = "array<array<double>>"


def parse_shapes(raw: DataFrame) -> DataFrame:
    """Parse GeoJSON outlines once and summarise them.

    ``geojson`` keeps the parsed geometry (a VARIANT) for the map layer.  Text
    that does not parse, or whose type differs from ``geometry_type``, gives
    NULL counts and bounds.
    """
    g = F.try_parse_json("geometry")
    parsed = raw.withColumn("geojson", g).withColumn(
        "_type", F.try_variant_get("geojson", "$.type", "string")
    )
    polys = F.when(
        (F.col("_type") == F.col("geometry_type")) & (F.col("_type") == "Polygon"),
        F.array(F.try_variant_get("geojson", "$.coordinates", f"array<{_RING}>")),
    ).when(
        (F.col("_type") == F.col("geometry_type")) & (F.col("_type") == "MultiPolygon"),
        F.try_variant_get("geojson", "$.coordinates", f"array<array<{_RING}>>"),
    )
    parsed = parsed.withColumn("_polys", polys)
    rings = F.flatten("_polys")
    points = F.flatten(rings)
    lons = F.transform(points, lambda p: p[0])
    lats = F.transform(points, lambda p: p[1])
    return parsed.select(
        "shape_id",
        "layer",
        "name",
        "geometry_type",
        "geometry",
        "geojson",
        F.when(F.col("_polys").isNotNull(), F.size("_polys")).alias("n_polygons"),
        F.when(F.col("_polys").isNotNull(), F.size(rings)).alias("n_rings"),
        F.when(F.col("_polys").isNotNull(), F.size(points)).alias("n_points"),
        F.array_min(lons).alias("min_lon"),
        F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
    )


def scan_area_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_shapes(read_named(spark, tables_dir, "area_shapes"))


def clean_survey_records(raw: DataFrame) -> DataFrame:
    """Exact repeated records count once; landings at different times stay separate."""
    return raw.dropDuplicates(["state", "county", "tract", "landed_at"])


def scan_survey_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_survey_records(read_named(spark, tables_dir, "survey_records"))


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "requests")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table, replacing any previous one; CSV gets a header and keeps NULLs empty."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


_FEATURE_COLLECTION = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
                        T.StructField("geometry", T.StringType()),
                    ]
                )
            ),
        )
    ]
)


def read_feature_collection(spark: SparkSession, path: str, layer: str, key: str = "id") -> DataFrame:
    """GeoJSON feature collection files as shape rows (shape_id, layer, name, geometry_type, geometry).

    ``key`` is ``id`` for features keyed by their id, or a property name such
    as ``name`` for layers keyed by a property.  The geometry stays JSON text,
    ready for :func:`parse_shapes`.
    """
    raw = spark.read.schema(_FEATURE_COLLECTION).option("multiLine", True).json(path)
    feats = raw.select(F.explode("features").alias("f"))
    shape_id = F.col("f.id") if key == "id" else F.col("f.properties")[key]
    return feats.select(
        shape_id.alias("shape_id"),
        F.lit(layer).alias("layer"),
        F.coalesce(F.col("f.properties")["name"], shape_id).alias("name"),
        F.get_json_object("f.geometry", "$.type").alias("geometry_type"),
        F.col("f.geometry").alias("geometry"),
    )
