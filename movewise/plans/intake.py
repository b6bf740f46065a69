"""Jobs that read, check and resolve the inputs: scans, catalog, requests, origins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from movewise.operators import catalog_checks, resolve
from movewise.plans.common import Inputs, write_result
from movewise.sources import delivered, tables
from movewise.sources.schemas import INDICATORS


def scan_area_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_area_features(spark, tables_dir)


def load_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load_catalog(spark, tables_dir)


def validate_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_checks.validate_catalog(tables.read_named(spark, tables_dir, "feature_catalog"))


def scan_postal_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_postal_links(spark, tables_dir)


def load_area_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load_area_names(spark, tables_dir)


def scan_area_shapes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_area_shapes(spark, tables_dir).select(
        "shape_id",
        "layer",
        "name",
        "geometry_type",
        "n_polygons",
        "n_rings",
        "n_points",
        "min_lon",
        "max_lon",
        "min_lat",
        "max_lat",
    )


def scan_survey_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_survey_records(spark, tables_dir)


def ingest_requests(inp: Inputs) -> DataFrame:
    return resolve.ingest_requests(inp.requests, inp.catalog, inp.postal)


def write_intake(spark: SparkSession, statuses: DataFrame, name: str = "requests") -> DataFrame:
    """Write every request with its status, sound ones and quarantined ones in folders of their own.

    One write makes both (``sound=true`` and ``sound=false``), so that a reader of
    either folder never sees requests that the other one misses.
    """
    kept = statuses.withColumn("sound", F.col("status") == "ok")
    return write_result(spark, kept, name, partition_by=["sound"]).select(statuses.columns)


def ingest_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return write_intake(spark, ingest_requests(inp))


def resolve_origins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return resolve.resolve_origins(inp.requests, inp.postal)


def resolve_preferences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    medians = resolve.feature_medians(inp.areas, inp.catalog)
    deduped = inp.requests.dropDuplicates(["request_id"])
    return resolve.resolve_preferences(deduped, inp.catalog, medians)


def postal_choices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return resolve.postal_choices(inp.postal)


def intake_by_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return resolve.intake_by_code(inp.requests, inp.catalog, inp.postal)


def import_source_files(spark: SparkSession, features: str, names: str) -> DataFrame:
    """Load the indicator file (with header) and the name file (without) as delivered.

    Returns (file, record_no, fips, status) for every record: 'bad' when it is damaged,
    'replaced' when a later name record has the same fips, else 'loaded'.  Writes the
    loaded records as tables of areas and of names, and the bad ones with their text.
    """
    areas = write_result(spark, delivered.parse_records(
        delivered.read_records(spark, features, header=True), delivered.header_of(spark, features), INDICATORS), "imported_features")
    lines = delivered.parse_records(delivered.read_records(spark, names, header=False), ["fips", "name"], [])
    later = F.max(F.when(~F.col("damaged"), F.col("record_no"))).over(Window.partitionBy("fips")) > F.col("record_no")
    lines = write_result(spark, lines.withColumn("replaced", ~F.col("damaged") & later), "imported_names")
    write_result(spark, areas.where("not damaged").select("fips", "name", *INDICATORS), "loaded_areas")
    write_result(spark, lines.where("not damaged and not replaced").select("fips", "name"), "loaded_names")
    records = areas.select(F.lit("features").alias("file"), "record_no", "fips", "record", "damaged", F.lit(False).alias("replaced")).union(
        lines.select(F.lit("names"), "record_no", "fips", "record", "damaged", "replaced"))
    write_result(spark, records.where("damaged").select("file", "record_no", "record"), "bad_records")
    status = F.when(F.col("damaged"), "bad").when(F.col("replaced"), "replaced").otherwise("loaded")
    return records.select("file", "record_no", "fips", status.alias("status"))
