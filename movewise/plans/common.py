"""Inputs and outputs shared by the jobs: table loading and result tables.

Result tables go under the shared folder the cluster names in
``spark.checkpoint.dir`` (never a machine-local temporary folder), each run's at
a path of its own, so no run changes a table that another one still reads.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from movewise.functions.shuffles import shuffles_removed
from movewise.sources import tables
from movewise.sources.catalog import Catalog, collect_catalog

#: Postal code whose first crosswalk line names the default origin of the
#: single-request jobs.
DEFAULT_ORIGIN_CODE = "01001"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def result_path(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/movewise/{name}"


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching ``pattern`` whose write finished, in order; errors of the store are raised."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def write_result(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a parquet table of this run and read it back.

    Reading back cuts the lineage: later stages and retries start from the
    written files instead of recomputing the whole plan, whose shuffle files are removed.
    """
    path = f"{result_path(spark, name)}/{uuid.uuid4().hex}"
    # Neighbouring rows are much alike, which this codec makes better use of than the default one.
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_removed(df.sparkSession):
        writer.parquet(path)
    return spark.read.parquet(path)


@dataclass
class Inputs:
    """Lazily loaded, cleaned input tables of one folder."""

    spark: SparkSession
    tables_dir: str

    @cached_property
    def catalog_df(self) -> DataFrame:
        return tables.load_catalog(self.spark, self.tables_dir)

    @cached_property
    def catalog(self) -> Catalog:
        return collect_catalog(self.catalog_df)

    @cached_property
    def areas(self) -> DataFrame:
        return tables.scan_area_features(self.spark, self.tables_dir)

    @cached_property
    def postal(self) -> DataFrame:
        return tables.scan_postal_links(self.spark, self.tables_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return tables.read_requests(self.spark, self.tables_dir)

    @cached_property
    def survey(self) -> DataFrame:
        return tables.scan_survey_records(self.spark, self.tables_dir)

    @cached_property
    def names(self) -> DataFrame:
        return tables.load_area_names(self.spark, self.tables_dir)

    @cached_property
    def shapes(self) -> DataFrame:
        return tables.scan_area_shapes(self.spark, self.tables_dir)

    @cached_property
    def default_origin(self) -> str | None:
        from movewise.operators.resolve import origin_of_code

        return origin_of_code(self.postal, DEFAULT_ORIGIN_CODE)

    @cached_property
    def medians(self) -> dict[str, float | None]:
        from movewise.operators.resolve import feature_medians

        return feature_medians(self.areas, self.catalog)

    @cached_property
    def peer_model(self):
        """The shared peer model, fitted once for all jobs on these inputs."""
        from movewise.operators import economy, peers

        return peers.fit_peer_model(economy.build_economic_table(self.survey))

    def with_requests(self, requests: DataFrame) -> "Inputs":
        """The same inputs with another requests table (e.g. one micro-batch)."""
        other = Inputs(self.spark, self.tables_dir)
        for name in ("catalog_df", "catalog", "areas", "postal", "survey", "names", "shapes", "medians", "peer_model"):
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        other.__dict__["requests"] = requests
        return other
