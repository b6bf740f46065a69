"""Ranking a whole table without moving it into one task."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows per range partition when a whole table is ranked.
ROWS_PER_PARTITION = 1_000_000


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank in ``order`` (which must be total) over the whole table.

    The rows are range-partitioned on the order and numbered inside each
    partition; each partition's offset is the number of rows in the
    partitions before it (one small count per partition).  No task holds more
    than one range of the table.
    """
    n = df.count()
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    ranged = (
        df.repartitionByRange(parts, *order)
        .withColumn("_part", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    sizes = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, total = {}, 0
    for part, size in sizes:
        offsets[part] = total
        total += size
    offset = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]) if offsets else None
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    start = F.try_element_at(offset, F.col("_part")) if offset is not None else F.lit(0)
    return ranged.withColumn(name, (within + start).cast("int")).drop("_part")
