"""Exact quantiles of whole columns without a buffer that grows with the table."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbours(size: int, probs: list[float]) -> set[int]:
    """Places, in order from 0, of the values between which the quantiles of ``size`` values lie."""
    return {f((size - 1) * p) for p in probs for f in (math.floor, math.ceil)}


def between(found: dict[int, float], size: int, p: float) -> float:
    place = (size - 1) * p
    low, high = found[math.floor(place)], found[math.ceil(place)]
    return low if low == high else low + (high - low) * (place - math.floor(place))


def exact_quantiles(
    df: DataFrame, columns: dict[str, Column], probs: list[float] | dict[str, list[float]]
) -> dict[str, list[float] | None]:
    """Per name the quantiles of its column, interpolated between neighbours; None without values.

    ``probs`` is one list for all columns, or a list for each name.

    Equal values are counted first.  The distinct ones are then split into
    ranges, each range's total tells where it starts, and only the values at
    the wanted positions reach the driver.
    """
    if not columns:
        return {}
    each = probs if isinstance(probs, dict) else dict.fromkeys(columns, probs)
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), c.cast("double").alias("value")) for n, c in columns.items()])
    counts = df.select(F.explode(pairs).alias("p")).select("p.*").where("value is not null").groupBy("name", "value").count()
    ranged = counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    starts, total = {}, dict.fromkeys(columns, 0)
    for row in sorted(ranged.groupBy("name", "part").agg(F.sum("count").alias("n")).collect()):
        starts[row["name"], row["part"]] = total[row["name"]]
        total[row["name"]] += row["n"]
    places = {n: sorted(neighbours(size, each[n])) for n, size in total.items() if size}
    wanted = [(n, part, p, p - start) for (n, part), start in starts.items() for p in places[n] if p >= start]
    found: dict[str, dict[int, float]] = defaultdict(dict)
    if wanted:
        asked = df.sparkSession.createDataFrame(wanted, "name string, part int, place long, inside long")
        upto = F.sum("count").over(Window.partitionBy("name", "part").orderBy("value"))
        hits = ranged.withColumn("upto", upto).join(F.broadcast(asked), ["name", "part"])
        for row in hits.where("inside < upto and inside >= upto - count").collect():
            found[row["name"]][row["place"]] = row["value"]
    ranged.unpersist()
    return {n: [between(found[n], total[n], p) for p in each[n]] if total[n] else None for n in columns}


def subset_quantiles(
    df: DataFrame, columns: dict[str, Column], probs: dict[str, list[float]], mask: Column, needs: dict[int, list[str]]
) -> dict[int, dict[str, list[float] | None]]:
    """Exact quantiles of columns over many overlapping sets of rows.

    Every row has a bit ``mask``.  The set ``need`` holds the rows whose mask has all
    bits of ``need``; ``needs`` names the columns wanted for each.  Rows are counted once
    by value and mask, never once for each set: a set's running total within a range of
    values is the sum over the masks that belong to it.  The driver sees the totals by
    range and mask, and the values at the wanted places.
    """
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), c.cast("double").alias("value")) for n, c in columns.items()])
    counts = df.select(mask.cast("long").alias("mask"), F.explode(pairs).alias("p")).select("mask", "p.*").where("value is not null")
    ranged = counts.groupBy("name", "value", "mask").count().repartitionByRange("name", "value").withColumn(
        "part", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    totals: dict[str, list[tuple[int, int, int]]] = defaultdict(list)
    for row in ranged.groupBy("name", "part", "mask").agg(F.sum("count").alias("n")).collect():
        totals[row["name"]].append((row["part"], row["mask"], row["n"]))
    sizes: dict[tuple[int, str], int] = {}
    asked: dict[tuple[str, int], list[tuple[int, int, int]]] = defaultdict(list)
    for name, rows in totals.items():
        part, masks, n = np.array(sorted(rows), np.int64).T
        for need in [need for need, names in needs.items() if name in names]:
            upto = np.cumsum(np.where(masks & need == need, n, 0))
            sizes[need, name] = int(upto[-1])
            for place in neighbours(int(upto[-1]), probs[name]) if upto[-1] else ():
                at = part[np.searchsorted(upto, place, side="right")]
                before = np.searchsorted(part, at)
                asked[name, int(at)].append((need, place, place - int(upto[before - 1] if before else 0)))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        for (name, part), own in pd.concat(held).groupby(["name", "part"]) if held else ():
            own = own.sort_values("value")
            value, masks, n = own["value"].to_numpy(float), own["mask"].to_numpy(np.int64), own["count"].to_numpy(np.int64)
            wanted = pd.DataFrame(asked.get((name, int(part)), []), columns=["need", "place", "inside"])
            for need, places in wanted.groupby("need"):
                at = np.searchsorted(np.cumsum(np.where(masks & need == need, n, 0)), places["inside"], side="right")
                yield pd.DataFrame({"name": name, "need": need, "place": places["place"], "value": value[at]})

    found: dict[tuple[int, str], dict[int, float]] = defaultdict(dict)
    for row in ranged.mapInPandas(pick, "name string, need long, place long, value double").collect():
        found[row["need"], row["name"]][row["place"]] = row["value"]
    ranged.unpersist()
    return {
        need: {n: [between(found[need, n], sizes[need, n], p) for p in probs[n]] if sizes.get((need, n)) else None for n in names}
        for need, names in needs.items()
    }
