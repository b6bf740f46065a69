"""Comma-separated files as delivered: every record with its place, damaged ones included.

A quoted field may hold line breaks, so a line isn't always a record.  Files are still
read in splits: a line starts a record when the quotes before it in its file are even in
number, which each split's own count and the counts of the splits before it tell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A decimal number as exports write it.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_records(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """(record_no, record): the text of every record, numbered from 1 in file order.

    ``path`` is a file, or a folder whose files follow each other by name.  With
    ``header`` the first record of each file is left out and not counted.  Empty lines
    between records don't count either.  A quote that is never closed makes the rest of
    its file one record.
    """
    split = ["path", "block"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value", F.regexp_count("value", F.lit('"')).alias("quotes"))
    upto = Window.partitionBy(*split).orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    text = F.length(F.rtrim("value", F.lit("\r"))) > 0
    lines = lines.withColumn("before", F.sum("quotes").over(upto) - F.col("quotes")).select(
        *split, "line", "value", "quotes",
        F.count_if(text & (F.col("before") % 2 == 0)).over(upto).alias("even"),
        F.count_if(text & (F.col("before") % 2 == 1)).over(upto).alias("odd"))

    def earlier(value: Column, order: Window) -> Column:
        return F.coalesce(F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    in_file = Window.partitionBy("path").orderBy("block")
    splits = lines.groupBy(*split).agg(F.sum("quotes").alias("quotes"), F.max("even").alias("even"), F.max("odd").alias("odd"))
    splits = splits.withColumn("open", earlier(F.col("quotes"), in_file) % 2 == 1)
    splits = splits.withColumn("starts", F.when(F.col("open"), F.col("odd")).otherwise(F.col("even")))
    splits = splits.withColumn("file_starts", earlier(F.col("starts"), in_file))
    headers = ((F.col("file_starts") == 0) & (F.col("starts") > 0) & F.lit(header)).cast("long")
    splits = splits.withColumn("headers", headers)
    # One small row for each split of the input, so that this window stays small.
    splits = splits.withColumn("all_starts", earlier(F.col("starts") - F.col("headers"), Window.orderBy(*split)))

    placed = lines.drop("quotes").join(splits.select(*split, "open", "file_starts", "headers", "all_starts"), split)
    started = F.when(F.col("open"), F.col("odd")).otherwise(F.col("even"))
    placed = placed.where((F.col("file_starts") + started) > int(header)).select(
        (F.col("all_starts") + started - F.col("headers")).alias("record_no"), F.struct(*split, "line", "value").alias("part"))
    parts = F.array_sort(F.collect_list("part"))
    return placed.groupBy("record_no").agg(F.rtrim(F.array_join(F.transform(parts, lambda p: p["value"]), "\n"), F.lit("\r\n")).alias("record"))


def parse_records(records: DataFrame, columns: list[str], numbers: list[str]) -> DataFrame:
    """The records' fields, and ``damaged``: whether a record can't be taken as it is.

    That is one with too few or too many fields, or without a number in a field of
    ``numbers`` that isn't empty.  Text stays exactly as stored; an empty field is NULL.
    """
    schema = ", ".join(f"`{c}` string" for c in columns) + ", _broken string"
    options = {"escape": '"', "multiLine": "true", "columnNameOfCorruptRecord": "_broken",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    fields = records.withColumn("f", F.from_csv("record", schema, options)).select("record_no", "record", "f.*")
    wrong = F.col("_broken").isNotNull()
    for c in numbers:
        wrong = wrong | F.coalesce(~F.col(c).rlike(NUMBER), F.lit(False))
    return fields.select("record_no", "record", wrong.alias("damaged"), *[
        F.col(c).try_cast("double").alias(c) if c in numbers else F.col(c) for c in columns])


def header_of(spark: SparkSession, path: str) -> list[str]:
    """The column names in the first record of a file."""
    return spark.read.options(header=True, escape='"').csv(path).columns
