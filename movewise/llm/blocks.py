"""Documents packed in blocks of neighbouring ids, and the tables jobs write between stages.

A block is the unit that exchanges hashes with the rest of the corpus: what its
documents share is sent once, so a passage that a third of all documents repeat costs
one entry for each block, not for each document.  Ids that lie far apart make smaller
blocks: more entries, the same results.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from movewise.functions.shuffles import shuffles_removed

#: Document ids in a block.
BLOCK_IDS = 1024
#: Documents for each bucket of hashes.
BUCKET_DOCS = 1000


def new_path(spark: SparkSession) -> str:
    """An unused path in the folder that the cluster shares; ``spark.checkpoint.dir`` names it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/movewise-llm/{uuid.uuid4().hex}"


def through_table(df: DataFrame) -> DataFrame:
    """``df`` written to the folder that the cluster shares, and read back.

    That cuts the lineage: an executor lost later costs only its own tasks, and the
    shuffle files of the finished step are removed.
    """
    spark, path = df.sparkSession, new_path(df.sparkSession)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucket_count(docs: DataFrame) -> int:
    """Buckets for the hashes of ``docs``, so that each has about as many at any size."""
    return max(16, docs.count() // BUCKET_DOCS)


def pack_blocks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(block, packed): the documents' ids and texts, compressed, block by block.

    A block may be spread over several rows.  Rows without an id are left out.
    """
    own = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return pack_rows(own.where("doc_id is not null"))


def pack_rows(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """As ``pack_blocks``, with all columns and all rows; those without an id share a block."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            blocks = batch[doc_id].fill_null(-1).to_numpy() // BLOCK_IDS
            for block in np.unique(blocks):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                    out.write_batch(batch.take(np.flatnonzero(blocks == block)))
                yield pa.RecordBatch.from_pydict({"block": [int(block)], "packed": [sink.getvalue().to_pybytes()]})

    return docs.mapInArrow(pack, "block long, packed binary")


def unpack(packed: pa.Array | pa.ChunkedArray, doc_id: str = "doc_id") -> pa.Table:
    """The documents of packed rows, by id."""
    parts = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in packed]
    none = pa.schema([("doc_id", pa.int64()), ("text", pa.string())]).empty_table()
    return pa.concat_tables(parts).sort_by(doc_id) if parts else none


def to_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash; it never falls as the hash rises."""
    return (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
