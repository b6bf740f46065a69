"""Repeated strings of 100 bytes removed from a corpus, wherever they start.

Sorting every suffix would order far more than the question needs.  Here each string of
LENGTH bytes is owned by its anchor, the substring of GRAM bytes with the smallest hash
in it.  Equal strings have the same anchor at the same place, and neighbouring strings
mostly share one, so about one position in 27 stands for all.

An anchor's stretch is the text of all strings that it owns.  First, stretches are
compared whole between blocks of documents; that settles the inside of every repeated
passage.  Only where one anchor has different stretches, at the ends of passages, are
strings then compared one by one.  Whatever an earlier block has is sent back to the
later ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movewise.llm.blocks import bucket_count, pack_blocks, through_table, to_buckets, unpack
from movewise.llm.spans import BYTE_CODES, Texts, binary_pieces, binary_values, span_hash, span_sums, texts_of

LENGTH, GRAM = 100, 48
PLACE = np.uint64((1 << 31) - 1)
#: What a block hears back about a hash.
EARLIER, DIFFERENT, STRING = 0, 1, 2
BACK = "block long, kind int, hashes binary"


@dataclass
class Stretches:
    """Strings first[k]..last[k] of a slice have anchor k; their text has the hash whole[k]."""

    sums: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray


def stretches_of(texts: Texts) -> Stretches:
    """The anchors of all strings of LENGTH bytes; equal hashes in a string go to the leftmost."""
    sums = span_sums(BYTE_CODES[texts.data])
    at = np.arange(max(0, len(texts.data) - GRAM + 1))
    least = (span_hash(sums, at, at + GRAM) & ~PLACE) | at.astype(np.uint64)
    width = 1
    while width * 2 <= LENGTH - GRAM + 1:
        least = np.minimum(least[: max(0, len(least) - width)], least[width:])
        width *= 2
    rest = LENGTH - GRAM + 1 - width
    least = np.minimum(least[: max(0, len(least) - rest)], least[rest:])
    size = np.diff(texts.offsets)
    strings = np.flatnonzero(np.repeat(texts.offsets[1:], size) - np.arange(len(texts.data)) >= LENGTH)
    place = (least[strings] & PLACE).astype(np.int64)
    new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(strings, prepend=-2) != 1))
    first, last = strings[new], strings[np.append(new[1:], len(strings)) - 1] if len(new) else strings
    place = place[new]
    return Stretches(sums, first, last, span_hash(sums, place, place + GRAM), span_hash(sums, first, last + LENGTH))


def send(block: int, buckets: int, by: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """The columns' values by the bucket of ``by``."""
    order = np.argsort(by, kind="stable")
    bucket = to_buckets(by[order], buckets)
    bounds = np.concatenate([np.flatnonzero(np.diff(bucket, prepend=-1)), [len(bucket)]])
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[bounds[:-1]], pa.int32()), pa.array(np.full(len(bounds) - 1, block), pa.int64()), *(binary_pieces(c[order], bounds) for c in columns.values())],
        ["bucket", "block", *columns])


def send_stretches(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                for texts in texts_of(unpack(batch["packed"].slice(row, 1))["text"]):
                    found = stretches_of(texts)
                    whole, at = np.unique(found.whole, return_index=True)
                    anchor = found.anchor[at]
                    yield send(batch["block"][row].as_py(), buckets, anchor, anchors=anchor.astype(np.uint32), wholes=whole)

    return run


def answer(blocks: np.ndarray, row: np.ndarray, hashes: np.ndarray, kind: int) -> pa.Table:
    """The hashes as one row for each of the ascending row numbers."""
    bounds = np.concatenate([np.flatnonzero(np.diff(row, prepend=-1)), [len(row)]])
    return pa.table([pa.array(blocks[row[bounds[:-1]]], pa.int64()), pa.array(np.full(len(bounds) - 1, kind), pa.int32()), binary_pieces(hashes, bounds)],
                    ["block", "kind", "hashes"])


def compare_stretches(bucket: pa.Table) -> pa.Table:
    """Tells each block which stretches an earlier block has, and which anchors have different ones."""
    bucket = bucket.sort_by("block")
    anchors, row = binary_values(bucket["anchors"], np.uint32)
    wholes = binary_values(bucket["wholes"], np.uint64)[0]
    blocks = bucket["block"].to_numpy()
    order = np.lexsort([row, wholes, anchors])
    a, w = anchors[order], wholes[order]
    start = np.ones(len(a), bool)
    start[1:] = a[1:] != a[:-1]
    new = start.copy()
    new[1:] |= w[1:] != w[:-1]
    lead = np.flatnonzero(new)
    b = blocks[row[order]]
    earlier = b > np.repeat(b[lead], np.diff(np.append(lead, len(b))))
    group = np.flatnonzero(start)
    several = np.add.reduceat(new.astype(np.int64), group) > 1 if len(group) else start
    different = np.repeat(several, np.diff(np.append(group, len(a)))) & ~earlier
    parts = [answer(blocks, row[at], wholes[at], kind) for kind, flag in ((EARLIER, earlier), (DIFFERENT, different)) for at in [np.sort(order[flag])]]
    return pa.concat_tables(parts)


@dataclass
class Block:
    """A block's documents with the stretches that are settled as repeated, and the open strings."""

    docs: pa.Table
    slices: list[tuple[Texts, Stretches, np.ndarray, np.ndarray]]
    strings: np.ndarray


def told(back: pa.Table, kind: int) -> np.ndarray:
    return np.unique(binary_values(back.filter(pa.array(back["kind"].to_numpy() == kind, pa.bool_()))["hashes"], np.uint64)[0])


def within(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.searchsorted(among, values).clip(max=len(among) - 1)] == values


def settle(packed: pa.Table, back: pa.Table) -> Block:
    """What stretches alone decide: all but a stretch's first occurrence are repeated."""
    docs = unpack(packed["packed"])
    earlier, different = told(back, EARLIER), told(back, DIFFERENT)
    found = [(texts, stretches_of(texts)) for texts in texts_of(docs["text"])]
    wholes = np.concatenate([np.empty(0, np.uint64), *(s.whole for _, s in found)])
    again = np.ones(len(wholes), bool)
    again[np.unique(wholes, return_index=True)[1]] = False
    slices, strings, done = [], [np.empty(0, np.uint64)], 0
    for texts, s in found:
        repeated = again[done : done + len(s.whole)] | within(s.whole, earlier)
        done += len(s.whole)
        open_ = np.flatnonzero(~repeated & within(s.whole, different))
        size = s.last[open_] - s.first[open_] + 1
        at = np.repeat(s.first[open_] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        strings.append(span_hash(s.sums, at, at + LENGTH))
        slices.append((texts, s, repeated, at))
    return Block(docs, slices, np.concatenate(strings))


def send_strings(buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(packed: pa.Table, back: pa.Table) -> pa.Table:
        strings = np.unique(settle(packed, back).strings) if len(back) else np.empty(0, np.uint64)
        return pa.Table.from_batches([send(packed["block"][0].as_py() if len(packed) else -1, buckets, strings, hashes=strings)])

    return run


def compare_strings(bucket: pa.Table) -> pa.Table:
    """Tells each block which of its strings an earlier block has."""
    bucket = bucket.sort_by("block")
    hashes, row = binary_values(bucket["hashes"], np.uint64)
    order = np.argsort(hashes, kind="stable")
    again = np.sort(order[1:][hashes[order[1:]] == hashes[order[:-1]]])
    return answer(bucket["block"].to_numpy(), row[again], hashes[again], STRING)


def remove_strings(packed: pa.Table, back: pa.Table) -> pa.Table:
    """The block's documents without the bytes of repeated strings."""
    block = settle(packed, back)
    again = np.ones(len(block.strings), bool)
    again[np.unique(block.strings, return_index=True)[1]] = False
    again |= within(block.strings, told(back, STRING))
    out, done = [], 0
    for texts, s, repeated, at in block.slices:
        edges = np.zeros(len(texts.data) + 1, np.int64)
        single = at[again[done : done + len(at)]]
        done += len(at)
        np.add.at(edges, np.concatenate([s.first[repeated], single]), 1)
        np.add.at(edges, np.concatenate([s.last[repeated], single]) + LENGTH, -1)
        gone = np.cumsum(edges[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] |= gone[texts.offsets[:-1][np.diff(texts.offsets) > 0]]
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[texts.offsets]) for x in (gone, begins))
        size = np.diff(texts.offsets)
        offsets = np.concatenate([[0], np.cumsum(size - removed)]).astype(np.int64)
        out.append(pa.table({
            "doc_id": block.docs["doc_id"].slice(texts.first, len(texts)),
            "n_bytes": size,
            "n_removed": removed,
            "n_spans": spans,
            "kept": pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[~gone])]).cast(pa.binary()),
        }))
    return pa.concat_tables(out)


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's bytes without those of 100-byte strings that also start earlier.

    Earlier means in a document with a smaller id, or further left in the same one.
    Strings overlap freely and are judged on the texts as given; none crosses documents.
    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (binary,
    as a cut may fall inside a character).  A null text is empty.  Rows without an id are
    left out; of rows with the same id, one counts as earlier.  Strings are compared by
    64-bit hashes.
    """
    buckets = bucket_count(docs)
    packed = through_table(pack_blocks(docs, doc_id, text))
    whole = through_table(packed.mapInArrow(send_stretches(buckets), "bucket int, block long, anchors binary, wholes binary").groupBy(
        "bucket").applyInArrow(compare_stretches, BACK))
    single = packed.groupBy("block").cogroup(whole.groupBy("block")).applyInArrow(
        send_strings(buckets), "bucket int, block long, hashes binary").groupBy("bucket").applyInArrow(compare_strings, BACK)
    return packed.groupBy("block").cogroup(whole.union(single).groupBy("block")).applyInArrow(
        remove_strings, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated strings are gone, as counts and a digest."""
    kept = remove_repeated_strings(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
