"""Repeated passages removed across documents, found by difference-cover anchors.

Only positions p with p modulo PERIOD in COVER are hashed, over ANCHOR words.  For any
two positions some shift below PERIOD brings both onto the cover, so two equal windows
of WINDOW words always share an anchor at the same place inside them.  Anchors that
more than one document has are then extended: the windows around them, and only those,
are compared whole.

Three exchanges do this, each between blocks of documents and buckets of hashes:
anchors to buckets and shared ones back, windows to buckets and repeated ones back.
A hash goes out once for each block, however often the block repeats it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movewise.llm.blocks import bucket_count, pack_blocks, through_table, to_buckets, unpack
from movewise.llm.spans import SPACE, Texts, Words, binary_pieces, binary_values, gram_hashes, texts_of, word_hashes, words_of

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
SENT = "bucket int, block long, hashes binary"
BACK = "block long, hashes binary"


def anchor_places(words: Words) -> np.ndarray:
    """Words at which an anchor starts: on the cover, with ANCHOR words left in the text."""
    place = np.arange(len(words.starts)) - np.repeat(words.first[:-1], np.diff(words.first))
    return np.flatnonzero(np.isin(place % PERIOD, COVER) & (words.left >= ANCHOR))


def short_codes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """31 bits that tell a bucket's anchors apart well enough to pick candidates."""
    return (hashes & np.uint64(0x7FFFFFFF)) | (to_buckets(hashes, buckets).astype(np.uint64) << np.uint64(31))


def in_sorted(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values occur in the ascending array ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def sent(block: int, hashes: np.ndarray, buckets: int, values: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that the ascending ``hashes`` fall in, holding their ``values``."""
    bucket = to_buckets(hashes, buckets)
    bounds = np.concatenate([np.flatnonzero(np.diff(bucket, prepend=-1)), [len(bucket)]])
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[bounds[:-1]], pa.int32()), pa.array(np.full(len(bounds) - 1, block), pa.int64()), binary_pieces(values, bounds)],
        ["bucket", "block", "hashes"])


def send_anchors(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's distinct anchors as 32 bits: a short code, then whether several documents have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                for texts in texts_of(unpack(batch["packed"].slice(row, 1))["text"]):
                    words = words_of(texts)
                    at = anchor_places(words)
                    if not len(at):
                        continue
                    hashes = gram_hashes(word_hashes(texts, words), ANCHOR)[at]
                    order = np.argsort(hashes, kind="stable")
                    hashes, text = hashes[order], words.text[at][order]
                    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
                    last = np.append(first[1:], len(hashes)) - 1
                    several = (text[first] != text[last]).astype(np.uint32)
                    codes = (hashes[first] & np.uint64(0x7FFFFFFF)).astype(np.uint32) << np.uint32(1) | several
                    yield sent(batch["block"][row].as_py(), hashes[first], buckets, codes)

    return run


def shared_anchors(bucket: pa.Table) -> pa.Table:
    """For each block, its anchors that more than one document has."""
    codes, row = binary_values(bucket["hashes"], np.uint32)
    order = np.argsort(codes >> np.uint32(1), kind="stable")
    short = (codes >> np.uint32(1))[order]
    first = np.flatnonzero(np.diff(short, prepend=~short[:1]))
    size = np.diff(np.append(first, len(short)))
    shared = (size > 1) | np.bitwise_or.reduceat(codes[order] & np.uint32(1), first).astype(bool)
    kept = np.sort(order[np.repeat(shared, size)])
    number = bucket["bucket"][0].as_py()
    full = (codes[kept] >> np.uint32(1)).astype(np.uint64) | np.uint64(number << 31)
    return replies(bucket["block"].to_numpy(), row[kept], full)


def replies(blocks: np.ndarray, row: np.ndarray, values: np.ndarray) -> pa.Table:
    """One row for each row number in the ascending ``row``, with its values."""
    bounds = np.concatenate([np.flatnonzero(np.diff(row, prepend=-1)), [len(row)]])
    return pa.table([pa.array(blocks[row[bounds[:-1]]], pa.int64()), binary_pieces(values, bounds)], ["block", "hashes"])


def send_windows(buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each block's distinct windows that hold a shared anchor."""
    def run(packed: pa.Table, back: pa.Table) -> pa.Table:
        shared = np.unique(binary_values(back["hashes"], np.uint64)[0])
        found = [np.empty(0, np.uint64)]
        for texts in texts_of(unpack(packed["packed"])["text"]) if len(shared) else ():
            words = words_of(texts)
            hashes, at = word_hashes(texts, words), anchor_places(words)
            hits = np.zeros(len(hashes) + WINDOW, np.int64)
            hits[at[in_sorted(short_codes(gram_hashes(hashes, ANCHOR)[at], buckets), shared)] + 1] = 1
            hits = np.cumsum(hits)
            near = hits[PERIOD : PERIOD + len(hashes)] > hits[: len(hashes)]
            found.append(np.unique(gram_hashes(hashes, WINDOW)[np.flatnonzero(near & (words.left >= WINDOW))]))
        windows = np.unique(np.concatenate(found))
        block = packed["block"][0].as_py() if len(packed) else -1
        return pa.Table.from_batches([sent(block, windows, buckets, windows)])

    return run


def earlier_windows(bucket: pa.Table) -> pa.Table:
    """For each block, its windows that an earlier block has as well."""
    bucket = bucket.sort_by("block")
    hashes, row = binary_values(bucket["hashes"], np.uint64)
    order = np.argsort(hashes, kind="stable")
    again = np.sort(order[1:][hashes[order[1:]] == hashes[order[:-1]]])
    return replies(bucket["block"].to_numpy(), row[again], hashes[again])


def remove_windows(packed: pa.Table, back: pa.Table) -> pa.Table:
    """The block's documents without the words of windows that start in an earlier document."""
    docs = unpack(packed["packed"])
    ids = docs["doc_id"].to_numpy()
    earlier = np.unique(binary_values(back["hashes"], np.uint64)[0])
    slices = [(texts, words, gram_hashes(word_hashes(texts, words), WINDOW)) for texts in texts_of(docs["text"]) for words in [words_of(texts)]]
    starts = [np.flatnonzero(words.left >= WINDOW) for _, words, _ in slices]
    hashes = np.concatenate([np.empty(0, np.uint64), *(grams[at] for (_, _, grams), at in zip(slices, starts))])
    owner = np.concatenate([np.empty(0, np.int64), *(ids[texts.first + words.text[at]] for (texts, words, _), at in zip(slices, starts))])
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order][:1]))
    repeated = np.empty(len(hashes), bool)
    repeated[order] = owner[order] > np.repeat(owner[order][first], np.diff(np.append(first, len(hashes))))
    repeated |= in_sorted(hashes, earlier)
    out, done = [], 0
    for (texts, words, _), at in zip(slices, starts):
        edges = np.zeros(len(words.starts) + 1, np.int64)
        hit = at[repeated[done : done + len(at)]]
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + WINDOW, -1)
        done += len(at)
        kept = np.cumsum(edges[:-1]) == 0
        n_kept = np.diff(np.concatenate([[0], np.cumsum(kept)])[words.first])
        out.append(pa.table({
            "doc_id": ids[texts.first : texts.first + len(texts)],
            "n_words": np.diff(words.first),
            "n_removed": np.diff(words.first) - n_kept,
            "kept_text": join_words(texts, words, kept),
        }))
    return pa.concat_tables(out)


def join_words(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank."""
    at = np.flatnonzero(kept)
    text = words.text[at]
    last = np.append(text[1:] != text[:-1], True) if len(at) else np.empty(0, bool)
    edges = np.zeros(len(texts.data) + 2, np.int8)
    edges[words.starts[at]] += 1
    edges[words.ends[at] + ~last] -= 1
    taken = np.cumsum(edges[: len(texts.data)], dtype=np.int8).astype(bool)
    data = np.where(SPACE[texts.data], np.uint8(0x20), texts.data)[taken]
    offsets = np.concatenate([[0], np.cumsum(taken)])[texts.offsets]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the passages that a document with a smaller id has.

    A word goes if any window of 13 words over it also starts in an earlier document,
    judged on the texts as given.  Returns doc_id, n_words, n_removed and kept_text (the
    kept words joined by one blank).  A null text has no words.  Rows with the same id
    don't take words from each other; rows without an id are left out.  Windows are
    compared by 64-bit hashes.
    """
    buckets = bucket_count(docs)
    packed = through_table(pack_blocks(docs, doc_id, text))
    blocks = packed.groupBy("block")
    anchors = packed.mapInArrow(send_anchors(buckets), SENT).groupBy("bucket").applyInArrow(shared_anchors, BACK)
    windows = blocks.cogroup(anchors.groupBy("block")).applyInArrow(send_windows(buckets), SENT)
    repeated = windows.groupBy("bucket").applyInArrow(earlier_windows, BACK)
    return packed.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(
        remove_windows, "doc_id long, n_words long, n_removed long, kept_text string")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are gone, as counts and a digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
