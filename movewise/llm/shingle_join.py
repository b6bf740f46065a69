"""Documents linked by the Jaccard similarity of their five-word shingles.

A document's shingles are hashed into groups, and its counts per group are a point.  The
summed minima of two points bound what their documents share, so an R-tree over points
finds all documents that can be similar enough; exact sets then decide.

Points of long texts have too many dimensions for one tree over all documents, so the
tree's upper level is a table: documents meet where one group holds exactly the same
shingles.  Two documents at the limit agree in about a third of their groups, and of KEYS
groups in all but one of 10**8 cases at least one; short texts meet on every shingle.
Trees over those meetings give clusters of possible links, and a tree over each cluster
verifies them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movewise.llm.blocks import BLOCK_IDS, bucket_count, pack_blocks, through_table, to_buckets, unpack
from movewise.llm.components import connect
from movewise.llm.spans import Texts, binary_pieces, binary_values, gram_hashes, mix, span_hash, span_sums, texts_of, word_hashes, words_of

SHINGLE = 5
#: Links need 100 * shared >= PERCENT * all.
PERCENT = 75
KEYS = 48
#: Groups of the points that documents meet with, for each one of ``point_width``.  Coarser points let so many unlike
#: texts pass that they chain up clusters which grow faster than the corpus.
FINER = 4
#: Points in a node of the tree, and documents of a cluster that one task compares.
NODE, PART = 16, 4096
#: Sets keys apart from the hashes that they state.
KEY_CODE = np.uint64(0x2545F4914F6CDD1D)
SKETCH = "doc_id long, size long, high long, low long, keys binary, point binary"


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending in each, and where each text's begin.

    A text of fewer than SHINGLE words has its whole sequence as one shingle.
    """
    words = words_of(texts)
    hashes = word_hashes(texts, words, lower=True)
    grams = gram_hashes(hashes, SHINGLE)
    at = np.flatnonzero(words.left[: len(grams)] >= SHINGLE)
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    whole = mix(span_hash(span_sums(hashes), words.first[short], words.first[short + 1]) + count[short].astype(np.uint64))
    found, owner = np.concatenate([grams[at], whole]), np.concatenate([words.text[at], short])
    order = np.lexsort([found, owner])
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def band_of(size: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(np.maximum(size, 1))).astype(np.int64)


def group_keys(found: np.ndarray, size: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) for the first groups of every text; a key states a group's exact content.

    Groups halve in width as sizes double.  A text that may be similar to one of the next
    size band has keys for that band too.
    """
    keys, owners = [], []
    own = band_of(size)
    above = band_of(size * 100 // PERCENT)
    for band, used in ((own, size > 0), (above, above > own)):
        at = np.flatnonzero(used[owner])
        b = band[owner[at]]
        bits = np.where(b >= 7, b - 1, np.where(b >= 5, b, 48))
        group = found[at] >> (64 - bits).astype(np.uint64)
        taken = (group < KEYS) | (b < 7)
        at, b, group = at[taken], b[taken], group[taken]
        first = np.flatnonzero((np.diff(group, prepend=~group[:1]) != 0) | (np.diff(owner[at], prepend=-1) != 0))
        if len(first):
            content = np.add.reduceat(mix(found[at] ^ KEY_CODE), first)
            keys.append(mix(content + b[first].astype(np.uint64)))
            owners.append(owner[at[first]])
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    owners, keys = np.concatenate(owners), np.concatenate(keys)
    order = np.argsort(owners, kind="stable")
    return owners[order], keys[order]


def point_width(size: int) -> int:
    """Groups for sets of this size: one or two shingles to a group, or two to four in large sets.

    With more to a group, the minima of unrelated sets add up to nearly the whole set.
    """
    band = max(2, int(size).bit_length() - 1)
    return 1 << (band if band < 7 else band - 1)


def point_of(shingles: np.ndarray, width: int, kind: np.dtype | type) -> np.ndarray:
    """Counts of the shingles in ``width`` equal groups, as numbers of a kind that holds them."""
    return np.bincount((shingles >> np.uint64(65 - width.bit_length())).astype(np.int64), minlength=width).astype(kind)


def sketch(packed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, 128 bits that tell its set, its keys and its point."""
    for batch in packed:
        for row in range(len(batch)):
            docs = unpack(batch["packed"].slice(row, 1))
            for texts in texts_of(docs["text"]):
                found, first = shingle_sets(texts)
                size = np.diff(first)
                owner = np.repeat(np.arange(len(texts)), size)
                tells = []
                for seed in (1, 2):
                    sums = np.zeros(len(found) + 1, np.uint64)
                    np.cumsum(mix(found + np.uint64(seed)), out=sums[1:])
                    tells.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
                owners, keys = group_keys(found, size, owner)
                # At a set's own width, hashing keeps each count far below 255.
                points = [point_of(found[a:b], FINER * point_width(b - a), np.uint8) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([
                    docs["doc_id"].combine_chunks().slice(texts.first, len(texts)), pa.array(size), pa.array(tells[0]), pa.array(tells[1]),
                    binary_pieces(keys, np.searchsorted(owners, np.arange(len(texts) + 1))),
                    pa.array([pa.compress(p.tobytes(), "zstd", asbytes=True) for p in points], pa.binary()),
                ], ["doc_id", "size", "high", "low", "keys", "point"])


def send_keys(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, row = binary_values(batch["keys"], np.uint64)
            order = np.argsort(keys)
            keys, ids = keys[order], batch["doc_id"].to_numpy()[row[order]]
            bucket = to_buckets(keys, buckets)
            bounds = np.concatenate([np.flatnonzero(np.diff(bucket, prepend=-1)), [len(bucket)]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[bounds[:-1]], pa.int32()), binary_pieces(keys, bounds), binary_pieces(ids, bounds)], ["bucket", "keys", "ids"])

    return run


def meetings(bucket: pa.Table) -> pa.Table:
    """(key, doc_id) for the keys that several documents have."""
    keys, ids = binary_values(bucket["keys"], np.uint64)[0], binary_values(bucket["ids"], np.int64)[0]
    order = np.lexsort([ids, keys])
    keys, ids = keys[order], ids[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[1:] == keys[:-1]
    met = same[1:] | same[:-1]
    return pa.table({"key": keys[met].view(np.int64), "doc_id": ids[met]})


def enough(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | float:
    """Shingles that sets of these sizes must share."""
    return (a + b) * (PERCENT / (100 + PERCENT)) - 1e-6


def link_points(points: np.ndarray, size: np.ndarray, verify: Callable[[int, int], bool]) -> np.ndarray:
    """A component number for each point, joining points whose bound holds and that ``verify`` accepts.

    The tree packs neighbours in the given order into nodes and keeps each node's largest
    coordinates.  A search leaves out what is linked already, so many copies of one text
    cost a search each, not a comparison of each pair.
    """
    label = np.arange(len(points))
    levels = [(points, size)]
    while len(levels[-1][0]) > NODE:
        top, least = levels[-1]
        starts = np.arange(0, len(top), NODE)
        levels.append((np.maximum.reduceat(top, starts), np.minimum.reduceat(least, starts)))
    for i in range(len(points)):
        if (label[i:] == label[i]).all():
            continue
        near = np.arange(len(levels[-1][0]))
        for depth in range(len(levels) - 1, -1, -1):
            boxes, least = levels[depth]
            near = near[near >= i // NODE**depth]
            if depth == 0:
                near = near[label[near] != label[i]]
            shared = np.minimum(boxes[near], points[i]).sum(axis=1, dtype=np.int64)
            near = near[shared >= enough(size[i], least[near])]
            if depth:
                near = (near[:, None] * NODE + np.arange(NODE)).ravel()
                near = near[near < len(levels[depth - 1][0])]
        for j in near.tolist():
            if label[i] != label[j] and verify(i, j):
                label[label == label[j]] = label[i]
    return label


def star_links(ids: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id with the smallest of its component."""
    order = np.lexsort([ids, label])
    first = np.flatnonzero(np.diff(label[order], prepend=-1))
    least = np.repeat(ids[order][first], np.diff(np.append(first, len(ids))))
    return ids[order], least


def possible_links(met: pa.Table) -> pa.Table:
    """Links between documents that meet at a key and whose points allow enough shared shingles."""
    keys, ids, size = (met[c].to_numpy() for c in ("key", "doc_id", "size"))
    raw = met["point"].combine_chunks()
    order = np.lexsort([ids, size, keys])
    bounds = np.append(np.flatnonzero(np.diff(keys[order], prepend=~keys[order][:1])), len(keys))
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        rows = order[lo:hi]
        points = [np.frombuffer(pa.decompress(raw[int(r)].as_buffer(), FINER * point_width(size[r]), "zstd"), np.uint8) for r in rows]
        width = min(map(len, points))
        points = np.array([p.reshape(width, -1).sum(axis=1, dtype=np.uint16) for p in points])
        nodes, least = star_links(ids[rows], link_points(points, size[rows], lambda i, j: True))
        a.append(nodes[nodes != least])
        b.append(least[nodes != least])
    pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
    return pa.table({"a": pairs[0], "b": pairs[1]})


def send_sets(packed: pa.Table, members: pa.Table) -> pa.Table:
    """The shingle sets of a block's cluster members, once for each pair of parts that they are in."""
    part = {row["doc_id"]: row for row in members.to_pylist()}
    out = []
    docs = unpack(packed["packed"]) if part else unpack(packed["packed"].slice(0, 0))
    docs = docs.filter(pa.array([i in part for i in docs["doc_id"].to_pylist()], pa.bool_()))
    ids = docs["doc_id"].to_pylist()
    for texts in texts_of(docs["text"]):
        found, first = shingle_sets(texts)
        for k in range(len(texts)):
            row = part.pop(ids[texts.first + k], None)
            for other in range(row["parts"]) if row else ():
                low, high = sorted((row["part"], other))
                out.append((row["cluster"], low, high, row["doc_id"], found[first[k] : first[k + 1]].tobytes()))
    columns = list(zip(*out)) or [[]] * 5
    return pa.table({name: pa.array(c, kind) for name, c, kind in zip(
        ("cluster", "low", "high", "doc_id", "shingles"), columns, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))})


def true_links(cluster: pa.Table) -> pa.Table:
    """Links between the cluster's documents that share enough shingles, as stars."""
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in cluster["shingles"]]
    ids, size = cluster["doc_id"].to_numpy(), np.array([len(s) for s in sets])
    order = np.lexsort([ids, size])
    sets = [sets[k] for k in order]
    # The smallest set gives the width, so a group may hold any share of a much larger one.
    width, kind = point_width(size.min()), np.min_scalar_type(size.max())

    def verify(i: int, j: int) -> bool:
        at = np.searchsorted(sets[j], sets[i]).clip(max=len(sets[j]) - 1)
        shared = int((sets[j][at] == sets[i]).sum())
        return 100 * shared >= PERCENT * (len(sets[i]) + len(sets[j]) - shared)

    label = link_points(np.array([point_of(s, width, kind) for s in sets]), size[order], verify)
    a, b = star_links(ids[order], label)
    return pa.table({"a": a[a != b], "b": b[a != b]})


def link_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents link when the shingles they share are at least 75 percent of all they
    have; a component is named by its smallest id.  Documents without words have no
    shingles and stay alone.  Equal sets count as one document until the end, so exact
    copies cost nothing more.  Rows without an id are left out; rows that repeat an id
    keep their own count and share the component.
    """
    buckets = bucket_count(docs)
    packed = through_table(pack_blocks(docs, doc_id, text))
    sketches = through_table(packed.mapInArrow(sketch, SKETCH))
    sets = through_table(sketches.where("size > 0").groupBy("high", "low", "size").agg(
        F.min("doc_id").alias("doc_id"), F.min_by(F.struct("keys", "point"), "doc_id").alias("of")).select(
        "high", "low", "size", "doc_id", "of.keys", "of.point"))
    met = sets.select("doc_id", "keys").mapInArrow(send_keys(buckets), "bucket int, keys binary, ids binary").groupBy(
        "bucket").applyInArrow(meetings, "key long, doc_id long").distinct()
    possible = met.join(sets.select("doc_id", "size", "point"), "doc_id").groupBy(
        F.pmod("key", F.lit(buckets)).alias("bucket")).applyInArrow(possible_links, "a long, b long")
    clusters = connect(possible).toDF("doc_id", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / PART).alias("parts"))
    members = clusters.join(sizes, "cluster").select(
        "doc_id", "cluster", "parts", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), F.floor(F.col("doc_id") / BLOCK_IDS).alias("block"))
    sent = packed.groupBy("block").cogroup(members.groupBy("block")).applyInArrow(
        send_sets, "cluster long, low long, high long, doc_id long, shingles binary")
    links = sent.groupBy("cluster", "low", "high").applyInArrow(true_links, "a long, b long")
    found = sets.select("high", "low", "size", "doc_id").join(connect(links).toDF("doc_id", "component"), "doc_id", "left").select(
        "high", "low", "size", F.coalesce("component", "doc_id").alias("component"))
    return sketches.select("doc_id", "high", "low", "size").join(found, ["high", "low", "size"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all columns, but of each group of similar documents only the one with the smallest id.

    Documents without words or without an id stay.  Rows that repeat an id stay or go together.
    """
    copies = link_documents(docs, doc_id, text).where("component_id != doc_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs[doc_id] == copies["copy_id"], "left_anti")


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole corpus."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
