"""Benchmark passages found in documents, by latent semantic retrieval.

Benchmark items become TF-IDF vectors, with word frequencies from all documents.  A
distributed randomised SVD of those vectors gives a small latent space.  Every stretch
of every document is projected there, and its cosine with each item picks candidates.
A candidate counts when most of the item's words stand in the stretch in the same order,
and so do most of the words that answer it: its rarest ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movewise.llm.spans import Texts, Words, texts_of, word_hashes, words_of

#: Hashed words, and benchmark items that one pass searches for.  Its latent space has a
#: dimension for each item, so that no short item is lost among longer ones.
FEATURES, ITEMS = 1 << 16, 200
#: Words in a step; a stretch has one step more than the item needs.
STEP = 16
COSINE, ORDERED, ANSWER_WORDS, ANSWERED = 0.2, 0.6, 5, 0.6
#: Numbers in a row when tasks add up vectors.
PART = 1 << 12


def vector_sums(df: DataFrame, length: int, of_texts: Callable[[Texts], np.ndarray]) -> np.ndarray:
    """The sum of ``of_texts`` over the column ``text``; tasks send one row for each part of the vector."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-length // PART) * PART)
        for batch in batches:
            for texts in texts_of(batch["text"]):
                total[:length] += of_texts(texts)
        for part, values in enumerate(total.reshape(-1, PART)):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([values.tobytes()])], ["part", "sums"])

    def merge(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer()) for x in parts["sums"])
        return pa.table([parts["part"].slice(0, 1), pa.array([total.tobytes()])], ["part", "sums"])

    rows = df.select("text").mapInArrow(add, "part int, sums binary").groupBy("part").applyInArrow(merge, "part int, sums binary").collect()
    out = np.concatenate([np.frombuffer(row.sums) for row in sorted(rows)]) if rows else np.zeros(length)
    return out[:length]


def word_features(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the texts with their hashes and features."""
    words = words_of(texts)
    hashes = word_hashes(texts, words, lower=True)
    return words, hashes, (hashes >> np.uint64(48)).astype(np.int64)


def texts_with(texts: Texts) -> np.ndarray:
    """How many of the texts have each feature."""
    words, _, feature = word_features(texts)
    return np.bincount(np.unique(words.text * FEATURES + feature) % FEATURES, minlength=FEATURES)


def feature_rows(items: list) -> np.ndarray:
    """A row number for each feature that the items have; the others share the last row."""
    used = np.unique(np.concatenate([np.empty(0, np.int64), *(
        word_features(texts)[2] for texts in texts_of(pa.array([item.text for item in items], pa.string())))]))
    rows = np.full(FEATURES, len(used))
    rows[used] = np.arange(len(used))
    return rows


def latent_space(items: DataFrame, idf: np.ndarray, rows: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of the items' TF-IDF matrix, by feature row.

    Two passes of the subspace method over the items, each a distributed sum.  The last
    row, for words that no item has, is zero.
    """
    width, height = rank + 8, rows.max() + 1

    def times_gram(basis: np.ndarray) -> np.ndarray:
        """A'A times ``basis`` for the items' matrix A."""
        def part(texts: Texts) -> np.ndarray:
            words, _, feature = word_features(texts)
            row = np.zeros((len(texts), width))
            np.add.at(row, words.text, idf[feature, None] * basis[rows[feature]])
            out = np.zeros((height, width))
            np.add.at(out, rows[feature], idf[feature, None] * row[words.text])
            return out.ravel()

        return vector_sums(items, height * width, part).reshape(height, width)

    start = np.random.default_rng(7).standard_normal((height, width))
    basis = np.linalg.qr(times_gram(start))[0]
    if basis.shape[1] < width:
        basis = np.pad(basis, ((0, 0), (0, width - basis.shape[1])))
    values, turn = np.linalg.eigh(basis.T @ times_gram(basis))
    space = basis @ turn[:, np.argsort(-values)[:rank]]
    space[-1] = 0
    return space


@dataclass
class Item:
    """A benchmark item: its words' places as bits, and its rarest words."""

    item_id: int
    size: int
    places: dict[int, int]
    answer: set[int]


def in_order(item: Item, words: list[int]) -> int:
    """Length of the longest common subsequence of the item's words and ``words``."""
    full = (1 << item.size) - 1
    row = full
    for word in words:
        hit = row & item.places.get(word, 0)
        if hit:
            row = ((row + hit) | (row - hit)) & full
    return item.size - row.bit_count()


def prepare_items(asked: list, idf: np.ndarray, rows: np.ndarray, space: np.ndarray) -> tuple[list[Item], np.ndarray]:
    """The items that have words, and their unit vectors in the latent space."""
    items, vectors = [], []
    for texts in texts_of(pa.array([row.text for row in asked], pa.string())):
        words, hashes, feature = word_features(texts)
        for k in range(len(texts)):
            own = slice(words.first[k], words.first[k + 1])
            if own.start == own.stop:
                continue
            places: dict[int, int] = {}
            for place, word in enumerate(hashes[own].tolist()):
                places[word] = places.get(word, 0) | 1 << place
            rare = sorted(places, key=lambda w: (-idf[w >> 48], w))[:ANSWER_WORDS]
            items.append(Item(asked[texts.first + k].item_id, own.stop - own.start, places, set(rare)))
            vector = (idf[feature[own], None] * space[rows[feature[own]]]).sum(axis=0)
            vectors.append(vector / max(1e-9, np.linalg.norm(vector)))
    return items, np.array(vectors, np.float32).reshape(len(items), space.shape[1])


def searcher(items: list[Item], vectors: np.ndarray, idf: np.ndarray, rows: np.ndarray, space: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the items in a task's documents."""
    weight = np.zeros(len(space))
    weight[rows] = idf
    weights = (weight[:, None] * space).astype(np.float32)
    squares = idf**2
    steps = np.array([-(-item.size // STEP) + 1 for item in items])

    def candidates(first: np.ndarray, feature: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, first word, last word) of the stretches of one slice with a high cosine."""
        sizes = np.diff(first)
        count = -(-sizes // STEP)
        text = np.repeat(np.arange(len(sizes)), count)
        begin = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP
        end = np.repeat(first[1:], count)
        if not len(begin):
            return
        row = np.append(rows[feature], len(weights) - 1)
        sums = np.zeros((len(begin), weights.shape[1]), np.float32)
        for lo in range(0, len(begin), 1024):
            part = slice(lo, lo + 1024)
            for k in range(STEP):
                sums[part] += weights[row[np.where(begin[part] + k < end[part], begin[part] + k, -1)]]
        mass = np.concatenate([[0.0], np.cumsum(squares[feature])])
        for size in np.unique(steps):
            own = np.flatnonzero(steps == size)
            scores = sums @ vectors[own].T
            total = scores.copy()
            for k in range(1, size):
                same = (text[k:] == text[:-k])[:, None]
                total[:-k] += scores[k:] * same
            stop = np.minimum(begin + size * STEP, end)
            norm = np.sqrt(mass[stop] - mass[begin])
            for at, k in zip(*np.nonzero(total > COSINE * norm[:, None])):
                yield own[k], begin[at], stop[at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for texts in texts_of(batch["text"]):
                words, hashes, feature = word_features(texts)
                found: dict[tuple[int, int], float] = {}
                for k, begin, stop in candidates(words.first, feature):
                    item, stretch = items[k], hashes[begin:stop].tolist()
                    if len(item.answer.intersection(stretch)) >= ANSWERED * len(item.answer):
                        share = in_order(item, stretch) / item.size
                        if share >= ORDERED:
                            key = int(np.searchsorted(words.first, begin, side="right")) - 1, k
                            found[key] = max(share, found.get(key, 0))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids.take(pa.array([texts.first + t for t, _ in found], pa.int64())),
                    "item_id": pa.array([items[k].item_id for _, k in found], pa.int64()),
                    "share": pa.array(list(found.values()), pa.float64()),
                })

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, item_id, share) of every benchmark item that a document contains.

    ``share`` is the part of the item's words that stand in the document in order.
    ``benchmark`` has item_id and text; null and empty texts match nothing, and rows
    without an id are left out.  Benchmarks of any size are searched for in blocks of
    about ITEMS items.  Repeated rows of one document or item give one row.
    """
    own = docs.select(docs[doc_id].cast("long").alias("doc_id"), F.lower(docs[text]).alias("text"))
    asked = benchmark.select("item_id", F.lower("text").alias("text")).where("item_id is not null and text is not null").distinct()
    idf = np.log((2 + own.count()) / (1 + vector_sums(own, FEATURES, texts_with)))
    blocks = -(-asked.count() // ITEMS)
    leaks = own.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("share")).where("false")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        wanted = part.collect()
        rows = feature_rows(wanted)
        space = latent_space(part, idf, rows, len(wanted))
        items, vectors = prepare_items(wanted, idf, rows, space)
        leaks = leaks.union(own.where("doc_id is not null").mapInArrow(
            searcher(items, vectors, idf, rows, space), "doc_id long, item_id long, share double"))
    return leaks.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all columns, without the documents that contain a benchmark item.

    Rows without an id or a text stay.
    """
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leak_id")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["leak_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that the corpus contains, with the documents that do."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
