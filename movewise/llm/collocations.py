"""Phrases whose words belong together, such as names and fixed terms, for each language.

Frequent words are numbered by falling frequency.  A block of texts lays the pairs of
neighbouring numbers out in square tiles: those of frequent words are dense and counted by
direct address, the rest are sorted and counted as runs.  Spark adds the blocks' counts up.
Frequent pairs are numbered in turn, and two that overlap make a phrase one word longer,
which is counted the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from movewise.llm.blocks import through_table
from movewise.llm.distinct_tokens import parts_of, text_bytes, text_slices
from movewise.llm.spans import LOWER

BATCHES = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
#: Text of a block, in bytes.
BLOCK = 4 << 20
#: Numbers on a tile's side, and pairs from which a tile is counted by direct address.
SIDE, DENSE = 1024, 1 << 16
#: Bytes between words, and those that end a piece of text, which phrases don't cross.
BETWEEN, ENDS = (np.isin(np.arange(256), [*x]) for x in (b" \t", b".,;:!?\n\v\f\r"))
#: Bits of the filter that spares blocks most questions about rare pairs, and bits in a row of it.
FILTER, FILTER_ROW = (1 << 27) - 39, 1 << 15
#: Language of texts without one.
UNKNOWN = "und"
#: An empty place in a sequence of numbers.
NONE = -1


def phrase_words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray, np.ndarray]:
    """All words with A-Z in lower case, where each text's begin, and whether a word begins a piece."""
    data, offsets = text_bytes(texts)
    data, ends = LOWER[data], ENDS[data]
    words, starts = parts_of(data, offsets, ~(BETWEEN[data] | ends))
    first = np.searchsorted(starts, offsets)
    apart = np.zeros(len(starts) + 1, bool)
    apart[np.searchsorted(starts, np.flatnonzero(ends))] = True
    apart[first[:-1]] = True
    return words, first, apart[:-1]


def _pack(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype(np.int32).tobytes(), codec="zstd", asbytes=True) if len(numbers) else b""


def _unpack(packed: pa.BinaryScalar, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed.as_buffer(), 4 * size, codec="zstd"), np.int32) if size else np.zeros(0, np.int32)


def _row(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array([x]) for x in columns.values()], list(columns))


def _list(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of texts and language the distinct words, their counts, and the texts as numbers of words."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lo, texts in text_slices(batch["text"], BLOCK):
            order = pc.sort_indices(batch["lang"].slice(lo, len(texts)))
            words, first, apart = phrase_words(texts.take(order))
            langs = pc.run_end_encode(batch["lang"].slice(lo, len(texts)).take(order))
            edges = [0, *langs.run_ends.to_pylist()]
            for lang, i, j in zip(langs.values.to_pylist(), edges, edges[1:]):
                own = slice(first[i], first[j])
                coded = words[own].dictionary_encode()
                codes, breaks = coded.indices.to_numpy(), np.flatnonzero(apart[own])
                sequence = np.insert(codes, breaks, NONE)
                yield _row(
                    block=block, lang=lang, size=len(sequence), codes=_pack(sequence), words=_list(coded.dictionary.cast(pa.string())),
                    counts=_list(np.bincount(codes, minlength=len(coded.dictionary)).astype(np.int64)))
                block += 1


def by_frequency(items: DataFrame, *key: str) -> DataFrame:
    """``items`` (lang, n, ...) with an ``id`` each that rises within a language as ``n`` falls; ids have gaps."""
    order = ["lang", F.desc("n"), *key]
    return through_table(items.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()))


def number_blocks(blocks: DataFrame, asked: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """(size, codes, ids): the blocks' sequences in the ids that ``known`` has for what they asked (block, k, key)."""
    answers = asked.join(known.select(*key, "id"), key).select(F.col("block").alias("asker"), "k", "id")
    own = blocks.select("block", "size", "codes")
    return own.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(_renumber, "size long, codes binary, ids array<long>")


def _renumber(block: pa.Table, answers: pa.Table) -> pa.Table:
    """A block's sequence numbered by rising id without gaps, and those ids; unknown items leave empty places."""
    k, ids = answers["k"].to_numpy(), answers["id"].to_numpy()
    size, order = block["size"][0].as_py(), np.argsort(ids)
    codes = _unpack(block["codes"][0], size)
    number = np.full(max(k.max(initial=0), codes.max(initial=0)) + 2, NONE)
    number[k[order]] = np.arange(len(k))
    return pa.Table.from_batches([_row(size=size, codes=_pack(number[codes]), ids=_list(ids[order]))])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each numbered block's sequence, and the ids of its numbers."""
    for batch in batches:
        for size, codes, ids in zip(batch["size"], batch["codes"], batch["ids"]):
            yield _unpack(codes, size.as_py()).astype(np.int64), ids.values.to_numpy()


def count_tiles(first: np.ndarray, second: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two lists of numbers below ``size``, and how often each occurs."""
    across = size // SIDE + 1
    tile = first // SIDE * across + second // SIDE
    filled = np.bincount(tile, minlength=1) if across <= SIDE else np.zeros(0, np.int64)
    keys, counts = [], []
    rest = np.ones(len(first), bool)
    for t in np.flatnonzero(filled >= DENSE):
        own = tile == t
        cells = np.bincount(first[own] % SIDE * SIDE + second[own] % SIDE, minlength=SIDE * SIDE)
        cell = np.flatnonzero(cells)
        keys.append((t // across * SIDE + cell // SIDE) * size + t % across * SIDE + cell % SIDE)
        counts.append(cells[cell])
        rest &= ~own
    sparse = np.sort(first[rest] * size + second[rest])
    begin = np.flatnonzero(np.diff(sparse, prepend=-1))
    keys.append(sparse[begin])
    counts.append(np.diff(np.append(begin, len(sparse))))
    key = np.concatenate(keys)
    return key // size, key % size, np.concatenate(counts)


def _neighbours(sequence: np.ndarray) -> np.ndarray:
    """Places that have a number and one right after it."""
    return np.flatnonzero((sequence[:-1] != NONE) & (sequence[1:] != NONE))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for sequence, ids in _sequences(batches):
        at = _neighbours(sequence)
        first, second, n = count_tiles(sequence[at], sequence[at + 1], len(ids))
        yield pa.RecordBatch.from_arrays([ids[first], ids[second], n], ["first", "second", "n"])


def _place(first, second):
    """The filter's bit for a pair of ids, as a Spark column or as NumPy numbers."""
    return (first * 31 + second * 1009) % FILTER


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit for each hash of a frequent pair: 16 MB, however many pairs there are."""
    place = _place(F.col("first"), F.col("second"))
    rows = pairs.groupBy(F.floor(place / FILTER_ROW).alias("row")).agg(F.bitmap_construct_agg(place % FILTER_ROW).alias("bits"))
    bits = np.zeros((FILTER // FILTER_ROW + 1, FILTER_ROW // 8), np.uint8)
    for row in rows.collect():
        bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _pair_blocks(bits: np.ndarray) -> BATCHES:
    """Each block as a sequence of pairs of neighbours, with the distinct pairs that may be frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, (sequence, ids) in enumerate(_sequences(batches), TaskContext.get().partitionId() << 32):
            at = _neighbours(sequence)
            place = _place(ids[sequence[at]], ids[sequence[at + 1]])
            at = at[bits[place >> 3] >> (place & 7) & 1 == 1]
            key, code = np.unique(sequence[at] * len(ids) + sequence[at + 1], return_inverse=True)
            pairs = np.full(len(sequence), NONE)
            pairs[at] = code
            yield _row(block=block, size=len(pairs), codes=_pack(pairs), firsts=_list(ids[key // len(ids)]), seconds=_list(ids[key % len(ids)]))

    return run


def scored(phrases: DataFrame) -> DataFrame:
    """Add ``cut`` (score, k, l, r): the place after k words where a phrase holds together least.

    The score is a million times n * n / (l * r), rounded down, where l and r count the
    parts; decimals of 38 digits keep it exact.
    """
    def exact(x: Column) -> Column:
        return x.cast("decimal(18,0)")

    def cut(k: Column) -> Column:
        left, right = F.get("heads", k - 1), F.get("tails", F.size("heads") - k - 1)
        score = F.call_function("div", exact(F.col("n")) * exact(F.col("n")) * F.lit(1000000).cast("decimal(7,0)"), exact(left) * exact(right))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    return phrases.withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), F.size("heads") - 1), cut)))


def find_phrases(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (text, lang): lang, rank, phrase, a, l, r, n, score.

    Phrases have two to ``longest`` words, occur ``least`` times or more (``a``), and rank
    by how much more often than their parts ``l`` and ``r`` would meet by chance.  A phrase
    goes if a longer one that contains it has at least ``share`` percent of its count.
    ``n`` counts all words of the language.

    Null and empty texts have no words; a null language is ``und``.  Repeated rows count
    each time.
    """
    own = docs.select(docs["text"].alias("text"), F.coalesce(docs["lang"].cast("string"), F.lit(UNKNOWN)).alias("lang"))
    blocks = through_table(own.mapInArrow(_word_blocks, "block long, lang string, size long, codes binary, words array<string>, counts array<long>"))
    asked = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("k", "x")).select(
        "block", "lang", "k", F.col("x.words").alias("phrase"), F.col("x.counts").alias("n"))
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    words = asked.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    known = by_frequency(words.withColumn("heads", F.array("n")).withColumn("tails", F.array("n")), "phrase")
    numbered = number_blocks(blocks, asked.drop("n"), known, ["lang", "phrase"])
    kept = []
    for length in range(2, longest + 1):
        numbered = through_table(numbered)
        pairs = numbered.mapInArrow(_count_pairs, "first long, second long, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))
        a, b = known.select(F.col("id").alias("first"), "lang", "phrase", "heads"), known.select(F.col("id").alias("second"), F.col("phrase").alias("after"), "tails")
        longer = pairs.where(F.col("n") >= least).join(a, "first").join(b, "second").select(
            "lang", "n", F.concat_ws(" ", "phrase", F.substring_index("after", " ", -1)).alias("phrase"),
            F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails"), "first", "second")
        longer = by_frequency(longer, "phrase")
        if length > 2:
            within = longer.select(F.explode(F.array("first", "second")).alias("id"), F.col("n").alias("_n")).groupBy("id").agg(F.max("_n").alias("within"))
            kept[-1] = known.join(within, "id", "left").where("within is null or 100 * within < n * " + str(share))
        kept.append(longer)
        if length < longest:
            paired = through_table(numbered.mapInArrow(_pair_blocks(pair_filter(longer)), "block long, size long, codes binary, firsts array<long>, seconds array<long>"))
            asked = paired.select("block", F.posexplode(F.arrays_zip("firsts", "seconds")).alias("k", "x")).select(
                "block", "k", F.col("x.firsts").alias("first"), F.col("x.seconds").alias("second"))
            numbered = number_blocks(paired, asked, longer, ["first", "second"])
        known = longer
    columns = ["lang", "phrase", "n", "heads", "tails"]
    found = kept[0].select(*columns)
    for more in kept[1:]:
        found = found.union(more.select(*columns))
    found = scored(found).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the corpus."""
    return find_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
