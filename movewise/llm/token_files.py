"""A corpus as token ids in ORC files, ready for training.

The files hold the documents in ascending order of their ids, so together they are one
long sequence of tokens.  ORC packs the ids as integer runs.  Readers share the work by
stripes, and a search for single documents skips stripes and row groups by the smallest
and largest document id and by Bloom filters.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from movewise.llm.blocks import new_path
from movewise.llm.distinct_tokens import Lists, parts_of, runs, text_bytes, text_slices, tokenizer_of
from movewise.llm.spans import LOWER, SPACE

#: The id that ends each document.
END = 1
#: Documents between two entries of a file's row index; they are long rows.
INDEX_ROWS = 1000
#: Distinct words that are encoded in one call, and those that are encoded as one text.
PORTION, TOGETHER = 20_000, 200
#: Words whose ids a worker process keeps: some 50 MB.
MOST_WORDS = 1_000_000
LETTER, MARK = (np.isin(np.arange(256), [*x]) for x in (b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:!?"))
FILE_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"


def word_parts(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All words, without the marks after them, which count as words of their own, and where each text's begin.

    The tokenizer drops white space, never joins letters with marks, and ignores case,
    except in special tokens such as <|endoftext|>.
    """
    data, offsets = text_bytes(texts)
    if not pc.any(pc.match_substring(texts, "<|")).as_py():
        data = LOWER[data]
    cut = MARK[data]
    cut[1:] &= LETTER[data[:-1]]
    cut[:1] = False
    words, starts = parts_of(data, offsets, ~SPACE[data], cut)
    return words, np.searchsorted(starts, offsets)


def encode_words(definition: str, words: pa.LargeStringArray) -> Lists:
    """The token ids of each word.

    Words of letters alone are encoded many at a time: each ends with a token that ends a
    word.  Where the count of those differs from that of the words, they are encoded singly.
    """
    tokenizer, ends = tokenizer_of(definition), _word_ends(definition)
    together = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
    order = np.argsort(~together, kind="stable")
    texts, count = words.take(pa.array(order)), int(together.sum())
    values, sizes = [], []
    for lo in range(0, count, PORTION):
        part = texts[lo : min(lo + PORTION, count)].to_pylist()
        chunks = [part[i : i + TOGETHER] for i in range(0, len(part), TOGETHER)]
        for chunk, found in zip(chunks, tokenizer.encode_batch_fast([" ".join(c) for c in chunks], add_special_tokens=False)):
            ids = np.array(found.ids, np.int32)
            last = np.flatnonzero(ends[ids])
            if len(last) != len(chunk):
                singly = Lists.of(x.ids for x in tokenizer.encode_batch_fast(chunk, add_special_tokens=False))
                ids, last = singly.values, singly.first[1:] - 1
            values.append(ids)
            sizes.append(np.diff(last, prepend=-1))
    for lo in range(count, len(texts), PORTION):
        singly = Lists.of(x.ids for x in tokenizer.encode_batch_fast(texts[lo : lo + PORTION].to_pylist(), add_special_tokens=False))
        values.append(singly.values)
        sizes.append(singly.sizes)
    first = np.concatenate([[0], *sizes]).cumsum()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    found = Lists(np.concatenate([np.zeros(0, np.int32), *values]), first)
    return Lists(found.take(place), np.concatenate([[0], np.cumsum(found.sizes[place])]))


@lru_cache(maxsize=2)
def _word_ends(definition: str) -> np.ndarray:
    """Whether each id ends a word."""
    vocabulary = tokenizer_of(definition).get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
    return ends


class Encoder:
    """A tokenizer that keeps the ids of words it has met, up to ``MOST_WORDS``, for later texts of a worker process."""

    def __init__(self, definition: str):
        self.definition, self.words, self.ids = definition, pa.array([], pa.large_string()), Lists.of([])

    def ids_of(self, words: pa.LargeStringArray) -> tuple[Lists, np.ndarray]:
        """Lists of ids, and which of them each word has."""
        place = pc.index_in(words, self.words)
        new = words.filter(place.is_null())
        if len(self.words) + len(new) > MOST_WORDS:
            self.words, self.ids = words, encode_words(self.definition, words)
            return self.ids, np.arange(len(words))
        made = encode_words(self.definition, new)
        known = place.fill_null(-1).to_numpy().astype(np.int64)
        known[known < 0] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = Lists(np.concatenate([self.ids.values, made.values]), np.concatenate([self.ids.first, self.ids.first[-1] + made.first[1:]]))
        return self.ids, known


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def encode_column(definition: str, texts: pa.LargeStringArray, end: int | None) -> pa.ListArray:
    """The token ids of each text, then ``end``."""
    words, places = word_parts(texts)
    coded = words.dictionary_encode()
    known, place = _encoder(definition).ids_of(coded.dictionary)
    codes = place[coded.indices.to_numpy()]
    before = np.concatenate([[0], np.cumsum(known.sizes[codes])])[places]
    values, added = known.take(codes), 0
    if end is not None:
        values, added = np.insert(values, before[1:], end), 1
    return pa.ListArray.from_arrays((before + added * np.arange(len(before))).astype(np.int32), values)


def _file_rows(definition: str, end: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo, texts in text_slices(batch["text"]):
                ids = encode_column(definition, texts, end)
                sizes = ids.value_lengths().to_numpy().astype(np.int64)
                ends = start + np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(lo, len(ids)), np.full(len(ids), shard, np.int32), ends - sizes, sizes, ids],
                    ["doc_id", "shard", "shard_start", "n_tokens", "ids"])
                start = int(ends[-1])

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end: int | None = END) -> None:
    """Write ``docs`` (doc_id, text) as token ids to a new folder of ORC files.

    A null or empty text has only the end id.  Rows without an id come first; rows with
    the same id are ordered by a hash of their text.  Other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    order = ["doc_id", F.xxhash64("text")]
    own = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    rows = own.repartitionByRange(*order).sortWithinPartitions(*order)
    (
        rows.mapInArrow(_file_rows(definition, end), FILE_SCHEMA)
        .write.option("compression", "zstd")
        .option("orc.row.index.stride", INDEX_ROWS)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the documents in ``path``, or of those with the given ids.

    ``start`` is the number of ids of all documents before.  Only the sizes of other
    documents are read for it, and no ids.
    """
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    sums = files.groupBy("shard").agg(F.sum("n_tokens").alias("_size"))
    # One row for each file, which Spark's driver lists anyway: small enough for one task and for a broadcast.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("shard", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    wanted = files if doc_ids is None else files.where(F.col("doc_id").isin(list(doc_ids)))
    return wanted.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("_base") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def token_windows(tokens: DataFrame, length: int) -> DataFrame:
    """(window, ids): the whole sequence of ``read_tokens`` cut into windows of ``length`` ids.

    The last window may be shorter.  Documents go over window ends, and long documents
    fill several windows.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, sizes = batch["start"].to_numpy(), batch["n_tokens"].to_numpy()
            first = starts // length
            count = np.where(sizes > 0, (starts + sizes - 1) // length - first + 1, 0)
            row, window = np.repeat(np.arange(len(starts)), count), runs(first, count)
            begin = np.maximum(window * length, starts[row])
            size = np.minimum((window + 1) * length, (starts + sizes)[row]) - begin
            at = np.cumsum(sizes) - sizes
            parts = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(size)]).astype(np.int32),
                batch["ids"].flatten().to_numpy()[runs(at[row] + begin - starts[row], size)])
            yield pa.RecordBatch.from_arrays([window, begin, parts], ["window", "begin", "part"])

    parts = tokens.select("start", "n_tokens", "ids").mapInArrow(cut, "window long, begin long, part array<int>")
    gathered = parts.groupBy("window").agg(F.array_sort(F.collect_list(F.struct("begin", "part"))).alias("parts"))
    return gathered.select("window", F.flatten("parts.part").alias("ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["ids"]
        data = lists.flatten().to_numpy().astype("<u4")
        places = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        sums = [zlib.crc32(data[a:b]) for a, b in zip(places[:-1], places[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and tell where each document lies, with a checksum of its ids.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = new_path(spark)
    write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
