"""Texts in the tokens of two tokenizers, side by side.

Both token lists of a text cover the same bytes.  The places where tokens of both end are
the common keys of two dictionaries from end to token number; between two such places lies
a group: the fewest tokens of both that stand for the same text.  Tokens of a group that
share bytes are linked, and how often the corpus links two ids tells which belong together.

The first tokenizer encodes each text with a blank before it, as the second one adds a
blank itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movewise.llm.blocks import through_table
from movewise.llm.distinct_tokens import Lists, runs, text_slices, tokenizer_of

BLANK = 0x20
#: Distinct stretches that are aligned together, and those that are encoded as one text.
PORTION, TOGETHER = 5_000, 100
#: Text of a block, in bytes.  Aligning it takes many times as much memory in each Python worker.
BLOCK = 2 << 20
#: Documents that are handed back to Spark at once.
FEW_DOCS = 500
#: First bytes after a blank that surely don't begin white space, so that a word begins there.
SOLID = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0x80, 0xC2), *range(0xC3, 0xE1), *range(0xE4, 0x100)])
BLOCK_SCHEMA = "block long, pairs array<long>, counts array<long>, packed binary"
RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else the next free one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Pair:
    """Two tokenizers by their definitions: a byte-level JSON file's text and a SentencePiece model's bytes."""

    first: str
    second: bytes

    @classmethod
    def load(cls, byte_level_file: str, piece_file: str) -> Pair:
        with open(byte_level_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
            return cls(first.read(), second.read())


@lru_cache(maxsize=2)
def _first_bytes(definition: str) -> list[bytes]:
    letters, vocabulary = byte_letters(), tokenizer_of(definition, True).get_vocab()
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return out


@lru_cache(maxsize=2)
def _second(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    made = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [(i, made.id_to_piece(i)) for i in range(made.get_piece_size())]
    return made, [bytes([int(p[3:-1], 16)]) if made.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]


def stretches(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All texts, each after a blank, cut before the blanks between words, and where each text's stretches begin.

    Neither tokenizer has a token across such a cut.  Null and empty texts have none.
    """
    none, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    filled = pc.fill_null(texts, none)
    spaced = pc.if_else(pc.equal(filled, none), none, pc.binary_join_element_wise(none, filled, blank))
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-2] = (data[1:-1] == BLANK) & (data[:-2] > BLANK) & SOLID[data[2:]]
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    parts = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
    return parts, np.searchsorted(starts, offsets)


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Groups of two token lists that cover the same bytes, given where each token ends.

    A row for each group: the numbers of the first list's and the second list's tokens up to its end.
    """
    at_a, at_b = ({end: i for i, end in enumerate(ends.tolist(), 1)} for ends in (ends_a, ends_b))
    common = sorted(at_a.keys() & at_b.keys())
    return np.column_stack([np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (at_a, at_b)])


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of both lists that share bytes, and where each shared run of bytes ends."""
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    ends = ends[np.diff(ends, prepend=0) > 0]
    return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends), ends


def encode_both(pair: Pair, texts: list[str], together: int) -> Iterator[tuple[int, list[int], list[int]]]:
    """The ids of both tokenizers for so many stretches at a time, with their number.

    Stretches that one of them doesn't give back byte by byte come alone and without ids.
    """
    bytes_a, (second, bytes_b) = _first_bytes(pair.first), _second(pair.second)
    joined = ["".join(texts[i : i + together]) for i in range(0, len(texts), together)]
    all_a = tokenizer_of(pair.first, True).encode_batch_fast(joined, add_special_tokens=False)
    for k, (text, a, b) in enumerate(zip(joined, all_a, second.encode([t[1:] for t in joined], num_threads=1))):
        own, a, n = text.encode(), a.ids, min(together, len(texts) - k * together)
        if b"".join([bytes_a[i] for i in a]) == own == b"".join([bytes_b[i] for i in b]):
            yield n, a, b
        elif n == 1:
            yield 1, [], []
        else:
            yield from encode_both(pair, texts[k * together : k * together + n], 1)


@dataclass
class Aligned:
    """Distinct stretches: whether both token lists give the text back, their sizes, their groups as text and their links."""

    sound: np.ndarray
    sizes: np.ndarray
    groups: pa.LargeStringArray
    links: Lists


@lru_cache(maxsize=2)
def _names(pair: Pair) -> pa.LargeStringArray:
    """Ids as text: those of the first tokenizer before a comma, then before a bar, those of the second before a comma, then before a semicolon."""
    a, b = range(len(_first_bytes(pair.first))), range(len(_second(pair.second)[1]))
    return pa.array([f"{i}{mark}" for ids, mark in ((a, ","), (a, "|"), (b, ","), (b, ";")) for i in ids], pa.large_string())


@lru_cache(maxsize=2)
def _sizes(pair: Pair) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each id of both tokenizers."""
    return tuple(np.array([len(x) for x in table]) for table in (_first_bytes(pair.first), _second(pair.second)[1]))


def align_stretches(pair: Pair, texts: pa.LargeStringArray, together: int) -> Aligned:
    """Encode stretches, so many at a time, and align them.

    Laid end to end, they make two long token lists, in which the end of each stretch is
    a place where tokens of both end.
    """
    found = list(encode_both(pair, texts.to_pylist(), together))
    a, b = (np.fromiter(chain.from_iterable(x[k] for x in found), np.int64) for k in (1, 2))
    sound = np.repeat([len(x[1]) > 0 for x in found], [x[0] for x in found])
    size_a, size_b = _sizes(pair)
    ends_a, ends_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])
    bounds = np.concatenate([[0], np.cumsum(np.where(sound, pc.binary_length(texts), 0))])
    group = align(ends_a, ends_b)
    of_a, of_b, ends = overlaps(ends_a, ends_b)
    first_a, first_b, first_link = (np.searchsorted(x, bounds, side="right") for x in (ends_a, ends_b, ends))
    first_group = np.searchsorted(group[:, 0], first_a, side="right")
    # The names of a group's first ids come before those of its second ids.
    sizes = np.diff(group, axis=0, prepend=[[0, 0]])
    place_a = np.arange(len(a)) + np.repeat(group[:, 1] - sizes[:, 1], sizes[:, 0])
    place_b = np.arange(len(b)) + np.repeat(group[:, 0], sizes[:, 1])
    name = np.empty(len(a) + len(b), np.int64)
    name[place_a], name[place_b] = a, b + 2 * len(size_a)
    name[place_a[group[:, 0] - 1]] += len(size_a)
    name[place_b[group[:, 1] - 1]] += len(size_b)
    return Aligned(
        sound,
        np.column_stack([np.diff(x) for x in (first_a, first_b, first_group, first_link)]),
        spans_of(_names(pair).take(pa.array(name)), first_a + first_b),
        Lists(a[of_a] << 32 | b[of_b], first_link))


def spans_of(texts: pa.LargeStringArray, first: np.ndarray) -> pa.LargeStringArray:
    """texts[first[i]:first[i + 1]] joined to one text each; ``texts`` lie one after another in memory."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[first] if len(texts) else np.zeros(len(first), np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(bounds), texts.buffers()[2] or pa.py_buffer(b"")])


def align_distinct(pair: Pair, texts: pa.LargeStringArray) -> tuple[Aligned, np.ndarray]:
    """All stretches aligned, and the place of each in the result.

    Stretches that begin with one blank and a word and don't end in white space keep
    their tokens when they follow each other, so they are encoded together.
    """
    starts, data = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1], np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    plain = SOLID[data[starts[:-1] + 1]] & (data[starts[1:] - 1] > BLANK)
    order = np.argsort(~plain, kind="stable")
    texts, count = texts.take(pa.array(order)), int(plain.sum())
    steps = [*range(0, count, PORTION), *range(count, len(order), PORTION), len(order)]
    parts = [align_stretches(pair, texts[i:j], TOGETHER if i < count else 1) for i, j in zip(steps, steps[1:])]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *(p.links.sizes for p in parts)]))])
    return Aligned(
        np.concatenate([np.zeros(0, bool), *(p.sound for p in parts)]),
        np.concatenate([np.zeros((0, 4), np.int64), *(p.sizes for p in parts)]),
        pa.concat_arrays([pa.array([], pa.large_string()), *(p.groups for p in parts)]),
        Lists(np.concatenate([np.zeros(0, np.int64), *(p.links.values for p in parts)]), first)), place


def _align_blocks(pair: Pair):
    """A row for each slice of texts: its distinct links, how often it has each, and the rest packed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo, texts in text_slices(batch["text"], BLOCK):
                parts, first = stretches(texts)
                coded = parts.dictionary_encode()
                known, place = align_distinct(pair, coded.dictionary)
                codes = place[coded.indices.to_numpy()]
                odd = np.concatenate([[0], np.cumsum(~known.sound[codes])])[first]
                keep = np.diff(odd) == 0
                sizes = np.where(keep, np.diff(first), 0)
                codes = codes[runs(first[:-1], sizes)]
                pairs, link = np.unique(known.links.values, return_inverse=True)
                weight = np.repeat(np.bincount(codes, minlength=len(known.groups)), known.links.sizes)
                counts = np.bincount(link, weight, len(pairs)).astype(np.int64)
                packed = pa.BufferOutputStream()
                columns = {
                    "doc_id": batch["doc_id"].slice(lo, len(texts)), "stretches": sizes, "codes": codes.astype(np.int32),
                    "sizes": known.sizes.ravel(), "groups": known.groups,
                    "links": link.astype(np.int32), "of_stretch": known.links.sizes}
                lists = [pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()]
                row = pa.record_batch([pa.LargeListArray.from_arrays(pa.array([0, len(c)], pa.int64()), c) for c in lists], list(columns))
                with pa.ipc.new_stream(packed, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(row)
                yield pa.record_batch([[block], [pairs], [counts], [packed.getvalue().to_pybytes()]], schema=pa.schema(
                    [("block", pa.int64()), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("packed", pa.binary())]))
                block += 1

    return run


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of values[first[i]:first[i + 1]] for each i."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[first])


def finish_block(packed: pa.BinaryScalar, total: np.ndarray, best: np.ndarray) -> pa.Table:
    """The documents of a block, from its packed alignment and the corpus-wide counts of its links in order."""
    row = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
    part = {name: row[name].flatten() for name in row.schema.names}
    link, of_stretch, codes, stretch = (part[k].to_numpy() for k in ("links", "of_stretch", "codes", "stretches"))
    first = np.concatenate([[0], np.cumsum(of_stretch)])
    each = np.column_stack([part["sizes"].to_numpy().reshape(-1, 4), _sums(best.astype(np.int64)[link], first), _sums(total[link], first)])
    docs = np.concatenate([[0], np.cumsum(stretch)])
    groups = spans_of(part["groups"].take(pa.array(codes)), docs)
    return pa.table([part["doc_id"], *(_sums(column[codes], docs) for column in each.T), pc.ascii_rtrim(groups, ";").cast(pa.string())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def _with_answers(block: pa.Table, answers: pa.Table) -> pa.Table:
    order = np.argsort(answers["pair"].to_numpy())
    return finish_block(block["packed"][0], *(answers[k].to_numpy()[order] for k in ("total", "best")))


def _with_counts(pairs: np.ndarray, total: np.ndarray, best: np.ndarray):
    """As ``_with_answers``, for counts of all pairs, sorted by pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, packed in zip(batch["pairs"], batch["packed"]):
                place = np.searchsorted(pairs, own.values.to_numpy())
                yield from finish_block(packed, total[place], best[place]).to_batches(FEW_DOCS)

    return run


def align_tokens(docs: DataFrame, pair: Pair, most_sent: int = 2_000_000) -> DataFrame:
    """Every text of ``docs`` (doc_id, text) in two tokenizers' ids, aligned.

    ``groups`` lists the groups in order, as ``a1,a2|b1;a3|b2,b3``: ids of the first
    tokenizer, then of the second.  ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count.
    A pair of ids counts as often as the corpus links it: ``count_sum`` adds that up over
    the text's links, and ``n_best`` counts the links that are the most frequent ones of
    their second id.

    Up to ``most_sent`` different pairs, their counts go to every task (34 MB); beyond
    that, each block of texts is sent those of its own pairs.

    A null or empty text has zeros and no groups, and so has a text that one of the
    tokenizers doesn't give back byte by byte.  Each row counts, also repeated ones.
    """
    own = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    blocks = through_table(own.mapInArrow(_align_blocks(pair), BLOCK_SCHEMA))
    seen = blocks.select("block", F.explode(F.arrays_zip("pairs", "counts")).alias("x")).select("block", F.col("x.pairs").alias("pair"), F.col("x.counts").alias("n"))
    totals = through_table(seen.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("second", F.col("pair").bitwiseAND(0xFFFFFFFF)))
    highest = totals.groupBy("second").agg(F.max("total").alias("highest"))
    known = totals.join(highest, "second").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    if totals.count() <= most_sent:
        counts = known.toPandas().sort_values("pair")
        finish = _with_counts(*(counts[k].to_numpy() for k in ("pair", "total", "best")))
        return blocks.select("pairs", "packed").mapInArrow(finish, RESULT_SCHEMA)
    answers = seen.join(known, "pair").select(F.col("block").alias("asker"), "pair", "total", "best")
    packed = blocks.select("block", "packed")
    return packed.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(_with_answers, RESULT_SCHEMA)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus in a byte-level and a SentencePiece vocabulary: counts for each document and a digest of its groups.

    The vocabularies are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    that TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    pair = Pair.load(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    aligned = align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), pair)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
