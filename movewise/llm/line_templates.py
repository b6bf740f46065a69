"""Boilerplate lines removed by their templates.

A fixed-depth tree parses every line: by its number of words, then by its leading words,
then by the rest.  Words with digits are variable fields at any depth.  In the rest, one
of FIELDS stretches may vary too, which gives a line that many templates besides its own.

Lines of one or two words, such as any line of a script without blanks, count as they are.

A template recurs when many documents that are otherwise unrelated have it.  Documents are
told apart by what they have besides common templates.  Where that is next to nothing, the
documents are copies of each other, told apart by the common lines themselves: copies of
one document share all their lines, and those aren't boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from movewise.llm.blocks import bucket_count, pack_rows, through_table, unpack
from movewise.llm.byte_dedup import send, within
from movewise.llm.spans import BASE, Texts, Words, binary_pieces, binary_values, gram_hashes, mix, span_hash, span_sums, texts_of, word_hashes, words_of

LEADING = 3
FIELDS = 3
#: Lines with fewer words have no variable fields; from LONG words on, a stretch may vary.
SHORT, LONG = 3, 9
#: Unrelated documents that must have a template.
RECURS = 10
#: Documents with less than one part in OWN of their own are copies: they share three quarters of all they have.
OWN = 7
VARIABLE = np.uint64(0x5851F42D4C957F2D)
DIGIT = np.isin(np.arange(256), np.arange(48, 58))


def line_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where lines start, and the text of each; an empty text has none."""
    filled = np.flatnonzero(np.diff(texts.offsets))
    after = np.flatnonzero(texts.data == 0x0A) + 1
    starts = np.union1d(texts.offsets[filled], after[after < len(texts.data)])
    return starts, np.searchsorted(texts.offsets, starts, side="right") - 1


@dataclass
class Lines:
    """The lines of some texts; line[k] has the template keys[k]."""

    words: Words
    hashes: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    size: np.ndarray
    line: np.ndarray
    keys: np.ndarray

    def having(self, templates: np.ndarray) -> np.ndarray:
        """Whether each line has one of the ascending templates."""
        found = np.zeros(len(self.starts), bool)
        found[self.line[within(self.keys, templates)]] = True
        return found


def line_templates(texts: Texts) -> Lines:
    words = words_of(texts)
    hashes = word_hashes(texts, words, lower=True)
    digits = np.concatenate([[0], np.cumsum(DIGIT[texts.data])])
    starts, text = line_bounds(texts)
    fields = np.where(digits[words.ends] > digits[words.starts], VARIABLE, hashes)
    first = np.searchsorted(words.starts, starts)
    last = np.append(first[1:], len(words.starts))
    size = last - first
    sums = span_sums(fields)

    def key(line: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The template of lines whose words begin:end may vary."""
        path = span_hash(sums, first[line], first[line] + LEADING) + size[line].astype(np.uint64)
        before, behind = span_hash(sums, first[line] + LEADING, begin), span_hash(sums, end, last[line])
        return mix(mix(path * np.uint64(BASE) + before) * np.uint64(BASE) + behind + (end - begin).astype(np.uint64))

    whole = np.flatnonzero(size >= SHORT)
    short = np.flatnonzero((size > 0) & (size < SHORT))
    exact = mix(span_hash(span_sums(hashes), first[short], last[short]) + size[short].astype(np.uint64))
    lines, keys = [short, whole], [exact, key(whole, last[whole], last[whole])]
    line = np.flatnonzero(size >= LONG)
    for k in range(FIELDS):
        rest = size[line] - LEADING
        lines.append(line)
        keys.append(key(line, first[line] + LEADING + rest * k // FIELDS, first[line] + LEADING + rest * (k + 1) // FIELDS))
    return Lines(words, hashes, starts, text, size, np.concatenate(lines), np.concatenate(keys))


def witnesses(texts: Texts, lines: Lines, common: np.ndarray) -> np.ndarray:
    """Each text's smallest three-word hash outside its ``common`` lines, or inside them if it is a copy."""
    length = np.diff(np.append(lines.starts, len(texts.data)))
    own = np.bincount(lines.text, np.where(common, 0, length), len(texts))
    copy = own * OWN < np.diff(texts.offsets)
    owner = lines.words.text
    used = np.repeat(common, lines.size) == copy[owner]
    hashes, owner = lines.hashes[used], owner[used]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    count = np.diff(first)
    witness = np.zeros(len(texts), np.uint64)
    few = np.flatnonzero((count > 0) & (count < 3))
    witness[few] = span_hash(span_sums(hashes), first[few], first[few + 1])
    grams = gram_hashes(hashes, 3)
    at = np.flatnonzero((first[owner + 1] - np.arange(len(owner)))[: len(grams)] >= 3)
    if len(at):
        begins = np.flatnonzero(np.diff(owner[at], prepend=-1))
        witness[owner[at[begins]]] = np.minimum.reduceat(grams[at], begins)
    return witness


def distinct_pairs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort([values, keys])
    keys, values = keys[order], values[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (values[1:] != values[:-1])
    return keys[new], values[new]


def send_templates(buckets: int, doc_id: str, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's templates with the number of documents that have them, by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                for texts in texts_of(unpack(batch["packed"].slice(row, 1), doc_id)[text]):
                    lines = line_templates(texts)
                    keys, documents = np.unique(distinct_pairs(lines.keys, lines.text[lines.line])[0], return_counts=True)
                    yield send(batch["block"][row].as_py(), buckets, keys, keys=keys, documents=documents)

    return run


def tell_blocks(bucket: pa.Table, keys: np.ndarray, row: np.ndarray, told: np.ndarray) -> pa.Table:
    """The keys that are ``told``, for the blocks that sent them."""
    at = np.flatnonzero(told)
    bounds = np.concatenate([np.flatnonzero(np.diff(row[at], prepend=-1)), [len(at)]])
    return pa.table([pa.array(bucket["block"].to_numpy()[row[at[bounds[:-1]]]], pa.int64()), binary_pieces(keys[at], bounds)], ["block", "keys"])


def common_templates(bucket: pa.Table) -> pa.Table:
    """For each block, its templates that at least RECURS documents have, related or not."""
    keys, row = binary_values(bucket["keys"], np.uint64)
    distinct, at = np.unique(keys, return_inverse=True)
    documents = np.bincount(at, binary_values(bucket["documents"], np.int64)[0], len(distinct))
    return tell_blocks(bucket, keys, row, documents[at] >= RECURS)


def send_witnesses(buckets: int, doc_id: str, text: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The block's common templates with the witnesses of the documents that have them, by bucket."""
    def run(packed: pa.Table, back: pa.Table) -> pa.Table:
        common = np.unique(binary_values(back["keys"], np.uint64)[0])
        none = np.empty(0, np.uint64)
        parts = [send(-1, buckets, none, keys=none, seen=none.astype(np.uint32))]
        for texts in texts_of(unpack(packed["packed"], doc_id)[text]) if len(common) else ():
            lines = line_templates(texts)
            seen = (witnesses(texts, lines, lines.having(common)) >> np.uint64(32)).astype(np.uint32)
            known = within(lines.keys, common)
            keys, seen = distinct_pairs(lines.keys[known], seen[lines.text[lines.line[known]]])
            parts.append(send(packed["block"][0].as_py(), buckets, keys, keys=keys, seen=seen))
        return pa.Table.from_batches(parts)

    return run


def recurring_templates(bucket: pa.Table) -> pa.Table:
    """For each block, its templates that at least RECURS unrelated documents have."""
    keys, row = binary_values(bucket["keys"], np.uint64)
    different, documents = np.unique(distinct_pairs(keys, binary_values(bucket["seen"], np.uint32)[0])[0], return_counts=True)
    return tell_blocks(bucket, keys, row, within(keys, different[documents >= RECURS]))


def drop_lines(doc_id: str, text: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The block's documents without the lines that have a recurring template."""
    def run(packed: pa.Table, back: pa.Table) -> pa.Table:
        docs = unpack(packed["packed"], doc_id)
        recurring = np.unique(binary_values(back["keys"], np.uint64)[0])
        if not len(recurring):
            return docs
        parts = []
        for texts in texts_of(docs[text]):
            lines = line_templates(texts)
            kept = np.repeat(~lines.having(recurring), np.diff(np.append(lines.starts, len(texts.data))))
            offsets = np.concatenate([[0], np.cumsum(kept)])[texts.offsets]
            parts.append(pa.Array.from_buffers(pa.large_binary(), len(texts), [
                None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(texts.data[kept])]).cast(pa.string()))
        return docs.set_column(docs.schema.get_field_index(text), text, pa.chunked_array(parts, pa.string()))

    return run


def drop_template_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all rows and columns, their texts without recurring template lines.

    A dropped line goes with its line end.  A text without such lines stays as it is; a
    null text stays null or becomes empty.  Repeated rows are kept, and count as copies.
    """
    packed = through_table(pack_rows(docs, doc_id))
    buckets = bucket_count(docs)
    common = packed.mapInArrow(send_templates(buckets, doc_id, text), "bucket int, block long, keys binary, documents binary").groupBy(
        "bucket").applyInArrow(common_templates, "block long, keys binary")
    back = packed.groupBy("block").cogroup(common.groupBy("block")).applyInArrow(
        send_witnesses(buckets, doc_id, text), "bucket int, block long, keys binary, seen binary").groupBy(
        "bucket").applyInArrow(recurring_templates, "block long, keys binary")
    return packed.groupBy("block").cogroup(back.groupBy("block")).applyInArrow(drop_lines(doc_id, text), docs.schema)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, text): every document without boilerplate lines."""
    return drop_template_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
