"""SentencePiece encoding with sampled segmentations, and lossless decoding.

The pieces that fit a text form a lattice.  A forward pass adds up the weight of all ways
to reach each byte; a backward pass then draws one whole segmentation in proportion to
its weight.  Draws are seeded by the row's key and the place in its text, so every run,
partitioning and retry gives the same pieces.

No piece crosses from a word into the blank after it, so a text's lattice falls apart
into short segments, and equal segments of a slice share one lattice.  Bytes that no
piece covers have pieces of their own, so decoding always returns the exact text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movewise.llm.spans import BASE, BYTE_CODES, Texts, mix, span_hash, span_sums, texts_of

BLANK, NEWLINE = 0x20, 0x0A
#: Bytes of text that share their lattices, which take some hundred times the memory.
SLICE = 1 << 19
#: Leading bits of a hash that tell where its prefixes begin.
LEAD = 20
#: Log weight of a single byte without a piece of its own.
BYTE_WEIGHT = -20.0


@dataclass
class Pieces:
    """A vocabulary as arrays: every prefix of a piece by its hash, and each id's bytes."""

    prefixes: np.ndarray
    begin: np.ndarray
    piece: np.ndarray
    weight: np.ndarray
    of_byte: np.ndarray
    covered: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def extend(h: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """The hash of a prefix that is one byte longer."""
    h = (h ^ (byte.astype(np.uint64) + np.uint64(1))) * np.uint64(BASE)
    return h ^ (h >> np.uint64(29))


def load_pieces(model_file: str, sharpness: float = 1.0) -> Pieces:
    """The pieces of a SentencePiece model that has byte pieces.

    A piece's weight falls with its rank in the vocabulary as word frequencies do;
    ``sharpness`` above 1 draws closer to the best segmentation.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts, of_byte, whole = [], np.full(256, -1), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            texts.append(bytes([int(piece[3:-1], 16)]))
            of_byte[texts[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace("▁", " ").encode())
            if b" " not in texts[-1].lstrip(b" ") and (b"\n" not in texts[-1] or texts[-1] == b"\n"):
                whole.append(i)
    if (of_byte < 0).any():
        raise ValueError(f"{model_file} has no piece for some bytes, so decoding could lose text")
    sizes = np.array([len(t) for t in texts])
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum(sizes)])
    alive, h, found = np.array(whole), np.zeros(len(whole), np.uint64), []
    for n in range(1, sizes.max() + 1):
        keep = sizes[alive] >= n
        alive, h = alive[keep], h[keep]
        h = extend(h, data[offsets[alive] + n - 1])
        found.append((h, np.where(sizes[alive] == n, alive, -1)))
    keys, ids = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort([-ids, keys])
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order][:1]))
    ids = ids[order][first]
    rank = np.zeros(len(texts))
    rank[whole] = np.arange(len(whole))
    keys = np.append(keys[order][first], np.uint64(0))
    begin = np.searchsorted(keys[:-1], np.arange((1 << LEAD) + 1, dtype=np.uint64) << np.uint64(64 - LEAD))
    begin[-1] = len(keys) - 1
    covered = np.isin(np.arange(256), [texts[i][0] for i in whole if sizes[i] == 1])
    return Pieces(keys, begin, ids, -sharpness * np.log(rank[ids] + 10), of_byte, covered, data, offsets)


def find_prefixes(pieces: Pieces, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the hashes are prefixes of pieces, and the number of each of those."""
    lead = (h >> np.uint64(64 - LEAD)).astype(np.int64)
    place, stop = pieces.begin[lead], pieces.begin[lead + 1]
    open_ = np.flatnonzero(place < stop)
    while len(open_):
        open_ = open_[pieces.prefixes[place[open_]] != h[open_]]
        place[open_] += 1
        open_ = open_[place[open_] < stop[open_]]
    known = np.flatnonzero(place < stop)
    return known, place[known]


def segment_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where segments start: at texts, at the blank after a word, and around line ends."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((data[1:] == BLANK) & (data[:-1] != BLANK)) | (data[1:] == NEWLINE) | (data[:-1] == NEWLINE)
    cut[texts] = True
    return np.flatnonzero(cut[:-1])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


@dataclass
class Lattice:
    """Edges by end node, from ``first`` on; ``reach`` is the chance of this or an earlier edge into the node."""

    first: np.ndarray
    reach: np.ndarray
    size: np.ndarray
    piece: np.ndarray


def build_lattice(pieces: Pieces, data: np.ndarray, sizes: np.ndarray) -> Lattice:
    """Forward pass over segments laid end to end; segment k's nodes start at its first byte plus k."""
    segment = np.repeat(np.arange(len(sizes)), sizes)
    start = np.cumsum(sizes) - sizes
    end = (start + sizes)[segment]
    at, h = np.arange(len(data)), np.zeros(len(data), np.uint64)
    bare = np.flatnonzero(~pieces.covered[data])
    edges = [(bare, np.ones(len(bare), np.int64), pieces.of_byte[data[bare]], np.full(len(bare), BYTE_WEIGHT))]
    n = 1
    while len(at):
        h = extend(h, data[at + n - 1])
        known, place = find_prefixes(pieces, h)
        at, h = at[known], h[known]
        whole = pieces.piece[place] >= 0
        edges.append((at[whole], np.full(whole.sum(), n), pieces.piece[place[whole]], pieces.weight[place[whole]]))
        more = at + n < end[at]
        at, h, n = at[more], h[more], n + 1
    tail, size, piece, weight = (np.concatenate(x) for x in zip(*edges))
    node = tail + segment[tail]
    depth = tail + size - start[segment[tail]]
    # One number for each edge, so that equal segments have their edges in the same order in every slice.
    order = np.argsort((depth * (len(data) + len(sizes)) + node + size) * (size.max(initial=0) + 1) + size)
    node, size, piece, weight, depth = node[order], size[order], piece[order], weight[order], depth[order]
    head = node + size
    first = np.flatnonzero(np.diff(head, prepend=-1))
    runs = np.diff(np.append(first, len(head)))
    total = np.zeros(len(data) + len(sizes))
    chance = np.empty(len(head))
    steps = np.searchsorted(depth[first], np.arange(1, (depth[-1] if len(depth) else 0) + 2))
    for a, b in zip(steps[:-1], steps[1:]):
        lo, hi = first[a], first[b] if b < len(first) else len(head)
        value, begin = total[node[lo:hi]] + weight[lo:hi], first[a:b] - lo
        top = np.maximum.reduceat(value, begin)
        value = np.exp(value - np.repeat(top, runs[a:b]))
        mass = np.add.reduceat(value, begin)
        total[head[first[a:b]]] = top + np.log(mass)
        chance[lo:hi] = value / np.repeat(mass, runs[a:b])
    sums = np.cumsum(chance)
    reach = sums - np.repeat(sums[first] - chance[first], runs)
    reach[first + runs - 1] = 2
    order = np.argsort(head, kind="stable")
    begin = np.concatenate([[0], np.cumsum(np.bincount(head, minlength=len(total)))])
    return Lattice(begin, reach[order], size[order], piece[order])


def sample_pieces(pieces: Pieces, texts: Texts, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The drawn pieces of all texts in order, and where each text's begin.  ``keys`` seed the texts."""
    filled = np.diff(texts.offsets) > 0
    data = np.insert(texts.data, texts.offsets[:-1][filled], BLANK)
    offsets = texts.offsets + np.concatenate([[0], np.cumsum(filled)])
    start = segment_starts(data, offsets)
    size = np.diff(np.append(start, len(data)))
    _, example, kind = np.unique(span_hash(span_sums(BYTE_CODES[data]), start, start + size), return_index=True, return_inverse=True)
    lattice = build_lattice(pieces, data[ranges(start[example], size[example])], size[example])
    text = np.searchsorted(offsets, start, side="right") - 1
    seed = mix(keys.astype(np.uint64) + np.uint64(BASE))[text] + (start - offsets[text]).astype(np.uint64) * np.uint64(BASE)
    base = (np.cumsum(size[example]) - size[example] + np.arange(len(example)))[kind]
    live, left, drawn = np.arange(len(start)), size.copy(), []
    count = np.zeros(len(start), np.int64)
    while len(live):
        u = (mix(seed[live] + left.astype(np.uint64) * np.uint64(BASE)) >> np.uint64(11)) * 2.0**-53
        edge = lattice.first[base[live] + left]
        behind = np.flatnonzero(lattice.reach[edge] <= u)
        while len(behind):
            edge[behind] += 1
            behind = behind[lattice.reach[edge[behind]] <= u[behind]]
        drawn.append((live, lattice.piece[edge].astype(np.int32)))
        count[live] += 1
        left = left - lattice.size[edge]
        live, left = live[left > 0], left[left > 0]
    ends = np.cumsum(count)
    out = np.empty(ends[-1] if len(ends) else 0, np.int32)
    for step, (segment, piece) in enumerate(drawn, 1):
        out[ends[segment] - step] = piece
    return out, np.concatenate([[0], ends])[np.searchsorted(start, offsets)]


def join_pieces(pieces: Pieces, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the pieces stand for, without each text's leading blank, and where each text's begin."""
    size = np.diff(pieces.offsets)[ids]
    data = pieces.data[ranges(pieces.offsets[ids], size)]
    offsets = np.concatenate([[0], np.cumsum(size)])[first]
    filled = np.diff(offsets) > 0
    return np.delete(data, offsets[:-1][filled]), offsets - np.concatenate([[0], np.cumsum(filled)])


def encode_texts(docs: DataFrame, pieces: Pieces, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, pieces): one sampled segmentation of every text.

    A null or empty text has no pieces.  Rows with the same id and text get the same
    pieces; a null id seeds as 0.
    """
    own = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return own.mapInArrow(_encoder(pieces), "doc_id long, pieces array<int>")


def _encoder(pieces: Pieces) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch["text"], SLICE):
                ids = batch["doc_id"].slice(texts.first, len(texts))
                found, first = sample_pieces(pieces, texts, ids.fill_null(0).to_numpy())
                yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(first.astype(np.int32), found)], ["doc_id", "pieces"])

    return run


def decode_texts(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, text) of (doc_id, pieces); no pieces give an empty text."""
    return encoded.select("doc_id", F.coalesce("pieces", F.array().cast("array<int>")).alias("pieces")).mapInArrow(
        _decoder(pieces, ["doc_id"]), "doc_id long, text string")


def _decoder(pieces: Pieces, columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The given columns, and the text that ``pieces`` stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 500):
                rows = batch.slice(lo, 500)
                lists = rows["pieces"]
                first = lists.offsets.to_numpy()
                data, offsets = join_pieces(pieces, lists.flatten().to_numpy(), first - first[0])
                text = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in columns), text.cast(pa.string())], [*columns, "text"])

    return run


def default_pieces() -> Pieces:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names; only Spark's driver reads it."""
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, n_pieces and pieces of every document, by the default pieces or those of a model file."""
    pieces = load_pieces(model_file) if model_file else default_pieces()
    return encode_texts(docs, pieces).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus as sampled pieces, with a digest of the text that they give back."""
    pieces = default_pieces()
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), pieces)
    decoded = encoded.mapInArrow(_decoder(pieces, ["doc_id", "pieces"]), "doc_id long, pieces array<int>, text string")
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("text_sha256"))
