"""Language-model scores from a probabilistic suffix tree, beside a word-frequency base.

A text is read as its words in lower case, a blank after each, and one end symbol.  The
tree's states are contexts of up to DEPTH symbols.  Every context that occurs LEAST times
is tested: it becomes a state when its next-symbol counts diverge from the longest state
that ends it, whatever lies between the two.  Its distribution is smoothed towards that
state's.  The longest state that ends a context scores the symbol after it.

The tree grows with the corpus, so no task holds it whole.  Only the counts of CROWN
symbols and the next one, at most 2^24, go to every task.  Deeper contexts are dealt to
buckets by their last CROWN + 1 symbols.  Blocks of documents send each bucket their
distinct runs of symbols; it grows its branches and answers with the runs' scores.  Words
are counted the same way.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movewise.llm.blocks import bucket_count, pack_blocks, through_table, to_buckets, unpack
from movewise.llm.spans import BYTE_CODES, LOWER, Texts, Words, texts_of, word_hashes, words_of

DEPTH = 6
#: Depth of the contexts that every task knows.
CROWN = 2
#: Occurrences from which on a context is tested.
LEAST = 32
#: Log-likelihood gain, in nats, that a context must bring over the state before it.
GAIN = 8.0
#: Weight of that state's distribution, in symbols.
PRIOR = 4.0
SYMBOLS = 256
#: Numbers looked up at once, few enough for the processor's cache.
LOOKUPS = 1 << 15
#: Scores travel as whole multiples of 1 / UNIT.
UNIT = 100_000
SUMS = ["doc_id", "held_out", "n_tokens", "n_known", "distinct", "logs", "score"]


def held_out(ids: np.ndarray, folds: int, fold: int) -> np.ndarray:
    """Documents that teach nothing: those whose id's CRC-32 leaves ``fold`` modulo ``folds``."""
    return np.array([zlib.crc32(b"%d" % i) % folds == fold for i in ids.tolist()], bool)


def symbol_runs(texts: Texts, words: Words, symbols: int = DEPTH + 1) -> tuple[np.ndarray, np.ndarray]:
    """The last ``symbols`` symbols up to each symbol as one number, and where each text's begin.

    Every text starts after DEPTH end symbols and closes with one.
    """
    sizes = words.ends - words.starts + 1
    first = np.concatenate([[0], np.cumsum(sizes)])[words.first] + np.arange(len(texts) + 1) * (DEPTH + 1)
    blanks = np.cumsum(sizes) - 1 + words.text * (DEPTH + 1) + DEPTH
    ends = (first[:-1, None] + np.arange(DEPTH)).ravel()
    letters = np.ones(first[-1], bool)
    letters[blanks] = letters[ends] = letters[first[1:] - 1] = False
    stream = np.zeros(first[-1] + 8, np.uint8)
    stream[blanks] = 0x20
    stream[: first[-1]][letters] = LOWER[texts.data[word_bytes(texts, words)]]
    # The eight bytes from each place on, as one number without the last of them.
    runs = np.ndarray(max(0, first[-1] - DEPTH), ">u8", stream, strides=(1,)).astype(np.uint64) >> np.uint64(8)
    inside = np.ones(first[-1], bool)
    inside[(first[1:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    return last_symbols(runs[inside[: len(runs)]], symbols), first - np.arange(len(texts) + 1) * DEPTH


def word_bytes(texts: Texts, words: Words) -> np.ndarray:
    edges = np.zeros(len(texts.data) + 1, np.int8)
    edges[words.starts] += 1
    edges[words.ends] -= 1
    return np.cumsum(edges[:-1], dtype=np.int8).astype(bool)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order][:1]))
    return keys[order][first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys, ascending; sorting finds them faster than NumPy's hash table."""
    keys = np.sort(keys)
    return keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))]


class NumberTable:
    """Finds the value of each of many numbers, in a few steps for all of them.

    Every key has a slot, which holds its value too.  Keys that lose theirs to another one go to a further table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.kind, self.tables = values.dtype, []
        entries = np.column_stack([keys, values.view(np.uint64)])
        while len(entries):
            bits = len(entries).bit_length()
            factor, shift = BYTE_CODES[len(self.tables) % 256] | np.uint64(1), np.uint64(64 - bits)
            slots, table = entries[:, 0] * factor >> shift, np.zeros((1 << bits, 2), np.uint64)
            table[slots] = entries
            self.tables.append((factor, shift, table))
            entries = entries[table[slots, 0] != entries[:, 0]]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; all must be in the table."""
        out = np.empty(len(keys), np.uint64)
        for lo in range(0, len(keys), LOOKUPS):
            part, rest = keys[lo : lo + LOOKUPS], np.arange(lo, min(lo + LOOKUPS, len(keys)))
            for factor, shift, table in self.tables:
                found = table.take((part * factor >> shift).astype(np.int64), axis=0)
                out[rest] = found[:, 1]
                lost = np.flatnonzero(found[:, 0] != part)
                part, rest = part[lost], rest[lost]
        return out.view(self.kind)


def last_symbols(runs: np.ndarray, n: int) -> np.ndarray:
    return runs & np.uint64((1 << 8 * n) - 1)


def counted_runs(docs: pa.Table, held: np.ndarray, symbols: int = DEPTH + 1) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``symbols`` symbols, ascending, and how often each occurs outside held-out texts."""
    keys, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for own, teaches in ((~held, 1), (held, 0)):
        for texts in texts_of(docs["text"].filter(pa.array(own))):
            runs = symbol_runs(texts, words_of(texts), symbols)[0]
            # Short runs are sorted as short numbers, which is faster.
            k, n = np.unique(runs.astype(np.uint32) if symbols <= 4 else runs, return_counts=True)
            keys.append(k.astype(np.uint64))
            counts.append(n * teaches)
    return add_up(np.concatenate(keys), np.concatenate(counts))


def count_crown(folds: int, fold: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            for row in range(len(batch)):
                docs = unpack(batch["packed"].slice(row, 1))
                k, n = counted_runs(docs, held_out(docs["doc_id"].to_numpy(), folds, fold), CROWN + 1)
                keys, counts = add_up(np.concatenate([keys, k]), np.concatenate([counts, n]))
        yield pa.RecordBatch.from_pydict({"run": keys.astype(np.int64), "n": counts})

    return run


def grow(runs: np.ndarray, counts: np.ndarray, depth: int, above: int, chance: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The probability of each run's last symbol after the longest state, for contexts of ``depth`` symbols.

    ``runs`` are ascending and hold every run whose context ends like theirs.  ``chance``
    gives the probabilities for contexts of ``above`` symbols.
    """
    levels = [(runs, counts, np.arange(len(runs)))]
    for d in range(depth - 1, above, -1):
        shorter, place = np.unique(last_symbols(levels[-1][0], d + 1), return_inverse=True)
        levels.append((shorter, np.bincount(place, levels[-1][1], len(shorter)), place))
    chances = chance(last_symbols(levels[-1][0], above + 1))
    for level in range(len(levels) - 1, -1, -1):
        keys, n, _ = levels[level]
        if level < len(levels) - 1:
            chances = chances[levels[level + 1][2]]
        if len(keys):
            first = np.flatnonzero(np.diff(keys >> np.uint64(8), prepend=~(keys[:1] >> np.uint64(8))))
            size = np.diff(np.append(first, len(keys)))
            total = np.add.reduceat(n, first)
            own = (n + PRIOR * chances) / np.repeat(total + PRIOR, size)
            state = (total >= LEAST) & (np.add.reduceat(n * np.log(own / chances), first) > GAIN)
            chances = np.where(np.repeat(state, size), own, chances)
    return chances


def fit_crown(packed: DataFrame, folds: int, fold: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of CROWN + 1 symbols, ascending, with their last symbols' probabilities."""
    rows = packed.mapInArrow(count_crown(folds, fold), "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow().sort_by("run")
    runs, n = rows["run"].to_numpy().astype(np.uint64), rows["n"].to_numpy()
    symbols = np.bincount(last_symbols(runs, 1).astype(np.int64), n, SYMBOLS)
    root = (symbols + PRIOR / SYMBOLS) / (symbols.sum() + PRIOR)
    return runs, grow(runs, n, CROWN, 0, lambda symbol: root[symbol.astype(np.int64)])


def by_bucket(runs: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts runs whose contexts end alike together, and where each bucket begins in it."""
    symbols = runs.astype(">u8").view(np.uint8).reshape(-1, 8)
    recent_first = np.ascontiguousarray(symbols[:, [*range(DEPTH, 0, -1), 7, 0]]).view(">u8").ravel().astype(np.uint64)
    order = np.argsort(recent_first)
    bucket = to_buckets((last_symbols(runs >> np.uint64(8), CROWN + 1) * np.uint64(0x9E3779B97F4A7C15))[order], buckets)
    order = order[np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")]
    return order, np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])


def squeezed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """values[bounds[i]:bounds[i + 1]] as one compressed value each, all first bytes first, then all second ones."""
    pieces = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        planes = np.ascontiguousarray(values[lo:hi]).view(np.uint8).reshape(hi - lo, values.itemsize).T.tobytes()
        pieces.append(int(hi - lo).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True) if planes else b"")
    return pa.array(pieces, pa.binary())


def unsqueezed(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a squeezed column, and how many each row has."""
    width, parts = np.dtype(kind).itemsize, [np.empty(0, kind)]
    for piece in column.to_pylist():
        n = int.from_bytes(piece[:8], "little")
        planes = pa.decompress(piece[8:], n * width, "zstd", asbytes=True) if n else b""
        parts.append(np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, n).T).view(kind).ravel())
    return np.concatenate(parts), np.array([len(x) for x in parts[1:]], np.int64)


def block_words(packed: pa.Table, folds: int, fold: int) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's documents, which are held out, each word's document and hash, and whether it teaches."""
    docs = unpack(packed["packed"])
    held = held_out(docs["doc_id"].to_numpy(), folds, fold)
    owner, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for texts in texts_of(docs["text"]):
        words = words_of(texts)
        owner.append(words.text + texts.first)
        hashes.append(word_hashes(texts, words, lower=True))
    owner = np.concatenate(owner)
    return docs, held, owner, np.concatenate(hashes), (~held[owner]).astype(np.int64)


def send_counts(buckets: int, folds: int, fold: int) -> Callable[[pa.Table], pa.Table]:
    """A block's distinct words and symbol runs for each bucket, with their occurrences outside held-out texts."""
    def run(packed: pa.Table) -> pa.Table:
        docs, held, _, hashes, teaches = block_words(packed, folds, fold)
        words, counts = add_up(hashes, teaches)
        of_words = np.searchsorted(to_buckets(words, buckets), np.arange(buckets + 1))
        runs, times = counted_runs(docs, held)
        order, of_runs = by_bucket(runs, buckets)
        return pa.table([pa.array(np.arange(buckets), pa.int32()), pa.array(np.full(buckets, packed["block"][0].as_py()), pa.int64()),
                         squeezed(words, of_words), squeezed(counts.astype(np.uint32), of_words),
                         squeezed(runs[order], of_runs), squeezed(times[order].astype(np.uint32), of_runs)],
                        ["bucket", "block", "words", "counts", "runs", "times"])

    return run


def answer_blocks(crown: tuple[np.ndarray, np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """For each block the corpus's counts of its words and the scores of its runs, in the order sent.

    Scores are log10 probabilities in units of -1 / UNIT.  A row without block has the
    bucket's tokens and distinct words.
    """
    def run(bucket: pa.Table) -> pa.Table:
        words, sizes = unsqueezed(bucket["words"], np.uint64)
        keys, place = np.unique(words, return_inverse=True)
        totals = np.bincount(place, unsqueezed(bucket["counts"], np.uint32)[0], len(keys)).astype(np.int64)
        runs, run_sizes = unsqueezed(bucket["runs"], np.uint64)
        distinct, run_place = np.unique(runs, return_inverse=True)
        times = np.bincount(run_place, unsqueezed(bucket["times"], np.uint32)[0], len(distinct))
        chances = grow(distinct, times, DEPTH, CROWN, lambda short: crown[1][np.searchsorted(crown[0], short)])
        scores = np.rint(-np.log10(chances) * UNIT).astype(np.uint32)
        nothing = pa.nulls(len(bucket), pa.int64())
        return pa.concat_tables([
            pa.table({"block": bucket["block"], "bucket": bucket["bucket"],
                      "counts": squeezed(totals[place], np.concatenate([[0], np.cumsum(sizes)])),
                      "scores": squeezed(scores[run_place], np.concatenate([[0], np.cumsum(run_sizes)])), "tokens": nothing, "distinct": nothing}),
            pa.table({"block": pa.nulls(1, pa.int64()), "bucket": bucket["bucket"][:1], "counts": pa.nulls(1, pa.binary()),
                      "scores": pa.nulls(1, pa.binary()), "tokens": [int(totals.sum())], "distinct": [int((totals > 0).sum())]})])

    return run


def score_block(buckets: int, folds: int, fold: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each document's sums over its words and symbols; the answers without block give one row without id."""
    def run(packed: pa.Table, back: pa.Table) -> pa.Table:
        if not len(packed):
            none = {name: pa.nulls(1, kind) for name, kind in (("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_known", pa.int64()), ("logs", pa.float64()), ("score", pa.float64()))}
            return pa.table(none | {"n_tokens": [pc.sum(back["tokens"]).as_py()], "distinct": [pc.sum(back["distinct"]).as_py()]}).select(SUMS)
        docs, held, owner, hashes, _ = block_words(packed, folds, fold)
        back = back.sort_by("bucket")
        seen = NumberTable(distinct(hashes), unsqueezed(back["counts"], np.int64)[0]).find(hashes)
        known = distinct(np.concatenate([distinct(symbol_runs(texts, words_of(texts))[0]) for texts in texts_of(docs["text"])]))
        chances = NumberTable(known[by_bucket(known, buckets)[0]], unsqueezed(back["scores"], np.uint32)[0] / -UNIT)
        score = np.zeros(len(docs))
        for texts in texts_of(docs["text"]):
            # Taken anew, as they are eight times as large as their texts.
            runs, first = symbol_runs(texts, words_of(texts))
            score[texts.first : texts.first + len(texts)] = np.add.reduceat(chances.find(runs), first[:-1])
        n = len(docs)
        return pa.table({
            "doc_id": docs["doc_id"],
            "held_out": held,
            "n_tokens": np.bincount(owner, minlength=n) + 1,
            "n_known": np.bincount(owner, seen > 0, n).astype(np.int64),
            "distinct": pa.nulls(n, pa.int64()),
            "logs": np.bincount(owner, np.log10(seen + 1), n),
            "score": score,
        })

    return run


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folds: int = 7, fold: int = 2) -> DataFrame:
    """The log10 probability of every text, learned from the documents outside one fold.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (add-one smoothed word frequencies) and score
    (the suffix tree).  A null text is empty and has its end only.  Rows without an id
    are left out; repeated rows are scored alike and count as often as they occur.
    """
    packed, buckets = pack_blocks(docs, doc_id, text), bucket_count(docs)
    answers = packed.groupBy("block").applyInArrow(
        send_counts(buckets, folds, fold), "bucket int, block long, words binary, counts binary, runs binary, times binary",
    ).groupBy("bucket").applyInArrow(
        answer_blocks(fit_crown(packed, folds, fold)), "block long, bucket int, counts binary, scores binary, tokens long, distinct long")
    sums = through_table(packed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score_block(buckets, folds, fold), "doc_id long, held_out boolean, n_tokens long, n_known long, distinct long, logs double, score double"))
    ends = docs.where(docs[doc_id].isNotNull() & (F.crc32(docs[doc_id].cast("string")) % folds != fold)).count()
    words = sums.where("doc_id is null").agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    tokens = words[0] + ends
    least = math.log10(tokens + words[1] + (ends > 0) + 1)
    return sums.where("doc_id is not null").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + math.log10(ends + 1) - F.col("n_tokens") * least).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is under the corpus's own language model."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
