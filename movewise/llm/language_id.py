"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF weights of hashed character pairs and triples.  Document frequencies
count every training text; the regression is fitted by follow-the-regularised-leader
with an elastic-net penalty on a bounded sample of labelled texts, and a temperature
fitted on texts kept out of that sample turns its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from movewise.llm.spans import BASE, Texts, texts_of

GRAMS = (2, 3)
#: Hashed features, and how many of them travel in one row of counts.
FEATURES = 1 << 16
CHUNK = 1 << 10
#: Labelled texts for each language in the sample that the regression is fitted on.
SAMPLE_PER_LANGUAGE = 600
#: Scale of the term frequencies, so that a usual text has weights around one.
SCALE = 100.0
UNKNOWN = "und"
COUNTS = pa.schema([("part", pa.int32()), ("texts", pa.int64()), ("counts", pa.binary())])

ASCII = np.where((np.arange(128) | 32 >= 97) & (np.arange(128) | 32 <= 122), np.arange(128) | 32, 32).astype(np.uint32)


@dataclass
class LanguageModel:
    """``weights[f, k]`` is feature f's weight for language k, document frequency included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A code for each character, and where each text starts among them.

    Letters are in lower case; ASCII characters that aren't letters become blanks.
    """
    at = np.flatnonzero((texts.data & 0xC0) != 0x80)
    data = np.concatenate([texts.data, np.zeros(3, np.uint8)]).astype(np.uint32)
    codes = data[at]
    more = np.ones(len(at), bool)
    for k in (1, 2):
        more &= (data[at + k] & 0xC0) == 0x80
        codes |= np.where(more, data[at + k] << (8 * k), 0).astype(np.uint32)
    plain = codes < 128
    codes[plain] = ASCII[codes[plain]]
    accented = ((codes & 0xFF) == 0xC3) & (codes >> 8 >= 0x80) & (codes >> 8 <= 0x9E)
    codes[accented] += np.uint32(0x2000)
    return codes.astype(np.uint64), np.searchsorted(at, texts.offsets)


def features(codes: np.ndarray, n: int) -> np.ndarray:
    """The feature of the ``n`` characters from each position on."""
    count = max(0, len(codes) - n + 1)
    h = np.full(count, n, np.uint64)
    for k in range(n):
        h = (h + codes[k : k + count]) * np.uint64(BASE)
        h ^= h >> np.uint64(29)
    return (h * np.uint64(BASE) >> np.uint64(48)).astype(np.int64)


def text_features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram size: the features, and where each text's begin and end."""
    codes, first = characters(texts)
    for n in GRAMS:
        found = features(codes, n)
        begin = np.minimum(first[:-1], len(found))
        yield found, begin, np.clip(first[1:] - n + 1, begin, len(found))


def text_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, count) of the features that each text has."""
    keys = []
    for found, begin, end in text_features(texts):
        owner = np.repeat(np.arange(len(texts)), end - begin)
        inside = np.repeat(begin - np.concatenate([[0], np.cumsum(end - begin)[:-1]]), end - begin) + np.arange(len(owner))
        keys.append(owner * FEATURES + found[inside])
    pairs, counts = np.unique(np.concatenate(keys), return_counts=True)
    return pairs // FEATURES, pairs % FEATURES, counts


def _text_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        rows += len(batch)
        for texts in texts_of(batch["text"]):
            total += np.bincount(text_counts(texts)[1], minlength=FEATURES)
    if rows:
        parts = total.reshape(-1, CHUNK)
        yield pa.RecordBatch.from_pydict({"part": list(range(len(parts))), "texts": [rows] * len(parts), "counts": [x.tobytes() for x in parts]}, COUNTS)


def _sum_frequencies(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table["counts"])
    return pa.table({"part": [table["part"][0].as_py()], "texts": [sum(table["texts"].to_pylist())], "counts": [total.tobytes()]}, COUNTS)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """log(texts / texts with the feature) of each feature, over all ``docs``."""
    kind = "part int, texts long, counts binary"
    rows = docs.select("text").mapInArrow(_text_frequencies, kind).groupBy("part").applyInArrow(_sum_frequencies, kind).collect()
    seen = np.zeros(FEATURES)
    for row in rows:
        seen[row.part * CHUNK : (row.part + 1) * CHUNK] = np.frombuffer(row.counts, np.int64)
    return np.log((1 + max((r.texts for r in rows), default=0)) / (1 + seen))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in texts_of(batch["text"]):
            owner, feature, count = text_counts(texts)
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            pieces = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_pydict({
                "lang": batch["lang"].slice(texts.first, len(texts)),
                "features": [feature[p].astype(np.int32).tobytes() for p in pieces],
                "counts": [count[p].astype(np.int32).tobytes() for p in pieces],
            })


def probabilities(margins: np.ndarray) -> np.ndarray:
    e = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rounds: int = 3,
                  rate: float = 0.5, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights (feature by class, the last row being the bias) after ``rounds`` passes over the rows."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(rounds):
        for at, x, label in rows:
            w = weights(at)
            error = probabilities(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / rate * w
            n[at] += gradient**2
    return weights(slice(None))


def fit_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns doc_id, text and lang; rows without a label or letters teach nothing.

    ``sample_per_language`` bounds the labelled texts that the regression sees, picked by
    a hash of their id.  Whole texts count, and document frequencies cover all rows.
    """
    labelled = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    idf = inverse_frequencies(labelled)
    ranked = labelled.select("doc_id", "lang").withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
    chosen = ranked.where(F.col("place") <= sample_per_language).select("doc_id", "lang")
    sample = labelled.join(chosen, ["doc_id", "lang"], "left_semi").select("text", "lang").mapInArrow(
        _sample_features, "lang string, features binary, counts binary").collect()
    languages = sorted({row.lang for row in sample})
    rows = []
    for row in sorted(sample):
        at, count = np.frombuffer(row.features, np.int32), np.frombuffer(row.counts, np.int32)
        x = count * idf[at] * (SCALE / max(1, count.sum()))
        rows.append((np.append(at, FEATURES), np.append(x, 1.0), languages.index(row.lang)))
    if not rows:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros(0), 1.0)
    rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    fit, check = rows[len(rows) // 5 :], rows[: len(rows) // 5]
    weights = follow_leader(fit, len(languages))
    margins = np.array([x @ weights[at] for at, x, _ in check or fit])
    labels = np.array([label for _, _, label in check or fit])
    losses = {t: -np.log(probabilities(margins / t)[np.arange(len(labels)), labels] + 1e-12).sum() for t in np.geomspace(0.1, 10, 81)}
    return LanguageModel(languages, (weights[:-1] * idf[:, None] * SCALE), weights[-1], float(min(losses, key=losses.get)))


def has_letter(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(r"\p{L}")


def language_scorer(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    columns = [np.ascontiguousarray(model.weights[:, k]) for k in range(len(model.languages))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch["text"]):
                margins, total = np.zeros((len(texts), len(columns))), np.zeros(len(texts))
                for found, begin, end in text_features(texts):
                    total += end - begin
                    for k, column in enumerate(columns):
                        sums = np.concatenate([[0.0], np.cumsum(column[found])])
                        margins[:, k] += sums[end] - sums[begin]
                chance = probabilities((margins / np.maximum(total, 1)[:, None] + model.bias) / model.temperature)
                rows = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"],
                    "known": rows["known"],
                    "best": pa.array(np.array(model.languages)[chance.argmax(axis=1)]),
                    "chance": chance.max(axis=1),
                })

    return run


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row: the likeliest language and its probability.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    the model has learned no language.
    """
    own = docs.select("doc_id", "text", has_letter(docs["text"]).alias("known"))
    if not model.languages:
        return own.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    scored = own.mapInArrow(language_scorer(model), own.select("doc_id", "known").withColumns(
        {"best": F.lit(""), "chance": F.lit(0.0)}).schema)
    return scored.select(
        "doc_id",
        F.when(F.col("known"), F.col("best")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("known"), F.col("chance")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    ``held_out`` marks the documents that the model has not seen.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(F.coalesce(~held_out, F.lit(True))))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
