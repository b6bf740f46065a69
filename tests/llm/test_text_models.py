"""Scoring, language, retrieval and encoding operators on small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from movewise.llm import suffix_tree_lm
from movewise.llm.decontamination import find_leaks
from movewise.llm.language_id import fit_languages, predict_languages
from movewise.llm.piece_sampling import decode_texts, document_pieces, encode_texts, load_pieces
from movewise.llm.suffix_tree_lm import DEPTH, GAIN, LEAST, PRIOR, score_texts

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_give_back_every_text(spark, docs, texts, pieces):
    odd = [(9000 + k, t) for k, t in enumerate(["▁ own mark ▁", "  two  blanks ", "日本語 😀 é\r\n\t", "\0x", " "])]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    encoded = encode_texts(both, pieces)
    back = sorted(map(repr, decode_texts(encoded, pieces).collect()))
    assert back == sorted(map(repr, both.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()))


def test_document_pieces_tell_what_they_give_back(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = document_pieces(spark, str(tmp_path)).select("doc_id", "text_sha256").collect()
    sent = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, map(tuple, sent)))


def test_pieces_depend_on_the_key_alone(docs, pieces):
    once = sorted(map(repr, encode_texts(docs, pieces).collect()))
    assert once == sorted(map(repr, encode_texts(docs.repartition(7), pieces).collect()))
    other = encode_texts(docs.withColumn("doc_id", F.col("doc_id") + 1), pieces)
    assert once != sorted(map(repr, other.withColumn("doc_id", F.col("doc_id") - 1).collect()))


def test_word_base_scores(docs, texts):
    words = [(i, [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]) for i, t in texts if i is not None]
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, ws in words if not held(i) for w in ws)
    total = sum(counts.values())
    expected = sorted((i, held(i), len(ws), sum(counts[w] > 0 for w in ws), total,
                       round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), 6)) for i, ws in words)
    scored = score_texts(docs).collect()
    assert sorted((*r[:5], round(r.base_score, 6)) for r in scored) == expected
    assert all(r.score < 0 for r in scored)


def test_a_likely_text_scores_higher(spark):
    rows = [(k, "the cat sat on the mat and the dog sat on the rug") for k in range(200)] + [(900, "the dog sat on the mat"), (901, "xq zvw kjh qqp zzx wvut")]
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert score[900] > score[901] + 5


def plain_tree_scores(texts):
    """Every context counted on its own, and each symbol scored by the longest one that tells something new."""
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    streams = {i: b"\0" * DEPTH + b"".join(w.encode() + b" " for w in WORD.findall(t or "")) + b"\0" for i, t in texts}
    streams = {i: bytes(c + 32 if 65 <= c <= 90 else c for c in x) for i, x in streams.items()}
    nexts = [defaultdict(Counter) for _ in range(DEPTH + 1)]
    for i, x in streams.items():
        for at in range(DEPTH, len(x)) if not held(i) else ():
            for d in range(DEPTH + 1):
                nexts[d][x[at - d : at]][x[at]] += 1
    root = nexts[0][b""]

    @lru_cache(maxsize=None)
    def chance(context: bytes, symbol: int) -> float:
        if not context:
            return (root[symbol] + PRIOR / 256) / (root.total() + PRIOR)
        seen, total = nexts[len(context)][context], nexts[len(context)][context].total()
        own = lambda c: (seen[c] + PRIOR * chance(context[1:], c)) / (total + PRIOR)
        gain = sum(n * math.log(own(c) / chance(context[1:], c)) for c, n in list(seen.items())) if total >= LEAST else 0
        return own(symbol) if gain > GAIN else chance(context[1:], symbol)

    return {i: sum(math.log10(chance(x[at - DEPTH : at], x[at])) for at in range(DEPTH, len(x))) for i, x in streams.items()}


def test_tree_scores_match_plain_counts(spark):
    """Made-up texts of a few words, copies, a null, an empty and an odd one."""
    rng = random.Random(2)
    words = "The cat sat on a mat while Ö 猫が座る dogs ran".split()
    texts = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(40)))) for i in range(0, 3000, 29)]
    texts += [(5000 + i, texts[7][1]) for i in range(40)] + [(9000, None), (9001, ""), (9002, "zzz \t qqq\n\nZZZ")]
    expected = plain_tree_scores(texts)
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(texts, "doc_id long, text string").repartition(3)).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[i] - expected[i]) < 1e-4 * (1 + abs(expected[i])) for i in got)


def test_a_context_counts_though_its_shorter_one_tells_nothing(spark):
    """Each letter nearly always repeats the one two places back, so the last letter alone is no hint."""
    rng, rows = random.Random(4), []
    for i in range(300):
        text = rng.choice(["ab", "aa", "bb", "ba"])
        while len(text) < 60:
            text += text[-2] if rng.random() < 0.95 else rng.choice("ab")
        rows.append((i, text))
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert scored and sum(r.score for r in scored) / len(scored) / 60 > math.log10(0.7)


def test_languages(spark):
    """Made-up sentences from a few words of each language."""
    own = {"en": "the cat and this dog with that house", "de": "der hund und das haus mit einer katze", "fr": "le chien et la maison avec une chatte"}
    rows = [(i, " ".join(words.split()[(i * k) % 8] for k in range(1, 12)), lang) for lang, words in own.items() for i in range(60)]
    odd = [(1, None, "en"), (2, "123 !?", "de"), (3, "the dog", None), (4, "", "fr")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = predict_languages(docs, fit_languages(docs.where("doc_id % 2 = 0"))).join(docs.select("doc_id", "text", "lang"), "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in got)
    predicted = predict_languages(docs.withColumn("doc_id", F.monotonically_increasing_id()), fit_languages(docs)).collect()
    assert Counter(r.lang_pred for r in predicted) == {"en": 61, "de": 60, "fr": 60, "und": 3}
    nothing = fit_languages(docs.where("false"))
    assert {r.lang_pred for r in predict_languages(docs, nothing).collect()} == {"und"}


def test_benchmark_items_are_found(spark, docs):
    """Items hidden in longer texts, one of them reworded; other texts share only common words."""
    items = ["what is the tallest mountain of the northern lands called stormhorn peak by its climbers",
             "a train leaves amberley at nine and reaches dunmore at noon how fast does it travel",
             "how", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    hidden = [(7001, "some words before it " * 9 + items[0].upper() + " and more words behind it" * 5),
              (7002, "a train leaves amberley at ten and reaches old dunmore at noon how fast does it travel"),
              (7003, "what is the name of the train and of the mountain"), (7004, None)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(hidden, "doc_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in find_leaks(both, benchmark).collect()} == {(7001, 0), (7002, 1), (7002, 2)}
    assert find_leaks(both, benchmark.where("false")).count() == 0


def test_empty_tables(no_docs, pieces):
    assert score_texts(no_docs).count() == 0
    assert encode_texts(no_docs, pieces).count() == 0


def test_number_table_finds_every_key():
    r = np.random.default_rng(7)
    keys = suffix_tree_lm.distinct(np.concatenate([r.integers(0, 1 << 56, 70_000, dtype=np.uint64), np.arange(3000, dtype=np.uint64)]))
    assert (keys == np.unique(keys)).all()
    values = r.random(len(keys))
    wanted = r.integers(0, len(keys), 200_000)
    table = suffix_tree_lm.NumberTable(keys, values)
    assert (table.find(keys[wanted]) == values[wanted]).all()
    assert (table.find(keys[:1]) == values[:1]).all() and not len(table.find(keys[:0]))
    assert not len(suffix_tree_lm.NumberTable(keys[:0], values[:0]).find(keys[:0]))
