"""Tokens in files, aligned tokenizers and frequent phrases, compared with plain Python."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from movewise.llm.blocks import through_table
from movewise.llm.collocations import count_tiles, find_phrases
from movewise.llm.token_alignment import BLOCK_SCHEMA, Pair, _align_blocks, align_tokens, byte_letters
from movewise.llm.token_files import read_tokens, token_windows, write_tokens

#: Texts made up for the tests: marks, blanks of all kinds and strings that look like special tokens.
ODD = ["<|endoftext|> x<|startoftext|>y", "a  b  c", " ́x é", "İ ΣΑΣ Σ", "it's we'll 's", "日本語 テスト", "x\x00y\x1cz", "tab\tand\r\nline",
       "▁ own mark", "  two  blanks  ", " ", "<s> </s>", "ﬁ Ａ ½", "12 345", "..  !?"]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark, docs):
    rows = [(7000 + i, t) for i, t in enumerate(ODD)]
    return docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))


def test_token_files_give_back_what_the_tokenizer_gives(spark, odd_docs, tmp_path):
    path = str(tmp_path / "tokens")
    write_tokens(odd_docs, path, tokenizer_path("word_bpe_49k.json"))
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = sorted((-1 if r.doc_id is None else r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in odd_docs.collect())
    found = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids) for r in found) == expected
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    with_id = [r.doc_id for r in found if r.doc_id is not None]
    assert with_id == sorted(with_id)
    stream = [i for r in found for i in r.ids]
    windows = {r.window: r.ids for r in token_windows(read_tokens(spark, path), 100).collect()}
    assert [i for k in sorted(windows) for i in windows[k]] == stream
    assert all(len(ids) == 100 for k, ids in windows.items() if k < max(windows))
    some = read_tokens(spark, path, [37, 7003])
    assert {(r.doc_id, r.start) for r in some.collect()} == {(r.doc_id, r.start) for r in found if r.doc_id in (37, 7003)}
    assert "In(doc_id" in some._jdf.queryExecution().toString()


def test_token_files_of_no_documents(spark, no_docs, tmp_path):
    write_tokens(no_docs, str(tmp_path / "none"), tokenizer_path("word_bpe_49k.json"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def plain_alignment(rows, pair_files):
    """The alignment of whole texts with nothing but the tokenizers and sets of byte numbers."""
    first = Tokenizer.from_file(pair_files[0])
    first.encode_special_tokens = True
    letters = byte_letters()
    second = sentencepiece.SentencePieceProcessor(model_file=pair_files[1])
    texts, counts = {}, Counter()
    for i, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts_a = [bytes(letters[c] for c in first.id_to_token(x)) for x in a]
        parts_b = [bytes([int(second.id_to_piece(x)[3:-1], 16)]) if second.is_byte(x) else second.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            texts[i] = [], [], [], ""
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in parts_a]).tolist(), np.cumsum([len(x) for x in parts_b]).tolist()
        owner = np.repeat(np.arange(len(a)), [len(x) for x in parts_a]), np.repeat(np.arange(len(b)), [len(x) for x in parts_b])
        links = [(a[x], b[y]) for x, y in sorted(set(zip(*(o.tolist() for o in owner))))]
        counts.update(links)
        groups, k, m = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k2, m2 = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(f"{','.join(map(str, a[k:k2]))}|{','.join(map(str, b[m:m2]))}")
            k, m = k2, m2
        texts[i] = a, b, links, ";".join(groups)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return sorted((i, len(a), len(b), g.count("|") if g.count("|") else 0, len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), g)
                  for i, (a, b, x, g) in texts.items())


@pytest.mark.parametrize("most_sent", [0, 10**6])
def test_aligned_tokens_match_byte_by_byte(spark, docs, most_sent):
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    texts = [r.text for r in docs.select("text").collect() if len(r.text or "") < 3000]
    rows = list(enumerate([*ODD, *texts, "  x  yé ü  ", "\xa0 \xa0x \xa0 y", "a \n b", "antidisestablishmentarianism's 1234567 !?!? ...", "a  b  c"]))
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted(map(tuple, align_tokens(made, Pair.load(*files), most_sent).collect()))
    assert found == plain_alignment(rows, files)


def test_long_texts_are_aligned_apart(spark):
    """Two texts of 1.5 MB are too much for the memory of one step."""
    pair = Pair.load(tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    made = spark.createDataFrame([(1, "some words " * 140_000), (2, "other words " * 130_000)], "doc_id long, text string")
    assert made.coalesce(1).mapInArrow(_align_blocks(pair), BLOCK_SCHEMA).count() == 2


def test_aligned_tokens_of_no_documents(no_docs):
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    assert align_tokens(no_docs, Pair.load(*files)).count() == 0


def plain_phrases(rows, least, share, top):
    """Phrases of two and three words by counting everything in dictionaries."""
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count[lang].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= least:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                inside = len(p) == 2 and any(b >= least and 100 * b >= share * a and p in (q[:2], q[1:]) for q, b in f.items() if len(q) == 3)
                found += [] if inside else [(-score, -a, " ".join(p).encode(), left, right)]
        out += [(lang, i, p.decode(), -a, x, y, total[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 15])
def test_phrases_match_plain_counts(spark, texts, top):
    r = random.Random(5)
    fixed = ["new york city", "york city hall", "ad hoc", "ad hoc, hoc ad", "é\x00 ü", "日本 語"]
    rows = [(t, r.choice(["en", "de", None])) for _, t in texts if len(t or "") < 30000]
    rows += [(" ".join(r.choice([*fixed, "the", "of", "A", "b.", "c\n", "\td"]) for _ in range(40)), r.choice(["en", "xx"])) for _ in range(60)]
    made = spark.createDataFrame(rows, "text string, lang string").withColumn("id", F.lit("own column")).repartition(5)
    found = find_phrases(made, least=10, top=top)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 10, 50, top)


def test_finished_steps_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files() -> set[str]:
        return {f.name for folder in folders for f in Path(folder).rglob("shuffle_*.data")}

    before = files()
    written = through_table(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    # Counting shuffles too, so it comes last.
    assert files() <= before
    assert written.count() == 1000


def test_phrases_of_no_documents(spark):
    assert find_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert find_phrases(spark.createDataFrame([(None, None), ("one two", "en")], "text string, lang string")).count() == 0


def test_dense_tiles_count_like_sparse_ones():
    r = np.random.default_rng(3)
    first, second = (np.concatenate([r.integers(0, 30, 200_000), r.integers(0, 5000, 100_000)]) for _ in range(2))
    found = {(a, b): n for a, b, n in zip(*(x.tolist() for x in count_tiles(first, second, 5000)))}
    assert found == Counter(zip(first.tolist(), second.tolist()))
