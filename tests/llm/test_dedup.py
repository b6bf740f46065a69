"""Deduplication operators against brute force over small made-up texts."""

from __future__ import annotations

import re

import pyarrow as pa

from movewise.llm.blocks import pack_blocks
from movewise.llm.byte_dedup import remove_repeated_strings, stretches_of
from movewise.llm.components import connect
from movewise.llm.line_templates import drop_template_lines
from movewise.llm.passage_dedup import remove_repeated_passages
from movewise.llm.shingle_join import SKETCH, keep_one_of_each, link_documents, possible_links, sketch
from movewise.llm.spans import texts_of

WORD = re.compile("[^\x20\x09-\x0d]+")


def with_ids(texts):
    return sorted(((i, t or "") for i, t in texts if i is not None), key=lambda x: x[0])


def test_passages(docs, texts):
    rows = [(i, WORD.findall(t)) for i, t in with_ids(texts)]
    first = {}
    for i, words in rows:
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    expected = []
    for i, words in rows:
        gone = set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert any(removed for _, _, removed, _ in expected)
    assert sorted(map(tuple, remove_repeated_passages(docs).collect())) == sorted(expected)


def test_strings(docs, texts):
    seen, expected = set(), []
    for i, text in with_ids(texts):
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        expected.append((i, len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, x in zip(data, gone) if not x)))
    assert any(spans > 0 for _, _, _, spans, _ in expected)
    assert sorted((*r[:4], bytes(r.kept)) for r in remove_repeated_strings(docs).collect()) == sorted(expected)


def test_strings_of_a_single_short_text():
    for size in range(201):
        (texts,) = texts_of(pa.array(["a" * size]))
        found = stretches_of(texts)
        assert (found.last - found.first + 1).sum() == max(0, size - 99)


def shingles(text: str) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents(docs, texts):
    rows = [(i, shingles(t)) for i, t in with_ids(texts)]
    component = {i: i for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if a and i < j and 100 * len(a & b) >= 75 * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    assert len(set(component.values())) < len(component) - 5
    expected = sorted((i, len(s), component[i]) for i, s in rows)
    assert sorted(map(tuple, link_documents(docs).collect())) == expected
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*component.values(), None}


def test_texts_far_from_the_limit_do_not_chain_up(spark):
    """Texts of made-up words that have 61 percent of all shingles in common with the next one, beside a shorter text."""
    rows = [(i, " ".join(f"w{k}" for k in range(60 * i, 60 * i + 250))) for i in range(20)]
    rows.append((20, " ".join(f"x{k}" for k in range(134))))
    sketches = pack_blocks(spark.createDataFrame(rows, "doc_id long, text string")).mapInArrow(sketch, SKETCH).toArrow()
    met = sketches.append_column("key", pa.array([1] * len(rows), pa.int64()))
    assert possible_links(met).num_rows == 0


def test_versions_of_a_growing_document(spark):
    """A made-up page saved again and again: only neighbouring versions are similar."""
    sizes = [100]
    while sizes[-1] < 20_000:
        sizes.append(sizes[-1] * 5 // 4)
    rows = [(k, " ".join(f"w{n}" for n in range(size + 4))) for k, size in enumerate(sizes)]
    found = link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(k, size, 0) for k, size in enumerate(sizes)]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connect(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_template_lines(spark):
    """Made-up pages: a footer with a changing number recurs, the copies of one page don't."""
    page = lambda k: " ".join(f"w{chr(97 + (k * n) % 26)}{chr(97 + (k + n * n) % 26)}{'xyz'[n % 3]}" for n in range(3, 33))
    rows = [(k, f"{page(k)}\nPage {k} of the yearly report\nend {chr(97 + k)} here") for k in range(20)]
    rows += [(100 + k, "one long line that only copies of this page have in common\nand its second line") for k in range(20)]
    rows += [(None, None), (200, "")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, block string")
    cleaned = drop_template_lines(docs)
    assert cleaned.schema == docs.schema
    got = {r.doc_id: r.text for r in cleaned.collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        if i is not None and i < 20:
            assert got[i] == "\n".join(line for line in text.split("\n") if "report" not in line)
        else:
            assert (got[i] or "") == (text or "")


def spelled(n: int) -> str:
    """A word for each number, without digits."""
    return "".join("abcdefghij"[int(d)] for d in str(n))


def page_words(k: int, n: int) -> str:
    return " ".join(f"{spelled(k)}x{spelled(m)}" for m in range(n))


def test_lines_of_pages_with_much_boilerplate_or_many_copies(spark):
    """Made-up pages: a long notice above little text, and a footer that a much copied page has too."""
    notice = "\n".join(f"notice {page_words(1000 + k, 9)}" for k in range(8))
    footer = "all rights to this page are reserved"
    story = "\n".join(f"story {page_words(2000 + k, 9)}" for k in range(20))
    rows = [(k, f"{notice}\n{page_words(k, 30)}") for k in range(12)]
    rows += [(100 + k, f"{page_words(100 + k, 30)}\n{footer}") for k in range(12)]
    rows += [(200 + k, f"{story}\nsaved {spelled(k)} today\n{footer}") for k in range(60)]
    cleaned = {r.doc_id: r.text for r in drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        assert cleaned[i].rstrip("\n") == text.replace(notice + "\n", "").replace("\n" + footer, "")


def test_short_lines_and_lines_without_blanks(spark):
    """Made-up pages with a label of one word, one of two, and a Chinese notice."""
    rows = [(k, f"les.\n{page_words(k, 20)}\nand ornd.\n版权所有不得转载\n第{'一二三四五六七八九十百千'[k]}页正文") for k in range(12)]
    cleaned = {r.doc_id: r.text for r in drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cleaned == {k: "\n".join(text.split("\n")[1::3]) for k, text in rows}


def test_empty_tables(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
    assert remove_repeated_strings(no_docs).count() == 0
    assert link_documents(no_docs).count() == 0
    assert drop_template_lines(no_docs).count() == 0
