"""Quality rules and quotation threads against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from movewise.llm.quality_rules import judge_quality, keep_good_texts
from movewise.llm.quotations import thread_messages

WORD = re.compile("[^\x20\x09-\x0d]+")


def measures(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    covered = {k + n for k, w in enumerate(windows) if w in twice for n in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_quality_measures(docs, texts):
    got = judge_quality(docs).collect()
    assert sorted((str(r.doc_id), *r[1:7]) for r in got) == sorted((str(i), *measures(t or "")) for i, t in texts)
    assert not any(r.kept and r.base_failed for r in got)


def test_quality_verdicts(spark, no_docs):
    """Made-up junk: shouting, table cells, one line again and again."""
    good = "A plain sentence of quite common words that says nothing much at all."
    junk = [good.upper(), "one | two | three | four | five | six | seven | eight | nine | ten", (good + "\n") * 4, None, "short"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([good, *junk])], "doc_id long, text string, words string")
    assert [tuple(r) for r in keep_good_texts(docs).collect()] == [(0, good, "x")]
    assert {r.doc_id: r.kept for r in judge_quality(docs).collect()} == {0: True} | dict.fromkeys(range(1, 6), False)
    assert judge_quality(no_docs).count() == keep_good_texts(no_docs).count() == 0


def test_threads(spark):
    """A made-up mail thread in which turn 3 answers turn 0 and quotes an older quote below it."""
    rows = [
        (1, 0, "user", "Shall we meet on Monday?\nBring the maps."),
        (1, 1, "user", "Has anyone seen my keys?"),
        (1, 2, "assistant", "> has anyone   seen my keys\nOn the table."),
        (1, 3, "assistant", ">> Has anyone seen my keys?\n> Bring the maps.\nI will."),
        (1, 4, "user", None), (1, 4, "user", None), (2, 5, "user", "Bring the maps."), (None, 1, "user", "lost"),
    ]
    got = thread_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id, r.turn, r.parent, r.reply_order, r.n_quoted, r.text) for r in got.collect() if r.parent is not None) == [
        (1, 1, 0, 1, 0, "Has anyone seen my keys?"),
        (1, 2, 1, 3, 1, "On the table."),
        (1, 3, 0, 2, 2, "I will."),
        (1, 4, 3, 4, 0, ""),
    ]
    assert got.where("conv_id = 2").count() == 1


def test_replies_to_messages_with_common_lines(spark):
    """Made-up messages that share a closing line; turn 3 quotes all of turn 0, turn 4 a part of it."""
    rows = [
        (0, "The train is late.\nWe wait at the gate.\nThanks"), (1, "Thanks"), (2, "The gate is closed.\nThanks"),
        (3, "> The train is late.\n> We wait at the gate.\n> Thanks\nFine."),
        (4, "> We wait at the gate.\nWhich one?\n> The train is late.\n> Thanks a lot\n> Thanks"), (5, "> Thanks\nWelcome."),
        (6, "> The train is late.\n> Thanks\nStill?"),
    ]
    got = thread_messages(spark.createDataFrame([(1, k, "user", t) for k, t in rows], "conv_id long, turn long, role string, text string"))
    assert {r.turn: r.parent for r in got.collect()} == {0: None, 1: 0, 2: 1, 3: 0, 4: 0, 5: 1, 6: 0}
