"""Quality rules as a short-circuit cascade.

Each rule rejects a text on one measure.  A short trial on the first rows of the
input measures what each rule costs and how much it rejects; the rules then run in
order of rejections per second, and a text that one rule rejects skips the rest.
The order changes only the cost and the name of the rejecting rule, never which
texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space besides the blank; all of it separates words.
OTHER_SPACE = "\t\n\x0b\x0c\r"
#: Words per window when looking for repeated passages inside a text.
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Rejects a text when ``rejects(text, words)`` is true; ``words`` are those of the text."""

    name: str
    rejects: Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    spaced = F.coalesce(text, F.lit(""))
    for space in OTHER_SPACE:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def count_others(text: Column, pattern: str) -> Column:
    """Characters left when every match of ``pattern`` is taken out."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), pattern, ""))


def symbol_count(text: Column) -> Column:
    return count_others(text, r"[^#*$%&|<>]+")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def duplicate_lines(lines: Column) -> Column:
    """Lines equal to an earlier one."""
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that occur at least twice in the text.

    Windows are compared by a 64-bit hash.  Only texts that have equal hashes sort
    them; each run of covered words is then counted from the window positions.
    """
    def hashes(w: Column) -> Column:
        windows = let(F.transform(w, lambda word: F.xxhash64(word)), lambda h: F.transform(
            h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)])))
        return F.slice(windows, 1, F.size(w) - WINDOW + 1)

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda o: let(twins(o), lambda at: F.aggregate(
            F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n)))

    def twins(ordered: Column) -> Column:
        """Positions of the windows whose hash has an equal neighbour, ascending."""
        def equal(x: Column, k: Column) -> Column:
            before = F.when(k > 0, F.get(ordered, F.greatest(k - 1, F.lit(0)))["h"] == x["h"])
            after = F.get(ordered, k + 1)["h"] == x["h"]
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

        return F.array_sort(F.transform(F.filter(ordered, equal), lambda x: x["i"]))

    def count(w: Column) -> Column:
        return let(hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))

    return let(words, lambda w: F.when(F.size(w) > WINDOW, count(w)).otherwise(0))


#: Signs of junk: too little text, text made of symbols or table cells, shouting, few
#: letters, the same lines or the same passages again and again.
RULES = (
    Rule("few_words", lambda text, words: F.size(words) < 10),
    Rule("repeated_words", lambda text, words: repeated_words(words) * 5 > F.size(words)),
    Rule("symbols", lambda text, words: symbol_count(text) * 10 > F.size(words)),
    Rule("capitals", lambda text, words: count_others(text, r"\P{Lu}+") * 2 > count_others(text, r"\P{L}+")),
    Rule("no_letters", lambda text, words: count_others(text, r"\P{L}+") * 3 < F.length(text)),
    Rule("duplicate_lines", lambda text, words: let(
        lines_with_words(text), lambda lines: duplicate_lines(lines) * 2 > F.size(lines))),
)
#: The rules that the basic verdict of ``judge_quality`` already states.
BASIC = ("few_words", "repeated_words")


def order_rules(docs: DataFrame, text: str, rules: Sequence[Rule] = RULES, trial_rows: int = 500) -> list[Rule]:
    """The rules by falling rejections per second, measured on the first ``trial_rows`` rows.

    Only the verdicts of those rows reach the driver.  Each rule runs twice, since
    the first run also compiles it.
    """
    ranked = []
    for rule in rules:
        rejected = F.coalesce(rule.rejects(docs[text], words_of(docs[text])), F.lit(False))
        trial = docs.select(rejected.alias("rejected")).limit(trial_rows)
        trial.collect()
        began = time.perf_counter()
        found = sum(row.rejected for row in trial.collect())
        ranked.append((-found / (time.perf_counter() - began), rule.name, rule))
    return [rule for _, _, rule in sorted(ranked, key=lambda x: x[:2])]


def rejecting_rule(text: Column, words: Column, rules: Sequence[Rule]) -> Column:
    """Name of the first rule in order that rejects the text; null if it is kept."""
    verdict = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        verdict = verdict.when(rule.rejects(text, words), F.lit(rule.name))
    return verdict


def keep_good_texts(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns.

    A null or empty text has no words and is rejected.  Repeated rows are judged
    alike.  An empty table stays empty.
    """
    ordered = order_rules(docs, text, rules)
    return docs.where(let(words_of(docs[text]), lambda words: rejecting_rule(docs[text], words, ordered).isNull()))


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document with its measures, the basic verdict and the cascade's.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 10 words, or over a fifth of them in repeated windows), kept,
    rejected_by (the first rejecting rule; "base" for the basic verdict).  A null
    text counts as empty.
    """
    ordered = order_rules(docs, text, [rule for rule in rules if rule.name not in BASIC])
    own = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    split = own.withColumn("words", words_of(F.col("text"))).withColumn("lines", lines_with_words(F.col("text")))
    measured = split.select(
        "doc_id",
        "text",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        symbol_count(F.col("text")).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("lines")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    judged = measured.withColumn("base_failed", failed).withColumn(
        "rejected_by", F.when(F.col("base_failed"), "base").otherwise(rejecting_rule(F.col("text"), F.col("words"), ordered)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("rejected_by").isNull().alias("kept"), "rejected_by")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the corpus.

    The rejecting rule is left out: it depends on the measured order of the rules.
    """
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("rejected_by")
