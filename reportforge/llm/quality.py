"""Quality rules run as a short-circuit cascade.

Cheap counts are computed for every document.  The rules are then tried in the
order that rejects most per unit of cost, both estimated on a bounded sample,
and a document stops at the first rule that it breaks.  The order changes the
work, never the verdict, because a document is kept only if it breaks no rule.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportforge.llm.words import SPACE_CHARS, text_or_empty, with_value, word_array

# Length in words of the windows whose repetition is counted.
REPEAT_WINDOW = 8
# Documents on which costs and rejection rates are estimated.
SAMPLE_ROWS = 1000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A named condition, true for documents to reject, on their text and counts."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _letters(text: Column, kind: str = "L") -> Column:
    return F.length(F.regexp_replace(text, rf"[^\p{{{kind}}}]", ""))


DEFAULT_RULES = (
    Rule("symbols", lambda text, n: n["n_symbols"] > 0.1 * n["n_words"]),
    Rule("word_length", lambda text, n: ~n["word_chars"].between(2 * n["n_words"], 15 * n["n_words"])),
    Rule("repeated_lines", lambda text, n: 2 * n["n_dup_lines"] > n["n_lines"]),
    Rule("shouting", lambda text, n: 2 * _letters(text, "Lu") > _letters(text)),
    Rule("few_letters", lambda text, n: 2 * _letters(text) < n["word_chars"]),
)


def _repeated_words(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs twice or more."""

    def covered(pairs: Column) -> Column:
        # Sorted by hash, repeated windows are neighbours; sorted by place, they overlap with the next one only.
        again = F.filter(
            pairs,
            lambda p, k: F.coalesce(p["h"] == F.get(pairs, k - 1)["h"], F.lit(False))
            | F.coalesce(p["h"] == F.get(pairs, k + 1)["h"], F.lit(False)),
        )
        places = F.sort_array(F.transform(again, lambda p: p["i"]))
        full = F.lit(REPEAT_WINDOW)
        return with_value(
            places,
            lambda at: F.aggregate(
                F.transform(at, lambda i, k: F.least(full, F.coalesce(F.get(at, k + 1) - i, full))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Most texts have no repeated window and skip the sorting.
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        with_value(pairs, covered)
    )


def text_counts(text: Column) -> Column:
    """Counts over the whole of a text, as a struct of longs.

    ``n_words`` and ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (of those, lines equal to an earlier one) and
    ``n_repeat_words`` (words inside 8-word windows that occur twice or more in
    the text, the first occurrence included).  Null counts as empty.
    """

    def windows(words: Column) -> Column:
        starts = F.when(
            F.size(words) >= REPEAT_WINDOW, F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
        ).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW)))

    def counts(words: Column, lines: Column, symbols: Column) -> Column:
        values = [
            F.size(words),
            F.length(F.array_join(words, "")),
            symbols,
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            with_value(windows(words), _repeated_words),
        ]
        return F.struct(*[v.cast("long").alias(name) for name, v in zip(COUNTS, values, strict=True)])

    def count(whole: Column) -> Column:
        lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
        symbols = F.size(F.split(whole, r"[#*$%&|<>]")) - 1
        return with_value(word_array(whole), lambda words: with_value(lines, lambda x: counts(words, x, symbols)))

    return with_value(text_or_empty(text), count)


def base_failed(n: Column) -> Column:
    """Too short, or mostly made of repeated passages."""
    return (n["n_words"] < 20) | (100 * n["n_repeat_words"] > 30 * n["n_words"])


def rule_order(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Sort ``rules`` by documents rejected per second of work on a sample of ``docs(text)``.

    The sample is at most ``sample_rows`` documents; it decides only the order
    in which rules are tried.
    """
    text = text_or_empty("text")
    sample = docs.limit(sample_rows).select(text.alias("text"), text_counts(text).alias("counts")).persist()
    try:
        sample.count()

        def gain(rule: Rule) -> float:
            seconds, rejected = float("inf"), 0
            for _ in range(2):  # the first run also compiles the plan
                began = time.perf_counter()
                rejected = sample.agg(F.count_if(rule.rejects(F.col("text"), F.col("counts")))).first()[0]
                seconds = min(seconds, time.perf_counter() - began)
            return rejected / seconds

        gains = {rule.name: gain(rule) for rule in rules}
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gains[rule.name])


def first_broken(text: Column, counts: Column, ordered: Sequence[Rule]) -> Column:
    """Name of the first condition that a document breaks, null if none.

    ``CASE WHEN`` stops at the first true branch, so later rules are not run,
    and a document that fails the base condition is not tried by any.
    """
    verdict = F.when(base_failed(counts), F.lit("base"))
    for rule in ordered:
        verdict = verdict.when(rule.rejects(text, counts), F.lit(rule.name))
    return verdict


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts, ``base_failed``, ``kept`` and ``broken_rule`` for every row of ``docs(doc_id, text)``.

    Null and blank texts fail the base condition.  Repeated rows are judged one
    by one; an empty table gives an empty result.  Other columns are ignored.
    """
    ordered = rule_order(docs, rules, sample_rows)
    text = text_or_empty("text")
    counted = docs.select("doc_id", text.alias("_text"), text_counts(text).alias("_counts"))
    broken = first_broken(F.col("_text"), F.col("_counts"), ordered)
    judged = counted.select("doc_id", "_counts", broken.alias("broken_rule"))
    return judged.select(
        "doc_id", "_counts.*", base_failed(F.col("_counts")).alias("base_failed"), F.col("broken_rule").isNull().alias("kept"), "broken_rule"
    )


def good_documents(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with all their columns."""
    ordered = rule_order(docs, rules, sample_rows)
    text = text_or_empty("text")
    return docs.filter(with_value(text_counts(text), lambda n: first_broken(text, n, ordered)).isNull())
