"""Quality counts against plain Python, and a verdict that doesn't depend on the rule order."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from reportforge.llm.quality import DEFAULT_RULES, first_broken, judge_documents, rule_order, text_counts
from tests.llm.rows import documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(sentence(rng, rng.randrange(60), 6 if i % 2 else 500))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, " \n\t"), (103, "a\x0b\x0cb\r\n\na\x0b\x0cb\r"), (104, "|#|<a>& x\n|#|"), (105, "same " * 3000), (106, "ü🎈 " * 9), (106, "x")]
    got = documents(spark, rows).select("doc_id", text_counts(F.col("text")).alias("n")).select("doc_id", "n.*").collect()
    keys = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    assert sorted((r.doc_id, *(r[k] for k in keys)) for r in got) == sorted((d, *brute(t)) for d, t in rows)


def test_clean_text_stays_and_junk_goes(spark):
    rng = random.Random(9)
    prose = " ".join(f"{a}{b}" for a, b in zip(sentence(rng, 200), ["", "", ",", "."] * 50, strict=True)).replace("w", "lemon")
    rows = [(1, re.sub(r"\d", lambda m: "abcdefghij"[int(m[0])], prose)), (2, "too short"), (3, " | ".join(sentence(rng, 90))), (4, rows_upper(rng)), (5, None)]
    kept = {r.doc_id: (r.kept, r.broken_rule) for r in judge_documents(documents(spark, rows)).collect()}
    assert kept[1] == (True, None)
    assert [kept[i][0] for i in (2, 3, 4, 5)] == [False] * 4 and kept[2][1] == kept[5][1] == "base"
    assert judge_documents(documents(spark, [])).count() == 0


def rows_upper(rng):
    return " ".join("".join(rng.choices("ABCDEFGH", k=6)) + "!!" for _ in range(60))


def test_order_changes_only_the_work(spark):
    rng = random.Random(10)
    rows = [(i, " ".join(rng.choice(["word", "LOUD", "#", "12345", "line\n"]) for _ in range(40))) for i in range(60)]
    docs = documents(spark, rows)
    counted = docs.select("doc_id", "text", text_counts(F.col("text")).alias("n"))
    verdicts = [
        {r[0] for r in counted.filter(first_broken(F.col("text"), F.col("n"), order).isNull()).select("doc_id").collect()}
        for order in (DEFAULT_RULES, DEFAULT_RULES[::-1], rule_order(docs, DEFAULT_RULES, 20))
    ]
    assert verdicts[0] == verdicts[1] == verdicts[2]
