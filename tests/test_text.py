"""Text operators on small inputs the tests write: word-list files, tagging, palindromes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reportforge.functions.text import is_palindrome, tokens
from reportforge.operators import text as ops
from reportforge.session import durable
from reportforge.sources.text import read_word_lists
from tests.conftest import assert_same_rows


def test_word_list_files_feed_the_lexicons(spark, tmp_path):
    folder = tmp_path / "lists"
    folder.mkdir()
    (folder / ops.POSITIVE_LIST).write_text("; opinion words\n\ngood\n  great \nzippy\nboth\n", encoding="utf-8")
    (folder / ops.NEGATIVE_LIST).write_text("bad\nboth\n", encoding="utf-8")
    (folder / ops.POS_LEXICON_LIST).write_bytes(
        "apple×N\nrunning×V\nshort×A\nrunning×v\nzebra×\nqueue×Q\nhi×N\n".encode("utf-8")
    )
    lists = read_word_lists(spark, str(folder))
    numbered = {(r["list_name"], r["line_no"]): r["line"] for r in lists.collect()}
    assert numbered[(ops.POSITIVE_LIST, 4)] == "  great "
    assert numbered[(ops.POS_LEXICON_LIST, 4)] == "running×v"

    polarity = dict(tuple(r) for r in ops.polarity_lexicon(lists).collect())
    assert polarity == {"good": "positive", "great": "positive", "zippy": "positive", "both": "negative", "bad": "negative"}

    pos = dict(tuple(r) for r in ops.pos_lexicon(lists).collect())
    # the last line of a word wins; no code or an unknown code leaves it untagged; short words drop
    assert pos == {"apple": "noun", "running": "adverb", "short": "adjective", "zebra": None, "queue": None}


def test_tag_tokens_inner_and_left(spark):
    toks = spark.createDataFrame([("good",), ("Good",), ("meh",), ("good",)], "token string")
    lexicon = spark.createDataFrame([("good", "positive")], "word string, polarity string")
    inner = sorted(tuple(r) for r in ops.tag_tokens(toks, lexicon).collect())
    assert inner == [("good", "positive"), ("good", "positive")]
    left = sorted(tuple(r) for r in ops.tag_tokens(toks, lexicon, "left").collect())
    assert left == [("Good", None), ("good", "positive"), ("good", "positive"), ("meh", None)]


def test_tokens_and_palindromes(spark):
    # tabs, form feeds, repeated spaces and non-ASCII letters
    df = spark.createDataFrame([("a\tb  c\fd\r\ne",), ("",), (None,)], "line string")
    got = [r[0] for r in df.select(tokens(F.col("line"))).collect()]
    assert got[0] == ["a", "b", "c", "d", "e"]
    assert got[1] == []
    words = spark.createDataFrame([("level",), ("Level",), ("été",), ("ab",), ("x",)], "w string")
    flags = {r["w"]: r["p"] for r in words.select("w", is_palindrome(F.col("w")).alias("p")).collect()}
    assert flags == {"level": True, "Level": False, "été": True, "ab": False, "x": True}


def test_word_length_profile_counts_untagged_palindromes(spark):
    lines = spark.createDataFrame([("f", 1, "level level apple stats kayak"), ("f", 2, "apple")], "file_name string, line_no bigint, line string")
    lexicon = spark.createDataFrame([("apple", "noun"), ("level", None)], "word string, pos string")
    got = {r["length"]: (r["n_words"], r["n_palindromes"]) for r in ops.word_length_profile(lines, lexicon).collect()}
    assert got == {5: (2, 4)}


def test_lexicon_in_latin_1(spark, tmp_path):
    (tmp_path / "pos-lexicon.txt").write_bytes("cafés×N\r\nrunning×VN\r\n".encode("latin-1"))
    got = {r[0] for r in ops.pos_lexicon(read_word_lists(spark, str(tmp_path))).collect()}
    assert got == {"cafés", "running"}


def test_key_phrases_of_few_lines(spark):
    schema = "file_name string, line_no bigint, line string"
    assert ops.key_phrases(spark.createDataFrame([], schema)).count() == 0
    lines = [("a", 1, "New York is New York"), ("a", 2, "york"), ("a", 3, ""), ("b", 1, "is it New")]
    got = {(r["first"], r["second"]): r["n"] for r in ops.key_phrases(spark.createDataFrame(lines, schema)).collect()}
    assert got[("New", "York")] == 2 and ("York", "New") not in got


@pytest.mark.parametrize("frequent_words", [100_000, 30])
def test_key_phrases_rule_out_most_pairs_early(spark, tmp_path, monkeypatch, frequent_words):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    text = [rnd.choices(words, [1 / (i + 1) for i in range(300)], k=12) for _ in range(500)]
    # Sixty set phrases, and missing and repeated lines.
    rows = [("a", i, " ".join([*line, f"new{i % 60}", f"york{i % 60}"])) for i, line in enumerate(text)]
    rows += [*rows[:20], ("b", 1, None), ("b", 2, " "), ("b", 3, "w1")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    lines.write.parquet(str(tmp_path / "corpus_lines.parquet"))
    stored = []
    monkeypatch.setattr(ops, "FREQUENT_WORDS", frequent_words)
    monkeypatch.setattr(ops, "durable", lambda df: stored.append(durable(df)) or stored[-1])
    assert_same_rows(ops.key_phrases(lines), str(tmp_path), ops.KEY_PHRASES_SQL)
    pairs, left = stored[0].count(), stored[-1].count()
    assert 50 <= left < pairs / 5
