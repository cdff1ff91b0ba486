"""Line deduplication against a comparison of all lines."""

from __future__ import annotations

import glob
import os
import random

from pyspark import SparkFiles
from pyspark.sql import functions as F

from reportforge.llm import line_dedup
from reportforge.llm.line_dedup import drop_repeated_lines
from reportforge.llm.words import stored
from tests.llm.rows import documents, sentence


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(x, y, edits):
    if abs(len(x) - len(y)) <= edits and distance(x, y) <= edits:
        return True
    a, b = x.split(), y.split()
    most = max(len(a), len(b)) // 10
    return abs(len(a) - len(b)) <= most and distance(a, b) <= most


def brute(rows, edits, least):
    lines = sorted((d, i, x) for d, t in rows if d is not None for i, x in enumerate((t or "").split("\n")))
    late = {
        (d, i)
        for n, (d, i, x) in enumerate(lines)
        if any(
            (x == y and any(c.isalnum() for c in x)) or (min(len(x), len(y)) >= least and near(x, y, edits))
            for *_, y in lines[:n]
        )
    }
    return {d: "\n".join(x for i, x in enumerate((t or "").split("\n")) if (d, i) not in late) for d, t in rows}


def edited(rng, line):
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(["", "ß", "ab"]) + line[at + rng.randrange(2) :]
    return line


def test_matches_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    pool = [" ".join(sentence(rng, rng.randrange(5, 14))) for _ in range(25)]
    rows = [(i, "\n".join(edited(rng, rng.choice(pool)) for _ in range(rng.randrange(1, 5)))) for i in range(90)]
    rows += [(200, None), (201, ""), (202, "short\nshort"), (203, "\n\n"), (204, pool[0] + "\n" + pool[0])]
    want = brute(rows, 2, 30)
    got = drop_repeated_lines(documents(spark, rows).repartition(3), edits=2, min_chars=30).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert sum(len(r.dropped_lines) for r in got) > 50
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 7)
    again = drop_repeated_lines(documents(spark, rows), edits=2, min_chars=30).collect()
    assert {r.doc_id: r.text for r in again} == want


def reworded(rng, line):
    words = line.split()
    for _ in range(rng.randrange(len(words) // 10 + 2)):
        at = rng.randrange(len(words))
        words[at : at + rng.randrange(2)] = rng.choice([[], ["new"], [f"x{rng.randrange(99)}"]])
    return " ".join(words)


def test_long_lines_may_differ_in_a_tenth_of_their_words(spark):
    rng = random.Random(8)
    pool = [" ".join(sentence(rng, n)) for n in (9, 10, 11, 18, 19, 20, 21, 29, 30, 36, 39, 40, 43, 44, 79, 80, 88, 130)]
    rows = [(i, "\n".join(reworded(rng, line) for line in pool)) for i in range(9)]
    got = drop_repeated_lines(documents(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == brute(rows, 2, 30)
    assert sum(len(r.dropped_lines) for r in got) > 60


def test_near_lines_share_one_of_few_keys(spark):
    rng = random.Random(11)
    pairs = []
    for n in range(5, 150):
        line = " ".join(sentence(rng, n))
        for other in (reworded(rng, line), edited(rng, line)):
            if min(len(line), len(other)) >= 30 and near(line, other, 2):
                pairs.append((line, other))
    keys = [line_dedup.line_keys(F.col(name)).alias(name) for name in ("x", "y")]
    found = spark.createDataFrame(pairs, "x string, y string").select(*keys).collect()
    assert all(set(row.x) & set(row.y) for row in found)
    assert sum(len(row.x) for row in found) < sum(len(x.split()) for x, _ in pairs) / 3


def test_text_without_spaces(spark):
    line = "".join(chr(0x4E00 + i * 7) for i in range(60))
    rows = [(1, line), (2, line[:20] + "一二三四" + line[24:]), (3, line[::-1])]
    assert [r.text for r in drop_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()] == [line, "", line[::-1]]


def test_short_lines_go_only_if_they_are_equal(spark):
    rows = [(1, "All rights reserved.\n---\n\nPart 1"), (2, "Part 2\n---\n\nAll rights reserved.")]
    got = drop_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [rows[0][1], "Part 2\n---\n"]


def test_odd_tables(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
    line = "this line is long enough to be compared with others"
    got = drop_repeated_lines(documents(spark, [(None, line), (None, line), (1, line), (2, line), (2, line)])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, line), (0, line), (1, line), (2, ""), (2, "")]


def test_steps_leave_no_shuffle_files(spark):
    # The session's scratch folder lies beside the one for its shuffles.
    local = os.path.dirname(os.path.dirname(SparkFiles.getRootDirectory()))

    def shuffles():
        return set(glob.glob(f"{local}/blockmgr-*/*/shuffle_*"))

    before = shuffles()
    assert stored(spark.range(200_000).groupBy(F.xxhash64("id").alias("key")).count(), "shuffled").count() == 200_000
    left = {name for name in shuffles() - before if os.path.getsize(name) > 20_000}
    assert not left


def test_parities_differ_by_the_changed_words(spark):
    rng = random.Random(3)
    rows = []
    for n in (5, 40, 200):
        line = " ".join(sentence(rng, n))
        rows += [(line, reworded(rng, line))]

    def parities(name):
        return line_dedup.word_parities(F.split(name, " ")).alias(name)

    for (x, y), row in zip(rows, spark.createDataFrame(rows, "x string, y string").select(parities("x"), parities("y")).collect()):
        differing = sum(((a ^ b) & (2**64 - 1)).bit_count() for a, b in zip(row.x, row.y))
        assert differing <= 2 * distance(x.split(), y.split())
        assert any(row.x[1:])
