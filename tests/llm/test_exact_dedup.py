"""Exact deduplication against a dictionary of texts."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from reportforge.llm.exact_dedup import mark_copies, with_buckets
from tests.llm.rows import documents


def test_groups_match_a_dictionary(spark):
    rows = [(i, f"text {i % 40}") for i in range(300)] + [(400 + i, "hot  copy\n") for i in range(200)]
    rows += [(700, "hot copy "), (701, None), (702, ""), (703, " "), (704, " "), (705, "x" * 200_000), (9, "text 9"), (None, "text 1"), (None, "alone")]
    groups: dict[str, list] = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        kept = False
        for doc in sorted(ids, key=str):
            stays = doc == keep and not kept
            kept |= stays
            want.append((doc, keep, len(ids), stays, hashlib.sha256(text.encode()).hexdigest()))
    got = [tuple(r) for r in mark_copies(documents(spark, rows), capacity=16).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert mark_copies(documents(spark, [])).count() == 0


def test_overfull_buckets_split(spark):
    # Three quarters of these hashes start with the same bits.
    rows = [(i * 2**40 if i % 4 else i // 4 * 2**56 - 2**63,) for i in range(400)]
    entries = with_buckets(spark.createDataFrame(rows, "hash bigint"), capacity=60)
    buckets = entries.groupBy("bucket", "depth").agg(F.count("*").alias("n"), F.min("hash"), F.max("hash")).collect()
    assert sum(b.n for b in buckets) == 400 and len({b.depth for b in buckets}) > 1
    assert len({b.bucket for b in buckets}) == len(buckets)
