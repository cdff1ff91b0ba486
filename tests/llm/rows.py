"""Small document tables for the operator tests; all texts are invented for them."""

from __future__ import annotations

import random

# Columns whose names the operators also use inside.
EXTRA = {"hash": 1, "text_sha256": "x", "size": 2, "key": "k", "line": "l", "n_words": 3, "region": 4, "source_size": 5}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    """``rows`` of (doc_id, text[, source]) as a documents table with extra columns of clashing names."""
    from pyspark.sql import functions as F

    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA).withColumns({name: F.lit(v) for name, v in EXTRA.items()})


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]
