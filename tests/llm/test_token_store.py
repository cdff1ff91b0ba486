"""Token shards: the wavelet matrix against plain arrays, and documents read back."""

from __future__ import annotations

import numpy as np
import pytest

from reportforge.llm.token_store import WaveletMatrix, find_token, read_documents, with_global_start, write_token_shards
from reportforge.llm.tokens import TextEncoder, read_definition, vocabulary_file
from tests.llm.rows import documents


@pytest.mark.parametrize("n", [1, 7, 512, 513, 5000])
def test_wavelet_matrix_matches_an_array(n):
    ids = np.random.default_rng(n).integers(0, 40, n).astype(np.uint16)
    matrix = WaveletMatrix.build(ids, 6)
    matrix = WaveletMatrix(n, matrix.zeros, *matrix.to_bytes())
    assert (matrix.decode() == ids).all()
    for at in {0, n // 3, n - 1}:
        assert matrix.access(at) == ids[at]
        assert matrix.count(3, at // 2, at) == (ids[at // 2 : at] == 3).sum()
    for value in (0, 3, 39, 63, 64):
        assert matrix.find(value) == np.flatnonzero(ids == value).tolist()
        assert matrix.count(value) == (ids == value).sum()


def test_documents_read_back_in_order(spark, tmp_path):
    rows = [(i * 7 % 101, f"Doc #{i} says # hello  {'again ' * (i % 9)}") for i in range(101)]
    rows += [(300, None), (301, ""), (302, "x " * 30_000), (None, "no id")]
    path, vocabulary = str(tmp_path / "shards"), vocabulary_file("byte_bpe_50k.json")
    write_token_shards(documents(spark, rows), path, vocabulary, end_id=2, shard_tokens=200)
    shards = spark.read.parquet(path)
    got = {r.doc_id: r for r in with_global_start(read_documents(shards), shards).collect()}
    encoder, start = TextEncoder(read_definition(vocabulary)), 0
    for doc, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = encoder.encode(text or "") + b"\x02\0\0\0"
        assert (got[doc].start, got[doc].n_tokens, bytes(got[doc].ids)) == (start, len(ids) // 4, ids)
        start += len(ids) // 4
    found = {(r.doc_id, r.position) for r in find_token(shards, 2).collect()}
    want = {(d, int(p)) for d, r in got.items() for p in np.flatnonzero(np.frombuffer(r.ids, "<u4") == 2)}
    assert found == want


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "none")
    write_token_shards(documents(spark, []), path, vocabulary_file("byte_bpe_50k.json"), end_id=2)
    shards = spark.read.parquet(path)
    assert with_global_start(read_documents(shards), shards).count() == 0
