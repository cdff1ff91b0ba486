"""Packing: every token once, gapless sequences, little padding."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from reportforge.llm.packing import WINDOW, pack_documents, pack_lengths
from reportforge.llm.tokens import TextEncoder, read_definition, vocabulary_file
from tests.llm.rows import documents, sentence

ODD_TEXTS = ["", " ", "a  b", "a \n b", "\n\n x", "x  ", "ΑΣ ΑΣ", "don't 12 3", "<|endoftext|> <|im_end|>", "é ́a", "\x1c a\x85 b", "Ünï\tcode 🎈 🎈"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    from tokenizers import Tokenizer

    encoder = TextEncoder(read_definition(vocabulary_file(name)))
    plain = Tokenizer.from_file(vocabulary_file(name))
    plain.encode_special_tokens = True
    rng = random.Random(1)
    mixed = ["".join(rng.choices(["a", "B", " ", " ", "\n", ".", " ", "é", "7", "'s"], k=30)) for _ in range(800)]
    for text in ODD_TEXTS + mixed:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_packed_pieces_restore_the_documents(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(sentence(rng, rng.choice([3, 40, 300, 900, 4000])))) for i in range(150)]
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(2000, None), (None, "no id"), (2001, "tie"), (2001, "tie")]
    path = vocabulary_file("word_bpe_49k.json")
    pieces = pack_documents(documents(spark, rows).coalesce(1), path, end_id=1).collect()
    encoder = TextEncoder(read_definition(path))
    joined = defaultdict(list)
    sequences = defaultdict(list)
    for p in pieces:
        joined[p.doc_id].append((p.start, bytes(p.ids)))
        sequences[p.sequence_id].append((p.offset, p.length))
        assert len(p.ids) == 4 * p.length
    expected = defaultdict(int)
    for doc, text in rows:
        expected[doc] += len(encoder.encode(text or "")) // 4 + 1
        if doc != 2001:
            assert b"".join(ids for _, ids in sorted(joined[doc])) == encoder.encode(text or "") + b"\x01\0\0\0"
    assert {d: sum(len(i) // 4 for _, i in parts) for d, parts in joined.items()} == expected
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= WINDOW
    assert sum(expected.values()) > 0.97 * WINDOW * (len(sequences) - 1)
    assert pack_documents(documents(spark, []), path, end_id=1).count() == 0


def test_lengths_fill_windows():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(1, WINDOW, 5000), np.full(3000, 700), np.array([5]), np.full(100, WINDOW - 1)):
        sequences = pack_lengths(lengths)
        taken = np.zeros(len(lengths), dtype=int)
        for sequence in sequences:
            assert sum(n for *_, n in sequence) <= WINDOW
            for piece, _, n in sequence:
                taken[piece] += n
        assert (taken == lengths).all()
        assert lengths.sum() > 0.97 * WINDOW * (len(sequences) - 1)
