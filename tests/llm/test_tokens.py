"""The fast encoder gives the ids of the tokenizers library for any text."""

from __future__ import annotations

import random

import pytest

from reportforge.llm.tokens import TextEncoder, read_definition, vocabulary_file

# Made-up fragments whose neighbours decide how they are cut into tokens.
FRAGMENTS = [
    "a", "Be", "é", "é", "̸", "İ", "中", "3", "'s", "'", "###", ".", ",", "=", "<|im_end|>", " ", "  ", "\n", "\t", "\x85",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_same_ids_as_the_library(name):
    encoder = TextEncoder(read_definition(vocabulary_file(name)))
    draw = random.Random(1)
    texts = ["", "İ=", *("".join(draw.choices(FRAGMENTS, k=draw.randint(1, 12))) for _ in range(20_000))]
    assert [t for t in texts if encoder.encode(t) != encoder._whole(t)] == []
