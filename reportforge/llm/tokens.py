"""Fast tokenisation of whole texts inside Spark tasks.

Prose repeats its words, and the tokenisers used here never merge across a
space that stands alone between two words.  So a text is split at such spaces,
each distinct piece is encoded by the tokenizers library when it first occurs,
and the ids of a text are the joined ids of its pieces.  Texts in which white space meets white
space around a space are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import partial
from pathlib import Path

# Pieces remembered by one Python worker, about 200 bytes each.
REMEMBERED_PIECES = 1_000_000
# ASCII marks that never share a token with the letter before them; an apostrophe may.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_UNSAFE_SPACE = re.compile(r" (?<=\s )(?=\s|\Z)")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class _Pieces(dict):
    """Piece of text -> its ids as little-endian 32-bit numbers, filled on demand."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts with a tokenizer definition (the text of its JSON file).

    It is meant for byte-level BPE vocabularies that either keep a space with
    the word after it or drop white space.  Ids come as bytes of little-endian
    unsigned 32-bit numbers, without special tokens; strings of special tokens
    inside a text are ordinary text.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._drops_spaces = self._whole(" a") == self._whole("a")
        # How byte-level vocabularies spell the characters up to U+00FF.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {i: spell(chr(i))[0][0] for i in range(256)}
        self._marks = _Pieces(self._whole)
        self._break = self._whole("\n")
        self._spaced = _Pieces(partial(self._new_piece, not self._drops_spaces))
        self._bare = self._spaced if self._drops_spaces else _Pieces(partial(self._new_piece, False))
        self._space = self._spelling[ord(" ")]

    def _whole(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _new_piece(self, spaced: bool, piece: str) -> bytes:
        """Ids of a piece not seen before, from smaller known pieces where that is safe."""
        if piece.isalpha() and (piece.isascii() or len(piece.encode("latin-1", "ignore")) == len(piece)):
            # One word of letters is one run of merges, so the model alone can encode it.
            word = piece.lower() if self._drops_spaces else piece
            if not word.isascii():
                word = word.translate(self._spelling)
            return array("I", [token.id for token in self._model.tokenize(self._space + word if spaced else word)]).tobytes()
        known = self._spaced if spaced else self._bare
        letters = piece.rstrip(_MARKS)
        if len(letters) < len(piece) and letters[-1:].lower().isalpha():  # a lower-case letter may end in a mark
            return known[letters] + self._marks[piece[len(letters) :]]
        before, line_break, after = piece.partition("\n")
        if line_break and before and after and not before[-1].isspace() and not after[0].isspace():
            return known[before] + self._break + self._bare[after]
        return self._whole(" " + piece if spaced else piece)

    def encode(self, text: str) -> bytes:
        if _UNSAFE_SPACE.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        return (self._bare[first] if first else b"") + b"".join(map(self._spaced.__getitem__, rest))


_ENCODERS: dict[str, TextEncoder] = {}


def encoder_for(definition: str) -> TextEncoder:
    """The encoder of this Python worker, kept between tasks."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = TextEncoder(definition)
    return _ENCODERS[definition]


def read_definition(path: str) -> str:
    """Read a tokenizer file where the job is started, to send it along with the tasks."""
    return Path(path).read_text(encoding="utf-8")
