"""Token ids of whole texts, from vocabulary files of the ``tokenizers`` library.

Words recur, so a text is cut where its tokenizer always starts a new token, and a worker
encodes each distinct piece once.  The ids are those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: White space other than blanks and line feeds; texts that hold it are cut only before words.
_RARE_SPACE = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0  -     　\x00]")
_BEFORE_WORD = re.compile(r"(?= \S)")
#: Marks that end a word; they never share a token with its letters.
_END_MARKS = ".,;:!?#*%$&)\""
#: Longer pieces are not kept, and the cache starts anew beyond this many pieces: both bound its memory.
KEPT_LENGTH, KEPT_PIECES = 48, 1_000_000


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceEncoder(dict):
    """Maps a piece of text to the bytes of its ids, encoding it when it is first asked for."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.drops_blanks = len(self.tokenizer.encode(" \n ", add_special_tokens=False)) == 0
        self.lowers = self._ids("A") == self._ids("a")
        self.size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2") if self.size <= 1 << 16 else np.dtype("<u4")
        self.typecode = "H" if self.dtype.itemsize == 2 else "I"
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def _ids(self, piece: str) -> list[int]:
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def __missing__(self, piece: str) -> bytes:
        stem = piece.rstrip(_END_MARKS)
        if len(stem) > 1 and len(stem) < len(piece) and stem[-1].lower().isalpha():
            ids = self[stem] + self[piece[len(stem) :]]
        else:
            word = piece[1:] if piece[:1] == " " else piece
            if self.lowers:
                word = word.lower()
            if word.isalpha() and (word.isascii() or max(word) < "ƀ"):  # one word: the model alone, without the search for words
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(self.letters)
                if not self.drops_blanks and piece[:1] == " ":
                    word = self.letters[32] + word
                found = [t.id for t in self.model.tokenize(word)]
            else:
                found = self._ids(piece)
            ids = array(self.typecode, found).tobytes()
        if len(piece) <= KEPT_LENGTH:
            self[piece] = ids
        return ids

    def pieces(self, text: str) -> list[str]:
        if self.drops_blanks:
            return text.replace("\n", " ").split(" ")
        if "  " in text or "\n\n" in text or " \n" in text or "\n " in text or _RARE_SPACE.search(text):
            return _BEFORE_WORD.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as bytes of ``dtype``; null gives none."""
        if not text:
            return b""
        if len(self) > KEPT_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, self.pieces(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process and file."""
    return PieceEncoder(path)


def default_tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
