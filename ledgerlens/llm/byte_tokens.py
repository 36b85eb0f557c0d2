"""Token ids of whole texts for byte-level BPE vocabularies, with a cache over blank-delimited pieces.

In such a vocabulary every token boundary test stops at a single blank between two non-blank characters:
the blank always opens the next pre-token. A text can therefore be cut there, and each piece be encoded once
per worker instead of once per occurrence.
"""

from __future__ import annotations

import os
import re
from sys import getsizeof

import numpy as np

from ledgerlens.llm.tables import kept_by_stage


def load_tokenizer(path: str):
    """A tokenizer file without truncation or padding, on one thread (Spark runs one task per core)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")


def cut_pieces(text: str) -> list[str]:
    """The text's pieces; every one but the first follows a blank or starts with its line end.

    The quick cut also separates single line ends, which are boundaries too. It holds if all white space is
    single blanks and line ends between words; other texts are cut at their single blanks only.
    """
    pieces, words = text.replace("\n", " \n").split(" "), text.split()
    # one white-space character between any two words, and as many blanks and line ends: there is no other white space
    quick = len(words) == len(pieces) and len(" ".join(words)) == len(text)
    return pieces if quick else SINGLE_BLANK.split(text)


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves, the others in
    order from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


CHARACTERS = byte_characters()
CLOSING = ".,;:!?"


class PieceCache(dict):
    """Maps a piece (as cut above, not the first of its text) to a value made from its token ids.

    `frequent` holds values known beforehand. Of the others, those used last are kept: at least `limit` bytes of them and at
    most twice as much, so memory stays bounded whatever the texts hold.
    """

    ENTRY_BYTES = 100  # its place in the dict

    def __init__(self, tokenizer, value, limit: int = 48 << 20):
        super().__init__()
        self.tokenizer, self.model, self.value, self.limit = tokenizer, tokenizer.model, value, limit
        self.size = 0
        self.frequent: dict = {}
        self.older: dict = {}

    def encode(self, text: str):
        return self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_piece(self, piece: str):
        """A word, perhaps with closing punctuation, is one or two pre-tokens and goes to the merges directly."""
        word = piece.rstrip(CLOSING)
        if not word.isalpha():
            return self.encode(piece if piece[0] == "\n" else " " + piece)
        ids = [t.id for t in self.model.tokenize((" " + word).encode().decode("latin-1").translate(CHARACTERS))]
        if len(word) < len(piece):
            ids += [t.id for t in self.model.tokenize(piece[len(word):])]
        return self.value(ids)

    def __missing__(self, piece: str):
        found = self.frequent.get(piece) or self.older.get(piece)
        if found is None:
            found = self.encode_piece(piece)
        if self.size >= self.limit:
            self.older = dict(self)
            self.clear()
            self.size = 0
        self.size += self.ENTRY_BYTES + getsizeof(piece) + getsizeof(found)
        self[piece] = found
        return found

    def of_text(self, text: str) -> list:
        """The values of the text's pieces in order."""
        if not text:
            return []
        pieces = cut_pieces(text)
        return [self.encode(pieces[0]), *map(self.__getitem__, pieces[1:])]


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


def worker_cache(tokenizer_file: str, value) -> PieceCache:
    """The cache of this Python worker, which later tasks of the same stage find filled."""
    return kept_by_stage((tokenizer_file, value), lambda: PieceCache(load_tokenizer(tokenizer_file), value))
