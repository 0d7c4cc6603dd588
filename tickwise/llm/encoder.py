"""Whole-text encoding with a BPE tokenizer file, cached by word.

The two kinds of vocabulary supported split a text before every single space
or line break, so the ids of a text are the ids of its pieces in order.
Frequent pieces are then encoded once per worker instead of once per
occurrence.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Pieces in each of a worker's two memories, about 100 MB each.
REMEMBERED = 500_000

#: Letters and the ASCII marks after them.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
#: Longer runs of white space, or two before the end or a special token, share tokens across a cut.
_UNSAFE = re.compile(r"\s\s(?:\s|$|<\|)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` or the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder(dict):
    """Maps a piece to its ids as little-endian unsigned 32-bit integers.

    When the memory is full it becomes the old one, whose pieces are only
    taken over if they occur again.
    """

    def __init__(self, path: str):
        super().__init__()
        self.old: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.marks = lru_cache(maxsize=10_000)(self._ids)
        self.keeps_spaces = self._ids(" a") != self._ids("a")
        self.lead = " " if self.keeps_spaces else ""
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [c for c in map(chr, range(65, 256)) if _WORD.fullmatch(c)] + [" "]
        self.letters = {ord(c): level.pre_tokenize_str(c if self.keeps_spaces else c.lower())[0][0] for c in letters}

    def _ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _piece(self, piece: str) -> bytes:
        word = _WORD.fullmatch(piece)
        if not word:
            return self._ids(piece if piece[:1] == "\n" else self.lead + piece)
        if word[2]:
            return self[word[1]] + self.marks(word[2])
        # One pre-token: straight to the merge rules.
        found = [t.id for t in self.model.tokenize((self.lead + piece).translate(self.letters))]
        return struct.pack(f"<{len(found)}I", *found)

    def __missing__(self, piece: str) -> bytes:
        ids = self.old.get(piece)
        if ids is None:
            ids = self._piece(piece)
        if len(self) >= REMEMBERED:
            self.old = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, as the library gives them without adding special tokens; none for null."""
        if not text:
            return b""
        if not self.keeps_spaces:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if _UNSAFE.search(text):
            return self._ids(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file."""
    return TextEncoder(path)
