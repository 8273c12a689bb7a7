"""Token ids of whole texts from public vocabularies, encoding each distinct word once.

Subword tokenizers cut a text at white space before they merge, so the ids of a text
are the ids of its white-space-delimited pieces in order.  Texts repeat most of their
words: a cache from piece to ids, kept per worker process, saves most of the work.  They
also part closing punctuation from a word, so a word is encoded once for all its endings.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from string import ascii_lowercase

import numpy as np

#: The characters that Unicode calls white space.
SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")
_PIECES = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
_NO_SPACE = re.compile("[\x1c-\x1f]")
_IRREGULAR = re.compile(f"[{SPACE}][{SPACE}]|\0")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder`` or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_BLANKS = " \t\n\r\x0b\x0c"
_ENDINGS = ".,;:!?"


def pieces(text: str) -> list[str]:
    """The text cut before each word's leading space and around other white space."""
    if _IRREGULAR.search(text):
        return _PIECES.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class TextEncoder(dict):
    """Encodes texts with a ``tokenizers`` file; maps each piece seen to its ids' bytes.

    At most ``max_pieces`` pieces are remembered; then the cache starts anew.
    """

    def __init__(self, path: str, max_pieces: int = 1_500_000):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.max_pieces = max_pieces
        self.whole = False
        # Whether letter case and spaces around a word make no difference.
        self.folds = self._ids(" Ab ") == self._ids("ab")
        # Whether words of small ASCII letters are merged as they are, without being cut or changed before.
        self.model, cut = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.whole = (self.folds and cut is not None and cut.pre_tokenize_str(ascii_lowercase)
                      == [(ascii_lowercase, (0, len(ascii_lowercase)))]
                      and all(t.special for t in self.tokenizer.get_added_tokens_decoder().values()))

    def _ids(self, text: str) -> bytes:
        if self.whole and text.isascii() and text.isalpha() and text.islower():
            return array("I", [t.id for t in self.model.tokenize(text)]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = piece.strip(_BLANKS).lower() if self.folds and piece.isascii() else piece
        stem = word.rstrip(_ENDINGS)
        if stem != word and stem[-1:].isalnum():
            value = self[stem] + self[word[len(stem):]]
        else:
            value = self._ids(word) if word == piece else self[word]
        self[piece] = value
        return value

    def encode(self, text: str | None, end: int | None = None) -> np.ndarray:
        """The ids of a text (null: none) as little-endian 32-bit integers, then ``end``."""
        if len(self) > self.max_pieces:
            self.clear()
        text = text or ""
        # Only Python takes the characters of ``_NO_SPACE`` for white space.
        own = text.split() if self.folds and not _NO_SPACE.search(text) else pieces(text)
        data = b"".join(map(self.__getitem__, own))
        if end is not None:
            data += end.to_bytes(4, "little")
        return np.frombuffer(data, "<u4")


@lru_cache(maxsize=4)
def text_encoder(path: str, max_pieces: int = 1_500_000) -> TextEncoder:
    """The worker process's encoder for a vocabulary file."""
    return TextEncoder(path, max_pieces)
