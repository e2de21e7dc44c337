"""Token ids of whole texts, with each word encoded once per task."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

# Words a task remembers: about 100 MB. Frequent words come early, so later ones are encoded anew.
REMEMBERED_WORDS = 1 << 19
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xDF, 0xF7), *range(0xF8, 0x100)]))
#: A word of Latin letters, perhaps capitalised, with one punctuation mark at most after it.
PLAIN = re.compile(f"([{LETTERS}{LETTERS.upper().replace('SS', '')}]+)([.,;:!?]?)")


@lru_cache(maxsize=2)
def _load(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


class TextEncoder(dict):
    """Encodes texts with a vocabulary file of the ``tokenizers`` library, adding no special tokens.

    Ids come as bytes, little-endian unsigned 32-bit integers, and are those of
    ``Tokenizer.encode``. Where the vocabulary drops white space, a text's ids
    are those of its words in order, so words are looked up here, and encoded
    only if they are new. Plain lower-case words then go straight to the
    vocabulary's merges, past the patterns that would leave them as they are.
    Whether a vocabulary allows either is tried on examples first.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.tokenizer = _load(path)
        whole = self._whole
        self.by_word = whole("a b\n c") == whole("a") + whole("b") + whole("c")
        bytes_as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): bytes_as_letters.pre_tokenize_str(c)[0][0] for c in LETTERS}
        self.plain = all(self._merged(w.lower()) + whole(".") == whole(w + ".") for w in ("Straße", "ÉTÉ", "the", LETTERS))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, word: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(word.translate(self.letters))])

    def __missing__(self, word: str) -> bytes:
        if self.plain and (parts := PLAIN.fullmatch(word)):
            stem, mark = parts[1].lower(), parts[2]
            if stem == word:
                ids = self._merged(word)
            else:
                ids = self[stem] + (self[mark] if mark else b"")
        else:
            ids = self._whole(word)
        if len(self) < REMEMBERED_WORDS and len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; a null text has none."""
        if not text:
            return b""
        if not self.by_word:
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; its folder defaults to the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
