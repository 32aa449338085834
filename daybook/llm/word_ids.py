"""Token ids of texts, word by word."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterable

from tokenizers import Tokenizer

# Distinct words whose ids a task remembers, about 90 MB.
WORDS_HELD = 650_000

# Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


# Signs that end words and never join the letters before them. An apostrophe can, as in "it's".
_FINAL_SIGNS = string.punctuation.replace("'", "")


class WordIds(dict[bytes, bytes]):
    """Ids by a byte-level tokenizer with word ends, which never joins words across white space.

    It must read texts in lower case and part letters from what follows. Each word's ids, as unsigned
    32-bit numbers, are found when first asked for and remembered, as most texts repeat their words.
    """

    def __init__(self, path: str, held: int = WORDS_HELD) -> None:
        super().__init__()
        self._held = held
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.size = self._tokenizer.get_vocab_size()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        lower = text.lower()
        stem = lower.rstrip(_FINAL_SIGNS)
        # Latin letters need none of the tokenizer's normalization, so its merges do.
        if not stem.isalpha() or max(stem) >= "\u0250":
            ids = self._whole(text)
        elif (key := stem.encode()) != word:
            ids = self[key]
            if len(stem) < len(lower):
                end = lower[len(stem) :].encode()
                ids += self[end]
        else:
            signs = stem if stem.isascii() else word.decode("latin-1").translate(_BYTE_SIGNS)
            ids = array("I", [token.id for token in self._model.tokenize(signs)]).tobytes()
        self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of(self, words: Iterable[bytes]) -> list[bytes]:
        """The ids of each word."""
        if len(self) > self._held:
            self.clear()
        return [*map(self.__getitem__, words)]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text."""
        return [b"".join(self.of(text.encode().split())) for text in texts]
