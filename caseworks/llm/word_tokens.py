"""Token ids by a lower-case, white-space-dropping ``tokenizers`` vocabulary.

Such a vocabulary cuts text into runs of letters, single digits and runs of
other characters before it merges bytes, so the ids of a text are those of its
words put together. Words repeat far more than texts do: their ids are kept.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable

_LETTERS = re.compile("[a-zß-öø-ÿ]+")
_LETTERS_AND_MARK = re.compile('[a-zß-öø-ÿ]+[].,;:!?)}"]')


class _WordIds(dict):
    """Word to its ids, as little-endian unsigned 32-bit integers; encodes a word when first asked."""

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_buffer(definition)
        self._model = self._tokenizer.model
        self._as_piece = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _LETTERS.fullmatch(text):  # one piece already, which the model takes as it is
            piece = text if text.isascii() else self._as_piece(text)[0][0]
            ids = b"".join([token.id.to_bytes(4, "little") for token in self._model.tokenize(piece)])
        elif _LETTERS_AND_MARK.fullmatch(text):
            return self[word[:-1]] + self[word[-1:]]
        else:
            ids = b"".join([i.to_bytes(4, "little") for i in self._tokenizer.encode(text, add_special_tokens=False).ids])
        self[word] = ids
        return ids


class WordTokens:
    """Encodes texts, keeping the ids of about ``room`` words between calls."""

    def __init__(self, definition: bytes, room: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self._ids = _WordIds(definition)
        self._room = room

    def encode(self, texts: Iterable[bytes | None]) -> list[bytes]:
        """The ids of each UTF-8 text (null: none) as little-endian unsigned 32-bit integers."""
        ids = self._ids.__getitem__
        out = []
        for text in texts:
            while len(self._ids) > self._room:
                self._ids.popitem()  # the newest: frequent words were met early
            text = text or b""
            # The vocabulary ignores case, but special tokens such as <|endoftext|> do not.
            out.append(b"".join(map(ids, (text if b"<|" in text else text.lower()).split())))
        return out


@functools.lru_cache(maxsize=1)
def word_tokens(definition: bytes) -> WordTokens:
    """One encoder for all tasks that a Python worker runs."""
    return WordTokens(definition)
