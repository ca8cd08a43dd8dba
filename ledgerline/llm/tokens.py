"""Token ids of whole texts from a tokenizer file.

Two kinds of file are read, both byte-pair encodings in the JSON format of the
``tokenizers`` library: byte-level ones, and ones whose tokens mark word ends.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable
from unicodedata import is_normalized

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words and the separators U+001C to U+001F, which Python counts as white
#: space and Unicode, and so the tokenizers, do not.
_SEPARATOR = re.compile(r"[\x1c-\x1f]")
_WORD = re.compile(r"[\S\x1c-\x1f]+")

#: How byte-level files split a text before they merge bytes.
_BYTE_LEVEL = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
               r"|\s+(?!\S)|\s+")

#: Words whose ids are kept before the older half of them is forgotten.
MEMO_WORDS = 150_000


def tokenizer_definition(path: str | None = None, name: str = "") -> str:
    """The JSON text of a tokenizer file, read once by the caller and sent to the tasks.

    ``path`` is the file, or with ``name`` its folder; by default the folder in
    the environment variable ``TOKENIZER_DIR``.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, name) if name else path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Callable[[str | None], np.ndarray]:
    """A function from a text (null: empty) to its ids as unsigned 32-bit integers.

    The ids are those of the ``tokenizers`` library's ``encode`` without added
    special tokens: a string in the text that is one itself gets its id.
    """
    parts = json.loads(definition)
    special = {token["content"] for token in parts["added_tokens"]}
    fast, library = _fast_encoder(definition, parts, special), Tokenizer.from_str(definition)

    def encode(text: str | None) -> np.ndarray:
        if text and any(token in text for token in special):
            return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)
        return fast(text)

    return encode


def _fast_encoder(definition: str, parts: dict, special: set[str]) -> Callable[[str | None], np.ndarray]:
    """The same ids for texts without special tokens, in less time."""
    if parts["model"].get("end_of_word_suffix"):
        ids_of = _Words(definition).__getitem__
        return lambda text: np.frombuffer(b"".join(map(ids_of, _words(text or ""))), np.uint32)
    to_byte = {char: byte for byte, char in _byte_characters().items()}
    ranks = {bytes(map(to_byte.__getitem__, map(ord, token))): rank
             for token, rank in parts["model"]["vocab"].items() if token not in special}
    # The same merges and ids as the tokenizers library, several times as fast.
    encode = tiktoken.Encoding("byte-level", pat_str=_BYTE_LEVEL, mergeable_ranks=ranks,
                               special_tokens={}).encode_ordinary
    return lambda text: np.array(encode(text or ""), np.uint32)


def _words(text: str) -> list[str]:
    return _WORD.findall(text) if _SEPARATOR.search(text) else text.split()


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in vocabularies: itself if printable."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class _Words(dict):
    """The packed ids of words, encoded by the tokenizers library when first asked for.

    No token spans two words, or a run of letters and the punctuation after it,
    so a text's ids are those of its words in a row.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        self._encode, self._merge = tokenizer.encode, tokenizer.model.tokenize
        self._characters = _byte_characters()
        self._older: dict[str, bytes] = {}

    def _ids(self, word: str) -> bytes:
        lower = word.lower()
        if lower.isalpha() and "Σ" not in word and is_normalized("NFC", word):
            # Only letters: lower case is all that comes before the merges.  A
            # capital sigma is left to the library: Python's depends on its place.
            spelt = lower.encode().decode("latin-1").translate(self._characters)
            return array("I", [token.id for token in self._merge(spelt)]).tobytes()
        if word[-1] in ",.!?;:" and word[:-1].isalpha():
            return self[word[:-1]] + self[word[-1]]
        return array("I", self._encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word) or self._ids(word)
        if len(self) >= MEMO_WORDS:
            self._older = dict(self)
            self.clear()
        self[word] = ids
        return ids
