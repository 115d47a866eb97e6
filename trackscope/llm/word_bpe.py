"""Splitting texts into the words that a word-end BPE vocabulary encodes one by one.

The vocabulary works on lower-case words in Unicode form NFC, written in bytes; the last symbol of a
word carries a word-end mark.  White space never reaches it.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import regex

WORD_END = "</w>"
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordVocabulary:
    """Token ids, merges in order of rank, and byte symbols of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.ids: dict[str, int] = stored["model"]["vocab"]
        self.merges: list[tuple[str, str]] = [tuple(m) for m in stored["model"]["merges"]]
        self.special: dict[str, int] = {x["content"]: x["id"] for x in stored["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = iter(range(256, 512))
        self.symbol = {b: chr(b) if b in printable else chr(next(hidden)) for b in range(256)}
        self._special = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None

    def chunks(self, text: bytes) -> list[bytes]:
        """White-space separated chunks of a text; special tokens become chunks of their own."""
        if b"<|" not in text or self._special is None:
            return text.split()
        found = []
        for part in self._special.split(text.decode()):
            found += [part.encode()] if part in self.special else part.encode().split()
        return found

    def words(self, chunk: bytes) -> list[str]:
        """Normalised words of a chunk.  Capital sigma is lower-cased alike in every position."""
        plain = unicodedata.normalize("NFC", chunk.decode()).replace("Σ", "σ").lower()
        return SPLIT.findall(plain)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> WordVocabulary:
    return WordVocabulary(path)
