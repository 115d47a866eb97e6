"""Counting the tokens of texts by merging the words of a batch all at once.

The words that a batch brings new are laid end to end in one array of symbols.  In every step each
word merges the pair of lowest rank that it still holds, all of them in the same few array
operations, until no word has a pair left to merge.  What survives is counted, not decoded.

Memory is bounded by bytes: so many symbols are merged at once and no more.  Very long words are merged in
pieces that overlap.  Where two pieces agree on a token, the word has it too, and the tokens before it come
from the first piece and those after it from the second.  Where they agree on none, longer pieces are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from trackscope.llm.frames import map_rows, text_bytes
from trackscope.llm.word_bpe import WORD_END, WordVocabulary, default_vocabulary, vocabulary

KEPT_CHUNKS = 400_000
LONGEST_KEPT = 200  # bytes of a chunk that is remembered
TEXT_AT_ONCE = 4_000_000
SYMBOLS_AT_ONCE = 1_000_000
PIECE = 128  # symbols of a long word's pieces; a quarter is shared with the next
NEVER = np.iinfo(np.int64).max


class TokenCounter:
    """Token counts of white-space separated chunks under one vocabulary."""

    def __init__(self, words: WordVocabulary):
        self.words = words
        number = words.ids
        pairs = [(number[a] << 32 | number[b], rank, number[a + b]) for rank, (a, b) in enumerate(words.merges)]
        pairs.sort()
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        self.inner = np.array([number[s] for s in words.symbol.values()], np.int64)
        self.final = np.array([number[s + WORD_END] for s in words.symbol.values()], np.int64)
        self.known: dict[bytes, int] = {}

    def count(self, texts: list[bytes]) -> list[int]:
        """Number of tokens of every text."""
        counts: list[int] = []
        for some in _in_batches(texts, TEXT_AT_ONCE):
            if len(self.known) > KEPT_CHUNKS:
                self.known.clear()
            split = [self.words.chunks(t) for t in some]
            new = [c for c in set().union(*split) if c not in self.known]
            found = dict(zip(new, self._count_chunks(new)))
            self.known.update((c, n) for c, n in found.items() if len(c) <= LONGEST_KEPT)
            counts += [sum(found[c] if c in found else self.known[c] for c in chunks) for chunks in split]
        return counts

    def _count_chunks(self, chunks: list[bytes]) -> list[int]:
        words, owner = [], []
        totals = np.zeros(len(chunks), np.int64)
        for i, chunk in enumerate(chunks):
            if chunk[:2] == b"<|" and chunk.decode() in self.words.special:
                totals[i] = 1
                continue
            found = self.words.words(chunk)
            words += found
            owner += [i] * len(found)
        if words:
            np.add.at(totals, owner, self.merge(words))
        return totals.tolist()

    def merge(self, words: list[str]) -> np.ndarray:
        """How many symbols are left of each word after all merges."""
        spelled = [w.encode() for w in words]
        left = np.zeros(len(words), np.int64)
        short = [i for i, word in enumerate(spelled) if len(word) <= PIECE]
        done = 0
        for some in _in_batches([spelled[i] for i in short], SYMBOLS_AT_ONCE):
            word, _ = self._survivors(some, [True] * len(some))
            left[short[done : done + len(some)]] = np.bincount(word, minlength=len(some))
            done += len(some)
        for i, word in enumerate(spelled):
            if len(word) > PIECE:
                left[i] = self._count_long(word)
        return left

    def _count_long(self, word: bytes) -> int:
        """Count the tokens of a long word in pieces, longer ones where some don't agree on any token."""
        piece = PIECE
        while (count := self._count_pieces(word, piece)) is None:
            piece *= 2
        return count

    def _count_pieces(self, word: bytes, size: int) -> int | None:
        shared = size // 4
        starts = range(0, max(1, len(word) - shared), size - shared)
        at_once = max(1, SYMBOLS_AT_ONCE // size)
        total, before = 0, None
        for first in range(0, len(starts), at_once):
            some = starts[first : first + at_once]
            pieces = [word[s : s + size] for s in some]
            owner, place = self._survivors(pieces, [s + size >= len(word) for s in some])
            for start, piece, own in zip(some, pieces, np.split(place, np.searchsorted(owner, np.arange(1, len(some))))):
                bounds = np.append(own, len(piece)) + start
                if before is not None:
                    cut = _common_token(before, bounds)
                    if cut is None:
                        return None
                    total += int(np.searchsorted(before, cut))
                    bounds = bounds[np.searchsorted(bounds, cut) :]
                before = bounds
        return total + len(before) - 1

    def _survivors(self, words: list[bytes], ended: list[bool]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the word, and place in it, of each symbol left after all merges, in order.

        Words that haven't ``ended`` go on elsewhere, so their last symbol has no word-end mark.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        tokens = self.inner[text]
        starts = np.cumsum(lengths) - lengths
        ends = (starts + lengths - 1)[np.array(ended, bool)]
        tokens[ends] = self.final[text[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(text))
        kept = [place[:0]]
        while len(tokens):
            at, rank = self._ranks(tokens, word)
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, firsts), np.diff(firsts, append=len(word)))
            finished = lowest == NEVER
            kept.append(place[finished])
            hit = np.flatnonzero(_every_other(~finished & (rank == lowest)))
            tokens[hit] = self.merged[at[hit]]
            keep = ~finished
            keep[hit + 1] = False
            tokens, word, place = tokens[keep], word[keep], place[keep]
        found = np.sort(np.concatenate(kept))
        owner = np.searchsorted(starts, found, "right") - 1
        return owner, found - starts[owner]

    def _ranks(self, tokens: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the merge table, and rank, of every symbol with the next one of its word."""
        pair = tokens << 32 | np.append(tokens[1:], 0)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        merges = (self.pairs[at] == pair) & (word == np.append(word[1:], -1))
        return at, np.where(merges, self.ranks[at], NEVER)


def _every_other(hit: np.ndarray) -> np.ndarray:
    """In runs of overlapping pairs, such as those of ``aaaa``, keep the first, third and so on."""
    places = np.arange(len(hit))
    before = np.maximum.accumulate(np.where(hit, -1, places))
    return hit & ((places - before) % 2 == 1)


def _in_batches(texts: list[bytes], most: int) -> Iterator[list[bytes]]:
    """The texts in order, in lists that end once they hold ``most`` bytes."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def _common_token(first: np.ndarray, second: np.ndarray) -> int | None:
    """Where a token starts that both pieces have, given the bounds of their tokens."""
    ends = dict(zip(first[:-1].tolist(), first[1:].tolist()))
    return next((start for start, end in zip(second[:-1].tolist(), second[1:].tolist()) if ends.get(start) == end), None)


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(vocabulary(path))


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document (``doc_id, text``).

    Null texts count as empty and have no tokens; repeated rows are counted once each.  ``path`` is
    a word-end BPE vocabulary file; by default the one in the folder TOKENIZER_DIR.
    """
    path = path or default_vocabulary()

    def work(ids, texts):
        counts = counter(path).count(texts)
        return [ids, list(map(len, texts)), counts, [n > limit for n in counts]]

    return map_rows(docs.select("doc_id", text_bytes()), "doc_id long, n_bytes long, n_tokens long, over_limit boolean", work)
