"""BPE encoding and decoding with a deterministic automaton compiled from the merges.

At first the automaton's tokens are the byte symbols, and any may follow any other.  Each merge, in order
of rank, adds a gadget: the merged token takes the arcs into the left token and the arcs out of the
right one, while the arc that led from left to right is cut.  The paths left in the end are exactly
the encodings that merging would give, so every beginning of a word has one path.

That makes the automaton deterministic over symbols, too.  A state knows the symbols read last, as
far as a token may still go on from them, and the token that each of their beginnings ends with.  The
next symbol then settles the token that ends there, and no step is ever taken back.  Written out for all
49,000 tokens, arcs and states would fill gigabytes, so each transition enters the table when a text
first needs it.
"""

from __future__ import annotations

import hashlib
from array import array
from functools import lru_cache
from struct import pack
from sys import byteorder

import numpy as np
from pyspark.sql import DataFrame

from trackscope.llm.frames import Memo, map_rows, text_bytes
from trackscope.llm.word_bpe import WORD_END, WordVocabulary, default_vocabulary, vocabulary

MOST_STATES = 200_000
IDS_AT_ONCE = 1_000_000


class State(dict):
    """A row of the transition table: the next state for each symbol.

    It knows what was ``read`` last, the tokens that end before and after each of these symbols, the ``last``
    of them, and which token each symbol would end a word with (``final``).
    """

    __slots__ = ("automaton", "read", "tokens", "last", "final")

    def __init__(self, automaton: MergeAutomaton, read: str, tokens: tuple[int | None, ...]):
        self.automaton, self.read, self.tokens, self.last = automaton, read, tokens, tokens[-1]
        self.final: dict[str, int] = {}

    def __missing__(self, symbol: str) -> State:
        following = self[symbol] = self.automaton.step(self, symbol)
        return following


class MergeAutomaton:
    """Arcs join tokens that merging leaves side by side; states and their transitions read symbols."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]]):
        self.left = list(range(len(ids)))
        self.right = list(range(len(ids)))
        self.made = [-1] * len(ids)
        self.cut: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(merges):
            self._add_gadget(ids[a], ids[b], ids[a + b], rank)
        self.labels = {i: token for token, i in ids.items()}
        self.inner, self.final = self._spell(ids)
        self.sizes = {i: len(spelled) for found in (self.inner, self.final) for spelled, i in found.items() if i is not None}
        self.arcs = Memo(self._arc, 1_000_000)
        self._clear_table()

    def _add_gadget(self, left: int, right: int, merged: int, rank: int) -> None:
        self.left[merged], self.right[merged], self.made[merged] = left, right, rank
        self.cut[left, right] = rank

    @staticmethod
    def _spell(ids: dict[str, int]) -> tuple[dict[str, int | None], dict[str, int]]:
        """Tokens by spelling, inside a word and at its end.

        The first also holds the beginnings of all tokens, with None where they are no token.
        """
        final = {t.removesuffix(WORD_END): i for t, i in ids.items() if t.endswith(WORD_END) and t != WORD_END}
        inner: dict[str, int | None] = {t: i for t, i in ids.items() if not t.endswith(WORD_END) or t == WORD_END}
        for token in [*final, *inner]:
            for n in range(1, len(token) + 1):
                inner.setdefault(token[:n], None)
        return inner, final

    def _arc(self, pair: tuple[int, int]) -> bool:
        """Whether the arc exists: follow it back through the gadgets that copied it.

        A gadget copies the arcs into its left token after its own cut and the arcs out of its
        right token before it.  This matters for pairs of one token: ``aaa`` becomes ``aa a``.
        """
        state, token = pair
        now = len(self.cut)
        while True:
            if self.cut.get((state, token), now) < now:
                return False
            if self.made[state] < 0 and self.made[token] < 0:
                return True
            if self.made[token] > self.made[state]:
                now, token = min(now, self.made[token] + 1), self.left[token]
            else:
                now, state = self.made[state], self.right[state]

    def _clear_table(self) -> None:
        self.start = State(self, "", (None,))
        self.states = {(self.start.read, self.start.tokens): self.start}

    def _last_token(self, read: str, tokens: tuple[int | None, ...], spelled: dict[str, int | None]) -> int:
        """The token that ends here: the one with an arc from the token that ends where it begins."""
        for at, before in enumerate(tokens):
            token = spelled.get(read[at:])
            if token is not None and (before is None or self.arcs[before, token]):
                return token
        raise ValueError(f"the vocabulary has no token for {read[-1]!r}")

    def step(self, state: State, symbol: str) -> State:
        """Work out where a symbol leads from a state.  The table starts anew once it is very large."""
        if len(self.states) >= MOST_STATES:
            self._clear_table()
            self.arcs.trim()
        read = state.read + symbol
        tokens = (*state.tokens, self._last_token(read, state.tokens, self.inner))
        at = 0
        while read[at:] not in self.inner:
            at += 1
        key = read[at:], tokens[at:]
        if key not in self.states:
            self.states[key] = State(self, *key)
        return self.states[key]

    def encode(self, word: str) -> array:
        """Token ids of a word given as byte symbols, without its word-end mark."""
        state, ends = self.start, array("I")
        for symbol in word[:-1]:
            state = state[symbol]
            ends.append(state.last)
        last = state.final.get(word[-1])
        if last is None:
            last = state.final[word[-1]] = self._last_token(state.read + word[-1], state.tokens, self.final)
        ids, place = array("I", [last]), len(word) - self.sizes[last]
        while place:
            ids.append(ends[place - 1])
            place -= self.sizes[ids[-1]]
        ids.reverse()
        return ids


class Codec:
    """Encodes and decodes whole texts, remembering the white-space separated chunks seen."""

    def __init__(self, words: WordVocabulary):
        self.words = words
        self.automaton = MergeAutomaton(words.ids, words.merges)
        self.labels = self.automaton.labels | {i: token for token, i in words.special.items()}
        self.chunks = Memo(self._encode_chunk, 200_000)
        self.seen = Memo(self._encode_word, 200_000)

    def _encode_word(self, word: str) -> bytes:
        ids = self.automaton.encode(word.encode().decode("latin-1").translate(self.words.symbol))
        if byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def _encode_chunk(self, chunk: bytes) -> bytes:
        if chunk[:2] == b"<|" and (special := self.words.special.get(chunk.decode())) is not None:
            return pack("<I", special)
        return b"".join(map(self.seen.__getitem__, self.words.words(chunk)))

    def encode(self, text: bytes) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        self.chunks.trim()
        self.seen.trim()
        return b"".join(map(self.chunks.__getitem__, self.words.chunks(text)))

    def decode(self, ids: bytes) -> str:
        """Labels of the ids, with spaces between them."""
        found = np.frombuffer(ids, "<u4")
        parts = (found[at : at + IDS_AT_ONCE].tolist() for at in range(0, len(found), IDS_AT_ONCE))
        return " ".join(" ".join(map(self.labels.__getitem__, part)) for part in parts)


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(vocabulary(path))


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, ids`` (little-endian unsigned 32-bit integers) for every document (``doc_id, text``).

    Null texts count as empty and have no ids; repeated rows are encoded once each.  ``path`` is a
    word-end BPE vocabulary file; by default the one in the folder TOKENIZER_DIR.
    """
    path = path or default_vocabulary()
    return map_rows(docs.select("doc_id", text_bytes()), "doc_id long, ids binary", lambda doc, texts: [doc, [codec(path).encode(t) for t in texts]])


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, ids, text`` for rows of :func:`encode`; the text is lower case, in byte symbols."""
    path = path or default_vocabulary()
    return map_rows(encoded.select("doc_id", "ids"), "doc_id long, ids binary, text string", lambda doc, ids: [doc, ids, [codec(path).decode(i) for i in ids]])


def digest_round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document, to compare encoders by."""
    path = path or default_vocabulary()

    def work(doc_ids, texts):
        rows = []
        for doc_id, text in zip(doc_ids, texts):
            ids = codec(path).encode(text)
            decoded = codec(path).decode(ids).encode()
            rows.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return list(zip(*rows))

    return map_rows(docs.select("doc_id", text_bytes()), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", work)
