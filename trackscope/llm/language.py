"""Language identification with a small convolutional network over bytes.

The network slides filters of two, three and four bytes over fixed-length windows, keeps each
filter's strongest response in a window and feeds these to a softmax over the languages.  It is
trained in numpy on a bounded sample of labelled texts and applied to every window of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.llm.frames import map_rows, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
PAD = max(WIDTHS) - 1
WINDOWS_AT_ONCE = 2048
UNKNOWN = "und"


def fold(text: bytes) -> bytes:
    """Lower-case a text, so that capitals look like the small letters the network has seen."""
    return text.decode().lower().encode()


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode()))


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts (each with the few bytes after it), their text, and their length.

    Texts are padded with spaces, so no window sees the next text.
    """
    counts = np.array([len(t) // (WINDOW - PAD) + 1 for t in texts])
    padded = b"".join(t.ljust(n * (WINDOW - PAD) + PAD) for t, n in zip(texts, counts))
    starts = np.concatenate([[0], np.cumsum(counts * (WINDOW - PAD) + PAD)[:-1]])
    owner = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[owner] + inside * (WINDOW - PAD)
    rows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(padded, np.uint8), WINDOW)[at]
    sizes = np.array([len(t) for t in texts])[owner] - inside * (WINDOW - PAD)
    return rows, owner, np.clip(sizes, 1, WINDOW - PAD)


@dataclass
class ByteNetwork:
    """Filters by width, offset, byte and number; softmax weights on their strongest responses."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        filters = [rng.normal(scale=0.3, size=(w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        weights = rng.normal(scale=0.1, size=(len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        return cls(languages, filters, weights, np.zeros(len(languages), np.float32))

    def train(self, rows: np.ndarray, wanted: np.ndarray, rng: np.random.Generator, steps: int = 500, batch: int = 64) -> None:
        """Fit all weights with Adam on batches of windows and the number of their language."""
        parts = [*self.filters, self.weights, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(rows), batch)
            for p, g, (m, v) in zip(parts, self._gradients(rows[pick], wanted[pick]), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)

    def _gradients(self, rows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        places = WINDOW - PAD
        best, where = [], []
        for kernel in self.filters:
            response = sum(kernel[o][rows[:, o : o + places]] for o in range(len(kernel)))
            where.append(response.argmax(axis=1))
            best.append(np.take_along_axis(response, where[-1][:, None], 1)[:, 0])
        pooled = np.concatenate(best, axis=1)
        active = np.maximum(pooled, 0)
        slope = softmax(active @ self.weights + self.bias)
        slope[np.arange(len(rows)), wanted] -= 1
        slope /= len(rows)
        back = (slope @ self.weights.T) * (pooled > 0)
        found = []
        for i, kernel in enumerate(self.filters):
            gradient = np.zeros_like(kernel)
            own = back[:, i * FILTERS : (i + 1) * FILTERS]
            for o in range(len(kernel)):
                np.add.at(gradient[o], (np.take_along_axis(rows, where[i] + o, 1), np.arange(FILTERS)), own)
            found.append(gradient)
        return [*found, active.T @ slope, slope.sum(axis=0)]

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses of all filters to every pair of bytes, at a place and two bytes further on."""
        near = np.concatenate([(k[0][:, None] + k[1][None]).reshape(65536, FILTERS) for k in self.filters], axis=1)
        far = np.zeros_like(near)
        for i, kernel in enumerate(self.filters):
            rest = [*kernel[2:], *[np.zeros((256, FILTERS), np.float32)] * 2][:2]
            far[:, i * FILTERS : (i + 1) * FILTERS] = (rest[0][:, None] + rest[1][None]).reshape(65536, FILTERS)
        return near, far

    def predict(self, texts: list[bytes], tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Probability of each language for each text: the mean over its windows by length."""
        rows, owner, sizes = windows(texts)
        near, far = tables
        total = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(rows), WINDOWS_AT_ONCE):
            part = slice(start, start + WINDOWS_AT_ONCE)
            codes = rows[part].T.astype(np.uint16)
            pairs = (codes[:-1] << 8) | codes[1:]
            strongest = np.zeros((pairs.shape[1], near.shape[1]), np.float32)
            for place in range(WINDOW - PAD):
                np.maximum(strongest, near[pairs[place]] + far[pairs[place + 2]], out=strongest)
            logits = strongest @ self.weights + self.bias
            np.add.at(total, owner[part], logits * sizes[part, None])
        return softmax(total / np.bincount(owner, sizes, len(texts))[:, None])


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def spread(count: int, wanted: int) -> list[int]:
    """Up to ``wanted`` places, evenly spaced from the first of ``count`` to the last."""
    return sorted(set(np.linspace(0, count - 1, min(count, wanted)).round().astype(int).tolist()))


def fit(labelled: DataFrame, texts_per_language: int = 500, windows_per_text: int = 4, seed: int = 11) -> ByteNetwork:
    """Train on ``doc_id, lang, text`` rows.

    The sample holds about ``texts_per_language`` texts of every language, drawn by a hash of the
    id, and ``windows_per_text`` windows spread over each whole text.  Only those windows and one
    count per language reach the Spark driver.  Rows without a language or a letter are left out.
    """
    usable = labelled.where("lang is not null")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(2**30)) / 2**30

    def cut(langs, draws, texts):
        out = []
        for lang, drawn, text in zip(langs, draws, texts):
            if drawn * counts[lang] < texts_per_language and has_letter(text):
                rows, _, _ = windows([fold(text)])
                out += [(lang, rows[at].tobytes()) for at in spread(len(rows), windows_per_text)]
        return list(zip(*out))

    sample = map_rows(usable.select("lang", draw, text_bytes()), "lang string, window binary", cut).collect()
    sample.sort()
    languages = sorted({r["lang"] for r in sample})
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(languages or [UNKNOWN], rng)
    if len(languages) > 1:
        by_language = [np.flatnonzero([r["lang"] == x for r in sample]) for x in languages]
        # every language weighs the same, however many texts it has
        most = max(map(len, by_language))
        even = np.concatenate([np.resize(rows, most) for rows in by_language])
        rows = np.frombuffer(b"".join(r["window"] for r in sample), np.uint8).reshape(-1, WINDOW)[even]
        network.train(rows, np.repeat(np.arange(len(languages)), most), rng)
    return network


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document (``doc_id, text``; other columns are ignored).

    Every byte of a text is read.  Texts that are null or hold no letter get ``und`` and score 0;
    repeated rows get the same answer.
    """
    tables: list = []

    def work(ids, texts):
        if not tables:
            tables.append(network.tables())
        chances = network.predict([fold(t) for t in texts], tables[0])
        known = [has_letter(t) for t in texts]
        best = chances.argmax(axis=1)
        names = [network.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        return [ids, names, [float(c[b]) if k else 0.0 for c, b, k in zip(chances, best, known)]]

    return map_rows(docs.select("doc_id", text_bytes()), "doc_id long, lang_pred string, score double", work)
