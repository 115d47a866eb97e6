"""Learned quality score from statistics of a text.

Random Fourier features approximate a Gaussian kernel over a dozen document statistics.  Every
partition sums its share of the normal equations, Spark adds them up, and one small ridge system
gives the weights.  Isotonic regression then turns raw scores into calibrated probabilities.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.llm.frames import keep_rows, map_rows, text_bytes
from trackscope.llm.quality_rules import ASCII, LOWER, SYMBOLS, UNSPACED, UPPER, WHITE_SPACE, capitals_and_letters, share
from trackscope.session import cut_lineage

FEATURES = 12
FOURIER = 160
SCALE = 3.0
RIDGE = 1e-3
STEPS = 500
#: Labelled texts that a script needs before texts in it are rejected by their score.
LEAST_PER_SCRIPT = 20


def statistics(text: bytes) -> list[float]:
    """Twelve statistics of a text, each roughly between 0 and 1, that mean the same in every script."""
    words = text.split()
    characters = text if text.isascii() else text.decode()
    solid = max(1, len(characters) - text.count(b" ") - text.count(b"\n"))
    # scripts without spaces have about two characters a word
    n = max(1, len(words) + (len(UNSPACED.findall(characters)) // 2 if isinstance(characters, str) else 0))
    capitals, letters = capitals_and_letters(text)
    lines = text.split(b"\n")
    return [
        math.log1p(n) / 10,
        min(1.0, solid / n / 20),
        min(1.0, len(set(words)) / max(1, len(words)) ** 0.8),
        capitals / max(1, letters),
        letters / solid,
        min(1.0, 3 * share(text, SYMBOLS)),
        min(1.0, 5 * share(text, b"!?")),
        min(1.0, 5 * share(text, b"0123456789")),
        min(1.0, 5 * share(text, b".,;:")),
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        share(text, WHITE_SPACE),
    ]


def script(text: bytes) -> str:
    """The script of most letters of a text, such as LATIN, CYRILLIC or CJK; LATIN if it has none."""
    others = text.translate(None, ASCII).decode()
    if len(others) <= len(text) - len(text.translate(None, UPPER + LOWER)):
        return "LATIN"
    scripts: Counter[str] = Counter()
    for character, times in Counter(others).items():
        if character.isalpha():
            scripts[unicodedata.name(character, "LATIN").split()[0]] += times
    return max(scripts, key=lambda s: (scripts[s], s), default="LATIN")


@dataclass(frozen=True)
class QualityModel:
    """Weights on random Fourier features and the calibration curve of their raw scores.

    ``scripts`` names those with enough labelled texts to reject others by.
    """

    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray
    scripts: frozenset[str] = frozenset()

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated scores between 0 and 1 for rows of statistics."""
        return np.interp(fourier(rows, self.directions, self.phases) @ self.weights, self.raw, self.calibrated)

    def score_texts(self, texts: list[bytes]) -> np.ndarray:
        return self.score(np.array([statistics(t) for t in texts]).reshape(-1, FEATURES))

    def accepts(self, texts: list[bytes], accept: float) -> list[bool]:
        """Whether each text scores well enough or is in a script that the labels don't cover."""
        return [good or script(t) not in self.scripts for t, good in zip(texts, self.score_texts(texts) >= accept)]


def fourier(rows: np.ndarray, directions: np.ndarray, phases: np.ndarray) -> np.ndarray:
    """Random Fourier features of rows of statistics, with a constant one in front."""
    waves = np.cos(rows @ directions + phases) * math.sqrt(2 / len(phases))
    return np.column_stack([np.ones(len(rows)), waves])


def isotonic(scores: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Closest non-decreasing values to ``scores``, by pooling neighbours that break the order."""
    pools: list[list[float]] = []
    for value, weight in zip(scores, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            pools[-1] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.concatenate([np.full(n, v) for v, _, n in pools]) if pools else np.zeros(0)


def fit(docs: DataFrame, labels: DataFrame, seed: int = 7) -> QualityModel:
    """Learn from all documents that ``labels`` (``doc_id, quality``) marks 0 or 1.

    Null labels are ignored and a document labelled twice counts as good if either label says so.
    Only sums over the labelled rows reach the Spark driver: one number per pair of features and
    one row per step of the raw score.  Without labels every score is one half.
    """
    rng = np.random.default_rng(seed)
    directions = rng.normal(scale=SCALE, size=(FEATURES, FOURIER))
    phases = rng.uniform(0, 2 * math.pi, FOURIER)

    def describe(ids, texts):
        return [ids, [script(t) for t in texts], [np.array(statistics(t)).tobytes() for t in texts]]

    marks = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    told = map_rows(docs.select("doc_id", text_bytes()), "doc_id long, script string, facts binary", describe)
    judged = cut_lineage(told.join(marks, "doc_id").select("script", "facts", "quality"))
    known = judged.groupBy("script").count().where(F.col("count") >= LEAST_PER_SCRIPT)
    scripts = frozenset(r["script"] for r in known.collect())
    told = judged.select("facts", "quality")

    size = FOURIER + 1
    upper = np.triu_indices(size)

    def sums(facts, quality):
        x = fourier(np.frombuffer(b"".join(facts)).reshape(-1, FEATURES), directions, phases)
        cells = np.concatenate([(x.T @ x)[upper], x.T @ np.array(quality, float)])
        return [range(len(cells)), cells]

    total = map_rows(told, "cell int, value double", sums).groupBy("cell").agg(F.sum("value").alias("value"))
    cells = np.zeros(len(upper[0]) + size)
    for row in total.collect():
        cells[row["cell"]] = row["value"]
    normal = np.zeros((size, size))
    normal[upper] = cells[: len(upper[0])]
    normal += np.triu(normal, 1).T
    count = normal[0, 0]
    if not count:
        return QualityModel(directions, phases, np.zeros(size), np.array([0.0]), np.array([0.5]))
    weights = np.linalg.solve(normal + RIDGE * count * np.eye(size) / size, cells[len(upper[0]) :])

    def steps(facts, quality):
        x = fourier(np.frombuffer(b"".join(facts)).reshape(-1, FEATURES), directions, phases)
        return [np.round(np.clip(x @ weights, -1, 2) * STEPS).astype(int), quality]

    curve = map_rows(told, "step int, quality int", steps).groupBy("step").agg(F.avg("quality").alias("good"), F.count("*").alias("n"))
    found = np.array([(r["step"], r["good"], r["n"]) for r in curve.orderBy("step").collect()], float)
    return QualityModel(directions, phases, weights, found[:, 0] / STEPS, isotonic(found[:, 1], found[:, 2]), scripts)


def score(docs: DataFrame, model: QualityModel, accept: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted`` for every document; null texts are scored as empty ones."""

    def work(ids, texts):
        scores = model.score_texts(texts)
        return [ids, scores, (scores >= accept).astype(int)]

    return map_rows(docs.select("doc_id", text_bytes()), "doc_id long, score double, predicted int", work)


def keep_good(docs: DataFrame, model: QualityModel, accept: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score below ``accept``, all columns kept.

    Texts in a script with too few labelled ones stay, as nothing tells what is good there.
    """
    return keep_rows(docs, "text", lambda texts: model.accepts(texts, accept))
