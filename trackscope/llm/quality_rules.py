"""Rule-based quality filter: a short-circuit cascade of cheap tests on whole texts.

Every text gets a few base measures, which settle very short and very repetitive ones.  The others
go through a cascade of rules that stops at the first rejection.  What each rule costs and how much
it rejects is measured on a sample, and the rules run in order of rejections per second.  The order
changes the time that the cascade takes, never its verdict.
"""

from __future__ import annotations

import re
import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from operator import eq
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.llm.frames import keep_rows, map_rows, text_bytes

SYMBOLS = b"[#*$%&|<>]"
WHITE_SPACE = b" \t\n\v\f\r"
UPPER = string.ascii_uppercase.encode()
LOWER = string.ascii_lowercase.encode()
ASCII = bytes(range(128))
#: Thai, Lao, Burmese, Khmer, kana and Chinese characters: their scripts put no spaces between words.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
WINDOW = 5


class Measures(NamedTuple):
    """Base measures of a text; words are runs of anything but ASCII white space."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def failed(self) -> bool:
        return self.n_words < 10 or 100 * self.n_repeat_words > 20 * self.n_words


class Rule(NamedTuple):
    name: str
    rejects: Callable[[bytes, list[bytes]], bool]


def measure(text: bytes, words: list[bytes]) -> Measures:
    solid = text.translate(None, WHITE_SPACE)
    continuing = 0 if solid.isascii() else len(solid) - len(solid.decode())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return Measures(
        len(words),
        len(solid) - continuing,
        len(solid) - len(solid.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in five-word windows that occur at least twice, the first included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def share(text: bytes, characters: bytes) -> float:
    return 1 - len(text.translate(None, characters)) / max(1, len(text))


def capitals_and_letters(text: bytes) -> tuple[int, int]:
    """How many capitals and how many letters of any script a text has."""
    capitals, letters = (len(text) - len(text.translate(None, x)) for x in (UPPER, UPPER + LOWER))
    for character, times in Counter(text.translate(None, ASCII).decode()).items():
        if character.isalpha():
            letters += times
            capitals += times * character.isupper()
    return capitals, letters


def _mostly_capitals(text: bytes, words: list[bytes]) -> bool:
    """Whether capitals are more than half of all letters; many scripts have letters without case."""
    capitals, letters = capitals_and_letters(text)
    return 2 * capitals > letters


def _odd_word_length(text: bytes, words: list[bytes]) -> bool:
    """Whether words have under 2 or over 30 characters on average; an unspaced script is never too short or long."""
    solid = text.translate(None, WHITE_SPACE)
    if solid.isascii():
        return not 2 * len(words) <= len(solid) <= 30 * len(words)
    characters = solid.decode()
    unspaced = len(UNSPACED.findall(characters))
    return len(characters) + unspaced < 2 * len(words) or len(characters) - unspaced > 30 * len(words)


def _repeats_lines(text: bytes, words: list[bytes]) -> bool:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return 10 * (len(lines) - len(set(lines))) > 3 * len(lines)


def _trails_off(text: bytes, words: list[bytes]) -> bool:
    lines = [line.rstrip() for line in text.split(b"\n") if line.strip()]
    return len(lines) > 2 and 10 * sum(x.endswith((b"...", "…".encode())) for x in lines) > 3 * len(lines)


def _lists_only(text: bytes, words: list[bytes]) -> bool:
    lines = [line.lstrip() for line in text.split(b"\n") if line.strip()]
    return len(lines) > 2 and 10 * sum(x.startswith((b"- ", b"* ", "•".encode())) for x in lines) > 9 * len(lines)


RULES = (
    Rule("more than one symbol for ten words", lambda t, w: 10 * share(t, SYMBOLS) * len(t) > len(w)),
    Rule("mostly capitals", _mostly_capitals),
    Rule("mean word length outside 2 to 30 characters", _odd_word_length),
    Rule("more than three tenths of the lines repeat", _repeats_lines),
    Rule("more than three tenths of the lines trail off", _trails_off),
    Rule("more than nine tenths of the lines are list items", _lists_only),
    Rule("a fifth of the words repeat the word before", lambda t, w: 5 * sum(map(eq, w, w[1:])) >= len(w)),
    Rule("one word makes up three tenths", lambda t, w: 10 * max(Counter(w).values()) > 3 * len(w)),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> list[int]:
    """Positions of ``rules``, best first, by rejections per second on about ``sample_rows`` texts.

    Texts that fail the base test never reach the rules, so they don't count here either.
    """
    rows = docs.count()
    sample = docs.sample(fraction=min(1.0, sample_rows / max(1, rows)), seed=1)

    def trial(texts):
        split = [(t, w) for t in texts if not measure(t, w := t.split()).failed]
        costs, rejected = [], []
        for rule in rules:
            start = time.perf_counter()
            rejected.append(sum(rule.rejects(t, w) for t, w in split))
            costs.append(time.perf_counter() - start)
        return [list(range(len(rules))), costs, rejected]

    tried = map_rows(sample.select(text_bytes()), "rule int, seconds double, rejected long", trial)
    found = {r["rule"]: r["per_second"] for r in tried.groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("per_second")).collect()}
    return sorted(range(len(rules)), key=lambda i: -(found.get(i) or 0.0))


def passes(text: bytes, words: list[bytes], cascade: Sequence[Rule]) -> bool:
    return not any(rule.rejects(text, words) for rule in cascade)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> DataFrame:
    """Measures and verdict for every document (``doc_id, text``; other columns are ignored).

    Null and empty texts have no words and fail the base test.  Repeated rows are judged alike.
    """
    cascade = [rules[i] for i in order_rules(docs, rules, sample_rows)]

    def work(ids, texts):
        rows = []
        for doc_id, text in zip(ids, texts):
            words = text.split()
            found = measure(text, words)
            rows.append((doc_id, *found, found.failed, not found.failed and passes(text, words, cascade)))
        return list(zip(*rows))

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    return map_rows(docs.select("doc_id", text_bytes()), schema, work)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> DataFrame:
    """``docs`` without the documents that the rules reject, all columns kept."""
    cascade = [rules[i] for i in order_rules(docs, rules, sample_rows)]

    def keep(texts):
        split = ((t, t.split()) for t in texts)
        return [not measure(t, w).failed and passes(t, w, cascade) for t, w in split]

    return keep_rows(docs, "text", keep)
