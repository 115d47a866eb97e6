"""Small document tables for the corpus operators."""

from __future__ import annotations

import os

import pytest

ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "a",
    "aaaaaaa",
    "word " * 30_000,
    "x" * 20_000,
    "don't  we'll I'M\n\n\n  ok   ",
    "ΑΣ ΟΔΥΣΣΕΥΣ İstanbul ½ ²³ ⅷ éte ́x",
    "<|endoftext|>hi <|startoftext|>",
    "\x1cfoo\x1dbar \x85a　b c",
    "日本語のテキスト 한국어 😀😀",
    "12 345 --- !!!",
]


@pytest.fixture(scope="session")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, each twice, with extra columns named like results of the operators."""
    rows = [(i, text, "en", i, "x") for i, text in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept long, digest string").cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
