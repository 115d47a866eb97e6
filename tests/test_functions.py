"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import math
import re
import tempfile
from trackscope.functions.numbers import parse_decimal, parse_integer
from trackscope.functions.text import clean_credit, decade_label, genre_set, list_elements, track_label
from trackscope.operators.clean import CLEAN_COLUMNS, clean_tracks


def test_list_elements_handles_both_quote_styles(spark):
    rows = [("['A', 'B']",), ("[\"O'Day\", 'B']",), ("['Earth, Sea & Air']",), ("[]",), (None,)]
    out = spark.createDataFrame(rows, "t string").select(list_elements("t").alias("e")).collect()
    assert [r.e for r in out] == [["A", "B"], ["O'Day", "B"], ["Earth, Sea & Air"], [], None]


def test_clean_credit(spark):
    rows = [("['A', 'B']",), ("[\"O'Day\", 'B']",), ("['Earth, Sea & Air']",), ("[]",), (None,)]
    out = spark.createDataFrame(rows, "t string").select(clean_credit("t").alias("c")).collect()
    assert [r.c for r in out] == ["A; B", '"ODay"; B', "Earth; Sea & Air", "", None]


def test_genre_set_ignores_order_and_repeats(spark):
    rows = [("['b', 'a']",), ("['a', 'b', 'a']",), ("[]",)]
    out = spark.createDataFrame(rows, "t string").select(genre_set("t").alias("g")).collect()
    assert [r.g for r in out] == ["a|b", "a|b", ""]


def test_integer_parsing(spark):
    rows = [(" 7 ",), ("+5",), ("-0",), ("7.0",), ("True",), ("19xx",), ("",), (None,), ("99999999999999999999",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(parse_integer("t", "bigint").alias("v")).collect()
    assert [r.v for r in out] == [7, 5, 0, None, None, None, None, None, None]
    out_int = df.select(parse_integer("t", "int").alias("v")).collect()
    assert out_int[0].v == 7 and out_int[-1].v is None


def test_decimal_parsing(spark):
    rows = [("0.5",), (" 1.8e-05 ",), ("NaN",), ("nan",), ("0,049",), ("",), (None,), ("-12",), (".5",)]
    out = spark.createDataFrame(rows, "t string").select(parse_decimal("t").alias("v")).collect()
    vals = [r.v for r in out]
    assert vals[0] == 0.5 and vals[1] == 1.8e-05
    assert math.isnan(vals[2]) and math.isnan(vals[3])
    assert vals[4] is None and vals[5] is None and vals[6] is None
    assert vals[7] == -12.0 and vals[8] == 0.5


def test_label_and_decade(spark):
    df = spark.createDataFrame([("A", "x", 1929), (None, "y", 1930), ("B", None, 2020), ("C", "z", None)],
                               "a string, n string, y int")
    out = df.select(track_label("a", "n").alias("l"), decade_label("y").alias("d")).collect()
    assert [r.l for r in out] == ["A - x", None, None, "C - z"]
    assert [r.d for r in out] == ["1920s", "1930s", "2020s", None]


def test_cleaning_generates_functions_that_java_compiles(spark, capsys):
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in CLEAN_COLUMNS))
    raw.write.parquet(path := f"{tempfile.mkdtemp(prefix='trackscope-test-', dir='/tmp')}/raw")
    clean_tracks(spark.read.parquet(path)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert max(sizes, default=0) < 8000
