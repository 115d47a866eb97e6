"""Jobs without an exact answer, checked against brute force: estimates and parsing rules."""

from __future__ import annotations

import math
import os
import re

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from trackscope.functions.numbers import parse_decimal, parse_integer
from trackscope.plans import catalog, quality
from trackscope.plans.reference_sql import CLEAN_CTE


def test_approx_distinct_artists_within_five_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    estimate = catalog.approx_distinct_artists(spark, tables).collect()[0].distinct_artists
    con = duckdb.connect()
    exact = con.sql(
        "SELECT count(DISTINCT e) FROM (SELECT unnest(list_transform(regexp_extract_all(artists, "
        "'''[^'']*''|\"[^\"]*\"'), lambda x: substr(x, 2, length(x) - 2))) AS e "
        f"FROM read_parquet('{tables}/raw_tracks.parquet'))"
    ).fetchall()[0][0]
    assert abs(estimate - exact) <= math.ceil(0.05 * exact)


def test_approximate_quartiles_are_values_near_their_rank(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    approx = {r.column: r for r in quality.describe_tracks(spark, tables).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_tracks AS SELECT * FROM read_parquet('{tables}/raw_tracks.parquet')")
    for column, row in approx.items():
        values = sorted(
            v for (v,) in con.sql(f"WITH {CLEAN_CTE} SELECT CAST({column} AS DOUBLE) FROM clean").fetchall()
            if v is not None and not math.isnan(v)
        )
        n = len(values)
        assert row["count"] == n
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (column, q)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (column, q)


_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_SPACE = " \t\n\x0b\f\r"


def _int_rule(t):
    if t is None:
        return None
    s = t.strip(_SPACE)
    if not _INT.fullmatch(s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def _dec_rule(t):
    if t is None:
        return None
    s = t.strip(_SPACE)
    if s.lower() == "nan":
        return "nan"
    return float(s) if _DEC.fullmatch(s) else None


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE ,\tnNaAxTrue", max_size=12),
    st.integers(min_value=-(2 ** 70), max_value=2 ** 70).map(str),
    st.floats(allow_nan=True, allow_infinity=False).map(repr),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_number_parsing_follows_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(parse_integer("t", "bigint").alias("i"), parse_decimal("t").alias("d")).collect()
    for v, r in zip(values, rows):
        assert r.i == _int_rule(v), v
        expected = _dec_rule(v)
        if expected == "nan":
            assert r.d is not None and math.isnan(r.d), v
        else:
            assert r.d == expected, v


names = st.text(alphabet="abcXYZ ,&'éñカナ-.", min_size=1, max_size=10).filter(lambda t: '"' not in t)


def _list_text(elements):
    quoted = [f'"{e}"' if "'" in e else f"'{e}'" for e in elements]
    return "[" + ", ".join(quoted) + "]"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(names, max_size=4), min_size=20, max_size=60))
def test_list_texts_round_trip(spark, lists):
    from trackscope.functions.text import clean_credit, list_elements

    rows = [(_list_text(elements),) for elements in lists]
    out = spark.createDataFrame(rows, "t string").select(
        list_elements("t").alias("e"), clean_credit("t").alias("c")
    ).collect()
    for elements, (text,), r in zip(lists, rows, out):
        assert r.e == elements, text
        assert r.c == re.sub(r"[\[\]']", "", text).replace(",", ";"), text
