"""Readers and writers round-trip, and the small generic operators behave on odd rows."""

from __future__ import annotations

import math
import os

import pytest

from trackscope.operators.clean import cast_columns, drop_incomplete
from trackscope.operators.features import feature_columns
from trackscope.operators.profile import distinct_values
from trackscope.sources.tables import read_csv, read_parquet, write_parquet


def test_csv_keeps_doubled_quotes_in_one_field(spark, scratch):
    path = os.path.join(scratch, "tracks.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,artists,popularity\n1,"[""O\'Day"", \'B\']",7\n2,"[\'Earth, Sea & Air\']", 5\n3,[],x\n')
    text = read_csv(spark, path, infer=False).orderBy("id").collect()
    assert [r.artists for r in text] == ["[\"O'Day\", 'B']", "['Earth, Sea & Air']", "[]"]
    assert [r.popularity for r in text] == ["7", " 5", "x"]
    typed = read_csv(spark, path, infer=True)
    assert dict(typed.dtypes)["id"] == "int"


def test_parquet_round_trip_replaces_previous_table(spark, scratch):
    path = os.path.join(scratch, "t")
    write_parquet(spark.createDataFrame([(1, "a")], "x int, s string"), path)
    write_parquet(spark.createDataFrame([(2, "b"), (3, None)], "x int, s string"), path)
    assert sorted(tuple(r) for r in read_parquet(spark, path).collect()) == [(2, "b"), (3, None)]


def test_cast_columns_turns_bad_text_into_null(spark):
    df = spark.createDataFrame([("x", "1.5"), (" 7 ", "2")], "a string, b string")
    out = cast_columns(df, {"a": "bigint", "b": "double"}).collect()
    assert [r.a for r in out] == [None, 7] and [r.b for r in out] == [1.5, 2.0]


def test_drop_incomplete_drops_null_and_nan_keeps_empty_text(spark):
    df = spark.createDataFrame([(None, "a"), (float("nan"), "b"), (1.0, ""), (2.0, None)], "x double, s string")
    assert [(r.x, r.s) for r in drop_incomplete(df).collect()] == [(1.0, "")]
    kept = drop_incomplete(df, ["x"]).collect()
    assert len(kept) == 2 and not any(math.isnan(r.x) for r in kept)


def test_feature_columns_take_table_order_and_reject_text(spark):
    df = spark.createDataFrame([("i", "n", 1.0, 2)], "id string, name string, b double, a bigint")
    assert feature_columns(df) == ["b", "a"]
    with pytest.raises(ValueError):
        feature_columns(df, exclude=["id"])


def test_distinct_values_keeps_null_once(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "y int")
    assert sorted(distinct_values(df, "y").collect(), key=lambda r: (r.y is None, r.y)) == [(1,), (None,)]
