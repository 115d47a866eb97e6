"""Tables that arrive as CSV exports give the same results as Parquet tables."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from compare import same_rows
from trackscope.plans import catalog, quality, recommender
from trackscope.sources.tables import EXPORT_SCHEMAS, read_table


def write_csv(path: str, table) -> None:
    """A headed CSV file in which null is an empty field and empty text is quoted."""

    def field(value) -> str:
        if value is None:
            return ""
        if not isinstance(value, str):
            return repr(value)
        return '"' + value.replace('"', '""') + '"' if value == "" or set(value) & set(',"\n\r') else value

    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(",".join(table.column_names) + "\n")
        for row in zip(*(c.to_pylist() for c in table.columns)):
            file.write(",".join(map(field, row)) + "\n")


def test_exports_equal_tables(spark, odd, scratch):
    for name in EXPORT_SCHEMAS:
        write_csv(f"{scratch}/{name}.csv", pq.read_table(os.path.join(odd, f"{name}.parquet")))
        given = read_table(spark, odd, name)
        found = read_table(spark, scratch, name)
        assert dict(found.dtypes) == dict(given.dtypes)
        assert same_rows(found.select(given.columns).collect(), given.collect()), name
    cleaned = quality.import_exports(spark, scratch)
    assert same_rows(cleaned.collect(), quality.clean_tracks(spark, odd).collect())
    assert same_rows(catalog.top_artists(spark, scratch).collect(), catalog.top_artists(spark, odd).collect())


def test_index_of_exports(spark, data_dir, scratch):
    given = os.path.join(data_dir, "sf0.001", "raw_tracks.parquet")
    write_csv(f"{scratch}/raw_tracks.csv", pq.read_table(given))
    found = recommender.build_index(spark, scratch)
    assert found.count() == quality.complete_tracks(spark, os.path.dirname(given)).count() > 0


def test_awkward_fields_survive(spark, scratch):
    import pyarrow as pa

    texts = ["a,b", 'say "hi"', "two\nlines", "back\\slash", "  padded ", "", None, "é 日本", "\\", '"', "a\r\nb"]
    columns = {c.split()[0]: [None] * len(texts) for c in EXPORT_SCHEMAS["raw_tracks"].split(", ")}
    columns |= {"id": [str(i) for i in range(len(texts))], "name": texts}
    write_csv(f"{scratch}/raw_tracks.csv", pa.table({c: pa.array(v, pa.string()) for c, v in columns.items()}))
    found = {r["id"]: r["name"] for r in read_table(spark, scratch, "raw_tracks").collect()}
    assert found == {str(i): t for i, t in enumerate(texts)}


def test_column_types_follow_the_values(spark, scratch):
    columns = {
        "int": ["1", " -2 ", "+2147483647", None],
        "bigint": ["1", "2147483648", "-9223372036854775808", "7"],
        "double": ["9223372036854775808", "1e-5", "nan", "-Infinity"],
        "one stray": ["1", "2", "3", "1,5"],
        "empty text": ["1", "", "3", "4"],
        "nothing": [None] * 4,
        "dots.and `ticks`": ["2020-01-01", "true", "x", "y"],
        "decimals": [".5", "5.", "+1.0E+3", "\u00a07\u2003"],
    }
    for name in EXPORT_SCHEMAS:
        write_csv(f"{scratch}/{name}.csv", pa.table({k.replace("`", ""): pa.array(v, pa.string()) for k, v in columns.items()}))
    found = quality.csv_column_types(spark, scratch).collect()
    types = ["int", "bigint", "double", "string", "string", "string", "string", "double"]
    assert {(r["export"], r["position"]): r["type"] for r in found} == {(e, i): t for e in EXPORT_SCHEMAS for i, t in enumerate(types, 1)}
    assert [r["column"] for r in sorted(found, key=lambda r: (r["export"], r["position"]))[:2]] == ["int", "bigint"]
