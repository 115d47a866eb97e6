"""Running plain Python work over the texts of a DataFrame, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
}
ROWS_AT_ONCE = 256
LONGEST_KEY = 200


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def map_rows(df: DataFrame, schema: str, work: Callable[..., list]) -> DataFrame:
    """Apply ``work`` to slices of every partition.

    ``work`` takes one Python list per column of ``df`` and returns one list per column of
    ``schema`` (``"name type, name type"``), or none at all for no rows.  Slices hold at most 256 rows, so memory follows the
    longest texts, not the partition.
    """
    names, types = zip(*(field.split() for field in schema.split(",")), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                columns = work(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns)) or [[]] * len(names)
                arrays = [pa.array(c, ARROW_TYPES[t]) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=list(names))

    return df.mapInArrow(run, schema)


def keep_rows(df: DataFrame, column: str, keep: Callable[[list], list]) -> DataFrame:
    """Rows of ``df`` for which ``keep`` is true; it takes the UTF-8 texts of ``column``, null as empty.

    All columns pass through unchanged and rows stay in their partition, so nothing is shuffled.
    """
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = [t.encode() if t else b"" for t in part.column(at).to_pylist()]
                yield part.filter(pa.array(keep(texts), pa.bool_()))

    return df.mapInArrow(run, df.schema)


class Memo(dict):
    """Remembers results of ``work`` by key, but for very long keys, and forgets them all once there are too many."""

    def __init__(self, work: Callable, most: int = 250_000):
        super().__init__()
        self.work = work
        self.most = most

    def __missing__(self, key):
        value = self.work(key)
        if len(key) <= LONGEST_KEY:
            self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.most:
            self.clear()
