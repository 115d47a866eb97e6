"""Table I/O.

Tables arrive either as headed CSV exports or as Parquet.  The raw track export is always
read with every column as text: cleaning decides what each text means, so nothing is lost
to type inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from trackscope.session import path_exists

# Column order of the raw track export (every field is text).
RAW_TRACK_COLUMNS = [
    "id", "name", "artists", "release_date", "year",
    "valence", "acousticness", "danceability", "energy", "instrumentalness",
    "liveness", "loudness", "speechiness", "tempo",
    "duration_ms", "popularity", "key", "mode", "explicit",
]

RAW_TRACK_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_TRACK_COLUMNS])

TRACK_DOC_SCHEMA = StructType([
    StructField("track_id", StringType(), True),
    StructField("fetched_at", TimestampType(), True),
    StructField("status", IntegerType(), True),
    StructField("payload", StringType(), True),
])

SEED_REQUEST_SCHEMA = StructType([
    StructField("request_id", LongType(), True),
    StructField("requested_at", TimestampType(), True),
    StructField("seed_text", StringType(), True),
    StructField("client", StringType(), True),
])


_MEANS = ", ".join(f"{c} double" for c in [*RAW_TRACK_COLUMNS[5:14], "duration_ms", "popularity"])

# Columns of the exports when they arrive as CSV; the track export stays text.
EXPORT_SCHEMAS = {
    "raw_tracks": ", ".join(f"{c} string" for c in RAW_TRACK_COLUMNS),
    "year_summary": f"year int, {_MEANS}, key bigint, mode bigint",
    "genre_summary": f"genres string, {_MEANS}, key bigint, mode bigint",
    "artist_summary": f"artists string, count bigint, {_MEANS}, key bigint, mode bigint",
    "artist_genres": f"artists string, genres string, {_MEANS}, key bigint, mode bigint, count bigint",
}
# Stands for quoted empty text while a CSV file is read, which Spark would take for null.
_EMPTY = "\u0001empty\u0001"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables or ``<name>.csv`` exports."""
    base = f"{tables_dir.rstrip('/')}/{name}"
    if name in EXPORT_SCHEMAS and not path_exists(spark, f"{base}.parquet") and path_exists(spark, f"{base}.csv"):
        return read_export(spark, f"{base}.csv", EXPORT_SCHEMAS[name])
    return spark.read.parquet(f"{base}.parquet")


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headed CSV export exactly as written.

    Columns are found by their headings.  Quotes, commas, line breaks, backslashes and outer white
    space in fields survive; an empty field is null and ``""`` is empty text.
    """
    types = dict(c.split() for c in schema.split(", "))
    text = read_export_text(spark, path)
    return text.select(*[F.col(c).cast(kind).alias(c) for c, kind in types.items()])


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV export with the columns of its heading, all text; see ``read_export``."""
    text = spark.read.options(
        header="true", escape='"', multiLine="true", emptyValue=_EMPTY,
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    ).csv(path)
    return text.select(*[F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) for c in text.columns])


def read_raw_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw track export with every column as text, in the export's column order."""
    raw = read_table(spark, tables_dir, "raw_tracks")
    return raw.select(*[F.col(c).cast("string").alias(c) for c in RAW_TRACK_COLUMNS])


def read_csv(spark: SparkSession, path: str, infer: bool = True, **options) -> DataFrame:
    """Read a headed CSV export.

    ``infer=True`` infers column types (used for the delivered summary files);
    ``infer=False`` keeps every column as text (used for the raw track export).
    Doubled quotes inside a quoted field are read as one quote (``escape='"'``), so a
    list text such as ``"[""O'Day"", 'B']"`` stays one field.
    """
    opts = {"header": "true", "escape": '"', "multiLine": "false"}
    opts.update({k: str(v) for k, v in options.items()})
    opts["inferSchema"] = "true" if infer else "false"
    return spark.read.options(**opts).csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Parquet table."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Store ``df`` as Parquet, replacing what was there by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
