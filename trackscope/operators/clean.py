"""Cleaning of the raw track export and the validation reports built on it.

Cleaning is one projection over the raw text columns, so it fuses with the scan: column
pruning still reaches the file reader and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from trackscope.functions.numbers import is_missing, parse_decimal, parse_integer
from trackscope.functions.text import clean_credit, track_label
from trackscope.sources.tables import RAW_TRACK_COLUMNS

# Audio features stored as doubles.
FLOAT_FIELDS = [
    "valence", "acousticness", "danceability", "energy", "instrumentalness",
    "liveness", "loudness", "speechiness", "tempo",
]
# Whole-number fields stored as bigint (flags stay integers).
INTEGER_FIELDS = ["duration_ms", "popularity", "key", "mode", "explicit"]
# Every numeric field of the cleaned table, in table order.
NUMERIC_FIELDS = ["year", *FLOAT_FIELDS, *INTEGER_FIELDS]

CLEAN_COLUMNS = list(RAW_TRACK_COLUMNS)


def cleaned_value(column: str, raw=None):
    """Expression giving the cleaned value of one raw text column."""
    src = F.col(column) if raw is None else raw
    if column == "artists":
        return clean_credit(src)
    if column == "year":
        return parse_integer(src, "int")
    if column in FLOAT_FIELDS:
        return parse_decimal(src)
    if column in INTEGER_FIELDS:
        return parse_integer(src, "bigint")
    return src.cast("string")


def clean_tracks(raw: DataFrame) -> DataFrame:
    """Typed, cleaned track table: one row per raw row, nothing dropped, repeats kept."""
    return raw.select(*[cleaned_value(c).alias(c) for c in CLEAN_COLUMNS])


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Cast the named columns to the given types, other columns untouched.

    By default text that does not convert becomes null (``try_cast``); with ``strict`` a
    plain cast is used, which fails the job on bad input when ANSI mode is on.
    """
    exprs = []
    for c in df.columns:
        if c in types:
            col = F.col(f"`{c}`")
            exprs.append((col.cast(types[c]) if strict else col.try_cast(types[c])).alias(c))
        else:
            exprs.append(F.col(f"`{c}`"))
    return df.select(*exprs)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no null in the given columns (all by default), nor NaN in floating ones.

    Empty strings count as present.
    """
    cond = F.lit(True)
    for c in subset or df.columns:
        floating = isinstance(df.schema[c].dataType, (DoubleType, FloatType))
        cond = cond & ~is_missing(F.col(f"`{c}`"), floating)
    return df.where(cond)


def complete_tracks(clean: DataFrame) -> DataFrame:
    """Cleaned rows fit for the recommender, each with its display label; repeats stay."""
    return drop_incomplete(clean, CLEAN_COLUMNS).select(
        "id", track_label("artists", "name").alias("label"), *NUMERIC_FIELDS
    )


def invalid_values(raw: DataFrame) -> DataFrame:
    """(id, field, raw_value) for every numeric raw text that cleaning turned into null."""
    entries = [
        F.struct(
            F.lit(c).alias("field"),
            F.col(c).alias("raw_value"),
            cleaned_value(c).isNull().alias("bad"),
        )
        for c in NUMERIC_FIELDS
    ]
    return (
        raw.select("id", F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e.raw_value").isNotNull() & F.col("e.bad"))
        .select("id", F.col("e.field").alias("field"), F.col("e.raw_value").alias("raw_value"))
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each set of fully equal rows (null equals null, NaN equals NaN).

    ``distinct`` aggregates map-side first, so a heavily repeated row is collapsed before
    the shuffle.
    """
    return df.distinct()


def id_conflicts(raw: DataFrame) -> DataFrame:
    """Ids delivered in at least two differing versions, with row and version counts.

    Two-level aggregation: identical rows collapse first (map-side), so a hot id or a
    heavily copied row never lands whole in one task before being counted.
    """
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("id")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
        .select("id", "rows", "versions")
    )


def label_collisions(clean: DataFrame) -> DataFrame:
    """Labels carried by at least two distinct ids: ambiguous seeds."""
    labelled = clean.select("id", track_label("artists", "name").alias("label")).where(
        F.col("label").isNotNull()
    )
    per_id = labelled.groupBy("label", "id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy("label")
        .agg(F.count(F.lit(1)).alias("ids"), F.sum("n").alias("rows"))
        .where(F.col("ids") >= 2)
    )


def release_year_mismatch(clean: DataFrame) -> DataFrame:
    """Cleaned rows whose year differs from the four-digit year their release date starts with."""
    date_year = F.substring("release_date", 1, 4).cast("int")
    return clean.where(
        F.col("year").isNotNull()
        & F.col("release_date").rlike("^[0-9]{4}")
        & (date_year != F.col("year"))
    ).select("id", "year", "release_date")
