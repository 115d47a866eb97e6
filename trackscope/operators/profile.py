"""Profiles and summary statistics of a table.

Wide statistics are computed in one aggregation pass (partial aggregates map-side, one
tiny final row) and then turned into one row per column.  Exact quantiles
never gather a column into one task: values are counted, range-partitioned and ranked
with per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from trackscope.functions.numbers import nan_to_null
from trackscope.session import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def column_profile(df: DataFrame) -> DataFrame:
    """(position, column, type, non_null) per column; NaN counts as present."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)])
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column"),
            F.lit(df.schema[c].dataType.simpleString()).alias("type"),
            F.col(f"n{i}").cast("bigint").alias("non_null"),
        )
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def describe(df: DataFrame, columns: list[str], exact: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """count, mean, stddev (sample), min, p25, p50, p75, max per column, skipping null and NaN.

    ``exact=False`` uses Spark's approximate percentiles (rank error at most 1/accuracy of
    the count); ``exact=True`` gives discrete quartiles: the smallest value with at least
    q times count values at or below it.
    """
    vals = {c: nan_to_null(F.col(c)).cast("double") if _is_floating(df, c) else F.col(c).cast("double")
            for c in columns}
    aggs = []
    for i, c in enumerate(columns):
        v = vals[c]
        aggs += [
            F.count(v).alias(f"count{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"q{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        fields = [
            F.lit(c).alias("column"),
            F.col(f"count{i}").cast("bigint").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("stddev"),
            F.col(f"min{i}").alias("min"),
        ]
        if not exact:
            fields += [F.get(F.col(f"q{i}"), j).alias(f"p{int(q * 100)}") for j, q in enumerate(QUARTILES)]
        fields.append(F.col(f"max{i}").alias("max"))
        rows.append(F.struct(*fields))
    stats = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    if not exact:
        return stats.select("column", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")

    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), vals[c].alias("value")) for c in columns
    ])).alias("e")).select("e.column", "e.value").where(F.col("value").isNotNull())
    q = exact_quantiles(long, "column", "value", QUARTILES)
    wide_q = q.groupBy("column").agg(*[
        F.first(F.when(F.col("q") == qq, F.col("value")), ignorenulls=True).alias(f"p{int(qq * 100)}")
        for qq in QUARTILES
    ])
    return stats.join(wide_q, "column", "left").select(
        "column", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"
    )


def exact_quantiles(long: DataFrame, key: str, value: str, qs=QUARTILES) -> DataFrame:
    """Exact discrete quantiles per key: (key, q, value).

    For each q the answer is the smallest value v with at least ``ceil(q * n)`` values at
    or below it.  Values are first counted per (key, value) (map-side combine, so a hot
    value costs one row), then range-partitioned so each task ranks a slice of the sorted
    domain; per-partition totals give each slice its offset.
    """
    counts = long.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    tagged = cut_lineage(
        counts.repartitionByRange(key, value).withColumn("part", F.spark_partition_id())
    )
    part_totals = tagged.groupBy(key, "part").agg(F.sum("n").alias("part_n"))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.withColumn("offset", F.coalesce(F.sum("part_n").over(before), F.lit(0)))
    upto = Window.partitionBy(key, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        tagged.withColumn("upto", F.sum("n").over(upto))
        .join(offsets.select(key, "part", "offset"), [key, "part"])
        .withColumn("cum", F.col("offset") + F.col("upto"))
        .withColumn("prev", F.col("cum") - F.col("n"))
    )
    totals = part_totals.groupBy(key).agg(F.sum("part_n").alias("total"))
    targets = totals.select(
        key,
        F.explode(F.array(*[
            F.struct(F.lit(qq).alias("q"), F.ceil(F.lit(qq) * F.col("total")).alias("r"))
            for qq in qs
        ])).alias("t"),
    ).select(key, "t.q", F.greatest(F.col("t.r"), F.lit(1)).alias("r"))
    return (
        ranked.join(targets, key)
        .where((F.col("prev") < F.col("r")) & (F.col("cum") >= F.col("r")))
        .select(key, "q", value)
    )


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Number of distinct values of a column; null counts as one value of its own."""
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column (null included once), unordered."""
    return df.select(column).distinct()


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per non-null value of a column (partial counts map-side)."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))


def group_means(df: DataFrame, key, measures: list[str], count_name: str = "tracks") -> DataFrame:
    """Row count and NaN-skipping mean of each measure per group."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for m in measures:
        v = nan_to_null(F.col(m)) if _is_floating(df, m) else F.col(m)
        aggs.append(F.avg(v.cast("double")).alias(m))
    return df.groupBy(key).agg(*aggs)


#: Column types from the narrowest to the widest, with the form that a value of each must have.
TEXT_TYPES = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]|[+-]?Infinity",
}


def text_column_types(df: DataFrame) -> DataFrame:
    """(position, column, type): the narrowest type that all values of each text column fit.

    Types are int, bigint, double and string.  White space around a value is ignored, nulls are skipped,
    and a column without values is a string.  Every row counts, so one stray value changes the type.
    """
    kinds = [*TEXT_TYPES, "string"]

    def width(column: str) -> Column:
        value = F.regexp_replace(F.col(f"`{column}`"), r"(?U)^\s+|\s+$", "")
        fits = F.when(F.col(f"`{column}`").isNull(), None)
        for number, (kind, form) in enumerate(TEXT_TYPES.items()):
            whole = value.rlike(f"^({form})$")
            fits = fits.when(whole if kind == "double" else whole & value.try_cast(kind).isNotNull(), number)
        return F.coalesce(F.max(fits.otherwise(len(TEXT_TYPES))), F.lit(len(TEXT_TYPES)))

    found = df.agg(F.array(*[width(c) for c in df.columns]).alias("widths"))
    names, types = (F.array(*map(F.lit, values)) for values in (df.columns, kinds))
    return found.select(F.posexplode("widths").alias("place", "width")).select(
        (F.col("place") + 1).alias("position"), F.get(names, F.col("place")).alias("column"), F.get(types, F.col("width")).alias("type")
    )
