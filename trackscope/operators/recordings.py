"""Recordings that the catalogue holds under several ids.

Rows of one artist and name are sorted into cells of duration just as wide as the slack allowed, so all
rows of a cell match each other, and a cell is linked to the next one if its longest row matches the
shortest one there.  One link per row and cell says as much as all pairs would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.functions.text import distinct_list_elements
from trackscope.operators.clean import cleaned_value
from trackscope.operators.components import components
from trackscope.session import cut_lineage, splittable

# Milliseconds by which the durations of one recording may differ.
SLACK = 2000


def same_recordings(raw: DataFrame, slack: int = SLACK) -> DataFrame:
    """(id, recording, ids) for each id that shares its recording with others.

    Rows of the raw export match if they share an artist, their names are equal but for case and white
    space, and their durations differ by at most ``slack``; matches join ids in chains of any length.
    ``recording`` is the smallest id of the group and ``ids`` its number of ids.  Rows without a name, a
    duration or artists match nothing.
    """
    width = slack + 1
    plain = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    tracks = raw.select("id", plain.alias("plain"), cleaned_value("duration_ms").alias("duration"), distinct_list_elements("artists").alias("artists"))
    tracks = tracks.where("plain != '' and duration is not null").select("id", "plain", "duration", F.explode("artists").alias("artist"))
    tracks = tracks.withColumn("cell", F.expr(f"duration div {width} - if(duration % {width} < 0, 1, 0)"))

    # Most names belong to a single id of their artist and can't match; only the others are sorted into cells.
    # Hashes that names share by chance merely let some of them through.
    tracks = tracks.withColumn("hash", F.xxhash64("artist", "plain"))
    shared = tracks.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    tracks = tracks.join(splittable(shared.select("hash")), "hash", "left_semi")

    keys = ["artist", "plain", "cell"]
    held = tracks.groupBy(*keys, "id").agg(F.min("duration").alias("low"), F.max("duration").alias("high"))
    held = cut_lineage(held)
    cells = cut_lineage(held.groupBy(*keys).agg(F.min("id").alias("hub"), F.min("low").alias("low"), F.max("high").alias("high")))
    inside = held.select(*keys, "id").join(splittable(cells.select(*keys, "hub")), keys).select(F.col("id").alias("a"), F.col("hub").alias("b"))
    following = cells.select("artist", "plain", (F.col("cell") - 1).alias("cell"), F.col("hub").alias("next"), F.col("low").alias("next_low"))
    across = cells.join(following, keys).where(F.col("next_low") - F.col("high") <= slack).select("hub", "next")

    groups = cut_lineage(components(inside.union(across)))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    return groups.join(splittable(sizes), "component").select(F.col("node").alias("id"), F.col("component").alias("recording"), "ids")
