"""Exact k-nearest-neighbour search inside groups (clusters), without all-pairs joins.

Each group is halved, at medians found in a small sample, into cells of about 32,768 points whose
bounding boxes hardly overlap.  A query is answered in two steps:

1. It meets the points of the cell nearest to it, which bound its k-th distance.
2. It visits every cell whose box is no farther than this bound.

No unvisited point can be nearer, so the result equals a comparison with the whole group, while a query
reaches few cells however large its group is.  Queries meet the points of a cell in one task, or in
several where many do; there the points are halved further, so that most are never compared.  Points
travel as numbers and get their ids and labels once the lists are complete.  Identical vectors are
reduced to ``k`` rows beforehand, so a group of copies costs at most ``k`` rows however large it is.

Groups are few, like clusters, and so are cells: their boxes are sent to all tasks.

Ordering is by distance, then id, then label (ids compare in code-point order).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from trackscope.session import cut_lineage

#: Points that a cell holds at most, roughly, and how many of them are sampled to find where to halve.
CELL_POINTS = 32_768
CELL_SAMPLE = 64
#: Inside a task: points compared at once, and queries that meet them at once.
LEAF_POINTS = 512
QUERIES_AT_ONCE = 512
#: Queries of six dimensions that meet a cell in one task; fewer of longer vectors do.
ROWS_PER_SHARE = 65_536
#: Hashes of repeated rows that are sent to all tasks; more are joined like any table.
HASHES_TO_ALL = 1_000_000
# Relative slack that keeps rounding of distances to boxes on the safe side.
_SLACK = 1 + 1e-9
# The same for squared distances taken from products, as a share of the squared lengths.
_PRODUCT_SLACK = 1e-13

RESULT_COLUMNS = ["qkey", "rank", "id", "label", "distance"]


def _reduce_repeated(rows: DataFrame, same: list[str], most: int, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``reduce`` to the rows of which more than ``most`` are alike in the columns ``same``; keep all others.

    Hashes tell which these are, so rows are not shuffled whole unless they are repeated.  A few others
    with the same hash may be among them.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*same))
    repeated = cut_lineage(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).select("_hash"))
    found = repeated.count()
    if not found:
        return rows
    if found <= HASHES_TO_ALL:
        repeated = F.broadcast(repeated)
    some = hashed.join(repeated, "_hash", "left_semi").select(*rows.columns)
    return hashed.join(repeated, "_hash", "left_anti").select(*rows.columns).union(reduce(some).select(*rows.columns))


def _reduce_points(points: DataFrame, k: int, exclude_self: bool) -> DataFrame:
    """Drop point rows that can never enter any top-k list.

    Among rows with the same group and the same vector, only the k smallest by (id, label)
    can be ranked; when the seed's own id is excluded, k + 1 distinct ids are kept.
    """
    same_point = ["group", "dim", "vector"]
    return _reduce_repeated(points, same_point, k, lambda some: _smallest(some, same_point, k, exclude_self))


def _smallest(points: DataFrame, same_point: list[str], k: int, exclude_self: bool) -> DataFrame:
    if not exclude_self:
        w = Window.partitionBy(*same_point).orderBy("id", "label")
        return points.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
    per_id = Window.partitionBy(*same_point, "id").orderBy("label")
    capped = points.withColumn("_r", F.row_number().over(per_id)).where(F.col("_r") <= k).drop("_r")
    ids = Window.partitionBy(*same_point).orderBy("id")
    return capped.withColumn("_d", F.dense_rank().over(ids)).where(F.col("_d") <= k + 1).drop("_d")


# ---------------------------------------------------------------- inside a task


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each start to before its end, after the number of the span that holds them."""
    sizes = ends - starts
    which = np.repeat(np.arange(len(starts)), sizes)
    return which, np.arange(len(which)) + (starts - np.cumsum(sizes) + sizes)[which]


def places(rows: np.ndarray) -> np.ndarray:
    """The place of each entry in its run of equal rows."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    return np.arange(len(rows)) - np.repeat(starts, np.diff(starts, append=len(rows)))


def _gaps(asked: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each query to each box; zero inside it."""
    total = np.zeros((len(asked), len(low)))
    for x, start, end in zip(asked.T, low.T, high.T):
        total += np.maximum(np.maximum(start - x[:, None], x[:, None] - end), 0) ** 2
    return total


def _leaves(at: np.ndarray, cols: np.ndarray) -> list[np.ndarray]:
    """Points halved across their longest side until few are left together."""
    if len(cols) <= LEAF_POINTS:
        return [cols]
    own = at[cols]
    half = len(cols) // 2
    order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], half)
    return _leaves(at, cols[order[:half]]) + _leaves(at, cols[order[half:]])


def taken_points(owners: np.ndarray, ids: pa.ChunkedArray, point_ids: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, point) for all points, sorted by id, whose id an owner names: those that it must not get."""
    known = point_ids.combine_chunks().dictionary_encode()
    numbers = known.indices.to_numpy()
    named = pc.fill_null(pc.index_in(ids, value_set=known.dictionary), -1).to_numpy()
    pairs = np.unique(np.stack([owners, named])[:, named >= 0], axis=1)
    which, cols = _spans(np.searchsorted(numbers, pairs[1]), np.searchsorted(numbers, pairs[1], "right"))
    return pairs[0][which], cols


def nearest_points(asked: np.ndarray, radius: np.ndarray, at: np.ndarray, k: int, owners: np.ndarray | None = None,
                   taken: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k points nearest to each query within its radius, as (query, point, distance), some queries at a time.

    Of equally distant points the first ones count.  With ``taken``, pairs of an owner and a point, queries
    never get points taken by their owner.  Points and queries that aren't finite have no neighbours.
    """
    cols = np.flatnonzero(np.isfinite(at).all(axis=1))
    usable = np.flatnonzero(np.isfinite(asked).all(axis=1))
    if not (len(cols) and len(usable)):
        return
    leaves = _leaves(at, cols)
    low, high = (np.array([f(at[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    middle = at[cols].mean(axis=0)
    parts = [at[leaf] - middle for leaf in leaves]
    lengths = [(part**2).sum(axis=1) for part in parts]
    longest = max(x.max() for x in lengths)
    hidden = [None] * len(leaves)
    if taken is not None:
        leaf_of, place = np.full(len(at), -1), np.zeros(len(at), int)
        for n, leaf in enumerate(leaves):
            leaf_of[leaf], place[leaf] = n, np.arange(len(leaf))
        order = np.lexsort((taken[0], leaf_of[taken[1]]))
        taken_by, points = taken[0][order], taken[1][order]
        ends = np.searchsorted(leaf_of[points], np.arange(len(leaves) + 1))
        hidden = [(taken_by[a:b], place[points[a:b]]) for a, b in zip(ends, ends[1:])]

    # queries that are close to each other meet the same leaves
    homes = np.concatenate([_gaps(asked[usable[i : i + 4096]], low, high).argmin(axis=1) for i in range(0, len(usable), 4096)])
    usable = usable[np.argsort(homes, kind="stable")]
    for start in range(0, len(usable), QUERIES_AT_ONCE):
        batch = usable[start : start + QUERIES_AT_ONCE]
        gaps, centred = _gaps(asked[batch], low, high), asked[batch] - middle
        own = (centred**2).sum(axis=1)
        slack = _PRODUCT_SLACK * (own + longest)
        bound = (radius[batch] * _SLACK) ** 2 + slack
        found, size = [], 0

        def trim() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Keep what may still be among the k nearest, and lower the bounds accordingly."""
            rows, points, squares = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((squares, rows))
            rows, points, squares = rows[order], points[order], squares[order]
            last = places(rows) == k - 1
            bound[rows[last]] = np.minimum(bound[rows[last]], squares[last] + 2 * slack[rows[last]])
            near = squares <= bound[rows]
            return rows[near], points[near], squares[near]

        for n in np.argsort(gaps.min(axis=0), kind="stable"):
            rows = np.flatnonzero(gaps[:, n] <= bound)
            if not len(rows):
                continue
            squares = centred[rows] @ parts[n].T
            squares *= -2
            squares += own[rows, None]
            squares += lengths[n]
            if hidden[n] is not None and len(hidden[n][0]):
                by, where = hidden[n]
                owner = owners[batch[rows]]
                which, pairs = _spans(np.searchsorted(by, owner), np.searchsorted(by, owner, "right"))
                squares[which, where[pairs]] = np.nan
            near = squares <= bound[rows, None]
            if np.count_nonzero(near) > 2 * k * len(rows) and squares.shape[1] > k:
                kth = np.partition(squares, k - 1, axis=1)[:, k - 1] + 2 * slack[rows]
                bound[rows] = np.fmin(bound[rows], kth)
                near = squares <= bound[rows, None]
            row, col = np.nonzero(near)
            found.append((rows[row], leaves[n][col], squares[row, col]))
            size += len(row)
            if size > 4 * k * len(batch):
                found, size = [trim()], 0
        if not found:
            continue
        rows, points, _ = trim()
        distance = np.zeros(len(rows))
        for x, y in zip(asked[batch].T, at.T):
            distance += (x[rows] - y[points]) ** 2
        distance = np.sqrt(distance)
        order = np.lexsort((points, distance, rows))
        order = order[(distance[order] <= radius[batch][rows[order]]) & np.isfinite(distance[order])]
        order = order[places(rows[order]) < k]
        yield batch[rows[order]], points[order], distance[order]


def _meet(k: int, exclude_self: bool, only_radius: bool):
    """Finds the nearest points of one cell for each query that reached it, or how far the k-th of them is."""

    def nearest(queries: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by("no")
        owners, taken = None, None
        if exclude_self:
            owners = np.arange(queries.num_rows)
            taken = taken_points(owners, queries["self_id"], points["id"])
        radius = queries["radius"].to_numpy()
        parts = list(nearest_points(matrix(queries["qvec"]), radius, matrix(points["vector"]), k, owners, taken))
        rows, cols, distances = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        if only_radius:
            last, radius = places(rows) == k - 1, radius.copy()
            radius[rows[last]] = distances[last]
            return queries.drop_columns(["cell", "share", "radius"]).append_column("radius", pa.array(radius))
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        near = pa.StructArray.from_arrays([pa.array(distances), points["no"].take(cols).combine_chunks()], ["distance", "no"])
        lists = pa.ListArray.from_arrays(pa.array([*starts, len(rows)], pa.int32()), near)
        return pa.table({"qkey": queries["qkey"].take(rows[starts]), "near": lists})

    return nearest


# ---------------------------------------------------------------- over all tasks


def meet_in_cells(asked: DataFrame, points: DataFrame, key: str, work: Callable, schema, rows_per_share: int) -> DataFrame:
    """Bring rows that have reached a cell together with its points, in shares where they are many.

    Rows of one ``key`` stay together.
    """
    sizes = asked.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / rows_per_share).cast("int").alias("shares"))
    sizes = F.broadcast(cut_lineage(sizes))
    share = F.pmod(F.xxhash64(key), "shares").cast("int")
    asked = asked.join(sizes, "cell").withColumn("share", share).drop("shares")
    points = points.join(sizes, "cell").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    return asked.groupBy("cell", "share").cogroup(points.groupBy("cell", "share")).applyInArrow(work, schema)


class PreparedSearch:
    """Searchable form of a set of points: copies reduced, points dealt to cells, boxes stored.

    Prepare once with :func:`prepare_search` and reuse it for many query batches (for example
    every micro-batch of a stream).
    """

    def __init__(self, points: DataFrame, boxes: DataFrame, k: int | None, exclude_self: bool):
        self.points = points
        self.k = k
        self.exclude_self = exclude_self
        self.extra = ["self_id"] if exclude_self else []
        areas: dict[tuple, list] = {}
        for row in boxes.collect():
            areas.setdefault((row["group"], row["dim"]), []).append(row)
        self.longest = max((dim for _, dim in areas), default=1)
        # (cells, low ends, high ends) of each area, which is a group's points of one length
        self.boxes = [tuple(np.array([r[c] for r in rows]) for c in ("cell", "low", "high")) for rows in areas.values()]
        fields = [boxes.schema["group"], StructField("dim", IntegerType()), StructField("area", IntegerType())]
        self.areas = boxes.sparkSession.createDataFrame([(*key, n) for n, key in enumerate(areas)], StructType(fields))

    @classmethod
    def load(cls, spark: SparkSession, path: str, k: int | None, exclude_self: bool = False) -> PreparedSearch:
        """A search that was prepared under ``path`` with the same k and exclusion settings."""
        return cls(spark.read.parquet(f"{path}/points"), spark.read.parquet(f"{path}/boxes"), k, exclude_self)

    def within_radius(self, queries: DataFrame) -> DataFrame:
        """Pair queries (``area, qvec, radius``) with each ``cell`` no farther than their radius."""
        boxes = self.boxes

        @F.arrow_udf("array<bigint>")
        def reached(area: pa.Array, qvec: pa.Array, radius: pa.Array) -> pa.Array:
            sizes, cells = np.zeros(len(area), int), [np.zeros(0, int)] * len(area)
            areas, limits = area.to_numpy(zero_copy_only=False), (radius.to_numpy(zero_copy_only=False) * _SLACK) ** 2
            for n in np.unique(areas):
                rows = np.flatnonzero(areas == n)
                numbers, low, high = boxes[n]
                near = _gaps(matrix(qvec.take(pa.array(rows))), low, high) <= limits[rows, None]
                sizes[rows] = near.sum(axis=1)
                for row, own in zip(rows, np.split(numbers[np.nonzero(near)[1]], np.cumsum(sizes[rows])[:-1])):
                    cells[row] = own
            return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate([*cells, np.zeros(0, int)]), pa.int64()))

        return queries.withColumn("cell", F.explode(reached("area", "qvec", "radius")))

    def _nearest_cell(self):
        boxes = self.boxes

        @F.arrow_udf("bigint")
        def nearest(area: pa.Array, qvec: pa.Array) -> pa.Array:
            areas, cells = area.to_numpy(zero_copy_only=False), np.zeros(len(area), int)
            for n in np.unique(areas):
                rows = np.flatnonzero(areas == n)
                numbers, low, high = boxes[n]
                cells[rows] = numbers[_gaps(matrix(qvec.take(pa.array(rows))), low, high).argmin(axis=1)]
            return pa.array(cells, pa.int64())

        return nearest("area", "qvec")

    def lists(self, queries: DataFrame) -> DataFrame:
        """``qkey, near``: the distances and numbers of the k points nearest to each query, in order."""
        rows_per_share = max(1, ROWS_PER_SHARE * 6 // max(6, self.longest))
        points = self.points.select("cell", "no", "vector", *(["id"] if self.exclude_self else []))
        asked = queries.select("qkey", "group", F.size("vector").alias("dim"), F.col("vector").alias("qvec"), *self.extra)
        asked = asked.join(F.broadcast(self.areas), ["group", "dim"]).drop("group", "dim").withColumn("radius", F.lit(float("inf")))
        asked = cut_lineage(asked.withColumn("cell", self._nearest_cell()))
        known = "qkey bigint, qvec array<double>, " + "self_id string, " * self.exclude_self + "area int, radius double"
        bounded = meet_in_cells(asked, points, "qkey", _meet(self.k, self.exclude_self, True), known, rows_per_share)
        reached = cut_lineage(self.within_radius(bounded))
        schema = "qkey bigint, near array<struct<distance: double, no: bigint>>"
        found = meet_in_cells(reached, points, "qkey", _meet(self.k, self.exclude_self, False), schema, rows_per_share)
        return found.groupBy("qkey").agg(F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, self.k).alias("near"))

    def named(self, lists: DataFrame) -> DataFrame:
        """A row for each entry of ``near``, with rank, distance and the point's id, label and vector instead."""
        kept = [c for c in lists.columns if c != "near"]
        entries = lists.select(*kept, F.posexplode("near").alias("place", "point"))
        entries = entries.select(*kept, (F.col("place") + 1).alias("rank"), "point.distance", "point.no")
        return entries.join(self.points.select("no", "id", "label", "vector"), "no").drop("no")

    def nearest(self, queries: DataFrame) -> DataFrame:
        """The k nearest points of each query (``qkey, group, vector`` and, if excluded, ``self_id``).

        Returns qkey, rank, id, label, distance and the points' vector.
        """
        return self.named(self.lists(queries)).select(*RESULT_COLUMNS, "vector")


def _halves(sample: np.ndarray, most: int, numbers: Iterator[int], share_copies: bool):
    """Where to halve an area: (axis, value, below, from there on), down to lists of cell numbers.

    Equal points can't be told apart by halving; many of them are shared out between several cells.
    """
    spread = sample.std(axis=0)
    if len(sample) <= most or not spread.max() > 0:
        return [next(numbers) for _ in range(max(1, len(sample) // most) if share_copies else 1)]
    axis = int(spread.argmax())
    x = sample[:, axis]
    value = np.median(x)
    if not (x < value).any():
        value = x[x > value].min()
    return axis, float(value), *(_halves(sample[side], most, numbers, share_copies) for side in (x < value, x >= value))


def _deal(node, at: np.ndarray, rows: np.ndarray, cells: np.ndarray) -> None:
    """Write the cell of each point into ``cells``."""
    if isinstance(node, list):
        cells[rows] = np.resize(node, len(rows))
    elif len(rows):
        axis, value, below, above = node
        low = at[rows, axis] < value
        _deal(below, at, rows[low], cells)
        _deal(above, at, rows[~low], cells)


def prepare_search(points: DataFrame, k: int | None = 10, exclude_self: bool = False, path: str | None = None,
                   cell_points: int = CELL_POINTS) -> PreparedSearch:
    """Prepare ``points`` (group, id, label, vector) for k-nearest searches, and store that under ``path`` if given.

    Without ``k`` only equal rows are reduced, for searches that exclude points of their own choice.
    """
    spark = points.sparkSession
    rows = points.select("group", "id", "label", "vector").withColumn("dim", F.size("vector"))
    sizes = rows.groupBy("group", "dim").agg(F.count(F.lit(1)).alias("n")).collect()
    fields = [rows.schema["group"], StructField("dim", IntegerType()), StructField("n", LongType()), StructField("area", IntegerType())]
    areas = F.broadcast(spark.createDataFrame([(*r, i) for i, r in enumerate(sizes)], StructType(fields)))
    numbers = count(len(sizes))
    halves = {}
    if any(r["n"] > cell_points for r in sizes):
        crowded = rows.join(areas.where(F.col("n") > cell_points), ["group", "dim"]).select("area", "vector")
        sample = crowded.sample(min(1.0, CELL_SAMPLE / cell_points), 1224).toArrow()
        owner = sample["area"].to_numpy()
        for area in np.unique(owner):
            at = matrix(sample["vector"].filter(pa.array(owner == area)))
            halves[int(area)] = _halves(at[np.isfinite(at).all(axis=1)], CELL_SAMPLE, numbers, k is None)

    @F.arrow_udf("bigint")
    def cell_of(area: pa.Array, vector: pa.Array) -> pa.Array:
        own = area.to_numpy(zero_copy_only=False)
        cells = own.astype(int)
        for n in np.intersect1d(own, list(halves)):
            rows = np.flatnonzero(own == n)
            inside = np.zeros(len(rows), int)
            _deal(halves[n], matrix(vector.take(pa.array(rows))), np.arange(len(rows)), inside)
            cells[rows] = inside
        return pa.array(cells, pa.int64())

    reduced = _reduce_repeated(rows, rows.columns, 1, DataFrame.distinct) if k is None else _reduce_points(rows, k, exclude_self)
    # numbers follow ids and labels, so that they settle ties as these do
    numbered = reduced.repartitionByRange("id", "label").sortWithinPartitions("id", "label").withColumn("no", F.monotonically_increasing_id())
    placed = numbered.join(areas.drop("n"), ["group", "dim"]).withColumn("cell", cell_of("area", "vector")).drop("area")
    if path:
        placed.write.mode("overwrite").parquet(f"{path}/points")
        placed = spark.read.parquet(f"{path}/points")
    else:
        placed = cut_lineage(placed)
    longest = max((r["dim"] for r in sizes), default=1)
    ends = [("low", F.min), ("high", F.max)]
    found = [f(F.get("vector", j)).alias(f"{n}{j}") for j in range(longest) for n, f in ends]
    arrays = [F.slice(F.array(*[f"{n}{j}" for j in range(longest)]), F.lit(1), F.col("dim")).alias(n) for n, _ in ends]
    boxes = placed.groupBy("group", "dim", "cell").agg(*found).select("group", "dim", "cell", *arrays)
    if path:
        boxes.write.mode("overwrite").parquet(f"{path}/boxes")
        boxes = spark.read.parquet(f"{path}/boxes")
    return PreparedSearch(placed, boxes, k, exclude_self)


def nearest_in_groups(points: DataFrame, queries: DataFrame, k: int = 10, exclude_self: bool = False) -> DataFrame:
    """Exact k nearest points of each query inside its group.

    ``points``:  (group, id, label, vector array<double>) - the searchable rows.
    ``queries``: (qkey bigint, group, vector[, self_id]) - one row per query point.
    Returns (qkey, rank, id, label, distance): ranks 1..n, n = min(k, usable candidates),
    ordered by distance, then id, then label.  With ``exclude_self`` a candidate whose id
    equals the query's ``self_id`` is skipped.  Candidates whose vector length differs
    from the query's are never compared.
    """
    return prepare_search(points, k, exclude_self).nearest(queries).select(*RESULT_COLUMNS)
