"""The recommender's jobs: fit and store the index, inspect it, answer requests.

``build_index`` fits standardisation, a six-axis PCA and 50-cluster k-means once over all
complete tracks, stores the fitted model and writes the index (id, label, vector, cluster).
Every other job here reads that stored index and model, and builds them only if missing,
so fitting never repeats per request.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackscope.functions.vectors import component, euclidean
from trackscope.operators import features as feat
from trackscope.operators.clean import FLOAT_FIELDS
from trackscope.operators.clustering import centres, fit_counts, kmeans
from trackscope.operators.documents import attach_doc_fields
from trackscope.operators.profile import group_means
from trackscope.operators.ranking import rank_all
from trackscope.operators.neighbours import PreparedSearch
from trackscope.operators.recommend import answers_for_requests, prepare_index, recommend, seed_rows
from trackscope.operators.seeds import request_outcomes, resolve_seeds
from trackscope.plans.common import complete, current_table, input_path, input_signature, is_stored, output_path, store_as_current, table
from trackscope.plans.metadata import doc_fields
from trackscope.session import cut_lineage, splittable
from trackscope.sources.tables import write_parquet

COMPONENTS = 6
CLUSTERS = 50
SEED = 1224
RESULTS = 10
ANSWER_COLUMNS = ["request_id", "seed_id", "rank", "id", "label", "distance"]
ANSWER_INPUTS = ("raw_tracks", "seed_requests")


def _paths(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    sig = input_signature(spark, input_path(spark, tables_dir, "raw_tracks"))
    base = output_path(spark, tables_dir, "recommender", sig)
    return {"index": f"{base}/index", "model": f"{base}/model", "full_pca": f"{base}/pca_full",
            "search": f"{base}/search"}


def place_in_index(frame: DataFrame, model: PipelineModel) -> DataFrame:
    """Index rows (id, label, vector, cluster) of a feature frame under a fitted model."""
    return model.transform(frame).select(
        "id", "label", vector_to_array("projected").alias("vector"), F.col("cluster").cast("int")
    )


# Rows per partition of the layout the fit runs on.
FIT_ROWS_PER_PARTITION = 500_000


def fit_index(complete_rows: DataFrame, model_path: str, index_path: str,
              components: int = COMPONENTS, clusters: int = CLUSTERS, seed: int = SEED) -> None:
    """Fit scaling, projection and k-means on the complete rows; store the model and the index.

    k-means|| samples per partition, so the fit runs on a layout fixed by the data alone
    (rows hashed by id into a count set by the row count, sorted within partitions): the
    same export gives the same clusters whatever the cluster size.
    """
    frame = feat.feature_frame(complete_rows)
    parts = max(8, -(-frame.count() // FIT_ROWS_PER_PARTITION))
    frame = (
        frame.repartition(parts, "id").sortWithinPartitions(*frame.columns)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        projection = feat.projection_pipeline(feat.FEATURES, components).fit(frame)
        clustering = kmeans(clusters, seed).fit(projection.transform(frame))
        model = PipelineModel(stages=[*projection.stages, clustering])
        model.write().overwrite().save(model_path)
        index = place_in_index(frame, model)
        write_parquet(index.sortWithinPartitions("cluster"), index_path)
    finally:
        frame.unpersist()


def _store_search(spark: SparkSession, paths: dict[str, str]) -> None:
    """Store the index's prepared search (copies reduced, points dealt to cells) beside it."""
    prepare_index(spark.read.parquet(paths["index"]), RESULTS, path=paths["search"])


def _ensure_index(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    paths = _paths(spark, tables_dir)
    if not (is_stored(spark, paths["index"]) and is_stored(spark, paths["model"])):
        fit_index(complete(spark, tables_dir), paths["model"], paths["index"])
    return paths


def stored_search(spark: SparkSession, tables_dir: str) -> PreparedSearch:
    """The stored prepared search of the index (ten results, seed included), prepared first if missing."""
    paths = _ensure_index(spark, tables_dir)
    if not (is_stored(spark, f"{paths['search']}/points") and is_stored(spark, f"{paths['search']}/boxes")):
        _store_search(spark, paths)
    return PreparedSearch.load(spark, paths["search"], RESULTS)


def index_signature(spark: SparkSession, tables_dir: str) -> str:
    """Changes whenever the stored index is rewritten."""
    return input_signature(spark, _ensure_index(spark, tables_dir)["index"])


def stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored index (id, label, vector, cluster), built first if missing."""
    return spark.read.parquet(_ensure_index(spark, tables_dir)["index"])


def stored_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The stored fitted model: assemble, scale, project, cluster."""
    return PipelineModel.load(_ensure_index(spark, tables_dir)["model"])


def _full_pca(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """Assemble + scale + PCA over all fifteen axes, fitted once and stored."""
    paths = _ensure_index(spark, tables_dir)
    if not is_stored(spark, paths["full_pca"]):
        scaling = feat.scaling_stages(stored_model(spark, tables_dir))
        scaled = scaling.transform(feat.feature_frame(complete(spark, tables_dir)))
        scaled = scaled.select("scaled").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            pca = PCA(k=len(feat.FEATURES), inputCol="scaled", outputCol="projected").fit(scaled)
        finally:
            scaled.unpersist()
        PipelineModel(stages=[*scaling.stages, pca]).write().overwrite().save(paths["full_pca"])
    return PipelineModel.load(paths["full_pca"])


# ---------------------------------------------------------------- fitting and inspection


def build_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the recommender over all complete tracks and (re)write the searchable index."""
    paths = _paths(spark, tables_dir)
    fit_index(complete(spark, tables_dir), paths["model"], paths["index"])
    _store_search(spark, paths)
    return spark.read.parquet(paths["index"]).select("id", "label", "vector", "cluster")


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete track's fifteen features as an array, in feature order."""
    return feat.feature_vectors(complete(spark, tables_dir))


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete track's features scaled to unit sample deviation (not centred).

    Without a stored model only the scaling is fitted, which takes one pass over the tracks.
    """
    paths, frame = _paths(spark, tables_dir), feat.feature_frame(complete(spark, tables_dir))
    fitted = is_stored(spark, paths["index"]) and is_stored(spark, paths["model"])
    model = PipelineModel.load(paths["model"]) if fitted else feat.scaling_pipeline(feat.FEATURES).fit(frame)
    return feat.standardized(model, frame)


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the fifteen features."""
    return feat.correlations(complete(spark, tables_dir))


def pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance share of each of the fifteen principal components."""
    return feat.explained_variance(spark, _full_pca(spark, tables_dir))


def cumulative_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of the explained variance by component."""
    return feat.cumulative_variance(pca_explained_variance(spark, tables_dir))


def choose_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components whose cumulative share stays at or under 70%, and the total percentage."""
    return feat.choose_components(pca_explained_variance(spark, tables_dir), 0.7)


def pca_full_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete track projected on all fifteen principal axes."""
    model = _full_pca(spark, tables_dir)
    return feat.projected(model, feat.feature_frame(complete(spark, tables_dir))).select("id", "vector")


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete track projected on the six recommender axes (the index vectors)."""
    return stored_index(spark, tables_dir).select("id", "vector")


def pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six recommender axes as feature weights."""
    return feat.loadings(spark, stored_model(spark, tables_dir), feat.FEATURES, COMPONENTS)


def kmeans_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted cluster centres with the number of tracks nearest each."""
    km = next(s for s in stored_model(spark, tables_dir).stages if isinstance(s, KMeansModel))
    sizes = stored_index(spark, tables_dir).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return centres(spark, km).join(sizes, "cluster", "left").select(
        "cluster", "center", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")
    )


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks per cluster of the index."""
    return stored_index(spark, tables_dir).groupBy("cluster").agg(F.count(F.lit(1)).alias("tracks"))


def cluster_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First two projection coordinates and cluster of every indexed track, for a scatter chart."""
    return stored_index(spark, tables_dir).select(
        "id", "label", component("vector", 0).alias("x"), component("vector", 1).alias("y"), "cluster"
    )


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean year, audio features and popularity of each cluster's tracks."""
    model = stored_model(spark, tables_dir)
    rows = model.transform(feat.feature_frame(complete(spark, tables_dir)))
    rows = rows.withColumn("cluster", F.col("cluster").cast("int"))
    return group_means(rows, "cluster", ["year", *FLOAT_FIELDS, "popularity"])


# ---------------------------------------------------------------- requests


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "seed_requests")


def resolve_request_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request matched to the complete track its text names (by label or id)."""
    return resolve_seeds(_requests(spark, tables_dir), complete(spark, tables_dir))


def seed_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each request's seed text named a known track, and how."""
    return request_outcomes(_requests(spark, tables_dir), complete(spark, tables_dir))


def recommend_for_requests(requests: DataFrame, candidates: DataFrame, index: DataFrame,
                           k: int = RESULTS, prepared: PreparedSearch | None = None) -> DataFrame:
    """(request_id, seed_id, rank, id, label, distance) for requests resolved against an index.

    ``prepared`` is the index prepared once with ``prepare_index`` (reused across calls).
    """
    resolved = cut_lineage(resolve_seeds(requests, candidates).select("request_id", "seed_id"))
    recs = recommend(index, resolved.select("seed_id"), k, prepared=prepared)
    return answers_for_requests(resolved, recs).select(*ANSWER_COLUMNS)


def recommend_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: for every request, the ten nearest tracks within the seed's cluster; stored.

    The lists per seed and the seed of each request are stored too, so that display can add
    titles once per seed.
    """
    index = stored_index(spark, tables_dir)
    resolved = resolve_request_seeds(spark, tables_dir).select("request_id", "seed_id")
    resolved = _keep(spark, resolved, tables_dir, "request_seeds")
    lists = recommend(index, resolved.select("seed_id"), RESULTS, prepared=stored_search(spark, tables_dir))
    lists = _keep(spark, lists, tables_dir, "seed_lists")
    answers = answers_for_requests(resolved, lists).select(*ANSWER_COLUMNS)
    return _keep(spark, answers, tables_dir, "recommendations")


def _keep(spark: SparkSession, df: DataFrame, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(store_as_current(spark, df, tables_dir, name, *ANSWER_INPUTS))


def stored_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current recommendation table, of the batch job or the stream, answered first if missing."""
    path = current_table(spark, tables_dir, "recommendations", *ANSWER_INPUTS)
    return spark.read.parquet(path).select(*ANSWER_COLUMNS) if path else recommend_requests(spark, tables_dir)


def recommend_all_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten in-cluster nearest tracks of every indexed track, precomputed and stored."""
    index = stored_index(spark, tables_dir)
    recs = recommend(index, index.select(F.col("id").alias("seed_id")), RESULTS,
                     prepared=stored_search(spark, tables_dir))
    path = output_path(spark, tables_dir, "recommendations", "all_tracks")
    write_parquet(recs, path)
    return spark.read.parquet(path)


def recommend_enriched_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations per request with each track's title and cover address.

    Titles join the lists of the distinct seeds, which are then copied to their requests; the
    stored lists are used where they match the present inputs, so display never repeats a search.
    """
    if not current_table(spark, tables_dir, "seed_lists", *ANSWER_INPUTS):
        recommend_requests(spark, tables_dir)
    resolved, lists = (
        spark.read.parquet(current_table(spark, tables_dir, name, *ANSWER_INPUTS)) for name in ("request_seeds", "seed_lists")
    )
    return answers_for_requests(resolved, attach_doc_fields(lists, doc_fields(spark, tables_dir))).select(
        *ANSWER_COLUMNS, "title", "cover_url"
    )


def track_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and cover address of each request's seed track, looked up once per seed."""
    resolved = cut_lineage(resolve_request_seeds(spark, tables_dir).select("request_id", "seed_id"))
    cards = attach_doc_fields(resolved.select("seed_id").distinct(), doc_fields(spark, tables_dir), on="seed_id")
    return resolved.join(splittable(cards), "seed_id").select("request_id", "seed_id", "title", "cover_url")


# ---------------------------------------------------------------- demand


def request_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each seed track is requested: distinct requests and distinct client kinds
    per resolved seed, ranked from the most requested down (ties by seed id).

    Tells which recommendation lists are worth precomputing and caching.  Counting is in
    two levels (per seed and request first), so the most requested seed is combined
    map-side rather than gathered in one task.
    """
    requests = _requests(spark, tables_dir)
    resolved = resolve_request_seeds(spark, tables_dir).select("request_id", "seed_id")
    clients = requests.select("request_id", "client").dropDuplicates(["request_id"])
    per_seed = resolved.join(clients, "request_id").groupBy("seed_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("client").alias("clients"),
    )
    ranked = rank_all(per_seed, [F.desc("requests"), F.asc("seed_id")])
    return ranked.select("rank", "seed_id", "requests", "clients")


def cluster_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: indexed tracks, resolved requests whose seed lies in it, and both as
    shares of their totals, to find clusters that are both crowded and in demand."""
    index = stored_index(spark, tables_dir)
    resolved = resolve_request_seeds(spark, tables_dir).select("request_id", "seed_id")
    seeds = seed_rows(index, resolved.select("seed_id")).select("seed_id", "cluster")
    per_seed = resolved.groupBy("seed_id").agg(F.count(F.lit(1)).alias("n"))
    asked = per_seed.join(seeds, "seed_id").groupBy("cluster").agg(F.sum("n").alias("requests"))
    sizes = index.groupBy("cluster").agg(F.count(F.lit(1)).alias("tracks"))
    joined = sizes.join(asked, "cluster", "left").select(
        "cluster", "tracks", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")
    )
    totals = Window.partitionBy()
    return joined.select(
        "cluster", "tracks", "requests",
        (F.col("tracks") / F.sum("tracks").over(totals)).alias("track_share"),
        (F.col("requests") / F.sum("requests").over(totals)).alias("request_share"),
    )


def recommend_for_texts(spark: SparkSession, tables_dir: str, texts: list[str],
                        k: int = RESULTS) -> DataFrame:
    """Ad-hoc recommendations: for each seed text (a label such as ``'A; B - Song'`` or a
    track id), the k nearest tracks within its cluster of the stored index.

    Returns (request_id, seed_id, rank, id, label, distance), where request_id is the
    text's position in ``texts``; texts naming no track give no rows.
    """
    asked = spark.createDataFrame(
        [(i, t) for i, t in enumerate(texts)], "request_id bigint, seed_text string"
    )
    prepared = stored_search(spark, tables_dir) if k == RESULTS else None
    return recommend_for_requests(asked, complete(spark, tables_dir), stored_index(spark, tables_dir), k,
                                  prepared=prepared)


def recommend_track(spark: SparkSession, tables_dir: str,
                    seed_text: str = "Orquesta Halcyon Velora - Vals de las Lámparas") -> DataFrame:
    """The ten tracks that sound most like one track, with titles and covers to show.

    ``seed_text`` is the track's label or id; the default is the catalogue's most requested track.
    A single answer takes less time from one pass over the seed's cluster than from the search that
    serves many, and only the documents of its ten tracks are read.
    """
    index = stored_index(spark, tables_dir)
    seed_id = index.where((F.col("label") == seed_text) | (F.col("id") == seed_text)).agg(F.min("id")).head()[0]
    seed = index.where(F.col("id") == F.lit(seed_id)).agg(F.min(F.struct("vector", "cluster"))).head()[0]
    vector, cluster = seed or ([], None)
    to_seed = euclidean("vector", F.array(*map(F.lit, vector)).cast("array<double>"))
    near = index.where(F.col("cluster") == F.lit(cluster)).select("id", "label", to_seed.alias("distance"))
    rows = near.orderBy("distance", "id", "label").limit(RESULTS).collect()
    ranked = [(rank, *row) for rank, row in enumerate(rows, 1)]
    found = spark.createDataFrame(ranked, "rank int, id string, label string, distance double")
    fields = doc_fields(spark, tables_dir).where(F.col("track_id").isin([r.id for r in rows]))
    return attach_doc_fields(found, fields).select("rank", "id", "label", "distance", "title", "cover_url")


def recommend_fitted_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored index and the answers found in it, in one table, so that answers can be audited."""
    index = stored_index(spark, tables_dir)
    resolved = cut_lineage(resolve_request_seeds(spark, tables_dir).select("request_id", "seed_id"))
    lists = recommend(index, resolved.select("seed_id"), RESULTS, prepared=stored_search(spark, tables_dir), details=True)
    answers = answers_for_requests(resolved, lists).withColumn("kind", F.lit("answer"))
    rows = index.withColumn("kind", F.lit("index"))
    return rows.unionByName(answers, allowMissingColumns=True).select("kind", *ANSWER_COLUMNS, "vector", "cluster")


def compare_cluster_counts(spark: SparkSession, tables_dir: str,
                           counts: tuple[int, ...] = (10, 25, 50, 100, 200)) -> DataFrame:
    """How tight and how crowded clusters get for several cluster counts: k, centers, cost, largest."""
    vectors = pca_projection(spark, tables_dir).select("vector", array_to_vector("vector").alias("projected"))
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = [(k, centre.tolist(), cost, largest) for k, centre, cost, largest in fit_counts(vectors, counts, SEED)]
    finally:
        vectors.unpersist()
    return spark.createDataFrame(rows, "k int, centers array<array<double>>, cost double, largest bigint")
