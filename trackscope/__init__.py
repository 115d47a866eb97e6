"""trackscope: music-catalogue analytics and content-based track recommendation on Spark.

The package cleans a raw all-text track export, reports on years, decades, artists and
genres, and recommends similar tracks by standardising audio features, projecting them
with PCA, clustering the projection with k-means and ranking each seed's nearest tracks
inside its cluster.  Every job is a Spark DataFrame plan; only fitted model parameters
(a handful of numbers) ever reach the Spark driver.

Layout:

* ``sources``   - table readers and writers, declared schemas.
* ``functions`` - column expressions (list-text parsing, strict number parsing, labels,
  JSON document fields, vector distance).
* ``operators`` - DataFrame-to-DataFrame building blocks (cleaning, profiling, ranking,
  feature fitting, clustering, exact nearest-neighbour search, document merging).
* ``plans``     - the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` - incremental versions of ingest, document upsert and request answering.
"""

__version__ = "0.1.0"
