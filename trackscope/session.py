"""Session helpers: where jobs store their tables, and how lineage is cut.

Stored tables and checkpoints live under the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; only a local session
without one gets a private folder, so that tests and laptops work out of the box.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import tempfile
from functools import lru_cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_FOLDER = "trackscope"


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder for stored tables, making sure checkpoints can be written.

    On a cluster ``spark.checkpoint.dir`` must name a shared, fault-tolerant folder
    (HDFS, object storage).  A local-mode session without the setting gets a fresh
    private folder, which is only ever appropriate on a single machine.  Every call in a
    session returns the same folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder the executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackscope-"))
    # Spark keeps its checkpoints in a folder of its own inside the one that was set.
    return posixpath.dirname(sc.getCheckpointDir().rstrip("/"))


@lru_cache(maxsize=1)
def code_version() -> str:
    """Digest of the library's source, so that tables stored by other code are never reused."""
    digest = hashlib.sha1()
    for folder in ("functions", "operators", "plans", "sources"):
        for file in sorted(files("trackscope").joinpath(folder).iterdir(), key=lambda f: f.name):
            if file.name.endswith(".py"):
                digest.update(file.read_bytes())
    return digest.hexdigest()[:10]


def dataset_tag(tables_dir: str) -> str:
    """Short stable tag naming a source folder, so stored outputs of different inputs never mix."""
    norm = os.path.normpath(os.path.abspath(tables_dir)) if "://" not in tables_dir else tables_dir
    base = os.path.basename(norm.rstrip("/")) or "tables"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def stored_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Path of a table a job stores for the given input folder."""
    return "/".join([storage_root(spark), _PACKAGE_FOLDER, dataset_tag(tables_dir), *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return the checkpointed frame.

    Used between iterations of multi-pass algorithms so that plans stay short and a lost
    executor does not force recomputation of earlier passes.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def splittable(df: DataFrame) -> DataFrame:
    """Deal a grouped table out anew before it is joined to rows with very frequent keys.

    Without this its grouping is reused for the join, and adaptive execution can't split the
    partition in which the rows of a frequent key meet.
    """
    return df.hint("rebalance")


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that Spark uses for it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    found, fs = hadoop_path(spark, path)
    return bool(fs.exists(found))
