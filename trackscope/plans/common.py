"""Inputs shared by the jobs: raw, cleaned and complete tracks, and stored outputs."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from trackscope.operators.clean import clean_tracks, complete_tracks
from trackscope.session import code_version, hadoop_path, path_exists, stored_path
from trackscope.sources.tables import read_raw_tracks, read_table


def raw_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export, every column text."""
    return read_raw_tracks(spark, tables_dir)


def cleaned_path(spark: SparkSession, tables_dir: str) -> str | None:
    """Where the newest cleaned table of the current raw export is, if there is one."""
    return current_table(spark, tables_dir, "tracks", "raw_tracks")


def store_cleaned(spark: SparkSession, tables_dir: str) -> str:
    """Clean the raw export into a new typed table and make it the current one; returns its path.

    Every call writes a folder of its own, so jobs still reading the previous table go on
    undisturbed; those that start later read the new one.
    """
    return store_as_current(spark, clean_tracks(raw_tracks(spark, tables_dir)), tables_dir, "tracks", "raw_tracks")


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current cleaned track table that later jobs read, cleaned first if there is none.

    Reading the stored table instead of re-cleaning means the text parsing runs once, and
    filters and column pruning reach typed Parquet columns.
    """
    return spark.read.parquet(cleaned_path(spark, tables_dir) or store_cleaned(spark, tables_dir))


def complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows fit for the recommender, with labels."""
    return complete_tracks(cleaned(spark, tables_dir))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def input_signature(spark: SparkSession, *paths: str) -> str:
    """Changes with the size, file count or modification time of the inputs and with the code."""
    parts = [code_version()]
    for path in paths:
        hpath, fs = hadoop_path(spark, path)
        summary = fs.getContentSummary(hpath)
        parts.append(f"{summary.getLength()}-{summary.getFileCount()}-{fs.getFileStatus(hpath).getModificationTime()}")
    return "_".join(parts)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def input_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a table is: in Parquet or, failing that, in its CSV export."""
    path = table_path(tables_dir, name)
    return path if path_exists(spark, path) else path.removesuffix("parquet") + "csv"


def _notes(spark: SparkSession, tables_dir: str, name: str, inputs: tuple[str, ...]) -> str:
    signature = input_signature(spark, *[input_path(spark, tables_dir, i) for i in inputs])
    return output_path(spark, tables_dir, "current", name, signature)


def make_current(spark: SparkSession, tables_dir: str, name: str, path: str, *inputs: str) -> None:
    """Let readers of table ``name`` find it at ``path`` from now on.

    A small note is added for each table; the newest note for the inputs' present state counts.
    """
    note, fs = hadoop_path(spark, f"{_notes(spark, tables_dir, name, inputs)}/{time.time_ns():020d}")
    out = fs.create(note)
    out.writeUTF(path)
    out.close()


def current_table(spark: SparkSession, tables_dir: str, name: str, *inputs: str) -> str | None:
    """Path of the newest table ``name`` made from the inputs as they are now, or None."""
    folder, fs = hadoop_path(spark, _notes(spark, tables_dir, name, inputs))
    if not fs.exists(folder):
        return None
    newest = max((s.getPath() for s in fs.listStatus(folder)), key=lambda p: p.getName())
    stored = fs.open(newest)
    path = stored.readUTF()
    stored.close()
    return path


def store_as_current(spark: SparkSession, df: DataFrame, tables_dir: str, name: str, *inputs: str) -> str:
    """Write ``df`` to a new folder and make it the current table ``name``; returns its path."""
    path = output_path(spark, tables_dir, name, uuid.uuid4().hex)
    df.write.parquet(path)
    make_current(spark, tables_dir, name, path, *inputs)
    return path


def output_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Where a job stores a table derived from the tables in ``tables_dir``."""
    return stored_path(spark, tables_dir, *parts)


def is_stored(spark: SparkSession, path: str) -> bool:
    """True when a complete table or model is stored at ``path``."""
    return path_exists(spark, f"{path}/_SUCCESS") or path_exists(spark, f"{path}/metadata/_SUCCESS")
