"""Whole jobs: the report job stores what the single reports compute; the preview is a sample."""

from __future__ import annotations

import os

from compare import same_rows
from trackscope.plans import catalog, quality


def test_report_job_stores_every_report(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    stored = {r.report: r for r in catalog.catalog_report_job(spark, tables).collect()}
    assert len(stored) == 24
    for name in ("top_artists", "top_genres", "year_counts", "decade_feature_means", "genre_set_counts", "artist_count_check"):
        direct = getattr(catalog, name)(spark, tables)
        kept = spark.read.parquet(stored[name].path)
        assert stored[name].rows == kept.count()
        assert same_rows(kept.select(*direct.columns).collect(), direct.collect()), name


def test_preview_rows_come_from_the_cleaned_table(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    preview = quality.preview_tracks(spark, tables)
    assert preview.count() == 5
    cleaned = quality.clean_tracks(spark, tables)
    assert preview.exceptAll(cleaned).count() == 0
