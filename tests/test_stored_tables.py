"""Stored tables are written anew on every run and never reused across code versions."""

from __future__ import annotations

import os

from trackscope import session
from trackscope.plans import common, quality
from trackscope.session import storage_root


def test_storage_root_stays_the_same(spark):
    assert storage_root(spark) == storage_root(spark)


def test_cleaning_writes_on_every_run(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for job in (quality.clean_tracks, quality.invalid_track_values):
        first, second = set(job(spark, tables).inputFiles()), set(job(spark, tables).inputFiles())
        assert first and second and not first & second
    assert set(common.cleaned(spark, tables).inputFiles()) == set(common.cleaned(spark, tables).inputFiles())


def test_new_code_does_not_read_old_tables(spark, data_dir, monkeypatch):
    tables = os.path.join(data_dir, "sf0.001")
    old = set(common.cleaned(spark, tables).inputFiles())
    assert len(session.code_version()) == 10
    monkeypatch.setattr(common, "code_version", lambda: "changed")
    assert not old & set(common.cleaned(spark, tables).inputFiles())
