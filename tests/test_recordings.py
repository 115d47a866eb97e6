"""Recordings under several ids, against a comparison of all pairs."""

from __future__ import annotations

import random

from trackscope.operators import recordings
from trackscope.operators.recordings import same_recordings
from trackscope.session import cut_lineage

COLUMNS = "id string, name string, artists string, duration_ms string"


def brute_force(rows):
    group = {r[0]: r[0] for r in rows}

    def lists(r):
        return set(r[2].strip("[]").replace("'", "").split(", ")) if r[2] not in (None, "[]") else set()

    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                if a[1] and b[1] and a[1].lower().split() == b[1].lower().split() != [] and lists(a) & lists(b) and a[3] and b[3]:
                    low = min(group[a[0]], group[b[0]])
                    if abs(int(a[3]) - int(b[3])) <= 2000 and (group[a[0]], group[b[0]]) != (low, low):
                        group[a[0]] = group[b[0]] = low
                        changed = True
    members = list(group.values())
    return {(i, g, members.count(g)) for i, g in group.items() if members.count(g) > 1}


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    names = ["Song", " song ", "SONG", "Other  one", "other One", "", None]
    artists = ["['A']", "['A', 'B']", "['B', 'C']", "['C']", "[]", None]
    rows = [
        (f"t{rng.randrange(90)}", rng.choice(names), rng.choice(artists), rng.choice([None, str(rng.randrange(-30_000, 30_000))]))
        for _ in range(160)
    ]
    rows = [r for r in rows if r[3] is not None or rng.random() < 0.2]
    found = same_recordings(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(found) == len({r["id"] for r in found})
    assert {tuple(r) for r in found} == brute_force(rows)


def test_long_chains_and_exact_limits(spark):
    chain = [(f"c{i:03}", "Long", "['A']", str(2000 * i)) for i in range(200)]
    apart = [("x1", "Short", "['A']", "0"), ("x2", "Short", "['A']", "2001"), ("y1", "Short", "['B']", "2000"), ("y2", "Short", "['B']", "4000")]
    found = {r["id"]: (r["recording"], r["ids"]) for r in same_recordings(spark.createDataFrame(chain + apart, COLUMNS)).collect()}
    assert found == {c[0]: ("c000", 200) for c in chain} | {"y1": ("y1", 2), "y2": ("y1", 2)}
    assert same_recordings(spark.createDataFrame([], COLUMNS)).collect() == []


def test_names_of_a_single_id_are_left_out_at_once(spark, monkeypatch):
    """Only rows that another id could match are sorted into cells."""
    kept = []

    def cut(df):
        kept.append(cut_lineage(df))
        return kept[-1]

    monkeypatch.setattr(recordings, "cut_lineage", cut)
    rows = [(f"t{i:02}", f"Song {i}", "['A', 'B']", "1000") for i in range(50)]
    rows += [("t00", "Song 0", "['A']", "1500"), ("u", "song 7", "['B']", "2000")]
    found = recordings.same_recordings(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {tuple(r) for r in found} == {("t07", "t07", 2), ("u", "t07", 2)}
    assert kept[0].count() == 2
